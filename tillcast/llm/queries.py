"""Run the corpus operators with production settings on the full tables in a data directory.

The directory contains `documents.parquet` (doc_id, text, lang, source, n_chars), `pages.parquet` (page_id, url, html)
and `embeddings.parquet` (vec_id, embedding). Results are compact reports, with checksums in place of long values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm import (
    license_scan,
    mixing,
    packing,
    quality,
    secret_scan,
    sharding,
    url_filter,
)
from tillcast.llm.jaccard_join import find_near_duplicate_groups
from tillcast.llm.line_dedup import dedup_lines
from tillcast.llm.scratch import materialize
from tillcast.llm.text import select_id_and_text
from tillcast.llm.tokenizing import tokenize_pieces
from tillcast.llm.top_k import top_k
from tillcast.llm.url_filter import UrlRule

URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)
QUERY_ID_STEP = 100
N_SHARDS = 16
SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from `data_dir`."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{table}.parquet")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each vector whose id is divisible by 100, return the top 10 other vectors by inner product."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return top_k(
        embeddings.filter(F.col("vec_id") % QUERY_ID_STEP == 0), embeddings, k=10
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page based on the static URL rules or the content labels of its host's pages."""
    pages = read_table(spark, data_dir, "pages")
    return url_filter.filter_urls(pages, url_filter.label_by_content(pages), URL_RULES)


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's match count per fixed pattern, a digest of those spans, and the spans of all findings."""
    docs = read_table(spark, data_dir, "documents")
    scan_results = secret_scan.find_secrets(
        docs, secret_scan.find_common_identifiers(docs), whole_assignments=True
    )

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        return F.array_join(
            F.transform(
                findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
            ),
            ",",
        )

    return scan_results.select(
        "doc_id",
        *(
            F.size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.FIXED_PATTERNS
        ),
        F.sha2(format_spans(filter_findings(*secret_scan.FIXED_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("findings")).alias("spans"),
        F.size(filter_findings("novel")).cast("long").alias("n_novel"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within edit distance 2 of an earlier line; return each document's text and removed line count."""
    return dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's pinned license phrase positions, all detected licenses, and the highest confidence."""
    scan_results = license_scan.detect_licenses(
        read_table(spark, data_dir, "documents")
    )
    scan_results = scan_results.withColumn(
        "pinned", F.filter("detections", lambda detection: detection["pinned"])
    )

    def format_labels(detections_col: str) -> Column:
        return F.array_join(
            F.sort_array(F.array_distinct(f"{detections_col}.label")), ","
        )

    return scan_results.select(
        "doc_id",
        "n_words",
        F.size("pinned").cast("long").alias("n_base"),
        F.array_min("pinned.start").alias("first_word"),
        F.array_max("pinned.start").alias("last_word"),
        format_labels("pinned").alias("base_labels"),
        format_labels("detections").alias("labels"),
        F.coalesce(F.array_max("detections.confidence"), F.lit(0.0)).alias("score"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards of nearly equal byte size by length, mean line length and script.

    Identical texts go to the same shard. A document's size is its UTF-8 byte length plus one for the separator.
    Null text is treated as empty.
    """
    texts = select_id_and_text(read_table(spark, data_dir, "documents"))
    profiles = texts.select(
        "doc_id",
        (F.octet_length("text").cast("long") + 1).alias("size"),
        F.crc32(F.col("text").cast("binary")).alias("text_crc32"),
        (F.length("text") + 1).alias("n_chars"),
        (F.regexp_count("text", F.lit("\n")) + 1).alias("n_lines"),
    )
    dimensions = [F.log("size"), F.expr("ln(size / n_lines)"), F.expr("size / n_chars")]
    profiles = materialize(profiles, "document-profiles")
    sharded = sharding.assign_shards(
        profiles, dimensions, "size", n_shards=N_SHARDS, group="text_crc32"
    )
    return sharded.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 1024-token sequences and return each piece's sequence id and offset."""
    pieces = with_ids_checksum(
        tokenize_pieces(read_table(spark, data_dir, "documents"))
    )
    return packing.pack_pieces(pieces.drop("ids"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the standard mix, with its source's size and target."""
    docs = read_table(spark, data_dir, "documents")
    copy_counts = mixing.sample_copy_counts(docs, build_standard_mix_plan(docs))
    return copy_counts.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs with at least 75% Jaccard similarity on five-word shingles."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), n_words=5, min_percent=75
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and verdict, using language references learned from the corpus."""
    docs = read_table(spark, data_dir, "documents")
    return quality.evaluate_quality(docs, quality.learn_references(docs))


def build_standard_mix_plan(docs: DataFrame) -> DataFrame:
    """Plan a mix with round-robin weights 3, 1 and 2, a budget of 150% of all words, and at most 2 epochs per source."""
    sources = mixing.with_round_robin_weights(
        mixing.compute_source_sizes(docs), SOURCE_WEIGHTS
    )
    return mixing.plan_mix(sources, MIX_BUDGET, MAX_EPOCHS)


def with_ids_checksum(pieces: DataFrame) -> DataFrame:
    """Add an `ids_crc32` checksum so that a data loader can verify each piece."""
    return pieces.withColumn("ids_crc32", F.crc32("ids"))
