"""Pipeline from raw documents to packed training sequences: filter, deduplicate, mix and pack.

Each stage takes the Spark session, the previous stage's output, and the data directory. All stages but the last
preserve the input columns. Results are checkpointed between stages, so losing an executor recomputes at most part
of one stage. Each checkpoint is deleted once the next is complete, so at most two copies of the corpus are stored.
Every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm import jaccard_join, line_dedup, mixing, packing, quality
from tillcast.llm.queries import read_table, build_standard_mix_plan, with_ids_checksum
from tillcast.llm.scratch import ScratchSpace, materialize
from tillcast.llm.text import restore_columns, alias_by_position
from tillcast.llm.tokenizing import tokenize_pieces


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by the quality rules. Drops null, empty and very short texts, but keeps duplicate rows."""
    return quality.filter_by_quality(docs, quality.learn_references(docs))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, update `n_chars`, and drop documents with all lines removed.

    Null and empty texts have no lines to remove and are kept. Rows with the same id and text get the same result.
    """
    deduped_df = line_dedup.dedup_lines(
        docs.select(*alias_by_position(docs), "doc_id", "text")
    )
    n_chars = (
        {"n_chars": F.length("text").cast("long")} if "n_chars" in docs.columns else {}
    )
    return restore_columns(
        deduped_df.filter("n_removed < n_lines OR n_lines = 0"),
        docs,
        text=F.col("text"),
        **n_chars,
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate group and drop duplicate rows. Texts with no words are kept."""
    return jaccard_join.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Up- and downsample documents to the standard source mix. Null counts as a source; copies keep their `doc_id`."""
    return mixing.apply_mix(docs, build_standard_mix_plan(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into pieces and assign each a position in a sequence. Null text yields only the end token.

    Use `packing.assemble_sequences` to aggregate the result into one row per sequence.
    """
    return packing.pack_pieces(with_ids_checksum(tokenize_pieces(docs)))


STAGES = [
    ("quality_rules", drop_low_quality),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the packed pieces, materialized to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (last_name, last_stage) = STAGES
    with ScratchSpace(spark, "corpus-pipeline") as scratch:
        for _, stage in cleaning_stages:
            docs = scratch.store_instead(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir), last_name)
