"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import get_sample_dir

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
FUNCTION_WORDS = {
    "en": "the of and to a in is that it for was on".split(),
    "de": "der die und den von zu das mit sich des auf für".split(),
}
SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu zen tor lin mar sol".split()


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame with several partitions. Trailing columns omitted from a row are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table).repartition(3)


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from rows that start with `doc_id` and `text`."""
    return create_df(spark, DOCUMENT_SCHEMA, rows)


def with_conflicting_columns(df: DataFrame, names: str) -> DataFrame:
    """Add string columns whose names collide with an operator's own, plus two with special characters in the name."""
    return df.withColumns(
        {name: F.lit("clash") for name in (*names.split(), "text.origin", "odd`name")}
    )


def words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^ \t-\r]+", text or "")


def generate_word(rng: random.Random) -> str:
    return "".join(rng.choices(SYLLABLES, k=rng.randint(3, 5)))


def generate_prose(
    seed: object, n_words: int, lang: str = "en", words_per_line: int = 24
) -> str:
    """Generate sentences from synthetic words and the function words of `lang`."""
    rng = random.Random(str(seed))
    stopwords = FUNCTION_WORDS[lang]
    weights = [1 / rank for rank in range(2, len(stopwords) + 2)]
    tokens = [
        (
            rng.choices(stopwords, weights)[0]
            if rng.random() < 0.35
            else generate_word(rng)
        )
        for _ in range(n_words)
    ]
    sentences = [
        " ".join(tokens[start : start + 12]).capitalize() + "."
        for start in range(0, n_words, 12)
    ]
    step = words_per_line // 12
    return "\n".join(
        " ".join(sentences[start : start + step])
        for start in range(0, len(sentences), step)
    )


def read_sample_rows(table: str, sample_name: str = "sf0.01") -> list[dict]:
    """Read a sample table as a list of dicts."""
    return pq.read_table(f"{get_sample_dir(sample_name)}/{table}.parquet").to_pylist()


def run_sql(table: str, sql: str, sample_name: str = "sf0.01") -> pa.Table:
    """Run a SQL statement in DuckDB against one sample table."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{get_sample_dir(sample_name)}/{table}.parquet'"
        )
        return pa.table(connection.sql(sql))
