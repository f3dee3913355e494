"""Parquet tables with atomic, idempotent writes.

Every write goes to a new numbered subfolder and is committed only once Spark creates its `_SUCCESS` marker, so
readers never see a partial write. Each commit has a label, such as a batch ID, that serves as its idempotency key.
Nothing is ever deleted: `superseded` lists the folders that are eligible for cleanup.
A table supports only one writer at a time.

An upsert stores only the changed rows, as a delta layer that is merged on read. When there are too many layers,
the newest are compacted into one (a `fold` commit), along with older layers that are not much larger. The base
data is therefore rewritten only once the deltas reach half its size. A compaction records the commits it replaces,
so their labels are retained after their folders are deleted.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Sequence
from functools import reduce
from heapq import nlargest
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from tillcast.session import cached
from tillcast.sources import files

UPSERTS_BEFORE_REWRITE = 12

# Compaction includes an older layer if its size is at most this multiple of the bytes already selected.
COMPACTION_RATIO = 2

# Maximum number of range predicates per lookup; ranges widen to cover every requested date and series.
MAX_DATE_RANGES = 8
MAX_SERIES_RANGES = 32

# Above this many distinct dates or series, range predicates are not worthwhile and filtering is left to the join.
MAX_RANGED_VALUES = 10_000

# A Parquet page is the smallest unit a lookup reads, so tables queried by series use small pages.
ROWS_PER_PAGE = 1_000

_FOLDER_NAME_PATTERN = re.compile(
    r"(\d{8})-(replace|rewrite|append|upsert|fold)-([\w.-]+)"
)
_COMPACTED_MARKER = "_absorbed"


class _Commit(NamedTuple):
    number: int
    kind: str
    label: str
    path: str

    @property
    def is_layer(self) -> bool:
        return self.kind in ("upsert", "fold")


class StoredTable:
    """A versioned Parquet table at `path`. Tables with upserts require `key` for both reads and writes.

    `dated_by` names a date column in the key. Files are sorted by it, so a merge reads only the weeks in its
    batch and skips the rest of the history. If `series_by` also names a numeric key column, files are sorted by
    quarter and then by that column, which makes lookups of a few series cheap too.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        dated_by: str | None = None,
        series_by: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = list(key)
        self.dated_by = dated_by
        self.series_by = series_by
        self._schema: StructType | None = None
        self._known_finished: set[_Commit] = set()
        self._known_absorbed: dict[_Commit, list[_Commit]] = {}

    @property
    def version(self) -> int:
        """The latest completed commit number, or 0 if the table has never been written."""
        return max((commit.number for commit in self._finished()), default=0)

    @property
    def labels(self) -> list[str]:
        """The labels of the commits in the current snapshot, including compacted ones, oldest first."""
        return [commit.label for commit in self._with_absorbed(self._live())]

    def has(self, label: str) -> bool:
        """Return whether the current snapshot includes a commit with this label."""
        return label in self.labels

    def read(self, through: str | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot as of the commit labelled `through`."""
        base_df, upserts = self._parts(through)
        return self._overlay(base_df, self._newest(upserts)) if upserts else base_df

    def look_up(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows matching `keys_df`, whose columns must be all or part of the table key."""
        base_df, upserts = self._parts()
        layers_df = _union_layers([base_df, *upserts])
        for column, max_ranges in (
            (self.dated_by, MAX_DATE_RANGES),
            (self.series_by, MAX_SERIES_RANGES),
        ):
            if column in keys_df.columns:
                layers_df = layers_df.filter(
                    _build_range_filter(column, keys_df, max_ranges)
                )
        return self._top_layer(
            _join_on(keys_df.columns, layers_df, keys_df, "left_semi")
        )

    def replace(self, df: DataFrame, label: str = "all") -> DataFrame:
        """Overwrite the table with `df` and return the rows read back from storage."""
        return self._scan([self._write(df, "replace", label)])

    def replace_once(self, label: str, build_df: Callable[[], DataFrame]) -> DataFrame:
        """Overwrite the table with `build_df()`, unless this label is already committed."""
        return self.read() if self.has(label) else self.replace(build_df(), label)

    def append(self, df: DataFrame, label: str) -> None:
        """Append `df`, unless this label is already committed."""
        if not self.has(label):
            self._write(df, "append", label)

    def upsert(self, df: DataFrame, label: str) -> None:
        """Upsert `df`, replacing all stored rows with matching keys, unless this label is already committed."""
        if self.has(label):
            return
        active_commits = self._live()
        if sum(commit.is_layer for commit in active_commits) < UPSERTS_BEFORE_REWRITE:
            self._write(df, "upsert" if active_commits else "replace", label)
        elif (to_compact := self._worth_folding(active_commits)) == active_commits:
            with cached(df):
                self._write(
                    self._overlay(self.read(), df), "rewrite", label, to_compact
                )
        else:
            self._write(
                self._newest([*(self._scan([commit]) for commit in to_compact), df]),
                "fold",
                label,
                to_compact,
            )

    def merge(self, df: DataFrame, agg_exprs: Sequence[Column], label: str) -> None:
        """Combine `df` (one row per key) with the matching stored rows using `agg_exprs`, and upsert the result."""
        if not self.version:
            self.upsert(df, label)
        elif not self.has(label):
            with cached(df):
                combined_df = self.look_up(df.select(self.key)).unionByName(df)
                self.upsert(combined_df.groupBy(self.key).agg(*agg_exprs), label)

    def superseded(self) -> list[str]:
        """List the folders of overwritten, compacted or aborted writes, which only `read(through)` may still need."""
        active_commits = set(self._live())
        version = self.version
        return [
            commit.path
            for commit in self._attempts()
            if commit not in active_commits and commit.number < version
        ]

    def _attempts(self) -> list[_Commit]:
        return self._named(files.list_folder(self.spark, self.path))

    def _named(self, folder_names: Sequence[str]) -> list[_Commit]:
        matches = filter(None, map(_FOLDER_NAME_PATTERN.fullmatch, folder_names))
        return [
            _Commit(int(match[1]), match[2], match[3], f"{self.path}/{match[0]}")
            for match in matches
        ]

    def _finished(self) -> list[_Commit]:
        completed_commits = [
            commit
            for commit in self._attempts()
            if commit in self._known_finished
            or files.exists(self.spark, f"{commit.path}/_SUCCESS")
        ]
        self._known_finished = set(completed_commits)
        return completed_commits

    def _live(self, max_version: float = math.inf) -> list[_Commit]:
        """Return the active commits as of `max_version`, which defaults to the latest version."""
        commits = _commits_since_last(
            [c for c in self._finished() if c.number <= max_version],
            "replace",
            "rewrite",
        )
        active_commits = []
        while commits:
            active_commits.insert(0, commits.pop())
            compacted = set(self._absorbed_by(active_commits[0]))
            commits = (
                [commit for commit in commits if commit not in compacted]
                if compacted
                else commits
            )
        return active_commits

    def _absorbed_by(self, commit: _Commit) -> list[_Commit]:
        if commit.kind in ("rewrite", "fold") and commit not in self._known_absorbed:
            manifest = files.read_text(self.spark, f"{commit.path}/{_COMPACTED_MARKER}")
            self._known_absorbed[commit] = self._named(manifest.split())
        return self._known_absorbed.get(commit, [])

    def _with_absorbed(self, commits: Sequence[_Commit]) -> list[_Commit]:
        return sorted(
            entry
            for commit in commits
            for entry in (*self._absorbed_by(commit), commit)
        )

    def _worth_folding(self, commits: list[_Commit]) -> list[_Commit]:
        """Select the newest layers for compaction, or all commits if those layers are large relative to the table."""
        sizes = {
            commit: files.total_bytes(self.spark, commit.path) for commit in commits
        }
        candidates = [commit for commit in commits if commit.is_layer]
        selected = [candidates.pop()]
        while candidates and sizes[candidates[-1]] <= COMPACTION_RATIO * sum(
            map(sizes.get, selected)
        ):
            selected.insert(0, candidates.pop())
        return (
            commits
            if sum(sizes.values())
            <= (1 + COMPACTION_RATIO) * sum(map(sizes.get, selected))
            else selected
        )

    def _write(
        self,
        df: DataFrame,
        kind: str,
        label: str,
        compacted_commits: Sequence[_Commit] = (),
    ) -> _Commit:
        next_version = (
            max((attempt.number for attempt in self._attempts()), default=0) + 1
        )
        folder_name = f"{next_version:08d}-{kind}-{label}"
        if not _FOLDER_NAME_PATTERN.fullmatch(folder_name):
            raise ValueError(
                f"A label may hold only letters, digits, '_', '.' and '-': {label!r}"
            )
        commit = _Commit(next_version, kind, label, f"{self.path}/{folder_name}")
        writer = self._in_file_order(df).write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        if self.series_by:
            writer.option("parquet.page.row.count.limit", ROWS_PER_PAGE)
        if compacted_commits:
            compacted_folders = (
                entry.path.rpartition("/")[2]
                for entry in self._with_absorbed(compacted_commits)
            )
            files.write_text(
                self.spark,
                f"{commit.path}/{_COMPACTED_MARKER}",
                "\n".join(compacted_folders),
            )
            writer.mode("append")
        writer.parquet(commit.path)
        self._schema = df.schema
        return commit

    def _in_file_order(self, df: DataFrame) -> DataFrame:
        if self.dated_by and self.series_by:
            return df.sortWithinPartitions(
                F.trunc(self.dated_by, "quarter"), self.series_by
            )
        return df.sortWithinPartitions(self.dated_by) if self.dated_by else df

    def _scan(self, commits: Sequence[_Commit]) -> DataFrame:
        reader = (
            self.spark.read
            if self._schema is None
            else self.spark.read.schema(self._schema)
        )
        df = reader.parquet(*(commit.path for commit in commits))
        self._schema = df.schema
        return df

    def _parts(self, through: str | None = None) -> tuple[DataFrame, list[DataFrame]]:
        """Return the base data (full writes and appends) and the upsert layers, oldest first."""
        commits = self._live()
        if not commits:
            raise FileNotFoundError(f"No table has been written to {self.path}")
        if through is not None:
            history = self._with_absorbed(commits)[: self.labels.index(through) + 1]
            commits = self._live(history[-1].number)
            if self._with_absorbed(commits) != history:
                raise FileNotFoundError(
                    f"The folders of {self.path} as of {through} have been expired"
                )
        upserts = [self._scan([commit]) for commit in commits if commit.is_layer]
        if upserts and not self.key:
            raise ValueError(
                f"The table at {self.path} takes upserts, so it must be opened with its key"
            )
        return (
            self._scan([commit for commit in commits if not commit.is_layer]),
            upserts,
        )

    def _newest(self, upserts: Sequence[DataFrame]) -> DataFrame:
        return (
            upserts[0] if len(upserts) == 1 else self._top_layer(_union_layers(upserts))
        )

    def _top_layer(self, layers_df: DataFrame) -> DataFrame:
        layer_rank = F.rank().over(
            Window.partitionBy(self.key).orderBy(F.desc("_layer"))
        )
        return (
            layers_df.withColumn("_age", layer_rank)
            .filter("_age = 1")
            .drop("_layer", "_age")
        )

    def _overlay(self, base_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return _join_on(self.key, base_df, updates_df, "left_anti").unionByName(
            updates_df
        )


def _build_range_filter(column: str, df: DataFrame, max_ranges: int) -> Column:
    """Build a filter of up to `max_ranges` ranges covering all values of `column` in `df`, split at the widest gaps.

    Range predicates allow Parquet page skipping, whereas a long IN list is treated as a single range.
    """
    values = sorted(
        value
        for (value,) in df.select(column)
        .dropna()
        .distinct()
        .take(MAX_RANGED_VALUES + 1)
    )
    if len(values) > MAX_RANGED_VALUES:
        return F.lit(True)
    split_indices = nlargest(
        max_ranges - 1, range(1, len(values)), key=lambda i: values[i] - values[i - 1]
    )
    bounds = sorted({0, *split_indices, len(values)})
    to_sql = (
        "DATE '{}'".format if isinstance(df.schema[column].dataType, DateType) else str
    )
    ranges = [
        f"{column} BETWEEN {to_sql(values[i])} AND {to_sql(values[stop - 1])}"
        for i, stop in pairwise(bounds)
    ]
    return F.expr(" OR ".join([f"{column} IS NULL", *ranges]))


def _union_layers(layers: Sequence[DataFrame]) -> DataFrame:
    return reduce(
        DataFrame.unionByName,
        (df.withColumn("_layer", F.lit(i)) for i, df in enumerate(layers)),
    )


def _join_on(
    columns: Sequence[str], left_df: DataFrame, right_df: DataFrame, how: str
) -> DataFrame:
    join_conditions = [F.expr(f"stored.{name} <=> other.{name}") for name in columns]
    return left_df.alias("stored").join(right_df.alias("other"), join_conditions, how)


def _commits_since_last(commits: list[_Commit], *kinds: str) -> list[_Commit]:
    return commits[
        max(
            (i for i, commit in enumerate(commits) if commit.kind in kinds), default=0
        ) :
    ]
