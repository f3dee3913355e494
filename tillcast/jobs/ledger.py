"""Ingestion ledger that tracks processed sales files and their totals by store, day and department.

New data is detected per file rather than by posting time, so future-dated timestamps and late-arriving files
cannot cause sales to be missed. Totals are computed before any rule that depends on the as-of date, the calendar
or the store dimension, so those can change without rereading the sales.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce
from operator import or_
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.operators.sales import STORE_DAY_SUMS, store_day_totals
from tillcast.plans.inputs import Inputs
from tillcast.sources.folders import OutputFolder, content_checksum, fingerprint

# Sentinel watermarks in microseconds, earlier and later than any posting time.
NONE_YET, ALL = -(2**62), 2**62


class IngestionLedger:
    """Tracks incremental ingestion in the `deliveries` and `store_days` tables.

    A delivery is a file identified by its path, size and modification time. `deliveries` holds the posting-time
    watermark of each one. A batch is committed once it is recorded there, which happens after its totals are
    written. The totals are invalidated and the ledger is rebuilt only if scan codes move between departments.
    """

    def __init__(self, inputs: Inputs, out: OutputFolder) -> None:
        self._sales = inputs.sales()
        self._products = inputs.products()
        self._deliveries = out.table("deliveries", ["delivery"])
        self._totals = out.table("store_days")
        self._basis = fingerprint(
            content_checksum(self._products.listings().select("scan_num", "mch_2_desc"))
        )
        self._present = _list_delivery_ids(self._sales)

    @property
    def batches(self) -> list[str]:
        """Labels of the committed batches for the current product mapping, oldest first."""
        return [
            label for label in self._deliveries.labels if label.startswith(self._basis)
        ]

    def store_days(self, batches: Sequence[str]) -> DataFrame:
        """Return the store-day deltas of the given batches, including retractions."""
        return self._totals.read().filter(F.col("batch").isin(batches))

    def post(self, cutoff: datetime | None) -> None:
        """Commit a batch that adds unprocessed sales posted before `cutoff` and retracts changed or deleted files."""
        batches = self.batches
        end = ALL if cutoff is None else round(cutoff.timestamp() * 1_000_000)
        watermarks = (
            dict(self._deliveries.read().filter(F.col("reached") > NONE_YET).collect())
            if batches
            else {}
        )
        pending = {
            file_id: watermarks.get(file_id, NONE_YET)
            for file_id in self._present
            if watermarks.get(file_id, NONE_YET) < end
        }
        removed = sorted(watermarks.keys() - set(self._present))
        if batches and not pending and not removed:
            return
        label = f"{self._basis}-{fingerprint(self._deliveries.version, pending, removed, end)}"
        sales = self._sales.withColumn("delivery", _delivery_id()).filter(
            _is_pending(pending, end)
        )
        totals = store_day_totals(sales, self._products, ["delivery", "mch_2_desc"])
        if removed:
            retracted = (
                self.store_days(batches)
                .filter(F.col("delivery").isin(removed))
                .drop("batch")
            )
            totals = totals.unionByName(
                retracted.withColumns({name: -F.col(name) for name in STORE_DAY_SUMS})
            )
        entries = {
            "delivery": [*pending, *removed],
            "reached": [end] * len(pending) + [NONE_YET] * len(removed),
        }
        entries_df = sales.sparkSession.createDataFrame(
            pa.table(entries, pa.schema(dict.fromkeys(entries, pa.int64())))
        )
        (self._totals.append if batches else self._totals.replace)(
            totals.withColumn("batch", F.lit(label)), label
        )
        (self._deliveries.upsert if batches else self._deliveries.replace)(
            entries_df, label
        )


def _delivery_id() -> Column:
    return F.xxhash64(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    )


def _list_delivery_ids(sales: DataFrame) -> list[int]:
    """Return the delivery ID of each input file, using only file metadata."""
    paths = [unquote(uri) for uri in sales.inputFiles()]
    listing = (
        sales.sparkSession.read.format("binaryFile")
        .load(paths)
        .select(_delivery_id())
        .collect()
        if paths
        else []
    )
    return sorted(file_id for (file_id,) in listing)


def _is_pending(watermarks: Mapping[int, int], end: int) -> Column:
    """Match unprocessed sales. Spark prunes files on the first condition, so processed files are not opened."""

    def is_before(micros: int) -> Column:
        return (
            F.col("posted_ts") < F.timestamp_micros(F.lit(micros))
            if NONE_YET < micros < ALL
            else F.lit(micros > 0)
        )

    files_by_start = defaultdict(list)
    for file_id, start in watermarks.items():
        files_by_start[start].append(file_id)
    predicates = (
        F.col("delivery").isin(file_ids) & ~is_before(start)
        for start, file_ids in files_by_start.items()
    )
    return (
        F.col("delivery").isin(list(watermarks))
        & reduce(or_, predicates, F.lit(False))
        & is_before(end)
    )
