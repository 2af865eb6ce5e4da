"""Idempotent Parquet sinks that commit each batch ID exactly once, even if it is redelivered.

Where Spark's file sink is unsuitable, a batch is written to a hidden staging directory and then
renamed, so the file system must support atomic directory renames. Data is never overwritten.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.storage import Folder, ManagedFolder

COMPACTION_SETTING = "spark.footfall.compactBatches"

_DEFAULT_COMPACTION_INTERVAL = "64"
# Functions that convert each key type to and from an integer ordinal.
_ORDINAL_CONVERTERS = {
    "timestamp": (F.unix_micros, F.timestamp_micros),
    "date": (F.unix_date, F.date_from_unix_date),
    "bigint": (F.col, F.lit),
    "int": (F.col, F.lit),
}


def large_value_options(column: str) -> dict[str, str]:
    """Return Parquet write options for a table whose `column` holds multi-megabyte values.

    By default Parquet buffers 100 to 10,000 rows between size checks, retains each row group's
    min/max statistics until the file is closed, and writes row groups too large to read at once.
    """
    return {
        "parquet.page.size.row.check.min": "1",
        "parquet.page.size.row.check.max": "1",
        f"parquet.column.statistics.enabled#{column}": "false",
        "parquet.block.size": str(8 << 20),
    }


class FileSinkTable:
    """A table written by Spark's built-in streaming file sink."""

    def __init__(self, folder: Folder, schema: str):
        self.path = folder.path
        self._folder = folder
        self._schema = schema

    def read(self) -> DataFrame:
        """Read the table."""
        return self._folder.spark.read.schema(self._schema).parquet(self.path)

    def stream(self) -> DataFrame:
        """Read the table as a stream."""
        return self._folder.spark.readStream.schema(self._schema).parquet(self.path)


class BatchTable:
    """An append-only table, partitioned by batch ID in the `batch` column."""

    def __init__(
        self,
        folder: Folder,
        schema: str,
        write_options: Mapping[str, str] | None = None,
    ):
        self._write_options = write_options or {}
        self._fields = StructType.fromDDL(schema).toNullable()
        self.columns = self._fields.names
        self.path = folder.path
        self._folder = folder.create()
        self._schema = schema
        self._written_here: dict[int, ManagedFolder] = {}

    def batches(self, before: int | None = None) -> list[int]:
        """List the committed batch IDs in ascending order."""
        return [
            n for n in self._folder.numbers("batch") if before is None or n < before
        ]

    def latest(self, before: int | None = None) -> int | None:
        """Return the latest committed batch ID, or None if there is none."""
        return max(self.batches(before), default=None)

    def append(self, df: DataFrame | None, batch_id: int, note: object = None) -> None:
        """Commit a batch with optional rows and JSON metadata (`note`), unless it exists."""
        batch_dir = self._folder / f"batch={batch_id}"
        if batch_dir.exists():
            return
        staging_dir = ManagedFolder(self._folder, "_draft")
        if df is not None:
            writer = df.select(*self.columns).to(self._fields).write
            writer.options(**self._write_options).mode("append").parquet(
                staging_dir.path
            )
        if note is not None:
            staging_dir.write_text("_note", json.dumps(note))
        staging_dir.publish_as(batch_dir)
        self._written_here[batch_id] = staging_dir

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table, optionally limited to batch IDs less than `before`."""
        df = self._folder.spark.read.schema(f"{self._schema}, batch bigint").parquet(
            self.path
        )
        return (df if before is None else df.where(F.col("batch") < before)).drop(
            "batch"
        )

    def note(self, batch_id: int):
        """Read the JSON metadata stored with a batch."""
        return json.loads((self._folder / f"batch={batch_id}").read_text("_note"))

    def read_batch(self, batch_id: int | None) -> DataFrame:
        """Read one committed batch, or return an empty DataFrame if `batch_id` is None."""
        return self.read_batches([] if batch_id is None else [batch_id]).drop("batch")

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches with their `batch` column, without listing other partitions."""
        reader = self._folder.spark.read.schema(f"{self._schema}, batch bigint")
        paths = [f"{self.path}/batch={batch_id}" for batch_id in batch_ids]
        df = reader.option("basePath", self.path).parquet(*paths)
        return df if paths else df.limit(0)

    def stream(self) -> DataFrame:
        """Read the table as a stream, including the `batch` column."""
        reader = self._folder.spark.readStream.schema(f"{self._schema}, batch bigint")
        return reader.parquet(self.path)

    def forget(self, before: int) -> None:
        """Delete this instance's batches older than `before`, keeping those from earlier runs."""
        for batch_id in [n for n in self._written_here if n < before]:
            self._written_here.pop(batch_id).remove()


class KeyedTable:
    """A merge-on-read table with one current row per key.

    Upserts write only the changed rows. Reads return the latest version of each key, or combine all
    versions with a custom merge function. Change batches are periodically compacted into a segment,
    with its key ranges stored as metadata. Compaction never rewrites older segments or evicts rows.
    Batches must arrive in ascending ID order.
    """

    def __init__(
        self,
        folder: Folder,
        schema: str,
        keys: Sequence[str],
        merge: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self._changes = BatchTable(folder / "changes", schema)
        self._segments = BatchTable(folder / "segments", schema)
        self._keys = list(keys)
        self._merge = merge or self._latest_versions
        self._compact_every = int(
            folder.spark.conf.get(COMPACTION_SETTING, _DEFAULT_COMPACTION_INTERVAL)
        )
        self._ranges_of = cache(self._segments.note)

    def next_batch(self) -> int:
        """Return the next batch ID, for writers that do not track their own."""
        return max(self._changes.batches(), default=-1) + 1

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert rows by key, compacting once enough change batches have accumulated."""
        self._changes.append(df, batch_id)
        uncompacted_ids = self._loose_batches(batch_id + 1)
        if len(uncompacted_ids) >= self._compact_every:
            changes_df = self._changes.read_batches(uncompacted_ids)
            merged_df = self._merge(changes_df).sortWithinPartitions(*self._keys)
            self._segments.append(
                merged_df, batch_id, note=_key_ranges(changes_df.select(*self._keys))
            )
            # Retain these changes until the next compaction, for batch replays and active readers.
            self._changes.forget(before=uncompacted_ids[0])

    def expire(self, key: str, below: int) -> None:
        """Delete this run's oldest segments while all their `key` values are less than `below`.

        The latest segment is always kept. Express `below` in days since the Unix epoch for dates,
        and in microseconds since the epoch for timestamps.
        """
        for segment_id in self._segments.batches()[:-1]:
            if self._overlaps(segment_id, {key: (below, float("inf"))}):
                return
            self._segments.forget(before=segment_id + 1)

    def stream(self) -> DataFrame:
        """Read the upserted rows as a change stream, including the `batch` column."""
        return self._changes.stream()

    def read(
        self, before: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the table, optionally limited to batch IDs less than `before`.

        `among` holds a subset of the key columns and filters rows with a semi join. Segments
        outside its key ranges are pruned, and the ranges are pushed down to the remaining scans.
        """
        segment_ids = self._segments.batches(before)
        uncompacted_ids = self._loose_batches(before)
        ranges = (
            _key_ranges(among)
            if among is not None and (segment_ids or uncompacted_ids)
            else {}
        )
        versions_df = self._changes.read_batches(uncompacted_ids)
        if overlapping_ids := [n for n in segment_ids if self._overlaps(n, ranges)]:
            versions_df = versions_df.unionByName(
                self._segments.read_batches(overlapping_ids)
            )
        for key, dtype in versions_df.dtypes:
            if key in ranges:
                low, high = (
                    _ORDINAL_CONVERTERS[dtype][1](F.lit(bound)) for bound in ranges[key]
                )
                versions_df = versions_df.where(F.col(key).between(low, high))
        if among is not None:
            versions_df = versions_df.join(among, among.columns, "left_semi")
        return self._merge(versions_df).select(*self._changes.columns)

    def _loose_batches(self, before: int | None) -> list[int]:
        last_compacted = self._segments.latest(before)
        return [
            n
            for n in self._changes.batches(before)
            if last_compacted is None or n > last_compacted
        ]

    def _overlaps(self, segment_id: int, ranges: dict) -> bool:
        stats = self._ranges_of(segment_id)
        return all(
            key in stats and stats[key][0] <= high and low <= stats[key][1]
            for key, (low, high) in ranges.items()
        )

    def _latest_versions(self, df: DataFrame) -> DataFrame:
        value_cols = [name for name in self._changes.columns if name not in self._keys]
        return df.groupBy(*self._keys).agg(
            *(F.max_by(c, "batch").alias(c) for c in value_cols)
        )


def _key_ranges(keys: DataFrame) -> dict[str, list[int]]:
    """Return `[min, max]` ordinals per integer, date or timestamp column with non-null values."""
    ordinals = {
        name: _ORDINAL_CONVERTERS[dtype][0](name)
        for name, dtype in keys.dtypes
        if dtype in _ORDINAL_CONVERTERS
    }
    agg_exprs = [
        F.array(F.min(col), F.max(col)).alias(name) for name, col in ordinals.items()
    ]
    ranges = keys.agg(*agg_exprs).first().asDict() if agg_exprs else {}
    return {name: bounds for name, bounds in ranges.items() if None not in bounds}
