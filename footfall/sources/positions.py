"""Assign sequence numbers to feed lines that arrive without a `seq`.

These lines have a null `seq` and an `origin`: a struct that identifies their file split or topic
partition and sorts in feed order. A single task reads each origin in order, so its lines get
consecutive row IDs. Once the IDs are materialized, a per-origin offset converts them to sequence
numbers without shuffling the lines.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.operators.joins import Lookup
from footfall.storage import materialize

ORIGIN = "origin"

# `monotonically_increasing_id` stores the partition ID above this many low-order bits.
_ROW_BITS = 33


def file_origin(oldest_first: bool) -> Column:
    """Return a struct identifying a row's file split.

    Files sort by path, or by modification time and then path if `oldest_first` is set.
    """
    mtime_cols = ["_metadata.file_modification_time"] if oldest_first else []
    return F.struct(*mtime_cols, "_metadata.file_path", "_metadata.file_block_start")


def lines_without_positions(df: DataFrame, line: Column, origin: Column) -> DataFrame:
    """Select `(seq, line, origin)` with a null `seq`."""
    seq = F.lit(None).cast("bigint")
    return df.select(seq.alias("seq"), line.alias("line"), origin.alias(ORIGIN))


def with_row_ids(lines_df: DataFrame) -> DataFrame:
    """Set `seq` to row IDs that are consecutive per origin, but only stable once materialized."""
    return lines_df.withColumn("seq", F.monotonically_increasing_id())


def with_positions(
    materialized_df: DataFrame, last_seq: int = 0, line_count: Column | None = None
) -> DataFrame:
    """Convert materialized row IDs to contiguous sequence numbers starting at `last_seq + 1`.

    A row may represent `line_count` lines from its origin, in which case it holds their minimum ID.
    """
    group_key = F.struct(ORIGIN, F.shiftright("seq", _ROW_BITS).alias("task"))
    keyed_df = materialized_df.withColumn(ORIGIN, group_key)
    group_size = F.sum(F.lit(1) if line_count is None else line_count).alias("size")
    groups_df = keyed_df.groupBy(ORIGIN).agg(F.min("seq").alias("first"), group_size)
    start_seq = (
        last_seq + 1 + F.sum("size").over(Window.orderBy(ORIGIN)) - F.col("size")
    )
    offsets = Lookup.of(
        groups_df.select(ORIGIN, (start_seq - F.col("first")).alias("_shift"))
    )
    numbered_df = offsets.join_to(keyed_df, [ORIGIN]).withColumn(
        "seq", F.col("seq") + F.col("_shift")
    )
    return numbered_df.drop(ORIGIN, "_shift")


def numbered(lines_df: DataFrame) -> DataFrame:
    """Materialize an entire feed of unnumbered lines and assign sequence numbers from 1."""
    return with_positions(materialize(with_row_ids(lines_df)))
