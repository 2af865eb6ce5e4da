"""Streaming counts of typed marketing events by behavior and channel, excluding uninstalls.

With `wall_clock`, windows use processing time instead of event time. Each window's state is only
one count per behavior and channel, so it is never evicted and late events are always counted.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.analyses import marketing
from footfall.analyses.marketing import GROUP_COLUMNS
from footfall.functions.time import DAY
from footfall.operators.ranges import explode_range
from footfall.streaming.job import Job

_COUNTS_SCHEMA = "window_start timestamp, window_end timestamp, behavior string, channel string, cnt bigint"


def channel_counts(
    source: DataFrame,
    output: str,
    checkpoint: str,
    *,
    window: timedelta = DAY,
    wall_clock: bool = False,
) -> Job:
    """Upsert each micro-batch's updated totals into `totals`."""
    job = Job(source.sparkSession, output, checkpoint)
    totals_table = job.keyed_table("totals", _COUNTS_SCHEMA, GROUP_COLUMNS)
    totals_df = _totals(source, window, wall_clock)
    job.for_each_batch("totals", totals_df, totals_table.upsert, mode="update")
    return job


def channel_running_counts(
    source: DataFrame,
    output: str,
    checkpoint: str,
    *,
    window: timedelta = DAY,
    wall_clock: bool = False,
) -> Job:
    """Append one row per event to `counts`, with the running count for its group.

    Rows are generated by exploding the range between a group's old and new totals, which avoids
    shuffling a high-volume channel's events to one partition to number them.
    """
    job = Job(source.sparkSession, output, checkpoint)
    totals_table = job.keyed_table("totals", _COUNTS_SCHEMA, GROUP_COLUMNS)
    counts_table = job.table("counts", _COUNTS_SCHEMA)

    def write_batch(updates_df: DataFrame, batch_id: int) -> None:
        windows_df = updates_df.select("window_end").distinct()
        old_df = totals_table.read(before=batch_id, among=windows_df).select(
            *GROUP_COLUMNS, F.col("cnt").alias("old")
        )
        joined_df = updates_df.withColumnRenamed("cnt", "new").join(
            old_df, list(GROUP_COLUMNS), "left"
        )
        range_start = F.coalesce("old", F.lit(0)) + 1
        counts_table.append(
            explode_range(joined_df, "cnt", range_start, F.col("new")), batch_id
        )
        totals_table.upsert(updates_df, batch_id)

    totals_df = _totals(source, window, wall_clock)
    job.for_each_batch("counts", totals_df, write_batch, mode="update")
    return job


def _totals(source: DataFrame, window: timedelta, wall_clock: bool) -> DataFrame:
    events_df = source.withColumn("ts", F.current_timestamp()) if wall_clock else source
    return marketing.count_by_channel(events_df, window)
