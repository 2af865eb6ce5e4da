"""Sessionization of each key's events by inactivity gap.

Events in a time bucket no wider than the gap always share a session. Sessions are therefore
computed over buckets, of which a key has at most 48 per day for a 30-minute gap, regardless of its
event count.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.time import elapsed_micros, micros, period_start


def session_bucket(gap: timedelta) -> Column:
    """Return the start of an event's time bucket, aliased as `cell`."""
    return period_start("ts", gap).alias("cell")


def aggregate_session_buckets(
    events: DataFrame, keys: Sequence[str], gap: timedelta, *aggregates: Column
) -> DataFrame:
    """Aggregate events into `(*keys, cell, start_ts, end_ts, *aggregates, session_no)`.

    Sessions are numbered from 1 per key. Only inactivity longer than `gap` starts a new session.
    """
    buckets = events.groupBy(*keys, session_bucket(gap)).agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), *aggregates
    )
    key_window = Window.partitionBy(*keys).orderBy("cell")
    is_same_session = elapsed_micros(
        F.lag("end_ts").over(key_window), "start_ts"
    ) <= micros(gap)
    flagged = buckets.withColumn("starts", F.when(is_same_session, 0).otherwise(1))
    return flagged.withColumn("session_no", F.sum("starts").over(key_window)).drop(
        "starts"
    )
