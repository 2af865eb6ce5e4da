"""Data quality reports for input feeds: rejected lines and out-of-order events."""

from collections.abc import Collection, Mapping
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.predicates import all_not_null
from footfall.functions.time import (
    SECOND,
    calendar_date,
    elapsed_micros,
    micros,
    micros_to_seconds,
)
from footfall.operators.running import order_by_arrival, with_running_aggregate
from footfall.sources.formats import LineFormat


def get_rejected_lines(feeds: Mapping[str, tuple[DataFrame, LineFormat]]) -> DataFrame:
    """Return the rejected lines from each feed, as `(feed, seq, line, reason)`."""
    rejects = [
        line_format.rejects(lines).select(F.lit(name).alias("feed"), "*")
        for name, (lines, line_format) in feeds.items()
    ]
    return reduce(DataFrame.union, rejects)


def summarize_lateness(
    feeds: Mapping[str, tuple[DataFrame, timedelta]], redelivering: Collection[str] = ()
) -> DataFrame:
    """Summarize event lag against the allowed delay, per feed and UTC day.

    Lag is how far a row trails the maximum event time that arrived with or before it. Duplicate
    records in `redelivering` feeds are pre-aggregated so that they cannot skew a single task.
    """

    def prepare_feed(name: str, events: DataFrame, delay: timedelta) -> DataFrame:
        rows = events.where(all_not_null("ts")).select(
            "seq", "ts", F.lit(1).alias("copies")
        )
        if name in redelivering:
            rows = rows.groupBy("seq", "ts").agg(F.sum("copies").alias("copies"))
        return rows.withColumns(
            {"feed": F.lit(name), "delay_s": F.lit(delay // SECOND)}
        )

    records = reduce(
        DataFrame.union, [prepare_feed(name, *feed) for name, feed in feeds.items()]
    )
    lag = elapsed_micros("ts", "newest")

    def count_late_events(threshold: Column) -> Column:
        return F.sum(F.when(lag > threshold, F.col("copies")).otherwise(0))

    return (
        with_running_aggregate(
            records, ["feed"], order_by_arrival(), "newest", F.max, F.col("ts")
        )
        .groupBy("feed", calendar_date("ts").alias("event_date"), "delay_s")
        .agg(
            F.sum("copies").alias("events"),
            count_late_events(F.lit(0)).alias("out_of_order"),
            count_late_events(F.col("delay_s").cast("bigint") * micros(SECOND)).alias(
                "beyond_delay"
            ),
            micros_to_seconds(F.max(lag)).alias("max_lag_s"),
        )
    )
