"""App marketing analyses: event counts and install funnels per channel."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.predicates import all_not_null
from footfall.functions.time import DAY, period_end, add_duration
from footfall.operators.funnels import Funnel, funnel_counts
from footfall.operators.running import order_by_time, with_running_aggregate

GROUP_COLUMNS = ("window_end", "behavior", "channel")

# Maps each install funnel stage to the behavior that triggers it.
_FUNNEL_STEPS = {
    "viewed": "view",
    "downloaded": "download",
    "installed": "install",
    "uninstalled": "uninstall",
}


def is_promotion() -> Column:
    """Match events with non-null `behavior` and `channel`, excluding uninstalls."""
    return all_not_null("channel") & (F.col("behavior") != "uninstall")


def with_window_start(counts: DataFrame, window: timedelta) -> DataFrame:
    """Prepend a `window_start` column derived from `window_end`."""
    return counts.select(add_duration("window_end", -window).alias("window_start"), "*")


def count_by_channel(events: DataFrame, window: timedelta = DAY) -> DataFrame:
    """Count events per window, behavior and channel."""
    counts = (
        _assign_windows(events, "ts", window)
        .groupBy(*GROUP_COLUMNS)
        .agg(F.count("*").alias("cnt"))
    )
    return with_window_start(counts, window)


def count_by_arrival_time(events: DataFrame, window: timedelta = DAY) -> DataFrame:
    """Count events per arrival-time window; `other_day` counts those with `ts` in another window."""
    in_other_window = period_end("ts", window) != F.col("window_end")
    groups = _assign_windows(events, "arrived_at", window).groupBy(*GROUP_COLUMNS)
    counts = groups.agg(
        F.count("*").alias("cnt"), F.count_if(in_other_window).alias("other_day")
    )
    return with_window_start(counts, window)


def compute_running_counts(events: DataFrame, window: timedelta = DAY) -> DataFrame:
    """Compute each event's running count `cnt` within its window, behavior and channel."""
    windowed = _assign_windows(events, "ts", window).select("seq", "ts", *GROUP_COLUMNS)
    return with_running_aggregate(
        windowed,
        GROUP_COLUMNS,
        order_by_time().fitted(windowed, GROUP_COLUMNS),
        "cnt",
        F.sum,
        F.lit(1),
    )


def _assign_windows(events: DataFrame, time_col: str, window: timedelta) -> DataFrame:
    valid_events = events.where(is_promotion() & all_not_null(time_col))
    return valid_events.withColumn("window_end", period_end(time_col, window))


def compute_install_funnel(events: DataFrame) -> DataFrame:
    """Count users per channel at each ordered funnel stage: view, download, install, uninstall."""
    keys = ["channel", "user_id"]
    funnel = Funnel(events.where(all_not_null(*keys, "ts")), keys)
    stages = {}
    for stage, behavior in _FUNNEL_STEPS.items():
        funnel = stages[stage] = funnel.then(F.col("behavior") == behavior)
    return funnel_counts(stages, "channel")
