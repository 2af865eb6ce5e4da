"""Episode detection: an opening event sets a deadline, and a closing event by then cancels it.

Each episode's start depends on the previous episode's start, which no window function can express.
Instead, a candidate episode is computed for every timestamp within its time slice. Cancelled
candidates can be dropped, because they could only absorb timestamps that the same closing event
also cancels. The final episodes are a greedy, non-overlapping selection of the rest.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.time import ZERO, micros
from footfall.operators.chains import select_spaced_rows
from footfall.operators.joins import Lookup
from footfall.operators.sequences import assign_slices
from footfall.operators.skew import is_skewed
from footfall.storage import materialize

_HORIZONS_PER_SLICE = 4


def find_episodes(
    events: DataFrame,
    keys: Sequence[str],
    is_open: Column,
    is_close: Column,
    horizon: timedelta,
) -> DataFrame:
    """Return the episodes that were not cancelled, as `(*keys, first_ts, last_ts, events)`.

    An opening event starts an episode if none is active. Later opening events within `horizon`
    (inclusive) join it without extending the deadline. A closing event in that interval cancels it.
    """
    return select_episodes(
        materialize(find_episode_candidates(events, keys, is_open, is_close, horizon)),
        keys,
        horizon,
    )


def find_episode_candidates(
    events: DataFrame,
    keys: Sequence[str],
    is_open: Column,
    is_close: Column,
    horizon: timedelta,
) -> DataFrame:
    """Return the candidate episode starting at each timestamp, excluding cancelled ones."""
    if horizon <= ZERO:
        raise ValueError(f"an episode needs a positive horizon, not {horizon}")
    slice_window = Window.partitionBy(*keys, "slice").orderBy("start")
    until_current = slice_window.rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    until_deadline = slice_window.rangeBetween(
        Window.unboundedPreceding, micros(horizon)
    )
    later_opens = F.sum("opened").over(until_deadline) - F.sum("opened").over(
        until_current
    )
    later_closes = F.count_if("closed").over(until_deadline) - F.count_if(
        "closed"
    ).over(until_current)
    per_timestamp = _aggregate_by_timestamp(events, keys, is_open, is_close).withColumn(
        "start", F.unix_micros("ts")
    )
    return (
        assign_slices(
            per_timestamp,
            F.col("start"),
            micros(_HORIZONS_PER_SLICE * horizon),
            micros(horizon),
        )
        .withColumns(
            {
                "last_ts": F.max("ts").over(until_deadline),
                "events": F.col("opened") + later_opens,
                "cancelled": later_closes > 0,
            }
        )
        .where(F.col("own") & (F.col("opened") > 0) & ~F.col("cancelled"))
        .select(*keys, "start", "last_ts", "events")
    )


def select_episodes(
    candidates: DataFrame, keys: Sequence[str], horizon: timedelta
) -> DataFrame:
    """Select non-overlapping episodes. Materialize `candidates` first, as it is read repeatedly."""
    return select_spaced_rows(candidates, keys, micros(horizon)).select(
        *keys, F.timestamp_micros("start").alias("first_ts"), "last_ts", "events"
    )


def _aggregate_by_timestamp(
    events: DataFrame, keys: Sequence[str], is_open: Column, is_close: Column
) -> DataFrame:
    """Per key and timestamp, flag any closing event and count opening events after the last one."""
    flagged = events.where(is_open | is_close).select(
        *keys, "ts", "seq", is_close.alias("closes")
    )
    group_cols = [*keys, "ts"]
    last_close = F.max(F.when(F.col("closes"), F.col("seq")))
    if is_skewed(flagged, group_cols):
        last_closes = (
            flagged.where("closes")
            .groupBy(*group_cols)
            .agg(last_close.alias("last_close"))
        )
        with_last_close = Lookup.of(last_closes).join_to(flagged, group_cols, "left")
    else:
        with_last_close = flagged.withColumn(
            "last_close", last_close.over(Window.partitionBy(*group_cols))
        )
    after_last_close = F.col("last_close").isNull() | (
        F.col("seq") > F.col("last_close")
    )
    return with_last_close.groupBy(*group_cols).agg(
        F.count_if(after_last_close & ~F.col("closes")).alias("opened"),
        F.bool_or("closes").alias("closed"),
    )
