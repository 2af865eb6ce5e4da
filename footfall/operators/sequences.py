"""Time-bounded pattern matching over each key's events.

Events are ordered by `ts`, then `seq`. Patterns have a bounded lookahead, so time is split into
slices that are matched independently, each with a copy of the events in its lookahead. This takes
one shuffle, and a task sorts only one slice of a hot key. If a single slice is still skewed,
matching falls back to running aggregates, which can split events with the same timestamp.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.time import MINUTE, elapsed_micros, floor_to, micros
from footfall.operators.running import (
    order_by_time,
    order_by_time_desc,
    with_running_aggregate,
)
from footfall.operators.skew import get_group_limit

_MIN_SLICE_WIDTH = MINUTE


def assign_slices(
    df: DataFrame, position: Column, width: int, lookahead: int
) -> DataFrame:
    """Assign each row a `slice` by position, copying it to the previous slice if within `lookahead`.

    `own` is false for the copies. `lookahead` must not exceed `width`.
    """
    own_slice = floor_to(position, width)
    overlap_slice = floor_to(position - lookahead, width)
    slices = F.array(
        F.struct(own_slice.alias("slice"), F.lit(True).alias("own")),
        F.struct(
            F.when(overlap_slice < own_slice, overlap_slice).alias("slice"),
            F.lit(False).alias("own"),
        ),
    )
    return df.select("*", F.inline(slices)).where(F.col("slice").isNotNull())


def match_consecutive(
    events: DataFrame,
    keys: Sequence[str],
    condition: Column,
    length: int,
    within: timedelta,
) -> DataFrame:
    """Find `length` consecutive events that all satisfy `condition` and span less than `within`.

    Any non-matching event for the key breaks a run, and matches may overlap. Returns
    `(first_seq, *keys, first_ts, last_ts)`.
    """
    if length < 1:
        raise ValueError(f"a run has at least one event, not {length}")
    flagged = events.select(*keys, "ts", "seq", condition.alias("hit"))
    order = order_by_time(max(within, _MIN_SLICE_WIDTH)).fitted(flagged, keys)
    if order.cuts_ties:
        numbered = with_running_aggregate(
            flagged, keys, order, "number", F.sum, F.lit(1)
        )
        sliced = assign_slices(
            numbered, F.col("number"), max(length, get_group_limit(events)), length - 1
        )
    else:
        sliced = assign_slices(flagged, order.position, order.widths[0], micros(within))

    slice_window = Window.partitionBy(*keys, "slice").orderBy("ts", "seq")
    runs = sliced.withColumns(
        {
            "hits": F.count_if("hit").over(slice_window.rowsBetween(0, length - 1)),
            "last_ts": F.lead("ts", length - 1).over(slice_window),
        }
    )
    is_match = (F.col("hits") == length) & (
        elapsed_micros("ts", "last_ts") < micros(within)
    )
    return runs.where(F.col("own") & is_match).select(
        F.col("seq").alias("first_seq"), *keys, F.col("ts").alias("first_ts"), "last_ts"
    )


def match_followed_by(
    events: DataFrame,
    keys: Sequence[str],
    trigger: Column,
    follow_up: Column,
    within: timedelta,
    columns: Sequence[str] = (),
) -> DataFrame:
    """Match each `trigger` event to the key's next `follow_up` event, if less than `within` later.

    Other events may occur in between, and one follow-up may match several triggers. Returns
    `(*keys, ts, seq, answer)` with one row per trigger. `answer` holds the follow-up's `ts`, `seq`
    and `columns`, and is null if the match timed out.
    """
    candidates = events.where(trigger | follow_up).select(
        *keys,
        "ts",
        "seq",
        trigger.alias("asks"),
        F.when(follow_up, F.struct("ts", "seq", *columns)).alias("answer"),
    )
    order = order_by_time_desc(max(within, _MIN_SLICE_WIDTH)).fitted(candidates, keys)
    if order.cuts_ties:
        matched = with_running_aggregate(
            candidates, keys, order, "answer", F.min, F.col("answer"), inclusive=False
        )
    else:
        lookahead_window = Window.partitionBy(*keys, "slice").orderBy(
            F.desc("ts"), F.desc("seq")
        )
        lookahead_window = lookahead_window.rowsBetween(Window.unboundedPreceding, -1)
        matched = (
            assign_slices(
                candidates, F.unix_micros("ts"), order.widths[0], micros(within)
            )
            .where(F.col("own") | F.col("answer").isNotNull())
            .withColumn(
                "answer", F.last("answer", ignorenulls=True).over(lookahead_window)
            )
            .where("own")
        )
    valid_follow_up = F.when(
        elapsed_micros("ts", "answer.ts") < micros(within), F.col("answer")
    )
    return matched.where("asks").select(
        *keys, "ts", "seq", valid_follow_up.alias("answer")
    )
