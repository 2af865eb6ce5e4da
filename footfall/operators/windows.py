"""Aggregations over sliding event-time windows.

Windows are `[window_end - size, window_end)` and end at every multiple of the slide since the epoch.
Copying each event into all of its windows would multiply the data by `size / slide`, which is
17,280 for a one-day window with a five-second slide. Events are instead pre-aggregated into
*panes*, each one slide long.

A pane contributes to an *interval* of windows: those whose ends lie in `[since, until)`, in epoch
microseconds. A sweep line over the interval boundaries computes each key's totals, also as
intervals, which are only exploded into individual windows in the final step.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.predicates import all_not_null
from footfall.functions.time import ZERO, floor_to, micros, period_start
from footfall.operators.joins import Lookup
from footfall.operators.skew import get_group_limit, estimate_tasks

# Bounds, in epoch microseconds, that include every possible window end.
ALL_TIME = (-(1 << 62), 1 << 62)

_MIN_SLIDES_PER_BLOCK = 512
_WINDOWS_PER_COLLECT_BLOCK = 2
_SLIDES_PER_CHUNK = 4


@dataclass(frozen=True)
class SlidingWindows:
    """Specification of sliding windows of length `size` that advance by `slide`."""

    size: timedelta
    slide: timedelta

    def __post_init__(self):
        if not ZERO < self.slide <= self.size or self.size % self.slide:
            raise ValueError(
                f"a window of {self.size} is no multiple of the slide {self.slide}"
            )

    def pane(self) -> Column:
        """Truncate `ts` to the start of its pane."""
        return period_start("ts", self.slide).alias("ts")

    def stretch(self, offset: timedelta = ZERO) -> dict[str, Column]:
        """Return the interval columns `since` and `until` for the windows containing `ts + offset`."""
        slide = micros(self.slide)
        since = floor_to(F.unix_micros("ts") + micros(offset), slide) + slide
        return {"since": since, "until": since + micros(self.size)}


def pane_counts(
    events: DataFrame, keys: Sequence[str], windows: SlidingWindows
) -> DataFrame:
    """Count events per key and pane, as `(*keys, ts, cnt)`."""
    return events.groupBy(*keys, windows.pane()).agg(F.count("*").alias("cnt"))


def sum_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    windows: SlidingWindows,
    sum_cols: Sequence[str] = ("cnt",),
) -> DataFrame:
    """Sum overlapping intervals, each at most one window long, into disjoint intervals.

    Time is partitioned into independent blocks: an interval that crosses into a block is added again
    at the block's start. A task therefore sorts only a key's panes in one block, never its raw events.
    `changed` indicates whether the first of `sum_cols` differs from the previous window.
    """
    block_size = max(
        micros(windows.size), _MIN_SLIDES_PER_BLOCK * micros(windows.slide)
    )

    def make_boundary(position: Column, sign: int, change: int) -> Column:
        deltas = [(F.col(name) * sign).alias(name) for name in sum_cols]
        return F.struct(
            position.alias("since"),
            (F.col(sum_cols[0]) * change).alias("change"),
            *deltas,
        )

    last_block = floor_to(F.col("until"), block_size)
    start = make_boundary(F.col("since"), 1, change=1)
    end = make_boundary(F.col("until"), -1, change=-1)
    carryover = make_boundary(
        F.when(F.col("since") < last_block, last_block), 1, change=0
    )
    boundaries = (
        intervals.select(*keys, F.inline(F.array(start, carryover, end)))
        .where(all_not_null("since"))
        .withColumn("block", floor_to(F.col("since"), block_size))
    )
    block_window = Window.partitionBy(*keys, "block").orderBy("since")
    cumulative_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals = boundaries.select(
        *keys,
        "since",
        F.coalesce(
            F.lead("since").over(block_window), F.col("block") + block_size
        ).alias("until"),
        *[F.sum(name).over(cumulative_window).alias(name) for name in sum_cols],
        (F.sum("change").over(block_window.rangeBetween(0, 0)) != 0).alias("changed"),
    )
    # When boundaries share a window end, only the last has the full total and a non-empty interval.
    return totals.where(F.col("since") < F.col("until"))


def sum_pane_intervals(
    panes: DataFrame,
    keys: Sequence[str],
    windows: SlidingWindows,
    sum_cols: Sequence[str],
    subintervals: Sequence[Column],
    num_partitions: int,
) -> DataFrame:
    """Apply `sum_intervals` to each pane's `subintervals`, using `num_partitions` partitions.

    A pane's interval begins at `since`. The subintervals and the result have `since`, `until` and
    the `sum_cols`. Each pane is shuffled as a single row to the one or two blocks it overlaps, and is
    only expanded into subintervals and their boundaries after the shuffle.
    """
    block_size = max(
        micros(windows.size), _MIN_SLIDES_PER_BLOCK * micros(windows.slide)
    )
    since = F.col("since")
    block_start = F.col("start")
    block_end = F.col("start") + block_size
    last_window_end = since + micros(windows.size - windows.slide)
    block_starts = F.sequence(
        floor_to(since, block_size), last_window_end, F.lit(block_size).cast("bigint")
    )
    intervals = (
        panes.withColumn("start", F.explode(block_starts))
        .repartition(num_partitions, *keys, "start")
        .select(*keys, "start", F.inline(F.array(*subintervals)))
        .withColumns(
            {
                "since": F.greatest(since, block_start),
                "until": F.least("until", block_end),
            }
        )
        .where(since < F.col("until"))
    )
    totals = sum_intervals(intervals, [*keys, "start"], windows, sum_cols)
    return totals.where(since < block_end).drop("start", "changed")


def find_hot_keys(
    events: DataFrame, keys: Sequence[str], windows: SlidingWindows, weight: Column
) -> Lookup:
    """Find skewed keys whose collected windows in a single block would be too large for one task.

    Each event counts as `weight` rows, and `copies` is the total row count across a key's windows.
    """
    block = period_start("ts", _WINDOWS_PER_COLLECT_BLOCK * windows.size)
    copies = (F.sum(weight) * (windows.size // windows.slide)).alias("copies")
    blocks_by_key = events.groupBy(*keys, block).agg(copies).groupBy(*keys)
    key_sizes = blocks_by_key.agg(
        F.max("copies").alias("peak"), F.sum("copies").alias("copies")
    )
    return Lookup.of(
        key_sizes.where(F.col("peak") > get_group_limit(events)).drop("peak")
    )


def collect_window_values(
    panes: DataFrame,
    keys: Sequence[str],
    windows: SlidingWindows,
    value_col: str,
    hot_keys: Lookup,
    end_range: tuple[int, int] = ALL_TIME,
) -> DataFrame:
    """Collect each key's pane values into a time-ordered array per window.

    Returns `(*keys, since, until, value_col)`, restricted to `end_range` by `clip_intervals`.
    Windows of `hot_keys` are collected in small chunks, with parallelism scaled to their data volume.
    """
    if not hot_keys.count:
        return _collect_by_block(panes, keys, windows, value_col, end_range)
    regular_panes, hot_panes = (
        hot_keys.join_to(panes, keys, how) for how in ("left_anti", "left_semi")
    )
    selectivity = min(
        1, (end_range[1] - end_range[0] + micros(windows.slide)) / micros(windows.size)
    )
    num_partitions = max(
        int(panes.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        estimate_tasks(
            panes, hot_keys.table.agg(F.sum("copies")).first()[0] * selectivity
        ),
    )
    intervals = clip_intervals(
        hot_panes.withColumns(windows.stretch()), windows, *end_range
    )
    hot_values = _collect_by_chunk(intervals, keys, windows, value_col, num_partitions)
    return _collect_by_block(
        regular_panes, keys, windows, value_col, end_range
    ).unionByName(hot_values)


def _collect_by_chunk(
    intervals: DataFrame,
    keys: Sequence[str],
    windows: SlidingWindows,
    value_col: str,
    num_partitions: int,
) -> DataFrame:
    """Collect window values, replicating each pane once per chunk of consecutive windows it overlaps."""
    slide = F.lit(micros(windows.slide)).cast("bigint")
    chunk_size = _SLIDES_PER_CHUNK * micros(windows.slide)
    first_chunk = floor_to(F.col("since"), chunk_size)
    step = F.lit(chunk_size).cast("bigint")
    chunks = (
        intervals.withColumn(
            "piece", F.explode(F.sequence(first_chunk, F.col("until") - slide, step))
        )
        # Repartitioning first also prevents map-side aggregation from collecting all copies of a pane.
        .repartition(num_partitions, *keys, "piece")
        .groupBy(*keys, "piece")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("ts", "since", "until", value_col))
            ).alias("held")
        )
    )

    def in_window(end: Column) -> Callable[[Column], Column]:
        return lambda pane: (pane["since"] <= end) & (end < pane["until"])

    window_ends = F.sequence("piece", F.col("piece") + step - slide, slide)
    non_empty_ends = F.filter(window_ends, lambda end: F.exists("held", in_window(end)))
    return chunks.withColumn("since", F.explode(non_empty_ends)).select(
        *keys,
        "since",
        (F.col("since") + slide).alias("until"),
        F.filter("held", in_window(F.col("since")))[value_col].alias(value_col),
    )


def _collect_by_block(
    panes: DataFrame,
    keys: Sequence[str],
    windows: SlidingWindows,
    value_col: str,
    end_range: tuple[int, int],
) -> DataFrame:
    """Collect values block by block, as in `sum_intervals`, so arrays are only built after the shuffle."""
    window_size = micros(windows.size)
    block_size = _WINDOWS_PER_COLLECT_BLOCK * window_size

    def boundary(block: Column, position_col: str, value: Column) -> Column:
        return F.struct(
            block.alias("block"),
            F.col(position_col).alias("at"),
            value.alias(value_col),
        )

    first_block, last_block = (
        floor_to(F.col(name), block_size) for name in ("since", "until")
    )
    start = boundary(first_block, "since", F.col(value_col))
    end = boundary(last_block, "until", F.lit(None))
    carryover = boundary(
        F.when(first_block < last_block, last_block), "since", F.col(value_col)
    )
    boundaries = (
        panes.withColumns(windows.stretch())
        .select(*keys, F.inline(F.array(start, carryover, end)))
        .where(F.col("block") + block_size > end_range[0])
        .withColumn("since", F.greatest("at", "block"))
        .where(F.col("since") <= end_range[1])
    )
    block_window = Window.partitionBy(*keys, "block").orderBy("at")
    collected = boundaries.select(
        *keys,
        "since",
        F.coalesce(
            F.lead("since").over(block_window), F.col("block") + block_size
        ).alias("until"),
        F.collect_list(value_col)
        .over(block_window.rangeBetween(1 - window_size, 0))
        .alias(value_col),
    )
    return clip_intervals(collected.where(F.size(value_col) > 0), windows, *end_range)


def interval_counts(
    panes: DataFrame, keys: Sequence[str], windows: SlidingWindows
) -> DataFrame:
    """Sum pane counts into `(*keys, since, until, cnt)` intervals, keeping only positive counts."""
    totals = sum_intervals(panes.withColumns(windows.stretch()), keys, windows)
    return totals.where(F.col("cnt") > 0).drop("changed")


def clip_intervals(
    intervals: DataFrame, windows: SlidingWindows, start_us: int, end_us: int
) -> DataFrame:
    """Clip intervals to the windows ending in `(start_us, end_us]`, in epoch microseconds."""
    slide = micros(windows.slide)
    min_since, max_until = (
        (bound // slide + 1) * slide for bound in (start_us, end_us)
    )
    return intervals.withColumns(
        {
            "since": F.greatest("since", F.lit(min_since)),
            "until": F.least("until", F.lit(max_until)),
        }
    ).where(F.col("since") < F.col("until"))


def explode_windows(intervals: DataFrame, windows: SlidingWindows) -> DataFrame:
    """Explode each interval into one row per `window_end`."""
    slide = F.lit(micros(windows.slide)).cast("bigint")
    window_ends = F.explode(F.sequence("since", F.col("until") - slide, slide))
    other_cols = [name for name in intervals.columns if name not in ("since", "until")]
    exploded = intervals.select(window_ends.alias("window_end"), *other_cols)
    return exploded.withColumn("window_end", F.timestamp_micros("window_end"))


def sliding_counts(
    events: DataFrame, keys: Sequence[str], windows: SlidingWindows
) -> DataFrame:
    """Count events per key and non-empty window, as `(window_end, *keys, cnt)`."""
    return explode_windows(
        interval_counts(pane_counts(events, keys, windows), keys, windows), windows
    )


def sliding_count_changes(
    events: DataFrame, keys: Sequence[str], windows: SlidingWindows
) -> DataFrame:
    """Return only the windows whose count differs from the previous window, including drops to zero."""
    panes = pane_counts(events, keys, windows).withColumns(windows.stretch())
    changes = sum_intervals(panes, keys, windows).where("changed")
    return changes.select(*keys, F.timestamp_micros("since").alias("window_end"), "cnt")


def sliding_distinct(
    events: DataFrame, keys: Sequence[str], value_col: str, windows: SlidingWindows
) -> DataFrame:
    """Compute the exact distinct count of a column's non-null values, as `(window_end, *keys, cnt)`.

    Each pane of a value counts only toward windows not covered by that value's previous pane.
    Values are deduplicated per pane first, so a frequent value adds only one row per pane to the sort.
    """
    panes = (
        events.where(all_not_null(value_col))
        .select(*keys, value_col, windows.pane())
        .distinct()
    )
    prev_until = F.lag("until").over(Window.partitionBy(*keys, value_col).orderBy("ts"))
    intervals = (
        panes.withColumns(windows.stretch())
        .withColumn("since", F.greatest("since", prev_until))
        .groupBy(*keys, "since", "until")
        .agg(F.count("*").alias("cnt"))
    )
    totals = (
        sum_intervals(intervals, keys, windows).where(F.col("cnt") > 0).drop("changed")
    )
    return explode_windows(totals, windows)


def sliding_aggregate(
    events: DataFrame,
    keys: Sequence[str],
    windows: SlidingWindows,
    aggregates: Mapping[str, tuple[Column, Callable[[str], Column]]],
) -> DataFrame:
    """Compute mergeable aggregates per key and window, as `(window_end, *keys, *aggregates)`.

    Each aggregate is a pair of a per-pane expression and a function that merges the partial results,
    for example `{"events": (F.count("*"), F.sum), "first_ts": (F.min("ts"), F.min)}`.
    """
    panes = events.withColumns(windows.stretch()).groupBy(*keys, "since", "until")
    partial_aggs = panes.agg(
        *[pane_expr.alias(name) for name, (pane_expr, _) in aggregates.items()]
    )
    merge_exprs = [
        merge_fn(name).alias(name) for name, (_, merge_fn) in aggregates.items()
    ]
    return (
        explode_windows(partial_aggs, windows)
        .groupBy("window_end", *keys)
        .agg(*merge_exprs)
    )
