"""Item popularity analyses: view counts and top-N rankings over a one-hour sliding window."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.analyses.ads import CLICK_CAP
from footfall.functions.predicates import all_not_null, is_view
from footfall.functions.time import (
    HOUR,
    MINUTE,
    SECOND,
    calendar_date,
    clock_text,
    micros,
    period_end,
)
from footfall.operators.capping import DailyCap
from footfall.operators.changelogs import ranking_history
from footfall.operators.joins import Lookup
from footfall.operators.ranking import (
    LeaderboardLabels,
    format_leaderboards,
    top_per_window,
)
from footfall.operators.skew import get_group_limit, estimate_shuffle_tasks
from footfall.operators.watermarks import Watermark
from footfall.operators.windows import (
    SlidingWindows,
    interval_counts,
    explode_windows,
    pane_counts,
    sliding_aggregate,
    sliding_counts,
    sliding_distinct,
    sum_intervals,
    sum_pane_intervals,
)

SLIDING_HOUR = SlidingWindows(HOUR, 5 * MINUTE)
TOP_N = 5
BEHAVIOR_DELAY = 3 * SECOND

# Item leaderboard labels: window end time, item ID and item popularity.
ITEM_LABELS = LeaderboardLabels("窗口结束时间", "商品ID", "商品热度")

# Number of intermediate groups that merge per-partition sketches before the final merge.
_SKETCH_MERGE_GROUPS = 512

# Maximum number of salt buckets for the views of a single item and pane.
_NUM_SALTS = 64


def filter_item_views(behavior: DataFrame) -> DataFrame:
    """Return view events with non-null `item_id` and `ts`."""
    return behavior.where(is_view() & all_not_null("item_id", "ts"))


def count_item_views(
    behavior: DataFrame, windows: SlidingWindows = SLIDING_HOUR
) -> DataFrame:
    """Count each item's views per window, as `(window_end, item_id, cnt)`."""
    return sliding_counts(filter_item_views(behavior), ["item_id"], windows)


def rank_top_items(
    behavior: DataFrame, windows: SlidingWindows = SLIDING_HOUR, top: int = TOP_N
) -> DataFrame:
    """Rank the most viewed items per window, as `(window_end, item_id, cnt, rank)`."""
    return _rank_items_by_group(filter_item_views(behavior), [], windows, top)


def rank_top_items_by_category(
    behavior: DataFrame, windows: SlidingWindows = SLIDING_HOUR, top: int = TOP_N
) -> DataFrame:
    """Rank items per category. A recategorized item ranks in each category by its views there."""
    views = filter_item_views(behavior).where(all_not_null("category_id"))
    ranking = _rank_items_by_group(views, ["category_id"], windows, top)
    return ranking.select("window_end", "category_id", "rank", "item_id", "cnt")


def _rank_items_by_group(
    views: DataFrame, group_cols: list[str], windows: SlidingWindows, top: int
) -> DataFrame:
    keys = [*group_cols, "item_id"]
    intervals = interval_counts(pane_counts(views, keys, windows), keys, windows)
    return top_per_window(intervals, "item_id", windows, top, group_cols)


def format_item_leaderboards(
    ranking: DataFrame, labels: LeaderboardLabels = ITEM_LABELS, zone: str = "UTC"
) -> DataFrame:
    """Format each window's leaderboard as text, headed by the window end in time zone `zone`."""
    return format_leaderboards(
        ranking, "item_id", labels, clock_text("window_end", zone)
    )


def exclude_blacklisted_users(
    behavior: DataFrame, clicks: DataFrame, cap: DailyCap = CLICK_CAP
) -> DataFrame:
    """Drop all of a user's events on days when they exceeded the click cap for any ad."""
    blacklist = Lookup.of(
        cap.totals(clicks).where("over").select("user_id", "day").distinct()
    )
    events_with_day = behavior.withColumn("day", calendar_date("ts", cap.utc_offset))
    return blacklist.join_to(events_with_day, ["user_id", "day"], "left_anti").select(
        *behavior.columns
    )


def find_top_item_streaks(
    ranking: DataFrame, windows: SlidingWindows = SLIDING_HOUR
) -> DataFrame:
    """Summarize each streak of consecutive windows in which an item ranked in the top N.

    Skew is bounded because even a popular item has at most one row per window.
    """
    row_num = F.row_number().over(Window.partitionBy("item_id").orderBy("window_end"))
    # Gaps and islands: window_end - row_num * slide is constant within a streak.
    streak_id = F.unix_micros("window_end") - row_num.cast("bigint") * micros(
        windows.slide
    )
    return (
        ranking.withColumn("streak", streak_id)
        .groupBy("item_id", "streak")
        .agg(
            F.min("window_end").alias("first_end"),
            F.max("window_end").alias("last_end"),
            F.count("*").alias("n_windows"),
            F.min("rank").alias("best_rank"),
            F.max("cnt").alias("peak_cnt"),
        )
        .drop("streak")
    )


def rank_trending_items(
    behavior: DataFrame, windows: SlidingWindows = SLIDING_HOUR, top: int = TOP_N
) -> DataFrame:
    """Rank items by their `gain` in views over the window that ended one window length earlier.

    Each pane contributes to `cnt` in its own windows and to `prev_cnt` one window length later,
    so both are computed in a single pass without a join.
    """
    current_interval = _build_interval_struct(
        **windows.stretch(), cnt=F.col("cnt"), prev_cnt=F.lit(0)
    )
    shifted_interval = _build_interval_struct(
        **windows.stretch(windows.size), cnt=F.lit(0), prev_cnt=F.col("cnt")
    )
    panes = pane_counts(filter_item_views(behavior), ["item_id"], windows)
    intervals = panes.select(
        "item_id", F.inline(F.array(current_interval, shifted_interval))
    )
    gains = (
        sum_intervals(intervals, ["item_id"], windows, ["cnt", "prev_cnt"])
        .withColumn("gain", F.col("cnt") - F.col("prev_cnt"))
        .where(F.col("gain") > 0)
    )
    ranking = top_per_window(gains, "item_id", windows, top, by="gain")
    return ranking.select("window_end", "rank", "item_id", "cnt", "prev_cnt", "gain")


def count_on_time_views(
    behavior: DataFrame,
    windows: SlidingWindows = SLIDING_HOUR,
    delay: timedelta = BEHAVIOR_DELAY,
) -> DataFrame:
    """Split view counts into on-time (`cnt`) and late (`dropped`) using a simulated watermark.

    A row's watermark is the maximum event time among earlier arrivals minus `delay`. A view is
    dropped from any window that ends at or before its watermark.
    """
    records = behavior.where(all_not_null("ts"))
    watermark = Watermark.over(records, windows, delay)
    views = records.where(is_view() & all_not_null("item_id")).select(
        "item_id", "seq", "ts"
    )
    # Repartition before aggregating: Spark sizes partitions by bytes, which would give each task
    # too many of these narrow rows. Salting only takes effect when a pane is heavily skewed.
    num_partitions = estimate_shuffle_tasks(views, 2 * watermark.count)
    num_salts = min(_NUM_SALTS, 1 + watermark.busiest // get_group_limit(views))
    salted = watermark.stamp(views).withColumn(
        "salt", F.spark_partition_id() % num_salts
    )
    group_cols = ["item_id", "since", "closed", "salt"]
    panes = salted.repartition(num_partitions, *group_cols).groupBy(*group_cols).count()

    start, count = F.col("since"), F.col("count")
    cutoff = start + F.col("closed")
    end = start + micros(windows.size)
    late = _build_interval_struct(
        since=start, until=cutoff, cnt=F.lit(0), dropped=count
    )
    on_time = _build_interval_struct(
        since=cutoff, until=end, cnt=count, dropped=F.lit(0)
    )
    totals = sum_pane_intervals(
        panes, ["item_id"], windows, ["cnt", "dropped"], [late, on_time], num_partitions
    )
    return explode_windows(totals.where(F.col("cnt") + F.col("dropped") > 0), windows)


def _build_interval_struct(**fields: Column) -> Column:
    return F.struct(
        *[value.cast("bigint").alias(name) for name, value in fields.items()]
    )


def build_ranking_changelog(
    behavior: DataFrame,
    windows: SlidingWindows = SLIDING_HOUR,
    top: int = TOP_N,
    batch_interval: timedelta = HOUR,
) -> DataFrame:
    """Build the add/retract changelog of item rankings, counting all behavior types.

    Rows are batched by `arrived_at`, and late rows also update past windows.
    """
    batch_end = period_end("arrived_at", batch_interval).alias("batch_end")
    events = behavior.where(all_not_null("item_id", "ts")).select(
        "item_id", "ts", batch_end
    )
    panes = pane_counts(events, ["item_id", "batch_end"], windows)
    return ranking_history(panes, "item_id", windows, top).withColumnRenamed(
        "rank", "row_num"
    )


def compute_category_stats(
    behavior: DataFrame, windows: SlidingWindows = SLIDING_HOUR
) -> DataFrame:
    """Compute event, view and distinct user counts and first/last `ts` per category and window."""
    events = behavior.where(all_not_null("category_id", "ts"))
    aggregates = {
        "events": (F.count("*"), F.sum),
        "views": (F.count_if(is_view()), F.sum),
        "first_ts": (F.min("ts"), F.min),
        "last_ts": (F.max("ts"), F.max),
    }
    stats = sliding_aggregate(events, ["category_id"], windows, aggregates)
    user_counts = sliding_distinct(events, ["category_id"], "user_id", windows)
    return stats.join(user_counts, ["window_end", "category_id"], "left").select(
        "window_end",
        "category_id",
        "events",
        "views",
        F.coalesce("cnt", F.lit(0)).alias("users"),
        "first_ts",
        "last_ts",
    )


def find_heavy_hitters(behavior: DataFrame, inverse_support: int = 1000) -> DataFrame:
    """Return items with at least `1 / inverse_support` of all views, with exact view counts.

    A fixed-size frequent-items sketch selects `2 * inverse_support` candidates. Its error is below
    a third of the threshold, so no heavy hitter is missed. Only the candidates are counted exactly.
    """
    views = behavior.where(is_view() & all_not_null("item_id")).select("item_id")
    max_items_tracked = F.lit(10 * inverse_support)
    partial_sketch = F.call_function(
        "approx_top_k_accumulate", "item_id", max_items_tracked
    )
    merged_sketch = F.call_function("approx_top_k_combine", "sketch", max_items_tracked)
    frequent_items = F.call_function(
        "approx_top_k_estimate", "sketch", F.lit(2 * inverse_support)
    )
    candidates = (
        views.withColumn("merger", F.spark_partition_id() % _SKETCH_MERGE_GROUPS)
        .groupBy("merger")
        .agg(partial_sketch.alias("sketch"), F.count("*").alias("views"))
        # Group by a constant: Spark cannot merge sketches in a global aggregate over empty input.
        .groupBy(F.lit("all"))
        .agg(merged_sketch.alias("sketch"), F.sum("views").alias("total_views"))
        .select(F.explode(frequent_items["item"]).alias("item_id"), "total_views")
    )
    return (
        views.join(F.broadcast(candidates), "item_id")
        .groupBy("item_id")
        .agg(F.count("*").alias("views"), F.max("total_views").alias("total_views"))
        .where(F.col("views") * inverse_support >= F.col("total_views"))
    )
