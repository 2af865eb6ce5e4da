"""Site traffic metrics: page views and unique visitors."""

from collections.abc import Sequence
from datetime import timedelta
from math import lcm

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.hashing import BITMAP_BITS, bitmap_offset
from footfall.functions.predicates import all_not_null, is_purchase, is_view
from footfall.functions.time import DAY, HOUR, period_end, period_start, week_start
from footfall.operators.bitmaps import bit_address, count_set_bits
from footfall.operators.windows import SlidingWindows, sliding_distinct

TRIAL_BITMAP_SIZES = (1 << 6, 1 << 16, BITMAP_BITS)
LAST_24_HOURS = SlidingWindows(DAY, HOUR)


def visits(behavior: DataFrame) -> DataFrame:
    """Filter to view events with a non-null user ID and timestamp."""
    return behavior.where(is_view() & all_not_null("user_id", "ts"))


def assign_tumbling_windows(events: DataFrame, window: timedelta) -> DataFrame:
    """Drop events with a null timestamp and add the `window_end` of their tumbling window."""
    return events.where(all_not_null("ts")).withColumn(
        "window_end", period_end("ts", window)
    )


def count_page_views(
    behavior: DataFrame, window: timedelta = HOUR, only: str | None = None
) -> DataFrame:
    """Count events per window, as `(window_end, cnt)`. Set `only` to filter to one behavior."""
    events = behavior if only is None else behavior.where(F.col("behavior") == only)
    return (
        assign_tumbling_windows(events, window)
        .groupBy("window_end")
        .agg(F.count("*").alias("cnt"))
    )


def compute_behavior_shares(behavior: DataFrame, window: timedelta = HOUR) -> DataFrame:
    """Count events per window and behavior, with the window total and each behavior's share."""
    behavior_type = F.coalesce("behavior", F.lit("")).alias("behavior")
    return (
        assign_tumbling_windows(behavior, window)
        .groupBy("window_end", behavior_type)
        .agg(F.count("*").alias("cnt"))
        .withColumn("total", F.sum("cnt").over(Window.partitionBy("window_end")))
        .withColumn("share", F.col("cnt") / F.col("total"))
    )


def count_unique_visitors(behavior: DataFrame, window: timedelta = HOUR) -> DataFrame:
    """Return exact unique visitor counts per tumbling window, as `(window_end, cnt)`."""
    windows = assign_tumbling_windows(visits(behavior), window).groupBy("window_end")
    return windows.agg(F.count_distinct("user_id").alias("cnt"))


def count_rolling_visitors(
    behavior: DataFrame, windows: SlidingWindows = LAST_24_HOURS
) -> DataFrame:
    """Return exact unique visitor counts per sliding window, as `(window_end, cnt)`."""
    return sliding_distinct(visits(behavior), [], "user_id", windows)


def estimate_bitmap_visitors(
    behavior: DataFrame, window: timedelta = HOUR, bits: int = BITMAP_BITS
) -> DataFrame:
    """Estimate unique visitors per window with a bitmap; hash collisions cause undercounting."""
    offsets = assign_tumbling_windows(visits(behavior), window).withColumn(
        "offset", bitmap_offset(F.col("user_id"), bits)
    )
    words = offsets.withColumns(bit_address(F.col("offset"))).groupBy(
        "window_end", "word"
    )
    return count_set_bits(words.agg(F.bit_or("mask").alias("mask")), ["window_end"])


def measure_bitmap_collisions(
    behavior: DataFrame,
    window: timedelta = HOUR,
    sizes: Sequence[int] = TRIAL_BITMAP_SIZES,
) -> DataFrame:
    """Compare each window's exact visitor count with the estimates at several bitmap sizes."""
    visitors = (
        assign_tumbling_windows(visits(behavior), window)
        .select("window_end", "user_id")
        .distinct()
    )
    # Hash once modulo the LCM of the sizes, then derive the offset for each size from that.
    return (
        visitors.withColumn("offset", bitmap_offset(F.col("user_id"), lcm(*sizes)))
        .withColumn("bits", F.explode(F.lit(list(sizes)).cast("array<bigint>")))
        .withColumns(bit_address(F.col("offset") % F.col("bits")))
        .groupBy("window_end", "bits", "word")
        .agg(F.count("*").alias("users"), F.bit_or("mask").alias("mask"))
        .groupBy("window_end", "bits")
        .agg(
            F.sum("users").alias("exact_uv"),
            F.sum(F.bit_count("mask")).alias("bitmap_uv"),
        )
    )


def summarize_traffic(behavior: DataFrame) -> DataFrame:
    """Count events, views, visitors and buyers per UTC hour, day and week.

    Events are scanned once, pre-aggregated by user and hour, then rolled up to each grain.
    """
    grains = {
        "hour": F.col("hour"),
        "day": period_start("hour", DAY),
        "week": week_start("hour"),
    }
    periods = [
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in grains.items()
    ]
    return (
        behavior.where(all_not_null("ts"))
        .groupBy(period_start("ts", HOUR).alias("hour"), "user_id")
        .agg(
            F.count("*").alias("events"),
            F.count_if(is_view()).alias("views"),
            F.count_if(is_purchase()).alias("buys"),
        )
        .select("*", F.inline(F.array(*periods)))
        .groupBy("grain", "period_start", "user_id")
        .agg(*[F.sum(name).alias(name) for name in ("events", "views", "buys")])
        .groupBy("grain", "period_start")
        .agg(
            F.sum("events").alias("events"),
            F.sum("views").alias("views"),
            F.count_if(all_not_null("user_id") & (F.col("views") > 0)).alias(
                "visitors"
            ),
            F.count_if(all_not_null("user_id") & (F.col("buys") > 0)).alias("buyers"),
        )
    )
