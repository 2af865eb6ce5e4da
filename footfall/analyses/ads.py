"""Ad click analyses: the daily click fraud cap and reports on clicks within the cap."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.predicates import all_not_null, is_purchase
from footfall.functions.time import DAY, HOUR, SECOND, elapsed_micros, micros
from footfall.operators.capping import DailyCap
from footfall.operators.ranking import top_n
from footfall.operators.running import order_by_time, with_running_aggregate
from footfall.operators.windows import (
    SlidingWindows,
    sliding_count_changes,
    sliding_counts,
)

CLICK_CAP = DailyCap(("user_id", "ad_id"), limit=100, utc_offset=8 * HOUR)
SLIDING_DAY = SlidingWindows(DAY, 5 * SECOND)
CLICK_DELAY = 3 * SECOND

# Warning message, formatted with the user ID, ad ID and cap limit.
_WARNING_TEMPLATE = "%s click %s over %s times"


def apply_click_cap(clicks: DataFrame, cap: DailyCap = CLICK_CAP) -> DataFrame:
    """Keep clicks up to the daily cap per user and ad, and add a `day` column."""
    return cap.passed(cap.numbered(clicks))


def build_cap_warnings(
    numbered_clicks: DataFrame, cap: DailyCap = CLICK_CAP
) -> DataFrame:
    """Return a `(user_id, ad_id, day, ts, msg)` warning for the first click over the cap."""
    msg = F.format_string(_WARNING_TEMPLATE, "user_id", "ad_id", F.lit(cap.limit))
    return cap.first_over(numbered_clicks).select(
        "user_id", "ad_id", "day", "ts", msg.alias("msg")
    )


def count_clicks_by_province(
    valid_clicks: DataFrame, windows: SlidingWindows = SLIDING_DAY
) -> DataFrame:
    """Count clicks per province and window, as `(window_end, province, cnt)`."""
    return sliding_counts(
        valid_clicks.where(all_not_null("province")), ["province"], windows
    )


def get_province_count_changes(
    valid_clicks: DataFrame, windows: SlidingWindows = SLIDING_DAY
) -> DataFrame:
    """Return province click counts only where they change; forward-fill to recover every window."""
    return sliding_count_changes(
        valid_clicks.where(all_not_null("province")), ["province"], windows
    )


def rank_top_ads(valid_clicks: DataFrame, top: int = 5) -> DataFrame:
    """Rank the most clicked ads per province and day."""
    group_cols = ["province", "click_date"]
    province_clicks = valid_clicks.where(all_not_null("province")).withColumnRenamed(
        "day", "click_date"
    )
    counts = province_clicks.groupBy(*group_cols, "ad_id").agg(
        F.count("*").alias("cnt")
    )
    return top_n(counts, group_cols, "ad_id", top).select(
        *group_cols, "rank", "ad_id", "cnt"
    )


def summarize_fraud_impact(clicks: DataFrame, cap: DailyCap = CLICK_CAP) -> DataFrame:
    """Count the clicks dropped by the cap and the users who exceeded it, per ad and day."""
    total = F.sum("cnt")
    passed = F.sum(F.least("cnt", F.lit(cap.limit)))
    return (
        cap.totals(clicks)
        .groupBy("ad_id", F.col("day").alias("click_date"))
        .agg(
            total.alias("total"),
            passed.alias("passed"),
            (total - passed).alias("dropped"),
            F.count("*").alias("users"),
            F.count_if("over").alias("blacklisted"),
            ((total - passed) / total).alias("dropped_share"),
        )
    )


def attribute_purchases(
    behavior: DataFrame, valid_clicks: DataFrame, lookback: timedelta = DAY
) -> DataFrame:
    """Attribute each purchase to the user's last click at most `lookback` before it, if any."""
    raw_purchases = behavior.where(is_purchase() & all_not_null("user_id", "ts"))
    purchases = raw_purchases.select("seq", "user_id", "item_id", "ts").distinct()
    clicks = valid_clicks.select("seq", "user_id", "ad_id", "ts")
    events = purchases.unionByName(clicks, allowMissingColumns=True)

    # `seq` is not comparable across feeds, so clicks sort before purchases on timestamp ties.
    is_click = all_not_null("ad_id")
    tiebreaker = F.when(is_click, -1).otherwise(F.shiftrightunsigned("seq", 1))
    clicks_first = replace(
        order_by_time().fitted(raw_purchases, ["user_id"]), tie=tiebreaker
    )
    click = F.when(is_click, F.struct("ts", "seq", "ad_id"))
    attributed_click = F.when(
        elapsed_micros("click.ts", "ts") <= micros(lookback), F.col("click")
    )
    return (
        with_running_aggregate(events, ["user_id"], clicks_first, "click", F.max, click)
        .where(~is_click)
        .select(
            "seq",
            "user_id",
            "item_id",
            F.col("ts").alias("buy_ts"),
            attributed_click["ad_id"].alias("ad_id"),
            attributed_click["ts"].alias("click_ts"),
        )
    )
