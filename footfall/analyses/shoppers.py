"""Shopper analyses: sessions, conversion funnels, frequent itemsets and cohort retention."""

from datetime import timedelta
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.analyses.traffic import visits
from footfall.functions.predicates import all_not_null, is_purchase, is_save, is_view
from footfall.functions.time import MINUTE, calendar_date
from footfall.operators.funnels import Funnel, funnel_counts
from footfall.operators.itemsets import frequent_sets
from footfall.operators.joins import Lookup
from footfall.operators.sessions import session_bucket, aggregate_session_buckets
from footfall.operators.skew import (
    get_group_limit,
    estimate_group_sizes,
    estimate_shuffle_tasks,
)
from footfall.storage import materialize, materialize_measured

SESSION_GAP = 30 * MINUTE


def build_session_aggregates() -> list[Column]:
    """Return the per-session count aggregates shared by batch and streaming queries."""
    return [
        F.count("*").alias("events"),
        F.count_if(is_view()).alias("views"),
        F.count_if(is_purchase()).alias("buys"),
    ]


def sessions(behavior: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Summarize each session: start and end times, events, views, purchases and distinct items.

    Events are shuffled once, by user. Only skewed users with too many events for one task, such as
    crawlers, are partitioned by time bucket and item, which takes several shuffles.
    """
    events = behavior.where(all_not_null("user_id", "ts"))
    group_sizes, stats = materialize_measured(
        estimate_group_sizes(events, ["user_id"]),
        total=F.sum("size"),
        largest=F.max("size"),
    )
    tasks = estimate_shuffle_tasks(events, stats["total"] or 0)
    group_limit = get_group_limit(events)
    if (stats["largest"] or 0) <= group_limit:
        return _sessions_by_user(events, gap, tasks)
    hot_keys = Lookup.of(
        group_sizes.where(F.col("size") > group_limit).select("group.user_id")
    )
    regular, skewed = (
        hot_keys.join_to(events, ["user_id"], how) for how in ("left_anti", "left_semi")
    )
    return _sessions_by_user(regular, gap, tasks).unionByName(
        _sessionize_by_bucket(skewed, gap, tasks)
    )


def _sessions_by_user(events: DataFrame, gap: timedelta, tasks: int) -> DataFrame:
    partitioned = events.repartition(tasks, "user_id")
    items = F.collect_set("item_id").alias("items")
    buckets = aggregate_session_buckets(
        partitioned, ["user_id"], gap, *build_session_aggregates(), items
    )
    return _aggregate_sessions(
        buckets, F.size(F.array_distinct(F.flatten(F.collect_list("items"))))
    )


def _sessionize_by_bucket(events: DataFrame, gap: timedelta, tasks: int) -> DataFrame:
    buckets = materialize(
        aggregate_session_buckets(events, ["user_id"], gap, *build_session_aggregates())
    )
    items = events.where(all_not_null("item_id")).select(
        "user_id", session_bucket(gap), "item_id"
    )
    session_numbers = buckets.select("user_id", "cell", "session_no")
    session_items = (
        items.distinct().join(session_numbers, ["user_id", "cell"]).drop("cell")
    )
    unique_items = session_items.repartition(
        tasks, "user_id", "session_no", "item_id"
    ).distinct()
    return _aggregate_sessions(
        buckets.unionByName(unique_items, allowMissingColumns=True), F.count("item_id")
    )


def _aggregate_sessions(buckets: DataFrame, distinct_items: Column) -> DataFrame:
    return buckets.groupBy("user_id", "session_no").agg(
        F.min("start_ts").alias("start_ts"),
        F.max("end_ts").alias("end_ts"),
        *[F.sum(name).alias(name) for name in ("events", "views", "buys")],
        distinct_items.cast("bigint").alias("distinct_items"),
    )


def compute_conversion_funnel(behavior: DataFrame) -> DataFrame:
    """Count user-item pairs per category at each funnel stage: viewed, then saved, then bought."""
    funnel_keys = ["user_id", "item_id", "category_id"]
    viewed = Funnel(behavior.where(all_not_null(*funnel_keys, "ts")), funnel_keys).then(
        is_view()
    )
    saved = viewed.then(is_save())
    stages = {
        "viewed": viewed,
        "saved": saved,
        "saved_bought": saved.then(is_purchase()),
        "bought": viewed.then(is_purchase()),
    }
    counts = funnel_counts(stages, "category_id")
    return counts.withColumn("conversion", F.col("bought") / F.col("viewed"))


def retention(behavior: DataFrame) -> DataFrame:
    """Compute daily visitor retention, with cohorts defined by the UTC date of the first view.

    Views are deduplicated by user and day first, so window partitions hold at most one row per day.
    """
    user_days = (
        visits(behavior).select("user_id", calendar_date("ts").alias("day")).distinct()
    )
    # The whole cohort is active on day 0, so the maximum daily count is the cohort size.
    cohort_size = F.max("visitors").over(Window.partitionBy("cohort_date"))
    return (
        user_days.withColumn(
            "cohort_date", F.min("day").over(Window.partitionBy("user_id"))
        )
        .groupBy("cohort_date", F.datediff("day", "cohort_date").alias("day_offset"))
        .agg(F.count("*").alias("visitors"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", F.col("visitors") / F.col("cohort_size"))
    )


def find_frequent_itemsets(
    behavior: DataFrame, support_denominator: int = 2000, min_baskets: int = 2
) -> DataFrame:
    """Find itemsets in at least `min_baskets` baskets with support >= `1 / support_denominator`.

    A basket is the set of items one user bought on one UTC day.
    """
    basket_keys = ["user_id", "day"]
    purchases = behavior.where(is_purchase() & all_not_null("user_id", "item_id", "ts"))
    dated_purchases = purchases.withColumn("day", calendar_date("ts"))
    basket_items = materialize(
        dated_purchases.select(*basket_keys, "item_id").distinct()
    )
    basket_count = basket_items.select(*basket_keys).distinct().count()
    min_count = max(min_baskets, ceil(basket_count / support_denominator))
    itemsets = frequent_sets(
        basket_items, basket_keys, "item_id", min_count
    ).withColumnRenamed("items", "item_ids")
    return itemsets.withColumn("support", F.col("baskets") / max(basket_count, 1))
