"""Tests that compare sketch and filter estimates with exact counts."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from footfall.analyses import audience, items
from footfall.functions.time import DAY, micros
from footfall.plans import orders, traffic
from tests.helpers import at, group_rows, drop_nulls, sort_by_time, read_feed, records


def views(data_dir, *required_columns):
    rows = drop_nulls(read_feed(data_dir, "behavior_log"), "user_id", *required_columns)
    return [row for row in rows if row.behavior == "pv"]


def distinct_user_ids(rows):
    return {row.user_id for row in rows}


def approx_count(exact, scale=None):
    return pytest.approx(exact, abs=max(2, 0.05 * (exact if scale is None else scale)))


def create_category_views(spark, start_id, end_id, day=0, category=1):
    """Create one page view per user ID in [start_id, end_id) for a single day and category."""
    return spark.range(start_id, end_id).select(
        F.col("id").alias("user_id"),
        F.lit(category).alias("category_id"),
        F.lit("pv").alias("behavior"),
        F.timestamp_micros(F.unix_micros(F.lit(at(0))) + micros(day * DAY)).alias("ts"),
    )


def test_streaming_hourly_visitor_estimates(spark, odd_dir):
    views_by_hour = group_rows(
        views(odd_dir, "ts"),
        lambda row: row.ts.replace(minute=0, second=0, microsecond=0)
        + timedelta(hours=1),
    )
    result = records(traffic.uv_hourly_approx(spark, odd_dir))
    assert sorted(row.window_end for row in result) == sorted(views_by_hour)
    for row in result:
        assert row.views == len(views_by_hour[row.window_end])
        assert row.visitors == approx_count(
            len(distinct_user_ids(views_by_hour[row.window_end]))
        )


def test_daily_and_weekly_reach(spark, data_dir):
    daily_views = group_rows(
        views(data_dir, "ts", "category_id"), lambda r: (r.category_id, r.ts.date())
    )
    result = records(traffic.uv_sketch_rollup(spark, data_dir))
    assert sorted((row.category_id, row.view_date) for row in result) == sorted(
        daily_views
    )
    for row in result:
        trailing_week = [
            daily_views.get((row.category_id, row.view_date - n * DAY), [])
            for n in range(7)
        ]
        assert row.day_visitors == approx_count(
            len(distinct_user_ids(trailing_week[0]))
        )
        assert row.week_visitors == approx_count(
            len(distinct_user_ids(sum(trailing_week, [])))
        )


def test_pairwise_category_overlap(spark, data_dir):
    category_views = group_rows(
        views(data_dir, "category_id"), lambda row: row.category_id
    )
    result = records(traffic.category_audience_overlap(spark, data_dir))
    pairs = sorted((a, b) for a in category_views for b in category_views if a < b)
    assert sorted((row.category_a, row.category_b) for row in result) == pairs
    for row in result:
        a, b = distinct_user_ids(category_views[row.category_a]), distinct_user_ids(
            category_views[row.category_b]
        )
        assert row.shared_visitors == approx_count(len(a & b), len(a | b))
        assert row.either_visitors == approx_count(len(a | b))


def test_sketches_stay_accurate_at_high_cardinality(spark):
    behavior_df = create_category_views(spark, 0, 300_000).union(
        create_category_views(spark, 200_000, 400_000, day=1, category=2)
    )
    (overlap,) = records(audience.estimate_category_overlap(behavior_df))
    assert overlap.shared_visitors == approx_count(100_000, 400_000)
    assert overlap.either_visitors == approx_count(400_000)

    sketches_df = audience.build_daily_sketches(
        behavior_df.withColumn("category_id", F.lit(1))
    )
    _, second_day = records(
        audience.estimate_weekly_reach(sketches_df).orderBy("view_date")
    )
    assert (second_day.day_visitors, second_day.week_visitors) == (
        approx_count(200_000),
        approx_count(400_000),
    )


def test_new_visitors_are_never_overcounted(spark, data_dir):
    daily_views = group_rows(views(data_dir, "ts"), lambda row: row.ts.date())
    result = records(traffic.new_visitors_approx(spark, data_dir).orderBy("view_date"))
    assert [row.view_date for row in result] == sorted(daily_views)
    seen_users = set()
    for row in result:
        daily_users = distinct_user_ids(daily_views[row.view_date])
        new_count = len(daily_users - seen_users)
        assert row.visitors == len(daily_users)
        assert new_count - max(2, 0.02 * new_count) <= row.new_visitors <= new_count
        seen_users |= daily_users


def test_persisted_filter_supports_incremental_runs_and_idempotent_reruns(
    spark, tmp_path
):
    audience.new_visitors(
        create_category_views(spark, 0, 50_000), str(tmp_path), capacity=50_000
    )
    for _ in range(2):
        (row,) = records(
            audience.new_visitors(
                create_category_views(spark, 30_000, 80_000, day=1), str(tmp_path)
            )
        )
        assert row.visitors == 50_000
        assert 29_950 <= row.new_visitors <= 30_000
    (row,) = records(
        audience.new_visitors(
            create_category_views(spark, 0, 80_000, day=2), str(tmp_path)
        )
    )
    assert row.new_visitors == 0


def test_filter_accumulates_visitors_across_same_day_runs(spark, tmp_path):
    for start_id in (0, 500):
        audience.new_visitors(
            create_category_views(spark, start_id, start_id + 500), str(tmp_path)
        )
    (row,) = records(
        audience.new_visitors(
            create_category_views(spark, 0, 1000, day=1), str(tmp_path)
        )
    )
    assert row.new_visitors == 0


def test_filter_stays_accurate_as_cardinality_grows_50x(spark, tmp_path):
    total_count = 0
    for day, new_count in enumerate((1000, 13_000, 1000, 35_000, 1000)):
        views_df = create_category_views(
            spark, 0, total_count := total_count + new_count, day=day
        )
        (row,) = records(audience.new_visitors(views_df, str(tmp_path)))
        assert 0.98 * new_count <= row.new_visitors <= new_count


def test_filter_retains_seen_visitors_after_late_data(spark, tmp_path):
    audience.new_visitors(create_category_views(spark, 0, 100), str(tmp_path))
    batch_df = create_category_views(spark, 0, 101, day=1).union(
        create_category_views(spark, 100, 101, day=0)
    )
    daily_counts_df = audience.new_visitors(batch_df, str(tmp_path)).orderBy(
        "view_date"
    )
    assert daily_counts_df.select("visitors", "new_visitors").collect() == [
        (1, 1),
        (101, 0),
    ]


def test_finds_heavy_hitters_when_cardinality_far_exceeds_counters(spark):
    item_id = F.when(F.col("id") % 1000 < 3, -1 - F.col("id") % 1000).otherwise(
        F.col("id")
    )
    behavior_df = spark.range(400_000).select(
        item_id.alias("item_id"), F.lit("pv").alias("behavior")
    )
    heavy_hitters = items.find_heavy_hitters(behavior_df).collect()
    assert sorted(heavy_hitters) == [(item, 400, 400_000) for item in (-3, -2, -1)]


def test_pay_latency_quantiles(spark, data_dir):
    latencies = {}
    events = drop_nulls(read_feed(data_dir, "order_log"), "order_id", "ts")
    for order_events in group_rows(
        sort_by_time(events), lambda row: row.order_id
    ).values():
        for index, event in enumerate(order_events):
            payment = next(
                (row for row in order_events[index:] if row.event_type == "pay"), None
            )
            if event.event_type == "create" and payment:
                latency = (payment.ts - event.ts) // timedelta(seconds=1)
                latencies.setdefault(event.ts.date(), []).append(latency)

    result = records(orders.pay_latency_quantiles(spark, data_dir))
    assert {row.create_date: row.n for row in result} == {
        d: len(v) for d, v in latencies.items()
    }
    for row in result:
        ranked = list(enumerate(sorted(latencies[row.create_date]), start=1))
        for quantile, estimate in (
            (0.5, row.p50_s),
            (0.9, row.p90_s),
            (0.99, row.p99_s),
        ):
            assert estimate in [
                v
                for rank, v in ranked
                if abs(rank - quantile * row.n) <= 0.005 * row.n + 1
            ]
