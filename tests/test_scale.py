"""Scalability tests for query plans and skewed key handling."""

import re
from random import Random
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from footfall.analyses import item_sql, shoppers
from footfall.analyses.items import SLIDING_HOUR, count_on_time_views
from footfall.analyses.pages import build_window_listings
from footfall.functions.time import MINUTE
from footfall.jobs.pages import page_listings
from footfall.models.recommendations import recommend
from footfall.operators.joins import Lookup, with_nearby_flag
from footfall.operators.running import order_by_time, with_running_aggregate
from footfall.operators.skew import GROUP_LIMIT_SETTING, TASK_ROWS_SETTING
from footfall.operators.watermarks import Watermark
from footfall.plans import ads, feeds, items, pages
from footfall.session import settings
from tests.helpers import (
    LARGE_DATA_SETTINGS,
    JobHarness,
    at,
    to_multiset,
    list_intermediate_tables,
    table,
)
from tests.test_queries import REPORT_SQL_PAIRS


@pytest.fixture
def plan(capsys):
    def get_physical_plan(df):
        with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}):
            df.explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.mark.parametrize("query", [query for query, _ in REPORT_SQL_PAIRS])
def test_reports_avoid_python_udfs_and_use_only_equi_joins(spark, odd_dir, plan, query):
    assert not re.search(
        "Python|Pandas|CartesianProduct|NestedLoop", plan(query(spark, odd_dir))
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, odd_dir, plan):
    plan_text = plan(items.hot_items(spark, odd_dir))
    assert "EqualTo(behavior,pv)" in plan_text
    assert (
        "ReadSchema: struct<item_id:bigint,behavior:string,ts:timestamp>" in plan_text
    )


@pytest.mark.parametrize(
    "query", [ads.ad_clicks_capped, ads.ad_click_warnings, pages.hot_pages]
)
def test_window_group_limit_is_applied_before_shuffle(spark, odd_dir, plan, query):
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial", plan(query(spark, odd_dir))
    )


@pytest.mark.parametrize("query", [pages.page_window_counts, ads.province_click_counts])
def test_windows_are_exploded_after_last_shuffle(spark, odd_dir, plan, query):
    plan_text = plan(query(spark, odd_dir))
    assert plan_text.rindex("explode(sequence") < plan_text.index("Exchange")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_large_lookup_join_is_salted_and_matches_unsalted_join(spark, plan, how):
    join_key = F.when(F.col("id") % 3 == 0, 2).when(
        F.col("id") % 3 == 1, F.col("id") % 1000
    )
    df = spark.range(900_000).withColumn("key", join_key)
    lookup = Lookup.of(spark.range(0, 1000, 2).selectExpr("id AS key", "-id AS value"))

    def compute_checksums(joined_df):
        return to_multiset(
            joined_df.groupBy("key").agg(
                F.sum(F.hash(*joined_df.columns)), F.count("*")
            )
        )

    assert "BroadcastHashJoin [key" in plan(lookup.join_to(df, ["key"], how))
    with settings(spark, LARGE_DATA_SETTINGS):
        salted_df = lookup.join_to(df, ["key"], how)
        assert re.search(r"hashpartitioning\(key#\w+, _salt", plan(salted_df))
        assert compute_checksums(salted_df) == compute_checksums(
            df.join(lookup.table, "key", how)
        )


def test_listings_for_skewed_url_are_spread_across_partitions(spark):
    url = (
        F.when(F.col("id") % 10 > 0, "/")
        .otherwise(F.col("id").cast("string"))
        .alias("url")
    )
    visitor_cols = [F.lit("-").alias(name) for name in ("ip", "user_id", "method")]
    single_block_ts = F.timestamp_seconds(F.col("id") % 590).alias("ts")
    hits_df = spark.range(600).select(
        F.col("id").alias("seq"), single_block_ts, url, *visitor_cols
    )
    expected = to_multiset(build_window_listings(hits_df))
    skew_conf = LARGE_DATA_SETTINGS | {
        GROUP_LIMIT_SETTING: "1000",
        "spark.sql.shuffle.partitions": "12",
    }
    with settings(spark, skew_conf):
        listings_df = build_window_listings(hits_df)
        rows = listings_df.withColumn("task", F.spark_partition_id()).collect()
        assert len({row.task for row in rows if row.url == "/"}) >= 10
        assert to_multiset(listings_df) == expected


@pytest.mark.parametrize("task_rows, least_files", [(100_000, 6), (10**9, 1)])
def test_long_listings_are_written_in_small_row_groups(
    spark, tmp_path, task_rows, least_files
):
    # The synthetic user names are random so that they do not compress.
    users = [Random(seed).randbytes(5000).hex() for seed in range(150)]
    lines = [f"192.0.2.1 {user} - 01/03/2024:00:00:00 +0000 GET /" for user in users]
    with settings(spark, {TASK_ROWS_SETTING: str(task_rows)}):
        job = JobHarness(spark, tmp_path, page_listings, wall_clock=True).finish(*lines)
    expected_listing = "/:" + ",".join(
        f"(192.0.2.1,{user},1709251200000,GET,/)" for user in users
    )
    assert to_multiset(
        job.read("listings").select(F.col("listing") == expected_listing)
    ) == {(True,): 60}

    footers = [
        pq.read_metadata(path) for path in tmp_path.glob("output/listings/*/*.parquet")
    ]
    assert sum(footer.num_rows > 0 for footer in footers) >= least_files
    assert (
        max(
            footer.row_group(i).num_rows
            for footer in footers
            for i in range(footer.num_row_groups)
        )
        <= 8
    )


def create_one_event_per_item(spark, num_items):
    return spark.range(num_items).selectExpr(
        "id AS item_id", "timestamp_seconds(0) AS ts"
    )


def test_sql_ranking_applies_group_limit_in_partitions_sized_by_window_count(
    spark, plan
):
    with settings(spark, {TASK_ROWS_SETTING: "1200"}):
        ranking_df = item_sql.rank(
            item_sql.event_counts(create_one_event_per_item(spark, 2000)), top=2
        )
    plan_fragments = plan(ranking_df).split("Exchange")[1:3]
    assert re.search("WindowGroupLimit.*Partial", plan_fragments[0])
    assert re.match(r" hashpartitioning\(item_id#\w+, 20\)", plan_fragments[1])
    assert to_multiset(ranking_df.select("item_id", "row_num")) == {
        (0, 1): 12,
        (1, 2): 12,
    }


@pytest.mark.parametrize("count", [1000, 4000])
def test_sql_counts_keep_windows_per_partition_bounded_as_input_grows(spark, count):
    with settings(spark, {TASK_ROWS_SETTING: "1200"}):
        counts_df = item_sql.event_counts(create_one_event_per_item(spark, count))
    partition_sizes = to_multiset(counts_df.select(F.spark_partition_id()))
    assert partition_sizes.total() == 12 * count
    assert max(partition_sizes.values()) < 2 * 1200


@pytest.mark.parametrize("count, tasks", [(1000, 5), (4000, 20)])
def test_sql_counts_size_partitions_by_row_count_before_aggregating(
    spark, plan, count, tasks
):
    events_df = spark.range(count).selectExpr(
        "id AS item_id", "timestamp_seconds(id) AS ts"
    )
    with settings(spark, {TASK_ROWS_SETTING: "200"}):
        counts_df = item_sql.event_counts(events_df)
    _, aggregate_stage, scan_stage = plan(counts_df).split("Exchange")
    assert "count(1)" in aggregate_stage
    assert re.match(
        rf" hashpartitioning\(.*, {tasks}\), REPARTITION_BY_NUM", scan_stage
    )
    assert "Aggregate" not in scan_stage


def test_sql_counts_salt_skewed_pane_and_merge_partial_counts(spark, plan):
    item = F.when(F.col("id") % 10 > 0, 7).alias("item_id")
    single_pane_ts = F.timestamp_seconds(
        F.col("id") % 300 + int(at(0).timestamp())
    ).alias("ts")
    counts_df = item_sql.event_counts(
        spark.range(1000, numPartitions=8).select(item, single_pane_ts)
    )
    assert re.search(r"hashpartitioning\(item_id#\w+, pane#\w+, salt", plan(counts_df))
    assert to_multiset(counts_df) == {
        (7, at(300 * step), 900): 1 for step in range(1, 13)
    }


def test_recommendations_are_scored_in_partitions_sized_by_candidate_count(spark, plan):
    # User 1 has interacted with every item except the least popular, which is far down the category ranking.
    interactions = [
        (user, item, 5, at(0)) for user in (1, 2) for item in range(299 + user)
    ]
    schema = "user_id bigint, item_id bigint, category_id int, ts timestamp"
    with settings(spark, {TASK_ROWS_SETTING: "100"}):
        recommendations_df = recommend(
            table(spark, schema, [*interactions, (1, 0, 5, at(86_400))])
        )
    unaggregated_shuffle_pattern = (
        r"hashpartitioning\(user_id#\w+, item_id#\w+, 13\).*\n.*Union"
    )
    assert re.search(unaggregated_shuffle_pattern, plan(recommendations_df))
    assert to_multiset(recommendations_df.drop("score")) == {(1, 1, 300): 1}


def test_lateness_audit_scans_each_feed_once_apart_from_materialized_totals(
    spark, odd_dir, plan
):
    assert plan(feeds.lateness_audit(spark, odd_dir)).count(f"{odd_dir}/") == 5


def create_item_views(spark, num_rows, item, second):
    return spark.range(num_rows, numPartitions=8).selectExpr(
        "id AS seq",
        f"{item} AS item_id",
        "'pv' AS behavior",
        f"timestamp_seconds({second}) AS ts",
    )


@pytest.mark.parametrize("count, tasks", [(1000, 5), (4000, 20)])
def test_on_time_counts_shuffle_twice_into_partitions_sized_by_row_count(
    spark, plan, count, tasks
):
    with settings(spark, {TASK_ROWS_SETTING: "400"}):
        plan_text = plan(
            count_on_time_views(create_item_views(spark, count, item="id", second="id"))
        )
    final_stage, *shuffle_stages = plan_text.split("Exchange hashpartitioning")
    assert final_stage.count("Generate inline") == 2 and len(shuffle_stages) == 2
    assert all(
        re.match(rf"\(item_id.*, {tasks}\), REPARTITION_BY_NUM", stage)
        for stage in shuffle_stages
    )


def test_on_time_counts_salt_skewed_pane_and_merge_partial_counts(spark, plan):
    skewed_df = create_item_views(spark, 1000, item="7L", second=int(at(0).timestamp()))
    with settings(spark, {GROUP_LIMIT_SETTING: "150"}):
        counts_df = count_on_time_views(skewed_df)
    assert "SPARK_PARTITION_ID() % 7" in plan(counts_df)
    assert to_multiset(counts_df) == {
        (at(300 * step), 7, 1000, 0): 1 for step in range(1, 13)
    }


@pytest.mark.parametrize("count", [2000, 200_000])
def test_watermark_phase_count_stays_bounded_as_input_grows(spark, count):
    twenty_pane_ts = F.timestamp_seconds(F.col("id") * 6000 / count).alias("ts")
    events_df = spark.range(count).select(F.col("id").alias("seq"), twenty_pane_ts)
    watermark = Watermark.over(events_df, SLIDING_HOUR, MINUTE)
    assert watermark.count == count and watermark.phases.count <= 13 * (20 + 12)


@pytest.mark.parametrize("count, tasks", [(1000, 5), (4000, 20)])
def test_sessionization_shuffles_once_into_partitions_sized_by_row_count(
    spark, plan, count, tasks
):
    events_df = create_item_views(spark, count, item="id", second="id").withColumn(
        "user_id", F.col("seq") % 50
    )
    with settings(spark, {TASK_ROWS_SETTING: "200", GROUP_LIMIT_SETTING: "1000"}):
        _, *shuffle_stages = plan(shoppers.sessions(events_df)).split("Exchange")
    assert len(shuffle_stages) == 1
    assert re.match(rf" hashpartitioning\(user_id#\w+, {tasks}\)", shuffle_stages[0])


def test_sessionization_does_not_send_skewed_user_to_single_partition(
    spark, monkeypatch
):
    user = F.when(F.col("seq") % 3 == 0, -1).otherwise(F.col("seq") % 30)
    events_df = create_item_views(spark, 3000, item="id % 900", second="id").withColumn(
        "user_id", user
    )
    by_user_spy = Mock(wraps=shoppers._sessions_by_user)
    monkeypatch.setattr(shoppers, "_sessions_by_user", by_user_spy)
    with settings(spark, {GROUP_LIMIT_SETTING: "500"}):
        sessions_df = shoppers.sessions(events_df)
    assert (
        max(to_multiset(by_user_spy.call_args.args[0].select("user_id")).values())
        == 100
    )
    assert to_multiset(sessions_df.select("events", "distinct_items")) == {
        (1000, 300): 1,
        (100, 30): 20,
    }


@pytest.mark.parametrize("query", [pages.page_importance, pages.page_click_depth])
def test_graph_queries_delete_unreferenced_intermediate_tables(spark, odd_dir, query):
    tables_before = list_intermediate_tables(spark)
    referenced_tables = {
        file.split("/")[-2] for file in query(spark, odd_dir).inputFiles()
    }
    assert list_intermediate_tables(spark) - tables_before <= referenced_tables


@pytest.fixture
def flood(spark):
    """Yield skewed events: a third share one key and timestamp but have distinct sequence numbers."""
    skewed_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    events_df = spark.range(450_000).select(
        (F.col("id") * 1000).alias("seq"),
        skewed_key.alias("key"),
        F.timestamp_seconds(skewed_key).alias("ts"),
    )
    with settings(spark, LARGE_DATA_SETTINGS | {"spark.sql.shuffle.partitions": "40"}):
        yield events_df


def test_running_count_spreads_duplicate_events_across_partitions(flood):
    counts_df = with_running_aggregate(
        flood, ["key"], order_by_time().fitted(flood, ["key"]), "n", F.sum, F.lit(1)
    )
    partition_stats = (
        counts_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max("n"))
        .collect()
    )
    assert max(num_rows for _, num_rows, _ in partition_stats) < 450_000 / 20
    assert max(max_count for _, _, max_count in partition_stats) == 150_000


def test_nearby_flag_uses_aqe_skew_join_for_duplicate_events(spark, flood, plan):
    aqe_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with settings(spark, aqe_conf):
        flagged_df = with_nearby_flag(flood, flood, ["key"], MINUTE, "near")
        summary_df = flagged_df.agg(F.count_if("near"), F.min("seq"))
        assert summary_df.collect() == [(450_000, 0)]
        assert "SortMergeJoin(skew=true)" in plan(summary_df)
