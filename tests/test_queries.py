"""Tests that query results exactly match their reference SQL, where one is defined."""

import pytest

from footfall.plans import (
    ads,
    feeds,
    items,
    logins,
    marketing,
    orders,
    pages,
    shoppers,
    traffic,
)
from footfall.session import settings
from tests.helpers import LARGE_DATA_SETTINGS, assert_matches_sql

REPORT_SQL_PAIRS = [
    (feeds.rejected_lines, feeds.REJECTED_LINES_SQL),
    (feeds.topic_roundtrip, feeds.ROUND_TRIP_SQL),
    (feeds.lateness_audit, feeds.LATENESS_SQL),
    (items.item_window_counts, items.ITEM_VIEW_COUNTS_SQL),
    (items.hot_items, items.HOT_ITEMS_SQL),
    (items.hot_items_report, items.ITEM_LEADERBOARDS_SQL),
    (items.hot_items_view, items.RANKED_VIEW_COUNTS_SQL),
    (items.item_window_counts_sql, items.ITEM_EVENT_COUNTS_SQL),
    (items.hot_items_sql, items.BUSIEST_ITEMS_SQL),
    (items.hot_items_by_category, items.HOT_ITEMS_BY_CATEGORY_SQL),
    (items.hot_items_without_fraud, items.HOT_ITEMS_WITHOUT_FRAUD_SQL),
    (items.hot_item_streaks, items.HOT_ITEM_STREAKS_SQL),
    (items.rising_items, items.RISING_ITEMS_SQL),
    (items.hot_items_changelog, items.HOT_LIST_CHANGES_SQL),
    (items.item_counts_on_time, items.ITEM_COUNTS_ON_TIME_SQL),
    (items.category_window_stats, items.CATEGORY_WINDOW_STATS_SQL),
    (items.heavy_hitter_items, items.HEAVY_HITTER_ITEMS_SQL),
    (traffic.pv_hourly, traffic.HOURLY_EVENTS_SQL),
    (traffic.pv_hourly_rollup, traffic.HOURLY_BEHAVIOR_SHARES_SQL),
    (traffic.uv_hourly, traffic.HOURLY_VISITORS_SQL),
    (traffic.rolling_unique_visitors, traffic.ROLLING_VISITORS_SQL),
    (traffic.uv_bitmap, traffic.BITMAP_VISITORS_SQL),
    (traffic.uv_bitmap_collisions, traffic.BITMAP_COLLISIONS_SQL),
    (traffic.traffic_summary, traffic.TRAFFIC_SUMMARY_SQL),
    (shoppers.user_sessions, shoppers.USER_SESSIONS_SQL),
    (shoppers.conversion_funnel, shoppers.CONVERSION_FUNNEL_SQL),
    (shoppers.visitor_retention, shoppers.VISITOR_RETENTION_SQL),
    (pages.page_window_counts, pages.PAGE_HIT_COUNTS_SQL),
    (pages.hot_pages, pages.HOT_PAGES_SQL),
    (pages.page_window_events, pages.PAGE_LISTINGS_SQL),
    (pages.page_transitions, pages.PAGE_TRANSITIONS_SQL),
    (ads.ad_clicks_capped, ads.CAPPED_CLICKS_SQL),
    (ads.ad_click_warnings, ads.CLICK_WARNINGS_SQL),
    (ads.province_click_counts, ads.PROVINCE_COUNTS_SQL),
    (ads.province_click_changes, ads.PROVINCE_COUNT_CHANGES_SQL),
    (ads.ad_fraud_impact, ads.FRAUD_IMPACT_SQL),
    (ads.top_ads_by_province, ads.TOP_ADS_SQL),
    (ads.ad_purchase_attribution, ads.PURCHASE_ATTRIBUTION_SQL),
    (marketing.channel_daily_counts, marketing.CHANNEL_COUNTS_SQL),
    (marketing.channel_arrival_counts, marketing.ARRIVAL_COUNTS_SQL),
    (marketing.channel_running_counts, marketing.EVENT_POSITIONS_SQL),
    (marketing.channel_funnel, marketing.CHANNEL_FUNNEL_SQL),
    (logins.login_fail_pairs, logins.FAILURE_PAIRS_SQL),
    (logins.login_fail_triples, logins.FAILURE_TRIPLES_SQL),
    (logins.login_fail_bursts, logins.FAILURE_BURSTS_SQL),
    (logins.login_ip_spraying, logins.IP_SPRAYING_SQL),
    (logins.login_success_after_failures, logins.SUCCESSES_AFTER_FAILURES_SQL),
    (logins.user_risk_daily, logins.DAILY_RISK_SQL),
    (orders.orders_paid, orders.PAID_ORDERS_SQL),
    (orders.orders_timed_out, orders.TIMED_OUT_ORDERS_SQL),
    (orders.orders_overdue, orders.OVERDUE_ORDERS_SQL),
    (orders.orders_unpaired, orders.UNPAIRED_ORDERS_SQL),
    (orders.payment_receipt_reconcile, orders.RECONCILED_PAYMENTS_SQL),
    (orders.order_settlement_hourly, orders.HOURLY_SETTLEMENT_SQL),
]

JOB_SQL_PAIRS = [
    (feeds.ingest_behavior, feeds.PARSED_BEHAVIOR_SQL),
    (feeds.ingest_access_log, feeds.PARSED_ACCESS_LOG_SQL),
    (feeds.ingest_ad_clicks, feeds.PARSED_AD_CLICKS_SQL),
    (feeds.ingest_logins, feeds.PARSED_LOGINS_SQL),
    (feeds.ingest_orders, feeds.PARSED_ORDERS_SQL),
    (feeds.publish_behavior_topic_job, feeds.PUBLISHED_LINES_SQL),
    (feeds.text_feed_order_job, feeds.NUMBERED_LINES_SQL),
    (feeds.behavior_merge_once, feeds.DISTINCT_BEHAVIOR_SQL),
    (items.item_view_counts_job, items.ITEM_VIEW_COUNTS_FROM_LINES_SQL),
    (items.hot_items_job, items.ITEM_LEADERBOARDS_FROM_LINES_SQL),
    (items.hot_items_topic_resume_job, items.HOT_ITEMS_FROM_LINES_SQL),
    (items.hot_items_sql_job, items.BUSIEST_ITEMS_FROM_LINES_SQL),
    (traffic.hourly_traffic_upsert, traffic.HOURLY_TRAFFIC_SQL),
    (traffic.page_views_job, traffic.HOURLY_EVENTS_FROM_LINES_SQL),
    (traffic.unique_visitors_job, traffic.HOURLY_VISITORS_FROM_LINES_SQL),
    (traffic.unique_visitors_bitmap_job, traffic.BITMAP_VISITORS_FROM_LINES_SQL),
    (shoppers.stream_user_sessions, shoppers.ENDED_SESSIONS_SQL),
    (pages.hot_pages_job, pages.PAGE_LEADERBOARDS_FROM_LINES_SQL),
    (pages.page_window_events_job, pages.PAGE_LISTINGS_FROM_LINES_SQL),
    (ads.ad_click_province_job, ads.PROVINCE_COUNTS_FROM_LINES_SQL),
    (ads.stream_ad_click_verdicts, ads.CLICK_VERDICTS_SQL),
    (marketing.stream_channel_counts, marketing.CHANNEL_COUNTS_SQL),
    (marketing.channel_running_counts_job, marketing.RUNNING_COUNTS_SQL),
    (logins.login_fail_pairs_job, logins.FAILURE_PAIRS_FROM_LINES_SQL),
    (logins.login_fail_bursts_job, logins.FAILURE_BURSTS_FROM_LINES_SQL),
    (orders.stream_orders_unpaired, orders.UNPAIRED_ORDERS_SQL),
    (orders.stream_payment_reconcile, orders.RECONCILED_PAYMENTS_SQL),
    (orders.orders_overdue_job, orders.OVERDUE_ORDERS_FROM_LINES_SQL),
    (orders.order_pay_match_job, orders.ORDER_OUTCOMES_FROM_LINES_SQL),
    (orders.stream_order_status, orders.ORDER_STATUS_SQL),
]


# Queries that eagerly inspect their input data while the plan is being built.
MEASURING = [
    items.heavy_hitter_items,
    items.hot_items_job,
    traffic.category_audience_overlap,
    traffic.hourly_traffic_upsert,
    traffic.new_visitors_approx,
    traffic.traffic_forecast,
    traffic.unique_visitors_bitmap_job,
    shoppers.conversion_funnel,
    shoppers.frequent_baskets,
    shoppers.item_recommendations,
    shoppers.purchase_propensity,
    shoppers.user_segments,
    pages.page_click_depth,
    pages.page_importance,
    ads.click_fraud_anomaly_scores,
    marketing.channel_removal_effect,
    logins.login_attack_rings,
    orders.orders_overdue,
]


def build_query_params(pairs):
    return [pytest.param(query, sql, id=query.__name__) for query, sql in pairs]


@pytest.mark.parametrize(("query", "sql"), build_query_params(REPORT_SQL_PAIRS))
def test_report_matches_sql_on_sample_data(spark, samples, query, sql):
    data_dir = f"{samples}/sf0.001"
    assert assert_matches_sql(query(spark, data_dir), sql, data_dir) > 0


@pytest.mark.parametrize(("query", "sql"), build_query_params(REPORT_SQL_PAIRS))
def test_report_matches_sql_on_edge_cases_across_partitions(spark, odd_dir, query, sql):
    with settings(spark, LARGE_DATA_SETTINGS):
        assert assert_matches_sql(query(spark, odd_dir), sql, odd_dir) > 0


@pytest.mark.parametrize(("query", "sql"), build_query_params(JOB_SQL_PAIRS))
def test_job_matches_sql(spark, odd_dir, query, sql):
    assert assert_matches_sql(query(spark, odd_dir), sql, odd_dir) > 0


@pytest.mark.parametrize("query", MEASURING)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
