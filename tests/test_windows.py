"""Tests for sliding window aggregations and rankings."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from footfall.analyses import traffic
from footfall.functions.time import SECOND
from footfall.operators import ranking, windows
from footfall.operators.changelogs import apply_changes, diff_rankings
from footfall.operators.ranges import explode_range
from footfall.operators.windows import SlidingWindows
from tests.helpers import assert_rows, at, to_multiset, table

WINDOW_SPECS = [(5, 5), (60, 5), (700, 1)]


@pytest.fixture(scope="module")
def events():
    rng = random.Random(1)
    return [
        (rng.randrange(4), rng.randrange(6), rng.randrange(-900, 1800) / 2)
        for _ in range(200)
    ]


def create_events_df(spark, events):
    return table(
        spark, "key int, user int, ts timestamp", [(k, u, at(s)) for k, u, s in events]
    )


def expected_window_assignments(events, size, slide):
    return [
        (at((event_time // slide + step) * slide), key, user)
        for key, user, event_time in events
        for step in range(1, size // slide + 1)
    ]


@pytest.mark.parametrize(("size", "slide"), WINDOW_SPECS)
def test_sliding_counts_and_distinct_counts(spark, events, size, slide):
    events_df = create_events_df(spark, events)
    window_spec = SlidingWindows(size * SECOND, slide * SECOND)
    assignments = expected_window_assignments(events, size, slide)

    def count_by_window_and_key(rows):
        return [(*group, n) for group, n in Counter(row[:2] for row in rows).items()]

    assert_rows(
        windows.sliding_counts(events_df, ["key"], window_spec),
        count_by_window_and_key(assignments),
    )
    assert_rows(
        windows.sliding_distinct(events_df, ["key"], "user", window_spec),
        count_by_window_and_key(set(assignments)),
    )


@pytest.mark.parametrize(("size", "slide"), WINDOW_SPECS)
def test_sliding_count_changes_emits_one_row_per_change(spark, events, size, slide):
    counts = Counter(
        row[:2] for row in expected_window_assignments(events, size, slide)
    )
    slide_duration = slide * SECOND
    expected = {
        (key, window_end, counts[window_end, key])
        for nonempty_window_end, key in counts
        for window_end in (nonempty_window_end, nonempty_window_end + slide_duration)
        if counts[window_end, key] != counts[window_end - slide_duration, key]
    }
    window_spec = SlidingWindows(size * SECOND, slide_duration)
    assert_rows(
        windows.sliding_count_changes(
            create_events_df(spark, events), ["key"], window_spec
        ),
        expected,
    )


@pytest.mark.parametrize(("size", "slide"), [(7, 2), (1, 0), (0, 1)])
def test_window_size_must_be_positive_multiple_of_slide(size, slide):
    with pytest.raises(ValueError, match="multiple"):
        SlidingWindows(size * SECOND, slide * SECOND)


def test_count_page_views_filters_by_behavior(spark):
    behavior_df = table(
        spark, "behavior string, ts timestamp", [("pv", at(0)), ("buy", at(1))]
    )
    assert_rows(traffic.count_page_views(behavior_df, only="pv"), [(at(3600), 1)])


@pytest.mark.parametrize("n", [3, 1500])
def test_first_n_per_group_with_small_and_large_limits(spark, n):
    df = spark.range(4000).withColumn("group", F.col("id") % 2)
    expected = [(row_id, row_id % 2, row_id // 2 + 1) for row_id in range(2 * n)]
    assert_rows(ranking.first_n(df, ["group"], ["id"], n), expected)


def test_leaderboard_supports_custom_labels(spark):
    rows = [(at(0), "b", 4, 2), (at(0), "a", 9, 1)]
    ranking_df = table(
        spark, "window_end timestamp, name string, cnt int, rank int", rows
    )
    report_df = ranking.format_leaderboards(
        ranking_df, "name", ranking.LeaderboardLabels("End", "Key", "%d"), F.lit("noon")
    )
    expected_text = "End:noon\nNO:1\tKey:a\t%d:9\nNO:2\tKey:b\t%d:4\n" + "=" * 35
    assert_rows(report_df, [(at(0), expected_text)])


def test_applying_changelog_reproduces_new_ranking(spark):
    old_df = table(spark, "rank int, key string", [(1, "a"), (2, "b")])
    new_df = table(spark, "rank int, key string", [(1, "a"), (2, "c"), (3, "b")])
    changes_df = diff_rankings(old_df, new_df)
    assert_rows(changes_df, [(False, 2, "b"), (True, 2, "c"), (True, 3, "b")])
    changelog_df = diff_rankings(old_df.limit(0), old_df).union(changes_df)
    assert to_multiset(apply_changes(changelog_df)) == to_multiset(new_df)


def test_explode_range_handles_large_single_value_and_empty_ranges(spark):
    ranges_df = table(spark, "low int, high int", [(1, 250_001), (5, 5), (9, 8)])
    grouped_values = explode_range(ranges_df, "n", F.col("low"), F.col("high")).groupBy(
        "low"
    )
    summary_df = grouped_values.agg(
        F.count("n"), F.count_distinct("n").alias("d"), F.min("n"), F.max("n")
    )
    assert_rows(summary_df, [(1, 250_001, 250_001, 1, 250_001), (5, 1, 1, 5, 5)])
