"""Test watermark handling of on-time and late events against a row-by-row reference implementation."""

from collections import defaultdict
from itertools import groupby
from random import Random

import pytest

from footfall.analyses.items import count_on_time_views
from footfall.functions.time import SECOND
from footfall.operators.skew import GROUP_LIMIT_SETTING
from footfall.operators.windows import SlidingWindows
from footfall.session import settings
from tests.helpers import LARGE_DATA_SETTINGS, assert_rows, at, table

SCHEMA = "seq bigint, item_id bigint, behavior string, ts timestamp"
CENTURY_SECONDS = 100 * 365 * 86_400


def expected_window_counts(rows, size, slide, delay):
    """Count on-time and late views per window and item, given rows in arrival order with times in seconds."""
    counts = defaultdict(lambda: [0, 0])
    max_event_time = float("-inf")
    for (_, item, behavior, event_time), duplicates in groupby(
        row for row in rows if row[3] is not None
    ):
        if behavior == "pv" and item is not None:
            first_window_end = (event_time // slide + 1) * slide
            num_views = len(list(duplicates))
            for window_end in range(first_window_end, first_window_end + size, slide):
                counts[at(window_end), item][
                    window_end <= max_event_time - delay
                ] += num_views
        max_event_time = max(max_event_time, event_time)
    return [(*key, *view_counts) for key, view_counts in counts.items()]


def assert_window_counts(spark, rows, size=3600, slide=300, delay=3):
    timestamped_rows = [
        (*row[:3], None if row[3] is None else at(row[3])) for row in rows
    ]
    events_df = table(
        spark, SCHEMA, Random(0).sample(timestamped_rows, len(timestamped_rows))
    )
    counts_df = count_on_time_views(
        events_df, SlidingWindows(size * SECOND, slide * SECOND), delay * SECOND
    )
    assert_rows(counts_df, expected_window_counts(rows, size, slide, delay))


def generate_edge_case_events(slide):
    """Generate rows with time gaps, late events, duplicates, nulls and times on both sides of each boundary."""
    rng = Random(slide)
    rows = []
    seq = -(1 << 50)
    pane = 0
    for _ in range(3000):
        seq += rng.choice([1, 1, 7, 1 << 21, 1 << 43])
        pane += rng.choices([0, 1, 3, 13, 40], [85, 10, 3, 1, 1])[0]
        pane_lag = rng.choice([0, 0, 1, rng.randrange(20)])
        event_time = (pane - pane_lag) * slide + rng.choice([0, 2, 3, 4, slide - 1])
        item = rng.choice([1, 1, 2, 3, None])
        behavior = rng.choice(["pv", "pv", "PV", None])
        row = seq, item, behavior, event_time if rng.random() < 0.97 else None
        rows += [row] * rng.choice([1, 1, 1, 3])
    return rows


@pytest.mark.parametrize(
    "size, slide, delay",
    [(3600, 300, 3), (10, 10, 0), (40, 10, 10), (30, 10, 95), (30, 10, -12)],
)
def test_counts_with_out_of_order_events(spark, size, slide, delay):
    assert_window_counts(spark, generate_edge_case_events(slide), size, slide, delay)


def test_counts_when_phases_are_too_large_to_broadcast(spark):
    with settings(spark, LARGE_DATA_SETTINGS | {GROUP_LIMIT_SETTING: "3"}):
        assert_window_counts(spark, generate_edge_case_events(300))


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1, 5, "pv", None), (2, None, "pv", 0), (3, 5, None, 0)],
        [(None, 5, "pv", 900), (1, 5, "pv", 0), (2**63 - 1, 5, "pv", 1)],
        [
            (1, 5, "pv", -CENTURY_SECONDS),
            (2, 5, "pv", 0),
            (3, None, "buy", CENTURY_SECONDS),
            (4, 5, "pv", 1),
        ],
        [(seq, 5, "pv", -100 * seq) for seq in range(60)],
    ],
    ids=["empty", "no views", "null and greatest seq", "leaps in time", "newest first"],
)
def test_counts_with_edge_case_inputs(spark, rows):
    assert_window_counts(spark, rows)
