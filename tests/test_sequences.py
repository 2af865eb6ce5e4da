"""Test per-key sequence operators across time slices against plain Python reference implementations."""

import random
from collections import namedtuple
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from footfall.analyses import logins, orders
from footfall.functions.time import HOUR, SECOND
from footfall.operators.capping import DailyCap
from footfall.operators.chains import select_spaced_rows
from footfall.operators.episodes import find_episodes
from footfall.operators.running import (
    order_by_arrival,
    order_by_time,
    with_running_aggregate,
    with_next,
    with_previous,
)
from footfall.operators.sequences import match_consecutive, match_followed_by
from footfall.operators.skew import GROUP_LIMIT_SETTING, is_skewed
from footfall.session import settings
from footfall.sources.tables import SCHEMAS
from tests.helpers import assert_rows, at, group_rows, sort_by_time, table

Event = namedtuple("Event", "seq key kind ts")


@pytest.fixture(scope="module")
def histories():
    """Return per-key event histories: dense, tied timestamps, sparse, and evenly spaced with no close event."""
    rng = random.Random(3)
    kinds = ["open"] * 12 + ["close", "other", None]
    rows = [
        (1, rng.choice(["open"] * 300 + kinds), rng.uniform(0, 900))
        for _ in range(2500)
    ]
    rows += [(2, rng.choice(kinds), rng.randrange(400)) for _ in range(900)]
    rows += [(3, rng.choice(kinds), 30 * rng.randrange(700)) for _ in range(300)]
    rows += [(4, "open", second) for second in range(-600, 600)]
    rows += [(5, rng.choice(kinds), 60) for _ in range(200)]
    seq_numbers = [rng.randrange(-(2**63), 2**63) for _ in rows[::2]]
    seq_numbers += rng.sample(range(2**22), len(rows) - len(seq_numbers))
    rng.shuffle(seq_numbers)
    events = [
        Event(seq, key, kind, at(second))
        for seq, (key, kind, second) in zip(seq_numbers, rows)
    ]
    return group_rows(sort_by_time(events), lambda event: event.key).values()


@pytest.fixture(scope="module")
def events(spark, histories):
    return table(
        spark, "seq bigint, key int, kind string, ts timestamp", sum(histories, [])
    )


@pytest.fixture(params=["calm", "crowded"])
def crowding(request, spark, events):
    """Run with default settings, then with a group limit low enough that a key's tied timestamps count as skew."""
    skew_conf = {GROUP_LIMIT_SETTING: "20", "spark.sql.shuffle.partitions": "80"}
    with settings(spark, skew_conf if request.param == "crowded" else {}):
        assert is_skewed(events, ["key", "ts"]) == (request.param == "crowded")
        yield


def kind_is(kind):
    return F.col("kind") == kind


@pytest.mark.parametrize("horizon", [0.25 * SECOND, 2 * SECOND, 90 * SECOND])
def test_find_episodes(events, histories, crowding, horizon):
    expected = []
    for history in histories:
        episodes = []
        for event in history:
            is_open = episodes and event.ts <= episodes[-1][0] + horizon
            if event.kind == "open" and is_open:
                episodes[-1].append(event.ts)
            elif event.kind == "open":
                episodes.append([event.ts])
            elif event.kind == "close" and is_open:
                episodes.pop()
        expected += [
            (history[0].key, timestamps[0], timestamps[-1], len(timestamps))
            for timestamps in episodes
        ]
    assert_rows(
        find_episodes(events, ["key"], kind_is("open"), kind_is("close"), horizon),
        expected,
    )


@pytest.mark.parametrize("longest_array", [1000, 10], ids=["by slices", "by doubling"])
def test_select_spaced_rows(spark, longest_array):
    starts = {
        1: sorted(random.Random(5).sample(range(-900, 900), 500)),
        2: [0, 10, 11],
        3: [7],
    }
    expected = []
    for key, candidates in starts.items():
        selected = candidates[:1]
        selected.extend(start for start in candidates if start > selected[-1] + 10)
        expected += [(key, start) for start in selected]
    df = table(
        spark, "key int, start bigint", [(k, s) for k in starts for s in starts[k]]
    )
    assert_rows(select_spaced_rows(df, ["key"], 10, longest_array), expected)


@pytest.mark.parametrize(
    ("length", "within"), [(1, SECOND), (2, 2 * SECOND), (4, 120 * SECOND)]
)
def test_match_consecutive(events, histories, crowding, length, within):
    expected = [
        (run[0].seq, run[0].key, run[0].ts, run[-1].ts)
        for history in histories
        for run in zip(*(history[offset:] for offset in range(length)))
        if {event.kind for event in run} == {"open"} and run[-1].ts - run[0].ts < within
    ]
    assert_rows(
        match_consecutive(events, ["key"], kind_is("open"), length, within), expected
    )


@pytest.mark.parametrize("within", [3 * SECOND, 300 * SECOND])
def test_match_followed_by(events, histories, crowding, within):
    expected = []
    for history in histories:
        next_close = None
        for event in reversed(history):
            if event.kind == "open":
                is_match = next_close and next_close.ts - event.ts < within
                expected.append((event.seq, next_close.seq if is_match else None))
            next_close = event if event.kind == "close" else next_close
    matches_df = match_followed_by(
        events, ["key"], kind_is("open"), kind_is("close"), within
    )
    assert_rows(matches_df.select("seq", F.col("answer.seq").alias("answer")), expected)


def test_with_previous_and_with_next(events, histories, crowding):
    expected = []
    for history in histories:
        seq_numbers = [None, *(event.seq for event in history), None]
        expected += zip(seq_numbers, seq_numbers[1:], seq_numbers[2:])
    lag_lead_df = with_next(with_previous(events, ["key"], "before"), ["key"], "after")
    assert_rows(
        lag_lead_df.selectExpr("before.seq AS a", "seq", "after.seq AS b"), expected
    )


def test_running_count(events, histories, crowding):
    order = order_by_time(7 * SECOND).fitted(events, ["key"])
    counts_df = with_running_aggregate(events, ["key"], order, "n", F.sum, F.lit(1))
    expected = [
        (event.seq, n)
        for history in histories
        for n, event in enumerate(history, start=1)
    ]
    assert_rows(counts_df.select("seq", "n"), expected)


def test_running_max_over_full_sequence_number_range(events, histories):
    events_by_seq = sorted(sum(histories, []))
    expected = zip(
        (e.seq for e in events_by_seq), accumulate((e.ts for e in events_by_seq), max)
    )
    running_max_df = with_running_aggregate(
        events, [], order_by_arrival(), "newest", F.max, F.col("ts")
    )
    assert_rows(running_max_df.select("seq", "newest"), expected)


def test_three_login_failures_one_second_apart(spark):
    # The IP address is a placeholder.
    failures = [(n, 1, "192.0.2.1", "fail", at(n)) for n in range(3)]
    attempts_df = table(spark, SCHEMAS["login_log"], failures)
    assert_rows(logins.failure_runs(attempts_df).select("first_seq"), [(0,), (1,)])
    assert logins.failure_runs(attempts_df, length=3).count() == 0
    assert logins.failure_runs(attempts_df, length=3, within=3 * SECOND).count() == 1
    assert_rows(logins.detect_failure_bursts(attempts_df), [(1, at(0), at(2), 3)])


def test_payment_exactly_at_deadline_times_out_but_is_not_overdue(spark):
    rows = [(1, 9, "create", None, at(0)), (2, 9, "pay", "t", at(900))]
    order_log_df = table(spark, SCHEMAS["order_log"], rows)
    assert_rows(
        orders.payment_outcomes(order_log_df).select("msg"), [("9 is time out",)]
    )
    assert (
        orders.find_overdue_orders(order_log_df).count()
        == orders.unpaired(order_log_df).count()
        == 0
    )


def test_daily_cap_resets_at_midnight_in_configured_utc_offset(spark):
    seconds = [16 * 3600 - 1] * 4 + [16 * 3600] * 2
    rows = [(seq, 1, at(second)) for seq, second in enumerate(seconds)]
    clicks_df = table(spark, "seq int, user int, ts timestamp", rows)
    cap = DailyCap(("user",), limit=2, utc_offset=8 * HOUR)
    assert_rows(
        cap.passed(cap.numbered(clicks_df)).select("seq"), [(0,), (1,), (4,), (5,)]
    )
    assert_rows(cap.first_over(cap.numbered(clicks_df)).select("seq"), [(2,)])
