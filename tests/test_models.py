"""Tests for model output structure on edge-case data and model accuracy on a holdout day."""

import math
from collections import Counter
from datetime import timedelta
from itertools import islice

import numpy as np
import pandas as pd
import pytest

from footfall.plans import ads, shoppers, traffic
from tests.helpers import (
    at,
    to_multiset,
    group_rows,
    drop_nulls,
    read_feed,
    records,
    write_feeds,
)


@pytest.fixture(params=["odd", "large"])
def data_dir(request, odd_dir, samples):
    """Return the path to the edge-case dataset or to a sample large enough to measure accuracy."""
    return odd_dir if request.param == "odd" else f"{samples}/sf0.1"


def split_off_last_day(rows):
    last_day = max(row.ts.date() for row in rows)
    return [r for r in rows if r.ts.date() < last_day], [
        r for r in rows if r.ts.date() == last_day
    ]


def area_under_curve(scores, labels):
    ranks = pd.Series(scores).rank()
    labels = np.array(labels)
    positives = labels.sum()
    return (
        (ranks[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (~labels).sum()
    )


def test_recommendations(spark, data_dir):
    rows = drop_nulls(read_feed(data_dir, "behavior_log"), "user_id", "item_id", "ts")
    train_pairs, holdout_pairs = (
        {(r.user_id, r.item_id) for r in split} for split in split_off_last_day(rows)
    )
    popularity = Counter(item for _, item in train_pairs)
    popular_items = sorted(popularity, key=lambda item: (-popularity[item], item))

    recs_by_user = group_rows(
        records(shoppers.item_recommendations(spark, data_dir)), lambda r: r.user_id
    )
    model_hits = baseline_hits = 0
    for user in {user for user, _ in train_pairs}:
        baseline_items = list(
            islice(
                (item for item in popular_items if (user, item) not in train_pairs), 10
            )
        )
        user_recs = sorted(recs_by_user.pop(user, []), key=lambda row: row.rank)
        items, scores = {row.item_id for row in user_recs}, [
            row.score for row in user_recs
        ]
        assert [row.rank for row in user_recs] == list(
            range(1, len(baseline_items) + 1)
        )
        assert len(items) == len(baseline_items)
        assert all(
            item in popularity and (user, item) not in train_pairs for item in items
        )
        assert scores == sorted(scores, reverse=True) and all(
            map(math.isfinite, scores)
        )
        model_hits += sum((user, item) in holdout_pairs for item in items)
        baseline_hits += sum((user, item) in holdout_pairs for item in baseline_items)
    assert not recs_by_user
    assert baseline_hits < 100 or model_hits > baseline_hits


def test_purchase_propensity(spark, data_dir):
    rows = drop_nulls(read_feed(data_dir, "behavior_log"), "user_id", "ts")
    train_rows, holdout_rows = split_off_last_day(rows)
    past_buys = Counter(row.user_id for row in train_rows if row.behavior == "buy")
    buyers = {row.user_id for row in holdout_rows if row.behavior == "buy"}

    result = records(shoppers.purchase_propensity(spark, data_dir))
    expected = [
        (user, past_buys[user], user in buyers)
        for user in {r.user_id for r in train_rows}
    ]
    assert sorted((row.user_id, row.past_buys, row.bought) for row in result) == sorted(
        expected
    )
    labels = [row.bought for row in result]
    probabilities = [row.probability for row in result]
    assert all(0 <= probability <= 1 for probability in probabilities)
    if sum(labels) >= 50:
        baseline_auc = area_under_curve([row.past_buys for row in result], labels)
        assert area_under_curve(probabilities, labels) > baseline_auc
        assert np.mean(probabilities) == pytest.approx(np.mean(labels), rel=0.25)


def test_propensity_learns_from_two_buyers_and_year_old_history(spark, tmp_path):
    # Users 0-2 added items to their carts a year ago; 0 and 1 later bought. Users 3-5 did neither.
    old_events = [
        (user, "cart" if user < 3 else "pv", -365)
        for user in range(6)
        for _ in range(5)
    ]
    events = [*old_events, (0, "buy", -2), (1, "buy", -1), (5, "pv", 0)]
    rows = [
        (seq, user, 1, 1, behavior, at(86_400 * day), at(0))
        for seq, (user, behavior, day) in enumerate(events)
    ]
    result_df = shoppers.purchase_propensity(
        spark, write_feeds(tmp_path, behavior_log=rows)
    )
    probabilities = dict(result_df.select("user_id", "probability").collect())
    assert probabilities[2] > 5 * probabilities[3]


def test_user_segments(spark, data_dir):
    counts = Counter(
        (r.user_id, r.behavior) for r in read_feed(data_dir, "behavior_log")
    )
    result = records(
        shoppers.user_segments(spark, data_dir).orderBy("views", "user_id")
    )
    assert sorted(row.user_id for row in result) == sorted(
        {u for u, _ in counts} - {None}
    )
    profiles = [(row.views, row.carts, row.favs, row.buys) for row in result]
    behaviors = ("pv", "cart", "fav", "buy")
    assert profiles == [
        tuple(counts[row.user_id, behavior] for behavior in behaviors) for row in result
    ]

    features = np.log1p(profiles)
    segments = np.array([row.segment for row in result])
    assert set(segments) == {0, 1, 2, 3}
    assert len(set(zip(profiles, segments))) == len(set(profiles))

    def compute_squared_distances(labels):
        centroids = np.array(
            [features[labels == cluster].mean(axis=0) for cluster in range(4)]
        )
        distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
        return distances[np.arange(len(features)), labels], distances.min(axis=1)

    assigned_distances, nearest_distances = compute_squared_distances(segments)
    view_quartiles = np.arange(len(features)) * 4 // len(features)
    assert np.mean(assigned_distances <= nearest_distances) >= 0.97
    assert (
        assigned_distances.sum() <= compute_squared_distances(view_quartiles)[0].sum()
    )


def test_traffic_forecast(spark, data_dir):
    rows = drop_nulls(read_feed(data_dir, "behavior_log"), "category_id", "ts")
    train_rows, holdout_rows = split_off_last_day(
        [row for row in rows if row.behavior == "pv"]
    )
    hour = timedelta(hours=1)
    view_counts = Counter(
        (row.category_id, row.ts.replace(minute=0, second=0, microsecond=0) + hour)
        for row in train_rows + holdout_rows
    )
    holdout_start = holdout_rows[0].ts.replace(
        hour=0, minute=0, second=0, microsecond=0
    )
    expected = [
        (
            category,
            end,
            view_counts[category, end],
            view_counts[category, end - 24 * hour],
        )
        for category in {row.category_id for row in train_rows}
        for end in (holdout_start + n * hour for n in range(1, 25))
    ]

    result = records(traffic.traffic_forecast(spark, data_dir))
    assert sorted(tuple(vars(row).values())[:4] for row in result) == sorted(expected)
    assert all(0 <= row.forecast < math.inf for row in result)
    if len(holdout_rows) >= 1000:
        squared_error = sum((row.forecast - row.actual) ** 2 for row in result)
        assert squared_error <= 0.8 * sum(
            (row.day_before - row.actual) ** 2 for row in result
        )


@pytest.mark.parametrize(
    ("query", "predicted"),
    [
        (shoppers.item_recommendations, ["user_id", "rank", "item_id"]),
        (shoppers.purchase_propensity, ["user_id", "float(probability)"]),
        (traffic.traffic_forecast, ["category_id", "window_end", "float(forecast)"]),
    ],
)
def test_no_data_leakage_from_holdout_day(
    spark, odd_dir, odd_rows, tmp_path, query, predicted
):
    max_ts = max(row[5] for row in odd_rows["behavior_log"] if row[5])
    extra_rows = [
        (2**62 + n, 8, 4, 1, "buy" if n % 2 else "pv", max_ts, max_ts)
        for n in range(200)
    ]
    modified_dir = write_feeds(
        tmp_path, behavior_log=odd_rows["behavior_log"] + extra_rows
    )
    before_df, after_df = (
        query(spark, path).selectExpr(*predicted) for path in (odd_dir, modified_dir)
    )
    assert to_multiset(before_df) == to_multiset(after_df)


def test_click_fraud_flags_bots_within_cap_but_not_humans(spark, tmp_path):
    human_clicks = [
        (user, ad, 3000 * ad + 900 * n)
        for user in range(200)
        for ad in range(3)
        for n in range(1 + user % 3)
    ]
    bot_click_counts = {1001: 40, 1002: 100, 1003: 101}
    bot_clicks = [
        (user, 1, 5 * n)
        for user, count in bot_click_counts.items()
        for n in range(count)
    ]
    click_rows = [
        (seq, user, ad, "north", "town", None if second is None else at(second))
        for seq, (user, ad, second) in enumerate(
            human_clicks + bot_clicks + [(None, 1, 0), (1, 1, None)]
        )
    ]
    behavior_rows = [
        (user, user, 1, 1, "pv", at(0), at(0)) for user in range(0, 200, 2)
    ]
    input_dir = write_feeds(
        tmp_path, ad_click_log=click_rows, behavior_log=behavior_rows
    )

    result = records(ads.click_fraud_anomaly_scores(spark, input_dir).orderBy("score"))
    assert len(result) == 200 * 3 + len(bot_click_counts)
    assert [row.user_id for row in result[-3:]] == list(bot_click_counts)
    assert {row.user_id for row in result if row.suspected} == {1001, 1002}
    assert {row.user_id for row in result if row.over_cap} == {1003}


def test_click_fraud_flags_long_click_bursts_in_sample_data(spark, samples):
    result = records(ads.click_fraud_anomaly_scores(spark, f"{samples}/sf0.1"))
    assert all(row.suspected for row in result if 30 <= row.clicks <= 100)
    assert not any(row.suspected for row in result if row.clicks <= 4)
