"""Tests that compare the iterative analyses with Python and NumPy reference implementations."""

from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from footfall.operators.graphs import breadth_first, connected_components, page_rank
from footfall.operators.markov import expected_visits
from footfall.operators.skew import GROUP_LIMIT_SETTING
from footfall.plans import logins, marketing, pages, shoppers
from footfall.session import settings
from tests.helpers import (
    LARGE_DATA_SETTINGS,
    assert_rows,
    at,
    group_rows,
    drop_nulls,
    sort_by_time,
    read_feed,
    records,
    table,
    write_feeds,
)


def load_navigation_graph(data_dir):
    hits = sort_by_time(drop_nulls(read_feed(data_dir, "page_hits"), "ip", "url", "ts"))
    transitions = Counter(
        (a.url, b.url)
        for ip_hits in group_rows(hits, lambda hit: hit.ip).values()
        for a, b in pairwise(ip_hits)
        if a.url != b.url and (b.ts - a.ts).total_seconds() <= 1800
    )
    return {hit.url for hit in hits}, transitions


def build_transition_count_matrix(transitions):
    states = sorted({state for transition in transitions for state in transition})
    matrix = np.zeros((len(states), len(states)))
    for (source, target), count in transitions.items():
        matrix[states.index(source), states.index(target)] = count
    return states, matrix


def stationary_scores(transitions):
    urls, counts = build_transition_count_matrix(transitions)
    counts[counts.sum(axis=1) == 0] = 1
    damped_matrix = 0.85 * counts / counts.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(urls)) - damped_matrix.T, np.full(len(urls), 0.15 / len(urls))
    )
    return dict(zip(urls, scores))


def test_page_importance(spark, data_dir):
    expected = stationary_scores(load_navigation_graph(data_dir)[1])
    scores = dict(pages.page_importance(spark, data_dir).collect())
    assert scores == pytest.approx(expected, abs=1e-9)


def test_page_rank_on_graph_too_large_to_broadcast(spark):
    edges = [
        (1, 2, 0.25),
        (1, 3, 0.75),
        (2, 1, 0.5),
        (2, 4, 0.5),
        (3, 2, 1.0),
        (5, 1, 1.0),
    ]
    edges_df = table(spark, "source bigint, target bigint, share double", edges)
    with settings(spark, LARGE_DATA_SETTINGS):
        scores = dict(page_rank(edges_df, tolerance=1e-4).collect())
    assert scores == pytest.approx(
        stationary_scores({e[:2]: e[2] for e in edges}), abs=1e-4
    )


def test_page_rank_with_skewed_node_split_across_tasks(spark):
    edges = [(0, leaf, 1 / 30) for leaf in range(1, 31)] + [
        (1, 0, 0.5),
        (1, 1, 0.5),
        (2, 0, 1.0),
    ]
    edges_df = table(spark, "source bigint, target bigint, share double", edges)
    with settings(spark, {GROUP_LIMIT_SETTING: "10"}):
        scores = dict(page_rank(edges_df, tolerance=1e-3).collect())
    expected = stationary_scores({edge[:2]: edge[2] for edge in edges})
    assert sum(abs(scores[node] - expected[node]) for node in expected) < 1e-3


def test_multi_source_bfs_handles_skewed_node_cycles_and_long_chain(spark):
    star = [
        edge for leaf in range(100, 130) for edge in ((0, leaf), (leaf, 2), (leaf, 0))
    ]
    edges = [*star, *pairwise(range(2, 10)), (3, 3), (3, 4), (9, 0), (-2, 0), (50, 51)]
    edges_df = table(spark, "source bigint, target bigint", edges)
    roots_df = table(spark, "node bigint", [(0,), (0,), (-1,), (50,)])
    with settings(spark, {GROUP_LIMIT_SETTING: "10"}):
        visited_df = breadth_first(edges_df, roots_df)
    shallow_nodes = [
        (0, 0, None),
        (-1, 0, None),
        (50, 0, None),
        (51, 1, 50),
        (2, 2, 100),
    ]
    leaves = [(n, 1, 0) for n in range(100, 130)]
    chain = [(n, n, n - 1) for n in range(3, 10)]
    assert_rows(visited_df, shallow_nodes + leaves + chain)


def test_click_depth(spark, data_dir):
    urls, transitions = load_navigation_graph(data_dir)
    visited, frontier = {"/": (0, None)}, ["/"]
    while frontier:
        candidates = sorted(
            (b, a) for a, b in transitions if a in frontier and b not in visited
        )
        for url, parent in candidates:
            visited.setdefault(url, (visited[parent][0] + 1, parent))
        frontier = [url for url, _ in candidates]
    expected = [(url, *visited.get(url, (None, None))) for url in urls]
    assert_rows(pages.page_click_depth(spark, data_dir), expected)


def test_click_depth_is_null_without_home_page(spark, tmp_path):
    hits = [
        (n, "192.0.2.1", "-", at(n), "GET", url) for n, url in enumerate(["/a", "/b"])
    ]
    depths_df = pages.page_click_depth(spark, write_feeds(tmp_path, page_hits=hits))
    assert_rows(depths_df, [("/a", None, None), ("/b", None, None)])


def test_attack_rings(spark, data_dir):
    attempts = drop_nulls(read_feed(data_dir, "login_log"), "user_id", "ip")
    failures = [row for row in attempts if row.flag == "fail"]
    rings = []
    for rows in group_rows(failures, lambda row: row.ip).values():
        members = {row.user_id for row in rows}
        overlapping = [ring for ring in rings if ring[0] & members]
        merged = members.union(*(users for users, _ in overlapping)), 1 + sum(
            n for _, n in overlapping
        )
        rings = [ring for ring in rings if ring not in overlapping] + [merged]
    expected = [
        (user, min(users), len(users), ip_count)
        for users, ip_count in rings
        for user in users
    ]
    assert_rows(logins.login_attack_rings(spark, data_dir), expected)


def test_each_long_chain_is_one_connected_component(spark):
    edges_df = spark.range(600).select(
        F.col("id").alias("source"), (F.col("id") + 2).alias("target")
    )
    components = group_rows(
        records(connected_components(edges_df)), lambda row: row.component
    )
    members = sorted(sorted(row.node for row in rows) for rows in components.values())
    assert members == [list(range(0, 602, 2)), list(range(1, 602, 2))]


def test_removal_effects(spark, data_dir):
    events = sort_by_time(
        drop_nulls(read_feed(data_dir, "market_events"), "user_id", "channel", "ts")
    )
    transitions = Counter()
    for user_events in group_rows(events, lambda event: event.user_id).values():
        behaviors = [event.behavior for event in user_events] + ["install"]
        pre_install = user_events[: behaviors.index("install")]
        path = [
            f"in {event.channel}" for event in pre_install if event.behavior == "view"
        ]
        if path:
            transitions.update(
                pairwise(
                    [
                        "Start",
                        *path,
                        "Lost" if pre_install == user_events else "Installed",
                    ]
                )
            )
    states, counts = build_transition_count_matrix(transitions)

    def install_probability(removed_state=None):
        transition_matrix = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        transition_matrix[[state == removed_state for state in states]] = 0
        visits = np.linalg.inv(np.eye(len(states)) - transition_matrix)
        return visits[states.index("Start"), states.index("Installed")]

    result = records(marketing.channel_removal_effect(spark, data_dir))
    channels = [state for state in states if state.startswith("in ")]
    assert sorted(f"in {row.channel}" for row in result) == channels
    for row in result:
        state = f"in {row.channel}"
        assert row.touches == counts[states.index(state)].sum()
        retained_fraction = (
            install_probability(removed_state=state) / install_probability()
        )
        assert row.removal_effect == pytest.approx(1 - retained_fraction)


@pytest.mark.parametrize(
    ("last", "effects"), [("install", (1.0, 0.0)), ("download", (None, None))]
)
def test_removal_effect_handles_non_converting_channel_and_no_installs(
    spark, tmp_path, last, effects
):
    actions = [("u1", "view", "good"), ("u1", last, "good"), ("u2", "view", "dead end")]
    events = [(n, *action, at(n), at(n)) for n, action in enumerate(actions)]
    result_df = marketing.channel_removal_effect(
        spark, write_feeds(tmp_path, market_events=events)
    )
    assert_rows(result_df, [("good", 1, effects[0]), ("dead end", 1, effects[1])])


def test_expected_visits_join_solver_matches_in_memory_solver(spark):
    transitions = [
        ("a", "a", 0.1),
        ("a", "b", 0.2),
        ("b", "a", 0.1),
        ("b", "end", 0.5),
        ("c", "b", 1.0),
    ]
    transitions_df = table(
        spark, "source string, target string, chance double", transitions
    )
    in_memory, join_based = (
        {
            (row.source, row.target): row.visits
            for row in expected_visits(transitions_df, limit).collect()
        }
        for limit in (4, 3)
    )
    assert join_based == pytest.approx(in_memory)


def test_frequent_itemsets(spark, data_dir):
    rows = drop_nulls(read_feed(data_dir, "behavior_log"), "user_id", "item_id", "ts")
    purchases = group_rows(
        [r for r in rows if r.behavior == "buy"], lambda r: (r.user_id, r.ts.date())
    )
    baskets = [{row.item_id for row in basket} for basket in purchases.values()]

    def mine_itemsets(prefix, prefix_baskets):
        for item in sorted(set().union(*prefix_baskets)):
            matching_baskets = [basket for basket in prefix_baskets if item in basket]
            if (not prefix or item > prefix[-1]) and len(matching_baskets) >= max(
                2, len(baskets) / 2000
            ):
                item_ids = ",".join(map(str, [*prefix, item]))
                yield item_ids, len(prefix) + 1, len(matching_baskets), len(
                    matching_baskets
                ) / len(baskets)
                yield from mine_itemsets([*prefix, item], matching_baskets)

    assert_rows(shoppers.frequent_baskets(spark, data_dir), mine_itemsets([], baskets))


def test_frequent_itemsets_with_very_large_basket(spark, tmp_path):
    purchases = [(-1, item) for item in range(1500)] + [
        (item // 2, item) for item in range(1500)
    ]
    rows = [
        (seq, *purchase, 1, "buy", at(0), at(0))
        for seq, purchase in enumerate(purchases)
    ]
    itemsets_df = shoppers.frequent_baskets(
        spark, write_feeds(tmp_path, behavior_log=rows)
    )
    expected_itemsets = [
        *map(str, range(1500)),
        *(f"{item},{item + 1}" for item in range(0, 1500, 2)),
    ]
    assert_rows(
        itemsets_df.select("item_ids", "baskets"),
        [(itemset, 2) for itemset in expected_itemsets],
    )
