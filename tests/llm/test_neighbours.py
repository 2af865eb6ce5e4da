from collections import defaultdict
from math import inf, nan

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from footfall.llm import neighbours, queries
from footfall.llm.centroids import CentroidGraph, fit_balanced_centroids
from tests.llm import corpora

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>"


def brute_force_knn(vectors, query_id, k):
    ids = list(vectors)
    matrix = np.array(list(vectors.values()), np.float64)
    scores = np.cumsum(matrix * np.array(vectors[query_id], np.float64), axis=1)[
        :, -1
    ].tolist()
    hits = [hit for hit in zip(ids, scores) if hit[0] != query_id]
    return sorted(hits, key=lambda hit: (-hit[1], hit[0]))[:k]


def group_by_query(rows):
    hits_by_query = defaultdict(list)
    for row in sorted(rows):
        assert row.rank == len(hits_by_query[row.query_id]) + 1
        hits_by_query[row.query_id].append((row.vec_id, row.score))
    return hits_by_query


def recall(vectors, rows, k):
    hits_by_query = group_by_query(rows)
    assert set(hits_by_query) == {i for i in vectors if i % 20 == 0}
    assert all(
        hits == sorted(set(hits), key=lambda h: (-h[1], h[0]))
        for hits in hits_by_query.values()
    )
    assert {len(hits) for hits in hits_by_query.values()} == {k}
    true_hits = [
        set(hits) & set(brute_force_knn(vectors, query_id, k))
        for query_id, hits in hits_by_query.items()
    ]
    return np.mean([len(hits) / k for hits in true_hits])


def test_report_meets_recall_target_with_exact_scores(spark, corpus_dir, corpus):
    vectors = {row["vec_id"]: row["embedding"] for row in corpus["embeddings"]}
    assert (
        recall(
            vectors, queries.find_nearest_neighbours(spark, corpus_dir).collect(), 20
        )
        >= 0.9
    )


def test_recall_with_varying_norms_many_duplicates_and_small_tiles(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(40, 16))
    matrix = centres[rng.integers(0, 40, 3000)] + rng.normal(size=(3000, 16)) / 5
    matrix *= rng.uniform(0.5, 2, (3000, 1))
    matrix[::3] = 2.5 * centres[0]
    vectors = dict(enumerate(matrix.astype(np.float32).tolist()))
    vectors_df = spark.createDataFrame(list(vectors.items()), VECTORS_SCHEMA)
    queries_df = vectors_df.where("vec_id % 20 = 0")

    index = neighbours.build_index(vectors_df)
    replica_counts = [
        row[0] for row in index.postings.select(F.size("lists")).collect()
    ]
    assert (len(replica_counts), min(replica_counts)) == (3000, 1) and 1 < max(
        replica_counts
    ) <= 4
    ratio = neighbours.calibrate_pruning_ratio(
        index, queries_df, 10, 0.96, sample_queries=50
    )
    rows = neighbours.search(index, queries_df, 10, ratio, tile_rows=32).collect()
    assert recall(vectors, rows, 10) >= 0.9
    assert group_by_query(rows)[60] == brute_force_knn(vectors, 60, 10)


def test_prunes_excess_duplicate_vectors_and_keeps_results_exact(spark):
    matrix = np.random.default_rng(3).normal(size=(300, 4))
    matrix[::3], matrix[1::30] = [3, 3, 0, 0], [0, 0, -3, 3]
    vectors = dict(enumerate(matrix.astype(np.float32).tolist()))
    vectors_df = spark.createDataFrame(list(vectors.items()), VECTORS_SCHEMA)

    index = neighbours.build_index(vectors_df)
    pruned_ids = {*range(0, 300, 3)[6:], *range(1, 300, 30)[6:]}
    assert {row.vec_id for row in index.contenders(5).collect()} == set(
        vectors
    ) - pruned_ids
    rows = neighbours.search(index, vectors_df, 5, ratio=inf).collect()
    assert group_by_query(rows) == {
        query_id: brute_force_knn(vectors, query_id, 5) for query_id in vectors
    }


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(
    spark, without_broadcasts
):
    valid_vectors = {
        0: [1.0, 0.0],
        1: [1.0, 0.0],
        2: [1.0, 0.0],
        -20: [-3.0, 1.0],
        5: [0.0, 2.0],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [nan, 1.0],
        [-inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    rows = [
        *valid_vectors.items(),
        (5, [0.0, 2.0]),
        (5, [9.0, 9.0]),
        (None, [4.0, 4.0]),
    ]
    rows += [(20 * n, vector) for n, vector in enumerate(invalid_vectors, 1)]
    vectors_df = corpora.with_conflicting_columns(
        spark.createDataFrame(rows, VECTORS_SCHEMA)
    )
    hits = neighbours.nearest_neighbours(
        vectors_df, vectors_df.where("vec_id % 20 = 0")
    ).collect()
    assert group_by_query(hits) == {
        query_id: brute_force_knn(valid_vectors, query_id, 20) for query_id in (0, -20)
    }


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [2.0])]])
def test_returns_no_rows_without_queries_or_candidates(spark, rows):
    vectors_df = spark.createDataFrame(rows, VECTORS_SCHEMA)
    result_df = neighbours.nearest_neighbours(
        vectors_df, vectors_df.where("vec_id % 20 = 0")
    )
    assert (
        result_df.columns == ["query_id", "rank", "vec_id", "score"]
        and result_df.collect() == []
    )


def search_tiles(vectors, query_ids, posting_lists, k):
    rows = [
        {"tile": tile, "asks": is_query, "vec_id": vec_id, "embedding": vectors[vec_id]}
        for tile, candidate_ids in enumerate(posting_lists)
        for is_query, ids in ((True, query_ids), (False, candidate_ids))
        for vec_id in ids
    ]
    results = pa.table(
        neighbours._score_tiles(k, pa.RecordBatch.from_pylist(rows))
    ).to_pylist()
    return {
        row["query_id"]: [(h["vec_id"], -h["cost"]) for h in row["hits"]]
        for row in results
    }


def test_computes_exact_scores_only_for_top_k_across_tiles(monkeypatch):
    vectors = dict(enumerate(np.random.default_rng(5).normal(size=(400, 8)).tolist()))
    pair_counts = []
    original_cut_to_best = neighbours._cut_to_best

    def cut_to_best_spy(*args):
        pair_counts.append(len(args[2]))
        return original_cut_to_best(*args)

    monkeypatch.setattr(neighbours, "_cut_to_best", cut_to_best_spy)
    actual = search_tiles(
        vectors, range(150), [range(n, 400, 10) for n in range(10)], 5
    )
    assert actual == {
        query_id: brute_force_knn(vectors, query_id, 5) for query_id in range(150)
    }
    assert sum(pair_counts) == 150 * 5


@pytest.mark.parametrize("k", [1, 5, 100])
@pytest.mark.parametrize("distinct", [2, 60])
def test_deduplicates_neighbours_with_ties_and_overlapping_or_empty_tiles(k, distinct):
    matrix = np.random.default_rng(6).normal(size=(distinct, 8))
    vectors = {vec_id: matrix[vec_id % distinct].tolist() for vec_id in range(60)}
    posting_lists = [[7], range(20, 60), [], range(20, 60), range(40), range(60)]
    actual = search_tiles(vectors, [0, 7, 59], posting_lists, k)
    assert actual == {
        query_id: brute_force_knn(vectors, query_id, k) for query_id in (0, 7, 59)
    }


def test_top_k_merge_sorts_once_per_step_without_pairwise_comparison(spark, capsys):
    hit_lists = [
        [(-2.0, 9), (-1.0, 4)],
        [(-2.0, 9), (-1.0, 3), (-1.0, 4)],
        [(0.5, 1)],
        [],
    ]
    rows = [(1, hits) for hits in hit_lists * 2] + [(2, [(0.0, 9)])] * 3
    ranked_df = neighbours._merge_top_k_hits(
        spark.createDataFrame(rows, neighbours._HITS_SCHEMA), 3
    )
    ranked_df.explain("formatted")
    plan = capsys.readouterr().out
    assert "array_distinct" not in plan and plan.count("sort_array") == 2
    assert group_by_query(ranked_df.collect()) == {
        1: [(9, 2.0), (3, 1.0), (4, 1.0)],
        2: [(9, 0.0)],
    }


def test_graph_search_finds_nearest_balanced_centroid_without_visiting_most_nodes():
    points = np.random.default_rng(1).normal(size=(32_000, 8))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    graph = CentroidGraph(fit_balanced_centroids(points, 1000, seed=0), seed=0)
    nearest = [
        graph.distances(point, np.arange(1000)).argmin() for point in points[:8000]
    ]
    assert np.bincount(nearest).max() <= 4 * 8
    results = [graph.search(point, beam=8)[0] for point in points[:300]]
    assert (
        np.mean([visited[0] == expected for visited, expected in zip(results, nearest)])
        >= 0.95
    )
    assert np.mean([len(visited) for visited in results]) < 400


def test_graph_search_reaches_dense_clusters_of_near_duplicates():
    rng = np.random.default_rng(2)
    points = rng.normal(size=(16_000, 64))
    points[:1500] = (
        np.repeat(points[:5], 300, axis=0) + rng.normal(size=(1500, 64)) / 20
    )
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    graph = CentroidGraph(fit_balanced_centroids(points, 500, seed=0), seed=0)
    assert all(graph.search(point, beam=8)[1][0] < 0.1 for point in points[:1500:50])


@pytest.mark.parametrize("count", [1, 2, 5, 13, 400])
@pytest.mark.parametrize("within", [1, 1.15, inf])
def test_batched_graph_search_matches_single_point_search(count, within):
    rng = np.random.default_rng(4)
    points = rng.normal(size=(900, 12))
    # Duplicated basis vectors are equidistant from many centroids and coincide with some.
    points[::2] = np.eye(12)[rng.integers(0, 12, 450)]
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    graph = CentroidGraph(fit_balanced_centroids(points, count, seed=0), seed=0)
    single_results = [graph.search(point, beam=8) for point in points]
    expected = [
        nodes[distances <= within * distances[0]].tolist()
        for nodes, distances in single_results
    ]
    assert [nodes.tolist() for nodes in graph.nearest(points, 8, within)] == expected
    assert list(graph.nearest(points[:0], 8, within)) == []
