"""Approximate nearest neighbour search by inner product, over balanced posting lists.

The design follows SPANN (Chen et al., 2021). Only the centroids are held in memory, in a graph. A
vector near a cluster boundary is replicated to several lists. A query probes the lists whose
centroids are within a ratio of its distance to the nearest one, and scores their vectors exactly.
For clustering, an extra dimension projects all vectors onto a sphere, where maximum inner product
is equivalent to minimum distance.

Inputs have the columns `vec_id` and `embedding`; others are ignored. A row is dropped if its id is
null, or if its vector is null, all zero, has non-finite values or does not match the index's
dimensions. Rows are deduplicated by id, keeping the minimum vector. Score ties go to the smaller
`vec_id`.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from footfall.llm.centroids import CentroidGraph, fit_balanced_centroids
from footfall.llm.rows import hash_sample
from footfall.llm.tasks import map_batches, map_groups, with_computed_columns
from footfall.llm.text import lengths_to_offsets
from footfall.operators.joins import Lookup
from footfall.storage import frees_intermediates, materialize

_RESULT_SCHEMA = "query_id bigint, rank int, vec_id bigint, score double"
_HITS_SCHEMA = "query_id bigint, hits array<struct<cost: double, vec_id: bigint>>"
_RANK_SORT_KEYS = [
    ("query_id", "ascending"),
    ("score", "descending"),
    ("vec_id", "ascending"),
]
_BEAM_WIDTH = 8
_ROWS_PER_BATCH = 20_000
_QUERIES_PER_BATCH = 128
_MERGE_GROUPS = 32


@dataclass(frozen=True)
class PostingIndex:
    """The centroid graph and a materialized postings table `(vec_id, embedding, lists)`.

    `lists` is ordered nearest first. `home_sizes` counts the vectors nearest to each list.
    """

    graph: CentroidGraph
    postings: DataFrame
    home_sizes: np.ndarray

    @property
    def dimensions(self) -> int:
        """The dimensionality of the indexed vectors."""
        return self.graph.centroids.shape[1] - 1

    def contenders(self, k: int) -> DataFrame:
        """Return the postings that can appear in a query's top `k`.

        Duplicate vectors tie, so only the `k + 1` with the smallest ids are needed, as one may be
        the query itself. This avoids pairwise comparison within large duplicate groups. The groups
        are detected by hash and truncated in each task before their vectors are shuffled.
        """
        hashed = self.postings.withColumn("hash", F.xxhash64("embedding"))
        hash_counts = hashed.groupBy("hash").count()
        hot_keys = Lookup.of(hash_counts.where(F.col("count") > k + 1).select("hash"))
        if not hot_keys.count:
            return self.postings
        row_num = F.row_number().over(
            Window.partitionBy("hash", "embedding").orderBy("vec_id")
        )
        duplicates = hot_keys.join_to(hashed, ["hash"], "left_semi").withColumn(
            "place", row_num
        )
        capped = duplicates.where(F.col("place") <= k + 1).drop("place")
        return (
            hot_keys.join_to(hashed, ["hash"], "left_anti")
            .unionByName(capped)
            .drop("hash")
        )


@frees_intermediates
def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.96
) -> DataFrame:
    """Index `vectors`, calibrate the pruning ratio to the target `recall`, and run `search`."""
    index = build_index(vectors)
    if index is None:
        return vectors.sparkSession.createDataFrame([], _RESULT_SCHEMA)
    return search(index, queries, k, calibrate_pruning_ratio(index, queries, k, recall))


def build_index(
    vectors: DataFrame,
    replicas: int = 4,
    boundary_ratio: float = 1.15,
    max_lists: int = 16_384,
    sample_rows: int = 131_072,
    seed: int = 0,
) -> PostingIndex | None:
    """Index the vectors with the most common dimensionality, or return None if no row is valid.

    For `n` vectors, `4 * sqrt(n)` centroids, capped at `max_lists`, are fitted on a hash sample of
    at most `sample_rows` rows. Each vector is assigned to up to `replicas` lists whose squared
    distance is within `boundary_ratio` of the minimum.
    """
    sq_norm = F.aggregate(
        "embedding", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    by_dim = vectors.where(_is_valid_vector()).groupBy(
        F.size("embedding").alias("dimensions")
    )
    dim_stats = by_dim.agg(
        F.count("*").alias("rows"), F.sqrt(F.max(sq_norm)).alias("radius")
    )
    stats = dim_stats.orderBy(F.desc("rows"), "dimensions").first()
    if stats is None:
        return None
    valid_vectors = _clean_vectors(vectors, stats.dimensions)
    radius = stats.radius
    num_lists = min(max_lists, ceil(4 * sqrt(stats.rows)))
    _, sample = _sample_vectors(
        vectors, min(sample_rows, 32 * num_lists), stats.dimensions, seed
    )
    graph = CentroidGraph(
        fit_balanced_centroids(_project_to_sphere(sample, radius), num_lists, seed),
        seed,
    )

    def assign_lists(embeddings: pa.Array) -> dict:
        points = _project_to_sphere(_to_matrix(embeddings), radius)
        lists = [
            nodes[:replicas]
            for nodes in graph.nearest(points, _BEAM_WIDTH, boundary_ratio)
        ]
        return {"lists": pa.array(lists, pa.list_(pa.int64()))}

    postings = materialize(
        with_computed_columns(
            valid_vectors, assign_lists, [F.col("embedding")], "lists array<bigint>"
        )
    )
    cluster_sizes = np.zeros(len(graph.centroids), np.int64)
    for list_id, size in postings.groupBy(F.col("lists")[0]).count().collect():
        cluster_sizes[list_id] = size
    return PostingIndex(graph, postings, cluster_sizes)


def calibrate_pruning_ratio(
    index: PostingIndex,
    queries: DataFrame,
    k: int,
    recall: float,
    sample_queries: int = 256,
) -> float:
    """Find the smallest pruning ratio that achieves the target `recall`.

    Ground truth comes from brute-force search on a hash sample of at most `sample_queries` queries.
    """
    ids, vectors = _sample_vectors(queries, sample_queries, index.dimensions, seed=1)

    def exact_search(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            all_ids = np.concatenate([ids, batch["vec_id"].to_numpy()])
            all_vectors = np.concatenate([vectors, _to_matrix(batch["embedding"])])
            tile = np.arange(len(ids)), np.arange(len(ids), len(all_ids))
            yield _build_hit_lists(*_find_top_k_pairs(all_ids, all_vectors, [tile], k))

    exact = _merge_top_k_hits(
        map_batches(index.contenders(k).drop("lists"), exact_search, _HITS_SCHEMA), k
    )
    hits = (
        index.postings.join(F.broadcast(exact), "vec_id")
        .select("query_id", "lists")
        .collect()
    )
    points = dict(zip(ids.tolist(), _project_queries(vectors)))
    nearest = {
        query: index.graph.search(point, _BEAM_WIDTH)[1][0]
        for query, point in points.items()
    }
    ratios = [
        index.graph.distances(points[query], lists).min() / nearest[query]
        for query, lists in hits
    ]
    return max(1.0, np.quantile(ratios or [1.0], recall, method="higher")) * (1 + 1e-9)


def search(
    index: PostingIndex, queries: DataFrame, k: int, ratio: float, tile_rows: int = 1024
) -> DataFrame:
    """Return `(query_id, rank, vec_id, score)` for each query's top `k`, excluding its own id.

    Lists beyond `ratio` are probed only as needed to reach `k` candidates. A list with more than
    `tile_rows` vectors or queries is scored in tiles of about that many of each.
    """
    graph = index.graph
    cluster_sizes = index.home_sizes

    def probe(embeddings: pa.Array) -> dict:
        points = _project_queries(_to_matrix(embeddings))
        lists = [
            _select_probe_lists(graph, cluster_sizes, point, ratio, k + 1)
            for point in points
        ]
        return {"lists": pa.array(lists, pa.list_(pa.int64()))}

    valid_queries = _clean_vectors(queries, index.dimensions)
    probes = materialize(
        with_computed_columns(
            valid_queries, probe, [F.col("embedding")], "lists array<bigint>"
        )
    )
    postings = index.contenders(k).withColumn("asks", F.lit(False))
    combined = postings.union(probes.withColumn("asks", F.lit(True)))
    entries = combined.withColumn("list", F.explode("lists")).drop("lists")

    is_query = F.col("asks")
    blocks, parts = (
        F.ceil(F.count_if(side) / tile_rows) for side in (is_query, ~is_query)
    )
    tile_counts = entries.groupBy("list").agg(
        blocks.alias("blocks"), parts.alias("parts")
    )
    joined = Lookup.of(tile_counts.where(F.least("blocks", "parts") > 0)).join_to(
        entries, ["list"]
    )
    salt = F.pmod(
        F.xxhash64("vec_id"),
        F.when(is_query, F.col("blocks")).otherwise(F.col("parts")),
    )
    fanout = F.when(is_query, F.col("parts")).otherwise(F.col("blocks"))
    block_and_part = F.when(is_query, F.array(salt, "other")).otherwise(
        F.array("other", salt)
    )
    tile_id = F.xxhash64("list", block_and_part)
    replicated = joined.withColumn("other", F.explode(F.sequence(F.lit(0), fanout - 1)))
    tiles = replicated.select(tile_id.alias("tile"), "asks", "vec_id", "embedding")
    return _merge_top_k_hits(
        map_groups(
            tiles, "tile", partial(_score_tiles, k), _HITS_SCHEMA, _ROWS_PER_BATCH
        ),
        k,
    )


def _is_valid_vector() -> Column:
    finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    return (
        F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    )


def _clean_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    valid_vectors = vectors.where(
        _is_valid_vector() & (F.size("embedding") == dimensions)
    )
    by_id = valid_vectors.groupBy(F.col("vec_id").cast("bigint").alias("vec_id"))
    return by_id.agg(F.min("embedding").alias("embedding"))


def _sample_vectors(
    vectors: DataFrame, max_rows: int, dimensions: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    id_hash = F.xxhash64("vec_id", F.lit(seed))
    sample = hash_sample(
        _clean_vectors(vectors, dimensions), id_hash, max_rows, vectors.count()
    ).toArrow()
    values = sample["embedding"].combine_chunks().flatten().to_numpy()
    return sample["vec_id"].to_numpy(), values.astype(np.float64).reshape(
        -1, dimensions
    )


def _to_matrix(embeddings: pa.Array) -> np.ndarray:
    return (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )


def _project_to_sphere(vectors: np.ndarray, radius: float) -> np.ndarray:
    scaled = vectors / radius
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )


def _project_queries(vectors: np.ndarray) -> np.ndarray:
    return np.pad(
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True), ((0, 0), (0, 1))
    )


def _select_probe_lists(
    graph: CentroidGraph,
    cluster_sizes: np.ndarray,
    point: np.ndarray,
    ratio: float,
    candidates: int,
) -> np.ndarray:
    beam_width = _BEAM_WIDTH
    while True:
        nodes, distances = graph.search(point, beam_width, ratio)
        cum_sizes = lengths_to_offsets(cluster_sizes[nodes])
        if cum_sizes[-1] >= candidates or len(nodes) == len(cluster_sizes):
            return nodes[
                (distances <= ratio * distances[0]) | (cum_sizes[:-1] < candidates)
            ]
        beam_width *= 2


def _score_tiles(k: int, batch: pa.RecordBatch) -> dict:
    ids = batch["vec_id"].to_numpy()
    vectors = _to_matrix(batch["embedding"])
    is_query = batch["asks"].to_numpy(zero_copy_only=False)
    boundaries = np.flatnonzero(np.diff(batch["tile"].to_numpy())) + 1
    rows_by_tile = np.split(np.arange(len(ids)), boundaries)
    tiles = [(rows[is_query[rows]], rows[~is_query[rows]]) for rows in rows_by_tile]
    return _build_hit_lists(*_find_top_k_pairs(ids, vectors, tiles, k))


class _TopKScores:
    """The running top `k` inner products of each query across the tiles of one batch."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self._ids = ids
        self._vectors = vectors
        self._k = k
        unique_ids, self._numbers = np.unique(ids, return_inverse=True)
        self._products = np.full((len(unique_ids), k), -np.inf)
        self._counted = np.zeros(len(unique_ids), bool)
        norms = np.sqrt(np.vecdot(vectors, vectors))
        self._slack = 1e-12 * norms * norms.max(initial=0)

    def bar(self, asking: np.ndarray) -> np.ndarray:
        """Return each query's top-k score threshold, minus a tolerance for rounding error."""
        return self._products[self._numbers[asking], 0] - self._slack[asking]

    def short_list(
        self, asking: np.ndarray, posted: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Update the top `k` from a tile; return the row pairs meeting the threshold, with scores.

        `asking` and `posted` are the row indices of the tile's queries and postings.
        """
        scores = self._vectors[asking] @ self._vectors[posted].T
        self_match = self._ids[asking, None] == self._ids[posted]
        scores[self_match] = -np.inf
        # A vector replicated to several lists must count only once towards the top k.
        already_seen = np.flatnonzero(self._counted[self._numbers[posted]])
        self._counted[self._numbers[posted]] = True
        for start in range(0, len(asking), _QUERIES_PER_BATCH):
            queries = self._numbers[asking[start : start + _QUERIES_PER_BATCH]]
            merged = np.hstack(
                [scores[start : start + _QUERIES_PER_BATCH], self._products[queries]]
            )
            merged[:, already_seen] = -np.inf
            self._products[queries] = np.partition(merged, -self._k)[:, -self._k :]
        candidates = np.flatnonzero(~self_match & (scores >= self.bar(asking)[:, None]))
        rows, columns = np.divmod(candidates, len(posted))
        return asking[rows], posted[columns], scores[rows, columns]


def _find_top_k_pairs(
    ids: np.ndarray,
    vectors: np.ndarray,
    tiles: list[tuple[np.ndarray, np.ndarray]],
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return `(query_id, vec_id, score)` for each query's top `k` vectors across all `tiles`.

    Each tile holds the row indices of its queries and postings. Rounding in a matrix product
    depends on the shapes, so it is used only to select candidates. Only those candidates are
    rescored exactly and sorted.
    """
    top_k = _TopKScores(ids, vectors, k)
    candidates = []
    for query_rows, posting_rows in tiles:
        candidates.append(top_k.short_list(query_rows, posting_rows))
        if len(candidates[-1][0]) > 2 * k * len(query_rows):
            # Resolve large sets of ties early so that they do not accumulate across tiles.
            candidates[-1] = _cut_to_best(ids, vectors, *candidates[-1][:2], k)
    query_rows, posting_rows, scores = map(np.concatenate, zip(*candidates))
    candidates.clear()
    meets_threshold = scores >= top_k.bar(query_rows)
    query_rows = query_rows[meets_threshold]
    posting_rows = posting_rows[meets_threshold]
    query_rows, posting_rows, scores = _cut_to_best(
        ids, vectors, query_rows, posting_rows, k
    )
    return ids[query_rows], ids[posting_rows], scores


def _cut_to_best(
    ids: np.ndarray, vectors: np.ndarray, asking: np.ndarray, posted: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Score and deduplicate row pairs, keeping each query's top `k`, sorted by query and rank.

    Scores are summed in component order, so equal vectors always get equal scores.
    """
    scores = np.zeros(len(asking))
    for component in map(np.ascontiguousarray, vectors.T):
        scores += component[asking] * component[posted]
    pairs = pa.record_batch(
        {"query_id": ids[asking], "score": scores, "vec_id": ids[posted]}
    )
    order = pc.sort_indices(pairs, _RANK_SORT_KEYS).to_numpy()
    is_duplicate = (np.diff(ids[asking[order]]) == 0) & (
        np.diff(ids[posted[order]]) == 0
    )
    order = np.delete(order, np.flatnonzero(is_duplicate))
    query_ids = ids[asking[order]]
    order = order[np.arange(len(order)) - np.searchsorted(query_ids, query_ids) < k]
    return asking[order], posted[order], scores[order]


def _build_hit_lists(queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> dict:
    query_ids, counts = np.unique(queries, return_counts=True)
    hits = pa.StructArray.from_arrays([-scores, ids], ["cost", "vec_id"])
    lists = pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(counts), pa.int32()), hits
    )
    return {"query_id": query_ids, "hits": lists}


def _merge_top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    """Merge each query's hit lists with a two-stage aggregation, so no group collects them all."""

    def is_first_occurrence(hit: Column, i: Column) -> Column:
        return ~hit["vec_id"].eqNullSafe(F.get("hits", i - 1)["vec_id"])

    def merge_hits(groups: GroupedData) -> DataFrame:
        ordered = groups.agg(
            F.sort_array(F.flatten(F.collect_list("hits"))).alias("hits")
        )
        # Sorting makes duplicates adjacent. `array_distinct` would compare every pair of structs.
        return ordered.select(
            "query_id",
            F.slice(F.filter("hits", is_first_occurrence), 1, k).alias("hits"),
        )

    partial_hits = merge_hits(
        hits.groupBy("query_id", F.pmod(F.hash("hits"), F.lit(_MERGE_GROUPS)))
    )
    ranked = merge_hits(partial_hits.groupBy("query_id")).select(
        "query_id", F.posexplode("hits")
    )
    score = (0.0 - F.col("col.cost")).alias("score")
    return ranked.select(
        "query_id", (F.col("pos") + 1).alias("rank"), "col.vec_id", score
    )
