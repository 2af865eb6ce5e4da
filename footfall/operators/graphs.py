"""Iterative graph algorithms over edge DataFrames with columns `(source, target)`.

Each pass checkpoints its result to shared storage, so lineage stays short and a lost executor costs
at most one pass. Intermediate tables are released once no later pass reads them. Skew from
high-degree nodes is handled by the salted joins in `operators.joins`.

PageRank and BFS partition their edges once and add a self-loop to every node to carry its state
forward. Each step is then one join and one aggregation, and each pass runs several steps.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from math import ceil, isclose

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.joins import Lookup, SaltedTable
from footfall.operators.skew import get_group_limit
from footfall.session import settings
from footfall.storage import (
    Scratch,
    frees_intermediates,
    materialize,
    materialize_measured,
)

_STEPS_PER_PASS = 6


@frees_intermediates
def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Return PageRank as `(node, score)`, the stationary distribution of a random walk.

    The `share` column is each edge's fraction of its source's outgoing weight. The walk follows an
    edge with probability `damping`; otherwise, and from dangling nodes, it teleports to a random
    node. The L1 error of the scores is less than `tolerance`.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError(
            "the walk needs a damping below 1 and a tolerance above 0 to settle"
        )
    endpoints = F.stack(F.lit(2), "source", F.lit(False), "target", F.lit(True))
    by_name = edges.select(endpoints.alias("name", "dead_end")).groupBy("name")
    # Shuffle numeric IDs instead of potentially long names. Materializing keeps the IDs stable.
    nodes = Lookup.of(
        by_name.agg(F.bool_and("dead_end").alias("dead_end")).withColumn(
            "node", F.monotonically_increasing_id()
        )
    )
    if not nodes.count:
        return nodes.table.select(
            F.col("name").alias("node"), F.lit(0.0).alias("score")
        )
    weighted_edges = edges.select("source", "target", "share")
    indexed_edges = _relabel_edges(
        weighted_edges, nodes.only("name", "node"), "name", "node"
    )
    with _partitioned_edges(indexed_edges, nodes.table.drop("name")) as salted_edges:
        scores = _run_power_iteration(
            salted_edges, nodes.only("node"), damping, tolerance
        )
    return nodes.join_to(scores, ["node"]).select(F.col("name").alias("node"), "score")


@contextmanager
def _partitioned_edges(edges: DataFrame, nodes: DataFrame) -> Iterator[SaltedTable]:
    """Yield the edges plus a self-loop (`stays`) per `node`, partitioned for joins on `source`.

    Inside the context, per-node aggregates are co-partitioned with the edges. Each step then needs
    one shuffle, which is cheaper than a broadcast even for a small graph.
    """
    loop_columns = {
        "source": F.col("node"),
        "target": F.col("node"),
        "stays": F.lit(True),
    }
    graph_edges = edges.withColumn("stays", F.lit(False))
    self_loops = nodes.withColumns(loop_columns).drop("node")
    all_edges = graph_edges.unionByName(self_loops, allowMissingColumns=True)
    materialized, metrics = materialize_measured(all_edges, count=F.count("*"))
    salted_edges = SaltedTable(materialized, ["source"], metrics["count"])

    spark = edges.sparkSession
    max_partitions = ceil(metrics["count"] / get_group_limit(edges)) or 1
    num_partitions = min(
        max_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    overrides = {
        "spark.sql.shuffle.partitions": str(num_partitions),
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, overrides), salted_edges.partitioned():
        yield salted_edges


def _run_power_iteration(
    salted_edges: SaltedTable, nodes: Lookup, damping: float, tolerance: float
) -> DataFrame:
    """Run power iteration until convergence, with several steps per pass.

    Every step adds a teleport mass of 1 to each node, so all steps reuse the same generated code.
    The scores converge to a multiple of the solution, at least at the rate `damping`. Between
    passes they are rescaled so that outgoing and incoming teleport mass are equal.
    """
    score = F.col("score")
    previous_score = F.col("before")
    is_self_loop = F.col("stays")
    next_source = F.col("target").alias("source")
    aggregates = [
        F.sum(
            F.when(is_self_loop, 1.0).otherwise(score * F.col("share") * damping)
        ).alias("score"),
        F.max(F.when(is_self_loop, previous_score)).alias("before"),
        F.bool_or("dead_end").alias("is_stuck"),
    ]
    metric_exprs = {
        "mass": F.sum(score),
        "stuck": F.sum(F.when(F.col("is_stuck"), score).otherwise(0.0)),
        "moved": F.sum(F.abs(score - previous_score)),
    }

    contraction = damping**_STEPS_PER_PASS
    residuals = []
    scores = nodes.table.toDF("source")
    initial_score = F.lit(1 / (1 - damping))
    with Scratch() as scratch:
        while True:
            scores = scores.select(
                "source", initial_score.alias("score"), initial_score.alias("before")
            )
            for _ in range(_STEPS_PER_PASS):
                scores = salted_edges.join(scores).groupBy(next_source).agg(*aggregates)
            scores, metrics = materialize_measured(scores, **metric_exprs)
            scratch.keep_only(scores)
            if (
                2 * metrics["moved"] * contraction / (1 - contraction)
                < tolerance * metrics["mass"]
            ):
                return scores.select("source", score / metrics["mass"]).toDF(
                    "node", "score"
                )
            residuals.append(metrics["moved"] / metrics["mass"])
            if factor := _extrapolation_factor(residuals):
                residuals.clear()
            teleport_mass = (
                (1 - damping) * metrics["mass"] + damping * metrics["stuck"]
            ) / nodes.count
            initial_score = ((1 + factor) * score - factor * previous_score) / (
                (1 + factor) * teleport_mass - factor
            )


def _extrapolation_factor(residuals: list[float]) -> float:
    """Return the Aitken extrapolation factor, or 0 unless the residuals decay fast and steadily.

    The factor estimates the sum of all future residuals as a multiple of the latest one.
    """
    if len(residuals) < 3:
        return 0.0
    previous_rate = residuals[-2] / residuals[-3]
    rate = residuals[-1] / residuals[-2]
    return (
        rate / (1 - rate)
        if rate < 0.5 and isclose(rate, previous_rate, rel_tol=0.1)
        else 0.0
    )


@frees_intermediates
def breadth_first(edges: DataFrame, roots: DataFrame) -> DataFrame:
    """Return `(node, depth, via)` for every node reachable from the `node` column of `roots`.

    `via` is the smallest predecessor on a shortest path. In each step, only the frontier (the
    `fresh` nodes discovered in the previous step) sends messages along its edges.
    """
    depth = F.col("depth")
    is_self_loop = F.col("stays")
    current_state = F.struct(depth, "via", F.lit(False).alias("fresh"))
    message = F.struct(
        (depth + 1).alias("depth"), F.col("source").alias("via"), "fresh"
    )
    shortest = F.min(F.when(is_self_loop, current_state).otherwise(message))
    aggregates = [shortest[name].alias(name) for name in ("depth", "via", "fresh")]
    is_active = is_self_loop | F.col("fresh")
    next_source = F.col("target").alias("source")

    edges = materialize(edges.select("source", "target"))
    roots = materialize(roots.select("node"))
    null_predecessor = F.lit(None).cast(edges.schema["source"].dataType)
    visited = roots.select("node", F.lit(0), null_predecessor, F.lit(True))
    visited = visited.toDF("source", "depth", "via", "fresh")
    nodes = roots.union(edges.select("target")).distinct()
    with _partitioned_edges(edges, nodes) as salted_edges, Scratch() as scratch:
        while True:
            for _ in range(_STEPS_PER_PASS):
                visited = (
                    salted_edges.join(visited)
                    .where(is_active)
                    .groupBy(next_source)
                    .agg(*aggregates)
                )
            visited, metrics = materialize_measured(visited, fresh=F.count_if("fresh"))
            scratch.keep_only(visited)
            if not metrics["fresh"]:
                return visited.select(F.col("source").alias("node"), "depth", "via")


@frees_intermediates
def connected_components(edges: DataFrame) -> DataFrame:
    """Return `(node, component)` for undirected edges, labelling each component by a member node.

    Nodes are 64-bit integers. Each pass contracts every node into the one with the lowest hash
    among itself and its neighbours (based on Bögeholz, Brand and Todor, 2020). Hashing randomizes
    the node order, so a long chain shrinks by a constant factor per pass and a star collapses in
    two passes.
    """
    both_directions = F.stack(F.lit(2), "source", "target", "target", "source").alias(
        "node", "neighbour"
    )
    candidate = F.explode(F.array("node", "neighbour")).alias("option")
    representative = F.min_by("option", F.xxhash64("option")).alias("component")
    canonical_edge = {
        "source": F.least("source", "target"),
        "target": F.greatest("source", "target"),
    }
    mappings, metrics = [], {"edges": None}
    with Scratch() as scratch:
        while metrics["edges"] != 0:
            candidates = edges.select(both_directions).select("node", candidate)
            mappings.append(Lookup.of(candidates.groupBy("node").agg(representative)))
            contracted = _relabel_edges(
                edges, mappings[-1], "node", "component"
            ).withColumns(canonical_edge)
            remaining_edges = contracted.where(
                F.col("source") != F.col("target")
            ).distinct()
            edges, metrics = materialize_measured(remaining_edges, edges=F.count("*"))
            scratch.keep_only(edges, *(mapping.table for mapping in mappings))

    labels = mappings.pop()
    for mapping in reversed(mappings):
        parent_labels = labels.renamed(component="final").renamed(node="component")
        joined = parent_labels.join_to(mapping.table, ["component"], "left")
        final_label = F.coalesce("final", "component").alias("component")
        labels = Lookup.of(joined.select("node", final_label))
    return labels.table


def _relabel_edges(
    edges: DataFrame, labels: Lookup, old_col: str, new_col: str
) -> DataFrame:
    """Map both endpoints of every edge from `old_col` to `new_col` using the `labels` lookup."""
    for endpoint in ("source", "target"):
        joined = labels.renamed(**{old_col: endpoint}).join_to(edges, [endpoint])
        edges = joined.drop(endpoint).withColumnRenamed(new_col, endpoint)
    return edges
