"""Mix data sources into a training order, with weights that vary over the course of training.

A *schedule* has one `(source, weights)` row per source. The weights are two or more values at evenly
spaced training positions from 0 to 1, linearly interpolated in between. Their integral determines
the source's target share of the budget. Its cumulative demand at a position is that target times
the fraction of the integral reached so far. A source's documents are sorted in a seeded order that
repeats each epoch, and each is placed where the cumulative demand reaches its midpoint.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.rows import (
    join_lookup,
    flatten_struct,
    make_unique_column_name,
    word_count,
)
from footfall.storage import frees_intermediates, materialize

BUDGET_RATIO = 1.5
MAX_EPOCHS = 2


def build_cyclic_schedule(
    docs: DataFrame, curves: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign weight `curves` round-robin to the sources, sorted by code point with nulls last."""
    source_idx = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    curve_array = F.lit([[float(weight) for weight in curve] for curve in curves])
    sources = docs.select("source").distinct()
    return sources.select(
        "source", curve_array[source_idx % len(curves)].alias("weights")
    )


def sampling_hash(seed: int = 0) -> Column:
    """Return a seeded 64-bit hash used to order the documents within each source."""
    return F.xxhash64("doc_id", "text", F.lit(seed)).alias("draw")


@frees_intermediates
def plan_mix(
    docs: DataFrame,
    schedule: DataFrame,
    budget_share: float = BUDGET_RATIO,
    max_epochs: int = MAX_EPOCHS,
    size: Column | None = None,
    order: Column | None = None,
) -> DataFrame:
    """Add `size`, `source_size`, `target`, `taken` and `positions` to every document.

    `size` defaults to the word count but can be any column, such as a token count. `order` defaults
    to `sampling_hash`, and a custom one should be a similar 64-bit hash. The total budget is
    `budget_share` times the sum of all sizes. Each target is capped at `max_epochs` times its
    source's size, and the excess is redistributed by weight. Documents are sampled whole, once per
    entry in `positions`, so a source misses its target by at most half a document. The plan is
    independent of the input partitioning.

    Null is treated as a regular source. A source without a schedule has a target of 0, and one with
    several uses the maximum. Documents of size 0, such as null texts, are never sampled. Duplicate
    rows count as separate documents. Input columns are preserved unless an added column has the
    same name.
    """
    if budget_share < 0 or max_epochs < 1:
        raise ValueError(
            "the budget must not be negative, and there must be an epoch at least"
        )
    rows = docs.select(
        F.struct("*").alias("row"),
        F.struct("source").alias("key"),
        F.greatest(
            word_count() if size is None else size.cast("bigint"), F.lit(0)
        ).alias("size"),
        (sampling_hash() if order is None else order).alias("draw"),
    )
    sizes = materialize(rows.drop("row"))
    sources = _compute_source_targets(sizes, schedule, budget_share, max_epochs)
    with_offsets = _with_offsets(rows, sizes, sources)

    source = F.col("source")
    midpoint = F.col("offset") + F.col("size") / 2
    midpoints = F.array(
        *(midpoint + epoch * source["size"] for epoch in range(max_epochs))
    )
    demands = F.filter(
        midpoints, lambda demand: (demand < source["target"]) & (F.col("size") > 0)
    )
    plan = F.struct(
        "size",
        source["size"].alias("source_size"),
        source["target"].alias("target"),
        (F.size(demands) * F.col("size")).alias("taken"),
        F.transform(
            demands, lambda demand: _invert_cumulative_demand(source, demand)
        ).alias("positions"),
    )
    name = make_unique_column_name(docs, "plan")
    return flatten_struct(
        with_offsets.select("row", plan.alias(name)).select("row.*", name), name
    )


def order_mix(plan: DataFrame, *tiebreakers: str) -> DataFrame:
    """Explode a plan's `positions` into one row per `position`, and range-sort by it.

    Rows with the same position are ordered by the `tiebreakers` columns.
    """
    exploded = plan.withColumn("position", F.explode("positions")).drop("positions")
    return exploded.orderBy("position", *tiebreakers)


def mix_documents(
    docs: DataFrame,
    schedule: DataFrame,
    budget_share: float = BUDGET_RATIO,
    max_epochs: int = MAX_EPOCHS,
    size: Column | None = None,
    order: Column | None = None,
) -> DataFrame:
    """Return the rows sampled by `plan_mix`, unchanged, once per use, range-sorted by position."""
    packed = docs.select(
        F.struct("*").alias("document"),
        "source",
        (word_count() if size is None else size).alias("size"),
        (sampling_hash() if order is None else order).alias("draw"),
    )
    plan = plan_mix(
        packed, schedule, budget_share, max_epochs, F.col("size"), F.col("draw")
    )
    return order_mix(plan.select("document", "positions"), "document.source").select(
        "document.*"
    )


def _compute_source_targets(
    sizes: DataFrame, schedule: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Return each source's totals, `weights`, their cumulative integral `areas`, and `target`."""
    totals = sizes.groupBy("key").agg(
        F.sum("size").alias("size"), F.count("*").alias("documents")
    )
    curves = schedule.groupBy(F.struct("source").alias("key")).agg(
        _validate_weights(F.max("weights"))
    )
    weights = F.coalesce("weights", F.lit([0.0, 0.0]))
    joined = totals.join(curves.hint("merge"), "key", "left")
    sources = materialize(
        joined.withColumns({"weights": weights, "areas": _integrate_weights(weights)})
    )

    weight = F.element_at("areas", -1)
    cap = F.col("size") * float(max_epochs)
    # Water-filling: each pass caps more sources and raises the scale factor for the rest.
    scale, num_capped = 0.0, -1
    while True:
        is_capped = weight * scale >= cap
        stats = sources.agg(
            F.count_if(is_capped).alias("stopped"),
            (budget_share * F.sum("size")).alias("budget"),
            F.sum(F.when(is_capped, cap).otherwise(0.0)).alias("spent"),
            F.sum(F.when(~is_capped, weight)).alias("weight"),
        ).first()
        if stats.stopped == num_capped or not stats.weight:
            return sources.withColumn("target", F.least(weight * scale, cap))
        scale = max(scale, (stats.budget - stats.spent) / stats.weight)
        num_capped = stats.stopped


def _validate_weights(weights: Column) -> Column:
    valid = F.forall(weights, lambda weight: (weight >= 0) & (weight < float("inf")))
    error = F.raise_error(
        "a schedule needs two or more finite weights that are not negative"
    )
    validated = F.when(
        weights.isNull() | (valid & (F.size(weights) > 1)), weights
    ).otherwise(error)
    return validated.cast("array<double>").alias("weights")


def _integrate_weights(weights: Column) -> Column:
    """Return the cumulative integral of the weights at each point, using the trapezoidal rule."""
    num_segments = F.size(weights) - 1

    def append_area(areas: Column, i: Column) -> Column:
        trapezoid = (weights[i - 1] + weights[i]) / (2 * num_segments)
        return F.array_append(areas, F.element_at(areas, -1) + trapezoid)

    return F.aggregate(
        F.sequence(F.lit(1), num_segments), F.array(F.lit(0.0)), append_area
    )


def _invert_cumulative_demand(source: Column, demand: Column) -> Column:
    """Invert the source's piecewise quadratic cumulative demand to get a training position."""
    weights = source["weights"]
    areas = source["areas"]
    num_segments = F.size(weights) - 1
    target_area = demand / source["target"] * F.element_at(areas, -1)
    segment = F.size(F.filter(areas, lambda area: area < target_area)) - 1
    left = weights[segment]
    slope = weights[segment + 1] - weights[segment]
    remainder = (target_area - areas[segment]) * num_segments
    interpolated_weight = F.sqrt(
        F.greatest(left * left + 2 * slope * remainder, F.lit(0.0))
    )
    return (segment + 2 * remainder / (left + interpolated_weight)) / num_segments


def _with_offsets(rows: DataFrame, sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """Add the `source` struct and `offset`, the total size of the source's preceding documents.

    A source with `n` documents is range-bucketed by sampling hash into `sqrt(n)` buckets. Prefix
    sums run across the bucket totals and within each bucket, so no task gets more than about
    `sqrt(n)` rows of one group.
    """
    num_buckets = F.ceil(F.sqrt(F.col("source.documents")))
    bucket = F.struct(
        "key", F.floor(F.col("draw") / 2.0**64 * num_buckets).alias("range")
    )

    def exclusive_prefix_sum(window: Window) -> Column:
        return F.sum("size").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col("size")

    by_bucket = join_lookup(sizes, F.col("key"), sources, "source").groupBy(
        bucket.alias("key")
    )
    start = exclusive_prefix_sum(
        Window.partitionBy("key.key").orderBy("key.range")
    ).alias("start")
    starts = by_bucket.agg(F.sum("size").alias("size")).select("key", start)
    joined = join_lookup(
        join_lookup(rows, F.col("key"), sources, "source"), bucket, starts, "range"
    )
    local_offset = exclusive_prefix_sum(
        Window.partitionBy("part").orderBy("draw", "size")
    )
    return joined.withColumn("part", bucket).withColumn(
        "offset", F.col("range.start") + local_offset
    )
