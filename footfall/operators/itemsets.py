"""Frequent itemset mining by pattern growth over projected baskets (Han, Pei and Yin, 2000).

MLlib's `FPGrowth` builds a tree as deep as the largest basket, so a basket of a few hundred items
overflows the executor stack. Here each pass extends all itemsets by one item using aggregations.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.joins import Lookup
from footfall.storage import Scratch, frees_intermediates, materialize

_SUFFIXES_PER_CHUNK = 64


@frees_intermediates
def frequent_sets(
    contents: DataFrame, basket: Sequence[str], item: str, needed: int
) -> DataFrame:
    """Return `(items, n_items, baskets)` for itemsets with a support count of at least `needed`.

    `contents` must be unique by basket and item. `items` is comma-separated, in ascending order.
    Infrequent items cannot be in a frequent itemset and are pruned before baskets are aggregated,
    so no array is longer than the number of frequent items: at most the row count / `needed`.
    """

    def filter_by_support(counts: DataFrame) -> Lookup:
        return Lookup.of(counts.where(F.col("baskets") >= needed))

    singletons = contents.withColumn("items", F.col(item).cast("string"))
    levels = [
        filter_by_support(
            singletons.groupBy("items").agg(F.count("*").alias("baskets"))
        )
    ]
    baskets = levels[0].join_to(singletons, ["items"], "left_semi").groupBy(*basket)
    projected = baskets.agg(
        F.sort_array(F.collect_list(item)).alias("rest")
    ).withColumns({"items": F.lit(None).cast("string"), "baskets": F.lit(1)})
    with Scratch() as scratch:
        while levels[-1].count:
            # Collapse baskets with the same itemset and suffix into one weighted row.
            by_suffix = _extend_itemsets(projected).groupBy("items", "rest")
            projected = materialize(by_suffix.agg(F.sum("baskets").alias("baskets")))
            candidates = projected.withColumn("next", F.explode("rest")).groupBy(
                "items", "next"
            )
            extensions = filter_by_support(
                candidates.agg(F.sum("baskets").alias("baskets"))
            )
            itemsets = extensions.table.withColumn(
                "items", F.concat_ws(",", "items", "next")
            )
            levels.append(Lookup(itemsets, extensions.count, extensions.size))
            if extensions.count:
                projected = _prune_infrequent_items(projected, extensions.table)
            scratch.keep_only(projected, *(level.table for level in levels))

    itemsets_by_size = [
        level.table.select("items", F.lit(size).alias("n_items"), "baskets")
        for size, level in enumerate(levels, start=1)
    ]
    return reduce(DataFrame.union, itemsets_by_size)


def _prune_infrequent_items(projected: DataFrame, extensions: DataFrame) -> DataFrame:
    """Filter each itemset's suffix (`rest`) to the items that form a frequent extension."""
    allowed_items = Lookup.of(
        extensions.groupBy("items").agg(F.collect_list("next").alias("allowed"))
    )
    pruned_suffix = F.array_intersect("rest", "allowed").alias("rest")
    return allowed_items.join_to(projected, ["items"]).select(
        "items", pruned_suffix, "baskets"
    )


def _extend_itemsets(projected: DataFrame) -> DataFrame:
    """Extend each itemset by each item in its suffix (`rest`) except the last.

    The items after the added one become the new suffix. Long suffixes are chunked and repartitioned
    first, so that no single task generates all of their extensions.
    """
    chunk_starts = F.sequence(F.lit(1), F.size("rest") - 1, F.lit(_SUFFIXES_PER_CHUNK))
    chunks = (
        projected.where(F.size("rest") > 1)
        .withColumn("start", F.explode(chunk_starts))
        .withColumn("rest", F.slice("rest", "start", F.size("rest")))
        .repartition("items", "rest")
    )
    chunk_items = F.slice(
        "rest", 1, F.least(F.size("rest") - 1, F.lit(_SUFFIXES_PER_CHUNK))
    )
    return chunks.select("*", F.posexplode(chunk_items).alias("index", "taken")).select(
        F.concat_ws(",", "items", "taken").alias("items"),
        F.slice("rest", F.col("index") + 2, F.size("rest")).alias("rest"),
        "baskets",
    )
