"""Personalized top-N recommendations of unseen items, based on category preferences.

The model assumes a user picks a category by preference, then an item within it by popularity.
Preferences have a Dirichlet prior centred on the global category distribution, whose strength is
estimated from the data.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.predicates import all_not_null
from footfall.models.holdout import Holdout, epoch_day
from footfall.operators.joins import Lookup
from footfall.operators.ranges import explode_range
from footfall.operators.ranking import top_n
from footfall.operators.running import Order, with_running_aggregate
from footfall.operators.skew import estimate_tasks
from footfall.storage import materialize, materialize_measured

# The `shelf` column holds a category ID. These two sentinels are outside the 32-bit ID range.
_NO_CATEGORY, _WHOLE_SHOP = 1 << 32, 1 << 33
_TIE_BUCKETS = 256
_HEAD_RANKS = 256
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 0.1, 1000.0


def recommend(behavior: DataFrame, top: int = 10) -> DataFrame:
    """Return `(user_id, rank, item_id, score)` for each known user's top-scoring unseen items.

    Only rows before the latest day are used for training. The results are exact without scoring
    every user-item pair: an item can only rank if it is among the `top` unseen items, either
    globally or in a category the user has interacted with.
    """
    events = behavior.where(all_not_null("user_id", "item_id", "ts"))
    daily_groups = events.groupBy("user_id", "item_id", epoch_day())
    split = Holdout.of(daily_groups.agg(F.min("category_id").alias("category_id")))
    interactions = split.rows.where(split.is_history).groupBy("user_id", "item_id")
    interactions = materialize(
        interactions.agg(F.min("category_id").alias("category_id"))
    )

    category = F.coalesce(
        F.mode("category_id", deterministic=True), F.lit(_NO_CATEGORY)
    )
    items = Lookup.of(
        interactions.groupBy("item_id").agg(
            category.alias("shelf"), F.count("*").alias("fans")
        )
    )
    categorized = _with_global_category(items.join_to(interactions, ["item_id"]))
    # A category's first `top + met` ranks include at least `top` items the user has not seen.
    max_rank = F.col("met") + top
    preferences = categorized.groupBy("user_id", "shelf").agg(F.count("*").alias("met"))
    preferences, metrics = materialize_measured(preferences, candidates=F.sum(max_rank))
    num_tasks = estimate_tasks(preferences, metrics["candidates"] or 0)
    catalog = _with_global_category(items.table)
    categories = Lookup.of(
        catalog.groupBy("shelf").agg(F.sum("fans").alias("shelf_fans"))
    )
    prior_per_interaction = _estimate_prior_per_interaction(
        preferences, categories.table
    )

    ranked_items = Lookup.of(
        _with_popularity_rank(categories.join_to(catalog, ["shelf"]))
    )
    affinity = F.when(
        F.col("shelf") != _WHOLE_SHOP, F.col("met") / F.col("shelf_fans")
    ).otherwise(0)
    scores = (
        _generate_candidates(preferences, ranked_items, max_rank, num_tasks)
        .select(
            "user_id",
            "item_id",
            (F.col("fans") * (affinity + prior_per_interaction)).alias("score"),
        )
        .unionByName(
            interactions.select("user_id", "item_id"), allowMissingColumns=True
        )
        .repartition(num_tasks, "user_id", "item_id")
        .groupBy("user_id", "item_id")
        .agg(
            F.max("score").alias("score"),
            F.bool_and(all_not_null("score")).alias("is_new"),
        )
        .where("is_new")
    )
    recommendations = top_n(scores, ["user_id"], "item_id", top, by="score")
    return recommendations.select("user_id", "rank", "item_id", "score")


def _generate_candidates(
    preferences: DataFrame, ranked_items: Lookup, max_rank: Column, num_tasks: int
) -> DataFrame:
    """Join each user-category pair to the category's top `max_rank` items.

    Most pairs need only the top ranks, whose lookup table does not grow with the catalog.
    """
    join_keys = ["shelf", "place"]
    head_items = Lookup.of(ranked_items.table.where(F.col("place") <= _HEAD_RANKS))
    head_ranks = explode_range(
        preferences, "place", F.lit(1), F.least(max_rank, F.lit(_HEAD_RANKS)), num_tasks
    )
    tail_ranks = explode_range(
        preferences, "place", F.lit(_HEAD_RANKS + 1), max_rank, num_tasks
    )
    return head_items.join_to(head_ranks, join_keys).unionByName(
        ranked_items.join_to(tail_ranks, join_keys)
    )


def _with_global_category(df: DataFrame) -> DataFrame:
    return df.withColumn("shelf", F.explode(F.array("shelf", F.lit(_WHOLE_SHOP))))


def _with_popularity_rank(catalog: DataFrame) -> DataFrame:
    """Rank items by popularity within each category, hash-bucketing the long tail of ties."""
    position = (
        F.pmod(F.xxhash64("item_id"), F.lit(_TIE_BUCKETS))
        - F.col("fans") * _TIE_BUCKETS
    )
    order = Order(position, F.col("item_id"), widths=(1,))
    return with_running_aggregate(catalog, ["shelf"], order, "place", F.sum, F.lit(1))


def _estimate_prior_per_interaction(
    preferences: DataFrame, categories: DataFrame
) -> float:
    """Estimate the prior strength by the method of moments and divide by the interaction count.

    Two items from the same user share a category with probability `(1 + a * s) / (1 + a)`, where
    `a` is the strength and `s` is the same probability for two items drawn from all interactions.
    """
    is_category = F.col("shelf") != _WHOLE_SHOP
    count = F.col("shelf_fans").cast("double")
    total_interactions, baseline = (
        categories.where(is_category)
        .agg(F.sum(count), F.sum(count * count) / F.sum(count) ** 2)
        .first()
    )
    num_seen = F.col("met").cast("double")
    match_rate = F.try_divide(
        F.sum(num_seen * (num_seen - 1)), F.sum(num_seen) * (F.sum(num_seen) - 1)
    )
    per_user = (
        preferences.where(is_category).groupBy("user_id").agg(match_rate.alias("alike"))
    )
    observed = per_user.agg(F.avg("alike")).first()[0]

    strength = _STRONGEST_PRIOR
    if observed is not None and observed > baseline:
        strength = min(
            max((1 - observed) / (observed - baseline), _WEAKEST_PRIOR), strength
        )
    return strength / (total_interactions or 1)
