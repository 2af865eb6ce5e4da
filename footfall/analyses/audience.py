"""Audience size estimation using compact, mergeable sketches instead of user lists."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.analyses.traffic import visits
from footfall.functions.predicates import all_not_null, is_view
from footfall.functions.time import calendar_date
from footfall.operators.bitmaps import BloomFilter
from footfall.sinks import BatchTable
from footfall.storage import Folder, materialize_measured

# HyperLogLog sketches of 2^14 registers and theta sketches of 2^14 hashes both have a standard
# error of about 0.8%.
SKETCH_LOG_SIZE = 14

_AUDIENCE_GROWTH = 2
_CATEGORIES_PER_TILE = 16


def build_daily_sketches(behavior: DataFrame) -> DataFrame:
    """Build an HLL visitor sketch per category and UTC day: `(category_id, view_date, sketch)`."""
    views = visits(behavior).where(all_not_null("category_id"))
    daily_groups = views.groupBy("category_id", calendar_date("ts").alias("view_date"))
    return daily_groups.agg(
        F.hll_sketch_agg("user_id", SKETCH_LOG_SIZE).alias("sketch")
    )


def estimate_weekly_reach(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing seven-day unique visitors from daily sketches."""
    day_offset = F.explode(F.sequence(F.lit(0), F.lit(6))).alias("days_on")
    daily_estimate = F.when(F.col("days_on") == 0, F.hll_sketch_estimate("sketch"))
    return (
        sketches.select("*", day_offset)
        .groupBy("category_id", F.date_add("view_date", "days_on").alias("view_date"))
        .agg(
            F.max(daily_estimate).alias("day_visitors"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("week_visitors"),
        )
        .where(all_not_null("day_visitors"))
    )


def estimate_category_overlap(behavior: DataFrame) -> DataFrame:
    """Estimate the audience intersection and union sizes for each pair of categories.

    Each category is first aggregated to one theta sketch, avoiding a self-join on users or events.
    The output has one row per category pair; the pair matrix is tiled to distribute the work.
    """
    views = behavior.where(is_view() & all_not_null("category_id", "user_id"))
    sketch = F.theta_sketch_agg("user_id", SKETCH_LOG_SIZE).alias("sketch")
    sketches, metrics = materialize_measured(
        views.groupBy("category_id").agg(sketch), n=F.count("*")
    )
    num_tiles = metrics["n"] // _CATEGORIES_PER_TILE + 1

    def build_join_side(side: str, other_side: str) -> DataFrame:
        return sketches.select(
            F.col("category_id").alias(f"category_{side}"),
            F.col("sketch").alias(side),
            F.pmod(F.hash("category_id"), F.lit(num_tiles)).alias(f"tile_{side}"),
            F.explode(F.sequence(F.lit(0), F.lit(num_tiles - 1))).alias(
                f"tile_{other_side}"
            ),
        )

    intersection = F.theta_intersection("a", "b")
    union = F.theta_union("a", "b", SKETCH_LOG_SIZE)
    return (
        build_join_side("a", "b")
        .join(build_join_side("b", "a").hint("merge"), ["tile_a", "tile_b"])
        .where(F.col("category_a") < F.col("category_b"))
        .select(
            "category_a",
            "category_b",
            F.theta_sketch_estimate(intersection).alias("shared_visitors"),
            F.theta_sketch_estimate(union).alias("either_visitors"),
        )
    )


def new_visitors(behavior: DataFrame, filter_path: str, capacity: int = 0) -> DataFrame:
    """Count `visitors` and `new_visitors` per UTC day, using a Bloom filter to detect new users.

    The filter at `filter_path` persists across runs, and a returning user is never counted as new.
    Bits for the current run's days are stored per day, so a day can be rerun or processed in parts.
    If a run might exceed the filter's capacity, a layer is added, sized for twice the run's user
    count or `capacity`, whichever is larger.
    """
    day = F.unix_date(calendar_date("ts")).alias("day")
    visitors, metrics = materialize_measured(
        visits(behavior).select(day, "user_id").distinct(),
        first=F.min("day"),
        users=F.approx_count_distinct("user_id"),
    )
    folder = Folder(behavior.sparkSession, filter_path)
    state_table = BatchTable(folder, f"day int, {BloomFilter.SCHEMA}")
    latest_version = state_table.latest()
    metadata = (
        {"layers": [], "since": metrics["first"]}
        if latest_version is None
        else state_table.note(latest_version)
    )
    bloom = BloomFilter(tuple(metadata["layers"]))
    stored_words = state_table.read_batch(latest_version)
    if (
        latest_version is None
        or bloom.members(stored_words) + metrics["users"] > bloom.capacity
    ):
        bloom = bloom.with_layer(max(capacity, _AUDIENCE_GROWTH * metrics["users"]))

    previous_words = stored_words.withColumn("sets", F.lit(True))
    words = bloom.words(visitors, "user_id").unionByName(
        previous_words, allowMissingColumns=True
    )
    if metrics["first"] is not None:
        earliest_day = min(metadata["since"], metrics["first"])
        compacted_day = (
            F.when(F.col("day") < metrics["first"], earliest_day)
            .otherwise(F.col("day"))
            .alias("day")
        )
        updated_words = bloom.merged(words.where("sets"), compacted_day)
        next_version = 0 if latest_version is None else latest_version + 1
        state_table.append(
            updated_words,
            next_version,
            note={"layers": bloom.layers, "since": earliest_day},
        )

    membership = bloom.with_seen(words, "day").where(all_not_null("user_id"))
    if len(bloom.layers) > 1:
        membership = membership.groupBy("day", "user_id").agg(
            F.bool_or("seen").alias("seen")
        )
    return membership.groupBy(F.date_from_unix_date("day").alias("view_date")).agg(
        F.count("*").alias("visitors"), F.count_if(~F.col("seen")).alias("new_visitors")
    )
