"""Forecast next-day views per category and hour."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.predicates import all_not_null, is_view
from footfall.functions.time import DAY, HOUR, micros
from footfall.models.holdout import Holdout, epoch_day

_HOURS_PER_DAY = DAY // HOUR


def forecast_views(behavior: DataFrame, half_life_days: float = 7.0) -> DataFrame:
    """Forecast views for the held-out day, with `actual` and `day_before` counts for comparison.

    The model is a Poisson regression on category and hour of day, with exponential time decay.
    It has a closed-form solution: a category's mean daily views times the hour's global share of
    views. Pooling the hourly profile across categories avoids overfitting to random spikes.
    """
    hour = (F.pmod(F.unix_micros("ts"), F.lit(micros(DAY))) / micros(HOUR)).cast("int")
    views = behavior.where(is_view() & all_not_null("category_id", "ts"))
    hourly_groups = views.groupBy("category_id", epoch_day(), hour.alias("hour"))
    split = Holdout.of(hourly_groups.agg(F.count("*").alias("views")))

    weight = F.pow(F.lit(0.5), (split.held_out - F.col("day")) / half_life_days)
    history = split.rows.where(split.is_history).withColumn(
        "weighted", weight * F.col("views")
    )
    per_day = history.groupBy("day").agg(F.sum("weighted").alias("weighted"))
    weight_sum, total = per_day.agg(F.sum(weight), F.sum("weighted")).first()
    levels = history.groupBy("category_id").agg(
        (F.sum("weighted") / (weight_sum or 1)).alias("level")
    )
    hourly_shares = history.groupBy("hour").agg(
        (F.sum("weighted") / (total or 1)).alias("share")
    )

    def views_on(day: int) -> Column:
        return F.sum(F.when(F.col("day") == day, F.col("views")))

    observed = split.rows.groupBy("category_id", "hour").agg(
        views_on(split.held_out).alias("actual"),
        views_on(split.held_out - 1).alias("day_before"),
    )
    end_epoch_hour = split.held_out * _HOURS_PER_DAY + F.col("hour").cast("bigint") + 1
    return (
        levels.withColumn(
            "hour", F.explode(F.sequence(F.lit(0), F.lit(_HOURS_PER_DAY - 1)))
        )
        .join(F.broadcast(hourly_shares), "hour", "left")
        .join(observed, ["category_id", "hour"], "left")
        .fillna(0, ["share", "actual", "day_before"])
        .select(
            "category_id",
            F.timestamp_micros(end_epoch_hour * micros(HOUR)).alias("window_end"),
            "actual",
            "day_before",
            (F.col("level") * F.col("share")).alias("forecast"),
        )
    )
