"""Detect automated ad clicking, including by users who stay under the daily cap."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.analyses.ads import CLICK_CAP
from footfall.functions.predicates import all_not_null
from footfall.functions.time import MINUTE, calendar_date, period_start
from footfall.operators.capping import DailyCap
from footfall.operators.joins import Lookup
from footfall.storage import materialize, materialize_measured

# Most users click an ad only once, so without a minimum stddev a second click would be an outlier.
_MIN_STDDEV = 0.4


def anomaly_scores(
    clicks: DataFrame,
    behavior: DataFrame,
    cap: DailyCap = CLICK_CAP,
    threshold: float = 6.0,
) -> DataFrame:
    """Compute a click anomaly score for each user, ad and day.

    The baseline is the mean and standard deviation of four features over the days within the cap.
    `score` is the L2 norm of the positive z-scores. `suspected` flags the days that reach
    `threshold` without exceeding the cap.
    """
    features = _feature_columns()
    moments = {}
    for name, feature in features.items():
        within_cap = F.when(~F.col("over_cap"), feature)
        moments |= {
            f"{name}_mean": F.avg(within_cap),
            f"{name}_spread": F.stddev_pop(within_cap),
        }
    daily_stats, baseline = materialize_measured(
        _daily_click_stats(clicks, behavior, cap), **moments
    )

    def positive_z_score(name: str) -> Column:
        stddev = max(baseline[f"{name}_spread"] or 0.0, _MIN_STDDEV)
        return F.greatest(
            (features[name] - (baseline[f"{name}_mean"] or 0.0)) / stddev, F.lit(0.0)
        )

    scored = daily_stats.withColumn(
        "score", F.sqrt(sum(positive_z_score(name) ** 2 for name in features))
    )
    return scored.withColumn(
        "suspected", ~F.col("over_cap") & (F.col("score") >= threshold)
    )


def _feature_columns() -> dict[str, Column]:
    clicks = F.col("clicks")
    return {
        "volume": F.log(clicks),
        "pace": F.log(clicks / F.col("active_minutes")),
        "fixation": F.log1p(clicks / (1 + F.col("other_clicks"))),
        "indifference": F.log1p(clicks / (1 + F.col("shop_events"))),
    }


def _daily_click_stats(
    clicks: DataFrame, behavior: DataFrame, cap: DailyCap
) -> DataFrame:
    """Aggregate clicks per user, ad and day, with the user's other clicks and shop events that day."""
    active_minutes = F.count_distinct(period_start("ts", MINUTE)).alias(
        "active_minutes"
    )
    per_ad = materialize(
        cap.dated(clicks)
        .groupBy(*cap.groups)
        .agg(F.count("*").alias("clicks"), active_minutes)
    )
    shop_events = behavior.where(all_not_null("user_id", "ts")).select(
        "user_id", calendar_date("ts", cap.utc_offset).alias("day")
    )
    per_user = (
        per_ad.select("user_id", "day", "clicks")
        .unionByName(shop_events, allowMissingColumns=True)
        .groupBy("user_id", "day")
        .agg(
            F.sum("clicks").alias("all_clicks"),
            F.count_if(~all_not_null("clicks")).alias("shop_events"),
        )
        .where(all_not_null("all_clicks"))
    )
    enriched = Lookup.of(per_user).join_to(per_ad, ["user_id", "day"])
    return enriched.select(
        "user_id",
        "ad_id",
        F.col("day").alias("click_date"),
        "clicks",
        "active_minutes",
        (F.col("all_clicks") - F.col("clicks")).alias("other_clicks"),
        "shop_events",
        (F.col("clicks") > cap.limit).alias("over_cap"),
    )
