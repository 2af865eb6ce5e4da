"""Predict each user's next-day purchase probability."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.predicates import all_not_null, is_purchase, is_save
from footfall.models.holdout import Holdout, epoch_day
from footfall.storage import frees_intermediates, materialize_measured

_FEATURES = ["buy_rate", "save_rate", "event_rate", "presence", "tenure"]


@frees_intermediates
def purchase_propensity(behavior: DataFrame, training_days: int = 3) -> DataFrame:
    """Return `(user_id, past_buys, bought, probability)` for users seen before the held-out day.

    A logistic regression is trained on the preceding `training_days`, predicting each day from all
    earlier ones. If the training set has no positive or no negative examples, the model cannot be
    fitted and the probability is derived directly from the user's own purchase rate.
    """
    user_days = behavior.where(all_not_null("user_id", "ts")).groupBy(
        "user_id", epoch_day()
    )
    split = Holdout.of(
        user_days.agg(
            F.count("*").alias("events"),
            F.count_if(is_save()).alias("saves"),
            F.count_if(is_purchase()).alias("buys"),
        )
    )
    is_training = F.col("target") < split.held_out
    examples, class_counts = materialize_measured(
        _build_examples(split, training_days),
        buyers=F.count_if(is_training & F.col("bought")),
        others=F.count_if(is_training & ~F.col("bought")),
    )

    if not all(class_counts.values()):
        scored = examples.withColumn("probability", -F.expm1(-F.exp("buy_rate")))
    else:
        assembled = VectorAssembler(
            inputCols=_FEATURES, outputCol="features"
        ).transform(examples)
        labelled = assembled.where(is_training).withColumn(
            "label", F.col("bought").cast("double")
        )
        model = LogisticRegression(regParam=1e-3, family="binomial", tol=1e-4).fit(
            labelled
        )
        # Score with a column expression so executors need neither feature vectors nor the model.
        terms = (
            F.col(name) * float(weight)
            for name, weight in zip(_FEATURES, model.coefficients)
        )
        scored = examples.withColumn(
            "probability", 1 / (1 + F.exp(-sum(terms, model.intercept)))
        )
    return scored.where(~is_training).select(
        "user_id", "past_buys", "bought", "probability"
    )


def _build_examples(split: Holdout, training_days: int) -> DataFrame:
    """Build features from earlier days and the `bought` label for each user and `target` day.

    Features are log-scaled daily rates, so they are comparable across histories of any length.
    """
    target_days = F.sequence(
        F.lit(split.held_out - training_days), F.lit(split.held_out)
    )
    age = F.col("target") - F.col("day")
    is_past = age > 0
    history_days = F.greatest(F.col("target") - split.first, F.lit(1))

    def sum_if(value: Column, condition: Column) -> Column:
        return F.sum(F.when(condition, value).otherwise(0))

    def log_rate(amount: Column) -> Column:
        return F.log((amount + 0.5) / history_days)

    return (
        split.rows.withColumn("target", F.explode(target_days))
        .groupBy("user_id", "target")
        .agg(
            F.bool_or(is_past).alias("known"),
            sum_if(F.col("buys"), is_past).alias("past_buys"),
            (sum_if(F.col("buys"), age == 0) > 0).alias("bought"),
            log_rate(sum_if(F.col("buys"), is_past)).alias("buy_rate"),
            log_rate(sum_if(F.col("saves"), is_past)).alias("save_rate"),
            log_rate(sum_if(F.col("events"), is_past)).alias("event_rate"),
            log_rate(F.count_if(is_past)).alias("presence"),
            log_rate(F.least(F.max(age), history_days)).alias("tenure"),
        )
        .where("known")
    )
