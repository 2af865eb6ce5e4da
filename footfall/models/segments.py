"""Segment users by their view, cart, favourite and purchase counts."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.predicates import all_not_null
from footfall.storage import materialize, materialize_measured

# Maps each feature column to the behaviour type it counts.
_BEHAVIOR_BY_FEATURE = {"views": "pv", "carts": "cart", "favs": "fav", "buys": "buy"}


def user_segments(
    behavior: DataFrame, num_segments: int = 4, num_runs: int = 3
) -> DataFrame:
    """Return each user's four counts and a `segment` assigned by k-means on `ln(1 + count)`.

    Most users have the same counts as others, so the model is fitted to distinct feature vectors
    weighted by user count. The lowest-cost model from `num_runs` seeded runs is kept, and its
    segments are numbered from least to most active.
    """
    counts = [
        F.count_if(F.col("behavior") == kind).alias(name)
        for name, kind in _BEHAVIOR_BY_FEATURE.items()
    ]
    users = materialize(
        behavior.where(all_not_null("user_id")).groupBy("user_id").agg(*counts)
    )
    profiles, metrics = materialize_measured(
        users.groupBy(*_BEHAVIOR_BY_FEATURE).count(), n=F.count("*")
    )
    if metrics["n"] < 2:
        return users.withColumn("segment", F.lit(0))

    features = array_to_vector(
        F.array(*[F.log1p(name) for name in _BEHAVIOR_BY_FEATURE])
    )
    kmeans = KMeans(k=num_segments, weightCol="count", maxIter=100, tol=1e-3)
    training_data = profiles.withColumn("features", features)
    models = [kmeans.setSeed(seed).fit(training_data) for seed in range(num_runs)]
    model = min(models, key=lambda candidate: candidate.summary.trainingCost)

    activity = [
        (center.sum(), cluster) for cluster, center in enumerate(model.clusterCenters())
    ]
    segment_ids = F.lit([sorted(activity).index(entry) for entry in activity])
    predictions = model.transform(users.withColumn("features", features))
    return predictions.select(
        *users.columns, segment_ids[F.col("prediction")].alias("segment")
    )
