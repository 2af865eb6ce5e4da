"""Skew detection and task sizing. These estimates affect partitioning, never results."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GROUP_LIMIT_SETTING = "spark.footfall.groupRows"
TASK_ROWS_SETTING = "spark.footfall.taskRows"

_DEFAULT_GROUP_ROWS = "100000"
_DEFAULT_TASK_ROWS = "1000000"
_SAMPLES_PER_FULL_GROUP = 1000


def get_group_limit(df: DataFrame) -> int:
    """Return the row count at or below which a group is not worth splitting."""
    return int(df.sparkSession.conf.get(GROUP_LIMIT_SETTING, _DEFAULT_GROUP_ROWS))


def estimate_tasks(df: DataFrame, output_rows: float) -> int:
    """Return the task count for a step that expands `df` to about `output_rows` rows.

    Spark sizes tasks by their input, which gives too few tasks when a step multiplies rows.
    """
    spark = df.sparkSession
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, _DEFAULT_TASK_ROWS))
    return max(spark.sparkContext.defaultParallelism, ceil(output_rows / rows_per_task))


def estimate_shuffle_tasks(df: DataFrame, output_rows: float) -> int:
    """Like `estimate_tasks`, but never fewer than the session's shuffle partitions."""
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, estimate_tasks(df, output_rows))


def estimate_group_sizes(
    df: DataFrame, group_cols: Sequence[Column | str]
) -> DataFrame:
    """Estimate the row counts of large groups by sampling.

    Returns `(group, size)`, where `group` is a struct of `group_cols`.
    """
    fraction = min(1.0, _SAMPLES_PER_FULL_GROUP / get_group_limit(df))
    sampled_groups = df.sample(fraction, 0).groupBy(
        F.struct(*group_cols).alias("group")
    )
    return sampled_groups.agg((F.count("*") / fraction).alias("size"))


def is_skewed(df: DataFrame, group_cols: Sequence[Column | str]) -> bool:
    """Return whether a group exceeds both the group limit and twice the mean partition size."""
    max_size, total_size = (
        estimate_group_sizes(df, group_cols).agg(F.max("size"), F.sum("size")).first()
    )
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max_size is not None and max_size > max(
        get_group_limit(df), 2 * total_size / shuffle_partitions
    )
