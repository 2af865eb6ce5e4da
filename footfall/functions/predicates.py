"""Filter predicates shared across analyses. String comparisons are always exact."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_not_null(*columns: str) -> Column:
    """Match rows where all `columns` are non-null. Unlike `dropna`, this pushes down to Parquet."""
    return reduce(and_, (F.col(name).isNotNull() for name in columns))


def is_view() -> Column:
    """Match item view events."""
    return F.col("behavior") == "pv"


def is_save() -> Column:
    """Match add-to-cart and add-to-favorites events."""
    return F.col("behavior").isin("cart", "fav")


def is_purchase() -> Column:
    """Match purchase events."""
    return F.col("behavior") == "buy"


def is_failure() -> Column:
    """Match failed login attempts."""
    return F.col("flag") == "fail"


def is_success() -> Column:
    """Match successful login attempts."""
    return F.col("flag") == "success"


def is_create() -> Column:
    """Match order creation events."""
    return F.col("event_type") == "create"


def is_payment() -> Column:
    """Match order payment events."""
    return F.col("event_type") == "pay"
