"""Time-based split of rows into training history and a held-out day."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.time import calendar_date
from footfall.storage import materialize_measured


def epoch_day() -> Column:
    """Return the UTC date of `ts` as days since the Unix epoch, aliased to `day`."""
    return F.unix_date(calendar_date("ts")).alias("day")


@dataclass(frozen=True)
class Holdout:
    """Materialized rows with a `day` number. Training must exclude the latest day, `held_out`."""

    rows: DataFrame
    first: int
    held_out: int

    @classmethod
    def of(cls, df: DataFrame) -> "Holdout":
        """Materialize `df` and find its first and last day."""
        materialized, bounds = materialize_measured(
            df, first=F.min("day"), last=F.max("day")
        )
        return cls(materialized, bounds["first"] or 0, bounds["last"] or 0)

    @property
    def is_history(self) -> Column:
        """Predicate matching rows before the held-out day."""
        return F.col("day") < self.held_out
