"""Frequency capping of events per key and calendar day."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.predicates import all_not_null
from footfall.functions.time import calendar_date
from footfall.operators.ranking import first_n


@dataclass(frozen=True)
class DailyCap:
    """A cap of `limit` events per key and calendar day, in the time zone at `utc_offset`.

    Events are ordered by `ts`, then `seq`. Only the first `limit + 1` per key and day are ranked.
    Each input task drops the rest before the shuffle, so a hot key only adds scan cost.
    """

    keys: tuple[str, ...]
    limit: int
    utc_offset: timedelta

    def __post_init__(self):
        if self.limit < 0:
            raise ValueError(f"a cap cannot be negative: {self.limit}")

    @property
    def groups(self) -> list[str]:
        """The grouping columns that the cap applies to."""
        return [*self.keys, "day"]

    def dated(self, events: DataFrame) -> DataFrame:
        """Drop events with a null key or timestamp, and add the `day` column."""
        valid_events = events.where(all_not_null(*self.keys, "ts"))
        return valid_events.withColumn("day", calendar_date("ts", self.utc_offset))

    def numbered(
        self, events: DataFrame, prior_counts: DataFrame | None = None
    ) -> DataFrame:
        """Return events up to and including the first over the limit, with `day` and `rank` added.

        `prior_counts` has schema `(*keys, day, seen)`, where `seen` counts all earlier events.
        """
        ranked = first_n(self.dated(events), self.groups, ["ts", "seq"], self.limit + 1)
        if prior_counts is None:
            return ranked
        return (
            ranked.join(prior_counts, self.groups, "left")
            .withColumn("rank", F.col("rank") + F.coalesce("seen", F.lit(0)))
            .where(F.col("rank") <= self.limit + 1)
            .select(*ranked.columns)
        )

    def passed(self, ranked: DataFrame) -> DataFrame:
        """Return the ranked events within the limit."""
        return ranked.where(F.col("rank") <= self.limit).drop("rank")

    def first_over(self, ranked: DataFrame) -> DataFrame:
        """Return the first ranked event that exceeds the limit for each key and day."""
        return ranked.where(F.col("rank") > self.limit).drop("rank")

    def totals(self, events: DataFrame) -> DataFrame:
        """Return uncapped event counts as `(*keys, day, cnt, over)`."""
        counts = self.dated(events).groupBy(*self.groups).agg(F.count("*").alias("cnt"))
        return counts.withColumn("over", F.col("cnt") > self.limit)
