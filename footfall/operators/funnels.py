"""Funnel analysis over ordered steps, allowing intervening events and with no time limit.

Greedily matching the earliest event for each step is optimal, so only one position per key and step
is tracked. Each step needs one aggregation and one lookup join; events are never sorted or
collected per key.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.operators.joins import Lookup


@dataclass(frozen=True)
class Funnel:
    """The keys that have reached a funnel step, and when each first reached it."""

    events: DataFrame
    keys: Sequence[str]
    reached: Lookup | None = None

    def then(self, condition: Column) -> "Funnel":
        """Return the next stage: keys with a later event (by `ts`, then `seq`) matching `condition`."""
        matches = self.events.where(condition).select(
            *self.keys, F.struct("ts", "seq").alias("at")
        )
        if self.reached:
            matches = self.reached.join_to(matches, self.keys).where(
                F.col("at") > F.col("since")
            )
        earliest = matches.groupBy(*self.keys).agg(F.min("at").alias("since"))
        return Funnel(self.events, self.keys, Lookup.of(earliest))


def funnel_counts(stages: Mapping[str, Funnel], group_col: str) -> DataFrame:
    """Count the keys at each named stage per `group_col`, which must be one of the key columns."""
    stage_dfs = [
        stage.reached.table.select(group_col, F.lit(name).alias("stage"))
        for name, stage in stages.items()
    ]
    counts = [F.count_if(F.col("stage") == name).alias(name) for name in stages]
    return reduce(DataFrame.union, stage_dfs).groupBy(group_col).agg(*counts)
