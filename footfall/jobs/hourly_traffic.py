"""An hourly traffic table maintained by incremental daily loads."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.analyses.traffic import assign_tumbling_windows
from footfall.functions.predicates import all_not_null, is_view
from footfall.functions.time import DAY, HOUR, calendar_date, micros
from footfall.sinks import BatchTable, KeyedTable
from footfall.storage import Folder, materialize_measured, temporary_tables

_EPOCH = date(1970, 1, 1)
# A load's batch ID holds the epoch day in its high bits and the attempt number in these low bits.
_ATTEMPT_BITS = 32


class HourlyTraffic:
    """Hourly event counts and exact unique visitor counts, stored under `path`.

    Distinct counts are not additive, so each load also stores event counts per hour and visitor.
    The hours a load affects, including past ones, are recomputed from those and upserted.
    """

    def __init__(self, spark: SparkSession, path: str):
        folder = Folder(spark, path)
        self._loads = BatchTable(
            folder / "loads", "window_end timestamp, visitor bigint, events bigint"
        )
        self._totals = KeyedTable(
            folder / "totals",
            "window_end timestamp, events bigint, visitors bigint, last_load date",
            ["window_end"],
        )

    def load(self, behavior: DataFrame, day: date) -> None:
        """Load the events that arrived on a UTC day. New days must be loaded in date order.

        Reloading a day replaces its previous load, so a partial day can be loaded safely.
        Reloading the same rows is a no-op.
        """
        epoch_day = (day - _EPOCH).days
        batches_by_day = {
            batch_id >> _ATTEMPT_BITS: batch_id for batch_id in self._loads.batches()
        }
        if epoch_day not in batches_by_day and any(
            epoch_day < loaded_day for loaded_day in batches_by_day
        ):
            raise ValueError(f"cannot load {day} after a later day")
        replaced_id = batches_by_day.pop(epoch_day, None)

        start, end = (
            F.timestamp_micros(F.lit(micros(n * DAY)))
            for n in (epoch_day, epoch_day + 1)
        )
        day_events = behavior.where(
            (F.col("arrived_at") >= start) & (F.col("arrived_at") < end)
        )
        visitor = F.when(is_view(), F.col("user_id")).alias("visitor")
        groups = assign_tumbling_windows(day_events, HOUR).groupBy(
            "window_end", visitor
        )
        with temporary_tables():
            counts, summary = materialize_measured(
                groups.agg(F.count("*").alias("events")),
                digest=F.bit_xor(F.xxhash64(*self._loads.columns)),
                oldest=F.min(F.unix_micros("window_end")),
            )
            previous_summary = (
                {} if replaced_id is None else self._loads.note(replaced_id)
            )
            if summary == previous_summary:
                return
            batch_id = (
                epoch_day << _ATTEMPT_BITS if replaced_id is None else replaced_id + 1
            )
            loads = self._loads.read_batches(list(batches_by_day.values()))
            loads = loads.union(counts.withColumn("batch", F.lit(batch_id)))
            if min_window_ends := {
                summary["oldest"],
                previous_summary.get("oldest"),
            } - {None}:
                self._recount(
                    loads,
                    self._loads.read_batch(replaced_id),
                    since=min(min_window_ends),
                )
            # Commit the load last, so it is only marked complete once the totals include it.
            self._loads.append(counts, batch_id, note=summary)

    def _recount(self, loads: DataFrame, replaced: DataFrame, since: int) -> None:
        """Recompute and upsert hours from `since` on. Hours only in `replaced` get null events."""
        totals = (
            loads.unionByName(replaced.select("window_end"), allowMissingColumns=True)
            .where(F.col("window_end") >= F.timestamp_micros(F.lit(since)))
            .groupBy("window_end")
            .agg(
                F.sum("events").alias("events"),
                F.count_distinct("visitor").alias("visitors"),
                F.shiftright(F.max("batch"), _ATTEMPT_BITS).cast("int").alias("day"),
            )
        )
        updates = totals.withColumn("last_load", F.date_from_unix_date("day"))
        self._totals.upsert(updates, self._totals.next_batch())

    def load_all(self, behavior: DataFrame) -> None:
        """Load every arrival date in chronological order."""
        days = (
            behavior.where(all_not_null("ts"))
            .select(calendar_date("arrived_at"))
            .distinct()
        )
        for (day,) in sorted(days.collect()):
            self.load(behavior, day)

    def read(self) -> DataFrame:
        """Return the hourly totals as `(window_end, events, visitors, last_load)`."""
        return self._totals.read().where(all_not_null("events"))
