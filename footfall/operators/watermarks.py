"""Replay a watermark over stored events to find which sliding windows each was too late for.

A watermark closes windows only when it crosses a slide boundary. A pane's events therefore arrive
in a few *phases*: `seq` ranges in which the same windows are closed. A pane has at most one more
phase than it has windows. Phases are derived from each pane's first and last arrivals, so their
number does not grow with event volume, and events join to their phase instead of being sorted by
arrival.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.time import ZERO, floor_to, micros
from footfall.operators.joins import Lookup
from footfall.operators.running import order_by_arrival, with_running_aggregate
from footfall.operators.windows import SlidingWindows
from footfall.storage import materialize_measured

_MIN_SEQ = -(1 << 63)


@dataclass(frozen=True)
class Watermark:
    """The progress of a watermark over `count` events, stored as `phases`.

    A phase is `(since, closed, after, through)`. Events in pane `since` with `seq` in
    `(after, through]` are late for windows that end before `since + closed`, in microseconds.
    `busiest` is the largest number of events that share both a pane and a watermark slide.
    """

    windows: SlidingWindows
    phases: Lookup
    count: int
    busiest: int

    @classmethod
    def over(
        cls, events: DataFrame, windows: SlidingWindows, delay: timedelta
    ) -> "Watermark":
        """Build a watermark `delay` behind the max `ts` of earlier events (by `seq`, nulls first)."""
        slide = micros(windows.slide)
        # End of the first window left open by the watermark from this event alone.
        event_first_open = (
            floor_to(F.unix_micros("ts") - micros(delay), slide) + slide
        ).alias("spared")
        seq_bounds = F.array_distinct(F.array(F.min("seq"), F.max("seq"))).alias("ends")
        pane_stats = (
            _with_seq_and_pane(events, windows)
            .groupBy("since", event_first_open)
            .agg(seq_bounds, F.count("*").alias("n"))
        )
        materialized, metrics = materialize_measured(
            pane_stats, count=F.sum("n"), busiest=F.max("n")
        )
        boundary_events = materialized.select(
            "since", "spared", F.explode("ends").alias("seq")
        )
        phases = Lookup.of(_find_phases(boundary_events, windows, delay))
        return cls(windows, phases, metrics["count"] or 0, metrics["busiest"] or 0)

    def stamp(self, events: DataFrame) -> DataFrame:
        """Replace `seq` and `ts` with `since` and `closed`.

        `events` must be a subset of the events the watermark was built from.
        """
        seq, after = F.col("seq"), F.col("after")
        return (
            self.phases.join_to(
                _with_seq_and_pane(events, self.windows).drop("ts"), ["since"]
            )
            .where((after.isNull() | (after < seq)) & (seq <= F.col("through")))
            .drop("seq", "after", "through")
        )


def _with_seq_and_pane(events: DataFrame, windows: SlidingWindows) -> DataFrame:
    seq = F.coalesce("seq", F.lit(_MIN_SEQ))
    return events.withColumns({"seq": seq, "since": windows.stretch()["since"]})


def _find_phases(
    boundary_events: DataFrame, windows: SlidingWindows, delay: timedelta
) -> DataFrame:
    """Compute the phases, each ending at a boundary event of its pane or at a watermark advance.

    An advance ends a phase only for panes that have received events and still have an open window.
    None of those is more than `delay` ahead, so a large jump in event time affects no more panes
    than a small one.
    """
    size = micros(windows.size)
    slide = F.lit(micros(windows.slide)).cast("bigint")
    pane = F.col("since")
    event_first_open = F.col("spared")
    first_open = F.col("first_open")
    latest_pane = F.least(
        first_open + micros(max(delay, ZERO)) + slide, event_first_open
    )
    active_panes = F.array_append(
        F.sequence(first_open - size + slide, latest_pane, slide), pane
    )
    affected_panes = F.when(event_first_open > first_open, active_panes).otherwise(
        F.array(pane)
    )
    closed_micros = F.least(F.greatest(first_open - pane, F.lit(0)), F.lit(size))
    return (
        with_running_aggregate(
            boundary_events,
            [],
            order_by_arrival(),
            "first_open",
            F.max,
            event_first_open,
            inclusive=False,
        )
        .withColumn("since", F.explode(affected_panes))
        .groupBy("since", closed_micros.alias("closed"))
        .agg(F.max("seq").alias("through"))
        .withColumn(
            "after",
            F.lag("through").over(Window.partitionBy("since").orderBy("closed")),
        )
    )
