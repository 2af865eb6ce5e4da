"""Streaming window aggregations. A late event still counts toward any of its open windows."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.time import duration
from footfall.operators.windows import SlidingWindows, clip_intervals, interval_counts
from footfall.sinks import BatchTable
from footfall.streaming.intake import Input
from footfall.streaming.job import Job
from footfall.streaming.steps import Step, process_in_steps


def window_aggregate(
    job: Job,
    events: DataFrame,
    delay: timedelta,
    predicate: Column,
    keys: Sequence[str],
    windows: SlidingWindows,
    *aggregates: Column,
) -> DataFrame:
    """Aggregate the events that match `predicate` into `(window_end, *keys, *aggregates)`.

    The default aggregate is a count. Spark keeps one state row per key and open window, which
    suits tumbling windows; use `emit_window_counts` for counts over overlapping windows.
    """

    def aggregate_by_window(df: DataFrame) -> DataFrame:
        window = F.window("ts", duration(windows.size), duration(windows.slide))
        totals = df.groupBy(window, *keys).agg(
            *(aggregates or [F.count("*").alias("cnt")])
        )
        return totals.select(
            F.col("window.end").alias("window_end"), *totals.columns[1:]
        )

    return job.aggregated(events, delay, predicate, windows.slide, aggregate_by_window)


def emit_window_counts(
    job: Job,
    events: Input,
    delay: timedelta,
    predicate: Column,
    key: str,
    windows: SlidingWindows,
    emit: Callable[[DataFrame, int], None],
    awaits_flush: bool = False,
) -> None:
    """Emit per-key counts for newly closed windows, as intervals `(key, since, until, cnt)`.

    Only pane counts are staged and kept in state, regardless of the number of events or
    overlapping windows. With `awaits_flush`, a run that does not flush closes windows one
    micro-batch later, as `window_aggregate` does, so late events in that batch are still counted.
    """
    cutoffs = (
        BatchTable(job.state_folder("closings"), "ts timestamp")
        if awaits_flush
        else None
    )

    def process_step(step: Step) -> None:
        if cutoffs:
            cutoff = step.watermark if job.flushes else step.previous
            step = _with_window_cutoff(step, cutoff, cutoffs)
        closed_intervals, open_panes = close_windows(step, step.known, key, windows)
        emit(closed_intervals, step.batch)
        step.carry(open_panes)

    panes = replace(
        events, counted_by=(F.when(predicate, F.col(key)).alias(key), windows.pane())
    )
    process_in_steps(
        job, [panes], delay, F.col(key).isNotNull(), process_step, takes_late=True
    )


def _with_window_cutoff(step: Step, cutoff: int, cutoffs: BatchTable) -> Step:
    """Return a step that closes windows up to `cutoff`. Retries reuse the original cutoff."""
    prev_batch_id = cutoffs.latest(before=step.batch)
    prev_cutoff = (
        step.previous if prev_batch_id is None else cutoffs.note(prev_batch_id)
    )
    cutoffs.append(None, step.batch, note=cutoff)
    cutoffs.forget(before=prev_batch_id or 0)
    return replace(step, previous=prev_cutoff, watermark=cutoffs.note(step.batch))


def close_windows(
    step: Step, counts_df: DataFrame, key: str, windows: SlidingWindows
) -> tuple[DataFrame, DataFrame]:
    """Return the intervals closed by `step` and the panes to retain, from `(key, ts, cnt)` rows."""
    panes = counts_df.groupBy(key, windows.pane()).agg(F.sum("cnt").alias("cnt"))
    closed = clip_intervals(
        interval_counts(panes, [key], windows), windows, step.previous, step.watermark
    )
    return closed, panes.where(step.within(windows.size))


def unit_count() -> Column:
    """Return a `cnt` column of 1, so single events can be combined with pane counts from state."""
    return F.lit(1).cast("bigint").alias("cnt")
