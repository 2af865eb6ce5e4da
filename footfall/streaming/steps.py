"""Run batch operators over a stream, retaining a small set of rows as state between batches.

This covers cases that Spark's streaming state handles poorly. Per-key state functions route all
events for a hot key (a user or order) through one Python task, and a sliding `window` stores each
event once per overlapping window. Instead, each micro-batch is combined with recent history from a
small state table and processed by the same skew-resistant operators as batch data. The watermark
delay determines when results are final.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.predicates import all_not_null
from footfall.functions.time import ZERO, micros
from footfall.sinks import BatchTable
from footfall.streaming.intake import InputBatch, Input, ingest_batches, union_by_name
from footfall.streaming.job import END_OF_TIME, Job

TOO_LATE = "too_late"


@dataclass(frozen=True)
class Step:
    """A micro-batch that advances the watermark from `previous` to `watermark`, in microseconds.

    `events` holds the new events, and `carried` is the state the previous step saved with `carry`.
    """

    batch: int
    previous: int
    watermark: int
    events: DataFrame
    carried: DataFrame
    carry: Callable[[DataFrame], None]

    @property
    def known(self) -> DataFrame:
        """The union of new events and state rows, for jobs that store plain events as state."""
        return self.events.unionByName(self.carried)

    @property
    def settled(self) -> DataFrame:
        """The known events older than the watermark, whose order is final."""
        return self.known.where(~self.within())

    def passes(self, time_col: Column | str) -> Column:
        """Return a predicate that holds only in the step where the watermark passes `time_col`."""
        return F.unix_micros(time_col).between(self.previous, self.watermark - 1)

    def within(
        self, lookback: timedelta = ZERO, time_col: Column | str = "ts"
    ) -> Column:
        """Return the predicate `time_col >= watermark - lookback`."""
        return F.unix_micros(time_col) >= self.watermark - micros(lookback)


def process_in_steps(
    job: Job,
    inputs: Sequence[Input],
    delay: timedelta,
    predicate: Column,
    handler: Callable[[Step], None],
    state_schema: str | None = None,
    takes_late: bool = False,
) -> None:
    """Pass each micro-batch's events that match `predicate` to `handler`.

    The handler must finish by calling `step.carry` to save its state. The watermark is the maximum
    event time of the slowest input minus `delay`, so a lagging or idle input holds it back for all
    inputs. It is persisted with the state, so a step retried after a crash sees exactly the same
    data. Events older than the watermark go to the `too_late` output unless `takes_late` is set.
    """
    if delay < ZERO:
        raise ValueError(f"the delay cannot be negative: {delay}")
    schema = union_by_name(feed.shape for feed in inputs).schema.toDDL()
    state = BatchTable(job.state_folder("carried"), state_schema or schema)
    late_table = None if takes_late else job.table(TOO_LATE, schema)
    ts_micros = F.unix_micros("ts")

    def process_batch(batches: list[InputBatch], batch_id: int) -> None:
        prev_batch_id = state.latest(before=batch_id)
        initial_times = [-END_OF_TIME] * (1 + len(inputs))
        prev_watermark, *max_times = (
            initial_times if prev_batch_id is None else state.note(prev_batch_id)
        )
        max_times = [
            _max_time(prev_max, b.newest) for prev_max, b in zip(max_times, batches)
        ]
        watermark = _max_time(
            max(prev_watermark, min(max_times) - micros(delay)), batches[0].signal
        )

        events = union_by_name(b.in_order() for b in batches).where(
            all_not_null("ts") & predicate
        )
        if late_table and any(
            b.oldest is not None and b.oldest < prev_watermark for b in batches
        ):
            late_table.append(events.where(ts_micros < prev_watermark), batch_id)
            events = events.where(ts_micros >= prev_watermark)

        def save_state(state_df: DataFrame) -> None:
            retained_df = state_df if watermark < END_OF_TIME else None
            state.append(retained_df, batch_id, note=[watermark, *max_times])
            state.forget(before=prev_batch_id or 0)

        handler(
            Step(
                batch_id,
                prev_watermark,
                watermark,
                events,
                state.read_batch(prev_batch_id),
                save_state,
            )
        )

    ingest_batches(job, "steps", inputs, process_batch)


def _max_time(time: int, other: int | None) -> int:
    return time if other is None else max(time, other)
