"""Micro-batch ingestion: parse lines once, assign sequence numbers and stage them for a handler."""

from collections.abc import Callable, Iterable, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.predicates import all_not_null
from footfall.sinks import BatchTable
from footfall.sources.formats import LineFormat
from footfall.sources.positions import ORIGIN, with_positions, with_row_ids
from footfall.storage import cached, materialize_measured, temporary_tables
from footfall.streaming.job import QUARANTINE, Job


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union batch or streaming DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


@dataclass(frozen=True)
class Input:
    """A stream of raw lines or typed records, with its ingestion options.

    Malformed lines go to the `quarantine` output, or fail the job if `strict` is set. Columns in
    `unused` are dropped. With `wall_clock`, `ts` is the micro-batch start time, which is
    checkpointed for replays, and the event time moves to `logged_ts`. With `counted_by`, records
    are pre-aggregated to those columns and a `cnt` before anything is written.
    """

    source: DataFrame
    line_format: LineFormat | None = None
    strict: bool = False
    unused: tuple[str, ...] = ()
    quarantine: str = QUARANTINE
    wall_clock: bool = False
    counted_by: tuple[Column, ...] = ()

    @property
    def has_lines(self) -> bool:
        """Whether the source has raw lines to parse."""
        return self.line_format is not None and "line" in self.source.columns

    @cached_property
    def shape(self) -> DataFrame:
        """A stream with the schema of the records passed to the handler."""
        records = self.parsed(self.source.withColumn("_now", F.current_timestamp()))
        if self.counted_by:
            return records.select(
                *self.counted_by, F.lit(1).cast("bigint").alias("cnt")
            )
        return records.drop(ORIGIN, "_bad")

    def parsed(self, df: DataFrame) -> DataFrame:
        """Parse each row, setting `_bad` to a `(line, reason)` struct for malformed lines."""
        error = F.lit(None).cast("struct<line: string, reason: string>")
        if self.has_lines:
            df = self.line_format.checked(df)
            error = F.struct("line", "reason")
            df = df.withColumn("_bad", F.when(all_not_null("reason"), error)).drop(
                "line", "reason"
            )
        else:
            df = df.withColumn("_bad", error)
        if self.wall_clock:
            df = df.withColumns({"logged_ts": F.col("ts"), "ts": F.col("_now")})
        return df.drop("_now", *self.unused)


@dataclass(frozen=True)
class InputBatch:
    """One input's records and metrics for a micro-batch. Times are in microseconds, or None.

    `unplaced` is the number of records with a null `seq`. `signal` is the latest timestamp from a
    processing-time tick or the end-of-input marker.
    """

    records: DataFrame
    count: int
    unplaced: int
    oldest: int | None
    newest: int | None
    signal: int | None

    def in_order(self) -> DataFrame:
        """Return the records, raising if any has a null `seq`, the timestamp tie-breaker."""
        if self.unplaced:
            raise ValueError(
                f"{self.unplaced} records have no seq, by which ties are broken"
            )
        return self.records


def ingest_batches(
    job: Job,
    name: str,
    inputs: Sequence[Input],
    handler: Callable[[list[InputBatch], int], None],
) -> None:
    """Call `handler(input_batches, batch_id)` per micro-batch, with one `InputBatch` per input.

    A call may be retried after a crash, with the same records and sequence numbers. Tables
    materialized during a call are deleted afterwards.
    """
    processors = [
        _InputProcessor(job, feed, f"input{index}") for index, feed in enumerate(inputs)
    ]
    streams = [processor.packed() for processor in processors]
    signals = job.signals(ticking=any(feed.wall_clock for feed in inputs))
    stream = union_by_name(
        [*streams, signals.select(F.unix_micros("ts").alias("_signal"))]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_tables(), (
            cached(batch_df) if len(processors) > 1 else nullcontext()
        ):
            handler(
                [processor.admit(batch_df, batch_id) for processor in processors],
                batch_id,
            )

    timestamped_df = stream.withColumn("_now", F.current_timestamp())
    job.add_query(name, timestamped_df.writeStream.foreachBatch(process_batch))


class _InputProcessor:
    """Ingests one input of a job and maintains its quarantine table and running line count."""

    def __init__(self, job: Job, feed: Input, name: str):
        self._spark = job.spark
        self._feed = feed
        self._name = name
        self._columns = feed.shape.columns
        self._origin = [ORIGIN] if ORIGIN in feed.source.columns else []
        if self._origin:
            self._totals = BatchTable(job.state_folder(f"lines/{name}"), "lines bigint")
        if feed.has_lines and not feed.strict:
            self._quarantine = job.table(
                feed.quarantine, "seq bigint, line string, reason string"
            )

    def packed(self) -> DataFrame:
        return self._feed.source.drop(*self._feed.unused).select(
            F.struct("*").alias(self._name)
        )

    def admit(self, batch_df: DataFrame, batch_id: int) -> InputBatch:
        is_line = ~all_not_null("_signal")
        is_bad = all_not_null("_bad")
        is_valid = is_line & ~is_bad
        staged_df, metrics = materialize_measured(
            self._condensed(batch_df),
            self._spark,
            lines=F.coalesce(F.sum(F.when(is_line, F.col("_lines"))), F.lit(0)),
            bad=F.count_if(is_line & is_bad),
            count=F.count_if(is_valid),
            unplaced=F.count_if(
                is_valid & ~all_not_null("seq") & F.lit("seq" in self._columns)
            ),
            oldest=F.min(F.when(is_valid, F.col("_time"))),
            newest=F.max(F.when(is_valid, F.col("_time"))),
            signal=F.max("_signal"),
        )
        df = staged_df.where(is_line)
        num_lines = metrics.pop("lines")
        num_bad = metrics.pop("bad")
        if self._origin and num_lines:
            seq_offset = self._counted_on(num_lines, batch_id)
            if num_bad or "seq" in self._columns:
                df = with_positions(df, seq_offset, F.col("_lines"))
        if num_bad:
            self._reject(df.where(is_bad).select("seq", "_bad.*"), batch_id)
        records = df.where(~is_bad).withColumnRenamed("_lines", "cnt")
        return InputBatch(records.select(*self._columns), **metrics)

    def _condensed(self, batch_df: DataFrame) -> DataFrame:
        """Return this input's parsed rows and all signals, with `_time` and `_lines` columns."""
        input_df = batch_df.where(all_not_null(self._name) | all_not_null("_signal"))
        df = input_df.select(f"{self._name}.*", "_signal", "_now")
        df = self._feed.parsed(with_row_ids(df) if self._origin else df)
        ts_micros = (
            F.unix_micros("ts") if "ts" in df.columns else F.lit(None).cast("bigint")
        )
        if not self._feed.counted_by:
            return df.withColumns({"_time": ts_micros, "_lines": F.lit(1)})
        extra_keys = (
            *self._origin,
            "_signal",
            "_bad",
            F.when(all_not_null("_bad"), F.col("seq")).alias("_at"),
        )
        return df.groupBy(*self._feed.counted_by, *extra_keys).agg(
            F.min("seq").alias("seq"),
            F.max(ts_micros).alias("_time"),
            F.count("*").alias("_lines"),
        )

    def _counted_on(self, lines: int, batch_id: int) -> int:
        """Add this batch's line count to the running total and return the previous total."""
        prev_batch_id = self._totals.latest(before=batch_id)
        prev_total = 0 if prev_batch_id is None else self._totals.note(prev_batch_id)
        self._totals.append(None, batch_id, note=prev_total + lines)
        self._totals.forget(before=prev_batch_id or 0)
        return prev_total

    def _reject(self, lines: DataFrame, batch_id: int) -> None:
        if self._feed.strict:
            seq, line, reason = lines.first()
            raise ValueError(f"bad line ({reason}) at {seq}: {line}")
        self._quarantine.append(lines, batch_id)
