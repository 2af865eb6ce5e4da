"""A streaming job: a group of queries that share an output folder and a checkpoint folder."""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from footfall.functions.time import DAY, ZERO, duration, add_duration
from footfall.session import settings, get_unset_defaults
from footfall.sinks import BatchTable, FileSinkTable, KeyedTable
from footfall.sources.formats import LineFormat
from footfall.sources.positions import ORIGIN
from footfall.storage import (
    Folder,
    ManagedFolder,
    materialize_measured,
    temporary_tables,
)

# Sentinel in epoch microseconds (about 95,000 years), later than any event plus any allowed delay.
END_OF_TIME = 3 * 10**18

QUARANTINE = "quarantine"

_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}
# The rate source used for ticks cannot determine the end offset of a `catch_up` run on its own.
_PROCESSING_TIME_SETTINGS = {
    "spark.sql.streaming.triggerAvailableNowWrapper.enabled": "true"
}
# Spark's watermark starts at the Unix epoch. This shift moves any timestamp since year 1 past it.
_EPOCH_SHIFT = 2000 * 365 * DAY
_FLUSH_SETTING = "spark.sql.streaming.noDataMicroBatches.enabled"

# A query copies the session config on startup, so job starts must be serialized across threads.
_START_LOCK = Lock()


class Job:
    """Streaming queries that write named outputs under `output` and resume from `checkpoint`.

    No query runs until `start`, `catch_up` or `finish` is called. After a stop or a crash, a job
    built on the same folders resumes without losing or duplicating rows.
    """

    def __init__(self, spark: SparkSession, output: str, checkpoint: str):
        self.spark = spark
        self.output = Folder(spark, output)
        self.checkpoint = Folder(spark, checkpoint)
        self._signals = self.checkpoint / "signals"
        self._settings: dict[str, str] = {}
        self._writers: list[DataStreamWriter] = []
        self.outputs: dict[str, FileSinkTable | BatchTable | KeyedTable] = {}
        self.flushes = True

    def records(
        self,
        source: DataFrame,
        line_format: LineFormat,
        strict: bool,
        quarantine: str = QUARANTINE,
    ) -> DataFrame:
        """Parse a stream of lines for Spark's stateful operators; typed records pass through.

        Malformed lines go to the `quarantine` output, or fail the job if `strict` is set. No `seq`
        is assigned here; jobs that need one, and all jobs with batch handlers, use `intake`.
        """
        if "line" not in source.columns:
            return source
        if not strict:
            self.append(quarantine, line_format.rejects(source))
        return line_format.records(source.drop(ORIGIN), strict)

    def signals(self, ticking: bool = False) -> DataFrame:
        """Stream control timestamps (`ts`) that advance time without an event.

        The stream emits `END_OF_TIME` once `finish` sends it. With `ticking`, it also emits the
        micro-batch start time about once per second.
        """
        markers = self.spark.readStream.text(
            self._signals.create().path, recursiveFileLookup=True
        )
        signals_df = markers.select(
            F.timestamp_micros(F.col("value").cast("bigint")).alias("ts")
        )
        if not ticking:
            return signals_df
        self._settings |= _PROCESSING_TIME_SETTINGS
        ticks = self.spark.readStream.load(
            format="rate", rowsPerSecond=1, numPartitions=1
        )
        return signals_df.union(ticks.select(F.current_timestamp()))

    def aggregated(
        self,
        events: DataFrame,
        delay: timedelta,
        predicate: Column,
        slide: timedelta,
        aggregate: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Aggregate the events that match `predicate`, with a watermark delay of `delay`.

        All events advance the watermark, including those filtered out. `aggregate` receives
        timestamps shifted forward by a multiple of `slide`, its window slide interval. All
        timestamp columns in its result are shifted back.
        """
        shift = -(-_EPOCH_SHIFT // slide) * slide
        shifted = events.where(F.col("ts").isNotNull()).withColumn(
            "ts", add_duration("ts", shift)
        )
        with_signals = shifted.unionByName(self.signals(), allowMissingColumns=True)
        # Spark pushes a filter below the watermark unless it references the event time. Filtered
        # rows would then stop advancing the watermark, so combine `predicate` with the `ts` check.
        condition = F.coalesce(
            predicate & (F.unix_micros("ts") < END_OF_TIME), F.lit(False)
        )
        result = aggregate(
            with_signals.withWatermark("ts", duration(delay)).where(condition)
        )
        timestamp_cols = [name for name, dtype in result.dtypes if dtype == "timestamp"]
        return result.withColumns(
            {name: add_duration(name, -shift) for name in timestamp_cols}
        )

    def append(self, name: str, stream: DataFrame) -> None:
        """Append a stream's finalized rows to the output `name`."""
        table = self.outputs[name] = FileSinkTable(
            self.output / name, stream.schema.toDDL()
        )
        self.add_query(
            name, stream.writeStream.format("parquet").option("path", table.path)
        )

    def for_each_batch(
        self,
        name: str,
        stream: DataFrame,
        handler: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> None:
        """Call `handler(df, batch_id)` for each non-empty micro-batch; a crash may cause a retry.

        Rows are staged in shared storage first, so the stream parses its input and commits its
        state only once, regardless of how many times `handler` reads them.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with temporary_tables():
                staged_df, metrics = materialize_measured(
                    batch_df, self.spark, count=F.count("*")
                )
                if metrics["count"]:
                    handler(staged_df, batch_id)

        self.add_query(
            name, stream.writeStream.outputMode(mode).foreachBatch(process_batch)
        )

    def table(
        self, name: str, schema: str, write_options: Mapping[str, str] | None = None
    ) -> BatchTable:
        """Declare an output that batch handlers append to."""
        table = self.outputs[name] = BatchTable(
            self.output / name, schema, write_options
        )
        return table

    def keyed_table(
        self,
        name: str,
        schema: str,
        keys: Sequence[str],
        merge: Callable[[DataFrame], DataFrame] | None = None,
    ) -> KeyedTable:
        """Declare an output that batch handlers upsert into."""
        table = self.outputs[name] = KeyedTable(self.output / name, schema, keys, merge)
        return table

    def state_folder(self, name: str) -> Folder:
        """Return the folder for an internal state table, under the checkpoint folder."""
        return self.checkpoint / f"tables/{name}"

    def read(self, name: str) -> DataFrame:
        """Read the current contents of the output `name`."""
        return self.outputs[name].read()

    def echo(self, trigger_interval: timedelta = ZERO) -> list[StreamingQuery]:
        """Print the first new rows of each output of a started job, tagged with the output name."""
        return [
            table.stream()
            .select(F.lit(name).alias("output"), "*")
            .writeStream.format("console")
            .options(
                truncate=False, checkpointLocation=f"{self.checkpoint.path}/echo/{name}"
            )
            .trigger(processingTime=duration(trigger_interval))
            .start()
            for name, table in self.outputs.items()
        ]

    def start(self, trigger_interval: timedelta = ZERO) -> list[StreamingQuery]:
        """Start the queries, running at most one micro-batch per `trigger_interval`."""
        self._require_open()
        return self._start(flush=True, processingTime=duration(trigger_interval))

    def catch_up(self, flush: bool = True) -> None:
        """Process all available input and stop, preserving open windows and pending state.

        Without `flush`, results finalized by the last micro-batch may not be emitted until the
        next micro-batch or `finish`.
        """
        self._require_open()
        await_all(self._start(flush, availableNow=True))

    def finish(self, throttled: bool = True) -> None:
        """Drain the job: treat the input as complete, closing all windows and expiring deadlines.

        The end-of-input marker must not be processed ahead of any input, so rate-limited sources
        are fully consumed first; pass `throttled=False` if there is no rate limit. A finished job
        accepts no more input, but an interrupted `finish` can be retried.
        """
        if not self._finished():
            if throttled:
                self.catch_up(flush=False)
            staging_dir = ManagedFolder(self.checkpoint, "_draft")
            staging_dir.write_text("time", f"{END_OF_TIME}\n")
            staging_dir.publish_as(self._signals.create() / "end")
        await_all(self._start(flush=True, availableNow=True))

    def add_query(self, name: str, writer: DataStreamWriter) -> None:
        """Register a query with the job, checkpointed under `name`."""
        location = self.checkpoint / f"queries/{name}"
        self._writers.append(writer.option("checkpointLocation", location.path))

    def _start(self, flush: bool, **trigger) -> list[StreamingQuery]:
        self._claim_output()
        self.flushes = flush
        overrides = self._settings | {_FLUSH_SETTING: str(flush).lower()}
        with _START_LOCK, settings(
            self.spark, get_unset_defaults(self.spark, _STATE_DEFAULTS) | overrides
        ):
            return [writer.trigger(**trigger).start() for writer in self._writers]

    def _claim_output(self) -> None:
        # A new checkpoint restarts batch IDs at 0, so an existing output would skip those batches.
        claim_marker = self.output / "_claimed"
        queries_dir = self.checkpoint / "queries"
        if claim_marker.exists() and not queries_dir.exists():
            raise RuntimeError(
                f"{self.output.path} was written under another checkpoint"
            )
        queries_dir.create()
        claim_marker.create()

    def _finished(self) -> bool:
        return (self._signals / "end").exists()

    def _require_open(self) -> None:
        if self._finished():
            raise RuntimeError(f"the job at {self.checkpoint.path} has finished")


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in active_queries:
            query.stop()
