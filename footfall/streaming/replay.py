"""Replay stored feeds through a streaming job, for backfills or testing on historical data."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.time import SECOND
from footfall.session import settings, get_unset_defaults
from footfall.sources.formats import LINE_FORMATS
from footfall.sources.tables import SCHEMAS, read_table, stream_parquet
from footfall.sources.text import stream_text, write_text
from footfall.sources.topics import Topic
from footfall.storage import Folder, materialize, temporary_tables, create_work_folder
from footfall.streaming.job import Job

_ROWS_PER_PARTITION = 2_000_000
_ROWS_PER_LOAD = 500_000_000
_MIN_LOADS = 2
_MAX_SCANS = 5


@dataclass(frozen=True)
class Feed:
    """A stored feed replayed as Parquet files."""

    name: str

    def deliver(self, df: DataFrame, input_dir: Folder) -> None:
        """Write rows to the job's input folder."""
        df.write.mode("append").parquet((input_dir / self.name).path)

    def stream(self, input_dir: Folder) -> DataFrame:
        """Return the job's input stream for this feed."""
        return stream_parquet(
            input_dir.spark, (input_dir / self.name).path, SCHEMAS[self.name]
        )


class TextFeed(Feed):
    """A stored feed of lines replayed as text files."""

    def deliver(self, df: DataFrame, input_dir: Folder) -> None:
        write_text(df, (input_dir / self.name).path)

    def stream(self, input_dir: Folder) -> DataFrame:
        return stream_text(input_dir.spark, (input_dir / self.name).path, line_end="\n")


class OrderedTextFeed(TextFeed):
    """A stored feed of lines replayed as text files whose names sort in `seq` order.

    Lines that cannot round-trip through a text file, such as nulls or lines containing a line
    separator, are dropped.
    """

    def deliver(self, df: DataFrame, input_dir: Folder) -> None:
        folder = input_dir / self.name
        lines = df.where(~F.col("line").rlike("[\r\n\ufeff]")).orderBy("seq")
        write_text(lines, f"{folder.path}/load-{len(folder.names('load-*')):09}")


class TopicFeed(Feed):
    """A stored feed of lines replayed through a topic."""

    def deliver(self, df: DataFrame, input_dir: Folder) -> None:
        Topic(input_dir.path, self.name).publish(df)

    def stream(self, input_dir: Folder) -> DataFrame:
        return Topic(input_dir.path, self.name).stream_lines(input_dir.spark)


def replay(
    spark: SparkSession,
    data_dir: str,
    build_job: Callable[..., Job],
    *feeds: Feed,
    loads: int | None = None,
    widen_delay: bool = True,
    **options,
) -> Job:
    """Build a job with `options`, replay the feeds through it and return the finished job.

    Rows arrive unchanged and in `seq` order, split into `loads` incremental loads: by default two,
    or one per 500 million rows. The job stops after each load and resumes from its checkpoint.
    With `widen_delay`, its `delay` is set just high enough to cover out-of-order events across
    loads, so that no row is late.
    """

    def split_feeds(num_loads: int) -> list[_StoredFeed]:
        return [
            _StoredFeed(feed, read_table(spark, data_dir, feed.name), num_loads)
            for feed in feeds
        ]

    stored_feeds = split_feeds(initial_loads := loads or _MIN_LOADS)
    num_rows = sum(feed.size for feed in stored_feeds)
    loads = loads or max(initial_loads, ceil(num_rows / _ROWS_PER_LOAD))
    if loads != initial_loads:
        stored_feeds = split_feeds(loads)
    if widen_delay:
        options["delay"] = _max_out_of_orderness(stored_feeds) + SECOND

    # The checkpoint fixes the number of state partitions, so size it for these feeds.
    partitions = max(
        spark.sparkContext.defaultParallelism, num_rows // loads // _ROWS_PER_PARTITION
    )
    shuffle_conf = get_unset_defaults(
        spark, {"spark.sql.shuffle.partitions": str(partitions)}
    )
    job_dir = create_work_folder(spark, "job")
    input_dir = create_work_folder(spark, "inbox")
    try:
        for feed in feeds:
            (input_dir / feed.name).create()
        streams = [feed.stream(input_dir) for feed in feeds]
        job = build_job(
            *streams, f"{job_dir.path}/output", f"{job_dir.path}/checkpoint", **options
        )
        with settings(spark, shuffle_conf), temporary_tables():
            for load_index, load_dfs in enumerate(
                zip(*(feed.cut() for feed in stored_feeds))
            ):
                if load_index:
                    job.catch_up(flush=False)
                for feed, df in zip(feeds, load_dfs):
                    feed.deliver(df, input_dir)
            job.finish(throttled=False)
    finally:
        input_dir.remove()
    return job


class _StoredFeed:
    """A feed's table, its row count, and the `seq` quantiles that split it into loads."""

    def __init__(self, feed: Feed, table: DataFrame, loads: int):
        self._table = table
        self._format = LINE_FORMATS.get(feed.name)
        fractions = [index / loads for index in range(loads)]
        self.size, quantiles = table.agg(
            F.count("*"), F.percentile_approx("seq", fractions)
        ).first()
        self._cuts = (quantiles or [0] * loads)[1:]

    def cut(self) -> list[DataFrame]:
        """Split the table into one DataFrame per load."""
        table = self._table
        if len(self._cuts) >= _MAX_SCANS:
            # Range-partition by `seq` so that each load can skip the other loads' files.
            table = materialize(table.repartitionByRange("seq"))
        lower_bounds = [
            F.lit(True),
            *(F.col("seq") > boundary for boundary in self._cuts),
        ]
        upper_bounds = [
            *(F.col("seq") <= boundary for boundary in self._cuts),
            F.lit(True),
        ]
        return [
            table.where(lower & upper)
            for lower, upper in zip(lower_bounds, upper_bounds)
        ]

    def times(self) -> DataFrame:
        """Return each event's load index (`load`) and event time in epoch seconds (`second`)."""
        events = self._format.records(self._table) if self._format else self._table
        boundaries = F.lit(self._cuts).cast("array<bigint>")
        load_index = F.size(
            F.filter(boundaries, lambda boundary: boundary < F.col("seq"))
        )
        return events.select(
            load_index.alias("load"), F.unix_seconds("ts").alias("second")
        ).dropna()


def _max_out_of_orderness(stored_feeds: Sequence[_StoredFeed]) -> timedelta:
    """Return an upper bound on how far any event lags the latest event of an earlier load."""
    event_times = reduce(DataFrame.union, [feed.times() for feed in stored_feeds])
    ranges = sorted(
        event_times.groupBy("load").agg(F.min("second"), F.max("second")).collect()
    )
    lags = [
        max_time + 1 - min_time
        for index, (_, min_time, _) in enumerate(ranges)
        for _, _, max_time in ranges[:index]
    ]
    return max([0, *lags]) * SECOND
