"""Streaming jobs for page views, unique visitors and sessions from the user behavior stream."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.analyses.audience import SKETCH_LOG_SIZE
from footfall.analyses.items import BEHAVIOR_DELAY
from footfall.analyses.shoppers import SESSION_GAP, build_session_aggregates
from footfall.functions.hashing import BITMAP_BITS, bitmap_offset
from footfall.functions.predicates import all_not_null, is_view
from footfall.functions.time import HOUR, duration
from footfall.operators.bitmaps import bit_address, count_set_bits
from footfall.operators.windows import SlidingWindows
from footfall.sources.formats import BEHAVIOR
from footfall.streaming.job import Job
from footfall.streaming.windows import window_aggregate


def page_views(
    source: DataFrame,
    output: str,
    checkpoint: str,
    *,
    window: timedelta = HOUR,
    delay: timedelta = BEHAVIOR_DELAY,
    strict: bool = False,
) -> Job:
    """Append each closed window's event count, across all behavior types, to `counts`."""
    job = Job(source.sparkSession, output, checkpoint)
    events_df = job.records(source, BEHAVIOR, strict)
    windows = SlidingWindows(window, window)
    job.append(
        "counts", window_aggregate(job, events_df, delay, F.lit(True), [], windows)
    )
    return job


def unique_visitors(
    source: DataFrame,
    output: str,
    checkpoint: str,
    *,
    window: timedelta = HOUR,
    delay: timedelta = BEHAVIOR_DELAY,
    strict: bool = False,
) -> Job:
    """Append each closed window's exact count of distinct users with a view event to `counts`."""
    job = Job(source.sparkSession, output, checkpoint)

    def count_visitors(views_df: DataFrame) -> DataFrame:
        # Unlike `dropDuplicates`, an aggregation combines a hot key's rows before the shuffle.
        visitors_df = views_df.groupBy(
            F.window("ts", duration(window)), "user_id"
        ).count()
        counts_df = visitors_df.groupBy("window").agg(F.count("*").alias("cnt"))
        return counts_df.select(F.col("window.end").alias("window_end"), "cnt")

    events_df = job.records(source, BEHAVIOR, strict)
    job.append(
        "counts", job.aggregated(events_df, delay, _is_visit(), window, count_visitors)
    )
    return job


def bitmap_visitors(
    source: DataFrame,
    output: str,
    checkpoint: str,
    *,
    window: timedelta = HOUR,
    bits: int = BITMAP_BITS,
    delay: timedelta = BEHAVIOR_DELAY,
    strict: bool = False,
) -> Job:
    """Maintain each window's visitor bitmap in `bitmaps` and its set-bit count in `counts`.

    Both are upserted with cumulative values while the window is open, so replays are idempotent.
    """
    job = Job(source.sparkSession, output, checkpoint)
    bitmaps_table = job.keyed_table(
        "bitmaps",
        "window_end timestamp, word bigint, mask bigint",
        ["window_end", "word"],
    )
    counts_table = job.keyed_table(
        "counts", "window_end timestamp, cnt bigint", ["window_end"]
    )

    def write_batch(updates_df: DataFrame, batch_id: int) -> None:
        bitmaps_table.upsert(updates_df, batch_id)
        windows_df = updates_df.select("window_end").distinct()
        counts_table.upsert(
            count_set_bits(
                bitmaps_table.read(batch_id + 1, among=windows_df), ["window_end"]
            ),
            batch_id,
        )

    offset = bitmap_offset(F.col("user_id"), bits)
    events_df = job.records(source, BEHAVIOR, strict).withColumn("offset", offset)
    bitmasks_df = events_df.withColumns(bit_address(F.col("offset")))
    windows = SlidingWindows(window, window)
    mask_agg = F.bit_or("mask").alias("mask")
    words_df = window_aggregate(
        job, bitmasks_df, delay, _is_visit(), ["word"], windows, mask_agg
    )
    job.for_each_batch("counts", words_df, write_batch, mode="update")
    return job


def approximate_visitors(
    source: DataFrame,
    output: str,
    checkpoint: str,
    *,
    window: timedelta = HOUR,
    delay: timedelta = BEHAVIOR_DELAY,
    strict: bool = False,
) -> Job:
    """Append each closed window's views and estimated visitors (16 KB HLL sketch) to `counts`."""
    job = Job(source.sparkSession, output, checkpoint)
    visitor_estimate = F.hll_sketch_estimate(
        F.hll_sketch_agg("user_id", SKETCH_LOG_SIZE)
    )
    aggs = F.count("*").alias("views"), visitor_estimate.alias("visitors")
    events_df = job.records(source, BEHAVIOR, strict)
    windows = SlidingWindows(window, window)
    job.append(
        "counts",
        window_aggregate(job, events_df, delay, _is_visit(), [], windows, *aggs),
    )
    return job


def user_sessions(
    source: DataFrame,
    output: str,
    checkpoint: str,
    *,
    gap: timedelta = SESSION_GAP,
    delay: timedelta = BEHAVIOR_DELAY,
    strict: bool = False,
) -> Job:
    """Append each session to `sessions` once the user has been inactive for longer than `gap`.

    Each input task merges sessions locally before the shuffle, so the raw rows of a hot key such
    as a crawler are never all sent to one task.
    """
    job = Job(source.sparkSession, output, checkpoint)

    def sessionize(df: DataFrame) -> DataFrame:
        by_session = df.groupBy("user_id", F.session_window("ts", duration(gap)))
        bounds = F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts")
        return by_session.agg(*bounds, *build_session_aggregates()).drop(
            "session_window"
        )

    events_df = job.records(source, BEHAVIOR, strict)
    job.append(
        "sessions",
        job.aggregated(events_df, delay, all_not_null("user_id"), gap, sessionize),
    )
    return job


def _is_visit() -> Column:
    return is_view() & all_not_null("user_id")
