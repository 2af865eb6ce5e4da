"""Streaming jobs that rank pages and list requests from the access log."""

from datetime import timedelta

from pyspark.sql import DataFrame

from footfall.analyses.pages import (
    ACCESS_DELAY,
    PAGE_LABELS,
    SLIDING_TEN_MINUTES,
    TOP_N,
    build_listing_intervals,
    format_page_leaderboards,
)
from footfall.functions.predicates import all_not_null
from footfall.functions.time import ZERO
from footfall.operators.ranking import LeaderboardLabels, top_per_window
from footfall.operators.windows import SlidingWindows, explode_windows
from footfall.sinks import large_value_options
from footfall.sources.formats import ACCESS_LOG, access_log
from footfall.streaming.intake import Input
from footfall.streaming.job import Job
from footfall.streaming.steps import Step, process_in_steps
from footfall.streaming.windows import emit_window_counts

_UNUSED_COLUMNS = ("ip", "user_id", "method")


def hot_pages(
    source: DataFrame,
    output: str,
    checkpoint: str,
    *,
    window: SlidingWindows = SLIDING_TEN_MINUTES,
    top: int = TOP_N,
    labels: LeaderboardLabels = PAGE_LABELS,
    zone: str = "UTC",
    delay: timedelta = ACCESS_DELAY,
    strict: bool = False,
) -> Job:
    """Write a text report of each closed window's most requested URLs to `leaderboards`."""
    job = Job(source.sparkSession, output, checkpoint)
    reports_table = job.table("leaderboards", "window_end timestamp, report string")

    def write_batch(closed_df: DataFrame, batch_id: int) -> None:
        ranking_df = top_per_window(closed_df, "url", window, top)
        reports_table.append(format_page_leaderboards(ranking_df, labels), batch_id)

    log_input = Input(source, access_log(zone), strict, _UNUSED_COLUMNS)
    emit_window_counts(
        job, log_input, delay, all_not_null("url"), "url", window, write_batch
    )
    return job


def page_listings(
    source: DataFrame,
    output: str,
    checkpoint: str,
    *,
    window: SlidingWindows = SLIDING_TEN_MINUTES,
    zone: str = "UTC",
    delay: timedelta = ACCESS_DELAY,
    wall_clock: bool = False,
    strict: bool = False,
) -> Job:
    """Write all requests to `listings`, concatenated into one string per URL and closed window.

    With `wall_clock`, windows are assigned and closed by processing time.
    """
    job = Job(source.sparkSession, output, checkpoint)
    schema = "window_end timestamp, url string, listing string"
    listings_table = job.table("listings", schema, large_value_options("listing"))
    event_time_col = "logged_ts" if wall_clock else "ts"

    def process_step(step: Step) -> None:
        closed_df = build_listing_intervals(
            step.known, window, (step.previous, step.watermark), event_time_col
        )
        listings_table.append(explode_windows(closed_df, window), step.batch)
        step.carry(step.known.where(step.within(window.size)))

    log_input = Input(source, access_log(zone), strict, wall_clock=wall_clock)
    process_in_steps(
        job, [log_input], delay, all_not_null("url"), process_step, takes_late=True
    )
    return job


def wall_clock_page_counts(
    source: DataFrame,
    output: str,
    checkpoint: str,
    *,
    window: SlidingWindows = SLIDING_TEN_MINUTES,
    strict: bool = False,
) -> Job:
    """Append request counts per URL and processing-time window to `counts`, ignoring event time.

    Requests are timestamped with their micro-batch's start time, which is checkpointed for replay.
    A window is written once processing time passes its end, even if no more requests arrive.
    """
    job = Job(source.sparkSession, output, checkpoint)
    counts_table = job.table("counts", "window_end timestamp, url string, cnt bigint")

    def write_batch(closed_df: DataFrame, batch_id: int) -> None:
        counts_table.append(explode_windows(closed_df, window), batch_id)

    log_input = Input(source, ACCESS_LOG, strict, _UNUSED_COLUMNS, wall_clock=True)
    emit_window_counts(
        job, log_input, ZERO, all_not_null("url"), "url", window, write_batch
    )
    return job
