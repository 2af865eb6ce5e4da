"""Streaming jobs that count and rank items from the user behavior stream."""

from collections.abc import Callable
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.analyses import item_sql
from footfall.analyses.items import (
    BEHAVIOR_DELAY,
    ITEM_LABELS,
    SLIDING_HOUR,
    TOP_N,
    format_item_leaderboards,
)
from footfall.functions.predicates import all_not_null, is_view
from footfall.operators.changelogs import diff_rankings
from footfall.operators.ranking import LeaderboardLabels, top_per_window
from footfall.operators.windows import SlidingWindows, explode_windows
from footfall.sources.formats import BEHAVIOR
from footfall.storage import staged
from footfall.streaming.intake import Input
from footfall.streaming.job import Job
from footfall.streaming.windows import emit_window_counts

_COUNTS_SCHEMA = "window_end timestamp, item_id bigint, cnt bigint"
_UNUSED_COLUMNS = ("user_id", "category_id", "arrived_at")


def item_view_counts(
    source: DataFrame,
    output: str,
    checkpoint: str,
    *,
    window: SlidingWindows = SLIDING_HOUR,
    delay: timedelta = BEHAVIOR_DELAY,
    strict: bool = False,
) -> Job:
    """Append per-item view counts to `counts` as each window closes."""
    job = Job(source.sparkSession, output, checkpoint)
    counts_table = job.table("counts", _COUNTS_SCHEMA)

    def write_batch(closed_df: DataFrame, batch_id: int) -> None:
        counts_table.append(explode_windows(closed_df, window), batch_id)

    _stream_view_counts(job, source, window, delay, strict, write_batch)
    return job


def hot_items(
    source: DataFrame,
    output: str,
    checkpoint: str,
    *,
    window: SlidingWindows = SLIDING_HOUR,
    top: int = TOP_N,
    labels: LeaderboardLabels = ITEM_LABELS,
    zone: str = "UTC",
    delay: timedelta = BEHAVIOR_DELAY,
    strict: bool = False,
) -> Job:
    """Write a text report of each closed window's most viewed items to `leaderboards`."""
    job = Job(source.sparkSession, output, checkpoint)
    reports_table = job.table("leaderboards", "window_end timestamp, report string")

    def write_batch(closed_df: DataFrame, batch_id: int) -> None:
        ranking_df = top_per_window(closed_df, "item_id", window, top)
        reports_table.append(
            format_item_leaderboards(ranking_df, labels, zone), batch_id
        )

    behavior_input = Input(source, BEHAVIOR, strict, _UNUSED_COLUMNS)
    emit_window_counts(
        job, behavior_input, delay, is_view(), "item_id", window, write_batch
    )
    return job


def hot_items_traced(
    source: DataFrame,
    output: str,
    checkpoint: str,
    *,
    window: SlidingWindows = SLIDING_HOUR,
    top: int = TOP_N,
    delay: timedelta = BEHAVIOR_DELAY,
    strict: bool = False,
) -> Job:
    """Write the top items to `ranking`, along with the input to `data` and counts to `agg`."""
    job = Job(source.sparkSession, output, checkpoint)
    job.append("data", source)
    counts_table = job.table("agg", _COUNTS_SCHEMA)
    ranking_table = job.table(
        "ranking", "window_end timestamp, rank int, item_id bigint, cnt bigint"
    )

    def write_batch(closed_df: DataFrame, batch_id: int) -> None:
        counts_table.append(explode_windows(closed_df, window), batch_id)
        ranking_table.append(
            top_per_window(closed_df, "item_id", window, top), batch_id
        )

    # A window's counts are all emitted from state in one micro-batch, so its ranking is complete.
    _stream_view_counts(job, source, window, delay, strict, write_batch)
    return job


def hot_items_sql(
    source: DataFrame,
    output: str,
    checkpoint: str,
    *,
    window: SlidingWindows = SLIDING_HOUR,
    top: int = TOP_N,
    delay: timedelta = BEHAVIOR_DELAY,
    strict: bool = False,
) -> Job:
    """Rank items across all behaviors in SQL and write an add/retract changelog to `changes`.

    Open windows are ranked too; `standings` holds the current rankings and counts. Counts only
    increase, so each ranking is computed incrementally from the previous one and the counts
    updated in the batch.
    """
    job = Job(source.sparkSession, output, checkpoint)
    ranking_schema = "item_id bigint, window_end timestamp, row_num int"
    changes_table = job.table("changes", f"is_add boolean, {ranking_schema}")
    standings_table = job.keyed_table(
        "standings", f"{ranking_schema}, cnt bigint", ["window_end", "row_num"]
    )

    def write_batch(updates_df: DataFrame, batch_id: int) -> None:
        old_df = standings_table.read(
            before=batch_id, among=updates_df.select("window_end").distinct()
        )
        candidates = updates_df.unionByName(old_df.drop("row_num")).groupBy(
            "item_id", "window_end"
        )
        with staged(
            item_sql.rank(candidates.agg(F.max("cnt").alias("cnt")), top)
        ) as new_df:
            changes_table.append(
                diff_rankings(old_df.drop("cnt"), new_df.drop("cnt")), batch_id
            )
            standings_table.upsert(new_df, batch_id)

    events_df = job.records(source, BEHAVIOR, strict)
    count_events = partial(item_sql.event_counts, windows=window)
    counts_df = job.aggregated(
        events_df, delay, all_not_null("item_id"), window.slide, count_events
    )
    job.for_each_batch("changes", counts_df, write_batch, mode="update")
    return job


def _stream_view_counts(
    job: Job,
    source: DataFrame,
    window: SlidingWindows,
    delay: timedelta,
    strict: bool,
    write_batch: Callable[[DataFrame, int], None],
) -> None:
    if job.checkpoint.names("queries/*/state"):
        raise RuntimeError(
            f"{job.checkpoint.path} holds a state per window and cannot be resumed"
        )
    behavior_input = Input(source, BEHAVIOR, strict, _UNUSED_COLUMNS)
    emit_window_counts(
        job,
        behavior_input,
        delay,
        is_view(),
        "item_id",
        window,
        write_batch,
        awaits_flush=True,
    )
