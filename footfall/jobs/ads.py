"""Streaming jobs that apply the daily cap to ad clicks and count the clicks that pass."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.analyses.ads import (
    CLICK_CAP,
    CLICK_DELAY,
    SLIDING_DAY,
    build_cap_warnings,
)
from footfall.functions.predicates import all_not_null
from footfall.functions.time import DAY, micros
from footfall.operators.capping import DailyCap
from footfall.operators.windows import SlidingWindows, explode_windows
from footfall.sinks import KeyedTable
from footfall.sources.formats import AD_CLICKS
from footfall.sources.tables import SCHEMAS
from footfall.storage import staged
from footfall.streaming.intake import Input
from footfall.streaming.job import Job
from footfall.streaming.steps import Step, process_in_steps
from footfall.streaming.windows import close_windows, unit_count

_CAP_KEY_SCHEMA = "user_id bigint, ad_id bigint, day date"
_WARNINGS_SCHEMA = f"{_CAP_KEY_SCHEMA}, ts timestamp, msg string"


def province_clicks(
    source: DataFrame,
    output: str,
    checkpoint: str,
    *,
    cap: DailyCap = CLICK_CAP,
    window: SlidingWindows = SLIDING_DAY,
    delay: timedelta = CLICK_DELAY,
    strict: bool = False,
) -> Job:
    """Cap clicks, writing violations to `warnings` and passed clicks per province to `counts`."""
    job = Job(source.sparkSession, output, checkpoint)
    counter = _ClickCounter(job, cap)
    warnings = job.table("warnings", _WARNINGS_SCHEMA)
    counts = job.table("counts", "window_end timestamp, province string, cnt bigint")

    def process_step(step: Step) -> None:
        # State holds two kinds of rows: pane counts, and clicks waiting for the watermark.
        panes = step.carried.where(all_not_null("cnt"))
        clicks = step.events.unionByName(
            step.carried.where(~all_not_null("cnt")).drop("cnt")
        )
        with counter.numbered(step, clicks.where(step.passes("ts"))) as ranked:
            warnings.append(build_cap_warnings(ranked, cap), step.batch)
            passed = (
                cap.passed(ranked)
                .where(all_not_null("province"))
                .select("*", unit_count())
            )
            partial_counts = passed.drop("day").unionByName(panes)
            closed_windows, open_panes = close_windows(
                step, partial_counts, "province", window
            )
            counts.append(explode_windows(closed_windows, window), step.batch)
            pending_clicks = clicks.where(step.within())
            step.carry(pending_clicks.unionByName(open_panes, allowMissingColumns=True))

    events = Input(source, AD_CLICKS, strict, unused=("city",))
    state_schema = f"{events.shape.schema.toDDL()}, cnt bigint"
    process_in_steps(
        job, [events], delay, all_not_null(*cap.keys), process_step, state_schema
    )
    return job


def click_verdicts(
    source: DataFrame,
    output: str,
    checkpoint: str,
    *,
    cap: DailyCap = CLICK_CAP,
    delay: timedelta = CLICK_DELAY,
    strict: bool = False,
) -> Job:
    """Route clicks to `passed` or `blocked` with a verdict, and cap violations to `blacklist`.

    The verdict is `pass` within the cap, `warn` for the first click over it and `drop` after that.
    """
    job = Job(source.sparkSession, output, checkpoint)
    counter = _ClickCounter(job, cap)
    schema = f"{SCHEMAS['ad_click_log']}, verdict string"
    passed = job.table("passed", schema)
    blocked = job.table("blocked", schema)
    blacklist = job.table("blacklist", _WARNINGS_SCHEMA)

    def process_step(step: Step) -> None:
        ready_clicks = step.known.where(step.passes("ts"))
        with counter.numbered(step, ready_clicks) as ranked:
            warned = (
                cap.first_over(ranked).drop("day").withColumn("verdict", F.lit("warn"))
            )
            dropped = ready_clicks.exceptAll(ranked.drop("day", "rank"))
            passed.append(
                cap.passed(ranked).withColumn("verdict", F.lit("pass")), step.batch
            )
            blocked.append(
                warned.union(dropped.withColumn("verdict", F.lit("drop"))), step.batch
            )
            blacklist.append(build_cap_warnings(ranked, cap), step.batch)
        step.carry(step.known.where(step.within()))

    process_in_steps(
        job,
        [Input(source, AD_CLICKS, strict)],
        delay,
        all_not_null(*cap.keys),
        process_step,
    )
    return job


class _ClickCounter:
    """Running daily click counts per user and ad, saturating at one over the cap."""

    def __init__(self, job: Job, cap: DailyCap):
        self._cap = cap
        keys = ["day", *cap.keys]
        self._seen = KeyedTable(
            job.state_folder("seen"), f"{_CAP_KEY_SCHEMA}, seen int", keys
        )

    @contextmanager
    def numbered(self, step: Step, ready_clicks: DataFrame) -> Iterator[DataFrame]:
        """Yield clicks with ranks continuing from the stored counts, then upsert the new counts."""
        cap = self._cap
        affected_keys = cap.dated(ready_clicks).select(*cap.groups).distinct()
        previous_counts = self._seen.read(before=step.batch, among=affected_keys)
        with staged(cap.numbered(ready_clicks, previous_counts)) as ranked:
            yield ranked
            watermark_day = (step.watermark + micros(cap.utc_offset)) // micros(DAY)
            active_groups = ranked.where(F.unix_date("day") >= watermark_day).groupBy(
                *cap.groups
            )
            self._seen.upsert(
                active_groups.agg(F.max("rank").alias("seen")), step.batch
            )
        # Days that ended before this step are safe to expire: even a retry will not read them.
        self._seen.expire(
            "day", below=(step.previous + micros(cap.utc_offset)) // micros(DAY)
        )
