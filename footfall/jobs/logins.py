"""Streaming jobs that alert on failed logins."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.analyses.logins import FAILURE_SPAN, LOGIN_DELAY, failure_runs
from footfall.functions.predicates import all_not_null, is_failure, is_success
from footfall.sources.formats import LOGINS
from footfall.streaming.intake import Input
from footfall.streaming.job import Job
from footfall.streaming.patterns import emit_episodes, emit_pattern_matches

_ALERTS_SCHEMA = "user_id bigint, first_ts timestamp, last_ts timestamp, msg string"


def login_failure_runs(
    source: DataFrame,
    output: str,
    checkpoint: str,
    *,
    length: int = 2,
    within: timedelta = FAILURE_SPAN,
    delay: timedelta = LOGIN_DELAY,
    strict: bool = False,
) -> Job:
    """Write to `alerts` when a user has `length` consecutive failures in less than `within`."""
    job = Job(source.sparkSession, output, checkpoint)
    emit_pattern_matches(
        job,
        [Input(source, LOGINS, strict, unused=("ip",))],
        delay,
        keep=all_not_null("user_id"),
        match=partial(failure_runs, length=length, within=within),
        decided_at=F.col("last_ts"),
        reach=within,
        emit=job.table("alerts", _ALERTS_SCHEMA).append,
    )
    return job


def login_failure_bursts(
    source: DataFrame,
    output: str,
    checkpoint: str,
    *,
    horizon: timedelta = FAILURE_SPAN,
    at_least: int = 2,
    delay: timedelta = LOGIN_DELAY,
    strict: bool = False,
) -> Job:
    """Write to `alerts` when `horizon` elapses with `at_least` or more failures and no success."""
    job = Job(source.sparkSession, output, checkpoint)
    alerts_table = job.table("alerts", _ALERTS_SCHEMA)

    def write_batch(bursts_df: DataFrame, batch_id: int) -> None:
        alerts_table.append(
            bursts_df.where(F.col("events") >= at_least).withColumn("msg", F.lit("")),
            batch_id,
        )

    inputs = [Input(source, LOGINS, strict, unused=("ip",))]
    emit_episodes(
        job,
        inputs,
        delay,
        ["user_id"],
        is_failure(),
        is_success(),
        horizon,
        write_batch,
    )
    return job
