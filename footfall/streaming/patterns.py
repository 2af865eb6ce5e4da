"""Streaming sequence pattern and episode detection, with the same results as batch processing."""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.predicates import all_not_null
from footfall.functions.time import micros
from footfall.operators.episodes import find_episode_candidates, select_episodes
from footfall.storage import staged
from footfall.streaming.intake import Input
from footfall.streaming.job import Job
from footfall.streaming.steps import Step, process_in_steps

Emit = Callable[[DataFrame, int], None]

_SALT_BUCKETS = 32


def emit_pattern_matches(
    job: Job,
    inputs: Sequence[Input],
    delay: timedelta,
    keep: Column,
    match: Callable[[DataFrame], DataFrame],
    decided_at: Column,
    reach: timedelta,
    emit: Emit,
) -> None:
    """Emit each row of `match(events)` once, when the watermark passes its `decided_at`.

    A match may depend only on events in the lookback interval of length `reach` that ends at
    `decided_at`. That much history is retained in state between steps.
    """

    def process_step(step: Step) -> None:
        emit(match(step.settled).where(step.passes(decided_at)), step.batch)
        step.carry(step.known.where(step.within(reach)))

    process_in_steps(job, inputs, delay, keep, process_step)


def emit_episodes(
    job: Job,
    inputs: Sequence[Input],
    delay: timedelta,
    keys: Sequence[str],
    opens: Column,
    closes: Column,
    timeout: timedelta,
    emit: Emit,
) -> None:
    """Emit each episode that was not cancelled, when the watermark passes its deadline.

    Only events that may belong to an open episode are retained in state. Events of ended episodes
    are evicted, since they would otherwise start a new episode.
    """

    def process_step(step: Step) -> None:
        is_expired = F.col("start") < step.watermark - micros(timeout)
        candidates = find_episode_candidates(
            step.settled, keys, opens, closes, timeout
        ).where(is_expired)
        with staged(candidates) as df, staged(
            select_episodes(df, keys, timeout)
        ) as ended:
            emit(ended, step.batch)
            recently_ended = ended.where(step.within(timeout, "last_ts"))
            step.carry(
                _drop_ended_episode_events(
                    step.known.where(step.within(timeout)), recently_ended, keys
                )
            )

    predicate = all_not_null(*keys) & (opens | closes)
    process_in_steps(job, inputs, delay, predicate, process_step)


def _drop_ended_episode_events(
    events: DataFrame, ended: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop each key's events up to the `last_ts` of its ended episode, using a salted anti join."""
    salts = F.explode(F.sequence(F.lit(0), F.lit(_SALT_BUCKETS - 1))).alias("salt")
    cutoffs = ended.select(F.struct(*keys).alias("owner"), "last_ts", salts)
    join_conditions = [
        F.struct(*keys) == F.col("owner"),
        F.pmod(F.hash("seq"), F.lit(_SALT_BUCKETS)) == F.col("salt"),
        F.col("ts") <= F.col("last_ts"),
    ]
    return events.join(cutoffs.hint("merge"), join_conditions, "left_anti")
