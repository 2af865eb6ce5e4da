"""Markov attribution of app installs by marketing channel removal effect (Anderl et al., 2016)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.predicates import all_not_null
from footfall.operators.markov import expected_visits
from footfall.operators.running import order_by_time, with_running_aggregate
from footfall.storage import frees_intermediates, materialize

_START = "start"
_INSTALLED = "installed"
_CHANNEL = "channel:"


@frees_intermediates
def removal_effects(events: DataFrame) -> DataFrame:
    """Return `(channel, touches, removal_effect)`: the share of installs lost without a channel.

    A user's path is the sequence of channels they viewed before their first install. These paths
    define a Markov chain, and a channel's removal effect is the fraction of converting walks that
    visit it. The effect is null if there are no installs.
    """
    transitions = materialize(_count_transitions(events))
    # A channel's outgoing count, including drop-offs, equals its incoming count.
    incoming = transitions.select("target", "cnt").union(
        transitions.where(F.col("source") == _START).select("source", "cnt")
    )
    states = incoming.groupBy(F.col("target").alias("source")).agg(
        F.sum("cnt").alias("touches")
    )
    probs = transitions.join(states, "source").withColumn(
        "chance", F.col("cnt") / F.col("touches")
    )
    visits = expected_visits(probs.select("source", "target", "chance"))

    from_start = F.col("source") == _START
    to_install = F.col("target") == _INSTALLED
    to_self = F.col("source") == F.col("target")
    install_prob = visits.where(from_start & to_install).agg(F.sum("visits")).first()[0]

    def sum_visits(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("visits")).otherwise(0.0))

    state = (
        F.when(from_start, F.col("target")).otherwise(F.col("source")).alias("state")
    )
    hit_prob = sum_visits(from_start) / (1 + sum_visits(to_self))
    conversions = visits.groupBy(state).agg(
        (hit_prob * sum_visits(to_install)).alias("installs")
    )
    return (
        states.where(F.col("source").startswith(_CHANNEL))
        .join(conversions, F.col("source") == F.col("state"), "left")
        .select(
            F.substr("source", F.lit(len(_CHANNEL) + 1)).alias("channel"),
            "touches",
            (F.coalesce("installs", F.lit(0.0)) / F.lit(install_prob)).alias(
                "removal_effect"
            ),
        )
    )


def _count_transitions(events: DataFrame) -> DataFrame:
    """Count state transitions across all user paths, returning `(source, target, cnt)`."""
    is_install = F.col("behavior") == "install"
    state = F.when(is_install, _INSTALLED).otherwise(
        F.concat(F.lit(_CHANNEL), "channel")
    )
    is_touch = all_not_null("user_id", "channel", "ts") & F.col("behavior").isin(
        "view", "install"
    )
    touches = events.where(is_touch).select(
        "user_id", "ts", "seq", is_install.alias("installs"), state.alias("target")
    )
    # Installs sort after views, so the running max is the previous view until the user installs.
    touch = F.struct("installs", "ts", "seq", "target")
    order = order_by_time().fitted(touches, ["user_id"])
    lagged = with_running_aggregate(
        touches, ["user_id"], order, "before", F.max, touch, inclusive=False
    )
    return (
        lagged.where(~F.coalesce("before.installs", "installs"))
        .groupBy(F.coalesce("before.target", F.lit(_START)).alias("source"), "target")
        .agg(F.count("*").alias("cnt"))
    )
