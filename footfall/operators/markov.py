"""Absorbing Markov chains."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.joins import Lookup
from footfall.storage import Scratch, materialize_measured

_MAX_DENSE_STATES = 500
_EPSILON = 1e-15
_STEPS_PER_PASS = 8


def expected_visits(
    transitions: DataFrame, max_dense_states: int = _MAX_DENSE_STATES
) -> DataFrame:
    """Return `(source, target, visits)`: expected entries into `target` when starting at `source`.

    `transitions` is `(source, target, chance)` with string states, and the chain must be absorbing.
    The series Q + Q^2 + ... is summed until the remaining probability mass is negligible. This only
    adds and multiplies, so unreachable pairs produce no row. Chains of up to `max_dense_states`
    states are solved as a dense matrix on the driver; larger ones use iterative joins.
    """
    states = transitions.select(F.explode(F.array("source", "target"))).distinct()
    fits_in_memory = states.limit(max_dense_states + 1).count() <= max_dense_states
    return (
        _solve_in_memory(transitions)
        if fits_in_memory
        else _solve_with_joins(transitions)
    )


def _solve_in_memory(transitions: DataFrame) -> DataFrame:
    rows = transitions.collect()
    states = sorted({row.source for row in rows} | {row.target for row in rows})
    state_index = {state: i for i, state in enumerate(states)}
    matrix_power = np.zeros((len(states), len(states)))
    for row in rows:
        matrix_power[state_index[row.source], state_index[row.target]] = row.chance
    visits = matrix_power
    while matrix_power.sum() > _EPSILON:
        visits = visits + matrix_power @ visits
        matrix_power = matrix_power @ matrix_power

    sources, targets = np.nonzero(visits)
    state_names = pa.array(states, pa.string())
    columns = {
        "source": state_names.take(sources),
        "target": state_names.take(targets),
        "visits": visits[sources, targets],
    }
    return transitions.sparkSession.createDataFrame(pa.table(columns))


def _solve_with_joins(transitions: DataFrame) -> DataFrame:
    lookup = Lookup.of(
        transitions.select("source", "target", "chance").toDF("target", "next", "share")
    )
    walks = lookup.table.toDF("source", "target", "chance").withColumn(
        "visits", F.col("chance")
    )
    path_probability = F.col("chance") * F.col("share")
    aggregates = [F.sum(name).alias(name) for name in ("chance", "visits")]
    with Scratch() as scratch:
        while True:
            terms, active_walks = walks.withColumn("chance", F.lit(0.0)), walks.where(
                "chance > 0"
            )
            for steps_left in reversed(range(_STEPS_PER_PASS)):
                by_next_state = lookup.join_to(active_walks, ["target"]).groupBy(
                    "source", "next"
                )
                active_walks = by_next_state.agg(F.sum(path_probability)).toDF(
                    "source", "target", "chance"
                )
                remaining_mass = F.lit(0.0) if steps_left else F.col("chance")
                terms = terms.union(
                    active_walks.select("source", "target", remaining_mass, "chance")
                )
            walks, metrics = materialize_measured(
                terms.groupBy("source", "target").agg(*aggregates),
                walking=F.coalesce(F.sum("chance"), F.lit(0.0)),
            )
            scratch.keep_only(walks)
            if metrics["walking"] <= _EPSILON:
                return walks.drop("chance")
