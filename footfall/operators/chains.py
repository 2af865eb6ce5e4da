"""Greedy selection of a chain of non-overlapping intervals for each key.

The selection is sequential by definition, but it can be parallelized in two ways. The slice-based
strategy takes three shuffles and collects rows into arrays, so it is used when those are known to
be small. Pointer doubling collects nothing and takes O(log n) passes for a longest chain of n rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.predicates import all_not_null
from footfall.functions.time import floor_to
from footfall.operators.joins import Lookup
from footfall.operators.running import Order, with_running_aggregate
from footfall.storage import Scratch, materialize

MAX_ARRAY_LENGTH = 100_000

_GAPS_PER_SLICE = 64


def select_spaced_rows(
    rows: DataFrame,
    keys: Sequence[str],
    reach: int,
    max_array_length: int = MAX_ARRAY_LENGTH,
) -> DataFrame:
    """Keep each key's first row by `start`, then each row more than `reach` after the last kept.

    `start` must be an integer that is unique within each key.
    """
    sliced = rows.withColumn("slice", floor_to(F.col("start"), _GAPS_PER_SLICE * reach))
    entry_count = F.count_if(F.col("start") < F.col("slice") + reach) + 1
    oversized_keys = (
        sliced.groupBy(*keys, "slice")
        .agg(F.count("*").alias("spans"), entry_count.alias("handovers"))
        .groupBy(*keys)
        .agg(F.greatest(F.max("spans"), F.sum("handovers")).alias("length"))
        .where(F.col("length") > max_array_length)
    )
    strategy = (
        _select_by_slices if oversized_keys.isEmpty() else _select_by_pointer_doubling
    )
    return strategy(sliced, keys, reach).select(*rows.columns)


def _select_by_slices(sliced: DataFrame, keys: Sequence[str], reach: int) -> DataFrame:
    """Select rows in each slice independently, starting at the entry point from `_entries`."""
    lookahead_window = Window.partitionBy(*keys, "slice").orderBy("start")
    lookahead_window = lookahead_window.rangeBetween(Window.unboundedPreceding, reach)
    payload_cols = [
        name for name in sliced.columns if name not in (*keys, "slice", "start")
    ]
    span = F.struct(
        "start", (F.col("start") + reach).alias("end"), "successor", *payload_cols
    )
    slices = (
        sliced.withColumn("successor", F.count("*").over(lookahead_window).cast("int"))
        .groupBy(*keys, "slice")
        .agg(F.sort_array(F.collect_list(span)).alias("spans"))
    )
    previous_end = F.coalesce("taken_until", F.col("slice") - 1)
    eligible_spans = F.filter(
        "spans", lambda candidate: candidate["start"] > previous_end
    )
    with_entries = slices.join(_entries(slices, keys, reach), [*keys, "slice"], "left")
    return with_entries.select(*keys, F.inline(_walk(eligible_spans)))


def _entries(slices: DataFrame, keys: Sequence[str], reach: int) -> DataFrame:
    """Return how far the preceding chain extends into each slice, as `(*keys, slice, taken_until)`.

    The overlap ends within `reach` of the slice's start, so the chain enters at a span in that
    range or at the first span after it. An exit point is computed for each possible entry. These
    entry-to-exit transitions are themselves spans, and greedy selection over them gives the actual
    chain.
    """
    spans = F.col("spans")
    next_slice = F.col("slice") + _GAPS_PER_SLICE * reach

    def build_transition(entry: Column) -> Column:
        hops = F.array_repeat(F.lit(0), F.least(F.size(spans), F.lit(_GAPS_PER_SLICE)))
        last = F.aggregate(
            hops, entry, lambda acc, _: F.coalesce(F.get(spans, acc["successor"]), acc)
        )
        end = F.greatest(last["end"], next_slice - 1)
        return F.struct(
            entry["start"].alias("start"), end.alias("end"), next_slice.alias("slice")
        )

    leading_spans = F.filter(spans, lambda span: span["start"] < F.col("slice") + reach)
    transitions = F.transform(
        F.slice(spans, 1, F.size(leading_spans) + 1), build_transition
    )
    return (
        slices.where(F.element_at(spans, -1)["end"] >= next_slice)
        .groupBy(*keys)
        .agg(F.sort_array(F.flatten(F.collect_list(transitions))).alias("handovers"))
        .select(*keys, F.inline(_walk(F.col("handovers"))))
        .select(*keys, "slice", F.col("end").alias("taken_until"))
    )


def _walk(spans: Column) -> Column:
    """Greedily select non-overlapping spans from a sorted array, starting with the first."""

    def append_if_disjoint(acc: Column, span: Column) -> Column:
        is_disjoint = span["start"] > F.element_at(acc, -1)["end"]
        return F.when(is_disjoint, F.concat(acc, F.array(span))).otherwise(acc)

    return F.aggregate(spans, F.slice(spans, 1, 1), append_if_disjoint)


def _select_by_pointer_doubling(
    rows: DataFrame, keys: Sequence[str], reach: int
) -> DataFrame:
    """Link each row to its successor and traverse the chain, doubling the jump on each pass."""
    node_keys = [*keys, "start"]
    endpoint_cols = F.stack(
        F.lit(2), "start", F.lit(False), F.col("start") + reach, F.lit(True)
    )
    endpoints = rows.select(*node_keys, endpoint_cols.alias("position", "is_end"))
    descending = Order(
        -F.col("position"), F.when(F.col("is_end"), 0).otherwise(1), (reach,)
    )
    next_start = F.when(~F.col("is_end"), F.col("start"))
    linked = with_running_aggregate(
        endpoints, keys, descending, "next", F.min, next_start
    )

    jumps = Lookup.of(
        linked.where(F.col("is_end") & all_not_null("next")).select(*node_keys, "next")
    )
    visited = rows.groupBy(*keys).agg(F.min("start").alias("start"))
    with Scratch() as scratch:
        while jumps.count:
            visited = materialize(
                visited.union(visited.join(jumps.table, node_keys).drop("start"))
            )
            next_jumps = jumps.renamed(next="further").renamed(start="next")
            doubled_jumps = next_jumps.join_to(jumps.table, [*keys, "next"])
            jumps = Lookup.of(
                doubled_jumps.select(*node_keys, F.col("further").alias("next"))
            )
            scratch.keep_only(visited, jumps.table)
    return rows.join(visited, node_keys, "left_semi")
