"""Per-key running aggregates that avoid sorting all of a key's events in one task.

This is a parallel prefix scan. The sort order is split into slices, each slice is reduced to a
total, and the totals are accumulated. Every slice is then scanned independently, starting from the
total of all preceding slices. If a slice is skewed, for example by a burst of duplicate events, an
extra level also splits on the tiebreaker.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.time import MINUTE, floor_to, micros
from footfall.operators.skew import is_skewed
from footfall.storage import materialize

TIME_SLICE = 5 * MINUTE

_TIES_PER_SLICE = 1 << 20


@dataclass(frozen=True)
class Order:
    """A sort order on two integers, `position` and the tiebreaker `tie`, and its slicing scheme.

    `widths` lists the slice width at each level, finest first; each is a multiple of the previous
    one. `cuts_ties` adds a finer level that splits rows with the same position by `tie`.
    """

    position: Column
    tie: Column
    widths: tuple[int, ...]
    cuts_ties: bool = False

    def fitted(self, events: DataFrame, keys: Sequence[str]) -> "Order":
        """Sample `events` and return a copy with `cuts_ties` set if any finest slice is skewed."""
        finest_slice = floor_to(self.position, self.widths[0])
        return replace(self, cuts_ties=is_skewed(events, [*keys, finest_slice]))


def order_by_time(time_slice: timedelta = TIME_SLICE) -> Order:
    """Order by `ts`, then `seq`."""
    return Order(F.unix_micros("ts"), F.col("seq"), (micros(time_slice),))


def order_by_time_desc(time_slice: timedelta = TIME_SLICE) -> Order:
    """Order by `ts`, then `seq`, latest first."""
    return Order(
        F.bitwise_not(F.unix_micros("ts")), F.bitwise_not("seq"), (micros(time_slice),)
    )


def order_by_arrival() -> Order:
    """Order by a unique 64-bit `seq`, with at most 2^22 values per window partition at any level."""
    return Order(F.col("seq"), F.col("seq"), (1 << 20, 1 << 42))


def with_running_aggregate(
    events: DataFrame,
    keys: Sequence[str],
    order: Order,
    output_col: str,
    agg_func: Callable[[str], Column],
    value: Column,
    inclusive: bool = True,
) -> DataFrame:
    """Add `output_col`, the running aggregate of `value` for each key.

    `agg_func` must be able to merge its own partial results, like `F.sum`, `F.min` and `F.max`. The
    current row is included only if `inclusive`. The result is null if there is nothing to aggregate.
    """
    level = len(order.widths) + order.cuts_ties
    slice_col = f"_slice{level}"
    carry_col = f"_carried{level}"
    frame = Window.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    df = events.withColumn(output_col, value)
    if not level:
        key_window = frame.partitionBy(*keys).orderBy(order.position, order.tie)
        return df.withColumn(output_col, agg_func(output_col).over(key_window))

    finest_slice, slice_order = _finest_level(order, F.col(slice_col))
    df = df.withColumn(slice_col, finest_slice)
    totals = df.groupBy(*keys, slice_col).agg(agg_func(output_col).alias(output_col))
    if level > 1:
        # Each further level reads its input twice, so materialize to avoid rescanning the events.
        totals = materialize(totals)
    prefix_totals = with_running_aggregate(
        totals,
        keys,
        slice_order,
        output_col,
        agg_func,
        F.col(output_col),
        inclusive=False,
    )
    carry_rows = prefix_totals.where(F.col(output_col).isNotNull()).withColumn(
        carry_col, F.lit(True)
    )

    slice_window = frame.partitionBy(*keys, slice_col).orderBy(
        F.desc(carry_col), order.position, order.tie
    )
    return (
        df.withColumn(carry_col, F.lit(False))
        .unionByName(carry_rows, allowMissingColumns=True)
        .withColumn(output_col, agg_func(output_col).over(slice_window))
        .where(~F.col(carry_col))
        .drop(slice_col, carry_col)
    )


def _finest_level(order: Order, slice_col: Column) -> tuple[Column, Order]:
    """Return a row's finest slice and the order of those slices once stored in `slice_col`."""
    if order.cuts_ties:
        tie_slice = floor_to(order.tie, _TIES_PER_SLICE)
        finest_slice = F.struct(
            order.position.alias("position"), tie_slice.alias("tie")
        )
        return finest_slice, Order(
            slice_col["position"], slice_col["tie"], order.widths
        )
    return floor_to(order.position, order.widths[0]), Order(
        slice_col, slice_col, order.widths[1:]
    )


def with_previous(
    events: DataFrame,
    keys: Sequence[str],
    output_col: str,
    columns: Sequence[str] = (),
    where: Column | None = None,
) -> DataFrame:
    """Add `output_col`, a struct of `ts`, `seq` and `columns` from the key's previous event.

    If `where` is given, only events that satisfy it are considered, making this an as-of join.
    """
    order = order_by_time().fitted(events, keys)
    return with_running_aggregate(
        events,
        keys,
        order,
        output_col,
        F.max,
        _event_struct(columns, where),
        inclusive=False,
    )


def with_next(
    events: DataFrame,
    keys: Sequence[str],
    output_col: str,
    columns: Sequence[str] = (),
    where: Column | None = None,
) -> DataFrame:
    """Like `with_previous`, but for the key's next event."""
    order = order_by_time_desc().fitted(events, keys)
    return with_running_aggregate(
        events,
        keys,
        order,
        output_col,
        F.min,
        _event_struct(columns, where),
        inclusive=False,
    )


def _event_struct(columns: Sequence[str], where: Column | None) -> Column:
    event = F.struct("ts", "seq", *columns)
    return event if where is None else F.when(where, event)
