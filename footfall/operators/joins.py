"""Joins that keep partitions balanced when join keys are skewed."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from footfall.functions.time import elapsed_micros, floor_to, micros
from footfall.operators.skew import get_group_limit, estimate_group_sizes
from footfall.storage import cached, materialize_measured

BROADCAST_LIMIT_SETTING = "spark.footfall.broadcastBytes"

_BROADCAST_BYTES = str(32 << 20)
_BYTES_PER_VALUE = 16
_MAX_HOT_KEYS = 1000


def _estimate_total_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression for an upper bound on the in-memory size of `df`."""
    sizes = [
        _estimate_value_bytes(F.col(field.name), field.dataType) for field in df.schema
    ]
    return F.coalesce(F.sum(sum(sizes, F.lit(_BYTES_PER_VALUE))), F.lit(0))


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    base_size = F.lit(_BYTES_PER_VALUE).cast("bigint")
    match data_type:
        case StringType() | BinaryType():
            size = base_size + F.octet_length(value)
        case StructType():
            size = sum(
                (
                    _estimate_value_bytes(value[field.name], field.dataType)
                    for field in data_type
                ),
                base_size,
            )
        case ArrayType(elementType=element_type):
            size = F.aggregate(
                value,
                base_size,
                lambda acc, x: acc + _estimate_value_bytes(x, element_type),
            )
        case MapType(keyType=key_type, valueType=value_type):
            size = _estimate_value_bytes(F.map_keys(value), ArrayType(key_type))
            size += _estimate_value_bytes(F.map_values(value), ArrayType(value_type))
        case _:
            return base_size
    return F.coalesce(size, base_size)


def _hashable_columns(df: DataFrame) -> list[Column]:
    """Return all columns, casting any that contain a map to string, as Spark cannot hash maps."""
    return [
        df[name].cast("string") if "map<" in dtype else df[name]
        for name, dtype in df.dtypes
    ]


class SaltedTable:
    """A DataFrame with salted hot keys, reusable across shuffle joins.

    The 1,000 hottest keys get salt buckets in proportion to their row counts; no other key can hold
    more than 0.1% of the rows. Only hot-key rows are replicated on the other side of a join. Key
    sizes are estimated, which affects partition balance but never the result. Exact duplicates
    share a bucket and are left to Spark's own skew join handling. Estimation is skipped if the row
    `count` is known and too low for any key to need salting.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], count: int | None = None):
        self._rows = df
        self._keys = list(keys)
        self._salt = []
        if count is not None and count <= get_group_limit(df):
            return
        num_buckets = F.ceil(F.col("size") / get_group_limit(df)).alias("_parts")
        bucket_counts = estimate_group_sizes(df, keys).select(
            F.col("group").alias("_key"), num_buckets
        )
        hot_keys = (
            bucket_counts.where(F.col("_parts") > 1)
            .orderBy(F.desc("_parts"))
            .limit(_MAX_HOT_KEYS)
        )
        self._parts, metrics = materialize_measured(hot_keys, keys=F.count("*"))
        if metrics["keys"]:
            self._salt = ["_salt"]
            self._rows = self._salted(
                df, F.pmod(F.xxhash64(*_hashable_columns(df)), F.col("_parts"))
            )

    @contextmanager
    def partitioned(self) -> Iterator[None]:
        """Repartition, sort and cache the rows once for all joins inside the context."""
        unsorted = self._rows
        keys = [*self._keys, *self._salt]
        with cached(
            unsorted.repartition(*keys).sortWithinPartitions(*keys)
        ) as self._rows:
            yield
        self._rows = unsorted

    def join(self, other: DataFrame, how: str = "inner") -> DataFrame:
        """Join on the keys; `how` is `inner`, `left`, `left_semi` or `left_anti`."""
        # Force a sort-merge join so Spark does not broadcast based on an unreliable size estimate.
        if not self._salt:
            return self._rows.join(other.hint("merge"), self._keys, how)
        replicated = self._salted(
            other, F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))
        )
        return self._rows.join(
            replicated.hint("merge"), [*self._keys, "_salt"], how
        ).drop("_salt")

    def _salted(self, df: DataFrame, salt: Column) -> DataFrame:
        # Comparing the keys as a struct makes the join null-safe.
        joined = df.join(
            F.broadcast(self._parts), F.struct(*self._keys) == F.col("_key"), "left"
        )
        return joined.fillna(1, ["_parts"]).select(*df.columns, salt.alias("_salt"))


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with size statistics and one or a few rows per key."""

    table: DataFrame
    count: int
    size: int

    @classmethod
    def of(cls, df: DataFrame) -> "Lookup":
        """Materialize `df` and record its row count and estimated size in bytes."""
        table, metrics = materialize_measured(
            df, count=F.count("*"), size=_estimate_total_bytes(df)
        )
        return cls(table, metrics["count"], metrics["size"])

    @property
    def is_small(self) -> bool:
        """Whether the table fits within the broadcast threshold."""
        threshold = self.table.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, _BROADCAST_BYTES
        )
        return self.size <= int(threshold)

    def only(self, *columns: str) -> "Lookup":
        """Return a lookup with only the given columns."""
        return Lookup(self.table.select(*columns), self.count, self.size)

    def renamed(self, **new_names: str) -> "Lookup":
        """Return a lookup with columns renamed, each passed as `old="new"`."""
        return Lookup(self.table.withColumnsRenamed(new_names), self.count, self.size)

    def join_to(
        self, df: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join `df` to the lookup, broadcasting a small lookup and salting hot keys otherwise."""
        if self.is_small:
            return df.join(F.broadcast(self.table), list(keys), how)
        return SaltedTable(df, keys).join(self.table, how)


def with_nearby_flag(
    events: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    tolerance: timedelta,
    output_col: str,
) -> DataFrame:
    """Add `output_col`, true if `other` has a row with the same key within `tolerance` of the event.

    This avoids generating row pairs. With time slices of twice the tolerance, each row of `other`
    covers the end of one slice and the start of the next, so two bounds summarize a whole slice.
    """
    ts_micros = F.unix_micros("ts")
    tolerance_micros = micros(tolerance)
    null_bound = F.lit(None).cast("bigint")

    def build_bounds(endpoint: Column, since: Column, until: Column) -> Column:
        time_slice = _band_slice(endpoint, tolerance)
        return F.struct(
            time_slice.alias("_slice"), since.alias("_since"), until.alias("_until")
        )

    start = ts_micros - tolerance_micros
    end = ts_micros + tolerance_micros
    bounds = F.inline(
        F.array(
            build_bounds(start, start, null_bound), build_bounds(end, null_bound, end)
        )
    )
    # Grouping by a struct forces a separate shuffle for the join. Without that shuffle, Spark
    # cannot split a partition skewed by a burst of events.
    coverage = (
        other.select(*keys, bounds)
        .groupBy(F.struct(*keys, "_slice").alias("_group"))
        .agg(F.min("_since").alias("_since"), F.max("_until").alias("_until"))
        .select("_group.*", "_since", "_until")
    )
    is_covered = F.coalesce(
        (ts_micros >= F.col("_since")) | (ts_micros <= F.col("_until")), F.lit(False)
    )
    return (
        events.withColumn("_slice", _band_slice(ts_micros, tolerance))
        .join(coverage, [*keys, "_slice"], "left")
        .select(*events.columns, is_covered.alias(output_col))
    )


def band_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_cols: tuple[str, str],
    tolerance: timedelta,
) -> DataFrame:
    """Full outer join on equal keys and on `time_cols` (left, right) at most `tolerance` apart.

    The time slice is part of the join key, so hot or null keys are spread across the cluster and
    rows are compared only with rows close in time. Matches come from an inner join, which lets
    Spark split skewed partitions on either side.
    """
    left_time, right_time = time_cols
    tolerance_micros = micros(tolerance)
    slices = [
        _band_slice(F.unix_micros(right_time) + offset, tolerance)
        for offset in (-tolerance_micros, tolerance_micros)
    ]
    left_sliced = left.withColumn(
        "_slice", _band_slice(F.unix_micros(left_time), tolerance)
    )
    right_sliced = right.withColumn("_slice", F.explode(F.array(*slices)))

    right_aliases = {name: f"_right_{name}" for name in (*keys, "_slice")}
    key_conditions = [
        F.col(name) == F.col(alias) for name, alias in right_aliases.items()
    ]
    within_tolerance = F.abs(elapsed_micros(left_time, right_time)) <= tolerance_micros
    matched = left_sliced.join(
        right_sliced.withColumnsRenamed(right_aliases),
        [*key_conditions, within_tolerance],
    )

    def find_unmatched(
        df: DataFrame, time_col: str, other: DataFrame, other_time_col: str
    ) -> DataFrame:
        candidates = other.select(*keys, F.col(other_time_col).alias("ts"))
        flagged = with_nearby_flag(
            df.withColumnRenamed(time_col, "ts"), candidates, keys, tolerance, "_met"
        )
        return (
            flagged.where(~F.col("_met")).drop("_met").withColumnRenamed("ts", time_col)
        )

    return (
        matched.drop("_slice", *right_aliases.values())
        .unionByName(
            find_unmatched(left, left_time, right, right_time), allowMissingColumns=True
        )
        .unionByName(
            find_unmatched(right, right_time, left, left_time), allowMissingColumns=True
        )
    )


def _band_slice(ts_micros: Column, tolerance: timedelta) -> Column:
    if micros(tolerance) <= 0:
        raise ValueError(f"the tolerance must be positive, not {tolerance}")
    return floor_to(ts_micros, 2 * micros(tolerance))
