"""Top-N rankings and leaderboard formatting."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.operators.windows import SlidingWindows, explode_windows

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"
_SALT_BUCKETS = 1024

# The rank label and closing separator line of a leaderboard.
_RANK_LABEL = "NO"
_SEPARATOR_LINE = "=" * 35


def first_n(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows of each group with a 1-based `rank` column.

    Spark limits every group to `n` rows per input task before the shuffle, so a huge group never
    lands in one partition. It skips this optimization for large `n`, in which case the limit is
    first applied per salt bucket.
    """
    if n < 1:
        raise ValueError(f"cannot keep the first {n} rows")

    def limit_per_group(candidates: DataFrame, *salt_cols: Column) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*group_cols, *salt_cols).orderBy(*order_by)
        )
        return candidates.withColumn("rank", rank).where(F.col("rank") <= n)

    if n > int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        df = limit_per_group(
            df, F.pmod(F.xxhash64(*df.columns), F.lit(_SALT_BUCKETS))
        ).drop("rank")
    return limit_per_group(df)


def top_n(
    df: DataFrame, group_cols: Sequence[str], key: str, n: int, by: str = "cnt"
) -> DataFrame:
    """Return the top `n` keys per group, ordered by `by` descending and then `key` ascending."""
    return first_n(df, group_cols, [F.desc(by), key], n)


def top_per_window(
    range_totals: DataFrame,
    key: str,
    windows: SlidingWindows,
    n: int,
    group_cols: Sequence[str] = (),
    by: str = "cnt",
) -> DataFrame:
    """Return the top `n` keys per window, given their totals over ranges of consecutive windows.

    A key outranked by `n` others over the same range cannot be in the top `n` of any window in it.
    Such keys are pruned before the ranges are exploded, so the long tail is never replicated.
    """
    candidates = top_n(range_totals, [*group_cols, "since", "until"], key, n, by)
    return top_n(
        explode_windows(candidates, windows), ["window_end", *group_cols], key, n, by
    )


@dataclass(frozen=True)
class LeaderboardLabels:
    """Display labels for a leaderboard's window, ranked key and count."""

    window: str
    key: str
    count: str


def format_leaderboards(
    ranking: DataFrame, key: str, labels: LeaderboardLabels, heading: Column
) -> DataFrame:
    """Format each window's ranking as a `report`: a heading, one line per rank and a separator."""

    def format_field(label: str, value: Column) -> Column:
        return F.concat(F.lit(f"{label}:"), value.cast("string"))

    line = F.concat_ws(
        "\t",
        format_field(_RANK_LABEL, F.col("rank")),
        format_field(labels.key, F.col(key)),
        format_field(labels.count, F.col("cnt")),
    )
    lines = F.sort_array(F.collect_list(F.struct("rank", line.alias("line"))))["line"]
    report = F.concat_ws(
        "\n", format_field(labels.window, heading), lines, F.lit(_SEPARATOR_LINE)
    )
    return ranking.groupBy("window_end").agg(report.alias("report"))
