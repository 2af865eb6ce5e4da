"""Ranking changelogs, where `is_add` marks each row as an insertion or a retraction."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.predicates import all_not_null
from footfall.functions.time import micros
from footfall.operators.ranking import top_n
from footfall.operators.windows import SlidingWindows, explode_windows


def diff_rankings(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the insertions and retractions that turn the `old` ranking into `new`."""
    combined = new.withColumn("is_add", F.lit(True)).unionByName(
        old.withColumn("is_add", F.lit(False))
    )
    changed = _net_changes(combined).where(F.col("balance") != 0)
    return changed.select((F.col("balance") > 0).alias("is_add"), *new.columns)


def apply_changes(changes: DataFrame) -> DataFrame:
    """Return the entries that remain after applying a changelog."""
    return _net_changes(changes).where(F.col("balance") > 0).drop("balance")


def _net_changes(changes: DataFrame) -> DataFrame:
    entry_cols = [name for name in changes.columns if name != "is_add"]
    net_count = F.sum(F.when(F.col("is_add"), 1).otherwise(-1))
    return changes.groupBy(*entry_cols).agg(net_count.alias("balance"))


def ranking_history(
    panes: DataFrame, key: str, windows: SlidingWindows, n: int
) -> DataFrame:
    """Replay pane counts batch by batch and return the changelog of each window's top `n`.

    `panes` has schema `(key, batch_end, ts, cnt)`, and the result has `(batch_end, is_add,
    window_end, rank, key)`. Counts only increase, so each ranking follows from the previous one and
    the top `n` keys updated by the batch. Only those `n` keys are collected per window and batch.
    """
    running_window = Window.partitionBy("window_end", key).orderBy("batch_end")
    totals = (
        explode_windows(_prune_panes(panes, key, windows, n), windows)
        .groupBy("window_end", key, "batch_end")
        .agg(F.sum("cnt").alias("cnt"))
        .withColumn("cnt", F.sum("cnt").over(running_window))
    )
    rank_window = Window.partitionBy("window_end", "index").orderBy("batch_end")
    change_pair = F.stack(
        F.lit(2), F.lit(True), F.col("holder"), F.lit(False), F.col("previous")
    )
    return (
        _top_n_per_batch(top_n(totals, ["window_end", "batch_end"], key, n), key, n)
        .select(
            "window_end", "batch_end", F.posexplode("top.key").alias("index", "holder")
        )
        .withColumn("previous", F.lag("holder").over(rank_window))
        .where(~F.col("holder").eqNullSafe(F.col("previous")))
        .select("*", change_pair.alias("is_add", key))
        .where(all_not_null(key))
        .select(
            "batch_end", "is_add", "window_end", (F.col("index") + 1).alias("rank"), key
        )
    )


def _prune_panes(
    panes: DataFrame, key: str, windows: SlidingWindows, n: int
) -> DataFrame:
    """Return the panes that can affect a top `n`, with their window ranges, partitioned by key.

    A pane is pruned if `n` other keys each have a higher count in that pane and batch alone than
    its key has across all of the pane's windows. This removes the long tail of keys.
    """
    group_cols = ["ts", "batch_end"]
    cutoffs = top_n(panes, group_cols, key, n).where(F.col("rank") == n)
    overlap = micros(windows.size - windows.slide)
    overlap_window = (
        Window.partitionBy(key).orderBy("since").rangeBetween(-overlap, overlap)
    )
    return (
        panes.join(
            cutoffs.select(*group_cols, F.col("cnt").alias("bar")), group_cols, "left"
        )
        .withColumns(windows.stretch())
        .withColumn("at_most", F.sum("cnt").over(overlap_window))
        .where(~all_not_null("bar") | (F.col("at_most") >= F.col("bar")))
    )


def _top_n_per_batch(updates: DataFrame, key: str, n: int) -> DataFrame:
    """Return each window's top `n` after every batch, as `(window_end, batch_end, top)`."""

    def merge_batch(rankings: Column, batch: Column) -> Column:
        previous = F.element_at(rankings, -1)["top"]
        unchanged = F.filter(
            previous, lambda old: ~F.array_contains(batch["top"]["key"], old["key"])
        )
        top = F.slice(F.sort_array(F.concat(unchanged, batch["top"])), 1, n)
        return F.array_append(rankings, batch.withField("top", top))

    entry = F.struct((-F.col("cnt")).alias("place"), F.col(key).alias("key"))
    histories = (
        updates.groupBy("window_end", "batch_end")
        .agg(F.sort_array(F.collect_list(entry)).alias("top"))
        .groupBy("window_end")
        .agg(
            F.sort_array(F.collect_list(F.struct("batch_end", "top"))).alias("batches")
        )
    )
    # The cast makes all nested fields of the initial value nullable, to match the merge result.
    initial = F.slice("batches", 1, 1).cast(
        histories.schema["batches"].dataType.simpleString()
    )
    remaining = F.slice("batches", 2, F.size("batches"))
    return histories.select(
        "window_end", F.inline(F.aggregate(remaining, initial, merge_batch))
    )
