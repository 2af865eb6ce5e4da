"""Explode integer ranges of any length into rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_CHUNK_SIZE = 100_000


def explode_range(
    df: DataFrame,
    output_col: str,
    start: Column,
    end: Column,
    num_partitions: int | None = None,
) -> DataFrame:
    """Repeat each row for every integer in `[start, end]`, stored in `output_col`.

    Rows with an empty range are dropped. Before they are exploded, ranges are split into chunks and
    spread over `num_partitions` partitions, by default one per core.
    """
    num_partitions = num_partitions or df.sparkSession.sparkContext.defaultParallelism
    chunk_starts = F.sequence(
        start.cast("bigint"), end.cast("bigint"), F.lit(_CHUNK_SIZE).cast("bigint")
    )
    chunks = (
        df.where(start <= end)
        .withColumn("_piece", F.explode(chunk_starts))
        .repartition(num_partitions)
    )
    values = F.sequence("_piece", F.least(F.col("_piece") + (_CHUNK_SIZE - 1), end))
    return chunks.withColumn(output_col, F.explode(values)).drop("_piece")
