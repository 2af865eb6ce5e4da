"""Batch and streaming I/O for line-oriented text files.

Lines are ordered by file name, then by position within the file. With `oldest_first`, files are
ordered by modification time, then by name. All standard line separators are accepted unless
`line_end` is set.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.sources.positions import file_origin, numbered, lines_without_positions


def scan_text(
    spark: SparkSession,
    path: str,
    line_end: str | None = None,
    oldest_first: bool = False,
) -> DataFrame:
    """Read a file or folder as `(seq, line, origin)` with a null `seq`, for unordered use."""
    return _lines(spark.read.text(path, lineSep=line_end), oldest_first)


def read_text(
    spark: SparkSession,
    path: str,
    line_end: str | None = None,
    oldest_first: bool = False,
) -> DataFrame:
    """Read a file or folder as `(seq, line)`, numbered from 1."""
    return numbered(scan_text(spark, path, line_end, oldest_first))


def write_text(lines: DataFrame, path: str) -> None:
    """Append newline-terminated lines to a folder of text files. Nulls become empty lines."""
    lines.select("line").write.mode("append").text(path, lineSep="\n")


def stream_text(
    spark: SparkSession,
    path: str,
    batch_limit: int | None = None,
    line_end: str | None = None,
    oldest_first: bool = False,
) -> DataFrame:
    """Stream the text files that appear under a folder, at most `batch_limit` per micro-batch.

    The job assigns sequence numbers on ingestion, in feed order within each micro-batch and
    continuing from the previous one. When batches are limited, Spark reads the oldest files first.
    """
    options = {"maxFilesPerTrigger": batch_limit} if batch_limit else {}
    reader = spark.readStream.options(**options)
    text_df = reader.text(path, lineSep=line_end, recursiveFileLookup=True)
    return _lines(text_df, oldest_first)


def _lines(text_df: DataFrame, oldest_first: bool) -> DataFrame:
    return lines_without_positions(text_df, F.col("value"), file_origin(oldest_first))
