"""Column and DataFrame helpers that avoid name collisions with the caller's columns."""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.operators.joins import Lookup
from footfall.storage import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(col_name: str = "text") -> Column:
    """Replace nulls in a text column with empty strings, and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(col_name), F.lit("")))


def word_count() -> Column:
    """Count the words in `text`, returning 0 for null."""
    return F.regexp_count(sanitize_text(), F.lit(WORD_PATTERN)).cast("bigint")


def document_key() -> Column:
    """Build a composite key from `doc_id` and a text hash, as IDs may be null or non-unique."""
    return F.struct(
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(0)).alias("id"),
        F.xxhash64("text", F.isnull("doc_id")).alias("hash"),
    )


def make_unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns with the same names."""
    fields = df.schema[struct_col].dataType.names
    return df.withColumns({field: F.col(struct_col)[field] for field in fields}).drop(
        struct_col
    )


def join_lookup(
    df: DataFrame, join_key: Column, lookup_df: DataFrame, output_col: str
) -> DataFrame:
    """Left join `lookup_df` on its `key`, adding its other columns as the struct `output_col`.

    The struct is null for unmatched rows. The lookup table is materialized to measure its size:
    it is broadcast if small, and otherwise skewed keys are salted.
    """
    value_struct = F.struct(
        *(column for column in lookup_df.columns if column != "key")
    ).alias("found")
    packed_df = df.select(F.struct("*").alias("row"), join_key.alias("key"))
    joined_df = Lookup.of(lookup_df.select("key", value_struct)).join_to(
        packed_df, ["key"], "left"
    )
    return joined_df.select("row.*", F.col("found").alias(output_col))


def hash_sample(
    df: DataFrame, hash_col: Column, limit: int, total_rows: int
) -> DataFrame:
    """Sample up to `limit` rows, one for each of the smallest 64-bit hashes in `hash_col`.

    `total_rows` may be approximate. A pre-filter ensures that only about `2 * limit` rows are
    shuffled, regardless of the number of tasks.
    """
    temp_col = make_unique_column_name(df, "draw")
    fraction = min(1.0, 2 * limit / max(total_rows, 1))
    candidates_df = df.withColumn(temp_col, hash_col).where(
        F.col(temp_col) / 2.0**64 + 0.5 <= fraction
    )
    return (
        candidates_df.dropDuplicates([temp_col])
        .orderBy(temp_col)
        .limit(limit)
        .drop(temp_col)
    )


def with_file_order(df: DataFrame, output_col: str) -> DataFrame:
    """Add a zero-based row number, ordered by Parquet file path and row index within the file.

    This recovers the write order of a sorted table, which a scan does not preserve. DataFrames
    that are not read directly from Parquet are materialized first.
    """
    try:
        metadata = df.metadataColumn("_metadata")
        df.select(metadata["row_index"])
    except AnalysisException:
        return with_file_order(materialize(df), output_col)
    positions_df = df.select(
        F.struct("*").alias("row"), metadata["file_path"], metadata["row_index"]
    )
    positions_df = positions_df.toDF("row", "key", "index")
    files_df = positions_df.groupBy("key").agg((F.max("index") + 1).alias("size"))
    file_offset = F.sum("size").over(Window.orderBy("key")) - F.col("size")
    joined_df = join_lookup(
        positions_df,
        F.col("key"),
        files_df.select("key", file_offset.alias("first")),
        "file",
    )
    numbered_row = F.col("row").withField(
        output_col, F.col("file.first") + F.col("index")
    )
    return joined_df.select(numbered_row.alias("row")).select("row.*")
