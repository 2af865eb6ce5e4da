"""Schemas and readers for the feeds stored as Parquet.

`seq` is a record's sequence number in its feed. It increases in arrival order and breaks ties in
event time.
"""

from pyspark.sql import DataFrame, SparkSession

LINES_SCHEMA = "seq bigint, line string"

SCHEMAS = {
    "behavior_log": (
        "seq bigint, user_id bigint, item_id bigint, category_id int, behavior string, "
        "ts timestamp, arrived_at timestamp"
    ),
    "page_hits": "seq bigint, ip string, user_id string, ts timestamp, method string, url string",
    "ad_click_log": (
        "seq bigint, user_id bigint, ad_id bigint, province string, city string, ts timestamp"
    ),
    "market_events": (
        "seq bigint, user_id string, behavior string, channel string, "
        "ts timestamp, arrived_at timestamp"
    ),
    "login_log": "seq bigint, user_id bigint, ip string, flag string, ts timestamp",
    "order_log": "seq bigint, order_id bigint, event_type string, tx_id string, ts timestamp",
    "receipt_log": "seq bigint, tx_id string, pay_channel string, ts timestamp",
    "behavior_lines": LINES_SCHEMA,
    "access_lines": LINES_SCHEMA,
    "ad_click_lines": LINES_SCHEMA,
    "login_lines": LINES_SCHEMA,
    "order_lines": LINES_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the feed `name` from the Parquet file or directory `<data_dir>/<name>.parquet`."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the feed `name` as a stream from `<data_dir>/<name>.parquet`."""
    # The streaming file source rejects a single file path, but accepts a glob that matches one.
    return stream_parquet(spark, f"{data_dir}/{{{name}.parquet}}", SCHEMAS[name])


def stream_parquet(
    spark: SparkSession, path: str, schema: str, batch_limit: int | None = None
) -> DataFrame:
    """Stream Parquet files found recursively under `path`, up to `batch_limit` per micro-batch."""
    options = {"maxFilesPerTrigger": batch_limit} if batch_limit else {}
    reader = spark.readStream.schema(schema).options(**options)
    return reader.parquet(path, recursiveFileLookup=True)
