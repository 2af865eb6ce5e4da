"""One-off batch jobs that publish behavior events to a topic."""

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.predicates import all_not_null
from footfall.sources.formats import format_behavior_line
from footfall.sources.text import scan_text
from footfall.sources.topics import Topic


def publish_files(
    spark: SparkSession, path: str, topic: Topic, line_end: str | None = None
) -> None:
    """Publish a text file or directory, one record per line, without parsing or filtering."""
    topic.publish(scan_text(spark, path, line_end))


def publish_records(events_df: DataFrame, topic: Topic, rejects_path: str) -> None:
    """Publish typed records as text lines, appending unserializable records to `rejects_path`."""
    encoded_df = events_df.withColumn("line", format_behavior_line())
    encoded_df.where(~all_not_null("line")).drop("line").write.mode("append").parquet(
        rejects_path
    )
    topic.publish(encoded_df.where(all_not_null("line")))
