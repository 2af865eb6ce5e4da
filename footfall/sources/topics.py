"""Topics of keyless text records, backed by Kafka or by a folder that emulates it."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from footfall.sources.positions import file_origin, numbered, lines_without_positions

# Topic for raw user behaviour events.
BEHAVIOR_TOPIC = "hotitems"

_KAFKA_SCHEME = "kafka://"
_RECORD_SCHEMA = "key binary, value binary"


@dataclass(frozen=True)
class Topic:
    """The topic `name` at `location`, which is `kafka://host:port[,host:port]` or a folder.

    Kafka requires Spark's `spark-sql-kafka-0-10` connector on the classpath.
    """

    location: str
    name: str = BEHAVIOR_TOPIC

    @property
    def brokers(self) -> str | None:
        """The bootstrap servers, or None for a folder-backed topic."""
        is_kafka = self.location.startswith(_KAFKA_SCHEME)
        return self.location.removeprefix(_KAFKA_SCHEME) if is_kafka else None

    def publish(self, lines: DataFrame) -> None:
        """Publish each `line` unchanged as the UTF-8 value of a record with a null key."""
        records = lines.select(
            F.lit(None).cast("binary").alias("key"),
            F.col("line").cast("binary").alias("value"),
        )
        writer = records.write.mode("append")
        if self.brokers:
            options = {"kafka.bootstrap.servers": self.brokers, "topic": self.name}
            writer.format("kafka").options(**options).save()
        else:
            writer.parquet(f"{self.location}/{self.name}")

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all records from the earliest offset as `(topic, record_key, value)`."""
        return self._records(spark.read).select(
            "topic",
            F.col("key").cast("string").alias("record_key"),
            F.col("value").cast("string"),
        )

    def scan_lines(self, spark: SparkSession) -> DataFrame:
        """Read all values from the earliest offset as `(seq, line, origin)` with a null `seq`."""
        return self._lines(spark.read)

    def read_lines(self, spark: SparkSession) -> DataFrame:
        """Read all values as `(seq, line)`, numbered from 1 by partition and then by offset.

        In a folder-backed topic, each file is a partition, and older files come first.
        """
        return numbered(self.scan_lines(spark))

    def stream_lines(
        self, spark: SparkSession, batch_limit: int | None = None
    ) -> DataFrame:
        """Stream values, at most `batch_limit` records (files, if folder-backed) per micro-batch.

        The job numbers each micro-batch in `read_lines` order, continuing from the previous one.
        """
        limit_option = "maxOffsetsPerTrigger" if self.brokers else "maxFilesPerTrigger"
        options = {limit_option: batch_limit} if batch_limit else {}
        return self._lines(spark.readStream.options(**options))

    def _lines(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        origin = (
            F.struct("partition") if self.brokers else file_origin(oldest_first=True)
        )
        return lines_without_positions(
            self._records(reader), F.col("value").cast("string"), origin
        )

    def _records(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        if self.brokers:
            options = {
                "kafka.bootstrap.servers": self.brokers,
                "subscribe": self.name,
                "startingOffsets": "earliest",
            }
            return reader.format("kafka").options(**options).load()
        records = reader.schema(_RECORD_SCHEMA).parquet(f"{self.location}/{self.name}")
        return records.withColumn("topic", F.lit(self.name))
