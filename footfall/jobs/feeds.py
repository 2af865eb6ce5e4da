"""Streaming jobs that ingest feeds into tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.sources.formats import LineFormat
from footfall.sources.positions import ORIGIN
from footfall.streaming.intake import InputBatch, Input, ingest_batches
from footfall.streaming.job import Job


def ingest(
    source: DataFrame,
    output: str,
    checkpoint: str,
    *,
    line_format: LineFormat,
    strict: bool = False,
) -> Job:
    """Load valid lines into the typed table `records`; reruns process only new input.

    For text file and topic sources, `seq` is the position in the feed, counting malformed lines.
    """
    job = Job(source.sparkSession, output, checkpoint)
    if ORIGIN in source.columns:
        _load(job, "records", Input(source, line_format, strict))
    else:
        job.append("records", job.records(source, line_format, strict))
    return job


def number_lines(source: DataFrame, output: str, checkpoint: str) -> Job:
    """Append every raw line from text files or a topic to `lines`, with a sequence number `seq`.

    Sequence numbers start at 1, have no gaps and remain stable as new input arrives.
    """
    job = Job(source.sparkSession, output, checkpoint)
    _load(job, "lines", Input(source))
    return job


def _load(job: Job, table_name: str, feed: Input) -> None:
    table = job.table(table_name, feed.shape.schema.toDDL())

    def write_batch(inputs: list[InputBatch], batch_id: int) -> None:
        if inputs[0].count:
            table.append(inputs[0].in_order(), batch_id)

    ingest_batches(job, table_name, [feed], write_batch)


def merge_once(source: DataFrame, output: str, checkpoint: str) -> Job:
    """Merge an at-least-once stream into `records`, deduplicating on `seq`.

    Rows with the same `seq` must be identical. Batches are checked against the target table, so
    even very late duplicates are dropped. Only files overlapping a batch's `seq` range are scanned.
    """
    job = Job(source.sparkSession, output, checkpoint)
    table = job.table("records", source.schema.toDDL())

    def merge_batch(inputs: list[InputBatch], batch_id: int) -> None:
        if not inputs[0].count:
            return
        incoming = inputs[0].in_order()
        min_seq, max_seq = incoming.agg(F.min("seq"), F.max("seq")).first()
        existing = table.read(before=batch_id).where(
            F.col("seq").between(min_seq, max_seq)
        )
        table.append(incoming.distinct().join(existing, "seq", "left_anti"), batch_id)

    ingest_batches(job, "records", [Input(source)], merge_batch)
    return job
