"""Write pages to WARC archives and read them back, reassembling segmented records."""

import re
import string
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm import warc_format
from footfall.llm.rows import join_lookup, make_unique_column_name, sanitize_text
from footfall.llm.tasks import map_batches, map_slices, with_computed_columns
from footfall.llm.warc_format import FormatError, make_record_uri
from footfall.storage import Folder, ManagedFolder, temporary_tables

SEGMENT_BYTES = 16 << 10
CHUNK_BYTES = 4 << 10
RECORDS_PER_FILE = 4000

_MAX_SEGMENT_BYTES = 8 << 20
_BATCH_BYTES = 4 << 20
_GZIP_FORMAT = 31
_PAGE_FIELD = "Page-ID"
_HEADER_COLUMNS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "page_id": _PAGE_FIELD.lower(),
    "url": "warc-target-uri",
    "captured_at": "warc-date",
    "refers_to_record": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
}
_SEGMENT_COLUMNS = {
    "origin": "warc-segment-origin-id",
    "number": "warc-segment-number",
    "total": "warc-segment-total-length",
}


def write_warc(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    segment_bytes: int = SEGMENT_BYTES,
    records_per_file: int = RECORDS_PER_FILE,
) -> None:
    """Write a record per `(page_id, url, html)` row to `*.warc.gz` files in the new folder `path`.

    Payloads of at least `min_revisit_bytes` are deduplicated: the row with the smallest `page_id`
    (nulls last) becomes a response record and the others become revisit records. Responses use
    chunked encoding and are segmented if they exceed `segment_bytes`. Each record is a separate
    gzip member. The output folder is published only after the write completes.

    Null `html` is written as empty and null `url` as `about:blank`. Rows identical in all three
    columns share a record ID and are written once per occurrence. Other columns are ignored.
    """
    if not 0 < segment_bytes <= _MAX_SEGMENT_BYTES:
        raise ValueError(
            f"a segment must hold between 1 and {_MAX_SEGMENT_BYTES} bytes"
        )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    df = pages.select(
        "page_id", "url", sanitize_text("html").cast("binary").alias("payload")
    )
    df = df.withColumn("key", F.unhex(F.sha2("payload", 256)))
    df = df.withColumn("capture", F.sha1(F.to_json(F.struct("page_id", "url", "key"))))

    first = F.min(F.struct(F.isnull("page_id"), "page_id", "capture"))["capture"].alias(
        "capture"
    )
    by_payload = df.where(F.length("payload") >= min_revisit_bytes).groupBy("key")
    originals = (
        by_payload.agg(first, F.count("*").alias("n")).where(F.col("n") > 1).drop("n")
    )

    target = Folder(pages.sparkSession, path)
    if target.exists():
        raise FileExistsError(path)
    staging = ManagedFolder(
        Folder(pages.sparkSession, target.location.getParent().toString()), "_draft"
    )
    try:
        with temporary_tables():
            joined = join_lookup(df, F.col("key"), originals, "original").drop("key")
            build_members = partial(_build_gzip_members, date, segment_bytes)
            members = map_slices(joined, build_members, "payload", "value binary")
            _write_members(members, staging, records_per_file)
        staging.publish_as(target)
    except BaseException:
        staging.remove()
        raise


def _write_members(
    members: DataFrame, folder: ManagedFolder, records_per_file: int
) -> None:
    # Spark's text writer handles arbitrary bytes on any file system and is retry-safe. Its NUL line
    # separator supplies each gzip member's last byte: the length field's high byte, which is zero.
    writer = members.select(F.col("value").cast("string")).write.mode("append")
    writer.options(lineSep="\0", maxRecordsPerFile=records_per_file).text(
        folder.path, compression="none"
    )
    for name in folder.names("part-*.txt"):
        archive = folder / f"{name.removesuffix('.txt')}.warc.gz"
        if not folder.files.rename((folder / name).location, archive.location):
            raise OSError(f"cannot name {archive.path}")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder's plain or gzipped `*.warc*` files into one row per logical record.

    The columns are `record_id`, `record_type`, `page_id`, `url`, `captured_at`, `refers_to_record`,
    `payload_digest`, `payload` and `problem`. A response's payload is its de-chunked HTTP body;
    revisits have no payload. Segments may be spread across files in any order. Only segments are
    shuffled, which requires a second scan of the files. Each file must fit in a task's memory.

    Corrupt records are never dropped silently. A missing segment, length mismatch, invalid framing
    or digest mismatch produces a row with a null payload and a `problem`, as does the unreadable
    remainder of a file. Records are not deduplicated.
    """
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.warc*").load(path)
    )
    unsegmented = _parse_files(files, segments=False)
    segments = _parse_files(files, segments=True)
    records = unsegmented.unionByName(_reassemble_segments(segments))
    casts = {"page_id": "bigint", "captured_at": "timestamp"}
    return records.withColumns(
        {name: F.col(name).try_cast(dtype) for name, dtype in casts.items()}
    )


def resolve_revisits(records: DataFrame, columns: list[str]) -> DataFrame:
    """Fill each revisit's `columns` from its original response, adding that page ID as `refers_to`.

    `records` is scanned several times and should be materialized. Unmatched revisits get nulls.
    """
    join_key = F.col("refers_to_record")
    struct_col = make_unique_column_name(records, "original")
    is_revisit = F.col("record_type") == "revisit"
    referenced_ids = (
        records.where(is_revisit).select(join_key.alias("record_id")).distinct()
    )
    responses = records.where(F.col("record_type") == "response").dropDuplicates(
        ["record_id"]
    )
    referenced = responses.join(referenced_ids.hint("merge"), "record_id", "left_semi")
    originals = referenced.select(F.col("record_id").alias("key"), "page_id", *columns)
    joined = join_lookup(records, join_key, originals, struct_col)
    resolved = {
        c: F.when(is_revisit, F.col(struct_col)[c]).otherwise(F.col(c)) for c in columns
    }
    original_page_id = F.when(is_revisit, F.col(struct_col)["page_id"])
    return joined.withColumns(resolved | {"refers_to": original_page_id}).drop(
        struct_col
    )


def _build_gzip_members(date: str, segment_bytes: int, pages: pa.RecordBatch) -> dict:
    members = []
    for page in pages.to_pylist():
        original_id = page["original"] and page["original"]["capture"]
        is_revisit = original_id not in (None, page["capture"])
        fields = {
            "WARC-Type": "revisit" if is_revisit else "response",
            "WARC-Record-ID": make_record_uri(page["capture"]),
            "WARC-Date": date,
            "WARC-Target-URI": quote(
                page["url"] or "about:blank", safe=string.punctuation
            ),
            "WARC-Payload-Digest": f"sha1:{warc_format.sha1_base32(page['payload'])}",
            "WARC-Profile": warc_format.REVISIT_PROFILE if is_revisit else None,
            "WARC-Refers-To": make_record_uri(original_id) if is_revisit else None,
            "Content-Type": "application/http; msgtype=response",
            _PAGE_FIELD: page["page_id"],
        }
        if is_revisit:
            records = [warc_format.serialize_record(fields, warc_format.RESPONSE_HEAD)]
        else:
            block = warc_format.encode_chunked_response(page["payload"], CHUNK_BYTES)
            records = warc_format.serialize_segments(fields, block, segment_bytes)
        members += [zlib.compress(record, 1, _GZIP_FORMAT) for record in records]
    if any(member[-1] for member in members):
        raise ValueError("a URL is too long for a record's header")
    return {"value": [member[:-1] for member in members]}


def _parse_files(files: DataFrame, segments: bool) -> DataFrame:
    """Return raw segments if `segments` is true, otherwise decoded unsegmented records."""
    headers = _HEADER_COLUMNS | (_SEGMENT_COLUMNS if segments else {})
    body_types = (
        {"block": "binary"} if segments else {"payload": "binary", "problem": "string"}
    )
    column_types = dict.fromkeys(headers, "string") | body_types

    def parse_file(path: str, content: bytes) -> Iterator[tuple[dict, int]]:
        try:
            for fields, block in warc_format.parse(content):
                if (_SEGMENT_COLUMNS["number"] in fields) == segments:
                    row = {
                        column: fields.get(field) for column, field in headers.items()
                    }
                    record_type, digest = row["record_type"], row["payload_digest"]
                    body = (
                        {"block": block}
                        if segments
                        else _decode_block(block, record_type, digest)
                    )
                    yield row | body, len(block)
        except FormatError as error:
            if not segments:
                yield {"problem": f"{error} in {path}"}, 0

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        buffer, buffer_bytes = [], 0
        for file in (file for batch in batches for file in batch.to_pylist()):
            for row, length in parse_file(**file):
                buffer.append(row)
                if (buffer_bytes := buffer_bytes + length + 1000) >= _BATCH_BYTES:
                    yield _rows_to_columns(buffer, column_types)
                    buffer, buffer_bytes = [], 0
        yield _rows_to_columns(buffer, column_types)

    schema = ", ".join(f"{name} {dtype}" for name, dtype in column_types.items())
    return map_batches(files.select("path", "content"), parse_partition, schema)


def _rows_to_columns(rows: list[dict], types: dict[str, str]) -> dict:
    return {
        name: pa.array([row.get(name) for row in rows], dtype)
        for name, dtype in types.items()
    }


def _reassemble_segments(segments: DataFrame) -> DataFrame:
    """Concatenate each record's segments in order, validate the total length and decode it."""
    number, total = (
        F.col(name).try_cast("bigint").alias(name) for name in ("number", "total")
    )
    grouped = segments.groupBy(F.coalesce("origin", "record_id").alias("origin")).agg(
        F.sort_array(F.collect_list(F.struct(number, "block", total))).alias("parts"),
        F.collect_list(F.when(number == 1, F.struct(*_HEADER_COLUMNS))).alias("firsts"),
    )
    parts = F.col("parts")
    expected_length = F.element_at(parts, -1)["total"]
    problem = (
        F.when(
            F.size(F.array_distinct(parts["number"])) < F.size(parts),
            "conflicting segments",
        )
        .when(parts["number"] != F.sequence(F.lit(1), F.size(parts)), "missing segment")
        .when(expected_length.isNull(), "missing segment")
        .when(F.length("block") != expected_length, "wrong total length")
    )
    block = F.concat_ws("", parts["block"].cast("array<string>")).cast("binary")
    assembled = grouped.withColumn("parts", F.array_distinct(parts)).withColumn(
        "block", block
    )
    validated = assembled.select(
        "origin", "block", problem.alias("gap"), F.inline_outer("firsts")
    )

    body_types = {"payload": "binary", "payload_digest": "string", "problem": "string"}

    def decode(*columns: pa.Array) -> dict:
        rows = zip(*(column.to_pylist() for column in columns))
        decoded = [
            {"problem": error} if error else _decode_block(*args)
            for *args, error in rows
        ]
        return _rows_to_columns(decoded, body_types)

    inputs = [F.col(name) for name in ("block", "record_type", "payload_digest", "gap")]
    decoded = with_computed_columns(
        validated, decode, inputs, ", ".join(map(" ".join, body_types.items()))
    )
    return decoded.withColumn("record_id", F.col("origin")).drop(
        "origin", "block", "gap"
    )


def _decode_block(
    block: bytes, record_type: str | None, digest_header: str | None
) -> dict:
    algorithm, _, expected = (digest_header or "").upper().partition(":")
    expected = (
        expected
        if algorithm == "SHA1" and re.fullmatch("[A-Z2-7]{32}", expected)
        else None
    )
    if record_type == "revisit":
        return {"payload_digest": expected}
    try:
        payload = (
            warc_format.extract_response_payload(block)
            if block.startswith(b"HTTP/")
            else block
        )
    except FormatError as error:
        return {"payload_digest": None, "problem": str(error)}
    digest = warc_format.sha1_base32(payload)
    if record_type == "response" and expected not in (None, digest):
        return {"payload_digest": None, "problem": "wrong payload digest"}
    return {"payload": payload, "payload_digest": digest}
