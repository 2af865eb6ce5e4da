import base64
import gzip
import hashlib
from collections import Counter

import pytest

from footfall.llm import queries, warc, warc_format
from footfall.storage import materialize
from tests.llm import corpora

PAGES_SCHEMA = "page_id bigint, url string, html string"
EDGE_CASE_PAGES = [
    (5, "http://a.example/", "<p>same</p>"),
    (3, "http://a.example/é \r\nWARC-Type: revisit", "<p>same</p>"),
    (None, None, "<p>same</p>"),
    (1, None, None),
    (2, "", ""),
    (7, "http://b.example/", "0\r\n\r\nWARC/1.1\r\n\x00\U0001f600" * 20_000),
    (7, "http://b.example/", "0\r\n\r\nWARC/1.1\r\n\x00\U0001f600" * 20_000),
    (8, "http://c.example/", "0\r\n\r\nWARC/1.1\r\n\x00\U0001f600" * 20_000),
    (9, "http://d.example/", corpora.generate_text("page", 9000)),
]


def expected_report(pages):
    rows = Counter()
    for page_id, _, html in pages:
        payload = (html or "").encode()
        original_id = min(
            i
            for i, _, other in pages
            if (other or "") == (html or "") and i is not None
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        dedup_fields = (
            ("response", None) if page_id == original_id else ("revisit", original_id)
        )
        rows[page_id, len(payload), digest, *dedup_fields, None] += 1
    return rows


def test_round_trip_report_on_sample_corpus(spark, corpus_dir, corpus):
    rows = queries.archive_round_trip(spark, corpus_dir).collect()
    pages = [tuple(page.values()) for page in corpus["pages"]]
    assert Counter(map(tuple, rows)) == expected_report(pages)


@pytest.mark.parametrize("pages", [EDGE_CASE_PAGES, []], ids=["odd", "empty"])
def test_round_trip_report_on_edge_cases(spark, tmp_path, without_broadcasts, pages):
    pages_df = corpora.with_conflicting_columns(
        spark.createDataFrame(pages, PAGES_SCHEMA)
    )
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    rows = queries.archive_round_trip(spark, str(tmp_path)).collect()
    assert Counter(map(tuple, rows)) == expected_report(pages)


def test_reassembles_payloads_from_segments_across_files(spark, tmp_path):
    archive_dir = tmp_path / "crawl"
    pages_df = spark.createDataFrame(EDGE_CASE_PAGES, PAGES_SCHEMA)
    small_file_options = {"segment_bytes": 30_000, "records_per_file": 4}
    warc.write_warc(
        pages_df, str(archive_dir), min_revisit_bytes=1, **small_file_options
    )
    files = list(archive_dir.glob("*.warc.gz"))
    assert len(files) > 7
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1") for file in files
    )

    records_df = materialize(warc.read_warc(spark, str(archive_dir)))
    rows = warc.resolve_revisits(records_df, ["payload"]).collect()
    expected = Counter((page_id, html or "") for page_id, _, html in EDGE_CASE_PAGES)
    assert Counter((row.page_id, row.payload.decode()) for row in rows) == expected
    assert {row.page_id for row in rows if row.record_type == "revisit"} == {5, None, 8}
    with pytest.raises(OSError):
        warc.write_warc(pages_df, str(archive_dir))


def test_reports_corruption_per_record(spark, tmp_path):
    # These archives are synthetic and deliberately corrupted.
    block = warc_format.encode_chunked_response(b"0123456789" * 30, 64)

    def build_segments(page_id, block=block, **extra_headers):
        id_headers = {
            "WARC-Type": "response",
            "WARC-Record-ID": f"<urn:{page_id}>",
            "Page-ID": page_id,
        }
        capture_headers = {
            "WARC-Date": "2024-01-01T00:00:00Z",
            "WARC-Target-URI": "http://a.example/",
        }
        return list(
            warc_format.serialize_segments(
                id_headers | capture_headers | extra_headers, block, 100
            )
        )

    shuffled, gap, no_end, no_start, resized, conflict = map(build_segments, range(6))
    resized[1] = resized[1].replace(b"Length: 100\r\n\r\n", b"Length: 101\r\n\r\nx")
    records = [
        *reversed(shuffled),
        gap[0],
        *gap[2:],
        *no_end[:-1],
        *no_start[1:],
        *resized,
    ]
    records += [*conflict, conflict[2].replace(b"0123456789", b"9876543210")]
    records += build_segments(6, block[:-9]) + build_segments(
        7, **{"WARC-Payload-Digest": "sha1:" + "A" * 32}
    )
    (tmp_path / "a.warc").write_bytes(b"".join(records[::2]))
    (tmp_path / "b.warc.gz").write_bytes(
        gzip.compress(b"".join(records[1::2]) + records[0][:-9])
    )

    rows = {
        row.record_id: row for row in warc.read_warc(spark, str(tmp_path)).collect()
    }
    assert "wrong content length" in rows.pop(None).problem
    assert [rows[record_id].problem for record_id in sorted(rows)] == [
        None,
        *["missing segment"] * 3,
        "wrong total length",
        "conflicting segments",
        "bad chunk framing",
        "wrong payload digest",
    ]
    assert [row.payload for row in rows.values() if row.payload] == [b"0123456789" * 30]


def test_payload_extraction_handles_chunk_extensions_trailers_and_plain_bodies():
    headers = b"HTTP/1.1 200 OK\r\nTRANSFER-ENCODING: Chunked\r\n\r\n"
    chunked = headers + b"A;x=1\r\n0123\r\n6789\r\n0\r\nT: v\r\n\r\n"
    assert warc_format.extract_response_payload(chunked) == b"0123\r\n6789"
    assert (
        warc_format.extract_response_payload(b"HTTP/1.0 200 OK\r\n\r\n3\r\nabc")
        == b"3\r\nabc"
    )
