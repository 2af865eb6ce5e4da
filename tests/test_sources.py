"""Tests for reading text files and for consuming from and publishing to topics."""

import os
from unittest.mock import Mock, call

from footfall.jobs.feeds import number_lines
from footfall.jobs.publishing import publish_files, publish_records
from footfall.session import settings
from footfall.sources.positions import numbered
from footfall.sources.tables import SCHEMAS
from footfall.sources.text import read_text, stream_text
from footfall.sources.topics import Topic
from tests.helpers import assert_rows, at, table


def test_line_numbering_preserves_order_across_splits_and_files(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for name, mtime, numbers in (
        ("z", 1_700_000_000, range(900)),
        ("a", 1_700_000_001, [900]),
    ):
        (input_dir / name).write_text("\r\n".join(map(str, numbers)))
        os.utime(input_dir / name, (mtime, mtime))

    source = stream_text(spark, str(input_dir), oldest_first=True)
    job = number_lines(source, str(tmp_path / "output"), str(tmp_path / "checkpoint"))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        job.catch_up()
        filename_order_df = read_text(spark, str(input_dir))
    assert_rows(job.read("lines"), enumerate(map(str, range(901)), start=1))
    assert_rows(filename_order_df, enumerate(map(str, [900, *range(900)]), start=1))


def test_publish_files_writes_one_record_per_line(spark, tmp_path):
    (tmp_path / "lines.csv").write_text("a,1\n\n é \na,1", encoding="utf-8")
    topic = Topic(str(tmp_path), "clicks")
    publish_files(spark, str(tmp_path / "lines.csv"), topic)
    assert_rows(
        topic.read(spark),
        [("clicks", None, text) for text in ("a,1", "", " é ", "a,1")],
    )


def test_file_backed_topic_offsets_increase_across_writes(spark, tmp_path):
    topic = Topic(str(tmp_path))
    topic.publish(table(spark, "line string", [("a",), ("b",)]).coalesce(1))
    for file in (tmp_path / topic.name).iterdir():
        os.utime(file, (1_700_000_000, 1_700_000_000))
    topic.publish(table(spark, "line string", [(None,)]))
    sorted_rows = topic.read_lines(spark).orderBy("seq").collect()
    assert [row.line for row in sorted_rows] == ["a", "b", None]


def test_unserializable_records_are_written_to_rejects(spark, tmp_path):
    pre_epoch_ts = at(-at(0).timestamp() - 0.5)
    fields = [
        (1, None, at(0.9)),
        (None, "pv", at(0)),
        (1, "p\nv", at(0)),
        (1, "pv", pre_epoch_ts),
    ]
    rows = [
        (seq, user, 2, 3, behavior, ts, at(0))
        for seq, (user, behavior, ts) in enumerate(fields)
    ]
    topic = Topic(str(tmp_path))
    rejects_path = str(tmp_path / "rejects")
    publish_records(table(spark, SCHEMAS["behavior_log"], rows), topic, rejects_path)
    assert_rows(topic.read(spark).select("value"), [("1,2,3,,1709251200",)])
    assert_rows(spark.read.parquet(rejects_path), rows[1:])


def test_kafka_source_subscribes_from_earliest_offset(spark):
    # No broker is needed: the address is a placeholder and the reader is a mock that records its calls.
    reader = Mock()
    reader.format.return_value = reader.options.return_value = reader
    reader.load.return_value = spark.sql(
        "SELECT partition, 41L AS offset, binary(line) AS value "
        "FROM VALUES (1, 'b'), (0, 'é,1') AS records(partition, line)"
    )

    topic = Topic("kafka://broker.invalid:9092")
    lines_df = topic.stream_lines(Mock(readStream=reader), batch_limit=500)
    assert_rows(numbered(lines_df), [(1, "é,1"), (2, "b")])
    reader.format.assert_called_once_with("kafka")
    assert {
        k: v
        for call_args in reader.options.call_args_list
        for k, v in call_args.kwargs.items()
    } == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "hotitems",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": 500,
    }


def test_kafka_sink_publishes_to_named_topic(spark):
    # The broker address is a placeholder.
    mock_df = Mock()
    Topic("kafka://broker.invalid:9092", "clicks").publish(mock_df)
    options = {"kafka.bootstrap.servers": "broker.invalid:9092", "topic": "clicks"}
    expected_calls = call.mode("append").format("kafka").options(**options).save()
    assert mock_df.select.return_value.write.mock_calls == expected_calls.call_list()
