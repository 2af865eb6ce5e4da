"""Tests for multi-batch runs, text file sources, idle and lagging feeds, and pre-epoch timestamps.

All IP addresses and malformed lines are synthetic test data.
"""

import os
import time
from datetime import UTC, date, datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from footfall.functions.time import DAY, HOUR, SECOND
from footfall.jobs import ads, feeds, items, logins, marketing, orders, pages, traffic
from footfall.jobs.hourly_traffic import HourlyTraffic
from footfall.operators.windows import SlidingWindows
from footfall.session import settings
from footfall.sinks import COMPACTION_SETTING
from footfall.sources.formats import BEHAVIOR
from footfall.sources.tables import SCHEMAS, stream_parquet
from footfall.sources.text import stream_text
from footfall.streaming import intake
from tests.helpers import (
    JobHarness,
    assert_rows,
    at,
    line,
    list_intermediate_tables,
    table,
)
from tests.test_jobs import DAILY_CLICK_CAP, HOURLY_WINDOW, click_line, login_line, view

PRE_EPOCH_TIMESTAMP = datetime(1969, 7, 20, 20, 17, tzinfo=UTC)


@pytest.fixture
def frequent_compaction(spark):
    with settings(spark, {COMPACTION_SETTING: "2"}):
        yield


def write_input_files(input_dir, *files, seconds_apart=0):
    """Write sequentially numbered text files, all with the same modification time by default."""
    input_dir.mkdir(exist_ok=True)
    for file_index, lines in enumerate(files, start=len(os.listdir(input_dir))):
        path = input_dir / f"{file_index:03}.txt"
        path.write_text("".join(f"{text}\n" for text in lines))
        os.utime(path, (1_700_000_000 + file_index * seconds_apart,) * 2)


def build_text_file_job(spark, base_dir, build_job, batch_limit=None, **options):
    source = stream_text(spark, str(base_dir / "in"), batch_limit)
    return build_job(source, str(base_dir / "out"), str(base_dir / "state"), **options)


def run_job_per_file(spark, base_dir, build_job, *files, **options):
    write_input_files(base_dir / "in", *files, seconds_apart=1)
    job = build_text_file_job(spark, base_dir, build_job, batch_limit=1, **options)
    job.catch_up()
    return job


def test_files_with_same_mtime_get_unique_seq_and_merge_without_loss(spark, tmp_path):
    files = [
        [view(100 * file_index + n, 0) for n in range(100)] for file_index in range(4)
    ]
    for new_files in (files[:3], [["broken"], files[3]]):
        write_input_files(tmp_path / "in", *new_files)
        job = build_text_file_job(spark, tmp_path, feeds.ingest, line_format=BEHAVIOR)
        job.catch_up()
    records_df = job.read("records")
    assert_rows(
        records_df.select("seq", "item_id"),
        [(n + 1 + (n >= 300), n) for n in range(400)],
    )
    assert_rows(job.read("quarantine"), [(301, "broken", "short")])

    source = stream_parquet(
        spark, f"{tmp_path}/out/records", records_df.schema.toDDL(), batch_limit=2
    )
    merge_job = feeds.merge_once(source, f"{tmp_path}/merged", f"{tmp_path}/merging")
    merge_job.catch_up()
    assert merge_job.read("records").count() == 400


def test_payment_in_next_file_with_same_timestamp_cancels_overdue_alert(
    spark, tmp_path
):
    first_file = [line(1, "create", "", 0), line(2, "pay", "t", 0)]
    write_input_files(
        tmp_path / "in", first_file, [line(1, "pay", "t", 0), line(2, "create", "", 0)]
    )
    job = build_text_file_job(spark, tmp_path, orders.overdue_orders)
    job.finish(throttled=False)
    assert_rows(job.read("overdue"), [(2, at(0))])


def test_logins_with_same_timestamp_are_ordered_by_file_and_line(spark, tmp_path):
    first_file = [
        login_line("fail", 0),
        login_line("fail", 0, user=2),
        login_line("success", 0),
    ]
    write_input_files(
        tmp_path / "in",
        first_file,
        [login_line("fail", 0), login_line("fail", 0, user=2)],
    )
    job = build_text_file_job(spark, tmp_path, logins.login_failure_runs)
    job.finish(throttled=False)
    assert_rows(job.read("alerts").select("user_id"), [(2,)])


def test_click_cap_respects_file_order_across_compactions(
    spark, tmp_path, frequent_compaction
):
    files = (
        [click_line(0, province="a")],
        [click_line(9, province="b")],
        [click_line(9, province="c"), click_line(20)],
    )
    job = run_job_per_file(
        spark,
        tmp_path,
        ads.click_verdicts,
        *files,
        [click_line(30)],
        cap=DAILY_CLICK_CAP,
    )
    assert_rows(job.read("passed").select("seq", "province"), [(1, "a"), (2, "b")])
    assert_rows(
        job.read("blocked").select("seq", "verdict"), [(3, "warn"), (4, "drop")]
    )
    assert len(os.listdir(tmp_path / "state/tables/carried")) == 2


def test_ordered_job_rejects_records_with_null_seq(spark, tmp_path):
    def build_job(source, *dirs):
        return orders.overdue_orders(
            source.withColumn("seq", F.nullif("seq", F.lit(1))), *dirs
        )

    with pytest.raises(StreamingQueryException, match="1 records have no seq"):
        JobHarness(spark, tmp_path, build_job).feed(
            line(1, "create", "", 0), line(1, "pay", "t", 0)
        )


def test_late_view_updates_hourly_count_after_compaction(
    spark, tmp_path, frequent_compaction
):
    first_hour_views = [view(1, 0, user=user) for user in range(630)]
    files = first_hour_views, [view(1, 5 * 3600)], [view(1, 1, user=999)]
    job = run_job_per_file(spark, tmp_path, traffic.bitmap_visitors, *files)
    assert_rows(job.read("counts"), [(at(3600), 631), (at(6 * 3600), 1)])


def test_compaction_preserves_rankings(spark, tmp_path, frequent_compaction):
    files = [view(1, 0)] * 3, [view(2, 1)] * 2, [view(3, 2)]
    job = run_job_per_file(
        spark, tmp_path, items.hot_items_sql, *files, window=HOURLY_WINDOW, top=2
    )
    assert_rows(
        job.read("standings").select("row_num", "item_id", "cnt"),
        [(1, 1, 3), (2, 2, 2)],
    )


def test_order_status_merges_across_compaction(spark, tmp_path, frequent_compaction):
    files = (
        [line(1, "pay", "a", 9)],
        [line(1, "pay", "b", 9)],
        [line(1, "create", "", 0)],
    )
    job = run_job_per_file(spark, tmp_path, orders.order_status, *files)
    assert_rows(job.read("orders"), [(1, at(0), at(9), 1, "a", "paid")])


@pytest.mark.parametrize(
    "build", [marketing.channel_counts, marketing.channel_running_counts]
)
def test_channel_counts_include_arbitrarily_late_events(
    spark, tmp_path, frequent_compaction, build
):
    harness = JobHarness(spark, tmp_path, build, SCHEMAS["market_events"])
    for timestamps in ([at(0)], [at(0) + 9 * DAY], [at(1), PRE_EPOCH_TIMESTAMP]):
        job = harness.feed(*(("u", "view", "store", ts, at(0)) for ts in timestamps))
    expected = [
        (at(0), 2),
        (at(0) + 9 * DAY, 1),
        (datetime(1969, 7, 20, tzinfo=UTC), 1),
    ]
    assert_rows(job.read("totals").select("window_start", "cnt"), expected)


@pytest.mark.parametrize(
    "build, options, row",
    [
        (
            items.item_view_counts,
            {"window": HOURLY_WINDOW},
            (PRE_EPOCH_TIMESTAMP.replace(minute=0) + HOUR, 7, 1),
        ),
        (
            traffic.user_sessions,
            {},
            (1, PRE_EPOCH_TIMESTAMP, PRE_EPOCH_TIMESTAMP, 1, 1, 0),
        ),
    ],
)
def test_pre_epoch_event_is_counted(spark, tmp_path, build, options, row):
    harness = JobHarness(spark, tmp_path, build, SCHEMAS["behavior_log"], **options)
    job = harness.finish((1, 7, 5, "pv", PRE_EPOCH_TIMESTAMP, at(0)))
    assert_rows(job.read(*job.outputs), [row])


def test_processing_time_windows_close_while_source_is_idle(spark, tmp_path):
    window = SlidingWindows(2 * SECOND, 2 * SECOND)
    harness = JobHarness(spark, tmp_path, pages.wall_clock_page_counts, window=window)
    assert (
        harness.feed("192.0.2.1 - - 01/03/2024:08:00:00 +0000 GET /a")
        .read("counts")
        .isEmpty()
    )
    time.sleep(2)
    job = harness.job()
    job.catch_up()
    assert_rows(job.read("counts").drop("window_end"), [("/a", 1)])

    harness.deliver("192.0.2.1 - - 01/03/2024:08:00:00 +0000 GET /b")
    (query,), deadline = job.start(), time.monotonic() + 120
    while job.read("counts").count() < 2 and time.monotonic() < deadline:
        query.awaitTermination(1)
    query.stop()
    assert_rows(job.read("counts").drop("window_end"), [("/a", 1), ("/b", 1)])


def test_payments_match_when_receipt_feed_lags_by_an_hour(spark, tmp_path):
    def run_reconciliation(payments, receipts):
        write_input_files(tmp_path / "pays", payments)
        write_input_files(tmp_path / "receipts", receipts)
        sources = (
            stream_text(spark, f"{tmp_path}/{name}") for name in ("pays", "receipts")
        )
        job = orders.reconcile_payments(
            *sources, f"{tmp_path}/out", f"{tmp_path}/state"
        )
        job.catch_up()
        return job

    payments = [
        line(1, "pay", "t1", 0),
        line(2, "pay", "t2", 0),
        line(3, "", "t2", 3600),
    ]
    assert (
        run_reconciliation(payments, [line("t0", "card", -60)])
        .read("unmatched")
        .isEmpty()
    )
    job = run_reconciliation([], [line("t1", "card", 1), line("t9", "card", 3600)])
    assert_rows(job.read("matched").select("tx_id"), [("t1",)])
    expected_unmatched = [("no_payment", "t0"), ("no_receipt", "t2")]
    assert_rows(job.read("unmatched").select("status", "tx_id"), expected_unmatched)


def test_count_job_stages_panes_and_cleans_up_intermediate_tables(
    spark, tmp_path, monkeypatch
):
    materialize = intake.materialize_measured
    staged_counts = []
    tables_before = list_intermediate_tables(spark)

    def materialize_and_count(*args, **metrics):
        result = materialize(*args, **metrics)
        staged_counts.append(result[0].count())
        return result

    monkeypatch.setattr(intake, "materialize_measured", materialize_and_count)
    lines = [view(second % 2, second) for second in range(600)]
    job = run_job_per_file(
        spark, tmp_path, items.hot_items, [*lines, "broken", "broken"]
    )
    assert (
        staged_counts == [2 * 2 + 2]
        and list_intermediate_tables(spark) == tables_before
    )
    assert_rows(job.read("quarantine").select("seq"), [(601,), (602,)])


def test_reloading_day_overwrites_previous_load(spark, tmp_path):
    def build_behavior_df(*events):
        rows = [
            (0, user, 1, 1, "pv", at(second), at(second)) for user, second in events
        ]
        return table(spark, SCHEMAS["behavior_log"], rows)

    hourly_traffic = HourlyTraffic(spark, str(tmp_path))
    hourly_traffic.load_all(build_behavior_df((1, 0), (1, 4000)))
    hourly_traffic.load_all(build_behavior_df((1, 0), (2, 1), (1, 50_000), (3, 86_400)))
    day1, day2 = date(2024, 3, 1), date(2024, 3, 2)
    expected = [
        (at(3600), 2, 2, day1),
        (at(50_400), 1, 1, day1),
        (at(90_000), 1, 1, day2),
    ]
    assert_rows(hourly_traffic.read(), expected)
