"""Tests for streaming job outputs: malformed lines, window closing, timeouts, restarts and crashes.

All IP addresses and malformed lines are synthetic test data.
"""

from collections import Counter
from datetime import UTC, date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from footfall.analyses import logins as login_reports
from footfall.analyses import orders as order_reports
from footfall.functions.time import HOUR, MINUTE, SECOND, ZERO
from footfall.jobs import ads, feeds, items, logins, marketing, orders, pages, traffic
from footfall.jobs.hourly_traffic import HourlyTraffic
from footfall.operators.capping import DailyCap
from footfall.operators.windows import SlidingWindows
from footfall.plans.items import stream_item_counts_watermarked
from footfall.plans.pages import (
    page_listings_wall_clock_job,
    stream_wall_clock_page_counts,
)
from footfall.sinks import BatchTable
from footfall.sources.formats import ACCESS_LOG, LOGINS
from footfall.sources.tables import SCHEMAS, read_table
from footfall.streaming.job import Job
from footfall.streaming.replay import Feed, replay
from tests.helpers import (
    JobHarness,
    assert_rows,
    at,
    to_multiset,
    group_rows,
    drop_nulls,
    line,
    read_feed,
    records,
    table,
    write_feeds,
)

HOURLY_WINDOW = SlidingWindows(HOUR, HOUR)
DAILY_CLICK_CAP = DailyCap(("user_id", "ad_id"), limit=2, utc_offset=ZERO)


def view(item_id, second, user=1, behavior="pv"):
    return line(user, item_id, 5, behavior, second)


def login_line(flag, second, user=1):
    return line(user, "192.0.2.1", flag, second)


def click_line(second, user=1, province="north"):
    return line(user, 7, province, "town", second)


@pytest.fixture
def crash_after(monkeypatch):
    """Return a helper that feeds rows to a job and crashes it right after a given table write."""

    def feed_and_crash(table_name, harness, *rows):
        original_append = BatchTable.append

        def append_then_fail(self, rows, batch, note=None):
            original_append(self, rows, batch, note)
            if f"/{table_name}" in self.path.removeprefix(str(harness.folder)):
                raise RuntimeError("power cut")

        with monkeypatch.context() as patch:
            patch.setattr(BatchTable, "append", append_then_fail)
            with pytest.raises(StreamingQueryException, match="power cut"):
                harness.feed(*rows)

    return feed_and_crash


def test_ingest_quarantines_malformed_lines_and_is_idempotent(spark, tmp_path):
    harness = JobHarness(spark, tmp_path, feeds.ingest, line_format=LOGINS)
    harness.feed(login_line("fail", 0), "1,2", "")
    job = harness.job()
    job.catch_up()
    assert_rows(job.read("records"), [(0, 1, "192.0.2.1", "fail", at(0))])
    assert_rows(job.read("quarantine"), [(1, "1,2", "short"), (2, "", "empty")])


def test_rejects_existing_output_with_new_checkpoint(spark, tmp_path):
    Job(spark, f"{tmp_path}/output", f"{tmp_path}/first").catch_up()
    with pytest.raises(RuntimeError, match="another checkpoint"):
        Job(spark, f"{tmp_path}/output", f"{tmp_path}/second").catch_up()


@pytest.mark.parametrize("bad_line", ["1,2,3,buy,never", "one,2,3,buy,0", "", None])
def test_strict_mode_fails_on_malformed_line_even_if_filtered_out(
    spark, tmp_path, bad_line
):
    harness = JobHarness(spark, tmp_path, items.item_view_counts, strict=True)
    with pytest.raises(StreamingQueryException, match="bad line"):
        harness.feed(view(1, 0), bad_line)


def test_watermark_closes_windows_and_late_views_count_only_in_open_windows(
    spark, tmp_path
):
    harness = JobHarness(
        spark,
        tmp_path,
        items.item_view_counts,
        window=SlidingWindows(2 * MINUTE, MINUTE),
    )
    assert_rows(
        harness.feed(view(1, 10), view(1, 62, behavior="buy")).read("counts"), []
    )
    job = harness.feed(view(1, 59), view(1, 63, behavior="buy"))
    assert_rows(job.read("counts"), [(at(60), 1, 2)])
    job = harness.finish(view(1, 20))
    assert_rows(job.read("counts"), [(at(60), 1, 2), (at(120), 1, 3)])
    with pytest.raises(RuntimeError, match="has finished"):
        job.catch_up()


@pytest.mark.parametrize("build", [items.item_view_counts, items.hot_items_traced])
def test_view_count_state_has_one_row_per_open_pane(spark, tmp_path, build):
    JobHarness(spark, tmp_path, build).feed(view(1, 0), view(2, 7200), view(2, 7201))
    state_df = spark.read.parquet(f"{tmp_path}/checkpoint/tables/carried")
    assert_rows(state_df.select("item_id", "ts", "cnt"), [(2, at(7200), 2)])
    assert not list(tmp_path.glob("checkpoint/queries/*/state"))


def test_view_counts_reject_checkpoint_with_per_window_state(spark, tmp_path):
    (tmp_path / "checkpoint/queries/counts/state").mkdir(parents=True)
    with pytest.raises(RuntimeError, match="cannot be resumed"):
        JobHarness(spark, tmp_path, items.item_view_counts).job()


def test_unflushed_window_stays_open_after_crash(spark, tmp_path, crash_after):
    class NoFlushHarness(JobHarness):
        def feed(self, *rows):
            self.deliver(*rows)
            self.job().catch_up(flush=False)

    harness = NoFlushHarness(
        spark, tmp_path, items.item_view_counts, window=HOURLY_WINDOW
    )
    crash_after("counts", harness, view(1, 0), view(1, 4000))
    job = harness.finish(view(1, 1))
    assert_rows(job.read("counts"), [(at(3600), 1, 2), (at(7200), 1, 1)])


def test_late_views_count_only_in_open_leaderboard_windows(spark, tmp_path):
    harness = JobHarness(
        spark,
        tmp_path,
        items.hot_items,
        window=SlidingWindows(2 * MINUTE, MINUTE),
        top=1,
    )
    harness.feed(view(1, 10), view(1, 63, behavior="buy"))
    reports = records(harness.finish(view(2, 20), view(2, 21)).read("leaderboards"))
    assert sorted((row.window_end, row.report.splitlines()[1]) for row in reports) == [
        (at(60), "NO:1\t商品ID:1\t商品热度:1"),
        (at(120), "NO:1\t商品ID:2\t商品热度:2"),
    ]


def test_running_job_processes_new_files_and_echoes_outputs(spark, tmp_path):
    harness = JobHarness(
        spark,
        tmp_path,
        items.hot_items_traced,
        window=HOURLY_WINDOW,
        top=1,
        strict=True,
    )
    job = harness.job()
    queries, echo_queries = job.start(), job.echo()
    try:
        harness.deliver(view(1, 0), view(2, 0), view(1, 4000))
        for query in queries + echo_queries:
            query.processAllAvailable()
    finally:
        for query in queries + echo_queries:
            query.stop()
    assert_rows(job.read("ranking"), [(at(3600), 1, 1, 1)])
    row_counts = [
        sum(progress.numInputRows for progress in echo.recentProgress)
        for echo in echo_queries
    ]
    assert dict(zip(job.outputs, row_counts)) == {"data": 3, "agg": 2, "ranking": 1}


def test_traced_ranking_recovers_all_outputs_after_crash(spark, tmp_path, crash_after):
    harness = JobHarness(
        spark, tmp_path, items.hot_items_traced, window=HOURLY_WINDOW, top=1
    )
    first_batch = [view(1, 0), view(2, 1), view(2, 2), view(3, 3700)]
    second_batch = ["junk", view(3, 3800)]
    crash_after("agg", harness, *first_batch)
    job = harness.finish(*second_batch)
    assert_rows(
        job.read("data").select("line"),
        [(text,) for text in first_batch + second_batch],
    )
    assert_rows(job.read("agg"), [(at(3600), 1, 1), (at(3600), 2, 2), (at(7200), 3, 2)])
    assert_rows(job.read("ranking"), [(at(3600), 1, 2, 2), (at(7200), 1, 3, 2)])


def test_item_leaving_top_n_is_retracted_exactly_once(spark, tmp_path, crash_after):
    harness = JobHarness(
        spark, tmp_path, items.hot_items_sql, window=HOURLY_WINDOW, top=1
    )
    assert_rows(
        harness.feed(view(1, 0), view(2, 0)).read("changes"), [(True, 1, at(3600), 1)]
    )
    crash_after("standings", harness, view(2, 1, behavior="buy"))
    changes_df = harness.finish().read("changes").select("is_add", "item_id")
    assert_rows(changes_df, [(True, 1), (False, 1), (True, 2)])


def test_bitmap_count_updates_each_batch_and_persists_across_restarts(
    spark, tmp_path, crash_after
):
    harness = JobHarness(spark, tmp_path, traffic.bitmap_visitors, bits=4)
    assert_rows(harness.feed(view(1, 0, user=1)).read("counts"), [(at(3600), 1)])
    # In a 4-bit bitmap, user 5 collides with user 1.
    crash_after("bitmaps", harness, *(view(1, 1, user=user) for user in (1, 2, 5)))
    assert_rows(harness.finish().read("counts"), [(at(3600), 2)])


def test_running_counts_resume_after_crash(spark, tmp_path, crash_after):
    harness = JobHarness(
        spark, tmp_path, marketing.channel_running_counts, SCHEMAS["market_events"]
    )
    event = ("u", "view", "store", at(5), at(5))
    assert_rows(harness.feed(event, event).read("counts").select("cnt"), [(1,), (2,)])
    crash_after("totals", harness, event)
    job = harness.finish(event)
    assert_rows(job.read("counts").select("cnt"), [(1,), (2,), (3,), (4,)])
    assert_rows(job.read("totals"), [(at(0), at(86_400), "view", "store", 4)])


def test_channel_counts_support_processing_time(spark, tmp_path):
    schema = SCHEMAS["market_events"]
    harness = JobHarness(
        spark, tmp_path, marketing.channel_counts, schema, wall_clock=True
    )
    start_time = datetime.now(UTC)
    job = harness.feed(
        ("u", "view", "store", at(5), at(5)), ("u", "view", "store", None, at(5))
    )
    (total,) = records(job.read("totals"))
    assert (
        total.cnt == 2
        and total.window_start <= datetime.now(UTC)
        and start_time < total.window_end
    )


def test_late_event_merges_two_open_sessions(spark, tmp_path):
    harness = JobHarness(spark, tmp_path, traffic.user_sessions, delay=HOUR)
    assert_rows(harness.feed(view(1, 0), view(1, 3600)).read("sessions"), [])
    job = harness.feed(view(1, 1800, behavior="buy"), view(1, 9001))
    assert_rows(job.read("sessions"), [(1, at(0), at(3600), 3, 2, 1)])


def test_failure_burst_for_idle_user_is_emitted_on_timeout(spark, tmp_path):
    harness = JobHarness(spark, tmp_path, logins.login_failure_bursts)
    job = harness.feed(
        login_line("fail", 0), login_line("fail", 1), login_line("locked", 5, user=2)
    )
    assert_rows(job.read("alerts"), [])
    job = harness.feed(login_line("fail", 2), login_line("locked", 6, user=2))
    assert_rows(job.read("alerts"), [(1, at(0), at(2), "")])


def test_out_of_order_success_breaks_pair_and_late_failure_goes_to_side_output(
    spark, tmp_path
):
    harness = JobHarness(spark, tmp_path, logins.login_failure_runs, within=3 * SECOND)
    harness.feed(login_line("fail", 10), login_line("fail", 12))
    job = harness.finish(
        login_line("success", 11), login_line("fail", 8), login_line("fail", 13)
    )
    assert_rows(job.read("alerts"), [(1, at(12), at(13), "login fail")])
    assert_rows(job.read("too_late").select("flag", "ts"), [("fail", at(8))])


def test_orders_are_routed_on_payment_or_timeout(spark, tmp_path, crash_after):
    harness = JobHarness(spark, tmp_path, orders.order_payments)
    create_events = [line(order_id, "create", "", 0) for order_id in (1, 2, 3)]
    crash_after(
        "carried",
        harness,
        *create_events,
        line(1, "pay", "t1", 10),
        line(9, "modify", "", 20),
    )
    job = harness.feed(line(2, "pay", "t2", 899), line(9, "modify", "", 900))
    assert_rows(
        job.read("success").select("msg"), [("1 is success",), ("2 is success",)]
    )
    assert_rows(job.read("late"), [])
    job = harness.feed(line(9, "modify", "", 901))
    assert_rows(job.read("late"), [(3, at(0), "3 is time out")])


def test_click_cap_applies_across_batches_and_resets_daily(
    spark, tmp_path, crash_after
):
    harness = JobHarness(spark, tmp_path, ads.click_verdicts, cap=DAILY_CLICK_CAP)
    crash_after("seen", harness, click_line(0), click_line(21))
    harness.feed(click_line(20), click_line(30), click_line(40))
    job = harness.finish(click_line(86_400))
    assert_rows(job.read("passed").select("ts"), [(at(0),), (at(20),), (at(86_400),)])
    expected_blocked = [(at(21), "warn"), (at(30), "drop"), (at(40), "drop")]
    assert_rows(job.read("blocked").select("ts", "verdict"), expected_blocked)
    assert_rows(
        job.read("blacklist"),
        [(1, 7, date(2024, 3, 1), at(21), "1 click 7 over 2 times")],
    )


def test_province_counts_are_written_on_window_close(spark, tmp_path):
    window = SlidingWindows(15 * SECOND, 5 * SECOND)
    harness = JobHarness(
        spark, tmp_path, ads.province_clicks, cap=DAILY_CLICK_CAP, window=window
    )
    job = harness.feed(
        click_line(0), click_line(1, province=""), click_line(2), click_line(13, user=2)
    )
    assert_rows(job.read("counts"), [(at(5), "north", 1), (at(10), "north", 1)])
    assert_rows(job.read("warnings").select("msg"), [("1 click 7 over 2 times",)])
    counts_df = harness.finish().read("counts").select("window_end", "cnt")
    assert_rows(
        counts_df, [(at(end), 2 if end == 15 else 1) for end in range(5, 30, 5)]
    )


def test_access_log_timestamps_use_configured_time_zone(spark, tmp_path):
    harness = JobHarness(
        spark, tmp_path, pages.page_listings, window=HOURLY_WINDOW, zone="Asia/Shanghai"
    )
    job = harness.finish("192.0.2.1 - - 01/03/2024:08:00:00 +0000 GET /")
    assert_rows(
        job.read("listings"), [(at(3600), "/", "/:(192.0.2.1,-,1709251200000,GET,/)")]
    )


def test_late_create_event_updates_order_status(spark, tmp_path, crash_after):
    harness = JobHarness(spark, tmp_path, orders.order_status)
    job = harness.feed(line(1, "pay", "t", 1000))
    assert_rows(job.read("orders").select("status"), [("pay_only",)])
    crash_after("orders", harness, line(1, "create", "", 500))
    job = harness.feed(line(1, "create", "", 0))
    assert_rows(
        job.read("orders").drop("pay_seq"), [(1, at(0), at(1000), "t", "paid_late")]
    )


def test_merge_deduplicates_redelivered_records(spark, tmp_path, crash_after):
    harness = JobHarness(spark, tmp_path, feeds.merge_once)
    crash_after("records", harness, "a", "a")
    (first_file,) = (tmp_path / "inbox").iterdir()
    (tmp_path / "inbox" / "again.parquet").write_bytes(first_file.read_bytes())
    assert_rows(harness.feed(None).read("records"), [(0, "a"), (1, "a"), (3, None)])


def test_daily_loads_update_past_hours_and_are_idempotent(spark, tmp_path):
    arrivals = [(1, 0), (1, 86_400), (2, 86_400)]
    rows = [
        (seq, user, 1, 1, "pv", at(0), at(arrival))
        for seq, (user, arrival) in enumerate(arrivals)
    ]
    behavior_df = table(spark, SCHEMAS["behavior_log"], rows)
    hourly_traffic = HourlyTraffic(spark, str(tmp_path))
    hourly_traffic.load(behavior_df, date(2024, 3, 1))
    assert_rows(hourly_traffic.read(), [(at(3600), 1, 1, date(2024, 3, 1))])
    for day in (2, 2, 1):
        hourly_traffic.load(behavior_df, date(2024, 3, day))
    assert_rows(hourly_traffic.read(), [(at(3600), 3, 2, date(2024, 3, 2))])
    with pytest.raises(ValueError, match="after a later day"):
        hourly_traffic.load(behavior_df, date(2024, 2, 29))


def test_replay_uses_requested_batch_count_regardless_of_feed_size(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr("footfall.streaming.replay._ROWS_PER_LOAD", 10)
    job = replay(
        spark,
        odd_dir,
        feeds.merge_once,
        Feed("behavior_log"),
        loads=2,
        widen_delay=False,
    )
    assert len(job.outputs["records"].batches()) == 2


def test_failure_bursts_across_micro_batches_match_batch_report(spark, odd_dir):
    job = replay(
        spark, odd_dir, logins.login_failure_bursts, Feed("login_log"), loads=6
    )
    expected_df = login_reports.detect_failure_bursts(
        read_table(spark, odd_dir, "login_log")
    )
    assert to_multiset(job.read("alerts").drop("msg")) == to_multiset(
        expected_df.drop("failures")
    )


def test_unpaired_orders_across_micro_batches_match_batch_report(spark, odd_dir):
    job = replay(spark, odd_dir, orders.unpaired_orders, Feed("order_log"), loads=6)
    expected_df = order_reports.unpaired(read_table(spark, odd_dir, "order_log"))
    assert to_multiset(job.read("unpaired")) == to_multiset(expected_df)


def test_watermarked_counts_include_all_on_time_views(spark, odd_dir):
    on_time_counts = Counter()
    total_counts = Counter()
    max_event_time = 0
    for row in sorted(
        drop_nulls(read_feed(odd_dir, "behavior_log"), "ts"), key=lambda row: row.seq
    ):
        event_time = (row.ts - at(0)).total_seconds()
        if row.behavior == "pv" and row.item_id is not None:
            for window_end in (
                (event_time // 300 + step) * 300 for step in range(1, 13)
            ):
                total_counts[at(window_end), row.item_id] += 1
                on_time_counts[at(window_end), row.item_id] += (
                    max_event_time < window_end + 3
                )
        max_event_time = max(max_event_time, event_time)

    result = records(stream_item_counts_watermarked(spark, odd_dir))
    actual_counts = Counter({(row.window_end, row.item_id): row.cnt for row in result})
    assert len(actual_counts) == len(result)
    assert on_time_counts <= actual_counts <= total_counts


def test_watermarked_counts_drop_view_arriving_several_batches_late(spark, tmp_path):
    seconds = [0, 4000, 8000, 12_000, 16_000, 20_000, 24_000, 1]
    rows = [
        (seq, 1, 7, 5, "pv", at(second), at(0)) for seq, second in enumerate(seconds)
    ]
    counts_df = stream_item_counts_watermarked(
        spark, write_feeds(tmp_path, behavior_log=rows)
    )
    assert_rows(counts_df.groupBy().sum("cnt"), [(12 * 7,)])


def test_each_request_is_listed_in_order_in_sixty_processing_time_windows(
    spark, odd_dir
):
    hits = records(
        ACCESS_LOG.records(read_table(spark, odd_dir, "access_lines")).orderBy("seq")
    )
    rows_by_url = group_rows(
        records(page_listings_wall_clock_job(spark, odd_dir)), lambda row: row.url
    )
    for url, url_hits in group_rows(hits, lambda hit: hit.url).items():
        entries = [
            f"({hit.ip},{hit.user_id},{hit.ts.timestamp() * 1000:.0f},{hit.method},{url})"
            for hit in url_hits
        ]
        listings = [row.listing.removeprefix(f"{url}:") for row in rows_by_url.pop(url)]
        assert max(listings, key=len) == ",".join(entries)
        assert sum(len(listing) + 1 for listing in listings) == 60 * sum(
            len(entry) + 1 for entry in entries
        )
    assert not rows_by_url


def test_each_hit_is_counted_in_sixty_processing_time_windows(spark, odd_dir):
    hit_counts = Counter(
        hit.url for hit in drop_nulls(read_feed(odd_dir, "page_hits"), "url")
    )
    counts_df = stream_wall_clock_page_counts(spark, odd_dir)
    assert_rows(
        counts_df.groupBy("url").sum("cnt"),
        [(url, 60 * n) for url, n in hit_counts.items()],
    )
    assert counts_df.where("abs(window_end - now()) > INTERVAL 1 HOUR").count() == 0
