"""Tests for the command-line interface."""

import pytest

from footfall.cli import main
from footfall.jobs.catalog import JOBS
from footfall.jobs.hourly_traffic import HourlyTraffic
from footfall.plans import traffic
from tests.helpers import assert_matches_sql, assert_rows, at, line, write_feeds


def run(command, base_dir):
    main(command.format(base_dir).split())


@pytest.mark.parametrize("name", JOBS)
def test_every_job_has_help(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([name, "--help"])
    assert "--checkpoint" in capsys.readouterr().out


def test_rejects_duration_without_unit(capsys):
    with pytest.raises(SystemExit):
        run("page-views --source a --output b --checkpoint c --delay 3", "")
    assert "'3' is not a whole number of ms, s, m, h, d" in capsys.readouterr().err


def test_job_without_line_format_rejects_text_source(capsys):
    with pytest.raises(SystemExit):
        run("channel-counts --source a --output b --checkpoint c", "")
    assert "reads only records:FOLDER" in capsys.readouterr().err


def test_reconciles_parquet_payments_with_csv_receipts(spark, tmp_path):
    write_feeds(tmp_path, order_log=[(1, 9, "pay", "t1", at(0))])
    (tmp_path / "receipts").mkdir()
    lines = [line("t1", "card", -900), line("t2", "card", 0), "t3"]
    (tmp_path / "receipts" / "today.csv").write_text("\n".join(lines))
    run(
        "reconcile-payments --source records:{0}/order_log.parquet --receipts {0}/receipts "
        "--output {0}/out --checkpoint {0}/state --mode finish",
        tmp_path,
    )
    for output, row in (
        ("matched", ("matched", "t1")),
        ("unmatched", ("no_payment", "t2")),
    ):
        assert_rows(
            spark.read.parquet(f"{tmp_path}/out/{output}").select("status", "tx_id"),
            [row],
        )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out/receipt_quarantine").select("line"),
        [("t3",)],
    )


def test_publish_and_rank_with_custom_options(spark, tmp_path, capsys):
    views = [line(1, item, 5, "pv", 10) for item in (7, 8, 8)]
    (tmp_path / "views.csv").write_text("\n".join(views))
    run("publish --source {0}/views.csv --destination {0} --topic views", tmp_path)
    run(
        "hot-items --source topic:{0}/views --output {0}/out --checkpoint {0}/state --mode finish "
        "--window-size 1m --window-slide 1m --top 1 --zone Asia/Shanghai --strict --show "
        "--labels-window End --labels-key Item --labels-count Views",
        tmp_path,
    )
    expected_report = "End:2024-03-01 08:01:00.0\nNO:1\tItem:8\tViews:2\n" + "=" * 35
    leaderboards_df = spark.read.parquet(f"{tmp_path}/out/leaderboards")
    assert_rows(leaderboards_df.drop("batch"), [(at(60), expected_report)])
    assert "leaderboards>" in capsys.readouterr().out


def test_line_order_breaks_timestamp_ties(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for order_id, event_types in enumerate(
        [("create", "pay"), ("pay", "create"), ("create", "pay")]
    ):
        lines = [line(order_id, event_type, "", 0) for event_type in event_types]
        (tmp_path / "in" / f"{order_id}.csv").write_text("\n".join(lines))
    run(
        "order-payments --source {0}/in --output {0}/out --checkpoint {0}/state --mode finish "
        "--batch-limit 1",
        tmp_path,
    )
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out/success").select("order_id"), [(0,), (2,)]
    )
    assert_rows(spark.read.parquet(f"{tmp_path}/out/late").select("order_id"), [(1,)])


def test_query_writes_results_to_output_dir(spark, odd_dir, tmp_path):
    run(f"query pv_hourly --data {odd_dir} --output {{0}}/out", tmp_path)
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/out"), traffic.HOURLY_EVENTS_SQL, odd_dir
    )


def test_load_traffic_loads_single_day(spark, odd_dir, tmp_path):
    run(f"load-traffic --data {odd_dir} --table {{0}} --day 2024-03-02", tmp_path)
    load_dates_df = (
        HourlyTraffic(spark, str(tmp_path)).read().select("last_load").distinct()
    )
    assert_rows(load_dates_df, [(at(86_400).date(),)])
