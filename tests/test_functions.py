"""Tests for the parsing, time and hashing column functions."""

from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from footfall.functions import parsing, time
from footfall.functions.hashing import BITMAP_BITS, bitmap_offset
from tests.helpers import at, records, table


def evaluate_column_function(spark, data_type, values, function):
    df = table(spark, f"x {data_type}", [(value,) for value in values])
    return {row.x: row.y for row in records(df.withColumn("y", function(F.col("x"))))}


def assert_column_results(spark, data_type, function, expected):
    assert evaluate_column_function(spark, data_type, expected, function) == expected


def test_integer_parsing_validates_format_and_range(spark):
    valid = {"7": 7, "+7": 7, "-007": -7, "0" * 30 + "1": 1, str(-(2**63)): -(2**63)}
    invalid = ["", "+", " 7", "7 ", "7\n", "7.0", "1e3", "0x7", "٧", str(2**63), None]
    assert_column_results(
        spark, "string", parsing.int64, valid | dict.fromkeys(invalid)
    )
    assert_column_results(
        spark, "string", parsing.int32, {str(2**31 - 1): 2**31 - 1, str(2**31): None}
    )


def test_epoch_time_returns_null_when_out_of_range(spark):
    bounds = {
        str(seconds): datetime.fromtimestamp(seconds, UTC)
        for seconds in (0, 9_999_999_999)
    }
    invalid = ["-1", "10000000000", str(2**63 - 1)]
    assert_column_results(
        spark, "string", parsing.epoch_time, bounds | dict.fromkeys(invalid)
    )


def test_log_time_parses_in_given_time_zone(spark):
    expected = {"01/03/2024:08:00:07": at(7), "31/04/2024:08:00:07": None}
    assert_column_results(
        spark, "string", lambda text: parsing.log_time(text, "Asia/Shanghai"), expected
    )


def test_periods_are_start_inclusive_and_end_exclusive(spark):
    before_epoch = datetime(1969, 12, 31, 23, 30, tzinfo=UTC)
    period_ends = {
        at(0): at(3600),
        at(-1e-6): at(0),
        before_epoch: datetime(1970, 1, 1, tzinfo=UTC),
    }
    assert_column_results(
        spark, "timestamp", lambda ts: time.period_end(ts, time.HOUR), period_ends
    )


def test_day_and_week_boundaries(spark):
    dates = {at(16 * 3600 - 1): date(2024, 3, 1), at(16 * 3600): date(2024, 3, 2)}
    assert_column_results(
        spark, "timestamp", lambda ts: time.calendar_date(ts, 8 * time.HOUR), dates
    )
    monday = datetime(2024, 3, 4, tzinfo=UTC)
    week_starts = {monday: monday, monday - time.SECOND: monday - time.WEEK}
    assert_column_results(spark, "timestamp", time.week_start, week_starts)


def test_time_functions_ignore_session_time_zone_dst(spark):
    # This wall-clock time falls in the DST gap of the test session's time zone.
    gap_ts = datetime(2024, 3, 10, 2, 30, tzinfo=UTC)
    assert_column_results(
        spark, "timestamp", time.clock_text, {gap_ts: "2024-03-10 02:30:00.0"}
    )
    assert_column_results(
        spark,
        "timestamp",
        lambda ts: time.add_duration(ts, time.DAY),
        {gap_ts: gap_ts + time.DAY},
    )
    local_times = {at(0.25): "2024-03-01 08:00:00.2"}
    assert_column_results(
        spark, "timestamp", lambda ts: time.clock_text(ts, "Asia/Shanghai"), local_times
    )


def test_known_bitmap_offsets(spark):
    assert_column_results(
        spark, "bigint", bitmap_offset, {7: 55, 149: 185_558, None: None}
    )


@pytest.mark.parametrize("bits", [1, 1000, BITMAP_BITS, 1 << 48])
def test_bitmap_offsets_of_extreme_ids(spark, bits):
    def expected_offset(user_id):
        return sum(ord(c) * 61**n for n, c in enumerate(reversed(str(user_id)))) % bits

    expected = {
        user_id: expected_offset(user_id) for user_id in (0, -5, 2**63 - 1, -(2**63))
    }
    assert_column_results(
        spark, "bigint", lambda user_id: bitmap_offset(user_id, bits), expected
    )
