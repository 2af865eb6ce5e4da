"""Test that sessionization gives the same results regardless of which users are treated as skewed."""

import pytest

from footfall.analyses.shoppers import sessions
from footfall.operators.skew import GROUP_LIMIT_SETTING
from footfall.session import settings
from tests.helpers import LARGE_DATA_SETTINGS, assert_rows, at, table

SCHEMA = "user_id bigint, item_id bigint, behavior string, ts timestamp"

SKEW_CONFIGS = {
    "none": {},
    "one": {GROUP_LIMIT_SETTING: "3"},
    "one, not broadcast": LARGE_DATA_SETTINGS | {GROUP_LIMIT_SETTING: "3"},
    "all": {GROUP_LIMIT_SETTING: "1"},
}


@pytest.fixture(params=SKEW_CONFIGS, autouse=True)
def busy_users(request, spark):
    with settings(spark, SKEW_CONFIGS[request.param]):
        yield


def test_handles_nulls_duplicates_and_session_gap_boundary(spark):
    rows = [
        (1, 5, "pv", at(0)),
        (1, 5, "pv", at(0)),
        (1, 6, "buy", at(1800)),
        (1, 5, None, at(3600)),
        (1, None, "PV", at(3600)),
        (1, 5, "pv", at(5400.000001)),
        (1, 7, "pv", None),
        (2, None, None, at(0)),
        (2, None, "buy", at(86_400)),
        *[(None, 5, "pv", at(0))] * 5,
    ]
    expected = [
        (1, 1, at(0), at(3600), 5, 2, 1, 2),
        (1, 2, at(5400.000001), at(5400.000001), 1, 1, 0, 1),
        (2, 1, at(0), at(0), 1, 0, 0, 0),
        (2, 2, at(86_400), at(86_400), 1, 0, 1, 0),
    ]
    assert_rows(sessions(table(spark, SCHEMA, rows)), expected)


@pytest.mark.parametrize("rows", [[], [(None, 5, "pv", at(0)), (1, 5, "pv", None)]])
def test_returns_no_sessions_without_valid_rows(spark, rows):
    assert_rows(sessions(table(spark, SCHEMA, rows)), [])
