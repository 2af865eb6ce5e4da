"""Attack detection on login attempts."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.analyses.ads import CLICK_CAP
from footfall.functions.predicates import (
    all_not_null,
    is_failure,
    is_purchase,
    is_success,
)
from footfall.functions.time import MINUTE, SECOND, calendar_date, period_end
from footfall.operators.capping import DailyCap
from footfall.operators.episodes import find_episodes
from footfall.operators.graphs import connected_components
from footfall.operators.joins import Lookup
from footfall.operators.running import order_by_time, with_running_aggregate
from footfall.operators.sequences import match_consecutive
from footfall.storage import frees_intermediates, materialize

FAILURE_SPAN = 2 * SECOND
LOGIN_DELAY = 3 * SECOND

# Alert message for consecutive login failures.
_ALERT_MESSAGE = "login fail"


def filter_valid_attempts(logins: DataFrame) -> DataFrame:
    """Return login attempts with non-null `user_id` and `ts`."""
    return logins.where(all_not_null("user_id", "ts"))


def failure_runs(
    logins: DataFrame, length: int = 2, within: timedelta = FAILURE_SPAN
) -> DataFrame:
    """Alert when a user has `length` consecutive failures spanning less than `within`."""
    runs = match_consecutive(
        filter_valid_attempts(logins), ["user_id"], is_failure(), length, within
    )
    return runs.withColumn("msg", F.lit(_ALERT_MESSAGE))


def detect_failure_bursts(
    logins: DataFrame, horizon: timedelta = FAILURE_SPAN, min_failures: int = 2
) -> DataFrame:
    """Find bursts of `min_failures` or more failures and no success within `horizon` of the first."""
    episodes = find_episodes(
        filter_valid_attempts(logins), ["user_id"], is_failure(), is_success(), horizon
    )
    return episodes.where(F.col("events") >= min_failures).withColumnRenamed(
        "events", "failures"
    )


def detect_ip_spraying(
    logins: DataFrame, window: timedelta = 10 * MINUTE, min_accounts: int = 5
) -> DataFrame:
    """Find IP addresses with failed logins on at least `min_accounts` accounts in a window."""
    return (
        filter_valid_attempts(logins)
        .where(is_failure() & all_not_null("ip"))
        .groupBy("ip", period_end("ts", window).alias("window_end"))
        .agg(
            F.count_distinct("user_id").alias("accounts"),
            F.count("*").alias("failures"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
        .where(F.col("accounts") >= min_accounts)
    )


def find_successes_after_failures(
    logins: DataFrame, min_failures: int = 3
) -> DataFrame:
    """Find successes directly after `min_failures` or more consecutive failures (no time limit)."""
    # The run ID is the count of preceding non-failures, so consecutive failures share an ID with
    # the attempt that ends the run.
    run_boundary = F.when(is_failure(), None).otherwise(1)
    valid_attempts = filter_valid_attempts(logins)
    order = order_by_time().fitted(valid_attempts, ["user_id"])
    runs = with_running_aggregate(
        valid_attempts, ["user_id"], order, "run", F.sum, run_boundary, inclusive=False
    )
    return (
        runs.groupBy("user_id", "run")
        .agg(
            F.max(F.when(is_success(), F.struct("seq", "ip", "ts"))).alias("success"),
            F.min("ts").alias("first_ts"),
            F.count_if(is_failure()).alias("failures"),
            F.count_distinct(F.when(is_failure(), F.col("ip"))).alias("fail_ips"),
        )
        .where(all_not_null("success") & (F.col("failures") >= min_failures))
        .select(
            "success.seq",
            "user_id",
            "success.ip",
            F.col("success.ts").alias("success_ts"),
            "first_ts",
            "failures",
            "fail_ips",
        )
    )


@frees_intermediates
def attack_rings(logins: DataFrame) -> DataFrame:
    """Find connected components of accounts linked by failed logins from shared IP addresses.

    Each account is linked to the minimum `user_id` of each of its IPs. This yields the same
    components as linking all pairs, with only one edge per account and IP.
    """
    failures = logins.where(is_failure() & all_not_null("user_id", "ip"))
    user_ips = materialize(
        failures.select(F.col("user_id").alias("source"), "ip").distinct()
    )
    min_user_by_ip = Lookup.of(
        user_ips.groupBy("ip").agg(F.min("source").alias("target"))
    )
    members = connected_components(
        materialize(min_user_by_ip.join_to(user_ips, ["ip"]).drop("ip"))
    )

    ip_counts = min_user_by_ip.table.groupBy(F.col("target").alias("node")).agg(
        F.count("*").alias("ips")
    )
    rings = members.join(ip_counts, "node", "left").groupBy("component")
    ring_stats = rings.agg(
        F.min("node").alias("ring_id"),
        F.count("*").alias("ring_users"),
        F.sum("ips").alias("ring_ips"),
    )
    enriched_members = Lookup.of(ring_stats).join_to(members, ["component"])
    return enriched_members.select(
        F.col("node").alias("user_id"), "ring_id", "ring_users", "ring_ips"
    )


def summarize_daily_risk(
    logins: DataFrame, clicks: DataFrame, behavior: DataFrame, cap: DailyCap = CLICK_CAP
) -> DataFrame:
    """Count login alerts, ad warnings and purchases for each user-day with an alert or warning.

    Day boundaries use the click cap's UTC offset.
    """

    def build_signal(events: DataFrame, time_col: str, kind: str) -> DataFrame:
        day = calendar_date(time_col, cap.utc_offset).alias("day")
        return events.select("user_id", day, F.lit(kind).alias("kind"))

    login_alerts = build_signal(failure_runs(logins), "last_ts", "login_alerts")
    purchases = build_signal(
        behavior.where(is_purchase() & all_not_null("user_id", "ts")), "ts", "buys"
    )
    ad_warnings = (
        cap.totals(clicks).where("over").select("user_id", "day", F.lit("ad_warnings"))
    )
    kinds = ("login_alerts", "ad_warnings", "buys")
    return (
        login_alerts.union(ad_warnings)
        .union(purchases)
        .groupBy("user_id", F.col("day").alias("risk_date"))
        .agg(*[F.count_if(F.col("kind") == kind).alias(kind) for kind in kinds])
        .where(F.col("login_alerts") + F.col("ad_warnings") > 0)
    )
