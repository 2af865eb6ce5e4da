"""Login failure and attack detection queries."""

from pyspark.sql import DataFrame, SparkSession

from footfall.analyses import logins
from footfall.jobs import logins as jobs
from footfall.plans import sql
from footfall.plans.ads import CLICK_WARNINGS_SQL
from footfall.sources.tables import read_table
from footfall.streaming.replay import Feed, replay


def _read_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "login_log")


def _consecutive_failures_sql(relation: str, length: int) -> str:
    all_failed = " AND ".join(
        f"lead(flag, {offset}) OVER attempts = 'fail'" for offset in range(length)
    )
    return f"""
SELECT seq AS first_seq, user_id, ts AS first_ts, lead(ts, {length - 1}) OVER attempts AS last_ts,
       'login fail' AS msg
FROM {sql.where(relation, filled="user_id ts")}
WINDOW attempts AS (PARTITION BY user_id ORDER BY ts, seq)
QUALIFY {all_failed} AND last_ts < ts + INTERVAL 2 SECONDS"""


def _bursts_sql(relation: str) -> str:
    episodes = sql.find_episodes(
        relation, "user_id", "flag = 'fail'", "flag = 'success'", "2 seconds"
    )
    return sql.where(episodes, "events >= 2")


def login_fail_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on two consecutive failed logins by a user, less than two seconds apart."""
    return logins.failure_runs(_read_logins(spark, data_dir))


FAILURE_PAIRS_SQL = _consecutive_failures_sql(sql.LOGINS, 2)


def login_fail_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on three consecutive failed logins by a user in less than two seconds."""
    return logins.failure_runs(_read_logins(spark, data_dir), length=3)


FAILURE_TRIPLES_SQL = _consecutive_failures_sql(sql.LOGINS, 3)


def login_fail_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect per-user bursts of two or more failures within two seconds with no successful login."""
    return logins.detect_failure_bursts(_read_logins(spark, data_dir))


FAILURE_BURSTS_SQL = (
    f"SELECT * RENAME (events AS failures) FROM {_bursts_sql(sql.LOGINS)}"
)


def login_ip_spraying(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect IP addresses with failed logins on five or more accounts in a ten-minute window."""
    return logins.detect_ip_spraying(_read_logins(spark, data_dir))


IP_SPRAYING_SQL = f"""
SELECT ip, window_end, count(DISTINCT user_id) AS accounts, count(*) AS failures,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM {sql.assign_windows(sql.where(sql.LOGINS, "flag = 'fail'", "user_id ip"), "10 minutes")}
GROUP BY ALL HAVING accounts >= 5"""


def login_success_after_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find successful logins after three or more consecutive failures, a sign of password guessing."""
    return logins.find_successes_after_failures(_read_logins(spark, data_dir))


SUCCESSES_AFTER_FAILURES_SQL = f"""
WITH attempts AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, seq) AS n
  FROM {sql.where(sql.LOGINS, filled="user_id ts")}
), failures AS (
  SELECT *, n - row_number() OVER (PARTITION BY user_id ORDER BY n) AS run
  FROM attempts WHERE flag = 'fail'
), runs AS (
  SELECT user_id, max(n) + 1 AS n, min(ts) AS first_ts, count(*) AS failures,
         count(DISTINCT ip) AS fail_ips
  FROM failures GROUP BY user_id, run
)
SELECT seq, user_id, ip, ts AS success_ts, first_ts, failures, fail_ips
FROM attempts JOIN runs USING (user_id, n) WHERE flag = 'success' AND failures >= 3"""


def login_attack_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into attack rings, connected by failed logins from shared IP addresses."""
    return logins.attack_rings(_read_logins(spark, data_dir))


def user_risk_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count login alerts, ad warnings and purchases for each user-day (UTC+8) with an alert or warning."""
    clicks = read_table(spark, data_dir, "ad_click_log")
    behavior = read_table(spark, data_dir, "behavior_log")
    return logins.summarize_daily_risk(_read_logins(spark, data_dir), clicks, behavior)


DAILY_RISK_SQL = f"""
WITH alerts AS (
  SELECT user_id, (last_ts + INTERVAL 8 HOURS)::DATE AS risk_date, count(*) AS n
  FROM ({FAILURE_PAIRS_SQL}) GROUP BY ALL
), warnings AS (
  SELECT user_id, (ts + INTERVAL 8 HOURS)::DATE AS risk_date, count(*) AS n
  FROM ({CLICK_WARNINGS_SQL}) GROUP BY ALL
), purchases AS (
  SELECT user_id, (ts + INTERVAL 8 HOURS)::DATE AS risk_date, count(*) AS n
  FROM {sql.BEHAVIOR} WHERE behavior = 'buy' GROUP BY ALL
)
SELECT user_id, risk_date, ifnull(alerts.n, 0) AS login_alerts,
       ifnull(warnings.n, 0) AS ad_warnings, ifnull(purchases.n, 0) AS buys
FROM alerts FULL JOIN warnings USING (user_id, risk_date)
LEFT JOIN purchases USING (user_id, risk_date)"""


def login_fail_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream login lines and alert on two consecutive failures less than two seconds apart."""
    return replay(spark, data_dir, jobs.login_failure_runs, Feed("login_lines")).read(
        "alerts"
    )


FAILURE_PAIRS_FROM_LINES_SQL = f"""
SELECT * EXCLUDE (first_seq) FROM ({_consecutive_failures_sql(sql.LOGIN_LINES, 2)})"""


def login_fail_bursts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream login lines and alert on bursts of failures with no successful login."""
    return replay(spark, data_dir, jobs.login_failure_bursts, Feed("login_lines")).read(
        "alerts"
    )


FAILURE_BURSTS_FROM_LINES_SQL = f"""
SELECT user_id, first_ts, last_ts, '' AS msg FROM {_bursts_sql(sql.LOGIN_LINES)}"""
