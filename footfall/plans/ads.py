"""Ad click queries, with a cap of 100 clicks per user, ad and calendar day (UTC+8)."""

from pyspark.sql import DataFrame, SparkSession

from footfall.analyses import ads
from footfall.jobs import ads as jobs
from footfall.models.click_fraud import anomaly_scores
from footfall.plans import sql
from footfall.sources.tables import read_table
from footfall.streaming.replay import Feed, replay


def _read_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ad_click_log")


def _read_passed_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return ads.apply_click_cap(_read_clicks(spark, data_dir))


def _numbered_sql(relation: str) -> str:
    return f"""(
  SELECT *, (ts + INTERVAL 8 HOURS)::DATE AS click_date,
         row_number() OVER (PARTITION BY user_id, ad_id, click_date ORDER BY ts, seq) AS n
  FROM {sql.where(relation, filled="user_id ad_id ts")})"""


def _dense_window_counts_sql(relation: str) -> str:
    """Build SQL that counts over a dense grid of window ends around each day with clicks, including zeros."""
    return f"""(
  WITH panes AS (
    SELECT province, time_bucket(INTERVAL 5 SECONDS, ts) + INTERVAL 5 SECONDS AS window_end,
           count(*) AS clicks
    FROM {sql.where(_numbered_sql(relation), "n <= 100", "province")} GROUP BY ALL
  ), grid AS (
    SELECT DISTINCT province,
           unnest(generate_series(day, day + INTERVAL 2 DAYS, INTERVAL 5 SECONDS)) AS window_end
    FROM (SELECT DISTINCT province, window_end::DATE::TIMESTAMP AS day FROM panes)
  )
  SELECT window_end, province, ifnull(sum(clicks) OVER (
    PARTITION BY province ORDER BY window_end RANGE INTERVAL 86395 SECONDS PRECEDING
  ), 0)::BIGINT AS cnt
  FROM grid LEFT JOIN panes USING (province, window_end))"""


_NUMBERED_CLICKS = _numbered_sql(sql.CLICKS)


def ad_clicks_capped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clicks within the cap, unchanged."""
    return _read_passed_clicks(spark, data_dir).drop("day")


CAPPED_CLICKS_SQL = (
    f"SELECT * EXCLUDE (click_date, n) FROM {_NUMBERED_CLICKS} WHERE n <= 100"
)


def ad_click_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one warning per user, ad and day, on the first click that exceeds the cap."""
    return ads.build_cap_warnings(
        ads.CLICK_CAP.numbered(_read_clicks(spark, data_dir))
    ).drop("day")


CLICK_WARNINGS_SQL = f"""
SELECT user_id, ad_id, ts, user_id || ' click ' || ad_id || ' over 100 times' AS msg
FROM {_NUMBERED_CLICKS} WHERE n = 101"""


def province_click_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks within the cap per province, over 24-hour windows with a five-second slide."""
    return ads.count_clicks_by_province(_read_passed_clicks(spark, data_dir))


PROVINCE_COUNTS_SQL = (
    f"SELECT * FROM {_dense_window_counts_sql(sql.CLICKS)} WHERE cnt > 0"
)


def province_click_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return province click counts only for the windows in which they change."""
    return ads.get_province_count_changes(_read_passed_clicks(spark, data_dir))


PROVINCE_COUNT_CHANGES_SQL = f"""
SELECT province, window_end, cnt FROM {_dense_window_counts_sql(sql.CLICKS)}
QUALIFY cnt <> lag(cnt, 1, 0) OVER (PARTITION BY province ORDER BY window_end)"""


def ad_fraud_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the clicks dropped and users blacklisted by the cap, per ad and day."""
    return ads.summarize_fraud_impact(_read_clicks(spark, data_dir))


FRAUD_IMPACT_SQL = f"""
SELECT ad_id, click_date, count(*) AS total, count(*) FILTER (n <= 100) AS passed,
       count(*) FILTER (n > 100) AS dropped, count(DISTINCT user_id) AS users,
       count(*) FILTER (n = 101) AS blacklisted, dropped / total AS dropped_share
FROM {_NUMBERED_CLICKS} GROUP BY ad_id, click_date"""


def top_ads_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top five ads per province and day by clicks within the cap."""
    return ads.rank_top_ads(_read_passed_clicks(spark, data_dir))


TOP_ADS_SQL = f"""
WITH passed AS {sql.where(_NUMBERED_CLICKS, "n <= 100", "province")},
counts AS {sql.count_by("passed", "province, click_date, ad_id")}
SELECT province, click_date, rank, ad_id, cnt
FROM {sql.top_five("counts", "province, click_date", "ad_id")}"""


def ad_purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to the buyer's last click within the cap, with a 24-hour lookback."""
    behavior = read_table(spark, data_dir, "behavior_log")
    return ads.attribute_purchases(behavior, _read_passed_clicks(spark, data_dir))


PURCHASE_ATTRIBUTION_SQL = f"""
SELECT b.seq, b.user_id, b.item_id, b.ts AS buy_ts, c.ad_id, c.ts AS click_ts
FROM {sql.where(sql.BEHAVIOR, "behavior = 'buy'", "user_id ts")} b
LEFT JOIN ({CAPPED_CLICKS_SQL}) c
  ON c.user_id = b.user_id AND c.ts BETWEEN b.ts - INTERVAL 24 HOURS AND b.ts
QUALIFY row_number() OVER (PARTITION BY b.seq ORDER BY c.ts DESC, c.seq DESC) = 1"""


def click_fraud_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute anomaly scores per user, ad and day to detect bots that stay under the cap."""
    return anomaly_scores(
        _read_clicks(spark, data_dir), read_table(spark, data_dir, "behavior_log")
    )


def ad_click_province_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream click lines through the cap, writing warnings and 24-hour sliding counts per province."""
    return replay(spark, data_dir, jobs.province_clicks, Feed("ad_click_lines")).read(
        "counts"
    )


PROVINCE_COUNTS_FROM_LINES_SQL = (
    f"SELECT * FROM {_dense_window_counts_sql(sql.CLICK_LINES)} WHERE cnt > 0"
)


def stream_ad_click_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream typed clicks through the cap and label each with a verdict: pass, warn or drop."""
    job = replay(spark, data_dir, jobs.click_verdicts, Feed("ad_click_log"))
    return job.read("passed").union(job.read("blocked")).drop("province", "city")


CLICK_VERDICTS_SQL = f"""
SELECT seq, user_id, ad_id, ts, if(n <= 100, 'pass', if(n = 101, 'warn', 'drop')) AS verdict
FROM {_NUMBERED_CLICKS}"""
