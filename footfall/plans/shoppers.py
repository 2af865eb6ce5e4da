"""Shopper queries: sessions, conversion funnels, market baskets, retention and ML models."""

from pyspark.sql import DataFrame, SparkSession

from footfall.analyses import shoppers
from footfall.jobs import traffic as jobs
from footfall.models import propensity, recommendations, segments
from footfall.plans import sql
from footfall.sources.tables import read_table
from footfall.streaming.replay import Feed, replay


def _read_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "behavior_log")


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise user sessions, starting a new session after more than 30 minutes of inactivity."""
    return shoppers.sessions(_read_behavior(spark, data_dir))


USER_SESSIONS_SQL = f"""
WITH paused AS (
  SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > INTERVAL 30 MINUTES,
                     true) AS starts
  FROM {sql.where(sql.BEHAVIOR, filled="user_id ts")}
), numbered AS (
  SELECT *, (sum(starts::INT) OVER (PARTITION BY user_id ORDER BY ts))::BIGINT AS session_no
  FROM paused
)
SELECT user_id, session_no, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS events,
       count(*) FILTER (behavior = 'pv') AS views, count(*) FILTER (behavior = 'buy') AS buys,
       count(DISTINCT item_id) AS distinct_items
FROM numbered GROUP BY ALL"""


def stream_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream typed behaviour events into one row per session, emitted when the session closes."""
    return replay(spark, data_dir, jobs.user_sessions, Feed("behavior_log")).read(
        "sessions"
    )


ENDED_SESSIONS_SQL = (
    f"SELECT * EXCLUDE (session_no, distinct_items) FROM ({USER_SESSIONS_SQL})"
)


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's conversion funnel: view, save (cart or favourite) and purchase."""
    return shoppers.compute_conversion_funnel(_read_behavior(spark, data_dir))


CONVERSION_FUNNEL_SQL = f"""
WITH journeys AS (
  SELECT category_id, string_agg(behavior, ' ' ORDER BY ts, seq) AS steps
  FROM {sql.where(sql.BEHAVIOR, filled="user_id item_id category_id ts")}
  WHERE behavior IN ('pv', 'cart', 'fav', 'buy') GROUP BY user_id, item_id, category_id
)
SELECT category_id, count(*) AS viewed,
       count(*) FILTER (regexp_matches(steps, 'pv.*(cart|fav)')) AS saved,
       count(*) FILTER (regexp_matches(steps, 'pv.*(cart|fav).*buy')) AS saved_bought,
       count(*) FILTER (regexp_matches(steps, 'pv.*buy')) AS bought, bought / viewed AS conversion
FROM journeys WHERE contains(steps, 'pv') GROUP BY category_id"""


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retention for visitor cohorts defined by first visit date."""
    return shoppers.retention(_read_behavior(spark, data_dir))


VISITOR_RETENTION_SQL = f"""
WITH views AS {sql.where(sql.BEHAVIOR, "behavior = 'pv'", "user_id ts")},
firsts AS (SELECT user_id, min(ts)::DATE AS cohort_date FROM views GROUP BY ALL),
cohorts AS {sql.count_by("firsts", "cohort_date")}
SELECT cohort_date, (ts::DATE - cohort_date)::INT AS day_offset,
       count(DISTINCT user_id) AS visitors, min(cnt) AS cohort_size,
       visitors / cohort_size AS retention
FROM views JOIN firsts USING (user_id) JOIN cohorts USING (cohort_date) GROUP BY 1, 2"""


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets, treating each shopper's purchases on one day as a basket."""
    return shoppers.find_frequent_itemsets(_read_behavior(spark, data_dir))


def item_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten items per shopper, excluding any they interacted with before the latest day."""
    return recommendations.recommend(_read_behavior(spark, data_dir))


def purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict who buys on the latest day from earlier activity, and include the actual outcome."""
    return propensity.purchase_propensity(_read_behavior(spark, data_dir))


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster shoppers into four segments by their views, cart adds, favourites and purchases."""
    return segments.user_segments(_read_behavior(spark, data_dir))
