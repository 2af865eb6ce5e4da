"""Traffic and visitor count queries. Hour, day and week boundaries are in UTC."""

from pyspark.sql import DataFrame, SparkSession

from footfall.analyses import audience, traffic
from footfall.jobs import traffic as jobs
from footfall.jobs.hourly_traffic import HourlyTraffic
from footfall.models.forecast import forecast_views
from footfall.plans import sql
from footfall.sources.tables import read_table
from footfall.storage import materialize, create_work_folder
from footfall.streaming.replay import Feed, TextFeed, replay


def _read_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "behavior_log")


def _visits_sql(source: str, hours: int = 1) -> str:
    return sql.assign_windows(
        sql.where(source, "behavior = 'pv'", "user_id"), "1 hour", hours
    )


def _count_distinct_sql(value: str, visits: str) -> str:
    return (
        f"SELECT window_end, count(DISTINCT {value}) AS cnt FROM {visits} GROUP BY ALL"
    )


def _offset_sql(bits: str = "536870912") -> str:
    code_points = "[unicode(c)::BIGINT FOR c IN string_split(user_id::VARCHAR, '')]"
    return f"list_reduce({code_points}, lambda h, code: (h * 61 + code) % {bits}, 0::BIGINT)"


def pv_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per hour across all behaviour types."""
    return traffic.count_page_views(_read_behavior(spark, data_dir))


HOURLY_EVENTS_SQL = f"""
SELECT * FROM {sql.count_by(sql.assign_windows(sql.BEHAVIOR, "1 hour"), "window_end")}"""


def pv_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per hour and behaviour type, with the hourly total and each type's share."""
    return traffic.compute_behavior_shares(_read_behavior(spark, data_dir))


HOURLY_BEHAVIOR_SHARES_SQL = f"""
SELECT window_end, coalesce(behavior, '') AS behavior, count(*) AS cnt, min(hours.cnt) AS total,
       count(*) / total AS share
FROM {sql.assign_windows(sql.BEHAVIOR, "1 hour")} JOIN ({HOURLY_EVENTS_SQL}) hours USING (window_end)
GROUP BY 1, 2"""


def uv_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact number of unique visitors (users with a page view) per hour."""
    return traffic.count_unique_visitors(_read_behavior(spark, data_dir))


HOURLY_VISITORS_SQL = _count_distinct_sql("user_id", _visits_sql(sql.BEHAVIOR))


def rolling_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact unique visitor counts over a 24-hour window that slides every hour."""
    return traffic.count_rolling_visitors(_read_behavior(spark, data_dir))


ROLLING_VISITORS_SQL = _count_distinct_sql(
    "user_id", _visits_sql(sql.BEHAVIOR, hours=24)
)


def uv_bitmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly unique visitors by hashing user IDs into a bitmap of 2^29 bits."""
    return traffic.estimate_bitmap_visitors(_read_behavior(spark, data_dir))


BITMAP_VISITORS_SQL = _count_distinct_sql(_offset_sql(), _visits_sql(sql.BEHAVIOR))


def uv_bitmap_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much hash collisions undercount hourly visitors at three bitmap sizes."""
    return traffic.measure_bitmap_collisions(_read_behavior(spark, data_dir))


BITMAP_COLLISIONS_SQL = f"""
SELECT window_end, bits, count(DISTINCT user_id) AS exact_uv,
       count(DISTINCT {_offset_sql("bits")}) AS bitmap_uv
FROM {_visits_sql(sql.BEHAVIOR)}, (SELECT unnest([64, 65536, 536870912])::BIGINT AS bits)
GROUP BY window_end, bits"""


def traffic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report events, views, visitors and buyers per hour, day and week."""
    return traffic.summarize_traffic(_read_behavior(spark, data_dir))


TRAFFIC_SUMMARY_SQL = f"""
SELECT grain, date_trunc(grain, ts)::TIMESTAMP AS period_start, count(*) AS events,
       count(*) FILTER (behavior = 'pv') AS views,
       count(DISTINCT user_id) FILTER (behavior = 'pv') AS visitors,
       count(DISTINCT user_id) FILTER (behavior = 'buy') AS buyers
FROM {sql.BEHAVIOR}, (SELECT unnest(['hour', 'day', 'week']) AS grain)
WHERE ts IS NOT NULL GROUP BY ALL"""


def hourly_traffic_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load the hourly traffic table by event arrival date and return its rows."""
    table = HourlyTraffic(spark, create_work_folder(spark, "hourly-traffic").path)
    table.load_all(_read_behavior(spark, data_dir))
    return table.read()


HOURLY_TRAFFIC_SQL = f"""
SELECT window_end, count(*) AS events, count(DISTINCT user_id) FILTER (behavior = 'pv') AS visitors,
       max(arrived_at)::DATE AS last_load
FROM {sql.assign_windows(sql.BEHAVIOR, "1 hour")} GROUP BY ALL"""


def uv_sketch_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize a visitor sketch per category and day, then estimate daily and weekly reach."""
    sketches_df = materialize(
        audience.build_daily_sketches(_read_behavior(spark, data_dir))
    )
    return audience.estimate_weekly_reach(sketches_df)


def category_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the audience intersection and union sizes for each pair of categories."""
    return audience.estimate_category_overlap(_read_behavior(spark, data_dir))


def new_visitors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily visitors and estimate first-time visitors with a persisted Bloom filter."""
    return audience.new_visitors(
        _read_behavior(spark, data_dir), create_work_folder(spark, "seen").path
    )


def traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each category's hourly views on the latest day from the preceding days."""
    return forecast_views(_read_behavior(spark, data_dir))


def page_views_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream behaviour text files into hourly event counts."""
    return replay(spark, data_dir, jobs.page_views, TextFeed("behavior_lines")).read(
        "counts"
    )


HOURLY_EVENTS_FROM_LINES_SQL = f"""
SELECT * FROM {sql.count_by(sql.assign_windows(sql.BEHAVIOR_LINES, "1 hour"), "window_end")}"""


def unique_visitors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream behaviour text files into exact hourly unique visitor counts."""
    return replay(
        spark, data_dir, jobs.unique_visitors, TextFeed("behavior_lines")
    ).read("counts")


HOURLY_VISITORS_FROM_LINES_SQL = _count_distinct_sql(
    "user_id", _visits_sql(sql.BEHAVIOR_LINES)
)


def unique_visitors_bitmap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream behaviour text files into a keyed table of hourly bitmap visitor estimates."""
    return replay(
        spark, data_dir, jobs.bitmap_visitors, TextFeed("behavior_lines")
    ).read("counts")


BITMAP_VISITORS_FROM_LINES_SQL = _count_distinct_sql(
    _offset_sql(), _visits_sql(sql.BEHAVIOR_LINES)
)


def uv_hourly_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream typed behaviour events into hourly view counts and sketch-based visitor estimates."""
    return replay(
        spark, data_dir, jobs.approximate_visitors, Feed("behavior_log")
    ).read("counts")
