"""App marketing queries by channel. Days are in UTC, and event counts exclude uninstalls."""

from pyspark.sql import DataFrame, SparkSession

from footfall.analyses import marketing
from footfall.jobs import marketing as jobs
from footfall.models.attribution import removal_effects
from footfall.plans import sql
from footfall.sources.tables import read_table
from footfall.streaming.replay import Feed, replay


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "market_events")


def _daily_windows_sql(time_col: str) -> str:
    return f"""(
  SELECT *, {time_col}::DATE::TIMESTAMP AS window_start, window_start + INTERVAL 1 DAY AS window_end
  FROM {sql.where(sql.MARKETING, "behavior <> 'uninstall'", f"channel {time_col}")})"""


_GROUP_COLUMNS = "window_start, window_end, behavior, channel"


def channel_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per day, behavior and channel."""
    return marketing.count_by_channel(_read_events(spark, data_dir))


def stream_channel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream events and update a table of daily channel counts after each micro-batch."""
    job = replay(
        spark, data_dir, jobs.channel_counts, Feed("market_events"), widen_delay=False
    )
    return job.read("totals")


CHANNEL_COUNTS_SQL = (
    f"SELECT * FROM {sql.count_by(_daily_windows_sql('ts'), _GROUP_COLUMNS)}"
)


def channel_arrival_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by arrival date and report how many have a different event date."""
    return marketing.count_by_arrival_time(_read_events(spark, data_dir))


ARRIVAL_COUNTS_SQL = f"""
SELECT {_GROUP_COLUMNS}, count(*) AS cnt, count(*) FILTER (ts::DATE <> arrived_at::DATE) AS other_day
FROM {_daily_windows_sql("arrived_at")} GROUP BY ALL"""


def channel_running_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event with its running count per day, behavior and channel."""
    return marketing.compute_running_counts(_read_events(spark, data_dir))


EVENT_POSITIONS_SQL = f"""
SELECT seq, ts, window_end, behavior, channel,
       row_number() OVER (PARTITION BY {_GROUP_COLUMNS} ORDER BY ts, seq) AS cnt
FROM {_daily_windows_sql("ts")}"""


def channel_running_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream events and write each event's running count per day, behavior and channel."""
    feed = Feed("market_events")
    job = replay(spark, data_dir, jobs.channel_running_counts, feed, widen_delay=False)
    return job.read("counts")


RUNNING_COUNTS_SQL = f"""
SELECT {_GROUP_COLUMNS}, row_number() OVER (PARTITION BY {_GROUP_COLUMNS}) AS cnt FROM {_daily_windows_sql("ts")}"""


def channel_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users per channel at each funnel step: view, download, install and uninstall."""
    return marketing.compute_install_funnel(_read_events(spark, data_dir))


CHANNEL_FUNNEL_SQL = f"""
WITH journeys AS (
  SELECT channel, string_agg('<' || behavior || '>', '' ORDER BY ts, seq) AS steps
  FROM {sql.where(sql.MARKETING, filled="user_id channel ts")} GROUP BY channel, user_id
)
SELECT channel, count(*) AS viewed,
       count(*) FILTER (steps LIKE '%<view>%<download>%') AS downloaded,
       count(*) FILTER (steps LIKE '%<view>%<download>%<install>%') AS installed,
       count(*) FILTER (steps LIKE '%<view>%<download>%<install>%<uninstall>%') AS uninstalled
FROM journeys WHERE contains(steps, '<view>') GROUP BY channel"""


def channel_removal_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute installs by removal effect: the drop in install probability without each channel."""
    return removal_effects(_read_events(spark, data_dir))
