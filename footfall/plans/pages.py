"""Page request and navigation queries. Windows are ten minutes long and slide every ten seconds."""

from pyspark.sql import DataFrame, SparkSession

from footfall.analyses import pages
from footfall.jobs import pages as jobs
from footfall.plans import sql
from footfall.sources.tables import read_table
from footfall.streaming.replay import Feed, TextFeed, replay


def _read_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "page_hits")


def _windowed_sql(source: str) -> str:
    return sql.assign_windows(sql.where(source, filled="url"), "10 seconds", 60)


def _ranking_sql(source: str) -> str:
    return sql.top_five(
        sql.count_by(_windowed_sql(source), "window_end, url"), "window_end", "url"
    )


def _listings_sql(source: str) -> str:
    return f"""
SELECT window_end, url, url || ':' || string_agg(
  '(' || concat_ws(',', ifnull(ip, 'null'), ifnull(user_id, 'null'),
                   floor(epoch_us(ts) / 1000)::BIGINT, ifnull(method, 'null'), url) || ')',
  ',' ORDER BY ts, seq) AS listing
FROM {_windowed_sql(source)} GROUP BY window_end, url"""


def page_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each URL's hits per window."""
    return pages.count_page_hits(_read_hits(spark, data_dir))


PAGE_HIT_COUNTS_SQL = (
    f"SELECT * FROM {sql.count_by(_windowed_sql(sql.HITS), 'window_end, url')}"
)


def hot_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the five most requested URLs per window, breaking ties by URL in code point order."""
    return pages.rank_top_pages(_read_hits(spark, data_dir))


HOT_PAGES_SQL = f"SELECT * FROM {_ranking_sql(sql.HITS)}"


def page_window_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate all stored requests into one string per URL and window."""
    return pages.build_window_listings(_read_hits(spark, data_dir))


PAGE_LISTINGS_SQL = _listings_sql(sql.HITS)


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visitor transitions from one URL to another within 30 minutes."""
    return pages.transitions(_read_hits(spark, data_dir)).toDF(
        "from_url", "to_url", "cnt", "share"
    )


PAGE_TRANSITIONS_SQL = f"""
WITH steps AS (
  SELECT url AS from_url, lead(url) OVER visitor AS to_url
  FROM {sql.where(sql.HITS, filled="ip url ts")}
  WINDOW visitor AS (PARTITION BY ip ORDER BY ts, seq)
  QUALIFY to_url <> from_url AND lead(ts) OVER visitor <= ts + INTERVAL 30 MINUTES
)
SELECT *, cnt / sum(cnt) OVER (PARTITION BY from_url) AS share
FROM {sql.count_by("steps", "from_url, to_url")}"""


def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score URLs by their visit probability in a random walk over observed page transitions."""
    return pages.importance(_read_hits(spark, data_dir))


def page_click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each URL's shortest-path distance from the home page over observed transitions."""
    return pages.click_depth(_read_hits(spark, data_dir))


def hot_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream access log files into a text leaderboard of URLs per window."""
    return replay(spark, data_dir, jobs.hot_pages, TextFeed("access_lines")).read(
        "leaderboards"
    )


PAGE_LEADERBOARDS_FROM_LINES_SQL = f"""
SELECT window_end, concat_ws(chr(10),
  '窗口结束时间:' || epoch_ms(window_end),
  string_agg(concat_ws(chr(9), 'NO:' || rank, 'URL:' || url, '热度:' || cnt), chr(10) ORDER BY rank),
  repeat('=', 35)) AS report
FROM {_ranking_sql(sql.ACCESS_LINES)} GROUP BY window_end"""


def page_window_events_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream access log lines into a listing of all requests per URL and window."""
    return replay(spark, data_dir, jobs.page_listings, Feed("access_lines")).read(
        "listings"
    )


PAGE_LISTINGS_FROM_LINES_SQL = _listings_sql(sql.ACCESS_LINES)


def stream_wall_clock_page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream stored hits into counts per URL and processing-time window."""
    job = replay(
        spark,
        data_dir,
        jobs.wall_clock_page_counts,
        Feed("page_hits"),
        widen_delay=False,
    )
    return job.read("counts")


def page_listings_wall_clock_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream access log lines into request listings per URL and processing-time window."""
    feed = Feed("access_lines")
    job = replay(
        spark, data_dir, jobs.page_listings, feed, widen_delay=False, wall_clock=True
    )
    return job.read("listings")
