"""Item count and top-N ranking queries, over one-hour windows with a five-minute slide."""

from pyspark.sql import DataFrame, SparkSession

from footfall.analyses import item_sql, items
from footfall.jobs import items as jobs
from footfall.operators.changelogs import apply_changes
from footfall.plans import sql
from footfall.sources.tables import read_table
from footfall.streaming.replay import Feed, TextFeed, TopicFeed, replay


def _read_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "behavior_log")


def _counts_sql(
    relation: str, condition: str = "behavior = 'pv'", keys: str = "item_id"
) -> str:
    events = sql.where(relation, condition, keys.replace(",", ""))
    return sql.count_by(
        sql.assign_windows(events, "5 minutes", 12), f"window_end, {keys}"
    )


def _ranking_sql(relation: str, condition: str = "behavior = 'pv'") -> str:
    return sql.top_five(_counts_sql(relation, condition), "window_end", "item_id")


def _reports_sql(relation: str) -> str:
    return f"""
SELECT window_end, concat_ws(chr(10),
  '窗口结束时间:' || strftime(window_end, '%Y-%m-%d %H:%M:%S.0'),
  string_agg(concat_ws(chr(9), 'NO:' || rank, '商品ID:' || item_id, '商品热度:' || cnt),
             chr(10) ORDER BY rank),
  repeat('=', 35)) AS report
FROM {_ranking_sql(relation)} GROUP BY window_end"""


def item_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each item's views per window."""
    return items.count_item_views(_read_behavior(spark, data_dir))


ITEM_VIEW_COUNTS_SQL = f"SELECT * FROM {_counts_sql(sql.BEHAVIOR)}"


def hot_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the five most viewed items per window, breaking ties by ascending item ID."""
    return items.rank_top_items(_read_behavior(spark, data_dir))


HOT_ITEMS_SQL = f"SELECT * FROM {_ranking_sql(sql.BEHAVIOR)}"


def hot_items_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each window's top items as a text leaderboard."""
    return items.format_item_leaderboards(hot_items(spark, data_dir))


ITEM_LEADERBOARDS_SQL = _reports_sql(sql.BEHAVIOR)


def hot_items_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the view counts as the SQL view `item_view_counts` and rank them in SQL."""
    return item_sql.rank_views(_read_behavior(spark, data_dir))


RANKED_VIEW_COUNTS_SQL = (
    f"SELECT item_id, window_end, cnt, rank AS row_num FROM ({HOT_ITEMS_SQL})"
)


def item_window_counts_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register behavior events as the SQL view `item_events` and count them per item in SQL."""
    return item_sql.event_counts(_read_behavior(spark, data_dir))


ITEM_EVENT_COUNTS_SQL = (
    f"SELECT item_id, window_end, cnt FROM {_counts_sql(sql.BEHAVIOR, 'true')}"
)


def hot_items_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top five items per window by event count across all behavior types, in SQL."""
    return item_sql.rank(item_window_counts_sql(spark, data_dir)).drop("cnt")


BUSIEST_ITEMS_SQL = f"""
SELECT item_id, window_end, rank AS row_num FROM {_ranking_sql(sql.BEHAVIOR, "true")}"""


def hot_items_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the five most viewed items per category and window."""
    return items.rank_top_items_by_category(_read_behavior(spark, data_dir))


_CATEGORY_COUNTS = _counts_sql(sql.BEHAVIOR, keys="category_id, item_id")
HOT_ITEMS_BY_CATEGORY_SQL = f"""
SELECT window_end, category_id, rank, item_id, cnt
FROM {sql.top_five(_CATEGORY_COUNTS, "window_end, category_id", "item_id")}"""


def hot_items_without_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank top items, excluding views from users who exceeded the ad click cap that day."""
    views = items.filter_item_views(_read_behavior(spark, data_dir)).drop(
        "category_id", "arrived_at"
    )
    clicks = read_table(spark, data_dir, "ad_click_log")
    return items.rank_top_items(items.exclude_blacklisted_users(views, clicks))


_NON_FRAUD_BEHAVIOR = f"""(
  SELECT * FROM {sql.BEHAVIOR} b
  WHERE NOT EXISTS (
    SELECT 1 FROM {sql.CLICKS} c
    WHERE c.user_id = b.user_id AND c.ad_id IS NOT NULL
      AND (c.ts + INTERVAL 8 HOURS)::DATE = (b.ts + INTERVAL 8 HOURS)::DATE
    GROUP BY c.ad_id HAVING count(*) > 100))"""
HOT_ITEMS_WITHOUT_FRAUD_SQL = f"SELECT * FROM {_ranking_sql(_NON_FRAUD_BEHAVIOR)}"


def hot_item_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each item's streaks of consecutive top-five windows, with their start, end and best rank."""
    return items.find_top_item_streaks(hot_items(spark, data_dir))


HOT_ITEM_STREAKS_SQL = f"""
WITH listed AS (
  SELECT *, window_end - INTERVAL 5 MINUTES IS DISTINCT FROM
            lag(window_end) OVER (PARTITION BY item_id ORDER BY window_end) AS enters
  FROM ({HOT_ITEMS_SQL})
), streaks AS (
  SELECT *, sum(enters::INT) OVER (PARTITION BY item_id ORDER BY window_end) AS streak FROM listed
)
SELECT item_id, min(window_end) AS first_end, max(window_end) AS last_end, count(*) AS n_windows,
       min(rank) AS best_rank, max(cnt) AS peak_cnt
FROM streaks GROUP BY item_id, streak"""


def rising_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top five items per window by hour-over-hour increase in views."""
    return items.rank_trending_items(_read_behavior(spark, data_dir))


RISING_ITEMS_SQL = f"""
WITH counts AS ({ITEM_VIEW_COUNTS_SQL}), gains AS (
  SELECT a.*, coalesce(b.cnt, 0) AS prev_cnt, a.cnt - prev_cnt AS gain
  FROM counts a LEFT JOIN counts b
    ON a.item_id = b.item_id AND a.window_end = b.window_end + INTERVAL 1 HOUR
  WHERE gain > 0
)
SELECT window_end, rank, item_id, cnt, prev_cnt, gain
FROM {sql.top_five("gains", "window_end", "item_id", "gain")}"""


def hot_items_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a changelog of each window's top five items across all behavior types, by arrival hour."""
    return items.build_ranking_changelog(_read_behavior(spark, data_dir))


HOT_LIST_CHANGES_SQL = f"""
WITH events AS (
  SELECT window_end, item_id, date_trunc('hour', arrived_at) + INTERVAL 1 HOUR AS arrival
  FROM {sql.assign_windows(sql.where(sql.BEHAVIOR, filled="item_id"), "5 minutes", 12)}
), batches AS (
  SELECT window_end, arrival AS batch_end,
         lead(arrival) OVER (PARTITION BY window_end ORDER BY arrival) AS next_end
  FROM (SELECT DISTINCT window_end, arrival FROM events)
), counts AS (
  SELECT window_end, batch_end, next_end, item_id, count(*) AS cnt
  FROM batches JOIN events USING (window_end) WHERE arrival <= batch_end GROUP BY ALL
), ranked AS {sql.top_five("counts", "window_end, batch_end", "item_id")},
new AS (SELECT batch_end, window_end, rank, item_id FROM ranked),
old AS (SELECT next_end AS batch_end, window_end, rank, item_id FROM ranked WHERE next_end NOT NULL)
SELECT batch_end, true AS is_add, window_end, rank AS row_num, item_id
FROM (FROM new EXCEPT FROM old)
UNION ALL
SELECT batch_end, false, window_end, rank, item_id FROM (FROM old EXCEPT FROM new)"""


def item_counts_on_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the views that a three-second watermark would keep and drop, per item and window."""
    return items.count_on_time_views(_read_behavior(spark, data_dir))


_WATERMARKED_VIEWS = f"""(
  SELECT *, max(ts) OVER (ORDER BY seq GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            - INTERVAL 3 SECONDS AS watermark
  FROM {sql.BEHAVIOR} QUALIFY behavior = 'pv' AND item_id IS NOT NULL)"""
ITEM_COUNTS_ON_TIME_SQL = f"""
SELECT window_end, item_id,
       count(*) FILTER (watermark IS NULL OR window_end > watermark) AS cnt,
       count(*) FILTER (window_end <= watermark) AS dropped
FROM {sql.assign_windows(_WATERMARKED_VIEWS, "5 minutes", 12)} GROUP BY ALL"""


def category_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute event, view and user counts and first and last timestamps per category and window."""
    return items.compute_category_stats(_read_behavior(spark, data_dir))


CATEGORY_WINDOW_STATS_SQL = f"""
SELECT window_end, category_id, count(*) AS events, count(*) FILTER (behavior = 'pv') AS views,
       count(DISTINCT user_id) AS users, min(ts) AS first_ts, max(ts) AS last_ts
FROM {sql.assign_windows(sql.where(sql.BEHAVIOR, filled="category_id"), "5 minutes", 12)} GROUP BY ALL"""


def heavy_hitter_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the items with at least 0.1% of all views, using bounded memory."""
    return items.find_heavy_hitters(_read_behavior(spark, data_dir))


HEAVY_HITTER_ITEMS_SQL = f"""
SELECT item_id, cnt AS views, (sum(cnt) OVER ())::BIGINT AS total_views
FROM {sql.count_by(sql.where(sql.BEHAVIOR, "behavior = 'pv'", "item_id"), "item_id")}
QUALIFY cnt * 1000 >= total_views"""


def item_view_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream behavior text files and count each item's views per window."""
    return replay(
        spark, data_dir, jobs.item_view_counts, TextFeed("behavior_lines")
    ).read("counts")


ITEM_VIEW_COUNTS_FROM_LINES_SQL = f"SELECT * FROM {_counts_sql(sql.BEHAVIOR_LINES)}"


def stream_item_counts_watermarked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream typed behavior events with a three-second watermark; closed windows exclude late views."""
    feed = Feed("behavior_log")
    job = replay(
        spark, data_dir, jobs.item_view_counts, feed, loads=4, widen_delay=False
    )
    return job.read("counts")


def hot_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream behavior text files and write a text leaderboard per window."""
    return replay(spark, data_dir, jobs.hot_items, TextFeed("behavior_lines")).read(
        "leaderboards"
    )


ITEM_LEADERBOARDS_FROM_LINES_SQL = _reports_sql(sql.BEHAVIOR_LINES)


def hot_items_topic_resume_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank top items from a topic, stopping with windows open and resuming from the checkpoint."""
    job = replay(spark, data_dir, jobs.hot_items_traced, TopicFeed("behavior_lines"))
    return job.read("ranking")


HOT_ITEMS_FROM_LINES_SQL = f"""
SELECT window_end, rank, item_id, cnt FROM {_ranking_sql(sql.BEHAVIOR_LINES)}"""


def hot_items_sql_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank items from a topic across all behavior types in SQL, then apply the resulting changelog."""
    job = replay(spark, data_dir, jobs.hot_items_sql, TopicFeed("behavior_lines"))
    return apply_changes(job.read("changes"))


BUSIEST_ITEMS_FROM_LINES_SQL = f"""
SELECT item_id, window_end, rank AS row_num FROM {_ranking_sql(sql.BEHAVIOR_LINES, "true")}"""
