"""Feed ingestion, publishing and data quality queries."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.analyses import feeds
from footfall.analyses.ads import CLICK_DELAY
from footfall.analyses.items import BEHAVIOR_DELAY
from footfall.analyses.logins import LOGIN_DELAY
from footfall.analyses.orders import ORDER_DELAY
from footfall.analyses.pages import ACCESS_DELAY
from footfall.functions.predicates import all_not_null
from footfall.jobs import feeds as jobs
from footfall.jobs.publishing import publish_files, publish_records
from footfall.plans import sql
from footfall.sources.formats import BEHAVIOR, LINE_FORMATS
from footfall.sources.tables import read_table, stream_table
from footfall.sources.text import write_text
from footfall.sources.topics import Topic
from footfall.storage import create_work_folder
from footfall.streaming.replay import Feed, OrderedTextFeed, replay

_WATERMARK_DELAYS = {
    "behavior_log": BEHAVIOR_DELAY,
    "page_hits": ACCESS_DELAY,
    "ad_click_log": CLICK_DELAY,
    "login_log": LOGIN_DELAY,
    "order_log": ORDER_DELAY,
}
_ORDERED_FEEDS = ("order_lines", "login_lines", "ad_click_lines")


def _ingest(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    work_dir = create_work_folder(spark, "ingest").path
    lines = stream_table(spark, data_dir, feed)
    job = jobs.ingest(
        lines,
        f"{work_dir}/output",
        f"{work_dir}/checkpoint",
        line_format=LINE_FORMATS[feed],
    )
    job.catch_up()
    return job.read("records")


def ingest_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest behavior lines into a typed table and quarantine malformed lines."""
    return _ingest(spark, data_dir, "behavior_lines")


def ingest_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest access log lines into a typed table and quarantine malformed lines."""
    return _ingest(spark, data_dir, "access_lines")


def ingest_ad_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest ad click lines into a typed table and quarantine malformed lines."""
    return _ingest(spark, data_dir, "ad_click_lines")


def ingest_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest login lines into a typed table and quarantine malformed lines."""
    return _ingest(spark, data_dir, "login_lines")


def ingest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest order lines into a typed table and quarantine malformed lines."""
    return _ingest(spark, data_dir, "order_lines")


PARSED_BEHAVIOR_SQL = f"SELECT * FROM {sql.BEHAVIOR_LINES}"
PARSED_ACCESS_LOG_SQL = f"SELECT * FROM {sql.ACCESS_LINES}"
PARSED_AD_CLICKS_SQL = f"SELECT * FROM {sql.CLICK_LINES}"
PARSED_LOGINS_SQL = f"SELECT * FROM {sql.LOGIN_LINES}"
PARSED_ORDERS_SQL = f"SELECT * FROM {sql.ORDER_LINES}"


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines in the five raw feeds that would fail a strict job, with the rejection reason."""
    return feeds.get_rejected_lines(
        {
            name: (read_table(spark, data_dir, name), line_format)
            for name, line_format in LINE_FORMATS.items()
        }
    )


def _rejects_sql(
    feed: str, parsed_relation: str, separator: str, min_fields: int, is_valid_sql: str
) -> str:
    return f"""
SELECT '{feed}' AS feed, seq, line,
       CASE WHEN ifnull(line, '') = '' THEN 'empty'
            WHEN len(f) < {min_fields} THEN 'short'
            WHEN NOT ({is_valid_sql}) THEN 'bad_field'
            ELSE 'bad_time' END AS reason
FROM (SELECT *, string_split(line, '{separator}') AS f FROM {feed})
ANTI JOIN {parsed_relation} USING (seq)"""


def _valid_integers_sql(*sql_types: str) -> str:
    return " AND ".join(
        f"regexp_full_match(f[{index}], '[+-]?[0-9]+') AND TRY_CAST(f[{index}] AS {sql_type}) IS NOT NULL"
        for index, sql_type in enumerate(sql_types, start=1)
    )


REJECTED_LINES_SQL = " UNION ALL ".join(
    _rejects_sql(*feed_spec)
    for feed_spec in (
        (
            "behavior_lines",
            sql.BEHAVIOR_LINES,
            ",",
            5,
            _valid_integers_sql("BIGINT", "BIGINT", "INT"),
        ),
        (
            "access_lines",
            sql.ACCESS_LINES,
            " ",
            7,
            "'' NOT IN (f[1], f[2], f[6], f[7])",
        ),
        (
            "ad_click_lines",
            sql.CLICK_LINES,
            ",",
            5,
            _valid_integers_sql("BIGINT", "BIGINT"),
        ),
        ("login_lines", sql.LOGIN_LINES, ",", 4, _valid_integers_sql("BIGINT")),
        ("order_lines", sql.ORDER_LINES, ",", 4, _valid_integers_sql("BIGINT")),
    )
)


def publish_behavior_topic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish behavior text files to the `hotitems` topic and read all records back."""
    lines = read_table(spark, data_dir, "behavior_lines").where(all_not_null("line"))
    staging_dir = create_work_folder(spark, "lines")
    topic = Topic(create_work_folder(spark, "topics").path)
    try:
        write_text(lines, staging_dir.path)
        publish_files(spark, staging_dir.path, topic, line_end="\n")
    finally:
        staging_dir.remove()
    return topic.read(spark)


PUBLISHED_LINES_SQL = """
SELECT 'hotitems' AS topic, NULL::VARCHAR AS record_key, line AS value
FROM behavior_lines WHERE line IS NOT NULL"""


def topic_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish typed behavior records to a topic as lines, then read them back and parse them."""
    work_dir = create_work_folder(spark, "topics").path
    topic = Topic(work_dir)
    publish_records(
        read_table(spark, data_dir, "behavior_log"), topic, f"{work_dir}/rejects"
    )
    lines = topic.scan_lines(spark).select("seq", "line", F.col("line").alias("value"))
    return BEHAVIOR.records(lines, strict=True).drop("seq")


ROUND_TRIP_SQL = f"""
SELECT concat_ws(',', user_id, item_id, category_id, ifnull(behavior, ''), epoch_us(ts) // 1000000)
       AS value,
       user_id, item_id, category_id, nullif(behavior, '') AS behavior,
       date_trunc('second', ts) AS ts
FROM {sql.where(sql.BEHAVIOR, filled="user_id item_id category_id")}
WHERE epoch_us(ts) BETWEEN 0 AND 9999999999999999
  AND NOT regexp_matches(ifnull(behavior, ''), '[,\\r\\n]')"""


def text_feed_order_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream order, login and click lines from plain text files and assign each a `line_no`."""

    def number_feed_lines(feed: str) -> DataFrame:
        job = replay(
            spark, data_dir, jobs.number_lines, OrderedTextFeed(feed), widen_delay=False
        )
        return (
            job.read("lines")
            .select(F.lit(feed), "seq", "line")
            .toDF("feed", "line_no", "line")
        )

    return reduce(DataFrame.union, map(number_feed_lines, _ORDERED_FEEDS))


NUMBERED_LINES_SQL = " UNION ALL ".join(
    f"""
SELECT '{feed}' AS feed, row_number() OVER (ORDER BY seq) AS line_no, line
FROM {feed} WHERE NOT regexp_matches(line, '[\\r\\n\\x{{FEFF}}]')"""
    for feed in _ORDERED_FEEDS
)


def behavior_merge_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream behavior events into a table, deduplicating redelivered records."""
    job = replay(
        spark,
        data_dir,
        jobs.merge_once,
        Feed("behavior_log"),
        loads=3,
        widen_delay=False,
    )
    return job.read("records")


DISTINCT_BEHAVIOR_SQL = f"SELECT DISTINCT * FROM {sql.BEHAVIOR}"


def lateness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure event lateness per feed and day against the feed's default watermark delay."""
    tables = {
        name: (read_table(spark, data_dir, name), delay)
        for name, delay in _WATERMARK_DELAYS.items()
    }
    return feeds.summarize_lateness(tables, redelivering=["behavior_log"])


LATENESS_SQL = " UNION ALL ".join(
    f"""
SELECT '{feed}' AS feed, make_timestamp(t)::DATE AS event_date, {delay_s} AS delay_s,
       count(*) AS events, count(*) FILTER (lag > 0) AS out_of_order,
       count(*) FILTER (lag > {delay_s} * 1000000) AS beyond_delay, max(lag) // 1000000 AS max_lag_s
FROM (SELECT epoch_us(ts) AS t, max(t) OVER (ORDER BY seq) - t AS lag FROM {feed} WHERE ts NOT NULL)
GROUP BY event_date"""
    for feed, delay_s in (
        ("behavior_log", 3),
        ("page_hits", 60),
        ("ad_click_log", 3),
        ("login_log", 3),
        ("order_log", 0),
    )
)
