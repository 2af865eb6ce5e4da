"""Item counts and top-N rankings in Spark SQL, over temp views that can be queried directly."""

from pyspark.sql import DataFrame

from footfall.analyses.items import SLIDING_HOUR, TOP_N, count_item_views
from footfall.functions.time import duration, micros
from footfall.operators.skew import estimate_tasks
from footfall.operators.windows import SlidingWindows

EVENTS_VIEW = "item_events"
VIEW_COUNTS_VIEW = "item_view_counts"

# Maximum number of salt buckets for the events of a single item and pane.
_NUM_SALTS = 64

# Count events per pane first, then repartition by item so that windows can be summed without
# shuffling one row per window. Both steps derive their partition count from their row count.
# Most panes hold few events, so map-side aggregation before the first shuffle would save little
# and would keep an in-memory counter for most rows of a file split.
_BATCH_COUNT_SQL = f"""
WITH dealt AS (
  SELECT /*+ REPARTITION({{pane_tasks}}, item_id, pane, salt) */
         item_id, unix_micros(ts) - pmod(unix_micros(ts), :slide) AS pane,
         spark_partition_id() % {_NUM_SALTS} AS salt
  FROM {EVENTS_VIEW}
  WHERE item_id IS NOT NULL AND ts IS NOT NULL
), panes AS (
  SELECT /*+ REPARTITION({{window_tasks}}, item_id) */ item_id, pane, count(*) AS cnt
  FROM dealt
  GROUP BY item_id, pane, salt
)
SELECT item_id, timestamp_micros(window_end) AS window_end, sum(cnt) AS cnt
FROM panes LATERAL VIEW explode(sequence(pane + :slide, pane + :size, bigint(:slide))) AS window_end
GROUP BY item_id, window_end
"""

_STREAM_COUNT_SQL = f"""
SELECT item_id, window.end AS window_end, count(*) AS cnt
FROM {EVENTS_VIEW}
GROUP BY item_id, window(ts, :size, :slide)
"""

_RANK_SQL = """
SELECT item_id, window_end, cnt, row_num
FROM (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY cnt DESC, item_id) AS row_num
  FROM {counts}
)
WHERE row_num <= :top
"""


def event_counts(
    events: DataFrame, windows: SlidingWindows = SLIDING_HOUR
) -> DataFrame:
    """Register `events` as the temp view `item_events` and count events per item and window.

    Accepts a batch DataFrame or a watermarked stream and counts all behavior types. Returns
    `(item_id, window_end, cnt)`.
    """
    events.createOrReplaceTempView(EVENTS_VIEW)
    if events.isStreaming:
        query = _STREAM_COUNT_SQL
        convert_duration = duration
    else:
        row_count = events.count()
        query = _BATCH_COUNT_SQL.format(
            pane_tasks=estimate_tasks(events, row_count),
            window_tasks=estimate_tasks(
                events, row_count * (windows.size // windows.slide)
            ),
        )
        convert_duration = micros
    params = {
        "size": convert_duration(windows.size),
        "slide": convert_duration(windows.slide),
    }
    return events.sparkSession.sql(query, args=params)


def rank(counts: DataFrame, top: int = TOP_N) -> DataFrame:
    """Rank the top items per window by count, as `(item_id, window_end, cnt, row_num)`."""
    return counts.sparkSession.sql(_RANK_SQL, args={"top": top}, counts=counts)


def rank_views(
    behavior: DataFrame, windows: SlidingWindows = SLIDING_HOUR, top: int = TOP_N
) -> DataFrame:
    """Register sliding-window view counts as the temp view `item_view_counts` and rank items."""
    count_item_views(behavior, windows).createOrReplaceTempView(VIEW_COUNTS_VIEW)
    return behavior.sparkSession.sql(
        _RANK_SQL.format(counts=VIEW_COUNTS_VIEW), args={"top": top}
    )
