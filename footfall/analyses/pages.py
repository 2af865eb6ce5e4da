"""Web request analyses: top URLs and navigation between pages. URLs are matched exactly."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.predicates import all_not_null
from footfall.functions.time import MINUTE, SECOND, elapsed_micros, micros
from footfall.operators.graphs import breadth_first, page_rank
from footfall.operators.joins import Lookup
from footfall.operators.ranking import (
    LeaderboardLabels,
    format_leaderboards,
    top_per_window,
)
from footfall.operators.running import with_previous
from footfall.operators.windows import (
    ALL_TIME,
    SlidingWindows,
    find_hot_keys,
    interval_counts,
    explode_windows,
    collect_window_values,
    pane_counts,
    sliding_counts,
)
from footfall.storage import frees_intermediates, materialize

SLIDING_TEN_MINUTES = SlidingWindows(10 * MINUTE, 10 * SECOND)
TOP_N = 5
ACCESS_DELAY = MINUTE
MAX_NAVIGATION_GAP = 30 * MINUTE

# Page leaderboard labels: window end time, URL and popularity.
PAGE_LABELS = LeaderboardLabels("窗口结束时间", "URL", "热度")
# Format of a request in a listing: IP, user ID, epoch milliseconds, method and URL.
_REQUEST_TEMPLATE = "(%s,%s,%s,%s,%s)"
# When balancing listings across tasks, a request counts as one extra row per this many bytes.
_ROW_BYTES = 64


def count_page_hits(
    hits: DataFrame, windows: SlidingWindows = SLIDING_TEN_MINUTES
) -> DataFrame:
    """Count hits per URL and window, as `(window_end, url, cnt)`."""
    return sliding_counts(hits.where(all_not_null("url", "ts")), ["url"], windows)


def rank_top_pages(
    hits: DataFrame, windows: SlidingWindows = SLIDING_TEN_MINUTES, top_n: int = TOP_N
) -> DataFrame:
    """Rank the most requested URLs per window, as `(window_end, url, cnt, rank)`."""
    panes = pane_counts(hits.where(all_not_null("url", "ts")), ["url"], windows)
    return top_per_window(
        interval_counts(panes, ["url"], windows), "url", windows, top_n
    )


def format_page_leaderboards(
    ranking: DataFrame, labels: LeaderboardLabels = PAGE_LABELS
) -> DataFrame:
    """Format each window's ranking as text, with its end in epoch milliseconds as the header."""
    return format_leaderboards(ranking, "url", labels, F.unix_millis("window_end"))


def build_listing_intervals(
    hits: DataFrame,
    windows: SlidingWindows = SLIDING_TEN_MINUTES,
    end_range: tuple[int, int] = ALL_TIME,
    display_time_col: str = "ts",
) -> DataFrame:
    """Return `(url, since, until, listing)` for each interval of windows with the same requests.

    Only windows whose end is in `end_range` (lower bound exclusive, upper inclusive) are built.
    Requests are sorted and formatted once per pane rather than once per window.
    """
    interval = windows.stretch()
    in_range = (interval["until"] > end_range[0]) & (interval["since"] <= end_range[1])
    hits = hits.where(all_not_null("url", "ts") & in_range)
    request = F.format_string(
        _REQUEST_TEMPLATE,
        "ip",
        "user_id",
        F.unix_millis(display_time_col),
        "method",
        "url",
    )
    sorted_requests = F.sort_array(
        F.collect_list(F.struct("ts", "seq", request.alias("text")))
    )
    panes = hits.groupBy("url", windows.pane())
    pane_requests = panes.agg(
        F.array_join(sorted_requests["text"], ",").alias("requests")
    )
    request_bytes = F.octet_length(F.concat_ws(",", "ip", "user_id", "method", "url"))
    hot_keys = find_hot_keys(
        hits, ["url"], windows, 1 + F.floor(request_bytes / _ROW_BYTES)
    )
    collected = collect_window_values(
        pane_requests, ["url"], windows, "requests", hot_keys, end_range
    )
    listing = F.concat("url", F.lit(":"), F.array_join("requests", ",")).alias(
        "listing"
    )
    return collected.select("url", "since", "until", listing)


def build_window_listings(
    hits: DataFrame, windows: SlidingWindows = SLIDING_TEN_MINUTES
) -> DataFrame:
    """Return `(window_end, url, listing)`: the URL, a colon and all its requests in time order.

    A listing is a single value and is never truncated. Spark limits a value to 2 GB, about 30
    million requests; use a shorter window if a URL exceeds that.
    """
    return explode_windows(build_listing_intervals(hits, windows), windows)


def count_page_transitions(
    hits: DataFrame, max_gap: timedelta = MAX_NAVIGATION_GAP
) -> DataFrame:
    """Count URL changes between consecutive hits from the same IP, as `(source, target, cnt)`."""
    valid_hits = hits.where(all_not_null("ip", "url", "ts")).select(
        "ip", "url", "ts", "seq"
    )
    is_transition = (F.col("before.url") != F.col("url")) & (
        elapsed_micros("before.ts", "ts") <= micros(max_gap)
    )
    return (
        with_previous(valid_hits, ["ip"], "before", ["url"])
        .where(is_transition)
        .groupBy(F.col("before.url").alias("source"), F.col("url").alias("target"))
        .agg(F.count("*").alias("cnt"))
    )


def transitions(hits: DataFrame) -> DataFrame:
    """Return page transition counts with their `share` of all transitions from the same source."""
    counts = materialize(count_page_transitions(hits))
    source_totals = Lookup.of(
        counts.groupBy("source").agg(F.sum("cnt").alias("leaving"))
    )
    share = (F.col("cnt") / F.col("leaving")).alias("share")
    return source_totals.join_to(counts, ["source"]).select(
        "source", "target", "cnt", share
    )


@frees_intermediates
def importance(hits: DataFrame, damping: float = 0.85) -> DataFrame:
    """Score URLs by PageRank over the page transition graph, as `(url, score)`."""
    return page_rank(transitions(hits), damping).withColumnRenamed("node", "url")


@frees_intermediates
def click_depth(hits: DataFrame, home: str = "/") -> DataFrame:
    """Return each URL's shortest distance from `home` and its predecessor; nulls if unreachable."""
    urls = (
        hits.where(all_not_null("ip", "url", "ts"))
        .select(F.col("url").alias("node"))
        .distinct()
    )
    edges = count_page_transitions(hits).select("source", "target")
    reachable = breadth_first(edges, urls.where(F.col("node") == home))
    return urls.join(reachable, "node", "left").toDF("url", "depth", "via_url")
