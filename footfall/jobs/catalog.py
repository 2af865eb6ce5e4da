"""Registry of streaming jobs and their input feeds, keyed by job name."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, update_wrapper

from footfall.jobs import ads, feeds, items, logins, marketing, orders, pages, traffic
from footfall.sources.formats import LINE_FORMATS
from footfall.streaming.job import Job


@dataclass(frozen=True)
class JobEntry:
    """A job's builder function and, for each input, the stored feed that defines its schema.

    If `takes_lines` is set, the job accepts raw lines as well as typed records.
    """

    build: Callable[..., Job]
    feeds: tuple[str, ...]
    takes_lines: bool = True


def _make_ingest_entry(feed: str) -> JobEntry:
    build = partial(feeds.ingest, line_format=LINE_FORMATS[feed])
    return JobEntry(update_wrapper(build, feeds.ingest), (feed,))


JOBS = {
    "ingest-behavior": _make_ingest_entry("behavior_lines"),
    "ingest-access-log": _make_ingest_entry("access_lines"),
    "ingest-ad-clicks": _make_ingest_entry("ad_click_lines"),
    "ingest-logins": _make_ingest_entry("login_lines"),
    "ingest-orders": _make_ingest_entry("order_lines"),
    "number-lines": JobEntry(feeds.number_lines, ("behavior_lines",)),
    "merge-behavior": JobEntry(feeds.merge_once, ("behavior_log",), takes_lines=False),
    "item-view-counts": JobEntry(items.item_view_counts, ("behavior_log",)),
    "hot-items": JobEntry(items.hot_items, ("behavior_log",)),
    "hot-items-traced": JobEntry(items.hot_items_traced, ("behavior_log",)),
    "hot-items-sql": JobEntry(items.hot_items_sql, ("behavior_log",)),
    "page-views": JobEntry(traffic.page_views, ("behavior_log",)),
    "unique-visitors": JobEntry(traffic.unique_visitors, ("behavior_log",)),
    "bitmap-visitors": JobEntry(traffic.bitmap_visitors, ("behavior_log",)),
    "approximate-visitors": JobEntry(traffic.approximate_visitors, ("behavior_log",)),
    "user-sessions": JobEntry(traffic.user_sessions, ("behavior_log",)),
    "hot-pages": JobEntry(pages.hot_pages, ("page_hits",)),
    "page-listings": JobEntry(pages.page_listings, ("page_hits",)),
    "wall-clock-page-counts": JobEntry(pages.wall_clock_page_counts, ("page_hits",)),
    "province-clicks": JobEntry(ads.province_clicks, ("ad_click_log",)),
    "click-verdicts": JobEntry(ads.click_verdicts, ("ad_click_log",)),
    "channel-counts": JobEntry(
        marketing.channel_counts, ("market_events",), takes_lines=False
    ),
    "channel-running-counts": JobEntry(
        marketing.channel_running_counts, ("market_events",), takes_lines=False
    ),
    "login-failure-runs": JobEntry(logins.login_failure_runs, ("login_log",)),
    "login-failure-bursts": JobEntry(logins.login_failure_bursts, ("login_log",)),
    "overdue-orders": JobEntry(orders.overdue_orders, ("order_log",)),
    "order-payments": JobEntry(orders.order_payments, ("order_log",)),
    "unpaired-orders": JobEntry(orders.unpaired_orders, ("order_log",)),
    "order-status": JobEntry(orders.order_status, ("order_log",)),
    "reconcile-payments": JobEntry(
        orders.reconcile_payments, ("order_log", "receipt_log")
    ),
}
