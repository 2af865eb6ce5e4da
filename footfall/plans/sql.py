"""Shared SQL fragments. Each fragment is a subquery, with timestamps in UTC."""


def _table(table_name: str, *extra_ts_cols: str) -> str:
    utc_exprs = ", ".join(
        f"make_timestamp(epoch_us({col})) AS {col}" for col in ("ts", *extra_ts_cols)
    )
    return f"(SELECT * REPLACE ({utc_exprs}) FROM {table_name})"


def _parse_csv_lines(table_name: str, fields: dict[str, str]) -> str:
    columns, predicates = [], []
    for position, (field, dtype) in enumerate(
        (fields | {"epoch_s": "BIGINT"}).items(), start=1
    ):
        if dtype == "VARCHAR":
            columns.append(f"nullif(f[{position}], '') AS {field}")
        else:
            columns.append(f"TRY_CAST(f[{position}] AS {dtype}) AS {field}")
            predicates += [
                f"regexp_full_match(f[{position}], '[+-]?[0-9]+')",
                f"{field} IS NOT NULL",
            ]
    return f"""(
  SELECT * EXCLUDE (epoch_s), make_timestamp(epoch_s * 1000000) AS ts
  FROM (
    SELECT seq, {", ".join(columns)}
    FROM (SELECT seq, string_split(line, ',') AS f FROM {table_name})
    WHERE {" AND ".join(predicates)} AND epoch_s BETWEEN 0 AND 9999999999))"""


def where(source: str, condition: str = "true", filled: str = "") -> str:
    """Filter by `condition`, requiring the space-separated columns in `filled` to be non-null."""
    predicates = [condition, *(f"{col} IS NOT NULL" for col in filled.split())]
    return f"(SELECT * FROM {source} WHERE {' AND '.join(predicates)})"


def assign_windows(source: str, slide: str, windows_per_row: int = 1) -> str:
    """Expand each row into one row per window that contains it, identified by `window_end`."""
    return f"""(
  SELECT e.*, time_bucket(INTERVAL '{slide}', ts) + step * INTERVAL '{slide}' AS window_end
  FROM {source} e, range(1, {windows_per_row + 1}) steps(step)
  WHERE ts IS NOT NULL)"""


def count_by(source: str, group_cols: str) -> str:
    """Count rows per group as `cnt`."""
    return f"(SELECT {group_cols}, count(*) AS cnt FROM {source} GROUP BY ALL)"


def top_five(
    source: str, group_cols: str, tiebreaker: str, order_by: str = "cnt"
) -> str:
    """Select the top five rows per group by descending `order_by`, adding a `rank` column."""
    return f"""(
  SELECT *, (row_number() OVER (PARTITION BY {group_cols} ORDER BY {order_by} DESC, {tiebreaker}))::INT AS rank
  FROM {source} QUALIFY rank <= 5)"""


def find_episodes(
    source: str, key: str, open_condition: str, close_condition: str, timeout: str
) -> str:
    """Scan each key's events in order to find episodes not closed within `timeout` of opening.

    The subquery returns one `(key, first_ts, last_ts, events)` row per episode.
    """
    still_open = f"w.opens AND e.ts <= w.opened + INTERVAL '{timeout}'"
    return f"""(
  WITH RECURSIVE ordered AS MATERIALIZED (
    SELECT {key}, ts, {open_condition} AS opens, row_number() OVER (PARTITION BY {key} ORDER BY ts, seq) AS n
    FROM {where(source, f"({open_condition} OR {close_condition})", f"{key} ts")}
  ), walk AS (
    SELECT {key}, n, ts, opens, if(opens, ts, NULL) AS opened, if(opens, n, NULL) AS episode
    FROM ordered WHERE n = 1
    UNION ALL
    SELECT e.{key}, e.n, e.ts, e.opens,
           if({still_open}, w.opened, if(e.opens, e.ts, NULL)),
           if({still_open}, w.episode, if(e.opens, e.n, NULL))
    FROM walk w JOIN ordered e ON e.{key} = w.{key} AND e.n = w.n + 1
  )
  SELECT {key}, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS events
  FROM walk WHERE episode IS NOT NULL GROUP BY {key}, episode HAVING bool_and(opens))"""


BEHAVIOR = _table("behavior_log", "arrived_at")
HITS = _table("page_hits")
CLICKS = _table("ad_click_log")
MARKETING = _table("market_events", "arrived_at")
LOGINS = _table("login_log")
ORDERS = _table("order_log")
RECEIPTS = _table("receipt_log")

BEHAVIOR_LINES = _parse_csv_lines(
    "behavior_lines",
    {
        "user_id": "BIGINT",
        "item_id": "BIGINT",
        "category_id": "INT",
        "behavior": "VARCHAR",
    },
)
CLICK_LINES = _parse_csv_lines(
    "ad_click_lines",
    {"user_id": "BIGINT", "ad_id": "BIGINT", "province": "VARCHAR", "city": "VARCHAR"},
)
LOGIN_LINES = _parse_csv_lines(
    "login_lines", {"user_id": "BIGINT", "ip": "VARCHAR", "flag": "VARCHAR"}
)
ORDER_LINES = _parse_csv_lines(
    "order_lines", {"order_id": "BIGINT", "event_type": "VARCHAR", "tx_id": "VARCHAR"}
)
ACCESS_LINES = """(
  SELECT seq, f[1] AS ip, f[2] AS user_id, try_strptime(f[4], '%d/%m/%Y:%H:%M:%S') AS ts,
         f[6] AS method, f[7] AS url
  FROM (SELECT seq, string_split(line, ' ') AS f FROM access_lines)
  WHERE '' NOT IN (f[1], f[2], f[6], f[7]) AND length(f[4]) = 19 AND year(ts) > 0
    AND strftime(ts, '%d/%m/%Y:%H:%M:%S') = f[4])"""
