"""Small edge-case feeds: ties, nulls, duplicates, boundary values, out-of-order events and key skew.

All addresses, IDs and malformed lines are synthetic test data.
"""

import random
from datetime import timedelta

from tests.helpers import at

HOUR = 3600
USER_IDS = [7, 7, 7, 7, 8, 9, 149, -3, 2**53 + 1, 2**63 - 1, -(2**63), None]

MALFORMED_CSV_LINES = [
    "",
    ",,,,",
    "7",
    "7;8;9;pv;1709251200",
    " 7,8,9,1709251200,1709251200",
    "7.0,8,9,1709251200,1709251200",
    '"7",8,9,1709251200,1709251200',
    "٧,8,9,1709251200,1709251200",
    "+,8,9,1709251200,1709251200",
    "9223372036854775808,8,9,1709251200,1709251200",
    "7,8,9,1709251200000,1709251200000",
    "7,8,9,-1,-1",
    "7,8,9,1709251200\r,1709251200\r",
    "7,8,9,1709251200 ,1709251200 ",
    "x" * 20_000,
]
EDGE_CASE_CSV_LINES = [
    "+7,008,2147483648,1709251200,+1709251200,extra,",
    "-0,8,-2147483648,01709251200,01709251200",
]
EDGE_CASE_ACCESS_LOG_LINES = [
    "",
    "192.0.2.1 - - 01/03/2024:00:00:07 +0000 GET",
    "192.0.2.1 - - 01/03/2024:00:00:07 +0000 GET ",
    "192.0.2.1  - - 01/03/2024:00:00:07 +0000 GET /",
    "192.0.2.1 -  01/03/2024:00:00:07  GET /empty-tokens-that-are-not-read",
    "192.0.2.1 - - 01/03/2024:00:00:07 +0800 GET /a\tb HTTP/1.1 200",
    *(
        f"192.0.2.1 - - {time} +0000 GET /"
        for time in (
            "30/02/2024:00:00:07",
            "29/02/2023:00:00:07",
            "01/03/2024:24:00:00",
            "01/03/2024:00:00:60",
            "1/3/2024:00:00:07",
            "01/Mar/2024:00:00:07",
            "[01/03/2024:00:00:07]",
        )
    ),
]


def build(seed):
    """Return the generated rows for every feed, keyed by feed name."""
    rng = random.Random(seed)
    feeds = {
        "behavior_log": _assign_arrival_order(
            rng, _generate_behavior_events(rng), stamped=True
        ),
        "page_hits": _assign_arrival_order(rng, _generate_access_log_events(rng)),
        "ad_click_log": _assign_arrival_order(rng, _generate_ad_clicks(rng)),
        "market_events": _assign_arrival_order(
            rng, _generate_marketing_events(rng), stamped=True
        ),
        "login_log": _assign_arrival_order(rng, _generate_logins(rng)),
        "order_log": _assign_arrival_order(rng, _generate_orders(rng)),
    }
    feeds["receipt_log"] = _assign_arrival_order(
        rng, _generate_receipts(rng, feeds["order_log"])
    )
    feeds["behavior_lines"] = _build_csv_lines(
        rng, [row[:-1] for row in feeds["behavior_log"]]
    )
    for name in ("ad_click", "login", "order"):
        feeds[f"{name}_lines"] = _build_csv_lines(rng, feeds[f"{name}_log"])
    access_lines = [
        f"{ip or ''} {user or ''} - {ts:%d/%m/%Y:%H:%M:%S} +0000 {method} {url or ''}"
        for _, ip, user, method, url, ts in feeds["page_hits"]
        if ts
    ]
    feeds["access_lines"] = _interleave_lines(
        rng, access_lines, EDGE_CASE_ACCESS_LOG_LINES
    )
    feeds["page_hits"] = [(*row[:3], row[5], *row[3:5]) for row in feeds["page_hits"]]
    feeds["behavior_lines"].append((10**6, None))
    feeds["behavior_log"] += rng.choices(feeds["behavior_log"], k=60)
    for rows in feeds.values():
        rng.shuffle(rows)
    return feeds


def _assign_arrival_order(rng, events, stamped=False):
    """Assign sequence numbers that simulate out-of-order arrival.

    The last field of each event must be its event time in seconds.
    """
    events = events + rng.choices(events, k=len(events) // 20)
    lags = rng.choices([0, 2, 600, 7 * HOUR], [85, 8, 6, 1], k=len(events))
    arrivals = sorted((e[-1] + lag, rng.random(), e) for e, lag in zip(events, lags))
    rows, seq = [], -(2**43)
    for arrival_time, _, (*fields, event_time) in arrivals:
        seq += rng.choice([1, 1, 1, 50_000, 2**21, 2**37])
        ts = None if rng.random() < 0.01 else at(event_time)
        rows.append((seq, *fields, ts, *([at(arrival_time)] if stamped else [])))
    return rows


def _pick_boundary_time(rng, step, num_steps):
    """Return a random time at or near a multiple of `step` seconds."""
    return rng.randrange(num_steps) * step + rng.choice(
        [0, 0, 0, 0, -1, 1, -1e-6, 1e-6, 3]
    )


def _generate_behavior_events(rng):
    behaviors = ["pv"] * 8 + ["buy", "buy", "cart", "fav", "PV", "pv ", "", "a,b", None]
    items = [70, 70, 70, 70, 1, 2, 3, 4, 5, 6, 10, -1, 2**62, None]
    events = []
    for _ in range(1200):
        day = rng.choice([0, 0, 1, 2, 3, 9])
        user = rng.choice(USER_IDS + [100 + 10 * day + n for n in range(-8, 8)])
        item = rng.choice(items)
        category = rng.choice([(item or 0) % 3] * 6 + [-5, None])
        event_time = (
            day * 24 * HOUR
            + _pick_boundary_time(rng, 300, 60)
            + rng.choice([0, 13 * HOUR])
        )
        events.append((user, item, category, rng.choice(behaviors), event_time))
    return events


def _generate_access_log_events(rng):
    urls = [
        "/",
        "/",
        "/",
        "/a",
        "/A",
        "/a/",
        "/b?x=1,2",
        "/é",
        "/￮",
        "/😀",
        "/%s",
        None,
    ]
    ips = ["192.0.2.1", "192.0.2.1", "192.0.2.2", "2001:db8::1", None]
    events = [
        (
            rng.choice(ips),
            rng.choice(["-", "u1", "u1", None]),
            rng.choice(["GET", "post"]),
            rng.choice(urls),
            _pick_boundary_time(rng, 10, 4)
            + 1800 * rng.choice([0, 1, 2, 4, 5, 47, 48]),
        )
        for _ in range(350)
    ]
    click_path = ["/a", "/deep/1", "/deep/2", "/deep/3", "/dead-end"]
    events += [
        ("192.0.2.3", "-", "GET", url, 1800 * n) for n, url in enumerate(click_path)
    ]
    events += [
        ("192.0.2.4", "-", "GET", url, 1801 * n)
        for n, url in enumerate(["/", "/alone"])
    ]
    return events


def _generate_ad_clicks(rng):
    provinces = ["north", "north", "North", "süd west", "", None]
    events = [
        (
            rng.choice(USER_IDS),
            rng.choice([*range(7), None]),
            _pick_boundary_time(rng, 300, 400),
        )
        for _ in range(250)
    ]
    for user, ad, start, num_clicks in [
        (7, 1, 16 * HOUR - 50, 330),
        (8, 1, 600, 97),
        (9, 2, 900, 104),
    ]:
        events += [(user, ad, start + n // 3) for n in range(num_clicks)]
    return [
        (user, ad, rng.choice(provinces), "town", event_time)
        for user, ad, event_time in events
    ]


def _generate_marketing_events(rng):
    behaviors = (
        ["view"] * 4
        + ["download"] * 2
        + ["install", "uninstall", "UNINSTALL", "", None]
    )
    channels = ["store", "store", "store", "Store", "start", "installed", "", None]
    users = ["0"] * 20 + [f"device-{n}" for n in range(50)] + [None]
    return [
        (
            rng.choice(users),
            rng.choice(behaviors),
            rng.choice(channels),
            _pick_boundary_time(rng, HOUR, 50),
        )
        for _ in range(600)
    ]


def _generate_logins(rng):
    flags = ["fail"] * 7 + ["success", "success", "locked", "FAIL", "", None]
    ips = ["192.0.2.1", "192.0.2.1", "192.0.2.2", None]
    events = [
        (
            rng.choice(USER_IDS),
            rng.choice(ips),
            rng.choice(flags),
            _pick_boundary_time(rng, 1, 10)
            + rng.choice([55, 16 * HOUR - 5, 20 * HOUR, 40 * HOUR]),
        )
        for _ in range(500)
    ]
    events += [(1001, "192.0.2.9", "fail", 17 * HOUR + 0.9 * n) for n in range(700)]
    user_ip_chain = [
        (2000 + n + offset, f"198.51.100.{n}") for n in range(12) for offset in (0, 1)
    ]
    return events + [(user, ip, "fail", 100 * user) for user, ip in user_ip_chain]


def _generate_orders(rng):
    events = []
    for _ in range(700):
        order_id = rng.choice([500] * 40 + list(range(90)) + [None])
        event_type = rng.choice(
            ["create"] * 5 + ["pay"] * (1 if order_id == 500 else 4) + ["PAY", None]
        )
        step, num_steps, start = (
            (300, 250, 0) if order_id == 500 else (450, 5, 1800 * (order_id or 0))
        )
        event_time = start + _pick_boundary_time(rng, step, num_steps)
        tx_id = (
            rng.choice([f"t{order_id}"] * 6 + ["shared", "", None])
            if event_type == "pay"
            else None
        )
        events.append((order_id, event_type, tx_id, event_time))
    return events


def _generate_receipts(rng, orders):
    events = []
    for _, _, event_type, tx_id, ts in orders:
        if event_type == "pay" and ts and rng.random() < 0.6:
            offset = rng.choice([0, 5, -5, 900, -900, 900.000001, -901, 3 * HOUR])
            receipt_tx_id = rng.choice([tx_id] * 8 + [f"{tx_id} ", ""])
            events.append(
                (
                    receipt_tx_id,
                    rng.choice(["card", None]),
                    (ts - at(0)).total_seconds() + offset,
                )
            )
    return events


def _build_csv_lines(rng, rows):
    def format_field(value):
        return "" if value is None else str(value)

    epoch = at(0) - timedelta(seconds=at(0).timestamp())
    lines = [
        ",".join(
            map(format_field, (*fields, ts and (ts - epoch) // timedelta(seconds=1)))
        )
        for _, *fields, ts in rows
    ]
    return _interleave_lines(rng, EDGE_CASE_CSV_LINES + lines, MALFORMED_CSV_LINES)


def _interleave_lines(rng, lines, extra_lines):
    for extra_line in extra_lines:
        lines.insert(rng.randrange(len(lines)), extra_line)
    return list(enumerate(lines))
