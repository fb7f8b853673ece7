"""Small input tables consisting mostly of edge cases. All data, including the malformed text, is synthetic."""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from math import inf, nan

from tests.support import at

NOW = 1_781_438_400
DAY = date(2024, 1, 11)
NOON = datetime(2024, 1, 11, 12)

VALID_RAW_TABLES = {
    "raw_users": [
        (1, DAY, "SE", "free"),
        (2, DAY, "US", "pro"),
        (3, DAY, "JP", "enterprise"),
    ],
    "raw_events": [
        (1, 1, "signup", NOON, "a"),
        (2, 1, "click", NOON, "a"),
        (3, 2, "purchase", NOON, "b"),
    ],
    "raw_orders": [
        (1, 1, Decimal("10.25"), NOON, "completed"),
        (2, 2, Decimal("20.25"), NOON, "completed"),
        (3, 2, Decimal("5.00"), NOON, "refunded"),
    ],
}

MALFORMED_MESSAGES = [
    None,
    b"",
    b"null",
    b"{}",
    b"[1]",
    b"7",
    b'{"event_type": "\xff", "event_ts": 1}',
    b'{"event_ts": 1',
]
EPOCH_TIMES = [NOW - 30, NOW - 60.0, -0.5, 0, 1e10, f" {NOW - 90}.25\t", "1.5e3"]
ISO_TIMES = [
    "2026-06-14T11:59:30Z",
    "2026-06-14T17:28:30.125+05:30",
    " 2026-03-08T02:30:00 ",
    "1969-12-31T23:59:59.5Z",
]
ISO_TIMES += [
    "2026-06-14T11:58Z",
    "20260614T115830,5Z",
    "2026-06-14 11:57:00+00:00",
    "2026-W24-7T11",
    "2026-165T11:30",
]
FAR_FUTURE_TIMES = [1.0001e10, NOW * 1000, "9999-01-01T00:00:00Z"]
INVALID_TIMES = [
    "12d",
    "NaN",
    "",
    None,
    True,
    {"seconds": 5},
    "2026-02-30T00:00:00Z",
    "2026-06-14",
]

VALID_LINES = {
    "raw_users": ["1,2024-01-01,SE,free", "002,2024-02-29, se ,Pro"],
    "raw_events": [
        "1,1,click,2024-03-10 02:30:00,s 1",
        "9223372036854775807,2,x,2024-01-01 23:59:59,s",
    ],
    "raw_orders": [
        "1,1,-5,2024-01-01 00:00:00,placed",
        "2,1,9999999999.99,2024-01-02 00:00:00, Completed",
    ],
}
INVALID_LINES = [
    ("raw_users", "3,2023-02-29,SE,free"),
    ("raw_users", "4,2024-1-01,SE,free"),
    ("raw_users", " 5,2024-01-01,SE,free"),
    ("raw_users", "6\n,2024-01-01,SE,free"),
    ("raw_users", None),
    ("Raw_Users", "7,2024-01-01,SE,free"),
    ("raw_events", "9223372036854775808,1,click,2024-01-01 00:00:00,s"),
    ("raw_events", "3,-1,click,2024-01-01 00:00:00,s"),
    ("raw_events", "4,1,click,2024-01-01 24:00:00,s"),
    ("raw_events", "5,1,click,2024-01-01T00:00:00,s"),
    ("raw_orders", "1,1,1.234,2024-01-01 00:00:00,placed"),
    ("raw_orders", "3,1,1.,2024-01-01 00:00:00,placed"),
    ("raw_orders", "4,1,12345678901,2024-01-01 00:00:00,placed"),
    ("raw_orders", "5,1,1,2024-01-01 00:00:00,"),
    ("raw_orders", "6,1,1,2024-01-01 00:00:00,a,b"),
    ("raw_orders", ""),
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    return {
        **_generate_warehouse_tables(rng),
        **_generate_landing_tables(),
        **_generate_stream_tables(rng),
        **_generate_metric_tables(rng),
        **_generate_quality_tables(rng),
    }


def _generate_warehouse_tables(rng: random.Random) -> dict[str, list[tuple]]:
    choice = rng.choice
    dates = [
        date(1969, 12, 31),
        *(
            date(2024, *month_day)
            for month_day in ((1, 11), (1, 17), (2, 29), (3, 1), (3, 10), (3, 31))
        ),
    ]
    times_of_day = [
        timedelta(0),
        timedelta(hours=2.5),
        timedelta(days=1, microseconds=-1),
    ]
    countries = ["SE", " se ", "\tSE", "\xa0SE", "", "  ", "ÖSTERREICH", "日本"]
    plans = ["free", " Pro ", "ENTERPRISE", "free", "pro", "trial", "pro\t"]
    event_types = ["page_view", "click", " Signup", "PURCHASE ", "scroll", ""]
    statuses = [
        "completed",
        "completed",
        " COMPLETED ",
        "completed\t",
        "placed",
        "refunded",
        "",
    ]
    amounts = [
        Decimal(text)
        for text in (
            "0.00",
            "-0.01",
            "-250.00",
            "19.99",
            "19.99",
            "20.00",
            "7.35",
            "999999999.99",
        )
    ]

    def random_timestamp() -> datetime:
        return datetime.fromisoformat(str(choice(dates[1:]))) + choice(times_of_day)

    def random_user_id() -> int:
        return choice([1, rng.randint(-1, 34), rng.randint(10, 34)])

    return {
        "raw_users": [
            (n, choice(dates), choice(countries), choice(plans))
            for n in [*range(30), 100, 101]
        ],
        "raw_events": [
            (
                2**62 + n,
                random_user_id(),
                choice(event_types),
                random_timestamp(),
                choice([" S1 ", "", "s" * 500]),
            )
            for n in range(150)
        ],
        "raw_orders": [
            (
                n - 5,
                random_user_id(),
                choice(amounts),
                random_timestamp(),
                choice(statuses),
            )
            for n in range(120)
        ],
    }


def _generate_landing_tables() -> dict[str, list[tuple]]:
    valid_lines = [
        (table, line) for table, lines in VALID_LINES.items() for line in lines
    ]
    duplicate_key_lines = [
        ("raw_orders", "02,1,3.5,2024-01-03 00:00:00,refunded"),
        valid_lines[0],
    ]
    deliveries = {
        1: valid_lines,
        2: valid_lines[1:],
        5: valid_lines + duplicate_key_lines,
        9: valid_lines[:3] + INVALID_LINES,
    }
    lines = [
        (delivery_id, *line)
        for delivery_id, delivery_lines in deliveries.items()
        for line in delivery_lines
    ]
    return {"landing_lines": [(n, *line) for n, line in enumerate(lines)]}


def _generate_stream_tables(rng: random.Random) -> dict[str, list[tuple]]:
    choice = rng.choice
    event_types = [
        "page_view",
        "page_view",
        "session_start",
        "add_to_cart",
        "purchase",
        "Purchase",
        "",
        None,
    ]
    session_ids = [
        "hot",
        "hot",
        "hot",
        "Hot",
        "",
        'é"\\\n',
        None,
        *(f"s{n}" for n in range(6)),
    ]
    events = []
    for _ in range(400):
        arrival_time = NOW - 900 * rng.randint(0, 24) - choice([0, 0, 1e-6, 870])
        event_time = round(arrival_time) - choice(
            [0, 0, 0.25, 60, 1800, 1860, 5400, -120]
        )
        if rng.random() < 0.1:
            event_time = choice([None, nan, inf, -0.5, 1e13])
        events.append(
            (
                choice(["a", "b", None]),
                choice(["u", None]),
                choice(session_ids),
                choice(event_types),
                event_time,
                at(arrival_time),
            )
        )
    events += [(*event[:5], at(NOW)) for event in events[:40]] + events[:20]
    events.append(("early", "u", "s0", "page_view", -0.5, at(NOW - 9 * 3600)))

    payloads = [
        {
            "event_id": choice(["a", 7, "7", None]),
            "session_id": choice(session_ids),
            "event_type": choice([*event_types, 3]),
            "event_ts": event_time,
        }
        for event_time in (EPOCH_TIMES + ISO_TIMES + FAR_FUTURE_TIMES + INVALID_TIMES)
        * 4
    ]
    values = MALFORMED_MESSAGES + [
        json.dumps(payload, indent=choice([None, 1])).encode() for payload in payloads
    ]
    return {
        "stream_events": events,
        "topic_messages": [(n, None, value, at(NOW)) for n, value in enumerate(values)],
    }


def _generate_metric_tables(rng: random.Random) -> dict[str, list[tuple]]:
    choice = rng.choice
    midnight = NOW - 12 * 3600
    metric_names = [
        "events_per_minute",
        "events_per_minute",
        "Conversion_Rate",
        "cart_rate",
        "error_share",
        "é",
        "𝓍",
        "ﬃ",
    ]
    metric_values = [
        0.0,
        0.05,
        0.25,
        300.0,
        300.00005,
        0.03125,
        0.00005,
        -0.00001,
        1120484786162.944,
        nan,
    ]
    window_starts = [
        float(base + 60 * step)
        for base in (NOW - 1200, midnight, midnight - 86400, 0)
        for step in range(-3, 4)
    ]
    metric_writes, alert_writes = [], []
    for n in rng.sample(range(1000), 600):
        start = choice(window_starts)
        metric_writes.append(
            (
                n,
                start,
                start + choice([60, 60, 120]),
                choice(metric_names),
                choice(metric_values),
                at(start + choice([5, 5, 1200, 1201])),
            )
        )
        alert_writes.append(
            (
                n,
                choice(window_starts),
                choice(metric_names),
                choice(metric_values),
                1.0,
                f"message {n}",
                at(NOW - choice([0, 1, 2])),
            )
        )
    alert_rules = [
        ("events_per_minute", "gt", 300.0),
        ("conversion_rate", "lt", 0.5),
        ("cart_rate", "le", 0.05),
        ("error_share", "ge", 0.25),
        ("é", "lt", 0.05),
    ]
    return {
        "metric_writes": metric_writes,
        "alert_writes": alert_writes[:400],
        "alert_rules": alert_rules,
    }


def _generate_quality_tables(rng: random.Random) -> dict[str, list[tuple]]:
    choice = rng.choice
    statuses = ["paid", "paid", "shipped", "Paid", "", " 12.5", "-2", "1e1", "5d", None]

    def random_order(mean_amount: float, outliers: list[float]) -> tuple:
        order_id = choice([None, rng.randint(1, 150), rng.randint(1, 300)])
        typical_amount = round(rng.gauss(mean_amount, 30), 2)
        amount = choice(
            [
                typical_amount,
                choice([None, nan, 0.0, -0.0, 50.0, 50.0, 10_000.0, *outliers]),
            ]
        )
        midnight = NOW - 12 * 3600 - 86_400 * rng.randint(2, 40)
        created_at = choice(
            [None, at(midnight - choice([0, 1e-6, 4000])), at(NOW - 216_000)]
        )
        return (
            order_id,
            amount,
            choice([None, 0, 1, 1, 1, 2, 11]),
            choice(statuses),
            created_at,
        )

    runs = [
        (f"run {n}", at(NOW - 86_400 * (n // 2) - choice([0, 0.25]))) for n in range(14)
    ]
    runs += [("run 0", at(-0.5)), ("Run", at(NOW))]
    check_results = [
        (
            n,
            *choice(runs),
            choice(["invoices", "payments", "Payments", ""]),
            choice(["", "amount"]),
            choice(["null_check", "range_check"]),
            rng.random() < 0.7,
            choice([None, nan, inf, -1.0, 1.0, 1.0, 1.5, rng.random(), rng.random()]),
            choice(["info", "warning", "critical", "Critical", " info", None]),
            choice(["", 'quoted "text"\nsecond line\\', "naïve"]),
        )
        for n in range(400)
    ]
    drifted_orders = [random_order(70, [inf, -inf, -3.0, 1e12]) for _ in range(250)]
    return {
        "orders_clean": [random_order(50, []) for _ in range(200)],
        "orders_drifted": drifted_orders + drifted_orders[:20],
        "check_results": check_results,
    }
