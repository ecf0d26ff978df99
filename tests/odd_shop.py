"""A small synthetic shop dataset covering edge cases in every column."""

import math
import random
from datetime import timedelta

from tests.support import CSV_HEADER, csv_line, instant

# Deliberately malformed event times.
MALFORMED_TIMES = [
    "2020-04-31 10:00:00 UTC",
    "2019-02-29 10:00:00 UTC",
    "2020-04-01 24:00:00 UTC",
    "2020-04-01 23:59:60 UTC",
    "2020-04-01T10:00:00 UTC",
    "2020-04-01 10:00:00 utc",
    "2020-04-01 10:00:00",
    " 2020-04-01 10:00:00 UTC",
    "2020-04-01 10:00:00 UTC\n",
    "2020-4-1 10:00:00 UTC",
    "0000-00-00 00:00:00 UTC",
    "٢٠٢٠-04-01 10:00:00 UTC",
    "01/04/2020 10:00:00",
    "pending",
]

_EDGE_CASE_VALUES = {
    "event_time": [
        None,
        "2010-01-01 00:00:07 UTC",
        "2020-02-29 23:59:59 UTC",
        *MALFORMED_TIMES,
    ],
    "event_type": [None, "View", "cart ", "remove_from_cart"],
    "product_id": [None, -3, 2**62],
    "category_id": [None, 2_000_000_000_000_000_099],
    "category_code": [
        None,
        "unknown",
        "unknown.x",
        ".lead",
        "a..b",
        "trail.",
        "Toys",
        "décor.vase",
    ],
    "brand": [
        None,
        "unknown",
        "UNKNOWN",
        "NA",
        " acme ",
        'the "x", y',
        "zé",
        "zé",
        "🛒",
        "￮",
        "a\\",
    ],
    "price": [None, math.nan, math.inf, 0.0, -0.0, -1.0],
    "user_id": [None, 2**40],
    "user_session": [None, "shared", "x" * 1_200],
}

# Deliberately malformed CSV lines.
MALFORMED_LINES = [
    "",
    "  \t",
    CSV_HEADER,
    "2020-04-01 10:00:00 UTC,view,7",
    "2020-04-01 10:00:00 UTC,view,7,8,a.b,acme,1.5,9",
    "2020-04-01 10:00:00 UTC,view,7,8,a.b,acme,15,80,9,s",
    '"2020-04-01 10:00:00 UTC","purchase","7","8","","the ""x"", y","1.50","9"," s "',
    "2020-04-01 10:00:00 UTC,purchase,7,2.4E+18,a.b,NA,$6.14,9,s",
    "2020-04-01 10:00:00 UTC,view, 7,244420000023800811700,a.b,acme,n/a,guest,s",
    "2020-04-01 10:00:00 UTC,purchase,+7,-8,a.b,a\\,1e2,9223372036854775807,s",
    "2020-04-01 10:00:00 UTC,purchase,7.0,8,a.b,acme,1.5d,9,s",
    "2020-04-01 10:00:00 UTC,purchase,7,8,a.b,acme,NaN,9,s",
    "2020-04-31 10:00:00 UTC,view,7,8,a.b,acme,1.5,9,s",
    ",view,7,8,a.b,acme,1.5,,s",
    "2020-04-01 10:00:00 UTC,view,7,8,a.b,acme,.5,,s",
    ",,,,,,,,",
    "# not a comment",
]


def events(seed: int, sessions: int) -> list[dict]:
    """Generate session events over a small catalogue, with duplicates and edge cases in about a third of the rows."""
    rng = random.Random(seed)
    rows = []
    for session in range(sessions):
        user = rng.randrange(30)
        day = rng.choice([8, 9, 9, 10, rng.randrange(42), rng.randrange(42)])
        time = instant("2020-03-23 00:00:00") + timedelta(
            days=day, hours=rng.choice([0, 13, 23])
        )
        for _ in range(rng.randrange(1, 7)):
            product = min(rng.randrange(25), rng.randrange(25))
            for event_type in ("view", "cart", "purchase")[
                rng.choice([0, 0, 1]) : rng.choice([1, 2, 3, 3])
            ]:
                time += timedelta(seconds=rng.choice([0, 0, 1, 40, 600, 1_800, 1_801]))
                row = {
                    "event_time": f"{time:%Y-%m-%d %H:%M:%S} UTC",
                    "event_type": event_type,
                    "product_id": product,
                    "category_id": 2_000_000_000_000_000_000 + product // 4,
                    "category_code": (
                        "toys.kite",
                        "toys.ball.red",
                        "garden",
                        "music.drum",
                    )[product % 4],
                    "brand": f"brand{product % 19}",
                    "price": (product + 1) * rng.choice([125, 150, 175]) / 100,
                    "user_id": 3_000_000_000 + user,
                    "user_session": f"session-{seed}-{session}",
                }
                row |= {
                    name: rng.choice(values)
                    for name, values in _EDGE_CASE_VALUES.items()
                    if rng.random() < 0.05
                }
                rows += [row] * rng.choice([1] * 12 + [2, 3])
    rng.shuffle(rows)
    return rows


def make_landing_lines(files: dict[str, list[str]]) -> list[dict]:
    """Build landing_lines rows for files that arrive an hour apart."""
    start = instant("2020-04-02 00:00:00")
    return [
        {
            "file_name": name,
            "line_no": line_no,
            "arrived_at": start + timedelta(hours=file_index),
            "raw_line": line,
        }
        for file_index, (name, lines) in enumerate(files.items())
        for line_no, line in enumerate(lines, start=1)
    ]


def tables() -> dict[str, list[dict]]:
    rng = random.Random(3)
    shop_events = events(seed=1, sessions=260)
    late_events = events(seed=2, sessions=25) + rng.sample(shop_events, 60)
    late_events += rng.sample(late_events, 30)
    arrival_times = [
        instant("2020-04-01 12:00:00") + timedelta(hours=12 * step) for step in range(6)
    ]
    lines = [csv_line(row) for row in events(seed=4, sessions=40)]
    landing_lines = make_landing_lines(
        {
            "b.csv": [CSV_HEADER, *lines[:100], *MALFORMED_LINES, *lines[100:]],
            "_a +é%.csv": [CSV_HEADER, *lines[:20]],
            "only-header.csv": [CSV_HEADER],
            "B-numbers.csv": [
                CSV_HEADER,
                "2020-04-01 10:00:00 UTC,1,2147483647,2147483648,1.5,,3,9,1e3",
            ],
        }
    )
    rng.shuffle(landing_lines)
    raw_dates = [
        "2020-04-02",
        None,
        "2020-04-31",
        "2020-4-3",
        "2020-01-01",
        "2020-03-31",
        "2020-04-02",
        " 2020-04-05",
    ]
    return {
        "shop_events": shop_events,
        "late_events": [
            row | {"delivery_id": index % 7, "arrived_at": rng.choice(arrival_times)}
            for index, row in enumerate(late_events)
        ],
        "landing_lines": landing_lines,
        "run_requests": [
            {
                "run_id": index,
                "requested_at": arrival_times[min(index, 5)],
                "processing_date": raw_date,
            }
            for index, raw_date in enumerate(raw_dates)
        ],
    }
