"""A small export with many ties, boundary timestamps, hot keys and malformed payloads.

All data is synthetic, and the malformed JSON is intentional.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta, timezone

from tests.builders import (
    utc_time,
    clean_payload,
    make_event,
    make_feed_frame,
    make_message,
    raw_payload,
)

HOT_USER, HOT_DOMAIN, HOT_TITLE = 7, "en", "Main"

# The last two values sort in opposite orders by code point and by UTF-16 code unit.
DOMAINS = [HOT_DOMAIN, "EN", "en ", "", " ", "de", "ｚ", "\U0001f600"]
NAMES = [None, "", "ann", "Ann", "Unknown", "ｚ", "\U0001f600"]
TITLES = [
    HOT_TITLE,
    "",
    "Talk",
    "Talk:",
    "talk:a",
    "User_talk:a:b",
    "café",
    "cafe\u0301",
    'a"b\\c',
    "x]]\ny",
]
TITLES += [f"T{number}" for number in range(40)]
USERS = [HOT_USER, -3, 0, 2**40, *range(10, 50)]

# Timestamps are a base time plus an offset, so many pairs fall exactly on a boundary or a microsecond from it.
BASE_TIMES = [
    "2023-12-30T23:00",
    "2024-01-01T05:00",
    "2024-01-02T05:00",
    "2024-01-02T10:00",
    "2024-01-04T23:00",
]
BASE_TIMES += ["05:00", "05:00", "05:00", "09:00", "10:00", "12:00", "2024-01-06T23:00"]
STEP_SECONDS = [0, 0, 0, 1, 30, 60, 300, 600, 1800, 3600]
STEP_MICROS = [0, 0, 0, 1, -1, 999, 123_456]

JUNK_PAYLOADS = [
    None,
    "",
    " \t\r\n",
    "\x0b",
    "42",
    "null",
    "[]",
    '"text"',
    "{}",
    "{",
    "tru",
    "{'page_id': 1}",
    "\xa0",
]
BAD_TIMES = [
    "",
    "soon",
    "2024",
    "10:00:00",
    "2024-02-30T00:00:00Z",
    "2024-01-03T25:00:00Z",
    20240103,
    None,
]
BAD_IDS = ["12", 1.5, 2.0, 2**63, None, True, [1], {"id": 1}]
EDGE_CASE_FLAGS = ["true", "TRUE", "yes", "true ", 1, None, {"user_id": 5}]
EDGE_CASE_TEXTS = [17, 2.5, True, None, [1, "a"], {"a": None}]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate the rows of each export table, keyed by table name."""
    rng = random.Random(seed)
    frames = [
        make_feed_frame(
            row["seq"],
            _random_raw_text(rng, row),
            _random_frame_type(rng),
            _random_time(rng),
        )
        for row in _random_events(rng, 600)
    ]
    raw = [
        make_message(row["seq"], _random_raw_bytes(rng, row), _random_time(rng))
        for row in _random_events(rng, 600)
    ]
    clean = [
        make_message(row["seq"], _random_clean_text(rng, row), _random_time(rng))
        for row in _random_events(rng, 600)
    ]
    return {
        "page_log": _random_events(rng, 1500) + _burst_events(),
        "feed_frames": frames,
        "raw_messages": raw,
        "clean_messages": clean,
        "api_requests": [_random_request(rng, request_id) for request_id in range(600)],
    } | _random_stored_state(rng)


def _skewed_choice(rng: random.Random, values: list) -> object:
    """Return the first value with probability 1/3; otherwise sample uniformly from all values."""
    return values[0] if rng.random() < 1 / 3 else rng.choice(values)


def _random_time(rng: random.Random) -> datetime:
    offset = timedelta(
        seconds=rng.choice(STEP_SECONDS), microseconds=rng.choice(STEP_MICROS)
    )
    return utc_time(rng.choice(BASE_TIMES)) + offset


def _random_events(rng: random.Random, count: int) -> list[dict]:
    rows, seq = [], -50
    for _ in range(count):
        seq += rng.choice([1, 1, 2, 10**12])
        if rows and rng.random() < 0.15:
            rows.append(_skewed_choice(rng, rows) | {"seq": seq})
            continue
        user_id = _skewed_choice(rng, USERS)
        target = _skewed_choice(rng, [*TITLES, "Nowhere"])
        redirect = f"Redirect to [[{target}]]"
        rows.append(
            make_event(
                seq,
                _random_time(rng),
                domain=_skewed_choice(rng, DOMAINS),
                page_id=_skewed_choice(rng, [2**40, *range(300)]),
                page_title=_skewed_choice(rng, TITLES),
                user_id=user_id,
                user_name=rng.choice(NAMES) if user_id % 2 else f"user {user_id}",
                comment=rng.choice(
                    [redirect] * 4
                    + ["", "line\nbreak", redirect.lower(), redirect + "\n"]
                ),
                user_is_bot=user_id % 3 == 1 and rng.random() < 0.6,
            )
        )
    return rows


def _burst_events() -> list[dict]:
    """Build eight-page bursts for two users across an hour boundary, lasting just under and exactly one minute."""
    shared_times = [
        "04:59:30",
        "04:59:40",
        "04:59:50",
        "05:00:00",
        "05:00:00",
        "05:00:10",
        "05:00:20",
    ]
    times_by_user = {
        60: [*shared_times, "05:00:29.999999"],
        61: [*shared_times, "05:00:30"],
    }
    return [
        make_event(-100 * user_id - index, event_time, user_id=user_id)
        for user_id, event_times in times_by_user.items()
        for index, event_time in enumerate(event_times)
    ]


def _random_frame_type(rng: random.Random) -> str | None:
    return rng.choice(["message"] * 20 + ["ping", "Message", "message ", None])


def _random_time_text(rng: random.Random, timestamp: datetime) -> object:
    return rng.choice(
        [
            timestamp.isoformat().replace("+00:00", "Z"),
            timestamp.isoformat().removesuffix("+00:00"),
            timestamp.astimezone(timezone(timedelta(hours=5, minutes=30))).isoformat(),
            timestamp.astimezone(timezone(-timedelta(minutes=30))).isoformat(),
            rng.choice([timestamp.isoformat(), rng.choice(BAD_TIMES)]),
        ]
    )


def _maybe_corrupt(rng: random.Random, payload: str) -> str | None:
    truncated = payload[: rng.randrange(len(payload))]
    indented = "\n " + json.dumps(json.loads(payload), indent=1) + "\n"
    invalid_literal = payload.replace("false", "fals")
    return rng.choice(
        [payload] * 15
        + [
            truncated,
            indented,
            invalid_literal,
            f"[{payload}]",
            rng.choice(JUNK_PAYLOADS),
        ]
    )


def _random_raw_text(rng: random.Random, row: dict) -> str | None:
    event_id = _skewed_choice(
        rng, ["hot", "HOT", "", None, 5, "5", *map(str, range(100, 400))]
    )
    meta = {
        "id": event_id,
        "domain": row["domain"],
        "dt": _random_time_text(rng, row["created_at"]),
    }
    edge_cases = [
        {"page_id": rng.choice(BAD_IDS)},
        {
            "page_title": rng.choice(EDGE_CASE_TEXTS),
            "comment": rng.choice(EDGE_CASE_TEXTS),
        },
        {"page_is_redirect": rng.choice(EDGE_CASE_FLAGS)},
        {
            "performer": {
                "user_is_bot": rng.choice(EDGE_CASE_FLAGS),
                "user_id": row["user_id"],
            }
        },
        {"performer": {"user_id": rng.choice(BAD_IDS), "user_text": "guest"}},
        {rng.choice(["meta", "performer"]): rng.choice([None, "text", [], {}])},
        {
            "meta.dt": "twin",
            "Meta": {"deep": {"deeper": 1}},
            "tags": [{"hidden": 1}],
            "": 1.5,
        },
    ]
    return _maybe_corrupt(
        rng, raw_payload(row, **({"meta": meta} | rng.choice([{}] * 12 + edge_cases)))
    )


def _random_raw_bytes(rng: random.Random, row: dict) -> bytes | None:
    text = _random_raw_text(rng, row)
    if text is None:
        return None
    return (
        text.encode().replace(HOT_TITLE.encode(), b"\xff\xfe")
        if rng.random() < 0.05
        else text.encode()
    )


def _random_clean_text(rng: random.Random, row: dict) -> str | None:
    edge_cases = [
        {rng.choice(["page_id", "user_id"]): rng.choice(BAD_IDS)},
        {
            rng.choice(["domain", "page_title", "comment", "user_name"]): rng.choice(
                EDGE_CASE_TEXTS
            )
        },
        {
            "user_is_bot": rng.choice(EDGE_CASE_FLAGS),
            "is_redirect": rng.choice(EDGE_CASE_FLAGS),
        },
    ]
    overrides = {"created_at": _random_time_text(rng, row["created_at"])} | rng.choice(
        [{}] * 6 + edge_cases
    )
    return _maybe_corrupt(rng, clean_payload(row, **overrides))


def _random_request(rng: random.Random, request_id: int) -> dict:
    endpoints = [
        "page_by_id",
        "pages_by_user",
        "domain_count",
        "domain_stats",
        "bot_stats",
        "top_users",
    ]
    dates = [
        None,
        date(1, 1, 1),
        date(9999, 12, 31),
        *(date(2023, 12, 29) + timedelta(n) for n in range(11)),
    ]
    return {
        "request_id": request_id,
        "requested_at": _random_time(rng),
        "endpoint": _skewed_choice(
            rng, ["user_activity", *endpoints, "domains", "Page_By_Id"]
        ),
        "page_id": _skewed_choice(rng, [2**40, None, -1, *range(280, 320)]),
        "user_id": _skewed_choice(rng, [*USERS[:10], None, 999]),
        "domain": _skewed_choice(rng, [*DOMAINS, None, "nowhere"]),
        "start_date": _skewed_choice(rng, [date(2024, 1, 2), *dates]),
        "end_date": _skewed_choice(rng, [date(2024, 1, 4), *dates]),
    }


def _random_stored_state(rng: random.Random) -> dict[str, list[dict]]:
    times = [None, utc_time("2001-01-01T00:00"), utc_time("2030-01-01T00:00")]
    domains = [*DOMAINS[::2], "closed"]
    hours = ["2024-01-02T05:00", "04:00", "05:00", "05:30", "07:00", "10:00"]
    return {
        "stored_pages": [
            {
                "page_id": page_id,
                "page_title": rng.choice([None, "Old"]),
                "dt": rng.choice(times),
            }
            for page_id in range(250, 350)
        ],
        "stored_users": [
            {"user_id": user_id, "user_name": rng.choice(NAMES)}
            for user_id in [*USERS[:30], 999]
        ],
        "stored_user_days": [
            {"dt": day, "user_id": user_id, "page_count": rng.choice([0, 3, 2**31])}
            for day in (date(2023, 12, 1), date(2024, 1, 3))
            for user_id in [*USERS[::2], 999]
        ],
        "stored_domains": [
            {"domain": domain, "created_at": rng.choice(times)} for domain in domains
        ],
        "stored_domain_counts": [
            {"domain": domain, "page_count": rng.choice([0, 0, 2**31 - 1])}
            for domain in domains
        ],
        "stored_domain_hours": [
            {
                "time_start": utc_time(hour),
                "domain": domain,
                "page_count": rng.choice([0, 1, 2, 3, 500]),
            }
            for hour in hours
            for domain in domains
        ],
    }
