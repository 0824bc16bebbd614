"""Fuzz-test JSON handling against Python's parser, using randomly corrupted synthetic payloads."""

from __future__ import annotations

import json
import random
import re
from collections import defaultdict

from pagetide import schemas
from pagetide.analytics.audits import profile_json_fields
from pagetide.operators import ingest
from tests.builders import (
    clean_payload,
    make_event,
    make_feed_frame,
    make_message,
    raw_payload,
    to_dataframe,
)
from tests.compare import sorted_rows

INVALID_JSON = object()
JSON_TYPES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    list: "array",
    dict: "object",
}


def generate_json_value(rng: random.Random, depth: int = 0) -> object:
    kind = rng.randrange(4) if depth < 3 else 0
    if kind == 3:
        keys = rng.sample(
            ["a", "A", "a.a", "", "`", "a b", "é", "\U0001f600", "ｚ", "page_id"],
            rng.randrange(4),
        )
        return {key: generate_json_value(rng, depth + 1) for key in keys}
    if kind == 2:
        return [generate_json_value(rng, depth + 1) for _ in range(rng.randrange(4))]
    return rng.choice(
        [
            None,
            True,
            "",
            "7",
            'x\\"\n',
            -1,
            2**63 - 1,
            2**63,
            10**37,
            10**40,
            1e-30,
            0.125,
        ]
    )


def generate_payloads(
    build_payload, fields: list[str], num_payloads: int = 6000
) -> list[tuple[str, object]]:
    """Return ``(text, value)`` pairs, where the value is Python's parse result or ``INVALID_JSON``."""
    rng, payloads = random.Random(11), []
    while len(payloads) < num_payloads:
        text = build_payload(
            make_event(1, comment="a\\b"),
            **{name: generate_json_value(rng) for name in rng.sample(fields, 2)},
        )
        for _ in range(rng.randrange(3)):
            position = rng.randrange(len(text))
            text = (
                text[:position]
                + rng.choice(["", *'"\\{}[],: \t\n0e.-'])
                + text[position + rng.randrange(2) :]
            )
        try:
            payloads.append((text, json.loads(text, object_pairs_hook=unique_keys)))
        except json.JSONDecodeError:
            payloads.append((text, INVALID_JSON))
        except KeyError:
            continue
    return payloads


def unique_keys(pairs: list[tuple]) -> dict:
    if len(dict(pairs)) < len(pairs):
        raise KeyError("Parsers differ on repeated keys.")
    return dict(pairs)


def get_nested_field(value: object, *path: str) -> object:
    for name in path:
        value = value.get(name) if isinstance(value, dict) else None
    return value


def as_id(value: object) -> int | None:
    return value if type(value) is int and -(2**63) <= value < 2**63 else None


RAW_PAYLOADS = generate_payloads(
    raw_payload,
    ["meta", "page_id", "comment", "page_is_redirect", "performer", "a", "a.a", "b"],
)
CLEAN_PAYLOADS = generate_payloads(
    clean_payload,
    ["domain", "page_id", "comment", "is_redirect", "user_is_bot", "a", "b"],
)


def create_messages_df(spark, payloads):
    return to_dataframe(
        spark,
        [make_message(seq, text) for seq, (text, _) in enumerate(payloads)],
        schemas.MESSAGE,
    )


def test_extract_valid_messages_matches_python_parser(spark):
    feed_df = to_dataframe(
        spark,
        [make_feed_frame(seq, text) for seq, (text, _) in enumerate(RAW_PAYLOADS)],
        schemas.FRAME,
    )
    expected = [
        (seq,)
        for seq, (_, value) in enumerate(RAW_PAYLOADS)
        if value is not INVALID_JSON
    ]
    assert sorted_rows(ingest.gate_messages(feed_df), "seq") == expected


def test_raw_ids_are_parsed_only_from_valid_json_objects(spark):
    events_df = ingest.flatten_events(
        ingest.parse_raw_events(create_messages_df(spark, RAW_PAYLOADS))
    )
    for (text, value), (_, *ids) in zip(
        RAW_PAYLOADS, sorted_rows(events_df, "seq", "page_id", "user_id"), strict=True
    ):
        assert ids == [
            as_id(get_nested_field(value, "page_id")),
            as_id(get_nested_field(value, "performer", "user_id")),
        ], text


def test_clean_ids_are_parsed_only_from_valid_json_objects(spark):
    events_df = ingest.decode_events(create_messages_df(spark, CLEAN_PAYLOADS))
    for (text, value), (_, *ids) in zip(
        CLEAN_PAYLOADS, sorted_rows(events_df, "seq", "page_id", "user_id"), strict=True
    ):
        assert ids == [
            as_id(get_nested_field(value, "page_id")),
            as_id(get_nested_field(value, "user_id")),
        ], text


def test_profile_json_fields_counts_each_field_once_per_message(spark):
    seqs_by_field = defaultdict(set)
    for seq, (_, value) in enumerate(RAW_PAYLOADS):
        for name, parent in value.items() if isinstance(value, dict) else ():
            children = parent.items() if isinstance(parent, dict) else ()
            for path, item in [
                (name, parent),
                *((f"{name}.{key}", child) for key, child in children),
            ]:
                seqs_by_field[
                    re.sub("[\ud800-\udfff]", "\ufffd", path),
                    JSON_TYPES.get(type(item), "null"),
                ].add(seq)
    expected = sorted(
        (*field, len(seqs), min(seqs), max(seqs))
        for field, seqs in seqs_by_field.items()
    )
    assert (
        sorted_rows(profile_json_fields(create_messages_df(spark, RAW_PAYLOADS)))
        == expected
    )
