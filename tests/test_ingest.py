from __future__ import annotations

import json
from datetime import date

from pagetide import schemas
from pagetide.operators import ingest
from pagetide.sources.exports import read_export
from tests.builders import (
    utc_time,
    clean_payload,
    make_event,
    make_feed_frame,
    make_message,
    raw_payload,
    to_dataframe,
)
from tests.compare import collect_rows, sorted_rows

VALID_PAYLOAD = raw_payload(make_event(1))
LOG_COLUMNS = [*make_event(1), "event_date"]


def test_extract_valid_messages_forwards_well_formed_json_unchanged(spark):
    # Synthetic frames, some intentionally malformed.
    valid_payloads = [VALID_PAYLOAD, " 42\n", "null", "{}", '{"a": 1, "a": 2}']
    invalid_payloads = [None, "", " \t", VALID_PAYLOAD[:-1], "{'a': 1}"]
    frames = [
        make_feed_frame(seq, data)
        for seq, data in enumerate(valid_payloads + invalid_payloads)
    ]
    frames += [
        make_feed_frame(20 + seq, VALID_PAYLOAD, event_type)
        for seq, event_type in enumerate(["Message", "message ", "ping", None])
    ]
    valid_messages = ingest.gate_messages(to_dataframe(spark, frames, schemas.FRAME))
    assert sorted_rows(valid_messages, "seq", "value") == list(
        enumerate(valid_payloads)
    )


def test_type_mismatch_does_not_affect_other_fields(spark):
    performer = {"user_is_bot": "true", "user_id": 5, "user_text": 17}
    value = raw_payload(make_event(1), page_id="1", performer=performer, page_title=2.5)
    flattened = ingest.flatten_events(
        ingest.parse_raw_events(
            to_dataframe(spark, [make_message(1, value)], schemas.MESSAGE)
        )
    )
    columns = ["page_id", "page_title", "user_id", "user_name", "user_is_bot"]
    assert collect_rows(flattened, *columns) == [(None, "2.5", 5, "17", None)]


def test_malformed_messages_parse_to_null(spark):
    # Synthetic payloads, intentionally malformed.
    malformed = [
        VALID_PAYLOAD[:-1],
        VALID_PAYLOAD.replace("false}", "fals}"),
        f"[{VALID_PAYLOAD}]",
        VALID_PAYLOAD.encode().replace(b"ann", b"\xff"),
    ]
    messages = to_dataframe(
        spark,
        [make_message(seq, value) for seq, value in enumerate(malformed)],
        schemas.MESSAGE,
    )
    assert collect_rows(ingest.parse_raw_events(messages), "payload") == [
        (None,)
    ] * len(malformed)


def test_rejects_trailing_content_after_json_object(spark):
    # Synthetic payloads, intentionally malformed.
    suffixes = [
        " junk",
        "}",
        VALID_PAYLOAD[:40],
        VALID_PAYLOAD,
        f",{VALID_PAYLOAD}",
        ",",
        "]",
        "]}",
        '],"values":[{}',
        "\0",
    ]
    values = [VALID_PAYLOAD + suffix for suffix in [" \r\n", *suffixes]]
    messages = to_dataframe(
        spark,
        [make_message(seq, value) for seq, value in enumerate(values)],
        schemas.MESSAGE,
    )
    frames = to_dataframe(
        spark,
        [make_feed_frame(seq, value) for seq, value in enumerate(values)],
        schemas.FRAME,
    )
    for valid_records in (
        ingest.complete_events(messages),
        ingest.extract_event_ids(messages),
        ingest.gate_messages(frames),
    ):
        assert collect_rows(valid_records, "seq") == [(0,)]


def test_numbers_in_string_fields_preserve_original_formatting(spark):
    json_literals = [
        "20240103.5",
        "0.0001",
        "1.50",
        "-0",
        "1e3",
        "-2.5E-400",
        "1E999",
        "12345678901234567890123",
    ]
    json_literals += [
        '[1.50,"2.50",[0.0001,-0]]',
        '{"a":1e3,"b":{"c":[true,null,1E999]}}',
        "[]",
    ]
    row = make_event(1, page_title="@", user_name="@", comment='"page_title": 7.0, \\')
    for build_payload, parse_messages in [
        (raw_payload, ingest.complete_events),
        (clean_payload, ingest.events_from_messages),
    ]:
        values = [
            build_payload(row).replace('"@"', literal)
            for literal in [*json_literals, '"1.0E-4"']
        ]
        messages = to_dataframe(
            spark,
            [make_message(seq, value) for seq, value in enumerate(values)],
            schemas.MESSAGE,
        )
        expected = [
            (seq, text, text, row["comment"])
            for seq, text in enumerate([*json_literals, "1.0E-4"])
        ]
        assert (
            sorted_rows(
                parse_messages(messages), "seq", "page_title", "user_name", "comment"
            )
            == expected
        )


def test_clean_messages_omit_nulls_and_keep_empty_strings(spark):
    value = raw_payload(make_event(1, domain="", user_name=None), comment=None)
    clean_messages = ingest.encode_events(
        ingest.complete_events(
            to_dataframe(spark, [make_message(9, value)], schemas.MESSAGE)
        )
    )
    [(seq, payload)] = collect_rows(clean_messages, "seq", "value")
    assert seq == 9
    assert json.loads(payload) == {
        "domain": "",
        "created_at": "2024-01-03T05:00:00+00:00",
        "page_id": 1,
        "page_title": "Page 1",
        "is_redirect": False,
        "user_id": 1,
        "user_is_bot": False,
    }


def test_normalization_fills_defaults_and_derives_utc_date(spark):
    values = [
        clean_payload(
            make_event(1),
            created_at="2024-01-01T23:30:00-02:00",
            comment=None,
            user_is_bot="TRUE",
        ),
        clean_payload(make_event(2), user_is_bot=1),
        clean_payload(make_event(3), created_at="soon"),
    ]
    messages = to_dataframe(
        spark,
        [make_message(seq, value) for seq, value in enumerate(values)],
        schemas.MESSAGE,
    )
    events = ingest.events_from_messages(messages)
    assert sorted_rows(
        events, "created_at", "event_date", "comment", "user_is_bot"
    ) == [
        (utc_time("2024-01-02T01:30"), date(2024, 1, 2), "", True),
        (utc_time("05:00"), date(2024, 1, 3), "", False),
    ]


def test_classify_frames_assigns_first_matching_rejection_reason(spark):
    # Synthetic frames, intentionally malformed.
    frames = [
        make_feed_frame(1, VALID_PAYLOAD),
        make_feed_frame(2, "", "ping"),
        make_feed_frame(3, " \t\n"),
        make_feed_frame(4, "\N{NO-BREAK SPACE}"),
        make_feed_frame(5, "42"),
        make_feed_frame(
            6, raw_payload(make_event(6), page_id=1.5, meta={"dt": "soon"})
        ),
        make_feed_frame(
            7, raw_payload(make_event(7), meta={"domain": "en", "dt": "soon"})
        ),
    ]
    classified_frames = ingest.classify_frames(
        to_dataframe(spark, frames, schemas.FRAME)
    )
    assert sorted_rows(classified_frames, "seq", "reason", "missing_fields") == [
        (1, None, None),
        (2, "wrong_type", None),
        (3, "blank", None),
        (4, "bad_json", None),
        (5, "incomplete", "domain,created_at,user_id,page_id,page_title"),
        (6, "incomplete", "domain,page_id"),
        (7, "bad_time", None),
    ]


def test_direct_batch_ingest_matches_two_topic_pipeline(spark, awkward_export):
    frames = read_export(spark, awkward_export, "feed_frames")
    clean_messages = ingest.encode_events(
        ingest.complete_events(ingest.gate_messages(frames))
    )
    batch_rows = sorted_rows(ingest.events_from_frames(frames), *LOG_COLUMNS)
    assert batch_rows and batch_rows == sorted_rows(
        ingest.events_from_messages(clean_messages), *LOG_COLUMNS
    )


def test_message_round_trip_preserves_events(spark, awkward_export):
    events = read_export(spark, awkward_export, "page_log")
    decoded_events = ingest.events_from_messages(ingest.messages_from_events(events))
    assert sorted_rows(decoded_events, *events.columns) == sorted_rows(events)
