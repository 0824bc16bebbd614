"""Transformations that convert feed frames into event log rows.

    frame -> validate -> raw message -> parse, flatten, drop incomplete, encode -> clean message
          -> decode, drop incomplete, normalize -> event

Every step is stateless and shuffle-free, so it works on both batch and streaming input. Non-payload columns,
such as ``seq`` and ``published_at``, pass through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide import schemas
from pagetide.functions.payloads import (
    validate_json_object,
    is_blank,
    is_json,
    parse_json_fields,
    decode_utf8,
)
from pagetide.functions.text import redirect_target, says_true
from pagetide.functions.times import parse_iso_time, utc_date, format_utc
from pagetide.operators.columns import with_computed_once

# Frame type that carries events. The feed also sends pings and errors.
MESSAGE_TYPE = "message"

# Rejection reasons, grouped by the stage that drops the frame.
VALIDATION_REASONS = WRONG_TYPE, BLANK, BAD_JSON = "wrong_type", "blank", "bad_json"
INCOMPLETE = "incomplete"
BAD_TIME = "bad_time"


def is_message() -> Column:
    """Return a predicate that matches frames of type ``MESSAGE_TYPE``."""
    return F.col("event").eqNullSafe(MESSAGE_TYPE)


def gate_messages(frames: DataFrame) -> DataFrame:
    """Convert message frames containing valid JSON to raw messages, leaving the payload unchanged."""
    return _as_messages(frames.where(is_message() & is_json(F.col("data"))))


def parse_payload(messages: DataFrame, schema: str) -> DataFrame:
    """Replace ``value`` with the parsed ``payload`` struct, which is null unless the value is a JSON object."""
    text = decode_utf8(F.col("value"))
    parsed = messages.withColumn("payload", parse_json_fields(text, schema))
    validated = parsed.withColumn(
        "payload", validate_json_object(F.col("payload"), text, schema)
    ).drop("value")
    return with_computed_once(validated, "payload", F.col("payload"))


def parse_raw_events(messages: DataFrame) -> DataFrame:
    """Parse raw messages into the nested ``payload`` struct. Rows with malformed messages are retained."""
    return parse_payload(messages, schemas.RAW_PAYLOAD)


def flatten_events(parsed_events: DataFrame) -> DataFrame:
    """Flatten the nine raw payload fields into top-level columns named as in ``schemas.CLEAN_FIELDS``."""
    fields = {
        name: F.col(f"payload.{path}") for name, path in schemas.CLEAN_FIELDS.items()
    }
    return parsed_events.withColumns(fields).drop("payload")


def drop_incomplete(flat_events: DataFrame) -> DataFrame:
    """Drop events with a null required field. Bots, redirects and empty strings are retained."""
    return flat_events.dropna(subset=list(schemas.REQUIRED_FIELDS))


def encode_events(flat_events: DataFrame) -> DataFrame:
    """Serialize the nine event fields into a flat JSON ``value``, omitting null fields."""
    value = F.to_json(F.struct(*schemas.CLEAN_FIELDS), {"ignoreNullFields": "true"})
    return flat_events.withColumn("value", value).drop(*schemas.CLEAN_FIELDS)


def decode_events(messages: DataFrame) -> DataFrame:
    """Deserialize clean messages into the nine event fields. The timestamp and bot flag remain strings."""
    return (
        parse_payload(messages, schemas.CLEAN_PAYLOAD)
        .select("*", "payload.*")
        .drop("payload")
    )


def normalize_events(decoded_events: DataFrame) -> DataFrame:
    """Cast events to the log schema, add ``event_date`` and drop rows with an unparseable timestamp."""
    timestamped = with_computed_once(
        decoded_events, "created_at", parse_iso_time(F.col("created_at"))
    )
    return timestamped.where(F.col("created_at").isNotNull()).withColumns(
        {
            "comment": F.coalesce("comment", F.lit("")),
            "user_is_bot": says_true(F.col("user_is_bot").cast("string")),
            "event_date": utc_date("created_at"),
        }
    )


def filter_bots(events: DataFrame) -> DataFrame:
    """Return events where ``user_is_bot`` is true."""
    return events.where(F.col("user_is_bot"))


def filter_humans(events: DataFrame) -> DataFrame:
    """Return events where ``user_is_bot`` is false."""
    return events.where(~F.col("user_is_bot"))


def complete_events(raw_messages: DataFrame) -> DataFrame:
    """Parse and flatten raw messages, keeping only events that have every required field."""
    return drop_incomplete(flatten_events(parse_raw_events(raw_messages)))


def events_from_messages(clean_messages: DataFrame) -> DataFrame:
    """Convert clean topic messages to events. The topic enforces no schema, so required fields are revalidated."""
    return normalize_events(drop_incomplete(decode_events(clean_messages)))


def messages_from_events(events: DataFrame) -> DataFrame:
    """Serialize ``events`` to clean messages (``seq`` and ``value``) that round-trip to the same events."""
    fields = {
        "created_at": F.concat(
            F.translate(format_utc("created_at"), " ", "T"), F.lit("Z")
        ),
        "is_redirect": redirect_target(F.col("comment")).isNotNull(),
    }
    return encode_events(events.withColumns(fields)).select("seq", "value")


def events_from_frames(frames: DataFrame) -> DataFrame:
    """Convert ``frames`` directly to events, parsing each once. Equivalent to passing through both topics."""
    return normalize_events(complete_events(_as_messages(frames.where(is_message()))))


def classify_frames(frames: DataFrame) -> DataFrame:
    """Add ``reason``, the first validation check a frame fails, or null if the frame is accepted into the log.

    For incomplete events, ``missing_fields`` holds the comma-separated names of the missing required fields.
    """
    data = F.col("data")
    flat_events = flatten_events(parse_raw_events(frames.withColumn("value", data)))
    missing_fields = F.concat_ws(
        ",", *(F.when(F.col(name).isNull(), name) for name in schemas.REQUIRED_FIELDS)
    )
    reason = (
        F.when(~is_message(), WRONG_TYPE)
        .when(
            missing_fields == "",
            F.when(parse_iso_time(F.col("created_at")).isNull(), BAD_TIME),
        )
        .when(is_blank(data), BLANK)
        .when(~is_json(data), BAD_JSON)
        .otherwise(INCOMPLETE)
    )
    return with_computed_once(flat_events, "reason", reason).select(
        *frames.columns,
        "reason",
        F.when(F.col("reason") == INCOMPLETE, missing_fields).alias("missing_fields"),
    )


def extract_event_ids(raw_messages: DataFrame) -> DataFrame:
    """Keep raw messages that are JSON objects and replace ``value`` with a nullable ``event_id``."""
    parsed = parse_payload(raw_messages, "meta STRUCT<id: STRING>").where(
        F.col("payload").isNotNull()
    )
    return parsed.withColumn("event_id", F.col("payload.meta.id")).drop("payload")


def _as_messages(frames: DataFrame) -> DataFrame:
    return frames.select(
        "seq", F.col("received_at").alias("published_at"), F.col("data").alias("value")
    )
