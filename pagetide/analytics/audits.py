"""Data quality checks on the feed, event log and stored tables for missing, duplicate, late or overwritten data."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.functions.payloads import (
    json_type,
    object_entries,
    parse_variant,
    decode_utf8,
)
from pagetide.functions.times import (
    HOUR,
    MINUTE,
    SECOND,
    elapsed,
    floor_divide,
    to_micros,
    time_bucket_index,
    utc_date,
)
from pagetide.operators.ingest import is_message
from pagetide.operators.ordering import with_preceding_max, with_neighbours
from pagetide.operators.rollups import LAST_REFRESH_HOURS, hourly_domain_counts
from pagetide.session import materialize


def profile_json_fields(raw_messages: DataFrame) -> DataFrame:
    """Return the message count and first and last ``seq`` for each field path and JSON type on the raw topic.

    Covers the top-level fields of JSON object messages and one level of nesting. Arrays are not traversed. A row
    that appears or disappears between two runs indicates schema drift in the feed.
    """

    def describe_field(path: Column, value: Column) -> Column:
        return F.struct(path.alias("field_path"), json_type(value).alias("json_type"))

    def describe_with_children(entry: Column) -> Column:
        children = F.transform(
            object_entries(entry["value"]),
            lambda child: describe_field(
                F.concat(entry["key"], F.lit("."), child["key"]), child["value"]
            ),
        )
        return F.array_append(children, describe_field(entry["key"], entry["value"]))

    message = parse_variant(decode_utf8(F.col("value")))
    # Nearly all messages share a schema with others, so only flatten the first message of each schema.
    schema_stats = (
        raw_messages.groupBy(F.schema_of_variant(message).alias("shape"))
        .agg(
            F.count("*").alias("messages"),
            F.min("seq").alias("seq"),
            F.max("seq").alias("last_seq"),
        )
        .drop("shape")
    )
    # Deduplicate because a top-level key containing a dot can have the same path as a nested field.
    fields = F.array_distinct(
        F.flatten(F.transform(object_entries(message), describe_with_children))
    )
    return (
        raw_messages.join(materialize(schema_stats, "message-shapes"), "seq")
        .select("messages", "seq", "last_seq", F.inline(fields))
        .groupBy("field_path", "json_type")
        .agg(
            F.sum("messages").alias("message_count"),
            F.min("seq").alias("first_seq"),
            F.max("last_seq").alias("last_seq"),
        )
    )


def find_feed_outages(frames: DataFrame, min_gap: timedelta = 10 * MINUTE) -> DataFrame:
    """Return gaps of at least ``min_gap`` between message frames. Ping and error frames do not end a gap."""
    # Such a gap cannot fit inside a bucket of length min_gap, so only each bucket's first and last timestamps matter.
    buckets = (
        frames.where(is_message())
        .groupBy(time_bucket_index("received_at", min_gap).alias("slot"))
        .agg(
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("last_at"),
        )
    )
    return (
        with_neighbours(materialize(buckets, "feed-slots"), [], ["slot"], ["last_at"])
        .select(
            F.col("previous.last_at").alias("gap_start"),
            F.col("first_at").alias("gap_end"),
        )
        .where(
            F.unix_micros("gap_end") - F.unix_micros("gap_start") >= to_micros(min_gap)
        )
        .withColumn("gap_seconds", elapsed("gap_start", "gap_end"))
    )


def count_duplicate_events(events: DataFrame) -> DataFrame:
    """Count duplicates per date and domain. An event is a duplicate if its page id arrived earlier on that domain."""
    group_keys = ["event_date", "domain"]
    dated_events = events.withColumn("event_date", utc_date("created_at"))
    first_seen_counts = (
        dated_events.groupBy("domain", "page_id")
        .agg(F.min_by("event_date", "seq").alias("event_date"))
        .groupBy(*group_keys)
        .agg(F.count("*").alias("page_count"))
    )
    duplicate_count = F.col("event_count") - F.col("page_count")
    return (
        dated_events.groupBy(*group_keys)
        .agg(F.count("*").alias("event_count"))
        .join(first_seen_counts, group_keys, "left")
        .fillna({"page_count": 0})
        .select(
            *group_keys,
            "event_count",
            duplicate_count.alias("repeat_count"),
            "page_count",
            (duplicate_count / F.col("event_count")).alias("repeat_share"),
        )
    )


def find_page_id_collisions(events: DataFrame) -> DataFrame:
    """Return page ids used on multiple domains, along with the page that a lookup by id returns."""
    return (
        events.groupBy("page_id")
        .agg(
            F.sort_array(F.collect_set("domain")).alias("domains"),
            F.count("*").alias("event_count"),
            F.max_by(F.struct("domain", "page_title"), "seq").alias("winner"),
        )
        .where(F.size("domains") > 1)
        .select(
            "page_id",
            F.size("domains").cast("long").alias("domain_count"),
            "domains",
            "event_count",
            F.col("winner.domain").alias("winning_domain"),
            F.col("winner.page_title").alias("winning_title"),
        )
    )


def detect_rollup_drift(stored_rollup: DataFrame, events: DataFrame) -> DataFrame:
    """Return mismatches between a stored domain rollup and the event log, for the hours present in the rollup.

    ``status`` is ``missing`` (no stored row), ``orphan`` (no events), ``too_low`` or ``too_high``.
    """
    start_micros = F.unix_micros("time_start")
    lower, upper = stored_rollup.agg(
        F.min(start_micros), F.max(start_micros) + to_micros(HOUR)
    ).first()
    in_range = F.col("created_at").between(
        *(F.timestamp_micros(F.lit(bound).cast("long")) for bound in (lower, upper))
    )
    log_counts = hourly_domain_counts(events.where(in_range)).join(
        stored_rollup.select("time_start").distinct(), "time_start"
    )
    stored_count = F.col("stored_count")
    log_count = F.col("log_count")
    status = (
        F.when(stored_count.isNull(), "missing")
        .when(log_count == 0, "orphan")
        .when(stored_count < log_count, "too_low")
        .when(stored_count > log_count, "too_high")
    )
    return (
        stored_rollup.withColumnRenamed("page_count", "stored_count")
        .join(
            log_counts.withColumnRenamed("page_count", "log_count"),
            ["time_start", "domain"],
            "full",
        )
        .fillna({"log_count": 0})
        .withColumn("status", status)
        .where(F.col("status").isNotNull())
    )


def out_of_order_profile(events: DataFrame) -> DataFrame:
    """Summarize event lateness per domain, relative to the maximum event time previously seen on any domain.

    Watermarks measure lateness the same way, so this shows what a one-hour or seven-hour threshold would drop.
    """
    arrivals = with_preceding_max(
        events.select("seq", "domain", "created_at"), ["seq"], "created_at", "newest"
    )
    delay = F.greatest(F.unix_micros("newest") - F.unix_micros("created_at"), F.lit(0))
    return arrivals.groupBy("domain").agg(
        F.count("*").alias("event_count"),
        F.count_if(delay > 0).alias("behind_count"),
        F.count_if(delay > to_micros(HOUR)).alias("over_1h_count"),
        F.count_if(delay > to_micros(LAST_REFRESH_HOURS * HOUR)).alias("over_7h_count"),
        floor_divide(F.max(delay), to_micros(SECOND)).alias("max_delay_seconds"),
    )
