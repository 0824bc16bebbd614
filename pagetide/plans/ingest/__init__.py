"""Plans for ingesting feed frames into the event log, as complete jobs and as individual steps."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide import schemas
from pagetide.functions.literals import typed_literal
from pagetide.functions.times import report_range
from pagetide.jobs import compaction, loading
from pagetide.operators import ingest as steps
from pagetide.plans import REPORT_TIME
from pagetide.plans.shared import (
    open_export_topic,
    create_scratch_topic,
    create_scratch_warehouse,
    page_log,
)
from pagetide.sources import event_log
from pagetide.sources.exports import export_path, read_export
from pagetide.sources.tables import BatchId, Table
from pagetide.streaming import ingest as streams
from pagetide.streaming.replay import split_by_seq_range, replay, replay_in_order

_REPORT_RANGE = report_range(REPORT_TIME)


def publish_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream valid feed frames to a raw topic and return its messages."""
    raw_topic = create_scratch_topic(spark)
    replay(
        open_export_topic(spark, data_dir, "feed_frames"),
        streams.publish_feed,
        raw_topic.path,
    )
    return raw_topic.read().select("seq", F.col("value").cast("string"))


def clean_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream complete raw events to a clean topic as flat JSON and return the decoded messages."""
    clean_topic = create_scratch_topic(spark)
    replay(
        open_export_topic(spark, data_dir, "raw_messages"),
        streams.clean_events,
        clean_topic.path,
    )
    published = steps.decode_events(clean_topic.read()).select(
        "seq", *schemas.CLEAN_FIELDS
    )
    return published.withColumn("user_is_bot", F.col("user_is_bot").cast("boolean"))


def event_log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the clean topic into an event log and return the log."""
    warehouse = create_scratch_warehouse(spark)
    replay(
        open_export_topic(spark, data_dir, "clean_messages"),
        streams.log_events,
        warehouse.root,
    )
    return warehouse["event_log"].read()


def stream_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw stream into a new topic and return the IDs of the forwarded events."""
    deduplicated_topic = create_scratch_topic(spark)
    replay_in_order(
        open_export_topic(spark, data_dir, "raw_messages"),
        streams.drop_redeliveries,
        deduplicated_topic.path,
    )
    return steps.extract_event_ids(deduplicated_topic.read())


def read_event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror the raw topic unchanged and return the mirrored messages with hex-encoded values."""
    mirror_topic = create_scratch_topic(spark)
    replay(
        open_export_topic(spark, data_dir, "raw_messages"),
        streams.mirror_topic,
        mirror_topic.path,
    )
    return mirror_topic.read().withColumn("value", F.hex("value"))


def write_event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the event log to a clean topic, as needed to bootstrap a consumer, and return its messages."""
    clean_topic = create_scratch_topic(spark)
    replay(
        open_export_topic(spark, data_dir, "page_log"),
        streams.republish_events,
        clean_topic.path,
    )
    return clean_topic.read().select("seq", F.col("value").cast("string"))


def backfill_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an event log from the feed frames in one batch run and return the log."""
    warehouse = create_scratch_warehouse(spark)
    loading.backfill_event_log(
        spark, export_path(data_dir, "feed_frames"), warehouse.root
    )
    return warehouse["event_log"].read()


def quarantine_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the frames rejected during ingestion and return their rejection reasons."""
    warehouse = create_scratch_warehouse(spark)
    loading.quarantine_frames(
        spark, export_path(data_dir, "feed_frames"), warehouse.root
    )
    return warehouse["quarantine"].read().select("seq", "reason", "missing_fields")


def append_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all events to an event log table and return its contents."""
    return _write_event_log(spark, [page_log(spark, data_dir)]).read()


def scan_event_range(
    spark: SparkSession,
    data_dir: str,
    start: datetime = _REPORT_RANGE.start,
    end: datetime = _REPORT_RANGE.end,
) -> DataFrame:
    """Write all events to an event log and scan from ``start`` (inclusive) to ``end`` (exclusive)."""
    log_table = _write_event_log(spark, [page_log(spark, data_dir)])
    return event_log.scan_event_range(spark, log_table.path, start, end)


def compact_event_log(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Write the event log in batches, compact it and summarize each date partition."""
    log_table = _write_event_log(
        spark, split_by_seq_range(page_log(spark, data_dir), batches)
    )
    files_before = _file_count_per_date(log_table)
    compaction.compact_table(log_table)
    return (
        log_table.read()
        .groupBy("event_date")
        .agg(
            F.count("*").alias("event_count"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
        .withColumns(
            {
                "files_before": files_before,
                "files_after": _file_count_per_date(log_table),
            }
        )
    )


def gate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the messages with well-formed JSON from the feed frames."""
    return steps.gate_messages(read_export(spark, data_dir, "feed_frames")).select(
        "seq", "value"
    )


def parse_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw message into a nested struct, or null if the message is malformed."""
    return steps.parse_raw_events(
        read_export(spark, data_dir, "raw_messages").select("seq", "value")
    )


def flatten_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each raw message into nine fields."""
    return steps.flatten_events(parse_raw_events(spark, data_dir))


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flattened raw events that have all five required fields."""
    return steps.drop_incomplete(flatten_events(spark, data_dir))


def encode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize complete raw events as JSON messages for the clean topic."""
    return steps.encode_events(drop_incomplete(spark, data_dir))


def decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deserialize clean messages into flat fields, leaving the timestamp and bot flag as strings."""
    return steps.decode_events(
        read_export(spark, data_dir, "clean_messages").select("seq", "value")
    )


def normalize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert complete clean messages with a parseable timestamp to the event log schema."""
    return steps.normalize_events(
        steps.drop_incomplete(decode_events(spark, data_dir))
    ).drop("is_redirect")


def filter_bots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events with the bot flag set."""
    return steps.filter_bots(page_log(spark, data_dir))


def _write_event_log(spark: SparkSession, batches: list[DataFrame]) -> Table:
    log_table = create_scratch_warehouse(spark)["event_log"]
    for batch_number, events in enumerate(batches):
        event_log.append_event_log(
            events, log_table.path, BatchId("export", batch_number)
        )
    return log_table


def _file_count_per_date(log_table: Table) -> Column:
    return typed_literal(
        compaction.count_files_per_partition(log_table), "map<string, bigint>"
    )[F.col("event_date").cast("string")]
