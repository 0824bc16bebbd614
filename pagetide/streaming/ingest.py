"""Streaming jobs that ingest events from the feed into the warehouse.

    frames -> publish_feed -> raw topic -> clean_events -> clean topic -> fan_out_events -> warehouse

Invalid messages are dropped and never fail a job. ``jobs.loading.quarantine_frames`` records what was dropped.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pagetide import schemas
from pagetide.operators.ingest import (
    complete_events,
    encode_events,
    gate_messages,
    extract_event_ids,
    messages_from_events,
)
from pagetide.operators.keyed import domain_page_counts
from pagetide.session import run_concurrently
from pagetide.sources.event_log import append_event_log, is_database
from pagetide.sources.tables import BatchId
from pagetide.sources.topics import AVAILABLE_NOW, EARLIEST, LATEST, Pace, open_topic
from pagetide.sources.warehouse import APPENDED_TABLES, KEYED_TABLES, Warehouse
from pagetide.streaming.runner import for_each_batch, start, stream_events


def publish_feed(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Publish valid frames from ``source`` to the raw topic ``target``."""
    frames = open_topic(spark, source, schemas.FRAME).subscribe(pace)
    return start(
        open_topic(spark, target).stream_writer(gate_messages(frames)), checkpoint, pace
    )


def mirror_topic(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Copy every message to another topic, for example to archive a Kafka topic in a directory."""
    messages = open_topic(spark, source).subscribe(pace)
    return start(open_topic(spark, target).stream_writer(messages), checkpoint, pace)


def clean_events(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    pace: Pace = AVAILABLE_NOW,
    start_at: str = EARLIEST,
) -> StreamingQuery:
    """Publish one flat JSON object to the clean topic ``target`` for each complete event on the raw topic.

    ``start_at`` controls whether the first run also consumes existing messages or only new ones.
    """
    if start_at not in (EARLIEST, LATEST):
        raise ValueError(
            f"start_at must be {EARLIEST!r} or {LATEST!r}, not {start_at!r}."
        )
    topic = open_topic(spark, source)
    messages = (
        topic.subscribe(pace)
        if start_at == EARLIEST
        else topic.subscribe_to_new(checkpoint, pace)
    )
    clean_messages = encode_events(complete_events(messages))
    return start(
        open_topic(spark, target).stream_writer(clean_messages), checkpoint, pace
    )


def republish_events(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Republish events as clean messages, for consumers that need history beyond the topic's retention."""
    messages = messages_from_events(stream_events(spark, source, pace))
    with_publish_time = messages.withColumn("published_at", F.current_timestamp())
    return start(
        open_topic(spark, target).stream_writer(with_publish_time), checkpoint, pace
    )


def drop_redeliveries(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Deduplicate raw messages by event id, forwarding the first unchanged, no matter how late duplicates arrive.

    Messages without an id are all forwarded and add no state. Messages that are not JSON objects are dropped.

    ``dropDuplicates`` would keep an arbitrary copy and send all copies of a hot key to one task. Instead, a
    streaming aggregation, partially aggregated before the shuffle, tracks the first ``seq`` per id. It emits that
    ``seq`` as a marker row (``is_permit``) whenever the id occurs, and a message is kept if its batch has its marker.
    """
    messages = open_topic(spark, source).subscribe(pace)
    with_event_id = extract_event_ids(
        messages.withColumn("unparsed", F.col("value"))
    ).withColumnRenamed("unparsed", "value")
    first_seq_markers = (
        with_event_id.where(F.col("event_id").isNotNull())
        .withColumn("batch_time", F.current_timestamp())
        .groupBy("event_id")
        .agg(F.min(F.struct("batch_time", "seq"))["seq"].alias("seq"))
        .select("seq", F.lit(True).alias("is_permit"))
    )
    topic = open_topic(spark, target)

    def publish_batch(df: DataFrame, batch: BatchId) -> None:
        flagged = df.withColumn(
            "permitted", F.bool_or("is_permit").over(Window.partitionBy("seq"))
        )
        deduplicated = flagged.where(
            "is_permit IS NULL AND (permitted OR event_id IS NULL)"
        )
        topic.publish(deduplicated.select(*messages.columns), batch)

    messages_and_markers = with_event_id.unionByName(
        first_seq_markers, allowMissingColumns=True
    )
    return for_each_batch(
        messages_and_markers, publish_batch, checkpoint, pace, mode="update"
    )


def log_events(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append every event on the clean topic to the event log of ``target``, a warehouse or a database table."""
    log_location = (
        target if is_database(target) else Warehouse(spark, target)["event_log"].path
    )

    def write_batch(events: DataFrame, batch: BatchId) -> None:
        append_event_log(events, log_location, batch)

    return for_each_batch(
        stream_events(spark, source, pace), write_batch, checkpoint, pace
    )


def fan_out_events(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Keep the event log and the six keyed tables of the warehouse ``target`` up to date."""
    write_batch = partial(store_events, Warehouse(spark, target))
    return for_each_batch(
        stream_events(spark, source, pace), write_batch, checkpoint, pace
    )


def store_events(warehouse: Warehouse, events: DataFrame, batch: BatchId) -> None:
    """Write one batch to the event log and the six keyed tables.

    The two tables with one row per domain are rewritten. The other four grow with the log, so they are
    merge-on-read: the batch appends one row per changed key, which replaces or adds to the key's earlier rows.

    Each table commits the batch id together with its rows, so after a failure between writes, the replay
    updates only the tables that are missing the batch.
    """
    event_log = warehouse["event_log"]
    if all(warehouse[name].holds(batch) for name in ("event_log", *KEYED_TABLES)):
        return
    parts = event_log.stage(events)
    event_log.commit(parts, batch=batch)
    # Read the batch back from the log so its JSON is parsed once and each table reads only the columns it needs.
    logged_events = event_log.scan(parts)

    def update_table(name: str) -> None:
        write = (
            warehouse[name].append if name in APPENDED_TABLES else warehouse[name].merge
        )
        write(KEYED_TABLES[name](logged_events), batch)

    run_concurrently(
        warehouse.spark, (partial(update_table, name) for name in KEYED_TABLES)
    )


def count_domain_pages(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    pace: Pace = AVAILABLE_NOW,
    on_stored: Callable[[BatchId], None] | None = None,
) -> StreamingQuery:
    """Update only ``domain_page_counts`` from the clean topic. Run this instead of ``fan_out_events``.

    ``on_stored`` is called after each batch is written. If it raises, the job stops and replays the batch on restart.
    """
    counts_table = Warehouse(spark, target)["domain_page_counts"]

    def write_batch(events: DataFrame, batch: BatchId) -> None:
        counts_table.merge(domain_page_counts(events), batch)
        if on_stored:
            on_stored(batch)

    return for_each_batch(
        stream_events(spark, source, pace), write_batch, checkpoint, pace
    )
