"""Shared helpers for streaming jobs: reading events, starting queries and writing batches idempotently."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pagetide import schemas
from pagetide.functions.times import utc_date
from pagetide.operators.ingest import events_from_messages
from pagetide.sources.tables import BatchId, Table
from pagetide.sources.topics import Pace, open_topic

# Prefix that marks a source as Parquet files with the event log schema instead of a clean topic.
EVENT_FILES = "events:"

StoreBatch = Callable[[DataFrame, BatchId], None]


def stream_events(spark: SparkSession, source: str, trigger_config: Pace) -> DataFrame:
    """Return a stream of normalized events from the clean topic at ``source``, or from ``events:<path>``."""
    if source.startswith(EVENT_FILES):
        events = open_topic(
            spark, source.removeprefix(EVENT_FILES), schemas.EVENT
        ).subscribe(trigger_config)
        return events.withColumn("event_date", utc_date("created_at"))
    return events_from_messages(open_topic(spark, source).subscribe(trigger_config))


def start(
    writer: DataStreamWriter, checkpoint: str, trigger_config: Pace
) -> StreamingQuery:
    """Start ``writer`` with the given checkpoint location and trigger configuration."""
    trigger_kwargs = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", checkpoint)
        .trigger(**trigger_kwargs)
        .start()
    )


def for_each_batch(
    stream: DataFrame,
    write_batch: StoreBatch,
    checkpoint: str,
    trigger_config: Pace,
    mode: str = "append",
) -> StreamingQuery:
    """Call ``write_batch`` with each micro-batch and its id.

    The batch id includes the query id, which is stored in the checkpoint. A replayed batch therefore has the
    same id, while batches from a job with a new checkpoint are not mistaken for replays.
    """

    def process_batch(df: DataFrame, batch_number: int) -> None:
        query_id = df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        write_batch(df, BatchId(f"stream-{query_id}", batch_number))

    return start(
        stream.writeStream.outputMode(mode).foreachBatch(process_batch),
        checkpoint,
        trigger_config,
    )


def store_state_output(
    stream: DataFrame,
    table: Table,
    checkpoint: str,
    trigger_config: Pace,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Write a streaming aggregation to ``table``, first applying ``prepare`` to each batch if given.

    If the table has a merge function, each batch's updated groups are upserted. Otherwise, final rows are appended.
    """
    mode, write = (
        ("update", table.merge) if table.layout.fold else ("append", table.append)
    )

    def write_batch(df: DataFrame, batch: BatchId) -> None:
        if table.holds(batch):
            # The batch is already committed, but Spark's state store advances only if the batch is computed.
            df.write.format("noop").mode("append").save()
        else:
            write(prepare(df) if prepare else df, batch)

    return for_each_batch(stream, write_batch, checkpoint, trigger_config, mode)
