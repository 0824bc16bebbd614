"""End-to-end pipeline from landed feed frames to the hourly reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pagetide.jobs.rollups import refresh_hourly_rollups
from pagetide.serving import Answers
from pagetide.sources.topics import Pace
from pagetide.sources.warehouse import Warehouse
from pagetide.streaming.ingest import clean_events, fan_out_events, publish_feed


def feed_to_reports(
    spark: SparkSession,
    source: str,
    target: str,
    as_of: datetime,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Ingest the frames at ``source`` into the warehouse at ``target`` and return the reports for ``as_of``.

    Frames flow through the raw and clean topics into the event log and the keyed tables; the rollups are then
    refreshed from the stored log. Each stream is checkpointed, so later runs process only new frames
    and an interrupted run can be retried. Returns the three reports side by side.
    """
    raw_topic = f"{target}/topics/raw"
    clean_topic = f"{target}/topics/clean"
    checkpoint_dir = f"{target}/checkpoints"
    trigger = Pace(batch_bytes=batch_bytes)
    publish_feed(
        spark, source, raw_topic, f"{checkpoint_dir}/publish", trigger
    ).awaitTermination()
    clean_events(
        spark, raw_topic, clean_topic, f"{checkpoint_dir}/clean", trigger
    ).awaitTermination()
    fan_out_events(
        spark, clean_topic, target, f"{checkpoint_dir}/fan-out", trigger
    ).awaitTermination()
    event_log = Warehouse(spark, target)["event_log"]
    if event_log.parts():
        refresh_hourly_rollups(spark, event_log.path, target, as_of)
    return Answers(spark, target).hourly_reports(as_of)
