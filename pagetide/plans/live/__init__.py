"""Streaming analytics plans. Each replays an export through a job and returns the job's output table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.plans.shared import open_export_topic, create_scratch_warehouse
from pagetide.sources.exports import read_export
from pagetide.streaming import counts, patterns
from pagetide.streaming.replay import StreamingJob, replay, replay_in_order


def stream_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update hourly domain and bot counts directly from the clean topic."""
    return _replay_and_read(
        spark, data_dir, "clean_messages", counts.count_hours, "live_hourly_counts"
    )


def stream_closed_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each hourly domain count once, when its window closes."""
    warehouse = create_scratch_warehouse(spark)
    replay_in_order(
        open_export_topic(spark, data_dir, "page_log"),
        counts.publish_closed_hours,
        warehouse.root,
    )
    return warehouse["closed_hours"].read()


def stream_sliding_bot_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals and bot share per domain over six-hour windows with a one-hour slide."""
    return _replay_and_read(
        spark, data_dir, "page_log", counts.count_sliding_windows, "live_sliding_counts"
    )


def stream_hourly_top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the top 20 users per hour, updating the ranking as late events arrive."""
    return _replay_and_read(
        spark, data_dir, "page_log", counts.rank_hourly_users, "live_top_users"
    )


def stream_ingest_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the frames that pass each ingestion stage, per arrival hour."""
    return _replay_and_read(
        spark, data_dir, "feed_frames", counts.monitor_ingest, "ingest_health"
    )


def approx_heavy_creators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (users with about 1% or more of a day's pages) using one bounded sketch per day."""
    daily_heavy_hitters = _replay_and_read(
        spark, data_dir, "page_log", counts.track_heavy_creators, "heavy_creators"
    )
    return daily_heavy_hitters.select("event_date", F.inline("creators"), "day_count")


def stream_bot_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track runs of activity per bot and domain."""
    return _replay_and_read(
        spark, data_dir, "page_log", patterns.track_bot_runs, "bot_runs"
    )


def stream_rename_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a change record for each event with a changed user name, using the stored names as initial state."""
    warehouse = create_scratch_warehouse(spark)
    warehouse.take_over("known_names", read_export(spark, data_dir, "stored_users"))
    replay_in_order(
        open_export_topic(spark, data_dir, "page_log"),
        patterns.alert_on_renames,
        warehouse.root,
    )
    return warehouse["rename_alerts"].read()


def stream_redirect_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each redirect to the target pages created in the preceding hour."""
    return _replay_and_read(
        spark, data_dir, "page_log", patterns.pair_redirects, "redirect_matches"
    )


def _replay_and_read(
    spark: SparkSession, data_dir: str, source: str, job: StreamingJob, table: str
) -> DataFrame:
    warehouse = create_scratch_warehouse(spark)
    replay(open_export_topic(spark, data_dir, source), job, warehouse.root)
    return warehouse[table].read()
