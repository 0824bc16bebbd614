"""Streaming counts that update without waiting for the hourly refresh.

Running totals are held in Spark's state store, and each batch rewrites only the days it changed. A late event updates
its own hour no matter how late it arrives. Only ``publish_closed_hours`` evicts state for old hours.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pagetide import schemas
from pagetide.functions.times import (
    HOUR,
    REPORT_HOURS,
    hour_start,
    time_bucket_index,
    utc_date,
)
from pagetide.operators import rollups
from pagetide.operators.ingest import BAD_TIME, VALIDATION_REASONS, classify_frames
from pagetide.operators.joins import skew_join
from pagetide.operators.keyed import sum_per_key
from pagetide.session import materialize
from pagetide.sources.tables import BatchId
from pagetide.sources.topics import AVAILABLE_NOW, Pace, open_topic
from pagetide.sources.warehouse import Warehouse
from pagetide.streaming.runner import for_each_batch, store_state_output, stream_events

# A frequent-items sketch tracking n users has a maximum count error of this factor * total count / n.
_SKETCH_ERROR_FACTOR = 3.5


def count_hours(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain ``live_hourly_counts``: total and bot page counts per hour and domain, including the current hour."""
    counts = rollups.hourly_counts(stream_events(spark, source, pace))
    return store_state_output(
        counts, Warehouse(spark, target)["live_hourly_counts"], checkpoint, pace
    )


def publish_closed_hours(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append each hour's final domain counts to ``closed_hours`` once, then evict the hour from state.

    An hour closes when any event's timestamp is at least seven hours past its start, the same cutoff the hourly
    refresh uses. Later events for that hour are dropped to keep state bounded. An event with a far-future
    timestamp closes all earlier hours; use ``analytics.audits.out_of_order_profile`` to check for this.

    An event is late if one with a lower ``seq`` closed its hour. Batches must be in arrival order; results are then
    independent of batch boundaries. A watermark cannot guarantee this because it only advances between batches.
    """
    warehouse = Warehouse(spark, target)
    open_hours = warehouse["open_hours"]
    closed_hours = warehouse["closed_hours"]
    hour_index = time_bucket_index("time_start", HOUR)

    def write_batch(events: DataFrame, batch: BatchId) -> None:
        if open_hours.holds(batch):
            return
        # The latest hour is always open, so ``open_hours`` also determines which hours closed before this batch.
        new_counts = rollups.hourly_domain_counts(_drop_late_events(events)).where(
            ~is_closed_by(open_hours.read())
        )
        counts = materialize(
            sum_per_key(
                new_counts.unionByName(open_hours.read()), ["time_start", "domain"]
            ),
            "hour-counts",
        )
        is_closed = is_closed_by(counts)
        # Write closed hours first: if the second write fails, the replay still reads the previous open hours.
        closed_hours.append(counts.where(is_closed), batch)
        open_hours.replace(counts.where(~is_closed), covering=[batch])

    def is_closed_by(counts: DataFrame) -> Column:
        latest_hour = counts.agg(F.max(hour_index)).first()[0]
        return (
            F.lit(False)
            if latest_hour is None
            else hour_index + rollups.LAST_REFRESH_HOURS <= latest_hour
        )

    return for_each_batch(
        stream_events(spark, source, pace), write_batch, checkpoint, pace
    )


def count_sliding_windows(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain ``live_sliding_counts``: totals and bot share per domain over six-hour windows that slide hourly."""
    windowed_counts = (
        stream_events(spark, source, pace)
        .groupBy(F.window("created_at", f"{REPORT_HOURS} hours", "1 hour"), "domain")
        .agg(*rollups.page_and_bot_counts())
        .withColumns(
            {
                "window_start": F.col("window.start"),
                "window_end": F.col("window.end"),
                "bot_share": F.col("created_by_bots") / F.col("page_count"),
            }
        )
    )
    return store_state_output(
        windowed_counts,
        Warehouse(spark, target)["live_sliding_counts"],
        checkpoint,
        pace,
    )


def rank_hourly_users(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain ``live_top_users``: the top creators per hour.

    The state holds every user's count. Counts only increase, so an hour's new top users must come from its stored
    ranking or the top users updated by the batch. Only those candidates are re-ranked.
    """
    counts = rollups.hourly_user_counts(stream_events(spark, source, pace))
    top_users_table = Warehouse(spark, target)["live_top_users"]
    return store_state_output(
        counts, top_users_table, checkpoint, pace, prepare=rollups.hourly_top_users
    )


def track_heavy_creators(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    pace: Pace = AVAILABLE_NOW,
    share: float = 0.01,
) -> StreamingQuery:
    """Maintain ``heavy_creators``: the users who created at least ``share`` of each day's pages.

    State is one frequent-items sketch per day, regardless of the number of users. The count error is at most
    ``share / 5`` of the day's pages, and the threshold is lowered by the same amount so no heavy hitter is missed.
    """
    max_error = share / 5
    top_k = math.ceil(1 / (share - 2 * max_error))
    max_items_tracked = math.ceil(_SKETCH_ERROR_FACTOR / max_error)
    sketch = F.call_function(
        "approx_top_k", "user_id", F.lit(top_k), F.lit(max_items_tracked)
    )
    daily_creators = (
        stream_events(spark, source, pace)
        .groupBy(utc_date("created_at").alias("event_date"))
        .agg(F.count("*").alias("day_count"), sketch.alias("creators"))
        .withColumn(
            "creators",
            F.filter(
                "creators",
                lambda user: user["count"] >= (share - max_error) * F.col("day_count"),
            ),
        )
    )
    return store_state_output(
        daily_creators, Warehouse(spark, target)["heavy_creators"], checkpoint, pace
    )


def monitor_ingest(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    pace: Pace = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain ``ingest_health``: the number of frames from ``source`` that pass each stage, per arrival hour."""
    is_logged = F.col("reason").isNull()
    reason = F.col("reason")
    metrics = (
        classify_frames(open_topic(spark, source, schemas.FRAME).subscribe(pace))
        .groupBy(hour_start("received_at").alias("time_start"))
        .agg(
            F.count("*").alias("frame_count"),
            F.count_if(is_logged | ~reason.isin(*VALIDATION_REASONS)).alias(
                "published_count"
            ),
            F.count_if(is_logged | (reason == BAD_TIME)).alias("clean_count"),
            F.count_if(is_logged).alias("logged_count"),
        )
    )
    return store_state_output(
        metrics, Warehouse(spark, target)["ingest_health"], checkpoint, pace
    )


def _drop_late_events(events: DataFrame) -> DataFrame:
    """Drop events whose hour was closed by a lower ``seq`` in ``events``. The window runs over only one row per hour."""
    with_hour = events.withColumn("hour", time_bucket_index("created_at", HOUR))
    closing_window = Window.orderBy(F.desc("hour")).rangeBetween(
        Window.unboundedPreceding, -rollups.LAST_REFRESH_HOURS
    )
    closing_seqs = with_hour.groupBy("hour").agg(
        F.min(F.min("seq")).over(closing_window).alias("closing_seq")
    )
    with_closing_seq = skew_join(
        with_hour, materialize(closing_seqs, "closing-seqs"), ["hour"]
    )
    return with_closing_seq.where(
        F.col("closing_seq").isNull() | (F.col("seq") < F.col("closing_seq"))
    )
