"""Creator activity metrics: rankings, sessions, peak rates and retention.

Events are pre-aggregated to one row per user and day, hour or time bucket before any per-user window function, so
window partition size depends on the time range and not on the user's event volume.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagetide.functions.times import (
    MINUTE,
    REPORT_HOURS,
    add_hours,
    floor_divide,
    to_micros,
    time_bucket_index,
    utc_date,
)
from pagetide.operators.ingest import filter_bots, filter_humans
from pagetide.operators.joins import filter_by_keys
from pagetide.operators.ordering import top_per_group
from pagetide.operators.rollups import TOP_USERS, with_hour
from pagetide.operators.spans import merge_spans, aggregate_slot_spans

# Length of each block of a user's timeline, in burst windows.
_WINDOWS_PER_BLOCK = 5


def rank_top_users_sliding(
    events: DataFrame, hours: int = REPORT_HOURS, k: int = TOP_USERS
) -> DataFrame:
    """Return the top ``k`` users by page count and their ``active_hours`` per sliding window of ``hours`` whole hours.

    This cannot be derived from the hourly rankings, because a steady user may lead a window without leading any hour.
    """
    totals = (
        with_hour(events)
        .groupBy("time_start", "user_id")
        .count()
        # Partition by user first so the rows exploded for each window are summed without another shuffle.
        .repartition("user_id")
        .withColumn("offset", F.explode(F.sequence(F.lit(1 - hours), F.lit(0))))
        .groupBy(
            add_hours("time_start", F.col("offset")).alias("window_start"), "user_id"
        )
        .agg(
            F.sum("count").alias("page_count"),
            F.count("*").cast("int").alias("active_hours"),
        )
    )
    top_users = top_per_group(
        totals, ["window_start"], [F.desc("page_count"), "user_id"], k, "user_rank"
    )
    return top_users.select(
        "window_start", "user_rank", "user_id", "page_count", "active_hours"
    )


def creation_sessions(events: DataFrame, gap: timedelta = 30 * MINUTE) -> DataFrame:
    """Group each user's events into sessions across all domains. Inactivity longer than ``gap`` ends a session."""
    spans = aggregate_slot_spans(events, ["user_id", "domain"], gap)
    sessions = merge_spans(
        spans, ["user_id"], gap, F.count_distinct("domain").alias("domain_count")
    )
    return sessions.withColumnsRenamed(
        {"run_start": "session_start", "run_end": "session_end"}
    )


def detect_unflagged_bursts(
    events: DataFrame, window: timedelta = MINUTE, min_pages: int = 8
) -> DataFrame:
    """Return ``compute_peak_rates`` for users never flagged as bots with at least ``min_pages`` within ``window``."""
    # A window overlaps at most two buckets of its length, so one has at least half of a burst. Few users qualify.
    candidate_users = (
        filter_humans(events)
        .groupBy("user_id", time_bucket_index("created_at", window))
        .count()
        .where(2 * F.col("count") >= min_pages)
        .select("user_id")
        .distinct()
        .join(filter_bots(events).select("user_id").distinct(), "user_id", "left_anti")
    )
    return compute_peak_rates(filter_by_keys(events, candidate_users), window).where(
        F.col("peak_count") >= min_pages
    )


def compute_peak_rates(events: DataFrame, window: timedelta = MINUTE) -> DataFrame:
    """Return each user's peak page count within any ``window``, when it was first reached, and their total pages.

    Duplicate events count once. Each user's timeline is partitioned into blocks that are processed independently. A
    timestamp near the end of a block is replicated to the next, where it adds to the counts but cannot be the peak.
    """
    window_micros = to_micros(window)
    block_micros = to_micros(window) * _WINDOWS_PER_BLOCK
    event_micros = F.col("at")
    event_block = floor_divide(F.col("at"), block_micros)
    timestamp_counts = (
        events.groupBy("user_id", F.unix_micros("created_at").alias("at"))
        .agg(F.count_distinct("domain", "page_id").alias("pages"))
        .withColumn(
            "block",
            F.explode(
                F.sequence(
                    event_block,
                    floor_divide(event_micros + window_micros, block_micros),
                )
            ),
        )
    )
    # Spark recomputes a sliding frame's sum for each row, so subtracting two running totals is far cheaper.
    block_window = Window.partitionBy("user_id", "block").orderBy("at")
    running_total = F.sum("pages").over(
        block_window.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    expired_total = F.sum("pages").over(
        block_window.rangeBetween(Window.unboundedPreceding, -window_micros)
    )
    return (
        timestamp_counts.withColumn(
            "recent", running_total - F.coalesce(expired_total, F.lit(0))
        )
        .where(F.col("block") == event_block)
        .groupBy("user_id")
        .agg(
            F.max("recent").alias("peak_count"),
            F.timestamp_micros(
                F.min_by(event_micros, F.struct(-F.col("recent"), event_micros))
            ).alias("peak_at"),
            F.sum("pages").alias("page_count"),
        )
    )


def count_daily_new_creators(events: DataFrame) -> DataFrame:
    """Count human creators per date and domain: new overall, new to the domain only, and returning."""
    event_date = F.col("event_date")
    daily_activity = (
        filter_humans(events)
        .select("user_id", "domain", utc_date("created_at").alias("event_date"))
        .distinct()
        .withColumn(
            "first_anywhere", F.min(event_date).over(Window.partitionBy("user_id"))
        )
        .withColumn(
            "first_here",
            F.min(event_date).over(Window.partitionBy("user_id", "domain")),
        )
    )
    is_new = event_date == F.col("first_anywhere")
    is_new_to_domain = event_date == F.col("first_here")
    return daily_activity.groupBy("event_date", "domain").agg(
        F.count("*").alias("active_users"),
        F.count_if(is_new).alias("new_users"),
        F.count_if(is_new_to_domain & ~is_new).alias("arriving_users"),
        F.count_if(~is_new_to_domain).alias("returning_users"),
    )


def compute_creator_retention(events: DataFrame) -> DataFrame:
    """Compute retention by ``day_offset`` for cohorts of human creators, grouped by their first active date."""
    cohort_days = (
        filter_humans(events)
        .select("user_id", utc_date("created_at").alias("event_date"))
        .distinct()
        .withColumn(
            "cohort_date", F.min("event_date").over(Window.partitionBy("user_id"))
        )
        .groupBy(
            "cohort_date", F.datediff("event_date", "cohort_date").alias("day_offset")
        )
        .agg(F.count("*").alias("active_users"))
    )
    # Every member is active on the first day, so the maximum daily count equals the cohort size.
    size = F.max("active_users").over(Window.partitionBy("cohort_date"))
    return cohort_days.select(
        "cohort_date", "day_offset", size.alias("cohort_size"), "active_users"
    ).withColumn("retention", F.col("active_users") / F.col("cohort_size"))
