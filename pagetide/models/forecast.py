"""Forecast hourly counts of human-created pages per domain.

A domain's hourly counts are too noisy to use directly, so the forecast is a product of four more stable factors:
the typical total for the day type (weekday or weekend), the hour's share of a day, the domain's share of all
pages, and a domain-specific hourly adjustment. Low-volume domains are smoothed toward the global hourly profile.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagetide.functions.times import (
    DAY,
    HOUR,
    add_hours,
    start_of_day,
    time_bucket_index,
    utc_date,
)
from pagetide.operators.ingest import filter_humans
from pagetide.operators.rollups import hourly_domain_counts
from pagetide.session import materialize

# Smoothing pseudo-count: at this many pages, an hour's observed data has the same weight as the prior.
_PRIOR_PAGES = 30
_HALF_LIFE_DAYS = 14

# Days that deviate from the typical total by more than this fraction (spikes or outages) are down-weighted.
_TYPICAL_DEVIATION = 1 / 3
_OUTLIER_DAY_WEIGHT = 0.01

_SATURDAY = 5


def forecast_day(events: DataFrame, day: date) -> DataFrame:
    """Return ``forecast_count`` and ``actual_count`` for each hour of ``day`` and each domain seen before it."""
    start = start_of_day(day)
    human_events = filter_humans(events).where(F.col("created_at") < start + DAY)
    hourly_counts = materialize(hourly_domain_counts(human_events), "human-hours")
    return (
        predict_hours(hourly_counts.where(F.col("time_start") < start), day)
        .join(
            hourly_counts.withColumnRenamed("page_count", "actual_count"),
            ["domain", "time_start"],
            "left",
        )
        .select("domain", "time_start", "actual_count", "forecast_count")
        .fillna({"actual_count": 0})
    )


def predict_hours(history: DataFrame, day: date) -> DataFrame:
    """Forecast the 24 hours of ``day`` from ``history``, a domain rollup in which missing hours count as 0."""
    dated_history = history.withColumn("date", utc_date("time_start"))
    day_weights = _compute_day_weights(dated_history)
    weighted_pages = F.col("page_count") * F.col("weight")
    hour = F.pmod(time_bucket_index("time_start", HOUR), F.lit(24))
    by_hour = F.array(
        *(
            F.sum(F.when(hour == index, weighted_pages).otherwise(0.0))
            for index in range(24)
        )
    )
    domain_hours = (
        dated_history.join(day_weights, "date")
        .groupBy("domain")
        .agg(F.sum(weighted_pages).alias("domain_pages"), by_hour.alias("by_hour"))
        .select(
            "domain", "domain_pages", F.posexplode("by_hour").alias("hour", "pages")
        )
    )
    total_pages, hour_pages = (
        F.sum(name).over(Window.partitionBy("hour"))
        for name in ("domain_pages", "pages")
    )
    hour_share = (hour_pages + _PRIOR_PAGES) / (total_pages + 24 * _PRIOR_PAGES)
    domain_share = F.col("domain_pages") / total_pages
    adjustment = (F.col("pages") + _PRIOR_PAGES) / (
        domain_share * hour_pages + _PRIOR_PAGES
    )
    # Fall back to the other day type (weekday or weekend) if the history has no days of the same type.
    day_total = day_weights.agg(
        F.max_by("usual", F.col("is_weekend") == (day.weekday() >= _SATURDAY))
    ).scalar()
    return domain_hours.withColumn(
        "share", hour_share * domain_share * adjustment
    ).select(
        "domain",
        add_hours(F.lit(start_of_day(day)), F.col("hour")).alias("time_start"),
        (day_total * F.col("share")).alias("forecast_count"),
    )


def _compute_day_weights(dated_history: DataFrame) -> DataFrame:
    """Compute each date's training ``weight`` and the typical total for its day type (``usual``)."""
    daily_totals = dated_history.groupBy("date").agg(F.sum("page_count").alias("total"))
    # Weight the median by page count to discount near-empty days created by late events dated before the log starts.
    median_total = F.percentile("total", 0.5, F.col("total")).over(
        Window.partitionBy("is_weekend")
    )
    is_typical = F.abs(F.col("total") / F.col("usual") - 1) <= _TYPICAL_DEVIATION
    decay = F.pow(
        0.5,
        F.datediff(daily_totals.agg(F.max("date")).scalar(), "date") / _HALF_LIFE_DAYS,
    )
    return (
        daily_totals.withColumn("is_weekend", F.weekday("date") >= _SATURDAY)
        .withColumn("usual", median_total)
        .withColumn(
            "weight", decay * F.when(is_typical, 1.0).otherwise(_OUTLIER_DAY_WEIGHT)
        )
    )
