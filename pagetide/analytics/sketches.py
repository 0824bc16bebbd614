"""Approximate distinct counts and quantiles, using sketches whose size does not grow with the number of events."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.functions.times import MILLISECOND, elapsed, utc_date

# 2^14 HyperLogLog registers: at most 16 KB per sketch, and a standard error of 0.8%.
SKETCH_BITS = 14

# A quantile's rank error is at most the number of values divided by this accuracy.
QUANTILE_ACCURACY = 2_000

LAG_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


def creator_sketches(events: DataFrame) -> DataFrame:
    """Return the exact ``page_count`` and a HyperLogLog ``sketch`` of user ids per date and domain."""
    return events.groupBy(utc_date("created_at").alias("event_date"), "domain").agg(
        F.count("*").alias("page_count"),
        F.hll_sketch_agg("user_id", SKETCH_BITS).alias("sketch"),
    )


def estimate_creators_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return the page count and estimated distinct creators per domain between two dates, inclusive."""
    sketches_in_range = sketches.where(
        F.col("event_date").between(start_date, end_date)
    )
    return sketches_in_range.groupBy("domain").agg(
        F.sum("page_count").alias("page_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("user_count"),
    )


def estimate_daily_and_weekly_creators(sketches: DataFrame) -> DataFrame:
    """Estimate distinct creators for each sketch's date and for the seven-day window ending on that date."""
    is_current_day = F.col("age") == 0
    return (
        sketches.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .groupBy(F.date_add("event_date", F.col("age")).alias("event_date"), "domain")
        .agg(
            F.max(F.when(is_current_day, F.col("page_count"))).alias("page_count"),
            F.max(F.when(is_current_day, F.hll_sketch_estimate("sketch"))).alias(
                "daily_users"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("weekly_users"),
        )
        .where(F.col("page_count").isNotNull())
    )


def estimate_lag_quantiles(events: DataFrame) -> DataFrame:
    """Return approximate quantiles and the exact maximum of the lag from creation to publication, per domain.

    Requires ``published_at``, which is present on events from the clean topic. Future-dated events have negative lag.
    """
    lag = elapsed("created_at", "published_at", MILLISECOND)
    quantiles = F.percentile_approx(
        lag, list(LAG_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return events.groupBy("domain").agg(
        F.count("*").alias("event_count"),
        *(quantiles[index].alias(name) for index, name in enumerate(LAG_QUANTILES)),
        F.max(lag).alias("max_lag_ms"),
    )
