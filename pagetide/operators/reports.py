"""The three hourly reports. Each has one row per report hour in chronological order, including empty hours."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.functions.times import (
    HOUR,
    REPORT_HOURS,
    REPORT_LAG_HOURS,
    TimeRange,
    add_hours,
    elapsed,
    hour_start,
    iso_text,
    report_range,
)
from pagetide.operators.joins import skew_join
from pagetide.operators.ordering import collect_ordered_list
from pagetide.operators.rollups import FIRST_REFRESH_HOURS, LAST_REFRESH_HOURS
from pagetide.session import materialize


def fill_report_hours(
    rollup: DataFrame,
    as_of: datetime,
    hours: int = REPORT_HOURS,
    lag_hours: int = REPORT_LAG_HOURS,
) -> DataFrame:
    """Filter the rollup to the report period and add ``time_end``. Each empty hour gets one null-filled row."""
    period = report_range(as_of, hours, lag_hours)
    return _build_hour_spine(rollup.sparkSession, period).join(
        rollup.where(period.holds("time_start")), "time_start", "left"
    )


def domain_stats_report(domain_rollup: DataFrame, as_of: datetime) -> DataFrame:
    """Build hourly ``statistics`` with the page count of each active domain, sorted by domain."""
    return _build_hourly_report(
        domain_rollup, as_of, "statistics", ["domain", "page_count"], order="domain"
    )


def bot_stats_report(bot_rollup: DataFrame, as_of: datetime) -> DataFrame:
    """Build hourly ``statistics`` with the bot page count of each domain with bot activity, sorted by domain."""
    return _build_hourly_report(
        bot_rollup, as_of, "statistics", ["domain", "created_by_bots"], order="domain"
    )


def top_users_report(top_users_rollup: DataFrame, as_of: datetime) -> DataFrame:
    """Build hourly ``users`` lists of the top page creators and their titles, sorted by page count descending."""
    fields = ["user_id", "user_name", "page_count", "page_titles"]
    return _build_hourly_report(
        top_users_rollup, as_of, "users", fields, order="user_rank"
    )


def with_report_hours(requests: DataFrame) -> DataFrame:
    """Explode each request into one row per hour of its report period, adding ``time_start`` and ``time_end``."""
    offsets = F.sequence(F.lit(-LAST_REFRESH_HOURS), F.lit(-FIRST_REFRESH_HOURS))
    return (
        requests.withColumn("offset", F.explode(offsets))
        .withColumn(
            "time_start", add_hours(hour_start("requested_at"), F.col("offset"))
        )
        .withColumn("time_end", add_hours("time_start", 1))
        .drop("offset")
    )


def answer_report_requests(hourly_counts: DataFrame, requests: DataFrame) -> DataFrame:
    """Return page and active domain counts per report hour for each domain or bot report request."""
    endpoint_metrics = {"domain_stats": "page_count", "bot_stats": "created_by_bots"}
    totals = (
        hourly_counts.select(
            "time_start",
            *(F.col(metric).alias(name) for name, metric in endpoint_metrics.items()),
        )
        .unpivot("time_start", list(endpoint_metrics), "endpoint", "pages")
        .groupBy("time_start", "endpoint")
        .agg(
            F.sum("pages").alias("page_count"),
            F.count_if(F.col("pages") > 0).alias("domain_count"),
        )
    )
    request_hours = with_report_hours(
        requests.where(F.col("endpoint").isin(*endpoint_metrics))
    )
    return (
        skew_join(
            request_hours,
            materialize(totals, "hour-totals"),
            ["time_start", "endpoint"],
            "left",
            "request_id",
        )
        .select("request_id", "time_start", "time_end", "page_count", "domain_count")
        .fillna(0, ["page_count", "domain_count"])
    )


def answer_top_user_requests(top_users: DataFrame, requests: DataFrame) -> DataFrame:
    """Return ``users`` per report hour for each top-users request, sorted by page count descending.

    Titles are omitted to avoid duplicating them for every request.
    """
    entries = collect_ordered_list(["user_id", "user_name", "page_count"], "user_rank")
    users_by_hour = materialize(
        top_users.groupBy("time_start").agg(entries.alias("users")), "hour-lists"
    )
    request_hours = with_report_hours(requests.where(F.col("endpoint") == "top_users"))
    return skew_join(
        request_hours, users_by_hour, ["time_start"], "left", spread_by="request_id"
    ).select(
        "request_id",
        "time_start",
        "time_end",
        F.coalesce("users", F.array()).alias("users"),
    )


def _build_hour_spine(spark: SparkSession, period: TimeRange) -> DataFrame:
    return spark.range((period.end - period.start) // HOUR, numPartitions=1).select(
        add_hours(F.lit(period.start), F.col("id")).alias("time_start"),
        add_hours(F.lit(period.start), F.col("id") + 1).alias("time_end"),
    )


def _build_hourly_report(
    rollup: DataFrame, as_of: datetime, out_col: str, fields: Sequence[str], order: str
) -> DataFrame:
    """Build one row per report hour. Hour n maps to partition n, so the output is ordered without another shuffle."""
    period = report_range(as_of)
    hour_spine = _build_hour_spine(rollup.sparkSession, period).select("time_start")
    start = add_hours(F.lit(period.start), F.col("hour").cast("long"))
    return (
        hour_spine.unionByName(
            rollup.where(period.holds("time_start")), allowMissingColumns=True
        )
        .withColumn(
            "hour", elapsed(F.lit(period.start), "time_start", HOUR).cast("int")
        )
        .repartitionById(REPORT_HOURS, "hour")
        .groupBy("hour")
        .agg(collect_ordered_list(fields, order).alias(out_col))
        .select(
            iso_text(start).alias("time_start"),
            iso_text(add_hours(start, 1)).alias("time_end"),
            out_col,
        )
    )
