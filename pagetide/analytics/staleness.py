"""Measure how stale the responses to count requests were due to late-arriving events."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.functions.times import add_hours, hour_start
from pagetide.operators.joins import skew_join
from pagetide.operators.ordering import with_running_sum
from pagetide.operators.rollups import FIRST_REFRESH_HOURS, LAST_REFRESH_HOURS
from pagetide.session import materialize

# Endpoints that return a count, mapped to their required parameters.
COUNTING_ENDPOINTS = {
    "domain_count": ["domain"],
    "pages_by_user": ["user_id"],
    "user_activity": ["start_date", "end_date"],
    "domain_stats": [],
    "bot_stats": [],
}

_MAX_TIMESTAMP = 2**63 - 1


def compute_answer_staleness(events: DataFrame, requests: DataFrame) -> DataFrame:
    """Return ``served_count`` (events published before the request) and ``final_count`` per valid count request.

    Hourly reports only include events published before the start of the request's hour. Counts are looked up in
    running counters or in daily and hourly totals, which avoids joining requests to events.
    """
    columns = [
        "seq",
        "published_at",
        "created_at",
        "event_date",
        "domain",
        "user_id",
        "page_id",
        "user_is_bot",
    ]
    events = materialize(events.select(columns), "published-events")
    by_endpoint = {
        endpoint: requests.where(F.col("endpoint") == endpoint).dropna(
            subset=["request_id", *parameters]
        )
        for endpoint, parameters in COUNTING_ENDPOINTS.items()
    }
    whole_day_counts, open_day_lookups = _split_ranges_by_day(
        events, by_endpoint["user_activity"]
    )
    lookups = [
        by_endpoint["domain_count"].withColumn("counter", F.col("domain")),
        by_endpoint["pages_by_user"].withColumn(
            "counter", F.col("user_id").cast("string")
        ),
        open_day_lookups,
    ]
    partial_counts = [
        _read_counters_as_of(
            _build_counter_increments(events), reduce(DataFrame.unionByName, lookups)
        ),
        whole_day_counts,
        _count_report_pages(
            events, by_endpoint["domain_stats"].union(by_endpoint["bot_stats"])
        ),
    ]
    by_request = reduce(DataFrame.unionByName, partial_counts).groupBy(
        "request_id", "endpoint"
    )
    return by_request.agg(
        F.sum("served").alias("served_count"), F.sum("final").alias("final_count")
    )


def _build_counter_increments(events: DataFrame) -> DataFrame:
    """Return one timestamped row per counter increment. User counters only count the first event of each page."""
    new_pages = events.groupBy("user_id", "page_id").agg(
        *(F.min(name).alias(name) for name in ("published_at", "seq"))
    )
    sources = [
        ("domain_count", events, "domain"),
        ("pages_by_user", new_pages, "user_id"),
        ("user_activity", events, "event_date"),
    ]
    increments = [
        df.select(
            F.lit(endpoint),
            F.col(key).cast("string"),
            F.unix_micros("published_at"),
            "seq",
        )
        for endpoint, df, key in sources
    ]
    return (
        reduce(DataFrame.union, increments)
        .toDF("endpoint", "counter", "moment", "id")
        .withColumn("step", F.lit(1))
    )


def _read_counters_as_of(increments: DataFrame, lookups: DataFrame) -> DataFrame:
    """Return each counter's request-time and final values. Lookups sort before increments with the same timestamp."""
    as_of = F.explode(
        F.array(F.unix_micros("requested_at"), F.lit(_MAX_TIMESTAMP))
    ).alias("moment")
    probes = lookups.select(
        "endpoint",
        "counter",
        as_of,
        F.col("request_id").alias("id"),
        F.lit(0).alias("step"),
    )
    timeline = materialize(increments.unionByName(probes), "counter-timeline")
    running_totals = with_running_sum(
        timeline, ["endpoint", "counter"], ["moment", "step", "id"], "step", "value"
    )
    probe_results = running_totals.where(F.col("step") == 0).withColumn(
        "request_id", F.col("id").cast("long")
    )
    final_count = F.when(F.col("moment") == _MAX_TIMESTAMP, F.col("value")).otherwise(0)
    return _select_partial_counts(
        probe_results, F.col("value") - final_count, final_count
    )


def _split_ranges_by_day(
    events: DataFrame, requests: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return partial counts for days with all or no events published at request time, and lookups for the rest.

    Only the few days whose events were still arriving need a counter lookup, regardless of the range's length.
    Daily totals are collected into a single array, whose size is bounded by the number of calendar days.
    """
    daily_totals = events.groupBy("event_date").agg(
        F.count("*").alias("total"),
        F.min("published_at").alias("first"),
        F.max("published_at").alias("last"),
    )
    all_days = (
        materialize(daily_totals, "day-totals")
        .agg(F.collect_list(F.struct("*")))
        .scalar()
    )
    days_in_range = F.filter(
        "days",
        lambda day: day.event_date.between(F.col("start_date"), F.col("end_date")),
    )

    def is_open(day: Column) -> Column:
        return (day.first < F.col("requested_at")) & (day.last >= F.col("requested_at"))

    def sum_totals(condition: Callable[[Column], Column]) -> Column:
        return F.aggregate(
            F.filter("days", condition),
            F.lit(0).cast("long"),
            lambda acc, day: acc + day.total,
        )

    with_days = requests.withColumn("days", all_days).withColumn("days", days_in_range)
    counts = _select_partial_counts(
        with_days,
        sum_totals(lambda day: day.last < F.col("requested_at")),
        sum_totals(lambda day: ~is_open(day)),
    )
    open_days = F.filter("days", is_open)["event_date"].cast("array<string>")
    return counts, with_days.select(
        *requests.columns, F.explode(open_days).alias("counter")
    )


def _count_report_pages(events: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the page count in each request's report window as of the preceding refresh, and the final count."""
    hourly = events.groupBy(
        *(hour_start(name).alias(name) for name in ("created_at", "published_at")),
        "user_is_bot",
    )
    endpoints = F.when(
        F.col("user_is_bot"), F.lit(["domain_stats", "bot_stats"])
    ).otherwise(F.lit(["domain_stats"]))
    refresh_counts = (
        hourly.count()
        .withColumn(
            "lag",
            F.explode(
                F.sequence(F.lit(FIRST_REFRESH_HOURS), F.lit(LAST_REFRESH_HOURS))
            ),
        )
        .withColumn("endpoint", F.explode(endpoints))
        .withColumn("refresh", add_hours("created_at", F.col("lag")))
        .groupBy("endpoint", "refresh")
        .agg(
            F.expr("sum(count) FILTER (WHERE published_at < refresh)").alias("served"),
            F.sum("count").alias("final"),
        )
    )
    with_refresh = requests.withColumn("refresh", hour_start("requested_at"))
    totals = materialize(refresh_counts, "refresh-totals")
    joined = skew_join(
        with_refresh, totals, ["endpoint", "refresh"], "left", spread_by="request_id"
    )
    return _select_partial_counts(joined, F.zeroifnull("served"), F.zeroifnull("final"))


def _select_partial_counts(
    df: DataFrame, served_count: Column, final_count: Column
) -> DataFrame:
    return df.select(
        "request_id",
        "endpoint",
        served_count.alias("served"),
        final_count.alias("final"),
    )
