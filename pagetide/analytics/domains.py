"""Domain metrics: growth, activity spikes and creator concentration.

Events are pre-aggregated to counts before any window function to avoid skew, so a domain with a third of all events
costs no more to window than any other.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagetide.functions.times import (
    DAY,
    HOUR,
    floor_divide,
    report_range,
    time_bucket_index,
    utc_date,
)
from pagetide.operators.ingest import filter_humans
from pagetide.operators.lookups import attach_user_names
from pagetide.operators.ordering import top_per_group
from pagetide.operators.rollups import TOP_USERS, with_hour
from pagetide.session import materialize

_BASELINE_HOURS = 24


def compute_domain_growth(events: DataFrame, initial_counts: DataFrame) -> DataFrame:
    """Return the daily page count, cumulative total and rank of every domain on every date in the log.

    ``initial_counts`` holds each domain's ``page_count`` from before the log starts. Equal totals share a rank.
    """
    daily = events.groupBy(utc_date("created_at").alias("event_date"), "domain")
    daily = materialize(daily.agg(F.count("*").alias("page_count")), "domain-days")
    domains = (
        initial_counts.unionByName(daily.select("domain", F.lit(0).alias("page_count")))
        .groupBy("domain")
        .agg(F.sum("page_count").alias("opening_count"))
    )
    running_total = F.sum("page_count").over(
        Window.partitionBy("domain").orderBy("event_date")
    )
    rank = F.rank().over(
        Window.partitionBy("event_date").orderBy(F.desc("total_count"))
    )
    return (
        domains.withColumn("calendar", daily.agg(F.collect_set("event_date")).scalar())
        .select("domain", "opening_count", F.explode("calendar").alias("event_date"))
        .join(daily, ["event_date", "domain"], "left")
        .fillna({"page_count": 0})
        .withColumn("total_count", F.col("opening_count") + running_total)
        .select(
            "event_date",
            "domain",
            "page_count",
            "total_count",
            rank.alias("domain_rank"),
        )
    )


def rank_trending_domains(events: DataFrame, as_of: datetime) -> DataFrame:
    """Rank domains by the change in page count between the report period and the same hours a day earlier."""
    period = report_range(as_of)
    in_current = period.holds("created_at")
    in_previous = period.shifted(-DAY).holds("created_at")
    return (
        events.where(in_current | in_previous)
        .groupBy("domain")
        .agg(
            F.count_if(in_current).alias("current_count"),
            F.count_if(in_previous).alias("previous_count"),
        )
        .withColumn("count_change", F.col("current_count") - F.col("previous_count"))
        .withColumn("growth", F.try_divide("count_change", "previous_count"))
        .withColumn(
            "trend_rank",
            F.row_number().over(Window.orderBy(F.desc("count_change"), "domain")),
        )
    )


def build_activity_cube(events: DataFrame) -> DataFrame:
    """Count pages and exact distinct creators for every grouping set of date, domain and bot flag.

    ``grouping_level`` is a bitmask of the rolled-up dimensions: 4 for date, 2 for domain and 1 for bot flag.
    """
    dimension_bits = {"event_date": 4, "domain": 2, "user_is_bot": 1}
    level = F.col("grouping_level")
    return (
        events.withColumn("event_date", utc_date("created_at"))
        .groupBy(*dimension_bits, "user_id")
        .count()
        # ``cube`` would shuffle each user once per level. Partitioning by user first keeps that aggregation local.
        .repartition("user_id")
        .withColumn("grouping_level", F.explode(F.sequence(F.lit(0), F.lit(7))))
        .withColumns(
            {
                name: F.when(level.bitwiseAND(bit) == 0, F.col(name))
                for name, bit in dimension_bits.items()
            }
        )
        .groupBy(level, *dimension_bits, "user_id")
        .agg(F.sum("count").alias("pages"))
        .groupBy(level, *dimension_bits)
        .agg(F.sum("pages").alias("page_count"), F.count("*").alias("user_count"))
    )


def domain_top_creators(
    events: DataFrame, users: DataFrame, k: int = TOP_USERS
) -> DataFrame:
    """Return the top ``k`` human creators of each domain, with their share of its human-created pages."""
    counts = (
        filter_humans(events)
        .groupBy("domain", "user_id")
        .agg(F.count("*").alias("page_count"))
    )
    totals = counts.groupBy("domain").agg(F.sum("page_count").alias("domain_pages"))
    top_users = top_per_group(
        counts, ["domain"], [F.desc("page_count"), "user_id"], k, "user_rank"
    )
    share = F.col("page_count") / F.col("domain_pages")
    return attach_user_names(top_users.join(totals, "domain"), users).select(
        "domain",
        "user_rank",
        "user_id",
        "user_name",
        "page_count",
        share.alias("domain_share"),
    )


def detect_hourly_domain_spikes(
    events: DataFrame, min_pages: int = 10, factor: int = 4
) -> DataFrame:
    """Return hours in which a domain's page count reaches ``factor`` times its prior 24-hour mean, with the top user.

    An hour needs at least ``min_pages`` pages, and is only evaluated if the log covers the preceding 24 hours.
    """
    # The minimum of (-count, user_id) selects the most active user, breaking ties by lowest id.
    top_user = F.min(F.struct((-F.col("count")).alias("negated"), "user_id"))
    hourly_counts = (
        with_hour(events)
        .groupBy("time_start", "domain", "user_id")
        .count()
        .groupBy("time_start", "domain")
        .agg(
            F.sum("count").alias("page_count"),
            top_user["user_id"].alias("top_user_id"),
            F.max("count").alias("top_page_count"),
        )
    )
    hourly_counts = materialize(hourly_counts, "domain-hours").withColumn(
        "hour", time_bucket_index("time_start", HOUR)
    )
    baseline_window = (
        Window.partitionBy("domain").orderBy("hour").rangeBetween(-_BASELINE_HOURS, -1)
    )
    page_count = F.col("page_count")
    return (
        hourly_counts.withColumn(
            "prior_count", F.coalesce(F.sum(page_count).over(baseline_window), F.lit(0))
        )
        .where(
            F.col("hour") >= hourly_counts.agg(F.min("hour")).scalar() + _BASELINE_HOURS
        )
        .where(
            (page_count >= min_pages)
            & (page_count * _BASELINE_HOURS >= F.col("prior_count") * factor)
        )
        .select(
            "time_start",
            "domain",
            "page_count",
            "prior_count",
            "top_user_id",
            "top_page_count",
        )
    )


def compute_domain_concentration(events: DataFrame) -> DataFrame:
    """Compute each domain's median pages per user, fewest users accounting for half its pages, and Gini coefficient.

    All three are exact and derived from a histogram of pages per user. A domain with N pages has fewer than
    sqrt(2N) distinct counts, so no task has to sort a domain's users or compare them pairwise.
    """
    histogram = (
        events.groupBy("domain", "user_id")
        .agg(F.count("*").alias("pages"))
        .groupBy("domain", "pages")
        .agg(F.count("*").alias("users"))
    )
    pages, users = F.col("pages"), F.col("users")
    domain_window = Window.partitionBy("domain")
    pages_desc_window = domain_window.orderBy(F.desc("pages"))
    cumulative_histogram = histogram.withColumns(
        {
            "user_count": F.sum(users).over(domain_window),
            "page_count": F.sum(users * pages).over(domain_window),
            "users_above": F.sum(users).over(pages_desc_window) - users,
            "pages_above": F.sum(users * pages).over(pages_desc_window) - users * pages,
        }
    )
    users_above = F.col("users_above")
    users_below = F.col("user_count") - F.col("users_above") - users
    median_candidate = F.when(
        2 * F.greatest(users_above, users_below) <= F.col("user_count"), pages
    )
    twice_shortfall = F.col("page_count") - 2 * F.col("pages_above")
    users_needed = F.least(
        users, F.greatest(F.lit(0), -floor_divide(-twice_shortfall, 2 * pages))
    )
    gini_numerator = F.sum(
        (users * pages).cast("decimal(19, 0)") * (users_below - users_above)
    )
    return cumulative_histogram.groupBy("domain", "user_count", "page_count").agg(
        F.avg(median_candidate).alias("median_pages"),
        F.sum(users_needed).alias("users_for_half"),
        (
            gini_numerator.cast("double")
            / (F.col("user_count").cast("double") * F.col("page_count"))
        ).alias("gini"),
    )
