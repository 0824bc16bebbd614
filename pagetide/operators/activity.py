"""User activity over date ranges, aggregated from daily per-user counts. Start and end dates are inclusive."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagetide.functions.times import floor_divide
from pagetide.operators.joins import skew_join, filter_by_keys, salted_lookup
from pagetide.operators.lookups import attach_user_names
from pagetide.operators.ordering import collect_ordered_list, top_per_group
from pagetide.operators.rollups import TOP_USERS
from pagetide.session import materialize

_REQUESTED_RANGE_KEYS = ["start_date", "end_date"]
_ACTIVE_RANGE_KEYS = ["first_day", "last_day"]


def user_range_totals(
    user_days: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Sum ``page_count`` per user over the date range. A reversed range returns no rows."""
    in_range = user_days.where(F.col("dt").between(start_date, end_date))
    return in_range.groupBy("user_id").agg(F.sum("page_count").alias("page_count"))


def user_activity_report(
    user_days: DataFrame, users: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return all users active in the date range with their latest name, ordered by page count descending."""
    return (
        attach_user_names(user_range_totals(user_days, start_date, end_date), users)
        .select("user_id", "user_name", "page_count")
        .orderBy(F.desc("page_count"), "user_id")
    )


def answer_activity_requests(
    user_days: DataFrame, users: DataFrame, requests: DataFrame, k: int = TOP_USERS
) -> DataFrame:
    """Compute the exact ``page_count``, ``user_count`` and ``k`` ``top_users`` for each requested date range.

    Joining every range to its active users would fan out the daily counts by the number of ranges.
    Instead, ranges with the same active days are deduplicated, totals come from a daily summary, and
    only top-k candidates are aggregated per range.
    """
    user_days = materialize(user_days, "user-days")
    daily_summary = materialize(_count_by_day_and_previous_day(user_days), "visits")
    days = daily_summary.select("dt").distinct()
    ranges = materialize(_resolve_active_ranges(requests, days), "active-ranges")
    range_days = materialize(
        _join_days_in_range(
            ranges.select(*_ACTIVE_RANGE_KEYS).distinct(), days, *_ACTIVE_RANGE_KEYS
        ),
        "range-days",
    )

    # Count each user once, on their first active day in the range: any previous active day falls before the range.
    is_first_in_range = F.col("previous_day").isNull() | (
        F.col("previous_day") < F.col("first_day")
    )
    totals = (
        range_days.join(daily_summary, "dt")
        .groupBy(*_ACTIVE_RANGE_KEYS)
        .agg(
            F.sum("page_count").alias("page_count"),
            F.sum(F.when(is_first_in_range, F.col("user_count"))).alias("user_count"),
        )
    )
    candidate_days = filter_by_keys(
        user_days, _find_top_k_candidates(user_days, range_days, k), spread_by="dt"
    )
    top_users = _top_users_per_range(candidate_days, range_days, k)
    top_user_lists = (
        attach_user_names(top_users, users)
        .groupBy(*_ACTIVE_RANGE_KEYS)
        .agg(
            collect_ordered_list(
                ["user_id", "user_name", "page_count"], "user_rank"
            ).alias("top_users")
        )
    )
    results = ranges.join(totals, _ACTIVE_RANGE_KEYS).join(
        top_user_lists, _ACTIVE_RANGE_KEYS
    )
    return salted_lookup(requests, results, _REQUESTED_RANGE_KEYS).select(
        "request_id",
        F.coalesce("page_count", F.lit(0)).alias("page_count"),
        F.coalesce("user_count", F.lit(0)).alias("user_count"),
        F.coalesce("top_users", F.array()).alias("top_users"),
    )


def _count_by_day_and_previous_day(user_days: DataFrame) -> DataFrame:
    """Count pages and users by day and ``previous_day``, each user's previous active day."""
    previous_day = F.lag("dt").over(Window.partitionBy("user_id").orderBy("dt"))
    return (
        user_days.withColumn("previous_day", previous_day)
        .groupBy("dt", "previous_day")
        .agg(F.sum("page_count").alias("page_count"), F.count("*").alias("user_count"))
    )


def _resolve_active_ranges(requests: DataFrame, days: DataFrame) -> DataFrame:
    """Find the first and last active day of each distinct requested range, dropping ranges with no activity."""
    range_days = _join_days_in_range(
        requests.select(*_REQUESTED_RANGE_KEYS).distinct(), days, *_REQUESTED_RANGE_KEYS
    )
    return range_days.groupBy(*_REQUESTED_RANGE_KEYS).agg(
        F.min("dt").alias("first_day"), F.max("dt").alias("last_day")
    )


def _join_days_in_range(
    ranges: DataFrame, days: DataFrame, start_col: str, end_col: str
) -> DataFrame:
    """Join each range to the ``days`` it contains, using an equi-join on the years it spans."""
    years = F.explode(F.sequence(F.year(start_col), F.year(end_col)))
    return (
        ranges.where(F.col(start_col) <= F.col(end_col))
        .withColumn("year", years)
        .join(days.withColumn("year", F.year("dt")), "year")
        .where(F.col("dt").between(F.col(start_col), F.col(end_col)))
        .drop("year")
    )


def _top_users_per_range(
    user_days: DataFrame, range_days: DataFrame, k: int
) -> DataFrame:
    totals = (
        skew_join(user_days, range_days, ["dt"], spread_by="user_id")
        .groupBy(*_ACTIVE_RANGE_KEYS, "user_id")
        .agg(F.sum("page_count").alias("page_count"))
    )
    return top_per_group(
        totals, _ACTIVE_RANGE_KEYS, [F.desc("page_count"), "user_id"], k, "user_rank"
    )


def _find_top_k_candidates(
    user_days: DataFrame, range_days: DataFrame, k: int
) -> DataFrame:
    """Return a superset of every range's top ``k`` users, using the threshold method of Cao and Wang (PODC 2004).

    Summing the daily top-k lists gives a lower bound on a range's k-th highest total. A user who reaches that bound
    must reach its daily average on at least one day. A range with fewer than ``k`` users prunes no candidates.
    """
    daily_top = top_per_group(
        user_days, ["dt"], [F.desc("page_count"), "user_id"], k, "day_rank"
    )
    lower_bounds = _top_users_per_range(daily_top, range_days, k).where(
        F.col("user_rank") == k
    )
    day_count = F.count("*").over(Window.partitionBy(*_ACTIVE_RANGE_KEYS))
    thresholds = (
        range_days.join(lower_bounds, _ACTIVE_RANGE_KEYS, "left")
        .withColumn(
            "threshold", floor_divide(F.coalesce("page_count", F.lit(0)), day_count)
        )
        .groupBy("dt")
        .agg(F.min("threshold").alias("threshold"))
    )
    return (
        skew_join(
            user_days,
            materialize(thresholds, "day-thresholds"),
            ["dt"],
            spread_by="user_id",
        )
        .where(F.col("page_count") >= F.col("threshold"))
        .select("user_id")
        .distinct()
    )
