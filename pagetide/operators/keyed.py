"""The six keyed tables and their three merge strategies: upsert, insert-if-absent and counter increment.

Each strategy is an associative, commutative aggregate. Spark can therefore partially aggregate a hot key
before the shuffle, and results from separate batches can be merged by applying the same strategy again.
Deduplicated rows keep the ``seq`` of the selected record. A null ``seq`` is treated as older than every event.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.functions.times import utc_date


def last_per_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest row per key by arrival order, preserving its null values."""
    return _deduplicate_by_key(rows, keys, F.max_by, "seq")


def first_per_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the earliest row per key by arrival order, preserving its null values."""
    return _deduplicate_by_key(rows, keys, F.min_by, "seq")


def largest_per_key(rows: DataFrame, keys: Sequence[str], total: str) -> DataFrame:
    """Return the row with the largest ``total`` per key, i.e. the latest version of an increasing counter."""
    return _deduplicate_by_key(rows, keys, F.max_by, total)


def sum_per_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum every non-key column per key."""
    return rows.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in rows.columns if name not in keys)
    )


def upsert_by_key(
    current: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``batch`` into ``current``, keeping the row with the highest ``seq`` per key."""
    return last_per_key(current.unionByName(batch, allowMissingColumns=True), keys)


def insert_if_absent(
    current: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Insert new keys from ``batch`` into ``current``, keeping the row with the lowest ``seq`` per key."""
    return first_per_key(current.unionByName(batch, allowMissingColumns=True), keys)


def add_to_counters(
    current: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Increment the counters in ``current`` by the counts in ``batch``. New keys start at zero."""
    return sum_per_key(current.unionByName(batch), keys)


def pages_by_user(events: DataFrame) -> DataFrame:
    """Return one row per user and page id, with ``dt`` set to the timestamp of the last event to arrive."""
    grouped = events.groupBy("user_id", "page_id")
    return grouped.agg(
        F.max_by("created_at", "seq").alias("dt"), F.max("seq").alias("seq")
    )


def pages_by_id(events: DataFrame) -> DataFrame:
    """Return the latest row per page id by arrival order. Equal ids on different domains overwrite each other."""
    pages = events.select(
        "page_id", "page_title", "domain", F.col("created_at").alias("dt"), "seq"
    )
    return last_per_key(pages, ["page_id"])


def latest_user_names(events: DataFrame) -> DataFrame:
    """Return each user's latest name by arrival order, even if it is null."""
    # Aggregating strings requires a sort, so first reduce the log to one row per user and name with a hash aggregate.
    user_names = events.groupBy("user_id", "user_name").agg(F.max("seq").alias("seq"))
    return last_per_key(user_names, ["user_id"])


def domains_first_seen(events: DataFrame) -> DataFrame:
    """Return the timestamp of each domain's first event to arrive, which may not be its earliest event time."""
    return events.groupBy("domain").agg(
        F.min_by("created_at", "seq").alias("created_at"), F.min("seq").alias("seq")
    )


def domain_page_counts(events: DataFrame) -> DataFrame:
    """Count events per domain, including duplicates."""
    return events.groupBy("domain").agg(F.count("*").alias("page_count"))


def user_daily_counts(events: DataFrame) -> DataFrame:
    """Count events per UTC date ``dt`` and user, including duplicates."""
    return events.groupBy(utc_date("created_at").alias("dt"), "user_id").agg(
        F.count("*").alias("page_count")
    )


def _deduplicate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
    order_col: str,
) -> DataFrame:
    values = F.struct(*(name for name in rows.columns if name not in keys))
    # Wrap the ordering column in a struct so that nulls sort first instead of being skipped.
    return (
        rows.groupBy(*keys)
        .agg(agg_func(values, F.struct(order_col)).alias("winner"))
        .select(*keys, "winner.*")
    )
