"""Keyed table lookups. Requests are passed as a DataFrame, so a single job can look up one key or millions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.functions.times import iso_text
from pagetide.operators.joins import filter_by_keys, salted_lookup

# Default values for a missing page and for a user without a known name.
PAGE_NOT_FOUND = {"page_title": "Not found", "domain": "", "dt": "N/A"}
UNKNOWN_USER = "Unknown"


def filter_requests(requests: DataFrame, endpoint: str, *parameters: str) -> DataFrame:
    """Select ``request_id`` and ``parameters`` from requests to ``endpoint``, dropping rows where any is null."""
    return (
        requests.where(F.col("endpoint") == endpoint)
        .select("request_id", *parameters)
        .dropna()
    )


def list_domains(domains: DataFrame) -> DataFrame:
    """Return the distinct non-empty domains in ascending order."""
    return (
        domains.where(F.col("domain") != "")
        .select("domain")
        .distinct()
        .orderBy("domain")
    )


def lookup_user_pages(pages_by_user: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the pages of each distinct requested user, sorted by user and page id. Unknown users yield no rows."""
    return list_user_pages(
        filter_by_keys(
            pages_by_user, requests.select("user_id").distinct(), spread_by="page_id"
        )
    )


def list_user_pages(pages_by_user: DataFrame) -> DataFrame:
    """Format ``pages_by_user`` as response rows, sorted by user and page id, with ``dt`` as an ISO string."""
    return pages_by_user.orderBy("user_id", "page_id").select(
        "user_id", "page_id", iso_text("dt").alias("dt")
    )


def lookup_domain_count(
    domain_page_counts: DataFrame, requests: DataFrame
) -> DataFrame:
    """Add the all-time ``page_count`` of each request's ``domain``, defaulting to 0 for unknown domains."""
    joined = salted_lookup(requests, domain_page_counts, ["domain"])
    return joined.select(*requests.columns, "page_count").fillna({"page_count": 0})


def lookup_page(pages_by_id: DataFrame, requests: DataFrame) -> DataFrame:
    """Add each requested page's title, domain and timestamp, or ``PAGE_NOT_FOUND``. Stored nulls are preserved."""
    pages = pages_by_id.select(
        "page_id",
        F.struct("page_title", "domain", iso_text("dt").alias("dt")).alias("page"),
    )
    not_found = F.struct(
        *(F.lit(value).alias(name) for name, value in PAGE_NOT_FOUND.items())
    )
    joined = salted_lookup(requests, pages, ["page_id"]).withColumn(
        "page", F.coalesce("page", not_found)
    )
    return joined.select(*requests.columns, "page.*")


def attach_user_names(df: DataFrame, users: DataFrame) -> DataFrame:
    """Add ``user_name``, defaulting to ``UNKNOWN_USER`` if the user is missing or their stored name is null."""
    joined = df.join(users.select("user_id", "user_name"), "user_id", "left")
    return joined.fillna({"user_name": UNKNOWN_USER})


def latest_events(events: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` latest events by event time, breaking ties by latest arrival."""
    # Computing the cutoff from timestamps alone lets the scan skip nearly all titles and comments.
    latest_timestamps = (
        events.select("created_at").orderBy(F.desc("created_at")).limit(n)
    )
    recent_events = events.where(
        F.col("created_at") >= latest_timestamps.agg(F.min("created_at")).scalar()
    )
    return recent_events.orderBy(F.desc("created_at"), F.desc("seq")).limit(n)


def preview_table(table: DataFrame, keys: Sequence[str], n: int = 5) -> DataFrame:
    """Return the first ``n`` rows in key order for a deterministic spot check."""
    return table.orderBy(*keys).limit(n)
