"""Analytics for duplicate page titles and title namespaces."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.functions.text import title_namespace
from pagetide.functions.times import elapsed
from pagetide.operators.joins import filter_by_keys
from pagetide.operators.keyed import first_per_key
from pagetide.operators.ordering import with_neighbours


def count_pages_by_namespace(events: DataFrame) -> DataFrame:
    """Count pages, redirects and bot-created pages per domain and namespace.

    Requires the ``is_redirect`` column, which is present on the clean topic but not in the event log.
    """
    return events.groupBy(
        "domain", title_namespace(F.col("page_title")).alias("title_namespace")
    ).agg(
        F.count("*").alias("page_count"),
        F.count_if("is_redirect").alias("redirect_count"),
        F.count_if("user_is_bot").alias("created_by_bots"),
    )


def compute_title_spread(events: DataFrame) -> DataFrame:
    """For each non-empty title created on multiple domains, return its first domain and the time to reach the rest."""
    titled_events = events.where(F.col("page_title") != "")
    multi_domain_titles = (
        titled_events.groupBy("page_title")
        .agg((F.min("domain") != F.max("domain")).alias("travelled"))
        .where("travelled")
        .select("page_title")
    )
    # Grouping sets aggregate each title per domain (with its first event there) and per user in a single pass.
    first_events = (
        filter_by_keys(titled_events, multi_domain_titles)
        .groupingSets(
            [["page_title", "domain"], ["page_title", "user_id"]],
            "page_title",
            "domain",
            "user_id",
        )
        .agg(F.min(F.struct("created_at", "seq")).alias("first"))
    )
    first_in_domain = F.when(F.col("domain").isNotNull(), F.col("first"))
    return first_events.groupBy("page_title").agg(
        F.count("domain").alias("domain_count"),
        F.count("user_id").alias("user_count"),
        F.min_by("domain", first_in_domain).alias("first_domain"),
        F.min(first_in_domain["created_at"]).alias("first_created_at"),
        elapsed(
            F.min(first_in_domain["created_at"]), F.max(first_in_domain["created_at"])
        ).alias("spread_seconds"),
    )


def find_page_recreations(events: DataFrame) -> DataFrame:
    """Return pages that reuse a title within their domain, each paired with the previous page of that title.

    Pages are deduplicated to their first event, so duplicates do not count as recreations. Empty titles are ignored.
    """
    page_events = events.select(
        "domain", "page_id", "page_title", "user_id", "created_at", "seq"
    )
    pages = first_per_key(page_events, ["domain", "page_id"]).where(
        F.col("page_title") != ""
    )
    title_history = with_neighbours(
        pages,
        keys=["domain", "page_title"],
        order=["created_at", "seq"],
        columns=["page_id", "user_id", "created_at"],
        sized_like=page_events,
    )
    return title_history.where(F.col("position") > 1).select(
        "domain",
        "page_id",
        "page_title",
        "user_id",
        F.col("position").cast("int").alias("creation_number"),
        F.col("previous.page_id").alias("previous_page_id"),
        F.col("previous.user_id").alias("previous_user_id"),
        elapsed("previous.created_at", "created_at").alias("gap_seconds"),
    )
