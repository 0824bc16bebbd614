"""Match and resolve redirects: pages whose comment points to another title on the same domain."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.functions.text import redirect_target
from pagetide.functions.times import HOUR, elapsed, to_micros, time_bucket_index
from pagetide.operators.graphs import follow_pointers
from pagetide.operators.joins import skew_join, filter_by_keys, many_to_many_join
from pagetide.operators.keyed import last_per_key
from pagetide.session import materialize

_PAGE_KEY = ["domain", "page_title"]


def with_redirect_target(events: DataFrame) -> DataFrame:
    """Add ``target_title``, which is null unless the event creates a redirect."""
    return events.withColumn("target_title", redirect_target(F.col("comment")))


def match_redirects(
    sources: DataFrame, targets: DataFrame, max_gap: timedelta = HOUR
) -> DataFrame:
    """Join each redirect in ``sources`` to events in ``targets`` that created its target up to ``max_gap`` earlier.

    ``sources`` comes from ``with_redirect_target``. The time bucket is part of the join key, so each event for a
    repeatedly created title only joins to redirects in its own bucket and the next.
    """
    bucket = time_bucket_index("created_at", max_gap)
    redirects = sources.where(F.col("target_title").isNotNull()).select(
        "domain",
        "target_title",
        F.explode(F.array(bucket - 1, bucket)).alias("slot"),
        F.struct("seq", "page_id", "created_at").alias("redirect"),
    )
    pages = targets.select(
        "domain",
        F.col("page_title").alias("target_title"),
        bucket.alias("slot"),
        F.struct("seq", "page_id", "created_at").alias("target"),
    )
    gap = F.unix_micros("redirect.created_at") - F.unix_micros("target.created_at")
    return (
        many_to_many_join(
            redirects, pages, ["domain", "target_title", "slot"], "redirect", "target"
        )
        .where(
            gap.between(0, to_micros(max_gap))
            & (F.col("redirect.page_id") != F.col("target.page_id"))
        )
        .select(
            F.col("redirect.seq").alias("redirect_seq"),
            F.col("target.seq").alias("target_seq"),
            "domain",
            "target_title",
            elapsed("target.created_at", "redirect.created_at").alias("gap_seconds"),
        )
    )


def resolve_redirects(events: DataFrame) -> DataFrame:
    """Resolve each current redirect to its final target. A title's latest event defines its current page.

    ``status`` is ``resolved`` if the chain ends at a page, ``broken`` if it ends at a title with no page, and
    ``loop`` if it enters a cycle. For loops, ``final_title`` and ``hops`` are null.
    """
    page_events = with_redirect_target(events).select(*_PAGE_KEY, "target_title", "seq")
    is_redirect = F.col("target_title").isNotNull()
    # Most titles are never a redirect source or target, so drop them before selecting the latest event per title.
    redirect_keys = page_events.where(is_redirect).select(
        "domain", F.explode(F.array("page_title", "target_title")).alias("page_title")
    )
    latest = materialize(
        last_per_key(filter_by_keys(page_events, redirect_keys.distinct()), _PAGE_KEY),
        "current-pages",
    )

    page_key = F.struct(*_PAGE_KEY)
    edges = latest.where(is_redirect).select(
        page_key.alias("node"),
        F.struct("domain", F.col("target_title").alias("page_title")).alias("target"),
    )
    articles = latest.where(~is_redirect).select(
        page_key.alias("target"), F.lit("resolved").alias("status")
    )
    return skew_join(
        follow_pointers(edges), articles, ["target"], "left", spread_by="node"
    ).select(
        "node.*",
        F.coalesce(
            "status", F.when(F.col("hops").isNull(), "loop").otherwise("broken")
        ).alias("status"),
        F.col("target.page_title").alias("final_title"),
        F.col("hops").cast("int"),
    )
