"""Graph analytics on links between accounts and between domains. Bot-flagged events are excluded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.operators.graphs import connected_components, page_rank
from pagetide.operators.ingest import filter_humans
from pagetide.operators.joins import skew_join
from pagetide.operators.ordering import with_neighbours
from pagetide.session import materialize


def find_linked_accounts(events: DataFrame) -> DataFrame:
    """Find connected components of users, linking those who created the same title on the same domain.

    ``group_id`` is the lowest user id in a component. Each creator of a title is linked only to the creator with
    the lowest id, which yields the same components as linking all pairs, with one edge per creator.
    """
    page_key = ["domain", "page_title"]
    creations = filter_humans(events).where(F.col("page_title") != "")
    shared_titles = (
        creations.groupBy(*page_key)
        .agg(F.min("user_id").alias("lowest"), F.max("user_id").alias("highest"))
        .where(F.col("lowest") != F.col("highest"))
        .select(*page_key, "lowest")
    )
    edges = skew_join(
        creations, materialize(shared_titles, "shared-titles"), page_key
    ).select("user_id", "lowest")
    members = connected_components(edges.toDF("a", "b")).toDF("user_id", "group_id")
    sizes = materialize(
        members.groupBy("group_id").agg(F.count("*").alias("group_size")), "group-sizes"
    )
    return skew_join(members, sizes, ["group_id"], spread_by="user_id").select(
        "user_id", *sizes.columns
    )


def count_domain_transitions(events: DataFrame) -> DataFrame:
    """Count transitions from a ``source`` domain to a different ``target`` between a user's consecutive events."""
    human_events = filter_humans(events).select(
        "user_id", "created_at", "seq", "domain"
    )
    return (
        with_neighbours(human_events, ["user_id"], ["created_at", "seq"], ["domain"])
        .where(F.col("previous.domain") != F.col("domain"))
        .groupBy(
            F.col("previous.domain").alias("source"), F.col("domain").alias("target")
        )
        .agg(F.count("*").alias("weight"))
    )


def compute_domain_pagerank(events: DataFrame, damping: float = 0.85) -> DataFrame:
    """Return each domain's inbound and outbound transition counts and PageRank ``score`` in the transition graph."""
    transitions = materialize(count_domain_transitions(events), "domain-moves")
    domains = filter_humans(events).select(F.col("domain").alias("node")).distinct()
    inbound_counts = transitions.groupBy(F.col("target").alias("node")).agg(
        F.sum("weight").alias("moves_in")
    )
    outbound_counts = transitions.groupBy(F.col("source").alias("node")).agg(
        F.sum("weight").alias("moves_out")
    )
    return (
        page_rank(domains, transitions, damping)
        .join(inbound_counts, "node", "left")
        .join(outbound_counts, "node", "left")
        .select(F.col("node").alias("domain"), "moves_in", "moves_out", "score")
        .fillna(0, ["moves_in", "moves_out"])
    )


def compute_domain_creator_overlap(events: DataFrame) -> DataFrame:
    """Return the shared creator count and Jaccard similarity for each pair of domains with a creator in common.

    Avoids user pairs and self-joins by aggregating users with the same set of domains into one weighted row. Each
    sorted set is then exploded into (domain, suffix) rows and aggregated again, so a shared suffix is exploded only
    once and the work for a large set is distributed across many tasks.
    """
    domain_sets = (
        filter_humans(events)
        .select("user_id", "domain")
        .distinct()
        .groupBy("user_id")
        .agg(F.sort_array(F.collect_list("domain")).alias("domains"))
        .groupBy("domains")
        .agg(F.count("*").alias("users"))
    )
    suffixes = (
        domain_sets.select("*", F.posexplode("domains").alias("index", "domain_a"))
        .groupBy(
            "domain_a",
            F.slice("domains", F.col("index") + 2, F.size("domains")).alias("rest"),
        )
        .agg(F.sum("users").alias("users"))
    )
    suffixes = materialize(suffixes, "domain-splits")
    user_counts = suffixes.groupBy("domain_a").agg(F.sum("users"))
    union_size = F.col("users_a") + F.col("users_b") - F.col("shared_users")
    return (
        suffixes.withColumn("domain_b", F.explode("rest"))
        .groupBy("domain_a", "domain_b")
        .agg(F.sum("users").alias("shared_users"))
        .join(user_counts.toDF("domain_a", "users_a"), "domain_a")
        .join(user_counts.toDF("domain_b", "users_b"), "domain_b")
        .select("domain_a", "domain_b", "users_a", "users_b", "shared_users")
        .withColumn("jaccard", F.col("shared_users") / union_size)
    )
