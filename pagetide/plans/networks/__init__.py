"""Plans for analyzing relationships between pages, accounts and domains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagetide.analytics import campaigns, networks, redirects
from pagetide.plans.shared import page_log


def resolve_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each redirect to its final target, or mark it as broken or circular."""
    return redirects.resolve_redirects(page_log(spark, data_dir))


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of accounts that create the same pages."""
    return networks.find_linked_accounts(page_log(spark, data_dir))


def domain_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute domain PageRank from human creators' transitions between domains."""
    return networks.compute_domain_pagerank(page_log(spark, data_dir))


def domain_creator_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of domains that share human creators."""
    return networks.compute_domain_creator_overlap(page_log(spark, data_dir))


def mine_creation_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each mass-creation campaign with its title and comment templates, size and reach."""
    return campaigns.summarize_campaigns(
        campaigns.find_campaign_events(page_log(spark, data_dir))
    )


def campaign_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all events in each campaign so that it can be reviewed or reverted."""
    campaign_events = campaigns.find_campaign_events(page_log(spark, data_dir))
    return campaign_events.select(
        "campaign_id",
        "seq",
        "domain",
        "page_id",
        "page_title",
        "user_id",
        "user_is_bot",
    )
