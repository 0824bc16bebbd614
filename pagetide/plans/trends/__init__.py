"""Plans for analyzing domain, creator and title trends."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pagetide.analytics import creators, domains, titles
from pagetide.operators.ingest import events_from_messages
from pagetide.operators.keyed import latest_user_names
from pagetide.plans import REPORT_TIME
from pagetide.plans.shared import page_log
from pagetide.sources.exports import read_export


def domain_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each domain's cumulative page count and rank by day."""
    return domains.compute_domain_growth(
        page_log(spark, data_dir), read_export(spark, data_dir, "stored_domain_counts")
    )


def trending_domains(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Compare each domain's activity in the report hours with the same hours on the previous day."""
    return domains.rank_trending_domains(page_log(spark, data_dir), as_of)


def activity_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of page and distinct creator counts over day, domain and bot flag."""
    return domains.build_activity_cube(page_log(spark, data_dir))


def domain_top_creators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 human creators per domain, with their latest names and shares."""
    events = page_log(spark, data_dir)
    return domains.domain_top_creators(events, latest_user_names(events))


def domain_hour_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hourly page creation spikes per domain and identify the top creator in each."""
    return domains.detect_hourly_domain_spikes(page_log(spark, data_dir))


def domain_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each domain's activity is among its creators."""
    return domains.compute_domain_concentration(page_log(spark, data_dir))


def top_users_six_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 creators in each six-hour sliding window."""
    return creators.rank_top_users_sliding(page_log(spark, data_dir))


def creation_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's page creation events."""
    return creators.creation_sessions(page_log(spark, data_dir))


def unflagged_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect accounts that create pages at bot-like rates without the bot flag."""
    return creators.detect_unflagged_bursts(page_log(spark, data_dir))


def daily_new_creators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active, new, arriving and returning human creators per day and domain."""
    return creators.count_daily_new_creators(page_log(spark, data_dir))


def creator_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each daily cohort of new human creators."""
    return creators.compute_creator_retention(page_log(spark, data_dir))


def namespace_redirect_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pages, redirects and bot-created pages per domain and namespace."""
    return titles.count_pages_by_namespace(
        events_from_messages(read_export(spark, data_dir, "clean_messages"))
    )


def title_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles created on multiple domains, with the origin and propagation speed of each."""
    return titles.compute_title_spread(page_log(spark, data_dir))


def page_recreations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages recreated under a previously used title, each paired with the preceding creation."""
    return titles.find_page_recreations(page_log(spark, data_dir))
