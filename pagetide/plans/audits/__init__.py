"""Data quality audits for the feed, the event log and the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagetide.analytics import audits, names, staleness
from pagetide.operators.ingest import events_from_messages
from pagetide.plans.shared import page_log
from pagetide.sources.exports import read_export


def raw_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw topic's fields and JSON types, with the frequency and first occurrence of each."""
    return audits.profile_json_fields(read_export(spark, data_dir, "raw_messages"))


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of at least ten minutes in which the feed delivered no messages."""
    return audits.find_feed_outages(read_export(spark, data_dir, "feed_frames"))


def repeated_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much duplicate events inflate the page counts per day and domain."""
    return audits.count_duplicate_events(page_log(spark, data_dir))


def page_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find page IDs shared across domains, for which the page lookup returns only one of the pages."""
    return audits.find_page_id_collisions(page_log(spark, data_dir))


def rollup_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored hourly rollup against the event log and return all mismatches."""
    return audits.detect_rollup_drift(
        read_export(spark, data_dir, "stored_domain_hours"), page_log(spark, data_dir)
    )


def out_of_order_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile event lateness per domain, relative to the maximum event time seen so far."""
    return audits.out_of_order_profile(page_log(spark, data_dir))


def user_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the user name history, which the user table does not retain."""
    return names.build_name_history(page_log(spark, data_dir))


def audit_answer_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each count request's result at request time with its result after all events have arrived."""
    events = events_from_messages(read_export(spark, data_dir, "clean_messages"))
    return staleness.compute_answer_staleness(
        events, read_export(spark, data_dir, "api_requests")
    )
