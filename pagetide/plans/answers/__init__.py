"""Plans for reports, lookups and batch processing of API request logs."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.functions.times import DAY, TimeRange, as_utc, start_of_day, report_range
from pagetide.jobs import end_to_end
from pagetide.operators import activity, keyed, lookups, reports, rollups
from pagetide.operators.joins import filter_by_keys
from pagetide.plans import ACTIVITY_END, ACTIVITY_START, REPORT_TIME, SPOT_CHECK_TIME
from pagetide.plans.shared import (
    create_scratch_topic,
    create_scratch_warehouse,
    page_log,
)
from pagetide.serving import Answers
from pagetide.session import run_concurrently, new_scratch_path
from pagetide.sources.exports import export_path, read_export
from pagetide.sources.tables import BatchId
from pagetide.sources.topics import Pace
from pagetide.sources.warehouse import KEYED_TABLES
from pagetide.streaming.ingest import fan_out_events
from pagetide.streaming.replay import split_by_seq_range, default_batch_bytes


def feed_to_reports(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Run the end-to-end pipeline on the feed frames and return the three hourly reports side by side."""
    frames_path = export_path(data_dir, "feed_frames")
    return end_to_end.feed_to_reports(
        spark,
        frames_path,
        create_scratch_warehouse(spark).root,
        as_of,
        default_batch_bytes(spark),
    )


def domain_stats_report(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return page counts per domain for each of the six report hours."""
    events = _read_events_in_span(spark, data_dir, report_range(as_of))
    return reports.domain_stats_report(rollups.hourly_domain_counts(events), as_of)


def bot_stats_report(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return bot-created page counts per domain for each of the six report hours."""
    events = _read_events_in_span(spark, data_dir, report_range(as_of))
    return reports.bot_stats_report(rollups.hourly_bot_counts(events), as_of)


def top_users_report(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return the top 20 creators and their page titles for each of the six report hours."""
    events = _read_events_in_span(spark, data_dir, report_range(as_of))
    return reports.top_users_report(rollups.top_users_rollup(events), as_of)


def fill_report_hours(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return the domain rollup for the report hours as flat rows, filling each empty hour with a row of nulls."""
    events = _read_events_in_span(spark, data_dir, report_range(as_of))
    return reports.fill_report_hours(rollups.hourly_domain_counts(events), as_of)


def answer_report_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six report hours and their totals for each domain or bot report request."""
    counts = rollups.hourly_counts(page_log(spark, data_dir))
    return reports.answer_report_requests(
        counts, read_export(spark, data_dir, "api_requests")
    )


def answer_top_user_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the six report hours and their top 20 users for each top-users request."""
    top_users = rollups.hourly_top_users(
        rollups.hourly_user_counts(page_log(spark, data_dir))
    )
    return reports.answer_top_user_requests(
        top_users, read_export(spark, data_dir, "api_requests")
    )


def list_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct domains on which a page was created."""
    return lookups.list_domains(page_log(spark, data_dir))


def lookup_user_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the pages created by each requested user."""
    requests = _read_requests(spark, data_dir, "pages_by_user", "user_id")
    return lookups.lookup_user_pages(
        keyed.pages_by_user(page_log(spark, data_dir)), requests
    )


def lookup_domain_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the all-time page count for each domain count request."""
    requests = _read_requests(spark, data_dir, "domain_count", "domain")
    return lookups.lookup_domain_count(
        keyed.domain_page_counts(page_log(spark, data_dir)), requests
    )


def lookup_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the page for each page-by-ID request."""
    requests = _read_requests(spark, data_dir, "page_by_id", "page_id")
    events = filter_by_keys(
        page_log(spark, data_dir), requests.select("page_id").distinct()
    )
    return lookups.lookup_page(keyed.pages_by_id(events), requests)


def serve_keyed_lookups(
    spark: SparkSession, data_dir: str, batches: int = 3
) -> DataFrame:
    """Load the event log into both page tables in batches, then look up each distinct requested page and user."""
    warehouse = create_scratch_warehouse(spark)
    warehouse.take_over("pages_by_id", read_export(spark, data_dir, "stored_pages"))
    event_batches = split_by_seq_range(page_log(spark, data_dir), batches)

    def load_and_query(
        table: str, endpoint: str, key: str, lookup_fn: Callable
    ) -> DataFrame:
        for batch_number, events in enumerate(event_batches):
            warehouse[table].append(
                KEYED_TABLES[table](events), BatchId("export", batch_number)
            )
        requested_keys = (
            _read_requests(spark, data_dir, endpoint, key).select(key).distinct()
        )
        return lookup_fn(
            warehouse[table].read_beside(requested_keys), requested_keys
        ).withColumn("endpoint", F.lit(endpoint))

    pages, user_pages = run_concurrently(
        spark,
        [
            partial(
                load_and_query,
                "pages_by_id",
                "page_by_id",
                "page_id",
                lookups.lookup_page,
            ),
            partial(
                load_and_query,
                "pages_by_user",
                "pages_by_user",
                "user_id",
                lookups.lookup_user_pages,
            ),
        ],
    )
    combined = pages.unionByName(user_pages, allowMissingColumns=True)
    return combined.select(
        "endpoint", "user_id", "page_id", "page_title", "domain", "dt"
    )


def user_range_totals(
    spark: SparkSession,
    data_dir: str,
    start_date: date = ACTIVITY_START,
    end_date: date = ACTIVITY_END,
) -> DataFrame:
    """Count pages per user over an inclusive date range."""
    return activity.user_range_totals(
        _read_user_daily_counts(spark, data_dir, start_date, end_date),
        start_date,
        end_date,
    )


def user_activity_report(
    spark: SparkSession,
    data_dir: str,
    start_date: date = ACTIVITY_START,
    end_date: date = ACTIVITY_END,
) -> DataFrame:
    """Return each user active in the date range, with their latest name and page count."""
    daily_counts = _read_user_daily_counts(spark, data_dir, start_date, end_date)
    users = keyed.latest_user_names(page_log(spark, data_dir))
    return activity.user_activity_report(daily_counts, users, start_date, end_date)


def attach_user_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the stored daily user counters with the stored user names."""
    counters = read_export(spark, data_dir, "stored_user_days")
    return lookups.attach_user_names(
        counters, read_export(spark, data_dir, "stored_users")
    )


def answer_activity_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the totals and top 20 users for each date-range request."""
    events = page_log(spark, data_dir)
    requests = _read_requests(
        spark, data_dir, "user_activity", "start_date", "end_date"
    )
    daily_counts = keyed.user_daily_counts(events)
    users = keyed.latest_user_names(events)
    return activity.answer_activity_requests(daily_counts, users, requests)


def latest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recent rows of the event log."""
    return lookups.latest_events(page_log(spark, data_dir))


def preview_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five stored pages with the lowest IDs."""
    return lookups.preview_table(
        read_export(spark, data_dir, "stored_pages"), ["page_id"]
    )


def preview_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of the domain table derived from the event log."""
    return lookups.preview_table(
        keyed.domains_first_seen(page_log(spark, data_dir)).drop("seq"), ["domain"]
    )


def spot_check_warehouse(
    spark: SparkSession, data_dir: str, as_of: datetime = SPOT_CHECK_TIME
) -> DataFrame:
    """Stream the clean topic into a warehouse, spot-checking it at ``as_of`` and after the full load."""
    warehouse = create_scratch_warehouse(spark)
    topic = create_scratch_topic(spark)
    checkpoint = new_scratch_path(spark, "checkpoint")
    messages = read_export(spark, data_dir, "clean_messages")
    trigger = Pace(batch_bytes=default_batch_bytes(spark))
    cutoff_seq = (
        messages.where(F.col("published_at") < as_utc(as_of))
        .agg(F.max("seq"))
        .first()[0]
    )
    within_cutoff = F.lit(False) if cutoff_seq is None else F.col("seq") <= cutoff_seq

    def load_and_check(stage: str, stage_messages: DataFrame) -> DataFrame:
        topic.publish(stage_messages, BatchId(stage))
        fan_out_events(
            spark, topic.path, warehouse.root, checkpoint, trigger
        ).awaitTermination()
        return (
            Answers(spark, warehouse.root)
            .spot_check()
            .select(F.lit(stage).alias("stage"), "*")
        )

    return load_and_check("midway", messages.where(within_cutoff)).union(
        load_and_check("final", messages.where(~within_cutoff))
    )


def _read_events_in_span(
    spark: SparkSession, data_dir: str, span: TimeRange
) -> DataFrame:
    return page_log(spark, data_dir).where(span.holds("created_at"))


def _read_user_daily_counts(
    spark: SparkSession, data_dir: str, start_date: date, end_date: date
) -> DataFrame:
    span = TimeRange(start_of_day(start_date), start_of_day(end_date) + DAY)
    return keyed.user_daily_counts(_read_events_in_span(spark, data_dir, span))


def _read_requests(
    spark: SparkSession, data_dir: str, endpoint: str, *parameters: str
) -> DataFrame:
    return lookups.filter_requests(
        read_export(spark, data_dir, "api_requests"), endpoint, *parameters
    )
