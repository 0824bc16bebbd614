"""Plans for computing, refreshing and backfilling the hourly rollups."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pagetide.functions.times import report_range
from pagetide.jobs import rollups as jobs
from pagetide.operators import rollups as operators
from pagetide.plans import REPORT_TIME
from pagetide.plans.shared import create_scratch_warehouse, page_log, union_tables
from pagetide.sources.exports import export_path, read_export
from pagetide.sources.warehouse import ROLLUP_TABLES
from pagetide.streaming.replay import default_batch_bytes


def refresh_hourly_rollups(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Refresh the three rollups for the report hours at ``as_of`` and return their union."""
    warehouse = create_scratch_warehouse(spark)
    jobs.refresh_hourly_rollups(
        spark, export_path(data_dir, "page_log"), warehouse.root, as_of
    )
    columns = [
        "time_start",
        "domain",
        "user_id",
        "user_name",
        "page_count",
        "page_titles",
    ]
    tables = {name: warehouse[name].read() for name in ROLLUP_TABLES}
    tables["bot_stats"] = tables["bot_stats"].withColumnRenamed(
        "created_by_bots", "page_count"
    )
    return union_tables(tables, columns)


def scheduled_rollup_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a refresh on every hour and store the results, with the events each hour included or missed."""
    warehouse = create_scratch_warehouse(spark)
    messages_path = export_path(data_dir, "clean_messages")
    jobs.catch_up_refreshes(
        spark, messages_path, warehouse.root, datetime.max, default_batch_bytes(spark)
    )
    return warehouse["scheduled_counts"].read()


def replace_rollup_hours(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Recompute and overwrite the report hours in the stored domain rollup, then return the full rollup."""
    warehouse = create_scratch_warehouse(spark)
    warehouse["domain_stats"].replace(
        read_export(spark, data_dir, "stored_domain_hours")
    )
    jobs.replace_domain_hours(
        spark, export_path(data_dir, "page_log"), warehouse.root, report_range(as_of)
    )
    return warehouse["domain_stats"].read()


def backfill_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the domain and bot rollups from the full event log and return them joined on hour and domain."""
    warehouse = create_scratch_warehouse(spark)
    jobs.backfill_hourly_counts(
        spark, export_path(data_dir, "page_log"), warehouse.root
    )
    joined = (
        warehouse["domain_stats"]
        .read()
        .join(warehouse["bot_stats"].read(), ["time_start", "domain"], "left")
    )
    return joined.fillna({"created_by_bots": 0})


def backfill_hourly_top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the top-users rollup from the full event log and return it."""
    warehouse = create_scratch_warehouse(spark)
    jobs.backfill_hourly_top_users(
        spark, export_path(data_dir, "page_log"), warehouse.root
    )
    return warehouse["top_users"].read()


def write_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write only the hourly bot rollup for the full event log and return it."""
    warehouse = create_scratch_warehouse(spark)
    jobs.write_hourly_rollup(
        hourly_bot_counts(spark, data_dir), warehouse.root, "bot_stats"
    )
    return warehouse["bot_stats"].read()


def hourly_domain_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pages per hour and domain."""
    return operators.hourly_domain_counts(page_log(spark, data_dir))


def hourly_bot_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bot-created pages per hour and domain."""
    return operators.hourly_bot_counts(page_log(spark, data_dir))


def hourly_user_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return page counts and titles per hour and user."""
    return operators.hourly_user_pages(page_log(spark, data_dir))


def hourly_top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 creators per hour, with their page titles."""
    return operators.top_users_rollup(page_log(spark, data_dir))


def hourly_title_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return page titles per hour and user, in chunks of at most 100 to bound the row size."""
    return operators.hourly_title_chunks(page_log(spark, data_dir))
