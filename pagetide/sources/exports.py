"""Read exports: directories with one Parquet file or subdirectory, ``<name>.parquet``, per input table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagetide import schemas

SCHEMAS = {
    "feed_frames": schemas.FRAME,
    "raw_messages": schemas.MESSAGE,
    "clean_messages": schemas.MESSAGE,
    "page_log": schemas.EVENT,
    "api_requests": schemas.REQUEST,
    # State persisted by previous runs. Each table has one row per key.
    "stored_pages": "page_id BIGINT, page_title STRING, domain STRING, dt TIMESTAMP",
    "stored_users": "user_id BIGINT, user_name STRING",
    "stored_user_days": "dt DATE, user_id BIGINT, page_count BIGINT",
    "stored_domains": "domain STRING, created_at TIMESTAMP",
    "stored_domain_counts": "domain STRING, page_count BIGINT",
    "stored_domain_hours": "time_start TIMESTAMP, domain STRING, page_count BIGINT",
}


def export_path(export_dir: str, table_name: str) -> str:
    """Return the path of ``table_name`` within ``export_dir``."""
    return f"{str(export_dir).rstrip('/')}/{table_name}.parquet"


def read_export(spark: SparkSession, export_dir: str, table_name: str) -> DataFrame:
    """Read one table of an export with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        export_path(export_dir, table_name)
    )
