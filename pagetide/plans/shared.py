"""Input and output helpers shared across plans."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.session import new_scratch_path
from pagetide.sources.exports import SCHEMAS, export_path, read_export
from pagetide.sources.topics import FolderTopic
from pagetide.sources.warehouse import KEYED_TABLES, Warehouse


def page_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the event log from an export."""
    return read_export(spark, data_dir, "page_log")


def open_export_topic(spark: SparkSession, data_dir: str, name: str) -> FolderTopic:
    """Open an exported table as a topic for streaming reads."""
    return FolderTopic(spark, export_path(data_dir, name), SCHEMAS[name])


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the shared scratch directory."""
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))


def create_scratch_topic(spark: SparkSession) -> FolderTopic:
    """Create an empty topic in the shared scratch directory."""
    return FolderTopic(spark, new_scratch_path(spark, "topic"))


def union_tables(
    tables: Mapping[str, DataFrame], columns: Sequence[Column | str]
) -> DataFrame:
    """Union tables by column name, recording the source in ``table_name``. Missing columns are null."""
    tagged_dfs = (
        df.withColumn("table_name", F.lit(name)) for name, df in tables.items()
    )
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )
    return combined.select("table_name", *columns)


def union_keyed_tables(warehouse: Warehouse) -> DataFrame:
    """Union the six keyed tables, renaming ``dt`` to ``event_date`` if it is a date and ``created_at`` otherwise."""
    tables = {name: warehouse[name].read() for name in KEYED_TABLES}
    renamed = {
        name: df.withColumnRenamed(
            "dt", "event_date" if ("dt", "date") in df.dtypes else "created_at"
        )
        for name, df in tables.items()
    }
    key_columns = ["domain", "user_id", "page_id", "event_date"]
    return union_tables(
        renamed, [*key_columns, "page_title", "user_name", "created_at", "page_count"]
    )
