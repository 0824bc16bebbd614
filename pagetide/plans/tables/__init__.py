"""Plans for the six keyed tables: streaming updates, full rebuilds, merges and direct computation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.jobs import loading, repair
from pagetide.operators import keyed
from pagetide.plans.shared import (
    open_export_topic,
    create_scratch_warehouse,
    page_log,
    union_tables,
    union_keyed_tables,
)
from pagetide.sources.event_log import append_event_log
from pagetide.sources.exports import export_path, read_export
from pagetide.sources.warehouse import KEYED_TABLES
from pagetide.streaming.ingest import count_domain_pages, fan_out_events
from pagetide.streaming.replay import replay, replay_with_restart


def fan_out_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the clean topic into an event log and the six keyed tables, and return the keyed tables' union."""
    warehouse = create_scratch_warehouse(spark)
    replay(
        open_export_topic(spark, data_dir, "clean_messages"),
        fan_out_events,
        warehouse.root,
    )
    return union_keyed_tables(warehouse)


def resume_domain_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Increment the stored domain counters from the clean topic across a stream restart and return them."""
    warehouse = create_scratch_warehouse(spark)
    warehouse.take_over(
        "domain_page_counts", read_export(spark, data_dir, "stored_domain_counts")
    )
    replay_with_restart(
        open_export_topic(spark, data_dir, "clean_messages"),
        count_domain_pages,
        warehouse.root,
    )
    return warehouse["domain_page_counts"].read()


def rebuild_keyed_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the six keyed tables from the event log and return their union."""
    warehouse = create_scratch_warehouse(spark)
    loading.rebuild_keyed_tables(
        spark, export_path(data_dir, "page_log"), warehouse.root
    )
    return union_keyed_tables(warehouse)


def upsert_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the event log into the stored pages; the last write for a page ID wins."""
    return _merge_log(spark, data_dir, "stored_pages", "pages_by_id")


def upsert_user_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the event log into the stored users; the last write wins, even if the name is null."""
    return _merge_log(spark, data_dir, "stored_users", "users")


def insert_new_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the event log into the stored domains; the first write for a domain wins."""
    return _merge_log(spark, data_dir, "stored_domains", "domains_created")


def add_user_day_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Increment the stored daily user counters from the event log."""
    return _merge_log(spark, data_dir, "stored_user_days", "user_page_counts_by_date")


def repair_repeated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the event log, add it to the stored counters, deduplicate, and return retained and removed counts."""
    warehouse = create_scratch_warehouse(spark)
    append_event_log(page_log(spark, data_dir), warehouse["event_log"].path)
    for table, stored in zip(
        repair.COUNTER_TABLES, ["stored_domain_counts", "stored_user_days"]
    ):
        warehouse.take_over(table, read_export(spark, data_dir, stored))
    loading.merge_events(
        spark,
        warehouse["event_log"].path,
        warehouse.root,
        "page_log",
        repair.COUNTER_TABLES,
    )
    repair.repair_repeated_events(spark, warehouse.root)

    def count_by_date(events: DataFrame) -> DataFrame:
        return events.groupBy(F.col("event_date").alias("dt")).agg(
            F.count("*").alias("page_count")
        )

    removed_events = warehouse["removed_events"].read()
    key_columns = ["dt", "domain", "user_id"]
    retained_counts = {"event_log": count_by_date(warehouse["event_log"].read())}
    removed_counts = {"event_log": count_by_date(removed_events)}
    for name in repair.COUNTER_TABLES:
        retained_counts[name], removed_counts[name] = warehouse[
            name
        ].read(), KEYED_TABLES[name](removed_events)
    combined = union_tables(
        retained_counts, [*key_columns, "page_count", F.lit(0).alias("removed_count")]
    ).union(union_tables(removed_counts, [*key_columns, F.lit(0), "page_count"]))
    return keyed.sum_per_key(combined, ["table_name", *key_columns]).withColumnRenamed(
        "dt", "event_date"
    )


def upsert_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of upserting the event log into the stored pages, without writing it."""
    stored = read_export(spark, data_dir, "stored_pages")
    updates = keyed.pages_by_id(page_log(spark, data_dir))
    return keyed.upsert_by_key(stored, updates, ["page_id"]).drop("seq")


def insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored domains plus any new domains from the event log, without writing them."""
    stored = read_export(spark, data_dir, "stored_domains")
    events = page_log(spark, data_dir)
    return keyed.insert_if_absent(
        stored, keyed.domains_first_seen(events), ["domain"]
    ).drop("seq")


def add_to_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored domain counters incremented from the event log, without writing them."""
    stored = read_export(spark, data_dir, "stored_domain_counts")
    return keyed.add_to_counters(
        stored, domain_page_counts(spark, data_dir), ["domain"]
    )


def pages_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's page IDs, with the timestamp of the last event for each."""
    return keyed.pages_by_user(page_log(spark, data_dir)).drop("seq")


def pages_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title, domain and timestamp from the last event for each page ID."""
    return keyed.pages_by_id(page_log(spark, data_dir)).drop("seq")


def latest_user_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name from each user's last event."""
    return keyed.latest_user_names(page_log(spark, data_dir)).drop("seq")


def domains_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamp of each domain's first event."""
    return keyed.domains_first_seen(page_log(spark, data_dir)).drop("seq")


def domain_page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per domain."""
    return keyed.domain_page_counts(page_log(spark, data_dir))


def user_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per day and user."""
    return keyed.user_daily_counts(page_log(spark, data_dir))


def _merge_log(
    spark: SparkSession, data_dir: str, stored: str, table: str
) -> DataFrame:
    warehouse = create_scratch_warehouse(spark)
    warehouse.take_over(table, read_export(spark, data_dir, stored))
    loading.merge_events(
        spark, export_path(data_dir, "page_log"), warehouse.root, "page_log", [table]
    )
    return warehouse[table].read().drop("seq")
