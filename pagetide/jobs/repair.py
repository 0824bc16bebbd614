"""Remove redelivered events from the stored event log and the counter tables.

The counters cannot simply be rebuilt, because they may include history that predates the log. Instead, a repair
first records the rows to remove under a unique batch ID. Each table then applies the removal in a single commit
tagged with that ID, so an interrupted repair can resume without subtracting anything twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.operators.joins import skew_join
from pagetide.session import materialize
from pagetide.sources.tables import BatchId
from pagetide.sources.warehouse import KEYED_TABLES, Warehouse

COUNTER_TABLES = ("domain_page_counts", "user_page_counts_by_date")

_PAGE_KEY = ["domain", "page_id"]


def repair_repeated_events(spark: SparkSession, target: str) -> None:
    """Deduplicate the event log by domain and page ID, keeping the first event, and correct both counter tables.

    The removed rows are kept in ``removed_events``. The loader may keep running; run one repair at a time.
    """
    warehouse = Warehouse(spark, target)
    removed_table = warehouse["removed_events"]
    previous_batches = warehouse["removed_events"].last_batches()
    for previous_batch in previous_batches:
        _apply_repair(warehouse, previous_batch)
    batch_id = BatchId(
        "repair", max((batch.number + 1 for batch in previous_batches), default=0)
    )
    removed_table.append(
        _find_duplicate_events(warehouse["event_log"].read()).withColumn(
            "repair", F.lit(batch_id.number)
        ),
        batch_id,
    )
    _apply_repair(warehouse, batch_id)


def _find_duplicate_events(events: DataFrame) -> DataFrame:
    pages = events.groupBy(_PAGE_KEY).agg(
        F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq")
    )
    duplicate_pages = materialize(
        pages.where("first_seq < last_seq").drop("last_seq"), "repeated-pages"
    )
    return skew_join(events, duplicate_pages, _PAGE_KEY).where(
        F.col("seq") > F.col("first_seq")
    )


def _apply_repair(warehouse: Warehouse, batch_id: BatchId) -> None:
    duplicates = (
        warehouse["removed_events"].read().where(F.col("repair") == batch_id.number)
    )
    event_log = warehouse["event_log"]
    # Repair the log first: counters rebuilt from it afterwards inherit the batch ID and need no correction.
    if not event_log.holds(batch_id):
        dates = {
            day
            for (day,) in duplicates.select(F.col("event_date").cast("string"))
            .distinct()
            .collect()
        }
        affected_parts = [part for part in event_log.parts() if part.partition in dates]
        event_log.commit(
            event_log.stage(
                event_log.scan(affected_parts).join(
                    duplicates.select("seq"), "seq", "left_anti"
                )
            ),
            affected_parts,
            batch_id,
        )
    for name in COUNTER_TABLES:
        warehouse[name].merge(
            KEYED_TABLES[name](duplicates).withColumn(
                "page_count", -F.col("page_count")
            ),
            batch_id,
        )
