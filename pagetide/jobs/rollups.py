"""Jobs that maintain the rollup tables.

Hourly partitions are always overwritten in full, so a changed count never leaves a stale row.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime
from functools import partial
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.analytics.sketches import creator_sketches
from pagetide.functions.times import (
    EPOCH,
    HOUR,
    REPORT_HOURS,
    REPORT_LAG_HOURS,
    TimeRange,
    floor_hour,
    start_of_day,
    report_range,
)
from pagetide.operators import rollups
from pagetide.operators.keyed import sum_per_key
from pagetide.session import materialize, run_concurrently
from pagetide.sources.event_log import read_event_log
from pagetide.sources.tables import BatchId, Part
from pagetide.sources.topics import Pace
from pagetide.sources.warehouse import Warehouse
from pagetide.streaming.runner import for_each_batch, stream_events


def refresh_hourly_rollups(
    spark: SparkSession,
    source: str,
    target: str,
    as_of: datetime,
    hours: int = REPORT_HOURS,
    lag_hours: int = REPORT_LAG_HOURS,
) -> None:
    """Recompute the three rollups for the report window at ``as_of`` from the event log at ``source``.

    On an hourly schedule, each hour is computed six times, which picks up late-arriving events. Hours outside the
    window and hours without events are left unchanged.
    """
    events = read_event_log(spark, source, report_range(as_of, hours, lag_hours))
    _replace_hours(Warehouse(spark, target), events, _stage_counts, _stage_top_users)


def write_hourly_rollup(rollup: DataFrame, target: str, table_name: str) -> None:
    """Write ``rollup`` to ``table_name``, overwriting only the hourly partitions it has rows for."""
    Warehouse(rollup.sparkSession, target)[table_name].replace_partitions(rollup)


def replace_domain_hours(
    spark: SparkSession, source: str, target: str, time_range: TimeRange
) -> None:
    """Recompute only the domain rollup, for each full hour in ``time_range`` that has events."""
    write_hourly_rollup(
        rollups.hourly_domain_counts(read_event_log(spark, source, time_range)),
        target,
        "domain_stats",
    )


def backfill_hourly_counts(spark: SparkSession, source: str, target: str) -> None:
    """Compute the domain and bot rollups for every hour of the event log."""
    _replace_hours(
        Warehouse(spark, target), read_event_log(spark, source), _stage_counts
    )


def backfill_hourly_top_users(spark: SparkSession, source: str, target: str) -> None:
    """Compute the top-users rollup, with titles, for every hour of the event log."""
    write_hourly_rollup(
        rollups.top_users_rollup(read_event_log(spark, source)), target, "top_users"
    )


def catch_up_refreshes(
    spark: SparkSession,
    source: str,
    target: str,
    as_of: datetime,
    batch_bytes: int | None = None,
) -> None:
    """Incrementally update ``scheduled_counts`` through the refresh due at the last full hour before ``as_of``.

    Whether a refresh saw or missed an event depends only on its publish time, so the counts are additive. A stream
    ingests each message of the clean topic ``source`` into ``arrived_counts`` exactly once, however late its file
    arrives. Counts that are due and not yet included are then added to ``scheduled_counts``. The stored rows are the
    same whether the job runs hourly or catches up on many hours at once.
    """
    warehouse = Warehouse(spark, target)
    arrived_table = warehouse["arrived_counts"]
    scheduled_table = warehouse["scheduled_counts"]

    def append_batch(events: DataFrame, batch_id: BatchId) -> None:
        arrived_table.append(
            rollups.scheduled_counts(events).withColumn(
                "batch", F.lit(batch_id.number)
            ),
            batch_id,
        )

    trigger = Pace(batch_bytes=batch_bytes)
    for_each_batch(
        stream_events(spark, source, trigger),
        append_batch,
        f"{arrived_table.path}/checkpoint",
        trigger,
    ).awaitTermination()

    def is_included(progress: dict[str, int]) -> Column:
        return (F.col("batch") <= progress["batch"]) & (
            F.col("due_at") <= EPOCH + progress["hour"] * HOUR
        )

    committed = dict(scheduled_table.last_batches())
    due_hour = (floor_hour(as_of) - EPOCH) // HOUR
    latest = {
        "batch": max(dict(arrived_table.last_batches()).values(), default=-1),
        "hour": max(due_hour, committed.get("hour", due_hour)),
    }
    new_counts = (
        arrived_table.read()
        .where(
            is_included(latest) & ~is_included(committed)
            if committed
            else is_included(latest)
        )
        .drop("batch", "due_at")
    )
    batch_ids = [BatchId(*entry) for entry in latest.items()]
    scheduled_table.commit(
        scheduled_table.stage(sum_per_key(new_counts, ["time_start", "domain"])),
        covering=batch_ids,
    )


def store_creator_sketches(
    spark: SparkSession, source: str, target: str, since: date | None = None
) -> None:
    """Write a creator sketch per date and domain, for all dates or from ``since`` onward."""
    time_range = TimeRange(start_of_day(since), datetime.max) if since else None
    sketches = creator_sketches(read_event_log(spark, source, time_range))
    Warehouse(spark, target)["creator_sketches"].replace_partitions(sketches)


def _stage_counts(warehouse: Warehouse, events: DataFrame) -> dict[str, list[Part]]:
    """Stage the domain and bot rollups in a single pass over the events."""
    counts = materialize(rollups.hourly_counts(events), "hourly-counts")
    rollup_dfs = {
        "domain_stats": counts,
        "bot_stats": counts.where(F.col("created_by_bots") > 0),
    }
    return dict(
        zip(
            rollup_dfs,
            run_concurrently(
                warehouse.spark,
                (
                    partial(warehouse[name].stage, rollup_dfs[name])
                    for name in rollup_dfs
                ),
            ),
        )
    )


def _stage_top_users(warehouse: Warehouse, events: DataFrame) -> dict[str, list[Part]]:
    return {"top_users": warehouse["top_users"].stage(rollups.top_users_rollup(events))}


def _replace_hours(
    warehouse: Warehouse, events: DataFrame, *stage_funcs: Callable
) -> None:
    """Recompute the given rollups. An hour that has rows in any of them is overwritten in all of them."""
    results = run_concurrently(
        warehouse.spark,
        (partial(stage_func, warehouse, events) for stage_func in stage_funcs),
    )
    staged = {name: parts for result in results for name, parts in result.items()}
    for name, parts in staged.items():
        warehouse[name].commit(
            parts, warehouse[name].parts_beside(chain.from_iterable(staged.values()))
        )
