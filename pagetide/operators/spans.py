"""Gap-based sessionization: group closely spaced events into runs, such as user sessions.

Events in the same time bucket of width ``gap`` always belong to the same run, so they are pre-aggregated into one
span before any shuffle. The window that merges spans then processes one row per bucket, even for hot keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagetide.functions.times import to_micros, time_bucket_index


def aggregate_slot_spans(
    events: DataFrame, keys: Sequence[str], gap: timedelta
) -> DataFrame:
    """Compute ``run_start``, ``run_end`` and ``page_count`` per key and time bucket of width ``gap``."""
    return (
        events.groupBy(*keys, time_bucket_index("created_at", gap).alias("slot"))
        .agg(
            F.min("created_at").alias("run_start"),
            F.max("created_at").alias("run_end"),
            F.count("*").alias("page_count"),
        )
        .drop("slot")
    )


def merge_spans(
    spans: DataFrame, keys: Sequence[str], gap: timedelta, *aggregates: Column
) -> DataFrame:
    """Merge spans with the same key that overlap or are at most ``gap`` apart.

    The output rows are also spans, so existing runs can be merged with spans from late-arriving events.
    """
    window = Window.partitionBy(*keys).orderBy("run_start")
    max_previous_end = F.max(F.unix_micros("run_end")).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "opens_run", F.unix_micros("run_start") - max_previous_end > to_micros(gap)
        )
        .withColumn("run", F.count_if("opens_run").over(window))
        .groupBy(*keys, "run")
        .agg(
            F.min("run_start").alias("run_start"),
            F.max("run_end").alias("run_end"),
            F.sum("page_count").alias("page_count"),
            *aggregates,
        )
        .drop("run")
    )
