"""The warehouse: a root directory with one subdirectory per table."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from datetime import datetime
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide import schemas
from pagetide.functions.times import (
    DAY,
    HOUR,
    TimeRange,
    as_utc,
    elapsed,
    time_bucket_index,
    utc_date,
    format_utc,
)
from pagetide.operators import keyed, rollups
from pagetide.sources import files
from pagetide.sources.tables import BatchId, Layout, Table

MergeFn = Callable[[DataFrame], DataFrame]

# Default bucket count for the large keyed tables. Override it with ``create_warehouse``.
KEY_BUCKETS = 8
# Partition for bot runs lasting a day or more. Shorter runs are partitioned by end date.
LONG_RUNS = "long"

_BUCKET = "bucket"
_SCHEDULED_COUNTS_SCHEMA = "domain STRING, first_count BIGINT, page_count BIGINT, created_by_bots BIGINT, missed_count BIGINT"
_SEEN_PAGE_SCHEMA = "seq BIGINT, domain STRING, created_at TIMESTAMP, page_id BIGINT"


def _hourly_layout(
    columns: str, merge_fn: MergeFn | None = None, shuffle: str = "one_file_each"
) -> Layout:
    """Build a rollup layout partitioned by ``time_start``, e.g. ``hour=2024-01-03T050000``."""

    def partition_key() -> Column:
        return F.translate(format_utc("time_start"), " :", "T")

    return Layout(
        f"time_start TIMESTAMP, {columns}", "hour", partition_key, shuffle, merge_fn
    )


def _hour_key(timestamp: datetime) -> str:
    return as_utc(timestamp).strftime("%Y-%m-%dT%H%M%S")


def _daily_layout(
    column: str,
    schema: str,
    merge_fn: MergeFn | None = None,
    shuffle: str = "one_file_each",
) -> Layout:
    """Build a layout partitioned by the UTC date of the timestamp ``column``."""
    return Layout(
        schema, "day", lambda: utc_date(column).cast("string"), shuffle, merge_fn
    )


def _epoch_hour_layout(schema: str, title_column: str) -> Layout:
    """Build a page layout partitioned by creation time, in hours since the epoch."""
    return Layout(
        schema,
        "hour",
        lambda: time_bucket_index("created_at", HOUR).cast("string"),
        "even_shares",
        sort_by=(title_column, "seq"),
    )


def _bucketed_layout(schema: str, *keys: str) -> Layout:
    """Build a last-write-wins layout for a large table, hash-bucketed on the first key column."""
    return Layout(
        schema,
        _BUCKET,
        partial(_hash_bucket, keys[0], KEY_BUCKETS),
        "even_shares",
        _last_write_wins(*keys),
        keys,
        keys,
    )


def _hash_bucket(column: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(F.col(column).cast("long")), F.lit(buckets)).cast("string")


def _run_partition() -> Column:
    return F.when(elapsed("run_start", "run_end", DAY) > 0, LONG_RUNS).otherwise(
        utc_date("run_end").cast("string")
    )


def _apply_run_retractions(entries: DataFrame) -> DataFrame:
    """Sum the counts per run and drop superseded runs, which are retracted by a row with the negated count."""
    return keyed.sum_per_key(entries, entries.drop("page_count").columns).where(
        F.col("page_count") != 0
    )


def _last_write_wins(*keys: str) -> MergeFn:
    return partial(keyed.last_per_key, keys=keys)


def _first_write_wins(*keys: str) -> MergeFn:
    return partial(keyed.first_per_key, keys=keys)


def _merge_by_sum(*keys: str) -> MergeFn:
    return partial(keyed.sum_per_key, keys=keys)


def _merge_by_max(total: str, *keys: str) -> MergeFn:
    return partial(keyed.largest_per_key, keys=keys, total=total)


def _rerank_top_users(lists: DataFrame) -> DataFrame:
    counts = keyed.largest_per_key(
        lists.drop("user_rank"), rollups.USER_HOUR_KEYS, "page_count"
    )
    return rollups.hourly_top_users(counts)


LAYOUTS = {
    # All events, duplicates removed by repairs, and rejected frames.
    "event_log": Layout(
        f"{schemas.EVENT}, event_date DATE", "event_date", sort_by=("created_at", "seq")
    ),
    "removed_events": Layout(f"{schemas.EVENT}, event_date DATE, repair INT"),
    "quarantine": _daily_layout(
        "received_at",
        f"{schemas.FRAME}, reason STRING, missing_fields STRING",
        shuffle="even_shares",
    ),
    # Keyed tables that serve lookups.
    "pages_by_user": _bucketed_layout(
        "user_id BIGINT, page_id BIGINT, dt TIMESTAMP, seq BIGINT", "user_id", "page_id"
    ),
    "pages_by_id": _bucketed_layout(
        "page_id BIGINT, page_title STRING, domain STRING, dt TIMESTAMP, seq BIGINT",
        "page_id",
    ),
    "users": _bucketed_layout(
        "user_id BIGINT, user_name STRING, seq BIGINT", "user_id"
    ),
    "domains_created": Layout(
        "domain STRING, created_at TIMESTAMP, seq BIGINT",
        fold=_first_write_wins("domain"),
    ),
    "domain_page_counts": Layout(
        "domain STRING, page_count BIGINT", fold=_merge_by_sum("domain")
    ),
    "user_page_counts_by_date": Layout(
        "dt DATE, user_id BIGINT, page_count BIGINT",
        partition_by="dt",
        shuffle="even_shares",
        fold=_merge_by_sum("dt", "user_id"),
    ),
    # Rollups that serve the hourly reports.
    "domain_stats": _hourly_layout("domain STRING, page_count BIGINT"),
    "bot_stats": _hourly_layout("domain STRING, created_by_bots BIGINT"),
    "top_users": _hourly_layout(
        "user_rank INT, user_id BIGINT, user_name STRING, page_count BIGINT, page_titles ARRAY<STRING>",
        shuffle="none",
    ),
    "scheduled_counts": _hourly_layout(
        _SCHEDULED_COUNTS_SCHEMA, _merge_by_sum("time_start", "domain")
    ),
    "arrived_counts": _daily_layout(
        "due_at",
        f"batch INT, due_at TIMESTAMP, time_start TIMESTAMP, {_SCHEDULED_COUNTS_SCHEMA}",
    ),
    # Tables maintained by streaming jobs.
    "live_hourly_counts": _daily_layout(
        "time_start",
        "time_start TIMESTAMP, domain STRING, page_count BIGINT, created_by_bots BIGINT",
        _merge_by_max("page_count", "time_start", "domain"),
    ),
    "live_sliding_counts": _daily_layout(
        "window_start",
        "window_start TIMESTAMP, window_end TIMESTAMP, domain STRING, page_count BIGINT, "
        "created_by_bots BIGINT, bot_share DOUBLE",
        _merge_by_max("page_count", "window_start", "domain"),
    ),
    "live_top_users": _daily_layout(
        "time_start",
        "time_start TIMESTAMP, user_rank INT, user_id BIGINT, user_name STRING, page_count BIGINT",
        _rerank_top_users,
    ),
    "ingest_health": _daily_layout(
        "time_start",
        "time_start TIMESTAMP, frame_count BIGINT, published_count BIGINT, clean_count BIGINT, "
        "logged_count BIGINT",
        _merge_by_max("frame_count", "time_start"),
    ),
    "heavy_creators": Layout(
        "event_date DATE, day_count BIGINT, creators ARRAY<STRUCT<user_id: BIGINT, estimated_count: BIGINT>>",
        fold=_merge_by_max("day_count", "event_date"),
    ),
    "closed_hours": _daily_layout(
        "time_start", "time_start TIMESTAMP, domain STRING, page_count BIGINT"
    ),
    "open_hours": Layout("time_start TIMESTAMP, domain STRING, page_count BIGINT"),
    "bot_runs": Layout(
        "user_id BIGINT, domain STRING, run_start TIMESTAMP, run_end TIMESTAMP, page_count BIGINT",
        partition_by="day",
        partition_key=_run_partition,
        shuffle="even_shares",
        fold=_apply_run_retractions,
    ),
    "known_names": _bucketed_layout(
        "user_id BIGINT, user_name STRING, seq BIGINT", "user_id"
    ),
    "rename_alerts": Layout(
        "seq BIGINT, user_id BIGINT, old_name STRING, new_name STRING"
    ),
    "seen_pages": _epoch_hour_layout(
        f"{_SEEN_PAGE_SCHEMA}, page_title STRING", "page_title"
    ),
    "seen_redirects": _epoch_hour_layout(
        f"{_SEEN_PAGE_SCHEMA}, target_title STRING", "target_title"
    ),
    "redirect_matches": Layout(
        "redirect_seq BIGINT, target_seq BIGINT, domain STRING, target_title STRING, gap_seconds BIGINT"
    ),
    # Sketches for approximate distinct counts of creators.
    "creator_sketches": Layout(
        "event_date DATE, domain STRING, page_count BIGINT, sketch BINARY",
        partition_by="event_date",
        shuffle="one_file_each",
    ),
}

# Tables that grow by appends and need compaction. For the others, jobs rewrite the data they change.
APPENDED_TABLES = (
    "event_log",
    "quarantine",
    "pages_by_user",
    "pages_by_id",
    "users",
    "user_page_counts_by_date",
    "scheduled_counts",
    "arrived_counts",
    "closed_hours",
    "rename_alerts",
    "bot_runs",
    "seen_pages",
    "seen_redirects",
    "redirect_matches",
)

# The transformation that derives each keyed table from events.
KEYED_TABLES = {
    "pages_by_user": keyed.pages_by_user,
    "pages_by_id": keyed.pages_by_id,
    "users": keyed.latest_user_names,
    "domains_created": keyed.domains_first_seen,
    "domain_page_counts": keyed.domain_page_counts,
    "user_page_counts_by_date": keyed.user_daily_counts,
}
ROLLUP_TABLES = ("domain_stats", "bot_stats", "top_users")


class Warehouse:
    """Catalog of the tables under ``root``, accessed by name: ``warehouse["event_log"].read()``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    def __getitem__(self, name: str) -> Table:
        layout = LAYOUTS[name]
        if layout.partition_by == _BUCKET:
            layout = replace(
                layout,
                partition_key=partial(_hash_bucket, layout.key[0], self.key_buckets),
            )
        return Table(self.spark, f"{self.root}/{name}", layout)

    @cached_property
    def key_buckets(self) -> int:
        """The bucket count for the large keyed tables."""
        buckets_path = _buckets_file(self.root)
        return (
            int(files.read_text(self.spark, buckets_path))
            if files.exists(self.spark, buckets_path)
            else KEY_BUCKETS
        )

    def take_over(self, name: str, df: DataFrame) -> None:
        """Import rows from a legacy system, treating them as older than any event. Applies only once per table."""
        self[name].merge(df.withColumn("seq", F.lit(None)), BatchId("take-over"))

    def read_hours(self, name: str, time_range: TimeRange) -> DataFrame:
        """Read an hourly rollup for the whole hours in ``time_range``, without listing other partitions."""
        return self[name].read(
            _hour_key(time_range.start), _hour_key(time_range.end - HOUR)
        )


def create_warehouse(
    spark: SparkSession, target: str, key_buckets: int = KEY_BUCKETS
) -> None:
    """Create a warehouse whose page and user tables have ``key_buckets`` buckets. The count cannot be changed later.

    A lookup reads one bucket, and a batch writes one file per bucket. Allow one bucket for every few gigabytes of
    expected page data. A warehouse created implicitly by writing to it uses the default count.
    """
    if files.exists(spark, target) and files.list_names(spark, target):
        raise FileExistsError(f"{target} is in use already.")
    if key_buckets < 1:
        raise ValueError("A table has at least one bucket.")
    files.create_text(spark, _buckets_file(target.rstrip("/")), str(key_buckets))


def _buckets_file(root: str) -> str:
    return f"{root}/key-buckets.txt"
