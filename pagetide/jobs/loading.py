"""Batch jobs that load archived frames into the event log, and the event log into the keyed tables."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide import schemas
from pagetide.operators.ingest import classify_frames, events_from_frames
from pagetide.session import run_concurrently
from pagetide.sources.event_log import get_last_batches, read_event_log
from pagetide.sources.tables import BatchId, Table
from pagetide.sources.topics import FolderTopic
from pagetide.sources.warehouse import KEYED_TABLES, Warehouse


def backfill_event_log(
    spark: SparkSession, source: str, target: str, seq_offset: int = 0
) -> None:
    """Load the frames archived at ``source`` into the event log, using the same rules as the streaming jobs.

    Frames already loaded by an earlier run or by a stream are skipped. If a frame's ``seq`` conflicts with a
    different event in the log, the job fails without committing. ``seq_offset`` is added to every ``seq``,
    to avoid collisions when an archive has its own sequence numbering.
    """
    frames = _read_archived_frames(spark, source, seq_offset)
    _append_new_rows(
        Warehouse(spark, target)["event_log"], events_from_frames(frames), frames
    )


def quarantine_frames(
    spark: SparkSession, source: str, target: str, seq_offset: int = 0
) -> None:
    """Quarantine each rejected frame at ``source`` once, unmodified and with its rejection reason.

    Deduplication and ``seq_offset`` work as in ``backfill_event_log``.
    """
    frames = _read_archived_frames(spark, source, seq_offset)
    rejected = classify_frames(frames).where(F.col("reason").isNotNull())
    _append_new_rows(Warehouse(spark, target)["quarantine"], rejected, frames)


def rebuild_keyed_tables(spark: SparkSession, source: str, target: str) -> None:
    """Rebuild the six keyed tables from the event log at ``source``, overwriting their contents.

    Stop the loader first. If it stopped between writing a batch to the log and to the keyed tables, the
    rebuilt tables include that batch, and skip it when the loader resumes.
    """
    events = read_event_log(spark, source)
    warehouse = Warehouse(spark, target)
    last_batches = get_last_batches(spark, source)
    run_concurrently(
        spark,
        (
            partial(warehouse[name].replace, derive(events), last_batches)
            for name, derive in KEYED_TABLES.items()
        ),
    )


def merge_events(
    spark: SparkSession,
    source: str,
    target: str,
    load_name: str,
    tables: Iterable[str] = tuple(KEYED_TABLES),
) -> None:
    """Merge the events at ``source`` into the keyed tables, using each table's merge logic.

    Each table applies a given ``load_name`` only once, so retries are idempotent.
    """
    events = read_event_log(spark, source)
    warehouse = Warehouse(spark, target)
    batch_id = BatchId(f"load:{load_name}")
    run_concurrently(
        spark,
        (
            partial(warehouse[name].merge, KEYED_TABLES[name](events), batch_id)
            for name in tables
        ),
    )


def _read_archived_frames(
    spark: SparkSession, source: str, seq_offset: int
) -> DataFrame:
    return (
        FolderTopic(spark, source, schemas.FRAME)
        .read()
        .withColumn("seq", F.col("seq") + seq_offset)
    )


def _append_new_rows(table: Table, df: DataFrame, frames: DataFrame) -> None:
    """Append only the new rows of ``df``, which is derived from ``frames``. Raises ``ValueError`` on a seq conflict."""
    if not table.parts():
        table.append(df)
        return
    # The bounds enable data skipping via Parquet statistics, as the table may be far larger than the archive.
    min_seq, max_seq = frames.agg(F.min("seq"), F.max("seq")).first()
    row_hash = F.xxhash64(*table.schema.names).alias("content")
    existing = (
        table.read()
        .where(F.col("seq").between(min_seq, max_seq))
        .select("seq", row_hash)
    )
    new_parts = table.stage(
        df.select("*", row_hash).join(existing, existing.columns, "left_anti")
    )
    if (
        conflict := table.scan(new_parts)
        .select("seq")
        .join(existing, "seq", "left_semi")
        .first()
    ):
        raise ValueError(
            f"{table.path} has another row with seq {conflict.seq}. Load this archive with a seq offset."
        )
    table.commit(new_parts)
