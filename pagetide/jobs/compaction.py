"""Compaction of the small files produced by streaming appends."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.functions.literals import typed_literal
from pagetide.sources import files
from pagetide.sources.tables import Layout, Part, Table
from pagetide.sources.warehouse import APPENDED_TABLES, LAYOUTS, Warehouse

TARGET_FILE_BYTES = 128 * 2**20
COMPACTION_RATIO = 0.1


def compact_table(
    table: Table,
    file_bytes: int = TARGET_FILE_BYTES,
    delta_ratio: float = COMPACTION_RATIO,
) -> None:
    """Compact the small files in each partition into fewer files of up to about ``file_bytes``.

    Folders of large files are skipped, so the cost scales with the appended data rather than the table size.
    In keyed tables, rewritten rows with the same key are merged, and a whole partition is rewritten once its
    deltas (rows that may supersede others) reach ``delta_ratio`` of its size. In other tables, the old files are
    replaced only if the row counts match. The commit is atomic, and appends can run concurrently.
    """
    old_parts, target_file_counts = _plan_compaction(table, file_bytes, delta_ratio)
    if not old_parts:
        return
    merge_fn = table.layout.fold
    df = table.scan(old_parts)
    new_parts = table.stage(
        _repartition_for_write(
            merge_fn(df) if merge_fn else df, table.layout, target_file_counts
        ),
        arranged=True,
    )
    if not merge_fn:
        expected = df.count()
        written = table.scan(new_parts).count()
        if written != expected:
            raise RuntimeError(
                f"Compaction of {table.path} wrote {written} of {expected} rows; not applied."
            )
    table.commit(new_parts, old_parts)


def compact_warehouse(
    spark: SparkSession, target: str, file_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Compact the tables that receive appends. Streams can keep running, except in single-writer mode."""
    warehouse = Warehouse(spark, target)
    for name in APPENDED_TABLES:
        compact_table(warehouse[name], file_bytes)


def list_unused_folders(spark: SparkSession, target: str) -> list[str]:
    """List the warehouse folders that no table references, for cleanup by a retention policy.

    The result includes folders that are still being written, and running queries may still read replaced ones,
    so only delete folders that have been listed for longer than the maximum job duration.
    """
    warehouse = Warehouse(spark, target)
    return [folder for name in LAYOUTS for folder in warehouse[name].unused_folders()]


def count_files_per_partition(table: Table) -> Counter[str]:
    """Return the current number of data files in each partition."""
    file_counts = Counter()
    for part in table.parts():
        file_counts[part.partition] += files.count_parquet_files(
            table.spark, table.folder(part)
        )
    return file_counts


def _plan_compaction(
    table: Table, file_bytes: int, delta_ratio: float
) -> tuple[list[Part], dict[str, int]]:
    """Return the parts to rewrite and the target file count for each affected partition."""
    sizes = {
        part: files.total_bytes(table.spark, table.folder(part))
        for part in table.parts()
    }
    file_counts = {
        part: files.count_parquet_files(table.spark, table.folder(part))
        for part in sizes
    }
    parts_by_partition = defaultdict(list)
    for part in sizes:
        parts_by_partition[part.partition].append(part)

    old_parts, target_file_counts = [], {}
    for partition, parts in parts_by_partition.items():
        total_bytes = sum(map(sizes.get, parts))
        full_rewrite = (
            table.layout.fold
            and len(parts) > 1
            and total_bytes - max(map(sizes.get, parts)) >= delta_ratio * total_bytes
        )
        candidates = (
            parts
            if full_rewrite
            else [
                part
                for part in parts
                if sizes[part] < file_counts[part] * file_bytes / 2
            ]
        )
        target_count = math.ceil(sum(map(sizes.get, candidates)) / file_bytes)
        # Range partitioning into multiple files can produce one extra file, which should not trigger another rewrite.
        if full_rewrite or sum(map(file_counts.get, candidates)) > target_count + (
            target_count > 1
        ):
            old_parts += candidates
            target_file_counts[partition] = target_count
    return old_parts, target_file_counts


def _repartition_for_write(
    df: DataFrame, layout: Layout, target_file_counts: dict[str, int]
) -> DataFrame:
    """Repartition to one task per output file. Files within a partition cover disjoint ranges of ``sort_by``."""
    partition = _partition_value(layout)
    sort_columns = layout.sort_by or df.columns
    single_file_partitions = [
        name for name, count in target_file_counts.items() if count == 1
    ]
    subsets = []
    if single_file_partitions:
        task_id = typed_literal(
            {name: i for i, name in enumerate(single_file_partitions)},
            "map<string, int>",
        )[partition]
        subsets.append(
            df.where(partition.isin(single_file_partitions)).repartitionById(
                len(single_file_partitions), task_id
            )
        )
    if num_ranges := sum(target_file_counts.values()) - len(single_file_partitions):
        subsets.append(
            df.where(~partition.isin(single_file_partitions)).repartitionByRange(
                num_ranges, partition, *sort_columns
            )
        )
    return reduce(
        DataFrame.union,
        (subset.sortWithinPartitions(partition, *sort_columns) for subset in subsets),
    )


def _partition_value(layout: Layout) -> Column:
    if layout.partition_key:
        return layout.partition_key()
    return (
        F.col(layout.partition_by).cast("string") if layout.partition_by else F.lit("")
    )
