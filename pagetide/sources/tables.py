"""Versioned Parquet tables with atomic, idempotent writes.

A plain append duplicates rows when a batch is retried, and a failed overwrite corrupts the table. Instead,
every write goes to a new directory, and a small version file then lists the active directories::

    <table>/data/write=<id>/<partition column>=<value>/*.parquet
    <table>/versions/<number>.json

Nothing is overwritten or deleted, so readers see a consistent snapshot during concurrent writes.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Sequence
from contextlib import suppress
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pagetide.schemas import WIDE_SEQ
from pagetide.session import (
    apply_defaults,
    empty_frame,
    fits_broadcast,
    shuffle_partitions,
)
from pagetide.sources import files
from pagetide.sources.parquet import with_wide_seq

# ID prefix for writes whose seq columns use the WIDE_SEQ type.
_WIDE_SEQ_PREFIX = "wide-"


class BatchId(NamedTuple):
    """Idempotency key used to detect a retried write. Batch numbers must increase for each writer."""

    writer: str
    number: int = 0


class Part(NamedTuple):
    """The directory created by one write for one partition. ``partition`` is empty for unpartitioned tables."""

    write: str
    partition: str


@dataclass(frozen=True)
class Layout:
    """Storage layout of a table.

    Attributes:
        schema: Table schema as a DDL string.
        partition_by: Name of the partition column.
        partition_key: Derives the partition column as a string, if it is not part of the schema.
        shuffle: How rows are distributed before writing: ``none`` skips the shuffle, for input in arrival order;
            ``even_shares`` rebalances, for partitions of any size; ``one_file_each`` writes one file per
            partition, for partitions known to be small.
        fold: Merge function that reduces a keyed table to one row per key. It must be associative and
            commutative, and a key must not span partitions.
        sort_by: Columns that compaction sorts by, so that filters on them can skip files.
        key: Non-null key columns of a large table. Lets rows with no later updates bypass the merge function.
    """

    schema: str
    partition_by: str | None = None
    partition_key: Callable[[], Column] | None = None
    shuffle: Literal["none", "even_shares", "one_file_each"] = "none"
    fold: Callable[[DataFrame], DataFrame] | None = None
    sort_by: tuple[str, ...] = ()
    key: tuple[str, ...] = ()


class _Version(NamedTuple):
    number: int
    parts: list[Part]
    last_batches: dict[str, int]


class Table:
    """A versioned Parquet table. Each write to a keyed table must contain one row per key."""

    def __init__(self, spark: SparkSession, path: str, layout: Layout) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.layout = layout
        self.schema = StructType.fromDDL(layout.schema)

    def read(self, first: object = None, last: object = None) -> DataFrame:
        """Read the current snapshot, optionally pruned to the partitions from ``first`` to ``last`` inclusive."""
        return self._current(self.parts(first, last))

    def read_partitions(self, partitions: Collection[str]) -> DataFrame:
        """Read the given partitions from the current snapshot."""
        return self._current(
            [part for part in self.parts() if part.partition in partitions]
        )

    def read_beside(self, rows: DataFrame) -> DataFrame:
        """Read the partitions that ``rows`` map to. Only the partition key's source columns are required."""
        return self.read_partitions(
            {
                name
                for (name,) in rows.select(self.layout.partition_key())
                .distinct()
                .collect()
            }
        )

    def append(self, rows: DataFrame, batch: BatchId | None = None) -> None:
        """Append rows at a cost independent of table size. Duplicate keys are resolved by merge-on-read."""
        if not self.holds(batch):
            self.commit(self.stage(rows), batch=batch)

    def merge(self, rows: DataFrame, batch: BatchId | None = None) -> None:
        """Upsert rows by rewriting the affected partitions (copy-on-write), so that readers need not merge them."""
        if self.holds(batch):
            return
        old_parts = self.parts()
        # Staging the rows first identifies the affected partitions, but is not worth the cost for a small table.
        if (
            self.layout.partition_by is None
            or self.layout.key
            and fits_broadcast(self.scan(old_parts))
        ):
            merged_df = (
                self.layout.fold(self.scan(old_parts).unionByName(self._conform(rows)))
                if old_parts
                else rows
            )
            self.commit(self.stage(merged_df), old_parts, batch)
            return
        new_parts = self.stage(rows)
        old_parts = self.parts_beside(new_parts)
        parts_to_merge = _parts_sharing_partition(old_parts + new_parts)
        merged_parts = (
            self.stage(self._current(parts_to_merge, self._spread), arranged=True)
            if parts_to_merge
            else []
        )
        self.commit(
            merged_parts + sorted(set(new_parts) - set(parts_to_merge)),
            old_parts,
            batch,
        )

    def replace(self, rows: DataFrame, covering: Iterable[BatchId] = ()) -> None:
        """Overwrite the table. List any batches included in ``rows`` in ``covering`` so their replays are ignored."""
        old_parts = self.parts()
        self.commit(self.stage(rows), old_parts, covering=covering)

    def replace_partitions(self, rows: DataFrame) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
        new_parts = self.stage(rows)
        self.commit(new_parts, self.parts_beside(new_parts))

    def holds(self, batch: BatchId | None) -> bool:
        """Return whether ``batch`` has been committed."""
        return batch is not None and _is_batch_committed(self._latest(), batch)

    def last_batches(self) -> list[BatchId]:
        """Return the latest committed batch for each writer."""
        return [BatchId(*entry) for entry in self._latest().last_batches.items()]

    def parts(self, first: object = None, last: object = None) -> list[Part]:
        """List the active parts. The bounds ``first`` and ``last`` are compared to partition values as strings."""
        return [
            part
            for part in self._latest().parts
            if (first is None or part.partition >= str(first))
            and (last is None or part.partition <= str(last))
        ]

    def parts_beside(self, other_parts: Iterable[Part]) -> list[Part]:
        """List the active parts that share a partition with any of ``other_parts``."""
        partitions = {part.partition for part in other_parts}
        return [part for part in self.parts() if part.partition in partitions]

    def scan(self, parts: Sequence[Part]) -> DataFrame:
        """Read the raw rows in ``parts`` without merging duplicate keys."""
        if not parts:
            return empty_frame(self.spark, self.layout.schema)
        schema = f"{self.layout.schema}, write STRING"
        use_wide_seq = any(part.write.startswith(_WIDE_SEQ_PREFIX) for part in parts)
        reader = self.spark.read.schema(
            with_wide_seq(schema) if use_wide_seq else schema
        )
        df = reader.option("basePath", f"{self.path}/data").parquet(
            *map(self.folder, parts)
        )
        return df.select(*self.schema.names)

    def folder(self, part: Part) -> str:
        """Return the directory path of ``part``."""
        write_dir = f"{self.path}/data/write={part.write}"
        return (
            f"{write_dir}/{self.layout.partition_by}={part.partition}"
            if part.partition
            else write_dir
        )

    def stage(self, rows: DataFrame, arranged: bool = False) -> list[Part]:
        """Write new parts that are invisible to readers until committed. Set ``arranged`` to skip repartitioning."""
        apply_defaults(rows.sparkSession)
        partition_col = self.layout.partition_by
        rows = self._conform(rows)
        rows = self._with_partition(rows if arranged else self._spread(rows))
        write_id = _WIDE_SEQ_PREFIX * _has_wide_seq(rows) + uuid.uuid4().hex
        rows.write.parquet(self.folder(Part(write_id, "")), partitionBy=partition_col)
        return self._written(write_id)

    def commit(
        self,
        parts_to_add: Sequence[Part],
        parts_to_drop: Sequence[Part] = (),
        batch: BatchId | None = None,
        covering: Iterable[BatchId] = (),
    ) -> None:
        """Atomically replace ``parts_to_drop`` with ``parts_to_add``, unless ``batch`` is already committed.

        ``covering`` lists additional batches to record as committed. Uses optimistic concurrency: if another
        writer commits first, the commit is retried on top of that writer's version.
        """
        dropped_parts = set(parts_to_drop)
        batches = dict([*covering, batch] if batch else covering)
        while True:
            version = self._latest()
            if batch and _is_batch_committed(version, batch):
                return
            if not dropped_parts <= set(version.parts):
                raise RuntimeError(
                    f"Another job rewrote {self.path} meanwhile; run this one again."
                )
            parts = [
                part for part in version.parts if part not in dropped_parts
            ] + list(parts_to_add)
            manifest = json.dumps(
                {"parts": parts, "last_batches": version.last_batches | batches}
            )
            with suppress(FileExistsError):
                return files.create_text(
                    self.spark, _version_file(self.path, version.number + 1), manifest
                )

    def unused_folders(self) -> list[str]:
        """List directories not referenced by the current version: superseded, orphaned or still being written."""
        data_dir = f"{self.path}/data"
        write_dirs = (
            files.list_names(self.spark, data_dir)
            if files.exists(self.spark, data_dir)
            else []
        )
        all_parts = {
            part
            for name in write_dirs
            for part in self._written(name.removeprefix("write="))
        }
        return sorted(map(self.folder, all_parts - set(self.parts())))

    def _current(
        self,
        parts: list[Part],
        repartition: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Read ``parts``, merging by key in partitions with multiple parts. ``repartition`` applies to merged rows."""
        parts_to_merge = _parts_sharing_partition(parts)
        if not (self.layout.fold and parts_to_merge):
            return self.scan(parts)
        unchanged_df = self.scan(sorted(set(parts) - set(parts_to_merge)))
        to_merge_df = self.scan(parts_to_merge)
        if self.layout.key and not fits_broadcast(to_merge_df):
            base_parts = {
                part.partition: part for part in reversed(parts_to_merge)
            }.values()
            base_df = self.scan(sorted(base_parts))
            delta_df = self.scan(sorted(set(parts_to_merge) - set(base_parts)))
            join_keys = list(self.layout.key)
            if fits_broadcast(delta_keys_df := delta_df.select(join_keys)):
                unchanged_df = unchanged_df.unionByName(
                    base_df.join(F.broadcast(delta_keys_df), join_keys, "left_anti")
                )
                to_merge_df = delta_df.unionByName(
                    base_df.join(F.broadcast(delta_keys_df), join_keys, "left_semi")
                )
        return unchanged_df.unionByName(repartition(self.layout.fold(to_merge_df)))

    def _spread(self, rows: DataFrame) -> DataFrame:
        if self.layout.shuffle == "none":
            return rows
        partition_col = self.layout.partition_by
        with_partition_df = self._with_partition(rows)
        if self.layout.shuffle == "even_shares":
            return with_partition_df.hint("rebalance", partition_col).select(
                rows.columns
            )
        return with_partition_df.repartition(
            shuffle_partitions(self.spark), partition_col
        ).select(rows.columns)

    def _with_partition(self, rows: DataFrame) -> DataFrame:
        partition_fn = self.layout.partition_key
        return (
            rows.withColumn(self.layout.partition_by, partition_fn())
            if partition_fn
            else rows
        )

    def _written(self, write_id: str) -> list[Part]:
        if self.layout.partition_by is None:
            return [Part(write_id, "")]
        prefix = f"{self.layout.partition_by}="
        names = files.list_names(self.spark, self.folder(Part(write_id, "")))
        return [
            Part(write_id, name.removeprefix(prefix))
            for name in names
            if name.startswith(prefix)
        ]

    def _conform(self, rows: DataFrame) -> DataFrame:
        schema = (
            StructType.fromDDL(with_wide_seq(self.layout.schema))
            if _has_wide_seq(rows)
            else self.schema
        )
        return rows.select(
            *(F.col(field.name).cast(field.dataType) for field in schema)
        )

    def _latest(self) -> _Version:
        # Version numbers are contiguous, so an exponential search finds the latest without listing them all.
        version_number, step = 0, 1
        while step:
            found = files.exists(
                self.spark, _version_file(self.path, version_number + step)
            )
            version_number, step = (
                (version_number + step, step * 2)
                if found
                else (version_number, step // 2)
            )
        if version_number == 0:
            return _Version(0, [], {})
        manifest = json.loads(
            files.read_text(self.spark, _version_file(self.path, version_number))
        )
        return _Version(
            version_number,
            [Part(*part) for part in manifest["parts"]],
            manifest["last_batches"],
        )


def is_table(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains a ``Table`` with at least one commit."""
    return files.exists(spark, _version_file(path, 1))


def _parts_sharing_partition(parts: Sequence[Part]) -> list[Part]:
    """Return the parts that share a partition with at least one other part."""
    part_counts = Counter(part.partition for part in parts)
    return [part for part in parts if part_counts[part.partition] > 1]


def _has_wide_seq(rows: DataFrame) -> bool:
    return any(
        name.endswith("seq") and dtype == WIDE_SEQ for name, dtype in rows.dtypes
    )


def _is_batch_committed(version: _Version, batch: BatchId) -> bool:
    return version.last_batches.get(batch.writer, -1) >= batch.number


def _version_file(path: str, version_number: int) -> str:
    return f"{path}/versions/{version_number:010d}.json"
