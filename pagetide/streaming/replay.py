"""Replay an archive through a streaming job, in batches sized for the cluster."""

from __future__ import annotations

import math
from collections.abc import Callable
from itertools import pairwise

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pagetide import schemas
from pagetide.functions.literals import typed_literal
from pagetide.session import estimate_size_bytes, new_scratch_path
from pagetide.sources import files
from pagetide.sources.tables import BatchId
from pagetide.sources.topics import AVAILABLE_NOW, FolderTopic, Pace
from pagetide.streaming.runner import EVENT_FILES

BATCH_BYTES_PER_CORE = 256 * 2**20

StreamingJob = Callable[[SparkSession, str, str, str, Pace], StreamingQuery]


def replay(
    archive: FolderTopic, job: StreamingJob, target: str, batch_bytes: int | None = None
) -> None:
    """Run ``job`` over all of ``archive``, with no guarantee of ``seq`` order."""
    trigger_config = Pace(batch_bytes=batch_bytes or default_batch_bytes(archive.spark))
    checkpoint = new_scratch_path(archive.spark, "checkpoint")
    job(
        archive.spark, _source_location(archive), target, checkpoint, trigger_config
    ).awaitTermination()


def replay_in_order(
    archive: FolderTopic, job: StreamingJob, target: str, batch_bytes: int | None = None
) -> None:
    """Run ``job`` over all of ``archive``, with batches in ascending ``seq`` order.

    Archive files may not be in arrival order, so the archive is copied once, range-partitioned by ``seq``.
    The partitions are added to a topic one at a time, and the job runs to completion after each.
    """
    spark = archive.spark
    checkpoint = new_scratch_path(archive.spark, "checkpoint")
    df = archive.read()
    num_batches = math.ceil(
        estimate_size_bytes(df) / (batch_bytes or default_batch_bytes(spark))
    )
    topic = FolderTopic(spark, new_scratch_path(spark, "replay"), archive.schema)
    staging_path = f"{topic.path}/_waiting"
    boundaries = typed_literal(
        _seq_boundaries(df, num_batches), f"array<{schemas.WIDE_SEQ}>"
    )
    range_index = F.size(F.filter(boundaries, lambda boundary: boundary < F.col("seq")))
    df.withColumn("range", F.lpad(range_index.cast("string"), 10, "0")).write.parquet(
        staging_path, partitionBy="range"
    )
    # Ensure there is a first batch even for an empty archive, so that the job creates its target.
    df.limit(0).write.parquet(f"{staging_path}/range={0:010d}", mode="ignore")
    for name in files.list_names(spark, staging_path):
        if name.startswith("range="):
            files.commit_staged_path(
                spark, f"{staging_path}/{name}", f"{topic.path}/{name}"
            )
            job(
                spark, _source_location(topic), target, checkpoint, AVAILABLE_NOW
            ).awaitTermination()


def replay_with_restart(
    archive: FolderTopic, job: Callable[..., StreamingQuery], target: str
) -> None:
    """Test recovery by injecting a failure into ``job``, then restarting it from its checkpoint.

    The failure occurs after the first batch is written but before Spark checkpoints it, with input remaining.
    The restarted job receives the same batch again. ``job`` must accept an ``on_stored`` callback.
    """
    spark = archive.spark
    checkpoint = new_scratch_path(archive.spark, "checkpoint")
    topic = archive
    if len(archive.read().inputFiles()) < 2:
        # A file stream reads whole files, so a single file would leave no input for the restart.
        topic = FolderTopic(spark, new_scratch_path(spark, "replay"), archive.schema)
        archive.read().repartition(
            max(2, spark.sparkContext.defaultParallelism), "seq"
        ).write.parquet(topic.path)
    trigger_config = Pace(
        batch_bytes=min(
            estimate_size_bytes(topic.read()) * 2 // 3, default_batch_bytes(spark)
        )
    )
    interrupted_batches = []

    def inject_failure(batch: BatchId) -> None:
        interrupted_batches.append(batch)
        raise InterruptedError(
            f"Planned stop after batch {batch.number}; the job will be restarted."
        )

    try:
        job(
            spark,
            _source_location(topic),
            target,
            checkpoint,
            trigger_config,
            on_stored=inject_failure,
        ).awaitTermination()
    except StreamingQueryException:
        if not interrupted_batches:
            raise
    job(
        spark, _source_location(topic), target, checkpoint, trigger_config
    ).awaitTermination()


def split_by_seq_range(df: DataFrame, num_ranges: int) -> list[DataFrame]:
    """Split ``df`` into at most ``num_ranges`` consecutive ``seq`` ranges of roughly equal size."""
    seq, unbounded = F.col("seq"), F.lit(True)
    return [
        df.where(
            (unbounded if low is None else seq > low)
            & (unbounded if high is None else seq <= high)
        )
        for low, high in pairwise([None, *_seq_boundaries(df, num_ranges), None])
    ]


def default_batch_bytes(spark: SparkSession) -> int:
    """Return a batch size that gives each core a few tasks while limiting the work lost if the job fails."""
    return spark.sparkContext.defaultParallelism * BATCH_BYTES_PER_CORE


def _seq_boundaries(df: DataFrame, num_ranges: int) -> list[int]:
    probabilities = [i / num_ranges for i in range(1, num_ranges)]
    return (
        sorted(set(map(int, df.approxQuantile("seq", probabilities, 0.1 / num_ranges))))
        if probabilities
        else []
    )


def _source_location(topic: FolderTopic) -> str:
    return EVENT_FILES + topic.path if topic.schema == schemas.EVENT else topic.path
