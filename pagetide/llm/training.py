"""Sampling and holdout split helpers for model training."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.llm.frames import sanitized_text

_NUM_FOLDS = 5


def held_out() -> Column:
    """Return whether a row is in the 20% holdout set, based on the CRC-32 of ``doc_id``. Null if the id is null."""
    return F.crc32(F.col("doc_id").cast("string")) % _NUM_FOLDS == 0


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return the distinct ``(text, label)`` pairs of at most ``max_rows`` documents labelled 0 or 1 in ``labels``.

    Sampling is deterministic, based on a hash of the id. Labels with a null id or any other value are ignored, and
    conflicting labels resolve to 1. If an id has several texts, the lexicographically greatest is used. Pairs are
    deduplicated so that a heavily duplicated document cannot dominate training.
    """
    valid_labels = labels.where(
        F.col("doc_id").isNotNull() & F.col(label_col).cast("int").isin(0, 1)
    )
    labels_by_id = valid_labels.groupBy("doc_id").agg(
        F.max(F.col(label_col).cast("int")).alias("label")
    )
    sampled_labels = labels_by_id.orderBy(F.xxhash64("doc_id")).limit(max_rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    return (
        texts.groupBy("doc_id", "label")
        .agg(F.max(sanitized_text()).alias("text"))
        .select("text", "label")
        .distinct()
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(logits / 2)
