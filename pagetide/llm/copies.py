"""MinHash deduplication of exact and near duplicates, without shuffling text or comparing pairs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.llm.frames import store
from pagetide.llm.shingles import ShingleSets
from pagetide.llm.words import mix64
from pagetide.operators.joins import skew_join

_SHINGLE_WORDS = 3
_NUM_BANDS = 8
_HASHES_PER_BAND = 4


def compute_minhash_keys(texts: pa.Array) -> pa.Array:
    """Return a list of MinHash LSH band keys for each text.

    Exact duplicates share all keys. Two texts share at least one key with probability 98.5% at a Jaccard similarity
    of 80%, and with probability 0.08% at a similarity of 10%.
    """
    shingles = ShingleSets.of(texts, _SHINGLE_WORDS)
    non_empty = np.flatnonzero(shingles.sizes())
    keys = np.zeros((len(texts), _NUM_BANDS), np.uint64)
    for index, multiplier in enumerate(
        mix64(np.arange(1, _NUM_BANDS * _HASHES_PER_BAND + 1, dtype=np.uint64)) | 1
    ):
        keys[non_empty, index % _NUM_BANDS] += mix64(
            np.minimum.reduceat(
                shingles.values * multiplier, shingles.offsets[non_empty]
            )
        )
    return pa.ListArray.from_arrays(
        np.arange(len(texts) + 1) * _NUM_BANDS, keys.ravel().view(np.int64)
    )


def deduplicate_by_cohort(df: DataFrame, cohorts: Sequence[Column]) -> DataFrame:
    """Return distinct ``(cohort, draw, vector)`` rows that share no ``copy_keys`` with a lower ``draw`` in their cohort.

    ``cohorts`` evaluate to a row's cohort names, and the last cohort is the whole corpus. ``draw`` is a hash of the
    row's content, including its keys, so exact duplicates have the same value regardless of ``doc_id``.

    The whole corpus is deduplicated first. A row with no key collisions there has no duplicate in any cohort, so only
    the remaining rows are checked again within the narrower cohorts.
    """
    corpus_representatives = store(
        _select_representatives(df), "leading-copies"
    ).withColumn("leads_corpus", F.lit(True))
    flagged = skew_join(
        df, corpus_representatives, ["draw"], "left", spread_by="doc_id"
    ).fillna({"alone": False})
    flagged = store(flagged.drop("doc_id"), "marked-copies")

    duplicates = flagged.where(~F.col("alone")).withColumn(
        "cohort", F.explode(F.array(*cohorts))
    )
    cohort_representatives = _select_representatives(
        duplicates.where(F.col("cohort") != cohorts[-1]), "cohort"
    ).withColumn("leads_cohort", F.lit(True))
    deduplicated = (
        duplicates.dropDuplicates(["cohort", "draw"])
        .join(cohort_representatives, ["cohort", "draw"], "left")
        .where("leads_corpus OR leads_cohort")
        .select("cohort", "draw", "vector")
    )
    # Union per cohort: adjacent copies of a vector would compress so well that each read task would get twice the rows.
    singleton_dfs = [
        flagged.where("alone").select(cohort.alias("cohort"), "draw", "vector")
        for cohort in cohorts
    ]
    return reduce(DataFrame.union, singleton_dfs, deduplicated)


def _select_representatives(df: DataFrame, *group_cols: str) -> DataFrame:
    """Return each ``draw`` that is the minimum for all of its keys, with ``alone`` true if no other row shares any.

    Map-side partial aggregation reduces a duplicate group of any size to a few rows before each shuffle.
    """
    exploded = df.select(*group_cols, "draw", F.explode("copy_keys").alias("key"))
    min_per_key = exploded.groupBy(*group_cols, "key").agg(
        F.min("draw").alias("draw"), F.count("*").alias("holders")
    )
    candidates = min_per_key.groupBy(*group_cols, "draw").agg(
        F.count("*").alias("keys"), (F.max("holders") == 1).alias("alone")
    )
    return candidates.where(F.col("keys") == _NUM_BANDS).drop("keys")
