"""Joins for skewed data, where one join key accounts for a large share of the rows.

Adaptive query execution splits a skewed partition only if no aggregate reuses the join's shuffle, and here one
often does, so hot keys are salted explicitly. Salts are row hashes, so they are deterministic across task retries.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.session import fits_broadcast, materialize, shuffle_partitions

# Hot keys are detected from a random sample. No key outside the top 200 can hold more than 0.5% of the rows.
_SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_ROWS = 10
_MAX_HOT_KEYS = 200

_SALT, _SECOND_SALT = "_salt", "_second_salt"


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: str = "seq",
) -> DataFrame:
    """Join a possibly skewed ``left`` to an unskewed ``right``. Supports inner, left and left semi joins.

    ``right`` must be read directly from files, e.g. via ``materialize``, and is broadcast if the files are small.
    Otherwise hot keys are salted across all tasks by ``spread_by``, a ``left`` column that varies within a key.
    """
    if fits_broadcast(right):
        return left.join(F.broadcast(right), list(keys), how)
    left, right = _salt_hot_keys(
        left, right, keys, _find_hot_keys(left, keys), spread_by, _SALT
    )
    return left.join(right, [*keys, _SALT], how).drop(_SALT)


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, spread_by: str = "seq"
) -> DataFrame:
    """Semi-join ``df`` on all columns of ``keys_df``, whose rows should be distinct."""
    return skew_join(
        df, materialize(keys_df, "wanted-keys"), keys_df.columns, "left_semi", spread_by
    )


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    spread_left_by: str,
    spread_right_by: str,
) -> DataFrame:
    """Inner-join two DataFrames, either of which may be skewed. Both must be read directly from files."""
    if fits_broadcast(left) or fits_broadcast(right):
        return left.join(right, list(keys))
    left_hot_keys = _find_hot_keys(left, keys)
    right_hot_keys = _find_hot_keys(right, keys)
    left_dominant = set(left_hot_keys - right_hot_keys)
    left, right = _salt_hot_keys(
        left, right, keys, left_dominant, spread_left_by, _SALT
    )
    right, left = _salt_hot_keys(
        right,
        left,
        keys,
        set(right_hot_keys) - left_dominant,
        spread_right_by,
        _SECOND_SALT,
    )
    return left.join(right, [*keys, _SALT, _SECOND_SALT]).drop(_SALT, _SECOND_SALT)


def salted_lookup(
    requests: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join arbitrarily skewed ``requests`` to ``lookup_df``, which has one row per key.

    Every request is salted, and lookup rows are replicated only for the salts in use. No upfront sampling is
    needed, so ``lookup_df`` can be any DataFrame of any size and the result stays lazy.
    """
    num_salts = shuffle_partitions(requests.sparkSession)
    salted = requests.withColumn(
        _SALT, F.pmod(F.xxhash64(*requests.columns), F.lit(num_salts))
    )
    replicated = salted.select(*keys, _SALT).distinct().join(lookup_df, list(keys))
    return salted.join(replicated, [*keys, _SALT], "left").drop(_SALT)


def _find_hot_keys(df: DataFrame, keys: Sequence[str]) -> Counter[int]:
    """Return sampled row counts for the most frequent key hashes. These affect load balance, not correctness."""
    key_counts = (
        df.select(F.xxhash64(*keys).alias("key"))
        .sample(_SAMPLE_FRACTION, seed=0)
        .groupBy("key")
        .count()
    )
    hot_keys = (
        key_counts.where(F.col("count") >= _MIN_SAMPLED_ROWS)
        .orderBy(F.desc("count"))
        .limit(_MAX_HOT_KEYS)
    )
    return Counter(dict(hot_keys.collect()))


def _salt_hot_keys(
    skewed: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    hot_hashes: Iterable[int],
    spread_by: str,
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Salt hot-key rows in ``skewed`` and replicate those in ``other`` for every salt. Remaining rows get salt 0."""
    # Hashes depend on the data type, so cast the join keys to the same types on both sides.
    key_hash = F.xxhash64(
        *(F.col(key).try_cast(dtype) for key, dtype in skewed.select(*keys).dtypes)
    )
    num_salts = F.when(
        key_hash.isin(sorted(hot_hashes)), shuffle_partitions(skewed.sparkSession)
    ).otherwise(1)
    return (
        skewed.withColumn(
            salt_col, F.pmod(F.xxhash64(spread_by), num_salts).cast("int")
        ),
        other.withColumn(salt_col, F.explode(F.sequence(F.lit(0), num_salts - 1))),
    )
