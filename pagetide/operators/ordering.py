"""Skew-tolerant ranking, lag/lead and running aggregates over groups of any size.

A standard window processes each group in one task, which stalls when a bot accounts for a third of the log. Here,
large groups are split into blocks of consecutive rows. Windows run within each block, and one summary row per block
carries state across block boundaries. Boundary placement affects only load balance, never the result.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pagetide.functions.literals import typed_literal
from pagetide.operators.columns import with_computed_once
from pagetide.schemas import WIDE_SEQ
from pagetide.session import shuffle_partitions

# Approximate cap on block boundaries. Each adds at most two summary rows, so the summaries can be broadcast.
MAX_BOUNDARIES = 16_384
_BLOCKS_PER_TASK = 4
_SAMPLES_PER_BLOCK = 20

_POINT = "_point"
_BLOCK = "_block"
_IS_CUT = "_is_cut"


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based row number in ``rank_col``.

    Spark also applies the limit before the shuffle, so each task emits at most ``k`` rows for a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).where(F.col(rank_col) <= k)


def collect_ordered_list(fields: Sequence[str], order: str) -> Column:
    """Collect a small group's ``fields`` into an array sorted by ``order``, skipping rows where ``order`` is null."""
    sortable = F.when(
        F.col(order).isNotNull(), F.struct(order, F.struct(*fields).alias("entry"))
    )
    return F.sort_array(F.collect_list(sortable))["entry"]


def with_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Add each row's 1-based ``position`` in its group and the lag/lead structs ``previous`` and ``following``.

    The structs hold ``columns`` from the adjacent rows and are null at the ends of a group. ``order`` must name
    integer or timestamp columns that uniquely identify a row within its group. If ``df`` is expensive to compute,
    pass a cheaper DataFrame with a similar distribution as ``sized_like`` to sample block boundaries from instead.
    """
    blocks = _split_large_groups(
        df, keys, order, df if sized_like is None else sized_like
    )
    value = F.struct(*columns)
    sort_key = F.struct(*order)
    summaries = _summarize_blocks(
        blocks,
        keys,
        F.count("*").alias("_size"),
        F.min_by(value, sort_key).alias("_first"),
        F.max_by(value, sort_key).alias("_last"),
    )
    summary_window = Window.partitionBy(*keys).orderBy(_BLOCK)
    carryover = F.struct(
        (F.sum("_size").over(summary_window) - F.col("_size")).alias("rows_before"),
        F.lag("_last").over(summary_window).alias("previous"),
        F.lead("_first").over(summary_window).alias("following"),
    )
    block_window = Window.partitionBy(*keys, _BLOCK).orderBy(*order)
    partial_df = blocks.withColumns(
        {
            "position": F.row_number().over(block_window),
            "previous": F.lag(value).over(block_window),
            "following": F.lead(value).over(block_window),
        }
    )
    return _join_block_carryover(partial_df, summaries, keys, carryover).select(
        *df.columns,
        (F.col("position") + F.coalesce("_carried.rows_before", F.lit(0))).alias(
            "position"
        ),
        F.coalesce("previous", "_carried.previous").alias("previous"),
        F.coalesce("following", "_carried.following").alias("following"),
    )


def with_preceding_max(
    df: DataFrame, order: Sequence[str], column: str, out_col: str
) -> DataFrame:
    """Add ``out_col``, the maximum of ``column`` over all preceding rows. It is null for the first row."""
    blocks = _split_large_groups(df, [], order, df)
    summaries = _summarize_blocks(blocks, [], F.max(column).alias(column))
    summary_window = Window.orderBy(_BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    block_window = (
        Window.partitionBy(_BLOCK)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    partial_df = blocks.withColumn(out_col, F.max(column).over(block_window))
    return _join_block_carryover(
        partial_df, summaries, [], F.max(column).over(summary_window)
    ).select(*df.columns, F.greatest(out_col, "_carried").alias(out_col))


def with_running_sum(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], column: str, out_col: str
) -> DataFrame:
    """Add ``out_col``, the running sum of ``column`` within each group, including the current row."""
    blocks = _split_large_groups(df, keys, order, df)
    summaries = _summarize_blocks(blocks, keys, F.sum(column).alias(column))
    summary_window = (
        Window.partitionBy(*keys)
        .orderBy(_BLOCK)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    block_window = (
        Window.partitionBy(*keys, _BLOCK)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partial_df = blocks.withColumn(out_col, F.sum(column).over(block_window))
    return _join_block_carryover(
        partial_df, summaries, keys, F.sum(column).over(summary_window)
    ).select(
        *df.columns, (F.col(out_col) + F.coalesce("_carried", F.lit(0))).alias(out_col)
    )


def _summarize_blocks(
    blocks: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    return blocks.where(F.col(_IS_CUT)).groupBy(*keys, _BLOCK).agg(*aggregates)


def _join_block_carryover(
    df: DataFrame, summaries: DataFrame, keys: Sequence[str], carryover: Column
) -> DataFrame:
    block_id = F.struct(*keys, _BLOCK)
    carryover_df = summaries.select(
        block_id.alias("_block_id"), carryover.alias("_carried")
    )
    df = df.withColumn("_block_id", F.when(F.col(_IS_CUT), block_id))
    return df.join(F.broadcast(carryover_df), "_block_id", "left")


def _split_large_groups(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], sized_like: DataFrame
) -> DataFrame:
    """Add a block number that is non-decreasing in ``order`` within each group, and flag the groups that are split."""
    dtypes = dict(df.dtypes)
    sort_exprs = [F.xxhash64(F.lit(0), *keys)]
    sort_exprs += [_integer_sort_key(name, dtypes[name]) for name in order]
    field_names = [f"axis{index}" for index in range(len(sort_exprs))]
    sort_cols = [
        expr.cast("long").alias(name) for expr, name in zip(sort_exprs, field_names)
    ]

    bounds = _sample_block_boundaries(sized_like.select(*sort_cols))
    schema = ", ".join(f"{name}: long" for name in field_names)
    bounds_array = typed_literal(
        [dict(zip(field_names, bound)) for bound in bounds], f"array<struct<{schema}>>"
    )
    is_split = sort_exprs[0].isin(sorted({bound[0] for bound in bounds}))
    blocks = df.withColumns(
        {_POINT: F.struct(*sort_cols), _IS_CUT: is_split, _BLOCK: F.lit(0)}
    )
    # Bitwise binary search for the number of boundaries at or before each row. With plain projections,
    # the optimizer would inline each step into the next, and planning time would grow exponentially.
    for bit in reversed(range(len(bounds).bit_length())):
        candidate = F.col(_BLOCK) + (1 << bit)
        bound_reached = F.get(bounds_array, candidate - 1) <= F.col(_POINT)
        blocks = with_computed_once(
            blocks, _BLOCK, F.when(bound_reached, candidate).otherwise(F.col(_BLOCK))
        )
    return blocks.drop(_POINT)


def _integer_sort_key(column: str, dtype: str) -> Column:
    """Map a column to a monotonically non-decreasing integer sort key."""
    if dtype == WIDE_SEQ:
        return F.call_function("div", column, F.lit(Decimal(10**20)))
    return F.unix_micros(column) if dtype == "timestamp" else F.col(column)


def _sample_block_boundaries(sort_keys: DataFrame) -> list[tuple[int, ...]]:
    """Return sorted ``(group, order...)`` boundaries that split groups larger than one block.

    Boundaries come from a random sample whose size depends on the number of blocks, not on the data volume.
    """
    num_blocks = min(
        _BLOCKS_PER_TASK * shuffle_partitions(sort_keys.sparkSession), MAX_BOUNDARIES
    )
    fraction = min(1.0, num_blocks * _SAMPLES_PER_BLOCK / max(sort_keys.count(), 1))
    samples = sorted(
        tuple(row) for row in sort_keys.sample(fraction, seed=0).dropna().collect()
    )
    groups = (
        list(group) for _, group in groupby(samples, key=lambda sample: sample[0])
    )
    return [
        bound
        for group in groups
        for bound in group[_SAMPLES_PER_BLOCK::_SAMPLES_PER_BLOCK]
    ]
