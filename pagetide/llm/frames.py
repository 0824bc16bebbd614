"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pagetide.session import fits_broadcast, materialize

# Tasks process about this many bytes of text at a time, which keeps their arrays small enough for the CPU cache.
SLICE_SIZE = 1 << 19
# Arrow batch size in bytes, unless the session configures one. Each batch is buffered off-heap several times, in both
# the JVM and the Python worker, so Spark's 64 MB default would cost hundreds of MB per core.
BATCH_SIZE = 4 << 20

_MAX_FILTER_SLOTS = 1 << 19
_KEYS_PER_SLOT = 6
_SATURATED_KEYS_PER_SLOT = 32
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def row_key() -> Column:
    """Return a non-null struct key that sorts by ``doc_id`` and distinguishes different texts with the same id."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def temp_column_name() -> str:
    """Generate a temporary column name that does not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex.translate(str.maketrans('0123456789', 'ghijklmnop'))}"


def with_arrow_columns(
    rows: DataFrame,
    compute: Callable[..., Sequence],
    schema: str,
    *inputs: Column,
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Add the columns in ``schema`` using ``compute``, which maps Arrow arrays of ``inputs`` to one array per column.

    ``inputs`` defaults to the full text. The first input must contain non-null strings, bytes or lists; its size
    determines how rows are sliced before they are passed to ``compute``.
    """
    _limit_arrow_batch_size(rows)
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(result_type))

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            for start, stop in slice_bounds(columns[0], slice_size):
                results = compute(*(column[start:stop] for column in columns))
                arrays = [
                    pa.array(result, field.type)
                    for result, field in zip(results, fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)
        pa.default_memory_pool().release_unused()

    # Spark would inline a deterministic UDF into every filter on its output, evaluating it twice.
    udf = F.arrow_udf(evaluate, result_type).asNondeterministic()
    udf_input = F.struct(
        *(
            column.alias(f"input{index}")
            for index, column in enumerate(inputs or [sanitized_text()])
        )
    )
    result_col = temp_column_name()
    result_df = rows.withColumn(result_col, udf(udf_input))
    return result_df.withColumns(
        {name: F.col(result_col)[name] for name in result_type.names}
    ).drop(result_col)


def map_batches(
    rows: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterator[Sequence]],
    schema: str,
) -> DataFrame:
    """Apply ``mapInArrow`` with a ``transform`` that yields plain sequences of columns in ``schema`` order."""
    _limit_arrow_batch_size(rows)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def evaluate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in transform(batches):
            if len(columns) and len(columns[0]):
                arrays = [
                    pa.array(column, field.type)
                    for column, field in zip(columns, arrow_schema, strict=True)
                ]
                yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(evaluate, schema)


def slice_bounds(values: pa.Array, size: int = SLICE_SIZE) -> Iterator[tuple[int, int]]:
    """Return row ranges of about ``size`` bytes or list elements each. Individual values are never split."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_nested(values.type)
        else pc.binary_length(values)
    )
    slice_ids = np.cumsum(lengths.to_numpy(), dtype=np.int64) // size
    return pairwise(
        [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(values)]
    )


def iter_text_slices(
    batches: Iterator[pa.RecordBatch], size: int = SLICE_SIZE
) -> Iterator[pa.RecordBatch]:
    """Split each batch into slices containing about ``size`` bytes of the ``text`` column."""
    for batch in batches:
        for start, stop in slice_bounds(batch["text"], size):
            yield batch[start:stop]


def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of each batch as tuples."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def store(rows: DataFrame, name: str) -> DataFrame:
    """Materialize ``rows`` in the shared directory, clean up the upstream shuffle files, and read the result back.

    Joins broadcast a materialized table only if its measured size allows it. Otherwise both sides are shuffled, and
    adaptive query execution splits skewed keys across tasks.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(rows, name)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def split_by_bloom_filter(
    rows: DataFrame, lookup_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into candidates whose ``key`` may be in the materialized ``lookup_df`` and definite non-matches.

    A subsequent join only needs to shuffle the candidates. The Bloom filter is broadcast as at most
    ``_MAX_FILTER_SLOTS`` bitmasks. If there are enough keys to saturate it, every row is a candidate.
    """
    num_keys = lookup_df.count()
    if num_keys > _SATURATED_KEYS_PER_SLOT * _MAX_FILTER_SLOTS:
        return rows, rows.limit(0)
    slot_col = temp_column_name()
    bits_col = temp_column_name()
    slot_index = F.pmod(
        F.xxhash64(key), F.lit(min(num_keys // _KEYS_PER_SLOT + 1, _MAX_FILTER_SLOTS))
    )
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(xxhash64({key}), {shift}) & 63))"
            for shift in (40, 46, 52, 58)
        )
    )
    bloom_filter = lookup_df.groupBy(slot_index.alias(slot_col)).agg(
        F.bit_or(mask).alias(bits_col)
    )
    probed = rows.withColumn(slot_col, slot_index).join(
        F.broadcast(bloom_filter), slot_col, "left"
    )
    might_match = F.zeroifnull(bits_col).bitwiseAND(mask) == mask
    return probed.where(might_match).drop(slot_col, bits_col), probed.where(
        ~might_match
    ).drop(slot_col, bits_col)


def join_findings(docs: DataFrame, findings: DataFrame, how: str = "left") -> DataFrame:
    """Left, semi or anti join ``docs`` to materialized ``findings``, which must be unique on the ``row`` key.

    Findings are broadcast if their files are small. Otherwise only documents that pass a Bloom filter are shuffled.
    """
    join_key = temp_column_name()
    finding_cols = findings.drop("row").columns if how == "left" else []
    keyed = docs.withColumn(join_key, row_key()).drop(*finding_cols)
    findings = findings.withColumnRenamed("row", join_key)
    if fits_broadcast(findings):
        return keyed.join(F.broadcast(findings), join_key, how).drop(join_key)
    candidates, unmatched = split_by_bloom_filter(keyed, findings, join_key)
    joined = candidates.join(findings, join_key, how).drop(join_key)
    if how == "left_semi":
        return joined
    return joined.union(
        unmatched.drop(join_key).withColumns(
            {name: F.lit(None) for name in finding_cols}
        )
    )


def _limit_arrow_batch_size(rows: DataFrame) -> None:
    if rows.sparkSession.conf.get(_BATCH_BYTES_CONF, None) is None:
        rows.sparkSession.conf.set(_BATCH_BYTES_CONF, BATCH_SIZE)
