"""Read Parquet files from a caller-supplied path, with schema validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagetide.schemas import WIDE_SEQ
from pagetide.session import estimate_size_bytes


def read_validated(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Recursively read the files under ``path`` with ``schema``. Raises ``ValueError`` if any columns are missing.

    With an explicit schema, Spark reads missing columns as null, so a job pointed at the wrong data would
    silently write invalid output. Checking a single file's footer is enough to detect this.
    """
    df = spark.read.schema(schema).parquet(path, recursiveFileLookup=True)
    file_dtypes = dict(
        (
            spark.read.parquet(path, recursiveFileLookup=True)
            if estimate_size_bytes(df)
            else df
        ).dtypes
    )
    if missing_cols := [name for name in df.columns if name not in file_dtypes]:
        raise ValueError(
            f"The Parquet files at {path} lack the columns {', '.join(missing_cols)}."
        )
    if file_dtypes.get("seq") == WIDE_SEQ:
        return spark.read.schema(with_wide_seq(schema)).parquet(
            path, recursiveFileLookup=True
        )
    return df


def with_wide_seq(schema: str) -> str:
    """Widen the ``seq`` columns of ``schema`` for Kafka-sourced rows. Files with BIGINT values remain readable."""
    return schema.replace("seq BIGINT", f"seq {WIDE_SEQ}")
