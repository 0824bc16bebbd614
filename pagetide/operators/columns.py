"""Helper for adding a column without the optimizer inlining its expression."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_computed_once(df: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add a column through a single-row generator so Spark does not inline an expensive ``expression`` downstream."""
    return df.withColumn(name, F.explode(F.array(expression)))
