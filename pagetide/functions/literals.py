"""Literals that are too large or too deeply nested for ``lit``."""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F


def typed_literal(value: object, spark_type: str) -> Column:
    """Build a literal from a list or dict. It is sent to the JVM in one call and parsed once by the optimizer."""
    return F.from_json(F.lit(json.dumps(value)), spark_type)
