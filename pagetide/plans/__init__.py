"""Predefined plans for running each job and query against an export.

A plan is a function ``(spark, data_dir) -> DataFrame`` that reads its inputs from the export in ``data_dir``
(see ``sources.exports``). Plans that write output use a new directory under ``spark.checkpoint.dir``
and return the data read back from it. Time and date parameters default to the values below.

Most plans have an equivalent DuckDB SQL query in an adjacent file; see ``plans.sql``.
"""

from datetime import UTC, date, datetime

REPORT_TIME = datetime(2024, 1, 3, 12, 30, tzinfo=UTC)
SPOT_CHECK_TIME = datetime(2024, 1, 3, tzinfo=UTC)
ACTIVITY_START = date(2024, 1, 2)
ACTIVITY_END = date(2024, 1, 4)
SCORING_START = date(2024, 1, 4)
FORECAST_DAY = date(2024, 1, 7)
