"""Registry of all plans, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pagetide.plans import (
    answers,
    audits,
    estimates,
    ingest,
    live,
    networks,
    rollups,
    tables,
    trends,
)

Plan = Callable[[SparkSession, str], DataFrame]

PLANS: dict[str, Plan] = {
    name: plan
    for module in (
        ingest,
        tables,
        rollups,
        answers,
        audits,
        trends,
        networks,
        live,
        estimates,
    )
    for name, plan in vars(module).items()
    if inspect.isfunction(plan)
    and plan.__module__ == module.__name__
    and not name.startswith("_")
}
