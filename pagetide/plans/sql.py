"""Reference SQL for validating plans against an export that fits on one machine.

Each statement uses the DuckDB dialect and expects the exported tables to be registered as views. A ``{{name}}``
placeholder in a file expands to the statement with that name.
"""

from __future__ import annotations

import re
from functools import cache
from importlib import resources


def has_sql(name: str) -> bool:
    """Return whether the plan ``name`` has reference SQL. Approximation and ML plans have none."""
    return name in _load_statements()


def get_sql(name: str) -> str:
    """Return the SQL for the plan ``name``, with placeholders recursively expanded into subqueries."""
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{get_sql(match[1])})",
        _load_statements()[name],
    )


@cache
def _load_statements() -> dict[str, str]:
    folders = [
        entry for entry in resources.files(__package__).iterdir() if entry.is_dir()
    ]
    sql_files = [
        entry
        for folder in folders
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    ]
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for entry in sql_files
    }
