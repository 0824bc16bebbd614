"""Builders for small test corpora. All texts built with these helpers are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from itertools import product
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.llm.queries import SCHEMAS
from pagetide.sources.exports import export_path
from tests.builders import append_parquet_file, to_dataframe

_SYLLABLES = ["ka", "lu", "mi", "té", "no", "ra", "si", "vo"]
VOCABULARY = [
    "".join(parts) for size in (1, 2, 3) for parts in product(_SYLLABLES, repeat=size)
]
WITHOUT_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

# Edge cases that can occur in corpus text.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "  no break \x85 \x1c \x00  ",
    "ÄÖÜ İstanbul ΟΔΟΣ é \U0001f600\U0001f600 日本語のテキスト",
    "12345 !!! ...",
    "x" * 30_000,
    "again " * 5000,
]

# Names that collide with operators' internal columns, plus some that need careful quoting.
CONFLICTING_COLUMN_NAMES = [
    "row",
    "key",
    "node",
    "count",
    "label",
    "vector",
    "cohort",
    "salt",
    "page",
    "a.b",
    "x y",
    "`",
]


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate ``num_words`` random words, split into sentences and lines."""
    words = rng.choices(
        VOCABULARY, [1 / (rank + 8) for rank in range(len(VOCABULARY))], k=num_words
    )
    return "".join(
        word + rng.choice([" "] * 20 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame of up to three partitions from ``(doc_id, text)`` rows with optional language and source."""
    return to_dataframe(spark, rows, SCHEMAS["documents"]).coalesce(3)


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns that an operator must either preserve or replace, each set to the literal ``mine``."""
    return df.select(
        "*",
        *(
            F.lit("mine").alias(name)
            for name in [*CONFLICTING_COLUMN_NAMES, *extra_names]
        ),
    )


def assert_preserves_conflicting_columns(result: DataFrame) -> None:
    """Assert that column names are unique and the caller's columns keep their values."""
    assert len({name.lower() for name in result.columns}) == len(result.columns)
    rows = result.collect()
    assert rows and all(
        row[name] == "mine" for row in rows for name in CONFLICTING_COLUMN_NAMES
    )


def write_corpus(export_dir: Path, **tables: list[tuple]) -> str:
    """Write a corpus export. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        append_parquet_file(export_path(export_dir, name), tables.get(name, []), schema)
    return str(export_dir)


def open_corpus(export_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with each corpus table of an export registered as a view."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(export_path(export_dir, name))
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection
