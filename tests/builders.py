"""Builders for small test inputs. All names, titles and payloads built with these helpers are synthetic."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from pagetide import schemas
from pagetide.sources.exports import SCHEMAS, export_path

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "STRING": pa.string(),
    "BINARY": pa.binary(),
    "BOOLEAN": pa.bool_(),
    "DATE": pa.date32(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}


def utc_time(text: str) -> datetime:
    """Parse a UTC timestamp. A time without a date uses 2024-01-03, the default report date."""
    return datetime.fromisoformat(
        text if "-" in text else f"2024-01-03T{text}"
    ).replace(tzinfo=UTC)


def make_event(seq: int, time: str | datetime = "05:00", **fields: object) -> dict:
    """Build an event log row. The page ID and title derive from ``seq`` unless overridden in ``fields``."""
    return {
        "seq": seq,
        "domain": "en",
        "created_at": utc_time(time) if isinstance(time, str) else time,
        "page_id": seq,
        "page_title": f"Page {seq}",
        "user_id": 1,
        "user_name": "ann",
        "comment": "",
        "user_is_bot": False,
    } | fields


def raw_payload(row: Mapping, **overrides: object) -> str:
    """Serialize an event in the feed's nested JSON format."""
    payload = {
        "meta": {
            "id": f"id-{row['seq']}",
            "domain": row["domain"],
            "dt": row["created_at"].isoformat(),
        },
        "page_id": row["page_id"],
        "page_title": row["page_title"],
        "comment": row["comment"],
        "page_is_redirect": row["comment"].startswith("Redirect"),
        "performer": {
            "user_id": row["user_id"],
            "user_text": row["user_name"],
            "user_is_bot": row["user_is_bot"],
        },
    }
    return json.dumps(payload | overrides)


def clean_payload(row: Mapping, **overrides: object) -> str:
    """Serialize an event in the clean topic's flat JSON format."""
    payload = {
        name: value
        for name, value in row.items()
        if name != "seq" and value is not None
    }
    payload |= {
        "created_at": row["created_at"].isoformat(),
        "is_redirect": row["comment"].startswith("Redirect"),
    }
    return json.dumps(payload | overrides, ensure_ascii=False)


def make_feed_frame(
    seq: int,
    data: str | None,
    event: str | None = "message",
    time: str | datetime = "05:00",
) -> dict:
    """Build a feed frame row."""
    return {
        "seq": seq,
        "received_at": utc_time(time) if isinstance(time, str) else time,
        "event": event,
        "data": data,
    }


def make_message(
    seq: int, value: str | bytes | None, time: str | datetime = "05:00"
) -> dict:
    """Build a topic message row."""
    return {
        "seq": seq,
        "published_at": utc_time(time) if isinstance(time, str) else time,
        "value": value,
    }


def to_arrow_table(rows: Iterable[Mapping | Sequence], schema: str) -> pa.Table:
    """Convert dicts or tuples to an Arrow table using the flat Spark DDL ``schema``."""
    fields = [
        (name, _ARROW_TYPES[type_name])
        for name, type_name in map(str.split, schema.split(","))
    ]
    names = [name for name, _ in fields]
    records = [
        row if isinstance(row, Mapping) else dict(zip(names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, pa.schema(fields))


def to_dataframe(
    spark: SparkSession, rows: Iterable[Mapping | Sequence], schema: str = schemas.EVENT
) -> DataFrame:
    """Create a DataFrame from dicts or tuples."""
    return spark.createDataFrame(to_arrow_table(rows, schema))


def append_parquet_file(
    directory: str | Path, rows: Iterable[Mapping], schema: str = schemas.EVENT
) -> str:
    """Write ``rows`` to a new Parquet file in ``directory`` and return the directory path."""
    Path(directory).mkdir(parents=True, exist_ok=True)
    pq.write_table(
        to_arrow_table(rows, schema), Path(directory) / f"{uuid.uuid4().hex}.parquet"
    )
    return str(directory)


def write_export(export_dir: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write an export, splitting each table round-robin across three files so it is not stored in arrival order."""
    for name, schema in SCHEMAS.items():
        file_schema = (
            schema.replace("BINARY", "STRING") if name == "clean_messages" else schema
        )
        for file_index in range(3):
            append_parquet_file(
                export_path(export_dir, name),
                tables.get(name, [])[file_index::3],
                file_schema,
            )
    return str(export_dir)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration, restoring it on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
