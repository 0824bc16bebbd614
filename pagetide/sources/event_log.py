"""Access to an event log stored as a warehouse table, plain Parquet files or a database table.

A database location is a JDBC URL with the table name after ``#``, such as ``jdbc:postgresql://host/db#events``.
A subquery can replace the table name, for example to alias a row ID as ``seq``. The JDBC driver must be on
Spark's classpath, and the JVM should run in UTC if the database stores timestamps without a time zone.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pagetide import schemas
from pagetide.functions.times import TimeRange, utc_date
from pagetide.sources.parquet import read_validated
from pagetide.sources.tables import BatchId, Table, is_table
from pagetide.sources.warehouse import LAYOUTS

# Maximum number of JDBC connections per read or write.
DATABASE_CONNECTIONS = 32


def append_event_log(
    events: DataFrame, target: str, batch: BatchId | None = None
) -> None:
    """Append all events, including duplicates. Retrying ``batch`` is idempotent for warehouse tables, but not JDBC."""
    if is_database(target):
        writer = (
            events.select(*_event_columns())
            .write.format("jdbc")
            .options(**database_options(target))
        )
        writer.mode("append").save()
    else:
        log_table = _open_log_table(events.sparkSession, target)
        log_table.append(events.withColumn("event_date", utc_date("created_at")), batch)


def read_event_log(
    spark: SparkSession, source: str, time_range: TimeRange | None = None
) -> DataFrame:
    """Read events from ``source``, optionally filtered to ``time_range``.

    Warehouse tables list only the date partitions that overlap the range. Other sources use predicate pushdown.
    """
    if is_database(source):
        events = _read_database(spark, source, time_range)
    elif is_table(spark, source):
        events = _open_log_table(spark, source).read(
            *(time_range.dates() if time_range else ())
        )
    else:
        events = read_validated(spark, source, schemas.EVENT)
    return _filter_by_span(events, time_range).select(*_event_columns())


def get_last_batches(spark: SparkSession, source: str) -> list[BatchId]:
    """Return the latest batch appended by each writer. Only warehouse tables track batches."""
    return [] if is_database(source) else _open_log_table(spark, source).last_batches()


def scan_event_range(
    spark: SparkSession, source: str, start: datetime, end: datetime
) -> DataFrame:
    """Read events in the half-open range ``[start, end)``, so adjacent ranges have no overlaps or gaps."""
    events = read_event_log(spark, source, TimeRange(start, end))
    return events.select(
        "seq",
        "domain",
        "created_at",
        "user_id",
        "user_name",
        "page_title",
        "comment",
        "user_is_bot",
    )


def database_options(location: str) -> dict[str, str]:
    """Build Spark JDBC options from a location of the form ``<JDBC URL>#<table>``."""
    url, _, table = location.rpartition("#")
    if not url or not table:
        raise ValueError(
            "Name the table after the JDBC URL, as in jdbc:postgresql://host/db#events."
        )
    batch_options = {"fetchsize": "10000", "batchsize": "10000"}
    return {
        "url": url,
        "dbtable": table,
        "numPartitions": str(DATABASE_CONNECTIONS),
    } | batch_options


def is_database(location: str) -> bool:
    """Return whether ``location`` is a JDBC URL."""
    return location.startswith("jdbc:")


def _open_log_table(spark: SparkSession, path: str) -> Table:
    return Table(spark, path, LAYOUTS["event_log"])


def _read_database(
    spark: SparkSession, location: str, time_range: TimeRange | None
) -> DataFrame:
    """Read over JDBC in parallel, partitioned on ``seq`` with bounds taken from the rows in ``time_range``."""
    reader = spark.read.format("jdbc").options(**database_options(location))
    min_seq, max_seq = (
        _filter_by_span(reader.load(), time_range)
        .agg(F.min("seq"), F.max("seq"))
        .first()
    )
    return reader.options(
        partitionColumn="seq", lowerBound=min_seq or 0, upperBound=max_seq or 0
    ).load()


def _filter_by_span(events: DataFrame, time_range: TimeRange | None) -> DataFrame:
    return events.where(time_range.holds("created_at")) if time_range else events


def _event_columns() -> list[str]:
    return StructType.fromDDL(schemas.EVENT).names
