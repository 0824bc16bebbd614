"""Tests for the Kafka and JDBC connectors that run without a server. Host names are placeholders."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from pagetide import schemas
from pagetide.operators.keyed import pages_by_id
from pagetide.operators.rollups import hourly_title_chunks
from pagetide.sources.event_log import (
    append_event_log,
    database_options,
    scan_event_range,
)
from pagetide.sources.topics import (
    LATEST,
    Pace,
    from_kafka_records,
    open_topic,
    to_kafka_records,
)
from pagetide.streaming.ingest import (
    clean_events,
    drop_redeliveries,
    fan_out_events,
    log_events,
)
from tests.builders import (
    utc_time,
    make_event,
    append_parquet_file,
    make_message,
    raw_payload,
    to_dataframe,
)
from tests.compare import collect_rows, sorted_rows

KAFKA_RECORD_SCHEMA = "timestamp TIMESTAMP, partition INT, offset BIGINT, value BINARY"


@pytest.fixture
def stand_in(monkeypatch):
    """Return a helper that patches a reader or writer class to use a Parquet directory instead of a connector."""

    def patch_format(io_class: type, path, schema=None) -> None:
        original_format = io_class.format

        def use_parquet(self, name: str):
            builder = original_format(self, "parquet").option("path", str(path))
            return builder.schema(schema) if schema else builder

        monkeypatch.setattr(io_class, "format", use_parquet)

    return patch_format


def to_broker_records(messages):
    """Convert messages to Kafka records with a fixed timestamp, partition and offset."""
    metadata_columns = {
        "timestamp": F.lit(utc_time("05:00")),
        "partition": F.lit(2),
        "offset": F.lit(10),
    }
    return to_kafka_records(messages).withColumns(metadata_columns)


@pytest.mark.parametrize("job", [clean_events, drop_redeliveries])
def test_kafka_to_kafka_job_propagates_seq_header(spark, stand_in, tmp_path, job):
    records = to_broker_records(
        to_dataframe(
            spark,
            [make_message(7, raw_payload(make_event(1))), make_message(8, "{")],
            schemas.MESSAGE,
        )
    )
    records.write.parquet(str(tmp_path / "in"))
    stand_in(DataStreamReader, tmp_path / "in", records.schema)
    stand_in(DataStreamWriter, tmp_path / "out")
    stand_in(DataFrameWriter, tmp_path / "out")
    job(
        spark,
        "kafka://one.example/in",
        "kafka://one.example/out",
        str(tmp_path / "state"),
    ).awaitTermination()
    assert collect_rows(
        spark.read.parquet(str(tmp_path / "out")).select(F.inline("headers"))
    ) == [("seq", b"7")]


def test_jdbc_range_scan_returns_appended_events(spark, stand_in, tmp_path):
    stand_in(DataFrameWriter, tmp_path / "table")
    stand_in(DataFrameReader, tmp_path / "table")
    location = "jdbc:postgresql://db.example/pages#events"
    append_event_log(
        to_dataframe(spark, [make_event(1, "05:00"), make_event(2, "06:00")]), location
    )
    assert collect_rows(
        scan_event_range(spark, location, utc_time("05:00"), utc_time("06:00")), "seq"
    ) == [(1,)]
    assert (
        collect_rows(
            scan_event_range(spark, location, utc_time("09:00"), utc_time("10:00"))
        )
        == []
    )


def test_stream_appends_events_to_jdbc_sink(spark, stand_in, tmp_path):
    stand_in(DataFrameWriter, tmp_path / "table")
    source = "events:" + append_parquet_file(
        tmp_path / "topic", [make_event(1), make_event(2)]
    )
    log_events(
        spark,
        source,
        "jdbc:postgresql://db.example/pages#events",
        str(tmp_path / "state"),
    ).awaitTermination()
    assert sorted_rows(spark.read.parquet(str(tmp_path / "table"))) == [
        tuple(make_event(seq).values()) for seq in (1, 2)
    ]


def test_last_write_wins_by_full_kafka_offset(
    spark, stand_in, monkeypatch, warehouse, tmp_path
):
    values = [
        raw_payload(make_event(1, page_title=title)).encode()
        for title in ("Earlier", "Later")
    ]
    records = to_dataframe(
        spark,
        [(utc_time("05:00"), 0, *entry) for entry in enumerate(values, 16383)],
        KAFKA_RECORD_SCHEMA,
    )
    records = records.withColumn(
        "headers", F.lit(None).cast("array<struct<key: string, value: binary>>")
    )
    records.write.parquet(str(tmp_path / "in"))
    stand_in(DataStreamReader, tmp_path / "in", records.schema)
    clean_events(
        spark,
        "kafka://one.example/in",
        str(tmp_path / "clean"),
        str(tmp_path / "first"),
    ).awaitTermination()
    monkeypatch.undo()
    warehouse["pages_by_id"].append(
        pages_by_id(to_dataframe(spark, [make_event(1), make_event(2)]))
    )
    fan_out_events(
        spark, str(tmp_path / "clean"), warehouse.root, str(tmp_path / "second")
    ).awaitTermination()
    assert sorted_rows(warehouse["pages_by_id"].read(), "page_id", "page_title") == [
        (1, "Later"),
        (2, "Page 2"),
    ]
    assert collect_rows(
        hourly_title_chunks(warehouse["event_log"].read()), "page_titles"
    ) == [(("Earlier", "Later"),)]


def test_parses_servers_and_topic_from_kafka_location(spark):
    topic = open_topic(spark, "kafka://one.example:9092,two.example:9092/raw")
    assert topic.reader_options(LATEST, Pace(batch_messages=500)) == {
        "kafka.bootstrap.servers": "one.example:9092,two.example:9092",
        "subscribe": "raw",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "500",
    }
    assert topic.writer_options()["topic"] == "raw"


@pytest.mark.parametrize(
    ("location", "schema"),
    [
        ("kafka://one.example:9092", schemas.MESSAGE),
        ("kafka://one.example/a", schemas.FRAME),
    ],
)
def test_rejects_invalid_kafka_location_or_schema(spark, location, schema):
    with pytest.raises(ValueError):
        open_topic(spark, location, schema)


def test_kafka_round_trip_preserves_seq_and_value(spark):
    messages = to_dataframe(
        spark, [make_message(-(2**63), b"\xff"), make_message(7, None)], schemas.MESSAGE
    )
    assert collect_rows(
        from_kafka_records(to_broker_records(messages))
    ) == collect_rows(messages)


def test_seq_without_header_uses_timestamp_partition_and_offset(spark):
    partition_offsets = [
        (0, 900),
        (0, 901),
        (0, 16383),
        (0, 16384),
        (0, 2**63 - 1),
        (1, 3),
        (512, 0),
        (99_999, 2**63 - 1),
    ]
    positions = [
        (utc_time(time), *pair)
        for time in ("1969-12-31T23:59", "05:00", "05:00:00.001")
        for pair in partition_offsets
    ]
    null_headers = F.lit(None).cast("array<struct<key: string, value: binary>>")
    seqs = collect_rows(
        from_kafka_records(
            to_dataframe(spark, positions, KAFKA_RECORD_SCHEMA).withColumn(
                "headers", null_headers
            )
        ),
        "seq",
    )
    assert seqs == sorted(set(seqs)) and len(seqs) == len(positions)


def test_parses_url_and_table_from_jdbc_location():
    options = database_options(
        "jdbc:postgresql://db.example/pages?ssl=true#public.events"
    )
    assert (options["url"], options["dbtable"]) == (
        "jdbc:postgresql://db.example/pages?ssl=true",
        "public.events",
    )
    with pytest.raises(ValueError):
        database_options("jdbc:postgresql://db.example/pages")
