"""Topics used as sources and sinks by streaming jobs.

A location of the form ``kafka://host:port/name`` is a Kafka topic. Any other location is a Parquet path.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from pagetide import schemas
from pagetide.session import apply_defaults
from pagetide.sources import files
from pagetide.sources.parquet import read_validated
from pagetide.sources.tables import BatchId, is_table

EARLIEST, LATEST = "earliest", "latest"

# A Kafka record without a seq header gets a seq that encodes its position: epoch milliseconds, followed by
# 5 digits for the partition and 19 digits for the offset (enough for any offset).
_PARTITION_DIGITS = 5
_OFFSET_DIGITS = 19


@dataclass(frozen=True)
class Pace:
    """Trigger interval and rate limits for a streaming job.

    Attributes:
        interval: Time between micro-batches, such as ``"30 seconds"``. If unset, the job processes all
            available data and stops.
        batch_bytes: Maximum bytes per micro-batch for a file source. Batches contain whole files, at least one each.
        batch_messages: Maximum messages per micro-batch for a Kafka source.
    """

    interval: str | None = None
    batch_bytes: int | None = None
    batch_messages: int | None = None


AVAILABLE_NOW = Pace()


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files, with exactly-once publishing."""

    spark: SparkSession
    path: str
    schema: str = schemas.MESSAGE

    def read(self) -> DataFrame:
        """Read all records published so far."""
        return read_validated(self.spark, self.path, self.schema)

    def subscribe(self, trigger: Pace = AVAILABLE_NOW) -> DataFrame:
        """Stream the topic from the beginning."""
        if is_table(self.spark, self.path):
            raise ValueError(
                f"{self.path} is a stored table, whose rewritten files a stream would read twice."
            )
        apply_defaults(self.spark)
        reader = self.spark.readStream.schema(self.read().schema).option(
            "recursiveFileLookup", True
        )
        if trigger.batch_bytes:
            reader = reader.option("maxBytesPerTrigger", trigger.batch_bytes)
        return reader.parquet(self.path)

    def subscribe_to_new(
        self, checkpoint: str, trigger: Pace = AVAILABLE_NOW
    ) -> DataFrame:
        """Stream records that arrive after the job first starts. The start position is stored in ``checkpoint``."""
        marker_path = f"{checkpoint}/start-after"
        if not files.exists(self.spark, marker_path):
            max_seq = self.read().agg(F.max("seq")).first()[0]
            files.create_text(
                self.spark, marker_path, "" if max_seq is None else str(max_seq)
            )
        start_after = files.read_text(self.spark, marker_path)
        return self.subscribe(trigger).where(
            F.col("seq") > Decimal(start_after) if start_after else F.lit(True)
        )

    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a streaming writer that publishes ``messages`` to the topic."""
        return (
            _with_binary_value(messages)
            .writeStream.format("parquet")
            .option("path", self.path)
        )

    def publish(self, messages: DataFrame, batch: BatchId) -> None:
        """Publish a batch atomically. Retries are idempotent."""
        batch_dir = f"{self.path}/{batch.writer}-{batch.number:010d}"
        staging_path = files.new_staging_path(batch_dir)
        _with_binary_value(messages).write.parquet(staging_path)
        if not files.exists(self.spark, batch_dir):
            files.commit_staged_path(self.spark, staging_path, batch_dir)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic, with at-least-once publishing. Requires the Spark Kafka connector."""

    spark: SparkSession
    servers: str
    name: str

    def subscribe(self, trigger: Pace = AVAILABLE_NOW) -> DataFrame:
        """Stream the topic from the earliest offsets."""
        return self._load(EARLIEST, trigger)

    def subscribe_to_new(
        self, checkpoint: str, trigger: Pace = AVAILABLE_NOW
    ) -> DataFrame:
        """Stream records that arrive after the job first starts. Spark tracks the offsets in ``checkpoint``."""
        return self._load(LATEST, trigger)

    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a streaming writer that publishes ``messages`` to the topic."""
        return (
            to_kafka_records(messages)
            .writeStream.format("kafka")
            .options(**self.writer_options())
        )

    def publish(self, messages: DataFrame, batch: BatchId) -> None:
        """Publish a batch of messages. Retrying ``batch`` produces duplicates with the same ``seq``."""
        to_kafka_records(messages).write.format("kafka").options(
            **self.writer_options()
        ).save()

    def reader_options(self, start: str, trigger: Pace) -> dict[str, str]:
        """Return the options for Spark's Kafka source."""
        rate_limit = (
            {"maxOffsetsPerTrigger": str(trigger.batch_messages)}
            if trigger.batch_messages
            else {}
        )
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": start,
        } | rate_limit

    def writer_options(self) -> dict[str, str]:
        """Return the options for Spark's Kafka sink."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.acks": "all",
        }

    def _load(self, start: str, trigger: Pace) -> DataFrame:
        apply_defaults(self.spark)
        reader = self.spark.readStream.format("kafka").options(
            **self.reader_options(start, trigger)
        )
        return from_kafka_records(reader.option("includeHeaders", True).load())


def open_topic(
    spark: SparkSession, location: str, schema: str = schemas.MESSAGE
) -> FolderTopic | KafkaTopic:
    """Open the topic at ``location``. Kafka supports only messages; Parquet topics also support frames and events."""
    url = urlsplit(location)
    if url.scheme != "kafka":
        return FolderTopic(spark, location, schema)
    if schema != schemas.MESSAGE:
        raise ValueError(f"This job reads Parquet files and cannot use {location}.")
    if not url.netloc or not url.path.strip("/"):
        raise ValueError(f"Expected kafka://host:port/topic, not {location}.")
    return KafkaTopic(spark, url.netloc, url.path.strip("/"))


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to unkeyed Kafka records, with ``seq`` in a header so consumers see an unchanged payload."""
    seq_header = F.struct(
        F.lit("seq").alias("key"),
        F.col("seq").cast("string").cast("binary").alias("value"),
    )
    return messages.select(
        F.col("value").cast("binary"), F.array(seq_header).alias("headers")
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages, taking ``seq`` from the header or from timestamp, partition and offset."""
    seq_header = F.get(F.filter("headers", lambda header: header["key"] == "seq"), 0)
    epoch_ms = F.unix_millis("timestamp").cast(schemas.WIDE_SEQ)
    position = (epoch_ms * 10**_PARTITION_DIGITS + F.col("partition")) * Decimal(
        10**_OFFSET_DIGITS
    ) + F.col("offset")
    seq = F.coalesce(
        seq_header["value"].cast("string").try_cast(schemas.WIDE_SEQ),
        position.cast(schemas.WIDE_SEQ),
    )
    return records.select(
        seq.alias("seq"), F.col("timestamp").alias("published_at"), "value"
    )


def _with_binary_value(messages: DataFrame) -> DataFrame:
    return messages.withColumn("value", F.col("value").cast("binary"))
