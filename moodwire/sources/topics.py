"""Topics of ``(message_id, key, value, timestamp)`` records, backed by Kafka or a directory."""

from dataclasses import dataclass, field
from typing import Protocol
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    lit,
    pmod,
    shiftleft,
    struct,
    timestamp_micros,
    unix_micros,
    xxhash64,
)
from pyspark.sql.types import StructType

from moodwire.schemas import TOPIC_RECORD
from moodwire.sources.batches import Batch, read_batches, write_batch
from moodwire.sources.landed import read_files

_MESSAGE_ID_HEADER = "message_id"
_TIME_HEADER = "record_micros"
_OFFSET_BITS = 48
_POSITION_ID_RANGE = 1 << 62


class Topic(Protocol):
    """An append-only log that jobs publish to and read from."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all records published so far."""

    def stream(self, spark: SparkSession, **options: str) -> DataFrame:
        """Stream records, starting from the earliest."""

    def publish(self, records: DataFrame, batch: Batch) -> None:
        """Append one batch of records."""


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files. Each batch is published atomically and exactly once.

    Instead of a message id, files from external producers may have ``topic`` with ``partition``
    and ``offset``, or with ``partition_no`` and ``record_offset``.
    """

    path: str

    def read(self, spark: SparkSession) -> DataFrame:
        return _from_file_rows(read_batches(spark, self.path, _file_row_schema()))

    def stream(self, spark: SparkSession, **options: str) -> DataFrame:
        df = read_files(
            spark,
            self.path,
            _file_row_schema(),
            streaming=True,
            recursiveFileLookup="true",
            **options
        )
        return _from_file_rows(df)

    def publish(self, records: DataFrame, batch: Batch) -> None:
        write_batch(records.select(*TOPIC_RECORD.names), self.path, batch)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector.

    Delivery is at-least-once: a partially failed batch is resent. Consumers deduplicate on the
    message id carried in each record's headers.
    """

    servers: str
    name: str
    options: dict[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        return from_kafka_rows(
            spark.read.load(format="kafka", **self._consumer_options())
        )

    def stream(self, spark: SparkSession, **options: str) -> DataFrame:
        reader_options = self._consumer_options() | options
        return from_kafka_rows(spark.readStream.load(format="kafka", **reader_options))

    def publish(self, records: DataFrame, batch: Batch) -> None:
        writer_options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }
        to_kafka_rows(records).write.save(
            format="kafka", mode="append", **writer_options
        )

    def _consumer_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
            **self.options,
        }


def open_topic(location: str) -> Topic:
    """Open ``kafka://host:port/name?option=value`` as a Kafka topic, anything else as a directory."""
    url = urlsplit(location)
    if url.scheme != "kafka":
        return FolderTopic(location)
    return KafkaTopic(url.netloc, url.path.strip("/"), dict(parse_qsl(url.query)))


def read_topic(spark: SparkSession, location: str, **options: str) -> DataFrame:
    """Subscribe to a topic. ``options`` such as ``maxOffsetsPerTrigger`` control the batch size."""
    return open_topic(location).stream(spark, **options)


def to_kafka_rows(records: DataFrame) -> DataFrame:
    """Convert records to Kafka sink rows. The sink cannot set a timestamp, so it goes in a header."""
    header_values = {
        _MESSAGE_ID_HEADER: col("message_id"),
        _TIME_HEADER: unix_micros("timestamp"),
    }
    headers = [
        struct(
            lit(name).alias("key"), value.cast("string").cast("binary").alias("value")
        )
        for name, value in header_values.items()
    ]
    return records.select("key", "value", array(*headers).alias("headers"))


def from_kafka_rows(df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to records, deriving missing ids from topic, partition and offset."""

    def get_long_header(name: str) -> Column:
        header = get(F.filter("headers", lambda item: item["key"] == name), 0)
        return header["value"].cast("string").try_cast("long")

    fallback_id = _position_id(col("partition"), col("offset"))
    return df.select(
        coalesce(get_long_header(_MESSAGE_ID_HEADER), fallback_id).alias("message_id"),
        "key",
        "value",
        coalesce(timestamp_micros(get_long_header(_TIME_HEADER)), "timestamp").alias(
            "timestamp"
        ),
    )


def _file_row_schema() -> StructType:
    position_ddl = "topic string, partition int, offset bigint, partition_no int, record_offset bigint"
    return StructType([*TOPIC_RECORD, *StructType.fromDDL(position_ddl)])


def _from_file_rows(df: DataFrame) -> DataFrame:
    fallback_id = _position_id(
        coalesce("partition", "partition_no"), coalesce("offset", "record_offset")
    )
    records = df.withColumn("message_id", coalesce("message_id", fallback_id))
    return records.select(*TOPIC_RECORD.names)


def _position_id(partition: Column, offset: Column) -> Column:
    """Build a surrogate id for a record without one. It is negative to avoid colliding with real ids.

    Ids are unique within a topic, and each topic's id range starts at a hash of its name.
    """
    topic_base = pmod(xxhash64("topic"), lit(_POSITION_ID_RANGE))
    position = shiftleft(partition.cast("long"), _OFFSET_BITS) + offset
    return pmod(topic_base + position, lit(_POSITION_ID_RANGE)) - _POSITION_ID_RANGE
