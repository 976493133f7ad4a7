"""Streaming sinks for topics, the message table and search indexes."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from moodwire.functions.clock import format_time
from moodwire.operators.records import encode_records
from moodwire.schemas import ISO_TIME_PATTERN
from moodwire.sources.batches import Batch
from moodwire.sources.messages import MessageTable, ensure_message_table
from moodwire.sources.topics import Topic
from moodwire.streaming.redeliveries import RecordKey
from moodwire.streaming.runner import Run, for_each_batch


def write_topic(
    records: DataFrame, topic: Topic, config: Run, dedup_key: RecordKey | None = None
) -> StreamingQuery:
    """Publish a stream of records, deduplicating by ``dedup_key`` if given."""
    return for_each_batch(records, topic.publish, config, dedup_key)


def write_messages(scored: DataFrame, table_path: str, config: Run) -> StreamingQuery:
    """Append a stream of scored messages, including late arrivals, to the message table."""
    table = ensure_message_table(scored.sparkSession, table_path)
    return for_each_batch(scored, table.write, config)


def index_messages(
    scored: DataFrame,
    index: str,
    config: Run,
    options: Mapping[str, str],
    format: str = "es",
) -> StreamingQuery:
    """Write scored messages to an Elasticsearch index. Requires the Elasticsearch Spark connector.

    Documents are keyed by message id and upserted without their null fields, so replays are
    idempotent and a correction's score is preserved regardless of write order.
    """
    write_options = {
        "es.mapping.id": "message_id",
        "es.write.operation": "upsert",
        **options,
    }

    def index_batch(df: DataFrame, _: Batch) -> None:
        # Use ISO 8601 strings so that a new index detects dates without an explicit mapping.
        documents = df.withColumn(
            "timestamp", format_time(col("timestamp"), ISO_TIME_PATTERN)
        )
        documents.write.save(index, format=format, mode="append", **write_options)

    return for_each_batch(scored, index_batch, config)


def write_scored_batch(
    scored: DataFrame, table: MessageTable, topic: Topic, batch: Batch
) -> DataFrame:
    """Write one batch to the message table and the scored topic, and return the stored rows.

    The published rows are read back from the table. This keeps both sinks consistent even with a
    non-deterministic scorer, and a restart between the writes incurs no new scoring calls.
    If either write fails, the job fails.
    """
    table.write(scored, batch)
    stored = table.read_batch(batch)
    topic.publish(encode_records(stored), batch)
    return stored
