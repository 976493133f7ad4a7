"""Streaming ingestion of relayed chat events and landed HTTP requests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from moodwire.operators import ingest
from moodwire.operators.records import encode_wire_messages
from moodwire.plans.costly import ensure_min_partitions
from moodwire.plans.lineage import cached
from moodwire.sources.batches import Batch, write_batch
from moodwire.sources.topics import Topic
from moodwire.streaming.redeliveries import RecordKey
from moodwire.streaming.runner import Run, for_each_batch


def publish_requests(
    events: DataFrame,
    channels: DataFrame | Sequence[str],
    topic: Topic,
    rejects_path: str,
    config: Run,
) -> StreamingQuery:
    """Publish chat events from the given channels as wire-format messages.

    Events missing an author or timestamp are written to ``rejects_path`` with a rejection reason.
    """

    def publish_batch(df: DataFrame, batch: Batch) -> None:
        with cached(
            ingest.select_channels(df, channels, "channel.name")
        ) as channel_events:
            write_batch(ingest.get_invalid_events(channel_events), rejects_path, batch)
            messages = ingest.normalize_messages(channel_events)
            topic.publish(encode_wire_messages(messages, "event_id"), batch)

    return for_each_batch(events, publish_batch, config, RecordKey("event_id"))


def admit_requests(requests: DataFrame, topic: Topic, config: Run) -> StreamingQuery:
    """Publish each landed POST request to the raw chat topic, without its transport fields."""

    def publish_batch(df: DataFrame, batch: Batch) -> None:
        accepted = ingest.keep_post_requests(ensure_min_partitions(df))
        topic.publish(
            ingest.requests_to_records(ingest.strip_transport_fields(accepted)), batch
        )

    return for_each_batch(requests, publish_batch, config)
