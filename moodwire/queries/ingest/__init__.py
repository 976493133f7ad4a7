"""Queries for message ingestion and input data quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    from_json,
    inline,
    json_object_keys,
    sort_array,
)

from moodwire.analytics import data_quality, health
from moodwire.functions.payloads import quote_json_numbers
from moodwire.jobs.publishing import decode_with_quarantine
from moodwire.operators import ingest
from moodwire.plans.lineage import work_folder
from moodwire.queries import cast_records_to_text, create_one_shot_run
from moodwire.schemas import WIRE_MESSAGE
from moodwire.sources.landed import read_ingest_log, read_table, stream_table
from moodwire.sources.topics import FolderTopic, read_topic
from moodwire.streaming.ingest import admit_requests, publish_requests
from moodwire.streaming.redeliveries import RecordKey
from moodwire.streaming.sinks import write_topic


def listener_relay_job(spark: SparkSession, folder: str) -> DataFrame:
    """Relay chat events for the watched channels and return the published wire messages."""
    topic = FolderTopic(work_folder(spark, "relayed"))
    publish_requests(
        stream_table(spark, folder, "chat_events"),
        read_table(spark, folder, "watched_channels"),
        topic,
        work_folder(spark, "unflattenable"),
        create_one_shot_run(spark),
    ).awaitTermination()
    message = from_json(col("value").cast("string"), WIRE_MESSAGE)
    return topic.read(spark).select(
        col("message_id").alias("event_id"), inline(array(message))
    )


def ingest_gate_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish accepted requests to the raw topic and return the records with their JSON fields."""
    topic = FolderTopic(work_folder(spark, "general"))
    requests = read_ingest_log(
        spark, f"{folder}/ingest_requests.parquet", streaming=True, format="parquet"
    )
    admit_requests(requests, topic, create_one_shot_run(spark)).awaitTermination()
    value = col("value").cast("string")
    normalized_json = quote_json_numbers(value, ["channel", "content"])
    return topic.read(spark).select(
        col("message_id").alias("request_id"),
        "timestamp",
        value.alias("value"),
        sort_array(array_distinct(json_object_keys(value))).alias("field_names"),
        inline(array(from_json(normalized_json, "channel string, content string"))),
    )


def mirror_raw_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Mirror the raw topic, deduplicating redelivered records."""
    mirror_topic = FolderTopic(work_folder(spark, "mirror"))
    run_config = create_one_shot_run(spark)
    records = read_topic(spark, f"{folder}/chat_records.parquet")
    write_topic(records, mirror_topic, run_config, RecordKey()).awaitTermination()
    return cast_records_to_text(mirror_topic.read(spark))


def normalize_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten each delivered chat event that has an author and a timestamp into a wire message."""
    return ingest.normalize_messages(read_table(spark, folder, "chat_events"))


def select_channels(spark: SparkSession, folder: str) -> DataFrame:
    """Filter stored messages to the watched channels."""
    return ingest.select_channels(
        read_table(spark, folder, "message_history"),
        read_table(spark, folder, "watched_channels"),
    )


def keep_post_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return the landed requests that pass the ingest filter, unmodified."""
    return ingest.keep_post_requests(read_table(spark, folder, "ingest_requests"))


def strip_transport_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Remove the collector's fields from each landed request; unparseable payloads become null."""
    return ingest.strip_transport_fields(read_table(spark, folder, "ingest_requests"))


def decode_records(spark: SparkSession, folder: str) -> DataFrame:
    """Decode raw records into typed messages. Corrupt records are also copied to quarantine."""
    records = read_table(spark, folder, "chat_records")
    return decode_with_quarantine(records, work_folder(spark, "corrupt-records"))


def ingest_rejection_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report accepted request counts and rejection reasons per hour and sender."""
    return data_quality.ingest_rejections(read_table(spark, folder, "ingest_requests"))


def payload_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report unknown and wrongly typed fields that decoding would silently drop."""
    return data_quality.schema_drift(read_table(spark, folder, "chat_records"))


def topic_offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find missing offset ranges in the raw topic."""
    return data_quality.offset_gaps(
        read_table(spark, folder, "chat_records", spread=False)
    )


def approx_ingest_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate hourly lag between message event time and record timestamp."""
    return data_quality.ingest_lag(read_table(spark, folder, "chat_records"))


def watchlist_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find watchlist entries that match no chat events and suggest the likely intended channel."""
    return health.audit_watchlist(
        read_table(spark, folder, "watched_channels"),
        read_table(spark, folder, "chat_events"),
    )
