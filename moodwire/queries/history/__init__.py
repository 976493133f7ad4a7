"""Queries for maintaining and reconciling the message table and the scored topic."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, json_object_keys, json_tuple

from moodwire.analytics import data_quality
from moodwire.jobs import history, retention
from moodwire.operators import records
from moodwire.plans.lineage import work_folder
from moodwire.queries import cast_records_to_text, create_one_shot_run
from moodwire.sources.landed import read_table, stream_table
from moodwire.sources.messages import load_messages, read_messages
from moodwire.sources.topics import FolderTopic
from moodwire.streaming import sinks
from moodwire.streaming.catchup import catch_up_history

RETENTION_CUTOFF = datetime(2024, 3, 26, tzinfo=UTC)


def _read_history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "message_history")


def write_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the history into a new message table and return its contents."""
    table_path = work_folder(spark, "messages")
    scored = stream_table(spark, folder, "message_history")
    sinks.write_messages(
        scored, table_path, create_one_shot_run(spark)
    ).awaitTermination()
    return read_messages(spark, table_path)


def encode_records(spark: SparkSession, folder: str) -> DataFrame:
    """Serialize each stored message as a record for the scored topic."""
    return cast_records_to_text(records.encode_records(_read_history(spark, folder)))


def republish_missing_records(spark: SparkSession, folder: str) -> DataFrame:
    """Republish stored messages missing from the scored topic and return the new records."""
    topic = FolderTopic(work_folder(spark, "enriched_chat"))
    published = read_table(spark, folder, "enriched_records")
    stored = read_table(spark, folder, "message_history", spread=True)
    history.republish_missing(stored, published, topic)
    value = col("value").cast("string")
    return topic.read(spark).select(
        "message_id",
        value.alias("value"),
        json_object_keys(value).alias("field_names"),
        json_tuple(value, "timestamp").alias("timestamp_text"),
    )


def history_catchup_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the scored topic into the message table and return the result."""
    table_path = work_folder(spark, "messages")
    load_messages(_read_history(spark, folder), table_path)
    scored = stream_table(spark, folder, "enriched_records")
    rejects_path = work_folder(spark, "rejects")
    catch_up_history(
        scored, table_path, rejects_path, create_one_shot_run(spark)
    ).awaitTermination()
    return read_messages(spark, table_path).drop("record_id").fillna({"origin": "kept"})


def rescore_history_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge valid scores from a newer scorer into the message table and return its scores."""
    table = load_messages(_read_history(spark, folder), work_folder(spark, "messages"))
    scores = read_table(spark, folder, "packed_scores")
    history.rescore_history(table, scores, work_folder(spark, "refused-scores"))
    columns = ["message_id", "channel", "timestamp", "sentiment", "emotion", "score_id"]
    return table.read().select(*columns)


def purge_leaked_emote_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Delete emote messages from the message table and return the resulting daily metrics."""
    table = load_messages(_read_history(spark, folder), work_folder(spark, "messages"))
    return history.purge_emote_messages(
        table, read_table(spark, folder, "emote_dictionary")
    )


def history_retention_job(spark: SparkSession, folder: str) -> DataFrame:
    """Expire messages before ``RETENTION_CUTOFF`` and return hourly metrics for all history."""
    table = load_messages(_read_history(spark, folder), work_folder(spark, "messages"))
    summaries_path = work_folder(spark, "summaries")
    retention.apply_retention(table, summaries_path, RETENTION_CUTOFF)
    return retention.hourly_history(table, summaries_path)


def sink_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Report mismatched and missing messages between the message table and the scored topic."""
    published = read_table(spark, folder, "enriched_records")
    return data_quality.reconcile_sinks(_read_history(spark, folder), published)


def stored_replays(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicates stored under a new id and measure their effect on daily mood."""
    return data_quality.count_stored_duplicates(_read_history(spark, folder))
