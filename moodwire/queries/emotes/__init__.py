"""Queries for emote filtering, filter impact and emote usage."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from moodwire.analytics import filter_effects
from moodwire.analytics.emote_usage import frequent_unlisted_tokens, rank_emotes
from moodwire.functions.clock import utc_day
from moodwire.jobs.dictionary import refresh_dictionary
from moodwire.jobs.publishing import refilter_records
from moodwire.operators import emotes
from moodwire.operators.records import decode_records
from moodwire.plans.joins import broadcast_if_small
from moodwire.plans.lineage import work_folder
from moodwire.queries import (
    cast_records_to_text,
    run_view_to_completion,
    create_one_shot_run,
)
from moodwire.sources.dictionary import describe_releases, read_dictionary_files
from moodwire.sources.landed import read_table, stream_table
from moodwire.sources.periods import get_day_starts
from moodwire.sources.topics import FolderTopic, read_topic
from moodwire.streaming import emote_filter
from moodwire.streaming.emotes import TrendingEmotes
from moodwire.streaming.redeliveries import RecordKey


def _read_chat_records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "chat_records")


def _dictionary(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "emote_dictionary")


def _read_dictionary_names(spark: SparkSession, folder: str) -> DataFrame:
    return emotes.get_latest_dictionary_names(
        read_table(spark, folder, "dictionary_files")
    )


def _read_emote_free_messages(
    spark: SparkSession, folder: str, per_channel: bool
) -> DataFrame:
    messages = decode_records(_read_chat_records(spark, folder), ["channel", "content"])
    filtered = emotes.drop_emote_messages(
        messages, _dictionary(spark, folder), per_channel
    )
    return filtered.select("message_id", "channel", "content", "timestamp").distinct()


def drop_emote_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Drop messages that contain an emote from any channel."""
    return _read_emote_free_messages(spark, folder, per_channel=False)


def drop_emote_messages_per_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Drop messages that contain a global emote or an emote from their own channel."""
    return _read_emote_free_messages(spark, folder, per_channel=True)


def emote_filter_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the emote filter with the latest complete dictionary file and return its output."""
    topic = FolderTopic(work_folder(spark, "no_emotes_general"))
    records = read_topic(spark, f"{folder}/chat_records.parquet")
    emote_names = _read_dictionary_names(spark, folder)
    emote_filter.filter_emotes(
        records, emote_names, topic, create_one_shot_run(spark)
    ).awaitTermination()
    return cast_records_to_text(topic.read(spark))


def _run_live_filter(
    spark: SparkSession, folder: str, load_files: Callable[[], DataFrame]
) -> DataFrame:
    journal_path = work_folder(spark, "filter-journal")
    topic = FolderTopic(work_folder(spark, "no_emotes_general"))
    emote_filter.filter_with_live_dictionary(
        read_topic(spark, f"{folder}/chat_records.parquet"),
        load_files,
        topic,
        journal_path,
        create_one_shot_run(spark),
    ).awaitTermination()
    filtered = cast_records_to_text(topic.read(spark)).join(
        emote_filter.read_verdicts(spark, journal_path), "message_id"
    )
    return filtered.select("message_id", "timestamp", "value", "file_id")


def emote_filter_reload_job(spark: SparkSession, folder: str) -> DataFrame:
    """Filter records using the dictionary file in effect at their timestamp, and add its id."""
    return _run_live_filter(
        spark, folder, lambda: read_table(spark, folder, "dictionary_files")
    )


def refresh_to_filter_job(spark: SparkSession, folder: str) -> DataFrame:
    """Filter each record using the dictionary released at the preceding midnight.

    The nightly refresh is replayed for each UTC day with records, or run once if there are none.
    The refresh and the filter share only the dictionary folder.
    """
    dictionary_path = work_folder(spark, "dictionary")
    channels = read_table(spark, folder, "watched_channels")
    responses = read_table(spark, folder, "provider_responses", spread=False)
    records = read_table(spark, folder, "chat_records", spread=False)
    for day_start in get_day_starts(records, "timestamp") or [None]:
        refresh_dictionary(channels, responses, dictionary_path, as_of=day_start)
    filtered = _run_live_filter(
        spark, folder, lambda: read_dictionary_files(spark, dictionary_path)
    )
    releases = describe_releases(spark, dictionary_path).select(
        "release", utc_day("valid_from"), "names"
    )
    release_lookup = releases.toDF("file_id", "release_day", "release_names")
    return filtered.join(broadcast_if_small(release_lookup), "file_id").drop("file_id")


def refilter_with_catalogues_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute each message's filter result using its channel's point-in-time catalogues."""
    responses = read_table(spark, folder, "provider_responses")
    return refilter_records(
        _read_chat_records(spark, folder), responses, work_folder(spark, "refiltered")
    )


def emote_filter_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize filter outcomes for all raw records, per channel and day."""
    return filter_effects.filter_funnel(
        _read_chat_records(spark, folder), _dictionary(spark, folder)
    )


def emote_filter_bias(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the per-channel sentiment bias caused by dropping emote messages."""
    responses = read_table(spark, folder, "model_responses")
    return filter_effects.filter_bias(
        _read_chat_records(spark, folder), _dictionary(spark, folder), responses
    )


def dictionary_scope_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Report filtering errors caused by applying one channel's dictionary file to all channels."""
    return filter_effects.scope_impact(
        _read_chat_records(spark, folder),
        _read_dictionary_names(spark, folder),
        _dictionary(spark, folder),
    )


def emote_near_misses(spark: SparkSession, folder: str) -> DataFrame:
    """Find emotes that the filter misses because of case or punctuation differences."""
    return filter_effects.find_near_matches(
        _read_chat_records(spark, folder), _dictionary(spark, folder)
    )


def emote_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each channel's emotes and the global emotes by usage, including unused ones."""
    return rank_emotes(_read_chat_records(spark, folder), _dictionary(spark, folder))


def approx_frequent_unlisted_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Find frequent tokens that are not in any dictionary and may be missing emotes."""
    return frequent_unlisted_tokens(
        _read_chat_records(spark, folder), _dictionary(spark, folder)
    )


def stream_trending_emotes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three emotes per channel and 15-minute window."""
    trending = TrendingEmotes(
        spark, work_folder(spark, "trending"), _dictionary(spark, folder)
    )
    return run_view_to_completion(
        trending, stream_table(spark, folder, "chat_records"), RecordKey()
    )
