"""Streaming filters that forward emote-free records byte for byte."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, isnull, struct
from pyspark.sql.streaming import StreamingQuery

from moodwire.operators.emotes import (
    Dictionary,
    MatcherCache,
    ReloadingMatcher,
    parse_dictionary_files,
)
from moodwire.operators.records import decode_records
from moodwire.plans.lineage import cached
from moodwire.plans.ordered import join_global_version_as_of
from moodwire.schemas import TOPIC_RECORD
from moodwire.sources.batches import Batch, read_batches, write_batch
from moodwire.sources.periods import Period
from moodwire.sources.topics import Topic
from moodwire.streaming.redeliveries import RecordKey
from moodwire.streaming.runner import Run, for_each_batch

_DICTIONARY_FILE_SCHEMA = "file_id bigint, written_at timestamp, names array<string>"


def filter_emotes(
    records: DataFrame,
    dictionary: Dictionary,
    topic: Topic,
    config: Run,
    per_channel: bool = False,
) -> StreamingQuery:
    """Drop records with emotes from a static or reloaded dictionary. Unparseable records pass."""
    reloading_matcher = ReloadingMatcher(dictionary, "channel" if per_channel else None)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        topic.publish(
            reloading_matcher.current().drop(
                decode_records(batch_df, ["channel", "content"])
            ),
            batch,
        )

    return for_each_batch(records, process_batch, config, RecordKey())


class VersionedFilter:
    """Filters each message using the dictionary version in effect at its event time.

    ``load_files`` is called for every batch, so new files take effect without a restart. Each file
    is copied to the ``journal`` directory when first seen, so it survives being overwritten.
    Partially written files are recorded there under ``skipped``.
    """

    def __init__(self, load_files: Callable[[], DataFrame], journal: str) -> None:
        self._load_files = load_files
        self._journal = journal
        self._matchers = MatcherCache(scope="version")

    def drop(self, messages: DataFrame, period: Period, batch: Batch) -> DataFrame:
        """Return the emote-free messages of a batch spanning ``period``, with the ``file_id`` used.

        Messages that predate the first complete dictionary file pass through with a null id.
        """
        all_versions = _journal_dictionary_files(
            self._load_files(), self._journal, batch
        )
        with cached(_get_effective_versions(all_versions, period)) as versions:
            matcher = self._matchers.matcher_for(
                versions.withColumn("name", explode("names"))
            )
            filtered_df = matcher.drop(
                join_global_version_as_of(messages, _get_version_start_times(versions))
            )
        return filtered_df.withColumnRenamed("version", "file_id")


def filter_with_live_dictionary(
    records: DataFrame,
    load_files: Callable[[], DataFrame],
    topic: Topic,
    journal: str,
    config: Run,
) -> StreamingQuery:
    """Forward the records that pass a ``VersionedFilter``.

    Records are published based on the journaled filter results, so a replay produces the same
    output even if more dictionary files have arrived since.
    """
    versioned_filter = VersionedFilter(load_files, journal)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df):
            messages = decode_records(batch_df, ["content"])
            period = Period.of(batch_df, "timestamp")
            accepted_df = versioned_filter.drop(messages, period, batch).select(
                "message_id", "file_id"
            )
            journaled_df = write_batch(accepted_df, f"{journal}/kept", batch)
            topic.publish(batch_df.join(journaled_df, "message_id", "left_semi"), batch)

    return for_each_batch(
        records.select(*TOPIC_RECORD.names), process_batch, config, RecordKey()
    )


def read_verdicts(spark: SparkSession, journal: str) -> DataFrame:
    """Read the ``message_id`` and dictionary ``file_id`` of each record that passed the live filter."""
    return read_batches(spark, f"{journal}/kept", "message_id bigint, file_id bigint")


def _journal_dictionary_files(
    files_df: DataFrame, journal: str, batch: Batch
) -> DataFrame:
    """Journal new dictionary files and return all complete versions seen so far."""
    spark = files_df.sparkSession
    files_dir = f"{journal}/files"
    new_files_df = files_df.join(
        read_batches(spark, files_dir, _DICTIONARY_FILE_SCHEMA), "file_id", "left_anti"
    )
    if not new_files_df.isEmpty():
        parsed_df = parse_dictionary_files(new_files_df)
        write_batch(
            parsed_df.filter(isnull("names")),
            f"{journal}/skipped",
            batch,
            format="json",
        )
        write_batch(parsed_df, files_dir, batch)
    valid_df = read_batches(spark, files_dir, _DICTIONARY_FILE_SCHEMA).dropna(
        subset=["names"]
    )
    return valid_df.toDF("version", "valid_from", "names")


def _get_version_start_times(versions: DataFrame) -> DataFrame:
    return versions.select("version", "valid_from").distinct()


def _get_effective_versions(versions: DataFrame, period: Period) -> DataFrame:
    """Return the versions written during ``period``, plus the latest one before it."""
    prior_versions = versions.filter(~period.onwards().contains("valid_from"))
    latest_prior_df = prior_versions.agg(
        F.max(struct("valid_from", "version"))["version"].alias("version")
    )
    period_versions = versions.filter(period.contains("valid_from"))
    return period_versions.unionByName(prior_versions.join(latest_prior_df, "version"))
