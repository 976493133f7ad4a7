"""Queries for building the emote dictionary from provider catalogues."""

from pyspark.sql import DataFrame, SparkSession

from moodwire.analytics import health
from moodwire.analytics.catalogue_changes import group_emote_aliases
from moodwire.jobs.dictionary import refresh_dictionary
from moodwire.jobs.publishing import publish_catalogue_history
from moodwire.operators import catalogues
from moodwire.plans.lineage import work_folder
from moodwire.queries import run_view_to_completion
from moodwire.sources.dictionary import read_emote_dictionary
from moodwire.sources.landed import read_table, stream_table
from moodwire.streaming.emotes import LiveDictionary


def _read_provider_responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "provider_responses")


def resolve_channel_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return each watched channel's platform id, or the reason it could not be resolved."""
    channels = read_table(spark, folder, "watched_channels")
    return catalogues.resolve_channel_ids(
        channels, _read_provider_responses(spark, folder)
    )


def extract_catalogue_emotes(spark: SparkSession, folder: str) -> DataFrame:
    """Extract emotes from all landed catalogues."""
    return catalogues.extract_catalogue_emotes(_read_provider_responses(spark, folder))


def extract_platform_emotes(spark: SparkSession, folder: str) -> DataFrame:
    """Extract emotes from the platform's channel and global catalogues."""
    return catalogues.extract_platform_emotes(_read_provider_responses(spark, folder))


def extract_third_party_emotes(spark: SparkSession, folder: str) -> DataFrame:
    """Extract emotes from the third-party catalogues."""
    return catalogues.extract_third_party_emotes(
        _read_provider_responses(spark, folder)
    )


def build_emote_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    """Build a dictionary of every emote name ever listed in each channel's catalogues."""
    return catalogues.build_emote_dictionary(
        extract_platform_emotes(spark, folder),
        extract_third_party_emotes(spark, folder),
    )


def dictionary_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the dictionary for the watched channels and return the published release."""
    dictionary_path = work_folder(spark, "dictionary")
    channels = read_table(spark, folder, "watched_channels")
    refresh_dictionary(
        channels, _read_provider_responses(spark, folder), dictionary_path
    )
    return read_emote_dictionary(spark, dictionary_path)


def stream_dictionary_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert all landed catalogues into the deployed dictionary and return the result."""
    deployed = read_table(spark, folder, "emote_dictionary")
    dictionary = LiveDictionary(spark, work_folder(spark, "live-dictionary"), deployed)
    return run_view_to_completion(
        dictionary, stream_table(spark, folder, "provider_responses")
    )


def emote_catalogue_history(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the history of emote additions and removals in each channel's catalogues."""
    output_path = work_folder(spark, "catalogue-history")
    return publish_catalogue_history(
        _read_provider_responses(spark, folder), output_path
    )


def emote_alias_families(spark: SparkSession, folder: str) -> DataFrame:
    """Group third-party emote names by the images they refer to."""
    return group_emote_aliases(_read_provider_responses(spark, folder))


def catalogue_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Report each catalogue's last successful download and whether downloads are now failing."""
    return health.catalogue_freshness(_read_provider_responses(spark, folder))
