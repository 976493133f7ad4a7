"""Emote dictionary storage: flat JSON files, versioned releases and an incremental table."""

import json
import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_set,
    count,
    desc,
    explode,
    lit,
    rank,
    sort_array,
    to_json,
    xxhash64,
)

from moodwire.functions.payloads import json_strings, decode_utf8
from moodwire.schemas import TABLES
from moodwire.sources.files import SharedPath
from moodwire.sources.releases import (
    has_releases,
    latest_release,
    new_release,
    read_all_releases,
)
from moodwire.sources.summaries import SummaryTable


def read_emote_dictionary(spark: SparkSession, path: str) -> DataFrame:
    """Load ``(channel, name)`` rows from a dictionary in any supported format.

    A ``.json`` file is an array of names that apply to all channels. A truncated file raises
    ``ValueError``, because filtering with an empty dictionary would send every emote to the paid
    scorer. A ``.parquet`` path is a plain table. Any other folder is either an incrementally
    updated dictionary table or a set of releases, in which case the latest is read.
    """
    if path.endswith(".parquet"):
        return spark.read.parquet(path)
    if not path.endswith(".json"):
        if SharedPath(spark, path).children("hour="):
            return open_dictionary_table(spark, path).read().dropna(subset=["name"])
        return spark.read.parquet(f"{latest_release(spark, path)}/names")
    # Read the file only once, since it may be overwritten in place at any time.
    json_text = lit(SharedPath(spark, path).read_text())
    names_df = spark.range(1, numPartitions=1).select(
        json_strings(json_text).alias("names")
    )
    if names_df.dropna().isEmpty():
        raise ValueError(f"{path} is not a complete JSON array")
    null_channel = lit(None).cast("string").alias("channel")
    return names_df.select(null_channel, explode("names").alias("name"))


def open_dictionary_table(spark: SparkSession, path: str) -> SummaryTable:
    """Open a table of catalog entries that keeps the latest response per channel and provider."""
    newest_first = desc("fetched_at"), desc("response_id")
    recency_rank = rank().over(
        Window.partitionBy("channel", "provider").orderBy(*newest_first)
    )
    return SummaryTable(
        spark,
        path,
        "channel string, provider string, name string, response_id bigint, added boolean, "
        "fetched_at timestamp",
        lambda df: df.withColumn("age", recency_rank).filter("age = 1").distinct(),
    )


def write_emote_dictionary(
    emotes: DataFrame,
    path: str,
    failed_downloads: DataFrame | None = None,
    valid_from: datetime | None = None,
) -> str:
    """Publish a full snapshot of the dictionary as a new release and return its path.

    The release has these subfolders:

    - ``names``: the rows as Parquet.
    - ``arrays``: one JSON line per channel, with its ``names`` as a string array.
    - ``flat``: the distinct names across all channels, with ``valid_from`` (default: now).
    - ``problems``: the failed downloads missing from this release, if provided.
    """
    spark = emotes.sparkSession
    valid_from_col = lit(valid_from or datetime.now(UTC))
    with new_release(spark, path) as staging_path:
        emotes.write.parquet(f"{staging_path}/names")
        stored = spark.read.schema(emotes.schema).parquet(f"{staging_path}/names")
        # A channel's names come from just three response bodies, so they fit in a single row.
        arrays = stored.groupBy("channel").agg(
            sort_array(collect_set("name")).alias("names")
        )
        arrays.write.json(f"{staging_path}/arrays")
        # Add a null sentinel row so that a release with no names is still visible to readers.
        sentinel = spark.range(1, numPartitions=1).select(lit(None).cast("string"))
        distinct_names = stored.select("name").union(sentinel).distinct()
        distinct_names.withColumn("valid_from", valid_from_col).write.parquet(
            f"{staging_path}/flat"
        )
        if failed_downloads is not None:
            failed_downloads.write.json(f"{staging_path}/problems")
    return latest_release(spark, path)


def describe_releases(spark: SparkSession, path: str) -> DataFrame:
    """Return each dictionary ``release`` with its ``valid_from`` and its count of ``names``."""
    by_release = _read_released_names(spark, path).groupBy("release", "valid_from")
    return by_release.agg(count("name").alias("names"))


def _read_released_names(spark: SparkSession, path: str) -> DataFrame:
    return read_all_releases(spark, path, "flat", "name string, valid_from timestamp")


def export_dictionary_file(
    spark: SparkSession, release: str, channel: str, folder: str
) -> None:
    """Export one channel's names from a release to a new flat JSON array file in ``folder``."""
    arrays = spark.read.json(f"{release}/arrays", "channel string, names array<string>")
    channel_row = arrays.filter(col("channel") == channel).first()
    if channel_row is None:
        raise LookupError(f"{release} has no names for the channel {channel!r}")
    with SharedPath(spark, folder).staged(
        f"emotes-{uuid.uuid4().hex}.json"
    ) as staging_path:
        staging_path.write_text(json.dumps(channel_row["names"], indent=2))


def read_dictionary_files(spark: SparkSession, path: str) -> DataFrame:
    """Read all versions of a flat dictionary as ``file_id``, ``written_at`` and ``body``.

    A ``.parquet`` path is a table of versions. A folder of releases yields one row per name in
    each committed release, with the release number as ``file_id``. Any other folder holds
    ``.json`` files, each effective from its modification time.
    """
    if path.endswith(".parquet"):
        return spark.read.schema(TABLES["dictionary_files"]).parquet(path)
    if has_releases(spark, path):
        return _read_released_names(spark, path).select(
            col("release").alias("file_id"),
            col("valid_from").alias("written_at"),
            to_json(array_compact(array("name"))).alias("body"),
        )
    return spark.read.load(path, format="binaryFile", pathGlobFilter="*.json").select(
        xxhash64("path", "modificationTime").alias("file_id"),
        col("modificationTime").alias("written_at"),
        decode_utf8(col("content")).alias("body"),
    )
