"""Publishing and reading the live chat feed."""

from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from moodwire.operators.feed import FEED_LINE_SCHEMA, chat_feed
from moodwire.sources.batches import Batch, read_batches, write_batch
from moodwire.streaming.redeliveries import RecordKey
from moodwire.streaming.runner import Run, for_each_batch


def publish_feed(
    records: DataFrame, path: str, tz: ZoneInfo, config: Run
) -> StreamingQuery:
    """Append a display-ready line to ``path`` for each record in the scored topic.

    For a correction, ``replaces`` holds the id of the superseded record.
    """

    def append_batch(df: DataFrame, batch: Batch) -> None:
        write_batch(chat_feed(df, tz.key), path, batch)

    return for_each_batch(
        records, append_batch, config, RecordKey("record_id", "published_at")
    )


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read all feed lines, excluding those superseded by a correction."""
    lines = read_batches(spark, path, f"{FEED_LINE_SCHEMA}, replaces bigint")
    superseded_ids = lines.select(col("replaces").alias("record_id")).dropna()
    return lines.join(superseded_ids, "record_id", "left_anti").drop("replaces")
