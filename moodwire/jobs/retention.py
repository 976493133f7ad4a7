"""Retention for the message table: expired messages are rolled up into hourly summaries.

Summaries contain no message text or chatter names, but support all six dashboard panels. A run
updates two tables, and the message table's commit is the commit point for both. Summaries are first
written to a staging directory and published only once the deletion of their messages is committed.
After an interruption, the next run or read publishes them. Uncommitted summaries stay in staging.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from moodwire.functions.clock import HOUR, bucket_start
from moodwire.functions.scores import (
    MOOD_TOTALS,
    mean_sentiment,
    mood_totals,
    sum_columns,
)
from moodwire.jobs.history import compact_history
from moodwire.sources.batches import Batch, read_batches, write_batch
from moodwire.sources.files import SharedPath
from moodwire.sources.messages import MessageTable
from moodwire.sources.partitioned import FILE_COLUMN
from moodwire.sources.periods import Period

_SUMMARY_KEYS = ("channel", "hour_start", "is_subscriber", "emotion")
_STAGING_DIR = "_prepared"


def apply_retention(table: MessageTable, summary_path: str, cutoff: datetime) -> None:
    """Expire messages older than ``cutoff`` and compact small files in the remaining partitions."""
    expire_messages(table, summary_path, cutoff)
    compact_history(table)


def expire_messages(table: MessageTable, summary_path: str, cutoff: datetime) -> None:
    """Replace messages older than ``cutoff`` with hourly totals stored under ``summary_path``.

    Only files containing expired messages are rewritten, so the job is idempotent. Messages that
    arrive after their hour has expired are added to its totals by the next run.
    """
    _publish_committed_summaries(table, summary_path)
    is_expired = col("timestamp") < cutoff
    partitions = [
        day
        for day in table.partitions()
        if day <= f"day={cutoff.astimezone(UTC).date()}"
    ]
    affected_files = (
        table.read(partitions, located=True)
        .filter(is_expired)
        .select(FILE_COLUMN)
        .distinct()
    )
    if files := [file for (file,) in affected_files.collect()]:
        batch = Batch.one_off()
        messages = table.read(files)
        # Sort by time so that time-range reads can use file statistics for data skipping.
        totals = _hourly_totals(messages.filter(is_expired)).sortWithinPartitions(
            "hour_start"
        )
        write_batch(totals, f"{summary_path}/{_STAGING_DIR}", batch)
        table.write(messages.filter(~is_expired), batch, replacing=files)
        _publish_committed_summaries(table, summary_path)


def hourly_history(
    table: MessageTable, summary_path: str, period: Period | None = None
) -> DataFrame:
    """Aggregate expired and retained messages by channel, hour, subscriber flag and emotion.

    ``remaining`` counts the messages still in the table. If ``period`` is set, only hours that
    start within it are included.
    """
    _publish_committed_summaries(table, summary_path)
    retained_totals = _hourly_totals(table.read(table.partitions(period)))
    expired_totals = read_batches(
        table.spark, summary_path, retained_totals.schema
    ).withColumn("remaining", lit(0))
    all_totals = retained_totals.withColumn("remaining", col("messages")).unionByName(
        expired_totals
    )
    return (
        (all_totals.filter(period.contains("hour_start")) if period else all_totals)
        .groupBy(*_SUMMARY_KEYS)
        .agg(*sum_columns(*MOOD_TOTALS, "remaining"))
        .select(
            *_SUMMARY_KEYS,
            "messages",
            "scored",
            mean_sentiment().alias("avg_sentiment"),
            "remaining",
        )
    )


def _hourly_totals(messages: DataFrame) -> DataFrame:
    with_hour = messages.withColumn("hour_start", bucket_start("timestamp", HOUR))
    return with_hour.groupBy(*_SUMMARY_KEYS).agg(*mood_totals())


def _publish_committed_summaries(table: MessageTable, summary_path: str) -> None:
    """Move summaries out of staging for every batch committed to the message table."""
    root = SharedPath(table.spark, summary_path)
    for name in filter(table.has_batch, (root / _STAGING_DIR).children("batch-")):
        if (
            not (root / _STAGING_DIR / name).move_to(root / name)
            and not (root / name).exists()
        ):
            raise OSError(f"cannot move {name} into {root}")
