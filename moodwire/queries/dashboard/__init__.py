"""Queries for the chat feed and dashboard metrics."""

from datetime import UTC, datetime
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession

from moodwire.analytics import health
from moodwire.analytics.mood import gap_filled_series
from moodwire.functions.clock import HOUR, MINUTE
from moodwire.jobs.publishing import publish_snapshot, update_rollup
from moodwire.operators import feed, metrics, trailing
from moodwire.plans.lineage import work_folder
from moodwire.queries import run_view_to_completion, create_one_shot_run
from moodwire.sources.landed import read_table, stream_table
from moodwire.streaming.dashboard import LiveDashboard, OnTimeMetrics
from moodwire.streaming.feed import publish_feed, read_feed

FEED_ZONE = "Europe/Paris"
SNAPSHOT_AS_OF = datetime(2024, 3, 29, 20, 55, tzinfo=UTC)

# Use a single micro-batch for logic that depends on id order, as files may be written out of order.
_ALL_FILES_AT_ONCE = {"maxFilesPerTrigger": str(2**31 - 1)}


def _read_history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "message_history")


def live_feed_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the scored topic to the feed and return its lines, formatted in Paris time."""
    feed_path = work_folder(spark, "feed")
    records = stream_table(spark, folder, "enriched_records")
    publish_feed(
        records, feed_path, ZoneInfo(FEED_ZONE), create_one_shot_run(spark)
    ).awaitTermination()
    return read_feed(spark, feed_path)


def chat_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the feed with one line per delivered record, formatted in UTC."""
    return feed.chat_feed(read_table(spark, folder, "enriched_records"))


def sentiment_over_time(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean sentiment per channel and 30-second window."""
    return metrics.sentiment_over_time(_read_history(spark, folder), by=["channel"])


def subscriber_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean subscriber sentiment per channel and 30-second window."""
    return metrics.subscriber_sentiment(_read_history(spark, folder), by=["channel"])


def non_subscriber_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean non-subscriber sentiment per channel and 30-second window."""
    return metrics.non_subscriber_sentiment(
        _read_history(spark, folder), by=["channel"]
    )


def chat_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Count messages per channel and 30-second window."""
    return metrics.chat_activity(_read_history(spark, folder), by=["channel"])


def emotion_share(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the proportion of each emotion per channel."""
    return metrics.emotion_share(_read_history(spark, folder), by=["channel"])


def subscriber_share(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the proportion of subscriber and non-subscriber messages per channel."""
    return metrics.subscriber_share(_read_history(spark, folder), by=["channel"])


def trailing_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill per-channel metrics over a one-hour window sliding every 15 minutes."""
    return trailing.trailing_metrics(
        _read_history(spark, folder), span=HOUR, every=15 * MINUTE
    )


def dashboard_snapshot_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish all six dashboard panels for the 15 minutes before ``SNAPSHOT_AS_OF``."""
    return publish_snapshot(
        _read_history(spark, folder), work_folder(spark, "snapshot"), SNAPSHOT_AS_OF
    )


def dashboard_live_job(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-channel metrics over a 15-minute window sliding every 30 seconds."""
    dashboard = LiveDashboard(spark, work_folder(spark, "dashboard"))
    return run_view_to_completion(
        dashboard, stream_table(spark, folder, "message_history")
    )


def dashboard_period_job(spark: SparkSession, folder: str) -> DataFrame:
    """Return each channel's 30-second buckets for the 15 minutes before ``SNAPSHOT_AS_OF``.

    The full history is streamed into the live metrics table, and the refresh reads only that table.
    """
    dashboard = LiveDashboard(spark, work_folder(spark, "dashboard"))
    history = stream_table(spark, folder, "message_history")
    dashboard.follow(history, create_one_shot_run(spark)).awaitTermination()
    return dashboard.refresh(SNAPSHOT_AS_OF)


def stream_on_time_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute 30-second metrics with two minutes of allowed lateness, and count late rows."""
    view = OnTimeMetrics(spark, work_folder(spark, "on-time"))
    return run_view_to_completion(
        view, stream_table(spark, folder, "message_history", **_ALL_FILES_AT_ONCE)
    )


def metrics_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up metrics by minute, hour and day, per channel and overall."""
    return update_rollup(_read_history(spark, folder), work_folder(spark, "rollup"))


def sentiment_series_filled(spark: SparkSession, folder: str) -> DataFrame:
    """Return a smoothed sentiment time series per channel, with short gaps filled."""
    return gap_filled_series(_read_history(spark, folder))


def feed_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Report hourly latency from message arrival to the feed."""
    return health.feed_delay(read_table(spark, folder, "enriched_records"))
