"""Queries for chat sentiment, emotions and their changes over time."""

from pyspark.sql import DataFrame, SparkSession

from moodwire.analytics import moments, mood
from moodwire.plans.lineage import work_folder
from moodwire.queries import run_view_to_completion
from moodwire.sources.landed import read_table, stream_table
from moodwire.streaming.mood import MoodAlerts, MoodGauges


def _read_history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "message_history")


def daily_channel_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Score emote-free raw records offline and aggregate sentiment per channel and day."""
    return mood.daily_offline_sentiment(
        read_table(spark, folder, "chat_records"),
        read_table(spark, folder, "emote_dictionary"),
        read_table(spark, folder, "sentiment_lexicon"),
    )


def role_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each role's sentiment with the rest of its channel."""
    return mood.role_sentiment_gaps(_read_history(spark, folder))


def approx_sentiment_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate sentiment quantiles per channel and subscriber status."""
    return mood.sentiment_quantiles(
        _read_history(spark, folder), by=["channel", "is_subscriber"]
    )


def emotion_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize transitions between consecutive emotions per channel."""
    return mood.emotion_transitions(_read_history(spark, folder))


def emotion_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Return the twenty words most strongly associated with each emotion."""
    return mood.emotion_keywords(
        read_table(spark, folder, "message_history", spread=True)
    )


def broadcast_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each broadcast's duration, audience, mood and subscriber share."""
    return moments.summarize_broadcasts(_read_history(spark, folder))


def activity_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Detect spikes in message volume per channel."""
    return moments.find_spikes(_read_history(spark, folder))


def broadcaster_reactions(spark: SparkSession, folder: str) -> DataFrame:
    """Compare volume and mood in the five minutes before and after each broadcaster message."""
    return moments.reactions_to_broadcaster(_read_history(spark, folder))


def chant_waves(spark: SparkSession, folder: str) -> DataFrame:
    """Detect bursts in which many chatters post the same message."""
    return moments.find_chants(_read_history(spark, folder))


def stream_mood_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return negative sentiment alerts, including those still open."""
    alerts = MoodAlerts(spark, work_folder(spark, "alerts"))
    return run_view_to_completion(
        alerts, stream_table(spark, folder, "message_history")
    )


def stream_current_mood(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a time-decayed mood gauge per channel."""
    gauges = MoodGauges(spark, work_folder(spark, "gauges"))
    return run_view_to_completion(
        gauges, stream_table(spark, folder, "message_history")
    )
