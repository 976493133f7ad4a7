"""Queries for chatter activity and relationships between chatters and channels."""

from pyspark.sql import DataFrame, SparkSession

from moodwire.analytics import audience, conversations, reach
from moodwire.jobs.publishing import update_audience_sketches
from moodwire.plans.lineage import work_folder
from moodwire.queries import run_view_to_completion
from moodwire.sources.landed import read_table, stream_table
from moodwire.streaming.chatters import ChatterProfiles, ChatterSessions, LiveAudience


def _read_history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "message_history")


def top_chatters(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten most active chatters per channel."""
    return audience.top_chatters(_read_history(spark, folder))


def chatter_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute retention for each daily cohort of new chatters."""
    return audience.retention(_read_history(spark, folder))


def subscriber_conversions(spark: SparkSession, folder: str) -> DataFrame:
    """Return subscription status changes with the chatter's mood before and after."""
    return audience.subscription_changes(_read_history(spark, folder))


def audience_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of channels that share chatters."""
    return audience.audience_overlap(_read_history(spark, folder))


def channel_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Group channels into communities by audience overlap."""
    return audience.find_communities(_read_history(spark, folder))


def reply_threads(spark: SparkSession, folder: str) -> DataFrame:
    """Reconstruct conversation threads from @replies."""
    return conversations.reply_threads(_read_history(spark, folder))


def mention_influence_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank chatters by direct and indirect influence in the mention graph."""
    return conversations.mention_influence(_read_history(spark, folder))


def approx_unique_chatters(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily and cumulative distinct chatters per channel from stored daily sketches."""
    sketches = update_audience_sketches(
        _read_history(spark, folder), work_folder(spark, "sketches")
    )
    return reach.audience_growth(sketches)


def stream_approx_live_audience(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct chatters per channel over a 15-minute window sliding every 5 minutes."""
    live_audience = LiveAudience(spark, work_folder(spark, "live-audience"))
    return run_view_to_completion(
        live_audience, stream_table(spark, folder, "chat_events")
    )


def stream_chatter_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return sessions per chatter and channel, with their length and mood."""
    sessions = ChatterSessions(spark, work_folder(spark, "sessions"))
    return run_view_to_completion(
        sessions, stream_table(spark, folder, "message_history")
    )


def stream_chatter_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return activity, mood and current roles per chatter and channel."""
    profiles = ChatterProfiles(spark, work_folder(spark, "profiles"))
    return run_view_to_completion(
        profiles, stream_table(spark, folder, "message_history")
    )


def channel_hops(spark: SparkSession, folder: str) -> DataFrame:
    """Count chatter transitions between channels and report the associated mood."""
    return audience.count_channel_transitions(_read_history(spark, folder))
