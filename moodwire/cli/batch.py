"""Batch commands. ``history`` is the message table, or plain Parquet with the same schema."""

import inspect
from datetime import UTC, datetime, timedelta
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from moodwire.cli.streams import VIEWS
from moodwire.jobs import dictionary as dictionary_jobs
from moodwire.jobs import history as history_jobs
from moodwire.jobs import publishing, retention, training
from moodwire.operators.metrics import DASHBOARD_SPAN
from moodwire.queries import all_queries
from moodwire.schemas import TABLES
from moodwire.scorers import Prompt
from moodwire.sources import messages
from moodwire.sources.dictionary import export_dictionary_file, read_emote_dictionary
from moodwire.sources.landed import read_files
from moodwire.sources.periods import Period
from moodwire.sources.releases import latest_release, release
from moodwire.sources.topics import Topic
from moodwire.streaming.dashboard import LiveDashboard

_TRAINERS = {
    "emotion": training.train_emotion_model,
    "sentiment": training.train_sentiment_model,
    "returns": training.predict_returns,
    "activity": training.forecast_activity,
}


def _read_landed_table(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    return read_files(spark, path, TABLES[table_name])


def refresh_dictionary(
    spark: SparkSession,
    watched: str,
    responses: str,
    target: str,
    as_of: datetime | None = None,
) -> None:
    """Rebuild and publish the emote dictionary for the watched channels.

    With --as-of, it is built from responses before that time and is effective from that time.
    """
    channels_df = _read_landed_table(spark, watched, "watched_channels")
    responses_df = _read_landed_table(spark, responses, "provider_responses")
    print(dictionary_jobs.refresh_dictionary(channels_df, responses_df, target, as_of))


def switch_channel(
    spark: SparkSession, channel: str, dictionary: str, files: str
) -> None:
    """Export a channel's latest published emotes to --files, for a running filter-live to load."""
    export_dictionary_file(spark, latest_release(spark, dictionary), channel, files)


def snapshot(
    spark: SparkSession,
    history: str,
    target: str,
    as_of: datetime | None = None,
    span: timedelta = DASHBOARD_SPAN,
) -> None:
    """Publish the six dashboard panels for the --span ending at --as-of (default: now)."""
    end = as_of or datetime.now(UTC)
    messages_df = messages.read_messages(
        spark, history, Period.between(end - span, end)
    )
    publishing.publish_snapshot(messages_df, target, end, span)


def refresh_dashboard(
    spark: SparkSession,
    table: str,
    target: str,
    as_of: datetime | None = None,
    span: timedelta = DASHBOARD_SPAN,
) -> None:
    """Publish the live dashboard table's per-channel buckets for the --span ending at --as-of."""
    release(
        LiveDashboard(spark, table, span).refresh(as_of or datetime.now(UTC)), target
    )


def summarize(
    spark: SparkSession,
    history: str,
    rollup: str,
    sketches: str,
    since: datetime | None = None,
) -> None:
    """Rebuild the metrics rollup and audience sketches, starting from the day of --since."""
    period = since and Period.from_day_of(since)
    messages_df = messages.read_messages(spark, history, period)
    publishing.update_rollup(messages_df, rollup)
    publishing.update_audience_sketches(messages_df, sketches)


def request_scores(
    spark: SparkSession, source: Topic, target: str, model: str = Prompt.model
) -> None:
    """Publish a bulk scoring request for each non-blank message in a topic."""
    publishing.publish_scoring_requests(source.read(spark), target, Prompt(model))


def queue_retries(
    spark: SparkSession, source: Topic, responses: str, target: str
) -> None:
    """Publish a retry queue of messages that have no valid model response yet."""
    responses_df = _read_landed_table(spark, responses, "model_responses")
    publishing.publish_retry_queue(source.read(spark), responses_df, target)


def refilter(spark: SparkSession, source: Topic, responses: str, target: str) -> None:
    """Refilter a topic using each channel's point-in-time emote catalogues."""
    responses_df = _read_landed_table(spark, responses, "provider_responses")
    publishing.refilter_records(source.read(spark), responses_df, target)


def load(
    spark: SparkSession, history: str, table: str, name: str | None = None
) -> None:
    """Create or upgrade the message table, and insert any missing scored messages.

    --name is the SQL table name, visible to sessions that share this session's catalog.
    """
    messages.load_messages(messages.read_messages(spark, history), table, name)


def apply_replies(
    spark: SparkSession, table: str, responses: str, target: Topic
) -> None:
    """Apply late-arriving model responses to stored messages, and publish the corrections."""
    responses_df = _read_landed_table(spark, responses, "model_responses")
    history_jobs.apply_late_replies(
        messages.ensure_message_table(spark, table), responses_df, target
    )


def rescore(spark: SparkSession, table: str, scores: str, quarantine: str) -> None:
    """Merge a newer scorer's packed scores into the message table."""
    scores_df = _read_landed_table(spark, scores, "packed_scores")
    history_jobs.rescore_history(
        messages.ensure_message_table(spark, table), scores_df, quarantine
    )


def purge(spark: SparkSession, table: str, dictionary: str, report: str) -> None:
    """Delete stored messages that contain an emote, and publish the corrected daily metrics."""
    message_table = messages.ensure_message_table(spark, table)
    dictionary_df = read_emote_dictionary(spark, dictionary)
    release(history_jobs.purge_emote_messages(message_table, dictionary_df), report)


def republish(spark: SparkSession, history: str, target: Topic) -> None:
    """Publish stored messages that are missing from the scored topic."""
    messages_df = messages.read_messages(spark, history)
    history_jobs.republish_missing(messages_df, target.read(spark), target)


def compact(spark: SparkSession, table: str) -> None:
    """Compact the message table's small files for past days."""
    history_jobs.compact_history(messages.ensure_message_table(spark, table))


def expire(spark: SparkSession, table: str, summaries: str, cut: datetime) -> None:
    """Roll up messages older than --cut into hourly summaries, and compact the retained days."""
    retention.apply_retention(
        messages.ensure_message_table(spark, table), summaries, cut
    )


def hourly_history(
    spark: SparkSession,
    table: str,
    summaries: str,
    target: str,
    since: datetime | None = None,
) -> None:
    """Publish hourly metrics across expired and stored messages, from the day of --since."""
    message_table = messages.ensure_message_table(spark, table)
    period = since and Period.from_day_of(since)
    release(retention.hourly_history(message_table, summaries, period), target)


def compact_view(
    spark: SparkSession,
    view: Literal[*VIEWS],
    table: str,
    since: datetime,
    until: datetime,
) -> None:
    """Compact a live view's past hours. --until should precede any late-arriving row."""
    VIEWS[view](spark, table).compact(Period.between(since, until))


def query(spark: SparkSession, name: str, data: str, target: str | None = None) -> None:
    """Run a named query on a folder of landed tables, and publish or preview the result."""
    queries = all_queries()
    if name not in queries:
        descriptions = (
            f"{key}: {inspect.getdoc(q).splitlines()[0]}" for key, q in queries.items()
        )
        raise SystemExit(
            "\n".join([f"there is no query {name!r}; these exist:", *descriptions])
        )
    result_df = queries[name](spark, data)
    if target:
        release(result_df, target)
    else:
        result_df.show(truncate=60)


def train(
    spark: SparkSession,
    model: Literal["emotion", "sentiment", "returns", "activity"],
    history: str,
    cut: datetime,
    target: str,
) -> None:
    """Train a model on the history before --cut, and publish its report and predictions."""
    predictions_df = _TRAINERS[model](
        messages.read_messages(spark, history), cut, target
    )
    release(predictions_df, f"{target}/predictions")


COMMANDS = (
    refresh_dictionary,
    switch_channel,
    snapshot,
    refresh_dashboard,
    summarize,
    request_scores,
    queue_retries,
    refilter,
    load,
    apply_replies,
    rescore,
    purge,
    republish,
    compact,
    expire,
    hourly_history,
    compact_view,
    train,
    query,
)
