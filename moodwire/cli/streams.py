"""Streaming commands. Landed inputs are Parquet files or folders."""

from dataclasses import dataclass
from datetime import timedelta
from functools import partial
from typing import Literal
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from moodwire.operators.lexicon import LexiconScorer
from moodwire.operators.metrics import BUCKET_DURATION, DASHBOARD_SPAN
from moodwire.operators.records import decode_scored_records, assign_scored_record_ids
from moodwire.operators.scoring import StoredScorer, TextScorer
from moodwire.schemas import STORED_MESSAGE, TABLES
from moodwire.scorers import HostedScorer, HttpEndpoint, Prompt
from moodwire.sources.batches import empty_dataframe
from moodwire.sources.dictionary import read_dictionary_files, read_emote_dictionary
from moodwire.sources.landed import read_files, read_ingest_log
from moodwire.sources.messages import read_messages
from moodwire.sources.topics import Topic
from moodwire.streaming import catchup, emote_filter, enrichment, ingest, routing, sinks
from moodwire.streaming.chatters import ChatterProfiles, ChatterSessions, LiveAudience
from moodwire.streaming.dashboard import LiveDashboard, OnTimeMetrics
from moodwire.streaming.emotes import LiveDictionary, TrendingEmotes
from moodwire.streaming.feed import publish_feed
from moodwire.streaming.live_view import LiveView
from moodwire.streaming.mood import MoodAlerts, MoodGauges
from moodwire.streaming.redeliveries import RecordKey
from moodwire.streaming.reply_matching import ReplyMatches, union_messages_and_replies
from moodwire.streaming.runner import Run

_MESSAGE_VIEWS = {
    "on-time": OnTimeMetrics,
    "alerts": MoodAlerts,
    "gauges": MoodGauges,
    "sessions": ChatterSessions,
    "profiles": ChatterProfiles,
}
VIEWS = {
    **_MESSAGE_VIEWS,
    "dashboard": LiveDashboard,
    "audience": LiveAudience,
    "replies": ReplyMatches,
    "emotes": lambda spark, path: TrendingEmotes(spark, path, _empty_dictionary(spark)),
    "dictionary": lambda spark, path: LiveDictionary(
        spark, path, _empty_dictionary(spark)
    ),
}


def _empty_dictionary(spark: SparkSession) -> DataFrame:
    return empty_dataframe(spark, TABLES["emote_dictionary"])


@dataclass(frozen=True)
class Job:
    """The Spark session, run configuration and source options shared by streaming commands."""

    spark: SparkSession
    run: Run
    source_options: dict[str, str]

    def table(self, path: str, table_name: str) -> DataFrame:
        """Read ``path`` as a static DataFrame with the schema of ``table_name``."""
        return read_files(self.spark, path, TABLES[table_name])

    def landing(self, path: str, table_name: str) -> DataFrame:
        """Read ``path`` as a streaming DataFrame with the schema of ``table_name``."""
        return read_files(
            self.spark, path, TABLES[table_name], streaming=True, **self.source_options
        )

    def subscribe(self, topic: Topic) -> DataFrame:
        """Read a topic as a streaming DataFrame."""
        return topic.stream(self.spark, **self.source_options)

    def scored_records(self, topic: Topic | None, landed: str | None) -> DataFrame:
        """Stream scored records from a topic or from landed files."""
        _require_exactly_one(source=topic, landed=landed)
        if landed:
            return self.landing(landed, "enriched_records")
        return assign_scored_record_ids(self.subscribe(topic))

    def scored_messages(self, topic: Topic | None, landed: str | None) -> DataFrame:
        """Stream scored messages from landed files, or decode them from the scored topic."""
        _require_exactly_one(source=topic, landed=landed)
        if landed:
            return self.landing(landed, "message_history")
        messages_df = decode_scored_records(self.scored_records(topic, None))
        return messages_df.select(
            *STORED_MESSAGE.names, "record_id", "replaces"
        ).dropna(subset=["timestamp"])

    def follow(
        self, view: LiveView, topic: Topic | None, landed: str | None
    ) -> StreamingQuery:
        """Maintain a view of scored messages, deduplicating topic records by ``record_id``."""
        dedup_key = RecordKey("record_id") if topic else None
        return view.follow(self.scored_messages(topic, landed), self.run, dedup_key)


def _require_exactly_one(**options: object) -> None:
    if sum(map(bool, options.values())) != 1:
        raise SystemExit(
            f"give exactly one of {', '.join(f'--{name}' for name in options)}"
        )


def relay(
    job: Job,
    events: str,
    target: Topic,
    rejects: str,
    channels: tuple[str, ...] = (),
    watched: str | None = None,
) -> StreamingQuery:
    """Publish chat events in wire format for --channels, falling back to the --watched table."""
    if not (channels or watched):
        raise SystemExit("give --channels or --watched")
    allowlist = channels or job.table(watched, "watched_channels")
    return ingest.publish_requests(
        job.landing(events, "chat_events"), allowlist, target, rejects, job.run
    )


def gate(
    job: Job, requests: str, target: Topic, format: Literal["json", "parquet"] = "json"
) -> StreamingQuery:
    """Strip transport fields from landed POST requests and publish them to the raw chat topic."""
    log_df = read_ingest_log(job.spark, requests, True, format, **job.source_options)
    return ingest.admit_requests(log_df, target, job.run)


def filter_emotes(
    job: Job, source: Topic, dictionary: str, target: Topic, per_channel: bool = False
) -> StreamingQuery:
    """Forward records that contain no emotes.

    The dictionary is a .json array of names, a .parquet table, a folder of published versions or
    the track-dictionary output table. Each micro-batch uses the latest valid dictionary.
    """
    load_emotes = partial(read_emote_dictionary, job.spark, dictionary)
    return emote_filter.filter_emotes(
        job.subscribe(source), load_emotes, target, job.run, per_channel
    )


def filter_live(
    job: Job, source: Topic, dictionary_files: str, target: Topic, journal: str
) -> StreamingQuery:
    """Forward records that contain no emotes, loading new dictionary files as they arrive.

    --dictionary-files is the refresh-dictionary output folder, a folder of .json arrays
    of names, or a .parquet table of such files.
    """
    return emote_filter.filter_with_live_dictionary(
        job.subscribe(source),
        lambda: read_dictionary_files(job.spark, dictionary_files),
        target,
        journal,
        job.run,
    )


def enrich(
    job: Job,
    source: Topic,
    responses: str,
    table: str,
    target: Topic,
    patience: timedelta = enrichment.REPLY_TIMEOUT,
) -> StreamingQuery:
    """Join incoming model responses to messages; write to the message table and scored topic."""
    records_df = job.subscribe(source)
    return enrichment.enrich_with_replies(
        records_df, responses, table, target, job.run, patience
    )


def enrich_hosted(
    job: Job,
    source: Topic,
    table: str,
    target: Topic,
    endpoint: str,
    model: str = Prompt.model,
    calls_per_task: int = 8,
    calls_per_second: float | None = None,
    on_error: Literal["flag", "raise"] = "flag",
) -> StreamingQuery:
    """Score messages with a hosted model; write to the message table and scored topic."""
    hosted_scorer = HostedScorer(HttpEndpoint(endpoint), Prompt(model))
    scorer = TextScorer(hosted_scorer, on_error, calls_per_task, calls_per_second)
    return enrichment.enrich_with_scorer(
        job.subscribe(source), scorer, table, target, job.run
    )


def pipeline(
    job: Job,
    requests: str,
    dictionary: str,
    table: str,
    target: Topic,
    lexicon: str | None = None,
    endpoint: str | None = None,
    history: str | None = None,
    versioned: bool = False,
    model: str = Prompt.model,
    calls_per_task: int = 8,
    calls_per_second: float | None = None,
    format: Literal["json", "parquet"] = "json",
) -> StreamingQuery:
    """Run ingestion, emote filtering and scoring; write to the message table and scored topic.

    Messages are scored with the --lexicon word list, the hosted model at --endpoint, or the
    scores stored in --history for the same text. Each micro-batch uses the latest valid
    dictionary. With --versioned, --dictionary accepts the same formats as filter-live, and each
    request is filtered with the version in effect at its timestamp.
    """
    _require_exactly_one(lexicon=lexicon, endpoint=endpoint, history=history)
    if lexicon:
        scorer = LexiconScorer(job.table(lexicon, "sentiment_lexicon"))
    elif history:
        scorer = StoredScorer(read_messages(job.spark, history))
    else:
        hosted_scorer = HostedScorer(HttpEndpoint(endpoint), Prompt(model))
        scorer = TextScorer(hosted_scorer, "flag", calls_per_task, calls_per_second)
    log_df = read_ingest_log(job.spark, requests, True, format, **job.source_options)
    if versioned:
        load_files = partial(read_dictionary_files, job.spark, dictionary)
        return enrichment.run_versioned_pipeline(
            log_df, load_files, scorer, table, target, job.run
        )
    load_emotes = partial(read_emote_dictionary, job.spark, dictionary)
    return enrichment.run_pipeline(log_df, load_emotes, scorer, table, target, job.run)


def feed(
    job: Job,
    folder: str,
    source: Topic | None = None,
    landed: str | None = None,
    zone: str = "UTC",
) -> StreamingQuery:
    """Append display-ready lines from the scored topic, with timestamps in an IANA time zone."""
    return publish_feed(
        job.scored_records(source, landed), folder, ZoneInfo(zone), job.run
    )


def index(
    job: Job,
    nodes: str,
    name: str,
    source: Topic | None = None,
    landed: str | None = None,
) -> StreamingQuery:
    """Write scored messages to the Elasticsearch index --name on --nodes."""
    messages_df = job.scored_messages(source, landed).select(*STORED_MESSAGE.names)
    return sinks.index_messages(messages_df, name, job.run, {"es.nodes": nodes})


def catch_up(
    job: Job,
    table: str,
    rejects: str,
    source: Topic | None = None,
    landed: str | None = None,
) -> StreamingQuery:
    """Upsert records from the scored topic into the message table."""
    return catchup.catch_up_history(
        job.scored_records(source, landed), table, rejects, job.run
    )


def dashboard(
    job: Job,
    table: str,
    source: Topic | None = None,
    landed: str | None = None,
    span: timedelta = DASHBOARD_SPAN,
    refresh: timedelta = BUCKET_DURATION,
) -> StreamingQuery:
    """Maintain per-channel metrics over a --span window that slides by --refresh."""
    return job.follow(LiveDashboard(job.spark, table, span, refresh), source, landed)


def track(
    job: Job,
    view: Literal[*_MESSAGE_VIEWS],
    table: str,
    source: Topic | None = None,
    landed: str | None = None,
) -> StreamingQuery:
    """Maintain the selected live view of scored messages."""
    return job.follow(_MESSAGE_VIEWS[view](job.spark, table), source, landed)


def track_audience(job: Job, events: str, table: str) -> StreamingQuery:
    """Maintain an approximate count of recent chatters per channel."""
    return LiveAudience(job.spark, table).follow(
        job.landing(events, "chat_events"), job.run
    )


def track_emotes(
    job: Job, source: Topic, dictionary: str, table: str
) -> StreamingQuery:
    """Track each channel's top emotes from the raw topic."""
    view = TrendingEmotes(
        job.spark, table, read_emote_dictionary(job.spark, dictionary)
    )
    return view.follow(job.subscribe(source), job.run)


def track_dictionary(
    job: Job, responses: str, deployed: str, table: str
) -> StreamingQuery:
    """Update a copy of the deployed dictionary as catalogue responses arrive."""
    view = LiveDictionary(job.spark, table, job.table(deployed, "emote_dictionary"))
    return view.follow(job.landing(responses, "provider_responses"), job.run)


def match_replies(
    job: Job, source: Topic, responses: str, table: str
) -> StreamingQuery:
    """Match messages with incoming model responses, and flag timeouts."""
    combined_df = union_messages_and_replies(
        job.subscribe(source), job.landing(responses, "model_responses")
    )
    return ReplyMatches(job.spark, table).follow(combined_df, job.run)


def route(
    job: Job,
    source: Topic,
    models: str,
    labels: str,
    queue: str,
    threshold: float = 0.7,
) -> StreamingQuery:
    """Label messages with a trained model, and queue low-confidence ones for the hosted model."""
    records_df = job.subscribe(source)
    return routing.route_by_confidence(
        records_df, models, labels, queue, job.run, threshold
    )


COMMANDS = (
    relay,
    gate,
    filter_emotes,
    filter_live,
    enrich,
    enrich_hosted,
    pipeline,
    feed,
    index,
    catch_up,
    dashboard,
    track,
    track_audience,
    track_emotes,
    track_dictionary,
    match_replies,
    route,
)
