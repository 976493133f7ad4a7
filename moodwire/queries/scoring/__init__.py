"""Queries for sentiment and emotion scoring of messages, and for scoring costs."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, from_json, inline

from moodwire.analytics import health, scorer_quality, scoring_spend
from moodwire.jobs.publishing import publish_retry_queue, publish_scoring_requests
from moodwire.operators import lexicon, replies, scoring
from moodwire.operators.records import decode_records, decode_distinct_messages
from moodwire.plans.lineage import work_folder
from moodwire.queries import run_view_to_completion, create_one_shot_run
from moodwire.scorers import HostedScorer, HttpEndpoint, checksum_scorer, no_model
from moodwire.sources.landed import read_table, stream_table
from moodwire.sources.messages import read_messages
from moodwire.sources.topics import FolderTopic
from moodwire.streaming import enrichment
from moodwire.streaming.reply_matching import ReplyMatches, union_messages_and_replies

ENDPOINT_SETTING = "spark.moodwire.model.endpoint"


def _create_sinks(spark: SparkSession) -> tuple[str, FolderTopic]:
    return work_folder(spark, "messages"), FolderTopic(
        work_folder(spark, "enriched_chat")
    )


def _get_hosted_scorer(spark: SparkSession) -> HostedScorer | None:
    url = spark.conf.get(ENDPOINT_SETTING, None)
    return HostedScorer(HttpEndpoint(url)) if url else None


def enrichment_job(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich raw records with their landed model responses and return the message table.

    All responses have already landed, so messages are not buffered to wait for late ones.
    """
    table_path, topic = _create_sinks(spark)
    enrichment.enrich_with_replies(
        stream_table(spark, folder, "chat_records"),
        f"{folder}/model_responses.parquet",
        table_path,
        topic,
        create_one_shot_run(spark),
        patience=timedelta(),
    ).awaitTermination()
    return read_messages(spark, table_path)


def hosted_model_enrichment_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score each distinct text with the hosted model and return the message table.

    The model URL comes from ``spark.moodwire.model.endpoint``. If it is unset, no calls are made
    and all non-blank messages are stored as unscored.
    """
    scorer = scoring.TextScorer(_get_hosted_scorer(spark) or no_model)
    table_path, topic = _create_sinks(spark)
    enrichment.enrich_with_scorer(
        stream_table(spark, folder, "chat_records"),
        scorer,
        table_path,
        topic,
        create_one_shot_run(spark),
    ).awaitTermination()
    return read_messages(spark, table_path)


def chat_end_to_end_job(spark: SparkSession, folder: str) -> DataFrame:
    """Validate, filter and lexicon-score landed requests, then return the message table."""
    table_path, topic = _create_sinks(spark)
    enrichment.run_pipeline(
        stream_table(spark, folder, "ingest_requests"),
        read_table(spark, folder, "emote_dictionary"),
        lexicon.LexiconScorer(read_table(spark, folder, "sentiment_lexicon")),
        table_path,
        topic,
        create_one_shot_run(spark),
    ).awaitTermination()
    messages = read_messages(spark, table_path).drop("unscored")
    return messages.withColumnRenamed("message_id", "request_id")


def hosted_end_to_end_job(spark: SparkSession, folder: str) -> DataFrame:
    """Validate, filter and score requests with the hosted model, then return the message table.

    The emote filter reloads its dictionary. If ``spark.moodwire.model.endpoint`` is unset, each
    text reuses its score from the message history, or is stored as unscored if it has none.
    """
    if hosted_scorer := _get_hosted_scorer(spark):
        scorer = scoring.TextScorer(hosted_scorer)
    else:
        scorer = scoring.StoredScorer(read_table(spark, folder, "message_history"))
    table_path, topic = _create_sinks(spark)
    enrichment.run_versioned_pipeline(
        stream_table(spark, folder, "ingest_requests"),
        lambda: read_table(spark, folder, "dictionary_files"),
        scorer,
        table_path,
        topic,
        create_one_shot_run(spark),
    ).awaitTermination()
    return read_messages(spark, table_path).withColumnRenamed(
        "message_id", "request_id"
    )


def score_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Score each message with a pluggable scorer, in this case the checksum stub."""
    messages = decode_distinct_messages(
        read_table(spark, folder, "chat_records"), "content"
    )
    return scoring.score_messages(messages, checksum_scorer).drop("content")


def score_with_lexicon(spark: SparkSession, folder: str) -> DataFrame:
    """Score each message offline with the sentiment lexicon."""
    messages = decode_records(read_table(spark, folder, "chat_records"), ["content"])
    scored = lexicon.score_with_lexicon(
        messages, read_table(spark, folder, "sentiment_lexicon")
    )
    return scored.select("message_id", "matches", "sentiment", "emotion").distinct()


def build_scoring_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Publish bulk scoring requests and return them with their parsed settings and user text."""
    records = read_table(spark, folder, "chat_records")
    requests = publish_scoring_requests(records, work_folder(spark, "scoring-requests"))
    messages_type = "array<struct<content: string>>"
    request_schema = (
        f"model string, max_tokens int, temperature double, messages {messages_type}"
    )
    parsed = requests.select("*", inline(array(from_json("request", request_schema))))
    return parsed.withColumn("user_text", col("messages")[1]["content"]).drop(
        "messages"
    )


def parse_scoring_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each landed model response into scores or an error reason."""
    parsed = replies.parse_scoring_responses(
        read_table(spark, folder, "model_responses")
    )
    return parsed.select(
        "response_id", "message_id", "sentiment", "emotion", "score_error"
    )


def split_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Split each packed score into sentiment and emotion columns."""
    return replies.split_scores(read_table(spark, folder, "packed_scores")).drop(
        "scored_at"
    )


def scoring_retry_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return the messages that still need a model call."""
    return publish_retry_queue(
        read_table(spark, folder, "chat_records"),
        read_table(spark, folder, "model_responses"),
        work_folder(spark, "retry-queue"),
    )


def score_cache_reuse(spark: SparkSession, folder: str) -> DataFrame:
    """Return each message's score source when known texts are cached and new ones scored once."""
    return scoring_spend.route_through_cache(
        read_table(spark, folder, "chat_records"),
        read_table(spark, folder, "message_history"),
    )


def scoring_cost_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the cost of hosted scoring per channel and hour."""
    return scoring_spend.cost_per_hour(
        read_table(spark, folder, "model_responses"),
        read_table(spark, folder, "chat_records"),
    )


def budget_sample_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how well a 50-message sample estimates each channel's daily sentiment."""
    return scoring_spend.budget_sample(read_table(spark, folder, "message_history"))


def scorer_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Compare a newer scorer's labels with the stored labels."""
    return scorer_quality.agreement(
        read_table(spark, folder, "message_history"),
        read_table(spark, folder, "packed_scores"),
    )


def lexicon_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the accuracy of lexicon scoring against the stored labels."""
    history = read_table(spark, folder, "message_history", spread=True)
    return scorer_quality.lexicon_accuracy(
        history, read_table(spark, folder, "sentiment_lexicon")
    )


def stream_reply_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Match each message to its first model response within two minutes, or emit a timeout."""
    events = union_messages_and_replies(
        stream_table(spark, folder, "chat_records"),
        stream_table(spark, folder, "model_responses"),
    )
    return run_view_to_completion(
        ReplyMatches(spark, work_folder(spark, "reply-matches")), events
    )


def scoring_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Find the periods in which most calls to the hosted model failed."""
    return health.scoring_outages(
        read_table(spark, folder, "model_responses", spread=False)
    )
