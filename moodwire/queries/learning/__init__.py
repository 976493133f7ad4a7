"""Queries for training models on the stored history and predicting on unseen data."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from moodwire.jobs import training
from moodwire.learning import emote_meaning, text_models, topics, vocabulary
from moodwire.plans.lineage import work_folder
from moodwire.queries import create_one_shot_run
from moodwire.sources.landed import read_table, stream_table
from moodwire.sources.releases import release
from moodwire.streaming import routing

HOLDOUT_START = datetime(2024, 3, 28, tzinfo=UTC)


def _read_history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "message_history")


def _read_repartitioned_history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "message_history", spread=True)


def learn_emotion_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Train a local classifier and return predicted and stored emotions for the holdout set."""
    output_path = work_folder(spark, "emotion-model")
    return training.train_emotion_model(
        _read_repartitioned_history(spark, folder), HOLDOUT_START, output_path
    )


def learn_sentiment_regressor(spark: SparkSession, folder: str) -> DataFrame:
    """Train a local regressor and return predicted and stored sentiment for the holdout set."""
    output_path = work_folder(spark, "sentiment-model")
    return training.train_sentiment_model(
        _read_repartitioned_history(spark, folder), HOLDOUT_START, output_path
    )


def learn_lexicon(spark: SparkSession, folder: str) -> DataFrame:
    """Learn and publish a chat-specific lexicon for the offline scorer."""
    base_lexicon = read_table(spark, folder, "sentiment_lexicon")
    learned_lexicon = vocabulary.learn_lexicon(
        _read_repartitioned_history(spark, folder), base_lexicon
    )
    return release(learned_lexicon, work_folder(spark, "lexicon"))


def stream_confidence_routing(spark: SparkSession, folder: str) -> DataFrame:
    """Label live messages locally and flag labels confident enough to skip the hosted model."""
    model_path = work_folder(spark, "emotion-model")
    labels_path = work_folder(spark, "labels")
    text_models.save_model(
        text_models.train_emotion_classifier(
            _read_repartitioned_history(spark, folder)
        ),
        model_path,
    )
    records = stream_table(spark, folder, "chat_records")
    queue_path = work_folder(spark, "requests")
    run_config = create_one_shot_run(spark)
    routing.route_by_confidence(
        records, model_path, labels_path, queue_path, run_config
    ).awaitTermination()
    routed = routing.read_routed(spark, labels_path)
    audit = routing.audit_routes(routed, read_table(spark, folder, "model_responses"))
    release(audit, work_folder(spark, "routing-audit"), format="json")
    return routed


def segment_chatters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster chatters into five segments by emotion distribution."""
    return training.segment_chatters(
        _read_history(spark, folder), work_folder(spark, "segments")
    )


def predict_chatter_return(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each chatter's probability of returning within two days, with the actual outcome."""
    output_path = work_folder(spark, "returns")
    return training.predict_returns(
        _read_history(spark, folder), HOLDOUT_START, output_path
    )


def forecast_chat_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Return forecast and actual hourly message counts per channel for the first holdout day."""
    output_path = work_folder(spark, "forecast")
    return training.forecast_activity(
        _read_history(spark, folder), HOLDOUT_START, output_path
    )


def discover_chat_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Discover each channel's chat topics and their associated sentiment."""
    return topics.discover_topics(_read_repartitioned_history(spark, folder))


def emote_polarity_propagation(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each emote's sentiment by propagating polarity from co-occurring words."""
    return emote_meaning.propagate_polarity(
        read_table(spark, folder, "chat_records"),
        read_table(spark, folder, "emote_dictionary"),
        read_table(spark, folder, "sentiment_lexicon"),
    )


def learn_similar_emotes(spark: SparkSession, folder: str) -> DataFrame:
    """Find the most semantically similar global emotes for each emote."""
    return emote_meaning.similar_emotes(
        read_table(spark, folder, "chat_records"),
        read_table(spark, folder, "emote_dictionary"),
    )
