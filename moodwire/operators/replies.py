"""Bulk scoring: building requests for the hosted model and parsing scorer responses."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    get,
    isnull,
    lit,
    split,
    struct,
    to_json,
    when,
)

from moodwire.functions.payloads import parse_json, parse_list
from moodwire.functions.scores import (
    decimal_number,
    neutral_scores_if_blank,
    valid_emotion,
    valid_sentiment,
)
from moodwire.functions.text import is_blank
from moodwire.plans.costly import ensure_min_partitions, with_column_once
from moodwire.plans.groups import latest_per_key
from moodwire.plans.joins import filter_to_id_range
from moodwire.scorers import Prompt

REPLY_ORDER = ("received_at", "response_id")
SCORE_ORDER = ("scored_at", "score_id")


def build_scoring_requests(messages: DataFrame, prompt: Prompt = Prompt()) -> DataFrame:
    """Return ``message_id`` and a JSON ``request`` for each non-blank message."""
    turns = array(
        struct(lit("system").alias("role"), lit(prompt.instruction).alias("content")),
        struct(lit("user").alias("role"), "content"),
    )
    settings = [lit(value).alias(name) for name, value in prompt.settings().items()]
    request = to_json(struct(*settings, turns.alias("messages")))
    return messages.filter(~is_blank("content")).select(
        "message_id", request.alias("request")
    )


def parse_scoring_responses(responses: DataFrame) -> DataFrame:
    """Replace each landed reply's ``body`` with ``sentiment``, ``emotion`` and ``score_error``.

    For an invalid reply, ``score_error`` names the first failed check and both scores are null.
    """
    choices = parse_list(
        col("body"), "choices", "struct<message: struct<content: string>>"
    )
    text = when(col("status") == 200, get(choices, 0)["message"]["content"])
    parsed_df = with_column_once(responses, "_text", text)
    # Parse the score as a string because models sometimes quote it.
    reply = parse_json(col("_text"), "struct<sentiment: string, emotion: string>")
    parsed_df = with_column_once(parsed_df, "_reply", reply).withColumns(
        {
            "sentiment": decimal_number(col("_reply.sentiment")),
            "emotion": col("_reply.emotion"),
        }
    )
    error = (
        when(~col("status").eqNullSafe(200), "call_failed")
        .when(isnull("_text"), "bad_body")
        .when(isnull("_reply"), "not_json")
        .when(isnull("_reply.sentiment") | isnull("emotion"), "missing_key")
        .when(~valid_sentiment().eqNullSafe(True), "bad_sentiment")
        .when(~valid_emotion(), "bad_emotion")
    )
    is_valid = isnull("score_error")
    scores = {
        "sentiment": when(is_valid, col("sentiment").cast("float")),
        "emotion": when(is_valid, col("emotion")),
    }
    validated_df = parsed_df.withColumn("score_error", error).withColumns(scores)
    return validated_df.drop("body", "_text", "_reply")


def filter_replies_for_messages(messages: DataFrame, responses: DataFrame) -> DataFrame:
    """Filter landed replies to the given messages without parsing their bodies."""
    candidates = ensure_min_partitions(
        filter_to_id_range(responses, messages), "message_id"
    )
    return candidates.join(messages.select("message_id"), "message_id", "left_semi")


def get_latest_valid_replies(responses: DataFrame) -> DataFrame:
    """Return ``sentiment`` and ``emotion`` from the latest valid reply per ``message_id``."""
    parsed_df = parse_scoring_responses(responses.filter(col("status") == 200))
    valid_df = parsed_df.filter(isnull("score_error")).drop("status", "score_error")
    return latest_per_key(valid_df, ["message_id"], REPLY_ORDER).drop(*REPLY_ORDER)


def score_with_replies(messages: DataFrame, responses: DataFrame) -> DataFrame:
    """Add ``sentiment`` and ``emotion`` from landed replies, or nulls if no reply is valid.

    Blank text always scores 0 and neutral, regardless of any replies.
    """
    joined_df = messages.join(get_latest_valid_replies(responses), "message_id", "left")
    return joined_df.withColumns(neutral_scores_if_blank())


def split_scores(
    df: DataFrame, column: str = "packed", sentiment_type: str = "float"
) -> DataFrame:
    """Replace packed text like ``0.5, happy`` with unvalidated ``sentiment`` and ``emotion``."""
    split_df = with_column_once(df, column, split(column, ", "))
    sentiment = decimal_number(get(column, 0)).cast(sentiment_type)
    return split_df.withColumns(
        {"sentiment": sentiment, "emotion": get(column, 1)}
    ).drop(column)


def validate_packed_scores(packed_scores: DataFrame) -> DataFrame:
    """Add ``sentiment``, ``emotion`` and a ``valid`` flag for both, keeping the packed text."""
    # Check the range before casting to a 32-bit float, which would round 1.00000001 to 1.
    unpacked_df = split_scores(
        packed_scores.withColumn("_text", col("packed")), "_text", "double"
    )
    is_valid = (valid_sentiment() & valid_emotion()).eqNullSafe(True)
    return unpacked_df.withColumns(
        {"valid": is_valid, "sentiment": col("sentiment").cast("float")}
    )


def get_latest_valid_scores(packed_scores: DataFrame) -> DataFrame:
    """Unpack the scores and return the latest valid one for each message."""
    valid_df = (
        validate_packed_scores(packed_scores).filter("valid").drop("valid", "packed")
    )
    return latest_per_key(valid_df, ["message_id"], SCORE_ORDER)
