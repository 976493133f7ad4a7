"""Reports on what the emote filter drops or misses, and how that biases the metrics.

Each report classifies records map-side and deduplicates redeliveries afterwards, so only ids and
classification results are shuffled, never the message text.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    count,
    count_if,
    explode,
    lit,
    when,
)

from moodwire.functions.clock import utc_day
from moodwire.functions.text import is_blank, normalize_token, loose_tokens, tokens
from moodwire.operators.emotes import EmoteMatcher, filter_matchable_names, scoped_key
from moodwire.operators.records import decode_records
from moodwire.operators.replies import get_latest_valid_replies
from moodwire.plans.lookup import Lookup

_FILTER_OUTCOMES = ("corrupt", "dropped", "blank", "to_score")


def _decode_and_flag(records: DataFrame, dictionary: DataFrame) -> DataFrame:
    return EmoteMatcher(dictionary, "channel").flag(
        decode_records(records, ["channel", "content"])
    )


def filter_funnel(records: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Count raw records per channel and day by outcome: corrupt, dropped, blank or to score."""
    outcome = (
        when(col("corrupt"), "corrupt")
        .when(col("has_emote"), "dropped")
        .when(is_blank("content"), "blank")
        .otherwise("to_score")
    )
    return (
        _decode_and_flag(records, dictionary)
        .groupBy(
            "message_id",
            "channel",
            utc_day("timestamp").alias("day"),
            outcome.alias("fate"),
        )
        .agg(count("*").alias("deliveries"))
        .groupBy("channel", "day")
        .agg(
            F.sum("deliveries").alias("deliveries"),
            count("*").alias("messages"),
            *(count_if(col("fate") == name).alias(name) for name in _FILTER_OUTCOMES),
        )
    )


def filter_bias(
    records: DataFrame, dictionary: DataFrame, responses: DataFrame
) -> DataFrame:
    """Compare the hosted model's mean sentiment for kept, dropped and all messages, per channel."""
    is_dropped = col("has_emote")
    sentiment = col("sentiment")
    return (
        _decode_and_flag(records, dictionary)
        .dropDuplicates(["message_id"])
        .join(get_latest_valid_replies(responses), "message_id")
        .groupBy("channel")
        .agg(
            count_if(~is_dropped).alias("kept"),
            count_if(is_dropped).alias("dropped"),
            avg(when(~is_dropped, sentiment)).alias("kept_sentiment"),
            avg(when(is_dropped, sentiment)).alias("dropped_sentiment"),
            avg(sentiment).alias("overall_sentiment"),
        )
    )


def scope_impact(
    records: DataFrame, flat_names: DataFrame, dictionary: DataFrame
) -> DataFrame:
    """Compare filtering by a flat name list and by the channel-scoped dictionary, per channel."""
    flat_match = col("in_flat_list")
    scoped_match = col("has_emote")
    return (
        EmoteMatcher(flat_names)
        .flag(_decode_and_flag(records, dictionary), "in_flat_list")
        .select("message_id", "channel", flat_match, scoped_match)
        .distinct()
        .groupBy("channel")
        .agg(
            count("*").alias("messages"),
            count_if(flat_match & scoped_match).alias("dropped_by_both"),
            count_if(flat_match & ~scoped_match).alias("flat_only"),
            count_if(~flat_match & scoped_match).alias("scoped_only"),
            count_if(~flat_match & ~scoped_match).alias("kept_by_both"),
        )
    )


def find_near_matches(records: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Find tokens that pass the filter but differ from an emote only in case or end punctuation.

    The scan keeps only tokens whose normalized form matches some emote name. Their counts are then
    joined to the channel-scoped names.
    """
    names = filter_matchable_names(dictionary).select(
        "channel", "name", normalize_token("name").alias("loose")
    )
    names = names.filter(col("loose") != "")
    messages = decode_records(records, ["channel", "content"])
    candidates = Lookup(names, "loose").attach(
        messages, loose_tokens("content"), "forms"
    )
    flagged = EmoteMatcher(dictionary, "channel").flag(candidates)
    passing_forms = when(~col("has_emote"), array_distinct("forms"))
    matches = F.filter(
        tokens("content"), lambda token: normalize_token(token) == col("loose")
    )
    scopes = array(lit(None), "channel")
    return (
        flagged.withColumn("loose", explode(passing_forms))
        .select(
            "message_id",
            "channel",
            "loose",
            explode(array_distinct(matches)).alias("token"),
        )
        .distinct()
        .groupBy("channel", "loose", "token")
        .agg(count("*").alias("messages"))
        .withColumn("scope", explode(scopes))
        .withColumn("key", scoped_key("loose", "scope"))
        .join(names.select(scoped_key("loose", "channel").alias("key"), "name"), "key")
        .select("token", "name", "channel", "messages")
        .distinct()
        .groupBy("token", "name")
        .agg(F.sum("messages").alias("messages"), count("channel").alias("channels"))
    )
