"""Hosted scoring costs, the unscored backlog, and cost reduction through caching and sampling."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    max_by,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from moodwire.functions.clock import HOUR, bucket_start, utc_day
from moodwire.functions.payloads import parse_json
from moodwire.functions.scores import sum_columns, valid_emotion, valid_sentiment
from moodwire.functions.text import is_blank
from moodwire.operators.records import decode_records
from moodwire.operators.replies import REPLY_ORDER, parse_scoring_responses
from moodwire.plans.costly import with_column_once
from moodwire.plans.groups import latest_per_key, top_k
from moodwire.plans.joins import with_salt
from moodwire.schemas import NEUTRAL


@dataclass(frozen=True)
class TokenPrices:
    """Prices in US dollars per million tokens."""

    prompt: float = 0.50
    completion: float = 1.50


def cost_per_hour(
    responses: DataFrame, records: DataFrame, prices: TokenPrices = TokenPrices()
) -> DataFrame:
    """Aggregate calls, failures, repeat calls, token usage and cost per channel and hour."""
    body_schema = (
        "struct<usage: struct<prompt_tokens: bigint, completion_tokens: bigint>>"
    )
    token_cols = ("prompt_tokens", "completion_tokens")
    hourly_usage_df = (
        with_column_once(
            responses, "usage", parse_json(col("body"), body_schema)["usage"]
        )
        .groupBy("message_id", bucket_start("received_at", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("calls"),
            count_if(~col("status").eqNullSafe(200)).alias("failed_calls"),
            *(F.sum(zeroifnull(f"usage.{name}")).alias(name) for name in token_cols),
        )
        .withColumn(
            "first_hour", F.min("hour_start").over(Window.partitionBy("message_id"))
        )
    )
    channels_df = decode_records(records, ["channel"]).select("message_id", "channel")
    first_calls = count_if(col("hour_start") == col("first_hour"))
    cost = (
        col("prompt_tokens") * prices.prompt
        + col("completion_tokens") * prices.completion
    )
    return (
        hourly_usage_df.join(
            channels_df.dropDuplicates(["message_id"]), "message_id", "left"
        )
        .groupBy("channel", "hour_start")
        .agg(
            *sum_columns("calls", "failed_calls"),
            (F.sum("calls") - first_calls).alias("repeat_calls"),
            *sum_columns(*token_cols),
        )
        .withColumn("cost_usd", cost / 1_000_000)
    )


def unanswered_messages(records: DataFrame, responses: DataFrame) -> DataFrame:
    """Return non-blank messages that have no valid response, with their attempt counts."""
    attempts_df = (
        parse_scoring_responses(responses)
        .groupBy("message_id")
        .agg(
            count("*").alias("attempts"),
            max_by("status", struct(*REPLY_ORDER)).alias("last_status"),
            F.max("received_at").alias("last_received_at"),
            bool_or(isnull("score_error")).alias("answered"),
        )
    )
    return (
        decode_records(records, ["content"])
        .filter(~is_blank("content"))
        .dropDuplicates(["message_id"])
        .join(attempts_df, "message_id", "left")
        .filter(~col("answered").eqNullSafe(True))
        .select("message_id", "content", "attempts", "last_status", "last_received_at")
        .fillna({"attempts": 0})
    )


def route_through_cache(records: DataFrame, history: DataFrame) -> DataFrame:
    """Assign each message a ``route``: blank, cached, call, or shared (reuses another's call).

    Frequently repeated text can heavily skew the data, so the cache is looked up once per
    text and salt rather than once per message.
    """
    valid_df = history.filter(
        valid_sentiment() & valid_emotion() & ~is_blank("content")
    )
    scored_df = valid_df.select(
        "content", "message_id", struct("sentiment", "emotion").alias("cached")
    )
    cache_df = latest_per_key(scored_df, ["content"], ["message_id"]).drop("message_id")

    texts_df = (
        decode_records(records, ["content"]).select("message_id", "content").fillna("")
    )
    salted_df = with_salt(texts_df.distinct(), spread_by="message_id")
    content_window = Window.partitionBy("content")
    lookup_df = (
        salted_df.groupBy("content", "_salt")
        .agg(F.min("message_id").alias("first_id"))
        .unionByName(cache_df, allowMissingColumns=True)
        .withColumn("first_id", F.min("first_id").over(content_window))
        .withColumn("cached", F.max("cached").over(content_window))
    )
    route = (
        when(is_blank("content"), "blank")
        .when(isnotnull("cached"), "cached")
        .when(col("message_id") == col("first_id"), "call")
        .otherwise("shared")
    )
    is_blank_route = col("route") == "blank"
    return (
        salted_df.join(lookup_df, ["content", "_salt"])
        .withColumn("route", route)
        .select(
            "message_id",
            "route",
            when(is_blank_route, 0)
            .otherwise(col("cached.sentiment"))
            .cast("float")
            .alias("sentiment"),
            when(is_blank_route, NEUTRAL)
            .otherwise(col("cached.emotion"))
            .alias("emotion"),
            when(col("route").isin("call", "shared"), col("first_id")).alias("call_id"),
        )
    )


def budget_sample(history: DataFrame, budget: int = 50, seed: int = 0) -> DataFrame:
    """Compare each channel's daily mean sentiment with a uniform sample of ``budget`` messages.

    The sample takes the IDs with the lowest hashes, so it does not depend on row order.
    """
    keys = ["channel", "day"]
    scored_df = history.filter(isnotnull("channel") & valid_sentiment())
    scored_df = scored_df.select(
        "channel", utc_day("timestamp").alias("day"), "message_id", "sentiment"
    )
    full_stats_df = scored_df.groupBy(*keys).agg(
        count("*").alias("messages"), avg("sentiment").alias("full_sentiment")
    )
    sample_df = top_k(
        scored_df, keys, [xxhash64("message_id", lit(seed)), "message_id"], budget
    )
    sample_stats_df = sample_df.groupBy(*keys).agg(
        count("*").alias("sampled"),
        sort_array(collect_list("message_id")).alias("sample_ids"),
        avg("sentiment").alias("sample_sentiment"),
    )
    return full_stats_df.join(sample_stats_df, keys)
