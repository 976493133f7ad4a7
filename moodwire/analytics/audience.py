"""Audience reports: chatter activity, retention, subscriptions and channel overlap."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_min,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    datediff,
    desc,
    explode,
    min_by,
    struct,
    when,
)

from moodwire.functions.clock import MINUTE, micros, micros_between, utc_day
from moodwire.plans.graphs import connected_components
from moodwire.plans.groups import top_k
from moodwire.plans.joins import salted_join
from moodwire.plans.lineage import materialize
from moodwire.plans.ordered import with_preceding_aggregates
from moodwire.plans.overlap import find_similar_set_pairs
from moodwire.schemas import CHATTER_KEY


def top_chatters(history: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each channel's most active chatters, with their message share and mean sentiment."""
    messages = history.dropna(subset=CHATTER_KEY)
    chatter_stats = messages.groupBy(*CHATTER_KEY).agg(
        count("*").alias("messages"), avg("sentiment").alias("avg_sentiment")
    )
    return (
        top_k(chatter_stats, ["channel"], [desc("messages"), "chatter_name"], top_n)
        .join(messages.groupBy("channel").count(), "channel")
        .withColumn("share", col("messages") / col("count"))
        .select(
            "channel", "place", "chatter_name", "messages", "share", "avg_sentiment"
        )
    )


def retention(history: DataFrame) -> DataFrame:
    """Compute daily retention per channel, with cohorts defined by a chatter's first active day."""
    cohort_keys = ["channel", "cohort_day"]
    return (
        history.dropna(subset=CHATTER_KEY)
        .groupBy(*CHATTER_KEY)
        # The set size is bounded by the number of calendar days, regardless of message volume.
        .agg(collect_set(utc_day("timestamp")).alias("days"))
        .select("channel", array_min("days").alias("cohort_day"), "days")
        .withColumn("day", explode("days"))
        .groupBy(*cohort_keys, datediff("day", "cohort_day").alias("day_offset"))
        .agg(count("*").alias("chatters"))
        .withColumn(
            "cohort_size", F.max("chatters").over(Window.partitionBy(*cohort_keys))
        )
        .withColumn("retention", col("chatters") / col("cohort_size"))
    )


def _subscription_runs(history: DataFrame) -> DataFrame:
    """Return each chatter's runs of equal ``is_subscriber``, with each run's ``start`` position.

    Gaps and islands: rows in a run have the same number of preceding rows with the opposite flag.
    """
    order_cols = ["timestamp", "message_id"]
    is_subscriber = col("is_subscriber")
    running_counts = with_preceding_aggregates(
        history.dropna(subset=[*CHATTER_KEY, "is_subscriber"]),
        CHATTER_KEY,
        order_cols,
        subscribed=(F.sum, is_subscriber.cast("int")),
        unsubscribed=(F.sum, (~is_subscriber).cast("int")),
    ).fillna(0, ["subscribed", "unsubscribed"])
    run_key = when(is_subscriber, col("unsubscribed")).otherwise(col("subscribed"))
    return running_counts.groupBy(
        *CHATTER_KEY, is_subscriber, run_key.alias("opposites")
    ).agg(
        F.min(col("subscribed") + col("unsubscribed")).alias("start"),
        min_by("message_id", col("subscribed") + col("unsubscribed")).alias(
            "message_id"
        ),
        F.min("timestamp").alias("changed_at"),
        count("*").alias("messages"),
        avg("sentiment").alias("sentiment"),
    )


def subscription_changes(history: DataFrame) -> DataFrame:
    """Return subscription starts and lapses, with mean sentiment in the runs before and after."""
    run = struct("message_id", "changed_at", "is_subscriber", "messages", "sentiment")
    boundaries = explode(array("start", col("start") + col("messages")))
    is_run_start = col("edge") == col("start")
    direction = when(col("after.is_subscriber"), "subscribed").otherwise("lapsed")
    return (
        _subscription_runs(history)
        .withColumn("edge", boundaries)
        .filter("edge > 0")
        .groupBy(*CHATTER_KEY, "edge")
        .agg(
            any_value(when(~is_run_start, run), True).alias("before"),
            any_value(when(is_run_start, run), True).alias("after"),
        )
        .dropna(subset=["after"])
        .select(
            "after.message_id",
            *CHATTER_KEY,
            "after.changed_at",
            direction.alias("direction"),
            col("before.messages").alias("messages_before"),
            col("after.messages").alias("messages_after"),
            col("before.sentiment").alias("sentiment_before"),
            col("after.sentiment").alias("sentiment_after"),
        )
    )


def count_channel_transitions(
    history: DataFrame, max_gap: timedelta = 30 * MINUTE
) -> DataFrame:
    """Count chatter transitions between channels, with mean sentiment before and after.

    A transition is two consecutive messages from one chatter in different channels, at most
    ``max_gap`` apart. All chatters are included, even moderators.
    """
    order_cols = ["timestamp", "message_id"]
    messages = history.dropna(subset=CHATTER_KEY)
    previous_agg = (F.max, struct(*order_cols, "channel", "sentiment"))
    return (
        with_preceding_aggregates(
            messages, ["chatter_name"], order_cols, previous=previous_agg
        )
        .filter(col("previous.channel") != col("channel"))
        .filter(micros_between("previous.timestamp", "timestamp") <= micros(max_gap))
        .groupBy(
            col("previous.channel").alias("from_channel"),
            col("channel").alias("to_channel"),
        )
        .agg(
            count("*").alias("moves"),
            count_distinct("chatter_name").alias("chatters"),
            avg("previous.sentiment").alias("sentiment_leaving"),
            avg("sentiment").alias("sentiment_arriving"),
        )
    )


def _distinct_chatters(history: DataFrame) -> DataFrame:
    """Return distinct chatters per channel, excluding moderators as mod bots span many channels."""
    return materialize(
        history.filter(~col("is_mod")).select(*CHATTER_KEY).dropna().distinct()
    )


def _pairwise_overlaps(audiences: DataFrame, min_jaccard: float = 0) -> DataFrame:
    pairs = find_similar_set_pairs(audiences.toDF("set", "member"), min_jaccard)
    return pairs.toDF(
        "channel_a", "channel_b", "shared", "audience_a", "audience_b", "jaccard"
    )


def audience_overlap(history: DataFrame) -> DataFrame:
    """Return channel pairs that share at least two chatters, with their Jaccard similarity."""
    return _pairwise_overlaps(_distinct_chatters(history))


def find_communities(history: DataFrame, min_jaccard: float = 0.05) -> DataFrame:
    """Find connected components of channels by audience overlap, labelled by their minimum name."""
    audiences = _distinct_chatters(history)
    edges = _pairwise_overlaps(audiences, min_jaccard)
    components = connected_components(
        edges.select("channel_a", "channel_b").toDF("a", "b")
    )
    members = (
        audiences.groupBy("channel")
        .agg(count("*").alias("audience"))
        .join(components.toDF("channel", "community"), "channel", "left")
        .withColumn("community", coalesce("community", "channel"))
    )
    sizes = members.groupBy("community").agg(count("*").alias("community_size"))
    return salted_join(members, sizes, ["community"], spread_by="channel").select(
        "channel", "audience", "community", "community_size"
    )
