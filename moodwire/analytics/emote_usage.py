"""Reports on emote usage and on frequent tokens that may be missing from the dictionary."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    row_number,
    size,
    struct,
)

from moodwire.functions.text import tokens
from moodwire.operators.emotes import EmoteMatcher
from moodwire.operators.records import decode_records, decode_distinct_messages
from moodwire.plans.lineage import materialize_and_measure


def rank_emotes(records: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Rank every dictionary emote by usage within its channel, or across all channels if global."""
    messages = decode_records(records, ["channel", "chatter_name", "content"])
    uses = size(F.filter(tokens("content"), lambda token: token == col("name")))
    scopes = array_distinct(array(lit(None), "channel"))
    usage_stats = (
        EmoteMatcher(dictionary, "channel")
        .occurrences(messages)
        .select(
            "message_id",
            "channel",
            "chatter_name",
            "timestamp",
            "name",
            uses.alias("uses"),
        )
        .distinct()
        .withColumn("channel", explode(scopes))
        .groupBy(struct("channel", "name").alias("entry"))
        .agg(
            F.sum("uses").alias("uses"),
            count("*").alias("messages"),
            count_distinct("chatter_name").alias("chatters"),
            F.max("timestamp").alias("last_used"),
        )
    )
    rank_window = Window.partitionBy("channel").orderBy(desc("uses"), "name")
    return (
        dictionary.filter(col("name") != "")
        .select(struct("channel", "name").alias("entry"))
        .distinct()
        .join(usage_stats, "entry", "left")
        .select("entry.*", "uses", "messages", "chatters", "last_used")
        .fillna(0)
        .withColumn("usage_rank", row_number().over(rank_window))
    )


def frequent_unlisted_tokens(
    records: DataFrame, dictionary: DataFrame, min_share: float = 0.0005
) -> DataFrame:
    """Return non-dictionary tokens that account for at least ``min_share`` of all such tokens.

    Counts are exact. Each task shuffles one row per distinct token, which is small relative to the
    chat text, so a sketch would save little and require a second pass to verify.
    """
    token_counts = (
        decode_distinct_messages(records, "content")
        .select(explode(tokens("content")).alias("token"))
        .groupBy("token")
        .agg(count("*").alias("uses"))
        .join(dictionary.select(col("name").alias("token")), "token", "left_anti")
    )
    unlisted, metrics = materialize_and_measure(token_counts, total=F.sum("uses"))
    total = lit(metrics["total"]).cast("long")
    return unlisted.filter(col("uses") / total >= min_share).withColumn("total", total)
