"""Reply threads and influence scores, derived from messages that start with an ``@name``."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lower, posexplode, struct, when

from moodwire.functions.clock import MINUTE, micros, micros_between
from moodwire.functions.text import addressed_name
from moodwire.plans.graphs import find_forest_roots, page_rank
from moodwire.plans.lineage import materialize
from moodwire.plans.ordered import range_block_id, with_preceding_aggregates


def _reply_links(history: DataFrame, max_gap: timedelta) -> DataFrame:
    """Link each reply to the mentioned chatter's latest preceding message within ``max_gap``."""
    order_cols = ["timestamp", "message_id"]
    messages = history.dropna(subset=["channel"])
    # A message's mention row sorts before its author row, so it can never be its own parent.
    names = posexplode(array(addressed_name("content"), lower("chatter_name")))
    exploded = messages.select(
        "channel", *order_cols, "sentiment", names.alias("posts", "name")
    )
    parent_candidate = when(col("posts") == 1, struct(*order_cols, "sentiment"))
    return (
        with_preceding_aggregates(
            exploded.dropna(subset=["name"]),
            ["channel", "name"],
            [*order_cols, "posts"],
            range_block_id(history, order_cols),
            parent=(F.max, parent_candidate),
        )
        .filter("posts = 0")
        .filter(micros_between("parent.timestamp", "timestamp") <= micros(max_gap))
        .select(
            "message_id",
            "sentiment",
            col("parent.message_id").alias("parent_id"),
            col("parent.sentiment").alias("parent_sentiment"),
        )
    )


def reply_threads(history: DataFrame, max_gap: timedelta = 10 * MINUTE) -> DataFrame:
    """Return each reply's parent message, thread root and depth in the thread."""
    edges = materialize(_reply_links(history, max_gap))
    roots = find_forest_roots(
        edges.select("message_id", "parent_id").toDF("node", "parent")
    )
    parents = edges.select("parent_id", "parent_sentiment").distinct()
    return (
        edges.join(roots.toDF("message_id", "root_id", "depth"), "message_id")
        .join(parents.toDF("root_id", "root_sentiment"), "root_id")
        .select(
            "message_id", "parent_id", "root_id", "depth", "sentiment", "root_sentiment"
        )
    )


def mention_influence(
    history: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank over lower-cased names, with edges from author to addressee."""
    edges = (
        history.filter(col("content").startswith("@"))
        .select(
            lower("chatter_name").alias("source"),
            addressed_name("content").alias("target"),
        )
        .filter(col("source") != col("target"))
        .groupBy("source", "target")
        .agg(count("*").alias("weight"))
    )
    return page_rank(edges, iterations, damping).toDF("name", "mentions", "influence")
