"""Sessionization and range bucketing for time series."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, sequence, when

from moodwire.functions.clock import floor_div, micros, micros_between, slot
from moodwire.session import parallelism


def aggregate_slot_spans(
    messages: DataFrame, keys: Sequence[str], gap: timedelta, *aggregates: Column
) -> DataFrame:
    """Aggregate messages into one span per key and ``slot``, a tumbling window of width ``gap``.

    Messages in a slot are never more than ``gap`` apart, so spans yield the same sessions as raw
    messages, and the row count per key is bounded by elapsed time regardless of message volume.
    """
    return messages.groupBy(*keys, slot("timestamp", gap).alias("slot")).agg(
        F.min("timestamp").alias("started_at"),
        F.max("timestamp").alias("ended_at"),
        *aggregates
    )


def with_session(spans: DataFrame, keys: Sequence[str], gap: timedelta) -> DataFrame:
    """Add a ``session`` column with the start time of each span's session. Spans may overlap.

    Inactivity longer than ``gap`` starts a new session.
    """
    window = Window.partitionBy(*keys).orderBy("started_at")
    max_prior_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = micros_between(max_prior_end, "started_at") <= micros(gap)
    session_start = when(is_same_session, None).otherwise(col("started_at"))
    return spans.withColumn("session", session_start).withColumn(
        "session", F.max("session").over(window)
    )


def sessionize_messages(
    messages: DataFrame, keys: Sequence[str], gap: timedelta, min_messages: int = 1
) -> DataFrame:
    """Add each message's ``session``, keeping only sessions of at least ``min_messages``."""
    spans = with_session(
        aggregate_slot_spans(messages, keys, gap, count("*").alias("size")), keys, gap
    )
    session_size = F.sum("size").over(Window.partitionBy(*keys, "session"))
    sessions = spans.withColumn("size", session_size).filter(
        col("size") >= min_messages
    )
    slotted = messages.withColumn("slot", slot("timestamp", gap))
    return slotted.join(
        sessions.select(*keys, "slot", "session"), [*keys, "slot"]
    ).drop("slot")


def partition_by_range_bucket(
    slots: DataFrame, keys: Sequence[str], bucket_size: int, back: int, ahead: int = 0
) -> DataFrame:
    """Repartition by key and ``stretch``, a range bucket of ``bucket_size`` consecutive slots.

    Each bucket is padded with copies of the ``back`` preceding and ``ahead`` following slots, so
    sliding windows over a single key can run in parallel. Use ``is_in_range_bucket`` to
    distinguish the original rows from the copies.
    """
    first_bucket = floor_div(col("slot") - ahead, bucket_size)
    last_bucket = floor_div(col("slot") + back, bucket_size)
    replicated = slots.withColumn(
        "stretch", explode(sequence(first_bucket, last_bucket))
    )
    # Set the partition count explicitly: the data looks small to Spark but fans out downstream.
    return replicated.repartition(parallelism(slots.sparkSession), *keys, "stretch")


def is_in_range_bucket(bucket_size: int) -> Column:
    """Return whether ``slot`` is inside its range bucket (``stretch``) rather than the padding."""
    return floor_div(col("slot"), bucket_size) == col("stretch")
