"""Audience size estimates from HyperLogLog sketches, which can be stored and merged across days."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    xxhash64,
)

from moodwire.functions.clock import DAY, bucket_start, utc_day
from moodwire.schemas import CHATTER_KEY

# 2**13 registers: at most 8 KB per sketch, with a standard error of about 1.2%.
_SKETCH_BITS = 13


def chatter_sketch(name_col: str) -> Column:
    """Aggregate names into an HLL sketch. Names are hashed first so empty strings are counted."""
    return hll_sketch_agg(xxhash64(name_col), _SKETCH_BITS).alias("sketch")


def daily_sketches(history: DataFrame) -> DataFrame:
    """Compute the message count and chatter ``sketch`` per channel and ``day_start``."""
    return (
        history.dropna(subset=CHATTER_KEY)
        .groupBy("channel", bucket_start("timestamp", DAY).alias("day_start"))
        .agg(count("*").alias("messages"), chatter_sketch("chatter_name"))
    )


def audience_growth(sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct chatters per channel."""
    cumulative = Window.partitionBy("channel").orderBy("day_start")
    return sketches.select(
        "channel",
        utc_day("day_start").alias("day"),
        "messages",
        hll_sketch_estimate("sketch").alias("day_chatters"),
        hll_sketch_estimate(hll_union_agg("sketch").over(cumulative)).alias(
            "chatters_to_date"
        ),
    )


def audience_between(sketches: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Estimate distinct chatters per channel over an inclusive date range."""
    return (
        sketches.filter(utc_day("day_start").between(first_day, last_day))
        .groupBy("channel")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("chatters"))
    )
