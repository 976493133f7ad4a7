"""Hourly message volume forecasts for each channel."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    map_from_entries,
    sequence,
    struct,
    timestamp_micros,
    try_element_at,
    unix_micros,
    when,
    zeroifnull,
)

from moodwire.functions.clock import DAY, HOUR, floor_div, micros, micros_between

_HOURS_PER_DAY = DAY // HOUR


def forecast_activity(
    history: DataFrame, start: datetime, lookback_days: int = 5
) -> DataFrame:
    """Forecast message counts for the 24 hours from ``start`` for each previously active channel.

    Channels broadcast at about the same time each day, so ``forecast`` is the mean for the same
    hour over the last ``lookback_days`` days, or fewer if the channel's history is shorter.
    ``baseline`` is the flat hourly mean, and ``actual`` is the count observed so far.
    """

    def get_message_count(hour_offset: Column) -> Column:
        return coalesce(try_element_at("counts", hour_offset.cast("long")), lit(0))

    hour_offset = floor_div(micros_between(lit(start), "timestamp"), micros(HOUR))
    min_offset = -lookback_days * _HOURS_PER_DAY
    channel_stats = (
        history.filter(isnotnull("channel") & (col("timestamp") < start + DAY))
        # Hours before the lookback window only show that the channel existed, so they share a key.
        .groupBy("channel", greatest(hour_offset, lit(min_offset - 1)).alias("hour"))
        .count()
        .groupBy("channel")
        .agg(
            map_from_entries(collect_list(struct("hour", "count"))).alias("counts"),
            F.sum(when(col("hour").between(min_offset, -1), col("count"))).alias(
                "recent"
            ),
            least(ceil(-F.min("hour") / _HOURS_PER_DAY), lit(lookback_days)).alias(
                "days_known"
            ),
        )
        .filter("days_known > 0")
    )
    hours_ahead = col("ahead")
    same_hour_total = sum(
        get_message_count(hours_ahead - day * _HOURS_PER_DAY)
        for day in range(1, lookback_days + 1)
    )
    return channel_stats.withColumn(
        "ahead", explode(sequence(lit(0), lit(_HOURS_PER_DAY - 1)))
    ).select(
        "channel",
        timestamp_micros(unix_micros(lit(start)) + hours_ahead * micros(HOUR)).alias(
            "hour_start"
        ),
        get_message_count(hours_ahead).alias("actual"),
        (zeroifnull("recent") / -min_offset).alias("baseline"),
        (same_hour_total / col("days_known")).alias("forecast"),
    )
