"""Broadcast summaries and highlights: activity spikes, chants and audience reactions."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    grouping,
    inline,
    isnotnull,
    lit,
    struct,
    try_divide,
    unix_micros,
    when,
    zeroifnull,
)

from moodwire.functions.clock import DAY, MINUTE, floor_div, micros, slot, slot_start
from moodwire.functions.scores import (
    MOOD_TOTALS,
    mean_sentiment,
    mood_totals,
    sum_columns,
)
from moodwire.functions.text import is_blank
from moodwire.operators.metrics import BUCKET_DURATION, DASHBOARD_SPAN
from moodwire.plans.groups import most_frequent_label
from moodwire.plans.lineage import materialize
from moodwire.plans.spans import (
    is_in_range_bucket,
    sessionize_messages,
    partition_by_range_bucket,
)

_TICK = timedelta(seconds=1)


def summarize_broadcasts(history: DataFrame, gap: timedelta = 30 * MINUTE) -> DataFrame:
    """Return each broadcast's time span, audience and sentiment. Inactivity over ``gap`` ends it."""
    session_keys = ["channel", "session"]
    chatter_keys = [*session_keys, "chatter_name"]
    emotion_keys = [*session_keys, "emotion"]
    subtotals = (
        sessionize_messages(history.dropna(subset=["channel"]), ["channel"], gap)
        .groupingSets([chatter_keys, emotion_keys], *chatter_keys, "emotion")
        .agg(
            (grouping("emotion") == 0).alias("is_per_emotion"),
            F.min("timestamp").alias("started_at"),
            F.max("timestamp").alias("ended_at"),
            count_if("is_subscriber").alias("from_subscribers"),
            *mood_totals(),
        )
    )

    def sum_subtotals(column: str) -> Column:
        # Both grouping sets cover every message, so sum only one to avoid double counting.
        return F.sum(when(col("is_per_emotion"), col(column)))

    summaries = subtotals.groupBy(*session_keys).agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        sum_subtotals("messages").alias("messages"),
        count("chatter_name").alias("chatters"),
        try_divide(sum_subtotals("sentiment_sum"), sum_subtotals("scored")).alias(
            "avg_sentiment"
        ),
        (sum_subtotals("from_subscribers") / sum_subtotals("messages")).alias(
            "subscriber_share"
        ),
        most_frequent_label("emotion", "messages").alias("top_emotion"),
    )
    return summaries.drop("session")


def find_spikes(
    history: DataFrame,
    bucket_duration: timedelta = BUCKET_DURATION,
    lookback: timedelta = DASHBOARD_SPAN,
    min_messages: int = 5,
    min_ratio: int = 4,
) -> DataFrame:
    """Find buckets with at least ``min_ratio`` times the channel's recent rate, with sentiment."""
    lookback_slots = lookback // bucket_duration
    slots_per_day = DAY // bucket_duration
    buckets = (
        history.dropna(subset=["channel"])
        .groupBy("channel", slot("timestamp", bucket_duration).alias("slot"), "emotion")
        .agg(*mood_totals())
        .groupBy("channel", "slot")
        .agg(
            *sum_columns(*MOOD_TOTALS),
            most_frequent_label("emotion", "messages").alias("top_emotion"),
        )
    )
    window = (
        Window.partitionBy("channel", "stretch")
        .orderBy("slot")
        .rangeBetween(-lookback_slots, -1)
    )
    messages = col("messages")
    recent_count = col("recent")
    return (
        partition_by_range_bucket(
            buckets, ["channel"], slots_per_day, back=lookback_slots
        )
        .withColumn("recent", coalesce(F.sum(messages).over(window), lit(0)))
        .filter(is_in_range_bucket(slots_per_day))
        .filter(
            (messages >= min_messages)
            & (messages * lookback_slots >= recent_count * min_ratio)
        )
        .select(
            "channel",
            slot_start(col("slot"), bucket_duration).alias("bucket_start"),
            messages,
            (recent_count / lookback_slots).alias("baseline"),
            mean_sentiment().alias("avg_sentiment"),
            "top_emotion",
        )
    )


def find_chants(
    history: DataFrame, gap: timedelta = MINUTE, min_chatters: int = 3
) -> DataFrame:
    """Find bursts in which at least ``min_chatters`` chatters in a channel post identical text."""
    chant_keys = ["channel", "content"]
    messages = history.filter(isnotnull("channel") & ~is_blank("content"))
    return (
        sessionize_messages(messages, chant_keys, gap, min_messages=min_chatters)
        .groupBy(*chant_keys, col("session").alias("started_at"))
        .agg(
            F.max("timestamp").alias("ended_at"),
            count("*").alias("messages"),
            count_distinct("chatter_name").alias("chatters"),
            avg("sentiment").alias("avg_sentiment"),
        )
        .filter(col("chatters") >= min_chatters)
    )


def reactions_to_broadcaster(
    history: DataFrame, duration: timedelta = 5 * MINUTE
) -> DataFrame:
    """Compute audience volume and sentiment for ``duration`` before and after broadcaster messages.

    A range join would pair each broadcaster message with every audience message in range. Instead,
    time is bucketed into slots of length ``duration``, so each range spans the tail of one slot and
    the head of the next. Prefix and suffix sums give those totals at the range's two boundaries.
    """

    def sum_range(side: str, name: str) -> Column:
        partial_totals = when(col("part") == "tail", col("tail")).otherwise(col("head"))
        return F.sum(when(col("side") == side, partial_totals[name]))

    def avg_sentiment(side: str) -> Column:
        return try_divide(sum_range(side, "sentiment_sum"), sum_range(side, "scored"))

    keys = ["message_id", "channel", "timestamp"]
    messages = history.dropna(subset=["channel"])
    boundaries = messages.filter("is_broadcaster").select(
        *keys, inline(_range_boundaries(duration))
    )
    audience = messages.filter(~col("is_broadcaster").eqNullSafe(True))
    return (
        boundaries.join(
            _totals_at_boundaries(audience, boundaries, duration),
            ["channel", "instant"],
        )
        .groupBy(*keys)
        .agg(
            coalesce(sum_range("before", "messages"), lit(0)).alias("messages_before"),
            coalesce(sum_range("after", "messages"), lit(0)).alias("messages_after"),
            avg_sentiment("before").alias("sentiment_before"),
            avg_sentiment("after").alias("sentiment_after"),
        )
    )


def _range_boundaries(duration: timedelta) -> Column:
    """Return the half-open range boundaries before and after a message, in epoch microseconds."""

    def make_boundary(side: str, part: str, offset_micros: int) -> Column:
        instant = (unix_micros("timestamp") + offset_micros).alias("instant")
        return struct(lit(side).alias("side"), lit(part).alias("part"), instant)

    return array(
        make_boundary("before", "tail", -micros(duration)),
        make_boundary("before", "head", 0),
        make_boundary("after", "tail", 1),
        make_boundary("after", "head", micros(duration) + 1),
    )


def _totals_at_boundaries(
    audience: DataFrame, boundaries: DataFrame, duration: timedelta
) -> DataFrame:
    """Compute each boundary's slot totals: exclusive prefix ``head``, inclusive suffix ``tail``.

    A busy channel's slot is too large for one task, so running totals are partitioned by short
    ticks. Totals for the slot's other ticks are then joined in from a one-row-per-tick aggregate.
    """

    def sum_over(window: WindowSpec) -> Column:
        return struct(*(F.sum(name).over(window).alias(name) for name in MOOD_TOTALS))

    def cumsum(frame_end: int, keys: list[str], order_col: Column | str) -> Column:
        window = Window.partitionBy(*keys).orderBy(order_col)
        return sum_over(window.rowsBetween(Window.unboundedPreceding, frame_end))

    def add_totals(left: str, right: str) -> Column:
        def sum_field(name: str) -> Column:
            return (zeroifnull(f"{left}.{name}") + zeroifnull(f"{right}.{name}")).alias(
                name
            )

        return struct(*map(sum_field, MOOD_TOTALS))

    instant_keys = ["channel", "instant"]
    slot_keys = ["channel", "slot"]
    tick_keys = [*slot_keys, "tick"]
    instant_totals = materialize(
        audience.select(
            "channel", unix_micros("timestamp").alias("instant"), "sentiment"
        )
        .unionByName(boundaries.select(*instant_keys, "side"), allowMissingColumns=True)
        .groupBy(*instant_keys)
        .agg(count("side").alias("marks"), *mood_totals())
        .withColumn("messages", col("messages") - col("marks"))
        .withColumn("slot", floor_div(col("instant"), micros(duration)))
        .withColumn("tick", floor_div(col("instant"), micros(_TICK)))
    )
    within_tick = instant_totals.withColumns(
        {
            "head": cumsum(-1, tick_keys, "instant"),
            "tail": cumsum(0, tick_keys, desc("instant")),
        }
    )
    tick_totals = instant_totals.groupBy(*tick_keys).agg(*sum_columns(*MOOD_TOTALS))
    other_ticks = tick_totals.select(
        *tick_keys,
        cumsum(-1, slot_keys, "tick").alias("earlier"),
        cumsum(-1, slot_keys, desc("tick")).alias("later"),
    )
    head = add_totals("head", "earlier").alias("head")
    tail = add_totals("tail", "later").alias("tail")
    return (
        within_tick.filter("marks > 0")
        .join(other_ticks, tick_keys)
        .select(*instant_keys, head, tail)
    )
