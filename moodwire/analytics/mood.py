"""Sentiment and emotion aggregations by time, role and word."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    count_if,
    desc,
    explode,
    inline,
    isnotnull,
    lag,
    lead,
    lit,
    percentile_approx,
    sequence,
    sqrt,
    struct,
    try_divide,
    var_samp,
    when,
    zeroifnull,
)

from moodwire.functions import clock
from moodwire.functions.scores import (
    MOOD_TOTALS,
    mean_sentiment,
    mood_totals,
    sum_columns,
    valid_emotion,
    valid_sentiment,
)
from moodwire.functions.text import words
from moodwire.operators.emotes import drop_emote_messages
from moodwire.operators.lexicon import score_with_lexicon
from moodwire.operators.metrics import BUCKET_DURATION, DASHBOARD_SPAN
from moodwire.operators.records import decode_records
from moodwire.plans.groups import share_of_group, top_k
from moodwire.plans.ordered import with_preceding_aggregates
from moodwire.plans.spans import is_in_range_bucket, partition_by_range_bucket
from moodwire.schemas import EMOTIONS

_GRAINS = {"minute": clock.MINUTE, "hour": clock.HOUR, "day": clock.DAY}
_ROLES = ("broadcaster", "mod", "vip", "subscriber")
_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
_QUANTILE_ACCURACY = 1_000


def daily_offline_sentiment(
    records: DataFrame, dictionary: DataFrame, lexicon: DataFrame
) -> DataFrame:
    """Compute the mean lexicon score of emote-free raw records per channel and day.

    Decoding, filtering and scoring all run in the scan stage; only IDs and scores are shuffled.
    """
    filtered_df = drop_emote_messages(
        decode_records(records, ["channel", "content"]), dictionary
    )
    return (
        score_with_lexicon(filtered_df, lexicon, sentiment_type="double")
        .select(
            "message_id",
            "channel",
            clock.utc_day("timestamp").alias("day"),
            "sentiment",
        )
        .distinct()
        .groupBy("channel", "day")
        .agg(F.count("*").alias("messages"), avg("sentiment").alias("avg_sentiment"))
    )


def rollup(history: DataFrame) -> DataFrame:
    """Aggregate dashboard metrics by minute, hour and day, per channel and for ``all_channels``.

    Each chatter is counted only at their first active minute in a bucket. This makes exact distinct
    counts additive, so all six grouping sets sum per-minute aggregates instead of shuffling the
    history six times.
    """
    metric_cols = (*MOOD_TOTALS, "subscriber_messages")
    scope_keys = {"seen_anywhere": [], "seen_here": ["channel"]}
    previous_minute_cols = {
        name: lag("minute").over(
            Window.partitionBy("chatter_name", "day", *by).orderBy("minute")
        )
        for name, by in scope_keys.items()
    }

    def build_grouping(grain: str, all_channels: bool) -> Column:
        start = clock.bucket_start("minute", _GRAINS[grain])
        last_seen = col("seen_anywhere" if all_channels else "seen_here")
        new_chatter = when(
            last_seen.isNull() | (last_seen < start), col("chatter_name")
        )
        return struct(
            lit(grain).alias("grain"),
            lit(all_channels).alias("all_channels"),
            (lit(None) if all_channels else col("channel")).alias("channel"),
            start.alias("bucket_start"),
            F.count(new_chatter).alias("chatters"),
        )

    groupings = [
        build_grouping(grain, overall) for grain in _GRAINS for overall in (False, True)
    ]
    minute = clock.bucket_start("timestamp", clock.MINUTE).alias("minute")
    return (
        history.groupBy("channel", "chatter_name", minute)
        .agg(*mood_totals(), count_if("is_subscriber").alias("subscriber_messages"))
        .withColumn("day", clock.utc_day("minute"))
        .withColumns(previous_minute_cols)
        .groupBy("channel", "minute")
        .agg(*sum_columns(*metric_cols), array(*groupings).alias("groupings"))
        .select(inline("groupings"), *metric_cols)
        .groupBy("grain", "all_channels", "channel", "bucket_start")
        .agg(
            *sum_columns("messages", "subscriber_messages", "chatters"),
            try_divide(F.sum("sentiment_sum"), F.sum("scored")).alias("avg_sentiment"),
        )
    )


def gap_filled_series(
    history: DataFrame,
    bucket: timedelta = BUCKET_DURATION,
    span: timedelta = DASHBOARD_SPAN,
) -> DataFrame:
    """Bucket messages per channel, fill gaps up to ``span`` and add a ``span`` moving average."""
    span_slots = span // bucket
    day_slots = clock.DAY // bucket
    buckets_df = (
        history.dropna(subset=["channel"])
        .groupBy("channel", clock.slot("timestamp", bucket).alias("slot"))
        .agg(struct(*mood_totals()).alias("totals"))
    )
    slot_window = Window.partitionBy("channel", "stretch").orderBy("slot")
    trailing = slot_window.rangeBetween(1 - span_slots, 0)
    slots_to_fill = when(col("to_next") <= span_slots, col("to_next") - 1).otherwise(0)
    moving_avg = try_divide(
        F.sum("sentiment_sum").over(trailing), F.sum("scored").over(trailing)
    )
    return (
        partition_by_range_bucket(
            buckets_df, ["channel"], day_slots, back=span_slots, ahead=span_slots
        )
        .withColumn("to_next", lead("slot").over(slot_window) - col("slot"))
        .withColumn("offset", explode(sequence(lit(0), slots_to_fill)))
        .withColumn("totals", when(col("offset") == 0, col("totals")))
        .select(
            "channel",
            "stretch",
            (col("slot") + col("offset")).alias("slot"),
            "totals.*",
        )
        .withColumn("smoothed_sentiment", moving_avg)
        .filter(is_in_range_bucket(day_slots))
        .select(
            "channel",
            clock.slot_start(col("slot"), bucket).alias("bucket_start"),
            zeroifnull("messages").alias("messages"),
            mean_sentiment().alias("avg_sentiment"),
            "smoothed_sentiment",
        )
    )


def role_sentiment_gaps(history: DataFrame) -> DataFrame:
    """Compare each role's mean sentiment with that of the channel's other chatters.

    ``std_error`` is the standard error of the difference in means.
    """

    def group_stats(condition: Column) -> tuple[Column, Column, Column]:
        sentiment = when(condition, col("sentiment"))
        count = F.count(sentiment)
        return count, avg(sentiment), try_divide(var_samp(sentiment), count)

    def compare_role(role: str) -> Column:
        count, mean, variance_of_mean = group_stats(col(f"is_{role}"))
        other_count, other_mean, other_variance_of_mean = group_stats(
            ~col(f"is_{role}")
        )
        return struct(
            lit(role).alias("role"),
            count.alias("messages"),
            mean.alias("avg_sentiment"),
            other_count.alias("other_messages"),
            other_mean.alias("other_sentiment"),
            sqrt(variance_of_mean + other_variance_of_mean).alias("std_error"),
        )

    return (
        history.filter(isnotnull("channel") & valid_sentiment())
        .groupBy("channel")
        .agg(array(*map(compare_role, _ROLES)).alias("roles"))
        .select("channel", inline("roles"))
        .filter("messages > 0")
    )


def sentiment_quantiles(history: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the approximate 0.1, 0.5 and 0.9 quantiles of valid sentiment per group."""
    quantiles = percentile_approx(
        "sentiment", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        history.filter(valid_sentiment())
        .groupBy(*by)
        .agg(
            F.count("*").alias("scored"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
    )


def emotion_transitions(
    history: DataFrame, max_gap: timedelta = clock.MINUTE
) -> DataFrame:
    """Count emotion transitions per channel between consecutive messages within ``max_gap``."""
    order_cols = ["timestamp", "message_id"]
    labelled_df = history.filter(isnotnull("channel") & valid_emotion())
    previous_agg = (F.max, struct(*order_cols, "emotion"))
    return (
        with_preceding_aggregates(
            labelled_df, ["channel"], order_cols, previous=previous_agg
        )
        .filter(
            clock.micros_between("previous.timestamp", "timestamp")
            <= clock.micros(max_gap)
        )
        .groupBy(
            "channel",
            col("previous.emotion").alias("from_emotion"),
            col("emotion").alias("to_emotion"),
        )
        .agg(F.count("*").alias("transitions"))
        .withColumn(
            "probability", share_of_group("transitions", ["channel", "from_emotion"])
        )
    )


def word_statistics(labelled_df: DataFrame) -> DataFrame:
    """Compute each word's message count (``holders``), mean ``score`` and ``by_emotion`` counts."""
    emotion_counts = [
        struct(
            count_if(col("emotion") == label).alias("messages"),
            lit(label).alias("emotion"),
        )
        for label in EMOTIONS
    ]
    return (
        labelled_df.withColumn("word", explode(array_distinct(words("content"))))
        .groupBy("word")
        .agg(
            F.count("*").alias("holders"),
            avg("sentiment").alias("score"),
            array(*emotion_counts).alias("by_emotion"),
        )
    )


def emotion_keywords(
    history: DataFrame, top_n: int = 20, min_messages: int = 5
) -> DataFrame:
    """Return the top words per emotion, ranked by the share of their messages with that label."""
    purity_df = (
        word_statistics(history.filter(valid_emotion()))
        .select("word", "holders", inline("by_emotion"))
        .filter(col("messages") >= min_messages)
        .withColumn("purity", col("messages") / col("holders"))
    )
    ranked_df = top_k(
        purity_df, ["emotion"], [desc("purity"), desc("messages"), "word"], top_n
    )
    return ranked_df.select("emotion", "place", "word", "messages", "purity")
