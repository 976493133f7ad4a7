"""The six dashboard metrics. ``by`` lists extra grouping columns, usually ``channel``."""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    count,
    inline,
    lit,
    struct,
    when,
)

from moodwire.functions.clock import bucket_start, format_time
from moodwire.functions.scores import (
    MOOD_TOTALS,
    mean_sentiment,
    mood_totals,
    sum_columns,
)
from moodwire.plans.groups import share_of_group

BUCKET_DURATION = timedelta(seconds=30)
DASHBOARD_SPAN = timedelta(minutes=15)


def sentiment_over_time(
    messages: DataFrame, bucket: timedelta = BUCKET_DURATION, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the message count and mean sentiment per non-empty time bucket.

    Unscored rows are included in the count but excluded from the mean.
    """
    return messages.groupBy(
        *by, bucket_start("timestamp", bucket).alias("bucket_start")
    ).agg(count("*").alias("messages"), avg("sentiment").alias("avg_sentiment"))


def subscriber_sentiment(
    messages: DataFrame, bucket: timedelta = BUCKET_DURATION, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``sentiment_over_time`` for subscribers."""
    return sentiment_over_time(messages.filter("is_subscriber"), bucket, by)


def non_subscriber_sentiment(
    messages: DataFrame, bucket: timedelta = BUCKET_DURATION, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``sentiment_over_time`` for non-subscribers, excluding null ``is_subscriber``."""
    return sentiment_over_time(messages.filter(~col("is_subscriber")), bucket, by)


def chat_activity(
    messages: DataFrame, bucket: timedelta = BUCKET_DURATION, by: Sequence[str] = ()
) -> DataFrame:
    """Count messages per non-empty time bucket."""
    return sentiment_over_time(messages, bucket, by).drop("avg_sentiment")


def _compute_label_shares(
    messages: DataFrame, label_col: str, by: Sequence[str]
) -> DataFrame:
    counts = messages.groupBy(*by, label_col).agg(count("*").alias("messages"))
    return counts.withColumn("share", share_of_group("messages", by))


def emotion_share(messages: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the share of messages per emotion. Null counts as a label, so shares sum to 1."""
    return _compute_label_shares(messages, "emotion", by)


def subscriber_share(messages: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the share of messages (not distinct chatters) per ``is_subscriber`` value."""
    return _compute_label_shares(messages, "is_subscriber", by)


def dashboard_panels(
    messages: DataFrame, as_of: datetime, span: timedelta = DASHBOARD_SPAN
) -> DataFrame:
    """Compute all six metrics for the ``span`` before ``as_of``.

    Returns ``panel, item, messages, value`` rows. The time range is scanned once and
    pre-aggregated; each group then contributes to one item in each of several panels.
    """
    is_subscriber = col("is_subscriber")
    panel = col("panel")
    bucket_label = format_time(col("bucket_start"), "yyyy-MM-dd HH:mm:ss")
    items = [
        _panel_item_struct("sentiment_all", bucket_label),
        when(is_subscriber, _panel_item_struct("sentiment_subscribers", bucket_label)),
        when(
            ~is_subscriber,
            _panel_item_struct("sentiment_non_subscribers", bucket_label),
        ),
        _panel_item_struct("activity", bucket_label),
        _panel_item_struct("emotion_share", col("emotion")),
        _panel_item_struct("subscriber_share", is_subscriber.cast("string")),
    ]
    value = (
        when(panel == "activity", col("messages"))
        .when(panel.endswith("_share"), share_of_group("messages", ["panel"]))
        .otherwise(mean_sentiment())
    )
    end_time = as_of.astimezone(UTC)
    return (
        messages.filter(
            (col("timestamp") >= end_time - span) & (col("timestamp") < end_time)
        )
        .groupBy(
            bucket_start("timestamp", BUCKET_DURATION).alias("bucket_start"),
            is_subscriber,
            "emotion",
        )
        .agg(*mood_totals())
        .select(inline(array_compact(array(*items))), *MOOD_TOTALS)
        .groupBy("panel", "item")
        .agg(*sum_columns(*MOOD_TOTALS))
        .select("panel", "item", "messages", value.alias("value"))
    )


def _panel_item_struct(panel: str, item: Column) -> Column:
    return struct(lit(panel).alias("panel"), item.alias("item"))
