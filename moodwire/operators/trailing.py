"""Dashboard metrics over sliding time windows."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    sequence,
    when,
    window,
)

from moodwire.functions.clock import (
    bucket_start,
    duration_gcd,
    to_interval_string,
    slot,
    slot_start,
)
from moodwire.functions.scores import MOOD_TOTALS, mean_sentiment, sum_columns
from moodwire.operators.metrics import BUCKET_DURATION, DASHBOARD_SPAN
from moodwire.operators.records import is_new_message
from moodwire.plans.spans import is_in_range_bucket, partition_by_range_bucket
from moodwire.schemas import EMOTIONS

ALLOWED_LATENESS = timedelta(minutes=2)

_AUDIENCE_FILTERS = {
    "": "true",
    "subscriber_": "is_subscriber",
    "non_subscriber_": "not is_subscriber",
}
_SPANS_PER_RANGE_BUCKET = 16

TOTAL_COLUMNS = (
    *(prefix + total for prefix in _AUDIENCE_FILTERS for total in MOOD_TOTALS),
    *EMOTIONS,
)


def _total_aggregates(messages: DataFrame) -> list[Column]:
    totals = []
    for prefix, condition in _AUDIENCE_FILTERS.items():
        sentiment = when(expr(condition), col("sentiment"))
        totals += [
            count_if(expr(condition) & is_new_message(messages)).alias(
                f"{prefix}messages"
            ),
            count(sentiment).alias(f"{prefix}scored"),
            F.sum(sentiment).alias(f"{prefix}sentiment_sum"),
        ]
    return totals + [
        count_if(col("emotion") == label).alias(label) for label in EMOTIONS
    ]


def pane_totals(messages: DataFrame, pane_duration: timedelta) -> DataFrame:
    """Compute the additive ``TOTAL_COLUMNS`` per channel and ``pane_start``."""
    start = bucket_start("timestamp", pane_duration).alias("pane_start")
    return messages.groupBy("channel", start).agg(*_total_aggregates(messages))


def window_totals(
    messages: DataFrame,
    span: timedelta = DASHBOARD_SPAN,
    every: timedelta = BUCKET_DURATION,
) -> DataFrame:
    """Compute the additive ``TOTAL_COLUMNS`` per channel and ``window_end`` for non-empty windows.

    Each message falls in ``span / every`` windows, so messages are pre-aggregated into panes,
    which are exploded into their windows only after the last shuffle.
    """
    return windows_from_panes(
        pane_totals(messages, duration_gcd(span, every)), span, every
    )


def windows_from_panes(
    panes: DataFrame, span: timedelta, every: timedelta
) -> DataFrame:
    """Roll up ``pane_totals`` into ``window_totals``.

    The pane duration must be the greatest common divisor of ``span`` and ``every``.
    """
    pane_duration = duration_gcd(span, every)
    window_size = span // pane_duration
    slide = every // pane_duration
    bucket_size = _SPANS_PER_RANGE_BUCKET * window_size
    panes = panes.withColumn("slot", slot("pane_start", pane_duration))
    window_last_slots = sequence("slot", col("slot") + window_size - 1)
    return (
        partition_by_range_bucket(panes, ["channel"], bucket_size, back=window_size - 1)
        .withColumn("slot", explode(window_last_slots))
        .filter(
            is_in_range_bucket(bucket_size)
            & ((col("slot") + 1 - window_size) % slide == 0)
        )
        .groupBy("channel", "stretch", "slot")
        .agg(*sum_columns(*TOTAL_COLUMNS))
        .select(
            "channel",
            slot_start(col("slot") + 1, pane_duration).alias("window_end"),
            *TOTAL_COLUMNS,
        )
    )


def _mean_sentiments() -> list[Column]:
    return [
        mean_sentiment(f"{prefix}sentiment_sum", f"{prefix}scored").alias(
            f"{prefix or 'avg_'}sentiment"
        )
        for prefix in _AUDIENCE_FILTERS
    ]


def _unlabelled_count() -> Column:
    return col("messages") - sum(col(label) for label in EMOTIONS)


def compute_bucket_metrics(panes: DataFrame) -> DataFrame:
    """Compute the counts and means for one dashboard chart point from each pane's totals."""
    return panes.select(
        "channel",
        col("pane_start").alias("bucket_start"),
        *(f"{prefix}messages" for prefix in _AUDIENCE_FILTERS),
        *_mean_sentiments(),
        *EMOTIONS,
        _unlabelled_count().alias("other_emotion"),
    )


def compute_window_metrics(totals: DataFrame) -> DataFrame:
    """Compute the dashboard's means and shares from each window's totals."""
    message_count = col("messages")
    prefixes = [prefix for prefix in _AUDIENCE_FILTERS if prefix]
    return totals.select(
        "channel",
        "window_end",
        "messages",
        *_mean_sentiments(),
        *(
            (col(f"{prefix}messages") / message_count).alias(f"{prefix}share")
            for prefix in prefixes
        ),
        *((col(label) / message_count).alias(label) for label in EMOTIONS),
        (_unlabelled_count() / message_count).alias("other_emotion"),
    )


def trailing_metrics(
    messages: DataFrame,
    span: timedelta = DASHBOARD_SPAN,
    every: timedelta = BUCKET_DURATION,
    lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Compute dashboard metrics per channel over windows of length ``span`` sliding by ``every``.

    On a stream this is a watermarked aggregation for any Spark sink, and rows whose windows closed
    more than ``lateness`` ago are dropped. ``streaming.dashboard`` includes those late rows.
    """
    if not messages.isStreaming:
        return compute_window_metrics(window_totals(messages, span, every))
    windows = (
        messages.withWatermark("timestamp", to_interval_string(lateness))
        .groupBy(
            "channel",
            window("timestamp", to_interval_string(span), to_interval_string(every)),
        )
        .agg(*_total_aggregates(messages))
    )
    return compute_window_metrics(windows.withColumn("window_end", col("window.end")))
