"""Pipeline health checks for on-call monitoring."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lower,
    max_by,
    regexp_replace,
    struct,
    when,
)

from moodwire.functions.clock import (
    HOUR,
    MINUTE,
    bucket_start,
    millis_between,
    shift_timestamp,
)
from moodwire.functions.scores import sum_columns
from moodwire.operators.catalogues import CATALOGUE_PROVIDERS, with_entries
from moodwire.operators.records import decode_scored_records
from moodwire.plans.spans import with_session


def _normalize_channel(channel: str) -> Column:
    return lower(regexp_replace(channel, r"(?U)\A\s+|\s+\z", "")).alias("canonical")


def audit_watchlist(channels: DataFrame, events: DataFrame) -> DataFrame:
    """Classify each watchlist channel as ``active``, ``misspelt`` or ``silent`` from chat events.

    Channels are matched exactly, so a name with different case or surrounding whitespace matches
    nothing. ``suggestion`` is then the most recently active channel with the same normalized name.
    """
    activity = (
        events.dropna(subset=["timestamp"])
        .groupBy(col("channel.name").alias("channel"))
        .agg(F.max("timestamp").alias("last_event_at"))
    )
    best_match = max_by("channel", struct("last_event_at", "channel")).alias(
        "likeliest"
    )
    is_active = isnotnull("last_event_at")
    status = (
        when(is_active, "active")
        .when(isnotnull("likeliest"), "misspelt")
        .otherwise("silent")
    )
    return (
        channels.select("channel", _normalize_channel("channel"))
        .dropna()
        .distinct()
        .join(activity, "channel", "left")
        .join(
            activity.groupBy(_normalize_channel("channel")).agg(best_match),
            "canonical",
            "left",
        )
        .select(
            "channel",
            status.alias("status"),
            "last_event_at",
            when(~is_active, col("likeliest")).alias("suggestion"),
        )
    )


def catalogue_freshness(responses: DataFrame) -> DataFrame:
    """Count fetches and failures per channel and provider, and flag if the latest fetch failed.

    A refresh never falls back to an older response, so emotes from a ``failing`` catalogue are not
    filtered out.
    """
    is_valid = isnotnull("entries")
    return (
        with_entries(responses.filter(col("provider").isin(*CATALOGUE_PROVIDERS)))
        .groupBy("channel", "provider")
        .agg(
            count("*").alias("fetches"),
            count_if(~is_valid).alias("failures"),
            F.max("fetched_at").alias("last_fetched_at"),
            F.max(when(is_valid, col("fetched_at"))).alias("last_good_at"),
            max_by(~is_valid, struct("fetched_at", "response_id")).alias("failing"),
        )
    )


def scoring_outages(
    responses: DataFrame, bucket_duration: timedelta = 5 * MINUTE, min_failures: int = 3
) -> DataFrame:
    """Find runs of consecutive buckets in which more than half of hosted-model calls failed."""
    failed_calls = col("failed_calls")
    failing_buckets = (
        responses.groupBy(
            bucket_start("received_at", bucket_duration).alias("started_at")
        )
        .agg(
            count("*").alias("calls"),
            count_if(~col("status").eqNullSafe(200)).alias("failed_calls"),
            count_if(col("status") == 429).alias("rate_limited"),
            count_if(isnull("status")).alias("timeouts"),
        )
        .filter((failed_calls >= min_failures) & (2 * failed_calls > col("calls")))
        .withColumn("ended_at", shift_timestamp("started_at", bucket_duration))
    )
    return (
        with_session(failing_buckets, [], gap=timedelta())
        .groupBy(col("session").alias("started_at"))
        .agg(
            F.max("ended_at").alias("ended_at"),
            *sum_columns("calls", "failed_calls", "rate_limited", "timeouts"),
        )
    )


def feed_delay(
    scored_records: DataFrame, target: timedelta = timedelta(seconds=30)
) -> DataFrame:
    """Compute latency to first publication on the scored topic, per hour of record time."""
    delay_ms = millis_between("timestamp", "published_at")
    return (
        decode_scored_records(scored_records, ["timestamp"])
        .dropna(subset=["message_id", "timestamp"])
        .groupBy("message_id")
        .agg(
            F.min("timestamp").alias("timestamp"),
            F.min("published_at").alias("published_at"),
        )
        .groupBy(bucket_start("timestamp", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("messages"),
            avg(delay_ms).alias("mean_delay_ms"),
            F.max(delay_ms).alias("max_delay_ms"),
            count_if(col("published_at") > shift_timestamp("timestamp", target)).alias(
                "over_target"
            ),
        )
    )
