"""Data quality reports on rejected, missing, late and inconsistently stored records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    inline,
    isnull,
    percentile_approx,
    struct,
    try_divide,
    when,
)

from moodwire.functions.clock import HOUR, bucket_start, millis_between, utc_day
from moodwire.functions.payloads import object_shape, shape_fields, decode_utf8
from moodwire.functions.scores import mean_sentiment, mood_totals
from moodwire.operators.ingest import classify_requests
from moodwire.operators.records import decode_scored_records, decode_distinct_messages
from moodwire.plans.costly import with_column_once
from moodwire.plans.groups import latest_per_key
from moodwire.plans.lineage import materialize_and_measure
from moodwire.plans.ordered import range_block_id, with_preceding_aggregates
from moodwire.schemas import WIRE_MESSAGE

_LAG_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
_LAG_ACCURACY = 2_000


def ingest_rejections(requests: DataFrame) -> DataFrame:
    """Count requests per hour, sender and validation outcome, with the lowest id for debugging."""
    return (
        classify_requests(requests)
        .groupBy(
            bucket_start("received_at", HOUR).alias("hour_start"), "sender", "outcome"
        )
        .agg(
            count("*").alias("requests"), F.min("request_id").alias("first_request_id")
        )
    )


def schema_drift(records: DataFrame) -> DataFrame:
    """Count each top-level field by JSON type, and flag whether it matches the expected schema.

    There are few distinct payload schemas, so messages are counted per schema before the schemas
    are exploded into fields.
    """
    shape_counts = (
        with_column_once(records, "shape", object_shape(decode_utf8(col("value"))))
        .dropna(subset=["shape"])
        .select("message_id", "timestamp", "shape")
        .distinct()
        .groupBy("shape")
        .agg(
            count("*").alias("records"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
    )
    shapes, metrics = materialize_and_measure(shape_counts, records=F.sum("records"))
    expected_fields = [
        f"{field.dataType.simpleString()} {field.name}" for field in WIRE_MESSAGE
    ]
    return (
        shapes.select("*", inline(shape_fields(col("shape"))))
        .groupBy("field", "json_type")
        .agg(
            F.sum("records").alias("records"),
            (F.sum("records") / metrics["records"]).alias("share"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .withColumn(
            "expected", concat_ws(" ", "json_type", "field").isin(expected_fields)
        )
    )


def offset_gaps(records: DataFrame) -> DataFrame:
    """Find missing offset ranges in each topic partition, with the time that records resumed."""
    keys = ["topic", "partition_no"]
    order_cols = ["record_offset", "timestamp"]
    offsets = records.select(*keys, *order_cols)
    block_id = range_block_id(offsets, order_cols)
    prev_agg = (F.max, col("record_offset"))
    return (
        with_preceding_aggregates(
            offsets.distinct(), keys, order_cols, block_id, previous=prev_agg
        )
        .select(
            *keys,
            (col("previous") + 1).alias("first_missing"),
            (col("record_offset") - 1).alias("last_missing"),
            (col("record_offset") - col("previous") - 1).alias("missing"),
            col("timestamp").alias("resumed_at"),
        )
        .filter("missing > 0")
    )


def ingest_lag(records: DataFrame) -> DataFrame:
    """Compute hourly lag from event time to record time: exact max and approximate quantiles."""
    lags = decode_distinct_messages(records, "timestamp", "payload_time").select(
        bucket_start("timestamp", HOUR).alias("hour_start"),
        millis_between("payload_time", "timestamp").alias("lag"),
    )
    quantiles = percentile_approx("lag", list(_LAG_QUANTILES.values()), _LAG_ACCURACY)
    hourly = lags.groupBy("hour_start").agg(
        count("lag").alias("messages"),
        F.max("lag").alias("max_lag_ms"),
        *(quantiles[index].alias(name) for index, name in enumerate(_LAG_QUANTILES)),
    )
    return hourly.filter("messages > 0")


def reconcile_sinks(history: DataFrame, scored_records: DataFrame) -> DataFrame:
    """Count matching, mismatched and missing messages between the table and topic, per channel."""
    compare_cols = ["channel", "sentiment", "emotion"]
    decoded = decode_scored_records(
        scored_records.dropna(subset=["message_id"]), compare_cols
    )
    decoded = decoded.filter(~col("corrupt")).select(
        "message_id", "record_id", *compare_cols
    )
    latest = latest_per_key(decoded, ["message_id"], ["record_id"])
    joined = history.select("message_id", struct(*compare_cols).alias("stored")).join(
        latest.select("message_id", struct(*compare_cols).alias("published")),
        "message_id",
        "full",
    )
    same_sentiment = col("stored.sentiment").eqNullSafe(col("published.sentiment"))
    same_emotion = col("stored.emotion").eqNullSafe(col("published.emotion"))
    match_status = (
        when(isnull("published"), "table_only")
        .when(isnull("stored"), "topic_only")
        .when(same_sentiment & same_emotion, "equal")
        .when(same_emotion, "sentiment_differs")
        .when(same_sentiment, "emotion_differs")
        .otherwise("both_differ")
    )
    channel = coalesce("stored", "published")["channel"]
    return joined.groupBy(channel.alias("channel"), match_status.alias("verdict")).agg(
        count("*").alias("messages"), F.min("message_id").alias("first_message_id")
    )


def count_stored_duplicates(history: DataFrame) -> DataFrame:
    """Count duplicate rows per channel and day, with sentiment before and after deduplication.

    Repeated text is normal in chat, so rows only count as duplicates if they also have the same
    chatter and timestamp.
    """
    return (
        history.groupBy("channel", "chatter_name", "timestamp", "content")
        .agg(*mood_totals())
        .groupBy("channel", utc_day("timestamp").alias("day"))
        .agg(
            F.sum("messages").alias("stored_rows"),
            (F.sum("messages") - count("*")).alias("replays"),
            try_divide(F.sum("sentiment_sum"), F.sum("scored")).alias(
                "stored_sentiment"
            ),
            avg(mean_sentiment()).alias("corrected_sentiment"),
        )
    )
