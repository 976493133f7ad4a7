"""Convert chat events and raw HTTP requests to wire-format messages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, when

from moodwire.functions.clock import format_time
from moodwire.functions.payloads import parse_json, drop_json_fields
from moodwire.plans.costly import with_column_once
from moodwire.schemas import TRANSPORT_FIELDS, WIRE_TIME_PATTERN

ACCEPTED = "accepted"


def select_channels(
    df: DataFrame, channels: DataFrame | Sequence[str], column: str = "channel"
) -> DataFrame:
    """Keep rows whose channel exactly matches a name in a list or a DataFrame's ``channel``."""
    if not isinstance(channels, DataFrame):
        return df.filter(col(column).isin(*channels))
    allowed_channels = channels.select(col("channel").alias("_watched"))
    return df.join(allowed_channels, col(column) == col("_watched"), "left_semi")


def _event_rejection_reason() -> Column:
    return when(isnull("author"), "no_author").when(isnull("timestamp"), "no_timestamp")


def get_invalid_events(events: DataFrame) -> DataFrame:
    """Return the events rejected by ``normalize_messages``, with the reason in ``problem``."""
    return events.withColumn("problem", _event_rejection_reason()).dropna(
        subset=["problem"]
    )


def normalize_messages(events: DataFrame) -> DataFrame:
    """Flatten valid nested chat events into the eight wire-format fields."""
    return events.filter(_event_rejection_reason().isNull()).select(
        *events.drop("channel", "timestamp", "author", "content").columns,
        col("channel.name").alias("channel"),
        format_time(col("timestamp"), WIRE_TIME_PATTERN).alias("timestamp"),
        col("author.display_name").alias("chatter_name"),
        "author.is_broadcaster",
        "author.is_mod",
        "author.is_subscriber",
        "author.is_vip",
        "content",
    )


def classify_requests(requests: DataFrame) -> DataFrame:
    """Add the ``sender`` IP address and validation ``outcome`` to each raw request."""
    envelope_schema = "struct<http: struct<method: string>, host: struct<ip: string>>"
    method = col("_request.http.method")
    outcome = (
        when(isnull("_request"), "unreadable")
        .when(method.isNull(), "no_method")
        .when(method != "POST", "wrong_method")
        .otherwise(ACCEPTED)
    )
    return (
        with_column_once(
            requests, "_request", parse_json(col("payload"), envelope_schema)
        )
        .withColumns({"sender": col("_request.host.ip"), "outcome": outcome})
        .drop("_request")
    )


def keep_post_requests(requests: DataFrame) -> DataFrame:
    """Keep the requests whose payload is a JSON object with the method exactly ``POST``."""
    return (
        classify_requests(requests)
        .filter(col("outcome") == ACCEPTED)
        .select(*requests.columns)
    )


def strip_transport_fields(requests: DataFrame) -> DataFrame:
    """Remove the top-level fields added by the collector from each ``payload``.

    All other fields are preserved verbatim. A payload that is not a JSON object becomes null.
    """
    return requests.withColumn(
        "payload", drop_json_fields(col("payload"), TRANSPORT_FIELDS)
    )


def requests_to_records(requests: DataFrame) -> DataFrame:
    """Convert raw requests to topic records, identified by request id and timestamped on arrival."""
    return requests.select(
        col("request_id").alias("message_id"),
        lit(None).cast("binary").alias("key"),
        col("payload").cast("binary").alias("value"),
        col("received_at").alias("timestamp"),
    )
