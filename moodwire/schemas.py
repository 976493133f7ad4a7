"""Schemas for wire messages and landed tables."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

NEUTRAL = "neutral"
# Valid emotion labels for scorer output.
EMOTIONS = ("happy", "sad", "angry", NEUTRAL, "surprised", "disgusted", "fearful")

# Fields that the HTTP collector adds to each landed request.
TRANSPORT_FIELDS = (
    "user_agent",
    "event",
    "url",
    "http",
    "@timestamp",
    "host",
    "@version",
)

# Chat timestamp format in wire messages: day first, no time zone.
WIRE_TIME_PATTERN = "dd-MM-yyyy HH:mm:ss"
# Record timestamp format in scored messages, with millisecond precision.
ISO_TIME_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"

# The key includes the channel because a chatter's roles and subscriptions are per channel.
CHATTER_KEY = ("channel", "chatter_name")

_STRING = StringType()
_BOOLEAN = BooleanType()
_LONG = LongType()
_INT = IntegerType()
_TIMESTAMP = TimestampType()
_BINARY = BinaryType()


def _struct(*base_fields: StructField, **fields: DataType) -> StructType:
    return StructType(
        [*base_fields, *(StructField(name, dtype) for name, dtype in fields.items())]
    )


WIRE_MESSAGE = _struct(
    channel=_STRING,
    timestamp=_STRING,
    chatter_name=_STRING,
    is_broadcaster=_BOOLEAN,
    is_mod=_BOOLEAN,
    is_subscriber=_BOOLEAN,
    is_vip=_BOOLEAN,
    content=_STRING,
)
MESSAGE = _struct(
    is_subscriber=_BOOLEAN,
    is_mod=_BOOLEAN,
    channel=_STRING,
    content=_STRING,
    chatter_name=_STRING,
    is_vip=_BOOLEAN,
    is_broadcaster=_BOOLEAN,
)
SCORED_MESSAGE = _struct(
    *MESSAGE, timestamp=_TIMESTAMP, sentiment=FloatType(), emotion=_STRING
)
STORED_MESSAGE = _struct(StructField("message_id", _LONG), *SCORED_MESSAGE)
TOPIC_RECORD = _struct(
    message_id=_LONG, key=_BINARY, value=_BINARY, timestamp=_TIMESTAMP
)

TABLES = {
    "chat_events": _struct(
        event_id=_LONG,
        channel=_struct(name=_STRING),
        timestamp=_TIMESTAMP,
        author=_struct(
            display_name=_STRING,
            is_broadcaster=_BOOLEAN,
            is_mod=_BOOLEAN,
            is_subscriber=_BOOLEAN,
            is_vip=_BOOLEAN,
        ),
        content=_STRING,
    ),
    "ingest_requests": _struct(
        request_id=_LONG, received_at=_TIMESTAMP, payload=_STRING
    ),
    "chat_records": _struct(
        *TOPIC_RECORD, topic=_STRING, partition_no=_INT, record_offset=_LONG
    ),
    "model_responses": _struct(
        response_id=_LONG,
        message_id=_LONG,
        received_at=_TIMESTAMP,
        status=_INT,
        body=_STRING,
    ),
    "message_history": STORED_MESSAGE,
    "enriched_records": _struct(
        record_id=_LONG, message_id=_LONG, published_at=_TIMESTAMP, value=_BINARY
    ),
    "packed_scores": _struct(
        score_id=_LONG, message_id=_LONG, scored_at=_TIMESTAMP, packed=_STRING
    ),
    "provider_responses": _struct(
        response_id=_LONG,
        fetched_at=_TIMESTAMP,
        channel=_STRING,
        provider=_STRING,
        status=_INT,
        body=_STRING,
    ),
    "watched_channels": _struct(channel=_STRING, added_at=_TIMESTAMP),
    "emote_dictionary": _struct(channel=_STRING, provider=_STRING, name=_STRING),
    "dictionary_files": _struct(
        file_id=_LONG, written_at=_TIMESTAMP, channel=_STRING, body=_STRING
    ),
    "sentiment_lexicon": _struct(word=_STRING, score=DoubleType(), emotion=_STRING),
}
