"""Decoding and encoding the JSON values of topic records."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    get_json_object,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from moodwire.functions.clock import parse_iso_time, parse_wire_time
from moodwire.functions.payloads import quote_json_numbers, parse_json, decode_utf8
from moodwire.plans.costly import with_column_once
from moodwire.schemas import ISO_TIME_PATTERN, MESSAGE, SCORED_MESSAGE, WIRE_MESSAGE

RAW_FIELDS = (*MESSAGE.names, "payload_time")

_CORRECTION = "correction"
_JSON_TYPES = {
    **{field.name: field.dataType.simpleString() for field in WIRE_MESSAGE},
    "sentiment": "double",
    "emotion": "string",
}
_SCORED_JSON = {
    "timestampFormat": ISO_TIME_PATTERN,
    "timeZone": "UTC",
    "ignoreNullFields": "true",
}


def _with_parsed_payload(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    ddl = ", ".join(f"{name}: {_JSON_TYPES[name]}" for name in fields)
    string_fields = [name for name in fields if _JSON_TYPES[name] == "string"]
    payload = parse_json(
        quote_json_numbers(decode_utf8(col("value")), string_fields), f"struct<{ddl}>"
    )
    return with_column_once(records, "_payload", payload)


def decode_records(
    records: DataFrame,
    fields: Sequence[str] = RAW_FIELDS,
    time: Literal["record", "payload"] = "record",
) -> DataFrame:
    """Decode the requested ``fields`` of each raw record and add a ``corrupt`` flag.

    Corrupt records are kept with null fields. ``payload_time`` is the chat time. ``timestamp``
    remains the record time, which all metrics use, unless ``time`` is ``"payload"``.
    """
    chat_time = parse_wire_time(col("_payload.timestamp"))
    json_fields = [name for name in fields if name != "payload_time"]
    columns = {
        name: col(f"_payload.{name}") if name in json_fields else chat_time
        for name in fields
    }
    if time == "payload":
        columns["timestamp"] = chat_time
    if len(columns) > len(json_fields):
        json_fields.append("timestamp")
    columns["corrupt"] = isnull("_payload")
    return (
        _with_parsed_payload(records, json_fields).withColumns(columns).drop("_payload")
    )


def decode_distinct_messages(records: DataFrame, *columns: str) -> DataFrame:
    """Return ``message_id`` and the requested columns, deduplicating redelivered records.

    Records with the same id are exact duplicates, so they can be decoded first and only these
    columns shuffled.
    """
    fields = [name for name in columns if name in RAW_FIELDS]
    return decode_records(records, fields).select("message_id", *columns).distinct()


def decode_scored_records(
    records: DataFrame,
    fields: Sequence[str] = tuple(SCORED_MESSAGE.names),
    sentiment_type: Literal["float", "double"] = "float",
) -> DataFrame:
    """Decode the requested ``fields`` of each scored-topic record and add a ``corrupt`` flag."""
    typed_columns = {
        "timestamp": parse_iso_time(col("_payload.timestamp")),
        "sentiment": col("_payload.sentiment").cast(sentiment_type),
    }
    columns = {
        name: typed_columns.get(name, col(f"_payload.{name}")) for name in fields
    }
    columns["corrupt"] = isnull("_payload")
    return _with_parsed_payload(records, fields).withColumns(columns).drop("_payload")


def encode_records(scored_messages: DataFrame, corrections: bool = False) -> DataFrame:
    """Encode scored messages as topic records keyed by id, with ten JSON fields, omitting nulls.

    Set ``corrections`` when supplying scores for messages that were published without them. This
    adds an eleventh field that flags each record as a correction.
    """
    json_fields = [*SCORED_MESSAGE.names, *[lit(True).alias(_CORRECTION)] * corrections]
    return scored_messages.select(
        "message_id",
        col("message_id").cast("string").cast("binary").alias("key"),
        to_json(struct(*json_fields), _SCORED_JSON).cast("binary").alias("value"),
        "timestamp",
    )


def assign_scored_record_ids(records: DataFrame) -> DataFrame:
    """Convert live scored-topic records to the landed schema, with ``record_id`` and ``replaces``.

    A message's original record gets an even ``record_id``, and its correction gets the next id.
    """
    original_id = 2 * col("message_id")
    is_correction = (
        get_json_object(col("value").cast("string"), f"$.{_CORRECTION}") == "true"
    )
    return records.select(
        when(is_correction, original_id + 1).otherwise(original_id).alias("record_id"),
        "message_id",
        col("timestamp").alias("published_at"),
        "value",
        when(is_correction, original_id).alias("replaces"),
    )


def is_new_message(messages: DataFrame) -> Column:
    """Return false for a correction: its score counts, but its message was already counted."""
    return isnull("replaces") if "replaces" in messages.columns else lit(True)


def encode_wire_messages(
    messages: DataFrame, id_column: str = "message_id"
) -> DataFrame:
    """Encode wire messages as topic records with all eight JSON fields, including nulls."""
    value = to_json(struct(*WIRE_MESSAGE.names), {"ignoreNullFields": "false"})
    return messages.select(
        col(id_column).alias("message_id"),
        lit(None).cast("binary").alias("key"),
        value.cast("binary").alias("value"),
        parse_wire_time(col("timestamp")).alias("timestamp"),
    )
