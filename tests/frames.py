"""Helpers for building small test DataFrames."""

import json
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from moodwire.schemas import TABLES

START = datetime(2024, 3, 1, tzinfo=UTC)


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``START``."""
    return START + timedelta(seconds=seconds)


def make_df(spark: SparkSession, schema: str, rows: list[dict | tuple]) -> DataFrame:
    """Build a DataFrame. ``schema`` is DDL or a landed table name; missing dict fields are null."""
    struct_type = TABLES.get(schema) or StructType.fromDDL(schema)
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(struct_type.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct_type)), struct_type
    )


def evaluate(
    spark: SparkSession, expression: Column, inputs: list, dtype: str = "string"
) -> list:
    """Evaluate an expression over column ``x`` for each input value."""
    results = make_df(spark, f"x {dtype}", [(item,) for item in inputs]).select(
        expression
    )
    return results.toArrow().column(0).to_pylist()


def record(
    message_id: int, content: object, seconds: float = 0, **fields: object
) -> dict:
    """Build a raw topic record."""
    value = json.dumps({"content": content, **fields}).encode()
    return {"message_id": message_id, "value": value, "timestamp": at(seconds)}


def stored(message_id: int, seconds: float = 0, **fields: object) -> dict:
    """Build a message history row."""
    return {
        "message_id": message_id,
        "timestamp": at(seconds),
        "channel": "c",
        **fields,
    }
