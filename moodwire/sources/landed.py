"""Readers for landed data: Parquet tables and the HTTP collector's request log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from moodwire.plans.costly import ensure_min_partitions
from moodwire.schemas import TABLES
from moodwire.session import parallelism

BATCH_BYTES_PER_TASK = 32 << 20

# ID column of each table whose payloads need parsing.
_PAYLOAD_ID_COLUMNS = {
    "ingest_requests": "request_id",
    "chat_records": "message_id",
    "model_responses": "response_id",
    "packed_scores": "score_id",
    "provider_responses": "response_id",
}


def read_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    *,
    streaming: bool = False,
    format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read a file or folder as a batch or streaming DataFrame.

    Unless ``options`` sets a per-trigger limit, micro-batches are capped at
    ``BATCH_BYTES_PER_TASK`` per shuffle partition, so a backlog is processed incrementally.
    """
    if not streaming:
        return spark.read.load(path, format=format, schema=schema, **options)
    if not {"maxbytespertrigger", "maxfilespertrigger"} & set(map(str.lower, options)):
        options["maxBytesPerTrigger"] = str(BATCH_BYTES_PER_TASK * parallelism(spark))
    # The streaming file source rejects a single file's path, but accepts a glob matching only it.
    parent, separator, name = path.rstrip("/").rpartition("/")
    return spark.readStream.load(
        f"{parent}{separator}{{{name}}}", format, schema, **options
    )


def read_table(
    spark: SparkSession, folder: str, name: str, spread: bool | None = None
) -> DataFrame:
    """Read the landed table at ``<folder>/<name>.parquet``.

    ``spread`` ensures enough partitions for expensive per-row processing. It defaults to true for
    tables whose payloads need parsing.
    """
    df = read_files(spark, f"{folder}/{name}.parquet", TABLES[name])
    if spread or (spread is None and name in _PAYLOAD_ID_COLUMNS):
        return ensure_min_partitions(df, _PAYLOAD_ID_COLUMNS.get(name, "message_id"))
    return df


def stream_table(
    spark: SparkSession, folder: str, name: str, **options: str
) -> DataFrame:
    """Stream a landed table. ``options`` such as ``maxBytesPerTrigger`` control the batch size."""
    return read_files(
        spark, f"{folder}/{name}.parquet", TABLES[name], streaming=True, **options
    )


def read_ingest_log(
    spark: SparkSession,
    path: str,
    streaming: bool = False,
    format: str = "json",
    **options: str,
) -> DataFrame:
    """Read landed requests as ``request_id``, ``received_at`` and the raw ``payload`` text.

    In JSON Lines input, the payload may be a nested object or a string. It is read as text, so
    unknown fields are preserved. Records missing an ID or a timestamp are dropped.
    """
    schema = TABLES["ingest_requests"]
    raw_requests = read_files(
        spark,
        path,
        schema,
        streaming=streaming,
        format=format,
        timeZone="UTC",
        **options,
    )
    return raw_requests.dropna(subset=["request_id", "received_at"])
