"""Streaming upserts from the scored topic into the message table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from moodwire.operators.records import decode_scored_records
from moodwire.plans.costly import ensure_min_partitions
from moodwire.plans.groups import latest_per_key
from moodwire.plans.joins import filter_to_id_range
from moodwire.plans.lineage import cached
from moodwire.schemas import STORED_MESSAGE
from moodwire.sources.batches import Batch, write_batch
from moodwire.sources.messages import ensure_message_table
from moodwire.sources.partitioned import FILE_COLUMN
from moodwire.streaming.runner import Run, for_each_batch


def catch_up_history(
    records: DataFrame, table_path: str, rejects_path: str, config: Run
) -> StreamingQuery:
    """Upsert scored records into the message table, keeping the highest ``record_id`` per message.

    Upserted rows store their ``record_id`` and an ``origin`` of "inserted" or "updated". Records
    with no key, an unparseable value or no timestamp are written to ``rejects_path``. New messages
    are appended, and an update rewrites only the file containing its message.
    """
    table = ensure_message_table(records.sparkSession, table_path)
    table.ensure(StructType.fromDDL("record_id bigint, origin string"))

    def upsert_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(
            _decode_and_validate(ensure_min_partitions(batch_df))
        ) as decoded_df:
            rejected_df = decoded_df.dropna(subset=["problem"]).select(
                *records.columns, "problem"
            )
            write_batch(rejected_df, rejects_path, batch)
            valid_df = decoded_df.filter(isnull("problem")).select(
                *STORED_MESSAGE.names, "record_id"
            )
            existing_df = filter_to_id_range(table.read(located=True), valid_df)
            with cached(_select_records_to_upsert(valid_df, existing_df)) as changes_df:
                table.upsert(changes_df, batch)

    return for_each_batch(records, upsert_batch, config)


def _decode_and_validate(records: DataFrame) -> DataFrame:
    reject_reason = (
        when(isnull("message_id"), "no_key")
        .when(col("corrupt"), "unreadable")
        .when(isnull("timestamp"), "no_timestamp")
    )
    return decode_scored_records(records).withColumn("problem", reject_reason)


def _select_records_to_upsert(records: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the latest record per message, unless ``existing_df`` has the same or a newer one."""
    existing_record = struct("record_id", "origin").alias("stored")
    origin = when(isnull("stored"), "inserted").otherwise(
        coalesce("stored.origin", lit("updated"))
    )
    return (
        latest_per_key(records, ["message_id"], ["record_id"])
        .join(
            existing_df.select("message_id", FILE_COLUMN, existing_record),
            "message_id",
            "left",
        )
        .filter(
            isnull("stored.record_id") | (col("record_id") > col("stored.record_id"))
        )
        .withColumn("origin", origin)
        .drop("stored")
    )
