"""Deduplication of redelivered topic records, however late they arrive."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from moodwire.plans.joins import filter_to_id_range
from moodwire.sources.batches import Batch
from moodwire.sources.partitioned import (
    FILE_COLUMN,
    PartitionedTable,
    get_file_partitions,
)


class RecordKey(NamedTuple):
    """The columns that identify a record. A redelivery has the same values in both."""

    id: str = "message_id"
    time: str = "timestamp"


def deduplicate_batch(
    df: DataFrame, key: RecordKey, state_path: str, batch: Batch
) -> DataFrame:
    """Return one row for each id not seen in an earlier batch.

    Each batch appends its ids to a state table partitioned by day. A duplicate has the same
    timestamp as its original, so only the batch's days and id range are scanned, and ids never
    expire. Late rows spread a batch over several hours, so hourly partitions would only increase
    the file count. Duplicates within the batch are reduced to one per task before the shuffle.
    """
    keys = df.select(*key).distinct()
    state_table = PartitionedTable(df.sparkSession, state_path, keys.schema, key.time)
    batch_files = state_table.write(keys, batch)
    deduplicated = df.dropDuplicates([key.id])
    if batch.number == 0:
        return deduplicated
    previous_keys = state_table.read(
        get_file_partitions(batch_files), located=True
    ).filter(~col(FILE_COLUMN).isin(batch_files))
    seen_keys = filter_to_id_range(previous_keys, state_table.read(batch_files), key.id)
    return deduplicated.join(seen_keys, key.id, "left_anti").select(*df.columns)
