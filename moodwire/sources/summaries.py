"""Merge-on-read tables that a stream maintains by appending each batch's partial results.

A batch writes only its changed keys, into hourly partitions, and reads merge the rows for each
key. No watermark is needed, so late data is never dropped.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from moodwire.plans.groups import latest_per_key
from moodwire.sources.batches import Batch
from moodwire.sources.partitioned import PartitionedTable, is_fragmented
from moodwire.sources.periods import Period


class SummaryTable:
    """A merge-on-read table where ``fold`` merges per-batch results into one row per key."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        fold: Callable[[DataFrame], DataFrame],
        time_column: str | None = None,
    ) -> None:
        """``time_column`` partitions the table and must be part of the key."""
        self._table = PartitionedTable(
            spark, path, StructType.fromDDL(schema), time_column, "hour"
        )
        self._fold = fold
        self._time_column = time_column

    def read(
        self, period: Period | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Return the current row for each key, optionally filtered by ``period`` and ``among``.

        ``among`` holds a subset of the key columns and is semi-joined before rows are merged.
        """
        df = self._table.read(self._table.partitions(period))
        if period:
            df = df.filter(period.contains(self._time_column))
        return self._current(df, among)

    def snapshot(self, period: Period) -> DataFrame:
        """Like ``read``, but never exposes a partial batch from a concurrent writer."""
        df = self._table.read(self._table.settled_files(period))
        return self._current(df.filter(period.contains(self._time_column)), None)

    def read_at(self, timestamps_df: DataFrame, among: DataFrame) -> DataFrame:
        """Like ``read``, but scans only the hours present in the single-column ``timestamps_df``."""
        partitions = self._table.partitions_of(timestamps_df.toDF(self._time_column))
        return self._current(self._table.read(partitions), among)

    def upsert(self, df: DataFrame, batch: Batch) -> None:
        """Append ``df`` to be merged on read. Replaying a batch is a no-op."""
        df = df.select(*self._table.schema.names)
        self._table.write(self._table.gathered(df) if self._time_column else df, batch)

    def compact(self, period: Period) -> None:
        """Compact each partition in ``period``, or the whole table if it has no time column."""
        self._table.finish_pending()
        for partition in self._table.partitions(period if self._time_column else None):
            if is_fragmented(files := self._table.files([partition])):
                merged_df = self._fold(self._table.read(files)).select(
                    *self._table.schema.names
                )
                self._table.write(merged_df.hint("rebalance"), replacing=files)

    def _current(self, df: DataFrame, among: DataFrame | None) -> DataFrame:
        if among is not None:
            df = df.join(among.distinct(), among.columns, "left_semi")
        return self._fold(df).select(*self._table.schema.names)


class KeyedTable(SummaryTable):
    """A last-write-wins table where later batches replace or delete the row for a key."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        time_column: str,
    ) -> None:
        storage_schema = f"{schema}, batch bigint, present boolean"
        super().__init__(
            spark,
            path,
            storage_schema,
            lambda df: latest_per_key(df, keys, ["batch", "present"]),
            time_column,
        )
        self._keys = keys

    def upsert(
        self, df: DataFrame, batch: Batch, replacing: DataFrame | None = None
    ) -> None:
        """Delete the keys in ``replacing`` and upsert ``df`` in a single batch."""
        changes_df = df.withColumn("present", lit(True))
        if replacing is not None:
            tombstones_df = replacing.select(*self._keys, lit(False).alias("present"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        super().upsert(
            changes_df.withColumn("batch", lit(batch.number).cast("long")), batch
        )

    def _current(self, df: DataFrame, among: DataFrame | None) -> DataFrame:
        return super()._current(df, among).filter("present").drop("batch", "present")
