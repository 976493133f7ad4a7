"""The message table, which stores the scored history for dashboards and reports.

It is an external Parquet table in the Spark catalog, partitioned by the UTC ``day`` of the record
timestamp, so it is accessible from SQL and any other Parquet reader.
"""

import hashlib
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from moodwire.schemas import STORED_MESSAGE
from moodwire.sources.batches import Batch, empty_dataframe
from moodwire.sources.partitioned import (
    FILE_COLUMN,
    PartitionedTable,
    get_file_partitions,
)
from moodwire.sources.periods import Period


class SchemaConflictError(ValueError):
    """Raised when a write would change the type of an existing column."""


class MessageTable(PartitionedTable):
    """The message table at ``path``. By default, its ``name`` is derived from the path."""

    def __init__(self, spark: SparkSession, path: str, name: str | None = None) -> None:
        super().__init__(spark, path, STORED_MESSAGE, time_column="timestamp")
        self.name = (
            name
            or f"messages_{hashlib.sha256(self._root.uri().encode()).hexdigest()[:16]}"
        )
        self.is_registered = spark.catalog.tableExists(self.name)
        if self.is_registered:
            self.schema = spark.table(self.name).drop("day").schema

    def ensure(self, schema: StructType) -> None:
        """Create the table or add any missing columns, which are null for existing rows.

        Raises ``SchemaConflictError`` without altering the table if a column's type differs from
        its stored type.
        """
        if not self.is_registered:
            self._register(schema)
        stored_types = {
            field.name: field.dataType.simpleString() for field in self.schema
        }
        for field in schema:
            name = field.name
            dtype = field.dataType.simpleString()
            if stored_types.get(name, dtype) != dtype:
                raise SchemaConflictError(
                    f"{name} is stored as {stored_types[name]}, not as {dtype}"
                )
        if new_fields := [field for field in schema if field.name not in stored_types]:
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({_nullable_ddl(new_fields)})"
            )
            self.schema = self.spark.table(self.name).drop("day").schema

    def write(
        self, df: DataFrame, batch: Batch | None = None, replacing: Collection[str] = ()
    ) -> list[str]:
        self.ensure(df.schema)
        if added_files := super().write(df, batch, replacing):
            days = (name.partition("=")[2] for name in get_file_partitions(added_files))
            partition_specs = " ".join(f"PARTITION (day = '{day}')" for day in days)
            self.spark.sql(
                f"ALTER TABLE {self.name} ADD IF NOT EXISTS {partition_specs}"
            )
        self.spark.catalog.refreshTable(self.name)
        return added_files

    def upsert(self, changes: DataFrame, batch: Batch | None = None) -> None:
        """Upsert ``changes`` by ``message_id``.

        ``FILE_COLUMN`` in ``changes`` identifies the file containing the existing row, and is null
        for a new message. Only those files are rewritten, so inserts rewrite no existing data.
        """
        if file_rows := changes.select(FILE_COLUMN).distinct().collect():
            affected_files = [file for (file,) in file_rows if file]
            unchanged = self.read(affected_files).join(
                changes, "message_id", "left_anti"
            )
            merged = unchanged.unionByName(
                changes.drop(FILE_COLUMN), allowMissingColumns=True
            )
            self.write(merged, batch, replacing=affected_files)

    def read_as_stored(self, period: Period | None = None) -> DataFrame:
        """Read a period's day partitions using the merged schema of their files."""
        day_partitions = self.partitions(period)
        # Expired partitions leave empty folders behind, from which no schema can be inferred.
        if any(self.files([partition]) for partition in reversed(day_partitions)):
            paths = [f"{self._root}/{partition}" for partition in day_partitions]
            return self.spark.read.parquet(*paths, mergeSchema=True)
        return empty_dataframe(self.spark, self.schema)

    def _register(self, schema: StructType) -> None:
        """Register the table in the catalog, using the schema of its existing files if any."""
        self._root.make_folder()
        self.finish_pending()
        columns_ddl = _nullable_ddl(
            self.read_as_stored().schema if self.partitions() else schema
        )
        location = self._root.uri().replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({columns_ddl}, day DATE) "
            f"USING parquet PARTITIONED BY (day) LOCATION '{location}'"
        )
        if self.partitions():
            self.spark.catalog.recoverPartitions(self.name)
        self.is_registered, self.schema = (
            True,
            self.spark.table(self.name).drop("day").schema,
        )


def _nullable_ddl(fields: Collection[StructField]) -> str:
    return StructType(
        [StructField(field.name, field.dataType) for field in fields]
    ).toDDL()


def ensure_message_table(
    spark: SparkSession,
    path: str,
    schema: StructType = STORED_MESSAGE,
    name: str | None = None,
) -> MessageTable:
    """Open the message table for writing, creating it or adding columns as needed."""
    table = MessageTable(spark, path, name)
    table.finish_pending()
    table.ensure(schema)
    return table


def read_messages(
    spark: SparkSession, path: str, period: Period | None = None
) -> DataFrame:
    """Read messages from a message table or plain Parquet files, optionally filtered by period."""
    table = MessageTable(spark, path)
    if table.is_registered:
        messages = table.read(table.partitions(period))
    elif table.partitions():
        stored = table.read_as_stored(period)
        messages = empty_dataframe(spark, STORED_MESSAGE).unionByName(
            stored, allowMissingColumns=True
        )
    else:
        messages = spark.read.schema(STORED_MESSAGE).parquet(path)
    return messages.filter(period.contains("timestamp")) if period else messages


def load_messages(
    messages: DataFrame, path: str, name: str | None = None
) -> MessageTable:
    """Append only messages not already in the table at ``path``, so the load is idempotent."""
    table = ensure_message_table(messages.sparkSession, path, messages.schema, name)
    if table.partitions():
        existing = table.read(table.partitions_of(messages))
        messages = messages.join(existing, "message_id", "left_anti")
    table.write(messages)
    return table
