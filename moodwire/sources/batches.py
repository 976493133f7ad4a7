"""Exactly-once appends of micro-batches to a folder."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from moodwire.sources.files import SharedPath


@dataclass(frozen=True)
class Batch:
    """Identifies a micro-batch of a stream. A batch replayed after a restart keeps its ID."""

    writer: str
    number: int

    @classmethod
    def one_off(cls) -> "Batch":
        """Create a unique batch ID for the output of a non-streaming job."""
        return cls(str(uuid.uuid4()), 0)

    def __str__(self) -> str:
        return f"batch-{self.writer}-{self.number:010d}"


def write_batch(
    df: DataFrame, folder: str, batch: Batch, format: str = "parquet"
) -> DataFrame:
    """Write the batch to its subfolder unless already committed, and return the stored rows."""
    root = SharedPath(df.sparkSession, folder)
    batch_path = root / str(batch)
    if not batch_path.exists():
        with root.staged(str(batch)) as staging_path:
            df.write.save(str(staging_path), format=format)
    return df.sparkSession.read.load(str(batch_path), format=format, schema=df.schema)


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    return spark.createDataFrame([], schema).limit(0)


def read_batches(
    spark: SparkSession, folder: str, schema: StructType | str, format: str = "parquet"
) -> DataFrame:
    """Read all committed batches in a folder, or return an empty DataFrame if there are none."""
    if not SharedPath(spark, folder).exists():
        return empty_dataframe(spark, schema)
    return spark.read.load(
        folder, format=format, schema=schema, recursiveFileLookup=True
    )


def read_previous_batch(
    spark: SparkSession, folder: str, batch: Batch, schema: StructType | str
) -> DataFrame:
    """Read the previous batch's output, or return an empty DataFrame if it wrote nothing."""
    return read_batches(
        spark, f"{folder}/{Batch(batch.writer, batch.number - 1)}", schema
    )
