"""Recover the write order of a sorted table, which a Spark scan does not preserve."""

import re
from itertools import accumulate

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from moodwire.llm.columns import PassthroughColumns
from moodwire.plans.joins import broadcast_if_small
from moodwire.plans.lineage import materialize

_FILE_OFFSET_SCHEMA = pa.schema({"file": pa.string(), "start": pa.int64()})


def with_stored_position(df: DataFrame) -> DataFrame:
    """Add or replace ``position``, a gapless zero-based row index in file order.

    It is derived from each row's file and index within that file, so it is stable across scan
    splits and reruns. A DataFrame that is not a Parquet scan is first materialized in partition
    order. Duplicate rows get distinct positions, and empty input gives empty output. One count
    per file is collected, which is smaller than the file listing Spark already holds.
    """
    passthrough = PassthroughColumns(df)
    try:
        indexed = _with_file_row_index(df, passthrough)
    except AnalysisException:
        indexed = _with_file_row_index(materialize(passthrough.rows), passthrough)
    row_counts = dict(indexed.groupBy("file").count().collect())
    files = sorted(row_counts, key=_natural_sort_key)
    *starts, _ = accumulate(map(row_counts.get, files), initial=0)
    file_offsets = df.sparkSession.createDataFrame(
        pa.table([files, starts], schema=_FILE_OFFSET_SCHEMA)
    )
    joined = indexed.join(broadcast_if_small(file_offsets), "file")
    return passthrough.restore(
        joined.withColumn("position", col("start") + col("row")), "position"
    )


def _with_file_row_index(scan: DataFrame, passthrough: PassthroughColumns) -> DataFrame:
    """Return the passthrough columns plus each row's ``file`` path and ``row`` index in it."""
    metadata = scan.metadataColumn("_metadata")
    indexed = scan.select("*", metadata["file_path"], metadata["row_index"])
    return indexed.toDF(*passthrough.rows.columns, "file", "row")


def _natural_sort_key(name: str) -> list[str | int]:
    """Return a natural sort key, so that ``part-100000`` sorts after ``part-99999``."""
    return [
        int(part) if part.isdecimal() else part for part in re.split(r"(\d+)", name)
    ]
