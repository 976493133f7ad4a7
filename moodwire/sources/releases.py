"""Versioned full-refresh outputs: each run adds a numbered directory, and the highest is current.

Earlier releases are retained, so active readers are unaffected and a bad release can be compared
with the previous one.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract

from moodwire.sources.batches import empty_dataframe
from moodwire.sources.files import SharedPath

_PREFIX = "release-"


@contextmanager
def new_release(spark: SparkSession, root: str) -> Iterator[str]:
    """Yield a staging path whose contents are published as the latest release when the block ends."""
    root_dir = SharedPath(spark, root)
    latest_version = max(
        (int(name.removeprefix(_PREFIX)) for name in root_dir.children(_PREFIX)),
        default=0,
    )
    with root_dir.staged(f"{_PREFIX}{latest_version + 1:08d}") as staging_dir:
        yield str(staging_dir)


def has_releases(spark: SparkSession, root: str) -> bool:
    """Return whether any release exists under ``root``."""
    return bool(SharedPath(spark, root).children(_PREFIX))


def latest_release(spark: SparkSession, root: str) -> str:
    """Return the path of the latest complete release."""
    names = SharedPath(spark, root).children(_PREFIX)
    if not names:
        raise FileNotFoundError(f"nothing has been released in {root}")
    return f"{root}/{names[-1]}"


def release(
    df: DataFrame, root: str, format: str = "parquet", partition_by: str | None = None
) -> DataFrame:
    """Publish ``df`` as the latest release and read it back from storage."""
    spark = df.sparkSession
    with new_release(spark, root) as staging_dir:
        df.write.save(staging_dir, format=format, partitionBy=partition_by)
    return spark.read.load(latest_release(spark, root), format=format, schema=df.schema)


def read_release(spark: SparkSession, root: str) -> DataFrame:
    """Read the latest Parquet release."""
    return spark.read.parquet(latest_release(spark, root))


def read_all_releases(
    spark: SparkSession, root: str, subdir: str, schema: str
) -> DataFrame:
    """Read the Parquet ``subdir`` of every complete release, adding a ``release`` number column."""
    paths = [
        f"{root}/{name}/{subdir}" for name in SharedPath(spark, root).children(_PREFIX)
    ]
    if not paths:
        return empty_dataframe(spark, f"{schema}, release bigint")
    version = regexp_extract(
        "_metadata.file_path", rf"/{_PREFIX}(\d+)/{subdir}/[^/]+\z", 1
    )
    return (
        spark.read.schema(schema)
        .parquet(*paths)
        .withColumn("release", version.cast("long"))
    )
