"""Materializing DataFrames for reuse, in the shared work folder or in the cache."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from moodwire.sources.files import SharedPath

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_created_work_folders: list[str] = []


def work_folder(spark: SparkSession, label: str) -> str:
    """An unused path in the folder that the cluster names in ``spark.checkpoint.dir``.

    Only a session in local mode, where all tasks share one disk, may leave the setting out.
    """
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        root = _local_root()
    folder = f"{root.rstrip('/')}/moodwire-{label}-{uuid.uuid4().hex}"
    _created_work_folders.append(folder)
    return folder


@cache
def _local_root() -> str:
    root = tempfile.mkdtemp(prefix="moodwire-")
    atexit.register(shutil.rmtree, root, ignore_errors=True)
    return f"file:{root}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write rows to the work folder and read them back.

    The result survives executor loss, is computed only once, and gives Spark a measured size to
    use when choosing a join strategy.
    """
    path = work_folder(rows.sparkSession, "stage")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_and_measure(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and compute the named aggregates in the same pass."""
    observation = Observation()
    metrics = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return materialize(rows.observe(observation, *metrics)), observation.get


def remove_work_folders(spark: SparkSession) -> None:
    """Delete the work folders created by this process, invalidating DataFrames that read them."""
    while _created_work_folders:
        SharedPath(spark, _created_work_folders.pop()).remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` until the context exits. Lost partitions are recomputed from the lineage."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
