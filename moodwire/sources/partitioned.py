"""Plain Parquet tables partitioned by day or hour, with atomic batch commits.

Any Parquet reader can read these tables. A batch is written to a hidden staging directory and
committed by a single rename into ``_pending``. Its files are then moved into their partitions; if
the job stops in between, the next writer completes the moves. Appends can run concurrently. Writes
that replace files must run serially, and any in-flight scan of those files must be restarted.
"""

import json
from collections.abc import Callable, Collection
from typing import Literal

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    lpad,
    pmod,
    substring_index,
)
from pyspark.sql.types import StructType

from moodwire.functions.clock import DAY, HOUR, slot, utc_day
from moodwire.session import scoped_settings
from moodwire.sources.batches import Batch, empty_dataframe
from moodwire.sources.files import SharedPath
from moodwire.sources.periods import Period

FILE_COLUMN = "stored_in"

_RECEIPT_FILE = "receipt.json"
_GRAINS = {"day": (DAY, "day=%Y-%m-%d"), "hour": (HOUR, "hour=%Y-%m-%dT%H")}
# File-open overhead dominates small writes, so a small batch spanning many hours needs many tasks.
_PARALLELISM_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k"
}


class WriteConflictError(RuntimeError):
    """Another writer has already replaced a file that this write would replace."""


class PartitionedTable:
    """A table partitioned by the UTC ``grain`` of ``time_column``, or a single partition if unset.

    Partition names look like ``day=2024-03-01`` or ``hour=2024-03-01T05``. Files are identified by
    their path relative to the table root.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        time_column: str | None = None,
        grain: Literal["day", "hour"] = "day",
    ) -> None:
        self.spark, self.schema = spark, schema
        self._root = SharedPath(spark, path)
        self._time_column = time_column
        self._grain = grain

    def partitions(self, period: Period | None = None) -> list[str]:
        """List existing partitions chronologically, optionally only those overlapping ``period``.

        For short periods, partitions are looked up by name, so the cost does not grow with the table.
        """
        if period and period.is_within(DAY):
            width, pattern = _GRAINS[self._grain]
            names = [start.strftime(pattern) for start in period.slot_starts(width)]
            return [name for name in names if (self._root / name).exists()]
        names = self._root.children(f"{self._grain}=")
        return [
            name
            for name in names
            if not period or period.overlaps(_parse_partition_value(name))
        ]

    def partitions_of(self, df: DataFrame) -> list[str]:
        """List the existing partitions that the rows of ``df`` map to."""
        values = df.select(self._label()).distinct().collect()
        return sorted(
            {f"{self._grain}={value}" for (value,) in values} & set(self.partitions())
        )

    def files(self, partitions: Collection[str]) -> list[str]:
        """List the data files in the given partitions."""
        return _list_data_files(self._root, partitions)

    def settled_files(self, period: Period) -> list[str]:
        """List a consistent snapshot of the files in ``period``, with no partially visible batch."""
        files = set(self.files(self.partitions(period)))
        while True:
            manifests = list(
                map(self._receipt, (self._root / "_pending").children("batch-"))
            )
            previous_files = files
            files = set(self.files(self.partitions(period)))
            # If both listings match, any partially moved batch was pending when manifests were read.
            if files == previous_files:
                break
        for manifest in manifests:
            added = {
                file
                for file in manifest["added"]
                if period.overlaps(_parse_partition_value(file))
            }
            files -= set(manifest["replaced"]) if added <= previous_files else added
        return sorted(files)

    def size(self, partition: str) -> int:
        """Return the size of a partition in bytes."""
        return (self._root / partition).size()

    def has_batch(self, batch: Batch | str) -> bool:
        """Return whether a batch has been committed."""
        return self._files_of(batch) is not None

    def read(
        self, subpaths: Collection[str] | None = None, located: bool = False
    ) -> DataFrame:
        """Read the table, or the given partitions or files. ``located`` adds ``FILE_COLUMN``."""
        paths = [
            f"{self._root}/{subpath}"
            for subpath in (self.partitions() if subpaths is None else subpaths)
        ]
        if paths:
            df = self.spark.read.schema(self.schema).parquet(*paths)
            source_file = substring_index(col("_metadata.file_path"), "/", -2)
        else:
            df = empty_dataframe(self.spark, self.schema)
            source_file = lit("")
        return df.withColumn(FILE_COLUMN, source_file) if located else df

    def read_batch(self, batch: Batch) -> DataFrame:
        """Read the rows written by a batch, even if its files have since been replaced."""
        files = self._files_of(batch)
        return self.read(
            [f if (self._root / f).exists() else f"_replaced/{f}" for f in files]
        )

    def write(
        self, df: DataFrame, batch: Batch | None = None, replacing: Collection[str] = ()
    ) -> list[str]:
        """Write ``df``, superseding the files in ``replacing``, and return the new files.

        Replaying a committed batch is a no-op.
        """
        return self._commit(df, batch or Batch.one_off(), lambda _: replacing)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        self._commit(df, Batch.one_off(), self.files)

    def gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance by partition value to avoid small files. Spark splits oversized partitions."""
        return (
            df.withColumn("_label", self._label())
            .hint("rebalance", "_label")
            .drop("_label")
        )

    def finish_pending(self) -> None:
        """Move committed files into their partitions, and superseded files to ``_replaced``."""
        for batch_name in (self._root / "_pending").children("batch-"):
            pending_dir = self._root / f"_pending/{batch_name}"
            manifest = self._receipt(batch_name)
            for partition in pending_dir.children(f"{self._grain}="):
                if not (pending_dir / partition).move_to(self._root / partition):
                    _move_all(
                        _list_data_files(pending_dir, [partition]),
                        pending_dir,
                        self._root,
                    )
            _move_all(manifest["replaced"], self._root, self._root / "_replaced")
            _move_all([batch_name], self._root / "_pending", self._root / "_batches")

    def _receipt(self, batch_name: str) -> dict[str, list[str]]:
        """Read a batch's commit manifest, which its writer may concurrently move to ``_batches``."""
        try:
            return json.loads(
                (self._root / f"_pending/{batch_name}/{_RECEIPT_FILE}").read_text()
            )
        except Py4JJavaError:
            return json.loads(
                (self._root / f"_batches/{batch_name}/{_RECEIPT_FILE}").read_text()
            )

    def _files_of(self, batch: Batch | str) -> list[str] | None:
        """Return the files added by a batch, or None if it has not been committed."""
        self.finish_pending()
        manifest_path = self._root / f"_batches/{batch}/{_RECEIPT_FILE}"
        return (
            json.loads(manifest_path.read_text())["added"]
            if manifest_path.exists()
            else None
        )

    def _commit(
        self,
        df: DataFrame,
        batch: Batch,
        get_replaced_files: Callable[[list[str]], Collection[str]],
    ) -> list[str]:
        if (added := self._files_of(batch)) is not None:
            return added
        with (self._root / "_pending").staged(str(batch)) as staging_dir:
            output_df = df.withColumn(self._grain, self._label())
            with scoped_settings(
                df.sparkSession, _PARALLELISM_SETTINGS if self._grain == "hour" else {}
            ):
                output_df.write.partitionBy(self._grain).parquet(str(staging_dir))
            partitions = staging_dir.children(f"{self._grain}=")
            added, replaced = _list_data_files(staging_dir, partitions), list(
                get_replaced_files(partitions)
            )
            if not all((self._root / file).exists() for file in replaced):
                raise WriteConflictError(
                    f"{self._root} has changed since it was read; run again"
                )
            (staging_dir / _RECEIPT_FILE).write_text(
                json.dumps({"added": added, "replaced": replaced})
            )
        self.finish_pending()
        return added

    def _label(self) -> Column:
        if not self._time_column:
            return lit("all")
        partition_value = utc_day(self._time_column).cast("string")
        if self._grain == "hour":
            hour = pmod(slot(self._time_column, HOUR), lit(24)).cast("string")
            partition_value = concat(partition_value, lit("T"), lpad(hour, 2, "0"))
        return coalesce(partition_value, lit("none"))


def get_file_partitions(files: Collection[str]) -> list[str]:
    """Return the distinct partitions containing the given files."""
    return sorted({file.partition("/")[0] for file in files})


def is_fragmented(files: Collection[str]) -> bool:
    """Return whether the files come from multiple writes, based on the Spark job id in each name."""
    return len({file.rpartition("/")[2].split("-")[2] for file in files}) > 1


def _parse_partition_value(subpath: str) -> str:
    return subpath.partition("/")[0].partition("=")[2]


def _list_data_files(root: SharedPath, partitions: Collection[str]) -> list[str]:
    return [
        f"{partition}/{name}"
        for partition in partitions
        for name in (root / partition).children("part-")
    ]


def _move_all(
    subpaths: Collection[str], source: SharedPath, target: SharedPath
) -> None:
    """Move relative paths from ``source`` to ``target``, skipping any that were already moved."""
    for parent_dir in {subpath.rpartition("/")[0] for subpath in subpaths}:
        (target / parent_dir).make_folder()
    for subpath in subpaths:
        if (
            not (source / subpath).move_to(target / subpath)
            and not (target / subpath).exists()
        ):
            raise OSError(f"cannot move {subpath} from {source} to {target}")
