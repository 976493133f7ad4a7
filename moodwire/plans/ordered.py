"""Order-dependent operations (lag, running total, as-of join) without a full sort per key.

A window partitioned by channel would put a huge channel into one task. Instead, rows are
range-partitioned into blocks of about equal size. Window functions run within each block, and one
summary row per block carries forward the aggregate of all preceding blocks.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    get,
    lit,
    struct,
    unix_micros,
    when,
)
from pyspark.sql.types import TimestampType

from moodwire.functions.arrays import constant_array
from moodwire.plans.costly import with_column_once
from moodwire.session import parallelism

_SAMPLES_PER_BLOCK = 30
INLINE_VERSIONS = 10_000

RunningAggregate = tuple[Callable[[str], Column], Column]


def count_at_most(bounds: Sequence[Sequence[int]], sort_key: Column) -> Column:
    """Count the sorted ``bounds`` at or below ``sort_key``, an integer array, by binary search."""
    bounds_array = constant_array(bounds, "array<bigint>")
    strides = [1 << power for power in range(len(bounds).bit_length(), -1, -1)]

    def advance(count: Column, stride: Column) -> Column:
        return when(
            get(bounds_array, count + stride - 1) <= sort_key, count + stride
        ).otherwise(count)

    return aggregate(lit(strides), lit(0), advance)


def range_block_id(df: DataFrame, order_by: Sequence[str]) -> Column:
    """Return a block id that increases with ``order_by`` and splits ``df`` into near-equal ranges.

    The order columns must be timestamps or integers. Range boundaries come from a sample whose
    size depends only on the cluster; they affect load balancing, never the result.
    """
    time_columns = {
        field.name for field in df.schema if field.dataType == TimestampType()
    }
    sort_key = array(
        *(
            unix_micros(c) if c in time_columns else col(c).cast("long")
            for c in order_by
        )
    )
    sample_size = _SAMPLES_PER_BLOCK * parallelism(df.sparkSession)
    sample = df.select(sort_key).sample(
        min(1.0, sample_size / max(df.count(), 1)), seed=0
    )
    sampled_keys = sorted(row[0] for row in sample.collect())
    return count_at_most(sampled_keys[_SAMPLES_PER_BLOCK::_SAMPLES_PER_BLOCK], sort_key)


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block: Column | None = None,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add columns that aggregate all preceding rows of the same key; null on a key's first row.

    Each keyword maps a new column name to ``(F.sum or F.max, value)``. To get the previous row,
    take the maximum of a struct that starts with the order columns. Pass ``block`` if the range
    boundaries can be sampled from a DataFrame that is cheaper to read than ``df``.
    """

    def aggregate_preceding(window: Window) -> dict[str, Column]:
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            name: agg_fn(name).over(preceding)
            for name, (agg_fn, _) in aggregates.items()
        }

    block = range_block_id(df, order_by) if block is None else block
    values = {name: value for name, (_, value) in aggregates.items()}
    blocked_df = df.withColumns({"_block": block, "_is_row": lit(True), **values})
    block_summaries = (
        blocked_df.groupBy(*keys, "_block")
        .agg(*(agg_fn(name).alias(name) for name, (agg_fn, _) in aggregates.items()))
        .withColumns(aggregate_preceding(Window.partitionBy(*keys).orderBy("_block")))
        .withColumn("_is_row", lit(False))
    )
    return (
        blocked_df.unionByName(block_summaries, allowMissingColumns=True)
        .repartitionById(parallelism(df.sparkSession), "_block")
        .withColumns(
            aggregate_preceding(
                Window.partitionBy(*keys, "_block").orderBy("_is_row", *order_by)
            )
        )
        .filter("_is_row")
        .drop("_block", "_is_row")
    )


def join_version_as_of(
    df: DataFrame, versions: DataFrame, keys: Sequence[str], block: Column | None = None
) -> DataFrame:
    """Add the latest ``version`` for the same key as of each row's timestamp.

    ``df`` must have ``timestamp`` and ``message_id``. ``versions`` must have ``valid_from`` and a
    numeric ``version``, which breaks ties.
    """
    order_by = ["timestamp", "message_id"]
    # Version rows have a null message id, so they sort before messages with the same timestamp.
    changes = versions.select(
        *keys,
        col("valid_from").alias("timestamp"),
        struct("valid_from", "version").alias("version"),
    )
    matched_df = with_preceding_aggregates(
        df.unionByName(changes, allowMissingColumns=True),
        keys,
        order_by,
        range_block_id(df, order_by) if block is None else block,
        version=(F.max, col("version")),
    )
    return matched_df.dropna(subset=["message_id"]).withColumn(
        "version", col("version.version")
    )


def join_global_version_as_of(df: DataFrame, versions: DataFrame) -> DataFrame:
    """Like ``join_version_as_of`` without keys; inlines short version lists to avoid a shuffle."""
    starts = versions.select(unix_micros("valid_from"), "version")
    version_rows = sorted(starts.limit(INLINE_VERSIONS + 1).collect())
    if len(version_rows) > INLINE_VERSIONS:
        return join_version_as_of(df, versions, keys=[])
    num_started = count_at_most(
        [[start] for start, _ in version_rows], array(unix_micros("timestamp"))
    )
    version_numbers = constant_array([version for _, version in version_rows], "bigint")
    return with_column_once(df, "version", get(version_numbers, num_started - 1))
