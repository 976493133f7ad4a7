"""Helpers for evaluating expensive per-row work, such as parsing, once and on all cores."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like ``withColumn``, but prevent later filters from re-evaluating it.

    Catalyst inlines a projected expression into every predicate that references it, which would
    parse one JSON payload several times. It does not inline through a generator.
    """
    return df.withColumn(name, explode(array(expr)))


def ensure_min_partitions(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition a scan or a micro-batch if it has too few partitions to keep the cores busy.

    Chat data compresses so well that one input split can take minutes to parse. Large inputs
    already have enough partitions and are returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if 2 * df.rdd.getNumPartitions() > num_cores
        else df.repartition(num_cores, *columns)
    )
