"""Helpers for running Python in Spark tasks on size-limited Arrow batches."""

import pickle
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

Batches = Iterable[pa.RecordBatch]

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "4m"


class _PickleByValue:
    """Unpickles as the wrapped object. Needed because broadcasts pickle classes by reference."""

    def __init__(self, model: object) -> None:
        self._pickled = cloudpickle.dumps(model)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size. Each worker reuses its copy and caches across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def _limit_batch_size(spark: SparkSession) -> None:
    """Set a small Arrow batch size unless the session already configures one.

    Tokens, shingles and n-grams use many times more memory than their source text.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterator[pa.RecordBatch]],
    schema: pa.Schema,
) -> DataFrame:
    """Stream each partition's Arrow batches through ``func``."""
    _limit_batch_size(df.sparkSession)
    return df.mapInArrow(func, from_arrow_schema(schema))


def map_arrays(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: pa.DataType,
    column: Column | str,
) -> Column:
    """Apply ``func`` to each batch as an Arrow UDF. Only ``column`` is sent to Python."""
    _limit_batch_size(spark)
    return arrow_udf(func, from_arrow_type(return_type))(column)


def map_values(
    spark: SparkSession, func: Callable, return_type: pa.DataType, column: Column | str
) -> Column:
    """Apply a scalar function to each value of ``column`` using ``map_arrays``."""

    def apply_to_batch(batch: pa.Array) -> pa.Array:
        return pa.array([func(value) for value in batch.to_pylist()], return_type)

    return map_arrays(spark, apply_to_batch, return_type, column)


def iter_rows(batches: Batches) -> Iterator[dict]:
    """Yield a partition's rows as dicts, converting one batch at a time."""
    for batch in batches:
        yield from batch.to_pylist()
