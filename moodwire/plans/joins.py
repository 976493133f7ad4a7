"""Many-to-one joins whose "many" side has hot keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    octet_length,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from moodwire.session import parallelism

BROADCAST_BYTES = 64 << 20
_ROW_OVERHEAD_BYTES = 32


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Hint a broadcast join if the table measures at most ``BROADCAST_BYTES``, else sort-merge.

    Spark's own estimate uses file size, and repeated names compress to almost nothing in Parquet.
    """
    row_bytes = octet_length(to_json(struct("*"))) + _ROW_OVERHEAD_BYTES
    total_bytes = table.agg(F.sum(row_bytes)).first()[0] or 0
    return broadcast(table) if total_bytes <= BROADCAST_BYTES else table.hint("merge")


def with_salt(df: DataFrame, spread_by: str) -> DataFrame:
    """Add ``_salt`` by hashing ``spread_by``, so salts are deterministic across task retries."""
    num_salts = lit(parallelism(df.sparkSession))
    return df.withColumn("_salt", pmod(xxhash64(spread_by), num_salts))


def salted_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to ``table``, salting the join keys to spread hot keys across the cluster.

    Each ``table`` row is replicated only for the salts that its key occurs with, so cold keys cost
    nothing extra. AQE skew handling is no substitute: it skips a join when one side is aggregated
    on the join key.
    """
    salted_df = with_salt(df, spread_by)
    replicated_df = salted_df.select(*keys, "_salt").distinct().join(table, list(keys))
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def filter_to_id_range(
    table: DataFrame, df: DataFrame, column: str = "message_id"
) -> DataFrame:
    """Filter a stored table to the range of ids in ``df``.

    Ids increase as messages arrive, so file statistics let the scan skip most of the table.
    """
    min_id, max_id = df.agg(F.min(column), F.max(column)).first()
    return table.filter(col(column).between(min_id, max_id))
