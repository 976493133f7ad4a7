"""Per-group row selection and proportions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, min_by, struct, when


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` per key. Each task shuffles one row per key."""
    value_columns = [column for column in df.columns if column not in keys]
    latest_row = max_by(struct(*value_columns), struct(*order_by)).alias("_winner")
    return df.groupBy(*keys).agg(latest_row).select(*keys, "_winner.*")


def top_k(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows per key, numbered from 1 in ``place``.

    Spark also applies a limit on ``row_number`` before the shuffle, so each task shuffles at most
    ``k`` rows per key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= k)


def share_of_group(count_col: str, keys: Sequence[str]) -> Column:
    """Return each row's fraction of its group's total. Expects one row per label in each group."""
    return col(count_col) / F.sum(count_col).over(Window.partitionBy(*keys))


def most_frequent_label(label_col: str, count_col: str) -> Column:
    """Aggregate per-label counts to the most frequent non-null label; ties go to the smallest."""
    return min_by(
        label_col, when(col(label_col).isNotNull(), struct(-col(count_col), label_col))
    )
