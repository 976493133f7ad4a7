"""Helpers for text columns and for avoiding name collisions between input and internal columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8


def text_bytes(text: Column | str = "text") -> Column:
    """Return the raw bytes of a text column, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def to_valid_utf8(text: Column | str = "text") -> Column:
    """Replace invalid UTF-8 with U+FFFD so Python can decode the text, treating null as empty."""
    return make_valid_utf8(coalesce(text, lit("")))


class PassthroughColumns:
    """Preserves a DataFrame's columns through an operator, regardless of their names.

    ``rows`` holds them under positional aliases to avoid collisions with internal columns. They
    remain separate columns, so Spark can still prune those the caller does not use.
    """

    def __init__(self, df: DataFrame) -> None:
        self._names = {
            f"_carried{index}": name for index, name in enumerate(df.columns)
        }
        self.rows = df.toDF(*self._names)

    def __getitem__(self, col_name: str) -> Column:
        """Look up a column of ``rows`` by its original name, ignoring case."""
        for alias, name in self._names.items():
            if name.lower() == col_name.lower():
                return col(alias)
        raise ValueError(f"the input needs a column {col_name!r}")

    def restore(self, df: DataFrame, *output_cols: str) -> DataFrame:
        """Restore the input columns and add ``output_cols``, replacing any of the same name."""
        input_cols = [
            col(name.lower()) if name.lower() in output_cols else col(alias).alias(name)
            for alias, name in self._names.items()
        ]
        input_names = {name.lower() for name in self._names.values()}
        return df.select(
            *input_cols, *(name for name in output_cols if name not in input_names)
        )
