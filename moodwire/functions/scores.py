"""Parsing, validation and aggregation of sentiment scores and emotion labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_divide, when

from moodwire.functions.text import is_blank
from moodwire.schemas import EMOTIONS, NEUTRAL

MOOD_TOTALS = ("messages", "scored", "sentiment_sum")

_DECIMAL = r"\A *[+-]?(\d++\.?\d*|\.\d+)([eE][+-]?\d+)? *\z"


def decimal_number(text: Column) -> Column:
    """Parse a decimal string as a double. Unlike a plain cast, reject ``NaN``, ``1f`` and hex."""
    return when(text.rlike(_DECIMAL), text.try_cast("double"))


def valid_sentiment(column: str = "sentiment") -> Column:
    """Check whether the score is between -1 and 1, inclusive."""
    return col(column).between(-1, 1)


def valid_emotion(column: str = "emotion") -> Column:
    """Check whether the value exactly matches one of the seven emotion labels."""
    return col(column).isin(*EMOTIONS)


def neutral_scores_if_blank() -> dict[str, Column]:
    """Return ``sentiment`` and ``emotion``, set to 0 and neutral where ``content`` is blank."""
    blank = is_blank("content")
    return {
        "sentiment": when(blank, lit(0).cast("float")).otherwise(col("sentiment")),
        "emotion": when(blank, NEUTRAL).otherwise(col("emotion")),
    }


def mood_totals() -> list[Column]:
    """Return the additive ``MOOD_TOTALS`` aggregates, which, unlike a mean, can be rolled up."""
    return [
        count("*").alias("messages"),
        count("sentiment").alias("scored"),
        F.sum("sentiment").alias("sentiment_sum"),
    ]


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column's name."""
    return [F.sum(column).alias(column) for column in columns]


def mean_sentiment(
    sum_column: str = "sentiment_sum", count_column: str = "scored"
) -> Column:
    """Compute mean sentiment from a sum and a count; return null if nothing was scored."""
    return try_divide(sum_column, count_column)
