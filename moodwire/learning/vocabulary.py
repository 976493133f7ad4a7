"""Learn a chat-specific lexicon for the offline scorer."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, col, isnull, lit

from moodwire.analytics.mood import word_statistics
from moodwire.functions.scores import valid_emotion, valid_sentiment


def learn_lexicon(
    history: DataFrame, base_lexicon: DataFrame, min_messages: int = 5
) -> DataFrame:
    """Return words with a majority emotion, flagged ``is_new`` if missing from ``base_lexicon``.

    The result has the ``word``, ``score`` and ``emotion`` columns ``score_with_lexicon`` expects.
    """
    return (
        word_statistics(history.filter(valid_sentiment() & valid_emotion()))
        .withColumn("leading", array_max("by_emotion"))
        .filter(col("holders") >= min_messages)
        .filter(2 * col("leading.messages") > col("holders"))
        .join(base_lexicon.select("word", lit(True).alias("known")), "word", "left")
        .select(
            "word",
            "score",
            "leading.emotion",
            col("holders").alias("messages"),
            isnull("known").alias("is_new"),
        )
    )
