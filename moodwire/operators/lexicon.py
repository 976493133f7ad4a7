"""Lexicon-based message scoring, with no per-message inference cost."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, lit, size, struct

from moodwire.functions.arrays import array_sum, array_mode
from moodwire.functions.text import words
from moodwire.plans.lookup import Lookup
from moodwire.schemas import NEUTRAL


class LexiconScorer:
    """Score messages using a ``(word, score, emotion)`` lookup table reused across DataFrames."""

    def __init__(self, lexicon: DataFrame, sentiment_type: str = "float") -> None:
        self._sentiment_type = sentiment_type
        self._words = Lookup(lexicon, "word", struct("score", "emotion"))

    def __call__(self, messages: DataFrame) -> DataFrame:
        """Add the number of ``matches``, their mean ``sentiment`` and most frequent ``emotion``.

        Every occurrence of a word counts. Messages with no matches score 0 and are neutral.
        """
        sentiment = array_sum(col("_hits.score")) / greatest(size("_hits"), lit(1))
        score_columns = {
            "matches": size("_hits"),
            "sentiment": sentiment.cast(self._sentiment_type),
            "emotion": coalesce(array_mode(col("_hits.emotion")), lit(NEUTRAL)),
        }
        matched = self._words.attach(messages, words("content"), "_hits")
        return matched.withColumns(score_columns).drop("_hits")


def score_with_lexicon(
    messages: DataFrame, lexicon: DataFrame, sentiment_type: str = "float"
) -> DataFrame:
    """Score each message's ``content`` by looking up its words in the lexicon."""
    return LexiconScorer(lexicon, sentiment_type)(messages)
