"""Evaluation of other scorers against the hosted model's stored labels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    count,
    count_if,
    explode,
    try_divide,
    when,
)

from moodwire.functions.scores import valid_emotion, valid_sentiment
from moodwire.operators.lexicon import score_with_lexicon
from moodwire.operators.replies import get_latest_valid_scores
from moodwire.plans.groups import share_of_group

_STORED_COLUMN_ALIASES = {"sentiment": "stored_sentiment", "emotion": "stored_emotion"}


def _gap() -> Column:
    return F.abs(col("sentiment").cast("double") - col("stored_sentiment"))


def agreement(history: DataFrame, packed_scores: DataFrame) -> DataFrame:
    """Build a confusion matrix of stored vs. new labels with the mean absolute score difference."""
    return (
        history.withColumnsRenamed(_STORED_COLUMN_ALIASES)
        .join(get_latest_valid_scores(packed_scores), "message_id")
        .groupBy("stored_emotion", col("emotion").alias("new_emotion"))
        .agg(count("*").alias("messages"), avg(_gap()).alias("mean_abs_gap"))
        .withColumn("share", share_of_group("messages", ["stored_emotion"]))
        .select("stored_emotion", "new_emotion", "messages", "share", "mean_abs_gap")
    )


def lexicon_accuracy(history: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Compute the counts needed for lexicon coverage, recall and precision per stored emotion."""
    labelled_df = history.filter(
        valid_sentiment() & valid_emotion()
    ).withColumnsRenamed(_STORED_COLUMN_ALIASES)
    confusion_df = (
        score_with_lexicon(labelled_df, lexicon, sentiment_type="double")
        .groupBy("stored_emotion", col("emotion").alias("offline_emotion"))
        .agg(
            count("*").alias("messages"),
            count_if(col("matches") > 0).alias("covered"),
            F.sum(_gap()).alias("error"),
        )
    )
    # Each confusion matrix cell contributes to both its actual (stored) and predicted label.
    labels = explode(array_distinct(array("stored_emotion", "offline_emotion")))
    is_actual = col("emotion") == col("stored_emotion")
    is_predicted = col("emotion") == col("offline_emotion")

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(when(condition, col(column)).otherwise(0))

    return (
        confusion_df.withColumn("emotion", labels)
        .groupBy("emotion")
        .agg(
            sum_if("messages", is_actual).alias("messages"),
            sum_if("covered", is_actual).alias("covered"),
            sum_if("messages", is_actual & is_predicted).alias("hits"),
            sum_if("messages", is_predicted).alias("predicted"),
            try_divide(sum_if("error", is_actual), sum_if("messages", is_actual)).alias(
                "mean_abs_error"
            ),
        )
        .filter("messages > 0")
    )
