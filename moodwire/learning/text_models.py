"""Bag-of-words surrogates for the hosted model, trained on its stored labels."""

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_position,
    col,
    element_at,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    transform,
    when,
)

from moodwire.functions.scores import valid_emotion, valid_sentiment
from moodwire.functions.text import is_blank, words
from moodwire.plans.costly import with_column_once
from moodwire.schemas import EMOTIONS, NEUTRAL
from moodwire.sources.releases import latest_release, new_release

_NUM_HASH_FEATURES = 1 << 18
_PRIOR_ROWS = 2


def _with_hashed_words(messages: DataFrame) -> DataFrame:
    """Add each message's distinct hashed ``words``, bounding the vocabulary without dropping any."""

    def hash_word(word: Column) -> Column:
        return pmod(F.hash(word), lit(_NUM_HASH_FEATURES)).cast("string")

    return messages.withColumn(
        "words", array_distinct(transform(words("content"), hash_word))
    )


def _fit(examples: DataFrame, estimator: Estimator, prior_labels: int) -> PipelineModel:
    """Fit a bag-of-words pipeline on the ``content`` and ``label`` columns.

    Each label in ``range(prior_labels)`` gets two synthetic rows with a token that cannot occur in
    real text. This add-one style prior allows training with missing labels or an empty history.
    """
    prior = examples.sparkSession.range(prior_labels * _PRIOR_ROWS, numPartitions=1)
    prior = prior.select(array(lit("")), col("id") % prior_labels)
    # The vocabulary is large enough for every hash. Unseen hashes get no feature, since smoothing
    # over them would dominate the counts of rare labels.
    vectorizer = CountVectorizer(
        inputCol="words", outputCol="features", vocabSize=_NUM_HASH_FEATURES + 1
    )
    train_df = (
        _with_hashed_words(examples)
        .select("words", col("label").cast("double"))
        .union(prior)
    )
    return Pipeline(stages=[vectorizer, estimator]).fit(train_df)


def emotion_examples(history: DataFrame) -> DataFrame:
    """Return rows with non-null content and a valid emotion, for training or evaluation."""
    return history.filter(isnotnull("content") & valid_emotion())


def train_emotion_classifier(history: DataFrame) -> PipelineModel:
    """Train a Naive Bayes emotion classifier, which needs only a single pass."""
    label = array_position(lit(list(EMOTIONS)), col("emotion")) - 1
    examples = emotion_examples(history).withColumn("label", label)
    return _fit(examples, NaiveBayes(smoothing=0.5), prior_labels=len(EMOTIONS))


def predict_emotion(model: PipelineModel, messages: DataFrame) -> DataFrame:
    """Add the ``predicted`` emotion and ``confidence``. Blank text is neutral with confidence 1."""
    scored = model.transform(_with_hashed_words(messages))
    confidence = array_max("chances")
    blank = is_blank("content")
    position = array_position("chances", confidence).cast("int")
    predicted = element_at(lit(list(EMOTIONS)), position)
    return with_column_once(
        scored, "chances", vector_to_array(col("probability"))
    ).select(
        *messages.columns,
        when(blank, NEUTRAL).otherwise(predicted).alias("predicted"),
        when(blank, 1.0).otherwise(confidence).alias("confidence"),
    )


def sentiment_examples(history: DataFrame) -> DataFrame:
    """Return rows with non-null content and a valid sentiment, for training or evaluation."""
    return history.filter(isnotnull("content") & valid_sentiment())


def train_sentiment_regressor(history: DataFrame) -> PipelineModel:
    """Train a ridge regressor. Words are nearly uncorrelated, so a few L-BFGS iterations suffice."""
    examples = sentiment_examples(history).withColumn("label", col("sentiment"))
    estimator = LinearRegression(solver="l-bfgs", regParam=0.15, maxIter=8)
    return _fit(examples, estimator, prior_labels=1)


def predict_sentiment(model: PipelineModel, messages: DataFrame) -> DataFrame:
    """Add the ``predicted`` sentiment, clipped to [-1, 1]. Blank text scores 0."""
    clipped = least(greatest("prediction", lit(-1.0)), lit(1.0))
    predicted = when(is_blank("content"), 0.0).otherwise(clipped).alias("predicted")
    return model.transform(_with_hashed_words(messages)).select(
        *messages.columns, predicted
    )


def save_model(model: PipelineModel, root: str) -> str:
    """Save the model as a new release under ``root`` and return the release path."""
    spark = SparkSession.active()
    with new_release(spark, root) as staging_path:
        model.save(staging_path)
    return latest_release(spark, root)


def load_model(path: str) -> PipelineModel:
    """Load a model from a release directory."""
    return PipelineModel.load(path)
