"""Prediction of which chatters will return to a channel."""

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    count_if,
    exp,
    lit,
    log1p,
    when,
)

from moodwire.functions.clock import DAY, HOUR, floor_div, micros, micros_between
from moodwire.functions.scores import valid_sentiment
from moodwire.plans.lineage import cached
from moodwire.schemas import CHATTER_KEY

_RECENT_DAYS = 3


def _chatter_features_as_of(
    history: DataFrame, cutoff: datetime, horizon: timedelta
) -> DataFrame:
    """Build each chatter's ``features`` from rows before ``cutoff``, plus a ``returned`` label."""
    timestamp = col("timestamp")
    is_before_cutoff = timestamp < cutoff
    age = when(is_before_cutoff, micros_between(timestamp, lit(cutoff)))
    is_recent = age < micros(_RECENT_DAYS * DAY)
    features = [
        log1p(count_if(is_recent)),
        log1p(F.min(age) / micros(HOUR)),
        log1p((F.max(age) - F.min(age)) / micros(HOUR)),
        *(bool_or(floor_div(age, micros(DAY)) == day) for day in range(_RECENT_DAYS)),
        *(
            bool_or(is_before_cutoff & col(f"is_{role}"))
            for role in ("subscriber", "mod", "vip")
        ),
        avg(when(is_before_cutoff & valid_sentiment(), col("sentiment"))),
    ]
    feature_array = array(
        *(coalesce(feature.cast("double"), lit(0.0)) for feature in features)
    )
    return (
        history.dropna(subset=CHATTER_KEY)
        .filter(timestamp < cutoff + horizon)
        .groupBy(*CHATTER_KEY)
        .agg(
            count_if(is_before_cutoff).alias("messages"),
            bool_or(~is_before_cutoff).alias("returned"),
            feature_array.alias("features"),
        )
        .filter("messages > 0")
    )


def predict_returns(
    history: DataFrame, cutoff: datetime, horizon: timedelta = 2 * DAY
) -> DataFrame:
    """Predict the ``probability`` that a chatter seen before ``cutoff`` returns within ``horizon``.

    The model is trained with the cutoff moved back by one horizon, so all training labels come from
    before ``cutoff``. ``returned`` is the ground truth, limited to the available history.
    """
    training_data = _chatter_features_as_of(history, cutoff - horizon, horizon).select(
        array_to_vector(col("features")).alias("features"),
        col("returned").cast("int").alias("label"),
    )
    log_odds = lit(0.0)
    with cached(training_data):
        if training_data.select("label").distinct().count() == 2:
            model = LogisticRegression(regParam=0.01, maxIter=10).fit(training_data)
            terms = (
                col("features")[i] * float(w) for i, w in enumerate(model.coefficients)
            )
            log_odds = sum(terms, lit(model.intercept))
    chatters = _chatter_features_as_of(history, cutoff, horizon)
    return chatters.withColumn("probability", 1 / (1 + exp(-log_odds))).drop("features")


def area_under_roc(predictions: DataFrame) -> float:
    """Compute the ROC AUC of ``probability`` against the ``returned`` label."""
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    return evaluator.evaluate(
        predictions.withColumn("label", col("returned").cast("double"))
    )
