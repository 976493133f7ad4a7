"""Jobs that train models on the history before ``cut`` and evaluate them on the rest.

Each job writes its ``model``, if any, and a JSON ``report`` under ``folder``.
"""

import json
import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, sqrt

from moodwire.learning import forecast, returns, segments, text_models
from moodwire.plans.groups import most_frequent_label
from moodwire.plans.lineage import materialize, materialize_and_measure
from moodwire.sources.files import SharedPath
from moodwire.sources.releases import latest_release, new_release, release

_log = logging.getLogger(__name__)


def _write_report(spark: SparkSession, folder: str, metrics: dict) -> None:
    _log.info("%s: %s", folder, metrics)
    with new_release(spark, f"{folder}/report") as staging_path:
        SharedPath(spark, staging_path).write_text(json.dumps(metrics))


def read_report(spark: SparkSession, folder: str) -> dict:
    """Read the metrics of the latest training run in ``folder``."""
    return json.loads(
        SharedPath(spark, latest_release(spark, f"{folder}/report")).read_text()
    )


def _write_predictions_and_metrics(
    predictions: DataFrame, folder: str, **metric_exprs: Column
) -> DataFrame:
    """Materialize predictions and report the metrics observed in the same pass."""
    materialized, metrics = materialize_and_measure(
        predictions, held_out=count("*"), **metric_exprs
    )
    _write_report(predictions.sparkSession, folder, metrics)
    return materialized


def train_emotion_model(history: DataFrame, cut: datetime, folder: str) -> DataFrame:
    """Train and publish an emotion classifier; evaluate it against a majority-class baseline."""
    examples = text_models.emotion_examples(history)
    training_data = examples.filter(col("timestamp") < cut)
    model = text_models.train_emotion_classifier(training_data)
    text_models.save_model(model, f"{folder}/model")
    majority_label = (
        training_data.groupBy("emotion")
        .count()
        .agg(most_frequent_label("emotion", "count"))
        .first()[0]
    )
    predictions = text_models.predict_emotion(
        model, examples.filter(col("timestamp") >= cut)
    )
    return _write_predictions_and_metrics(
        predictions.select("message_id", "emotion", "predicted"),
        folder,
        accuracy=avg((col("emotion") == col("predicted")).cast("int")),
        baseline_accuracy=avg((col("emotion") == majority_label).cast("int")),
    )


def train_sentiment_model(history: DataFrame, cut: datetime, folder: str) -> DataFrame:
    """Train and publish a sentiment regressor; evaluate it against a training-mean baseline."""
    examples = text_models.sentiment_examples(history)
    training_data = examples.filter(col("timestamp") < cut)
    model = text_models.train_sentiment_regressor(training_data)
    text_models.save_model(model, f"{folder}/model")
    training_mean = training_data.agg(avg("sentiment")).first()[0]
    predictions = text_models.predict_sentiment(
        model, examples.filter(col("timestamp") >= cut)
    )
    return _write_predictions_and_metrics(
        predictions.select("message_id", "sentiment", "predicted"),
        folder,
        rmse=sqrt(avg((col("sentiment") - col("predicted")) ** 2)),
        baseline_rmse=sqrt(avg((col("sentiment") - training_mean) ** 2)),
    )


def predict_returns(history: DataFrame, cut: datetime, folder: str) -> DataFrame:
    """Predict which chatters will return and report the area under the ROC curve."""
    predictions = materialize(returns.predict_returns(history, cut))
    _write_report(
        history.sparkSession,
        folder,
        {"area_under_roc": returns.area_under_roc(predictions)},
    )
    return predictions


def forecast_activity(history: DataFrame, cut: datetime, folder: str) -> DataFrame:
    """Forecast the 24 hours from ``cut`` and report the forecast and baseline absolute errors."""
    return _write_predictions_and_metrics(
        forecast.forecast_activity(history, cut),
        folder,
        forecast_error=F.sum(F.abs(col("forecast") - col("actual"))),
        baseline_error=F.sum(F.abs(col("baseline") - col("actual"))),
    )


def segment_chatters(history: DataFrame, folder: str) -> DataFrame:
    """Cluster chatters into segments and publish the centroids under ``centres``."""
    segmented = segments.segment_chatters(history)
    release(segments.segment_centres(segmented), f"{folder}/centres")
    return segmented
