"""Labelling live chat locally, routing only low-confidence messages to the paid hosted model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, when
from pyspark.sql.streaming import StreamingQuery

from moodwire.functions.text import is_blank
from moodwire.learning.text_models import load_model, predict_emotion
from moodwire.operators.records import decode_records
from moodwire.operators.replies import build_scoring_requests, get_latest_valid_replies
from moodwire.sources.batches import Batch, read_batches, write_batch
from moodwire.sources.files import SharedPath
from moodwire.sources.releases import latest_release
from moodwire.streaming.redeliveries import RecordKey
from moodwire.streaming.runner import Run, for_each_batch

_ROUTED_SCHEMA = "message_id bigint, content string, route string, predicted string, confidence double"
_PINNED_RELEASE_FILE = "model-release"


def route_by_confidence(
    records: DataFrame,
    models_path: str,
    labels_path: str,
    queue_path: str,
    config: Run,
    threshold: float = 0.7,
) -> StreamingQuery:
    """Write each message's predicted label and ``route`` to ``labels_path``.

    Messages with confidence below ``threshold`` are also written to ``queue_path`` as hosted-model
    requests in JSON Lines format. The latest model in ``models_path`` is pinned on first start for
    the lifetime of the checkpoint.
    """
    model = load_model(_get_pinned_release(records.sparkSession, models_path, config))
    route = (
        when(is_blank("content"), "blank")
        .when(col("confidence") >= threshold, "local")
        .otherwise("hosted")
    )

    def route_batch(df: DataFrame, batch: Batch) -> None:
        predictions = predict_emotion(model, decode_records(df, ["content"]))
        columns = [
            "message_id",
            "content",
            route.alias("route"),
            "predicted",
            "confidence",
        ]
        low_confidence = write_batch(
            predictions.select(*columns), labels_path, batch
        ).filter("route = 'hosted'")
        write_batch(
            build_scoring_requests(low_confidence), queue_path, batch, format="json"
        )

    projected = records.select("message_id", "value", "timestamp")
    return for_each_batch(projected, route_batch, config, RecordKey())


def _get_pinned_release(spark: SparkSession, models_path: str, config: Run) -> str:
    checkpoint = SharedPath(spark, config.checkpoint)
    if not (checkpoint / _PINNED_RELEASE_FILE).exists():
        with checkpoint.staged(_PINNED_RELEASE_FILE) as staging_path:
            staging_path.write_text(latest_release(spark, models_path))
    return (checkpoint / _PINNED_RELEASE_FILE).read_text()


def read_routed(spark: SparkSession, labels_path: str) -> DataFrame:
    """Read all messages routed so far."""
    return read_batches(spark, labels_path, _ROUTED_SCHEMA)


def audit_routes(routed: DataFrame, responses: DataFrame) -> DataFrame:
    """Compute the agreement rate between local labels and hosted-model replies per route."""
    labels_match = (col("predicted") == col("emotion")).cast("int")
    return (
        routed.join(get_latest_valid_replies(responses), "message_id", "left")
        .groupBy("route")
        .agg(
            count("*").alias("messages"),
            count(labels_match).alias("audited"),
            avg(labels_match).alias("agreement"),
        )
    )
