"""Segmentation of chatters by emotion distribution."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, count_if, isnotnull, lit

from moodwire.functions.scores import valid_emotion
from moodwire.plans.lineage import materialize
from moodwire.schemas import EMOTIONS


def segment_chatters(
    history: DataFrame, num_segments: int = 5, min_messages: int = 5
) -> DataFrame:
    """Compute each chatter's ``shares`` of the seven emotions and assign a k-means ``segment``."""
    shares = [count_if(col("emotion") == label) / count("*") for label in EMOTIONS]
    chatters = materialize(
        history.filter(isnotnull("chatter_name") & valid_emotion())
        .groupBy("chatter_name")
        .agg(count("*").alias("messages"), array(*shares).alias("shares"))
        .filter(col("messages") >= min_messages)
    )
    if chatters.isEmpty():
        return chatters.withColumn("segment", lit(0))
    chatter_features = chatters.withColumn("features", array_to_vector(col("shares")))
    model = KMeans(
        k=num_segments, seed=1, maxIter=100, tol=1e-4, predictionCol="segment"
    ).fit(chatter_features)
    return model.transform(chatter_features).drop("features")


def segment_centres(segmented: DataFrame) -> DataFrame:
    """Return each segment's size and centroid (its chatters' mean share of each emotion)."""
    means = [
        avg(col("shares")[index]).alias(label) for index, label in enumerate(EMOTIONS)
    ]
    return segmented.groupBy("segment").agg(count("*").alias("chatters"), *means)
