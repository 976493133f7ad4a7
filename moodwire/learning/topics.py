"""Topic modelling for chat channels."""

import pyarrow as pa
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_position,
    array_repeat,
    avg,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    flatten,
    greatest,
    lit,
    log2,
    pmod,
    regexp_replace,
    sort_array,
    struct,
    when,
    zip_with,
)

from moodwire.functions.arrays import array_mode
from moodwire.functions.scores import sum_columns, valid_sentiment
from moodwire.functions.text import words
from moodwire.plans.groups import share_of_group, top_k
from moodwire.plans.lineage import cached, materialize, materialize_and_measure
from moodwire.plans.lookup import attach_by_join
from moodwire.sources.batches import empty_dataframe

_NUM_HASH_FEATURES = 1 << 14
_WORD_PRIOR = 0.02
_MIN_LINES_PER_WORD = 5
_MIN_SURPLUS_LINES = 2
_MIN_SURPLUS_SHARE = 0.2
_TOP_WORDS = 8
_TOPIC_WORD_SCHEMA = "topic int, word string, weight double"


def _words_without_mentions() -> Column:
    return array_distinct(words(regexp_replace("content", r"@\S+", " ")))


def _distinctive_words(messages: DataFrame) -> DataFrame:
    """Return ``channel``, ``word`` and ``uses`` for words that distinguish channels.

    A word qualifies when enough of its occurrences are surplus, i.e. in excess of twice the count
    expected from the channel's size. Filler and mood words have no surplus in any language, so no
    stop word list is needed. Messages are deduplicated per channel, and counts are log-scaled.
    """
    line_count = col("lines")
    word_counts = (
        messages.select("channel", "content")
        .distinct()
        .select("channel", explode(_words_without_mentions()).alias("word"))
        .groupBy("channel", "word")
        .agg(count("*").alias("lines"))
    )
    counts, totals = materialize_and_measure(word_counts, lines=F.sum(line_count))
    channel_sizes = counts.groupBy("channel").agg(
        (F.sum(line_count) / totals["lines"]).alias("size")
    )
    frequent_words = counts.groupBy("word").agg(F.sum(line_count).alias("everywhere"))
    frequent_words = frequent_words.filter(col("everywhere") >= _MIN_LINES_PER_WORD)
    surplus = greatest(line_count - 1 - 2 * col("everywhere") * col("size"), lit(0))
    # All join inputs are materialized, so AQE can split partitions skewed by word or channel.
    vocabulary = (
        counts.join(materialize(frequent_words), "word")
        .join(materialize(channel_sizes), "channel")
        .withColumn("surplus", surplus)
        .groupBy("word")
        .agg(*sum_columns("lines", "surplus"))
        .filter(col("surplus") >= _MIN_SURPLUS_LINES)
        .filter(col("surplus") >= _MIN_SURPLUS_SHARE * line_count)
    )
    log_count = ceil(log2(line_count + 1)).alias("uses")
    return counts.join(materialize(vocabulary), "word", "left_semi").select(
        "channel", "word", log_count
    )


def learn_topics(messages: DataFrame, max_topics: int) -> DataFrame:
    """Fit an LDA model and return each distinctive ``word`` with its main ``topic`` and ``weight``.

    The model is fitted on all channels, using feature hashing to keep its size fixed. Each word is
    then assigned its most likely topic in the channels that use it, which resolves hash collisions.
    Set ``max_topics`` generously: too few topics merge unrelated subjects, while extra topics
    end up empty.
    """
    spark = messages.sparkSession
    # Hash words into buckets first, so a channel's bag of words fits in one row for any vocabulary.
    hash_bucket = pmod(F.hash("word"), lit(8 * _NUM_HASH_FEATURES))
    channel_words = materialize(
        _distinctive_words(messages).withColumn("folded", hash_bucket)
    )
    if channel_words.isEmpty():
        return empty_dataframe(spark, _TOPIC_WORD_SCHEMA)
    bags_of_words = (
        channel_words.groupBy("channel", "folded")
        .agg(array_repeat("folded", F.max("uses").cast("int")).alias("repeats"))
        .groupBy("channel")
        .agg(flatten(collect_list("repeats")).alias("bag"))
    )
    hashing_tf = HashingTF(
        inputCol="bag", outputCol="features", numFeatures=_NUM_HASH_FEATURES
    )
    lda = LDA(
        k=max_topics,
        topicConcentration=_WORD_PRIOR,
        seed=1,
        maxIter=15,
        learningOffset=1.0,
        subsamplingRate=1.0,
    )
    with cached(hashing_tf.transform(bags_of_words).drop("bag")) as features:
        model = lda.fit(features)
        topic_distribution = vector_to_array(col("topicDistribution")).alias("mix")
        channel_topics = materialize(
            model.transform(features).select("channel", topic_distribution)
        )
    topics_matrix = model.topicsMatrix().toArray()
    feature_likelihoods = list(topics_matrix / topics_matrix.sum(axis=0))
    likelihoods = {
        "feature": range(_NUM_HASH_FEATURES),
        "likelihood": feature_likelihoods,
    }
    best_topic = (array_position("fits", array_max("fits")) - 1).cast("int")
    topic_scores = zip_with(
        "mix", "likelihood", lambda weight, likelihood: weight * likelihood
    )
    topic_weights = (
        channel_words.join(channel_topics, "channel")
        .withColumn("feature", pmod(F.hash("folded"), lit(_NUM_HASH_FEATURES)))
        .join(broadcast(spark.createDataFrame(pa.table(likelihoods))), "feature")
        .withColumn("fits", topic_scores)
        .groupBy("word", best_topic.alias("topic"))
        .agg(F.sum("uses").cast("double").alias("weight"))
    )
    word_topics = top_k(topic_weights, ["word"], [desc("weight"), "topic"], 1)
    return materialize(word_topics.select("topic", "word", "weight"))


def discover_topics(history: DataFrame, max_topics: int = 50) -> DataFrame:
    """Return top words, message count, share and average sentiment per channel and topic.

    Each message is assigned the most common topic among its words. Messages without topical words
    are excluded, also from shares, unless a channel has no others; they then get a null topic.
    """
    messages = history.dropna(subset=["channel", "content"])
    word_topics = learn_topics(messages, max_topics)
    top_words = (
        top_k(word_topics, ["topic"], [desc("weight"), "word"], _TOP_WORDS)
        .groupBy("topic")
        .agg(
            sort_array(collect_list(struct("place", "word")))["word"].alias("top_words")
        )
    )
    topic_lookup = word_topics.select("word", "topic").toDF("key", "value")
    return (
        attach_by_join(messages, _words_without_mentions(), topic_lookup, "topics")
        .groupBy("channel", array_mode(col("topics")).alias("topic"))
        .agg(
            count("*").alias("messages"),
            avg(when(valid_sentiment(), col("sentiment"))).alias("avg_sentiment"),
        )
        .withColumn("share", share_of_group("messages", ["channel"]))
        .filter("topic IS NOT NULL OR share = 1")
        .withColumn("share", share_of_group("messages", ["channel"]))
        .join(broadcast(top_words), "topic", "left")
        .select("channel", "topic", "top_words", "messages", "share", "avg_sentiment")
    )
