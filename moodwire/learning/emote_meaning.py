"""Inference of emote polarity and similarity from co-occurrence in messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_remove,
    col,
    count,
    desc,
    explode,
    isnull,
    lower,
    size,
    sort_array,
    sqrt,
    transform,
)

from moodwire.functions.arrays import array_sum
from moodwire.functions.text import tokens
from moodwire.operators.emotes import EmoteMatcher
from moodwire.operators.records import decode_records
from moodwire.plans.costly import with_column_once
from moodwire.plans.groups import top_k
from moodwire.plans.joins import salted_join
from moodwire.plans.lineage import materialize, materialize_and_measure
from moodwire.plans.lookup import Lookup

# Smoothing term added to token counts to down-weight chance co-occurrences with rare tokens.
_RARE_TOKEN_DAMPING = 50


def _emote_messages(records: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return ``message_id``, sorted ``emotes`` and distinct ``tokens`` for records with emotes."""
    tagged = EmoteMatcher(dictionary).tag(decode_records(records, ["content"]))
    return (
        with_column_once(tagged, "emotes", sort_array("emotes"))
        .filter(size("emotes") > 0)
        .select(
            "message_id", "emotes", array_distinct(tokens("content")).alias("tokens")
        )
    )


def propagate_polarity(
    records: DataFrame,
    dictionary: DataFrame,
    lexicon: DataFrame,
    num_iterations: int = 10,
) -> DataFrame:
    """Propagate lexicon scores from words to the emotes they co-occur with.

    Emote scores start at 0. Each iteration scores a message as the mean of its emotes and scored
    words, then scores an emote as the mean of its messages. Since the mean is linear, messages with
    the same emotes are pre-aggregated, so iterations never process individual messages.
    """
    word_scores = Lookup(lexicon, "word", "score")
    non_emote_words = transform(
        array_except("tokens", "emotes"), lambda token: lower(token)
    )
    term_count = size("emotes") + size("seeds")
    groups = materialize(
        word_scores.attach(
            _emote_messages(records, dictionary), non_emote_words, "seeds"
        )
        .select("message_id", "emotes", sort_array("seeds").alias("seeds"))
        .distinct()
        .groupBy("emotes")
        .agg(
            F.min("message_id").alias("message_id"),
            count("*").alias("messages"),
            F.sum(array_sum(col("seeds")) / term_count).alias("from_words"),
            F.sum(1 / term_count).alias("emote_weight"),
        )
    )
    scored_groups = groups.withColumn("values", array().cast("array<double>"))
    total_score = col("from_words") + col("emote_weight") * array_sum(col("values"))
    for iteration in range(1, num_iterations + 1):
        emote_scores = (
            scored_groups.withColumn("total", total_score)
            .withColumn("name", explode("emotes"))
            .groupBy("name")
            .agg(F.sum("messages"), F.sum("total") / F.sum("messages"))
            .toDF("name", "messages", "polarity")
        )
        if iteration < num_iterations:
            scored_groups = Lookup(emote_scores, "name", "polarity").attach(
                groups, col("emotes"), "values"
            )
    return emote_scores


def _context_weights(messages: DataFrame) -> DataFrame:
    """Compute a ``weight`` for each emote ``name`` and ``token`` that co-occur above chance."""
    cooccurrences = (
        messages.withColumn("name", explode("emotes"))
        .select("name", explode(array_remove("tokens", col("name"))).alias("token"))
        .groupBy("name", "token")
        .agg(count("*").cast("double").alias("together"))
    )
    pair_counts, metrics = materialize_and_measure(
        cooccurrences, total=F.sum("together")
    )
    emote_totals = pair_counts.groupBy("name").agg(F.sum("together").alias("of_name"))
    token_totals = pair_counts.groupBy("token").agg(F.sum("together").alias("of_token"))
    expected = col("of_name") * col("of_token") / metrics["total"]
    weight = (col("together") - expected) / sqrt(col("of_token") + _RARE_TOKEN_DAMPING)
    with_emote_totals = materialize(
        salted_join(pair_counts, emote_totals, ["name"], spread_by="token")
    )
    return (
        salted_join(with_emote_totals, token_totals, ["token"], spread_by="name")
        .select("name", "token", weight.alias("weight"))
        .filter("weight > 0")
    )


def similar_emotes(records: DataFrame, dictionary: DataFrame, k: int = 3) -> DataFrame:
    """Return the ``k`` global emotes with the most similar token contexts for each emote in use.

    ``similarity`` is the cosine similarity, and ``shared_tokens`` counts the tokens supporting it.
    Candidates come only from the global catalogue, which is widely known and does not grow with
    chat volume, so the cost is linear in the size of the emotes' contexts. Messages are
    deduplicated by emotes and tokens, so repeated text counts once.
    """
    distinct_messages = (
        _emote_messages(records, dictionary).drop("message_id").distinct()
    )
    weights = materialize(_context_weights(distinct_messages))
    norms = weights.groupBy("name").agg(sqrt(F.sum(col("weight") ** 2)).alias("length"))
    global_weights = weights.join(
        dictionary.filter(isnull("channel")), "name", "left_semi"
    )
    global_weights = global_weights.toDF("similar_to", "token", "known_weight")
    similarities = (
        salted_join(weights, global_weights, ["token"], spread_by="name")
        .filter(col("name") != col("similar_to"))
        .groupBy("name", "similar_to")
        .agg(
            F.sum(col("weight") * col("known_weight")).alias("product"),
            count("*").alias("shared_tokens"),
        )
        .join(norms, "name")
        .join(norms.toDF("similar_to", "known_length"), "similar_to")
        .withColumn("similarity", col("product") / col("length") / col("known_length"))
    )
    nearest = top_k(similarities, ["name"], [desc("similarity"), "similar_to"], k)
    return nearest.select("name", "place", "similar_to", "similarity", "shared_tokens")
