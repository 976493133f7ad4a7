"""Language identification using rank-order n-gram profiles trained on the corpus."""

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    create_map,
    desc,
    lit,
    median,
    try_element_at,
)

from moodwire.llm.columns import PassthroughColumns, to_valid_utf8
from moodwire.llm.ngram_profiles import (
    UNDETERMINED,
    NgramCounts,
    LanguageProfiles,
    merge_counts,
    count_ngrams,
)
from moodwire.llm.tasks import Batches, map_batches, map_values, share
from moodwire.plans.costly import with_column_once
from moodwire.plans.groups import top_k
from moodwire.plans.lineage import materialize, materialize_and_measure

PROFILE_SIZE = 1_000
TEXT_PROFILE_SIZE = 400
# Per-language score threshold, as a fraction of the median score of its labelled documents.
SHARE_OF_MEDIAN = 0.5
# Fallback threshold for streams, and for languages with too few labels for a reliable median.
MIN_SCORE = 0.4
MIN_LABELLED = 10
MAX_LANGUAGES = 250

_NGRAMS_PER_FLUSH = 2_000_000
_NGRAM_COUNT_SCHEMA = pa.schema(
    {"lang": pa.string(), "ngram": pa.int64(), "occurrences": pa.int64()}
)
_PREDICTION_TYPE = pa.struct({"lang_pred": pa.string(), "score": pa.float64()})


def learn_profiles(
    documents: DataFrame, size: int = PROFILE_SIZE, text_size: int = TEXT_PROFILE_SIZE
) -> LanguageProfiles:
    """Build a profile of the ``size`` most frequent n-grams per ``lang`` from the full texts.

    Rows with no language or no letters are ignored, and rows are not deduplicated. Ties are broken
    by n-gram code. Only the profiles are collected to the driver. Raises ``ValueError`` if there
    are more than ``MAX_LANGUAGES`` languages.
    """
    labelled_df = documents.select(
        col("lang").cast("string"), to_valid_utf8().alias("text")
    )
    counts_df = (
        map_batches(
            labelled_df.dropna(subset=["lang"]),
            _count_ngrams_by_language,
            _NGRAM_COUNT_SCHEMA,
        )
        .groupBy("lang", "ngram")
        .agg(F.sum("occurrences").alias("occurrences"))
    )
    top_ngrams_df, metrics = materialize_and_measure(
        top_k(counts_df, ["lang"], [desc("occurrences"), "ngram"], size),
        languages=count_if(col("place") == 1),
    )
    if metrics["languages"] > MAX_LANGUAGES:
        raise ValueError(
            f"lang has {metrics['languages']} values; {MAX_LANGUAGES} are supported"
        )
    ranked_ngrams = defaultdict(list)
    for language, _, ngram in sorted(
        top_ngrams_df.select("lang", "place", "ngram").collect()
    ):
        ranked_ngrams[language].append(ngram)
    return LanguageProfiles(ranked_ngrams, size, text_size)


def identify_languages(documents: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add or replace the ``lang_pred`` and ``score`` (0 to 1) columns.

    Predictions depend only on ``text``, which is never truncated. Text that is null or has no
    letters gets ``und`` with score 0, as does all text if there are no profiles. Ties are broken
    alphabetically by language. Preserves all rows and requires no shuffle.
    """
    passthrough = PassthroughColumns(documents)
    return passthrough.restore(
        _with_prediction(passthrough, profiles), *_PREDICTION_TYPE.names
    )


def filter_identified_languages(
    documents: DataFrame, profiles: LanguageProfiles, min_score: float | None = None
) -> DataFrame:
    """Drop rows that match no language profile, and set ``lang`` to the predicted language.

    Without ``min_score``, a threshold is computed per language from the rows whose ``lang`` matches
    the prediction, because large alphabets score lower than small ones. This rejects noise and
    unknown languages in a known script while keeping short texts. In that case the scored rows are
    materialized in the work directory.
    """
    passthrough = PassthroughColumns(documents)
    predictions_df = _with_prediction(passthrough, profiles)
    threshold = MIN_SCORE if min_score is None else min_score
    has_labels = "lang" in map(str.lower, documents.columns)
    if min_score is None and has_labels and not documents.isStreaming:
        predictions_df = materialize(predictions_df)
        threshold = _threshold_by_language(
            predictions_df, passthrough["lang"].cast("string")
        )
    filtered_df = predictions_df.filter(
        (col("lang_pred") != UNDETERMINED) & (col("score") >= threshold)
    )
    return passthrough.restore(filtered_df.withColumn("lang", col("lang_pred")), "lang")


def _threshold_by_language(predictions_df: DataFrame, label: Column) -> Column:
    """Return the score threshold per ``lang_pred``. Rounding bounds the median's memory use."""
    medians = (
        predictions_df.filter((col("lang_pred") == label) & (col("score") > 0))
        .groupBy("lang_pred")
        .agg(median(F.round("score", 3)), count("*").alias("confirmed"))
        .filter(col("confirmed") >= MIN_LABELLED)
        .drop("confirmed")
        .collect()
    )
    if not medians:
        return lit(MIN_SCORE)
    median_map = create_map(*(lit(value) for row in medians for value in row))
    return coalesce(
        SHARE_OF_MEDIAN * try_element_at(median_map, "lang_pred"), lit(MIN_SCORE)
    )


def _with_prediction(
    passthrough: PassthroughColumns, profiles: LanguageProfiles
) -> DataFrame:
    spark = passthrough.rows.sparkSession
    shared_profiles = share(spark, profiles)
    text = to_valid_utf8(passthrough["text"])
    prediction = map_values(
        spark, lambda text: shared_profiles.value.identify(text), _PREDICTION_TYPE, text
    )
    return with_column_once(passthrough.rows, "guess", prediction).select(
        "*", "guess.*"
    )


def _count_ngrams_by_language(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate a partition's n-gram counts in bounded memory before the shuffle."""
    totals: dict[str, NgramCounts] = {}

    def flush() -> Iterator[pa.RecordBatch]:
        while totals:
            language, (codes, counts) = totals.popitem()
            yield pa.record_batch(
                [pa.repeat(language, len(codes)), codes, counts],
                schema=_NGRAM_COUNT_SCHEMA,
            )

    for batch in batches:
        texts_by_language = defaultdict(list)
        for row in batch.to_pylist():
            texts_by_language[row["lang"]].append(row["text"])
        for language, texts in texts_by_language.items():
            previous_counts = [totals[language]] if language in totals else []
            totals[language] = merge_counts(
                [*previous_counts, count_ngrams(" ".join(texts))]
            )
        if sum(len(codes) for codes, _ in totals.values()) >= _NGRAMS_PER_FLUSH:
            yield from flush()
    yield from flush()
