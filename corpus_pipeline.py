"""Five-stage pipeline that turns raw documents into a tokenised training mixture.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Its
result is written to Parquet in the shared work directory and read back, so losing an executor
recomputes at most one stage's tasks. Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2

from moodwire.llm import bpe, exact_dedup, language, mixing, simhash
from moodwire.llm.byte_pairs import BytePairVocabulary
from moodwire.llm.columns import text_bytes
from moodwire.llm.queries import RANKS_FILE, tokenizer_file
from moodwire.llm.stored_order import with_stored_position
from moodwire.plans.costly import ensure_min_partitions
from moodwire.plans.lineage import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents that match a corpus language, and set ``lang`` to the detected language.

    Drops texts that are null, empty or contain no letters. Drops all rows if none has a ``lang``
    label to train on.
    """
    docs = ensure_min_partitions(docs, "doc_id")
    return language.filter_identified_languages(docs, language.learn_profiles(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the largest id. Null text is treated as empty."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates with SimHash, keeping the smallest id in each cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the same row count, weighting each source by the square root of its size.

    Dominant sources are downsampled and small ones are oversampled. Null counts as its own source.
    """
    return mixing.sample_mixture(docs, mixing.tempered_weights(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each row, returning token ids, their hash and a round-trip decoding check.

    Null text is treated as empty. ``position`` is the row's index in the mixture and distinguishes
    repeated samples of the same document.
    """
    vocabulary = BytePairVocabulary(tokenizer_file(RANKS_FILE))
    docs = with_stored_position(docs).select(
        "doc_id", "position", "lang", "source", "text"
    )
    return bpe.encode_texts(
        ensure_min_partitions(docs, "position"), vocabulary, decode=True
    ).select(
        "doc_id",
        "position",
        "lang",
        "source",
        bpe.count_ids("ids").alias("n_tokens"),
        "ids",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        (col("decoded") == text_bytes()).alias("round_trips"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("mix_sources", mix_to_weights),
    ("bpe_encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input returns no rows."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
