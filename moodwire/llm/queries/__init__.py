"""Queries that run each corpus operator with production settings on a folder of Parquet tables.

Each query is a function of ``(spark, folder)``. It returns digests instead of large outputs. Any
files it writes go to a new path in the shared work folder and are read back from there. Where the
result can be expressed in SQL, this package includes a DuckDB reference query of the same name.
"""

import os
from datetime import UTC, datetime
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, format_string, length, lit, sha2

from moodwire.llm import bpe, language, main_text, mixing, warc
from moodwire.llm.byte_pairs import BytePairVocabulary
from moodwire.llm.columns import text_bytes
from moodwire.llm.exact_dedup import mark_exact_duplicates
from moodwire.llm.neighbours import HashIndex
from moodwire.llm.sharding import assign_shards
from moodwire.llm.simhash import near_duplicate_groups
from moodwire.llm.token_files import read_token_files, write_token_files
from moodwire.llm.word_tokenizer import WordTokenizer
from moodwire.plans.costly import ensure_min_partitions
from moodwire.plans.lineage import work_folder

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
SHARDS = 24
NEIGHBOURS = 5
QUERY_EVERY = 50


def tokenizer_file(filename: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file. ``folder`` defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], filename)


def get_reference_sql(query_name: str) -> str | None:
    """Return the DuckDB reference SQL for a query, or ``None`` if it has none."""
    sql_file = files(__name__) / f"{query_name}.sql"
    return sql_file.read_text("utf-8") if sql_file.is_file() else None


def _table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    vocabulary = BytePairVocabulary(tokenizer_file(RANKS_FILE))
    documents = ensure_min_partitions(
        _table(spark, folder, "documents").select("doc_id", "text"), "doc_id"
    )
    return bpe.encode_texts(documents, vocabulary, decode=True).select(
        "doc_id",
        bpe.count_ids("ids").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Build a corpus-length training order, weighting sources by the square root of their size."""
    documents = _table(spark, folder, "documents").select("doc_id", "source", "text")
    return mixing.mix_sources(documents, mixing.tempered_weights(documents)).drop(
        "text"
    )


def token_file_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write and read back token files, returning each document's offset, length and checksum."""
    path = work_folder(spark, "tokens")
    tokenizer = WordTokenizer(tokenizer_file(TOKENIZER_FILE))
    write_token_files(_table(spark, folder, "documents"), path, tokenizer, END_ID)
    tokens = read_token_files(spark, path)
    return tokens.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group size and the id kept by deduplication."""
    digest = sha2(text_bytes(), 256).alias("text_sha256")
    documents = _table(spark, folder, "documents").select("doc_id", "text", digest)
    marked = mark_exact_duplicates(documents)
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write and read back WARC archives, returning each page's metadata."""
    path = work_folder(spark, "archives")
    warc.archive_pages(
        _table(spark, folder, "pages"), path, captured_at=datetime.now(UTC)
    )
    return warc.extract_page_metadata(warc.read_archives(spark, path)).drop(
        "url", "record_id"
    )


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of every 50th embedding."""
    embeddings = _table(spark, folder, "embeddings")
    queries = embeddings.filter(col("vec_id") % QUERY_EVERY == 0)
    return HashIndex(embeddings).search(queries, NEIGHBOURS)


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(
        ensure_min_partitions(_table(spark, folder, "documents"), "doc_id")
    )
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the corpus from training."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % 4
    documents = ensure_min_partitions(_table(spark, folder, "documents"), "doc_id")
    documents = documents.withColumn("held_out", fold.eqNullSafe(2))
    profiles = language.learn_profiles(documents.filter("NOT held_out"))
    predictions = language.identify_languages(documents, profiles)
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a slot in one of 24 shards balanced by byte size."""
    checksum = crc32(text_bytes()).alias("text_crc32")
    documents = _table(spark, folder, "documents").select("doc_id", "text", checksum)
    size_metric = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    sharded = assign_shards(documents, SHARDS)
    return sharded.select(
        "doc_id", "size", "text_crc32", size_metric, "shard", "slot", grown_shard
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = ensure_min_partitions(_table(spark, folder, "pages"), "page_id")
    texts = main_text.extract_main_text(pages, main_text.learn_weights(pages))
    return texts.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )
