"""Byte-level BPE encoding and decoding, with long texts encoded in overlapping chunks.

Each chunk is pre-tokenised without its preceding context, so its first boundaries may be wrong.
The split pattern has no lookbehind, so once two scans share a boundary, all later ones match.
Adjacent chunks therefore overlap and are aligned at their first common boundary in the overlap.
This lets many tasks encode one long document and produce the same ids as a sequential scan.
"""

from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    col,
    collect_list,
    lag,
    lead,
    length,
    posexplode,
    sha2,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from moodwire.llm.byte_pairs import LOOKAHEAD, BytePairVocabulary
from moodwire.llm.columns import PassthroughColumns, text_bytes, to_valid_utf8
from moodwire.llm.tasks import map_arrays, map_values, share
from moodwire.llm.word_cache import TOKEN_ID_DTYPE
from moodwire.plans.joins import salted_join
from moodwire.plans.lineage import materialize
from moodwire.session import parallelism

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 256


def encode_texts(
    documents: DataFrame,
    vocabulary: BytePairVocabulary,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
    decode: bool = False,
) -> DataFrame:
    """Encode each ``text`` into token ``ids``, packed as little-endian unsigned 32-bit integers.

    All rows are preserved, including duplicates. Null or empty text yields no ids. Texts that fit
    in one chunk are encoded without a shuffle; longer ones are shuffled, and each distinct one is
    encoded once. Set ``decode`` to also add the output of ``decode_ids`` without a second Python
    worker per task. Output columns replace existing columns of the same name.
    """
    if not LOOKAHEAD < overlap_chars < chunk_chars:
        raise ValueError(
            f"the overlap must be over {LOOKAHEAD} characters and less than a chunk"
        )
    spark = documents.sparkSession
    passthrough = PassthroughColumns(documents)
    vocab_bc = share(spark, vocabulary)
    text = to_valid_utf8(passthrough["text"])
    is_long = length(text_bytes(passthrough["text"])) > chunk_chars + overlap_chars
    output_cols = ["ids", "decoded"] if decode else ["ids"]
    result_type = pa.struct(dict.fromkeys(output_cols, pa.binary()))

    def build_results(packed_ids: Iterable[bytes]) -> pa.Array:
        rows = [
            (ids, vocab_bc.value.decode(ids)) if decode else (ids,)
            for ids in packed_ids
        ]
        return pa.array(rows, result_type)

    def encode_short_texts(chunks: pa.Array) -> pa.Array:
        return build_results(vocab_bc.value.encode_chunks(chunks).to_pylist())

    def concat_parts(parts: pa.Array) -> pa.Array:
        return build_results(map(b"".join, parts.to_pylist()))

    short_df = passthrough.rows.filter(~is_long)
    short_df = short_df.withColumn(
        "result", map_arrays(spark, encode_short_texts, result_type, text)
    )
    long_df = materialize(
        passthrough.rows.filter(is_long).withColumn("digest", sha2(text, 256))
    )
    texts = long_df.select("digest", text.alias("text"))
    chunks = _pre_tokenised_chunks(texts, vocab_bc, chunk_chars, overlap_chars)
    parts = _encode_runs(
        _align_chunks(chunks, chunk_chars, overlap_chars), vocab_bc, chunk_chars
    )
    encoded_df = parts.select(
        "digest", map_arrays(spark, concat_parts, result_type, "parts").alias("result")
    )
    hashed_df = long_df.withColumn("row", xxhash64(to_json(struct("*"))))
    long_df = salted_join(hashed_df, encoded_df, ["digest"], spread_by="row")
    combined_df = short_df.unionByName(long_df.select(*short_df.columns))
    return passthrough.restore(combined_df.select("*", "result.*"), *output_cols)


def decode_ids(encoded_df: DataFrame, vocabulary: BytePairVocabulary) -> DataFrame:
    """Add or replace ``decoded`` with the bytes of the packed ``ids``. Null ids give empty bytes.

    The result is binary because a token may end inside a multi-byte character.
    """
    spark = encoded_df.sparkSession
    vocab_bc = share(spark, vocabulary)
    decoded = map_values(
        spark, lambda ids: vocab_bc.value.decode(ids or b""), pa.binary(), "ids"
    )
    return encoded_df.withColumn("decoded", decoded)


def count_ids(packed_ids: Column | str) -> Column:
    """Return the number of token ids in a packed binary value."""
    return (length(packed_ids) / TOKEN_ID_DTYPE.itemsize).cast("long")


def unpack_ids(encoded_df: DataFrame) -> DataFrame:
    """Convert the packed ``ids`` column to an array of integers."""

    def unpack(ids: bytes | None) -> np.ndarray:
        return np.frombuffer(ids or b"", TOKEN_ID_DTYPE).astype(np.int32)

    unpacked = map_values(encoded_df.sparkSession, unpack, pa.list_(pa.int32()), "ids")
    return encoded_df.withColumn("ids", unpacked)


def _pre_tokenised_chunks(
    texts: DataFrame, vocab_bc: Broadcast, chunk_chars: int, overlap_chars: int
) -> DataFrame:
    """Split each distinct text into overlapping chunks and add their pre-token ``bounds``."""
    spark = texts.sparkSession

    def split_text(text: str) -> list[str]:
        starts = range(0, max(len(text) - overlap_chars, 1), chunk_chars)
        return [text[start : start + chunk_chars + overlap_chars] for start in starts]

    def find_boundaries(chunk: str) -> list[int]:
        return vocab_bc.value.boundaries(chunk)

    chunks = posexplode(map_values(spark, split_text, pa.list_(pa.string()), "text"))
    return (
        texts.select("digest", chunks.alias("chunk_no", "text"))
        .dropDuplicates(["digest", "chunk_no"])
        .withColumn(
            "bounds", map_values(spark, find_boundaries, pa.list_(pa.int32()), "text")
        )
    )


def _align_chunks(chunks: DataFrame, chunk_chars: int, overlap_chars: int) -> DataFrame:
    """Align chunks at common boundaries, adding chunk-relative ``start``/``stop`` and a ``run`` id.

    If a pre-token spans an entire overlap, the two chunks have no common boundary and are grouped
    into the same run. Every other chunk forms its own run.
    """
    window = Window.partitionBy("digest").orderBy("chunk_no")
    head_bounds = F.filter("bounds", lambda bound: bound <= overlap_chars - LOOKAHEAD)
    overlap_bounds = F.filter("bounds", lambda bound: bound >= chunk_chars)
    tail_bounds = transform(overlap_bounds, lambda bound: bound - chunk_chars)
    common_bound = array_min(
        array_intersect(head_bounds, lag(tail_bounds).over(window))
    )
    run_start = when(col("start").isNotNull(), col("chunk_no"))
    return (
        chunks.withColumn(
            "start", when(col("chunk_no") == 0, 0).otherwise(common_bound)
        )
        .withColumn("stop", lead("start").over(window) + chunk_chars)
        .withColumn("run", F.max(run_start).over(window))
    )


def _encode_runs(
    aligned_chunks: DataFrame, vocab_bc: Broadcast, chunk_chars: int
) -> DataFrame:
    """Encode each run from ``start`` to ``stop`` and collect ordered ``parts`` per ``digest``."""
    spark = aligned_chunks.sparkSession

    def encode_run(run: list[dict]) -> bytes:
        *leading, last = run
        prefix = "".join(chunk["text"][:chunk_chars] for chunk in leading)
        text = prefix + last["text"]
        bounds = vocab_bc.value.boundaries(text) if leading else last["bounds"]
        start = run[0]["start"]
        stop = len(text) if last["stop"] is None else len(prefix) + last["stop"]
        return vocab_bc.value.encode(
            [text[a:b] for a, b in pairwise(bounds) if start <= a < stop]
        )

    chunk = struct("chunk_no", "start", "stop", "text", "bounds")
    parts = sort_array(collect_list(struct("run", "ids")))["ids"]
    return (
        aligned_chunks.repartition(parallelism(spark), "digest", "run")
        .groupBy("digest", "run")
        .agg(sort_array(collect_list(chunk)).alias("chunks"))
        .withColumn("ids", map_values(spark, encode_run, pa.binary(), "chunks"))
        .groupBy("digest")
        .agg(parts.alias("parts"))
    )
