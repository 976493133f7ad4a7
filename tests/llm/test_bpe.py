"""Tests that chunked BPE encoding matches encoding the full text in a single pass."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from moodwire.llm.bpe import count_ids, decode_ids, encode_texts, unpack_ids
from tests.comparison import rows
from tests.frames import make_df
from tests.llm import corpora


def make_boundary_texts() -> list[tuple]:
    """Generate texts with contractions, whitespace runs and long pre-tokens at chunk boundaries."""
    rng = random.Random(1)
    parts = ["'", "s", "ll", "'ll", "re", " ", "  ", "\n", "a", "é", "7", "!", "😀"]
    parts += ["b" * 23, " " * 19]
    return [
        (100 + n, "".join(rng.choices(parts, k=rng.randint(1, 90)))) for n in range(400)
    ]


@pytest.mark.parametrize("chunk, overlap", [(4, 3), (16, 8), (32_768, 256)])
def test_encoding_matches_tiktoken_and_round_trips(
    spark, vocabulary, tiktoken_encoding, chunk, overlap
):
    input_rows = corpora.odd_rows() + make_boundary_texts()
    documents_df = corpora.documents(spark, input_rows)
    encoded_df = encode_texts(documents_df, vocabulary, chunk, overlap, decode=True)
    result_df = unpack_ids(encoded_df.withColumn("n", count_ids("ids")))
    expected = []
    for doc_id, text in input_rows:
        ids = tiktoken_encoding.encode_ordinary(text or "")
        expected.append((doc_id, ids, len(ids), (text or "").encode()))
    assert rows(result_df, "doc_id", "ids", "n", "decoded") == corpora.collect_sorted(
        expected
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text() | st.text("as'l .7\n\x85\u2003é"), min_size=1))
def test_encoding_matches_tiktoken_for_arbitrary_text(
    vocabulary, tiktoken_encoding, texts
):
    expected = [tiktoken_encoding.encode_ordinary(text) for text in texts]
    batched = vocabulary.encode_chunks(pa.array(texts, pa.string())).to_pylist()
    assert [np.frombuffer(ids, "<u4").tolist() for ids in batched] == expected
    assert [vocabulary.encode(vocabulary.pieces(text)) for text in texts] == batched


def test_decoding_preserves_partial_utf8_bytes(spark, vocabulary, tiktoken_encoding):
    packed_ids = np.array(
        [tiktoken_encoding.encode_single_token(b"\xf0")], "<u4"
    ).tobytes()
    decoded_df = decode_ids(
        make_df(spark, "ids binary", [(packed_ids,), (None,)]), vocabulary
    )
    assert rows(decoded_df, "decoded") == [(b"",), (b"\xf0",)]
    with pytest.raises(IndexError):
        vocabulary.decode(np.array([60_000], "<u4").tobytes())


def test_other_columns_pass_through(spark, vocabulary):
    df = corpora.documents(spark, [(1, "short"), (2, "a text of several chunks")])
    df = corpora.with_clashing_columns(df).withColumn("IDS", lit(0))
    encoded_df = encode_texts(df, vocabulary, 8, 4)
    corpora.assert_clashing_columns_intact(encoded_df)
    assert encoded_df.dtypes[-1] == ("ids", "binary") and len(
        encoded_df.columns
    ) == len(df.columns)


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert decode_ids(
        encode_texts(corpora.documents(spark, []), vocabulary), vocabulary
    ).isEmpty()


@pytest.mark.parametrize("chunk, overlap", [(3, 3), (10, 2)])
def test_rejects_invalid_overlap(spark, vocabulary, chunk, overlap):
    with pytest.raises(ValueError, match="overlap"):
        encode_texts(corpora.documents(spark, []), vocabulary, chunk, overlap)
