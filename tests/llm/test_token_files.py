"""Token files return exactly the library tokenizer's token ids, ordered by document id."""

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from moodwire.llm.plane_format import PlaneReader, PlaneWriter
from moodwire.llm.queries import TOKENIZER_FILE, tokenizer_file
from moodwire.llm.token_files import read_token_files, write_token_files
from moodwire.llm.word_tokenizer import WordTokenizer
from tests.llm import corpora

TEXT_FRAGMENTS = [
    "a",
    "s",
    "ll",
    "'",
    " ",
    "  ",
    "\n",
    ".",
    "7",
    "é",
    " ",
    "<|endoftext|>",
    "|",
    "😀",
]
TEXT_FRAGMENTS += ["\x85", "\u1680", "\u2003", "\u205f", "\u3000", "\x1c", "語"]


@pytest.fixture(scope="module")
def tokenizer():
    return WordTokenizer(tokenizer_file(TOKENIZER_FILE))


def unpack_token_ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


def encode(tokenizer: WordTokenizer, texts: list[str]) -> list[list[int]]:
    return [
        unpack_token_ids(ids)
        for ids in tokenizer.encode(pa.array(texts, pa.string())).to_pylist()
    ]


def make_byte_plane_file(ids: np.ndarray, block_ids: int) -> bytes:
    writer = PlaneWriter(stream := pa.BufferOutputStream(), block_ids, level=3)
    for batch in np.array_split(ids, 7):
        writer.append(batch)
    writer.finish(pa.table({"doc_id": [1], "n_tokens": [len(ids)]}))
    return stream.getvalue().to_pybytes()


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join) | st.text(), min_size=1
    )
)
def test_per_word_encoding_matches_library_tokenizer(
    tokenizer, library_tokenizer, texts
):
    expected = library_tokenizer.encode_batch(texts, add_special_tokens=False)
    assert encode(tokenizer, texts) == [encoding.ids for encoding in expected]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = tokenizer_file("word_bpe_49k.json")
    text = "It's a Test, isn't it?"
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert encode(WordTokenizer(path), [text]) == [expected]


def test_special_tokens_can_be_encoded_as_plain_text():
    tokenizer = WordTokenizer(tokenizer_file(TOKENIZER_FILE), special_as_text=True)
    assert len(encode(tokenizer, ["<|endoftext|>"])[0]) > 1


def test_chunk_index_supports_arbitrary_range_reads():
    ids = np.random.default_rng(0).integers(1 << 32, size=1000).astype("<u4")
    reader = PlaneReader(pa.BufferReader(make_byte_plane_file(ids, block_ids=64)))
    for start, stop in [
        (0, 1000),
        (0, 0),
        (63, 65),
        (64, 128),
        (999, 1000),
        (130, 900),
    ]:
        assert reader.read(start, stop).tolist() == ids[start:stop].tolist()


def test_unused_high_bytes_add_negligible_file_size():
    ids = np.random.default_rng(0).integers(50_000, size=200_000).astype("<u4")
    assert len(make_byte_plane_file(ids, block_ids=65_536)) < 2.01 * len(ids)


def test_detects_truncated_and_corrupt_files():
    file_bytes = make_byte_plane_file(np.arange(1000, dtype="<u4"), block_ids=256)
    with pytest.raises(ValueError, match="cut off"):
        PlaneReader(pa.BufferReader(file_bytes[:-1]))
    corrupted = file_bytes[:50] + bytes([file_bytes[50] ^ 1]) + file_bytes[51:]
    with pytest.raises(zstandard.ZstdError):
        PlaneReader(pa.BufferReader(corrupted)).read(0, 1000)


@pytest.mark.parametrize("block_ids", [5, 65_536])
def test_edge_case_rows_round_trip(
    spark, tmp_path, tokenizer, library_tokenizer, block_ids
):
    rows = corpora.odd_rows()
    path = str(tmp_path / "with blank")
    documents = corpora.with_clashing_columns(corpora.documents(spark, rows))
    write_token_files(documents, path, tokenizer, end_id=2, block_ids=block_ids)
    actual = read_token_files(spark, path).orderBy("start").collect()
    expected = corpora.collect_sorted(
        (
            doc_id,
            [*library_tokenizer.encode(text or "", add_special_tokens=False).ids, 2],
        )
        for doc_id, text in rows
    )
    assert (
        corpora.collect_sorted(
            (row.doc_id, unpack_token_ids(row.ids)) for row in actual
        )
        == expected
    )
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in expected]
    assert [row.start for row in actual] == [
        0,
        *np.cumsum([row.n_tokens for row in actual])[:-1],
    ]


def test_writes_empty_table_and_rejects_existing_output(spark, tmp_path, tokenizer):
    write_token_files(corpora.documents(spark, []), str(tmp_path), tokenizer, end_id=2)
    assert read_token_files(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_files(
            corpora.documents(spark, []), str(tmp_path), tokenizer, end_id=2
        )
