"""Tests comparing corpus queries on sample tables with SQL, library or brute-force references."""

import hashlib
import html
import re
import zlib
from itertools import accumulate

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from moodwire.llm import queries
from moodwire.llm.__main__ import main
from tests.comparison import assert_same_table, rows
from tests.llm.test_neighbours import find_exact_neighbours
from tests.llm.test_simhash import reference_simhash


def table(data_dir: str, name: str, *columns: str) -> list[tuple]:
    selected = pq.read_table(f"{data_dir}/{name}.parquet").select(columns)
    return sorted(zip(*selected.to_pydict().values()))


def packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.fixture(scope="module")
def texts(sample_tables):
    return table(sample_tables, "documents", "doc_id", "text")


@pytest.mark.parametrize("query", [queries.exact_duplicates, queries.warc_round_trip])
def test_query_matches_reference_sql(spark, sample_tables, query):
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.read_parquet(f"{sample_tables}/{name}.parquet").create_view(name)
        expected = connection.sql(
            queries.get_reference_sql(query.__name__)
        ).to_arrow_table()
    assert_same_table(query(spark, sample_tables), expected)


def test_bpe_round_trip(spark, sample_tables, texts, tiktoken_encoding):
    expected = []
    for doc_id, text in texts:
        ids = tiktoken_encoding.encode_ordinary(text)
        digests = (
            hashlib.sha256(data).hexdigest() for data in (packed(ids), text.encode())
        )
        expected.append((doc_id, len(ids), *digests))
    assert rows(queries.bpe_round_trip(spark, sample_tables)) == expected


def test_token_file_round_trip(spark, sample_tables, texts, library_tokenizer):
    sequences = [
        [*library_tokenizer.encode(text, add_special_tokens=False).ids, 2]
        for _, text in texts
    ]
    offsets = accumulate(map(len, sequences), initial=0)
    expected = [
        (doc_id, offset, len(token_ids), zlib.crc32(packed(token_ids)))
        for (doc_id, _), offset, token_ids in zip(texts, offsets, sequences)
    ]
    assert rows(queries.token_file_round_trip(spark, sample_tables)) == expected


def test_nearest_neighbours_meet_target_recall(spark, sample_tables):
    embeddings = table(sample_tables, "embeddings", "vec_id", "embedding")
    vectors = np.array([vector for _, vector in embeddings])
    expected = find_exact_neighbours(vectors, queries.QUERY_EVERY, queries.NEIGHBOURS)
    actual = rows(
        queries.nearest_neighbours(spark, sample_tables), "query_id", "vec_id"
    )
    assert len(actual) == len(expected) and len(expected.keys() & actual) >= 0.9 * len(
        expected
    )


def test_simhash_components(spark, sample_tables, texts):
    fingerprints = np.array([reference_simhash(text) for _, text in texts]).view(
        np.uint64
    )
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 2
    labels = ids = np.array([doc_id for doc_id, _ in texts])
    while not np.array_equal(
        new_labels := np.where(adjacency, labels, ids.max()).min(axis=1), labels
    ):
        labels = new_labels
    expected = list(zip(ids, (f"{value:016x}" for value in fingerprints), labels))
    assert rows(queries.simhash_components(spark, sample_tables)) == expected


def test_language_accuracy_on_held_out_documents(spark, sample_tables):
    labels = dict(table(sample_tables, "documents", "doc_id", "lang"))
    predictions = queries.document_languages(spark, sample_tables).collect()
    assert len(predictions) == len(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.98
    )


def test_balanced_shards(spark, sample_tables, texts):
    sharded_df = queries.balanced_shards(spark, sample_tables)
    expected = [
        (i, len(text.encode()) + 8, zlib.crc32(text.encode())) for i, text in texts
    ]
    assert rows(sharded_df, "doc_id", "size", "text_crc32") == expected
    sizes = np.array(rows(sharded_df.groupBy("shard").sum("size")))[:, 1]
    assert len(sizes) == 24 and abs(sizes - sizes.mean()).max() <= max(
        row[1] for row in expected
    )


def test_source_mixture_cli(spark, sample_tables, texts, tmp_path):
    main(["source_mixture", "--data", sample_tables, "--target", f"{tmp_path}/mixture"])
    positions = rows(spark.read.parquet(f"{tmp_path}/mixture"), "position")
    assert positions == list(zip(range(len(texts))))


def test_page_texts_match_article_content(spark, sample_tables):
    expected = []
    for page_id, url, page_html in table(
        sample_tables, "pages", "page_id", "url", "html"
    ):
        parts = re.split(
            "</?(?:h1|p)>", re.search("(?s)<article>(.*)</article>", page_html)[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<.*?>", " ", part)).split())
            for part in parts
        )
        expected.append(
            (page_id, url, text := "\n\n".join(filter(None, blocks)), len(text))
        )
    assert rows(queries.page_texts(spark, sample_tables)) == expected
