"""Tests for counting quotient filters and byte-exact deduplication."""

from collections import Counter

import duckdb
import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, xxhash64

from moodwire.llm.exact_dedup import (
    drop_exact_duplicates,
    mark_exact_duplicates,
    find_duplicate_fingerprints,
)
from moodwire.llm.queries import get_reference_sql
from moodwire.llm.quotient_filter import CountingQuotientFilter
from tests.comparison import rows
from tests.llm import corpora

MAX_UINT64 = 2**64 - 1
FINGERPRINTS = (
    st.integers(0, MAX_UINT64)
    | st.integers(0, 5)
    | st.integers(MAX_UINT64 - 5, MAX_UINT64)
)


@given(
    st.lists(st.lists(FINGERPRINTS, min_size=1, max_size=80), min_size=1, max_size=5)
)
def test_filter_serialization_and_merge_preserve_counts(batches):
    serialized = [
        CountingQuotientFilter.of(np.array(batch, np.uint64)).to_bytes()
        for batch in batches
    ]
    merged = CountingQuotientFilter.merged(
        [*map(CountingQuotientFilter.from_bytes, serialized)]
    )
    expected = Counter(fingerprint for batch in batches for fingerprint in batch)
    assert list(zip(*(column.tolist() for column in merged.items()))) == sorted(
        expected.items()
    )


def test_hot_fingerprint_uses_two_slots():
    cqf = CountingQuotientFilter.of(np.full(1_000_000, 7, np.uint64))
    assert np.count_nonzero(cqf.slots) == 2 and cqf.items()[1].tolist() == [1_000_000]


def test_small_filters_find_duplicates_across_partitions(spark):
    hashes_df = spark.range(5000, numPartitions=5).select(xxhash64(col("id") % 4000))
    expected = rows(spark.range(1000).select(xxhash64("id")))
    assert (
        rows(find_duplicate_fingerprints(hashes_df.toDF("fingerprint"), capacity=400))
        == expected
    )


@pytest.mark.parametrize("fingerprint_bits", [2, 64])
def test_groups_by_exact_bytes_despite_hash_collisions(spark, fingerprint_bits):
    near_duplicates = ["same", "Same", "same ", "café", "café"]
    texts = near_duplicates + ["hot"] * 50 + [corpora.generate_text(12_000) + "!"]
    documents_df = corpora.documents(
        spark, corpora.odd_rows() + list(enumerate(texts, 100))
    )
    marked_df = mark_exact_duplicates(documents_df, fingerprint_bits)
    with duckdb.connect() as connection:
        connection.register("documents", documents_df.toArrow())
        expected = [
            row[:4]
            for row in connection.sql(get_reference_sql("exact_duplicates")).fetchall()
        ]
    assert rows(
        marked_df, "doc_id", "keep_id", "group_size", "kept"
    ) == corpora.collect_sorted(expected)


def test_keeps_one_row_per_text_and_preserves_columns(spark):
    input_rows = [
        (1, "a"),
        (2, "a"),
        (2, "a"),
        (None, "a"),
        (3, None),
        (4, ""),
        (5, "b"),
        (None, "c"),
    ]
    documents_df = corpora.with_clashing_columns(corpora.documents(spark, input_rows))
    deduplicated_df = drop_exact_duplicates(
        documents_df.withColumn("kept", lit("mine"))
    )
    assert rows(deduplicated_df, "doc_id", "text") == [
        (None, "c"),
        (2, "a"),
        (4, ""),
        (5, "b"),
    ]
    assert set(rows(deduplicated_df, "kept")) == {("mine",)}
    corpora.assert_clashing_columns_intact(deduplicated_df)


def test_empty_input_returns_no_rows(spark):
    assert mark_exact_duplicates(corpora.documents(spark, [])).isEmpty()
