"""Tests that shards are balanced by byte size, sorted by key and numbered contiguously."""

from collections import Counter
from itertools import accumulate, groupby

import pytest
from pyspark.sql.functions import coalesce, lit, xxhash64

from moodwire.llm.sharding import TOLERANCE, assign_shards, write_shards
from tests.comparison import rows
from tests.llm import corpora


def varied_rows() -> list[tuple]:
    """Generate rows with varying text lengths, a third of which share the same text."""
    return [
        (n, corpora.generate_text(20 if n % 3 == 0 else n % 41, n % 3 and n))
        for n in range(3000)
    ]


@pytest.mark.parametrize(
    "given, shards",
    [(varied_rows, 1), (varied_rows, 3), (varied_rows, 24), (corpora.odd_rows, 24)],
)
def test_shard_boundaries_are_within_tolerance(spark, given, shards):
    documents_df = corpora.with_clashing_columns(corpora.documents(spark, given()))
    sharded_df = assign_shards(documents_df, shards)
    result = sharded_df.withColumn("hash", xxhash64(coalesce("text", lit(""))))
    result = sorted(result.collect(), key=lambda row: (row.shard, row.slot))
    assert corpora.collect_sorted(
        (row.doc_id, row.text) for row in result
    ) == corpora.collect_sorted(given())
    assert all(row.size == len((row.text or "").encode()) + 8 for row in result)
    keys = [(row.hash, row.doc_id) for row in result]
    assert keys == corpora.collect_sorted(keys)
    for _, shard_rows in groupby(result, lambda row: row.shard):
        assert all(row.slot == i for i, row in enumerate(shard_rows))
    sizes = [
        sum(row.size for row in result if row.shard == shard) for shard in range(shards)
    ]
    mean_size = sum(row.size for row in result) / shards
    row_counts = Counter((row.doc_id, row.text, row.size) for row in result)
    max_error = (
        max(
            TOLERANCE * mean_size,
            max(n * size for (*_, size), n in row_counts.items()) / 2,
        )
        + 1
    )
    assert all(
        abs(offset - mean_size * n) <= max_error
        for n, offset in enumerate(accumulate(sizes), 1)
    )
    corpora.assert_clashing_columns_intact(sharded_df)


def test_documents_are_shuffled_once(spark, capsys):
    assign_shards(corpora.documents(spark, varied_rows()).cache(), 5).explain()
    plan = capsys.readouterr().out.partition("InMemoryRelation")[0]
    assert plan.count("Exchange") == 1
    spark.catalog.clearCache()


def test_written_shards_are_plain_parquet(spark, tmp_path):
    write_shards(
        corpora.documents(spark, varied_rows()), path := str(tmp_path / "shards"), 3
    )
    stored_df = spark.read.parquet(path)
    assert rows(stored_df, "doc_id", "text") == varied_rows()
    assert rows(stored_df.select("shard").distinct()) == [(0,), (1,), (2,)]


def test_handles_empty_input_and_identical_rows(spark):
    assert assign_shards(corpora.documents(spark, []), 4).isEmpty()
    sharded_df = assign_shards(corpora.documents(spark, [(1, "same")] * 3), 4)
    assert rows(sharded_df, "slot") == [(0,), (1,), (2,)]
