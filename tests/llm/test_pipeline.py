"""Tests that each pipeline stage removes only the bad records injected for that stage."""

from collections import Counter

import corpus_pipeline
from moodwire.llm import mixing
from moodwire.plans.lineage import materialize
from tests.comparison import rows
from tests.llm import corpora


def test_each_stage_produces_expected_rows(spark):
    clean_rows = [
        (n, corpora.generate_text(80, n), "aa", "web" if n < 144 else "books")
        for n in range(160)
    ]
    long_text = corpora.generate_text(12_000, seed=999)
    injected_rows = [
        (200, None, "aa", "web"),
        (201, "404 404 404", "aa", "web"),
        (202, "αβγ δεζ", None, None),
        (-1, clean_rows[0][1], "aa", "web"),
        clean_rows[1],
        (203, long_text, None, "web"),
        (204, long_text.upper() + " more", "aa", "web"),
    ]
    df = input_df = corpora.with_clashing_columns(
        corpora.documents(spark, clean_rows + injected_rows)
    )
    id_counts, removed_ids = Counter(row[0] for row in clean_rows + injected_rows), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        df = materialize(stage(spark, df, ""))
        assert df.dtypes == input_df.dtypes
        previous_counts, id_counts = id_counts, Counter(
            doc_id for (doc_id,) in rows(df, "doc_id")
        )
        removed_ids[name] = sorted(previous_counts - id_counts)
    corpora.assert_clashing_columns_intact(df)
    assert removed_ids["language_id"] == [200, 201, 202]
    assert removed_ids["exact_dedup"] == [-1, 1]
    assert removed_ids["simhash_near_dedup"] == [204]
    # Square-root weighting of 145 web and 16 book documents gives books a quarter of the 161 rows.
    assert (
        id_counts.total() == 161 and abs(df.filter("source = 'books'").count() - 40) < 4
    )
    encoded_df = corpus_pipeline.STAGES[-1][1](spark, df, "")
    assert rows(encoded_df, "doc_id", "round_trips") == [
        (i, True) for i in sorted(id_counts.elements())
    ]


def test_encoding_preserves_mixture_order(spark):
    input_rows = [
        (n, corpora.generate_text(9, n), "aa", "web" if n < 90 else "books")
        for n in range(100)
    ]
    documents_df = corpora.documents(
        spark, [*input_rows, (100, corpora.generate_text(12_000), "aa", "books")]
    )
    expected_df = mixing.mix_sources(
        documents_df, mixing.tempered_weights(documents_df)
    )
    mixed_df = materialize(corpus_pipeline.mix_to_weights(spark, documents_df, ""))
    encoded_df = corpus_pipeline.encode(spark, mixed_df, "")
    assert rows(encoded_df, "position", "doc_id") == rows(
        expected_df, "position", "doc_id"
    )


def test_runs_end_to_end_on_sample_corpus(spark, sample_tables):
    encoded_df = corpus_pipeline.run(spark, sample_tables)
    assert (
        800
        < encoded_df.count()
        == encoded_df.filter("round_trips AND n_tokens > 0").count()
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    corpora.documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
