"""Tests that every prefix of a mixture keeps each source within one block of its target share."""

from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st

from moodwire.llm.mixing import (
    sample_mixture,
    earliest_deadline_first,
    mix_sources,
    tempered_weights,
)
from tests.comparison import rows
from tests.llm import corpora

SOURCE_SIZES = {"web": 600, "books": 90, "code": 7, None: 30}


def make_corpus(spark, num_partitions=3):
    sources = [source for source, size in SOURCE_SIZES.items() for _ in range(size)]
    input_rows = [(n, f"text {n}", None, source) for n, source in enumerate(sources)]
    return corpora.documents(spark, input_rows, num_partitions)


def max_lag(schedule: list, weights: dict) -> Fraction:
    counts = Counter()
    total = sum(weights.values())
    lags = [0]
    for step, source in enumerate(schedule, 1):
        counts[source] += 1
        lags += [abs(counts[s] - Fraction(w * step, total)) for s, w in weights.items()]
    return max(lags)


@given(st.lists(st.integers(1, 30), min_size=1, max_size=6))
def test_schedule_lag_stays_under_one_block(weights):
    schedule = [source for source, _ in earliest_deadline_first(weights)]
    assert (
        len(schedule) == sum(weights)
        and max_lag(schedule * 2, dict(enumerate(weights))) < 1
    )


@given(
    st.lists(st.integers(1, 30) | st.integers(1, 3000), min_size=1, max_size=12),
    st.integers(0, 500),
)
def test_schedule_from_offset_matches_slice_of_full_schedule(weights, start):
    full_schedule = list(earliest_deadline_first(weights, 0, start + 60))
    assert (
        list(earliest_deadline_first(weights, start, start + 60))
        == full_schedule[start:]
    )


@pytest.mark.parametrize(
    "block_size, length", [(1, None), (4, None), (5, 13), (3, 2000)]
)
def test_mixture_follows_weights_with_contiguous_positions(spark, block_size, length):
    weights = {"web": 10, "books": 6, "code": 2, None: 4}
    mixed_df = mix_sources(
        make_corpus(spark), weights | {"absent": 9}, length, block_size
    )
    result_rows = mixed_df.orderBy("position").collect()
    assert [row.position for row in result_rows] == list(range(length or 727))
    assert all(row.release <= row.slot < row.deadline for row in result_rows)
    assert max_lag([row.source for row in result_rows], weights) < block_size
    for source, size in SOURCE_SIZES.items():
        samples = [row for row in result_rows if row.source == source]
        assert [row.epoch for row in samples] == [
            n // size for n in range(len(samples))
        ]
        assert len({(row.doc_id, row.epoch) for row in samples}) == len(samples)


def test_order_depends_on_seed_not_partitioning(spark):
    def collect_mixture(num_partitions, seed):
        mixed_df = mix_sources(
            make_corpus(spark, num_partitions),
            {"web": 1, "code": 1, "books": 0},
            seed=seed,
        )
        return rows(mixed_df, "position", "doc_id", "source")

    assert (
        (baseline := collect_mixture(1, 0))
        == collect_mixture(7, 0)
        != collect_mixture(1, 1)
    )
    assert {source for *_, source in baseline} == {"web", "code"}


def test_tempering_flattens_weights_subject_to_max_epochs(spark):
    assert (
        dict(tempered_weights(make_corpus(spark), exponent=1).collect()) == SOURCE_SIZES
    )
    uniform = dict(
        tempered_weights(make_corpus(spark), exponent=0, max_epochs=100).collect()
    )
    assert uniform == dict.fromkeys(SOURCE_SIZES, 1)
    capped = dict(
        tempered_weights(make_corpus(spark), exponent=0, max_epochs=3).collect()
    )
    assert capped["code"] < capped[None] < capped["books"] == capped["web"]


def test_sources_smaller_than_a_block_keep_their_own_weights(spark):
    documents_df = spark.range(1000).selectExpr(
        "id AS doc_id", "'' AS text", "if(id < 600, 'web', string(id)) AS source"
    )
    weights_df = tempered_weights(documents_df, exponent=1)
    assert dict(weights_df.collect()) == {"web": 600} | {
        str(n): 1 for n in range(600, 1000)
    }
    assert rows(mix_sources(documents_df, weights_df), "doc_id") == rows(
        documents_df, "doc_id"
    )
    subset_weights_df = tempered_weights(
        documents_df.filter("doc_id <= 600"), exponent=1
    )
    assert dict(subset_weights_df.collect()) == {"web": 600, "600": 1}


@pytest.mark.parametrize(
    "tail, block_size",
    [([4] * 15_000, 4), ([1, 2, 9] * 6_000, 1)],
    ids=["even", "uneven"],
)
def test_thousands_of_sources_follow_their_unrounded_weights(spark, tail, block_size):
    sizes = {"hot": 30_000} | {f"site {n}": size for n, size in enumerate(tail)}
    documents_df = (
        spark.createDataFrame(list(sizes.items()), "source string, size int")
        .selectExpr("explode(sequence(1, size)) AS doc_id", "'' AS text", "source")
        .localCheckpoint()
    )
    schedule = rows(
        mix_sources(documents_df, tempered_weights(documents_df)), "position", "source"
    )
    assert [position for position, _ in schedule] == list(range(sum(sizes.values())))
    total = sum(size**0.5 for size in sizes.values())
    shares = {source: size**0.5 / total for source, size in sizes.items()}
    counts, lags = Counter(), []
    for position, source in schedule:
        lags.append(shares[source] * position - counts[source])
        counts[source] += 1
        lags.append(counts[source] - shares[source] * (position + 1))
    lags += [share * len(schedule) - counts[source] for source, share in shares.items()]
    max_observed_lag = max(lags)
    assert max_observed_lag < block_size


def test_samples_edge_case_rows_once_and_preserves_columns(spark):
    documents_df = corpora.with_clashing_columns(
        corpora.documents(spark, corpora.odd_rows())
    )
    sampled_df = sample_mixture(documents_df, tempered_weights(documents_df))
    assert sampled_df.columns == documents_df.columns
    assert rows(sampled_df, "doc_id", "text") == corpora.collect_sorted(
        corpora.odd_rows()
    )
    corpora.assert_clashing_columns_intact(sampled_df)


def test_text_is_shuffled_once_for_mixing_and_once_for_sorting(spark, capsys):
    def count_text_shuffles(df):
        df.explain("formatted")
        plan_nodes = capsys.readouterr().out.split("\n\n")[1:]
        return sum(
            ") Exchange\n" in node and "_carried1#" in node for node in plan_nodes
        )

    weights = {"web": 2, "books": 1}
    assert count_text_shuffles(mix_sources(make_corpus(spark), weights)) == 1
    assert count_text_shuffles(sample_mixture(make_corpus(spark), weights)) == 2


def test_rows_with_same_id_and_text_are_each_sampled_once_per_epoch(spark):
    input_rows = [
        (n % 2 or None, "same", f"language {n % 30}", "web") for n in range(40)
    ]
    mixed_df = mix_sources(corpora.documents(spark, input_rows), {"web": 1}, length=80)
    expected = [(epoch, lang) for epoch in (0, 1) for _, _, lang, _ in input_rows]
    assert rows(mixed_df, "epoch", "lang") == sorted(expected)


def test_empty_input_returns_no_rows(spark):
    empty_df = corpora.documents(spark, [])
    assert mix_sources(empty_df, tempered_weights(empty_df)).isEmpty()
    assert mix_sources(empty_df, {"web": 1}, length=10).isEmpty()
