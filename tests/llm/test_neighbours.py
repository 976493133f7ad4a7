"""Tests comparing LSH nearest-neighbour search with brute-force search."""

import math

import numpy as np
import pytest

from moodwire.llm.neighbours import HashIndex, recall
from moodwire.llm.stable_hashing import StableHashes
from tests.comparison import rows
from tests.frames import make_df
from tests.llm import corpora

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def find_exact_neighbours(
    vectors: np.ndarray, query_stride: int, k: int
) -> dict[tuple[int, int], float]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    top_k_scores = {}
    for query_id in range(0, len(unit_vectors), query_stride):
        scores = (unit_vectors * unit_vectors[query_id]).sum(axis=1)
        ranked_ids = [
            i for i in np.argsort(-scores, kind="stable").tolist() if i != query_id
        ]
        top_k_scores |= {
            (query_id, vec_id): scores[vec_id] for vec_id in ranked_ids[:k]
        }
    return top_k_scores


def test_probes_start_at_query_buckets_and_expand_with_distance():
    family = StableHashes(16, tables=4, hashes=8, seed=0)
    unit_vector = np.full(16, 0.25)
    near_probes, far_probes = (
        family.probes(unit_vector, distance, 0.95) for distance in (0.0, 1.0)
    )
    assert (
        set(near_probes) == set(family.buckets(unit_vector[None])[0]) < set(far_probes)
    )
    assert len(set(far_probes)) == len(far_probes)


def test_probe_hit_rate_matches_target_recall():
    query = np.array([1.0, 0.0])
    neighbour = np.array([0.5, math.sqrt(0.75)])
    families = [StableHashes(2, tables=3, hashes=8, seed=seed) for seed in range(400)]
    hits = [
        np.isin(f.buckets(neighbour[None]), f.probes(query, 1.0, 0.8)).any()
        for f in families
    ]
    assert 0.75 < np.mean(hits) < 0.9


def test_recall_with_skewed_buckets(spark):
    vectors = np.random.default_rng(0).normal(size=(3000, 24))
    vectors[:700] = vectors[0] + 0.01 * vectors[:700]
    vectors[700:1000] = vectors[0]
    embeddings_df = make_df(spark, EMBEDDINGS_SCHEMA, list(enumerate(vectors.tolist())))
    index = HashIndex(embeddings_df)
    queries_df = embeddings_df.filter("vec_id % 25 = 0")
    approx_df = index.search(queries_df, 5)
    exact_df = index.search_exactly(queries_df, 5)
    scores = {
        (query_id, vec_id): score for query_id, _, vec_id, score in rows(exact_df)
    }
    assert scores == pytest.approx(find_exact_neighbours(vectors, 25, 5))
    assert approx_df.count() == 600 and recall(approx_df, exact_df) >= 0.9
    assert recall(exact_df.filter("rank <= 2"), exact_df) == pytest.approx(0.4)
    tied_rows = rows(approx_df.filter("query_id = 725"), "rank", "vec_id")
    assert tied_rows == [(1, 0), (2, 700), (3, 701), (4, 702), (5, 703)]


def test_duplicate_vector_candidates_are_limited_to_lowest_ids(spark):
    vectors = np.random.default_rng(1).normal(size=(900, 8))
    vectors[300:] = vectors[300]
    embeddings_df = make_df(spark, EMBEDDINGS_SCHEMA, list(enumerate(vectors.tolist())))
    index = HashIndex(embeddings_df)
    queries_df = embeddings_df.filter("vec_id >= 300")
    assert rows(index.contenders(5), "vec_id") == [(n,) for n in range(306)]
    assert rows(index.search(queries_df, 5)) == rows(
        index.search_exactly(queries_df, 5)
    )


def test_skips_invalid_rows_and_returns_all_neighbours_when_fewer_than_k(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [-1e300, 0.0]),
        (2, [0.0, 1e-300]),
        (3, [3.0, 4.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0],
    ]
    input_rows = [
        *valid_rows,
        valid_rows[3],
        *enumerate(invalid_vectors, 10),
        (None, [1.0, 0.0]),
    ]
    embeddings_df = corpora.with_clashing_columns(
        make_df(spark, EMBEDDINGS_SCHEMA, input_rows)
    )
    result_df = HashIndex(embeddings_df).search(
        embeddings_df.filter("vec_id = 0 OR vec_id >= 10"), 5
    )
    assert rows(result_df) == [(0, 1, 3, 0.6), (0, 2, 2, 0.0), (0, 3, 1, -1.0)]


def test_empty_input_returns_no_rows(spark):
    empty_df = make_df(spark, EMBEDDINGS_SCHEMA, [])
    assert HashIndex(empty_df).search(empty_df, 5).isEmpty()
