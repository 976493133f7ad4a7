"""Tests that SimHash search with the Gray-order index matches an all-pairs comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from moodwire.llm.gray_index import GrayIndex, full_masks, with_gray_rank
from moodwire.llm.simhash import (
    drop_near_duplicates,
    hamming_links,
    near_duplicate_groups,
    simhash,
)
from tests.comparison import rows
from tests.frames import make_df
from tests.llm import corpora


def to_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def reference_simhash(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    bit_counts = (sum(value >> bit & 1 for value in hashes) for bit in range(64))
    return to_int64(
        sum(1 << bit for bit, count in enumerate(bit_counts) if 2 * count > len(hashes))
    )


def find_connected_components(nodes, edges) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def make_clustered_fingerprints() -> list[int]:
    """Generate fingerprints from random walks of 1-3 bit flips per step, plus one dense cluster."""
    rng, fingerprints = random.Random(3), set()
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(15):
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 3)))
            fingerprints.add(value)
    fingerprints |= {
        sum(1 << bit for bit in rng.sample(range(64), 2)) for _ in range(300)
    }
    return [to_int64(value) for value in fingerprints]


def test_simhash_matches_reference_implementation():
    for text in [
        *corpora.EDGE_CASE_TEXTS,
        "One TWO",
        "ÄB c d e",
        corpora.generate_text(70_000),
    ]:
        assert simhash((text or "").encode(), 3) == reference_simhash(text)


def test_neighbours_in_gray_order_differ_in_one_bit(spark):
    codes_df = make_df(spark, "code long", [(to_int64(n << 58),) for n in range(64)])
    ordered = [
        row.code
        for row in with_gray_rank(codes_df, "code").orderBy("gray_rank").collect()
    ]
    assert ordered[0] == 0 and set(map(distance, ordered, ordered[1:])) == {1}


@pytest.mark.parametrize("size", [1, 2, 5, 800])
def test_radius_search_matches_brute_force(size):
    fingerprints = np.sort(
        np.array(make_clustered_fingerprints()[:size]).view(np.uint64)
    )
    batches = GrayIndex(fingerprints, full_masks(fingerprints)).search(fingerprints, 4)
    actual = sorted([query, leaf] for batch in batches for query, leaf in zip(*batch))
    assert (
        actual
        == np.argwhere(
            np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 4
        ).tolist()
    )


@pytest.mark.parametrize("radius", [2, 3])
def test_hamming_links_preserve_connectivity_across_blocks(spark, radius):
    fingerprints = make_clustered_fingerprints()
    fingerprints_df = make_df(
        spark, "fingerprint long", [(value,) for value in fingerprints]
    )
    expected = [
        pair for pair in combinations(fingerprints, 2) if distance(*pair) <= radius
    ]
    actual = rows(hamming_links(fingerprints_df, radius, block_size=40))
    assert find_connected_components(fingerprints, actual) == find_connected_components(
        fingerprints, expected
    )


def test_groups_and_deduplicates_edge_case_rows(spark):
    base_text = corpora.generate_text(3000, seed=5)
    near_duplicates = [(200 + n, base_text.upper() + " extra" * n) for n in range(6)]
    input_rows = (
        corpora.odd_rows()
        + near_duplicates
        + [(300 + n, corpora.generate_text(50, n)) for n in range(20)]
    )
    doc_fingerprints = [
        (doc_id, reference_simhash(text)) for doc_id, text in input_rows
    ]
    nodes = {value for _, value in doc_fingerprints}
    groups = find_connected_components(
        nodes, (pair for pair in combinations(nodes, 2) if distance(*pair) <= 2)
    )
    min_id_by_group = {
        group: min(
            (i for i, value in doc_fingerprints if value in group and i is not None),
            default=None,
        )
        for group in groups.values()
    }
    assert max(map(len, min_id_by_group)) > 1
    documents_df = corpora.with_clashing_columns(corpora.documents(spark, input_rows))
    expected = [
        (doc_id, value, min_id_by_group[groups[value]])
        for doc_id, value in doc_fingerprints
    ]
    assert rows(near_duplicate_groups(documents_df)) == corpora.collect_sorted(expected)
    deduplicated_df = drop_near_duplicates(documents_df)
    assert rows(deduplicated_df, "doc_id") == corpora.collect_sorted(
        zip(min_id_by_group.values())
    )
    corpora.assert_clashing_columns_intact(deduplicated_df)


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(corpora.documents(spark, [])).isEmpty()
