"""A hierarchical index for Hamming range search over 64-bit patterns.

See Tang et al., "Efficient Processing of Hamming-Distance-Based Similarity-Search Queries Over
MapReduce", 2015. Patterns that are close in Gray order agree on many bits. A parent node stores
the bits common to all its children, so a search compares them once for the whole subtree and
prunes the subtree as soon as the Hamming distance accumulated along its path exceeds the radius.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, shiftrightunsigned

_FAN_OUT = 4
_PATHS_PER_STEP = 1 << 15


def with_gray_rank(df: DataFrame, code_col: str) -> DataFrame:
    """Add ``gray_rank``, a sort key that puts the 64-bit ``code_col`` in reflected Gray order."""
    rank = col("gray_rank")
    df = df.withColumn("gray_rank", col(code_col))
    for shift in (1, 2, 4, 8, 16, 32):
        df = df.withColumn(
            "gray_rank", rank.bitwiseXOR(shiftrightunsigned(rank, shift))
        )
    # The rank is unsigned, so flip the sign bit to make it sort correctly as a signed long.
    return df.withColumn("gray_rank", rank.bitwiseXOR(lit(-1 << 63)))


def common_bit_pattern(
    bits: np.ndarray, masks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bits common to all patterns along the last axis, and their mask."""
    ones = np.bitwise_and.reduce(bits & masks, axis=-1)
    zeros = np.bitwise_and.reduce(~bits & masks, axis=-1)
    return ones, ones | zeros


def full_masks(fingerprints: np.ndarray) -> np.ndarray:
    """Return an all-ones mask for each fingerprint, marking every bit as known."""
    return ~np.zeros_like(fingerprints)


class GrayIndex:
    """A tree index whose leaves are one or more unsigned masked patterns in Gray order."""

    def __init__(self, bits: np.ndarray, masks: np.ndarray) -> None:
        # Levels are stored root first, each with one row of children per parent node. A child's
        # mask excludes the bits already covered by its ancestors.
        self._levels: list[tuple[np.ndarray, np.ndarray, int]] = []
        while (size := len(bits)) > 1:
            padding = (0, -size % _FAN_OUT)
            child_bits = np.pad(bits, padding, "edge").reshape(-1, _FAN_OUT)
            child_masks = np.pad(masks, padding, "edge").reshape(-1, _FAN_OUT)
            bits, masks = common_bit_pattern(child_bits, child_masks)
            self._levels.insert(0, (child_bits, child_masks & ~masks[:, None], size))
        self._levels.insert(0, (bits[:, None], masks[:, None], 1))

    def search(
        self, queries: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield query and leaf indices for all pairs that differ in at most ``radius`` known bits.

        Traversal is depth-first in bounded batches, so memory does not grow with the match count.
        """
        num_queries = len(queries)
        stack = [
            (
                0,
                np.arange(num_queries),
                np.zeros(num_queries, np.int64),
                np.zeros(num_queries, np.uint8),
            )
        ]
        while stack:
            depth, *paths = stack.pop()
            if len(paths[0]) > _PATHS_PER_STEP:
                stack.append((depth, *(column[_PATHS_PER_STEP:] for column in paths)))
            query_idx, parent_idx, distances = (
                column[:_PATHS_PER_STEP] for column in paths
            )
            bits, masks, size = self._levels[depth]
            diff_bits = (queries[query_idx, None] ^ bits[parent_idx]) & masks[
                parent_idx
            ]
            distances = distances[:, None] + np.bitwise_count(diff_bits)
            child_idx = parent_idx[:, None] * _FAN_OUT + np.arange(bits.shape[1])
            matches = np.nonzero((distances <= radius) & (child_idx < size))
            if not len(matches[0]):
                continue
            if depth + 1 == len(self._levels):
                yield query_idx[matches[0]], child_idx[matches]
            else:
                stack.append(
                    (
                        depth + 1,
                        query_idx[matches[0]],
                        child_idx[matches],
                        distances[matches],
                    )
                )
