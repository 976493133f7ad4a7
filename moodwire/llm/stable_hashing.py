"""p-stable LSH tables for unit vectors, with multi-probe bucket ordering.

See Datar et al., "Locality-Sensitive Hashing Scheme Based on p-Stable Distributions", 2004, and Lv
et al., "Multi-Probe LSH", 2007. A hash is floor(a . v / width + b) with a Gaussian direction a, and
a bucket is a tuple of hashes. Projections of two vectors at distance r differ by a normal variable
with standard deviation r, which gives the probability that a perturbed bucket holds a neighbour.
"""

import math

import numpy as np

_WIDTH = 3.0
_STEPS = np.arange(-2, 3)


class StableHashes:
    """``tables`` LSH tables with ``hashes`` hash functions each. A bucket id is a single long."""

    def __init__(self, dimensions: int, tables: int, hashes: int, seed: int) -> None:
        rng = np.random.default_rng(seed)
        self._directions = rng.normal(size=(dimensions, tables * hashes)) / _WIDTH
        self._shifts = rng.random((tables, hashes))
        self._factors = rng.integers(1 << 63, size=(tables, hashes))
        self._table_names = rng.integers(1 << 63, size=tables)

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each unit vector's bucket id in each table."""
        slots = np.floor(self._project(unit_vectors)).astype(np.int64)
        return self._table_names + (slots * self._factors).sum(axis=-1)

    def probes(
        self, unit_vector: np.ndarray, distance: float, target_recall: float
    ) -> np.ndarray:
        """Return buckets by descending probability of containing a neighbour at ``distance``.

        The sequence ends once the probability of finding that neighbour reaches ``target_recall``.
        """
        projection = self._project(unit_vector[None])[0, ..., None]
        slots = np.floor(projection) + _STEPS
        edges = np.append(slots, slots[..., -1:] + 1, axis=-1) - projection
        scale = max(distance, 1e-6) / _WIDTH * math.sqrt(2)
        slot_probs = np.diff(np.vectorize(math.erf)(edges / scale))
        slot_probs /= slot_probs.sum(axis=-1, keepdims=True)
        hash_terms = slots.astype(np.int64) * self._factors[..., None]
        beam_width = 16
        while True:
            probs, buckets = self._likeliest(slot_probs, hash_terms, beam_width)
            meets_recall = (
                1 - np.prod(1 - probs.cumsum(axis=1), axis=0) >= target_recall
            )
            if meets_recall.any() or probs.shape[1] < beam_width:
                cutoff = meets_recall.argmax() + 1 if meets_recall.any() else beam_width
                return buckets[:, :cutoff].ravel()[
                    np.argsort(-probs[:, :cutoff], axis=None)
                ]
            beam_width *= 4

    def _project(self, unit_vectors: np.ndarray) -> np.ndarray:
        return (unit_vectors @ self._directions).reshape(
            -1, *self._shifts.shape
        ) + self._shifts

    def _likeliest(
        self, slot_probs: np.ndarray, hash_terms: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the probabilities and ids of each table's top ``beam_width`` buckets, best first.

        Hashes are independent, so beam search is exact: a top bucket always extends a top prefix.
        """
        tables, hashes, _ = slot_probs.shape
        probs, buckets = np.ones((tables, 1)), self._table_names[:, None]
        for i in range(hashes):
            probs = (probs[:, :, None] * slot_probs[:, None, i]).reshape(tables, -1)
            buckets = (buckets[:, :, None] + hash_terms[:, None, i]).reshape(tables, -1)
            top_indices = np.argsort(-probs, axis=1, kind="stable")[:, :beam_width]
            probs, buckets = (
                np.take_along_axis(arr, top_indices, 1) for arr in (probs, buckets)
            )
        return probs, buckets
