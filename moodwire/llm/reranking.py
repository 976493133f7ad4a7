"""Exact cosine reranking of the candidates in one cell of a hash index."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from moodwire.llm.tasks import Batches

MATCH_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.list_(pa.int64()),
        "score": pa.list_(pa.float64()),
    }
)


def as_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert vectors of equal dimension to the rows of a float64 matrix.

    Each row is scaled by a power of two, preserving cosines and keeping its squares in range.
    """
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def lengths(matrix: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each row."""
    return np.sqrt((matrix * matrix).sum(axis=-1))


def search_cell(batches: Batches, k: int) -> Iterator[pa.RecordBatch]:
    """Yield the top ``k`` members of a cell for each query routed to it.

    Rows have ``vec_id``, ``vector``, ``buckets`` and ``is_query``, and members must come first.
    Members are buffered and queries are streamed. A query with null buckets scans every member.
    """
    members, cell = [], None
    for batch in batches:
        if len(member_batch := batch.filter(pc.invert(batch["is_query"]))):
            members.append(member_batch)
        if members and len(queries := batch.filter(batch["is_query"])):
            cell = cell or _Cell(pa.concat_batches(members))
            ids, vectors = queries["vec_id"].to_numpy(), as_matrix(queries["vector"])
            matches = (
                cell.nearest(*query, k)
                for query in zip(ids, vectors, queries["buckets"])
            )
            yield pa.record_batch([ids, *map(list, zip(*matches))], schema=MATCH_SCHEMA)


class _Cell:
    """In-memory index of a cell's vectors, with entries from all hash tables sorted by bucket."""

    def __init__(self, members: pa.RecordBatch) -> None:
        self._ids = members["vec_id"].to_numpy()
        self._vectors = as_matrix(members["vector"])
        self._lengths = lengths(self._vectors)
        buckets = members["buckets"].flatten().to_numpy()
        order = np.argsort(buckets)
        self._buckets = buckets[order]
        self._rows = pc.list_parent_indices(members["buckets"]).to_numpy()[order]

    def nearest(
        self, query_id: int, query: np.ndarray, buckets: pa.ListScalar, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` candidate ids and cosine scores, breaking ties by smallest id."""
        rows = self._candidates(buckets)
        rows = rows[self._ids[rows] != query_id]
        # Unlike matmul, a row-wise sum rounds identically in every task, which preserves ties.
        scores = (self._vectors[rows] * query).sum(axis=1) / (
            self._lengths[rows] * lengths(query)
        )
        top_indices = np.lexsort((self._ids[rows], -scores))[:k]
        return self._ids[rows[top_indices]], scores[top_indices]

    def _candidates(self, buckets: pa.ListScalar) -> np.ndarray:
        """Return the row indices in the given buckets, deduplicated across hash tables."""
        if not buckets.is_valid:
            return np.arange(len(self._ids))
        bucket_ids = buckets.values.to_numpy()
        starts = np.searchsorted(self._buckets, bucket_ids)
        sizes = np.searchsorted(self._buckets, bucket_ids, side="right") - starts
        entries = np.arange(sizes.sum()) + np.repeat(
            starts - (sizes.cumsum() - sizes), sizes
        )
        return np.unique(self._rows[entries])
