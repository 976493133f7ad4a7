"""Approximate nearest neighbour search by cosine similarity, using multi-probe p-stable LSH.

The buckets of all hash tables are distributed across bounded-size partitions (cells), and a query
is routed only to the cells containing the buckets it probes. It probes its own buckets first. The
k-th best match there bounds the distance to its true neighbours, which determines how many
perturbed buckets it must probe to reach the target recall. The recall guarantee is therefore
independent of data distribution and size; only the cost varies.

Duplicate vectors have equal scores, and ties are broken by ascending id, so their order is the
same for every query. A large group of duplicates therefore costs no more to search than a few.
"""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    exists,
    explode,
    first,
    forall,
    inline,
    least,
    lit,
    mode,
    pmod,
    sequence,
    size,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_type

from moodwire.llm.reranking import MATCH_SCHEMA, as_matrix, lengths, search_cell
from moodwire.llm.stable_hashing import StableHashes
from moodwire.llm.tasks import Batches, map_batches
from moodwire.plans.groups import top_k
from moodwire.plans.lineage import materialize
from moodwire.session import parallelism

TABLES = 12
SUCCESS = 0.97

_VECTORS_PER_BUCKET = 16
_COMPONENTS_PER_CELL = 8_000_000


def filter_valid_vectors(
    embeddings: DataFrame, dimensions: int | None = None
) -> DataFrame:
    """Return ``vec_id`` and ``vector`` for rows with an id and a finite, non-zero ``embedding``."""
    vector = col("embedding")
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    is_valid = col("vec_id").isNotNull() & is_finite & exists(vector, lambda x: x != 0)
    if dimensions is not None:
        is_valid &= size(vector) == dimensions
    return embeddings.where(is_valid).select(
        col("vec_id").cast("long"), vector.alias("vector")
    )


class HashIndex:
    """An LSH index over the ``vec_id`` and ``embedding`` columns. Other columns are ignored.

    A row is skipped if its id is null, or if its vector is null, all zeros, contains a null or
    non-finite component, or does not have the most common dimensionality. Rows are deduplicated by
    id, keeping the maximum vector. An index built from empty input returns no matches.
    """

    def __init__(
        self, embeddings: DataFrame, tables: int = TABLES, seed: int = 0
    ) -> None:
        most_common_dim = mode(size("vector"), deterministic=True)
        self._dimensions = (
            filter_valid_vectors(embeddings).agg(most_common_dim).first()[0] or 1
        )
        self._vectors = materialize(self._rows(embeddings))
        num_vectors = self._vectors.count()
        num_hashes = max(2, (num_vectors // _VECTORS_PER_BUCKET).bit_length())
        self._family = hash_family = StableHashes(
            self._dimensions, tables, num_hashes, seed
        )
        min_cells = num_vectors * tables * self._dimensions // _COMPONENTS_PER_CELL + 1
        self._cells = max(parallelism(embeddings.sparkSession), min_cells)
        self._hashed = materialize(
            _with_buckets(
                self._vectors, lambda unit_vectors, _: hash_family.buckets(unit_vectors)
            )
        )
        self._cell_entries = num_vectors * tables // self._cells + 1

    def search(
        self, queries: DataFrame, k: int, target_recall: float = SUCCESS
    ) -> DataFrame:
        """Return the approximate top ``k`` neighbours of each query.

        The output columns are ``query_id``, 1-based ``rank``, ``vec_id`` and exact cosine ``score``.
        Queries follow the same schema and validation as indexed rows, and never match their own id.
        Each true neighbour is found with probability at least ``target_recall``. Ties are broken by
        ascending id. Queries with fewer than ``k`` matches fall back to a full scan.
        """
        if k < 1 or not 0 < target_recall < 1:
            raise ValueError("k must be positive, and success between 0 and 1")
        hash_family = self._family
        queries = materialize(self._rows(queries))
        candidates_df = materialize(self.contenders(k))
        splits_df = self._overfull_buckets(candidates_df)

        def get_perturbed_buckets(
            unit_vectors: np.ndarray, batch: pa.RecordBatch
        ) -> Iterator[np.ndarray]:
            distances = np.sqrt(np.maximum(2 - 2 * batch["score"].to_numpy(), 0))
            return (
                hash_family.probes(*query, target_recall)
                for query in zip(unit_vectors, distances, strict=True)
            )

        hashed_df = _with_buckets(
            queries, lambda unit_vectors, _: hash_family.buckets(unit_vectors)
        )
        first_pass_df = materialize(
            _ranked(self._probe(candidates_df, splits_df, hashed_df, k), k)
        )
        bounds_df = _with_kth_score(queries, first_pass_df, k).fillna({"score": 0.0})
        repartitioned_df = bounds_df.repartition(self._cells, "vec_id")
        second_pass_df = self._probe(
            candidates_df,
            splits_df,
            _with_buckets(repartitioned_df, get_perturbed_buckets),
            k,
        )
        matches_df = materialize(
            _ranked(second_pass_df.unionByName(first_pass_df.drop("rank")), k)
        )
        fallback_queries_df = (
            _with_kth_score(queries, matches_df, k).where("score IS NULL").drop("score")
        )
        if fallback_queries_df.isEmpty():
            return matches_df
        scan_matches_df = self._scan(
            candidates_df.drop("buckets"), fallback_queries_df, k
        )
        return _ranked(scan_matches_df.unionByName(matches_df.drop("rank")), k)

    def search_exactly(self, queries: DataFrame, k: int) -> DataFrame:
        """Return the exact top ``k`` neighbours by brute force, in the same format as ``search``."""
        return _ranked(self._scan(self._vectors, self._rows(queries), k), k)

    def contenders(self, k: int) -> DataFrame:
        """Return the indexed rows that are candidates for any query's top ``k``.

        A row with ``k + 1`` lower-id duplicates cannot qualify, even if one is the query itself.
        """
        return top_k(self._hashed, ["vector"], ["vec_id"], k + 1).drop("place")

    def _rows(self, embeddings: DataFrame) -> DataFrame:
        valid_df = filter_valid_vectors(embeddings, self._dimensions)
        return valid_df.groupBy("vec_id").agg(F.max("vector").alias("vector"))

    def _overfull_buckets(self, candidates_df: DataFrame) -> DataFrame:
        """Return the split count (``pieces``) for skewed buckets larger than a quarter of a cell.

        There are fewer than four such buckets per cell, so the result is small enough to broadcast.
        """
        sizes_df = (
            candidates_df.select(explode("buckets").alias("bucket"))
            .groupBy("bucket")
            .count()
        )
        num_splits = least(
            ceil(4 * col("count") / self._cell_entries), lit(self._cells)
        )
        skewed_df = sizes_df.select("bucket", num_splits.alias("pieces")).where(
            "pieces > 1"
        )
        return broadcast(materialize(skewed_df))

    def _probe(
        self, candidates_df: DataFrame, splits_df: DataFrame, queries: DataFrame, k: int
    ) -> DataFrame:
        """Find matches in each query's ``buckets``.

        Skewed buckets are salted: each candidate goes to one split, and queries go to all splits.
        """

        def explode_buckets(df: DataFrame, is_query: bool) -> DataFrame:
            bucket = explode("buckets").alias("bucket")
            exploded_df = df.select(
                "vec_id", "vector", bucket, lit(is_query).alias("is_query")
            )
            return exploded_df.join(splits_df, "bucket", "left").fillna({"pieces": 1})

        candidate_salt = pmod(xxhash64("vec_id"), "pieces")
        all_salts = explode(sequence(lit(0), col("pieces") - 1))
        base_cell = pmod(xxhash64("bucket"), lit(self._cells))
        routed_df = (
            explode_buckets(candidates_df, False)
            .withColumn("piece", candidate_salt)
            .unionByName(explode_buckets(queries, True).withColumn("piece", all_salts))
            .withColumn("cell", ((base_cell + col("piece")) % self._cells).cast("int"))
            .repartitionById(self._cells, "cell")
            .groupBy("cell", "is_query", "vec_id")
            .agg(
                first("vector").alias("vector"), collect_list("bucket").alias("buckets")
            )
        )
        return _matches(routed_df, k)

    def _scan(self, candidates_df: DataFrame, queries: DataFrame, k: int) -> DataFrame:
        """Run a full scan by hash-partitioning candidates and replicating queries to every cell."""
        candidate_cell = pmod(xxhash64("vec_id"), lit(self._cells)).cast("int")
        all_cells = explode(sequence(lit(0), lit(self._cells - 1)))
        candidates_df = candidates_df.withColumns(
            {"cell": candidate_cell, "is_query": lit(False)}
        )
        replicated_df = queries.withColumns({"cell": all_cells, "is_query": lit(True)})
        combined_df = candidates_df.unionByName(replicated_df).withColumn(
            "buckets", lit(None).cast("array<long>")
        )
        return _matches(combined_df.repartitionById(self._cells, "cell"), k)


def recall(matches_df: DataFrame, ground_truth_df: DataFrame) -> float:
    """Return the fraction of true neighbours retrieved, or 1 if the ground truth is empty."""
    join_keys = ["query_id", "vec_id"]
    joined_df = ground_truth_df.join(
        matches_df.select(*join_keys, lit(1).alias("hit")), join_keys, "left"
    )
    hit_rate = joined_df.agg(avg(zeroifnull("hit"))).first()[0]
    return 1.0 if hit_rate is None else hit_rate


def _with_buckets(
    df: DataFrame,
    bucket_fn: Callable[[np.ndarray, pa.RecordBatch], Iterable[np.ndarray]],
) -> DataFrame:
    """Return ``vec_id``, ``vector`` and the ``buckets`` from ``bucket_fn`` on the unit vectors."""
    vector_type = to_arrow_type(df.schema["vector"].dataType)
    schema = pa.schema(
        {"vec_id": pa.int64(), "vector": vector_type, "buckets": pa.list_(pa.int64())}
    )

    def hash_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = as_matrix(batch["vector"])
            buckets = list(bucket_fn(matrix / lengths(matrix)[:, None], batch))
            yield pa.record_batch(
                [batch["vec_id"], batch["vector"], buckets], schema=schema
            )

    return map_batches(df, hash_batches, schema)


def _matches(partitioned_df: DataFrame, k: int) -> DataFrame:
    sorted_df = partitioned_df.sortWithinPartitions("is_query")
    top_k_df = map_batches(
        sorted_df, lambda batches: search_cell(batches, k), MATCH_SCHEMA
    )
    return top_k_df.select("query_id", inline(arrays_zip("vec_id", "score")))


def _ranked(matches_df: DataFrame, k: int) -> DataFrame:
    """Deduplicate matches across cells and hash tables, and rank the top ``k`` per query."""
    deduplicated_df = matches_df.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    top_k_df = top_k(deduplicated_df, ["query_id"], [desc("score"), "vec_id"], k)
    return top_k_df.select("query_id", col("place").alias("rank"), "vec_id", "score")


def _with_kth_score(queries: DataFrame, ranked_df: DataFrame, k: int) -> DataFrame:
    """Add the ``score`` of each query's ``k``-th match, or null if it has fewer than ``k``."""
    kth_scores_df = ranked_df.where(col("rank") == k).select(
        col("query_id").alias("vec_id"), "score"
    )
    return queries.join(kth_scores_df, "vec_id", "left")
