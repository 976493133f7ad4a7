"""SimHash near-deduplication using a distributed Gray-order index.

Distinct fingerprints are range-partitioned by Gray rank into blocks of roughly equal size, so
duplicates count once and a dense cluster spans many blocks. The upper levels of the index hold
one masked pattern per block and route each fingerprint to the blocks it may match. The lower
levels are built by the tasks that search those blocks. The search has no false negatives.
"""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, to_json, xxhash64

from moodwire.llm.columns import PassthroughColumns, text_bytes
from moodwire.llm.gray_index import (
    GrayIndex,
    full_masks,
    common_bit_pattern,
    with_gray_rank,
)
from moodwire.llm.tasks import Batches, map_batches, map_values
from moodwire.plans.graphs import connected_components
from moodwire.plans.groups import top_k
from moodwire.plans.lineage import materialize
from moodwire.session import parallelism

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
BLOCK_FINGERPRINTS = 1 << 20

_SEED = 42
_SHINGLES_PER_STEP = 65_535
_LINKS_PER_TASK = 250_000
_LONGS = pa.list_(pa.int64())
_BLOCK_SCHEMA = pa.schema(
    {"block": pa.int64(), "bits": pa.int64(), "mask": pa.int64(), "members": _LONGS}
)
_BLOCK_QUERY_SCHEMA = pa.schema({"block": pa.int64(), "queries": _LONGS})
_LINK_SCHEMA = pa.schema({"a": pa.int64(), "b": pa.int64()})


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` (as a long) and ``component_id``.

    Fingerprints within Hamming distance ``max_distance`` are connected. A component's id is its
    smallest ``doc_id``, and is null only if all its ids are null. Null texts and texts with no
    words have fingerprint zero and are matched normally. Texts are never truncated. Duplicate
    rows are preserved, other columns are ignored, and empty input gives empty output.
    """
    fingerprints = _compute_fingerprints(documents, shingle_words)
    roots = _with_component_roots(fingerprints, max_distance)
    component_ids = roots.groupBy("root").agg(
        F.min("first")["doc_id"].alias("component_id")
    )
    # No join input is an aggregate, so Spark can split a skewed component or fingerprint.
    components = roots.join(materialize(component_ids), "root")
    members = fingerprints.join(components, "fingerprint")
    return members.select("document.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per component, the one with the smallest id, with columns unchanged."""
    roots = _with_component_roots(
        _compute_fingerprints(documents, shingle_words), max_distance
    )
    # Spark joins structs field by field. A flat key lets the window and join share one shuffle.
    keep_keys = (
        roots.groupBy("root").agg(to_json(F.min("first")).alias("key")).drop("root")
    )
    passthrough = PassthroughColumns(documents)
    df = passthrough.rows.withColumn(
        "key", to_json(_document_key(passthrough["doc_id"], passthrough["text"]))
    )
    return passthrough.restore(
        top_k(df, ["key"], ["key"], 1).join(keep_keys.hint("merge"), "key")
    )


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute the signed 64-bit SimHash fingerprint of a UTF-8 text.

    ASCII letters are lowercased and words are split on ASCII whitespace. A bit is set if it is set
    in the XXH64 of more than half of the shingles. A text shorter than a shingle is one shingle.
    """
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(chunk := np.fromiter(islice(hashes, _SHINGLES_PER_STEP), "<u8")):
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(chunk)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles), "little", signed=True
    )


def hamming_links(
    fingerprints: DataFrame, max_distance: int, block_size: int = BLOCK_FINGERPRINTS
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connectivity as all pairs within ``max_distance`` bits.

    The ``fingerprint`` column must be unique. Each search returns a spanning forest rather than
    every matching pair. One pattern per block is collected and broadcast, which takes 24 bytes
    per sort task.
    """
    spark = fingerprints.sparkSession
    num_blocks = max(parallelism(spark), fingerprints.count() // block_size + 1)
    ranked = with_gray_rank(fingerprints.select("fingerprint"), "fingerprint")
    ordered = ranked.repartitionByRange(num_blocks, "gray_rank").sortWithinPartitions(
        "gray_rank"
    )
    blocks = materialize(map_batches(ordered, _pack_block, _BLOCK_SCHEMA))
    patterns = np.array(
        sorted(blocks.select("block", "bits", "mask").collect()), np.int64
    )
    patterns_bc = spark.sparkContext.broadcast(patterns)

    def route_queries(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, members in zip(
                batch["block"].to_pylist(), batch["members"], strict=True
            ):
                yield from _route_queries_to_blocks(
                    block, _to_uint64(members), patterns_bc.value, max_distance
                )

    def search_blocks(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch["block"].unique():
                block_rows = batch.filter(pc.equal(batch["block"], block))
                queries = block_rows["queries"].flatten().to_numpy().view(np.uint64)
                yield _spanning_links(
                    queries, _to_uint64(block_rows["members"][0]), max_distance
                )

    blocks = blocks.select("block", "members")
    # Blocks near a dense cluster get many queries; Spark splits these skewed keys across tasks.
    routed = map_batches(blocks, route_queries, _BLOCK_QUERY_SCHEMA).join(
        blocks.hint("merge"), "block"
    )
    return map_batches(routed, search_blocks, _LINK_SCHEMA)


def _document_key(doc_id: Column, text: Column) -> Column:
    """Build a key that disambiguates null or duplicate ids and sorts by id, nulls last."""
    content_hash = xxhash64(text_bytes(text)).alias("content")
    return struct(
        doc_id.isNull().alias("unnamed"), doc_id.alias("doc_id"), content_hash
    )


def _compute_fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")
    fingerprint = map_values(
        documents.sparkSession,
        lambda text: simhash(text, shingle_words),
        pa.int64(),
        text_bytes(),
    )
    document_key = _document_key(col("doc_id"), col("text")).alias("document")
    return materialize(documents.select(document_key, fingerprint.alias("fingerprint")))


def _with_component_roots(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct fingerprint with its ``first`` document and component ``root``."""
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("document").alias("first"))
    )
    edges = materialize(hamming_links(nodes, max_distance))
    # Each task merges its edges locally, so fewer, larger partitions save iterations.
    components = connected_components(
        edges.coalesce(edges.count() // _LINKS_PER_TASK + 1)
    )
    joined = nodes.join(components.toDF("fingerprint", "root"), "fingerprint", "left")
    return joined.withColumn("root", coalesce("root", "fingerprint"))


def _to_uint64(longs: pa.ListScalar) -> np.ndarray:
    return longs.values.to_numpy().view(np.uint64)


def _pack_block(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Pack a sorted partition into one row, with the common bit pattern of its fingerprints."""
    if chunks := [batch["fingerprint"].to_numpy() for batch in batches]:
        members = np.concatenate(chunks)
        bits, mask = common_bit_pattern(members, full_masks(members))
        block = TaskContext.get().partitionId()
        yield pa.record_batch(
            [[block], [bits], [mask], [members]], schema=_BLOCK_SCHEMA
        )


def _route_queries_to_blocks(
    source_block: int, members: np.ndarray, patterns: np.ndarray, max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield the members that may match each block's pattern, starting at ``source_block``.

    Matching is symmetric, so earlier blocks can be skipped.
    """
    block_ids, bits, masks = patterns[patterns[:, 0] >= source_block].view(np.uint64).T
    matches = GrayIndex(bits, masks).search(members, max_distance)
    while chunk := list(islice(matches, 64)):
        queries, targets = map(np.concatenate, zip(*chunk))
        order = np.argsort(targets, kind="stable")
        targets, group_starts = np.unique(targets[order], return_index=True)
        groups = np.split(members[queries[order]].view(np.int64), group_starts[1:])
        yield pa.record_batch(
            [block_ids[targets].view(np.int64), groups], schema=_BLOCK_QUERY_SCHEMA
        )


def _spanning_links(
    queries: np.ndarray, members: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Search a block and use union-find to link each match to its component's min fingerprint."""
    nodes, inverse = np.unique(np.concatenate([queries, members]), return_inverse=True)
    roots = np.arange(len(nodes))
    for query, member in GrayIndex(members, full_masks(members)).search(
        queries, max_distance
    ):
        edges = inverse[np.stack([query, len(queries) + member])]
        while (edges := roots[edges[:, roots[edges[0]] != roots[edges[1]]]]).size:
            np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
            while not np.array_equal(grandparents := roots[roots], roots):
                roots = grandparents
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    nodes = nodes.view(np.int64)
    return pa.record_batch(
        [nodes[non_roots], nodes[roots[non_roots]]], schema=_LINK_SCHEMA
    )
