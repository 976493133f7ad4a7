"""Exact deduplication using mergeable counting quotient filters and byte-level verification.

Each partition counts its text fingerprints in filters, one per shard of the fingerprint space.
Merging the filters gives exact corpus-wide counts while shuffling about ten bytes per document.
A text whose fingerprint occurs once is unique. Only the remaining candidates are compared byte for
byte, so a fingerprint collision adds a comparison but never drops a document.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from moodwire.llm.columns import PassthroughColumns, text_bytes
from moodwire.llm.quotient_filter import CountingQuotientFilter
from moodwire.llm.tasks import Batches, iter_rows, map_batches
from moodwire.plans.joins import broadcast_if_small, salted_join
from moodwire.plans.lineage import materialize

FILTER_CAPACITY = 2_000_000

_FILTER_SCHEMA = pa.schema({"shard": pa.int32(), "filter": pa.binary()})
_FINGERPRINT_SCHEMA = pa.schema({"fingerprint": pa.int64()})
_DEDUP_COLUMNS = ("keep_id", "group_size", "kept")


def mark_exact_duplicates(
    documents: DataFrame, fingerprint_bits: int = 64
) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to every row, replacing columns of those names.

    Rows are grouped by identical ``text``, treating null as empty. Exactly one row per group is
    kept: the one with the largest ``doc_id``, even if that row is duplicated. Null ids rank lowest.
    Texts are compared in full regardless of length, and empty input gives empty output. Lowering
    ``fingerprint_bits`` increases the number of texts to verify but does not change the result.
    """
    passthrough = PassthroughColumns(documents)
    return passthrough.restore(
        _with_dedup_columns(passthrough, fingerprint_bits), *_DEDUP_COLUMNS
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return the rows that ``mark_exact_duplicates`` keeps, with their columns unchanged."""
    passthrough = PassthroughColumns(documents)
    return passthrough.restore(_with_dedup_columns(passthrough, 64).filter("kept"))


def find_duplicate_fingerprints(
    df: DataFrame, capacity: int = FILTER_CAPACITY
) -> DataFrame:
    """Return the ``fingerprint`` values that occur more than once.

    Each filter holds at most roughly ``capacity`` fingerprints. A fingerprint repeated within
    a partition is shuffled as one remainder and one counter, regardless of its frequency.
    """
    num_shards = max(
        df.sparkSession.sparkContext.defaultParallelism, df.count() // capacity + 1
    )

    def build_filters(batches: Batches) -> Iterator[pa.RecordBatch]:
        for fingerprints in _buffer_fingerprints(batches, capacity):
            fingerprints = fingerprints[np.argsort(fingerprints % num_shards)]
            shard_ids, offsets = np.unique(fingerprints % num_shards, return_index=True)
            shards = np.split(fingerprints, offsets[1:])
            filters = [CountingQuotientFilter.of(shard).to_bytes() for shard in shards]
            yield pa.record_batch(
                [shard_ids.astype(np.int32), filters], schema=_FILTER_SCHEMA
            )

    def merge_filters(batches: Batches) -> Iterator[pa.RecordBatch]:
        filters, unmerged_slots = [], 0
        for row in iter_rows(batches):
            filters.append(CountingQuotientFilter.from_bytes(row["filter"]))
            unmerged_slots += len(filters[-1].slots)
            if unmerged_slots >= capacity:
                filters = [CountingQuotientFilter.merged(filters)]
                unmerged_slots = 0
        if filters:
            fingerprints, counts = CountingQuotientFilter.merged(filters).items()
            yield pa.record_batch(
                [fingerprints[counts > 1].view(np.int64)], schema=_FINGERPRINT_SCHEMA
            )

    partial_filters = map_batches(
        df.select("fingerprint"), build_filters, _FILTER_SCHEMA
    )
    return map_batches(
        partial_filters.repartitionById(num_shards, "shard"),
        merge_filters,
        _FINGERPRINT_SCHEMA,
    )


def _buffer_fingerprints(batches: Batches, capacity: int) -> Iterator[np.ndarray]:
    """Yield a partition's fingerprints as unsigned arrays of about ``capacity`` elements."""
    buffer = []
    for batch in batches:
        buffer.append(batch["fingerprint"].to_numpy().view(np.uint64))
        if sum(map(len, buffer)) >= capacity:
            yield np.concatenate(buffer)
            buffer = []
    if buffer:
        yield np.concatenate(buffer)


def _with_dedup_columns(
    passthrough: PassthroughColumns, fingerprint_bits: int
) -> DataFrame:
    if not 1 <= fingerprint_bits <= 64:
        raise ValueError("a fingerprint has 1 to 64 bits")
    prefix_mask = lit(-1 << (64 - fingerprint_bits)).cast("long")
    fingerprint = xxhash64(text_bytes(passthrough["text"])).bitwiseAND(prefix_mask)
    df = passthrough.rows.withColumn("fingerprint", fingerprint)
    # Both join inputs are plain scans, so in a shuffle join Spark can split skewed partitions.
    duplicate_fingerprints = broadcast_if_small(
        materialize(find_duplicate_fingerprints(df))
    )
    unique_df = df.join(duplicate_fingerprints, "fingerprint", "left_anti").withColumns(
        {
            "keep_id": passthrough["doc_id"],
            "group_size": lit(1).cast("long"),
            "kept": lit(True),
        }
    )
    verified_df = _verify_candidates(
        df.join(duplicate_fingerprints, "fingerprint", "left_semi"), passthrough
    )
    return unique_df.unionByName(verified_df.select(*unique_df.columns))


def _verify_candidates(
    candidates: DataFrame, passthrough: PassthroughColumns
) -> DataFrame:
    """Group duplicate candidates by their exact bytes and add the dedup columns to each row."""
    # Materialize so the row ids are stable and can distinguish identical rows.
    candidates = materialize(
        candidates.withColumn("row", monotonically_increasing_id())
    )
    content = text_bytes(passthrough["text"])
    groups = candidates.groupBy("fingerprint", content.alias("content")).agg(
        F.max(struct(passthrough["doc_id"].alias("doc_id"), "row")).alias("keeper"),
        count("*").alias("group_size"),
    )
    return (
        salted_join(candidates, groups, ["fingerprint"], spread_by="row")
        .filter(content == col("content"))
        .withColumn("keep_id", col("keeper.doc_id"))
        .withColumn("kept", col("row") == col("keeper.row"))
    )
