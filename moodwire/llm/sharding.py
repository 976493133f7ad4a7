"""Size-balanced sharding using histogram sort.

See Solomonik and Kale, "Highly Scalable Parallel Sorting", 2010. Splitters are not estimated from
a sample. Each pass scans a table of keys and sizes to count the exact bytes between candidate
keys, and adds probes wherever no candidate is close enough to its target. The documents are then
shuffled only once.
"""

from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    floor,
    get,
    length,
    lit,
    row_number,
    xxhash64,
)

from moodwire.functions.arrays import constant_array
from moodwire.llm.columns import PassthroughColumns, text_bytes
from moodwire.plans.lineage import materialize
from moodwire.plans.ordered import count_at_most
from moodwire.session import parallelism

ROW_OVERHEAD_BYTES = 8
TOLERANCE = 0.002

_PROBES_PER_CELL = 32
_WORD = 1 << 64


class _HistogramBin(NamedTuple):
    """The min key, max key and size statistics of the rows between two adjacent probes."""

    first: int
    last: int
    bytes: int
    rows: int
    largest: int


def assign_shards(
    documents: DataFrame, num_shards: int, tolerance: float = TOLERANCE
) -> DataFrame:
    """Add or replace the ``size``, ``shard`` and ``slot`` (gapless index in the shard) columns.

    The size is the UTF-8 byte length of ``text`` (0 if null) plus 8. Rows are sorted by text hash
    and then ``doc_id``, nulls first, which randomizes the order but keeps duplicate texts adjacent.
    Each shard boundary misses its target by at most ``tolerance`` of a shard or half the largest
    row, and splits duplicate texts only if needed to meet that bound. Duplicate rows count as one
    combined row and share a shard, each with its own slot. Small inputs may leave shards empty.
    """
    if num_shards < 1 or tolerance < 0:
        raise ValueError("there must be a shard, and the tolerance cannot be negative")
    passthrough = PassthroughColumns(documents)
    content = text_bytes(passthrough["text"])
    doc_id = coalesce(passthrough["doc_id"].cast("long"), lit(-_WORD // 2))
    size = length(content).cast("long") + ROW_OVERHEAD_BYTES
    df = passthrough.rows.withColumns(
        {"key": array(xxhash64(content), doc_id), "size": size}
    )
    # Split each shard into several key ranges to keep parallelism high when there are few shards.
    ranges_per_shard = -(-parallelism(documents.sparkSession) // num_shards)
    keys = materialize(df.select("key", "size"))
    splitters, offsets = _find_splitters(
        keys, num_shards * ranges_per_shard, tolerance * ranges_per_shard
    )
    first_slots = [
        offset - offsets[i - i % ranges_per_shard] for i, offset in enumerate(offsets)
    ]
    row_index = row_number().over(Window.partitionBy("range").orderBy("key")) - 1
    sharded = (
        df.withColumn("range", _bin_index(splitters))
        .repartitionById(num_shards * ranges_per_shard, "range")
        .withColumn("shard", floor(col("range") / ranges_per_shard).cast("int"))
        .withColumn(
            "slot", get(constant_array(first_slots, "bigint"), col("range")) + row_index
        )
    )
    return passthrough.restore(sharded, "size", "shard", "slot")


def write_shards(documents: DataFrame, path: str, num_shards: int) -> None:
    """Write a new Parquet table partitioned by shard, with each file sorted by slot."""
    sharded = assign_shards(documents, num_shards).sortWithinPartitions("shard", "slot")
    sharded.write.partitionBy("shard").parquet(path)


def _find_splitters(
    keys: DataFrame, num_ranges: int, tolerance: float
) -> tuple[list[int], list[int]]:
    """Return the start key of each range after the first, and the row offset of every range."""
    bins = _histogram(
        keys, _probes_between(0, _WORD**2 - 1, _PROBES_PER_CELL * num_ranges)
    )
    if not bins:
        return [], [0]
    total_bytes = sum(b.bytes for b in bins)
    max_row_bytes = max(b.largest for b in bins)
    max_error = tolerance * total_bytes / num_ranges
    while True:
        byte_offsets = list(accumulate((b.bytes for b in bins), initial=0))
        splits, retained_probes, new_probes = [], set(), set()
        for target in (total_bytes * i // num_ranges for i in range(1, num_ranges)):
            bin_idx = bisect_right(byte_offsets, target) - 1
            error, split = min(
                (abs(byte_offsets[i] - target), i) for i in (bin_idx, bin_idx + 1)
            )
            splits.append(split)
            retained_probes.update(b.first for b in bins[bin_idx : bin_idx + 2])
            if error > max_error and _is_splittable(
                bin_ := bins[bin_idx], max_row_bytes
            ):
                new_probes.update(
                    _probes_between(bin_.first, bin_.last, _PROBES_PER_CELL)
                )
        if not new_probes:
            row_offsets = list(accumulate((b.rows for b in bins), initial=0))
            splits = [split for split in splits if split < len(bins)]
            return [bins[i].first for i in splits], [
                row_offsets[i] for i in (0, *splits)
            ]
        bins = _histogram(keys, sorted(retained_probes | new_probes))


def _is_splittable(bin_: _HistogramBin, max_row_bytes: int) -> bool:
    """Check whether a bin can be split. A bin with a single text must exceed the largest row."""
    is_single_text = bin_.first // _WORD == bin_.last // _WORD
    return bin_.first < bin_.last and not (
        is_single_text and bin_.bytes <= max_row_bytes
    )


def _probes_between(min_key: int, max_key: int, num_probes: int) -> list[int]:
    return [
        min_key + 1 + (max_key - min_key) * i // num_probes for i in range(num_probes)
    ]


def _histogram(keys: DataFrame, probes: Sequence[int]) -> list[_HistogramBin]:
    """Return the non-empty bins in key order. Collects at most one row per probe."""
    bin_stats = keys.groupBy(_bin_index(probes)).agg(
        F.min("key"), F.max("key"), F.sum("size"), count("*"), F.max("size")
    )
    return sorted(
        _HistogramBin(_key_to_int(min_key), _key_to_int(max_key), *stats)
        for _, min_key, max_key, *stats in bin_stats.collect()
    )


def _key_to_int(key: Sequence[int]) -> int:
    """Encode a key of two signed longs as a non-negative integer, preserving sort order."""
    high, low = (word + _WORD // 2 for word in key)
    return high * _WORD + low


def _bin_index(probes: Sequence[int]) -> Column:
    keys = [[word - _WORD // 2 for word in divmod(probe, _WORD)] for probe in probes]
    return count_at_most(keys, col("key"))
