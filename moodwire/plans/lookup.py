"""Looking up every token of a message in a word list."""

import json

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    arrow_udf,
    coalesce,
    collect_list,
    create_map,
    explode,
    get,
    lit,
    octet_length,
    pmod,
    sha2,
    to_json,
    transform,
    unhex,
    when,
)
from pyspark.sql.types import ArrayType

from moodwire.functions.arrays import constant_array
from moodwire.plans.joins import broadcast_if_small
from moodwire.plans.lineage import materialize
from moodwire.sources.files import resolve_filesystem

INLINE_BYTES = 8 << 20
_SHORT_ENTRY_BYTES = 160
_ENTRIES_PER_BUCKET = 4


class Lookup:
    """A lookup table of keys with optional values, built once and reused across DataFrames.

    If its distinct entries total at most ``INLINE_BYTES``, the table is inlined in the query plan
    to avoid a shuffle. A larger one is materialized in the work folder and joined. Streams cannot
    regroup joined rows, so they scan the stored files instead. All paths give the same result.
    """

    def __init__(
        self, table: DataFrame, key: Column | str, value: Column | str | None = None
    ) -> None:
        """Map each key to its maximum ``value``, or to itself if ``value`` is omitted."""
        pairs = (
            table.select(key, key if value is None else value)
            .toDF("key", "value")
            .dropna()
        )
        self._value_type = pairs.schema["value"].dataType.simpleString()
        self._keys_only = value is None
        max_per_key = pairs.groupBy("key").agg(F.max("value").alias("value"))
        entries = pairs if self._keys_only else max_per_key
        self._buckets = _build_hash_buckets(entries)
        if self._buckets is None:
            self._entries = broadcast_if_small(materialize(entries.distinct()))

    def attach(self, df: DataFrame, keys: Column, output_col: str) -> DataFrame:
        """Add ``output_col``, an unordered array with one value per matched element of ``keys``."""
        if self._buckets is not None:
            return df.withColumn(output_col, self._values_from_plan(keys))
        if df.isStreaming:
            return df.withColumn(
                output_col, _lookup_values_from_files(self._entries, keys)
            )
        return attach_by_join(df, keys, self._entries, output_col)

    def _values_from_plan(self, keys: Column) -> Column:
        def get_bucket(buckets: Column, key: Column) -> Column:
            return get(buckets, pmod(F.hash(key), lit(len(self._buckets))))

        if self._keys_only:
            arrays = constant_array(
                [list(entries) for entries in self._buckets], "array<string>"
            )
            return F.filter(
                keys, lambda key: array_contains(get_bucket(arrays, key), key)
            )
        maps = constant_array(self._buckets, f"map<string,{self._value_type}>")
        return array_compact(transform(keys, lambda key: get_bucket(maps, key)[key]))


def attach_by_join(
    df: DataFrame, keys: Column, entries: DataFrame, output_col: str
) -> DataFrame:
    """Implement ``Lookup.attach`` as a join to any number of distinct ``key`` and ``value`` rows.

    Each distinct array of keys is looked up once. The results are joined back on a digest derived
    after the aggregation, which lets AQE split partitions skewed by a heavily repeated message.
    """
    digest = sha2(to_json("_keys"), 256)
    keyed_df = df.withColumn("_keys", keys)
    matched_df = (
        keyed_df.select("_keys")
        .distinct()
        .select(digest.alias("hex"), explode("_keys").alias("key"))
        .join(entries, "key")
        .groupBy("hex")
        .agg(collect_list("value").alias("_values"))
        .select(unhex("hex").alias("_digest"), "_values")
    )
    empty_array = array().cast(ArrayType(entries.schema["value"].dataType))
    joined_df = keyed_df.withColumn("_digest", unhex(digest)).join(
        matched_df, "_digest", "left"
    )
    joined_df = joined_df.withColumn(output_col, coalesce("_values", empty_array))
    return joined_df.drop("_keys", "_digest", "_values")


def _lookup_values_from_files(entries: DataFrame, keys: Column) -> Column:
    """Scan the stored lookup table once per Arrow batch, filtering to the keys in that batch."""
    files = entries.inputFiles()

    def look_up(key_lists: pa.Array) -> pa.Array:
        flat_keys = key_lists.flatten()
        file_systems, paths = zip(
            *(resolve_filesystem(file, escaped=True) for file in files)
        )
        dataset = pyarrow.dataset.dataset(list(paths), filesystem=file_systems[0])
        hits = dataset.to_table(
            filter=pc.field("key").isin(flat_keys.unique()), use_threads=False
        )
        values = (
            hits["value"].take(pc.index_in(flat_keys, hits["key"])).combine_chunks()
        )
        return pa.ListArray.from_arrays(
            pc.subtract(key_lists.offsets, key_lists.offsets[0]), values
        )

    return array_compact(
        arrow_udf(look_up, ArrayType(entries.schema["value"].dataType))(keys)
    )


def _build_hash_buckets(entries: DataFrame) -> list[dict] | None:
    """Bucket the entries by key hash, or return None if their size exceeds ``INLINE_BYTES``.

    Spark searches arrays and maps linearly, so a single bucket would cost a full scan per token.
    """
    entry_json = to_json(create_map("key", "value"))
    # Up to this many short entries are guaranteed to fit, so most tables skip the size aggregation.
    max_entries = INLINE_BYTES // _SHORT_ENTRY_BYTES
    short_json = when(octet_length(entry_json) <= _SHORT_ENTRY_BYTES, entry_json)
    hashes, json_entries = (
        entries.select(F.hash("key"), short_json)
        .limit(max_entries + 1)
        .toArrow()
        .columns
    )
    if len(json_entries) > max_entries or json_entries.null_count:
        entries = entries.distinct()
        if entries.agg(F.sum(octet_length(entry_json))).first()[0] > INLINE_BYTES:
            return None
        hashes, json_entries = (
            entries.select(F.hash("key"), entry_json).toArrow().columns
        )
    buckets: list[dict] = [
        {} for _ in range(len(hashes.unique()) // _ENTRIES_PER_BUCKET + 1)
    ]
    for key_hash, entry in zip(
        hashes.to_pylist(), json_entries.to_pylist(), strict=True
    ):
        buckets[key_hash % len(buckets)].update(json.loads(entry))
    return buckets
