"""Mix data sources to target weights using proportionate-fair (Pfair) scheduling.

See Baruah et al., "Proportionate Progress", 1996. Block k of a source with share w is released at
slot floor(k / w) and is due before slot ceil((k + 1) / w). Each slot is assigned to the released
block with the earliest deadline. In every prefix of the mixture, each source therefore deviates
from its target share by less than one block.

Weights are not rounded, and each source has its own release times and deadlines. Tasks compute
slot ranges of the schedule in parallel, and documents are assigned to slots with a join.
"""

import heapq
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    count,
    explode,
    least,
    lit,
    raise_error,
    row_number,
    sequence,
    when,
    xxhash64,
)

from moodwire.llm.columns import PassthroughColumns
from moodwire.llm.tasks import Batches, iter_rows, map_batches
from moodwire.plans.lineage import materialize_and_measure
from moodwire.session import parallelism

Weights = DataFrame | Mapping[str | None, float]

BLOCK_DOCUMENTS = 4

_SCHEDULE_COLUMNS = ("epoch", "block", "release", "deadline", "slot", "position")
_SLOTS_PER_BATCH = 10_000
_SCHEDULE_SCHEMA = pa.schema(
    {"name": pa.binary()}
    | dict.fromkeys(("size", "block", "release", "deadline", "slot"), pa.int64())
)


def tempered_weights(
    documents: DataFrame, exponent: float = 0.5, max_epochs: float = 4
) -> DataFrame:
    """Compute a ``weight`` for each ``source`` as its row count raised to ``exponent``.

    An exponent of 1 keeps the natural distribution and 0 makes it uniform. Upsampling is capped at
    roughly ``max_epochs`` times a source's natural share. Null is treated as a regular source.
    Sources are not collected to the driver.
    """
    size = col("count")
    sizes_df, totals = materialize_and_measure(
        documents.groupBy(col("source").cast("string").alias("source")).count(),
        natural=F.sum(size),
        # Sum as decimals, not doubles, so the result does not depend on row order.
        tempered=F.sum((size**exponent).cast("decimal(38,15)")).cast("double"),
    )
    max_row_weight = (
        max_epochs * totals["tempered"] / totals["natural"] if totals["natural"] else 0
    )
    return sizes_df.select(
        "source", least(size**exponent, max_row_weight * size).alias("weight")
    )


def mix_sources(
    documents: DataFrame,
    weights: Weights,
    length: int | None = None,
    block_size: int | None = None,
    seed: int = 0,
) -> DataFrame:
    """Interleave sources by ``weights`` into ``length`` documents (default: the input row count).

    Each ``source`` is shuffled using ``seed`` and read in blocks of ``block_size`` documents. An
    exhausted source starts a new ``epoch``, and a source larger than its share is truncated. Output
    rows contain the document's columns plus its ``epoch``, its ``block`` within the source, that
    block's ``release``, ``deadline`` and ``slot``, and a consecutive ``position``. Existing columns
    with these names are replaced.

    ``block_size`` defaults to ``BLOCK_DOCUMENTS``, capped at the smallest row count or quota of any
    source. Larger blocks would repeat some small sources and omit others.

    ``weights`` is a mapping, or a DataFrame of ``source`` and ``weight``. The key ``None`` refers
    to the null source. Unlisted sources are excluded, and weights of sources with no rows are
    ignored. Each row counts as one document, even if its text is null, empty, long or duplicated.
    Deadline ties are broken by source name. Empty input produces empty output.
    """
    if block_size is not None and block_size < 1:
        raise ValueError("a block holds a document or more")
    spark = documents.sparkSession
    passthrough = PassthroughColumns(documents)
    length = documents.count() if length is None else length
    keyed_df = passthrough.rows.withColumn("name", _source_key(passthrough["source"]))
    sources_df, metrics = _weighted_sources(keyed_df, weights)
    if block_size is None:
        min_quota = (
            int(length * metrics["lightest"] / metrics["total"])
            if metrics["total"]
            else 0
        )
        block_size = max(1, min(BLOCK_DOCUMENTS, metrics["smallest"] or 0, min_quota))
    schedule_df = _build_schedule(
        sources_df, metrics["sources"], -(-length // block_size)
    )
    sample_index = col("block") * block_size + col("offset")
    samples_df = (
        schedule_df.withColumn("offset", explode(sequence(lit(0), lit(block_size - 1))))
        .withColumn("position", col("slot") * block_size + col("offset"))
        .withColumn("epoch", _floor_div(sample_index, col("size")))
        .withColumn("rank", sample_index % col("size"))
        .filter(col("position") < length)
    )
    hashed_df = keyed_df.withColumns(
        {
            "lot": xxhash64(lit(seed), passthrough["doc_id"]),
            "tie": xxhash64(passthrough["text"]),
        }
    )
    return passthrough.restore(_join_by_rank(hashed_df, samples_df), *_SCHEDULE_COLUMNS)


def sample_mixture(documents: DataFrame, weights: Weights) -> DataFrame:
    """Return the ``mix_sources`` output sorted by position, with only the input columns.

    Each partition, and therefore each output file, is a contiguous range of the sequence and
    contains the sources in their target proportions.
    """
    passthrough = PassthroughColumns(documents)
    length = documents.count()
    input_df = passthrough.rows.select(
        "*", *(passthrough[c].alias(c) for c in ("doc_id", "source", "text"))
    )
    num_partitions = parallelism(documents.sparkSession)
    partition_id = _floor_div(col("position") * num_partitions, lit(length or 1)).cast(
        "int"
    )
    mixed_df = mix_sources(input_df, weights, length).repartitionById(
        num_partitions, partition_id
    )
    return passthrough.restore(mixed_df.sortWithinPartitions("position"))


def earliest_deadline_first(
    weights: Sequence[int], start: int = 0, stop: int | None = None
) -> Iterator[tuple[int, int]]:
    """Yield the source index and block index for each slot from ``start`` to ``stop``.

    Covers one period by default. For a later range, the schedule is replayed only from the earliest
    release of a block due after ``start``. All earlier blocks have higher priority than those, so
    only their count matters, and the result is identical to a run from slot 0.
    """
    period = sum(weights)
    replay_start = min(
        start * weight // period * period // weight for weight in weights
    )
    skipped_counts = [-(-replay_start * weight // period) for weight in weights]
    unreleased = sorted(
        (k * period // weights[source], source, k)
        for source, k in enumerate(skipped_counts)
    )
    released: list[tuple[int, int, int]] = []
    for slot in range(sum(skipped_counts), period if stop is None else stop):
        while unreleased and unreleased[0][0] <= slot:
            _, source, block = heapq.heappop(unreleased)
            heapq.heappush(
                released, (-(-(block + 1) * period // weights[source]), source, block)
            )
        _, source, block = heapq.heappop(released)
        heapq.heappush(
            unreleased, ((block + 1) * period // weights[source], source, block + 1)
        )
        if slot >= start:
            yield source, block


def _source_key(source: Column) -> Column:
    """Build a non-null join key that sorts by source, with nulls last."""
    return coalesce(concat(lit("0"), source.cast("string")), lit("1")).cast("binary")


def _weighted_sources(df: DataFrame, weights: Weights) -> tuple[DataFrame, dict]:
    """Return each included source's ``name``, ``size`` and ``weight``, plus summary metrics."""
    if not isinstance(weights, DataFrame):
        weight_rows = [(source, float(weight)) for source, weight in weights.items()]
        weights = df.sparkSession.createDataFrame(
            weight_rows, "source string, weight double"
        )
    weight = col("weight").cast("double")
    validated_weight = when((weight >= 0) & (weight < float("inf")), weight).otherwise(
        raise_error("weights are finite numbers from 0")
    )
    weights_df = weights.select(
        _source_key(col("source")).alias("name"), validated_weight.alias("weight")
    )
    sources_df = (
        df.select("name", lit(1).alias("size"))
        .unionByName(weights_df, allowMissingColumns=True)
        .groupBy("name")
        .agg(F.sum("size").alias("size"), F.sum("weight").alias("weight"))
    )
    return materialize_and_measure(
        sources_df.filter("size > 0 AND weight > 0"),
        sources=count("*"),
        smallest=F.min("size"),
        lightest=F.min("weight"),
        total=F.sum(weight.cast("decimal(38,15)")).cast("double"),
    )


def _join_by_rank(df: DataFrame, samples_df: DataFrame) -> DataFrame:
    """Join samples to rows on ``name`` and ``rank``, ranking rows by ``lot`` and then ``tie``.

    Rows are range-partitioned on the ``lot`` hash, so ranking a very large source is spread across
    all tasks. Cumulative partition sizes map each rank to a partition (``stretch``) and a row index
    (``seat``). Samples are then routed to that partition, so document text is shuffled only once.
    """
    num_partitions = parallelism(df.sparkSession)
    df = df.withColumn(
        "stretch", ((col("lot") / 2.0**64 + 0.5) * num_partitions).cast("int")
    )
    size = col("count")
    source_window = Window.partitionBy("name").orderBy("stretch")
    rank_lookup_df = (
        df.groupBy("name", "stretch")
        .count()
        .withColumn("first", F.sum(size).over(source_window) - size)
        .repartitionById(num_partitions, "stretch")
        .withColumn("seat", explode(sequence(lit(0), size - 1)))
        .select("name", "stretch", "seat", (col("first") + col("seat")).alias("rank"))
    )
    # Both sides grow with the corpus, so use sort-merge joins to prevent a broadcast.
    routed_df = samples_df.join(
        rank_lookup_df.hint("merge"), ["name", "rank"]
    ).repartitionById(num_partitions, "stretch")
    row_index = (
        row_number().over(Window.partitionBy("name", "stretch").orderBy("lot", "tie"))
        - 1
    )
    indexed_df = df.repartitionById(num_partitions, "stretch").withColumn(
        "seat", row_index.cast("long")
    )
    return indexed_df.join(routed_df.hint("merge"), ["name", "stretch", "seat"])


def _build_schedule(sources_df: DataFrame, num_sources: int, slots: int) -> DataFrame:
    """Build the schedule with one row per slot.

    Every partition reads all sources, so partitions are sized to at least ``num_sources`` slots.
    """
    num_partitions = max(
        1, min(parallelism(sources_df.sparkSession), slots // (num_sources or 1))
    )
    replicated_df = sources_df.withColumn(
        "stretch", explode(sequence(lit(0), lit(num_partitions - 1)))
    )
    generate_batches = partial(
        _generate_schedule_batches, slots=slots, stretches=num_partitions
    )
    return map_batches(
        replicated_df.repartitionById(num_partitions, "stretch"),
        generate_batches,
        _SCHEDULE_SCHEMA,
    )


def _generate_schedule_batches(
    batches: Batches, slots: int, stretches: int
) -> Iterator[pa.RecordBatch]:
    sources_by_partition = defaultdict(list)
    for row in iter_rows(batches):
        sources_by_partition[row["stretch"]].append(
            (row["name"], row["size"], row["weight"])
        )
    for partition_id, sources in sources_by_partition.items():
        rows = _schedule_slot_range(
            sources,
            partition_id * slots // stretches,
            (partition_id + 1) * slots // stretches,
        )
        while batch := list(islice(rows, _SLOTS_PER_BATCH)):
            yield pa.record_batch(list(map(list, zip(*batch))), schema=_SCHEDULE_SCHEMA)


def _schedule_slot_range(
    sources: list[tuple[bytes, int, float]], start: int, stop: int
) -> Iterator[tuple]:
    """Yield the schedule rows for a range of slots, using exact integer arithmetic."""
    names, sizes, weights = zip(*sorted(sources))
    # A double is an integer over a power of two, so the largest denominator is a common one.
    ratios = [weight.as_integer_ratio() for weight in weights]
    common_denominator = max(denominator for _, denominator in ratios)
    int_weights = [
        numerator * common_denominator // denominator
        for numerator, denominator in ratios
    ]
    period = sum(int_weights)
    for slot, (source, block) in enumerate(
        earliest_deadline_first(int_weights, start, stop), start
    ):
        release = block * period // int_weights[source]
        deadline = -(-(block + 1) * period // int_weights[source])
        yield names[source], sizes[source], block, release, deadline, slot


def _floor_div(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)
