"""Set similarity join with exact intersection sizes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from moodwire.plans.joins import salted_join
from moodwire.plans.lineage import materialize
from moodwire.plans.ordered import with_preceding_aggregates
from moodwire.session import parallelism

_SETS_PER_BLOCK = 256
_ROUNDING_TOLERANCE = 1e-6


def find_similar_set_pairs(memberships: DataFrame, min_jaccard: float = 0) -> DataFrame:
    """Return set pairs with at least two shared members and Jaccard similarity >= ``min_jaccard``.

    ``memberships`` must contain distinct ``(set, member)`` rows. The output columns are ``set_a,
    set_b, shared, size_a, size_b, jaccard``.

    Uses prefix filtering (Bayardo et al., "Scaling Up All Pairs Similarity Search", 2007). If a set
    requires an overlap of n, its n - 1 most frequent members (the suffix) are excluded from
    candidate generation, since a qualifying pair must also share another member. This stops bots
    that post in every channel from generating candidates. Suffix members are then checked for the
    candidate pairs only, which keeps the counts exact.
    """
    member_counts = (
        memberships.groupBy("member").agg(count("*").alias("reach")).filter("reach > 1")
    )
    set_sizes = materialize(memberships.groupBy("set").agg(count("*").alias("size")))
    shared_members = salted_join(
        memberships, member_counts, ["member"], spread_by="set"
    ).join(set_sizes, "set")
    sort_keys = {"rarity": -col("reach"), "tie": xxhash64("member")}
    shared_members = materialize(shared_members.withColumns(sort_keys))
    ranked = with_preceding_aggregates(
        shared_members, ["set"], list(sort_keys), wider=(F.sum, lit(1))
    )
    min_overlap = greatest(
        ceil(min_jaccard * col("size") - _ROUNDING_TOLERANCE), lit(2)
    )
    ranked = materialize(
        ranked.withColumn("held", zeroifnull("wider") < min_overlap - 1)
    )
    suffixes = ranked.filter("held")
    boundaries = materialize(
        suffixes.groupBy("set").agg(F.max(struct(*sort_keys)).alias("edge"))
    )
    candidates = _count_common(
        materialize(ranked.filter("NOT held").join(boundaries, "set")), min_jaccard
    )

    # The suffix with the rarer boundary (``edge``) contains every shared member not yet counted.
    use_suffix_a = col("a.edge") > col("b.edge")
    suffix_set = when(use_suffix_a, col("a.set")).otherwise(col("b.set"))
    other_set = when(use_suffix_a, col("b.set")).otherwise(col("a.set"))
    return (
        candidates.withColumn("set", suffix_set)
        .join(suffixes.select("set", "member"), "set")
        .withColumn("set", other_set)
        .join(
            shared_members.select("set", "member", "reach"), ["set", "member"], "left"
        )
        .groupBy("a", "b", "common")
        .agg((col("common") + count("reach")).alias("shared"))
        .select("a.set", "b.set", "shared", "a.size", "b.size")
        .toDF("set_a", "set_b", "shared", "size_a", "size_b")
        .withColumn("jaccard", expr("shared / (size_a + size_b - shared)"))
        .filter((col("shared") >= 2) & (col("jaccard") >= min_jaccard))
    )


def _count_common(prefixes: DataFrame, min_jaccard: float) -> DataFrame:
    """Count shared prefix members per set pair, splitting hot keys into blocks to limit skew."""
    num_blocks = ceil(col("reach") / _SETS_PER_BLOCK)
    set_struct = struct("set", "size", "edge")
    block_id = pmod(xxhash64("set"), num_blocks)
    all_block_ids = explode(sequence(lit(0), num_blocks - 1))
    return (
        prefixes.select("member", set_struct.alias("a"), block_id.alias("block"))
        .repartition(parallelism(prefixes.sparkSession), "member", "block")
        .join(
            prefixes.select(
                "member", set_struct.alias("b"), all_block_ids.alias("block")
            ),
            ["member", "block"],
        )
        .filter(col("a.set") < col("b.set"))
        .filter(least("a.size", "b.size") / greatest("a.size", "b.size") >= min_jaccard)
        .groupBy("a", "b")
        .agg(count("*").alias("common"))
    )
