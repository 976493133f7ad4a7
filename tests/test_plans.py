"""Tests that compare skew-resistant query strategies with brute-force implementations."""

import itertools
import random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    least,
    lit,
    nullif,
    repeat,
    sort_array,
    struct,
    timestamp_seconds,
    when,
)

from moodwire.plans import graphs, joins, lineage, lookup, ordered, overlap
from moodwire.plans.joins import salted_join, with_salt
from moodwire.plans.lineage import work_folder
from moodwire.session import parallelism, scoped_settings
from tests.comparison import rows
from tests.frames import at, make_df


def test_range_blocks_stay_balanced_with_skewed_timestamps(spark):
    epoch_seconds = when(col("id") % 3 == 0, 500).otherwise(col("id"))
    events_df = spark.range(30_000).withColumn("time", timestamp_seconds(epoch_seconds))
    block_sizes_df = events_df.groupBy(
        ordered.range_block_id(events_df, ["time", "id"])
    ).count()
    assert block_sizes_df.count() >= parallelism(spark) - 1
    assert max(rows(block_sizes_df, "count"))[0] < 2 * 30_000 / parallelism(spark)


def test_preceding_aggregates_span_block_boundaries(spark):
    rng = random.Random(1)
    events = [(rng.choice("aaaab"), rng.randrange(20), n, n % 7) for n in range(600)]
    events += [
        ("rare", 0, 600, 1),
        ("rare", 19, 601, 2),
        (None, 3, 602, 4),
        (None, 18, 603, 1),
    ]
    expected = []
    running_totals = {}
    previous_ids = {}
    for key, _, event_id, amount in sorted(events, key=lambda event: event[1:]):
        expected.append((event_id, running_totals.get(key), previous_ids.get(key)))
        running_totals[key], previous_ids[key] = (
            running_totals.get(key, 0) + amount,
            event_id,
        )
    result_df = ordered.with_preceding_aggregates(
        make_df(spark, "key string, time long, id long, amount long", events),
        ["key"],
        ["time", "id"],
        total=(F.sum, col("amount")),
        previous=(F.max, struct("time", "id")),
    )
    assert rows(result_df, "id", "total", "previous.id") == sorted(expected)


@pytest.mark.parametrize("inline_limit", [ordered.INLINE_VERSIONS, 1])
def test_as_of_join_treats_valid_from_as_inclusive(spark, monkeypatch, inline_limit):
    monkeypatch.setattr(ordered, "INLINE_VERSIONS", inline_limit)
    versions = [(at(10), 8), (at(10), 9), (at(20), 3)]
    messages = [(second, at(second)) for second in (9, 10, 19, 20, 99)]
    result_df = ordered.join_global_version_as_of(
        make_df(spark, "message_id long, timestamp timestamp", messages),
        make_df(spark, "valid_from timestamp, version long", versions),
    )
    assert rows(result_df, "message_id", "version") == [
        (9, None),
        (10, 9),
        (19, 9),
        (20, 3),
        (99, 3),
    ]


def test_salting_distributes_hot_key_and_preserves_join_results(spark):
    skewed_df = spark.range(400).withColumn("key", nullif(least("id", lit(5)), lit(0)))
    lookup_df = make_df(
        spark, "key long, label string", [(5, "hot"), (1, "cold"), (9, "unused")]
    )
    assert (
        with_salt(skewed_df, "id").filter("key = 5").select("_salt").distinct().count()
        > 1
    )
    for how in ("inner", "left"):
        assert rows(salted_join(skewed_df, lookup_df, ["key"], "id", how)) == rows(
            skewed_df.join(lookup_df, "key", how)
        )


@pytest.mark.parametrize(("limit", "broadcast"), [(20_000, True), (5_000, False)])
def test_broadcast_depends_on_measured_bytes(
    spark, monkeypatch, capsys, limit, broadcast
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    wide_df = spark.range(10).withColumn("text", repeat(lit("x"), 1000))
    spark.range(10).join(joins.broadcast_if_small(wide_df), "id").explain()
    assert ("Broadcast" in capsys.readouterr().out) == broadcast


@pytest.mark.parametrize("strategy", ["inline", "broadcast", "shuffle"])
def test_lookup_strategies_return_same_results(spark, monkeypatch, strategy):
    if strategy != "inline":
        monkeypatch.setattr(lookup, "INLINE_BYTES", 1)
    if strategy == "shuffle":
        monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    entries = [("a", 1), ("a", 1), ('"\\', 2), ("é", 3), (None, 4), ("void", None)]
    message_keys = [
        (1, ["a", "x", "a", '"\\']),
        (2, ["é"]),
        (2, ["é"]),
        (3, []),
        (4, ["A", "void"]),
    ]
    score_lookup = lookup.Lookup(
        make_df(spark, "word string, score int", entries), "word", "score"
    )
    result_df = score_lookup.attach(
        make_df(spark, "message_id long, keys array<string>", message_keys),
        col("keys"),
        "v",
    )
    assert bool(result_df.inputFiles()) == (strategy != "inline")
    actual = rows(result_df.select("message_id", sort_array("v")))
    assert actual == [(1, [1, 1, 2]), (2, [3]), (2, [3]), (3, []), (4, [])]


def test_lookup_is_inlined_despite_duplicates_and_long_keys(spark):
    names_df = spark.range(60_000).select(lit("x" * 300).alias("name"))
    result_df = lookup.Lookup(names_df, "name").attach(
        names_df.limit(1), array("name"), "hits"
    )
    assert not result_df.inputFiles() and rows(result_df, "hits") == [(["x" * 300],)]


def test_bots_in_all_channels_generate_no_candidate_pairs(spark, monkeypatch):
    original_count_common = overlap._count_common
    candidate_counts = []

    def count_common_spy(*args):
        candidate_counts.append((pairs_df := original_count_common(*args)).count())
        return pairs_df

    monkeypatch.setattr(overlap, "_count_common", count_common_spy)
    member_expr = "if(id % 52 < 2, -(id % 52) - 1, id) AS member"
    memberships_df = spark.range(4000 * 52).selectExpr("id div 52 AS set", member_expr)
    assert overlap.find_similar_set_pairs(memberships_df, min_jaccard=0.05).isEmpty()
    assert candidate_counts == [0]


def test_jaccard_threshold_retains_all_qualifying_pairs(spark):
    rng = random.Random(4)
    sets = {n: set(rng.sample(range(90), rng.randint(1, 60))) for n in range(40)}
    expected = [
        (a, b, shared_count)
        for a, b in itertools.combinations(sets, 2)
        if (shared_count := len(sets[a] & sets[b])) >= 2
        and shared_count / len(sets[a] | sets[b]) >= 0.3
    ]
    memberships_df = make_df(
        spark, "set long, member long", [(n, m) for n in sets for m in sets[n]]
    )
    assert (
        rows(
            overlap.find_similar_set_pairs(memberships_df, 0.3),
            "set_a",
            "set_b",
            "shared",
        )
        == expected
    )


def test_connected_components_merges_long_chain_split_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(graphs, "_NODES_PER_MERGE", 1)
    chain = random.Random(2).sample(range(10, 70), 60)
    edges = [
        *itertools.pairwise(chain),
        *((200, leaf) for leaf in range(100, 130)),
        (5, 5),
        (7, 6),
    ]
    random.Random(3).shuffle(edges)
    with scoped_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        actual = rows(
            graphs.connected_components(make_df(spark, "a long, b long", edges))
        )
    star_component = [(node, 100) for node in [*range(101, 130), 200]]
    assert actual == [(7, 6), *((node, 10) for node in range(11, 70)), *star_component]


def test_find_forest_roots_handles_deep_and_wide_trees(spark):
    edges = [(node, node - 1) for node in range(1, 150)] + [
        (node, 500) for node in range(501, 550)
    ]
    actual = rows(
        graphs.find_forest_roots(make_df(spark, "node long, parent long", edges))
    )
    assert actual == [(n, 0, n) for n in range(1, 150)] + [
        (n, 500, 1) for n in range(501, 550)
    ]


def test_page_rank_is_exact_and_avoids_broadcast_joins(spark, monkeypatch, capsys):
    original_materialize = lineage.materialize

    def explain_and_materialize(df):
        # Execute first so the plan shows the joins chosen by adaptive query execution (AQE).
        df.collect()
        df.explain()
        return original_materialize(df)

    monkeypatch.setattr(lineage, "materialize", explain_and_materialize)
    monkeypatch.setattr(graphs, "materialize", explain_and_materialize)
    edges_df = make_df(
        spark,
        "source long, target long, weight long",
        [(1, 2, 3), (1, 3, 1), (2, 1, 1)],
    )
    actual = rows(
        explain_and_materialize(graphs.page_rank(edges_df, steps=2, damping=0.5))
    )
    assert [row[:2] for row in actual] == [(1, 1), (2, 3), (3, 1)]
    assert [row[2] for row in actual] == pytest.approx(
        [166 / 432, 154 / 432, 112 / 432]
    )
    plans = capsys.readouterr().out
    assert "Join" in plans and "Broadcast" not in plans


def test_overlap_counts_are_exact_with_high_frequency_members(spark, monkeypatch):
    monkeypatch.setattr(overlap, "_SETS_PER_BLOCK", 4)
    rng = random.Random(4)
    sets = {
        set_id: {0, *rng.sample(range(1, 60), rng.randint(0, 6))}
        for set_id in range(40)
    }
    sets |= {set_id: {1, 2, 100 + set_id} for set_id in range(40, 55)}
    expected = [
        (a, b, len(sets[a] & sets[b]), len(sets[a]), len(sets[b]))
        for a, b in itertools.combinations(sets, 2)
        if len(sets[a] & sets[b]) >= 2
    ]
    memberships_df = make_df(
        spark, "set long, member long", [(s, m) for s in sets for m in sets[s]]
    )
    assert (
        rows(overlap.find_similar_set_pairs(memberships_df).drop("jaccard")) == expected
    )


def test_single_member_shared_by_all_sets_generates_no_pairs(spark):
    # A self-join on the shared member would produce five billion candidate pairs.
    memberships_df = spark.range(1, 100_001).select("id", explode(array(lit(0), "id")))
    assert (
        overlap.find_similar_set_pairs(memberships_df.toDF("set", "member")).count()
        == 0
    )


def test_work_folder_uses_configured_checkpoint_dir(spark):
    assert work_folder(spark, "x").startswith(spark.conf.get("spark.checkpoint.dir"))


def test_work_folder_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        work_folder(SimpleNamespace(conf={}, sparkContext=spark_context), "x")
