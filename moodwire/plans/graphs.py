"""Graph algorithms built on iterative joins. Each iteration is materialized in the work folder."""

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when, zeroifnull

from moodwire.functions.scores import sum_columns
from moodwire.plans.joins import salted_join
from moodwire.plans.lineage import materialize, materialize_and_measure

_NODES_PER_MERGE = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in edges ``(a, b)`` with ``component``, its smallest connected node.

    Isolated nodes and each component's smallest node are omitted. Large-star and small-star passes
    (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014) shorten paths
    geometrically. Between passes each task runs union-find on its edges, which saves most passes.
    """
    merged_edges = _merge_within_tasks(edges.select("a", "b"))
    while not _is_star_forest(merged_edges):
        merged_edges = _merge_within_tasks(
            _small_star(materialize(_large_star(merged_edges)))
        )
    return merged_edges.distinct().toDF("node", "component")


def _merge_within_tasks(edges: DataFrame) -> DataFrame:
    """Run union-find within each task, linking each node to the smallest in its local component."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parents: dict = {}

        def find_root(node):
            while node in parents:
                parents[node] = parents.get(parents[node], parents[node])
                node = parents[node]
            return node

        def flush(schema: pa.Schema) -> pa.RecordBatch:
            root_edges = {
                "a": list(parents),
                "b": [find_root(node) for node in parents],
            }
            parents.clear()
            return pa.RecordBatch.from_pydict(root_edges, schema)

        for batch in batches:
            for endpoints in zip(*batch.to_pydict().values(), strict=True):
                min_root, max_root = sorted(map(find_root, endpoints))
                if min_root != max_root:
                    parents[max_root] = min_root
            if len(parents) >= _NODES_PER_MERGE:
                yield flush(batch.schema)
        if parents:
            yield flush(batch.schema)

    return materialize(edges.mapInArrow(merge, edges.schema))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has multiple targets and none is both a source and a target."""
    targets = edges.unionByName(edges.select(col("b").alias("a"), "b"))
    return (
        targets.groupBy("a")
        .agg((F.min("b") < F.max("b")).alias("torn"))
        .filter("torn")
        .isEmpty()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the smallest node that its target links to."""
    min_targets = edges.groupBy("a").agg(F.min("b")).toDF("b", "least")
    joined_df = salted_join(edges, min_targets, ["b"], spread_by="a", how="left")
    return joined_df.select("a", coalesce("least", "b").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and all its other targets to its smallest target."""
    min_targets = edges.groupBy("a").agg(F.min("b").alias("least"))
    source = when(col("b") == col("least"), col("a")).otherwise(col("b"))
    joined_df = salted_join(edges, min_targets, ["a"], spread_by="b")
    return joined_df.select(source.alias("a"), col("least").alias("b")).distinct()


def find_forest_roots(edges: DataFrame) -> DataFrame:
    """Return ``node``, ``root`` and ``depth`` for each ``(node, parent)`` edge of a forest.

    Pointer jumping moves each unresolved node to its ancestor's ancestor, so a path of length n
    takes log n iterations. Nodes that have reached their root are not written again.
    """
    pending_df = edges.select(
        "node", col("parent").alias("root"), lit(1).alias("depth")
    )
    resolved_dfs: list[DataFrame] = []
    while True:
        node_dfs = [pending_df.withColumn("done", lit(False)), *resolved_dfs]
        ancestors = reduce(DataFrame.unionByName, node_dfs).toDF(
            "root", "next", "steps", "done"
        )
        updated_df = pending_df.join(ancestors, "root", "left").select(
            "node",
            coalesce("next", "root").alias("root"),
            (col("depth") + zeroifnull("steps")).alias("depth"),
            coalesce("done", lit(True)).alias("done"),
        )
        updated_df, progress = materialize_and_measure(
            updated_df, left=count_if(~col("done"))
        )
        resolved_dfs.append(updated_df.filter("done"))
        pending_df = updated_df.filter(~col("done")).drop("done")
        if not progress["left"]:
            return reduce(DataFrame.unionByName, resolved_dfs).drop("done")


def page_rank(edges: DataFrame, steps: int, damping: float) -> DataFrame:
    """Compute weighted PageRank over ``(source, target, weight)`` edges.

    The result has each ``node``, its total ``incoming`` weight and its ``rank``.

    Dangling nodes distribute their rank evenly to all nodes. That share and the teleport share
    are uniform and bring the total to 1, so each iteration stores only the contributions along
    edges and derives the uniform share from their sum.

    Every table here grows with the graph, so all joins are sort-merge joins. Without the hints,
    Spark would use compressed file sizes, and collect and broadcast all ranks in every iteration.
    """
    edges = materialize(edges)
    outgoing = edges.select(
        col("source").alias("node"), col("weight").alias("outgoing")
    )
    incoming = edges.select(
        col("target").alias("node"), col("weight").alias("incoming")
    )
    endpoints = outgoing.unionByName(incoming, allowMissingColumns=True).fillna(0)
    nodes, graph_stats = materialize_and_measure(
        endpoints.groupBy("node").agg(*sum_columns("incoming", "outgoing")),
        size=count("*"),
    )
    damped_weight = (damping * col("weight") / col("outgoing")).alias("share")
    joined_df = edges.withColumnRenamed("source", "node").join(
        nodes.hint("merge"), "node"
    )
    transitions = materialize(joined_df.select("node", "target", damped_weight))
    num_nodes = max(graph_stats["size"], 1)
    contribs = nodes.select("node", lit(0.0).alias("flow"))
    rank = lit(1 / num_nodes)
    for _ in range(steps):
        next_contribs = (
            transitions.join(contribs.hint("merge"), "node", "left")
            .groupBy(col("target").alias("node"))
            .agg(F.sum(rank * col("share")).alias("flow"))
        )
        contribs, totals = materialize_and_measure(next_contribs, flow=F.sum("flow"))
        rank = zeroifnull("flow") + (1 - (totals["flow"] or 0)) / num_nodes
    ranked_df = nodes.join(contribs.hint("merge"), "node", "left")
    return ranked_df.select("node", "incoming", rank.alias("rank"))
