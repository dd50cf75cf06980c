"""Connected components by graph contraction, using only joins and aggregations.

Each iteration points every node at the lowest-ranked of itself and its neighbours, applies one step
of pointer jumping, and rewrites the edges between the merged nodes. Nodes are ranked by hash, so a
path shrinks by a constant factor per iteration regardless of ID order, and a star collapses in one.
High-degree nodes are partially aggregated within each task before any shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, least, struct, xxhash64

from dockwind.workspace import scratch, written


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in `edges` with its `component`, the smallest reachable node ID.

    Edges are undirected, with non-null `source` and `target`. Duplicates and self-loops are allowed.
    """
    with scratch(edges.sparkSession) as materialize:
        remaining_edges = edges.select("source", "target")
        merge_history = []
        while not merge_history or not remaining_edges.isEmpty():
            merge_history.append(materialize(_find_node_merges(remaining_edges)))
            remaining_edges = materialize(
                _contract_edges(remaining_edges, merge_history[-1])
            )

        roots = merge_history.pop()
        for merges in reversed(merge_history):
            parent_roots = roots.toDF("into", "root")
            roots = merges.join(parent_roots, "into", "left").select(
                "node", coalesce("root", "into")
            )
        roots = materialize(roots.toDF("node", "root"))
        component_ids = materialize(
            roots.groupBy("root").agg(F.min("node").alias("component"))
        )
        return written(roots.join(component_ids, "root").select("node", "component"))


def _ranked_node(node_col: str) -> Column:
    return struct(xxhash64(node_col).alias("rank"), col(node_col).alias("node"))


def _find_node_merges(edges: DataFrame) -> DataFrame:
    min_endpoint = least(_ranked_node("source"), _ranked_node("target"))
    endpoints = edges.select(
        explode(array("source", "target")).alias("node"), min_endpoint.alias("first")
    )
    parents = endpoints.groupBy("node").agg(F.min("first")["node"].alias("choice"))
    return parents.join(parents.toDF("choice", "into"), "choice").select("node", "into")


def _contract_edges(edges: DataFrame, merges: DataFrame) -> DataFrame:
    return (
        edges.join(merges.toDF("source", "one"), "source")
        .join(merges.toDF("target", "other"), "target")
        .filter("one != other")
        .selectExpr("least(one, other) AS source", "greatest(one, other) AS target")
        .distinct()
    )
