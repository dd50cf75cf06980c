"""Multi-source shortest paths and hop counts on a block-partitioned graph.

Advancing one edge per shuffle would need a shuffle for every edge of the longest path. Instead,
edges are partitioned by locality into blocks of bounded size. In each iteration a task runs
Dijkstra's algorithm on one block, and improved nodes are sent to the other blocks that hold their
outgoing edges. The iteration count is the number of block boundaries a shortest path crosses.
"""

import heapq
import sys
from collections import defaultdict

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from dockwind.workspace import written

EDGES_PER_BLOCK = 250_000

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def partition_edges(
    links: DataFrame, *locality_cols: str, block_links: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Materialize `source` to `target` edges with a `block` ID assigned in `locality_cols` order."""
    sort_cols = [*locality_cols, "source", "target"]
    return written(
        links.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn("block", expr(f"monotonically_increasing_id() div {block_links}"))
        .drop(*locality_cols)
    )


def compute_shortest_paths(
    blocks: DataFrame, starts: DataFrame, cost: Column
) -> DataFrame:
    """Return the minimum `value` (start value plus path cost) for each reachable `node`.

    `starts` has one initial `value` per `node`. `cost` is the edge weight and must be non-negative.
    Each iteration writes only the nodes whose distance improved.
    """
    value_type = starts.schema["value"].dataType.simpleString()
    edges = blocks.select(
        "block", "source", "target", cost.cast(value_type).alias("cost")
    )
    node_blocks = blocks.select("block", col("source").alias("node")).distinct()
    distances = written(starts.select("node", "value"))
    frontier = distances.join(node_blocks, "node")
    active_edges = edges
    while True:
        candidates = (
            active_edges.groupBy("block")
            .cogroup(frontier.toDF(*frontier.columns).groupBy("block"))
            .applyInArrow(
                _run_block_dijkstra, f"node bigint, value {value_type}, found_in bigint"
            )
        )
        not_improved = expr("offer.node = known.node AND offer.value >= known.value")
        improved = written(
            candidates.groupBy("node")
            .agg(F.min(struct("value", "found_in")).alias("least"))
            .select("node", "least.*")
            .alias("offer")
            .join(distances.alias("known"), not_improved, "left_anti")
        )
        distances = distances.unionByName(improved.drop("found_in"))
        frontier = (
            improved.join(node_blocks, "node")
            .filter("block != found_in")
            .drop("found_in")
        )
        if frontier.isEmpty():
            return distances.groupBy("node").agg(F.min("value").alias("value"))
        active_edges = edges.join(
            frontier.select("block").distinct(), "block", "left_semi"
        )


def _run_block_dijkstra(links: pa.Table, starts: pa.Table) -> pa.Table:
    """Run multi-source Dijkstra over the edges of one block."""
    adjacency = defaultdict(list)
    for source, *edge in zip(
        *(links[name].to_pylist() for name in ("source", "target", "cost"))
    ):
        adjacency[source].append(edge)
    distances = dict(zip(starts["node"].to_pylist(), starts["value"].to_pylist()))
    heap = sorted((distance, node) for node, distance in distances.items())
    while heap:
        distance, node = heapq.heappop(heap)
        for target, cost in adjacency.pop(node, ()):
            if target not in distances or distance + cost < distances[target]:
                distances[target] = distance + cost
                heapq.heappush(heap, (distance + cost, target))
    return pa.table(
        {
            "node": pa.array(distances.keys(), pa.int64()),
            "value": pa.array(distances.values(), starts.schema.field("value").type),
            "found_in": pa.array(
                starts["block"][:1].to_pylist() * len(distances), pa.int64()
            ),
        }
    )
