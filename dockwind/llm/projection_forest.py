"""A forest of random-projection spill trees, built in Spark over all vectors.

Each tree level splits on a random hyperplane. Vectors near the hyperplane spill into both children,
since their neighbours may be on the other side. Branch directions are precomputed as two bitmasks
per tree, so building the trees takes a few numbers per vector and never shuffles the vectors.
"""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    concat,
    count,
    explode,
    getbit,
    greatest,
    least,
    lit,
    log2,
    pandas_udf,
    posexplode,
    sequence,
    transform,
    when,
    xxhash64,
)

from dockwind.workspace import Materialiser, with_join_hint

LEVELS = 48
_LEAST_STEP = 3
# A node above this fraction of its ancestor's size is a dense cluster that splitting won't shrink.
_MAX_CHILD_FRACTION = 0.9


@dataclass(frozen=True)
class Forest:
    """A spill-tree forest. `spill` is the margin each side of a split, in threshold distances.

    With the defaults, 3 percent of splits separate a pair with cosine similarity 0.98. Eight trees
    give over 99 percent recall for such pairs up to depth 24, enough for billions of vectors.
    """

    trees: int = 8
    leaf_size: int = 512
    spill: float = 0.25
    seed: int = 0

    def sides(self, vector: Column, threshold: float) -> Column:
        """Return two bitmasks per tree, marking the levels where a vector branches left and right."""
        margin = self.spill * math.sqrt(2 - 2 * threshold)
        num_trees, seed = self.trees, self.seed

        @pandas_udf("array<array<bigint>>")
        def compute_branch_masks(vectors: pd.Series) -> pd.Series:
            projections = project_onto_hyperplanes(
                vectors, num_trees * LEVELS, seed
            ).reshape(-1, num_trees, LEVELS)
            branches = np.stack([projections < margin, projections >= -margin], axis=2)
            return pd.Series((branches @ (1 << np.arange(LEVELS))).tolist())

        return compute_branch_masks(vector)

    def leaves(self, points: DataFrame, materialise: Materialiser) -> DataFrame:
        """Return one row per (`vec_id`, `leaf`) assignment, with the leaf's `crowd`.

        `points` must have `root` (shared by all trees), `sides` and `sketch` (passed through).
        Nodes larger than `leaf_size` are split again, several levels at a time based on their size.
        A node that cannot be shrunk becomes an oversized leaf, with `crowd` set to its minimum id.
        `crowd` is null for all other leaves.
        """
        pending = points.select(
            "vec_id",
            "sketch",
            col("root").alias("node"),
            posexplode("sides").alias("tree", "sides"),
            lit(0).alias("depth"),
            lit(math.inf).alias("ancestor_size"),
        )
        size, depth = col("count"), col("depth")
        can_split = (size <= _MAX_CHILD_FRACTION * col("ancestor_size")) & (
            depth < LEVELS
        )
        step = greatest(ceil(log2(size / self.leaf_size)) + 1, lit(_LEAST_STEP))
        next_depth = least(depth + step, lit(LEVELS)).cast("int")
        node_aggs = count("*").alias("count"), F.min("vec_id").alias("crowd")

        leaf_dfs = []
        while True:
            nodes = pending.groupBy("tree", "node").agg(*node_aggs)
            oversized_nodes = materialise(nodes.where(size > self.leaf_size))
            joined_df = pending.join(
                with_join_hint(oversized_nodes), ["tree", "node"], "left"
            )
            leaf_df = joined_df.where(size.isNull() | ~can_split).withColumnRenamed(
                "node", "leaf"
            )
            leaf_dfs.append(leaf_df.select("vec_id", "sketch", "leaf", "crowd"))
            if oversized_nodes.isEmpty():
                return reduce(DataFrame.union, leaf_dfs)
            pending = materialise(
                joined_df.where(can_split).select(
                    "vec_id",
                    "sketch",
                    explode(_descendants(sequence(depth, next_depth - 1))).alias(
                        "node"
                    ),
                    "tree",
                    "sides",
                    next_depth.alias("depth"),
                    size.cast("double").alias("ancestor_size"),
                )
            )


def project_onto_hyperplanes(
    vectors: pd.Series, num_planes: int, seed: int | tuple[int, ...]
) -> np.ndarray:
    """Project each L2-normalised vector onto the normals of `num_planes` random hyperplanes."""
    projections = np.zeros((len(vectors), num_planes))
    dims = vectors.map(len).to_numpy()
    for dim in set(dims):
        row_mask = dims == dim
        normals = np.random.default_rng(seed).standard_normal((dim, num_planes))
        matrix, norms = with_norms(np.stack(vectors[row_mask].to_numpy()))
        projections[row_mask] = matrix @ normals / norms[:, None]
    return projections


def with_norms(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return float64 vectors, rescaled by powers of two to prevent overflow, and their norms."""
    vectors = vectors.astype(np.float64)
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    vectors = np.ldexp(vectors, -exponents)
    return vectors, np.linalg.norm(vectors, axis=1)


def _descendants(levels: Column) -> Column:
    """Return the ids of the nodes a row reaches by descending from its `node` through `levels`."""

    def expand_level(nodes: Column, level: Column) -> Column:
        def get_children(side: int) -> Column:
            child_ids = transform(nodes, lambda node: xxhash64(node, "tree", lit(side)))
            return when(getbit(col("sides")[side], level) == 1, child_ids).otherwise(
                array()
            )

        return concat(get_children(0), get_children(1))

    return aggregate(levels, array("node"), expand_level)
