"""Prune candidates in forest leaves using SimHash sketches, before shuffling any full vectors.

Each vector belongs to ten or more leaves, and most have no neighbour in any of them. Each leaf
therefore first receives a 16-byte sketch per vector (sign bits for 128 additional hyperplanes) and
is split into connected components of similar sketches. Component ids are derived from the members,
so a component found by several trees is verified once. Vectors with no candidates are not shuffled.
"""

import math
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import pandas_udf

from dockwind.llm.arrays import find_component_roots
from dockwind.llm.projection_forest import project_onto_hyperplanes

SKETCH_BITS = 128
# False-negative rate of the sketch filter for a pair exactly at the similarity threshold.
MISS_PROBABILITY = 1e-6


def sketch(vector: Column, seed: int) -> Column:
    """Compute a sign bit per hyperplane, independent of the forest's even with the same seed."""

    @pandas_udf("binary")
    def pack_sign_bits(vectors: pd.Series) -> pd.Series:
        packed = np.packbits(
            project_onto_hyperplanes(vectors, SKETCH_BITS, (seed, 1)) > 0, axis=1
        )
        return pd.Series([row.tobytes() for row in packed])

    return pack_sign_bits(vector)


def max_hamming_distance(threshold: float) -> int:
    """Return the Hamming distance cutoff, given that a bit differs with probability angle / pi."""
    flip_prob = math.acos(threshold) / math.pi
    binomial_pmf = (
        math.comb(SKETCH_BITS, k) * flip_prob**k * (1 - flip_prob) ** (SKETCH_BITS - k)
        for k in range(SKETCH_BITS + 1)
    )
    return sum(cdf < 1 - MISS_PROBABILITY for cdf in accumulate(binomial_pmf))


def screen_candidates(leaves: DataFrame, threshold: float) -> DataFrame:
    """Return one row per `vec_id` and candidate group, with the group id as the new `leaf`.

    The input must have `vec_id`, `sketch` and `leaf` columns, and leaf sizes must be bounded.
    """
    max_distance = max_hamming_distance(threshold)

    def split_leaf(leaf: pa.Table) -> pa.Table:
        ids = leaf["vec_id"].to_numpy()
        words = np.frombuffer(b"".join(leaf["sketch"].to_pylist()), np.uint64).reshape(
            len(ids), -1
        )
        distances = sum(np.bitwise_count(word[:, None] ^ word) for word in words.T)
        roots = find_component_roots(len(ids), *np.nonzero(distances <= max_distance))
        group_ids = np.zeros(len(ids), np.int64)
        np.bitwise_xor.at(group_ids, roots, pd.util.hash_array(ids).view(np.int64))
        return pa.table({"vec_id": ids, "leaf": group_ids[roots]}).filter(
            np.bincount(roots)[roots] > 1
        )

    sketches = leaves.select("leaf", "vec_id", "sketch")
    return sketches.groupBy("leaf").applyInArrow(
        split_leaf, "vec_id bigint, leaf bigint"
    )
