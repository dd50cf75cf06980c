"""Group near-duplicate embeddings by cosine similarity using a random projection forest.

Identical vectors are indexed once, sketches prune vectors with no neighbor in their leaf, and the
core of a large cluster is linked without pairwise comparisons. All other similarities within a leaf
are computed in double precision, tile by tile, to bound task size. Each pair is counted once: in
its shared core, or otherwise in its first shared leaf. Tasks emit a link count and a component root
per vector, never the pairs themselves.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    col,
    collect_set,
    count,
    exists,
    explode,
    expr,
    forall,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from dockwind.llm.arrays import find_component_roots, places
from dockwind.llm.cores import find_cores, count_core_links
from dockwind.llm.projection_forest import Forest, with_norms
from dockwind.llm.screening import screen_candidates, sketch
from dockwind.operators.components import connected_components
from dockwind.workspace import Materialiser, with_join_hint, scratch, written

COSINE_THRESHOLD = 0.98


def group_similar_embeddings(
    vectors: DataFrame, threshold: float = COSINE_THRESHOLD, forest: Forest = Forest()
) -> DataFrame:
    """Group similar embeddings, returning `n_links`, `component_id` and `kept` for each `vec_id`.

    Two rows are linked if they have the same `label` and `embedding` dimension, and a cosine
    similarity of at least `threshold`. There are no false positives; `forest` controls recall.
    `component_id` is the smallest ID in the connected component, and only that row is `kept`.

    A row has no links if its label is null, or its vector is null, empty, all zeros or contains a
    null or non-finite value. Duplicate IDs are resolved by choosing the vector with the lowest
    hash. Rows with a null ID cannot be linked and are omitted. Other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    digest_parts = (xxhash64(lit(salt), "label", "embedding") for salt in (0, 1))
    hashed_vectors = vectors.filter("vec_id IS NOT NULL").select(
        col("vec_id").cast("bigint"),
        "label",
        "embedding",
        when(_is_comparable(), array(*digest_parts)).alias("digest"),
    )
    with scratch(vectors.sparkSession) as materialize:
        digests_by_id = materialize(
            hashed_vectors.groupBy("vec_id").agg(F.min("digest").alias("digest"))
        )
        representatives = (
            digests_by_id.filter("digest IS NOT NULL")
            .groupBy("digest")
            .agg(F.min("vec_id").alias("vec_id"), count("*").alias("copies"))
        )
        points = materialize(
            hashed_vectors.dropDuplicates(["vec_id", "digest"])
            .join(representatives, ["vec_id", "digest"])
            .withColumn("root", xxhash64("label", size("embedding")))
            .withColumn("sides", forest.sides(col("embedding"), threshold))
            .withColumn("sketch", sketch(col("embedding"), forest.seed))
        )
        links = materialize(_find_links(points, forest, threshold, materialize))
        link_counts = links.groupBy("vec_id").agg(F.sum("links").alias("links"))
        components = connected_components(
            links.selectExpr("vec_id AS source", "root AS target")
        )
        results_by_digest = materialize(
            points.join(link_counts, "vec_id", "left")
            .join(components.withColumnRenamed("node", "vec_id"), "vec_id", "left")
            .selectExpr(
                "digest",
                "coalesce(links, 0) + copies - 1 AS links",
                "coalesce(component, vec_id) AS component",
            )
        )
        return written(
            digests_by_id.join(results_by_digest, "digest", "left").selectExpr(
                "vec_id",
                "coalesce(links, 0) AS n_links",
                "coalesce(component, vec_id) AS component_id",
                "coalesce(component, vec_id) = vec_id AS kept",
            )
        )


def _is_comparable() -> Column:
    all_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    return (
        col("label").isNotNull()
        & all_finite
        & exists("embedding", lambda value: value != 0)
    )


def _find_links(
    points: DataFrame, forest: Forest, threshold: float, materialize: Materialiser
) -> DataFrame:
    """Return rows of `vec_id`, a partial count of its `links`, and the `root` they connect to."""
    leaves = forest.leaves(points, materialize)
    oversized_leaves = leaves.filter("crowd IS NOT NULL").drop("sketch")
    cluster_assignments = oversized_leaves.groupBy("vec_id").agg(
        F.min("crowd").alias("crowd")
    )
    cores = find_cores(
        points.join(cluster_assignments, "vec_id"), threshold, materialize
    )
    screened_leaves = screen_candidates(leaves.filter("crowd IS NULL"), threshold)
    candidates = oversized_leaves.unionByName(screened_leaves, allowMissingColumns=True)
    tiled_points = assign_tile_pairs(
        points, candidates, cores, forest.leaf_size, materialize
    )
    return _compare_in_leaves(tiled_points, threshold).union(
        count_core_links(cores, materialize)
    )


def assign_tile_pairs(
    points: DataFrame,
    leaves: DataFrame,
    cores: DataFrame,
    tile_size: int,
    materialize: Materialiser,
) -> DataFrame:
    """Replicate each point to every tile pair (`low`, `high`) in which it must be compared.

    A leaf is a single tile unless it is oversized. In that case, its largest core is split into
    inner tiles, which are compared with the outer tiles but never with each other. `earlier` lists
    the leaves and core in which a pair may already have been counted.
    """
    cores = cores.select("vec_id", "core")
    tile_layouts = materialize(
        leaves.filter("crowd IS NOT NULL")
        .join(cores, "vec_id", "left")
        .groupBy("leaf", "core")
        .count()
        .groupBy("leaf")
        .agg(
            expr("max(if(core IS NULL, NULL, struct(count, core))) AS main"),
            F.sum("count").alias("size"),
        )
        .selectExpr(
            "leaf",
            "main.core AS main_core",
            f"int(ceil(zeroifnull(main.count) / {tile_size})) AS inner_tiles",
            f"int(ceil((size - zeroifnull(main.count)) / {tile_size})) AS outer_tiles",
        )
    )
    n_inner = col("inner_tiles")
    n_outer = col("outer_tiles")
    id_hash = xxhash64("vec_id")
    is_inner = col("core") == col("main_core")
    tile_id = when(is_inner, n_outer + pmod(id_hash, n_inner)).otherwise(
        pmod(id_hash, n_outer)
    )
    n_paired_tiles = when(is_inner, n_outer).otherwise(n_outer + n_inner)
    prior_groups = array_append(
        F.filter("own", lambda leaf: leaf < col("leaf")), col("core")
    )
    leaves_by_vector = materialize(
        leaves.groupBy("vec_id").agg(collect_set("leaf").alias("own"))
    )
    return (
        points.join(with_join_hint(leaves_by_vector, 8 * size("own")), "vec_id")
        .join(cores, "vec_id", "left")
        .withColumn("leaf", explode("own"))
        .join(with_join_hint(tile_layouts), "leaf", "left")
        .fillna({"inner_tiles": 0, "outer_tiles": 1})
        .withColumn("tile", tile_id)
        .withColumn(
            "other_tile",
            explode(when(n_paired_tiles > 0, sequence(lit(0), n_paired_tiles - 1))),
        )
        .select(
            "root",
            "leaf",
            least("tile", "other_tile").alias("low"),
            greatest("tile", "other_tile").alias("high"),
            "tile",
            "vec_id",
            "copies",
            "embedding",
            array_compact(prior_groups).alias("earlier"),
        )
    )


def _compare_in_leaves(tiled_points: DataFrame, threshold: float) -> DataFrame:
    """Return the link count and component `root` of each vector with new links, per tile pair."""

    def compare_tile_pair(tiles: pa.Table) -> pa.Table:
        return _compare_tiles(tiles.sort_by("vec_id"), threshold)

    schema = "vec_id bigint, links bigint, root bigint"
    return tiled_points.groupBy("root", "leaf", "low", "high").applyInArrow(
        compare_tile_pair, schema
    )


def _compare_tiles(tiles: pa.Table, threshold: float) -> pa.Table:
    vec_ids, copy_counts, tile_ids = (
        tiles[name].to_numpy() for name in ("vec_id", "copies", "tile")
    )
    flat_values = tiles["embedding"].combine_chunks().flatten().to_numpy()
    vectors, norms = with_norms(flat_values.reshape(len(vec_ids), -1))
    low_indices, high_indices = (
        np.flatnonzero(tile_ids == tiles[name][0].as_py()) for name in ("low", "high")
    )

    similarities = (
        vectors[low_indices]
        @ vectors[high_indices].T
        / np.outer(norms[low_indices], norms[high_indices])
    )
    rows, columns = np.nonzero(similarities >= threshold)
    left = low_indices[rows]
    right = high_indices[columns]
    is_unique_pair = (tile_ids[left] != tile_ids[right]) | (left < right)
    left, right = _drop_already_compared_pairs(
        left[is_unique_pair], right[is_unique_pair], tiles["earlier"].combine_chunks()
    )

    link_counts = np.zeros(len(vec_ids), np.int64)
    np.add.at(link_counts, left, copy_counts[right])
    np.add.at(link_counts, right, copy_counts[left])
    roots = vec_ids[find_component_roots(len(vec_ids), left, right)]
    return pa.table({"vec_id": vec_ids, "links": link_counts, "root": roots}).filter(
        link_counts > 0
    )


def _drop_already_compared_pairs(
    left: np.ndarray, right: np.ndarray, prior_groups: pa.ListArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row pairs that do not share a prior group (an earlier leaf or a core)."""
    counts = prior_groups.value_lengths().to_numpy().astype(np.int64)
    group_ids, group_indices = np.unique(
        prior_groups.flatten().to_numpy(), return_inverse=True
    )
    row_indices = np.repeat(np.arange(len(counts)), counts)
    # Rows with fewer groups are padded with a sentinel group that has no members.
    membership = np.zeros((len(counts), len(group_ids) + 1), bool)
    membership[row_indices, group_indices] = True
    padded_groups = np.full((counts.max(), len(counts)), len(group_ids))
    padded_groups[places(counts), row_indices] = group_indices
    for nth_group in padded_groups:
        is_new = ~membership[right, nth_group[left]]
        left, right = left[is_new], right[is_new]
    return left, right
