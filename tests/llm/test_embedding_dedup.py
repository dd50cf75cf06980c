import math

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from dockwind.llm.cores import find_cores
from dockwind.llm.embedding_dedup import assign_tile_pairs, group_similar_embeddings
from dockwind.llm.projection_forest import Forest
from dockwind.llm.screening import screen_candidates, sketch, max_hamming_distance
from dockwind.workspace import written
from tests.builders import create_df
from tests.compare import collect_dicts, collect_sorted_tuples, collect_sorted_values
from tests.llm.corpora import reference_connected_components

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def rotate_to_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Return a random unit vector with exactly the given cosine similarity to each input vector."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    orthogonal = rng.normal(size=unit.shape)
    orthogonal -= unit * (orthogonal * unit).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return cosine * unit + math.sqrt(1 - cosine**2) * orthogonal


def get_actual_and_expected_groups(
    spark, vectors: np.ndarray, forest: Forest
) -> tuple[np.ndarray, np.ndarray]:
    rows = [(k, vector.tolist(), 0) for k, vector in enumerate(vectors)]
    groups_df = group_similar_embeddings(create_df(spark, SCHEMA, rows), forest=forest)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit @ unit.T >= 0.98
    component_ids = reference_connected_components(
        range(len(vectors)), np.argwhere(np.triu(adjacency, 1)).tolist()
    )
    expected = np.column_stack(
        [adjacency.sum(axis=1) - 1, list(component_ids.values())]
    )
    return (
        np.array(collect_sorted_tuples(groups_df, "vec_id", "n_links", "component_id"))[
            :, 1:
        ],
        expected,
    )


@pytest.mark.parametrize("common_offset", [0, 1.5])
def test_deep_trees_find_pairs_at_the_threshold_and_none_below(spark, common_offset):
    rng = np.random.default_rng(7)
    base = rng.normal(size=(1500, 32)) + common_offset
    just_above = rotate_to_cosine(base[:1000], 0.9801, rng)
    just_below = rotate_to_cosine(base[1000:], 0.9799, rng)
    vectors = np.vstack([base, just_above, just_below])
    actual, expected = get_actual_and_expected_groups(
        spark, vectors, Forest(leaf_size=64)
    )
    assert (actual[:, 0] <= expected[:, 0]).all()
    assert actual[:, 0].sum() >= 0.99 * expected[:, 0].sum() >= 1980


def test_counts_each_edge_once_with_tiled_cluster_and_exact_duplicates(spark):
    rng = np.random.default_rng(8)
    centre = np.repeat(rng.normal(size=(1, 16)), 150, axis=0)
    cluster = np.vstack(
        [
            rotate_to_cosine(centre, 0.99999, rng),
            rotate_to_cosine(centre[:60], 0.985, rng),
        ]
    )
    vectors = np.vstack([rng.normal(size=(100, 16)), cluster, centre, cluster[-5:]])
    actual, expected = get_actual_and_expected_groups(
        spark, vectors, Forest(leaf_size=32)
    )
    assert actual.tolist() == expected.tolist()


def test_core_radius_is_half_the_threshold_angle_regardless_of_norm(spark):
    half_angle = math.acos(0.98) / 2
    polar = [
        (1e300, 0.999 * half_angle),
        (1e-300, -0.999 * half_angle),
        (1, 1.001 * half_angle),
        (1, -1.001 * half_angle),
    ]
    rows = [
        (k, [r * math.cos(a), r * math.sin(a)], 1, 0) for k, (r, a) in enumerate(polar)
    ]
    zero_centroid_rows = [(4, [1.0, 0.0], 1, 4), (5, [-1.0, 0.0], 1, 4)]
    schema = "vec_id bigint, embedding array<double>, copies bigint, crowd bigint"
    cores_df = find_cores(
        create_df(spark, schema, rows + zero_centroid_rows), 0.98, written
    )
    assert collect_sorted_values(cores_df, "vec_id") == [0, 1]


def test_core_members_are_paired_only_with_non_members_in_their_leaf(spark):
    ids_df = spark.range(1001).toDF("vec_id")
    points_df = ids_df.selectExpr(
        "*", "0L AS root", "1L AS copies", "array(1D) AS embedding"
    )
    leaves_df = ids_df.selectExpr("*", "7L AS leaf", "0L AS crowd")
    cores_df = ids_df.filter("vec_id > 0").selectExpr("*", "0L AS core")
    assert (
        assign_tile_pairs(points_df, leaves_df, cores_df, 10, written).count()
        == 1000 + 101
    )


def test_screening_deduplicates_pairs_across_leaves_and_drops_unmatched_vectors(spark):
    rng = np.random.default_rng(9)
    base = rng.normal(size=(300, 64))
    vectors = np.vstack([base, rotate_to_cosine(base[:100], 0.98, rng)])
    input_df = create_df(
        spark, SCHEMA, [(k, vector.tolist(), 0) for k, vector in enumerate(vectors)]
    )
    sketched_df = input_df.withColumn("sketch", sketch(col("embedding"), seed=0))
    leaves_df = sketched_df.selectExpr("*", "explode(array(1L, 2L, 3L)) AS leaf")
    groups_df = (
        screen_candidates(leaves_df, 0.98)
        .groupBy("leaf")
        .agg(expr("sort_array(collect_set(vec_id)) ids"))
    )
    assert sorted(row.ids for row in groups_df.collect()) == [
        [k, 300 + k] for k in range(100)
    ]


def test_max_hamming_distance_increases_as_threshold_decreases():
    assert (
        0
        == max_hamming_distance(1)
        < max_hamming_distance(0.98)
        < max_hamming_distance(0.5)
        < 128
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    invalid_rows = [(20 + k, vector, 1) for k, vector in enumerate(invalid_vectors * 2)]
    base = [3.0, 4.0]
    singleton_rows = [
        (5, base, 2),
        (6, base, None),
        (7, base, None),
        (8, [3.0, 4.0, 0.0], 1),
    ]
    similar_rows = [
        (1, base, 1),
        (2, base, 1),
        (3, [3e300, 4e300], 1),
        (4, [3e-300, 4e-300], 1),
    ]
    input_df = create_df(
        spark,
        SCHEMA,
        [
            *invalid_rows,
            *singleton_rows,
            *similar_rows,
            similar_rows[0],
            (None, base, 1),
        ],
    )
    input_df = input_df.withColumns(
        {name: lit("mine") for name in ("kept", "digest", "root")}
    )
    assert collect_sorted_tuples(group_similar_embeddings(input_df)) == [
        *((k, 3, 1, k == 1) for k, _, _ in similar_rows),
        *((k, 0, k, True) for k, _, _ in singleton_rows + invalid_rows),
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_dicts(group_similar_embeddings(create_df(spark, SCHEMA, []))) == []
