"""Compare spatial joins, graph algorithms and greedy matching with brute-force results."""

import math
from functools import partial
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from dockwind.operators.graph import partition_edges, compute_shortest_paths
from dockwind.operators.matching import greedy_matching
from dockwind.operators.spatial import nearest, find_pairs_within_radius
from tests.builders import create_df
from tests.compare import collect_sorted_tuples


def great_circle_metres(point_a: tuple, point_b: tuple) -> float:
    """Compute great-circle distance from chord length, independently of the library's formula."""

    def to_unit_vector(point: tuple) -> tuple:
        latitude, longitude = map(math.radians, point[1:])
        cos_latitude = math.cos(latitude)
        return (
            cos_latitude * math.cos(longitude),
            cos_latitude * math.sin(longitude),
            math.sin(latitude),
        )

    return (
        2
        * 6_371_000
        * math.asin(
            min(1, math.dist(to_unit_vector(point_a), to_unit_vector(point_b)) / 2)
        )
    )


def generate_points(seed: int, crowd: int) -> list[tuple]:
    """Generate global, city-scale, densely clustered, coincident, antimeridian and polar points."""
    rng = Random(seed)

    def sample_around(latitude, longitude, spread, count):
        jitter = partial(rng.uniform, -spread, spread)
        return [(latitude + jitter(), longitude + jitter()) for _ in range(count)]

    coordinates = [
        *((rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(80)),
        *sample_around(24, 121, 0.03, 90),
        *sample_around(24, 121, 0.0001, crowd),
        *[(24.001, 121.001)] * 12,
        *[(5.0, 179.999), (5.001, -179.9995), (89.999, 0.0), (89.998, 170.0)],
    ]
    rng.shuffle(coordinates)
    return [(point_id, *lat_lon) for point_id, lat_lon in enumerate(coordinates)]


@pytest.mark.parametrize(("count", "within_m"), [(1, math.inf), (5, 2000)])
def test_nearest(spark, count, within_m):
    probes = generate_points(1, crowd=20)
    targets = generate_points(2, crowd=150)
    actual_df = nearest(
        create_df(spark, "probe int, latitude double, longitude double", probes),
        "probe",
        create_df(spark, "target int, latitude double, longitude double", targets),
        "target",
        count,
        within_m,
    )
    expected = [
        (probe[0], target)
        for probe in probes
        for distance, target in sorted(
            (great_circle_metres(probe, t), t[0]) for t in targets
        )[:count]
        if distance <= within_m
    ]
    assert collect_sorted_tuples(actual_df, "probe", "target") == sorted(expected)


def test_nearest_returns_empty_without_targets(spark):
    probes_df = create_df(
        spark, "probe int, latitude double, longitude double", [(1, 24.0, 121.0)]
    )
    targets_df = create_df(spark, "target int, latitude double, longitude double", [])
    assert nearest(probes_df, "probe", targets_df, "target").isEmpty()


def test_pairs_within_radius_handles_split_grid_cells(spark):
    sites = generate_points(3, crowd=300)
    actual_df = find_pairs_within_radius(
        create_df(spark, "site int, latitude double, longitude double", sites), 500
    )
    expected = [
        (a[0], b[0]) for a in sites for b in sites if great_circle_metres(a, b) <= 500
    ]
    assert collect_sorted_tuples(actual_df, "site", "other_site") == expected


@pytest.fixture(scope="module")
def graph(spark):
    """Build a multi-block graph: a long path with shortcuts, a separate pair and an isolated node."""
    rng = Random(4)
    base_id = 2**62
    edges = [(base_id + n, base_id + n + 1, rng.uniform(0, 5)) for n in range(60)]
    edges += [(base_id + n, base_id + n + 4, 11.0) for n in range(0, 56, 7)] + [
        (1, 2, 0.0),
        (9, 9, 0.0),
    ]
    edges += [(target, source, length) for source, target, length in edges]
    edges_df = create_df(spark, "source bigint, target bigint, length double", edges)
    blocks_df = partition_edges(edges_df, block_links=40)
    assert blocks_df.select("block").distinct().count() > 3
    return edges, blocks_df


def relax_edges(edges: list[tuple], distances: dict) -> list[tuple]:
    for _ in edges:
        for source, target, cost in edges:
            if source in distances:
                distances[target] = min(
                    distances.get(target, math.inf), distances[source] + cost
                )
    return sorted(distances.items())


def test_shortest_paths_span_blocks(spark, graph):
    edges, blocks_df = graph
    initial_distances = [(2**62, 0.0), (2**62 + 45, 0.0), (77, 0.0)]
    sources_df = create_df(spark, "node bigint, value double", initial_distances)
    actual_df = compute_shortest_paths(blocks_df, sources_df, col("length"))
    assert collect_sorted_tuples(actual_df) == relax_edges(
        edges, dict(initial_distances)
    )


def test_connected_components_span_blocks(spark, graph):
    edges, blocks_df = graph
    initial_labels = sorted({(source, source) for source, _, _ in edges})
    actual_df = compute_shortest_paths(
        blocks_df, create_df(spark, "node bigint, value bigint", initial_labels), lit(0)
    )
    assert collect_sorted_tuples(actual_df) == relax_edges(
        [(a, b, 0) for a, b, _ in edges], dict(initial_labels)
    )


def test_greedy_matching(spark):
    rng = Random(5)
    members = [
        (period, member, rng.choice([0, 0, 0, 1, 1, 2, 3, 4]), rng.random() < 0.5)
        for period, size in enumerate((4, 14, 26))
        for member in range(size)
    ]
    routes = {(a, b): abs(a - b) for a in range(5) for b in range(5) if abs(a - b) <= 2}
    candidate_pairs = sorted(
        (period, routes[site, other_site], donor, receiver)
        for period, donor, site, is_donor in members
        for other_period, receiver, other_site, other_is_donor in members
        if is_donor
        and not other_is_donor
        and period == other_period
        and (site, other_site) in routes
    )
    expected, matched = [], set()
    for period, distance, donor, receiver in candidate_pairs:
        if not {(period, donor), (period, receiver)} & matched:
            matched |= {(period, donor), (period, receiver)}
            expected.append((period, donor, receiver, distance))

    actual_df = greedy_matching(
        create_df(spark, "period int, member int, site int, is_donor boolean", members),
        create_df(
            spark,
            "period int, donor_site int, receiver_site int, distance int",
            [
                (period, *sites, routes[sites])
                for sites in routes
                for period in range(3)
            ],
        ),
    )
    assert collect_sorted_tuples(actual_df) == sorted(expected)
