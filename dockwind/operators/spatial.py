"""Exact distance joins between sets of points that may both be large.

Points have `latitude` and `longitude` columns. Neither join uses a cross join or assumes that
one side fits in memory.
"""

import math
from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    ceil,
    col,
    count,
    expr,
    least,
    lit,
    pmod,
    xxhash64,
)

from dockwind.functions.geo import distance_m, to_ecef
from dockwind.operators.latest import first_per_key
from dockwind.workspace import written

AXES = "xyz"
# Allows for floating-point error when pruning points by a Euclidean distance bound.
TOLERANCE_M = 0.001
# Target number of points per salt bucket (`lane`); larger grid cells are salted to limit skew.
CELL_LANE_POINTS = 256
# Nearest-neighbour search starts with about this many cells and stops at this many points per cell.
FAN_OUT = 64
# Side of the root cube enclosing the earth. Each level divides it by 8, down to 4 micrometres.
ROOT_SIDE_M = 2**24
LEVELS = 14


def _with_xyz(points: DataFrame) -> DataFrame:
    return points.withColumns(to_ecef("latitude", "longitude"))


def find_pairs_within_radius(
    sites: DataFrame,
    radius_m: float,
    others: DataFrame | None = None,
    on: Sequence[str] = (),
) -> DataFrame:
    """Join each `site` to the `others` within the radius, with `on` as additional join keys.

    Sites are distinct positions. Without `others` this is a self-join that includes self-pairs.
    Right-side columns are prefixed with `other_`, and `distance_m` is added. Grid cells are twice
    the radius wide, so a site's search sphere intersects at most eight of them.
    """
    others = sites if others is None else others
    cell_size_m = 2 * (radius_m + TOLERANCE_M)

    def build_cell_sql(shift: float, offsets: tuple[int, ...]) -> str:
        indexes = (
            f"floor({a} / {cell_size_m}D - {shift}D) + {n}"
            for a, n in zip(AXES, offsets)
        )
        return f"xxhash64({', '.join(indexes)})"

    indexed_others = _with_xyz(others).withColumn(
        "cell", expr(build_cell_sql(0, (0, 0, 0)))
    )
    cells_sql = ", ".join(
        build_cell_sql(0.5, offsets) for offsets in product((0, 1), repeat=len(AXES))
    )
    skewed_cells = written(
        indexed_others.groupBy("cell", *on)
        .agg(ceil(count("*") / CELL_LANE_POINTS).alias("lanes"))
        .filter("lanes > 1")
    )
    salted_others = indexed_others.join(skewed_cells, ["cell", *on], "left").selectExpr(
        "cell",
        *on,
        "pmod(xxhash64(site), coalesce(lanes, 1)) AS lane",
        *(f"{name} AS other_{name}" for name in others.columns if name not in on),
    )
    replicated_sites = (
        _with_xyz(sites)
        .withColumn("cell", expr(f"explode(array({cells_sql}))"))
        .join(skewed_cells, ["cell", *on], "left")
        .withColumn("lane", expr("explode(sequence(0L, coalesce(lanes, 1) - 1))"))
    )
    distance = distance_m("latitude", "longitude", "other_latitude", "other_longitude")
    return (
        replicated_sites.join(salted_others, ["cell", "lane", *on])
        .drop("cell", "lane", "lanes", *AXES)
        .withColumn("distance_m", distance)
        .filter(col("distance_m") <= radius_m)
    )


def nearest(
    probes: DataFrame,
    probe_id: str,
    targets: DataFrame,
    target_id: str,
    k: int = 1,
    max_distance_m: float = math.inf,
) -> DataFrame:
    """Return each probe's `k` nearest target ids with `distance_m`; ties go to the smaller id.

    Targets are indexed in a hierarchical grid. The search runs from coarse to fine, pruning cells
    that cannot contain a probe's nearest targets, so it visits only a few cells per level
    regardless of target distance or density.
    """
    # Among targets at the same position, only the k smallest ids can win the tie-break.
    eligible_targets = first_per_key(
        targets.select(target_id, "latitude", "longitude"),
        ["latitude", "longitude"],
        [target_id],
        k,
    )
    bucket = pmod(xxhash64(target_id), lit(k))
    targets = written(_with_xyz(eligible_targets).withColumn("colour", bucket))
    candidate_cells = _with_xyz(probes.select(probe_id, "latitude", "longitude"))
    candidate_cells = candidate_cells.withColumn("cell", _grid_cell(0))
    level = 0
    for child_level in _choose_search_levels(targets):
        boxes = _compute_bounding_boxes(targets, level, child_level, k)
        # Broadcast the first level: it has at most FAN_OUT cells, or the root's 512 children.
        boxes = broadcast(boxes) if level == 0 else boxes
        candidate_cells = _refine_candidate_cells(
            candidate_cells, boxes, probe_id, k, max_distance_m
        )
        level = child_level

    indexed_targets = targets.select(
        target_id,
        _grid_cell(level).alias("cell"),
        col("latitude").alias("other_latitude"),
        col("longitude").alias("other_longitude"),
    )
    distance = distance_m("latitude", "longitude", "other_latitude", "other_longitude")
    candidate_pairs = (
        candidate_cells.join(indexed_targets, "cell")
        .select(probe_id, target_id, distance.alias("distance_m"))
        .filter(col("distance_m") <= max_distance_m)
    )
    return first_per_key(candidate_pairs, [probe_id], ["distance_m", target_id], k)


def _grid_cell(level: int | str) -> Column:
    """Return a point's grid cell id at `level`. Level 0 is a single cell enclosing the earth."""
    indexes = (
        f"floor(({axis} / {ROOT_SIDE_M} + 0.5D) * pow(8, {level}))" for axis in AXES
    )
    return expr(f"xxhash64({', '.join(indexes)})")


def _choose_search_levels(targets: DataFrame) -> range:
    """Return levels from the finest with few cells to the coarsest with few points per cell."""
    stats = (
        targets.withColumn("level", expr(f"explode(sequence(1, {LEVELS}))"))
        .groupBy("level", _grid_cell("level"))
        .count()
        .groupBy("level")
        .agg(count("*").alias("cells"), F.max("count").alias("fullest"))
        .collect()
    )
    first = max((row.level for row in stats if row.cells <= FAN_OUT), default=1)
    last = min(
        (row.level for row in stats if row.fullest <= FAN_OUT), default=len(stats)
    )
    return range(first, max(first, last) + 1)


def _compute_bounding_boxes(
    targets: DataFrame, level: int, child_level: int, num_buckets: int
) -> DataFrame:
    return targets.groupBy(
        _grid_cell(level).alias("cell"), _grid_cell(child_level).alias("child")
    ).agg(
        *(F.min(axis).alias(f"low_{axis}") for axis in AXES),
        *(F.max(axis).alias(f"high_{axis}") for axis in AXES),
        *(
            expr(f"bool_or(colour = {bucket}) AS has_{bucket}")
            for bucket in range(num_buckets)
        ),
    )


def _refine_candidate_cells(
    candidate_cells: DataFrame,
    boxes: DataFrame,
    probe_id: str,
    k: int,
    max_distance_m: float,
) -> DataFrame:
    """Replace candidate cells with their children, pruning those beyond the distance bound.

    Targets are hashed into `k` buckets (`colour`), so a radius that covers every bucket contains
    at least `k` targets. Computing this bound needs only minimums, which are partially aggregated,
    so the joined child rows are never sorted or shuffled.
    """

    def build_norm_sql(template: str) -> str:
        return (
            f"sqrt({' + '.join(f'pow({template.format(axis)}, 2)' for axis in AXES)})"
        )

    min_distance_sql = build_norm_sql("greatest(low_{0} - {0}, {0} - high_{0}, 0D)")
    max_distance_sql = build_norm_sql("greatest({0} - low_{0}, high_{0} - {0})")
    bucket_bounds = {
        f"reach_{bucket}": f"min(if(has_{bucket}, farthest, double('inf')))"
        for bucket in range(k)
    }
    probe_window = Window.partitionBy(probe_id)
    upper_bound = array_max(
        array(*(F.min(name).over(probe_window) for name in bucket_bounds))
    )
    return (
        candidate_cells.join(boxes, "cell")
        .withColumn("farthest", expr(max_distance_sql))
        .groupBy(*candidate_cells.columns)
        .agg(
            *(expr(bound_sql).alias(name) for name, bound_sql in bucket_bounds.items())
        )
        .withColumn("bound", least(upper_bound, lit(max_distance_m)) + TOLERANCE_M)
        .join(boxes, "cell")
        .filter(f"{min_distance_sql} <= bound")
        .withColumn("cell", col("child"))
        .select(*candidate_cells.columns)
    )
