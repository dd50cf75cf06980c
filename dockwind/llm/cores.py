"""Find the cores of dense vector clusters, whose members can be linked without pairwise comparison.

By the triangle inequality, vectors within half the threshold angle of a centre all link to each
other. The cost for a group of near-duplicates is therefore linear in its size, not quadratic.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    col,
    collect_list,
    greatest,
    lit,
    posexplode_outer,
    sort_array,
    sqrt,
    struct,
    transform,
    zip_with,
)

from dockwind.llm.columns import let
from dockwind.workspace import Materialiser

# Keeps rounding errors from admitting a vector that lies just outside a core.
_EPSILON = 1e-9


def find_cores(
    clustered_vectors: DataFrame, threshold: float, materialise: Materialiser
) -> DataFrame:
    """Return `vec_id`, `copies` and `core` for vectors near the centre of their cluster (`crowd`).

    Any two vectors in a core have a cosine similarity of at least `threshold`, regardless of how
    the clusters were assigned.
    """
    unit_vectors = clustered_vectors.withColumn(
        "unit", _normalise(col("embedding").cast("array<double>"))
    )
    centres = materialise(
        unit_vectors.select("crowd", posexplode_outer("unit"))
        .groupBy("crowd", "pos")
        .agg(F.sum("col").alias("total"))
        .groupBy("crowd")
        .agg(sort_array(collect_list(struct("pos", "total")))["total"].alias("centre"))
    )
    centre = col("centre")
    half_angle_cosine = math.sqrt((1 + threshold) / 2)
    return materialise(
        unit_vectors.join(centres, "crowd")
        .filter(
            _dot(col("unit"), centre) > (half_angle_cosine + _EPSILON) * _norm(centre)
        )
        .select("vec_id", "copies", col("crowd").alias("core"))
    )


def count_core_links(cores: DataFrame, materialise: Materialiser) -> DataFrame:
    """Count each vector's `links` to the rest of its core; `root` is the core's lowest `vec_id`."""
    totals = materialise(
        cores.groupBy("core").agg(
            F.sum("copies").alias("total"), F.min("vec_id").alias("root")
        )
    )
    return cores.join(totals, "core").selectExpr(
        "vec_id", "total - copies AS links", "root"
    )


def _dot(left: Column, right: Column) -> Column:
    products = zip_with(left, right, lambda x, y: x * y)
    return aggregate(products, lit(0.0), lambda total, product: total + product)


def _norm(vector: Column) -> Column:
    return sqrt(_dot(vector, vector))


def _divide_by_scalar(vector: Column, divisor: Column) -> Column:
    return let(divisor, lambda scalar: transform(vector, lambda value: value / scalar))


def _normalise(vector: Column) -> Column:
    """L2-normalise a vector, first dividing by its largest absolute value to avoid overflow."""
    max_abs = greatest(array_max(vector), -array_min(vector))
    return let(
        _divide_by_scalar(vector, max_abs),
        lambda scaled: _divide_by_scalar(scaled, _norm(scaled)),
    )
