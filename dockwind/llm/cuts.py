"""Compute weighted quantiles for many groups at once, using histograms instead of a sort."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from dockwind.workspace import Materialiser

BUCKETS = 1024


def find_weighted_cuts(
    points: DataFrame,
    targets: DataFrame,
    position: Column,
    materialise: Materialiser,
    *,
    few_goals: bool,
    tolerance: float = 0,
) -> DataFrame:
    """For each target, find the `cut` below which its group's total weight is closest to `wanted`.

    Points have a `group`, an integer `weight` and an integer `position`, which may also depend on
    the target's columns. Targets have a `group`, its position range `low` to `high`, and `wanted`,
    which must be less than the group's total weight. Any other columns identify the target and are
    included in the result.

    Each pass sums the weights in equal-width buckets of the range, using partial aggregation so
    that a large group costs no more than many small ones. The next pass refines only the bucket in
    which the target is reached, until it holds one position or its weight is at most `tolerance`.
    Set `few_goals` if `targets` is small enough to broadcast, which avoids shuffling the points.
    """
    key_cols = [
        name for name in targets.columns if name not in ("wanted", "low", "high")
    ]
    bucket = expr(f"(position - low) div ((high - low) div {BUCKETS} + 1)")
    preceding_weight = F.sum("weight").over(
        Window.partitionBy(*key_cols).orderBy("bucket")
    ) - col("weight")
    is_converged = (col("low") == col("high")) | (col("weight") <= tolerance)
    nearest_edge = expr("if(2 * wanted > weight, high + 1, low)")

    cut_dfs = []
    while not cut_dfs or not targets.isEmpty():
        boundary_buckets = materialise(
            points.join(broadcast(targets) if few_goals else targets, "group")
            .withColumn("position", position)
            .filter("position BETWEEN low AND high")
            .groupBy(*key_cols, "wanted", bucket.alias("bucket"))
            .agg(
                F.sum("weight").alias("weight"),
                F.min("position").alias("low"),
                F.max("position").alias("high"),
            )
            .withColumn("wanted", col("wanted") - preceding_weight)
            .filter("wanted >= 0 AND wanted < weight")
        )
        cut_dfs.append(
            boundary_buckets.filter(is_converged).select(
                *key_cols, nearest_edge.alias("cut")
            )
        )
        targets = boundary_buckets.filter(~is_converged).drop("bucket", "weight")
    return reduce(DataFrame.union, cut_dfs)
