"""Cluster similar rows into byte-balanced shards using a k-d tree over their metadata.

All nodes in a level are split together. Each node splits on the dimension with the widest range
relative to the whole table, at the weighted median (or the matching quantile for an odd number of
leaves). The tree is built on a narrow numeric table. The full rows are then routed through it with
broadcast joins and shuffled only once, to number them within their shards.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    coalesce,
    col,
    expr,
    floor,
    greatest,
    lit,
    octet_length,
    row_number,
    struct,
    unix_date,
    when,
)
from pyspark.sql.types import DataType, DateType, NumericType, TimestampType

from dockwind.llm.columns import hash_bucket, pack_row, uniform_hash, unpack_row
from dockwind.llm.cuts import find_weighted_cuts
from dockwind.workspace import Materialiser, scratch, get_shuffle_partitions, written

# Bounds the size of the broadcast tables: each level's splits and the slot offsets.
MAX_SHARDS = 1_000_000
ROW_OVERHEAD_BYTES = 16
# A position has the quantised dimension in its high bits and a tie-breaking hash in its low bits.
_STEPS, _TIES = 2**22, 2**40


def stored_size(text: Column) -> Column:
    """Return a document's stored size in bytes: its UTF-8 text length plus a fixed overhead."""
    return coalesce(octet_length(text), lit(0)).cast("bigint") + ROW_OVERHEAD_BYTES


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[Column | str],
    *,
    shards: int | None = None,
    target_bytes: int | None = None,
    size: Column | None = None,
    tolerance: float = 0.001,
) -> DataFrame:
    """Assign each row a `shard` and a contiguous `slot` within it, both zero-based.

    Pass either `target_bytes` per shard or the number of `shards`. `size` is the row size in bytes
    (minimum 1) and defaults to the `stored_size` of `text`. Each split is accurate to half a row or
    `tolerance` times the shard size. Shards are empty only if rows are too few or exceed that size.

    Numeric and temporal dimensions are ordered, with null and non-finite values first; all others
    are categorical. If dimensions have equal ranges, the first is split. Ties within a dimension
    are broken by a hash of `doc_id`, so a skewed source or text is spread across shards. Rows with
    the same id (including null), size and dimensions get the same shard but distinct slots.
    Existing `shard` and `slot` columns are overwritten.
    """
    if (shards is None) == (target_bytes is None):
        raise ValueError("give either shards or target_bytes")
    weight = greatest(stored_size(col("text")) if size is None else size, lit(1))
    dim_cols = [col(dim) if isinstance(dim, str) else dim for dim in dimensions]
    dim_types = [field.dataType for field in docs.select(*dim_cols).schema]
    axes = {
        f"axis_{k}": _to_numeric(*pair)
        for k, pair in enumerate(zip(dim_cols, dim_types))
    }
    tiebreaker = uniform_hash("doc_id", weight, *dim_cols)
    packed_df = pack_row(docs, weight=weight.cast("bigint"), tie=tiebreaker, **axes)

    with scratch(docs.sparkSession) as materialise:
        points = materialise(packed_df.drop("row"))
        min_max_aggs = (struct(F.min(axis), F.max(axis)) for axis in axes)
        total, *extents = points.agg(
            coalesce(F.sum("weight"), lit(0)), *min_max_aggs
        ).first()
        if shards is None:
            shards = max(math.ceil(total / target_bytes), 1)
        if not 1 <= shards <= MAX_SHARDS:
            raise ValueError(
                f"the number of shards must be from 1 to {MAX_SHARDS}, not {shards}"
            )

        # A node is identified by its first shard (`group`) and its leaf count (`leaves`).
        root_cols = {
            axis: _quantise(col(axis), *extent) for axis, extent in zip(axes, extents)
        }
        root_cols |= {"group": lit(0), "leaves": lit(shards)}
        positions = [col(axis) * _TIES + col("tie") % _TIES for axis in axes]

        def apply_splits(df: DataFrame, splits: DataFrame) -> DataFrame:
            return _assign_child_nodes(df, splits, positions)

        points, level_splits = points.withColumns(root_cols), []
        for _ in range((shards - 1).bit_length()):
            level_splits.append(
                written(
                    _compute_splits(
                        points, positions, tolerance * total / shards, materialise
                    )
                )
            )
            points = materialise(apply_splits(points, level_splits[-1]))

        num_buckets = math.ceil(4 * get_shuffle_partitions(docs.sparkSession) / shards)
        partition_cols = {
            "shard": col("group"),
            "lane": hash_bucket(col("tie"), num_buckets),
        }
        slot_offsets = written(
            _compute_slot_offsets(points.withColumns(partition_cols))
        )

    bucket_row_number = row_number().over(
        Window.partitionBy("shard", "lane").orderBy("tie")
    )
    assigned_df = (
        reduce(apply_splits, level_splits, packed_df.withColumns(root_cols))
        .withColumns(partition_cols)
        .join(broadcast(slot_offsets), ["shard", "lane"])
        .withColumn("slot", col("first_slot") + bucket_row_number - 1)
    )
    return unpack_row(assigned_df, "shard", "slot")


def write_shards(assigned_df: DataFrame, output_dir: str) -> None:
    """Write `assign_shards` output as Parquet, partitioned by shard with files sorted by slot."""
    assigned_df.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(output_dir)


def _to_numeric(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, DateType):
        return unix_date(value).cast("double")
    if isinstance(data_type, NumericType | TimestampType):
        return when(F.abs(value.cast("double")) < math.inf, value.cast("double"))
    return uniform_hash(value).cast("double")


def _quantise(
    value: Column, min_value: float | None, max_value: float | None
) -> Column:
    """Min-max scale a value to the integer range used by all dimensions. Halving avoids overflow."""
    half_range = ((max_value or 0) / 2 - (min_value or 0) / 2) or 1
    normalised = (value / 2 - (min_value or 0) / 2) / half_range
    return coalesce(floor(normalised * (_STEPS - 2)) + 1, lit(0))


def _compute_splits(
    points: DataFrame,
    positions: list[Column],
    tolerance: float,
    materialise: Materialiser,
) -> DataFrame:
    """Compute the split `axis` and `cut` point for every node with more than one leaf."""
    points = points.filter("leaves > 1")
    extents = [
        struct(
            (F.max(f"axis_{axis}") - F.min(f"axis_{axis}")).alias("width"),
            lit(-axis).alias("precedence"),
            lit(axis).alias("axis"),
            F.min(position).alias("low"),
            F.max(position).alias("high"),
        )
        for axis, position in enumerate(positions)
    ]
    left_fraction = expr("leaves div 2") / col("leaves")
    cut_targets = (
        points.groupBy("group", "leaves")
        .agg(
            floor(F.sum("weight") * left_fraction).alias("wanted"),
            array_max(array(*extents)).alias("widest"),
        )
        .select("group", "wanted", "widest.axis", "widest.low", "widest.high")
    )
    position = array(*positions)[col("axis")]
    return find_weighted_cuts(
        points, cut_targets, position, materialise, few_goals=True, tolerance=tolerance
    )


def _assign_child_nodes(
    df: DataFrame, splits: DataFrame, positions: list[Column]
) -> DataFrame:
    """Route each row to a child of its current node. Rows already at a leaf are unchanged."""
    is_right = array(*positions)[col("axis")] >= col("cut")
    group = col("group")
    leaves = col("leaves")
    left_leaves = expr("int(leaves div 2)")
    child_cols = {
        "group": when(is_right, group + left_leaves).otherwise(group),
        "leaves": when(is_right, leaves - left_leaves)
        .when(~is_right, left_leaves)
        .otherwise(leaves),
    }
    return (
        df.join(broadcast(splits), "group", "left")
        .withColumns(child_cols)
        .drop("axis", "cut")
    )


def _compute_slot_offsets(points: DataFrame) -> DataFrame:
    """Compute the first slot of each hash bucket (`lane`), so a shard is numbered in parallel."""
    running_count = F.sum("count").over(Window.partitionBy("shard").orderBy("lane"))
    counts_df = points.groupBy("shard", "lane").count()
    return counts_df.select(
        "shard", "lane", (running_count - col("count")).alias("first_slot")
    )
