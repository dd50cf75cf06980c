"""Skew-resistant time series operators that never sort an entire series in one task.

A window partitioned only by station would send all rows of a hot key to one task. These operators
partition by key and time bucket instead, and pass only the required data across bucket boundaries:
overlapping rows, one running aggregate, or the first and last runs.

Timestamps must be non-null. Durations are in microseconds.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    coalesce,
    col,
    collect_list,
    count,
    desc_nulls_first,
    explode,
    flatten,
    lag,
    last,
    lead,
    lit,
    max_by,
    sequence,
    sort_array,
    struct,
    when,
)

from dockwind.functions.clock import HOUR, micros_between, slot

TIME_BUCKET_WIDTH = 3 * HOUR


def with_bounded_window(
    rows: DataFrame,
    keys: Sequence[str],
    time_col: str,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    *,
    back: int = 0,
    ahead: int = 0,
    seen: Column | None = None,
) -> DataFrame:
    """Add window columns whose lookback is at most `back` and lookahead is at most `ahead`.

    `build_columns` receives a partitioned window and adds its own ordering. Rows near a boundary
    are replicated to the buckets that need them. If `seen` is set, only matching rows are replicated.
    """
    own_bucket = slot(time_col, TIME_BUCKET_WIDTH)
    buckets = sequence(
        slot(time_col, TIME_BUCKET_WIDTH, -ahead),
        slot(time_col, TIME_BUCKET_WIDTH, back),
    )
    if seen is not None:
        buckets = when(seen, buckets).otherwise(array(own_bucket))
    return (
        rows.withColumn("_slice", explode(buckets))
        .withColumns(dict(build_columns(Window.partitionBy(*keys, "_slice"))))
        .filter(col("_slice") == own_bucket)
        .drop("_slice")
    )


def with_lag_lead(
    rows: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tolerance: int,
    *,
    previous: Mapping[str, str] | None = None,
    following: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add lag and lead columns per key, null unless the adjacent row is within `tolerance`.

    `previous` and `following` map output column names to source column names.
    """

    def build_columns(window: WindowSpec) -> dict[str, Column]:
        ordered_window = window.orderBy(time_col)
        new_columns = {}
        for offset_fn, column_map in ((lag, previous), (lead, following)):
            within_tolerance = (
                F.abs(
                    micros_between(time_col, offset_fn(time_col).over(ordered_window))
                )
                <= tolerance
            )
            for name, source_col in (column_map or {}).items():
                new_columns[name] = when(
                    within_tolerance, offset_fn(source_col).over(ordered_window)
                )
        return new_columns

    return with_bounded_window(
        rows,
        keys,
        time_col,
        build_columns,
        back=tolerance if previous else 0,
        ahead=tolerance if following else 0,
    )


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time_col: str,
    right_time_col: str,
    tolerance: int,
) -> DataFrame:
    """Join each left row to its key's latest right row at or before it, within `tolerance`.

    Both sides are unioned into one timeline, so the cost is linear however dense either side is.
    Unmatched left rows get nulls. Right timestamps must be unique per key.
    """
    value_cols = [name for name in right.columns if name not in keys]
    timeline = left.withColumn("_at", col(left_time_col)).unionByName(
        right.select(
            *keys, col(right_time_col).alias("_at"), struct(*value_cols).alias("_right")
        ),
        allowMissingColumns=True,
    )
    is_left = col("_right").isNull()

    def forward_fill(window: WindowSpec) -> dict[str, Column]:
        running_window = window.orderBy("_at", is_left).rowsBetween(
            Window.unboundedPreceding, 0
        )
        return {"_latest": last("_right", ignorenulls=True).over(running_window)}

    within_tolerance = micros_between(f"_latest.{right_time_col}", "_at") <= tolerance
    return (
        with_bounded_window(
            timeline, keys, "_at", forward_fill, back=tolerance, seen=~is_left
        )
        .filter(is_left)
        .withColumn("_latest", when(within_tolerance, col("_latest")))
        .select(*left.columns, "_latest.*")
    )


@dataclass(frozen=True)
class RunningAggregate:
    """A running `F.max`, `F.min` or `F.sum` over a key's preceding rows (following if `later`)."""

    aggregate: Callable[[Column | str], Column]
    value: Column
    later: bool = False

    def over(self, column: str, keys: Sequence[str], order_by: Sequence[str]) -> Column:
        direction = desc_nulls_first if self.later else asc_nulls_first
        window = Window.partitionBy(*keys).orderBy(*map(direction, order_by))
        return self.aggregate(column).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


def with_running_aggregates(
    rows: DataFrame,
    key: str,
    order_by: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
    *,
    initial: DataFrame | None = None,
    width: int = TIME_BUCKET_WIDTH,
) -> DataFrame:
    """Add unbounded running aggregates. The first `order_by` column must be the timestamp.

    Each bucket is pre-aggregated to one row, and a running aggregate over those rows seeds each
    bucket as an extra row with a null timestamp, which sorts first. `initial` provides starting
    values per key. `rows` is read twice, so it should be materialized or cheap to recompute.
    """

    def build_running_columns(
        keys: Sequence[str], sort_cols: Sequence[str]
    ) -> dict[str, Column]:
        return {
            name: spec.over(name, keys, sort_cols) for name, spec in aggregates.items()
        }

    value_exprs = {name: spec.value for name, spec in aggregates.items()}
    bucketed_df = rows.withColumns({**value_exprs, "_slice": slot(order_by[0], width)})
    totals_df = bucketed_df.groupBy(key, "_slice").agg(
        *(spec.aggregate(name).alias(name) for name, spec in aggregates.items())
    )
    if initial is not None:
        totals_df = totals_df.unionByName(initial, allowMissingColumns=True)
    seed_df = totals_df.withColumns(build_running_columns([key], ["_slice"]))
    return (
        bucketed_df.unionByName(seed_df, allowMissingColumns=True)
        .withColumns(build_running_columns([key, "_slice"], order_by))
        .filter(col(order_by[0]).isNotNull())
        .drop("_slice")
    )


def find_state_runs(
    rows: DataFrame,
    key: str,
    time_col: str,
    state_cols: Sequence[str],
    *,
    max_gap: int | None = None,
    keep: Column | None = None,
    head: int = 0,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Group each key's consecutive rows into runs with equal state and no gap above `max_gap`.

    Each run has the key, `state_cols`, `first_at`, `last_at`, `row_count` and `next_at`, the
    timestamp of the key's next row. If `head` is set, it also lists its first `head` timestamps.
    `keep` filters the runs. `earlier` holds runs from a previous call that `rows` may extend.
    """

    def is_run_start(window: WindowSpec, start_col: str, end_col: str) -> Column:
        previous_at = lag(end_col).over(window)
        same_state = (
            lag(struct(*state_cols)).over(window).eqNullSafe(struct(*state_cols))
        )
        within_gap = (
            lit(True)
            if max_gap is None
            else micros_between(previous_at, start_col) <= max_gap
        )
        return ~(previous_at.isNotNull() & same_state & within_gap)

    bucket_window = Window.partitionBy(key, "_slice").orderBy(time_col)
    flagged_df = rows.select(
        key, time_col, *state_cols, slot(time_col, TIME_BUCKET_WIDTH).alias("_slice")
    ).withColumns(
        {
            "_start": when(
                is_run_start(bucket_window, time_col, time_col), col(time_col)
            ),
            "_opens_slice": lag(time_col).over(bucket_window).isNull(),
            "_next": lead(time_col).over(bucket_window),
            "_before_head": lag(time_col, head).over(bucket_window),
        }
    )
    in_head = coalesce(col("_before_head") < col("first_at"), lit(True))
    partial_runs = (
        flagged_df.withColumn("first_at", F.max("_start").over(bucket_window))
        .groupBy(key, "_slice", "first_at", *state_cols)
        .agg(
            F.max(time_col).alias("last_at"),
            count("*").alias("row_count"),
            max_by("_next", time_col).alias("next_at"),
            collect_list(when(in_head, col(time_col))).alias("head"),
            F.max("_opens_slice").alias("_opens_slice"),
        )
        .drop("_slice", *([] if head else ["head"]))
    )
    if earlier is not None:
        partial_runs = partial_runs.unionByName(
            earlier.withColumn("_opens_slice", lit(True))
        )

    # Only a bucket's first and last partial runs can belong to a longer run. They share one window
    # partition (`_lane`) per key, at most two rows per bucket; every other run gets its own.
    keep = lit(True) if keep is None else keep
    at_boundary = col("_opens_slice") | col("next_at").isNull()
    merge_window = Window.partitionBy(key, "_lane").orderBy("first_at")
    starts_new_run = ~col("_opens_slice") | is_run_start(
        merge_window, "first_at", "last_at"
    )
    head_agg = F.slice(sort_array(flatten(collect_list("head"))), 1, head).alias("head")
    return (
        partial_runs.filter(at_boundary | keep)
        .withColumn("_lane", when(~at_boundary, col("first_at")))
        .withColumns(
            {
                "_start": when(starts_new_run, col("first_at")),
                "next_at": coalesce("next_at", lead("first_at").over(merge_window)),
            }
        )
        .withColumn("first_at", F.max("_start").over(merge_window))
        .groupBy(key, "_lane", "first_at", *state_cols)
        .agg(
            F.max("last_at").alias("last_at"),
            F.sum("row_count").alias("row_count"),
            max_by("next_at", "last_at").alias("next_at"),
            *([head_agg] if head else []),
        )
        .filter(keep)
        .drop("_lane")
    )
