"""Incremental load and upsert strategies for tables partitioned by `utc_day`."""

from collections.abc import Callable
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    lit,
    sort_array,
    timestamp_micros,
    unix_micros,
    when,
)

from dockwind.functions.clock import HOUR, local_day, slot, utc_day
from dockwind.operators.latest import MergeRule
from dockwind.store import Store, Table
from dockwind.workspace import new_folder

# Streaming jobs rewrite every partition they change, so their tables use finer, hourly partitions.
HOURLY_PARTITION_COLUMNS = ("utc_day", "epoch_hour")


def with_hourly_partitions(df: DataFrame, time_col: str) -> DataFrame:
    """Add HOURLY_PARTITION_COLUMNS, derived from `time_col`."""
    return df.withColumns(
        {"utc_day": utc_day(time_col), "epoch_hour": slot(time_col, HOUR)}
    )


def collect_distinct_periods(df: DataFrame, period_col: str) -> list[date] | list[int]:
    """Collect sorted distinct days or hours. Their number depends on time span, not data volume."""
    return sorted(
        period for (period,) in df.select(period_col).dropna().distinct().collect()
    )


def with_landing_day(df: DataFrame) -> DataFrame:
    return df.withColumn("landing_day", local_day("landed_at"))


def apply_daily(
    store: Store, table: Table, df: DataFrame, apply_batch: Callable[[DataFrame], None]
) -> None:
    """Call `apply_batch` for each `landing_day` in ascending order, publishing after each day.

    `df` is computed once, however many days it spans. The loads and upserts below are idempotent,
    so an interrupted job can simply be rerun.
    """
    batch_table = Table("batches", partition_by=("landing_day",))
    temp_store = Store(store.spark, new_folder(store.spark, "batches"))
    temp_store.replace(batch_table, df)
    store.declare(table, df.drop("landing_day").schema)
    for day in temp_store.days(batch_table):
        apply_batch(temp_store.read(batch_table, [day]).drop("landing_day"))
        store.publish()


def get_max_timestamp_micros(store: Store, table: Table, time_col: str) -> int | None:
    """Return the maximum timestamp in epoch microseconds, or None. Reads only the latest day."""
    days = store.days(table)
    if not days:
        return None
    return store.read(table, days[-1:]).agg(unix_micros(F.max(time_col))).first()[0]


def load_incremental(
    store: Store,
    table: Table,
    batch_df: DataFrame,
    time_col: str,
    *,
    complete_days: bool
) -> None:
    """Load rows that are strictly newer than the table's high-water mark.

    If the table has no timestamps yet, the batch overwrites it. Otherwise new rows overwrite their
    UTC day partitions, discarding the earlier rows of those days. With `complete_days` they are
    appended instead, so no data is lost.
    """
    high_water_mark = get_max_timestamp_micros(store, table, time_col)
    if high_water_mark is None:
        store.replace(table, batch_df)
        return
    new_df = batch_df.filter(col(time_col) > timestamp_micros(lit(high_water_mark)))
    if complete_days:
        store.append(table, new_df)
    else:
        store.replace_partitions(table, new_df)


def with_high_water_mark(df: DataFrame, time_col: str) -> DataFrame:
    """Add `high_mark`, the latest timestamp `load_incremental` stored before each `landing_day`."""
    # Only one row per calendar day is sorted and broadcast, regardless of data volume.
    daily_max_df = df.groupBy("landing_day").agg(F.max(time_col).alias("high_mark"))
    prior_days_window = Window.orderBy("landing_day").rowsBetween(
        Window.unboundedPreceding, -1
    )
    high_water_df = daily_max_df.withColumn(
        "high_mark", F.max("high_mark").over(prior_days_window)
    )
    return df.join(broadcast(high_water_df), "landing_day")


def upsert(store: Store, table: Table, batch_df: DataFrame, rule: MergeRule) -> None:
    """Upsert a batch into an unpartitioned table."""
    combined_df = (
        store.read(table).unionByName(batch_df) if table in store else batch_df
    )
    store.replace(table, rule.merge(combined_df))


def upsert_partitions(
    store: Store,
    table: Table,
    batch_df: DataFrame,
    rule: MergeRule,
    *,
    by_arrival: bool = False
) -> None:
    """Upsert a batch, rewriting only the daily or hourly partitions that it changes.

    The batch must have one row per key. It is read several times, so it should be materialized.
    Set `by_arrival` if the rule's first ordering column is the arrival timestamp. A partition whose
    existing rows all arrived before the batch is then known to change and skips change detection.
    """
    if not store.days(table):
        store.replace(table, batch_df)
        return
    partition_col = table.partition_by[-1]
    if by_arrival:
        known_changed, maybe_changed = _split_by_arrival(
            store, table, batch_df, rule.order[0]
        )
        candidate_df = batch_df.filter(col(partition_col).isin(maybe_changed))
    else:
        known_changed = []
        maybe_changed = collect_distinct_periods(batch_df, partition_col)
        candidate_df = batch_df
    changed = known_changed + collect_distinct_periods(
        rule.changes(candidate_df, store.read(table, maybe_changed)), partition_col
    )
    if not changed:
        return
    combined_df = store.read(table, changed).unionByName(
        batch_df.filter(col(partition_col).isin(changed))
    )
    # With at most two rows per key, map-side aggregation gains nothing. The single shuffle also
    # distributes the rows evenly for the write.
    merged_df = rule.within(*table.partition_by).merge(
        combined_df.repartition(*rule.keys)
    )
    merged_df = merged_df.sortWithinPartitions(*table.partition_by, *table.cluster_by)
    store.replace_partitions(replace(table, cluster_by=()), merged_df)


def _split_by_arrival(
    store: Store, table: Table, batch_df: DataFrame, arrival_col: str
) -> tuple[list, list]:
    """Split the batch's partitions into those whose stored rows all arrived before it and the rest.

    Parquet statistics identify the former without a row scan, unless timestamps are stored as INT96.
    """
    partition_col = table.partition_by[-1]
    no_null_arrivals = count(arrival_col) == count("*")
    partitions, min_arrival = batch_df.agg(
        sort_array(collect_set(partition_col)),
        when(no_null_arrivals, unix_micros(F.min(arrival_col))),
    ).first()
    if min_arrival is None:
        return [], partitions
    overlap_df = store.read(table, partitions).filter(
        col(arrival_col) >= timestamp_micros(lit(min_arrival))
    )
    maybe_changed = collect_distinct_periods(overlap_df, partition_col)
    return [value for value in partitions if value not in maybe_changed], maybe_changed


def refresh_daily_summary(
    store: Store,
    fact: Table,
    summary: Table,
    aggregate: Callable[[DataFrame], DataFrame],
) -> None:
    """Refresh a daily summary from its fact table, reading only the days changed by this run."""
    changed_days = store.changed_days(fact)
    if summary not in store or changed_days == store.days(fact):
        store.replace(summary, aggregate(store.read(fact)))
    elif changed_days:
        store.replace_partitions(summary, aggregate(store.read(fact, changed_days)))
