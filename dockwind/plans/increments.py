"""Incremental fact table loads that process one landing day at a time, plus a backfill job.

Landing days use local time and partitions use UTC, so every batch overlaps an existing partition.
The jobs differ in how they handle that partition and late-arriving rows.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from dockwind.models.facts import (
    FACT_BIKE,
    FACT_WEATHER,
    OBSERVATION_KEY,
    WEATHER_MEASURES,
    bike_fact,
    build_observation_fact,
    weather_fact,
)
from dockwind.models.feeds import BIKE, WEATHER
from dockwind.models.staging import quarantine, read_staged, stage_rows
from dockwind.operators.incremental import (
    apply_daily,
    collect_distinct_periods,
    load_incremental,
    upsert_partitions,
    with_high_water_mark,
    with_landing_day,
)
from dockwind.operators.latest import MergeRule
from dockwind.sources.tables import read_table
from dockwind.store import Store, Table
from dockwind.workspace import rebind_to_session, new_folder, clone_session, written

FACT_WEATHER_MERGED = Table(
    "fact_weather_merged", partition_by=("utc_day",), cluster_by=OBSERVATION_KEY
)
LATEST_RECORD_RULE = MergeRule(
    keys=OBSERVATION_KEY,
    order=("landed_at", "record_id", "coordinate_no"),
    least=("first_landed_at",),
)
# Spark's default, INT96, lacks the min/max statistics that a merge needs for data skipping.
_TIMESTAMP_STATS_SETTINGS = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"
}


def load_daily_increments(
    store: Store,
    table: Table,
    rows: DataFrame,
    timestamp_col: str,
    *,
    complete_days: bool
) -> DataFrame:
    """Run `load_incremental` for each landing day in `rows`, and return the fact table."""

    def load_batch(batch: DataFrame) -> None:
        load_incremental(
            store, table, batch, timestamp_col, complete_days=complete_days
        )

    apply_daily(store, table, rows, load_batch)
    return store.read(table).drop("utc_day")


def _build_bike_fact_with_landing_day(
    spark: SparkSession, data_dir: str, *required_cols: str
) -> DataFrame:
    staged = read_staged(spark, data_dir, BIKE, required=required_cols)
    return bike_fact(with_landing_day(staged), "landing_day")


def fact_bike_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bike fact from daily loads in which newer rows overwrite their partitions."""
    store = Store(spark, new_folder(spark, "warehouse"))
    rows = _build_bike_fact_with_landing_day(spark, data_dir)
    return load_daily_increments(
        store, FACT_BIKE, rows, BIKE.instant, complete_days=False
    )


def fact_bike_complete_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bike fact from daily loads that append newer rows and keep all existing ones."""
    store = Store(spark, new_folder(spark, "warehouse"))
    rows = _build_bike_fact_with_landing_day(spark, data_dir)
    return load_daily_increments(
        store, FACT_BIKE, rows, BIKE.instant, complete_days=True
    )


def fact_weather_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the weather fact from daily loads in which newer rows overwrite their partitions."""
    store = Store(spark, new_folder(spark, "warehouse"))
    staged = with_landing_day(read_staged(spark, data_dir, WEATHER, *WEATHER_MEASURES))
    rows = weather_fact(staged, "landing_day")
    return load_daily_increments(
        store, FACT_WEATHER, rows, WEATHER.instant, complete_days=False
    )


def merge_weather_daily(store: Store, records: DataFrame) -> DataFrame:
    """Upsert raw weather records by station and timestamp, one landing day at a time.

    Rows with unparseable values or missing keys are quarantined. Returns the fact table.
    """
    quarantine(WEATHER, records, store, required=WEATHER.keys)
    rows = build_observation_fact(
        with_landing_day(stage_rows(WEATHER, records, required=WEATHER.keys)),
        "record_id",
        "landed_at AS first_landed_at",
        "landed_at",
        "coordinate_no",
        "landing_day",
    )

    def upsert_batch(batch: DataFrame) -> None:
        upsert_partitions(
            store, FACT_WEATHER_MERGED, batch, LATEST_RECORD_RULE, by_arrival=True
        )

    apply_daily(
        store,
        FACT_WEATHER_MERGED,
        LATEST_RECORD_RULE.within("landing_day").merge(rows),
        upsert_batch,
    )
    return store.read(FACT_WEATHER_MERGED).drop("landed_at", "coordinate_no", "utc_day")


def fact_weather_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the weather fact with one row per observation, including late data and corrections."""
    store = Store(
        clone_session(spark, _TIMESTAMP_STATS_SETTINGS), new_folder(spark, "warehouse")
    )
    fact = merge_weather_daily(store, read_table(spark, data_dir, WEATHER.table))
    return rebind_to_session(spark, fact)


def backfill_days(store: Store, table: Table, source: DataFrame) -> list[date]:
    """Rebuild the day partitions that have fewer rows than `source`, and return their dates."""
    count_diffs = (
        source.select("utc_day", lit(1).alias("missing"))
        .unionByName(store.read(table).select("utc_day", lit(-1).alias("missing")))
        .groupBy("utc_day")
        .agg(F.sum("missing").alias("missing"))
    )
    incomplete_days = collect_distinct_periods(
        count_diffs.filter("missing > 0"), "utc_day"
    )
    if incomplete_days:
        store.replace_partitions(
            table, source.filter(col("utc_day").isin(incomplete_days))
        )
    return incomplete_days


def fact_bike_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill late-arriving rows skipped by daily loads, and compare the fact before and after."""
    source = written(_build_bike_fact_with_landing_day(spark, data_dir, BIKE.instant))
    on_time_rows = with_high_water_mark(source, BIKE.instant).filter(
        "high_mark IS NULL OR api_request_at > high_mark"
    )
    root = new_folder(spark, "warehouse")
    with Store(spark, root) as store_before:
        store_before.replace(FACT_BIKE, on_time_rows.drop("landing_day", "high_mark"))
    with Store(spark, root) as store_after:
        rebuilt_days = backfill_days(store_after, FACT_BIKE, source.drop("landing_day"))

    return (
        store_before.read(FACT_BIKE)
        .withColumn("repaired", lit(False))
        .unionByName(store_after.read(FACT_BIKE).withColumn("repaired", lit(True)))
        .groupBy("utc_day", col("station_id_key").alias("station_id"))
        .agg(
            count_if(~col("repaired")).alias("rows_before"),
            count_if("repaired").alias("rows_after"),
            F.sum(when(col("repaired"), col("available_bikes"))).alias("bikes_after"),
        )
        .withColumn("day_rebuilt", col("utc_day").isin(rebuilt_days))
    )
