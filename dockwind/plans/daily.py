"""The daily job: load and stage both feeds, build dimensions and facts, and run quality checks.

Each run commits all its tables atomically at the end. A failure before then leaves the warehouse
unchanged, so the run can be retried without losing or duplicating data.
"""

import uuid
from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, count_distinct, lit
from pyspark.sql.types import StructType

from dockwind.errors import MissingDayError
from dockwind.models.feeds import FEEDS, Feed
from dockwind.models.marts import MARTS, Mart
from dockwind.models.staging import raise_on_rejects, get_rejected_rows, stage_rows
from dockwind.operators.incremental import load_incremental, refresh_daily_summary
from dockwind.plans.landing import land_new_polls, land_new_runs
from dockwind.plans.loading import load_raw, raw_table, rejected_table
from dockwind.plans.publishing import describe_models, publish_views
from dockwind.quality.checks import Relationship, run_checks, aggregate_results
from dockwind.quality.suites import MODEL_SUITE, SOURCE_SUITE
from dockwind.sources.landing_zone import LandingZone, load_day
from dockwind.sources.tables import read_table
from dockwind.store import Store, Table
from dockwind.workspace import run_concurrently, new_folder

CHECK_RESULTS = Table("check_results", partition_by=("load_day",))
RUN_SUMMARY = Table("run_summary", partition_by=("load_day",))
RUN_SUMMARY_SCHEMA = "load_day date, table_name string, row_count bigint, station_count bigint, newest_at timestamp"


def run_day(
    spark: SparkSession,
    landing_root: str,
    warehouse_root: str,
    run_on: date,
    **options: bool | str,
) -> Store:
    """Run `load_folder_day` for the local day before `run_on`."""
    return load_folder_day(
        spark, landing_root, warehouse_root, load_day(run_on), **options
    )


def load_folder_day(
    spark: SparkSession,
    landing_root: str,
    warehouse_root: str,
    day: date,
    *,
    full_refresh: bool = False,
    complete_days: bool = True,
    strict: bool = False,
    database: str | None = None,
) -> Store:
    """Load a local day into the warehouse, and return the warehouse.

    Dimensions are rebuilt from the loaded data; facts receive rows above their high-water mark.
    Without `complete_days`, those rows overwrite their UTC day partitions. `full_refresh` loads
    every day through `day` and replaces the facts. `strict` raises if a feed has no files, a file
    is malformed or a value is unparseable; otherwise bad data is quarantined. Failed quality checks
    do not fail the run. If `database` is given, the tables are published there as views.
    """
    zones = _get_landing_zones(spark, landing_root)
    if full_refresh:
        days = [
            folder_day for folder_day in _list_folder_days(zones) if folder_day <= day
        ]
    else:
        days = [day]
        missing_kinds = [zone.kind for zone in zones if day not in zone.folder_days()]
        if len(missing_kinds) == len(zones) or (strict and missing_kinds):
            raise MissingDayError(
                f"no {' or '.join(missing_kinds)} files have landed for {day}"
            )

    with Store(spark, warehouse_root) as store:
        run_concurrently(
            spark, *(partial(load_raw, zone, store, days, strict) for zone in zones)
        )
        run_concurrently(
            spark,
            *(partial(_quarantine_rows, store, feed, days, strict) for feed in FEEDS),
            *(
                partial(_build_mart, store, mart, full_refresh, complete_days)
                for mart in MARTS
            ),
        )
        _record_run(store, day)
    if database:
        publish_views(store, database)
    return store


def catch_up(
    spark: SparkSession,
    landing_root: str,
    warehouse_root: str,
    run_on: date | None = None,
    **options: bool | str,
) -> Store:
    """Load, in order, each landed day after the last loaded day and before `run_on`, if given."""
    store = Store(spark, warehouse_root)
    loaded_days = store.days(RUN_SUMMARY)
    for day in _list_folder_days(_get_landing_zones(spark, landing_root)):
        if (run_on is None or day < run_on) and (
            not loaded_days or day > loaded_days[-1]
        ):
            store = load_folder_day(spark, landing_root, warehouse_root, day, **options)
    return store


def _run_all_days(
    spark: SparkSession, files: DataFrame, database: str | None = None
) -> Store:
    landing_root = new_folder(spark, "landing")
    warehouse_root = new_folder(spark, "warehouse")
    run_concurrently(
        spark,
        *(
            partial(zone.deposit, files)
            for zone in _get_landing_zones(spark, landing_root)
        ),
    )
    return catch_up(
        spark, landing_root, warehouse_root, complete_days=False, database=database
    )


def warehouse_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the daily job's tables to a new database, and return the models' column metadata."""
    database = f"warehouse_{uuid.uuid4().hex}"
    store = _run_all_days(spark, read_table(spark, data_dir, "landed_files"), database)
    if RUN_SUMMARY not in store:
        empty_dir = new_folder(spark, "landing")
        load_folder_day(
            spark, empty_dir, store.root, date.max, full_refresh=True, database=database
        )
    return describe_models(spark, database)


def daily_warehouse_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job over all landed files, and return each day's summary of the six models."""
    store = _run_all_days(spark, read_table(spark, data_dir, "landed_files"))
    store.declare(RUN_SUMMARY, StructType.fromDDL(RUN_SUMMARY_SCHEMA))
    return store.read(RUN_SUMMARY)


def land_logs(spark: SparkSession, data_dir: str, landing_root: str) -> list[date]:
    """Land the responses from both request logs, and return all days in the landing zone."""
    bike_zone, weather_zone = _get_landing_zones(spark, landing_root)
    with bike_zone, weather_zone:
        run_concurrently(
            spark,
            lambda: land_new_runs(
                read_table(spark, data_dir, "bike_fetches"), bike_zone
            ),
            lambda: land_new_polls(
                read_table(spark, data_dir, "weather_polls"), weather_zone
            ),
        )
    return _list_folder_days([bike_zone, weather_zone])


def warehouse_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the warehouse from the request logs, and return daily statistics for both facts."""
    landing_root = new_folder(spark, "landing")
    warehouse_root = new_folder(spark, "warehouse")
    last_day = max(land_logs(spark, data_dir, landing_root), default=date.today())
    store = load_folder_day(
        spark, landing_root, warehouse_root, last_day, full_refresh=True
    )
    bike_stats, weather_stats = (
        store.read(mart.fact)
        .groupBy(lit(mart.fact.name).alias("table_name"), "utc_day")
        .agg(
            count("*").alias("row_count"),
            count_distinct(mart.station_key).alias("station_count"),
            F.min(mart.feed.instant).alias("oldest_at"),
            F.max(mart.feed.instant).alias("newest_at"),
            avg(mart.main_measure).alias("measure_mean"),
        )
        for mart in MARTS
    )
    return bike_stats.unionByName(weather_stats)


def _get_landing_zones(spark: SparkSession, landing_root: str) -> list[LandingZone]:
    return [LandingZone(spark, landing_root, feed.kind) for feed in FEEDS]


def _list_folder_days(zones: Sequence[LandingZone]) -> list[date]:
    return sorted({day for zone in zones for day in zone.folder_days()})


def _quarantine_rows(
    store: Store, feed: Feed, days: Sequence[date], strict: bool
) -> None:
    table = rejected_table(feed.kind)
    store.replace_partitions(
        table, get_rejected_rows(feed, store.read(raw_table(feed))), days
    )
    if strict:
        raise_on_rejects(feed, store.read(table, days))


def _build_mart(
    store: Store, mart: Mart, full_refresh: bool, complete_days: bool
) -> None:
    # Materialise staging; as a view, four downstream steps would each reparse the raw text.
    store.replace(mart.staging, stage_rows(mart.feed, store.read(raw_table(mart.feed))))
    staged = store.read(mart.staging)

    def load_fact() -> None:
        rows = mart.fact_rows(staged)
        if full_refresh:
            store.replace(mart.fact, rows)
        else:
            load_incremental(
                store, mart.fact, rows, mart.feed.instant, complete_days=complete_days
            )
        _summarise_fact(store, mart)

    run_concurrently(
        store.spark,
        load_fact,
        lambda: store.replace(mart.dimension, mart.dimension_rows(staged)),
    )


def _station_days(mart: Mart) -> Table:
    return Table(f"{mart.fact.name}_station_days", partition_by=("utc_day",))


def _day_checks(mart: Mart) -> Table:
    return Table(f"{mart.fact.name}_day_checks", partition_by=("utc_day",))


def _summarise_fact(store: Store, mart: Mart) -> None:
    """Refresh the fact table's daily counts and check results, reading only changed partitions.

    Keys are derived from the row's timestamp, so duplicate keys always share a day partition.
    """
    name = mart.fact.name
    checks = [
        check for check in MODEL_SUITE[name] if not isinstance(check, Relationship)
    ]

    def run_daily_checks(df: DataFrame) -> DataFrame:
        return run_checks({name: df}, {name: checks}, "utc_day")

    def aggregate_station_days(df: DataFrame) -> DataFrame:
        max_timestamp = F.max(mart.feed.instant).alias(mart.feed.instant)
        return df.groupBy("utc_day", mart.station_key).agg(
            count("*").alias("held"), max_timestamp
        )

    run_concurrently(
        store.spark,
        lambda: refresh_daily_summary(
            store, mart.fact, _day_checks(mart), run_daily_checks
        ),
        lambda: refresh_daily_summary(
            store, mart.fact, _station_days(mart), aggregate_station_days
        ),
    )


def _build_run_summary(store: Store) -> DataFrame:
    def summarise(
        name: str, table: Table, count_sql: str, station_col: str, timestamp_sql: str
    ) -> DataFrame:
        return store.read(table).selectExpr(
            f"'{name}' AS table_name",
            f"coalesce(sum({count_sql}), 0) AS row_count",
            f"count(DISTINCT {station_col}) AS station_count",
            f"max({timestamp_sql}) AS newest_at",
        )

    summaries = []
    for mart in MARTS:
        timestamp_col = mart.feed.instant
        summaries += [
            summarise(
                mart.staging.name, mart.staging, "1", "station_id", timestamp_col
            ),
            summarise(
                mart.dimension.name,
                mart.dimension,
                "1",
                "station_id",
                "timestamp(NULL)",
            ),
            summarise(
                mart.fact.name,
                _station_days(mart),
                "held",
                mart.station_key,
                timestamp_col,
            ),
        ]
    return reduce(DataFrame.unionByName, summaries)


def _run_checks(store: Store) -> DataFrame:
    """Run all declared quality checks, using the daily summaries for the fact tables."""
    suite = SOURCE_SUITE | MODEL_SUITE
    tables = store.tables(suite.keys() - {mart.fact.name for mart in MARTS})
    for mart in MARTS:
        fk_checks = [
            check
            for check in suite.pop(mart.fact.name)
            if isinstance(check, Relationship)
        ]
        if fk_checks:
            suite[mart.fact.name] = [
                replace(check, checked_sql="held") for check in fk_checks
            ]
            tables[mart.fact.name] = store.read(_station_days(mart))
    daily_results = (store.read(_day_checks(mart)).drop("utc_day") for mart in MARTS)
    return aggregate_results(
        reduce(DataFrame.unionByName, daily_results, run_checks(tables, suite))
    )


def _record_run(store: Store, day: date) -> None:
    def write_partition(table: Table, df: DataFrame) -> None:
        store.replace_partitions(table, df.select(lit(day).alias("load_day"), "*"))

    run_concurrently(
        store.spark,
        lambda: write_partition(CHECK_RESULTS, _run_checks(store)),
        lambda: write_partition(RUN_SUMMARY, _build_run_summary(store)),
    )
