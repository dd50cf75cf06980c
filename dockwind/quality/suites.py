"""The 34 data quality checks on the raw tables and models, and the jobs that run them."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from dockwind.models.dimensions import DIM_BIKE, DIM_WEATHER, WEATHER_ATTRIBUTES
from dockwind.models.facts import FACT_BIKE, FACT_WEATHER
from dockwind.models.feeds import BIKE, FEEDS, WEATHER
from dockwind.models.marts import build_models
from dockwind.quality.checks import (
    Between,
    NotNull,
    Relationship,
    Unique,
    find_failing_keys,
    find_failing_rows,
    run_checks,
)
from dockwind.sources.tables import scan_table
from dockwind.store import Table, publish_table
from dockwind.workspace import new_folder

SOURCE_SUITE = {
    BIKE.table: [
        NotNull("updated_at"),
        *(NotNull(column, each="retval") for column in ("mday", "sna", "lng", "sno")),
    ],
    WEATHER.table: [
        NotNull("StationId", path="stationid"),
        NotNull("StationName", path="stationname"),
        NotNull("DateTime", path="obstime.DateTime"),
        NotNull("StationLatitude", each="geoinfo.Coordinates"),
        NotNull("StationLongitude", each="geoinfo.Coordinates"),
        NotNull("RelativeHumidity", path="weatherelement.RelativeHumidity"),
        Between("RelativeHumidity", 0, 100, path="weatherelement.RelativeHumidity"),
    ],
}

MODEL_SUITE = {
    "bike_staging": [NotNull("station_id"), NotNull("available_bikes")],
    "weather_staging": [NotNull("station_id")],
    DIM_BIKE.name: [Unique("station_id"), NotNull("station_id")],
    DIM_WEATHER.name: [
        Unique("station_id"),
        *map(NotNull, ("station_id", *WEATHER_ATTRIBUTES)),
    ],
    FACT_BIKE.name: [
        Unique("surrogate_key", stands_for=("station_id_key", "api_request_at")),
        *map(NotNull, ("surrogate_key", "station_id_key", "api_request_at")),
    ],
    FACT_WEATHER.name: [
        Unique("surrogate_key"),
        *map(
            NotNull,
            ("surrogate_key", "weather_station_id_key", "observation_timestamp"),
        ),
        Relationship("weather_station_id_key", DIM_WEATHER.name, "station_id"),
    ],
}


def source_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the twelve checks on the raw tables, including nested columns, and store the results."""
    tables = {name: scan_table(spark, data_dir, name) for name in SOURCE_SUITE}
    return publish_table(Table("source_checks"), run_checks(tables, SOURCE_SUITE))


def source_check_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the distinct raw rows or array elements that fail a check, with a `copies` count."""
    failures_df = reduce(
        DataFrame.unionByName,
        (
            find_failing_rows(
                scan_table(spark, data_dir, feed.table),
                SOURCE_SUITE[feed.table],
                f"'{feed.table}' AS table_name",
                f"{feed.row_id} AS row_id",
            )
            for feed in FEEDS
        ),
    )
    counts_df = failures_df.groupBy(*failures_df.columns).agg(
        count("*").alias("copies")
    )
    return publish_table(Table("source_check_failures"), counts_df)


def model_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the six models, run their 22 checks and store the results."""
    store = build_models(spark, data_dir, new_folder(spark, "warehouse"))
    results_df = run_checks(store.tables(MODEL_SUITE), MODEL_SUITE)
    results_df = results_df.withColumnRenamed("table_name", "model_name")
    return publish_table(Table("model_checks"), results_df)


def station_key_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the station keys that fail model checks: duplicated in or missing from a dimension."""
    suite = {
        name: [check for check in checks if check.column != "surrogate_key"]
        for name, checks in MODEL_SUITE.items()
        if name != FACT_BIKE.name
    }
    store = build_models(
        spark, data_dir, new_folder(spark, "warehouse"), without=[FACT_BIKE]
    )
    failures_df = find_failing_keys(store.tables(suite), suite).selectExpr(
        "table_name AS model_name", "test_name", "value AS station_id", "row_count"
    )
    return publish_table(Table("station_key_failures"), failures_df)
