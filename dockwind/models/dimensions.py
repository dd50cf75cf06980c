"""Station dimensions, maintained by full refresh, by upsert, or as SCD Type 2 history."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, md5, octet_length, when

from dockwind.models.feeds import BIKE, WEATHER
from dockwind.models.readings import load_bike_readings
from dockwind.models.staging import read_staged
from dockwind.operators.incremental import apply_daily, upsert, with_landing_day
from dockwind.operators.latest import MergeRule
from dockwind.operators.series import (
    RunningAggregate,
    find_state_runs,
    with_running_aggregates,
)
from dockwind.quality.checks import NotNull, Unique, enforce_checks
from dockwind.store import Store, Table, publish_table
from dockwind.workspace import checkpointed, new_folder

BIKE_LABELS = ("station_name", "district", "address")
BIKE_ATTRIBUTES = (*BIKE_LABELS, "latitude", "longitude")
WEATHER_LABELS = ("station_name", "county_name", "town_name")
WEATHER_ATTRIBUTES = (*WEATHER_LABELS, "station_altitude", "latitude", "longitude")

DIM_BIKE = Table("dim_bike_stations")
DIM_WEATHER = Table(
    "dim_weather_stations",
    partition_by=("county_key",),
    cluster_by=("town_name", "station_name"),
    many_partitions=True,
)
DIM_WEATHER_CURRENT = Table("dim_weather_current")
DIM_BIKE_HISTORY = Table("dim_bike_history")

_LATEST_OBSERVATION_RULE = MergeRule(
    keys=("station_id",),
    order=("last_seen_at", "landed_at", "record_id", "coordinate_no"),
    least=("first_seen_at",),
    greatest=("last_landing_day",),
)


def county_key(county_name: Column | str) -> Column:
    """Return a county's partition key: its hex-encoded name, or an MD5 digest for long names.

    Partition directory names cannot distinguish null from an empty string or hold every character.
    """
    hex_key = concat(lit("x"), F.hex(county_name))
    return when(octet_length(county_name) <= 100, hex_key).otherwise(md5(county_name))


def read_stations_in_county(store: Store, county_name: str | None) -> DataFrame:
    """Read a county's weather stations, scanning only its partition. None matches a null county."""
    key = county_key(lit(county_name).cast("string"))
    return (
        store.read(DIM_WEATHER)
        .filter(col("county_key").eqNullSafe(key))
        .drop("county_key")
    )


def bike_dimension(staged: DataFrame) -> DataFrame:
    """Return distinct station attributes; a station that changed in the load has several rows."""
    return staged.select("station_id", *BIKE_ATTRIBUTES).distinct()


def weather_dimension(staged: DataFrame) -> DataFrame:
    """Return distinct station attributes with their county partition key."""
    stations = staged.select("station_id", *WEATHER_ATTRIBUTES).distinct()
    return stations.withColumn("county_key", county_key("county_name"))


def merge_current_stations(store: Store, staged: DataFrame) -> DataFrame:
    """Upsert staged weather rows into the current-station dimension and return the table.

    Both key columns must be non-null in `staged`. Each landing day is published only after the
    dimension's primary key has been validated.
    """
    delivery_columns = ("landed_at", "record_id", "coordinate_no")
    updates = with_landing_day(staged).selectExpr(
        "station_id",
        *WEATHER_ATTRIBUTES,
        "observation_timestamp AS first_seen_at",
        "observation_timestamp AS last_seen_at",
        "landing_day AS last_landing_day",
        *delivery_columns,
        "landing_day",
    )

    def upsert_and_validate(batch: DataFrame) -> None:
        upsert(store, DIM_WEATHER_CURRENT, batch, _LATEST_OBSERVATION_RULE)
        enforce_checks(
            store.read(DIM_WEATHER_CURRENT),
            [NotNull("station_id"), Unique("station_id")],
        )

    daily_updates = _LATEST_OBSERVATION_RULE.within("landing_day").merge(updates)
    apply_daily(store, DIM_WEATHER_CURRENT, daily_updates, upsert_and_validate)
    return store.read(DIM_WEATHER_CURRENT).drop(*delivery_columns)


def build_bike_history(readings: DataFrame) -> DataFrame:
    """Build one SCD Type 2 version per run of a station's readings with unchanged attributes."""
    versions = checkpointed(
        find_state_runs(readings, "station_id", "api_request_at", BIKE_ATTRIBUTES)
    )
    aggregates = {"versions_before": RunningAggregate(F.sum, lit(1))}
    return with_running_aggregates(
        versions, "station_id", ["first_at"], aggregates
    ).selectExpr(
        "station_id",
        "int(zeroifnull(versions_before) + 1) AS version_no",
        *BIKE_ATTRIBUTES,
        "first_at AS valid_from",
        "next_at AS valid_to",
        "next_at IS NULL AS is_current",
        "row_count AS reading_count",
    )


def dim_bike_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the bike station dimension from all snapshots and return the stored table."""
    return publish_table(
        DIM_BIKE, bike_dimension(read_staged(spark, data_dir, BIKE, *BIKE_LABELS))
    )


def dim_weather_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the weather station dimension, partitioned by county, and return the stored table."""
    staged = read_staged(spark, data_dir, WEATHER, *WEATHER_LABELS)
    return publish_table(DIM_WEATHER, weather_dimension(staged)).drop("county_key")


def dim_weather_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert daily batches into one row per weather station, keeping those that stop reporting."""
    staged = read_staged(
        spark, data_dir, WEATHER, *WEATHER_LABELS, required=WEATHER.keys
    )
    return merge_current_stations(Store(spark, new_folder(spark, "warehouse")), staged)


def dim_bike_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the slowly changing bike station dimension and return the stored table."""
    history = build_bike_history(load_bike_readings(spark, data_dir, *BIKE_LABELS))
    return publish_table(DIM_BIKE_HISTORY, history)
