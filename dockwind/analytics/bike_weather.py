"""Bike and weather data joined by station proximity.

The transformations in this module take both bike readings and weather readings.
"""

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    try_divide,
    when,
)

from dockwind.analytics.flows import flow_aggregates, with_bike_deltas
from dockwind.functions.clock import HOUR, local_hour, utc_day
from dockwind.models.feeds import BIKE, WEATHER
from dockwind.models.readings import (
    POSITION_COLUMNS,
    load_bike_readings,
    aggregate_hourly,
    stations,
    load_weather_readings,
)
from dockwind.operators.series import asof_join
from dockwind.operators.spatial import nearest
from dockwind.store import Table, publish_table
from dockwind.workspace import checkpointed, run_concurrently, written

BRIDGE = Table("bridge_bike_weather")
BIKE_WEATHER = Table(
    "fact_bike_weather", partition_by=("utc_day",), cluster_by=BIKE.keys
)
MAX_OBSERVATION_AGE = HOUR
# Target number of bike stations per salt bucket. Weather rows are replicated once per bucket.
STATIONS_PER_SALT = 256
MAX_SOURCE_STATIONS = 3
SOURCE_RADIUS_M = 15_000


def _checkpoint_concurrently(*dfs: DataFrame) -> list[DataFrame]:
    return run_concurrently(
        dfs[0].sparkSession, *(partial(checkpointed, df) for df in dfs)
    )


def _rename_weather_station_id(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("station_id", "weather_station_id")


def _find_nearest_weather_stations(
    bike_stations: DataFrame,
    weather_stations: DataFrame,
    k: int = 1,
    radius_m: float = math.inf,
) -> DataFrame:
    """Find the `k` nearest weather stations for each bike station with coordinates.

    Each match has a `station_id`, `weather_station_id` and `distance_m`.
    """
    query_points = bike_stations.filter("latitude IS NOT NULL")
    candidates = _rename_weather_station_id(
        weather_stations.filter("latitude IS NOT NULL")
    )
    return nearest(
        query_points, "station_id", candidates, "weather_station_id", k, radius_m
    )


def _salt_join_inputs(
    bridge: DataFrame, weather: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Salt the station bridge and replicate weather rows for each salt value (`lane`)."""
    bridge = checkpointed(bridge)
    by_weather_station = bridge.groupBy("weather_station_id")
    salt_counts = written(
        by_weather_station.agg(ceil(count("*") / STATIONS_PER_SALT).alias("lanes"))
    )

    def with_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        return (
            df.join(salt_counts, "weather_station_id")
            .withColumn("lane", expr(salt_expr))
            .drop("lanes")
        )

    salted_bridge = written(with_salt(bridge, "pmod(xxhash64(station_id), lanes)"))
    return salted_bridge, with_salt(
        _rename_weather_station_id(weather), "explode(sequence(0L, lanes - 1))"
    )


def build_station_bridge(bikes: DataFrame, weather: DataFrame) -> DataFrame:
    """Return each bike station's coordinates and nearest weather station, at any distance."""
    bike_stations, weather_stations = _checkpoint_concurrently(
        stations(bikes, BIKE.instant), stations(weather, WEATHER.instant)
    )
    return bike_stations.join(
        _find_nearest_weather_stations(bike_stations, weather_stations),
        "station_id",
        "left",
    )


def with_latest_weather(bikes: DataFrame, weather: DataFrame) -> DataFrame:
    """As-of join each bike reading to the latest observation from its nearest weather station.

    Observations older than `MAX_OBSERVATION_AGE` are ignored. The inputs must not share column
    names other than the station id and coordinates.
    """
    bikes, weather = _checkpoint_concurrently(bikes, weather)
    bridge = _find_nearest_weather_stations(
        stations(bikes, BIKE.instant), stations(weather, WEATHER.instant)
    )
    bridge, salted_weather = _salt_join_inputs(
        bridge.drop("distance_m"), weather.drop(*POSITION_COLUMNS)
    )
    salted_bikes = (
        bikes.join(bridge, "station_id", "left")
        # Unmatched bike stations join to no observations, so each can use its own id as the salt.
        .withColumn("lane", coalesce("lane", "station_id")).drop(*POSITION_COLUMNS)
    )
    join_keys = ["weather_station_id", "lane"]
    joined = asof_join(
        salted_bikes,
        salted_weather,
        join_keys,
        BIKE.instant,
        WEATHER.instant,
        MAX_OBSERVATION_AGE,
    )
    return joined.drop("lane")


def estimate_temperatures(bikes: DataFrame, weather: DataFrame) -> DataFrame:
    """Estimate hourly temperature per bike station by inverse distance weighting (power 2)."""
    bike_stations, hourly_weather = _checkpoint_concurrently(
        stations(bikes, BIKE.instant),
        aggregate_hourly(
            weather, WEATHER.instant, avg("air_temperature").alias("temperature")
        ),
    )
    bridge = _find_nearest_weather_stations(
        bike_stations,
        stations(hourly_weather, "hour_start"),
        MAX_SOURCE_STATIONS,
        SOURCE_RADIUS_M,
    )
    bridge, salted_weather = _salt_join_inputs(
        bridge, hourly_weather.filter("temperature IS NOT NULL")
    )
    weight = 1 / F.pow(greatest("distance_m", lit(1.0)), 2)
    estimate = F.sum(weight * col("temperature")) / F.sum(weight)
    # Clamp the mean so floating-point error cannot push it outside the range of its inputs.
    estimate = least(greatest(estimate, F.min("temperature")), F.max("temperature"))
    return (
        bridge.join(salted_weather, ["weather_station_id", "lane"])
        .groupBy("station_id", "hour_start")
        .agg(
            count("*").cast("int").alias("source_count"),
            F.min("distance_m").alias("nearest_m"),
            estimate.alias("estimated_temp"),
        )
    )


def join_demand_with_weather(bikes: DataFrame, weather: DataFrame) -> DataFrame:
    """Join each station's hourly demand and latest `city` to its nearest weather station's data.

    Demand is the number of bikes taken. `wet` is true if cumulative precipitation increased during
    the hour, and null if there are fewer than two precipitation readings or no weather station.
    """
    valid_precip_at = when(col("precipitation") >= 0, col(WEATHER.instant))
    precip_increased = max_by("precipitation", valid_precip_at) > min_by(
        "precipitation", valid_precip_at
    )
    hourly_bikes, hourly_weather = _checkpoint_concurrently(
        aggregate_hourly(
            with_bike_deltas(bikes),
            BIKE.instant,
            max_by("city", BIKE.instant).alias("city"),
            *flow_aggregates(),
        ),
        aggregate_hourly(
            weather,
            WEATHER.instant,
            when(count(valid_precip_at) >= 2, precip_increased).alias("wet"),
            avg("air_temperature").alias("temperature"),
        ),
    )
    bike_stations = stations(hourly_bikes, "hour_start", "city")
    bridge = _find_nearest_weather_stations(
        bike_stations, stations(hourly_weather, "hour_start")
    )
    return (
        hourly_bikes.filter("step_count > 0")
        .selectExpr("station_id", "hour_start", "bikes_taken AS demand")
        .join(bike_stations.join(bridge, "station_id", "left"), "station_id")
        .join(
            _rename_weather_station_id(hourly_weather),
            ["weather_station_id", "hour_start"],
            "left",
        )
        .select("station_id", "hour_start", "city", "demand", "wet", "temperature")
    )


def compare_wet_and_dry(hourly_demand: DataFrame) -> DataFrame:
    """Compare mean demand in wet and dry hours by city and local hour.

    Expects the output of `join_demand_with_weather`.
    """
    return (
        hourly_demand.filter("wet IS NOT NULL")
        .groupBy("city", local_hour("hour_start").alias("local_hour"))
        .agg(
            expr("count_if(wet) AS wet_hours"),
            expr("count_if(NOT wet) AS dry_hours"),
            expr("avg(demand) FILTER (WHERE wet) AS wet_mean"),
            expr("avg(demand) FILTER (WHERE NOT wet) AS dry_mean"),
        )
        .withColumn("wet_to_dry", try_divide("wet_mean", "dry_mean"))
    )


def nearest_weather_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the bridge table mapping each bike station to its nearest weather station."""
    bridge = build_station_bridge(
        load_bike_readings(spark, data_dir), load_weather_readings(spark, data_dir)
    )
    return publish_table(BRIDGE, bridge)


def bike_weather_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish bike readings enriched with the nearest station's weather as of each reading."""
    count_cols = ("available_bikes", "empty_docks")
    weather_cols = (
        "air_temperature",
        "relative_humidity",
        "precipitation",
        "weather_description",
    )
    joined = with_latest_weather(
        load_bike_readings(spark, data_dir).select(
            *BIKE.keys, *POSITION_COLUMNS, *count_cols
        ),
        load_weather_readings(spark, data_dir, *weather_cols).select(
            *WEATHER.keys, *POSITION_COLUMNS, *weather_cols
        ),
    )
    published = publish_table(
        BIKE_WEATHER, joined.withColumn("utc_day", utc_day(BIKE.instant))
    )
    return published.drop("utc_day")


def bike_station_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly temperature per bike station, interpolated from nearby weather stations."""
    return estimate_temperatures(
        load_bike_readings(spark, data_dir), load_weather_readings(spark, data_dir)
    )


def demand_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly demand per station with the nearest weather station's rain and temperature."""
    bikes = load_bike_readings(spark, data_dir, "city")
    return join_demand_with_weather(bikes, load_weather_readings(spark, data_dir))


def rain_effect_on_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bike demand in wet versus dry hours by city and local hour."""
    return compare_wet_and_dry(demand_hours(spark, data_dir))
