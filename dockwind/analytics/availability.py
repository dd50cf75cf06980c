"""Bike availability metrics: station occupancy and stockouts (no bikes or no free docks)."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    max_by,
    row_number,
    sequence,
    timestamp_micros,
    try_divide,
    when,
)

from dockwind.functions.clock import (
    HOUR,
    MINUTE,
    SECOND,
    hour_start,
    local_day,
    micros_between,
    slot,
)
from dockwind.models.readings import MAX_READING_GAP, load_bike_readings, is_usable
from dockwind.operators.series import find_state_runs, with_lag_lead

TOP_STATIONS = 10
GRID_INTERVAL = 10 * MINUTE
MAX_FORWARD_FILL = HOUR

_NEXT_TIMESTAMP = {"next_at": "api_request_at"}


def occupancy() -> Column:
    """Return the ratio of available bikes to total docks for a usable reading."""
    return try_divide("available_bikes", "total_docks")


def aggregate_station_hours(readings: DataFrame) -> DataFrame:
    """Aggregate usable bike readings by station and clock hour."""
    return (
        readings.filter(is_usable())
        .groupBy("station_id", hour_start("api_request_at").alias("hour_start"))
        .agg(
            count("*").alias("reading_count"),
            F.min("available_bikes").alias("min_bikes"),
            F.max("available_bikes").alias("max_bikes"),
            avg("available_bikes").alias("mean_bikes"),
            max_by("available_bikes", "api_request_at").alias("closing_bikes"),
            max_by("total_docks", "api_request_at").alias("closing_docks"),
            avg(occupancy()).alias("mean_occupancy"),
            F.expr("avg(int(available_bikes = 0)) AS empty_share"),
            F.expr("avg(int(empty_docks = 0)) AS full_share"),
            avg("electric_bikes").alias("mean_electric_bikes"),
        )
    )


def rollup_by_area(readings: DataFrame) -> DataFrame:
    """Roll up daily availability by district, city and overall using each station's latest area."""
    station_days = (
        readings.withColumn("usable", is_usable())
        .groupBy("station_id", local_day("api_request_at").alias("local_day"))
        .agg(
            F.expr("max_by(struct(city, district), api_request_at) AS area"),
            F.expr("count_if(usable) AS readings"),
            F.expr("sum(double(available_bikes)) FILTER (WHERE usable) AS bikes"),
            F.expr("sum(double(total_docks)) FILTER (WHERE usable) AS docks"),
            F.expr("count_if(usable AND available_bikes = 0) AS empty_readings"),
            F.expr("count_if(usable AND empty_docks = 0) AS full_readings"),
        )
    )
    metrics = {
        "station_count": "count(*)",
        "reading_count": "sum(readings)",
        "occupancy": "sum(bikes) / sum(docks)",
        "empty_share": "sum(empty_readings) / sum(readings)",
        "full_share": "sum(full_readings) / sum(readings)",
    }
    latest_area = max_by("area", "local_day").over(Window.partitionBy("station_id"))
    group_cols = ["local_day", "city", "district"]
    return (
        station_days.withColumn("area", latest_area)
        .filter("readings > 0")
        .select("*", "area.*")
        .groupingSets([group_cols, group_cols[:2], group_cols[:1]], *group_cols)
        .agg(
            F.expr(
                "decode(grouping_id(), 0, 'district', 1, 'city', 'all') AS area_level"
            ),
            *(F.expr(f"{expr} AS {name}") for name, expr in metrics.items()),
        )
        .select("local_day", "area_level", "city", "district", *metrics)
    )


def find_stockouts(readings: DataFrame) -> DataFrame:
    """Find runs of consecutive usable readings in which a station stayed empty or stayed full."""
    state_expr = "CASE WHEN available_bikes = 0 THEN 'empty' WHEN empty_docks = 0 THEN 'full' END"
    episodes = find_state_runs(
        readings.filter(is_usable()).withColumn("dock_state", F.expr(state_expr)),
        "station_id",
        "api_request_at",
        ["dock_state"],
        max_gap=MAX_READING_GAP,
        keep=col("dock_state").isNotNull(),
    )
    is_end_observed = micros_between("last_at", "next_at") <= MAX_READING_GAP
    return episodes.select(
        "station_id",
        col("first_at").alias("started_at"),
        "last_at",
        "dock_state",
        col("row_count").alias("reading_count"),
        when(is_end_observed, col("next_at")).alias("ended_at"),
    )


def compute_empty_duration(readings: DataFrame) -> DataFrame:
    """Compute `empty_seconds` and `observed_seconds` per station, with its latest city and name.

    Each usable reading lasts until the next, capped at 30 minutes. The last has zero duration.
    """
    intervals = with_lag_lead(
        readings.withColumn("usable", is_usable()),
        ["station_id", "usable"],
        "api_request_at",
        MAX_READING_GAP,
        following=_NEXT_TIMESTAMP,
    )
    duration = coalesce(
        micros_between("api_request_at", "next_at"), lit(MAX_READING_GAP)
    )
    # The coalesce also assigns MAX_READING_GAP to the last reading, so subtract it from the totals.
    last_bikes_expr = "max_by(available_bikes, api_request_at) FILTER (WHERE usable)"
    empty_time_expr = (
        "sum(held) FILTER (WHERE usable AND available_bikes = 0)"
        f" - if({last_bikes_expr} = 0, {MAX_READING_GAP}, 0)"
    )
    observed_time_expr = f"sum(held) FILTER (WHERE usable) - {MAX_READING_GAP}"
    return (
        intervals.withColumn("held", duration)
        .groupBy("station_id")
        .agg(
            max_by("city", "api_request_at").alias("city"),
            max_by("station_name", "api_request_at").alias("station_name"),
            F.expr(f"zeroifnull({empty_time_expr}) div {SECOND} AS empty_seconds"),
            F.expr(
                f"zeroifnull({observed_time_expr}) div {SECOND} AS observed_seconds"
            ),
        )
    )


def rank_stations_by_empty_time(
    readings: DataFrame, top_n: int = TOP_STATIONS
) -> DataFrame:
    """Rank stations by time spent empty and return the `top_n` in each city."""
    rank_window = Window.partitionBy("city").orderBy(
        desc("empty_seconds"), "station_id"
    )
    return (
        compute_empty_duration(readings)
        .filter("empty_seconds > 0")
        .withColumn("city_rank", row_number().over(rank_window))
        .filter(col("city_rank") <= top_n)
        .selectExpr(
            "city",
            "city_rank",
            "station_id",
            "station_name",
            "empty_seconds",
            "observed_seconds",
            "empty_seconds / observed_seconds AS empty_share",
        )
    )


def resample(readings: DataFrame) -> DataFrame:
    """Resample readings to a regular time grid, forward-filling each for less than an hour."""
    intervals = with_lag_lead(
        readings,
        ["station_id"],
        "api_request_at",
        MAX_FORWARD_FILL,
        following=_NEXT_TIMESTAMP,
    )
    expires_at = f"coalesce(next_at, timestamp_micros(unix_micros(api_request_at) + {MAX_FORWARD_FILL}))"
    first_slot = slot("api_request_at", GRID_INTERVAL, GRID_INTERVAL - 1)
    last_slot = slot(expires_at, GRID_INTERVAL, -1)
    return (
        intervals.filter(first_slot <= last_slot)
        .withColumn("mark", explode(sequence(first_slot, last_slot)))
        .withColumn("grid_at", timestamp_micros(col("mark") * GRID_INTERVAL))
        .select(
            "station_id",
            "grid_at",
            col("api_request_at").alias("source_at"),
            "available_bikes",
            "empty_docks",
            "total_docks",
            "is_active",
            (micros_between("api_request_at", "grid_at") >= GRID_INTERVAL).alias(
                "carried"
            ),
        )
    )


def bike_station_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly availability per bike station, the base table for dashboards."""
    return aggregate_station_hours(load_bike_readings(spark, data_dir)).drop(
        "closing_docks"
    )


def district_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily bike availability by district, by city and overall."""
    return rollup_by_area(load_bike_readings(spark, data_dir, "city", "district"))


def stockout_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which a station had no bikes or no free docks."""
    return find_stockouts(load_bike_readings(spark, data_dir))


def top_stockout_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten stations in each city by time spent empty."""
    return rank_stations_by_empty_time(
        load_bike_readings(spark, data_dir, "city", "station_name")
    )


def bike_status_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bike readings resampled to ten-minute intervals, forward-filling short gaps."""
    return resample(load_bike_readings(spark, data_dir))
