"""Station sensor checks: stale clocks, inconsistent counts and faulty thermometers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, median, xxhash64

from dockwind.functions.clock import (
    HOUR,
    local_day,
    local_to_utc,
    micros_between,
    seconds_between,
)
from dockwind.models.feeds import WEATHER
from dockwind.models.readings import (
    MAX_READING_GAP,
    POSITION_COLUMNS,
    load_bike_readings,
    aggregate_hourly,
    get_station_positions,
    sea_level_temperature,
    load_weather_readings,
)
from dockwind.operators.latest import first_per_key
from dockwind.operators.series import find_state_runs, with_lag_lead
from dockwind.operators.spatial import nearest
from dockwind.workspace import checkpointed

STALE_SECONDS = 1800
SPIKE_THRESHOLD_DEGREES = 5
MIN_FLATLINE_DURATION = 3 * HOUR
MAX_NEIGHBOURS = 8
NEIGHBOUR_RADIUS_M = 15_000
MIN_NEIGHBOURS = 3
OUTLIER_THRESHOLD_DEGREES = 4


def compute_clock_lags(readings_df: DataFrame) -> DataFrame:
    """Summarise the lag between station clock and request time, per bike station and day."""
    lag = col("lag")
    return (
        readings_df.withColumn("station_clock", local_to_utc("data_updated_at"))
        .withColumn("lag", seconds_between("station_clock", "api_request_at"))
        .groupBy("station_id", local_day("api_request_at").alias("local_day"))
        .agg(
            count("*").alias("reading_count"),
            count_if(lag.isNull()).alias("unknown_count"),
            count_if(lag > STALE_SECONDS).alias("stale_count"),
            count_if(lag < 0).alias("ahead_count"),
            F.max(lag).alias("max_lag_seconds"),
            # The median buffers one counter per distinct lag value, not every reading.
            median(lag).alias("median_lag_seconds"),
        )
    )


def count_inconsistent_readings(readings_df: DataFrame) -> DataFrame:
    """Count readings with inconsistent bike, dock and capacity values, per station and day."""
    count_cols = (
        "available_bikes",
        "empty_docks",
        "total_docks",
        "electric_bikes",
        "normal_bikes",
    )
    conditions = {
        "negative_count": f"least({', '.join(count_cols)}) < 0",
        "incomplete_count": " OR ".join(f"{name} IS NULL" for name in count_cols),
        "over_capacity_count": "available_bikes + empty_docks > total_docks",
        "docks_missing_count": "is_active = '1' AND available_bikes + empty_docks < total_docks",
        "split_mismatch_count": "electric_bikes + normal_bikes != available_bikes",
    }
    return readings_df.groupBy(
        "station_id", local_day("api_request_at").alias("local_day")
    ).agg(
        count("*").alias("reading_count"),
        *(
            expr(f"count_if({condition}) AS {name}")
            for name, condition in conditions.items()
        ),
    )


def detect_temperature_spikes(series_df: DataFrame) -> DataFrame:
    """Return readings far above or below both adjacent readings within `MAX_READING_GAP`."""
    lag_lead_df = with_lag_lead(
        series_df,
        ["station_id"],
        WEATHER.instant,
        MAX_READING_GAP,
        previous={"before": "air_temperature"},
        following={"after": "air_temperature"},
    )
    prev_diff, next_diff = (
        expr(f"round(air_temperature - {name}, 6)") for name in ("before", "after")
    )
    is_peak = (prev_diff > SPIKE_THRESHOLD_DEGREES) & (
        next_diff > SPIKE_THRESHOLD_DEGREES
    )
    is_dip = (prev_diff < -SPIKE_THRESHOLD_DEGREES) & (
        next_diff < -SPIKE_THRESHOLD_DEGREES
    )
    return lag_lead_df.filter(is_peak | is_dip).drop("before", "after")


def detect_temperature_flatlines(series_df: DataFrame) -> DataFrame:
    """Return runs of constant temperature lasting at least `MIN_FLATLINE_DURATION`."""
    meets_min_duration = micros_between("first_at", "last_at") >= MIN_FLATLINE_DURATION
    return find_state_runs(
        series_df,
        "station_id",
        WEATHER.instant,
        ["air_temperature"],
        max_gap=MAX_READING_GAP,
        keep=meets_min_duration,
    )


def detect_thermometer_faults(readings_df: DataFrame) -> DataFrame:
    """Return the spikes and flatlines in each weather station's temperature series."""
    series_df = checkpointed(
        readings_df.filter("air_temperature IS NOT NULL").select(
            *WEATHER.keys, "air_temperature"
        )
    )
    spikes_df = detect_temperature_spikes(series_df).selectExpr(
        "station_id",
        "'spike' AS fault_type",
        "observation_timestamp AS started_at",
        "observation_timestamp AS ended_at",
        "1L AS reading_count",
        "air_temperature",
    )
    flatlines_df = detect_temperature_flatlines(series_df).selectExpr(
        "station_id",
        "'flatline' AS fault_type",
        "first_at AS started_at",
        "last_at AS ended_at",
        "row_count AS reading_count",
        "air_temperature",
    )
    return spikes_df.unionByName(flatlines_df)


def find_weather_neighbours(
    stations_df: DataFrame, radius_m: float = NEIGHBOUR_RADIUS_M
) -> DataFrame:
    """Pair each weather `station_id` with the `neighbour_id` of its nearest other stations."""
    candidates_df = stations_df.withColumnRenamed("station_id", "neighbour_id")
    # Request one extra neighbour, since a station's nearest match is usually itself.
    pairs_df = nearest(
        stations_df,
        "station_id",
        candidates_df,
        "neighbour_id",
        MAX_NEIGHBOURS + 1,
        radius_m,
    )
    pairs_df = pairs_df.filter("neighbour_id != station_id")
    nearest_df = first_per_key(
        pairs_df, ["station_id"], ["distance_m", "neighbour_id"], MAX_NEIGHBOURS
    )
    # Callers fan these few rows out to every hour, so they must not be coalesced into one task.
    # Hash the ID: the rows are already partitioned by it, so Spark would skip a plain repartition.
    num_partitions = stations_df.sparkSession.sparkContext.defaultParallelism
    return nearest_df.repartition(num_partitions, xxhash64("station_id"))


def compare_with_neighbours(readings_df: DataFrame) -> DataFrame:
    """Compare each station's hourly sea-level temperature with the median of its neighbours."""
    mean_temp = avg(sea_level_temperature()).alias("sea_level_temp")
    hourly_df = checkpointed(aggregate_hourly(readings_df, WEATHER.instant, mean_temp))
    temperatures_df = hourly_df.filter("sea_level_temp IS NOT NULL").drop(
        *POSITION_COLUMNS
    )
    neighbour_stats_df = (
        find_weather_neighbours(get_station_positions(hourly_df, "hour_start"))
        .join(
            temperatures_df.withColumnRenamed("station_id", "neighbour_id"),
            "neighbour_id",
        )
        .groupBy("station_id", "hour_start")
        .agg(
            count("*").cast("int").alias("neighbour_count"),
            median("sea_level_temp").alias("neighbour_median"),
        )
        .filter(col("neighbour_count") >= MIN_NEIGHBOURS)
    )
    difference = F.round(F.abs(col("sea_level_temp") - col("neighbour_median")), 6)
    return temperatures_df.join(
        neighbour_stats_df, ["station_id", "hour_start"]
    ).withColumn("suspect", difference > OUTLIER_THRESHOLD_DEGREES)


def station_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily clock lag per bike station, to identify stations that stopped updating."""
    return compute_clock_lags(load_bike_readings(spark, data_dir))


def bike_count_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each bike station's counts were invalid or incomplete, per day."""
    return count_inconsistent_readings(load_bike_readings(spark, data_dir))


def temperature_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report temperature spikes and stuck thermometers at the weather stations."""
    return detect_thermometer_faults(load_weather_readings(spark, data_dir))


def weather_neighbour_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hours in which a weather station deviates from its neighbours, a sign of sensor bias."""
    return compare_with_neighbours(load_weather_readings(spark, data_dir))
