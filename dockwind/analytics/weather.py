"""Weather reports per station and county."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, expr, lag, when

from dockwind.functions.clock import HOUR, hour_start, local_day, micros_between, slot
from dockwind.models.readings import load_weather_readings
from dockwind.operators.series import RunningAggregate, with_running_aggregates
from dockwind.workspace import checkpointed

# Extreme type -> (value column, timestamp column, sign: 1 for a maximum, -1 for a minimum).
EXTREMES = {
    "high": ("daily_high_temp", "daily_high_temp_at", 1),
    "low": ("daily_low_temp", "daily_low_temp_at", -1),
    "gust": ("peak_gust_speed", "gust_occurred_at", 1),
    "wind": ("max_10min_avg_wind_speed", "max_10min_avg_wind_at", 1),
}
COMPASS_SECTORS = ("N", "NE", "E", "SE", "S", "SW", "W", "NW")
# Exclusive upper bound of each wind speed class, in m/s. All other speeds are "strong".
SPEED_CLASSES = {"calm": 0.5, "light": 3, "moderate": 8}
MAX_INTERPOLATION_GAP = 2 * HOUR


def summarise_daily_weather(readings: DataFrame) -> DataFrame:
    """Aggregate readings by station and local day, including the station-reported low and high."""

    def latest_non_null_sql(column: str) -> str:
        return f"max_by({column}, observation_timestamp) FILTER (WHERE {column} IS NOT NULL)"

    aggregations = {
        "reading_count": "count(*)",
        "min_temp": "min(air_temperature)",
        "max_temp": "max(air_temperature)",
        "mean_temp": "avg(air_temperature)",
        "mean_humidity": "avg(if(relative_humidity BETWEEN 0 AND 100, relative_humidity, NULL))",
        "max_wind_speed": "max(wind_speed)",
        "rain_mm": "max(precipitation) FILTER (WHERE precipitation >= 0)",
        "reported_low": latest_non_null_sql("daily_low_temp"),
        "reported_high": latest_non_null_sql("daily_high_temp"),
    }
    return readings.groupBy(
        "station_id", local_day("observation_timestamp").alias("local_day")
    ).agg(*(expr(f"{agg_sql} AS {name}") for name, agg_sql in aggregations.items()))


def compute_hourly_rainfall(readings: DataFrame) -> DataFrame:
    """Compute hourly rainfall and trailing sums from cumulative totals that reset at midnight.

    The windows run over one row per station and hour, regardless of the sampling rate.
    """
    day_window = Window.partitionBy("station_id", local_day("hour_start")).orderBy(
        "hour_start"
    )
    trailing = Window.partitionBy("station_id").orderBy(slot("hour_start", HOUR))
    previous_total = lag("day_total_mm", default=0.0).over(day_window)
    return (
        readings.filter("precipitation >= 0")
        .groupBy("station_id", hour_start("observation_timestamp").alias("hour_start"))
        .agg(F.max("precipitation").alias("day_total_mm"))
        .repartition("station_id")
        .withColumn("day_total_mm", F.max("day_total_mm").over(day_window))
        .withColumn("rain_mm", col("day_total_mm") - previous_total)
        .withColumns(
            {
                f"rain_{hours}h_mm": F.sum("rain_mm").over(
                    trailing.rangeBetween(1 - hours, 0)
                )
                for hours in (3, 24)
            }
        )
    )


def find_county_extremes(readings: DataFrame) -> DataFrame:
    """Return each county's daily temperature, gust and wind extremes, with station and time."""
    candidates_sql = ", ".join(
        f"named_struct('extreme_type', '{name}', 'rank', {-sign} * {value_col},"
        f" 'extreme_value', {value_col}, 'occurred_at', {ts_col})"
        for name, (value_col, ts_col, sign) in EXTREMES.items()
    )
    group_keys = ["county_name", "local_day", "extreme_type"]
    return (
        readings.selectExpr(
            "county_name", "station_id", f"inline(array({candidates_sql}))"
        )
        .filter("extreme_value IS NOT NULL AND occurred_at IS NOT NULL")
        # Deduplicate: a station repeats its extreme in every reading until it records a new one.
        .distinct()
        .withColumn("local_day", local_day("occurred_at"))
        .groupBy(*group_keys)
        .agg(
            expr("min(struct(rank, occurred_at, station_id, extreme_value)) AS winner"),
            count_distinct("station_id").alias("station_count"),
        )
        .select("*", "winner.*")
        .select(
            *group_keys, "extreme_value", "occurred_at", "station_id", "station_count"
        )
    )


def compute_wind_roses(readings: DataFrame) -> DataFrame:
    """Aggregate wind readings by county, compass sector and speed class."""
    sector_width = 360 / len(COMPASS_SECTORS)
    speed_cases = " ".join(
        f"WHEN wind_speed < {limit} THEN '{name}'"
        for name, limit in SPEED_CLASSES.items()
    )
    sector_cases = " ".join(
        f"WHEN wind_direction < {sector_width * (index + 0.5)} THEN '{name}'"
        for index, name in enumerate(COMPASS_SECTORS)
    )
    sector_sql = f"CASE WHEN speed_class = 'calm' THEN 'calm' {sector_cases} ELSE '{COMPASS_SECTORS[0]}' END"
    county_total = F.sum("reading_count").over(Window.partitionBy("county_name"))
    return (
        readings.withColumn(
            "speed_class", expr(f"CASE {speed_cases} ELSE 'strong' END")
        )
        .filter(
            "wind_speed >= 0 AND (speed_class = 'calm' OR wind_direction BETWEEN 0 AND 360)"
        )
        .groupBy("county_name", expr(sector_sql).alias("sector"), "speed_class")
        .agg(count("*").alias("reading_count"), avg("wind_speed").alias("mean_speed"))
        .withColumn("county_share", col("reading_count") / county_total)
    )


def interpolate(readings: DataFrame, value_col: str) -> DataFrame:
    """Return rows missing `value_col`, with bounding times and a linearly interpolated `filled`."""
    ts_col = "observation_timestamp"
    observed = expr(
        f"if({value_col} IS NULL, NULL, struct({ts_col} AS at, {value_col} AS value))"
    )
    gaps = with_running_aggregates(
        checkpointed(readings.select("station_id", ts_col, value_col)),
        "station_id",
        [ts_col],
        {
            "before": RunningAggregate(F.max, observed),
            "after": RunningAggregate(F.min, observed, later=True),
        },
    ).filter(col(value_col).isNull())
    gap_micros = micros_between("before.at", "after.at")
    delta = (col("after.value") - col("before.value")) * (
        micros_between("before.at", ts_col) / gap_micros
    )
    return gaps.select(
        "station_id",
        ts_col,
        col("before.at").alias("before_at"),
        col("after.at").alias("after_at"),
        when(gap_micros <= MAX_INTERPOLATION_GAP, col("before.value") + delta).alias(
            "filled"
        ),
    )


def weather_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise temperature, humidity, wind and rain per weather station and local day."""
    return summarise_daily_weather(load_weather_readings(spark, data_dir))


def hourly_rainfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rainfall per weather station and hour, with trailing 3-hour and 24-hour sums."""
    return compute_hourly_rainfall(load_weather_readings(spark, data_dir))


def county_daily_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stations that recorded each county's daily temperature, gust and wind extremes."""
    return find_county_extremes(load_weather_readings(spark, data_dir, "county_name"))


def county_wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency distribution of wind direction and speed for each county."""
    return compute_wind_roses(load_weather_readings(spark, data_dir, "county_name"))


def temperature_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate missing temperatures between observations at most two hours apart."""
    interpolated = interpolate(
        load_weather_readings(spark, data_dir), "air_temperature"
    )
    return interpolated.withColumnRenamed("filled", "filled_temp")
