"""Deduplicated readings used by all reports: the last delivered row per station and timestamp."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, max_by, when

from dockwind.functions.clock import MINUTE, hour_start
from dockwind.functions.geo import is_valid_position
from dockwind.models.feeds import BIKE, WEATHER, Feed
from dockwind.models.staging import read_staged
from dockwind.operators.latest import last_per_key

POSITION_COLUMNS = ("latitude", "longitude")
# Nothing can be inferred about the interval between readings further apart than this.
MAX_READING_GAP = 30 * MINUTE
# Temperature drop in the standard atmosphere, in degrees per metre of altitude.
LAPSE_RATE = 0.0065
# Weather descriptions are in Chinese, and every term for rain contains this character.
RAIN_KEYWORD = "雨"


def readings(feed: Feed, staged_df: DataFrame) -> DataFrame:
    """Deduplicate staged rows, keeping the latest delivery. Both key columns must be non-null."""
    return last_per_key(staged_df, feed.keys, feed.delivery_order(staged_df))


def load_bike_readings(spark: SparkSession, data_dir: str, *labels: str) -> DataFrame:
    """Load bike readings, reading only the descriptive columns listed in `labels`."""
    return readings(
        BIKE, read_staged(spark, data_dir, BIKE, *labels, required=BIKE.keys)
    )


def load_weather_readings(
    spark: SparkSession, data_dir: str, *labels: str
) -> DataFrame:
    """Load weather readings, reading only the descriptive columns listed in `labels`."""
    return readings(
        WEATHER, read_staged(spark, data_dir, WEATHER, *labels, required=WEATHER.keys)
    )


def is_usable() -> Column:
    """Check that a bike reading comes from an active station and has valid counts."""
    return expr(
        "coalesce(is_active = '1' AND total_docks > 0 AND available_bikes BETWEEN 0 AND total_docks"
        " AND empty_docks BETWEEN 0 AND total_docks, false)"
    )


def is_rainy() -> Column:
    return col("weather_description").contains(RAIN_KEYWORD)


def sea_level_temperature() -> Column:
    """Return the temperature adjusted to sea level, or null if temperature or altitude is null."""
    return col("air_temperature") + LAPSE_RATE * col("station_altitude")


def _latest_position_aggs(time_col: str) -> list[Column]:
    valid_position_ts = when(is_valid_position(*POSITION_COLUMNS), col(time_col))
    return [max_by(name, valid_position_ts).alias(name) for name in POSITION_COLUMNS]


def aggregate_hourly(df: DataFrame, time_col: str, *aggs: Column) -> DataFrame:
    """Aggregate readings by station and `hour_start`, including each hour's latest valid position.

    `stations` returns the same positions from this result as from the much larger input.
    """
    grouped = df.groupBy("station_id", hour_start(time_col).alias("hour_start"))
    return grouped.agg(*_latest_position_aggs(time_col), *aggs)


def stations(df: DataFrame, time_col: str, *latest_cols: str) -> DataFrame:
    """Return each station's position and the `latest_cols` values from its latest row.

    The position comes from the latest row with valid coordinates, and is null if there is none.
    """
    latest_aggs = (max_by(name, time_col).alias(name) for name in latest_cols)
    return df.groupBy("station_id").agg(*_latest_position_aggs(time_col), *latest_aggs)


def get_station_positions(df: DataFrame, time_col: str, *latest_cols: str) -> DataFrame:
    """Return the rows of `stations` that have a valid position."""
    return stations(df, time_col, *latest_cols).filter("latitude IS NOT NULL")
