"""Bike and weather facts: one row per staged row, partitioned by UTC day and sorted by station."""

from pyspark.sql import DataFrame, SparkSession

from dockwind.functions.clock import utc_day
from dockwind.functions.keys import surrogate_key, stable_uuid
from dockwind.models.feeds import BIKE, WEATHER
from dockwind.models.staging import read_staged
from dockwind.store import Table, publish_table

FACT_BIKE = Table(
    "fact_bike_status",
    partition_by=("utc_day",),
    cluster_by=("station_id_key", "api_request_at"),
)
OBSERVATION_KEY = ("weather_station_id_key", "observation_timestamp")
FACT_WEATHER = Table(
    "fact_weather", partition_by=("utc_day",), cluster_by=OBSERVATION_KEY
)

# Staged columns that each fact table selects after its surrogate key, station key and timestamp.
BIKE_MEASURES = (
    "data_updated_at",
    "available_bikes",
    "empty_docks",
    "total_docks",
    "electric_bikes",
    "normal_bikes",
    "is_active",
)
WEATHER_MEASURES = (
    "air_temperature",
    "air_pressure",
    "relative_humidity",
    "wind_speed",
    "precipitation",
    "uv_index",
    "sunshine_duration",
    "weather_description",
    "wind_direction",
    "visibility_description",
    "daily_low_temp",
    "daily_high_temp",
)


def bike_fact(staged: DataFrame, *extra: str) -> DataFrame:
    """Build one fact row per staged row, keyed by station and event time, with `extra` columns."""
    return staged.withColumns(
        {
            "surrogate_key": surrogate_key("station_id", BIKE.instant),
            "utc_day": utc_day(BIKE.instant),
        }
    ).selectExpr(
        "surrogate_key",
        "station_id AS station_id_key",
        BIKE.instant,
        *BIKE_MEASURES,
        *extra,
        "utc_day",
    )


def weather_fact(staged: DataFrame, *extra: str) -> DataFrame:
    """Build one fact row per staged row, with a unique UUID and any `extra` columns.

    The UUID is derived from the row's delivery metadata, its values and its index among exact
    duplicates, so it is deterministic across runs and independent of the input layout.
    """
    landed_at, *position_columns = WEATHER.delivery_order(staged)
    value_columns = (*WEATHER.keys, *WEATHER_MEASURES)
    key = stable_uuid(
        f"unix_micros({landed_at})",
        *position_columns,
        f"xxhash64({', '.join(value_columns)})",
        "copy",
    )
    duplicate_counts = staged.groupBy(
        landed_at, *position_columns, *value_columns, *extra
    ).count()
    numbered = duplicate_counts.selectExpr("*", "explode(sequence(1L, count)) AS copy")
    return _select_weather_fact_columns(
        numbered.withColumn("surrogate_key", key), extra
    )


def build_observation_fact(staged: DataFrame, *extra: str) -> DataFrame:
    """Build fact rows to upsert. The UUID uses only the natural key, so updates preserve it."""
    key = stable_uuid(f"unix_micros({WEATHER.instant})", "station_id")
    return _select_weather_fact_columns(staged.withColumn("surrogate_key", key), extra)


def _select_weather_fact_columns(df: DataFrame, extra: tuple[str, ...]) -> DataFrame:
    return df.withColumn("utc_day", utc_day(WEATHER.instant)).selectExpr(
        "surrogate_key",
        "station_id AS weather_station_id_key",
        WEATHER.instant,
        *WEATHER_MEASURES,
        *extra,
        "utc_day",
    )


def fact_bike_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully rebuild the bike status fact and return the stored table."""
    return publish_table(FACT_BIKE, bike_fact(read_staged(spark, data_dir, BIKE))).drop(
        "utc_day"
    )


def fact_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully rebuild the weather fact and return the stored table."""
    staged = read_staged(spark, data_dir, WEATHER, *WEATHER_MEASURES)
    return publish_table(FACT_WEATHER, weather_fact(staged)).drop("utc_day")
