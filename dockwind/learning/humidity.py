"""Impute missing and out-of-range relative humidity from the other weather measurements.

The model uses each station's climate (mean humidity and temperature) plus a linear correction for
current conditions. The latest day is held out from training.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, cos, lit, radians, sin, when, zeroifnull

from dockwind.functions.clock import local_day, local_hour
from dockwind.learning.linear import clamp, fit_linear
from dockwind.models.readings import is_rainy, load_weather_readings
from dockwind.store import Store, Table
from dockwind.workspace import checkpointed, new_folder

# The row with a null station_id holds the global means across all stations.
CLIMATES = Table("station_climates")
# Larger deviations from a station's mean temperature are mostly spikes, so they are clamped.
MAX_TEMPERATURE_DEVIATION = 8
# Fallback when there is no valid humidity to train on.
DEFAULT_HUMIDITY = 50.0


def _features() -> dict[str, Column]:
    temp_delta = col("air_temperature") - col("usual_temperature")
    hour_angle = radians(local_hour("observation_timestamp") * 15)
    return {
        "warmth": clamp(
            zeroifnull(temp_delta),
            -MAX_TEMPERATURE_DEVIATION,
            MAX_TEMPERATURE_DEVIATION,
        ),
        "rain": zeroifnull(col("rainy").cast("int")),
        "wind": clamp(zeroifnull("wind_speed"), 0, 30),
        "uv": clamp(zeroifnull("uv_index"), 0, 15),
        "hour_sin": sin(hour_angle),
        "hour_cos": cos(hour_angle),
    }


def _with_climate(readings: DataFrame, climates: DataFrame) -> DataFrame:
    global_means = climates.filter("station_id IS NULL").drop("station_id").first()
    fallback = (
        global_means.asDict() if global_means else {"usual_humidity": DEFAULT_HUMIDITY}
    )
    return readings.join(climates, "station_id", "left").fillna(fallback)


def impute_humidity(readings: DataFrame, store: Store) -> DataFrame:
    """Predict humidity for the last day and invalid readings; save the model and test error."""
    keys = ["station_id", "observation_timestamp"]
    humidity = col("relative_humidity")
    cleaned = checkpointed(
        readings.filter("air_temperature IS NOT NULL").select(
            *keys,
            "air_temperature",
            "wind_speed",
            "uv_index",
            is_rainy().alias("rainy"),
            when(humidity.between(0, 100), humidity).alias("actual_humidity"),
        )
    )
    day = local_day("observation_timestamp")
    test_day = lit(cleaned.agg(F.max(day)).first()[0]).cast("date")
    is_train = (day < test_day) & col("actual_humidity").isNotNull()

    climates = (
        cleaned.filter(is_train)
        .rollup("station_id")
        .agg(
            avg("actual_humidity").alias("usual_humidity"),
            avg("air_temperature").alias("usual_temperature"),
        )
    )
    store.replace(CLIMATES, climates)
    features = _features()
    examples = _with_climate(cleaned, store.read(CLIMATES)).withColumns(features)
    residual = col("actual_humidity") - col("usual_humidity")
    model = fit_linear(examples.filter(is_train), residual, list(features))

    predicted = clamp(col("usual_humidity") + model.score(), 0, 100).alias(
        "predicted_humidity"
    )
    imputed = examples.filter(~is_train).select(*keys, "actual_humidity", predicted)
    train_mean = (
        store.read(CLIMATES).filter("station_id IS NULL").select("usual_humidity")
    )
    test_error = imputed.withColumn("baseline", train_mean.scalar()).selectExpr(
        "'mean_absolute_error' AS metric",
        "count(actual_humidity) AS examples",
        "avg(abs(predicted_humidity - actual_humidity)) AS model_error",
        "avg(abs(baseline - actual_humidity)) AS baseline_error",
    )
    model.save(store, test_error)
    return imputed


def humidity_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict humidity for invalid readings and the last day; the baseline is the training mean."""
    with Store(spark, new_folder(spark, "humidity_imputation")) as store:
        return impute_humidity(
            load_weather_readings(spark, data_dir, "weather_description"), store
        )
