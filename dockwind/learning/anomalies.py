"""Multivariate anomaly detection for weather station-days.

Each station-day has up to four features per measure: the difference from the median of the nearest
stations, with no distance limit (offset), the trend in that difference (drift), the largest hourly
range (jump), and the fraction of hours with a constant value (standstill). The model estimates the
covariance of these features over all station-days. The score is the largest absolute residual of
any feature given the others, so one fault is not diluted by twenty normal features. For example,
high temperature without low humidity scores high even though each value is in range.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    cos,
    count,
    exp,
    expr,
    lit,
    log1p,
    percentile_approx,
    radians,
    regr_slope,
    sin,
    stddev_pop,
    when,
    zeroifnull,
)

from dockwind.functions.clock import local_day, local_hour
from dockwind.learning.linear import create_parameter_table
from dockwind.models.readings import (
    aggregate_hourly,
    get_station_positions,
    sea_level_temperature,
    load_weather_readings,
)
from dockwind.quality.sensors import find_weather_neighbours
from dockwind.store import Store, Table
from dockwind.workspace import checkpointed, new_folder

NORMAL_BEHAVIOUR = Table("normal_behaviour")
# Air pressure falls by a factor of e over this many metres of altitude.
SCALE_HEIGHT_M = 8400
DRIFT_MEASURES = ("temperature", "pressure", "humidity")
OFFSET_MEASURES = (
    *DRIFT_MEASURES,
    "wind",
    "gust",
    "sustained",
    "northerly",
    "easterly",
    "uv",
    "sun",
    "rain",
)
# Measures that never stay constant for long on a working sensor, mapped to their source columns.
VARIABILITY_MEASURES = {
    "temperature": "air_temperature",
    "pressure": "air_pressure",
    "humidity": "relative_humidity",
    "wind": "wind_speed",
}
FEATURES = (
    *(f"{name}_offset" for name in OFFSET_MEASURES),
    *(f"{name}_drift" for name in DRIFT_MEASURES),
    *(
        f"{name}_{suffix}"
        for suffix in ("jump", "standstill")
        for name in VARIABILITY_MEASURES
    ),
)
# Minimum number of readings for an hourly range, and of neighbours for a median.
MIN_VALUE_COUNT = 3
# Clip z-scores to this magnitude during training so that faults do not skew the baseline.
CLIP_LIMIT = 3.0
# Added to each variance so that a near-constant feature cannot dominate the score.
SHRINKAGE = 0.1
# Scale is estimated from the TAIL and 1 - TAIL quantiles, as showers and gusts make the IQR far too
# narrow. In a normal distribution these quantiles are NORMAL_RANGE standard deviations apart.
TAIL, NORMAL_RANGE = 0.05, 3.29
ANOMALY_THRESHOLD = 5.0


@dataclass(frozen=True)
class NormalBehaviour:
    """Each feature's median and scale, and the inverse covariance of the standardised features."""

    medians: np.ndarray
    spreads: np.ndarray
    precision: np.ndarray


def _altitude_adjusted_measures() -> dict[str, Column]:
    """Return measure expressions that are comparable across stations at different altitudes."""
    scaled_altitude = col("station_altitude") / SCALE_HEIGHT_M
    return {
        "temperature": sea_level_temperature(),
        "pressure": col("air_pressure")
        * exp(when(F.abs(scaled_altitude) <= 1, scaled_altitude)),
        "humidity": col("relative_humidity"),
        "wind": col("wind_speed"),
        "gust": col("peak_gust_speed"),
        "sustained": col("max_10min_avg_wind_speed"),
        "northerly": cos(radians("wind_direction")),
        "easterly": sin(radians("wind_direction")),
        "uv": col("uv_index"),
        "sun": col("sunshine_duration"),
        "rain": log1p(when(col("precipitation") >= 0, col("precipitation"))),
    }


def _null_if_too_few_values(column: str, aggregate: Column) -> Column:
    return when(count(column) >= MIN_VALUE_COUNT, aggregate)


def _drift(measure: str) -> Column:
    """Return the change in offset from the neighbour median per standard deviation of the hour."""
    offset = col(measure) - col(f"{measure}_nearby")
    hour = local_hour("hour_start")
    return regr_slope(offset, hour) * stddev_pop(hour)


def compute_station_day_features(readings: DataFrame) -> DataFrame:
    """Compute `hours_observed` and FEATURES (null if too few values) per station and local day."""
    hourly = checkpointed(
        aggregate_hourly(
            readings,
            "observation_timestamp",
            *(
                avg(value).alias(name)
                for name, value in _altitude_adjusted_measures().items()
            ),
            *(
                _null_if_too_few_values(column, F.max(column) - F.min(column)).alias(
                    f"{name}_range"
                )
                for name, column in VARIABILITY_MEASURES.items()
            ),
        )
    )
    neighbour_medians = (
        find_weather_neighbours(get_station_positions(hourly, "hour_start"), math.inf)
        .join(hourly.withColumnRenamed("station_id", "neighbour_id"), "neighbour_id")
        .groupBy("station_id", "hour_start")
        .agg(
            *(
                _null_if_too_few_values(name, F.median(name)).alias(f"{name}_nearby")
                for name in OFFSET_MEASURES
            )
        )
    )
    return (
        hourly.join(neighbour_medians, ["station_id", "hour_start"], "left")
        .groupBy("station_id", local_day("hour_start").alias("local_day"))
        .agg(
            expr("int(count(*)) AS hours_observed"),
            *(
                expr(f"median({name} - {name}_nearby) AS {name}_offset")
                for name in OFFSET_MEASURES
            ),
            *(_drift(name).alias(f"{name}_drift") for name in DRIFT_MEASURES),
            *(
                expr(f"max({name}_range) AS {name}_jump")
                for name in VARIABILITY_MEASURES
            ),
            *(
                expr(f"avg(int({name}_range = 0)) AS {name}_standstill")
                for name in VARIABILITY_MEASURES
            ),
        )
    )


def _standardise_features(medians: np.ndarray, scales: np.ndarray) -> Column:
    """Return the features as an array of robust z-scores, imputing nulls with 0 (the median)."""
    z_scores = (
        f"coalesce(({name} - ({median}D)) / {scale}D, 0D)"
        for name, median, scale in zip(FEATURES, medians, scales)
    )
    return expr(f"array({', '.join(z_scores)})")


def fit_normal_behaviour(features: DataFrame) -> NormalBehaviour:
    """Fit robust location, scale and covariance of station-day features in two aggregations."""
    probabilities = [TAIL, 0.5, 1 - TAIL]
    quantiles_expr = array(
        *(percentile_approx(name, probabilities) for name in FEATURES)
    )
    stddevs_expr = array(*(zeroifnull(stddev_pop(name)) for name in FEATURES))
    quantiles, stddevs = features.select(quantiles_expr, stddevs_expr).first()
    lower, medians, upper = np.array([values or [0.0] * 3 for values in quantiles]).T
    # A near-constant feature has no quantile range: fall back to the standard deviation, then 1.
    estimates = [(upper - lower) / NORMAL_RANGE, np.array(stddevs)]
    scales = np.select(
        [estimate > 1e-9 for estimate in estimates], estimates, default=1.0
    )
    mean_products = (
        features.select(_standardise_features(medians, scales).alias("z"))
        .selectExpr(
            f"transform(z, v -> least(greatest(v, -{CLIP_LIMIT}D), {CLIP_LIMIT}D)) AS z"
        )
        .selectExpr("posexplode(flatten(transform(z, a -> transform(z, b -> a * b))))")
        .groupBy("pos")
        .avg("col")
    )
    covariance = SHRINKAGE * np.eye(len(FEATURES))
    for flat_index, mean_product in mean_products.collect():
        covariance.flat[flat_index] += mean_product
    return NormalBehaviour(medians, scales, np.linalg.inv(covariance))


def score_station_days(features: DataFrame, model: NormalBehaviour) -> DataFrame:
    """Score station-days in robust standard deviations (about 2 is typical), with the top feature."""
    # Each scaled row of the precision matrix gives one feature's residual given all the others.
    residual_weights = model.precision / np.sqrt(np.diag(model.precision))[:, None]
    residual_exprs = (
        f"abs({' + '.join(f'({weight}D) * z[{index}]' for index, weight in enumerate(weights))})"
        for weights in residual_weights
    )
    return (
        features.withColumn("z", _standardise_features(model.medians, model.spreads))
        .withColumn("surprises", expr(f"array({', '.join(residual_exprs)})"))
        .withColumn("names", lit(list(FEATURES)))
        .selectExpr(
            "*",
            "int(array_position(surprises, array_max(surprises))) - 1 AS strongest",
            "array_max(surprises) AS score",
        )
        .selectExpr(
            "station_id",
            "local_day",
            "hours_observed",
            "score AS anomaly_score",
            f"score > {ANOMALY_THRESHOLD} AS is_anomaly",
            "names[strongest] AS main_signal",
            "z[strongest] AS main_deviation",
        )
    )


def find_anomalies(readings: DataFrame, store: Store) -> DataFrame:
    """Fit the baseline model on the readings, save its parameters, and score each station-day."""
    features = checkpointed(compute_station_day_features(readings))
    model = fit_normal_behaviour(features)
    parameters = create_parameter_table(
        store.spark,
        figure=list(FEATURES),
        median=model.medians.tolist(),
        spread=model.spreads.tolist(),
        precision=model.precision.tolist(),
    )
    store.replace(NORMAL_BEHAVIOUR, parameters)
    return score_station_days(features, model)


def sensor_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the anomaly score and top contributing feature for each weather station and day."""
    with Store(spark, new_folder(spark, "sensor_anomaly_scores")) as store:
        return find_anomalies(load_weather_readings(spark, data_dir), store)
