"""Forecast each station's bike availability and stockout risk one hour ahead.

Both models are tested on the latest local day and trained only on earlier days.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lag,
    lead,
    lit,
    log,
    try_divide,
    when,
    zeroifnull,
)

from dockwind.analytics.availability import aggregate_station_hours
from dockwind.functions.clock import HOUR, local_day, local_hour, micros_between
from dockwind.learning.linear import clamp, fit_linear, fit_logistic
from dockwind.models.readings import load_bike_readings
from dockwind.store import Store
from dockwind.workspace import checkpointed, new_folder

# All measured in bikes: the station's typical change at this hour, its current level and its trend.
CHANGE_FEATURES = (
    "usual_change",
    "below_usual",
    "below_half",
    "hour_trend",
    "closing_trend",
)
RISK_FEATURES = (
    *CHANGE_FEATURES,
    "log_bikes",
    "occupancy",
    "usually_empty",
    "was_empty",
)


def hourly_examples(readings: DataFrame) -> DataFrame:
    """Build features, labels, `is_train` and `is_test` for station-hours with next-hour data."""
    station_hours = checkpointed(aggregate_station_hours(readings))
    test_day = lit(station_hours.agg(F.max(local_day("hour_start"))).first()[0]).cast(
        "date"
    )
    station_window = Window.partitionBy("station_id").orderBy("hour_start")

    def adjacent_hour_value(shift_fn, column: str) -> Column:
        gap = F.abs(
            micros_between("hour_start", shift_fn("hour_start").over(station_window))
        )
        return when(gap == HOUR, shift_fn(column).over(station_window))

    bikes = col("current_bikes")
    docks = col("total_docks")
    examples = (
        station_hours.withColumnsRenamed(
            {"closing_bikes": "current_bikes", "closing_docks": "total_docks"}
        )
        .withColumns(
            {
                "actual_bikes": adjacent_hour_value(lead, "current_bikes"),
                "ran_empty": adjacent_hour_value(lead, "min_bikes") == 0,
                "hour_trend": zeroifnull(
                    bikes - adjacent_hour_value(lag, "current_bikes")
                ),
                # Exclude the last hour before the test day: its label would leak test data.
                "is_train": local_day("hour_start + INTERVAL 1 HOUR") < test_day,
                "is_test": local_day("hour_start") == test_day,
            }
        )
        .filter("actual_bikes IS NOT NULL")
    )
    hour_window = Window.partitionBy("station_id", local_hour("hour_start"))

    def leave_one_out_mean(value: Column) -> Column:
        """Average the other training rows for this station and hour, to avoid target leakage."""
        train_value = when(col("is_train"), value).otherwise(0)
        train_flag = col("is_train").cast("int")
        total, count = (
            F.sum(term).over(hour_window) - term for term in (train_value, train_flag)
        )
        return try_divide(total, count)

    actual = col("actual_bikes")
    return checkpointed(
        examples.withColumns(
            {
                "usual_change": zeroifnull(
                    leave_one_out_mean((actual - bikes) / docks) * docks
                ),
                "below_usual": zeroifnull(
                    leave_one_out_mean(actual / docks) * docks - bikes
                ),
                "below_half": docks / 2 - bikes,
                "closing_trend": bikes - col("mean_bikes"),
                "log_bikes": log(greatest(bikes, lit(1))),
                "occupancy": bikes / docks,
                "usually_empty": zeroifnull(
                    leave_one_out_mean(col("ran_empty").cast("int"))
                ),
                "was_empty": (col("min_bikes") == 0).cast("int"),
            }
        )
    )


def forecast_bikes(readings: DataFrame, store: Store) -> DataFrame:
    """Fit the hourly change in bikes, save the model and error, and return test-day predictions."""
    examples = hourly_examples(readings)
    change = col("actual_bikes") - col("current_bikes")
    model = fit_linear(examples.filter("is_train"), change, CHANGE_FEATURES)
    predicted = clamp(col("current_bikes") + model.score(), 0, col("total_docks"))
    predictions = examples.filter("is_test").select(
        "station_id",
        "hour_start",
        "current_bikes",
        "total_docks",
        "actual_bikes",
        predicted.alias("predicted_bikes"),
    )
    test_error = predictions.selectExpr(
        "'root_mean_squared_error' AS metric",
        "count(*) AS examples",
        "sqrt(avg(pow(predicted_bikes - actual_bikes, 2))) AS model_error",
        "sqrt(avg(pow(current_bikes - actual_bikes, 2))) AS baseline_error",
    )
    model.save(store, test_error)
    return predictions


def predict_stockouts(readings: DataFrame, store: Store) -> DataFrame:
    """Fit the stockout risk, save the model and error, and return test-day predictions."""
    examples = hourly_examples(readings).filter("current_bikes > 0")
    model = fit_logistic(examples.filter("is_train"), col("ran_empty"), RISK_FEATURES)
    predictions = examples.filter("is_test").select(
        "station_id",
        "hour_start",
        "current_bikes",
        "ran_empty",
        model.probability().alias("risk"),
    )
    test_error = predictions.selectExpr(
        "'mean_squared_error' AS metric",
        "count(*) AS examples",
        "avg(pow(risk - int(ran_empty), 2)) AS model_error",
        "var_pop(int(ran_empty)) AS baseline_error",
    )
    model.save(store, test_error)
    return predictions


def availability_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next-hour bikes per station on the last day; the baseline predicts no change."""
    with Store(spark, new_folder(spark, "availability_forecast")) as store:
        return forecast_bikes(load_bike_readings(spark, data_dir), store)


def stockout_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict next-hour stockout probability; the baseline is the best constant prediction."""
    with Store(spark, new_folder(spark, "stockout_risk")) as store:
        return predict_stockouts(load_bike_readings(spark, data_dir), store)
