"""Per-city regression of hourly bike demand on rain and temperature."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from dockwind.analytics.bike_weather import demand_hours
from dockwind.store import Table, publish_table

COEFFICIENTS = Table("demand_coefficients")
MIN_HOURS = 30
MIN_PREDICTOR_RANGE = 0.001
MAX_CORRELATION = 0.999


def fit_city_regressions(hourly_demand: DataFrame) -> DataFrame:
    """Fit an OLS regression of `demand` on `wet` and `temperature` for each `city`.

    Coefficients are null if there are too few hours or the predictors are nearly constant or
    collinear. With two predictors there is a closed-form solution in the centred moments, so one
    aggregation fits all cities, using constant memory per city.
    """
    moments = {
        "hour_count": "count(*)",
        "mean_demand": "avg(demand)",
        "mean_wet": "avg(wet)",
        "mean_temp": "avg(temperature)",
        "var_wet": "var_pop(wet)",
        "var_temp": "var_pop(temperature)",
        "wet_temp": "covar_pop(wet, temperature)",
        "wet_demand": "covar_pop(wet, demand)",
        "temp_demand": "covar_pop(temperature, demand)",
        "span": "least(max(wet) - min(wet), max(temperature) - min(temperature))",
    }
    can_fit = (
        f"hour_count >= {MIN_HOURS} AND span >= {MIN_PREDICTOR_RANGE}D"
        f" AND abs(wet_temp) <= {MAX_CORRELATION}D * sqrt(var_wet * var_temp)"
    )
    return (
        hourly_demand.filter("temperature IS NOT NULL AND wet IS NOT NULL")
        .withColumn("wet", col("wet").cast("int"))
        .groupBy("city")
        .agg(*(expr(f"{moment} AS {name}") for name, moment in moments.items()))
        .selectExpr(
            "*", f"if({can_fit}, var_wet * var_temp - wet_temp * wet_temp, NULL) AS det"
        )
        .selectExpr(
            "*",
            "(wet_demand * var_temp - temp_demand * wet_temp) / det AS wet_effect",
            "(temp_demand * var_wet - wet_demand * wet_temp) / det AS temp_effect",
        )
        .selectExpr(
            "city",
            "hour_count",
            "mean_demand - wet_effect * mean_wet - temp_effect * mean_temp AS intercept",
            "wet_effect",
            "temp_effect",
        )
    )


def demand_weather_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store one linear model of hourly demand on rain and temperature per city."""
    return publish_table(
        COEFFICIENTS, fit_city_regressions(demand_hours(spark, data_dir))
    )
