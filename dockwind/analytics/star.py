"""Star schema queries that join each fact table to its station dimension."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_divide

from dockwind.models.marts import MARTS, Mart, build_models
from dockwind.operators.latest import last_per_key
from dockwind.store import Store
from dockwind.workspace import new_folder


def aggregate_by_area_and_day(store: Store, mart: Mart) -> DataFrame:
    """Aggregate a fact table by area and UTC day, counting each fact row exactly once.

    Each station is assigned the area from its latest reading. District names are not unique, so
    they are qualified by `city`. A plain inner join would fan out on stations with multiple
    dimension rows and drop stations with none; the latter are kept with `in_dimension` set to
    false. The fact table is pre-aggregated by station and day before the join.
    """
    staged = store.read(mart.staging).dropna(subset=mart.feed.keys)
    city_expr = "city" if "city" in staged.columns else "string(NULL) AS city"
    order_cols = [mart.feed.instant, *mart.feed.delivery_order(staged)]
    latest_readings = last_per_key(staged, ["station_id"], order_cols)
    station_areas = latest_readings.selectExpr(
        "station_id", city_expr, f"{mart.area} AS area"
    )
    dimension_keys = (
        store.read(mart.dimension)
        .selectExpr("station_id", "true AS in_dimension")
        .distinct()
    )
    station_days = (
        store.read(mart.fact)
        .groupBy(col(mart.station_key).alias("station_id"), "utc_day")
        .agg(
            count("*").alias("row_count"),
            count(mart.main_measure).alias("measured"),
            F.sum(col(mart.main_measure).cast("double")).alias("total"),
        )
    )
    return (
        station_days.join(station_areas, "station_id", "left")
        .join(dimension_keys, "station_id", "left")
        .fillna({"in_dimension": False})
        .withColumn("table_name", lit(mart.fact.name))
        .groupBy("table_name", "utc_day", "in_dimension", "city", "area")
        .agg(
            count("station_id").alias("station_count"),
            F.sum("row_count").alias("row_count"),
            try_divide(F.sum("total"), F.sum("measured")).alias("measure_mean"),
        )
    )


def warehouse_area_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse and report bikes per district and temperature per county by UTC day."""
    store = build_models(spark, data_dir, new_folder(spark, "warehouse"))
    bikes, weather = (aggregate_by_area_and_day(store, mart) for mart in MARTS)
    return bikes.unionByName(weather)
