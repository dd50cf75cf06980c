"""Bike flows inferred from the deltas between a station's consecutive readings."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, greatest, lit, when

from dockwind.functions.clock import (
    HOUR,
    SECOND,
    hour_start,
    local_day,
    local_hour,
    micros_between,
)
from dockwind.models.readings import MAX_READING_GAP, load_bike_readings, is_usable
from dockwind.operators.series import with_lag_lead, with_bounded_window

# Minimum absolute delta for a rebalancing event. It must also be at least 40% of total docks.
REBALANCING_MIN_BIKES = 8
STOCKOUT_LOOKAHEAD = 6 * HOUR


def with_bike_deltas(readings: DataFrame) -> DataFrame:
    """Add `previous_at`, `bikes_before` and `change` relative to the previous usable reading.

    `change` is null if the reading is unusable or has no predecessor within `MAX_READING_GAP`.
    """
    intervals = with_lag_lead(
        readings.withColumn("usable", is_usable()),
        ["station_id", "usable"],
        "api_request_at",
        MAX_READING_GAP,
        previous={"previous_at": "api_request_at", "bikes_before": "available_bikes"},
    )
    return intervals.withColumn(
        "change", expr("if(usable, available_bikes - bikes_before, NULL)")
    )


def flow_aggregates() -> list[Column]:
    """Return aggregate expressions for the number of deltas, bikes taken and bikes returned."""
    return [
        expr("count(change) AS step_count"),
        expr("sum(greatest(-change, 0)) AS bikes_taken"),
        expr("sum(greatest(change, 0)) AS bikes_returned"),
    ]


def aggregate_daily_flows(readings: DataFrame) -> DataFrame:
    """Aggregate bikes taken and returned by station and local day, and find the peak hour."""
    peak_hour_expr = "min_by(hour, (-bikes_taken, hour)) FILTER (WHERE bikes_taken > 0)"
    return (
        with_bike_deltas(readings.filter(is_usable()))
        .filter("change IS NOT NULL")
        .groupBy("station_id", hour_start("api_request_at").alias("hour_start"))
        .agg(*flow_aggregates())
        .withColumn("hour", local_hour("hour_start"))
        .groupBy("station_id", local_day("hour_start").alias("local_day"))
        .agg(
            F.sum("step_count").alias("step_count"),
            F.sum("bikes_taken").alias("bikes_taken"),
            F.sum("bikes_returned").alias("bikes_returned"),
            expr("sum(bikes_returned - bikes_taken) AS net_change"),
            expr(f"{peak_hour_expr} AS peak_hour"),
        )
    )


def detect_truck_visits(readings: DataFrame) -> DataFrame:
    """Detect likely rebalancing events from large deltas and find the next stockout after each."""
    deltas = with_bike_deltas(readings.filter(is_usable()))
    is_rebalancing = expr(
        f"abs(change) >= {REBALANCING_MIN_BIKES} AND 5 * abs(change) >= 2 * total_docks"
    )
    is_stockout = expr("available_bikes = 0 OR empty_docks = 0")

    def find_next_stockout(station_window: WindowSpec) -> dict[str, Column]:
        lookahead_window = station_window.orderBy(desc("api_request_at")).rowsBetween(
            Window.unboundedPreceding, -1
        )
        return {
            "stockout_at": F.min(when(is_stockout, col("api_request_at"))).over(
                lookahead_window
            )
        }

    events = with_bounded_window(
        deltas.filter(is_rebalancing | is_stockout),
        ["station_id"],
        "api_request_at",
        find_next_stockout,
        ahead=STOCKOUT_LOOKAHEAD,
        seen=is_stockout,
    )
    is_within_lookahead = (
        micros_between("api_request_at", "stockout_at") <= STOCKOUT_LOOKAHEAD
    )
    return events.filter(is_rebalancing).select(
        "station_id",
        col("api_request_at").alias("event_at"),
        "previous_at",
        "bikes_before",
        col("available_bikes").alias("bikes_after"),
        when(col("change") > 0, "delivery").otherwise("removal").alias("move_type"),
        when(is_within_lookahead, col("stockout_at")).alias("next_stockout_at"),
    )


def estimate_lost_trips(readings: DataFrame) -> DataFrame:
    """Estimate time spent empty or full, and the resulting lost trips, per station and local day.

    An interval is a stockout if its starting reading had no bikes or no free docks. Its trip rate
    is imputed from the station's non-stockout intervals in the same hour of day, falling back to
    all of the station's non-stockout intervals.
    """
    lag_cols = {
        "at": "api_request_at",
        "bikes": "available_bikes",
        "docks": "empty_docks",
    }
    intervals = with_lag_lead(
        readings.filter(is_usable()),
        ["station_id"],
        "api_request_at",
        MAX_READING_GAP,
        previous=lag_cols,
    ).filter("at IS NOT NULL")
    duration_micros = micros_between("at", "api_request_at")
    net_outflow = col("bikes") - col("available_bikes")
    stockout_specs = {
        "empty": ("bikes", net_outflow, "lost_rentals"),
        "full": ("docks", -net_outflow, "lost_returns"),
    }
    # These windows run over hourly aggregates, so they hold at most 24 rows per station and day.
    windows = Window.partitionBy("station_id"), Window.partitionBy("station_id", "hour")

    hourly_aggs, rate_cols, daily_aggs = [], {}, []
    for state, (stock_col, trips, lost_trips_col) in stockout_specs.items():
        is_stockout = col(stock_col) == 0
        stockout_micros = col(f"{state}_micros")
        trips = greatest(trips, lit(0)).cast("double")
        hourly_aggs += [
            F.sum(when(is_stockout, duration_micros).otherwise(0)).alias(
                f"{state}_micros"
            ),
            F.sum(when(~is_stockout, duration_micros)).alias(f"{state}_open"),
            F.sum(when(~is_stockout, trips)).alias(f"{state}_trips"),
        ]
        overall_rate, hour_of_day_rate = (
            F.sum(f"{state}_trips").over(window) / F.sum(f"{state}_open").over(window)
            for window in windows
        )
        rate_cols[f"{state}_rate"] = when(stockout_micros == 0, 0.0).otherwise(
            coalesce(hour_of_day_rate, overall_rate)
        )
        daily_aggs += [
            (F.sum(stockout_micros) / SECOND).alias(f"{state}_seconds"),
            F.sum(stockout_micros * col(f"{state}_rate")).alias(lost_trips_col),
        ]
    day = local_day("api_request_at")
    hour = local_hour("api_request_at")
    return (
        intervals.groupBy("station_id", day.alias("local_day"), hour.alias("hour"))
        .agg(*hourly_aggs)
        .withColumns(rate_cols)
        .groupBy("station_id", "local_day")
        .agg(*daily_aggs)
    )


def unmet_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rentals lost while a station was empty and returns lost while it was full."""
    return estimate_lost_trips(load_bike_readings(spark, data_dir))


def station_daily_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate bikes taken and returned per station and day from the snapshots."""
    return aggregate_daily_flows(load_bike_readings(spark, data_dir))


def rebalancing_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return likely truck rebalancing events with the time of the station's next stockout."""
    return detect_truck_visits(load_bike_readings(spark, data_dir))
