"""Boundary tests for reports, using synthetic rows and hand-calculated expected results."""

from datetime import date

from dockwind.analytics.availability import (
    find_stockouts,
    resample,
    aggregate_station_hours,
)
from dockwind.analytics.flows import detect_truck_visits
from dockwind.analytics.weather import compute_hourly_rainfall, compute_wind_roses
from dockwind.quality.sensors import (
    count_inconsistent_readings,
    detect_thermometer_faults,
)
from tests.builders import create_df, utc
from tests.compare import collect_sorted_tuples


def build_bike_readings(spark, bikes_by_time: dict[str, int | None]):
    """Build readings for a 20-dock station from bike counts keyed by UTC time of day."""
    rows = [(utc(f"18 {time}"), count) for time, count in bikes_by_time.items()]
    return create_df(
        spark, "api_request_at timestamp, available_bikes bigint", rows
    ).selectExpr(
        "*",
        "1L AS station_id",
        "20L AS total_docks",
        "20 - available_bikes AS empty_docks",
        "0L AS electric_bikes",
        "abs(available_bikes) AS normal_bikes",
        "'1' AS is_active",
    )


def build_weather_readings(
    spark, measure_col: str, values_by_time: dict[str, float | None]
):
    """Build readings for one weather station from values keyed by UTC time of day."""
    rows = [("W1", utc(f"18 {time}"), value) for time, value in values_by_time.items()]
    schema = f"station_id string, observation_timestamp timestamp, {measure_col} double"
    return create_df(spark, schema, rows)


def test_hourly_aggregation_includes_hour_start_and_ignores_invalid_counts(spark):
    readings_df = build_bike_readings(
        spark, {"01:00": 20, "01:30": 0, "01:40": None, "01:59:59": 21, "02:00": 5}
    )
    count_cols = (
        "reading_count",
        "min_bikes",
        "max_bikes",
        "mean_bikes",
        "closing_bikes",
    )
    mean_cols = "mean_occupancy", "empty_share", "full_share", "mean_electric_bikes"
    assert collect_sorted_tuples(
        aggregate_station_hours(readings_df), "hour_start", *count_cols, *mean_cols
    ) == [
        (utc("18 01:00"), 2, 0, 20, 10.0, 0, 0.5, 0.5, 0.5, 0.0),
        (utc("18 02:00"), 1, 5, 5, 5.0, 5, 0.25, 0.0, 0.0, 0.0),
    ]


def test_stockout_splits_when_gap_exceeds_thirty_minutes(spark):
    readings_df = build_bike_readings(
        spark, {"01:00": 0, "01:30": 0, "02:00:01": 0, "02:10": 20, "02:40": 3}
    )
    assert [row[1:] for row in collect_sorted_tuples(find_stockouts(readings_df))] == [
        (utc("18 01:00"), utc("18 01:30"), "empty", 2, None),
        (utc("18 02:00:01"), utc("18 02:00:01"), "empty", 1, utc("18 02:10")),
        (utc("18 02:10"), utc("18 02:10"), "full", 1, utc("18 02:40")),
    ]


def test_resample_forward_fills_for_less_than_one_hour(spark):
    grid_rows = collect_sorted_tuples(
        resample(build_bike_readings(spark, {"01:00": None})), "grid_at", "carried"
    )
    assert grid_rows == [(utc(f"18 01:{step}0"), step > 0) for step in range(6)]


def test_truck_visit_uses_eight_bike_threshold_and_six_hour_lookahead(spark):
    readings_df = build_bike_readings(
        spark, {"00:40": 3, "00:50": 10, "01:00": 2, "01:30": 10, "07:30": 0}
    )
    assert collect_sorted_tuples(
        detect_truck_visits(readings_df), "event_at", "move_type", "next_stockout_at"
    ) == [
        (utc("18 01:00"), "removal", None),
        (utc("18 01:30"), "delivery", utc("18 07:30")),
    ]


def test_inconsistencies_are_grouped_by_local_day_and_null_counts_only_as_incomplete(
    spark,
):
    assert collect_sorted_tuples(
        count_inconsistent_readings(
            build_bike_readings(spark, {"15:00": None, "15:59:59": -1, "16:00": 4})
        )
    ) == [
        (1, date(2026, 5, 18), 2, 1, 1, 0, 0, 1),
        (1, date(2026, 5, 19), 1, 0, 0, 0, 0, 0),
    ]


def test_cumulative_rainfall_ignores_decreases_and_resets_at_local_midnight(spark):
    totals = {"12:10": 2.0, "13:10": 1.0, "14:10": -1.0, "15:59:59": 5.0, "16:00": 0.5}
    assert [
        row[1:]
        for row in collect_sorted_tuples(
            compute_hourly_rainfall(
                build_weather_readings(spark, "precipitation", totals)
            )
        )
    ] == [
        (utc("18 12:00"), 2.0, 2.0, 2.0, 2.0),
        (utc("18 13:00"), 2.0, 0.0, 2.0, 2.0),
        (utc("18 15:00"), 5.0, 3.0, 3.0, 5.0),
        (utc("18 16:00"), 0.5, 0.5, 3.5, 5.5),
    ]


def test_spike_must_exceed_five_degrees_and_flatline_must_last_three_hours(spark):
    flatline = {f"0{step // 2}:{step % 2 * 3}0": 20.1 for step in range(7)}
    jumps = {"03:10": 25.1, "03:20": 20.1, "03:30": 25.2, "03:40": None, "04:00": 20.1}
    faults_df = detect_thermometer_faults(
        build_weather_readings(spark, "air_temperature", flatline | jumps)
    )
    assert [row[1:] for row in collect_sorted_tuples(faults_df)] == [
        ("flatline", utc("18 00:00"), utc("18 03:00"), 7, 20.1),
        ("spike", utc("18 03:30"), utc("18 03:30"), 1, 25.2),
    ]


def test_wind_sectors_and_speed_classes_include_lower_bound(spark):
    winds = [
        (0.25, None),
        (0.5, 337.5),
        (3.0, 22.5),
        (8.0, 360.0),
        (9.0, 361.0),
        (-1.0, 0.0),
    ]
    schema = "county_name string, wind_speed double, wind_direction double"
    wind_roses_df = compute_wind_roses(
        create_df(spark, schema, [(None, *wind) for wind in winds])
    )
    assert collect_sorted_tuples(
        wind_roses_df, "sector", "speed_class", "mean_speed", "county_share"
    ) == [
        ("N", "light", 0.5, 0.25),
        ("N", "strong", 8.0, 0.25),
        ("NE", "moderate", 3.0, 0.25),
        ("calm", "calm", 0.25, 0.25),
    ]
