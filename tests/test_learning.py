"""Tests for the ML models: output rows, accuracy on held-out days and data leakage."""

import math
from collections import Counter
from datetime import timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, unix_seconds, when

from dockwind.functions.clock import local_day
from dockwind.learning.anomalies import find_anomalies, sensor_anomaly_scores
from dockwind.learning.demand import fit_city_regressions
from dockwind.learning.humidity import humidity_imputation, impute_humidity
from dockwind.learning.linear import TEST_ERROR, LinearModel
from dockwind.learning.next_hour import (
    CHANGE_FEATURES,
    availability_forecast,
    forecast_bikes,
    predict_stockouts,
    stockout_risk,
)
from dockwind.learning.station_types import (
    CENTRES,
    cluster_stations,
    station_usage_clusters,
)
from dockwind.models.readings import (
    load_bike_readings,
    is_usable,
    load_weather_readings,
)
from dockwind.workspace import written
from tests.builders import (
    entry,
    create_df,
    to_local_iso,
    build_record_row,
    build_snapshot_row,
    station,
    utc,
    write_tables,
)
from tests.compare import (
    assert_same_rows,
    run_reference_query,
    collect_dicts,
    collect_sorted_tuples,
    collect_sorted_values,
)


@pytest.fixture(scope="module")
def usable(spark, medium_dir):
    return written(load_bike_readings(spark, medium_dir).filter(is_usable()))


@pytest.fixture(scope="module")
def observed(spark, medium_dir):
    return written(load_weather_readings(spark, medium_dir, "weather_description"))


def column(rows: list[dict], column_name: str) -> np.ndarray:
    return np.array([row[column_name] for row in rows], dtype=float)


def set_zero_where(df, column_name: str, condition):
    return df.withColumn(column_name, when(condition, 0).otherwise(col(column_name)))


def get_last_day(df, timestamp_col: str):
    return lit(df.agg(F.max(local_day(timestamp_col))).first()[0])


def test_forecast_outperforms_persistence_baseline(usable, medium_dir, store):
    rows = collect_dicts(forecast_bikes(usable, store))
    expected = run_reference_query("hourly_examples", medium_dir)
    assert_same_rows(rows, expected, ["predicted_bikes", "ran_empty"])
    actual = column(rows, "actual_bikes")
    model_rmse, baseline_rmse = (
        math.sqrt(np.mean((column(rows, column_name) - actual) ** 2))
        for column_name in ("predicted_bikes", "current_bikes")
    )
    assert model_rmse < 0.95 * baseline_rmse
    metrics = store.read(TEST_ERROR).first()
    assert (metrics.model_error, metrics.baseline_error) == pytest.approx(
        (model_rmse, baseline_rmse)
    )
    assert set(LinearModel.load(store).weights) == set(CHANGE_FEATURES)


def test_stockout_risk_outperforms_best_constant_baseline(usable, medium_dir, store):
    rows = collect_dicts(predict_stockouts(usable, store))
    expected = [
        row
        for row in run_reference_query("hourly_examples", medium_dir)
        if row["current_bikes"] > 0
    ]
    assert_same_rows(rows, expected, ["risk", "total_docks", "actual_bikes"])
    labels = column(rows, "ran_empty")
    assert np.mean((column(rows, "risk") - labels) ** 2) <= 0.8 * labels.var()


@pytest.mark.parametrize("predict", [forecast_bikes, predict_stockouts])
def test_predictions_do_not_depend_on_future_data(usable, store, predict):
    predictions_df = predict(usable, store)
    first_hour = predictions_df.agg(unix_seconds(F.min("hour_start"))).first()[0]
    is_future = unix_seconds("api_request_at") >= first_hour + 3600
    zeroed_df = set_zero_where(usable, "available_bikes", is_future)
    before, after = (
        collect_dicts(result_df.filter(unix_seconds("hour_start") == first_hour))
        for result_df in (predictions_df, predict(zeroed_df, store))
    )
    assert_same_rows(before, after, ["actual_bikes", "ran_empty"])


def test_humidity_imputation_outperforms_mean_without_test_leakage(
    observed, medium_dir, store
):
    rows = collect_dicts(impute_humidity(observed, store))
    expected = run_reference_query("humidity_examples", medium_dir)
    assert_same_rows(rows, expected, ["predicted_humidity", "earlier_mean"])
    actual = column(rows, "actual_humidity")
    model_mae = np.nanmean(abs(column(rows, "predicted_humidity") - actual))
    assert model_mae <= 0.5 * np.nanmean(abs(expected[0]["earlier_mean"] - actual))

    is_test = local_day("observation_timestamp") == get_last_day(
        observed, "observation_timestamp"
    )
    zeroed_df = set_zero_where(observed, "relative_humidity", is_test)
    assert_same_rows(
        collect_dicts(impute_humidity(zeroed_df, store)), rows, ["actual_humidity"]
    )


def test_predictions_stay_in_range_on_edge_cases(spark, awkward_dir):
    rows = collect_dicts(availability_forecast(spark, awkward_dir))
    expected = run_reference_query("hourly_examples", awkward_dir)
    assert_same_rows(rows, expected, ["predicted_bikes", "ran_empty"])
    assert all(0 <= row["predicted_bikes"] <= row["total_docks"] for row in rows)
    assert all(
        0 <= risk <= 1
        for risk in collect_sorted_values(stockout_risk(spark, awkward_dir), "risk")
    )
    humidities = collect_sorted_values(
        humidity_imputation(spark, awkward_dir), "predicted_humidity"
    )
    assert len(humidities) == len(run_reference_query("humidity_examples", awkward_dir))
    assert all(0 <= humidity <= 100 for humidity in humidities)
    scores = collect_sorted_values(
        sensor_anomaly_scores(spark, awkward_dir), "anomaly_score"
    )
    assert len(scores) == len(run_reference_query("weather_daily_summary", awkward_dir))
    assert all(map(math.isfinite, scores))


def test_models_fall_back_to_neutral_defaults_without_training_data(spark, tmp_path):
    timestamps = [utc("18 01:00"), utc("18 02:00")]
    data_dir = write_tables(
        tmp_path,
        bike_snapshots=[
            build_snapshot_row(n, ts, to_local_iso(ts), [entry()])
            for n, ts in enumerate(timestamps)
        ],
        weather_records=[build_record_row(1, timestamps[0], station())],
    )
    assert collect_sorted_values(
        availability_forecast(spark, data_dir), "predicted_bikes"
    ) == [5]
    assert collect_sorted_values(stockout_risk(spark, data_dir), "risk") == [0.5]
    assert collect_sorted_values(
        humidity_imputation(spark, data_dir), "predicted_humidity"
    ) == [50]
    assert collect_sorted_values(
        sensor_anomaly_scores(spark, data_dir), "anomaly_score"
    ) == [0]


@pytest.mark.parametrize("tables", ["awkward_dir", "medium_dir"])
def test_stations_are_assigned_to_nearest_centroid(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    rows = sorted(
        collect_dicts(station_usage_clusters(spark, data_dir)),
        key=lambda r: r["station_id"],
    )
    expected = sorted(
        run_reference_query("occupancy_profiles", data_dir),
        key=lambda r: r["station_id"],
    )
    assert_same_rows(rows, expected, ["cluster_no", "centre_distance", "profile"])

    clusters = column(rows, "cluster_no")
    profiles = column(expected, "profile")
    assert list(dict.fromkeys(clusters)) == [0, 1, 2, 3]
    centroids = np.array(
        [profiles[clusters == cluster_no].mean(axis=0) for cluster_no in range(4)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert list(distances.argmin(axis=1)) == list(clusters)
    assert distances.min(axis=1) == pytest.approx(column(rows, "centre_distance"))


@pytest.mark.parametrize(
    ("bikes", "clusters"), [([3, 3], [0, 0]), ([9, 1, 9, 5], [0, 1, 0, 2])]
)
def test_cluster_count_does_not_exceed_distinct_profiles(spark, store, bikes, clusters):
    readings_df = create_df(
        spark,
        "station_id bigint, api_request_at timestamp, available_bikes bigint",
        [
            (station_id, utc("18 01:00"), count)
            for station_id, count in enumerate(bikes)
        ],
    ).selectExpr("*", "10 AS total_docks", "0 AS empty_docks", "'1' AS is_active")
    assignments_df = cluster_stations(readings_df, store)
    assert collect_sorted_tuples(assignments_df, "station_id", "cluster_no") == list(
        enumerate(clusters)
    )
    assert store.read(CENTRES).count() == len(set(clusters))


def test_city_regressions_match_least_squares_or_are_null(spark):
    rng = Random(7)
    samples = [
        (rng.randrange(9), rng.random() < 0.3, rng.uniform(20, 30)) for _ in range(40)
    ]
    samples_by_city = {
        None: samples,
        "few": samples[:29],
        "never wet": [
            (demand, False, temperature) for demand, _, temperature in samples
        ],
        "tied": [(demand, wet, 20.0 + wet) for demand, wet, _ in samples],
    }
    rows = [
        (city, *sample)
        for city, city_samples in samples_by_city.items()
        for sample in city_samples
    ]
    schema = "city string, demand bigint, wet boolean, temperature double"
    fits_df = fit_city_regressions(create_df(spark, schema, rows))
    coefficients, *undetermined_fits = (
        row[2:] for row in collect_sorted_tuples(fits_df)
    )
    design_matrix = np.array(
        [(1, wet, temperature) for _, wet, temperature in samples], dtype=float
    )
    assert coefficients == pytest.approx(
        tuple(np.linalg.lstsq(design_matrix, [sample[0] for sample in samples])[0])
    )
    assert undetermined_fits == [(None, None, None)] * 3


def test_in_range_faults_get_highest_anomaly_scores(spark, tmp_path, store):
    rng = Random(8)
    records = []
    for station_no in range(60):
        offset = rng.uniform(-3, 3)
        for step in range(36):
            temperature_delta = (
                (2.5 if station_no == 0 else offset) + step / 18 + rng.gauss(0, 0.2)
            )
            # Synthetic faults: station 0 is too humid for its temperature; 1 has a stuck barometer.
            humidity = (
                70
                - 3 * temperature_delta
                + (15 if station_no == 0 else 0)
                + rng.gauss(0, 1)
            )
            pressure = 1000 + (0 if station_no == 1 else rng.gauss(0, 1))
            observed_at = utc("18 00:00") + timedelta(minutes=10 * step)
            fields = {
                "AirTemperature": f"{24 + temperature_delta:.1f}",
                "RelativeHumidity": f"{humidity:.1f}",
                "AirPressure": f"{pressure:.1f}",
            }
            records.append(
                build_record_row(
                    len(records),
                    observed_at,
                    station(f"W{station_no}", to_local_iso(observed_at), **fields),
                )
            )

    readings_df = load_weather_readings(
        spark, write_tables(tmp_path / "tables", weather_records=records)
    )
    first, second, *_ = collect_dicts(
        find_anomalies(readings_df, store).orderBy(desc("anomaly_score"))
    )
    assert (first["station_id"], first["main_signal"]) == ("W1", "pressure_standstill")
    assert first["is_anomaly"]
    assert second["station_id"] == "W0"
    assert second["main_signal"] in ("humidity_offset", "temperature_offset")


def test_detects_bias_drift_and_stuck_sensors_with_few_false_positives(
    spark, tmp_path, store
):
    rng, records = Random(9), []
    for station_no, step in (
        (station_no, step) for station_no in range(100) for step in range(36)
    ):
        # Synthetic faults: station 0 and remote station 1 are biased, 2 drifts, and 3 is stuck.
        fault_offset = {0: 3, 1: -3, 2: (step - 18) / 9}.get(station_no, 0)
        temperature = (
            25 if station_no == 3 else 24 + step / 18 + fault_offset + rng.gauss(0, 0.3)
        )
        position = ("26.5" if station_no == 1 else f"{24 + station_no / 1000}", "120.6")
        observed_at = utc("18 00:00") + timedelta(minutes=10 * step)
        fields = {"position": position, "AirTemperature": f"{temperature:f}"}
        records.append(
            build_record_row(
                len(records),
                observed_at,
                station(f"W{station_no}", to_local_iso(observed_at), **fields),
            )
        )

    readings_df = load_weather_readings(
        spark, write_tables(tmp_path / "tables", weather_records=records)
    )
    flagged_stations = set(
        collect_sorted_values(
            find_anomalies(readings_df, store).filter("is_anomaly"), "station_id"
        )
    )
    assert (
        flagged_stations >= {"W0", "W1", "W2", "W3"} and len(flagged_stations) <= 4 + 2
    )


def test_days_flagged_by_rule_based_checks_rank_high(observed, medium_dir, store):
    def get_station_day_key(row: dict, timestamp_col: str) -> tuple:
        return row["station_id"], (row[timestamp_col] + timedelta(hours=8)).date()

    scores = {
        (row["station_id"], row["local_day"]): row["anomaly_score"]
        for row in collect_dicts(find_anomalies(observed, store))
    }
    faults = run_reference_query("temperature_faults", medium_dir)
    stuck_days = {
        get_station_day_key(row, "started_at")
        for row in faults
        if row["fault_type"] == "flatline"
    }
    hourly_checks = run_reference_query("weather_neighbour_check", medium_dir)
    suspect_hour_counts = Counter(
        get_station_day_key(row, "hour_start")
        for row in hourly_checks
        if row["suspect"]
    )
    biased_days = {key for key, count in suspect_hour_counts.items() if count > 12}
    for faulty_days in (stuck_days, biased_days):
        comparisons = [
            scores[key] >= other_score
            for key in faulty_days
            for other_score in scores.values()
        ]
        assert faulty_days and np.mean(comparisons) > 0.7
