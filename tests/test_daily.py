"""End-to-end CLI tests for the daily job, using two days of synthetic files."""

from datetime import date
from pathlib import Path

import pytest

from dockwind.cli import main
from dockwind.models.dimensions import DIM_BIKE
from dockwind.models.facts import FACT_BIKE, FACT_WEATHER
from dockwind.plans import daily
from dockwind.plans.loading import rejected_table
from dockwind.plans.publishing import describe_models
from dockwind.quality.checks import run_checks
from dockwind.quality.suites import MODEL_SUITE, SOURCE_SUITE
from dockwind.sources.landing_zone import LandingZone
from dockwind.store import Store
from tests.builders import (
    bike_body,
    entry,
    build_landed_file_row,
    station,
    table,
    utc,
    build_weather_body,
)
from tests.compare import collect_sorted_tuples, collect_sorted_values

# The second day has no weather file and contains one intentionally corrupted count.
RAW_RESPONSES = {
    "bike_raw/2026/05/18/a.json": bike_body("2026-05-18T09:00:00+08:00", entry(1)),
    "weather_raw/2026/05/18/a.json": build_weather_body(
        "2026-05-18T05:00:00+08:00", station()
    ),
    "bike_raw/2026/05/19/a.json": bike_body(
        "2026-05-19T01:00:00+08:00", entry(2), entry(9, "n/a")
    ),
    "bike_raw/2026/05/19/late.json": bike_body("2026-05-18T08:30:00+08:00", entry(3)),
}


@pytest.fixture(scope="module")
def landing(spark, tmp_path_factory) -> str:
    collector_dir = tmp_path_factory.mktemp("collector")
    landing_dir = str(tmp_path_factory.mktemp("landing"))
    for path, body in RAW_RESPONSES.items():
        (collector_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (collector_dir / path).write_text(body, encoding="utf-8")
    main(
        ["import-files", str(collector_dir), landing_dir, "--day", "2026-05-18"], spark
    )
    main(["import-files", str(collector_dir), landing_dir], spark)
    return landing_dir


@pytest.fixture
def run(spark, landing, tmp_path):
    def run_daily(run_date: str, *options: str) -> Store:
        main(["daily", landing, str(tmp_path), "--run-date", run_date, *options], spark)
        return Store(spark, str(tmp_path))

    return run_daily


def test_daily_run_is_atomic_and_idempotent(spark, run, monkeypatch):
    initial_store = run("2026-05-19", "--strict")

    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(daily, "run_checks", interrupt)
        run("2026-05-20")
    assert collect_sorted_values(
        Store(spark, initial_store.root).read(DIM_BIKE), "station_id"
    ) == [1]

    for store in (run("2026-05-25", "--catch-up"), run("2026-05-20")):
        assert collect_sorted_values(store.read(FACT_BIKE), "station_id_key") == [1, 2]
        assert collect_sorted_values(store.read(DIM_BIKE), "station_id") == [2, 3]
        assert collect_sorted_values(
            store.read(rejected_table("bike")), "element.sno"
        ) == ["9"]
        assert store.read(FACT_WEATHER).count() == 1
        assert store.read(daily.CHECK_RESULTS).count() == 2 * 34

    suite = SOURCE_SUITE | MODEL_SUITE
    latest_results = store.read(daily.CHECK_RESULTS, [date(2026, 5, 19)]).drop(
        "load_day"
    )
    assert collect_sorted_tuples(latest_results) == collect_sorted_tuples(
        run_checks(store.tables(suite), suite)
    )
    failed_checks = store.read(daily.CHECK_RESULTS).filter("NOT passed")
    assert collect_sorted_tuples(failed_checks, "load_day", "test_name") == [
        (date(2026, 5, 19), "relationships")
    ]


def test_incremental_run_skips_fact_partitions_before_the_latest(spark, tmp_path):
    landing = str(tmp_path / "landing")
    warehouse = str(tmp_path / "warehouse")
    bodies = {
        18: build_weather_body(
            None, *(station(at=f"2026-05-{day}T01:00:00Z") for day in (17, 18))
        ),
        19: build_weather_body(None, station(at="2026-05-19T01:00:00Z")),
    }
    files = [
        build_landed_file_row(day, "weather", utc(f"{day} 02:00"), bodies[day])
        for day in bodies
    ]
    LandingZone(spark, landing, "weather").deposit(table(spark, "landed_files", files))
    daily.run_day(spark, landing, warehouse, date(2026, 5, 19))
    [oldest_partition_file] = Path(warehouse, FACT_WEATHER.name).glob(
        "*/utc_day=2026-05-17/*.parquet"
    )
    oldest_partition_file.write_text("corrupted on purpose")
    summary = daily.run_day(spark, landing, warehouse, date(2026, 5, 20)).read(
        daily.RUN_SUMMARY
    )
    assert collect_sorted_values(
        summary.filter("table_name = 'fact_weather'"), "row_count"
    ) == [2, 3]


def test_published_models_expose_current_rows_and_column_descriptions(spark, run):
    for run_date, stations in (("2026-05-19", [1]), ("2026-05-20", [2, 3])):
        run(run_date, "--database", "published")
        reader_session = spark.newSession()
        assert (
            collect_sorted_values(
                reader_session.table("published.dim_bike_stations"), "station_id"
            )
            == stations
        )
    documented_columns = describe_models(reader_session, "published").filter(
        "description != ''"
    )
    assert documented_columns.count() == 83
    key_columns = documented_columns.filter("column_name = 'surrogate_key'")
    assert collect_sorted_tuples(key_columns, "data_type", "row_count") == [
        ("bigint", 2),
        ("string", 1),
    ]


def test_full_refresh_loads_late_arriving_rows(spark, run, tmp_path):
    run("2026-05-20")
    store = run("2026-05-20", "--full-refresh")
    join_sql = "SELECT * FROM fact_bike_status JOIN dim_bike_stations ON station_id_key = station_id"
    main(["sql", store.root, join_sql, "--output", str(tmp_path / "result")], spark)
    assert collect_sorted_values(
        spark.read.parquet(str(tmp_path / "result")), "station_id"
    ) == [1, 2, 3]


def test_run_fails_on_missing_files(run):
    with pytest.raises(
        SystemExit, match="no bike or weather files have landed for 2026-05-17"
    ):
        run("2026-05-18")
    with pytest.raises(SystemExit, match="no weather files"):
        run("2026-05-20", "--strict")


def test_strict_run_fails_on_unparseable_value(spark, run, tmp_path):
    with pytest.raises(SystemExit, match="n/a"):
        run("2026-05-20", "--strict", "--full-refresh")
    assert FACT_BIKE not in Store(spark, str(tmp_path))


def test_cli_runs_query_by_name(spark, small_dir, capsys):
    main(["query", "source_checks", small_dir], spark)
    assert "RelativeHumidity" in capsys.readouterr().out
