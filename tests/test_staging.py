"""Test staging, quarantine and data quality checks on handcrafted rows."""

from datetime import datetime

import pytest

from dockwind.errors import UnreadableValueError, VerificationError
from dockwind.models.feeds import BIKE, WEATHER
from dockwind.models.staging import build_staging_view, quarantine
from dockwind.quality.checks import (
    Between,
    NotNull,
    Relationship,
    Unique,
    find_failing_keys,
    enforce_checks,
    run_checks,
)
from dockwind.quality.suites import MODEL_SUITE, SOURCE_SUITE
from tests.builders import (
    entry,
    create_df,
    build_record_row,
    build_snapshot_row,
    station,
    table,
    utc,
    write_tables,
)
from tests.compare import collect_dicts, collect_sorted_tuples

LANDED_AT = utc("17 21:01")
REQUESTED_AT = "2026-05-18T05:00:00+08:00"


def build_snapshot_rows(*entry_lists) -> list[dict]:
    return [
        build_snapshot_row(snapshot_id, LANDED_AT, REQUESTED_AT, entries)
        for snapshot_id, entries in enumerate(entry_lists)
    ]


@pytest.fixture
def view(store, tmp_path):
    def build_view(feed, rows: list[dict], strict: bool = False):
        data_dir = write_tables(tmp_path / "tables", **{feed.table: rows})
        return build_staging_view(feed, data_dir, store, strict)

    return build_view


def test_bike_entry_is_staged_as_typed_row(spark, view):
    view(BIKE, build_snapshot_rows([entry("01001")], [], None))
    assert collect_dicts(spark.table("bike_staging")) == [
        {
            "station_id": 1001,
            "station_name": "Dock 01001",
            "district": "North",
            "latitude": 24.1,
            "longitude": 120.6,
            "api_request_at": utc("17 21:00"),
            "data_updated_at": datetime(2026, 5, 18, 4, 59, 55),
            "available_bikes": 5,
            "empty_docks": 9,
            "total_docks": 14,
            "address": "1 Quay Road",
            "is_active": "1",
            "electric_bikes": 1,
            "normal_bikes": 4,
        }
    ]


def test_null_entry_keeps_only_request_time(view):
    (row,) = collect_dicts(view(BIKE, build_snapshot_rows([None])))
    assert [name for name, value in row.items() if value is not None] == [
        "api_request_at"
    ]


def test_weather_staging_keeps_wgs84_and_converts_sentinels_to_null(view):
    (row,) = collect_dicts(
        view(WEATHER, [build_record_row(1, LANDED_AT, station(AirTemperature="-99.0"))])
    )
    assert len(row) == 31
    assert (row["coordinate_name"], row["latitude"], row["county_code"]) == (
        "WGS84",
        24.1,
        66000,
    )
    assert row["observation_timestamp"] == row["daily_low_temp_at"] == utc("17 21:00")
    null_columns = [name for name, value in row.items() if value is None]
    assert null_columns == ["town_code", "air_temperature", "weather_description"]


def test_quarantine_keeps_full_records_and_is_idempotent(spark, store):
    entries = [entry(1), entry(2, "2.5", mday="202605180459", snaen="Kept")]
    raw_df = table(spark, BIKE.table, build_snapshot_rows(entries))
    quarantine(BIKE, raw_df.union(raw_df), store)
    rejected_df = quarantine(BIKE, raw_df.union(raw_df), store)
    assert collect_sorted_tuples(
        rejected_df, "entry_no", "element.snaen", "reasons.field_name", "copies"
    ) == [(2, "Kept", ["mday", "sbi"], 2)]


def test_strict_staging_raises_on_unparseable_value(view):
    assert view(BIKE, build_snapshot_rows([entry()]), strict=True).count() == 1
    with pytest.raises(UnreadableValueError, match='"entry_no":2.*abc'):
        view(BIKE, build_snapshot_rows([entry(), entry(sbi="abc")]), strict=True)


def test_each_check_type_reports_failures_independently(spark):
    child_rows = [
        ("a", "0", 0.0),
        ("a", "100", 1e-9),
        ("b", "-99", 100.5),
        (None, "1e1", None),
    ]
    tables = {
        "child": create_df(
            spark, "id string, text string, number double", child_rows + child_rows[-2:]
        ),
        "parent": create_df(spark, "id string", [("a",), ("a",), (None,)]),
    }
    foreign_key_check = Relationship("id", "parent", "id")
    checks = [NotNull("id"), NotNull("text"), Unique("id"), foreign_key_check]
    checks += [Between("text", 0, 100), Between("number", 0, 100)]
    results_df = run_checks(tables, {"child": checks})
    assert collect_sorted_tuples(
        results_df, "column_name", "test_name", "checked", "failures", "passed"
    ) == [
        ("id", "not_null", 6, 2, False),
        ("id", "relationships", 6, 2, False),
        ("id", "unique", 6, 2, False),
        ("number", "between", 6, 2, False),
        ("text", "between", 6, 4, False),
        ("text", "not_null", 6, 0, True),
    ]
    failing_keys_df = find_failing_keys(tables, {"child": checks})
    assert collect_sorted_tuples(
        failing_keys_df, "test_name", "value", "row_count"
    ) == [
        ("relationships", "b", 2),
        ("unique", "a", 2),
        ("unique", "b", 2),
    ]
    with pytest.raises(VerificationError, match="unique on id"):
        enforce_checks(tables["parent"], [Unique("id")])


def test_suites_declare_expected_number_of_checks():
    assert [sum(map(len, suite.values())) for suite in (SOURCE_SUITE, MODEL_SUITE)] == [
        12,
        22,
    ]
