"""Tests for schema-inferred loads and collector directory loads. All bodies are synthetic."""

import json
from datetime import date

import pytest

from dockwind.errors import MalformedFileError, ShapeConflictError
from dockwind.models.feeds import WEATHER
from dockwind.plans.autodetect import (
    autodetect_raw_load,
    conflicts_table,
    load_with_detected_schema,
)
from dockwind.plans.collector import MALFORMED_FILES, load_collector
from dockwind.plans.daily import land_logs
from dockwind.plans.landing import POLL_OUTCOMES
from dockwind.plans.loading import bike_raw_load, raw_table
from dockwind.sources.landing_zone import LandingZone, filter_day_files
from tests.builders import (
    build_landed_file_row,
    build_poll_row,
    station,
    table,
    utc,
    build_weather_body,
    write_tables,
)
from tests.compare import collect_sorted_tuples, collect_sorted_values

AT = utc("18 01:00")


def test_unknown_fields_are_stored_with_the_narrowest_type(spark, tmp_path):
    bodies = [
        '{"n": "7", "N": 1.50, "a.b": "2026-05-18T08:00:00+08:00", "l": [{"on": true}, 5, {}]}',
        '{"n": 0, "n": -99, "N": 2, "a.b": "2026-05-18T00:00:00Z", "t": 1e3, "none": [null]}',
    ]
    files = [
        build_landed_file_row(n, "bike", AT, body)
        for n, body in enumerate([*bodies, "{"])
    ]
    files += [
        build_landed_file_row(
            5, "weather", AT, build_weather_body(None, {"New": [[1, 2]]}, None, {})
        )
    ]
    files += [build_landed_file_row(6, "bike", utc("19 01:00"), '{"n": "x"}')]
    field_stats_df = autodetect_raw_load(
        spark, write_tables(tmp_path, landed_files=files)
    )
    assert [row[2:] for row in collect_sorted_tuples(field_stats_df)] == [
        ("N", "double", 2, 2, 2, 1.5, 2.0),
        ("a.b", "timestamp", 2, 2, 1, None, None),
        ("l[].on", "boolean", 2, 1, 1, None, None),
        ("n", "bigint", 2, 2, 2, -99.0, 7.0),
        ("t", "string", 2, 1, 1, None, None),
        ("n", "string", 1, 1, 1, None, None),
        ("New[][]", "bigint", 2, 2, 2, 1.0, 2.0),
    ]


def test_shape_conflicts_are_recorded_or_raise_in_strict_mode(spark, store):
    rows = [
        build_landed_file_row(1, "bike", AT, '{"a": 1}'),
        build_landed_file_row(2, "bike", AT, '{"a": {"b": 1}}'),
    ]
    load_args = (
        filter_day_files(table(spark, "landed_files", rows)),
        "bike",
        date(2026, 5, 18),
        store,
    )
    load_with_detected_schema(*load_args)
    assert collect_sorted_tuples(
        store.read(conflicts_table("bike")), "file_id", "field_path"
    ) == [(1, "a")]
    with pytest.raises(ShapeConflictError):
        load_with_detected_schema(*load_args, strict=True)


def test_collector_load_writes_cleaned_files_to_mirrored_paths(spark, tmp_path, store):
    root = tmp_path / "feeds"
    bodies = {
        "1/bike_raw/2026/05/18/_a.json": "{}",
        "1/bike_raw/2026/05/18/empty.json": "",
        "1/bike_raw/2026/05/18/stray.txt": "{}",
        "1/bike_raw/2026/05/19/later.json": "{}",
        "2/weather_raw/2026/05/18/a b.json": build_weather_body(
            None, station("測"), None, station("測")
        ),
        "2/weather_raw/2026/05/18/none.json": build_weather_body(None),
    }
    for path, body in bodies.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_text(body, encoding="utf-8")
    with pytest.raises(MalformedFileError, match="empty.json"):
        load_collector(str(root), store, date(2026, 5, 19), strict=True)
    for _ in range(2):
        outcomes_df = load_collector(str(root), store, date(2026, 5, 19))
    assert collect_sorted_tuples(outcomes_df, "feed_id", "outcome", "raw_rows") == [
        (1, "loaded", 1),
        (1, "malformed", 0),
        (2, "loaded", 2),
        (2, "no_stations", 0),
    ]
    [cleaned_file] = (root / "2/weather_cleaned/2026/05/18").iterdir()
    records = list(map(json.loads, cleaned_file.read_bytes().splitlines()))
    assert (cleaned_file.name, records) == (
        "a b.json",
        [station("測"), None, station("測")],
    )
    assert collect_sorted_values(store.read(raw_table(WEATHER)), "stationid") == [
        "測",
        "測",
    ]
    assert collect_sorted_values(store.read(MALFORMED_FILES), "body") == [""]


def test_raw_load_handles_max_date(spark, tmp_path):
    file_row = build_landed_file_row(1, "bike", AT, "{}") | {
        "file_path": "bike_raw/9999/12/31/a.json"
    }
    loaded_df = bike_raw_load(spark, write_tables(tmp_path, landed_files=[file_row]))
    assert collect_sorted_values(loaded_df, "load_day") == [date.max]


def test_each_poll_is_processed_once_as_log_grows(spark, tmp_path):
    polls = [
        build_poll_row(9 - n, AT, build_weather_body(f"2026-05-18T05:0{n}:00Z"))
        for n in range(2)
    ]
    for logged_polls in (polls[:1], polls):
        land_logs(
            spark,
            write_tables(tmp_path / "logs", weather_polls=logged_polls),
            str(tmp_path),
        )
    outcomes_df = LandingZone(spark, str(tmp_path), "weather").read(POLL_OUTCOMES)
    assert collect_sorted_tuples(outcomes_df, "poll_id", "outcome") == [
        (8, "stored"),
        (9, "stored"),
    ]
