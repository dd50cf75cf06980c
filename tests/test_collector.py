"""Tests for collector file read and parse counts. All payloads, valid or not, are synthetic."""

from datetime import date
from pathlib import Path

import pytest
from pyarrow import fs

from dockwind.errors import MalformedFileError
from dockwind.models.feeds import WEATHER
from dockwind.plans import collector
from dockwind.plans.collector import MALFORMED_FILES, load_collector_day
from dockwind.plans.loading import raw_table
from dockwind.sources.schemas import WEATHER_STATIONS_PATH
from dockwind.sources.task_files import BATCH_BYTES, read_in_batches
from dockwind.workspace import checkpointed
from tests.builders import station, build_weather_body
from tests.compare import collect_sorted_tuples, collect_sorted_values

DAY = date(2026, 5, 18)


def write_weather_files(root: Path, **bodies: str) -> Path:
    """Write the bodies as raw weather files for one feed and return its cleaned output directory."""
    (raw_dir := root / f"1/weather_raw/{DAY:%Y/%m/%d}").mkdir(parents=True)
    for name, body in bodies.items():
        (raw_dir / f"{name}.json").write_text(body, encoding="utf-8")
    return root / f"1/weather_cleaned/{DAY:%Y/%m/%d}"


def test_weather_files_are_validated_and_cleaned_in_one_pass(
    tmp_path, store, monkeypatch, capsys
):
    cleaned_dir = write_weather_files(
        tmp_path / "feeds", a=build_weather_body(None, station())
    )
    checkpoint_calls = []

    def checkpoint_spy(df):
        df.explain("formatted")
        checkpointed_df = checkpointed(df)
        extraction_count = capsys.readouterr().out.count(f"$.{WEATHER_STATIONS_PATH}")
        checkpoint_calls.append((extraction_count, (cleaned_dir / "a.json").exists()))
        return checkpointed_df

    monkeypatch.setattr(collector, "checkpointed", checkpoint_spy)
    load_collector_day(str(tmp_path / "feeds"), store, DAY)
    assert checkpoint_calls == [(1, True)]


def test_reports_outcomes_for_edge_case_weather_files(tmp_path, store):
    truncated_body = build_weather_body(None, station())[:-1]
    cleaned_dir = write_weather_files(
        tmp_path / "feeds",
        cut_off=truncated_body,
        empty="",
        no_list='{"cwaopendata": {"dataset": {"Station": {}}}}',
        no_objects=build_weather_body(None, None, 7),
        repeats=build_weather_body(None, station(None), None, station(), station()),
    )
    report = load_collector_day(str(tmp_path / "feeds"), store, DAY)
    file_name_sql = "substring_index(file_path, '/', -1)"
    assert collect_sorted_tuples(
        report, file_name_sql, "outcome", "cleaned_path IS NOT NULL", "raw_rows"
    ) == [
        ("cut_off.json", "malformed", False, 0),
        ("empty.json", "malformed", False, 0),
        ("no_list.json", "no_stations", False, 0),
        ("no_objects.json", "loaded", True, 0),
        ("repeats.json", "loaded", True, 3),
    ]
    assert sorted(file.name for file in cleaned_dir.iterdir()) == [
        "no_objects.json",
        "repeats.json",
    ]
    assert (cleaned_dir / "no_objects.json").read_text() == "null\n7\n"
    stations = collect_sorted_tuples(
        store.read(raw_table(WEATHER)), "line_no", "stationid"
    )
    assert stations == [(1, None), (3, "W1"), (4, "W1")]
    assert collect_sorted_values(store.read(MALFORMED_FILES), "body") == [
        "",
        truncated_body,
    ]


def test_strict_load_writes_no_cleaned_files_if_any_file_is_malformed(tmp_path, store):
    valid_body = build_weather_body(None, station())
    cleaned_dir = write_weather_files(tmp_path / "broken", a=valid_body, b="{")
    with pytest.raises(MalformedFileError, match="b.json"):
        load_collector_day(str(tmp_path / "broken"), store, DAY, strict=True)
    assert not cleaned_dir.exists()
    write_weather_files(tmp_path / "sound", a=valid_body)
    report = load_collector_day(str(tmp_path / "sound"), store, DAY, strict=True)
    assert collect_sorted_tuples(report, "outcome", "raw_rows") == [("loaded", 1)]


def test_day_without_files_returns_empty_report(tmp_path, store):
    assert load_collector_day(str(tmp_path / "feeds"), store, DAY).isEmpty()


def test_files_are_batched_until_size_threshold_is_reached(tmp_path):
    contents = [b"a", b"", b"b" * BATCH_BYTES, b"c" * BATCH_BYTES, b"", b"d"]
    paths = [tmp_path / str(i) for i in range(len(contents))]
    for path, content in zip(paths, contents):
        path.write_bytes(content)
    batches = read_in_batches(fs.LocalFileSystem(), map(str, paths))
    assert [batch.to_pylist() for batch in batches] == [
        contents[:3],
        contents[3:4],
        contents[4:],
    ]
