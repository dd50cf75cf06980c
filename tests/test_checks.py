"""Tests for table scan counts and edge cases in data quality checks. All rows are synthetic."""

from dockwind.models.dimensions import DIM_BIKE
from dockwind.models.facts import FACT_BIKE
from dockwind.models.marts import build_models
from dockwind.quality.checks import (
    NotNull,
    Relationship,
    Unique,
    find_failing_keys,
    run_checks,
)
from dockwind.quality.suites import model_checks
from dockwind.workspace import written
from tests.builders import (
    entry,
    create_df,
    to_local_iso,
    build_snapshot_row,
    utc,
    write_tables,
)
from tests.compare import count_input_rows, collect_sorted_tuples, collect_sorted_values

SUITE = {
    "child": [NotNull("id"), Unique("id"), Relationship("parent_id", "parent", "id")],
    "parent": [NotNull("id"), Unique("id")],
}


def test_each_table_is_scanned_once_for_all_checks(spark, recorded_tasks):
    child_rows = [(1, "a"), (1, "b"), (None, "b"), (None, None), (2, "")]
    parent_rows = [("a",), ("a",), ("unused",), (None,), (None,)]
    tables = {
        "child": written(create_df(spark, "id bigint, parent_id string", child_rows)),
        "parent": written(create_df(spark, "id string", parent_rows)),
    }
    with recorded_tasks() as tasks:
        results = collect_sorted_tuples(run_checks(tables, SUITE))
    assert results == [
        ("child", "id", "not_null", 5, 2, False),
        ("child", "id", "unique", 5, 1, False),
        ("child", "parent_id", "relationships", 5, 3, False),
        ("parent", "id", "not_null", 5, 2, False),
        ("parent", "id", "unique", 5, 1, False),
    ]
    assert collect_sorted_tuples(
        find_failing_keys(tables, SUITE), "value", "row_count", "failures"
    ) == [
        ("", 1, 1),
        ("1", 2, 1),
        ("a", 2, 1),
        ("b", 2, 2),
    ]
    assert count_input_rows(tasks) == len(child_rows) + len(parent_rows)


def test_array_elements_and_weighted_keys_are_checked_per_group(spark):
    rows = [(1, 7, 3, [{"x": None}, {"x": 1}]), (1, 7, 2, None), (None, 8, 4, [])]
    tables = {
        "child": create_df(
            spark, "day int, id int, held bigint, items array<struct<x int>>", rows
        ),
        "parent": create_df(spark, "day int, id bigint", [(None, 8), (2, 7)]),
    }
    checks = [
        NotNull("x", each="items"),
        Relationship("id", "parent", "id", checked_sql="held"),
    ]
    results = run_checks(tables, {"child": checks}, "day")
    assert collect_sorted_tuples(
        results, "day", "test_name", "checked", "failures"
    ) == [
        (None, "not_null", 0, 0),
        (None, "relationships", 4, 0),
        (1, "not_null", 2, 1),
        (1, "relationships", 5, 5),
    ]


def test_empty_models_pass_all_checks(spark, tmp_path):
    results = model_checks(spark, write_tables(tmp_path))
    assert (
        collect_sorted_tuples(results, "checked", "failures", "passed")
        == [(0, 0, True)] * 22
    )


def test_dimension_build_skips_files_from_earlier_days(spark, tmp_path, recorded_tasks):
    previous_day_ts = utc("18 15:59:59")
    latest_day_ts = utc("18 16:00")
    snapshots = [
        build_snapshot_row(
            1,
            previous_day_ts,
            to_local_iso(previous_day_ts),
            [entry(n) for n in range(50)],
        ),
        build_snapshot_row(
            2, latest_day_ts, to_local_iso(latest_day_ts), [entry(sbi="unreadable")]
        ),
    ]
    data_dir = write_tables(tmp_path / "data", bike_snapshots=snapshots)
    with recorded_tasks() as tasks:
        store = build_models(
            spark, data_dir, str(tmp_path / "store"), without=[FACT_BIKE]
        )
    assert collect_sorted_values(store.read(DIM_BIKE), "station_id") == []
    assert count_input_rows(tasks) == len(snapshots)
