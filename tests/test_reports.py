"""Test reports on small synthetic datasets against hand-calculated results."""

from datetime import date

import pytest

from dockwind.analytics.walking import compute_hub_distances, find_walk_clusters
from dockwind.catalog import discover_queries
from dockwind.models.dimensions import (
    DIM_WEATHER,
    read_stations_in_county,
    weather_dimension,
)
from dockwind.models.facts import FACT_BIKE, bike_fact, weather_fact
from dockwind.models.feeds import BIKE, WEATHER
from dockwind.models.marts import MARTS, build_models
from dockwind.models.staging import stage_rows
from dockwind.quality.checks import run_checks
from dockwind.quality.suites import MODEL_SUITE
from tests.builders import (
    entry,
    to_local_iso,
    build_record_row,
    build_snapshot_row,
    station,
    table,
    utc,
    write_tables,
)
from tests.compare import collect_sorted_tuples, collect_sorted_values


def build_snapshot_rows(*snapshots: tuple) -> list[dict]:
    """Build one snapshot row per (time, *entries) tuple, requested and landed at that time."""
    return [
        build_snapshot_row(snapshot_id, utc(time), to_local_iso(utc(time)), entries)
        for snapshot_id, (time, *entries) in enumerate(snapshots)
    ]


@pytest.fixture
def report(spark, tmp_path):
    def run_report(name: str, *snapshots: tuple):
        return discover_queries()[name](
            spark,
            write_tables(tmp_path, bike_snapshots=build_snapshot_rows(*snapshots)),
        )

    return run_report


def test_area_report_groups_by_city_and_current_district(report):
    areas_df = report(
        "warehouse_area_report",
        ("18 01:00", entry(1, 2), entry(2, 8, scity="Hill"), entry(3, 1, sarea="Bay")),
        ("18 02:00", entry(3, 3, sarea="West")),
    )
    assert collect_sorted_tuples(
        areas_df, "city", "area", "row_count", "measure_mean"
    ) == [
        ("Hill", "North", 1, 8.0),
        ("Port", "North", 1, 2.0),
        ("Port", "West", 2, 2.0),
    ]


def test_demand_keeps_hours_without_weather_and_ignores_gaps_over_30_minutes(report):
    snapshots = (
        ("18 01:00", entry(sbi=9)),
        ("18 01:30", entry(sbi=6)),
        ("18 02:00:01", entry(sbi=1)),
    )
    hours_df = report("demand_hours", *snapshots)
    assert collect_sorted_tuples(hours_df) == [
        (1, utc("18 01:00"), "Port", 3, None, None)
    ]
    flows_df = report("station_daily_flows", *snapshots)
    assert collect_sorted_tuples(flows_df) == [(1, date(2026, 5, 18), 1, 3, 0, -3, 9)]


def test_unmet_demand_uses_hourly_rate_and_falls_back_to_station_rate(report):
    bike_counts = {
        "01:00": 4,
        "01:10": 0,
        "01:40": 0,
        "02:10": 6,
        "02:20": 4,
        "04:00": 0,
        "04:05": 0,
    }
    snapshots = [
        (f"18 {time}", entry(1, n), entry(2, 0)) for time, n in bike_counts.items()
    ]
    busy, idle = (
        row[2:] for row in collect_sorted_tuples(report("unmet_demand", *snapshots))
    )
    assert busy == pytest.approx((3900, 30 * 0.4 + 30 * 0.2 + 5 * 0.3, 0, 0))
    assert idle == (5100, None, 0, 0)


def test_daily_changes_and_orphans_handle_gaps_between_load_dates(report):
    snapshots = [
        ("10 01:00", entry(1), entry(2)),
        ("12 01:00", entry(1), entry(1, sna="Renamed")),
        ("13 01:00", entry(1, sna="Renamed")),
        ("20 01:00", entry(2)),
    ]
    changes_df = report("station_daily_changes", *snapshots)
    columns = (
        "day(landing_day)",
        "station_id",
        "change_type",
        "rows_added",
        "rows_removed",
    )
    assert collect_sorted_tuples(changes_df, *columns) == [
        (12, 1, "changed", 1, 0),
        (12, 2, "removed", 0, 1),
        (13, 1, "changed", 0, 1),
        (20, 1, "removed", 0, 1),
        (20, 2, "added", 1, 0),
    ]
    orphans = collect_sorted_tuples(
        report("orphan_facts", *snapshots), *columns[:2], "orphan_rows"
    )
    assert orphans == [(12, "2", 1), (13, "2", 1), (20, "1", 4)]


def test_dimension_is_empty_when_latest_load_has_no_valid_rows(spark, tmp_path):
    rows = build_snapshot_rows(("18 01:00", entry(1)), ("19 01:00", entry(2)))
    rows[-1]["updated_at"] = "unreadable"
    data_dir = write_tables(tmp_path / "tables", bike_snapshots=rows)
    store = build_models(spark, data_dir, str(tmp_path / "store"), without=[FACT_BIKE])
    assert collect_sorted_values(store.read(MARTS[0].staging), "station_id") == [1]
    assert store.read(MARTS[0].dimension).isEmpty() and FACT_BIKE not in store


def test_bike_surrogate_key_collisions_are_not_counted_as_duplicates(spark):
    colliding_snapshot = ("18 01:17", entry(51516344449923941))
    rows = build_snapshot_rows(
        ("18 01:00", entry(1), entry(2), entry(2)), colliding_snapshot
    )
    fact_df = bike_fact(stage_rows(BIKE, table(spark, BIKE.table, rows)))
    assert len(set(collect_sorted_values(fact_df, "surrogate_key"))) == 2
    results_df = run_checks({"fact": fact_df}, {"fact": MODEL_SUITE[FACT_BIKE.name]})
    assert collect_sorted_values(
        results_df.filter("test_name = 'unique'"), "failures"
    ) == [1]


def test_weather_surrogate_keys_are_unique_and_independent_of_partitioning(spark):
    rows = [
        build_record_row(n % 7, utc("18 01:00"), station(f"W{n % 7}"))
        for n in range(20)
    ]
    raw_df = table(spark, WEATHER.table, rows)
    single_partition, multi_partition = (
        collect_sorted_tuples(weather_fact(stage_rows(WEATHER, raw_df.repartition(n))))
        for n in (1, 5)
    )
    assert (
        single_partition == multi_partition
        and len({row[0] for row in single_partition}) == 20
    )


def test_county_lookup_uses_partition_pruning(spark, store, capsys):
    counties = [None, "", "007", "7", "a/b ", "縣" * 200]
    rows = [
        build_record_row(n, utc("18 01:00"), station(county=name))
        for n, name in enumerate(counties)
    ]
    store.replace(
        DIM_WEATHER,
        weather_dimension(stage_rows(WEATHER, table(spark, WEATHER.table, rows))),
    )
    for name in counties:
        assert collect_sorted_values(
            read_stations_in_county(store, name), "county_name"
        ) == [name]
        read_stations_in_county(store, name).explain()
        assert "PartitionFilters: []" not in capsys.readouterr().out


def test_dense_cluster_and_long_chain_each_form_one_connected_component(spark):
    readings_df = spark.range(1000, numPartitions=4).selectExpr(
        "id AS station_id",
        "timestamp(0) AS api_request_at",
        "if(id < 400, 24 + id * 1e-6, 10 + id * 0.004D) AS latitude",
        "121D AS longitude",
        "if(id IN (0, 400), 50, 10) AS total_docks",
    )
    clusters_df = (
        find_walk_clusters(readings_df)
        .groupBy("cluster_id", "cluster_size")
        .sum("link_count")
    )
    assert collect_sorted_tuples(clusters_df) == [
        (0, 400, 400 * 399),
        (400, 600, 2 * 599),
    ]
    hop_counts = [
        n
        for _, n in collect_sorted_tuples(
            compute_hub_distances(readings_df), "station_id", "min_links"
        )
    ]
    assert hop_counts == [0, *[1] * 399, *range(600)]
