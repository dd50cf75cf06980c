"""Tests for incremental loads, upserts and backfills of day-partitioned fact tables."""

from datetime import date

import pytest

from dockwind.errors import VerificationError
from dockwind.functions.clock import local_day, utc_day
from dockwind.models.dimensions import DIM_WEATHER_CURRENT, merge_current_stations
from dockwind.models.feeds import WEATHER
from dockwind.models.staging import stage_rows
from dockwind.operators.incremental import load_incremental, upsert_partitions
from dockwind.operators.latest import MergeRule
from dockwind.plans.increments import (
    fact_weather_merge,
    load_daily_increments,
    merge_weather_daily,
    backfill_days,
)
from dockwind.store import Store, Table
from dockwind.workspace import clone_session
from tests.builders import (
    create_df,
    build_record_row,
    station,
    table,
    utc,
    write_tables,
)
from tests.compare import count_input_rows, collect_sorted_tuples, collect_sorted_values

FACT = Table("fact", partition_by=("utc_day",), cluster_by=("id",))
TIMES = {
    0: None,
    1: utc("17 23:00"),
    2: utc("18 05:00"),
    3: utc("18 20:00"),
    4: utc("19 01:00"),
}


def batch(spark, ids):
    df = create_df(
        spark, "id int, at timestamp", [(row_id, TIMES[row_id]) for row_id in ids]
    )
    return df.withColumn("utc_day", utc_day("at"))


@pytest.mark.parametrize(
    ("batches", "overwriting", "completing"),
    [
        pytest.param(
            [[1, 2], [2, 3, 4]], [1, 3, 4], [1, 2, 3, 4], id="a day in two batches"
        ),
        pytest.param(
            [[1, 2], [1, 2], []], [1, 2], [1, 2], id="repeated and empty batches"
        ),
        pytest.param([[], [0, 0], [0, 1]], [0, 1], [0, 1], id="no instant stored yet"),
        pytest.param(
            [[0, 2], [0, 1, 4]], [0, 2, 4], [0, 2, 4], id="late rows and null instants"
        ),
    ],
)
def test_incremental_load_writes_newer_rows(
    spark, tmp_path, batches, overwriting, completing
):
    for complete_days, expected in ((False, overwriting), (True, completing)):
        store = Store(spark, str(tmp_path))
        for ids in batches:
            load_incremental(
                store, FACT, batch(spark, ids), "at", complete_days=complete_days
            )
        assert collect_sorted_values(store.read(FACT), "id") == expected


def test_sentinel_timestamp_before_year_one_does_not_block_later_loads(spark, store):
    sentinel_df = spark.sql(
        "SELECT 9 AS id, TIMESTAMP'0001-01-01T00:00:00+08:00' AS at"
    )
    store.replace(FACT, sentinel_df.withColumn("utc_day", utc_day("at")))
    load_incremental(store, FACT, batch(spark, [1]), "at", complete_days=False)
    assert collect_sorted_values(store.read(FACT), "id") == [1, 9]


@pytest.mark.parametrize(
    ("complete_days", "wanted"), [(False, [1, 3, 4]), (True, [1, 2, 3, 4])]
)
def test_interrupted_load_produces_same_fact_after_restart(
    spark, store, complete_days, wanted
):
    source_df = batch(spark, [1, 2, 3, 4]).withColumn("landing_day", local_day("at"))
    original_publish, published = store.publish, []

    def fail_on_second_publish() -> None:
        if published:
            raise InterruptedError
        published.append(original_publish())

    store.publish = fail_on_second_publish
    with pytest.raises(InterruptedError):
        load_daily_increments(store, FACT, source_df, "at", complete_days=complete_days)
    restarted_store = Store(spark, store.root)
    assert collect_sorted_values(restarted_store.read(FACT), "id") == [1, 2]
    fact_df = load_daily_increments(
        restarted_store, FACT, source_df, "at", complete_days=complete_days
    )
    assert collect_sorted_values(fact_df, "id") == wanted


def test_dimension_with_null_key_is_not_published(spark, store):
    records = [
        build_record_row(1, utc("17 21:05"), station()),
        build_record_row(2, utc("19 21:05"), station(None)),
    ]
    with pytest.raises(VerificationError, match="not_null on station_id"):
        merge_current_stations(
            store, stage_rows(WEATHER, table(spark, WEATHER.table, records))
        )
    assert collect_sorted_values(
        Store(spark, store.root).read(DIM_WEATHER_CURRENT), "station_id"
    ) == ["W1"]


def test_upsert_rewrites_only_changed_partitions(spark, store):
    rule = MergeRule(keys=("id",), order=("version",))
    upsert_partitions(
        store, FACT, batch(spark, [1, 2, 3]).selectExpr("*", "1 AS version"), rule
    )
    original_files = store.read(FACT, [date(2026, 5, 17)]).inputFiles()
    upsert_partitions(
        store, FACT, batch(spark, [1, 2]).selectExpr("*", "id AS version"), rule
    )
    assert collect_sorted_tuples(store.read(FACT), "id", "version") == [
        (1, 1),
        (2, 2),
        (3, 1),
    ]
    assert store.read(FACT, [date(2026, 5, 17)]).inputFiles() == original_files


@pytest.mark.parametrize(
    ("stored", "arriving", "replaced"),
    [
        pytest.param((1, 5), (2, 0), True, id="later"),
        pytest.param((2, 0), (1, 5), False, id="earlier"),
        pytest.param((1, 5), (1, 5), False, id="replayed"),
        pytest.param((1, 5), (1, 6), True, id="tied"),
        pytest.param((1, 5), ("NULL", 6), False, id="arrives without an instant"),
        pytest.param(("NULL", 5), (1, 0), True, id="stored without an instant"),
    ],
)
def test_upsert_by_arrival_rewrites_only_changed_partitions(
    spark, store, stored, arriving, replaced
):
    rule = MergeRule(keys=("id",), order=("landed_at", "turn"))
    partitions = [date(2026, 5, 17)]

    def build_landed_batch(ids, epoch_seconds, tiebreaker):
        landed_at_expr = f"timestamp_seconds(int({epoch_seconds})) AS landed_at"
        return batch(spark, ids).selectExpr(
            "*", landed_at_expr, f"{tiebreaker} AS turn"
        )

    store.replace(FACT, build_landed_batch([1], *stored))
    original_dirs = store.folders(FACT, partitions)
    updates_df = build_landed_batch([1], *arriving).union(build_landed_batch([4], 9, 9))
    upsert_partitions(store, FACT, updates_df, rule, by_arrival=True)
    _, expected_tiebreaker = arriving if replaced else stored
    assert collect_sorted_tuples(store.read(FACT), "id", "turn") == [
        (1, expected_tiebreaker),
        (4, 9),
    ]
    assert (store.folders(FACT, partitions) != original_dirs) == replaced


def test_later_batch_scans_stored_weather_only_for_merge(
    spark, tmp_path, recorded_tasks
):
    initial_records = [
        build_record_row(n, utc("17 21:05"), station(f"W{n}")) for n in range(20)
    ]
    correction = build_record_row(
        20, utc("18 21:05"), station("W0", AirTemperature=None)
    )
    records = [
        *initial_records,
        correction,
        correction,
        build_record_row(21, utc("18 21:05"), station(None)),
    ]
    session = clone_session(spark, {"spark.sql.parquet.outputTimestampType": "INT96"})
    with recorded_tasks() as tasks:
        fact_df = fact_weather_merge(
            session, write_tables(tmp_path, weather_records=records)
        )
    assert fact_df.sparkSession is session
    assert collect_sorted_values(fact_df, "record_id") == list(range(1, 21))
    # Records are scanned for quarantine and for staging. The first batch is loaded and read back
    # once, and the second is aggregated and merged.
    assert count_input_rows(tasks) <= 2 * (len(records) + len(initial_records) + 1)


def test_correction_updates_values_and_preserves_surrogate_key(spark, store):
    records = [
        build_record_row(1, utc("17 21:05"), station(AirTemperature="25.0")),
        build_record_row(2, utc("17 21:05"), station(None)),
        build_record_row(3, utc("19 21:05"), station(AirTemperature="-99")),
    ]
    before_df = merge_weather_daily(store, table(spark, "weather_records", records[:1]))
    after_df = merge_weather_daily(store, table(spark, "weather_records", records))
    assert collect_sorted_tuples(
        after_df, "record_id", "air_temperature", "first_landed_at"
    ) == [(3, None, utc("17 21:05"))]
    assert collect_sorted_values(after_df, "surrogate_key") == collect_sorted_values(
        before_df, "surrogate_key"
    )
    quarantine_df = Store(spark, store.root).read(Table("weather_quarantine"))
    assert collect_sorted_tuples(quarantine_df, "record_id", "reasons.column_name") == [
        (2, ["station_id"])
    ]


def test_backfill_rebuilds_only_incomplete_partitions_and_is_idempotent(spark, store):
    store.replace(FACT, batch(spark, [1, 3]))
    source_df = batch(spark, [1, 2, 3, 4])
    assert backfill_days(store, FACT, source_df) == [
        date(2026, 5, 18),
        date(2026, 5, 19),
    ]
    assert backfill_days(store, FACT, source_df) == []
    assert collect_sorted_values(store.read(FACT), "id") == [1, 2, 3, 4]
