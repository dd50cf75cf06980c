"""Test per-task memory use and shuffle volume using Spark's event log. All input is synthetic."""

import json

from pyspark.sql.functions import dayofmonth, expr, spark_partition_id

from dockwind.operators.latest import MergeRule
from dockwind.quality.landed_files import infer_schemas, detect_schema_changes
from dockwind.sources.replay import replay
from dockwind.streaming.batches import start_foreach_batch, await_queries
from dockwind.streaming.stations import stream_station_latest
from dockwind.workspace import clone_session
from tests.builders import (
    entry,
    build_landed_file_row,
    to_local_iso,
    build_snapshot_row,
    table,
    utc,
    write_tables,
)
from tests.compare import collect_sorted_tuples

AT = utc("18 01:00")


def count_shuffle_write_rows(tasks: list[dict]) -> int:
    return sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
    )


def test_schema_inference_avoids_shuffling_a_row_per_file_and_field(
    spark, recorded_tasks
):
    body = json.dumps({f"k{n}": [n, "x"] for n in range(20)})
    files_df = table(
        spark,
        "landed_files",
        [build_landed_file_row(n, "bike", AT, body) for n in range(500)],
    )
    with recorded_tasks() as tasks:
        fields_df = infer_schemas(files_df).filter("field_path IS NOT NULL")
        assert (
            collect_sorted_tuples(fields_df, "value_count", "file_count")
            == [(1000, 500)] * 20
        )
    assert 0 < count_shuffle_write_rows(tasks) < 2 * 500


def test_schema_inference_counts_distinct_files_per_field_path(spark):
    bodies = [
        (1, '{"a.b": 1, "a": {"b": "x"}}'),
        (2, '{"a.b": 1}'),
        (2, '{"a": {"b": 1.5}}'),
    ]
    files_df = table(
        spark,
        "landed_files",
        [build_landed_file_row(n, "bike", AT, body) for n, body in bodies],
    )
    fields_df = infer_schemas(files_df).filter("field_path IS NOT NULL")
    assert collect_sorted_tuples(
        fields_df, "field_path", "value_count", "file_count"
    ) == [("a.b", 4, 2)]


def test_schema_drift_avoids_shuffling_a_row_per_file_and_field(spark, recorded_tasks):
    fields = {f"k{n}": n for n in range(20)}
    daily_payloads = [
        (AT, json.dumps(fields)),
        (utc("19 01:00"), json.dumps(fields | {"k0": "x"})),
    ]
    files_df = table(
        spark,
        "landed_files",
        [build_landed_file_row(n, "bike", *daily_payloads[n % 2]) for n in range(900)],
    )
    with recorded_tasks() as tasks:
        assert collect_sorted_tuples(
            detect_schema_changes(files_df), "field_path", "change_type"
        ) == [("k0", "retyped")]
    assert 0 < count_shuffle_write_rows(tasks) < 2 * 900


def test_schema_drift_avoids_shuffling_a_row_per_redelivered_file_and_field(
    spark, recorded_tasks
):
    fields = {f"k{n}": n for n in range(20)}
    daily_payloads = [
        (AT, json.dumps(fields)),
        (utc("19 01:00"), json.dumps(fields | {"k0": "x"})),
    ]
    rows = [
        build_landed_file_row(n, "bike", *daily_payloads[n % 2]) for n in range(900)
    ] * 2
    with recorded_tasks() as tasks:
        changes_df = detect_schema_changes(table(spark, "landed_files", rows))
        assert collect_sorted_tuples(changes_df, "field_path", "change_type") == [
            ("k0", "retyped")
        ]
    assert 0 < count_shuffle_write_rows(tasks) < 3 * len(rows)


def test_redelivered_files_count_once_per_load_across_batches_and_tasks(spark):
    session = clone_session(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}
    )
    redelivered_files = [
        (n, body)
        for body in ('{"a": 1}', '{"b": 1}', '{"a": 2, "b": 2}')
        for n in range(9)
    ]
    hot_key_files = [(9, '{"a": 1}'), (9, '{"c": 1}')] * 75
    null_id_files = [(10, '{"a": 1, "d": 1}')] * 2
    rows = [
        build_landed_file_row(n, "bike", AT, body)
        for n, body in [*redelivered_files, *hot_key_files, *null_id_files, (0, "{")]
    ]
    rows += [
        build_landed_file_row(n, "bike", utc("19 01:00"), '{"a": 1}') for n in (8, 9)
    ]
    files_df = table(session, "landed_files", rows).repartition(3)
    fields_df = infer_schemas(
        files_df.withColumn("file_id", expr("nullif(file_id, 10)"))
    )
    fields_df = fields_df.filter("field_path IS NOT NULL").withColumn(
        "day", dayofmonth("folder_day")
    )
    assert collect_sorted_tuples(
        fields_df, "day", "field_path", "value_count", "file_count"
    ) == [
        (18, "a", 95, 10),
        (18, "b", 18, 9),
        (18, "c", 75, 1),
        (18, "d", 2, 0),
        (19, "a", 2, 2),
    ]


def test_replay_splits_time_ranges_without_sorting(spark, tmp_path, recorded_tasks):
    rows = [
        build_snapshot_row(n, utc(f"18 0{n % 9}:00"), None, [entry()])
        for n in range(90)
    ]
    data_dir = write_tables(tmp_path, bike_snapshots=rows)
    with recorded_tasks() as tasks:
        replay(spark, data_dir, {"bike_snapshots": None}, lambda stream, root: None)
    write_tasks = [task for task in tasks if task["Output Metrics"]["Records Written"]]
    assert sum(task["Output Metrics"]["Records Written"] for task in write_tasks) == 90
    assert {task["Peak Execution Memory"] for task in write_tasks} == {0}


def test_status_upsert_merges_only_latest_rows_per_station(
    spark, tmp_path, monkeypatch
):
    times = [utc(f"18 00:{minute:02d}") for minute in (*range(40), 39)]
    rows = [
        build_snapshot_row(n, AT, to_local_iso(requested_at), [entry(sbi=n)])
        for n, requested_at in enumerate(times)
    ]
    merge_input_counts = []
    original_merge = MergeRule.merge

    def count_and_merge(rule, df):
        merge_input_counts.append(df.count())
        return original_merge(rule, df)

    monkeypatch.setattr(MergeRule, "merge", count_and_merge)
    status_df = stream_station_latest(
        spark, write_tables(tmp_path, bike_snapshots=rows)
    )
    assert collect_sorted_tuples(status_df, "available_bikes", "first_seen_at") == [
        (40, times[0])
    ]
    assert merge_input_counts == [2]


def test_large_batch_is_split_into_small_partitions(spark, tmp_path):
    # Generate about 50 MB of incompressible station names with the same landing timestamp.
    name_expr = (
        "array_join(transform(sequence(1, 16), n -> sha2(concat(id, '/', n), 256)), '')"
    )
    spark.range(50_000).selectExpr(
        "id AS snapshot_id",
        "1L AS feed_id",
        "timestamp(0) AS landed_at",
        f"array(named_struct('sna', {name_expr})) AS retval",
    ).write.parquet(f"{tmp_path}/bike_snapshots.parquet")
    partition_sizes = []

    def record_partition_sizes(batch_df, store) -> None:
        partition_sizes.extend(
            count
            for _, count in batch_df.groupBy(spark_partition_id()).count().collect()
        )

    def run_job(stream, root: str) -> None:
        await_queries(
            start_foreach_batch(stream, root, "sizes", record_partition_sizes)
        )

    replay(spark, str(tmp_path), {"bike_snapshots": None}, run_job)
    assert sum(partition_sizes) == 50_000
    assert max(partition_sizes) < 15_000
