"""Test that streaming output is independent of batch boundaries, arrival order and restarts."""

from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from dockwind.cli import STREAMS, main
from dockwind.models.facts import FACT_WEATHER
from dockwind.plans.landing import POLL_OUTCOMES
from dockwind.sources.replay import ARRIVAL_COLUMNS
from dockwind.store import Store
from dockwind.streaming.observations import (
    COUNTY_WINDOWS,
    RAIN_SESSIONS,
    UNTIMELY_OBSERVATIONS,
)
from dockwind.streaming.request_logs import FEED_PAIRS
from dockwind.streaming.stations import ALERTS
from tests.builders import (
    build_arrow_table,
    entry,
    build_landed_file_row,
    to_local_iso,
    build_record_row,
    build_snapshot_row,
    station,
    utc,
    build_weather_body,
)
from tests.compare import (
    assert_same_rows,
    run_reference_query,
    collect_dicts,
    collect_sorted_tuples,
)


class StreamingHarness:
    """Write input files for a streaming job and run it."""

    def __init__(self, spark, base_dir: Path, job: str):
        self.spark, self.job = spark, job
        self.inbox = base_dir / "inbox"
        self.root = base_dir / "tables"

    def deliver(self, source_name: str, arrow_table) -> None:
        source_dir = self.inbox / source_name
        source_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            arrow_table, source_dir / f"{len(list(source_dir.iterdir()))}.parquet"
        )

    def run(self, *options: str) -> Store:
        main(
            ["stream", self.job, str(self.inbox), str(self.root), *options], self.spark
        )
        return Store(self.spark, str(self.root))

    def run_and_stop(self, *options: str, published: bool) -> None:
        """Fail the next micro-batch just before or after it publishes, before Spark commits it."""
        original_publish = Store.publish

        def inject_failure(store: Store) -> None:
            is_main_store = not store.root.endswith("/set_aside")
            if published or not is_main_store:
                original_publish(store)
            if is_main_store:
                raise ConnectionAbortedError("stopped by the test")

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException
        ):
            patch.setattr(Store, "publish", inject_failure)
            self.run(*options)


def assert_matches_reference(actual_df, query_name: str, data_dir: str) -> None:
    expected = run_reference_query(query_name, data_dir)
    assert_same_rows(collect_dicts(actual_df.select(*expected[0])), expected)


def test_file_source_keeps_partition_columns_and_requires_feed_id(
    spark, tmp_path, awkward_dir
):
    stream = StreamingHarness(spark, tmp_path, "feed-pairing")
    for source_name in STREAMS[stream.job][1]:
        source_df = spark.read.parquet(f"{awkward_dir}/{source_name}.parquet")
        source_df.write.partitionBy("feed_id").parquet(str(stream.inbox / source_name))
    assert_matches_reference(
        stream.run().read(FEED_PAIRS), "stream_feed_pairing", awkward_dir
    )

    version_gate_stream = StreamingHarness(spark, tmp_path / "gate", "version-gate")
    polls = pq.read_table(f"{awkward_dir}/weather_polls.parquet")
    version_gate_stream.deliver("weather_polls", polls.drop_columns("feed_id"))
    with pytest.raises(StreamingQueryException, match="lacks feed_id"):
        version_gate_stream.run()


@pytest.mark.parametrize(
    ("job", "folder", "table", "statement"),
    [
        ("version-gate", "weather", POLL_OUTCOMES, "stream_version_gate"),
        ("stockout-alerts", "", ALERTS, "stream_stockout_alerts"),
    ],
)
def test_ordered_streams_recover_from_failures(
    spark, tmp_path, awkward_dir, job, folder, table, statement
):
    stream, [source_name] = StreamingHarness(spark, tmp_path, job), STREAMS[job][1]
    rows = pq.read_table(f"{awkward_dir}/{source_name}.parquet")
    rows = rows.sort_by(
        [
            (key, "ascending")
            for key in (ARRIVAL_COLUMNS[source_name], rows.column_names[0])
        ]
    )
    stream.deliver(source_name, rows[: len(rows) // 2])
    stream.run_and_stop(published=True)
    stream.deliver(source_name, rows[len(rows) // 2 :])
    stream.run_and_stop(published=False)
    stream.run()
    assert_matches_reference(
        Store(spark, str(stream.root / folder)).read(table), statement, awkward_dir
    )


def test_batch_rewrites_only_affected_hourly_partitions(spark, tmp_path):
    fact_stream = StreamingHarness(spark, tmp_path / "fact", "weather-fact")
    rain_stream = StreamingHarness(spark, tmp_path / "rain", "rain-spells")

    def ingest_and_list_folders(file_id: int, *times: str) -> list[set[str]]:
        observations = [station(at=to_local_iso(utc(t)), Weather="雨") for t in times]
        landed_at = utc("20 00:00")
        file_row = build_landed_file_row(
            file_id, "weather", landed_at, build_weather_body(None, *observations)
        )
        fact_stream.deliver(
            "landed_files", build_arrow_table("landed_files", [file_row])
        )
        records = [
            build_record_row(record_id, landed_at, observation)
            for record_id, observation in enumerate(observations)
        ]
        rain_stream.deliver(
            "weather_records", build_arrow_table("weather_records", records)
        )
        return [
            set(fact_stream.run().folders(FACT_WEATHER)),
            set(rain_stream.run().folders(RAIN_SESSIONS)),
        ]

    initial_folders = ingest_and_list_folders(
        1, *(f"18 {hour:02d}:00" for hour in range(12))
    )
    for old, new in zip(initial_folders, ingest_and_list_folders(2, "18 03:10")):
        assert (len(old), len(new), len(new - old)) == (12, 12, 1)


def test_county_windows_preserve_state_across_restarts(spark, tmp_path, awkward_dir):
    stream = StreamingHarness(spark, tmp_path, "county-windows")
    source_name = "weather_records"
    rows = pq.read_table(f"{awkward_dir}/{source_name}.parquet").sort_by(
        ARRIVAL_COLUMNS[source_name]
    )
    stream.deliver(source_name, rows[:200])
    stream.run_and_stop(published=True)
    stream.deliver(source_name, rows[200:])
    stream.run_and_stop(published=False)
    assert_matches_reference(
        stream.run().read(COUNTY_WINDOWS), "stream_county_windows", awkward_dir
    )

    late_or_early_rows = [
        row
        for row in run_reference_query("weather_staged", awkward_dir)
        if None
        not in (row["station_id"], row["observation_timestamp"], row["air_temperature"])
        and abs(row["landed_at"] - row["observation_timestamp"]).total_seconds() > 7200
    ]
    assert (
        Store(spark, f"{stream.root}/set_aside").read(UNTIMELY_OBSERVATIONS).count()
        == len(late_or_early_rows)
        > 0
    )


def test_failure_stops_all_queries_of_long_running_job(spark, tmp_path):
    stream = StreamingHarness(spark, tmp_path, "county-windows")
    source_name = "weather_records"
    stream.deliver(
        source_name,
        build_arrow_table(
            source_name, [build_record_row(1, utc("17 21:01"), station())]
        ),
    )
    stream.run_and_stop("--every", "1 second", published=True)
    assert not spark.streams.active
    assert Store(spark, str(stream.root)).read(COUNTY_WINDOWS).count() == 6


def test_alert_is_inserted_when_raised_and_updated_when_cleared(spark, tmp_path):
    stream = StreamingHarness(spark, tmp_path, "stockout-alerts")
    snapshots = []

    def ingest_and_collect_alerts(*readings: tuple[str, int]) -> list[tuple]:
        batch_start = len(snapshots)
        for time, bikes in readings:
            requested_at = to_local_iso(utc(time))
            snapshots.append(
                build_snapshot_row(
                    len(snapshots), utc("19 00:00"), requested_at, [entry(sbi=bikes)]
                )
            )
        stream.deliver(
            "bike_snapshots",
            build_arrow_table("bike_snapshots", snapshots[batch_start:]),
        )
        return collect_sorted_tuples(
            stream.run().read(ALERTS), "raised_at", "cleared_at", "empty_rows"
        )

    assert (
        ingest_and_collect_alerts(("18 01:00", 0), ("18 02:00", 0), ("18 02:00", 0))
        == []
    )
    assert ingest_and_collect_alerts(("18 01:30", 5), ("18 09:00", 0)) == [
        (utc("18 09:00"), None, 3)
    ]
    assert ingest_and_collect_alerts(("18 09:10", 0), ("18 09:20", 2)) == [
        (utc("18 09:00"), utc("18 09:20"), 4)
    ]


def test_late_record_merges_rain_sessions_across_midnight(spark, tmp_path):
    stream = StreamingHarness(spark, tmp_path, "rain-spells")

    def ingest_and_collect_sessions(*times: str) -> list[tuple]:
        rain_observations = [
            station(at=to_local_iso(utc(time)), Weather="小雨") for time in times
        ]
        rows = [
            build_record_row(record_id, utc("20 00:00"), observation)
            for record_id, observation in enumerate(rain_observations)
        ]
        stream.deliver("weather_records", build_arrow_table("weather_records", rows))
        sessions_df = stream.run().read(RAIN_SESSIONS)
        return collect_sorted_tuples(
            sessions_df, "started_at", "last_at", "observation_count"
        )

    assert len(ingest_and_collect_sessions("17 23:40", "18 00:40")) == 2
    assert ingest_and_collect_sessions("18 00:10", "18 00:40") == [
        (utc("17 23:40"), utc("18 00:40"), 3)
    ]
