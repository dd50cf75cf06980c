"""Tests for landing, loading and archiving. Truncated bodies are synthetic."""

from datetime import date

import pytest
from pyspark.sql.functions import trim

from dockwind.errors import MalformedFileError, MissingDayError, VerificationError
from dockwind.models.feeds import BIKE, WEATHER
from dockwind.plans.compaction import ARCHIVE, archive_days
from dockwind.plans.landing import ABANDONED_RUNS, LANDED_RUNS, land_bikes, land_weather
from dockwind.plans.loading import (
    CLEANED_WEATHER,
    load_previous_day,
    malformed_table,
    raw_table,
)
from dockwind.plans.strict_load import load_all_or_nothing, loaded_table
from dockwind.sources.answer_files import (
    day_glob,
    read_response_files,
    read_with_inferred_schema,
)
from dockwind.sources.landing_zone import LandingZone
from tests.builders import (
    bike_body,
    entry,
    build_fetch_row,
    build_landed_file_row,
    build_poll_row,
    station,
    table,
    utc,
    build_weather_body,
)
from tests.compare import collect_sorted_tuples, collect_sorted_values

TRUNCATED_BODY = '{"retVal": [{"sno": "1'
MONDAY, TUESDAY, WEDNESDAY = (date(2026, 5, day) for day in (18, 19, 20))
REQUESTED_AT = "2026-05-18T09:00:00+08:00"


def version(minute: int) -> str:
    return build_weather_body(f"2026-05-18T05:{minute:02d}:00+08:00", station("測站"))


def files(spark, *rows):
    return table(spark, "landed_files", list(rows))


def test_only_newer_versions_land_across_split_and_replayed_batches(spark, tmp_path):
    polls = [
        build_poll_row(poll_id, utc(f"17 21:3{poll_id}"), version(minute))
        for poll_id, minute in enumerate([0, 0, 10, 0, 20])
    ]
    for batch in (polls[:3], polls[3:], polls):
        with LandingZone(spark, str(tmp_path), "weather") as zone:
            land_weather(table(spark, "weather_polls", batch), zone)
    assert collect_sorted_tuples(zone.files([MONDAY]), "file_id", "body") == [
        (0, version(0)),
        (2, version(10)),
        (4, version(20)),
    ]


def test_interruption_before_publish_does_not_advance_version(spark, tmp_path):
    polls_df = table(
        spark, "weather_polls", [build_poll_row(1, utc("17 21:30"), version(0))]
    )
    land_weather(polls_df, LandingZone(spark, str(tmp_path), "weather"))
    with LandingZone(spark, str(tmp_path), "weather") as zone:
        land_weather(polls_df, zone)
    assert collect_sorted_values(zone.files(), "file_id") == [1]


def test_run_lands_once_even_if_successful_attempt_is_logged_late(spark, tmp_path):
    fetched_at = utc("17 21:30")
    body = bike_body(REQUESTED_AT, entry())
    attempts = [
        build_fetch_row(1, 10, 1, fetched_at, TRUNCATED_BODY),
        build_fetch_row(2, 10, 2, fetched_at, body),
        build_fetch_row(3, 10, 3, fetched_at, body),
        build_fetch_row(4, 20, 1, fetched_at, body, status=503),
        build_fetch_row(5, 30, 6, fetched_at, body),
    ]
    for logged_attempts in (
        attempts,
        [*attempts, build_fetch_row(6, 20, 2, fetched_at, body)],
    ):
        with LandingZone(spark, str(tmp_path), "bike") as zone:
            land_bikes(table(spark, "bike_fetches", logged_attempts), zone)
    assert collect_sorted_values(zone.files(), "file_id") == [2, 6]
    assert collect_sorted_tuples(
        zone.read(LANDED_RUNS), "run_id", "failed_attempts"
    ) == [(10, 1), (20, 1)]
    assert collect_sorted_tuples(
        zone.read(ABANDONED_RUNS), "run_id", "failed_attempts"
    ) == [(30, 0)]


def test_load_overwrites_previous_day_and_quarantines_malformed_files(
    spark, tmp_path, store
):
    landed_df = files(
        spark,
        build_landed_file_row(
            1, "bike", utc("18 01:00"), bike_body(REQUESTED_AT, entry())
        ),
        build_landed_file_row(2, "bike", utc("18 16:00"), bike_body(REQUESTED_AT)),
        build_landed_file_row(3, "bike", utc("18 17:00"), TRUNCATED_BODY),
    )
    zone = (
        LandingZone(spark, str(tmp_path), "bike").deposit(landed_df).deposit(landed_df)
    )
    load_previous_day(zone, store, TUESDAY, strict=True)
    assert collect_sorted_values(store.read(raw_table(BIKE)), "file_id") == [1]
    load_previous_day(zone, store, WEDNESDAY)
    assert collect_sorted_values(store.read(raw_table(BIKE)), "file_id") == [2]
    assert collect_sorted_values(store.read(malformed_table("bike")), "body") == [
        TRUNCATED_BODY
    ]

    with pytest.raises(MalformedFileError, match="3.json"):
        load_previous_day(zone, store, WEDNESDAY, strict=True)
    with pytest.raises(MissingDayError):
        load_previous_day(zone, store, MONDAY)


def test_cleaning_preserves_values_and_rerun_overwrites_partition(
    spark, tmp_path, store
):
    body = build_weather_body(None, None, station('a"\n😀')).replace('"25.0"', "25.10")
    landed_df = files(
        spark,
        build_landed_file_row(1, "weather", utc("18 01:00"), body),
        build_landed_file_row(2, "weather", utc("18 02:00"), build_weather_body(None)),
    )
    zone = LandingZone(spark, str(tmp_path), "weather").deposit(landed_df)
    for _ in range(2):
        load_previous_day(zone, store, TUESDAY)
    assert collect_sorted_tuples(
        CLEANED_WEATHER.texts(store), "cleaned_path", "line_no"
    ) == [
        ("weather_cleaned/2026/05/18/1.json", 1),
        ("weather_cleaned/2026/05/18/1.json", 2),
    ]
    records_df = store.read(raw_table(WEATHER))
    assert collect_sorted_tuples(
        records_df, "line_no", "stationid", "weatherelement.AirTemperature"
    ) == [(2, 'a"\n😀', "25.10")]


def test_failed_strict_load_writes_nothing_and_preserves_existing_rows(spark, store):
    def build_bike_file_row(file_id, feed_id, bike_count):
        body = bike_body(REQUESTED_AT, entry(sbi=bike_count))
        return build_landed_file_row(file_id, "bike", utc("18 01:00"), body, feed_id)

    first_batch = [build_bike_file_row(1, 1, 5), build_bike_file_row(2, 2, 5)]
    load_all_or_nothing(files(spark, *first_batch), store)
    second_batch = [
        build_bike_file_row(3, 1, 5),
        build_bike_file_row(4, 2, 5),
        build_bike_file_row(5, 2, "n/a"),
    ]
    outcomes_df = load_all_or_nothing(files(spark, *first_batch, *second_batch), store)
    assert collect_sorted_tuples(
        outcomes_df, "kind", "feed_id", "verdict", "first_bad_file_id"
    ) == [
        ("bike", 1, "ok", None),
        ("bike", 2, "unreadable", 5),
        ("weather", 1, "no_files", None),
        ("weather", 2, "no_files", None),
    ]
    assert collect_sorted_values(store.read(loaded_table(BIKE)), "file_id") == [1, 2, 3]


def test_archive_rerun_overwrites_partition(spark, store):
    monday_rows = [
        build_landed_file_row(n, "bike", utc("18 01:00"), body)
        for n, body in enumerate([None, ""])
    ]
    tuesday_rows = [build_landed_file_row(2, "bike", utc("19 01:00"), TRUNCATED_BODY)]
    archive_days(files(spark, *monday_rows, *tuesday_rows), store)
    archive_days(files(spark, *monday_rows), store)
    assert collect_sorted_values(store.read(ARCHIVE), "body") == [
        None,
        "",
        TRUNCATED_BODY,
    ]
    assert len(store.read(ARCHIVE).inputFiles()) == 2


def test_corrupted_archive_fails_verification(spark, store, monkeypatch):
    original_replace_partitions = store.replace_partitions

    def write_trimmed(target_table, df):
        original_replace_partitions(target_table, df.withColumn("body", trim("body")))

    monkeypatch.setattr(store, "replace_partitions", write_trimmed)
    with pytest.raises(VerificationError):
        archive_days(
            files(spark, build_landed_file_row(1, "bike", utc("18 01:00"), "{} ")),
            store,
        )


def test_reads_directory_with_one_file_per_response(spark, tmp_path):
    feed_dir = tmp_path / "feed one"
    bodies = {
        "bike_raw/2026/05/18/a b.json": bike_body(REQUESTED_AT, entry(sna="碼頭")),
        "bike_raw/2026/05/19/b.json": TRUNCATED_BODY,
        "notes.txt": "stray",
    }
    for path, body in bodies.items():
        (feed_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (feed_dir / path).write_text(body, encoding="utf-8")

    all_files_df = read_response_files(spark, str(feed_dir), 7)
    assert collect_sorted_tuples(all_files_df, "file_path", "body") == sorted(
        bodies.items()
    )
    monday_df = read_response_files(spark, str(feed_dir), 7, day_glob("bike", MONDAY))
    assert collect_sorted_values(monday_df, "file_path") == [
        "bike_raw/2026/05/18/a b.json"
    ]

    inferred_df = read_with_inferred_schema(spark, str(feed_dir), "bike", MONDAY)
    assert collect_sorted_tuples(inferred_df, "retCode", "retVal.sna") == [
        (1, ["碼頭"])
    ]
    with pytest.raises(Exception, match="(?i)malformed"):
        read_with_inferred_schema(spark, str(feed_dir), "bike", TUESDAY)
