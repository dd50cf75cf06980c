"""Tests for value parsing, date and time functions, keys and paths."""

import calendar
from datetime import date, datetime

import pytest
from pyspark.sql.functions import expr

from dockwind.functions import clock
from dockwind.functions.forms import (
    LOCAL_DATETIME,
    TIMESTAMP,
    INTEGER,
    NUMBER,
    TEXT,
    Field,
    all_parseable,
    round_to_integer,
)
from dockwind.functions.geo import distance_m
from dockwind.functions.keys import surrogate_key, stable_uuid
from dockwind.functions.paths import file_kind, folder_day, landing_path
from tests.builders import create_df, utc
from tests.compare import evaluate_expression, collect_dicts

UNREADABLE = "unreadable"


def assert_parses(spark, field: Field, cases: dict) -> None:
    values = evaluate_expression(spark, expr(field.value_sql), cases)
    parseable = evaluate_expression(spark, expr(all_parseable([field])), cases)
    actual = {
        text: v if ok else UNREADABLE for text, v, ok in zip(cases, values, parseable)
    }
    assert actual == cases


def test_parses_integers(spark):
    cases = {"007": 7, " +5 ": 5, "-99": -99, "9" * 18: 10**18 - 1, None: None}
    invalid = ["", " ", "2.5", "1.0", "1e3", "9" * 19, "９", "\t5", "5\n", "- 5", "1;2"]
    assert_parses(
        spark, Field("n", "v", INTEGER), cases | dict.fromkeys(invalid, UNREADABLE)
    )


def test_parses_numbers(spark):
    cases = {"24.10": 24.1, " -0.5 ": -0.5, "3": 3.0, "-99.0": -99.0}
    invalid = ["", ".5", "5.", "NaN", "Infinity", "1e3", "23,41", "1.5d", "1.2.3"]
    assert_parses(
        spark, Field("n", "v", NUMBER), cases | dict.fromkeys(invalid, UNREADABLE)
    )


def test_parses_timestamps(spark):
    cases = {
        "2026-05-18T05:00:00+08:00": utc("17 21:00"),
        "2026-05-17T21:00:00.5Z": utc("17 21:00:00.500"),
        "2026-05-17T17:30:00.123456999-03:30": utc("17 21:00:00.123456"),
    }
    invalid = [
        "2026-05-18 05:00:00+08:00",
        "2026-05-18T05:00:00",
        "2026-05-18T05:00:00+0800",
        "2026-05-18T24:00:00Z",
        "2026-05-18T05:00:60Z",
        "2026-02-29T05:00:00Z",
        "2026-05-18T05:00:00.Z",
        "2026-05-18T05:00:00.1234567890Z",
        "-99",
    ]
    assert_parses(
        spark, Field("n", "v", TIMESTAMP), cases | dict.fromkeys(invalid, UNREADABLE)
    )


def test_local_datetimes_are_not_shifted_in_dst_gap(spark):
    cases = {"20260308023000": datetime(2026, 3, 8, 2, 30)}
    invalid = ["202605180459", "20260231080000", "20260518240000", " 20260518045955"]
    assert_parses(
        spark,
        Field("n", "v", LOCAL_DATETIME),
        cases | dict.fromkeys(invalid, UNREADABLE),
    )


def test_date_pattern_matches_only_valid_calendar_dates(spark):
    days = [
        (y, m, d)
        for y in (1900, 2000, 2023, 2024)
        for m in range(14)
        for d in range(33)
    ]
    texts = [f"{y:04d}{m:02d}{d:02d}000000" for y, m, d in days]
    expected = [
        1 <= m <= 12 and 1 <= d <= calendar.monthrange(y, m)[1] for y, m, d in days
    ]
    assert (
        evaluate_expression(spark, expr(LOCAL_DATETIME.matches_sql("v")), texts)
        == expected
    )


@pytest.mark.parametrize(
    ("form", "decimal", "padded"),
    [
        (NUMBER, None, None),
        (INTEGER, UNREADABLE, None),
        (TEXT, "-99.0", " -099"),
        (TIMESTAMP, UNREADABLE, UNREADABLE),
    ],
)
def test_sentinel_matches_numeric_types_by_value_and_others_as_text(
    spark, form, decimal, padded
):
    field = Field("n", "v", form, sentinel=True)
    assert_parses(spark, field, {"-99": None, "-99.0": decimal, " -099": padded})


def test_embedded_delimiter_is_not_treated_as_field_boundary(spark):
    fields = [Field("a", "a", INTEGER), Field("b", "b", INTEGER)]
    df = create_df(
        spark, "a string, b string", [("1;2", None), ("1;2", ""), ("1", "2")]
    )
    assert collect_dicts(df.filter(all_parseable(fields))) == [{"a": "1", "b": "2"}]


def test_round_to_integer_is_exact_and_rounds_half_away_from_zero(spark):
    cases = {
        "2.5": 3,
        "-2.5": -3,
        " 1.0 ": 1,
        "0.4" + "9" * 50: 0,
        "9" * 18 + ".5": 10**18,
    }
    assert evaluate_expression(spark, round_to_integer("v"), cases) == list(
        cases.values()
    )


def test_days_and_hours_are_half_open_intervals(spark):
    timestamps = [
        utc("17 15:59:59.999999"),
        utc("17 16:00"),
        datetime(1969, 12, 31, 23, 59),
    ]

    def evaluate(column):
        return evaluate_expression(spark, column, timestamps, "timestamp")

    assert evaluate(clock.local_day("v")) == [
        date(2026, 5, 17),
        date(2026, 5, 18),
        date(1970, 1, 1),
    ]
    assert evaluate(clock.utc_day("v")) == [
        date(2026, 5, 17),
        date(2026, 5, 17),
        date(1969, 12, 31),
    ]
    assert evaluate(clock.local_hour("v")) == [23, 0, 7]
    assert evaluate(clock.is_weekend("v")) == [True, False, False]
    assert evaluate(clock.hour_start("v"))[::2] == [
        utc("17 15:00"),
        datetime(1969, 12, 31, 23),
    ]
    assert evaluate(clock.seconds_between("TIMESTAMP'2026-05-17T16:00:00Z'", "v"))[
        :2
    ] == [-1, 0]


def test_landing_paths_use_local_time(spark):
    timestamps = [utc("17 16:30:05.999"), datetime(2026, 3, 7, 18, 30)]
    assert evaluate_expression(
        spark, landing_path("bike", "v"), timestamps, "timestamp"
    ) == [
        "bike_raw/2026/05/18/20260518_003005.json",
        "bike_raw/2026/03/08/20260308_023000.json",
    ]


def test_file_kind_and_day_are_parsed_only_from_valid_paths(spark):
    invalid_paths = [
        "bike_raw/2026/02/30/a.json",
        "bike_raw/2026/05/18/.json",
        "bike_raw/2026/05/18/a/b.json",
        "bike_raw/2026/05/18/a.JSON",
        "bike_raw/2026/05/18/a.json\n",
        "old/bike_raw/2026/05/18/a.json",
    ]
    paths = ["weather_raw/2024/02/29/a b.json", *invalid_paths]
    assert evaluate_expression(spark, file_kind("v"), paths) == ["weather"] + [
        None
    ] * len(invalid_paths)
    assert evaluate_expression(spark, folder_day("v"), paths) == [date(2024, 2, 29)] + [
        None
    ] * len(invalid_paths)


def test_generated_keys_are_deterministic_and_distinct(spark):
    df = create_df(spark, "a bigint, b bigint", [(1, 23), (1, 23), (12, 3), (None, 3)])
    keys = collect_dicts(
        df.select(surrogate_key("a", "b"), stable_uuid("a", "b")).toDF(*"rs")
    )
    assert keys[0]["r"] == keys[1]["r"] != keys[2]["r"] and keys[3]["r"] is None
    assert keys[0]["s"] == keys[1]["s"] != keys[2]["s"]


def test_computes_great_circle_distances(spark):
    points = [
        (0.0, 179.5, 0.0, -179.5),
        (24.0, 121.0, 24.0, 121.0),
        (10.0, 0.0, -10.0, 180.0),
    ]
    df = create_df(spark, "a double, b double, c double, d double", points)
    distances = [distance for (distance,) in df.select(distance_m(*"abcd")).collect()]
    assert distances == pytest.approx([111_194.93, 0, 20_015_086.8])
