"""Input tables full of edge cases. All of it is made up, and much is corrupted on purpose.

Times cluster on the limits that the queries use (exactly 10, 15, 30 and 60 minutes, a microsecond
either side, midnight). Stations share positions, straddle the date line and have extreme ids.
"""

import json
import re
from copy import deepcopy
from datetime import datetime, timedelta
from itertools import count
from random import Random

from tests import builders as make

MICROSECOND = timedelta(microseconds=1)
BIG_ID = 999_999_999_999_999_990
BIKE_POSITIONS = {
    **{
        number: (f"{24 + 0.0031 * number:.4f}", f"121.000{number}")
        for number in range(1, 8)
    },
    **dict.fromkeys((20, 21, 22, -5), ("24.0035", "121.0021")),
    **dict.fromkeys((BIG_ID, BIG_ID + 1), ("24.0061", "121.0043")),
    30: ("-16.5", "179.9991"),
    31: ("-16.5002", "-179.9987"),
    32: ("89.9991", "10"),
    33: ("89.9993", "-165"),
    40: ("0", "0"),
    41: ("95", "121"),
}
WEATHER_POSITIONS = {
    **{
        f"W{n}": (f"{24 + 0.0113 * n * n / 3:.4f}", f"{121 + 0.007 * n:.3f}")
        for n in range(9)
    },
    **dict.fromkeys(("w1", "W1 ", "測", "😀", ""), ("24.0071", "121.013")),
    "FAR": ("-17.2", "-178.4"),
    "LOST": ("0", "0"),
}
COUNTIES = [
    "Coast",
    "Coast",
    "coast",
    "007",
    "",
    None,
    " a/b=c ",
    "__HIVE_DEFAULT_PARTITION__",
]
DIRTY_VALUES = [None, None, "", "-99", "-99", "-99.0", "2.5", "-98.5", " 7 "]
DIRTY_VALUES += ["NaN", "1e3", "９", "-1", "1;1"]
MALFORMED_BODIES = [
    None,
    "",
    "<html>busy</html>",
    '{"retVal": [',
    "[]",
    '{"a": 1} {"a": 2}',
    "{}",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    return {
        "bike_snapshots": _with_duplicates(rng, _generate_snapshots(rng)),
        "weather_records": _with_duplicates(rng, _generate_records(rng)),
        "landed_files": _files(rng),
        "weather_polls": _generate_polls(rng),
        "bike_fetches": _generate_fetches(rng),
    }


def _generate_timestamps(rng: Random, per_day: int) -> list[datetime]:
    """Generate bursts of timestamps that cross local midnight, or UTC midnight on the last day."""
    timestamps = []
    for start in ("14 14:00", "15 14:30", "17 22:00"):
        ts = make.utc(start)
        for _ in range(per_day):
            ts += timedelta(minutes=rng.choice([5, 10, 10, 10, 10, 10, 15, 30, 30, 60]))
            timestamps.append(ts + MICROSECOND * rng.choice([0] * 10 + [1, -1]))
    return timestamps


def _random_landing_time(rng: Random, ts: datetime) -> datetime:
    return ts + timedelta(minutes=rng.choice([0, 1, 1, 2] * 6 + [-20, 120, 121, 1500]))


def _random_timestamp_text(rng: Random, ts: datetime) -> str | None:
    valid_texts = [make.to_local_iso(ts)] * 30 + [f"{ts.isoformat()}Z"] * 5
    return rng.choice([*valid_texts, None, "2026-02-30T00:00:00Z"])


def _maybe_corrupt(rng: Random, value: object, rate: float) -> object:
    if rng.random() < rate:
        return rng.choice(DIRTY_VALUES) if isinstance(value, str) else None
    if isinstance(value, dict):
        return {key: _maybe_corrupt(rng, item, rate) for key, item in value.items()}
    if isinstance(value, list):
        return [_maybe_corrupt(rng, item, rate) for item in value]
    return value


def _generate_bike_entries(rng: Random, ts: datetime) -> list[dict]:
    entries = []
    for station_id, (latitude, longitude) in BIKE_POSITIONS.items():
        docks = 40 if station_id in (7, 21) else 15
        for _ in range(rng.choice([1] * 8 + [0, 2])):
            bikes = rng.choice([0, 0, 0, 1, 3, 7, 12, docks, docks])
            local_ts = ts + timedelta(
                hours=8, seconds=rng.choice([5, 0, -30, -1800, -1801])
            )
            base_entry = make.entry(
                station_id,
                bikes,
                lat=latitude,
                lng=longitude,
                tot=str(docks),
                bemp=str(docks - bikes - rng.choice([0, 0, 0, 0, 1])),
                mday=f"{local_ts:%Y%m%d%H%M%S}",
                scity=["Port", "port", None][station_id % 3],
                sarea=["North", None][station_id % 2],
            )
            entries.append(_maybe_corrupt(rng, base_entry, 0.01))
    return entries


def _generate_weather_stations(
    rng: Random, ts: datetime, sample_fraction: float
) -> list[dict]:
    stations = []
    for index, (station_id, position) in enumerate(WEATHER_POSITIONS.items()):
        if rng.random() > sample_fraction:
            continue
        is_stuck = index % 4 == 0
        temperature = (
            "20.0" if is_stuck else rng.choice(["20.1", "20.1", "25.1", "25.2", "-99"])
        )
        observation = make.station(
            station_id,
            _random_timestamp_text(rng, ts),
            county=COUNTIES[index % len(COUNTIES)],
            position=position,
            AirTemperature=temperature,
            Weather=rng.choice(["小雨", "大雨", "晴朗", "-99"]),
            Now={"Precipitation": rng.choice(["0.0", "0.5", "3.5", "12.0", "-98.0"])},
            WindSpeed=rng.choice(["0", "0.4", "0.5", "3", "7.9", "8"]),
            WindDirection=rng.choice(
                ["0", "22.5", "337.4", "337.5", "360", "990", "180"]
            ),
            RelativeHumidity=rng.choice(["0", "55", "100", "101"]),
        )
        coordinates = observation["GeoInfo"]["Coordinates"]
        wgs84 = coordinates[1]
        coordinates[1:] = rng.choice(
            [[wgs84]] * 30
            + [[], [wgs84, wgs84], [wgs84 | {"CoordinateName": " wgs84"}]]
        )
        stations.append(
            {
                key: _maybe_corrupt(rng, value, 0.003)
                for key, value in observation.items()
            }
        )
    return stations


def _generate_snapshots(rng: Random) -> list[dict]:
    timestamps = _generate_timestamps(rng, 24)
    timestamps += rng.sample(timestamps, 8)
    rng.shuffle(timestamps)
    return [
        make.build_snapshot_row(
            snapshot_id,
            _random_landing_time(rng, ts),
            _random_timestamp_text(rng, ts),
            rng.choice([_generate_bike_entries(rng, ts)] * 20 + [None, []]),
        )
        | {"feed_id": snapshot_id % 2}
        for snapshot_id, ts in enumerate(timestamps)
    ]


def _generate_records(rng: Random) -> list[dict]:
    timestamps = _generate_timestamps(rng, 24)
    observations = [
        (ts, station)
        for ts in timestamps + rng.sample(timestamps, 8)
        for station in _generate_weather_stations(rng, ts, 0.97)
    ]
    rng.shuffle(observations)
    return [
        make.build_record_row(record_id, _random_landing_time(rng, ts), station)
        | {"feed_id": record_id % 3}
        for record_id, (ts, station) in enumerate(observations)
    ]


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    return rows + deepcopy(rng.choices(rows, k=len(rows) // 8))


def _generate_body(
    rng: Random, kind: str, ts: datetime, malformed_rate: float
) -> str | None:
    if rng.random() < malformed_rate:
        return rng.choice(MALFORMED_BODIES)
    if kind == "bike":
        body = make.bike_body(
            _random_timestamp_text(rng, ts),
            *rng.sample(_generate_bike_entries(rng, ts), 3),
        )
    else:
        stations = _generate_weather_stations(rng, ts, 0.15) + rng.choice(
            [[], [], [], [None]]
        )
        body = make.build_weather_body(_random_timestamp_text(rng, ts), *stations)
    if rng.random() < 0.3:
        body = re.sub(r'": "(-?[1-9]\d{0,13}(?:\.\d*[1-9])?)"', r'": \1', body)
    extra = json.dumps(rng.choice([True, 1, 1.5, None, [[1], [2.5]], {"@x": "y"}]))
    return f'{body[:-1]}, "extra": {extra}}}' if rng.random() < 0.2 else body


def _files(rng: Random) -> list[dict]:
    files, ids = [], count()
    for ts in _generate_timestamps(rng, 14):
        for kind in ("bike", "weather") if ts.day != 18 else ("weather",):
            body = _generate_body(rng, kind, ts, 0.08)
            landed_at = ts + timedelta(minutes=rng.choice([1] * 12 + [600]))
            file = make.build_landed_file_row(
                next(ids), kind, landed_at, body, rng.randrange(3)
            )
            path = file["file_path"]
            invalid_paths = [
                f"old/{path}",
                f"{path}\n",
                path.replace("05/1", "02/3"),
                path.upper(),
            ]
            files.append(file | {"file_path": rng.choice([path] * 40 + invalid_paths)})
    return files


def _generate_polls(rng: Random) -> list[dict]:
    timestamps = _generate_timestamps(rng, 15) * 2
    rng.shuffle(timestamps)
    polls = []
    for poll_id, ts in enumerate(timestamps):
        sent_at = ts - timedelta(minutes=rng.choice([0, 0, 10, 10, 30]))
        body = _generate_body(rng, "weather", sent_at, 0.1)
        status = rng.choice([200] * 9 + [201, None])
        polls.append(make.build_poll_row(poll_id, ts, body, status, poll_id % 2))
    return polls


def _generate_fetches(rng: Random) -> list[dict]:
    attempts = [
        (run_id, attempt, ts)
        for run_id, ts in enumerate(_generate_timestamps(rng, 15))
        for attempt in rng.choices(range(7), k=rng.randint(1, 4))
    ]
    rng.shuffle(attempts)
    fetches = []
    for fetch_id, (run_id, attempt, ts) in enumerate(attempts):
        body = _generate_body(rng, "bike", ts, 0.2)
        status = rng.choice([200, 200, 399, 400, None])
        fetches.append(
            make.build_fetch_row(
                fetch_id, run_id, attempt, ts, body, status, fetch_id % 2
            )
        )
    return fetches
