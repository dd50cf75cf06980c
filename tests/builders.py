"""Builders for small test inputs. All stations, places and values are synthetic."""

import json
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dockwind.sources.schemas import TABLE_SCHEMAS

LOCAL_TZ = timezone(timedelta(hours=8))


def utc(text: str) -> datetime:
    """Parse `DD HH:MM[:SS]` as a UTC datetime in May 2026, naive to match collected results."""
    return datetime.fromisoformat(f"2026-05-{text}")


def to_local_iso(ts: datetime) -> str:
    return ts.replace(tzinfo=UTC).astimezone(LOCAL_TZ).isoformat()


def entry(sno: object = 1, sbi: object = 5, **overrides: object) -> dict:
    """Build one station entry of a bike API response."""
    return {
        "sno": None if sno is None else str(sno),
        "sna": f"Dock {sno}",
        "sarea": "North",
        "scity": "Port",
        "ar": "1 Quay Road",
        "lat": "24.1",
        "lng": "120.6",
        "mday": "20260518045955",
        "tot": "14",
        "sbi": None if sbi is None else str(sbi),
        "bemp": "9",
        "act": "1",
        "sbi_detail": {"yb2": "4", "eyb": "1"},
    } | overrides


def station(
    station_id: str | None = "W1",
    at: str | None = "2026-05-18T05:00:00+08:00",
    *,
    county: str | None = "Coast",
    position: tuple[str, str] = ("24.1", "120.6"),
    **measurements: object,
) -> dict:
    """Build one station observation of a weather API response."""
    coordinates = [
        {
            "CoordinateName": name,
            "StationLatitude": latitude,
            "StationLongitude": longitude,
        }
        for name, (latitude, longitude) in {
            "TWD67": ("x", "y"),
            "WGS84": position,
        }.items()
    ]
    occurred_at = {"WindDirection": "90", "DateTime": at}
    extreme = {"AirTemperature": "28.1", "Occurred_at": {"DateTime": at}}
    return {
        "StationId": station_id,
        "StationName": f"Mast {station_id}",
        "ObsTime": {"DateTime": at},
        "GeoInfo": {
            "Coordinates": coordinates,
            "StationAltitude": "84.0",
            "CountyName": county,
            "TownName": "Bay",
            "CountyCode": "66000",
            "TownCode": "-99",
        },
        "WeatherElement": {
            "Weather": "-99",
            "VisibilityDescription": "far",
            "SunshineDuration": "1.5",
            "Now": {"Precipitation": "0.0"},
            "WindDirection": "120.0",
            "WindSpeed": "0.7",
            "AirTemperature": "25.0",
            "RelativeHumidity": "81",
            "AirPressure": "1003.2",
            "UVIndex": "0",
            "Max10MinAverage": {"WindSpeed": "1.2", "Occurred_at": dict(occurred_at)},
            "GustInfo": {"PeakGustSpeed": "3.4", "Occurred_at": dict(occurred_at)},
            "DailyExtreme": {
                "DailyHigh": {"TemperatureInfo": dict(extreme)},
                "DailyLow": {"TemperatureInfo": extreme | {"AirTemperature": "21.0"}},
            },
        }
        | measurements,
    }


def bike_body(at: str | None, *entries: dict | None) -> str:
    return json.dumps(
        {"updated_at": at, "retCode": 1, "retVal": entries}, ensure_ascii=False
    )


def build_weather_body(sent_at: str | None, *stations: dict | None) -> str:
    envelope = {
        "@xmlns": "urn:made-up",
        "sent": sent_at,
        "dataset": {"Station": stations},
    }
    return json.dumps({"cwaopendata": envelope}, ensure_ascii=False)


def build_snapshot_row(
    snapshot_id: int, landed_at: datetime, at: str | None, entries: list | None
) -> dict:
    row = {"snapshot_id": snapshot_id, "feed_id": 1, "landed_at": landed_at}
    return row | {"updated_at": at, "retcode": "1", "retval": entries}


def build_record_row(record_id: int, landed_at: datetime, observation: dict) -> dict:
    row = {"record_id": record_id, "feed_id": 1, "landed_at": landed_at}
    return row | {key.lower(): value for key, value in observation.items()}


def build_landed_file_row(
    file_id: int, kind: str, landed_at: datetime, body: str | None, feed_id=1
) -> dict:
    path = f"{kind}_raw/{landed_at + timedelta(hours=8):%Y/%m/%d}/{file_id}.json"
    row = {"file_id": file_id, "feed_id": feed_id, "file_path": path}
    return row | {"landed_at": landed_at, "body": body}


def build_poll_row(
    poll_id: int, at: datetime, body: str | None, status: int | None = 200, feed_id=1
) -> dict:
    row = {"poll_id": poll_id, "feed_id": feed_id, "polled_at": at}
    return row | {"http_status": status, "body": body}


def build_fetch_row(
    fetch_id: int,
    run_id: int,
    attempt: int,
    at: datetime,
    body: str | None,
    status=200,
    feed_id=1,
) -> dict:
    row = {
        "fetch_id": fetch_id,
        "feed_id": feed_id,
        "run_id": run_id,
        "attempt": attempt,
    }
    return row | {"fetched_at": at, "http_status": status, "body": body}


def build_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[table_name]))


def table(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the schema of the named input table."""
    return spark.createDataFrame(
        build_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def create_df(spark: SparkSession, schema_ddl: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from tuples, treating naive datetimes as UTC."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write every input table to `data_dir` as Parquet; omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            build_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)
