"""Bike and weather feed definitions: raw tables and source-to-model column mappings."""

import re
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from dockwind.functions.forms import (
    LOCAL_DATETIME,
    TIMESTAMP,
    INTEGER,
    NUMBER,
    TEXT,
    Field,
    ValueFormat,
)
from dockwind.sources.tables import read_table

# Path prefix for fields inside the array that staging explodes.
ELEMENT = "element"


@dataclass(frozen=True)
class Feed:
    """A feed's raw table, the array that staging explodes, and the fields that it extracts.

    `labels` are the descriptive text columns. `shared_fields` are common to the array's elements,
    so they are parsed before it is exploded.
    """

    kind: str
    table: str
    row_id: str
    list_path: str
    place: str
    element_filter: str
    instant: str
    fields: tuple[Field, ...]
    labels: tuple[str, ...]
    shared_fields: tuple[str, ...] = ()

    @property
    def keys(self) -> tuple[str, str]:
        """The natural key of a reading: station and event time."""
        return "station_id", self.instant

    def field(self, name: str) -> Field:
        return {field.name: field for field in self.fields}[name]

    def with_labels(self, *labels: str) -> "Feed":
        """Return a copy that prunes the descriptive text columns (the widest), except `labels`."""
        dropped = set(self.labels) - set(labels)
        return replace(
            self, fields=tuple(f for f in self.fields if f.name not in dropped)
        )

    @property
    def paths(self) -> list[str]:
        """The column paths that staging reads from the raw table."""
        field_paths = [
            re.sub(rf"^{ELEMENT}\b", self.list_path, field.path)
            for field in self.fields
        ]
        return [self.row_id, "feed_id", "landed_at", *field_paths]

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return read_table(spark, data_dir, self.table, self.paths)

    def lineage(self, df: DataFrame) -> list[str]:
        """Return the lineage columns in `df`, including the source file for file-based loads."""
        candidates = (
            self.row_id,
            "file_id",
            "line_no",
            "feed_id",
            "landed_at",
            "folder_day",
        )
        return [name for name in candidates if name in df.columns]

    def delivery_order(self, staged: DataFrame) -> list[str]:
        """Return the columns that sort staged rows into delivery order."""
        candidates = ("landed_at", self.row_id, "file_id", "line_no", self.place)
        return [name for name in candidates if name in staged.columns]


BIKE = Feed(
    kind="bike",
    table="bike_snapshots",
    row_id="snapshot_id",
    list_path="retval",
    place="entry_no",
    element_filter="true",
    instant="api_request_at",
    labels=("station_name", "district", "address", "city"),
    shared_fields=("api_request_at",),
    # Map model column names to their source paths in the bike feed.
    fields=(
        Field("station_id", "element.sno", INTEGER),
        Field("station_name", "element.sna"),
        Field("district", "element.sarea"),
        Field("latitude", "element.lat", NUMBER),
        Field("longitude", "element.lng", NUMBER),
        Field("api_request_at", "updated_at", TIMESTAMP),
        Field("data_updated_at", "element.mday", LOCAL_DATETIME),
        Field("available_bikes", "element.sbi", INTEGER),
        Field("empty_docks", "element.bemp", INTEGER),
        Field("total_docks", "element.tot", INTEGER),
        Field("address", "element.ar"),
        Field("is_active", "element.act"),
        Field("electric_bikes", "element.sbi_detail.eyb", INTEGER),
        Field("normal_bikes", "element.sbi_detail.yb2", INTEGER),
        Field("city", "element.scity"),
    ),
)


def _measure_field(name: str, path: str, value_format: ValueFormat = NUMBER) -> Field:
    return Field(name, f"weatherelement.{path}", value_format, sentinel=True)


_DAILY_LOW_PATH = "DailyExtreme.DailyLow.TemperatureInfo"
_DAILY_HIGH_PATH = "DailyExtreme.DailyHigh.TemperatureInfo"

WEATHER = Feed(
    kind="weather",
    table="weather_records",
    row_id="record_id",
    list_path="geoinfo.Coordinates",
    place="coordinate_no",
    element_filter="element.CoordinateName = 'WGS84'",
    instant="observation_timestamp",
    labels=(
        "station_name",
        "town_name",
        "county_name",
        "visibility_description",
        "weather_description",
    ),
    # Map model column names to their source paths in the weather feed.
    fields=(
        Field("station_id", "stationid"),
        Field("station_name", "stationname"),
        Field("town_name", "geoinfo.TownName"),
        Field("county_name", "geoinfo.CountyName"),
        Field("town_code", "geoinfo.TownCode", INTEGER, sentinel=True),
        Field("county_code", "geoinfo.CountyCode", INTEGER, sentinel=True),
        Field("station_altitude", "geoinfo.StationAltitude", NUMBER, sentinel=True),
        Field("coordinate_name", "element.CoordinateName"),
        Field("latitude", "element.StationLatitude", NUMBER, sentinel=True),
        Field("longitude", "element.StationLongitude", NUMBER, sentinel=True),
        Field("observation_timestamp", "obstime.DateTime", TIMESTAMP),
        _measure_field("visibility_description", "VisibilityDescription", TEXT),
        _measure_field("air_temperature", "AirTemperature"),
        _measure_field("air_pressure", "AirPressure"),
        _measure_field("relative_humidity", "RelativeHumidity"),
        _measure_field("wind_speed", "WindSpeed"),
        _measure_field("wind_direction", "WindDirection"),
        _measure_field("uv_index", "UVIndex", INTEGER),
        _measure_field("sunshine_duration", "SunshineDuration"),
        _measure_field("precipitation", "Now.Precipitation"),
        _measure_field("weather_description", "Weather", TEXT),
        _measure_field("daily_low_temp", f"{_DAILY_LOW_PATH}.AirTemperature"),
        _measure_field(
            "daily_low_temp_at", f"{_DAILY_LOW_PATH}.Occurred_at.DateTime", TIMESTAMP
        ),
        _measure_field("daily_high_temp", f"{_DAILY_HIGH_PATH}.AirTemperature"),
        _measure_field(
            "daily_high_temp_at", f"{_DAILY_HIGH_PATH}.Occurred_at.DateTime", TIMESTAMP
        ),
        _measure_field("peak_gust_speed", "GustInfo.PeakGustSpeed"),
        _measure_field("gust_direction", "GustInfo.Occurred_at.WindDirection"),
        _measure_field("gust_occurred_at", "GustInfo.Occurred_at.DateTime", TIMESTAMP),
        _measure_field("max_10min_avg_wind_speed", "Max10MinAverage.WindSpeed"),
        _measure_field(
            "max_10min_avg_wind_direction", "Max10MinAverage.Occurred_at.WindDirection"
        ),
        _measure_field(
            "max_10min_avg_wind_at", "Max10MinAverage.Occurred_at.DateTime", TIMESTAMP
        ),
    ),
)

FEEDS = (BIKE, WEATHER)
