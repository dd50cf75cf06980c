"""Declared schemas for the feeds' API responses and the input tables.

Every leaf field of a response is a string, because the feeds quote numbers inconsistently.
Casting is left to staging, where an unparseable value can be quarantined with a rejection reason.
"""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _record(*string_fields: str, **typed_fields: DataType) -> StructType:
    field_types = dict.fromkeys(string_fields, StringType()) | typed_fields
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


# The field names below match the keys in the feeds' JSON responses.
BIKE_ENTRY = _record(
    *"sno sna snaen sarea sareaen scity scityen ar aren lat lng mday tot sbi bemp act".split(),
    sbi_detail=_record("yb2", "eyb"),
)
BIKE_RESPONSE = _record("updated_at", "retCode", retVal=ArrayType(BIKE_ENTRY))

_WIND_OCCURRENCE = _record("WindDirection", "DateTime")
_EXTREME = _record(
    TemperatureInfo=_record("AirTemperature", Occurred_at=_record("DateTime"))
)
_COORDINATE = _record(
    "CoordinateName", "CoordinateFormat", "StationLatitude", "StationLongitude"
)
WEATHER_STATION = _record(
    "StationId",
    "StationName",
    ObsTime=_record("DateTime"),
    GeoInfo=_record(
        *"StationAltitude CountyName TownName CountyCode TownCode".split(),
        Coordinates=ArrayType(_COORDINATE),
    ),
    WeatherElement=_record(
        *"Weather VisibilityDescription SunshineDuration WindDirection WindSpeed".split(),
        *"AirTemperature RelativeHumidity AirPressure UVIndex".split(),
        Now=_record("Precipitation"),
        Max10MinAverage=_record("WindSpeed", Occurred_at=_WIND_OCCURRENCE),
        GustInfo=_record("PeakGustSpeed", Occurred_at=_WIND_OCCURRENCE),
        DailyExtreme=_record(DailyHigh=_EXTREME, DailyLow=_EXTREME),
    ),
)
WEATHER_RESPONSE = _record(
    cwaopendata=_record("sent", dataset=_record(Station=ArrayType(WEATHER_STATION)))
)
RESPONSE_SCHEMAS = {"bike": BIKE_RESPONSE, "weather": WEATHER_RESPONSE}
WEATHER_VERSION_PATH = "cwaopendata.sent"
WEATHER_STATIONS_PATH = "cwaopendata.dataset.Station"

_ID, _INSTANT = LongType(), TimestampType()
TABLE_SCHEMAS = {
    "weather_polls": _record(
        poll_id=_ID,
        feed_id=_ID,
        polled_at=_INSTANT,
        http_status=IntegerType(),
        body=StringType(),
    ),
    "bike_fetches": _record(
        fetch_id=_ID,
        feed_id=_ID,
        run_id=_ID,
        attempt=IntegerType(),
        fetched_at=_INSTANT,
        http_status=IntegerType(),
        body=StringType(),
    ),
    "landed_files": _record(
        file_id=_ID,
        feed_id=_ID,
        file_path=StringType(),
        landed_at=_INSTANT,
        body=StringType(),
    ),
    "bike_snapshots": _record(
        snapshot_id=_ID,
        feed_id=_ID,
        landed_at=_INSTANT,
        **{field.name.lower(): field.dataType for field in BIKE_RESPONSE},
    ),
    "weather_records": _record(
        record_id=_ID,
        feed_id=_ID,
        landed_at=_INSTANT,
        **{field.name.lower(): field.dataType for field in WEATHER_STATION},
    ),
}
FILE_HEADER = _record(
    file_id=_ID, feed_id=_ID, file_path=StringType(), landed_at=_INSTANT
)
STATION_LINE_HEADER = _record(
    file_id=_ID,
    feed_id=_ID,
    cleaned_path=StringType(),
    landed_at=_INSTANT,
    line_no=IntegerType(),
)


def get_table_schema(name: str, paths: list[str] | None = None) -> StructType:
    """Return an input table's schema, optionally pruned to the nested `paths`.

    Spark does not prune the fields of an exploded array, so readers specify the ones they use.
    """
    return (
        TABLE_SCHEMAS[name]
        if paths is None
        else prune_schema(TABLE_SCHEMAS[name], paths)
    )


def prune_schema(schema: StructType, paths: list[str]) -> StructType:
    """Prune a schema to the given dotted field paths. Array elements add no path segment."""

    def prune(data_type: DataType, path: str) -> DataType:
        if path in paths:
            return data_type
        if isinstance(data_type, ArrayType):
            return ArrayType(prune(data_type.elementType, path))
        pruned = StructType()
        for field in data_type:
            field_path = f"{path}.{field.name}".lstrip(".")
            if any(f"{requested}.".startswith(f"{field_path}.") for requested in paths):
                pruned.add(field.name, prune(field.dataType, field_path))
        return pruned

    return prune(schema, "")
