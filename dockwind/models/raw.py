"""Convert parsed API responses into nested raw rows for staging. Values remain strings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, posexplode
from pyspark.sql.types import StructType

from dockwind.functions.json_text import is_well_formed, parse
from dockwind.models.feeds import BIKE, Feed
from dockwind.sources.schemas import (
    RESPONSE_SCHEMAS,
    BIKE_RESPONSE,
    WEATHER_STATION,
    WEATHER_STATIONS_PATH,
)

_LINEAGE_COLUMNS = ("file_id", "feed_id", "landed_at", "folder_day")


def filter_well_formed(files: DataFrame) -> DataFrame:
    return files.filter(is_well_formed("body"))


def malformed(files: DataFrame) -> DataFrame:
    return files.filter(~is_well_formed("body"))


def to_raw_bike_rows(files: DataFrame, response_col: str) -> DataFrame:
    """Flatten the `response_col` struct into one raw row per file."""
    return files.selectExpr(
        *_LINEAGE_COLUMNS, *_flatten_struct_exprs(response_col, BIKE_RESPONSE)
    )


def to_raw_weather_rows(lines: DataFrame, station_col: str) -> DataFrame:
    """Flatten the `station_col` struct into one raw row per line."""
    return lines.selectExpr(
        *_LINEAGE_COLUMNS,
        "line_no",
        *_flatten_struct_exprs(station_col, WEATHER_STATION),
    )


def raw_rows(feed: Feed, files: DataFrame) -> DataFrame:
    """Parse each well-formed daily file's `body` into raw rows. Null stations yield null fields."""
    # Predicate pushdown duplicates a projected expression into each filter. Generator output is
    # never duplicated, so wrapping the parse in explode ensures each body is parsed exactly once.
    response = explode(array(parse("body", RESPONSE_SCHEMAS[feed.kind])))
    responses = filter_well_formed(files).withColumn("answer", response)
    if feed.kind == BIKE.kind:
        return to_raw_bike_rows(responses, "answer")
    stations = responses.select(
        *_LINEAGE_COLUMNS, posexplode(f"answer.{WEATHER_STATIONS_PATH}")
    )
    return to_raw_weather_rows(stations.withColumn("line_no", col("pos") + 1), "col")


def _flatten_struct_exprs(struct_col: str, schema: StructType) -> list[str]:
    return [f"{struct_col}.{name} AS {name.lower()}" for name in schema.names]
