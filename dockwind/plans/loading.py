"""Load the daily folders of the landing zone into the nested raw tables."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, posexplode_outer

from dockwind.errors import MalformedFileError, MissingDayError
from dockwind.functions.json_text import parse
from dockwind.functions.paths import cleaned_path
from dockwind.models.feeds import BIKE, WEATHER, Feed
from dockwind.models.raw import to_raw_bike_rows, raw_rows, to_raw_weather_rows
from dockwind.sources.json_lines import JsonLines
from dockwind.sources.landing_zone import LandingZone, load_day
from dockwind.sources.schemas import (
    BIKE_RESPONSE,
    STATION_LINE_HEADER,
    WEATHER_STATION,
    WEATHER_STATIONS_PATH,
    prune_schema,
)
from dockwind.sources.tables import read_table
from dockwind.store import Store, Table
from dockwind.workspace import run_concurrently, new_folder

CLEANED_WEATHER = JsonLines("weather_cleaned", STATION_LINE_HEADER, "station_json")


def raw_table(feed: Feed) -> Table:
    return Table(feed.table)


def malformed_table(kind: str) -> Table:
    return Table(
        f"{kind}_malformed_files", partition_by=("folder_day",), cluster_by=("file_id",)
    )


def rejected_table(kind: str) -> Table:
    return Table(
        f"{kind}_rejected_rows", partition_by=("folder_day",), cluster_by=("file_id",)
    )


def quarantine_malformed(
    zone: LandingZone, store: Store, days: Sequence[date], strict: bool = False
) -> None:
    """Quarantine the malformed files for `days`; if `strict`, raise when there are any."""
    table = malformed_table(zone.kind)
    store.replace_partitions(table, zone.answers.malformed(zone, days), days)
    if strict and (
        malformed := store.read(table, days).select("feed_id", "file_path").first()
    ):
        raise MalformedFileError(
            f"{malformed.file_path} of feed {malformed.feed_id} is malformed"
        )


def clean_weather(zone: LandingZone, store: Store, days: Sequence[date]) -> None:
    """Overwrite `days` in the cleaned zone with one station per line, without the envelope."""
    stations = (
        zone.answers.lists(zone, days, WEATHER_STATIONS_PATH)
        # A plain explode would make Spark recompute the array for an inferred filter on its size.
        .select("*", posexplode_outer("body"))
        .filter("pos IS NOT NULL")
        .withColumns(
            {
                "cleaned_path": cleaned_path("file_path"),
                "line_no": col("pos") + 1,
                "station_json": coalesce("col", lit("null")),
            }
        )
    )
    lines = CLEANED_WEATHER.encode(
        stations, col("plain") & col("station_json").startswith("{")
    )
    store.replace_partitions(CLEANED_WEATHER.table, lines, days)


def load_raw(
    zone: LandingZone, store: Store, days: Sequence[date], strict: bool = False
) -> None:
    """Overwrite the zone's raw table with the data for `days`; weather is cleaned first."""

    def overwrite_raw_table() -> None:
        if zone.kind == BIKE.kind:
            responses = zone.answers.documents(zone, days, BIKE_RESPONSE)
            store.replace(raw_table(BIKE), to_raw_bike_rows(responses, "body"))
        else:
            clean_weather(zone, store, days)
            stations = CLEANED_WEATHER.documents(store, days, WEATHER_STATION)
            store.replace(
                raw_table(WEATHER), to_raw_weather_rows(stations, "station_json")
            )

    run_concurrently(
        store.spark,
        overwrite_raw_table,
        lambda: quarantine_malformed(zone, store, days, strict),
    )


def load_previous_day(
    zone: LandingZone, store: Store, run_date: date, strict: bool = False
) -> None:
    """Run `load_raw` for the day before `run_date`; raise `MissingDayError` if it has no files."""
    day = load_day(run_date)
    if day not in zone.folder_days():
        raise MissingDayError(f"no {zone.kind} files have landed for {day}")
    load_raw(zone, store, [day], strict)


def _populate_landing_zone(
    spark: SparkSession, data_dir: str, feed: Feed
) -> LandingZone:
    zone = LandingZone(spark, new_folder(spark, "landing"), feed.kind)
    return zone.deposit(read_table(spark, data_dir, "landed_files"))


def _snapshot_daily_loads(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Load each day in turn and return the union of the raw table's snapshots after each load."""
    zone = _populate_landing_zone(spark, data_dir, feed)
    store = Store(spark, new_folder(spark, "warehouse"))
    snapshots = [raw_rows(feed, zone.files([]))]
    for day in zone.folder_days():
        load_raw(zone, store, [day])
        store.publish()
        snapshots.append(store.read(raw_table(feed)))
    return reduce(DataFrame.unionByName, snapshots).withColumnRenamed(
        "folder_day", "load_day"
    )


def weather_clean_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip the envelope from all landed weather files and return the cleaned zone."""
    zone = _populate_landing_zone(spark, data_dir, WEATHER)
    days = zone.folder_days()
    with Store(spark, new_folder(spark, "warehouse")) as store:
        run_concurrently(
            spark,
            lambda: quarantine_malformed(zone, store, days),
            lambda: clean_weather(zone, store, days),
        )
    key_fields = parse(
        "station_json", prune_schema(WEATHER_STATION, ["StationId", "ObsTime"])
    )
    return (
        CLEANED_WEATHER.texts(store)
        .withColumn("station", key_fields)
        .selectExpr(
            "file_id",
            "feed_id",
            "line_no",
            "cleaned_path",
            "station.StationId AS station_id",
            "station.ObsTime.DateTime AS observed_text",
            "station_json",
        )
    )


def bike_raw_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw bike table's entries after each daily load; entry 0 marks an empty file."""
    return (
        _snapshot_daily_loads(spark, data_dir, BIKE)
        .selectExpr("*", "posexplode_outer(retval) AS (pos, entry)")
        .selectExpr(
            "load_day",
            "file_id",
            "coalesce(pos + 1, 0) AS entry_no",
            "updated_at",
            "retcode AS ret_code",
            *(f"entry.{name}" for name in ("sno", "sna", "mday", "sbi", "bemp", "tot")),
            "entry.sbi_detail.eyb",
        )
    )


def weather_raw_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw weather table's records after each daily load, with values left as strings."""
    output_fields = (
        "station_id",
        "station_name",
        "county_name",
        "observation_timestamp",
        "air_temperature",
        "precipitation",
        "daily_low_temp_at",
    )
    return _snapshot_daily_loads(spark, data_dir, WEATHER).selectExpr(
        "load_day",
        "file_id",
        "line_no",
        f"coalesce(array_size({WEATHER.list_path}), 0) AS coordinate_count",
        *(f"{WEATHER.field(name).path} AS {name}" for name in output_fields),
    )
