"""Clean and load a collector's daily folders in place.

The collector keeps a folder per feed, named by feed id, with one file per API response at
`KIND_raw/YYYY/MM/DD/NAME.json`. The stations in a weather file are written as newline-delimited
JSON to the same path under `weather_cleaned`. Raw files are never modified.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    col,
    concat,
    concat_ws,
    current_timestamp,
    explode,
    expr,
    lit,
    octet_length,
    posexplode,
    split,
    transform,
    when,
    xxhash64,
)

from dockwind.errors import MalformedFileError
from dockwind.files import FileSystem
from dockwind.functions.json_text import is_well_formed, extract_array_elements, parse
from dockwind.functions.paths import cleaned_path
from dockwind.models.feeds import BIKE, FEEDS, WEATHER
from dockwind.models.raw import malformed, raw_rows, to_raw_weather_rows
from dockwind.plans.loading import raw_table
from dockwind.sources.answer_files import day_folder
from dockwind.sources.landing_zone import filter_day_files, load_day
from dockwind.sources.schemas import WEATHER_STATION, WEATHER_STATIONS_PATH
from dockwind.sources.task_files import read_file_content, list_file_names, write_files
from dockwind.store import Store, Table
from dockwind.workspace import checkpointed, run_concurrently, written

MALFORMED_FILES = Table("collector_malformed_files", partition_by=("folder_day",))


def load_collector(
    root: str, store: Store, run_on: date, strict: bool = False
) -> DataFrame:
    """Run `load_collector_day` for the day before `run_on`."""
    return load_collector_day(root, store, load_day(run_on), strict)


def load_collector_day(
    root: str, store: Store, day: date, strict: bool = False
) -> DataFrame:
    """Overwrite a day's cleaned files and both raw tables, and return a per-file load report.

    Malformed files are quarantined; if `strict`, they fail the load before any output is written.
    """
    uri = FileSystem(store.spark, root).uri(root)

    def with_body(df: DataFrame, path: str = "file_path") -> DataFrame:
        # Use explode so that the file is read once, however often `body` is referenced.
        body = read_file_content(uri, _feed_path(path)).cast("string")
        return df.withColumn("body", explode(array(body)))

    listing = _list_day_files(store, root, day)
    if strict:
        listing = checkpointed(listing)
        if (
            bad_file := malformed(with_body(listing))
            .select("feed_id", "file_path")
            .first()
        ):
            raise MalformedFileError(
                f"{bad_file.file_path} of feed {bad_file.feed_id} is malformed"
            )
    files = write_files(uri, _clean_files(with_body(listing)), keep=checkpointed)
    is_weather = expr("kind = 'weather'")
    is_loaded = expr("outcome = 'loaded'")
    malformed_files = files.filter("outcome = 'malformed'")

    def load_weather() -> None:
        cleaned_files = files.filter(is_weather & is_loaded)
        lines = array_remove(split("body", "\n"), "")
        stations = transform(lines, _parse_station)
        rows = with_body(cleaned_files, "cleaned_path").select(
            "*", posexplode(stations)
        )
        rows = rows.filter("col IS NOT NULL").withColumn("line_no", col("pos") + 1)
        store.replace(raw_table(WEATHER), to_raw_weather_rows(rows, "col"))

    bike_rows = raw_rows(BIKE, with_body(files.filter(~is_weather & is_loaded)))
    run_concurrently(
        store.spark,
        load_weather,
        lambda: store.replace(raw_table(BIKE), bike_rows),
        lambda: store.replace_partitions(
            MALFORMED_FILES, with_body(malformed_files), [day]
        ),
    )
    bike_ids, weather_ids = (
        store.read(raw_table(feed)).select("file_id") for feed in FEEDS
    )
    row_counts = bike_ids.union(weather_ids).groupBy("file_id").count()
    report = files.join(row_counts, "file_id", "left").selectExpr(
        *(
            "feed_id",
            "file_path",
            "kind",
            "folder_day AS load_day",
            "file_bytes",
            "outcome",
        ),
        *("cleaned_path", "coalesce(count, 0) AS raw_rows"),
    )
    return written(report)


def _clean_files(files: DataFrame) -> DataFrame:
    """Add each file's `outcome`, plus the `path` and `content` of its cleaned file, if any.

    Extracting the stations is expensive, so it is done once for both outcome and content.
    """
    is_weather = expr("kind = 'weather'")
    has_stations = expr("array_size(stations) > 0")
    stations = when(
        is_weather & col("sound"), extract_array_elements("body", WEATHER_STATIONS_PATH)
    )
    outcome = (
        when(~col("sound"), "malformed")
        .when(~is_weather | has_stations, "loaded")
        .otherwise("no_stations")
    )
    content = concat(array_join("stations", "\n"), lit("\n")).cast("binary")
    return (
        files.withColumn("sound", is_well_formed("body"))
        .withColumn("stations", stations)
        .withColumns(
            {"outcome": outcome, "file_bytes": octet_length("body").cast("bigint")}
        )
        .withColumn("cleaned_path", when(has_stations, cleaned_path("file_path")))
        .withColumns(
            {"path": _feed_path("cleaned_path"), "content": when(has_stations, content)}
        )
        .drop("body", "sound", "stations")
    )


def _feed_path(path: str) -> Column:
    return concat_ws("/", "feed_folder", path)


def _parse_station(line: Column) -> Column:
    return when(line.startswith("{"), parse(line, WEATHER_STATION))


def _list_day_files(store: Store, root: str, day: date) -> DataFrame:
    """List each feed's files for the day on the executors, then repartition by file id."""
    fs = FileSystem(store.spark, root)
    num_partitions = store.spark.sparkContext.defaultParallelism
    folders = [
        (name, day_folder(feed.kind, day)) for name in fs.names(root) for feed in FEEDS
    ]
    return filter_day_files(
        store.spark.createDataFrame(folders, "feed_folder string, folder string")
        .withColumn("feed_id", col("feed_folder").try_cast("bigint"))
        .filter("feed_id IS NOT NULL")
        .withColumn(
            "name", explode(list_file_names(fs.uri(root), _feed_path("folder")))
        )
        .select(
            "feed_folder",
            "feed_id",
            concat_ws("/", "folder", "name").alias("file_path"),
        )
        .withColumn("file_id", xxhash64("feed_id", "file_path"))
        .withColumn("landed_at", current_timestamp())
        .repartition(num_partitions, "file_id")
    )
