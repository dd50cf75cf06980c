"""All-or-nothing loads: an invalid file or value fails only the load for its feed and day."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, lit

from dockwind.functions.forms import all_parseable
from dockwind.functions.json_text import is_well_formed
from dockwind.models.feeds import FEEDS, Feed
from dockwind.models.raw import raw_rows
from dockwind.models.staging import extract_candidates, stage_rows
from dockwind.operators.incremental import collect_distinct_periods
from dockwind.sources.landing_zone import filter_day_files
from dockwind.sources.tables import read_table
from dockwind.store import Store, Table
from dockwind.workspace import run_concurrently, new_folder, written

LOAD_KEY = ["feed_id", "folder_day"]
_COUNT_COLUMNS = (
    "file_count",
    "malformed_files",
    "raw_rows",
    "candidate_rows",
    "unreadable_rows",
)


def loaded_table(feed: Feed) -> Table:
    return Table(
        f"{feed.kind}_loaded", partition_by=("folder_day",), cluster_by=("feed_id",)
    )


def validate_loads(
    feed: Feed, files: DataFrame, raw: DataFrame, expected: DataFrame
) -> DataFrame:
    """Validate each `expected` load of one feed kind using its day files and their raw rows."""
    per_file = files.withColumn("bad", ~is_well_formed("body")).selectExpr(
        *LOAD_KEY, "file_id", "bad", "1 AS file_count", "int(bad) AS malformed_files"
    )
    per_candidate = (
        extract_candidates(feed, raw)
        .selectExpr(*LOAD_KEY, "file_id", f"NOT ({all_parseable(feed.fields)}) AS bad")
        .selectExpr("*", "1 AS candidate_rows", "int(bad) AS unreadable_rows")
    )
    counts = expected
    for partial_counts in (
        per_file,
        raw.selectExpr(*LOAD_KEY, "1 AS raw_rows"),
        per_candidate,
    ):
        counts = counts.unionByName(partial_counts, allowMissingColumns=True)
    load_status = expr("""CASE WHEN file_count = 0 THEN 'no_files'
                WHEN malformed_files > 0 THEN 'malformed'
                WHEN raw_rows = 0 THEN 'no_stations'
                WHEN unreadable_rows > 0 THEN 'unreadable'
                ELSE 'ok' END""")
    return (
        counts.groupBy(*LOAD_KEY)
        .agg(
            *(expr(f"coalesce(sum({name}), 0) AS {name}") for name in _COUNT_COLUMNS),
            expr("min(if(bad, file_id, NULL)) AS first_bad_file_id"),
        )
        .withColumn("verdict", load_status)
        .selectExpr(
            "feed_id",
            f"'{feed.kind}' AS kind",
            "folder_day",
            "file_count",
            "malformed_files",
            "unreadable_rows",
            "verdict",
            "if(verdict = 'ok', candidate_rows, 0) AS loaded_rows",
            "first_bad_file_id",
        )
    )


def load_all_or_nothing(files: DataFrame, store: Store) -> DataFrame:
    """Write the staged rows of every valid load in `files` and return all validation results.

    A valid load overwrites its existing rows. A failed load writes nothing and leaves them intact.
    """
    days = collect_distinct_periods(filter_day_files(files), "folder_day")
    exploded_days = explode(lit(days).cast("array<date>"))
    expected = (
        files.select("feed_id").distinct().withColumn("folder_day", exploded_days)
    )

    def load_feed(feed: Feed) -> DataFrame:
        feed_files = filter_day_files(files, feed.kind)
        raw = written(raw_rows(feed, feed_files))
        validation_results = written(validate_loads(feed, feed_files, raw, expected))
        valid_loads = validation_results.filter("verdict = 'ok'")
        staged = stage_rows(feed, raw.join(valid_loads, LOAD_KEY, "left_semi"))
        table = loaded_table(feed)
        if table in store:
            staged = staged.unionByName(
                store.read(table, days).join(valid_loads, LOAD_KEY, "left_anti")
            )
        store.replace_partitions(table, staged, days)
        return validation_results

    bikes, weather = run_concurrently(
        store.spark, *(partial(load_feed, feed) for feed in FEEDS)
    )
    return bikes.unionByName(weather)


def strict_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an all-or-nothing load per feed, kind and day, and report the reason for each failure."""
    with Store(spark, new_folder(spark, "warehouse")) as store:
        return load_all_or_nothing(read_table(spark, data_dir, "landed_files"), store)
