"""Load the bike and weather fact tables from a stream of landed files arriving in any order."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from dockwind.models.facts import (
    FACT_BIKE,
    FACT_WEATHER,
    OBSERVATION_KEY,
    bike_fact,
    build_observation_fact,
)
from dockwind.models.feeds import BIKE, WEATHER, Feed
from dockwind.models.raw import malformed, raw_rows
from dockwind.models.staging import get_rejected_rows, stage_rows
from dockwind.operators.incremental import (
    HOURLY_PARTITION_COLUMNS,
    upsert_partitions,
    with_hourly_partitions,
)
from dockwind.operators.latest import MergeRule
from dockwind.plans.loading import malformed_table, rejected_table
from dockwind.sources.landing_zone import filter_day_files
from dockwind.sources.replay import replay
from dockwind.store import Store
from dockwind.streaming.batches import start_foreach_batch, await_queries
from dockwind.workspace import checkpointed, run_concurrently

HOURLY_FACT_WEATHER = replace(FACT_WEATHER, partition_by=HOURLY_PARTITION_COLUMNS)
LATEST_FILE_RULE = MergeRule(
    keys=OBSERVATION_KEY, order=("landed_at", "file_id", "line_no", "coordinate_no")
)


def _consume_files(
    feed: Feed,
    files: DataFrame,
    root: str,
    every: str | None,
    load_fact: Callable[[DataFrame, Store], None],
) -> None:
    """Call `load_fact` on each batch's raw rows, and quarantine malformed and rejected records."""

    def process_batch(batch: DataFrame, store: Store) -> None:
        raw_df = checkpointed(raw_rows(feed, batch))
        run_concurrently(
            store.spark,
            lambda: store.append(malformed_table(feed.kind), malformed(batch)),
            lambda: store.append(
                rejected_table(feed.kind), get_rejected_rows(feed, raw_df)
            ),
            lambda: load_fact(raw_df, store),
        )

    feed_files_df = filter_day_files(files, feed.kind).drop("kind")
    await_queries(
        start_foreach_batch(
            feed_files_df, root, f"{feed.kind}_fact", process_batch, every
        )
    )


def load_bike_files(files: DataFrame, root: str, every: str | None = None) -> None:
    """Append the entries of each bike file to the status fact table exactly once."""

    def append_statuses(raw_df: DataFrame, store: Store) -> None:
        store.append(
            FACT_BIKE, bike_fact(stage_rows(BIKE, raw_df), "file_id", "entry_no")
        )

    _consume_files(BIKE, files, root, every, append_statuses)


def load_weather_files(files: DataFrame, root: str, every: str | None = None) -> None:
    """Upsert the observations in each weather file, keeping the latest landed record per key."""

    def upsert_observations(raw_df: DataFrame, store: Store) -> None:
        staged_df = stage_rows(WEATHER, raw_df, required=WEATHER.keys)
        observations_df = LATEST_FILE_RULE.merge(
            build_observation_fact(staged_df, *LATEST_FILE_RULE.order)
        )
        updates_df = checkpointed(
            with_hourly_partitions(observations_df, WEATHER.instant)
        )
        upsert_partitions(store, HOURLY_FACT_WEATHER, updates_df, LATEST_FILE_RULE)

    _consume_files(WEATHER, files, root, every, upsert_observations)


def stream_bike_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the landed files and return the bike status fact table."""
    root = replay(spark, data_dir, {"landed_files": None}, load_bike_files)
    fact_df = Store(spark, root).read(FACT_BIKE)
    lineage_columns = ["file_id", "entry_no"]
    return fact_df.select(
        *lineage_columns, *fact_df.drop(*lineage_columns, "utc_day").columns
    )


def stream_weather_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the landed files and return the deduplicated weather fact table."""
    store = Store(
        spark, replay(spark, data_dir, {"landed_files": None}, load_weather_files)
    )
    return store.read(FACT_WEATHER).drop(
        "landed_at", "line_no", "coordinate_no", *HOURLY_PARTITION_COLUMNS
    )
