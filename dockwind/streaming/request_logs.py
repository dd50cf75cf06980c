"""Streaming jobs over request logs: detect new weather versions and join them to bike fetches."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, expr

from dockwind.functions.clock import HOUR, MINUTE, micros_between, seconds_between, slot
from dockwind.operators.incremental import (
    HOURLY_PARTITION_COLUMNS,
    collect_distinct_periods,
    with_hourly_partitions,
)
from dockwind.plans.landing import (
    POLL_OUTCOMES,
    is_successful_fetch,
    land_weather,
    extract_poll_versions,
)
from dockwind.sources.landing_zone import LandingZone
from dockwind.sources.replay import replay
from dockwind.store import Store, Table
from dockwind.streaming.batches import start_foreach_batch, await_queries
from dockwind.workspace import checkpointed

FEED_EVENTS = Table(
    "feed_events", partition_by=HOURLY_PARTITION_COLUMNS, cluster_by=("feed_id", "at")
)
FEED_PAIRS = Table(
    "feed_pairs", partition_by=HOURLY_PARTITION_COLUMNS, cluster_by=("feed_id", "sent")
)
FETCH_DEADLINE = 10 * MINUTE


def gate_polls(polls: DataFrame, root: str, every: str | None = None) -> None:
    """Write polls with a newer feed version to the landing zone, and record every poll's outcome.

    Batches must arrive in `polled_at` order. Each feed's version is stored in a table rather than
    in per-key streaming state, so the polls of a high-volume feed can be processed in parallel.
    """

    def process_batch(batch: DataFrame, landing_zone: LandingZone) -> None:
        landing_zone.append(POLL_OUTCOMES, land_weather(batch, landing_zone))

    open_weather_zone = partial(LandingZone, kind="weather")
    await_queries(
        start_foreach_batch(
            polls,
            root,
            "version_gate",
            process_batch,
            every,
            open_store=open_weather_zone,
        )
    )


def stream_version_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the weather polls through the version check and return each poll's outcome."""
    root = replay(spark, data_dir, {"weather_polls": None}, gate_polls)
    outcomes_df = LandingZone(spark, root, "weather").read(POLL_OUTCOMES)
    return outcomes_df.select(
        "poll_id", "feed_id", "sent", "previous_version", "outcome"
    )


def pair_events(events_df: DataFrame) -> DataFrame:
    """Left join each distinct version to its feed's fetches that follow within FETCH_DEADLINE.

    Each event has a `feed_id` and a timestamp `at`. `fetch_id` is null for version events.
    """
    versions_df = (
        events_df.filter("fetch_id IS NULL")
        .select(
            "feed_id", col("at").alias("sent"), slot("at", FETCH_DEADLINE).alias("slot")
        )
        .distinct()
    )
    # A fetch can only match versions in its own time bucket or the previous one.
    candidate_buckets = array(
        slot("at", FETCH_DEADLINE), slot("at", FETCH_DEADLINE) - 1
    )
    fetches_df = events_df.filter("fetch_id IS NOT NULL").select(
        col("feed_id").alias("fetched_feed"),
        "fetch_id",
        col("at").alias("fetched_at"),
        explode(candidate_buckets).alias("answered_slot"),
    )
    is_within_deadline = micros_between("sent", "fetched_at").between(
        0, FETCH_DEADLINE - 1
    )
    join_condition = (
        expr("feed_id = fetched_feed AND slot = answered_slot") & is_within_deadline
    )
    return versions_df.join(fetches_df, join_condition, "left").select(
        "feed_id",
        "sent",
        "fetch_id",
        "fetched_at",
        seconds_between("sent", "fetched_at").alias("delay_seconds"),
    )


def pair_feeds(
    polls: DataFrame, fetches: DataFrame, root: str, every: str | None = None
) -> None:
    """Maintain a table of weather versions joined to the bike fetches that followed them.

    A stream-stream outer join needs a watermark, which drops late rows and withholds the latest
    unmatched versions. Instead, both streams are appended to an event table and the join is
    recomputed for the affected hourly partitions, so the output is complete after every batch.
    """
    versions_df = extract_poll_versions(polls).selectExpr(
        "feed_id", "sent AS at", "bigint(NULL) AS fetch_id"
    )
    successful_fetches_df = fetches.filter(is_successful_fetch()).selectExpr(
        "feed_id", "fetched_at AS at", "fetch_id"
    )

    def process_batch(batch: DataFrame, store: Store) -> None:
        events_df = with_hourly_partitions(
            checkpointed(batch).filter("at IS NOT NULL"), "at"
        )
        store.append(FEED_EVENTS, events_df)
        candidate_hours = array("epoch_hour", slot("at", HOUR, -FETCH_DEADLINE))
        affected_hours = collect_distinct_periods(
            events_df.select(explode(candidate_hours)), "col"
        )
        stored_events_df = store.read(
            FEED_EVENTS, [*affected_hours, *(hour + 1 for hour in affected_hours)]
        )
        pairs_df = with_hourly_partitions(pair_events(stored_events_df), "sent")
        store.replace_partitions(
            FEED_PAIRS, pairs_df.filter(col("epoch_hour").isin(affected_hours))
        )

    await_queries(
        start_foreach_batch(
            versions_df.unionByName(successful_fetches_df),
            root,
            "feed_pairing",
            process_batch,
            every,
        )
    )


def stream_feed_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both logs and return each weather version with any bike fetches within ten minutes."""
    root = replay(
        spark, data_dir, {"weather_polls": None, "bike_fetches": None}, pair_feeds
    )
    return Store(spark, root).read(FEED_PAIRS).drop(*HOURLY_PARTITION_COLUMNS)
