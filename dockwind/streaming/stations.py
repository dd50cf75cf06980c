"""Streaming jobs for bike stations: latest status and stockout alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from dockwind.functions.clock import utc_day
from dockwind.models.feeds import BIKE
from dockwind.models.staging import stage_rows
from dockwind.operators.incremental import upsert, upsert_partitions
from dockwind.operators.latest import MergeRule, first_per_key
from dockwind.operators.series import (
    RunningAggregate,
    find_state_runs,
    with_running_aggregates,
)
from dockwind.sources.replay import replay
from dockwind.store import Store, Table
from dockwind.streaming.batches import start_foreach_batch, await_queries
from dockwind.workspace import (
    Materialiser,
    checkpointed,
    run_concurrently,
    with_join_hint,
    scratch,
)

STATION_STATUS = Table("station_status")
OPEN_RUNS = Table("station_open_runs")
ALERTS = Table(
    "stockout_alerts", partition_by=("utc_day",), cluster_by=("station_id", "raised_at")
)
EMPTY_ROWS_TO_ALERT = 3

_STATUS_FEED = BIKE.with_labels("station_name", "city")
_ALERT_FEED = BIKE.with_labels()
_DELIVERY_ORDER = ("landed_at", "snapshot_id", "entry_no")
_LATEST_STATUS_RULE = MergeRule(
    keys=("station_id",),
    order=("api_request_at", *_DELIVERY_ORDER),
    least=("first_seen_at",),
)
_LATEST_ALERT_RULE = MergeRule(
    keys=("station_id", "raised_at"), order=("empty_rows", "cleared_at")
)
_RUN_SCHEMA = (
    "station_id bigint, is_empty boolean, first_at timestamp, last_at timestamp,"
    " row_count bigint, next_at timestamp, head array<timestamp>"
)


def _get_latest_rows(batch: DataFrame, materialise: Materialiser) -> DataFrame:
    """Return the rows at each station's latest timestamp, with its earliest `first_seen_at`.

    This pre-filters the input to the merge, which sorts every row it receives. Finding the latest
    timestamps needs only one aggregation entry per station.
    """
    timestamps_df = batch.groupBy("station_id").agg(
        F.max("api_request_at").alias("api_request_at"),
        F.min("first_seen_at").alias("first_seen_at"),
    )
    latest_df = batch.drop("first_seen_at").join(
        with_join_hint(materialise(timestamps_df)), list(BIKE.keys)
    )
    return latest_df.select(*batch.columns)


def track_status(snapshots: DataFrame, root: str, every: str | None = None) -> None:
    """Upsert the latest status for each station from snapshots that may arrive out of order."""
    statuses_df = stage_rows(_STATUS_FEED, snapshots, required=BIKE.keys).selectExpr(
        "station_id",
        "snapshot_id",
        "api_request_at",
        "station_name",
        "city",
        "available_bikes",
        "empty_docks",
        "total_docks",
        "electric_bikes",
        "is_active",
        "api_request_at AS first_seen_at",
        "landed_at",
        "entry_no",
    )

    def upsert_statuses(batch: DataFrame, store: Store) -> None:
        with scratch(store.spark) as materialise:
            upsert(
                store,
                STATION_STATUS,
                _get_latest_rows(batch, materialise),
                _LATEST_STATUS_RULE,
            )

    await_queries(
        start_foreach_batch(statuses_df, root, "station_status", upsert_statuses, every)
    )


def stream_station_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the bike snapshots and return the latest status for each station."""
    store = Store(
        spark, replay(spark, data_dir, {BIKE.table: _STATUS_FEED.paths}, track_status)
    )
    return store.read(STATION_STATUS).drop("landed_at", "entry_no")


def _drop_stale_rows(batch: DataFrame, open_runs_df: DataFrame) -> DataFrame:
    """Keep only rows that advance their station's `api_request_at` high-water mark on arrival."""
    deduplicated_df = first_per_key(
        batch, ["station_id", "api_request_at"], _DELIVERY_ORDER
    )
    return with_running_aggregates(
        checkpointed(deduplicated_df),
        "station_id",
        _DELIVERY_ORDER,
        {"reached": RunningAggregate(F.max, col("api_request_at"))},
        initial=open_runs_df.selectExpr("station_id", "last_at AS reached"),
    ).filter("reached IS NULL OR api_request_at > reached")


def update_alerts(batch: DataFrame, store: Store) -> None:
    """Update each station's run of empty or non-empty rows, and raise, extend or clear alerts.

    Open runs are stored in a table rather than in per-key streaming state, so the rows of a
    high-volume station can be processed in parallel.
    """
    store.declare(OPEN_RUNS, StructType.fromDDL(_RUN_SCHEMA))
    open_runs_df = store.read(OPEN_RUNS)
    runs_df = checkpointed(
        find_state_runs(
            _drop_stale_rows(batch, open_runs_df),
            "station_id",
            "api_request_at",
            ["is_empty"],
            head=EMPTY_ROWS_TO_ALERT,
            earlier=open_runs_df,
        )
    )
    alerts_df = (
        runs_df.filter(col("is_empty") & (col("row_count") >= EMPTY_ROWS_TO_ALERT))
        .selectExpr(
            "station_id",
            "first_at AS empty_since",
            "array_max(head) AS raised_at",
            "next_at AS cleared_at",
            "row_count AS empty_rows",
        )
        .withColumn("utc_day", utc_day("raised_at"))
    )
    run_concurrently(
        store.spark,
        lambda: store.replace(OPEN_RUNS, runs_df.filter("next_at IS NULL")),
        lambda: upsert_partitions(store, ALERTS, alerts_df, _LATEST_ALERT_RULE),
    )


def raise_alerts(snapshots: DataFrame, root: str, every: str | None = None) -> None:
    """Maintain a table of stockout alerts. Snapshot batches must follow `_DELIVERY_ORDER`."""
    statuses_df = stage_rows(_ALERT_FEED, snapshots, required=BIKE.keys).selectExpr(
        "station_id",
        "api_request_at",
        *_DELIVERY_ORDER,
        "is_active <=> '1' AND available_bikes <=> 0 AS is_empty",
    )
    await_queries(
        start_foreach_batch(statuses_df, root, "stockout_alerts", update_alerts, every)
    )


def stream_stockout_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the bike snapshots and return alerts for three or more consecutive empty readings."""
    root = replay(spark, data_dir, {BIKE.table: _ALERT_FEED.paths}, raise_alerts)
    return Store(spark, root).read(ALERTS).drop("utc_day")
