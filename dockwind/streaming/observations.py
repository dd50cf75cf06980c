"""Streaming weather aggregations: sliding-window county temperatures and rain sessions."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    lit,
    spark_partition_id,
    when,
    window,
)

from dockwind.functions.clock import HOUR, MINUTE, micros_between, slot, utc_day
from dockwind.models.feeds import WEATHER
from dockwind.models.readings import is_rainy
from dockwind.models.staging import stage_rows
from dockwind.operators.incremental import (
    HOURLY_PARTITION_COLUMNS,
    collect_distinct_periods,
    upsert_partitions,
    with_hourly_partitions,
)
from dockwind.operators.latest import MergeRule
from dockwind.sources.replay import replay
from dockwind.store import Store, Table
from dockwind.streaming.batches import start_foreach_batch, await_queries
from dockwind.workspace import checkpointed, run_concurrently, clone_session

COUNTY_WINDOWS = Table(
    "county_windows", ("utc_day",), cluster_by=("county_name", "window_start")
)
UNTIMELY_OBSERVATIONS = Table("untimely_observations", cluster_by=("record_id",))
RAINY_INSTANTS = Table(
    "rainy_instants", HOURLY_PARTITION_COLUMNS, cluster_by=("station_id", "at")
)
RAIN_SESSIONS = Table(
    "rain_spells", HOURLY_PARTITION_COLUMNS, cluster_by=("station_id", "started_at")
)

# A record is timely if it lands at most this long before or after its event time.
TIMELINESS_THRESHOLD = 2 * HOUR
# Streaming deduplication has no map-side combine, so an observation repeated by every feed becomes
# a hot key. Spread its duplicates over this many salt values first.
DUPLICATE_SALTS = 256
RAIN_SESSION_GAP = 30 * MINUTE

_MAX_COUNT_WINDOW_RULE = MergeRule(
    keys=("county_name", "window_start"), order=("observation_count",)
)


def summarise_counties(records: DataFrame, root: str, every: str | None = None) -> None:
    """Aggregate temperatures per county over one-hour sliding windows.

    Batches must arrive in `landed_at` order. Records outside TIMELINESS_THRESHOLD are quarantined.
    The rest lag the maximum event time by at most twice the threshold, so the watermark evicts old
    state without dropping any rows.
    """
    dedup_columns = [
        "station_id",
        "observation_timestamp",
        "air_temperature",
        "county_name",
    ]
    temperatures_df = stage_rows(WEATHER, records, required=WEATHER.keys).filter(
        "air_temperature IS NOT NULL"
    )
    is_timely = (
        F.abs(micros_between("observation_timestamp", "landed_at"))
        <= TIMELINESS_THRESHOLD
    )
    windows_df = (
        temperatures_df.filter(is_timely)
        .select(*dedup_columns, (spark_partition_id() % DUPLICATE_SALTS).alias("salt"))
        .withWatermark(
            "observation_timestamp", f"{2 * TIMELINESS_THRESHOLD // MINUTE + 1} minutes"
        )
        .dropDuplicates()
        .dropDuplicates(dedup_columns)
        .groupBy(
            "county_name", window("observation_timestamp", "60 minutes", "10 minutes")
        )
        .agg(
            count("*").alias("observation_count"),
            F.min("air_temperature").alias("min_temp"),
            F.max("air_temperature").alias("max_temp"),
            avg("air_temperature").alias("mean_temp"),
        )
        .withColumn("window", col("window.start"))
        .withColumnRenamed("window", "window_start")
        .withColumn("utc_day", utc_day("window_start"))
    )

    def upsert_windows(batch: DataFrame, store: Store) -> None:
        upsert_partitions(
            store, COUNTY_WINDOWS, checkpointed(batch), _MAX_COUNT_WINDOW_RULE
        )

    def quarantine_batch(batch: DataFrame, store: Store) -> None:
        store.append(UNTIMELY_OBSERVATIONS, batch)

    untimely_df = temperatures_df.filter(~is_timely)
    await_queries(
        start_foreach_batch(windows_df, root, "county_windows", upsert_windows, every),
        start_foreach_batch(
            untimely_df, f"{root}/set_aside", "untimely", quarantine_batch, every
        ),
    )


def stream_county_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the weather records and return one-hour sliding-window aggregates per county."""
    # Limit shuffle partitions: each batch writes every state partition, and Spark cannot coalesce them.
    shuffle_partitions = str(spark.sparkContext.defaultParallelism)
    session = clone_session(spark, {"spark.sql.shuffle.partitions": shuffle_partitions})
    root = replay(session, data_dir, {WEATHER.table: WEATHER.paths}, summarise_counties)
    return Store(spark, root).read(COUNTY_WINDOWS).drop("utc_day")


def merge_rain_sessions(intervals_df: DataFrame) -> DataFrame:
    """Merge each station's rain intervals that overlap or are at most RAIN_SESSION_GAP apart."""
    station_window = Window.partitionBy("station_id").orderBy("started_at")
    previous_max_end = F.max("last_at").over(
        station_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = coalesce(
        micros_between(previous_max_end, "started_at") <= RAIN_SESSION_GAP, lit(False)
    )
    return (
        intervals_df.withColumn("opens_at", when(~is_same_session, col("started_at")))
        .withColumn("started_at", F.max("opens_at").over(station_window))
        .groupBy("station_id", "started_at")
        .agg(
            F.max("last_at").alias("last_at"),
            F.sum("observation_count").alias("observation_count"),
        )
    )


def update_spells(batch: DataFrame, store: Store) -> None:
    """Merge a batch of rain events into the stored sessions, however late the events arrive.

    Only sessions within RAIN_SESSION_GAP of a new event are recomputed. Sessions are partitioned
    by end hour, and only partitions that lose or gain a session are rewritten.
    """
    events_df = checkpointed(batch.distinct())
    store.declare(RAINY_INSTANTS, events_df.schema)
    existing_events_df = store.read(
        RAINY_INSTANTS, collect_distinct_periods(events_df, "epoch_hour")
    )
    new_events_df = checkpointed(
        events_df.join(existing_events_df, ["station_id", "at"], "left_anti")
    )
    # Events in the same gap-sized time bucket share a session, so pre-aggregate them into at most
    # two intervals per station per hour.
    intervals_df = (
        new_events_df.groupBy("station_id", slot("at", RAIN_SESSION_GAP).alias("slot"))
        .agg(
            F.min("at").alias("started_at"),
            F.max("at").alias("last_at"),
            count("*").alias("observation_count"),
        )
        .drop("slot")
    )
    store.declare(RAIN_SESSIONS, with_hourly_partitions(intervals_df, "last_at").schema)
    if not (event_days := collect_distinct_periods(new_events_df, "utc_day")):
        return
    candidate_days = [
        day for day in store.days(RAIN_SESSIONS) if event_days[0] - day <= timedelta(1)
    ]
    is_within_gap = (
        expr("spell.station_id = piece.station_id")
        & (micros_between("spell.last_at", "piece.started_at") <= RAIN_SESSION_GAP)
        & (micros_between("piece.last_at", "spell.started_at") <= RAIN_SESSION_GAP)
    )
    candidates_df = store.read(RAIN_SESSIONS, candidate_days).alias("spell")
    affected_df = checkpointed(
        candidates_df.join(intervals_df.alias("piece"), is_within_gap, "left_semi")
    )
    sessions_df = merge_rain_sessions(
        intervals_df.unionByName(affected_df.drop(*HOURLY_PARTITION_COLUMNS))
    )
    sessions_df = checkpointed(with_hourly_partitions(sessions_df, "last_at"))
    affected_hours = collect_distinct_periods(
        sessions_df.unionByName(affected_df), "epoch_hour"
    )
    unchanged_df = store.read(RAIN_SESSIONS, affected_hours).join(
        affected_df, ["station_id", "started_at"], "anti"
    )
    run_concurrently(
        store.spark,
        lambda: store.append(RAINY_INSTANTS, new_events_df),
        lambda: store.replace_partitions(
            RAIN_SESSIONS, sessions_df.unionByName(unchanged_df), affected_hours
        ),
    )


def track_rain(records: DataFrame, root: str, every: str | None = None) -> None:
    """Maintain a table of rain sessions from records that may arrive out of order.

    A session window would need a watermark, which drops late records and withholds open sessions.
    """
    rain_events_df = (
        stage_rows(WEATHER, records, required=WEATHER.keys)
        .filter(is_rainy())
        .select("station_id", col(WEATHER.instant).alias("at"))
    )
    await_queries(
        start_foreach_batch(
            with_hourly_partitions(rain_events_df, "at"),
            root,
            "rain_spells",
            update_spells,
            every,
        )
    )


def stream_rain_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the weather records and return the rain sessions for each station."""
    store = Store(
        spark, replay(spark, data_dir, {WEATHER.table: WEATHER.paths}, track_rain)
    )
    return store.read(RAIN_SESSIONS).drop(*HOURLY_PARTITION_COLUMNS)
