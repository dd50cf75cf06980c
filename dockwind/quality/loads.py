"""Daily load audits: duplicate keys, orphaned facts, skipped or overwritten rows and feed gaps."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    get,
    lag,
    lead,
    lit,
    posexplode,
    struct,
    when,
)

from dockwind.functions.clock import (
    MINUTE,
    micros_between,
    seconds_between,
    slot,
    utc_day,
)
from dockwind.models.dimensions import BIKE_ATTRIBUTES, BIKE_LABELS
from dockwind.models.feeds import BIKE, FEEDS, Feed
from dockwind.models.readings import readings
from dockwind.models.staging import extract_candidates, read_staged
from dockwind.operators.incremental import with_high_water_mark, with_landing_day
from dockwind.sources.tables import list_landing_days, scan_table
from dockwind.workspace import checkpointed, run_concurrently, written

DELIVERY_INTERVAL_SECONDS = 600
MAX_DELIVERY_GAP = 15 * MINUTE
# Duplicate fact rows conflict if they differ in any of these measures.
COMPARED_MEASURES = {
    "bike": ("available_bikes", "empty_docks", "total_docks"),
    "weather": ("air_temperature", "relative_humidity", "precipitation"),
}
# The only field of a raw row's array that must be read to count its candidate rows.
COUNTED_PATHS = {"bike": "retval.sno", "weather": "geoinfo.Coordinates.CoordinateName"}


def find_duplicate_keys(feed: Feed, staged_df: DataFrame) -> DataFrame:
    """Return duplicate (station, timestamp) keys with their number of distinct measure variants."""
    measure_cols = COMPARED_MEASURES[feed.kind]
    staged_df = written(
        staged_df.select(*feed.keys, feed.row_id, "landed_at", *measure_cols)
    )
    duplicate_keys_df = written(
        staged_df.groupBy(*feed.keys).count().filter("count > 1")
    )
    return (
        staged_df.join(duplicate_keys_df, list(feed.keys), "left_semi")
        .groupBy("station_id", col(feed.instant).alias("event_at"))
        .agg(
            count("*").alias("row_count"),
            count_distinct(feed.row_id).alias("deliveries"),
            count_distinct(struct(*measure_cols)).alias("variants"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
        .filter("row_count > 1")
        .withColumn("station_id", col("station_id").cast("string"))
    )


def _load_days_array(load_days: Sequence[date]) -> Column:
    return lit(list(load_days)).cast("array<date>")


def _with_load_day_index(staged_df: DataFrame, load_days: Sequence[date]) -> DataFrame:
    """Add `landing_day` and its index in `load_days`, dropping rows with a null station ID."""
    indexed_days = posexplode(_load_days_array(load_days)).alias(
        "day_no", "landing_day"
    )
    index_df = broadcast(
        staged_df.sparkSession.range(1, numPartitions=1).select(indexed_days)
    )
    return (
        with_landing_day(staged_df)
        .filter("station_id IS NOT NULL")
        .join(index_df, "landing_day")
    )


def find_orphaned_stations(
    staged_df: DataFrame, load_days: Sequence[date]
) -> DataFrame:
    """For each load day, return the stations that have earlier rows but none staged that day."""
    station_window = Window.partitionBy("station_id").orderBy("day_no")
    next_day_no = lead("day_no", default=len(load_days)).over(station_window)
    missing_days = F.slice(
        _load_days_array(load_days), col("day_no") + 2, col("silent_for")
    )
    return (
        _with_load_day_index(staged_df, load_days)
        .groupBy("station_id", "day_no", col("landing_day").alias("last_seen_day"))
        .count()
        .withColumn("orphan_rows", F.sum("count").over(station_window))
        .withColumn("silent_for", next_day_no - col("day_no") - 1)
        .select(
            explode(missing_days).alias("landing_day"),
            col("station_id").cast("string"),
            "orphan_rows",
            "last_seen_day",
        )
    )


def count_incremental_losses(feed: Feed, staged_df: DataFrame) -> DataFrame:
    """Count the rows lost to the high-water mark filter and partition overwrite per daily batch.

    No loads need to be replayed. A fact table always retains its latest row, so each batch's
    high-water mark is the maximum timestamp of earlier batches. A UTC day partition holds exactly
    the rows of the last batch that wrote to it. The windows cover only a few rows per calendar day.
    """
    timestamp_counts_df = checkpointed(
        with_landing_day(staged_df)
        .groupBy("landing_day", col(feed.instant).alias("instant"))
        .agg(count("*").alias("staged"))
    )
    daily_counts_df = (
        with_high_water_mark(timestamp_counts_df, "instant")
        .groupBy("landing_day", "high_mark", utc_day("instant").alias("utc_day"))
        .agg(
            expr("sum(staged) AS staged"),
            expr(
                "sum(if(high_mark IS NULL OR instant > high_mark, staged, 0)) AS loaded"
            ),
            expr("sum(if(instant <= high_mark, staged, 0)) AS old"),
        )
    )
    day_window = Window.partitionBy("utc_day", col("loaded") > 0).orderBy("landing_day")
    batches_df = (
        daily_counts_df.withColumn(
            "replaced", lag("loaded", default=0).over(day_window)
        )
        .groupBy("landing_day", "high_mark")
        .agg(
            F.sum("staged").alias("staged_rows"),
            F.sum("loaded").alias("loaded_rows"),
            F.sum("old").alias("skipped_old"),
            expr("sum(staged - loaded - old) AS skipped_null"),
            F.sum("replaced").alias("overwritten_rows"),
        )
    )
    batch_window = Window.orderBy("landing_day")
    # With no high-water mark, a batch overwrites the whole table, which holds only the prior batch.
    overwritten_rows = when(
        col("high_mark").isNull(), lag("loaded_rows", default=0).over(batch_window)
    ).otherwise(col("overwritten_rows"))
    return batches_df.withColumn("overwritten_rows", overwritten_rows).withColumn(
        "stored_rows",
        F.sum(col("loaded_rows") - col("overwritten_rows")).over(batch_window),
    )


def reconcile_row_counts(
    feed: Feed, raw_df: DataFrame, staged_df: DataFrame
) -> DataFrame:
    """Count the rows dropped at each step from raw data to readings, per feed and landing day."""
    staged_df = checkpointed(
        staged_df.select("feed_id", *feed.delivery_order(staged_df), *feed.keys)
    )
    keyed_df = staged_df.dropna(subset=feed.keys)
    steps = [
        raw_df,
        extract_candidates(feed, raw_df),
        staged_df,
        keyed_df,
        readings(feed, keyed_df),
    ]
    tagged_dfs = (
        with_landing_day(df).selectExpr("feed_id", "landing_day", f"{step} AS step")
        for step, df in enumerate(steps)
    )
    raw_count, candidate_count, staged_count, keyed_count, reading_count = (
        count_if(col("step") == step) for step in range(len(steps))
    )
    return (
        reduce(DataFrame.unionByName, tagged_dfs)
        .groupBy("feed_id", "landing_day")
        .agg(
            raw_count.alias("raw_rows"),
            candidate_count.alias("candidate_rows"),
            (candidate_count - staged_count).alias("rejected_rows"),
            (staged_count - keyed_count).alias("keyless_rows"),
            (keyed_count - reading_count).alias("superseded_rows"),
            reading_count.alias("reading_rows"),
        )
    )


def detect_dimension_changes(
    staged_df: DataFrame, load_days: Sequence[date]
) -> DataFrame:
    """Return bike stations whose attribute combinations differ between consecutive load days."""
    attribute_window = Window.partitionBy("station_id", *BIKE_ATTRIBUTES).orderBy(
        "day_no"
    )
    day_no = col("day_no")
    days_array = _load_days_array(load_days)
    change_type = """CASE WHEN every(after) THEN 'added'
                          WHEN NOT any(after) THEN 'removed' ELSE 'changed' END"""
    # Emit each station-day twice, to compare it with both the previous and the next load day.
    stack_expr = "stack(2, day_no, true, begun, 0L, day_no + 1, false, 0L, ended)"
    return (
        _with_load_day_index(staged_df, load_days)
        .select("station_id", *BIKE_ATTRIBUTES, "day_no")
        .distinct()
        .withColumn(
            "begins", ~lag(day_no).over(attribute_window).eqNullSafe(day_no - 1)
        )
        .withColumn("ends", ~lead(day_no).over(attribute_window).eqNullSafe(day_no + 1))
        .groupBy("station_id", "day_no")
        .agg(count_if("begins").alias("begun"), count_if("ends").alias("ended"))
        .selectExpr("station_id", f"{stack_expr} AS (day_no, after, added, removed)")
        .filter(day_no.between(1, len(load_days) - 1))
        .groupBy(
            get(days_array, day_no).alias("landing_day"),
            "station_id",
            get(days_array, day_no - 1).alias("previous_day"),
        )
        .agg(
            expr(f"{change_type} AS change_type"),
            F.sum("added").alias("rows_added"),
            F.sum("removed").alias("rows_removed"),
        )
        .filter("rows_added + rows_removed > 0")
    )


def find_delivery_gaps(raw_df: DataFrame) -> DataFrame:
    """Return gaps of more than 15 minutes between a feed's consecutive landing times."""
    # A gap cannot fit inside a threshold-sized bucket, so only each bucket's min and max matter.
    buckets_df = raw_df.groupBy("feed_id", slot("landed_at", MAX_DELIVERY_GAP)).agg(
        F.min("landed_at").alias("gap_end"), F.max("landed_at").alias("last_at")
    )
    feed_window = Window.partitionBy("feed_id").orderBy("gap_end")
    expected = f"(gap_seconds + {DELIVERY_INTERVAL_SECONDS // 2}) div {DELIVERY_INTERVAL_SECONDS}"
    return (
        buckets_df.select(
            "feed_id", lag("last_at").over(feed_window).alias("gap_start"), "gap_end"
        )
        .filter(micros_between("gap_start", "gap_end") > MAX_DELIVERY_GAP)
        .withColumn("gap_seconds", seconds_between("gap_start", "gap_end"))
        .withColumn("missed_deliveries", expr(f"{expected} - 1"))
    )


def _audit_both_feeds(
    spark: SparkSession, audit: Callable[[Feed], DataFrame]
) -> DataFrame:
    def audit_with_kind(feed: Feed) -> DataFrame:
        return audit(feed).selectExpr(f"'{feed.kind}' AS kind", "*")

    bike_df, weather_df = run_concurrently(
        spark, *(partial(audit_with_kind, feed) for feed in FEEDS)
    )
    return bike_df.unionByName(weather_df)


def duplicate_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate (station, timestamp) fact keys and whether their rows conflict."""

    def audit(feed: Feed) -> DataFrame:
        return find_duplicate_keys(
            feed, read_staged(spark, data_dir, feed, required=feed.keys)
        )

    return _audit_both_feeds(spark, audit)


def orphan_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stations whose fact rows have no matching dimension row after a day without data."""

    def audit(feed: Feed) -> DataFrame:
        load_days = list_landing_days(spark, data_dir, feed.table)
        return find_orphaned_stations(read_staged(spark, data_dir, feed), load_days)

    return _audit_both_feeds(spark, audit)


def incremental_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the incoming rows each daily load would skip and the stored rows it would delete."""

    def audit(feed: Feed) -> DataFrame:
        return count_incremental_losses(feed, read_staged(spark, data_dir, feed))

    return _audit_both_feeds(spark, audit)


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts from raw data to readings, per feed and landing day."""

    def audit(feed: Feed) -> DataFrame:
        paths = ["feed_id", "landed_at", COUNTED_PATHS[feed.kind]]
        raw_df = scan_table(spark, data_dir, feed.table, paths)
        return reconcile_row_counts(feed, raw_df, read_staged(spark, data_dir, feed))

    return _audit_both_feeds(spark, audit)


def station_daily_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report bike stations added, removed or changed between consecutive dimension rebuilds."""
    staged_df = read_staged(spark, data_dir, BIKE, *BIKE_LABELS)
    return detect_dimension_changes(
        staged_df, list_landing_days(spark, data_dir, BIKE.table)
    )


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the periods in which a feed missed its ten-minute deliveries."""
    return _audit_both_feeds(
        spark, lambda feed: find_delivery_gaps(scan_table(spark, data_dir, feed.table))
    )
