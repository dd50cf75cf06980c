"""Approximate distinct counts and quantiles computed from bounded-size sketches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    xxhash64,
)

from dockwind.analytics.availability import occupancy
from dockwind.functions.clock import is_weekend, local_hour, seconds_between
from dockwind.models.feeds import FEEDS, WEATHER, Feed
from dockwind.models.readings import load_bike_readings, is_usable
from dockwind.models.staging import read_staged
from dockwind.operators.incremental import with_landing_day
from dockwind.store import Table, publish_table

COVERAGE_SKETCHES = Table(
    "coverage_sketches", partition_by=("landing_day",), cluster_by=("county_name",)
)
# 2^14 HyperLogLog registers give a 0.8% standard error on distinct counts in at most 16 KiB.
SKETCH_BITS = 14
# The relative rank error of an approximate quantile is at most 1 / accuracy.
OCCUPANCY_ACCURACY = 1_000
DELAY_ACCURACY = 20_000


def coverage_sketches(staged: DataFrame) -> DataFrame:
    """Build HLL sketches of distinct stations and observations per county and landing day."""

    def build_sketch(*columns: str) -> Column:
        return hll_sketch_agg(xxhash64(*columns), SKETCH_BITS)

    return (
        with_landing_day(staged)
        .groupBy("county_name", "landing_day")
        .agg(
            count("*").alias("row_count"),
            build_sketch("station_id").alias("stations"),
            build_sketch("station_id", WEATHER.instant).alias("observations"),
        )
    )


def estimate_coverage(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per county, by day and across all days (null `landing_day`)."""
    group_cols = ["county_name", "landing_day"]
    return sketches.groupingSets([group_cols, group_cols[:1]], *group_cols).agg(
        F.sum("row_count").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("stations")).alias("station_estimate"),
        hll_sketch_estimate(hll_union_agg("observations")).alias(
            "observation_estimate"
        ),
    )


def estimate_occupancy_quantiles(readings: DataFrame) -> DataFrame:
    """Estimate station occupancy quantiles by city, weekend flag and local hour."""
    quantiles = percentile_approx(occupancy(), [0.1, 0.5, 0.9], OCCUPANCY_ACCURACY)
    return (
        readings.filter(is_usable())
        .groupBy(
            "city",
            is_weekend("api_request_at").alias("is_weekend"),
            local_hour("api_request_at").alias("local_hour"),
        )
        .agg(
            count("*").alias("reading_count"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(("p10", "p50", "p90"))
            ),
        )
    )


def estimate_landing_delays(feed: Feed, staged: DataFrame) -> DataFrame:
    """Estimate a feed's landing delay quantiles by day and across all days (null `landing_day`)."""
    quantiles = percentile_approx("delay", [0.5, 0.99, 0.999], DELAY_ACCURACY)
    quantile_names = ("p50_seconds", "p99_seconds", "p999_seconds")
    group_cols = ["kind", "landing_day"]
    return (
        with_landing_day(staged)
        .withColumn("kind", lit(feed.kind))
        .withColumn("delay", seconds_between(feed.instant, "landed_at"))
        .groupingSets([group_cols, group_cols[:1]], *group_cols)
        .agg(
            count("delay").alias("row_count"),
            F.max("delay").alias("max_seconds"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(quantile_names)
            ),
        )
        .filter("row_count > 0")
    )


def approx_coverage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish daily sketches and estimate distinct stations and observations per county."""
    staged = read_staged(spark, data_dir, WEATHER, "county_name", required=WEATHER.keys)
    sketches = coverage_sketches(staged)
    return estimate_coverage(publish_table(COVERAGE_SKETCHES, sketches))


def approx_occupancy_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate p10, p50 and p90 occupancy by city, weekend flag and local hour."""
    return estimate_occupancy_quantiles(load_bike_readings(spark, data_dir, "city"))


def approx_landing_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail landing delays, for sizing the incremental load lookback window."""
    bikes, weather = (
        estimate_landing_delays(feed, read_staged(spark, data_dir, feed))
        for feed in FEEDS
    )
    return bikes.unionByName(weather)
