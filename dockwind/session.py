"""Spark session tuning for these jobs. Their results do not depend on these settings."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle to the downstream aggregation.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default, INT96, has no min/max statistics, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # The feeds compress extremely well, so even a small split justifies its own task, and
    # on-disk size would underestimate a table's broadcast size.
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.sources.fileCompressionFactor": "20",
    # Jobs reuse a few hundred plan fragments for every day or batch; the default caches only 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No stream relies on a watermark to emit output, so empty micro-batches are unnecessary.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session, with `settings` overriding `DEFAULT_SETTINGS`."""
    builder = SparkSession.builder.appName("dockwind").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
