"""Readers for input tables: Parquet files or directories named `TABLE.parquet` in `data_dir`."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from dockwind.operators.incremental import collect_distinct_periods, with_landing_day
from dockwind.sources.schemas import get_table_schema


def scan_table(
    spark: SparkSession, data_dir: str, name: str, paths: list[str] | None = None
) -> DataFrame:
    """Read a table with its declared schema, optionally pruned to the nested fields in `paths`."""
    return spark.read.schema(get_table_schema(name, paths)).parquet(
        f"{data_dir}/{name}.parquet"
    )


def read_table(
    spark: SparkSession, data_dir: str, name: str, paths: list[str] | None = None
) -> DataFrame:
    """Read a table with enough partitions to parallelise parsing, which costs more than the scan.

    The table is repartitioned only if it has fewer partitions than cores, so large tables are not
    shuffled.
    """
    df = scan_table(spark, data_dir, name, paths)
    parallelism = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism, "_metadata.row_index")
    return df


def list_landing_days(spark: SparkSession, data_dir: str, name: str) -> list[date]:
    """Return a table's distinct landing dates, in local time and ascending order."""
    return collect_distinct_periods(
        with_landing_day(scan_table(spark, data_dir, name)), "landing_day"
    )
