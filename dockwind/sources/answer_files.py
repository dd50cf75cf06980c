"""Readers for collector folders that contain one API response per file."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_replace, xxhash64

from dockwind.files import FileSystem


def day_folder(kind: str, day: date) -> str:
    """Return the path of one day's folder, relative to the feed's folder."""
    return f"{kind}_raw/{day.year:04d}/{day.month:02d}/{day.day:02d}"


def day_glob(kind: str, day: date) -> str:
    return f"{day_folder(kind, day)}/*.json"


def read_response_files(
    spark: SparkSession, folder: str, feed_id: int, pattern: str = "*"
) -> DataFrame:
    """Read the files matching `pattern` under a feed's folder into the `landed_files` schema.

    `file_id` is a hash of the feed ID and path, so rereading a file produces the same row.
    """
    depth = FileSystem(spark, folder).depth(folder)
    files_df = spark.read.format("binaryFile").load(
        f"{folder}/{pattern}", recursiveFileLookup=True
    )
    file_path = regexp_replace(
        "path", rf"\A[^/]*(?://[^/]*)?/(?:[^/]+/){{{depth}}}", ""
    )
    feed_id_col = lit(feed_id).cast("bigint")
    return files_df.select(
        xxhash64(feed_id_col, file_path).alias("file_id"),
        feed_id_col.alias("feed_id"),
        file_path.alias("file_path"),
        col("modificationTime").alias("landed_at"),
        col("content").cast("string").alias("body"),
    )


def read_with_inferred_schema(
    spark: SparkSession, folder: str, kind: str, day: date
) -> DataFrame:
    """Read one day's responses with schema inference, failing on any malformed file."""
    return spark.read.json(f"{folder}/{day_glob(kind, day)}", mode="FAILFAST")
