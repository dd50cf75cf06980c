"""Landing zone audits: file manifests, schema inference and schema drift for each daily load."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    explode,
    expr,
    lag,
    lit,
    octet_length,
    size,
    when,
    xxhash64,
    zeroifnull,
)

from dockwind.models.raw import filter_well_formed
from dockwind.operators.json_walk import CONTAINERS, count_shapes, to_dotted_path
from dockwind.sources.landing_zone import filter_day_files, with_folder_columns
from dockwind.sources.tables import read_table, scan_table
from dockwind.workspace import checkpointed, with_join_hint, written

LOAD_KEY = ["feed_id", "kind", "folder_day"]
_LEAF_TYPES = {
    "string": '".*',
    "boolean": "true|false",
    "integer": r"-?\d+",
    "float": ".*",
}
# Target body bytes sorted per task, and the maximum number of files per id to colocate in one task.
_SORTED_BYTES = 32 * 2**20
_MAX_DELIVERIES = 100


def build_manifest(files: DataFrame) -> DataFrame:
    """Summarise each daily load's files; a feed's files that match no load have a null day."""
    return (
        with_folder_columns(files)
        .groupBy(*LOAD_KEY, date_add("folder_day", 1).alias("run_date"))
        .agg(
            count("*").alias("file_count"),
            F.sum(zeroifnull(octet_length("body"))).alias("total_bytes"),
            F.min("file_path").alias("first_path"),
            F.max("file_path").alias("last_path"),
            F.max("landed_at").alias("last_landed_at"),
        )
    )


def infer_schemas(files: DataFrame) -> DataFrame:
    """Return each leaf path's type and frequency per load, plus one null-path row per load."""
    # Files are pre-aggregated per load as they are read. Files that share an id count as one.
    documents = filter_well_formed(
        _colocate_duplicate_files(filter_day_files(files))
    ).selectExpr(
        *LOAD_KEY,
        "file_id",
        "crowded_id",
        "file_id IS NOT NULL AND crowded_id IS NULL AS is_together",
        "body AS value",
    )
    file_count = expr("sum(if(is_together, holders, 0)) + count(DISTINCT crowded_id)")
    widest_type_sql = """CASE WHEN min(shape) = max(shape) THEN min(shape)
                     WHEN every(shape IN ('integer', 'float')) THEN 'float' ELSE 'string' END"""
    return (
        count_shapes(documents, _LEAF_TYPES, identity="file_id")
        .filter(~col("shape").isin(CONTAINERS) | (size("steps") == 0))
        .groupBy(
            *LOAD_KEY,
            when(size("steps") > 0, to_dotted_path("steps")).alias("field_path"),
        )
        .agg(
            expr(widest_type_sql).alias("inferred_type"),
            F.sum("count").alias("value_count"),
            file_count.alias("file_count"),
        )
    )


def detect_schema_changes(files: DataFrame) -> DataFrame:
    """Return the fields that were added, removed or retyped between a feed's consecutive loads."""
    schemas = checkpointed(infer_schemas(files))
    feed_window = Window.partitionBy("feed_id", "kind").orderBy("folder_day")
    load_pairs = (
        schemas.filter("field_path IS NULL")
        .select(*LOAD_KEY, lag("folder_day").over(feed_window).alias("previous_day"))
        .filter("previous_day IS NOT NULL")
        .withColumn("seen_on", explode(array("previous_day", "folder_day")))
    )
    fields = schemas.filter("field_path IS NOT NULL").withColumnRenamed(
        "folder_day", "seen_on"
    )
    return (
        load_pairs.join(fields, ["feed_id", "kind", "seen_on"])
        .groupBy(*LOAD_KEY, "field_path", "previous_day")
        .agg(
            expr("max(if(seen_on = previous_day, inferred_type, NULL)) AS old_type"),
            expr("max(if(seen_on = folder_day, inferred_type, NULL)) AS new_type"),
        )
        .filter("NOT old_type <=> new_type")
        .selectExpr(
            *LOAD_KEY,
            "field_path",
            "previous_day",
            """CASE WHEN old_type IS NULL THEN 'added' WHEN new_type IS NULL THEN 'removed'
                    ELSE 'retyped' END AS change_type""",
            "old_type",
            "new_type",
        )
    )


def landing_day_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a manifest of the files each daily load would read and those no load would read."""
    return build_manifest(scan_table(spark, data_dir, "landed_files"))


def json_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each daily load's schema from all of its files."""
    files = read_table(spark, data_dir, "landed_files")
    return infer_schemas(files).filter("field_path IS NOT NULL")


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each feed's schema drift between daily loads before it breaks the models."""
    return detect_schema_changes(read_table(spark, data_dir, "landed_files"))


def _colocate_duplicate_files(files: DataFrame) -> DataFrame:
    """Repartition and sort day files so that files with the same load and id are adjacent.

    Only loads with duplicate ids are shuffled. Files with a null id are left in place, as are
    files with a skewed id (too frequent for one task), which is recorded in `crowded_id`.
    """
    files = files.withColumn("load", xxhash64(*LOAD_KEY))
    id_counts = files.filter("file_id IS NOT NULL").groupBy("load", "file_id").count()
    duplicate_ids = written(id_counts.filter("count > 1"))
    if duplicate_ids.isEmpty():
        return files.withColumn(
            "crowded_id", lit(None).cast(files.schema["file_id"].dataType)
        )

    skewed_ids = duplicate_ids.filter(col("count") > _MAX_DELIVERIES).selectExpr(
        "file_id AS crowded_id"
    )
    load_sizes = files.groupBy("load").agg(
        F.sum(zeroifnull(octet_length("body"))).alias("bytes")
    )
    load_sizes = written(
        load_sizes.join(duplicate_ids.select("load").distinct(), "load")
    )
    files = files.join(with_join_hint(load_sizes), "load", "left").join(
        with_join_hint(written(skewed_ids.distinct())),
        col("file_id") == col("crowded_id"),
        "left",
    )
    needs_shuffle = expr(
        "bytes IS NOT NULL AND file_id IS NOT NULL AND crowded_id IS NULL"
    )
    # Keep a small load in one bucket, so that each task handles few loads. Split a large load by
    # id hash into buckets small enough to balance the partitions.
    bucket = expr(f"pmod(xxhash64(file_id), bytes div {_SORTED_BYTES // 8} + 1)")
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism, load_sizes.agg(F.sum("bytes")).first()[0] // _SORTED_BYTES
    )
    repartitioned = files.filter(needs_shuffle).repartition(
        num_partitions, "load", bucket
    )
    return files.filter(~needs_shuffle).unionByName(
        repartitioned.sortWithinPartitions(*LOAD_KEY, "file_id")
    )
