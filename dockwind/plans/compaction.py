"""Compact small landed files into a few large files per kind and day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr

from dockwind.errors import VerificationError
from dockwind.sources.landing_zone import filter_day_files
from dockwind.sources.tables import scan_table
from dockwind.store import Store, Table
from dockwind.workspace import run_concurrently, new_folder

ARCHIVE = Table(
    "landing_archive",
    partition_by=("kind", "folder_day"),
    cluster_by=("feed_id", "file_path"),
)


def _compute_checksums(files: DataFrame) -> dict:
    """Return the file count and an order-independent checksum for each kind and day."""
    checksum = expr(
        "sum(cast(xxhash64(file_id, feed_id, file_path, landed_at, body IS NULL, body)"
        " AS decimal(28, 0)))"
    )
    partition_stats = (
        files.groupBy("kind", "folder_day").agg(count("*"), checksum).collect()
    )
    return {(kind, day): stats for kind, day, *stats in partition_stats}


def archive_days(files: DataFrame, store: Store) -> None:
    """Overwrite the archive partitions for the day files in `files`, and verify their checksums."""
    source = filter_day_files(files)
    expected, _ = run_concurrently(
        store.spark,
        lambda: _compute_checksums(source),
        lambda: store.replace_partitions(ARCHIVE, source),
    )
    days = sorted({day for _, day in expected})
    actual = _compute_checksums(
        store.read(ARCHIVE).filter(col("folder_day").isin(days))
    )
    if mismatches := [
        key for key, stats in expected.items() if actual.get(key) != stats
    ]:
        raise VerificationError(f"the archive differs from its source for {mismatches}")


def landing_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all day files, then list them from the archive with size and SHA-256 digest."""
    with Store(spark, new_folder(spark, "archive")) as store:
        archive_days(scan_table(spark, data_dir, "landed_files"), store)
    return store.read(ARCHIVE).selectExpr(
        "file_id",
        "feed_id",
        "kind",
        "folder_day",
        "file_path",
        "landed_at",
        "bigint(octet_length(body)) AS body_bytes",
        "sha2(body, 256) AS body_sha256",
    )
