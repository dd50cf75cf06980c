"""Replay stored tables as file streams to backfill a streaming job.

A job is called as `job(*streams, root)`. It processes the available data, writes its tables and
checkpoints under `root`, and returns. Tables are passed as a mapping from table name to the nested
field paths that the job reads, or to None for all fields.
"""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, expr, isnotnull, unix_micros

from dockwind.files import FileSystem
from dockwind.sources.schemas import get_table_schema
from dockwind.sources.tables import read_table, scan_table
from dockwind.workspace import run_concurrently, new_folder, clone_session

NUM_BATCHES = 3
ARRIVAL_COLUMNS = {
    "weather_polls": "polled_at",
    "bike_fetches": "fetched_at",
    "landed_files": "landed_at",
    "bike_snapshots": "landed_at",
    "weather_records": "landed_at",
}
# An input split holds whole row groups, so row groups must be smaller than the split size.
_ROW_GROUP_OPTIONS = {"parquet.block.size": 4 * 2**20}
_SETTINGS = {
    # One open writer per batch lets a task skip sorting by the partition column before writing.
    "spark.sql.maxConcurrentOutputFileWriters": str(NUM_BATCHES + 1),
    # Jobs sort the rows exploded from a split, which take many times the split's on-disk size.
    "spark.sql.files.maxPartitionBytes": "8m",
}

TableProjections = Mapping[str, list[str] | None]


def read_stream(
    spark: SparkSession, input_dir: str, name: str, paths: list[str] | None = None
) -> DataFrame:
    """Stream Parquet files from `input_dir` using the table's declared schema.

    Columns may come from `name=value` partition folders, if any exist when the stream starts. A
    null feed ID or arrival time fails the stream, since it indicates a missing column.
    """
    df = spark.readStream.schema(get_table_schema(name, paths)).parquet(input_dir)
    is_complete = isnotnull("feed_id") & isnotnull(ARRIVAL_COLUMNS[name])
    return df.filter(
        assert_true(
            is_complete, f"{name} lacks feed_id or {ARRIVAL_COLUMNS[name]}"
        ).isNull()
    )


def replay(
    spark: SparkSession,
    data_dir: str,
    tables: TableProjections,
    job: Callable[..., None],
) -> str:
    """Stream tables through a job in equal arrival-time intervals and return the job's `root`.

    The job is restarted for every batch, so it resumes from its checkpoint each time.
    """
    spark = clone_session(spark, _SETTINGS)
    folder = new_folder(spark, "replay")
    fs = FileSystem(spark, folder)
    write_batches = partial(_write_replay_batches, spark, data_dir, f"{folder}/waiting")
    run_concurrently(
        spark, *(partial(write_batches, name, paths) for name, paths in tables.items())
    )
    streams = []
    for name, paths in tables.items():
        fs.make_folder(f"{folder}/inbox/{name}")
        streams.append(read_stream(spark, f"{folder}/inbox/{name}/*", name, paths))
    for batch_id in range(NUM_BATCHES):
        for name in tables:
            if fs.exists(pending_dir := f"{folder}/waiting/{name}/span={batch_id}"):
                fs.rename(pending_dir, f"{folder}/inbox/{name}/{batch_id}")
        job(*streams, f"{folder}/tables")
    return f"{folder}/tables"


def _write_replay_batches(
    spark: SparkSession, data_dir: str, folder: str, name: str, paths: list[str] | None
) -> None:
    arrival = unix_micros(ARRIVAL_COLUMNS[name])
    min_ts, max_ts = (
        scan_table(spark, data_dir, name).agg(F.min(arrival), F.max(arrival)).first()
    )
    df = read_table(spark, data_dir, name, paths)
    if min_ts is None:
        # Write one empty file for an empty table, so the job still creates its output tables.
        df.write.parquet(f"{folder}/{name}/span=0")
        return
    interval_micros = (max_ts - min_ts) // NUM_BATCHES + 1
    batch_id = expr(
        f"(unix_micros({ARRIVAL_COLUMNS[name]}) - {min_ts}L) div {interval_micros}L"
    )
    writer = df.withColumn("span", batch_id).write.options(**_ROW_GROUP_OPTIONS)
    writer.partitionBy("span").parquet(f"{folder}/{name}")
