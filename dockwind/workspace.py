"""Utilities for materialising intermediate results and running independent steps concurrently.

Intermediate data is stored under `spark.checkpoint.dir` on shared storage, so losing an executor
only requires retrying its running tasks.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit

from dockwind.files import FileSystem

BROADCAST_THRESHOLD_BYTES = 128 * 2**20
# Approximate size of a row with a few numeric columns in a broadcast hash table.
ESTIMATED_ROW_BYTES = 64

Materialiser = Callable[[DataFrame], DataFrame]


@cache
def _get_local_folder() -> str:
    temp_dir = tempfile.mkdtemp(prefix="dockwind-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _get_local_folder()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows`. Use for results that several downstream steps read in full."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(rows.sparkSession))
    return rows.checkpoint()


def written(rows: DataFrame) -> DataFrame:
    """Materialise `rows` as Parquet, giving downstream steps pruning and accurate size statistics.

    As the lookup side of a join, the result is broadcast if it is small enough. Otherwise Spark can
    apply skew join optimisation, which it cannot do directly on top of an aggregation.
    """
    return _read_back(new_folder(rows.sparkSession, "rows"), rows)


def _read_back(path: str, rows: DataFrame) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Materialiser]:
    """Yield a materialiser like `written` whose temporary directory is deleted on exit."""
    scratch_dir = new_folder(spark, "scratch")
    try:
        yield lambda rows: _read_back(f"{scratch_dir}/{uuid.uuid4().hex}", rows)
    finally:
        FileSystem(spark, scratch_dir).remove(scratch_dir)


def fits_broadcast(
    df: DataFrame, extra_bytes: Column | int = 0, limit: int = BROADCAST_THRESHOLD_BYTES
) -> bool:
    """Return whether a materialised DataFrame's estimated broadcast size is within `limit` bytes.

    Each row counts as ESTIMATED_ROW_BYTES plus `extra_bytes`.
    """
    estimated_bytes = df.agg(F.sum(lit(extra_bytes) + ESTIMATED_ROW_BYTES)).first()[0]
    return (estimated_bytes or 0) <= limit


def with_join_hint(
    df: DataFrame, extra_bytes: Column | int = 0, limit: int = BROADCAST_THRESHOLD_BYTES
) -> DataFrame:
    """Add a broadcast hint to a materialised DataFrame if it fits, or return it unchanged."""
    return broadcast(df) if fits_broadcast(df, extra_bytes, limit) else df


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def clone_session(
    spark: SparkSession, conf_overrides: Mapping[str, str]
) -> SparkSession:
    """Create a session with `spark`'s config plus overrides, without affecting the original."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    for key, value in conf_overrides.items():
        session.conf.set(key, value)
    return session


def rebind_to_session(session: SparkSession, rows: DataFrame) -> DataFrame:
    """Bind a DataFrame's logical plan to another session in the same Spark application."""
    view_name = f"moved_{uuid.uuid4().hex}"
    rows.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        session.catalog.dropGlobalTempView(view_name)


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently and return their results.

    If a step fails, its exception is raised after all steps have finished.
    """
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
