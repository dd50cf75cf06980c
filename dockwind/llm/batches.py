"""Limit Python worker memory by using small Arrow batches and releasing memory after tasks.

By default an Arrow batch takes up to 64 MB, and the JVM and the worker each hold several off-heap
copies of it. Their allocators retain that memory long after the task finishes.
"""

import ctypes
import platform

import pyarrow as pa
from pyspark.sql import DataFrame

from dockwind.workspace import rebind_to_session, clone_session

SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    # An isolated session would start its own Python workers instead of reusing idle ones.
    "spark.sql.artifact.isolation.enabled": "false",
}


def with_small_batch_session(df: DataFrame) -> DataFrame:
    """Rebind `df` to a cloned session with small Arrow batches; derived DataFrames inherit it."""
    return rebind_to_session(clone_session(df.sparkSession, SMALL_BATCH_CONF), df)


def release_memory() -> None:
    """Return freed memory to the OS, since a worker may stay idle long after its task ends."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)
