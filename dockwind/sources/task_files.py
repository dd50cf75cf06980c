"""List, read and write individual files from within Spark tasks.

Spark's built-in data sources skip empty files and generate their own output file names. In this
module, `root` is a URI accessible to every executor, and paths are relative to it.
"""

import sys
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from dockwind.workspace import Materialiser

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Batch small files: transferring a batch from Python to Spark costs more than reading one of them.
BATCH_BYTES = 256 * 2**10


def list_file_names(root: str, folder: Column) -> Column:
    """List a directory's file names, non-recursively. A missing directory gives an empty array."""

    @arrow_udf("array<string>")
    def list_names(folders: pa.Array) -> pa.Array:
        filesystem, base_path = _resolve_filesystem(root)
        selectors = (
            fs.FileSelector(f"{base_path}/{name}", allow_not_found=True)
            for name in folders
        )
        listings = map(filesystem.get_file_info, selectors)
        file_names = [
            [entry.base_name for entry in listing if entry.is_file]
            for listing in listings
        ]
        return pa.array(file_names, pa.list_(pa.string()))

    return list_names(folder)


def read_file_content(root: str, path: Column) -> Column:
    """Read the file at each `path` into a binary column.

    A task buffers only the current file plus less than BATCH_BYTES of previously read files.
    """

    @arrow_udf("binary")
    def read_content(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        filesystem, base_path = _resolve_filesystem(root)
        for paths in batches:
            yield from read_in_batches(
                filesystem, (f"{base_path}/{name}" for name in paths.to_pylist())
            )

    return read_content(path)


def read_in_batches(
    filesystem: fs.FileSystem, paths: Iterable[str]
) -> Iterator[pa.Array]:
    """Yield file contents in order, flushing each batch once it reaches BATCH_BYTES."""
    contents, buffered_bytes = [], 0
    for path in paths:
        with filesystem.open_input_file(path) as file:
            contents.append(file.read())
        buffered_bytes += len(contents[-1])
        if buffered_bytes >= BATCH_BYTES:
            yield pa.array(contents, pa.binary())
            contents, buffered_bytes = [], 0
    if contents:
        yield pa.array(contents, pa.binary())


def write_files(
    root: str, files_df: DataFrame, keep: Materialiser | None = None
) -> DataFrame | None:
    """Write each row's binary `content` to its `path`, skipping null content.

    Files are written to a temporary path and then renamed, so task retries are idempotent. If
    `keep` is given, the remaining columns of all rows are materialised in the same pass and
    returned.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = _resolve_filesystem(root)
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                if not content.is_valid:
                    continue
                parent_dir = f"{base_path}/{path}".rpartition("/")[0]
                filesystem.create_dir(parent_dir)
                with filesystem.open_output_stream(
                    temp_path := f"{parent_dir}/_{uuid.uuid4().hex}"
                ) as file:
                    file.write(content.as_py())
                filesystem.move(temp_path, f"{base_path}/{path}")
            yield batch.drop_columns("content")

    if keep:
        return keep(
            files_df.mapInArrow(write_partition, files_df.drop("content").schema).drop(
                "path"
            )
        )
    paths_df = files_df.select("path", "content").mapInArrow(
        write_partition, "path string"
    )
    paths_df.write.format("noop").mode("overwrite").save()
    return None


def _resolve_filesystem(root: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(root.replace("s3a://", "s3://", 1))
