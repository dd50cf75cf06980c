"""A table store with atomic multi-table commits, so readers never see a partial run.

Each write is an ordinary partitioned Spark write into a new directory,
`ROOT/TABLE/write=ID/PARTITION`. Nothing is overwritten. A job commits by publishing a release: a
small JSON manifest listing the directories that make up each table. A job that fails before
publishing leaves no changes visible to readers and is safe to rerun.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date
from itertools import count

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

from dockwind.errors import ConcurrentWriteError
from dockwind.files import FileSystem
from dockwind.workspace import new_folder

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
MERGED_WRITES = 8

# Time partition values: dates, or hours since the epoch.
Periods = Iterable[date | int]


@dataclass(frozen=True)
class Table:
    """A table's name and storage layout. Setting `cluster_by` produces sorted, evenly sized files.

    Set `many_partitions` when write time is dominated by opening files rather than by data volume.
    """

    name: str
    partition_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()
    format: str = "parquet"
    many_partitions: bool = False

    def arrange(self, df: DataFrame) -> DataFrame:
        """Repartition and sort for a clustered write, splitting large partitions across tasks."""
        if not self.cluster_by:
            return df
        sort_columns = (*self.partition_by, *self.cluster_by)
        if self.many_partitions:
            parallelism = df.sparkSession.sparkContext.defaultParallelism
            df = df.repartitionByRange(parallelism, *sort_columns)
        else:
            df = df.hint("rebalance", *(self.partition_by or self.cluster_by))
        return df.sortWithinPartitions(*sort_columns)


class Store:
    """The latest published snapshot of the tables under `root`, plus this instance's pending writes.

    As a context manager, it publishes when the block exits without an exception. `progress` is a
    small dictionary, published with the tables, in which streams record their last committed batch.
    A store supports one writer job at a time, which may write different tables from different
    threads.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._files = FileSystem(spark, self.root)
        self._number = self._newest_release()
        manifest = {"tables": {}, "progress": {}}
        if self._number:
            manifest = json.loads(
                self._files.read_text(self._release_file(self._number))
            )
        self._tables = manifest["tables"]
        self.progress = manifest["progress"]

    def __enter__(self) -> "Store":
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        if exc_value is None:
            self.publish()

    def __contains__(self, table: Table) -> bool:
        return table.name in self._tables

    def days(self, table: Table) -> list[date]:
        """Return the partition dates of a date-partitioned table, in ascending order."""
        return _get_partition_days(self._partitions(table))

    def changed_days(self, table: Table) -> list[date]:
        """Return the partition dates written to since the last release."""
        pending_prefix = f"write={self._number + 1}-"
        partitions = self._partitions(table).items()
        return _get_partition_days(
            key for key, writes in partitions if writes[-1].startswith(pending_prefix)
        )

    def folders(self, table: Table, periods: Periods | None = None) -> list[str]:
        """List current data directories relative to `ROOT/TABLE`, optionally only for `periods`."""
        partitions = self._partitions(table)
        selected_keys = (
            partitions if periods is None else _filter_partitions(partitions, periods)
        )
        return [
            f"{write_dir}/{key}".rstrip("/")
            for key in selected_keys
            for write_dir in partitions[key]
        ]

    def read(self, table: Table, periods: Periods | None = None) -> DataFrame:
        """Read a table, optionally pruned to the day or hour partitions in `periods`."""
        if table not in self:
            raise LookupError(f"there is no table {table.name} under {self.root}")
        return self._read(table, self.folders(table, periods))

    def load(
        self, table: Table, reader: DataFrameReader, folders: list[str]
    ) -> DataFrame:
        """Load the given `folders` of a table using a reader that already has a schema."""
        base_path = f"{self.root}/{table.name}"
        paths = [f"{base_path}/{folder}" for folder in folders]
        return reader.load(paths, basePath=base_path) if paths else reader.load([])

    def tables(self, names: Iterable[str]) -> dict[str, DataFrame]:
        return {name: self.read(Table(name)) for name in names}

    def declare(self, table: Table, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if table not in self:
            self._record(table, schema, {})

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the table with `df`, creating it if it does not exist."""
        self._record(table, df.schema, self._write(table, df))

    def replace_partitions(
        self, table: Table, df: DataFrame, periods: Periods = ()
    ) -> None:
        """Overwrite the partitions present in `df`, and drop any others that match `periods`."""
        existing = self._partitions(table)
        retained = {
            key: existing[key]
            for key in sorted(existing.keys() - _filter_partitions(existing, periods))
        }
        self._record(table, df.schema, retained | self._write(table, df))

    def append(self, table: Table, df: DataFrame) -> None:
        """Append `df`, compacting every MERGED_WRITES same-level writes of a partition into one."""
        partitions, new_writes = dict(self._partitions(table)), self._write(table, df)
        self._record(table, df.schema, partitions)
        for level in count():
            partitions |= {
                key: partitions.get(key, []) + writes
                for key, writes in new_writes.items()
            }
            keys_to_compact = [
                key
                for key in new_writes
                if _count_writes_at_level(partitions[key], level) == MERGED_WRITES
            ]
            if not keys_to_compact:
                return
            input_dirs = [
                f"{write_dir}/{key}"
                for key in keys_to_compact
                for write_dir in partitions[key][-MERGED_WRITES:]
            ]
            partitions |= {
                key: partitions[key][:-MERGED_WRITES] for key in keys_to_compact
            }
            new_writes = self._write(table, self._read(table, input_dirs), level + 1)

    def publish(self) -> None:
        """Atomically commit all writes since the last release, making them visible to readers."""
        version = self._number + 1
        manifest = {
            "number": version,
            "tables": self._tables,
            "progress": self.progress,
        }
        temp_path = f"{self.root}/_releases/_{uuid.uuid4().hex}.json"
        self._files.write_text(temp_path, json.dumps(manifest))
        try:
            self._files.rename(temp_path, self._release_file(version))
        except FileExistsError as exc:
            raise ConcurrentWriteError(
                f"another job has published to {self.root}"
            ) from exc
        self._number = version

    def register_views(self) -> list[str]:
        """Register each table as a temporary view of the same name, and return the names."""
        for name, df in self.tables(self._tables).items():
            df.createOrReplaceTempView(name)
        return sorted(self._tables)

    def unused_folders(self) -> list[str]:
        """List superseded or orphaned write directories for a retention policy to expire.

        Directories that a running job could still publish are excluded.
        """
        unused_dirs = []
        for name, metadata in self._tables.items():
            referenced_dirs = {
                write_dir
                for writes in metadata["partitions"].values()
                for write_dir in writes
            }
            for write_dir in self._files.names(f"{self.root}/{name}"):
                target_version = int(write_dir.removeprefix("write=").partition("-")[0])
                if write_dir not in referenced_dirs and target_version <= self._number:
                    unused_dirs.append(f"{self.root}/{name}/{write_dir}")
        return unused_dirs

    def _release_file(self, version: int) -> str:
        return f"{self.root}/_releases/{version:010d}.json"

    def _newest_release(self) -> int:
        """Return the latest release version, or 0 if there is none.

        Versions are contiguous, so an exponential search avoids a directory listing.
        """

        def is_missing(version: int) -> bool:
            return not self._files.exists(self._release_file(version))

        upper_bound = next(
            2**exponent for exponent in count() if is_missing(2**exponent)
        )
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _read(self, table: Table, folders: list[str]) -> DataFrame:
        metadata = self._tables[table.name]
        schema = StructType.fromJson(metadata["schema"])
        reader = self.spark.read.format(metadata["format"]).schema(schema)
        return self.load(table, reader, folders).selectExpr(*map(quoted, schema.names))

    def _partitions(self, table: Table) -> dict[str, list[str]]:
        return self._tables[table.name]["partitions"] if table in self else {}

    def _record(
        self, table: Table, schema: StructType, partitions: dict[str, list[str]]
    ) -> None:
        self._tables[table.name] = {
            "format": table.format,
            "schema": schema.jsonValue(),
            "partitions": partitions,
        }

    def _write(
        self, table: Table, df: DataFrame, level: int = 0
    ) -> dict[str, list[str]]:
        write_dir = f"write={self._number + 1}-{uuid.uuid4().hex[:12]}-{level}"
        output_path = f"{self.root}/{table.name}/{write_dir}"
        table.arrange(df).write.partitionBy(*table.partition_by).save(
            output_path, table.format
        )
        partitions = [""]
        for _ in table.partition_by:
            partitions = [
                f"{parent}/{name}".lstrip("/")
                for parent in partitions
                for name in self._files.names(f"{output_path}/{parent}")
            ]
        return {partition: [write_dir] for partition in partitions}


def publish_table(table: Table, df: DataFrame, root: str | None = None) -> DataFrame:
    """Overwrite, publish and read back one table. `root` defaults to a new shared directory."""
    with Store(
        df.sparkSession, root or new_folder(df.sparkSession, table.name)
    ) as store:
        store.replace(table, df)
    return store.read(table)


def quoted(name: str) -> str:
    """Quote a column name as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def _parse_partition_values(partition: str) -> list[str]:
    return [segment.partition("=")[2] for segment in partition.split("/")]


def _get_partition_days(partitions: Iterable[str]) -> list[date]:
    values = {_parse_partition_values(partition)[0] for partition in partitions} - {
        NULL_PARTITION
    }
    return sorted(map(date.fromisoformat, values))


def _filter_partitions(partitions: Iterable[str], periods: Periods) -> list[str]:
    period_values = set(map(str, periods))
    return [
        partition
        for partition in partitions
        if period_values.intersection(_parse_partition_values(partition))
    ]


def _count_writes_at_level(writes: list[str], level: int) -> int:
    """Count the writes at a compaction level, which is the suffix of each write directory name."""
    return sum(write_dir.endswith(f"-{level}") for write_dir in writes)
