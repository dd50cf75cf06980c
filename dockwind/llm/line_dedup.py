"""Deduplicate lines across documents to remove boilerplate such as menus, footers and licenses.

Previously seen line hashes are stored in LSM-style runs, bucketed and sorted by hash. Each batch is
deduplicated by hash, then sort-merge anti-joined against the runs bucket by bucket without
shuffling them. The remaining hashes are written as a level-0 run. Every `fanout` runs at one level
are compacted into one run at the next, so a batch joins only a logarithmic number of runs.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    isnull,
    length,
    lit,
    md5,
    posexplode,
    sequence,
    size,
    split,
    transform,
    unhex,
    when,
    xxhash64,
)

from dockwind.files import FileSystem
from dockwind.llm.columns import WHITE_SPACE, ascii_lower, let, pack_row, unpack_row
from dockwind.workspace import new_folder, get_shuffle_partitions, written

MIN_CHARS = 10


class LineIndex:
    """A persistent index of line hashes under `root`. `buckets` and `fanout` are fixed at creation.

    Run `i` of a level covers `fanout ** level` batches, starting at batch `i * fanout ** level`.
    Runs are immutable and committed by rename, so an interrupted job can safely be rerun.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        buckets: int | None = None,
        fanout: int = 3,
    ):
        if fanout < 2:
            raise ValueError("fanout must be at least 2")
        self.spark, self.root = spark, root.rstrip("/")
        self._files = FileSystem(spark, self.root)
        layout_file = f"{self.root}/layout.json"
        if not self._files.exists(layout_file):
            layout = {
                "buckets": buckets or get_shuffle_partitions(spark),
                "fanout": fanout,
            }
            self._files.write_text(staging_path := self._draft(), json.dumps(layout))
            self._files.rename(staging_path, layout_file)
        layout = json.loads(self._files.read_text(layout_file))
        self.buckets = layout["buckets"]
        self.fanout = layout["fanout"]

    def add_batch(
        self, batch_id: int, docs: DataFrame, min_chars: int = MIN_CHARS
    ) -> DataFrame:
        """Index and deduplicate one batch, as an incremental version of `drop_repeated_lines`.

        Batches must be added in order, starting at 0. Each line is kept in the earliest batch that
        contains it. This is idempotent: re-adding a batch leaves the index unchanged and returns
        the same rows.
        """
        lines = written(_hash_lines(docs, min_chars))
        return _remove_duplicate_lines(docs, lines, self.admit(batch_id, lines))

    def admit(self, batch_id: int, lines: DataFrame) -> DataFrame:
        """Get or create the batch's run: each unseen `line_hash` with its smallest `doc_id`."""
        if not self._files.exists(self._folder(0, batch_id)):
            new_hashes = self._bucketed(
                lines.groupBy("line_hash").agg(F.min("doc_id").alias("doc_id"))
            )
            for level, run_index in self.runs_before(batch_id):
                new_hashes = new_hashes.join(
                    self._run(level, run_index).hint("merge"), "line_hash", "left_anti"
                )
            self._write(0, batch_id, new_hashes)
        return self._run(0, batch_id)

    def runs_before(self, batch_id: int) -> list[tuple[int, int]]:
        """Return (level, run index) for the fewest runs covering all batches before `batch_id`."""
        runs, level = [], 0
        while batch_id:
            runs += [
                (level, run_index)
                for run_index in range(batch_id - batch_id % self.fanout, batch_id)
            ]
            batch_id, level = batch_id // self.fanout, level + 1
        return runs

    def _compacted(self, level: int, run_index: int) -> str:
        """Return the path of a run, compacting it from the level below on first access."""
        run_path = self._folder(level, run_index)
        if not self._files.exists(run_path):
            if level == 0:
                raise LookupError(
                    f"batch {run_index} has not been added to {self.root}"
                )
            child_indices = range(
                run_index * self.fanout, (run_index + 1) * self.fanout
            )
            child_runs = self.spark.read.parquet(
                *(self._compacted(level - 1, k) for k in child_indices)
            )
            self._write(level, run_index, self._bucketed(child_runs))
        return run_path

    def _run(self, level: int, run_index: int) -> DataFrame:
        run_path = self._compacted(level, run_index)
        with self._table_name() as table_name:
            location = run_path.replace("\\", "\\\\").replace("'", "\\'")
            self.spark.sql(
                f"CREATE TABLE {table_name} (line_hash binary, doc_id bigint) USING parquet "
                f"CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {self.buckets} BUCKETS "
                f"LOCATION '{location}'"
            )
            return self.spark.table(table_name)

    def _write(self, level: int, run_index: int, run: DataFrame) -> None:
        staging_path = self._draft()
        with self._table_name() as table_name:
            writer = run.write.bucketBy(self.buckets, "line_hash").sortBy("line_hash")
            writer.saveAsTable(table_name, "parquet", path=staging_path)
        self._files.rename(staging_path, self._folder(level, run_index))

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark only tracks bucketing in its catalog. Dropping an external table preserves its files.
        """
        table_name = f"line_run_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")

    def _bucketed(self, df: DataFrame) -> DataFrame:
        return df.repartition(self.buckets, "line_hash")

    def _folder(self, level: int, run_index: int) -> str:
        return f"{self.root}/level-{level}-run-{run_index:08d}"

    def _draft(self) -> str:
        return f"{self.root}/draft-{uuid.uuid4().hex}"


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = MIN_CHARS, n_batches: int = 4, fanout: int = 3
) -> DataFrame:
    """Remove lines that also appear in a document with a smaller `doc_id`.

    Lines are trimmed, ASCII-lowercased and compared by 128-bit hash. Lines shorter than `min_chars`
    are always kept, as are repeats within the first document containing the line. The corpus is
    split into `n_batches` ID ranges and processed through a new `LineIndex`; the number of batches
    does not affect the result.

    `text` is replaced with the deduplicated text, and `n_lines` and `n_dropped` are added,
    overwriting any existing columns with those names. Null or empty text counts as one empty line
    and is left unchanged. Rows with the same ID count as one document and are all retained. Rows
    with a null ID keep all their lines and do not affect other rows.
    """
    spark = docs.sparkSession
    probabilities = [batch_id / n_batches for batch_id in range(1, n_batches)]
    boundaries = sorted(set(docs.approxQuantile("doc_id", probabilities, 0.01)))
    batch_id = sum(
        ((col("doc_id") > boundary).cast("int") for boundary in boundaries), lit(0)
    )

    hashed_lines = _hash_lines(docs, min_chars).withColumn("batch", batch_id)
    work_dir = new_folder(spark, "lines")
    hashed_lines.write.partitionBy("batch").parquet(f"{work_dir}/batches")
    lines = spark.read.schema(hashed_lines.schema).parquet(f"{work_dir}/batches")

    index = LineIndex(spark, f"{work_dir}/index", fanout=fanout)
    runs = [
        index.admit(k, lines.filter(col("batch") == k))
        for k in range(len(boundaries) + 1)
    ]
    return _remove_duplicate_lines(docs, lines, reduce(DataFrame.union, runs))


def _split_lines(text: Column) -> Column:
    return split(text, "\n")


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    return (
        docs.filter("doc_id IS NOT NULL")
        .select(
            col("doc_id").cast("bigint"), "text", xxhash64("text").alias("text_hash")
        )
        .select(
            "doc_id",
            "text_hash",
            posexplode(_split_lines(col("text"))).alias("line_no", "line"),
        )
        .withColumn("line", btrim("line", lit(WHITE_SPACE)))
        .filter(length("line") >= min_chars)
        .withColumn("line_hash", unhex(md5(ascii_lower(col("line")))))
        .drop("line")
    )


def _remove_duplicate_lines(
    docs: DataFrame, lines: DataFrame, first_occurrences: DataFrame
) -> DataFrame:
    # Including doc_id in the join key avoids skew when a line appears in millions of documents.
    duplicate_lines = (
        lines.join(first_occurrences, ["line_hash", "doc_id"], "left_anti")
        .groupBy("doc_id", "text_hash")
        .agg(collect_set("line_no").alias("dropped"))
    )

    def rebuild_text(all_lines: Column) -> Column:
        retained_indices = array_except(
            sequence(lit(0), size(all_lines) - 1), "dropped"
        )
        return array_join(
            transform(retained_indices, lambda line_no: all_lines[line_no]), "\n"
        )

    text = col("text")
    output_cols = {
        "text": when(isnull("dropped"), text).otherwise(
            let(_split_lines(text), rebuild_text)
        ),
        "n_lines": coalesce(array_size(_split_lines(text)), lit(1)).cast("bigint"),
        "n_dropped": coalesce(array_size("dropped"), lit(0)).cast("bigint"),
    }
    rows = pack_row(
        docs, doc_id=col("doc_id").cast("bigint"), text_hash=xxhash64("text")
    )
    # Use a shuffle hash join with the line numbers as the build side to avoid sorting the text.
    rows = rows.join(
        duplicate_lines.hint("shuffle_hash"), ["doc_id", "text_hash"], "left"
    )
    return unpack_row(
        rows.withColumn("text", col("row.text")).withColumns(output_cols), *output_cols
    )
