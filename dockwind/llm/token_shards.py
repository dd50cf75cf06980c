"""Write a tokenized corpus in training order as binary shards for sequential reading.

Documents are tokenized once, sorted by a keyed hash and packed into fixed-length sequences. A
Feistel permutation assigns each sequence a slot (its position in training order), and slots are
range-partitioned across the writer tasks. Sequences have a fixed stride, so a reader can seek to
any slot directly. The output depends on the documents and the key, not on the input partitioning.

    ROOT/shard-00000000.bin   consecutive sequences of little-endian token ids
    ROOT/index/               Parquet, one row per slot
    ROOT/manifest.json        the layout; written last, so it marks the output as complete
"""

import json
import math
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass
from itertools import chain, groupby
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    explode,
    expr,
    greatest,
    lit,
    substring,
)

from dockwind.files import FileSystem
from dockwind.llm.batches import SMALL_BATCH_CONF
from dockwind.llm.columns import hash_bucket, uniform_hash
from dockwind.llm.feistel import FeistelPermutation
from dockwind.llm.groups import map_sorted_groups
from dockwind.llm.tokenizer import Tokenizer
from dockwind.workspace import (
    Materialiser,
    rebind_to_session,
    clone_session,
    scratch,
    get_shuffle_partitions,
)

INDEX_SCHEMA = "slot bigint, shard int, byte_offset bigint, sequence bigint, n_tokens int, crc32 bigint"
_SPARK_CONF = SMALL_BATCH_CONF | {
    # Each step writes its output to files, so shuffle cleanup need not wait for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


@dataclass(frozen=True)
class ShardLayout:
    """Metadata needed to read the shards. `id_type` is a NumPy dtype string such as `<u2`."""

    tokens: int
    sequence_length: int
    shard_sequences: int
    id_type: str
    end_id: int
    key: int

    @property
    def sequences(self) -> int:
        return -(-self.tokens // self.sequence_length)

    @property
    def shards(self) -> int:
        return -(-self.sequences // self.shard_sequences)

    @property
    def id_bytes(self) -> int:
        return np.dtype(self.id_type).itemsize

    @property
    def stride(self) -> int:
        return self.sequence_length * self.id_bytes

    @property
    def order(self) -> FeistelPermutation:
        """The permutation that maps a sequence number to its slot."""
        return FeistelPermutation(self.sequences, self.key)


def write_token_shards(
    docs: DataFrame,
    root: str,
    tokenizer: Tokenizer,
    *,
    sequence_length: int = 2048,
    shard_sequences: int = 4096,
    key: int = 0,
    waves: int = 4,
) -> ShardLayout:
    """Write the shards, their index and `ROOT/documents` to the new or empty directory `root`.

    `ROOT/documents` holds each row's `doc_id`, global token offset (`start`) and token count
    (`n_tokens`). Shards are written in up to `waves` batches, so executor disks hold only one batch
    at a time. Writes are idempotent: a retried task produces the same bytes.

    Every row is written, including duplicates and rows with a null id, followed by an
    end-of-document token. Null text is treated as empty, and long documents span multiple
    sequences. The last sequence is padded with end-of-document tokens. Empty input produces no
    shards. Columns other than `doc_id` and `text` are ignored.
    """
    file_system = FileSystem(docs.sparkSession, root)
    if file_system.names(root):
        raise FileExistsError(f"{root} is not empty")
    session = clone_session(docs.sparkSession, _SPARK_CONF)
    with scratch(session) as materialise:
        tokenized = _tokenize_with_offsets(
            rebind_to_session(session, docs.select("doc_id", "text")),
            tokenizer,
            key,
            materialise,
        )
        tokenized.drop("ids").write.parquet(f"{root}/documents")
        total_tokens = tokenized.agg(F.sum("n_tokens")).first()[0] or 0
        id_type = tokenizer.id_type.str
        end_id = tokenizer.end_id
        layout = ShardLayout(
            total_tokens, sequence_length, shard_sequences, id_type, end_id, key
        )

        file_system.make_folder(f"{root}/index")
        batch_size = max(math.ceil(layout.shards / waves), 1)
        for first_shard in range(0, layout.shards, batch_size):
            shards = range(first_shard, min(first_shard + batch_size, layout.shards))
            index = _write_shard_batch(
                _split_at_sequence_boundaries(tokenized, layout),
                shards,
                layout,
                file_system.uri(root),
            )
            index.write.mode("append").parquet(f"{root}/index")
    file_system.write_text(f"{root}/_manifest.json", json.dumps(asdict(layout)))
    file_system.rename(f"{root}/_manifest.json", f"{root}/manifest.json")
    return layout


def read_index(spark: SparkSession, root: str) -> DataFrame:
    """Read each slot's location, sequence number, and token count and CRC-32 before padding."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{root}/index")


def read_sequences(root: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in training order, starting at `first_slot`. Needs no Spark session."""
    if first_slot < 0:
        raise ValueError("slots count from 0")
    file_system, directory = _resolve_file_system(root)
    with file_system.open_input_stream(f"{directory}/manifest.json") as manifest:
        layout = ShardLayout(**json.loads(manifest.read()))
    first_shard, slot_offset = divmod(
        min(first_slot, layout.sequences), layout.shard_sequences
    )
    for shard in range(first_shard, layout.shards):
        with file_system.open_input_file(_shard_path(directory, shard)) as file:
            file.seek(slot_offset * layout.stride if shard == first_shard else 0)
            while data := file.read(layout.stride):
                yield np.frombuffer(data, layout.id_type)


def _tokenize_with_offsets(
    docs: DataFrame, tokenizer: Tokenizer, key: int, materialise: Materialiser
) -> DataFrame:
    """Return each document's token `ids` and global `start` offset.

    Offsets come from a prefix sum computed in parallel over hash-range buckets (the `lane` column).
    """
    num_buckets = 4 * get_shuffle_partitions(docs.sparkSession)
    running_frame = (Window.unboundedPreceding, Window.currentRow)
    bucket_window = (
        Window.partitionBy("lane").orderBy("draw", "doc_id").rowsBetween(*running_frame)
    )
    encoded = materialise(
        docs.select(
            "doc_id",
            uniform_hash(lit(key), "doc_id", "text").alias("draw"),
            tokenizer.encoded(col("text")).alias("ids"),
        )
        .withColumn("lane", hash_bucket(col("draw"), num_buckets))
        .withColumn("n_tokens", expr(f"length(ids) div {tokenizer.id_type.itemsize}"))
        .withColumn("in_lane", F.sum("n_tokens").over(bucket_window) - col("n_tokens"))
        .drop("draw")
    )
    preceding_tokens = F.sum("total").over(Window.orderBy("lane")) - col("total")
    bucket_totals = encoded.groupBy("lane").agg(F.sum("n_tokens").alias("total"))
    bucket_offsets = materialise(
        bucket_totals.select("lane", preceding_tokens.alias("lane_start"))
    )
    return encoded.join(broadcast(bucket_offsets), "lane").selectExpr(
        "doc_id", "lane_start + in_lane AS start", "n_tokens", "ids"
    )


def _split_at_sequence_boundaries(
    tokenized: DataFrame, layout: ShardLayout
) -> DataFrame:
    """Split token ids at sequence boundaries and assign each chunk its `slot` and `shard`."""
    seq_len = layout.sequence_length
    permutation = layout.order

    @arrow_udf("bigint")
    def assign_slots(sequences: pa.Array) -> pa.Array:
        return pa.array(permutation.forward(sequences.to_numpy()))

    sequence_range = expr(
        f"sequence(start div {seq_len}, (start + n_tokens - 1) div {seq_len})"
    )
    begin = greatest(col("sequence") * seq_len - col("start"), lit(0)) * layout.id_bytes
    end = ((col("sequence") + 1) * seq_len - col("start")) * layout.id_bytes
    return (
        tokenized.select("*", explode(sequence_range).alias("sequence"))
        .select(
            "sequence", "start", substring("ids", begin + 1, end - begin).alias("ids")
        )
        .withColumn("slot", assign_slots("sequence"))
        .withColumn("shard", expr(f"slot div {layout.shard_sequences}"))
    )


def _write_shard_batch(
    chunks: DataFrame, shards: range, layout: ShardLayout, root: str
) -> DataFrame:
    """Return the index rows for `shards`; evaluating them writes the shards as a side effect.

    Slots are contiguous, so they can be range-partitioned without sampling.
    """
    num_partitions = min(len(shards), get_shuffle_partitions(chunks.sparkSession))
    partition_id = expr(
        f"int((shard - {shards.start}) * {num_partitions} div {len(shards)})"
    )
    partitioned = chunks.filter(
        col("shard").between(shards[0], shards[-1])
    ).repartitionById(num_partitions, partition_id)
    sort_columns = ["shard", "slot", "start"]
    return map_sorted_groups(
        partitioned,
        sort_columns,
        lambda group: _write(group, layout, root),
        INDEX_SCHEMA,
    )


def _write(chunks: Iterable, layout: ShardLayout, root: str) -> Iterator[tuple]:
    file_system, directory = _resolve_file_system(root)
    chunks = iter(chunks)
    first = next(chunks)
    sequences = groupby(chain([first], chunks), attrgetter("slot", "sequence"))
    padding = np.full(layout.sequence_length, layout.end_id, layout.id_type).tobytes()
    temp_path = f"{directory}/_{uuid.uuid4().hex}.bin"
    with file_system.open_output_stream(temp_path, buffer_size=2**20) as file:
        for (slot, sequence), sequence_chunks in sequences:
            ids = b"".join(chunk.ids for chunk in sequence_chunks)
            file.write(ids + padding[len(ids) :])
            offset = slot % layout.shard_sequences * layout.stride
            yield slot, first.shard, offset, sequence, len(
                ids
            ) // layout.id_bytes, zlib.crc32(ids)
    file_system.move(temp_path, _shard_path(directory, first.shard))


def _resolve_file_system(root: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(root.rstrip("/").replace("s3a://", "s3://", 1))


def _shard_path(directory: str, shard: int) -> str:
    return f"{directory}/shard-{shard:08d}.bin"
