"""Hash word shingles to 64 bits and build an inverted index of those shared between documents.

For the shuffle, postings are packed into one binary value per bucket and input slice, at about ten
bytes per posting, and bucket sizes are bounded. Shingles found in only one document are dropped.
Shingles found in exactly the same documents are merged into one posting list, weighted by count.
"""

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, xxhash64

from dockwind.llm.arrays import (
    GOLDEN_GAMMA,
    hash_words,
    mixed,
    places,
    find_run_starts,
    slice_by_bytes,
    get_utf8_buffers,
)
from dockwind.llm.batches import release_memory
from dockwind.llm.columns import WHITE_SPACE
from dockwind.workspace import get_shuffle_partitions

POSTINGS_PER_BUCKET = 2**20
# Maximum number of posting lists salted across all buckets to avoid skew (a 16 MB broadcast).
MAX_SALTED_LISTS = 2**20
# Each input slice emits one tally for every N of its documents that contain a shingle.
_MIN_TALLY_COUNT = 8
_BYTE_CLASSES = bytes(chr(byte) not in WHITE_SPACE for byte in range(256))


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted distinct shingles, concatenated, and the shingle count per text.

    Text is split on whitespace and ASCII letters are lowercased. A text with fewer than `width`
    words yields one shingle; a null text or one with no words yields none.
    """
    data, offsets = get_utf8_buffers(texts)
    words, counts = hash_words(data.lower(), offsets, _BYTE_CLASSES)
    padding = np.where(counts > 0, np.maximum(width - counts, 0), 0)
    words = np.insert(words, np.repeat(np.cumsum(counts), padding), 0)
    text_ids = np.repeat(np.arange(len(texts)), counts + padding)

    num_windows = max(len(words) - width + 1, 0)
    shingles = np.zeros(num_windows, np.uint64)
    for offset in range(width):
        shingles *= GOLDEN_GAMMA
        shingles += words[offset : offset + num_windows]
    within_text = text_ids[:num_windows] == text_ids[width - 1 :]
    shingles = mixed(shingles[within_text]).view(np.int64)
    text_ids = text_ids[:num_windows][within_text]
    for text_shingles in np.split(shingles, find_run_starts(text_ids)):
        text_shingles.sort()
    unique_indices = find_run_starts(shingles, text_ids)
    return shingles[unique_indices], np.bincount(
        text_ids[unique_indices], minlength=len(texts)
    )


def sketch_sets(docs: DataFrame, width: int) -> DataFrame:
    """Return each row's `doc_id`, `text_hash`, and shingle set `size` and 128-bit `digest`.

    The first row of each slice also carries the slice's `tallies` of frequent shingles.
    """

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            shingles, sizes = compute_shingle_sets(batch["text"], width)
            shingle_sets = np.split(shingles, np.cumsum(sizes)[:-1])
            digests = [
                hashlib.md5(s, usedforsecurity=False).digest() for s in shingle_sets
            ]
            values, counts = np.unique(shingles, return_counts=True)
            tallies = [np.repeat(values, counts // _MIN_TALLY_COUNT)] + [None] * (
                len(batch) - 1
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text_hash": batch["text_hash"],
                    "size": sizes,
                    "digest": digests,
                    "tallies": pa.array(tallies, pa.list_(pa.int64())),
                }
            )

    schema = "doc_id bigint, text_hash bigint, size bigint, digest binary, tallies array<bigint>"
    return (
        _select_id_and_text(docs)
        .withColumn("text_hash", xxhash64("text"))
        .mapInArrow(sketch_batches, schema)
    )


def build_shared_posting_lists(
    docs: DataFrame,
    sketches: DataFrame,
    width: int,
    postings_per_bucket: int = POSTINGS_PER_BUCKET,
) -> DataFrame:
    """Return one row per `doc_id` and shared posting `list`, with its `length` and `weight`.

    The overlap of two documents is the total weight of their common lists. Ids must be unique.
    `sketches` is used only to size the buckets and detect shingles too frequent for one bucket.
    Those hot shingles are salted by document id, are never merged, and have an approximate length.
    """
    spark = docs.sparkSession
    num_postings = sketches.agg(F.sum("size")).first()[0] or 0
    num_buckets = max(
        math.ceil(num_postings / postings_per_bucket), get_shuffle_partitions(spark)
    )
    hot_shingles = (
        sketches.select(explode("tallies").alias("shingle"))
        .groupBy("shingle")
        .agg((count("*") * _MIN_TALLY_COUNT).alias("length"))
        .filter(col("length") > postings_per_bucket // 16)
        .orderBy(desc("length"), "shingle")
        .limit(MAX_SALTED_LISTS)
        .toArrow()
        .sort_by("shingle")
    )
    hot_shingles_bc = spark.sparkContext.broadcast(
        [column.to_numpy() for column in hot_shingles.columns]
    )

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            shingles, sizes = compute_shingle_sets(batch["text"], width)
            if len(shingles):
                doc_ids = np.repeat(batch["doc_id"].to_numpy(), sizes)
                yield _pack_postings(
                    shingles, doc_ids, num_buckets, hot_shingles_bc.value[0]
                )

    def index_bucket(bucket: pa.Table) -> pa.Table:
        shingles, doc_ids = (
            np.frombuffer(b"".join(bucket[name].to_pylist()), np.int64)
            for name in ("shingles", "doc_ids")
        )
        posting_lists = _build_inverted_index(shingles, doc_ids, *hot_shingles_bc.value)
        release_memory()
        return posting_lists

    return (
        _select_id_and_text(docs)
        .mapInArrow(pack_batches, "bucket bigint, shingles binary, doc_ids binary")
        .groupBy("bucket")
        .applyInArrow(
            index_bucket, "doc_id bigint, list bigint, length bigint, weight bigint"
        )
        .groupBy("doc_id", "list", "length")
        .agg(F.sum("weight").alias("weight"))
    )


def _select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(col("doc_id").cast("bigint"), col("text").cast("string"))


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield from (
        batch[part] for batch in batches for part in slice_by_bytes(batch["text"])
    )
    release_memory()


def _isin_sorted(values: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
    if not len(sorted_keys):
        return np.zeros(len(values), bool)
    return sorted_keys.take(np.searchsorted(sorted_keys, values), mode="clip") == values


def _pack_postings(
    shingles: np.ndarray,
    doc_ids: np.ndarray,
    num_buckets: int,
    hot_shingles: np.ndarray,
) -> pa.RecordBatch:
    keys = shingles.view(np.uint64).copy()
    is_salted = _isin_sorted(shingles, hot_shingles)
    keys[is_salted] = mixed(doc_ids[is_salted])
    bucket_ids = (keys % np.uint64(num_buckets)).astype(np.min_scalar_type(num_buckets))
    order = np.argsort(bucket_ids, kind="stable")
    starts = find_run_starts(bucket_ids[order])
    return pa.record_batch(
        {
            "bucket": bucket_ids[order[starts]].astype(np.int64),
            "shingles": [
                part.tobytes() for part in np.split(shingles[order], starts[1:])
            ],
            "doc_ids": [
                part.tobytes() for part in np.split(doc_ids[order], starts[1:])
            ],
        }
    )


def _build_inverted_index(
    shingles: np.ndarray,
    doc_ids: np.ndarray,
    hot_shingles: np.ndarray,
    hot_lengths: np.ndarray,
) -> pa.Table:
    order = np.argsort(shingles)
    doc_ids = doc_ids[order]
    starts = find_run_starts(shingles[order])
    shingles = shingles[order[starts]]
    counts = np.diff(starts, append=len(order))

    # A list's id is a hash of its documents, so identical lists get the same id in every bucket.
    list_ids = np.add.reduceat(mixed(doc_ids), starts).view(np.int64)
    lengths = counts.copy()
    is_salted = _isin_sorted(shingles, hot_shingles)
    list_ids[is_salted] = shingles[is_salted]
    lengths[is_salted] = hot_lengths[np.searchsorted(hot_shingles, shingles[is_salted])]

    shared_indices = np.flatnonzero(lengths > 1)
    list_ids, first_indices, weights = np.unique(
        list_ids[shared_indices], return_index=True, return_counts=True
    )
    unique_indices = shared_indices[first_indices]
    counts = counts[unique_indices]
    return pa.table(
        {
            "doc_id": doc_ids[
                np.repeat(starts[unique_indices], counts) + places(counts)
            ],
            "list": np.repeat(list_ids, counts),
            "length": np.repeat(lengths[unique_indices], counts),
            "weight": np.repeat(weights, counts),
        }
    )
