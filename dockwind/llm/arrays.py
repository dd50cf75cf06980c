"""Vectorised NumPy helpers for processing Arrow batches of text without looping over words."""

from collections.abc import Iterator
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa

# The constants of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

SLICE_BYTES = 4 * 2**20
# Keep chunks small: hashing uses about 30 times as much memory as the input text.
_HASH_CHUNK_BYTES = 2**18


def mixed(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    values = values.view(np.uint64) + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        values ^= values >> np.uint64(shift)
        values *= multiplier
    return values ^ (values >> np.uint64(31))


def places(counts: np.ndarray) -> np.ndarray:
    """Return the concatenation of `arange(count)` for each count."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of rows that are equal in all columns."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [values[1:] != values[:-1] for values in columns]
    )
    return np.flatnonzero(is_run_start)


def slice_by_bytes(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return consecutive slices of about `slice_bytes` to bound memory. Texts are never split."""
    return starmap(
        slice, _chunk_ranges(_get_offsets(texts.cast(pa.large_binary())), slice_bytes)
    )


def _chunk_ranges(offsets: np.ndarray, chunk_bytes: int) -> Iterator[tuple[int, int]]:
    return pairwise(
        [*find_run_starts(offsets[:-1] // chunk_bytes).tolist(), len(offsets) - 1]
    )


def get_utf8_buffers(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes and n + 1 boundary offsets, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = _get_offsets(texts)
    data = memoryview(texts.buffers()[2] or b"")[offsets[0] : offsets[-1]]
    return bytes(data), offsets - offsets[0]


def _get_offsets(texts: pa.LargeBinaryArray) -> np.ndarray:
    if not len(texts):
        return np.zeros(1, np.int64)
    return np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset)


def hash_words(
    data: bytes, offsets: np.ndarray, class_table: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every word in order, and the word count of each text.

    `class_table` maps each of the 256 byte values to a character class. A word is a maximal run of
    bytes of the same class; class 0 marks delimiters.
    """
    hashes = [np.zeros(0, np.uint64)]
    counts = np.zeros(len(offsets) - 1, np.int64)
    for start, end in _chunk_ranges(offsets, _HASH_CHUNK_BYTES):
        bounds = offsets[start : end + 1]
        chunk_hashes, counts[start:end] = _hash_word_chunk(
            data[bounds[0] : bounds[-1]], bounds - bounds[0], class_table
        )
        hashes.append(chunk_hashes)
    return np.concatenate(hashes), counts


def _hash_word_chunk(
    data: bytes, offsets: np.ndarray, class_table: bytes
) -> tuple[np.ndarray, np.ndarray]:
    byte_classes = np.frombuffer(data.translate(class_table), np.uint8)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_indices = np.flatnonzero(byte_classes[boundaries[:-1]])
    starts = boundaries[word_indices]
    ends = boundaries[word_indices + 1]

    # Read words in 8-byte blocks and hash each block with its distance from the end of the word.
    block_counts = (ends - starts + 7) // 8
    block_starts = np.repeat(starts, block_counts) + 8 * places(block_counts)
    remaining_bytes = (np.repeat(ends, block_counts) - block_starts).view(np.uint64)
    uint64_view = np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))
    blocks = uint64_view[block_starts] << (64 - 8 * np.minimum(remaining_bytes, 8))
    hashes = np.add.reduceat(
        mixed(mixed(blocks) + remaining_bytes), np.cumsum(block_counts) - block_counts
    )
    return hashes, np.diff(np.searchsorted(starts, offsets))


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest index in each node's connected component, given edges (`src`, `dst`)."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
