"""Learn word vectors by random indexing and pool them into document vectors.

Every word has a fixed, sparse index vector with a few entries of 1 and -1. Its context vector is
the sum of its neighbours' index vectors over the whole corpus. Words are hashed into a fixed-size
table, so each task emits one such table regardless of input size. All sums are integers, so the
result does not depend on aggregation order.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from dockwind.llm.arrays import hash_words, slice_by_bytes, get_utf8_buffers
from dockwind.llm.batches import release_memory

# Runs of punctuation and of line breaks count as words, and case is preserved, because all three
# help identify low-quality text.
_CHAR_CLASSES = (
    dict.fromkeys(string.whitespace, 0)
    | dict.fromkeys(string.punctuation, 2)
    | {"\n": 3}
)
_BYTE_CLASSES = bytes(_CHAR_CLASSES.get(chr(byte), 1) for byte in range(256))
_POOLING_BATCH_SIZE = 4096


@dataclass(frozen=True)
class WordSpace:
    """Random indexing parameters.

    The table has `words` rows and `dimensions` columns. `marks` is the number of non-zero entries
    per index vector, and `window` is the number of context words on each side.
    """

    words: int = 2**15
    dimensions: int = 64
    marks: int = 4
    window: int = 2
    seed: int = 0

    @property
    def pooled_width(self) -> int:
        return self.dimensions + 2

    def marked_dimensions(self) -> np.ndarray:
        """Return the non-zero dimensions of the index vectors, with shape (marks, words).

        Even rows locate the entries with value 1, and odd rows those with value -1.
        """
        all_dims = np.tile(np.arange(self.dimensions), (self.words, 1))
        return (
            np.random.default_rng(self.seed)
            .permuted(all_dims, axis=1)[:, : self.marks]
            .T.copy()
        )


def fit_word_vectors(docs: DataFrame, space: WordSpace = WordSpace()) -> np.ndarray:
    """Learn a unit vector for each hash bucket from the full `text` of all documents.

    Each lies halfway between the word's context vector and its own index vector, so words that
    occur in the same contexts remain distinguishable.
    """
    dim_columns = [f"d{k}" for k in range(space.dimensions)]

    def sum_partition_contexts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        table = _sum_context_vectors((batch["text"] for batch in batches), space)
        release_memory()
        nonzero_rows = np.flatnonzero(table.any(axis=1))
        yield pa.record_batch(
            [nonzero_rows, *np.ascontiguousarray(table[nonzero_rows].T)],
            ["word", *dim_columns],
        )

    schema = ", ".join(f"{name} bigint" for name in ("word", *dim_columns))
    partial_sums = docs.select(col("text").cast("string")).mapInArrow(
        sum_partition_contexts, schema
    )
    word_ids, *sums = partial_sums.groupBy("word").sum(*dim_columns).toArrow().columns

    context_vectors = np.zeros((space.words, space.dimensions))
    context_vectors[word_ids.to_numpy()] = np.column_stack(
        [column.to_numpy() for column in sums]
    )
    index_vectors = np.zeros_like(context_vectors)
    for i, dimensions in enumerate(space.marked_dimensions()):
        index_vectors[np.arange(space.words), dimensions] = (-1) ** i
    return _normalise_rows(
        _normalise_rows(context_vectors) + _normalise_rows(index_vectors)
    ).astype(np.float32)


def pool_word_vectors(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Return each text's mean word vector, the variance around it, and log(1 + word count).

    Null texts and texts without words produce all zeros.
    """
    sums = np.zeros((len(texts), vectors.shape[1]))
    counts = np.zeros(len(texts), np.int64)
    for row_slice in slice_by_bytes(texts):
        word_ids, counts[row_slice] = _hash_word_indices(texts[row_slice], len(vectors))
        for doc_sum, doc_words in zip(
            sums[row_slice], np.split(word_ids, np.cumsum(counts[row_slice]))
        ):
            for start in range(0, len(doc_words), _POOLING_BATCH_SIZE):
                doc_sum += vectors.take(
                    doc_words[start : start + _POOLING_BATCH_SIZE], axis=0
                ).sum(axis=0)
    means = sums / np.maximum(counts, 1)[:, None]
    variances = np.where(counts > 0, 1 - np.square(means).sum(axis=1), 0)
    return np.column_stack([means, variances, np.log1p(counts)])


def _hash_word_indices(
    texts: pa.Array, table_size: int
) -> tuple[np.ndarray, np.ndarray]:
    hashes, counts = hash_words(*get_utf8_buffers(texts), _BYTE_CLASSES)
    return (hashes % np.uint64(table_size)).view(np.int64), counts


def _sum_context_vectors(batches: Iterator[pa.Array], space: WordSpace) -> np.ndarray:
    nonzero_dims = space.marked_dimensions()
    table = np.zeros(space.words * space.dimensions, np.int64)
    for texts in batches:
        for row_slice in slice_by_bytes(texts):
            word_ids, counts = _hash_word_indices(texts[row_slice], space.words)
            doc_indices = np.repeat(np.arange(len(counts)), counts)
            for distance in range(1, space.window + 1):
                same_doc = doc_indices[distance:] == doc_indices[:-distance]
                left = word_ids[:-distance][same_doc]
                right = word_ids[distance:][same_doc]
                for word, neighbour in ((left, right), (right, left)):
                    row_starts = word * space.dimensions
                    for i, dimensions in enumerate(nonzero_dims):
                        np.add.at(table, row_starts + dimensions[neighbour], (-1) ** i)
    return table.reshape(space.words, space.dimensions)


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)
