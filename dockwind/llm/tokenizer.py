"""Byte-level BPE tokenizer loaded from a rank file. Encodes each distinct word once per slice."""

import base64
import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from dockwind.llm.arrays import slice_by_bytes, get_utf8_buffers

DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"
# The pre-tokenization these vocabularies apply before BPE merges. No pre-token contains a space
# after a non-whitespace character, so text can be split there and encoded in parts.
PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_SLICE_BYTES = 5 * 2**20


@dataclass(frozen=True)
class Tokenizer:
    """A BPE vocabulary mapping token bytes to ranks. The next free id marks a document's end."""

    ranks: dict[bytes, int]

    @classmethod
    def from_file(cls, path: str | None = None) -> "Tokenizer":
        """Load a `.tiktoken` file, by default from the TOKENIZER_DIR directory.

        Only the driver needs the file; the vocabulary is serialised with the tasks.
        """
        rank_file = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE)
        )
        entries = (line.split() for line in rank_file.read_bytes().splitlines() if line)
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    @property
    def end_id(self) -> int:
        return max(self.ranks.values()) + 1

    @property
    def id_type(self) -> np.dtype:
        return np.dtype("<u2" if self.end_id < 2**16 else "<u4")

    def encoded(self, text: Column) -> Column:
        """Encode `text` as a binary column of token ids followed by the end-of-document id.

        Null is treated as empty, and special tokens in the input are encoded as ordinary text.
        """
        ranks = self.ranks
        end_id = self.end_id
        id_type = self.id_type

        @arrow_udf("binary")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            # A separator absent from the input lets one call encode many words independently.
            separator = f"<{uuid.uuid4().hex}>"
            encoding = tiktoken.Encoding(
                "ranks",
                pat_str=PRETOKENIZE_PATTERN,
                mergeable_ranks=ranks,
                special_tokens={separator: end_id},
            )
            for texts in batches:
                for row_slice in slice_by_bytes(texts, _SLICE_BYTES):
                    yield _encode(texts[row_slice], encoding, separator, id_type)
            pa.default_memory_pool().release_unused()

        return encode(text.cast("string"))


def _encode(
    texts: pa.Array, encoding: tiktoken.Encoding, separator: str, id_type: np.dtype
) -> pa.Array:
    data, offsets = get_utf8_buffers(texts)
    splits = _find_safe_split_points(data, offsets)
    words = pa.LargeStringArray.from_buffers(
        len(splits) - 1, pa.py_buffer(splits), pa.py_buffer(data)
    )
    words = words.dictionary_encode()

    distinct_words = pa.LargeListArray.from_arrays(
        [0, len(words.dictionary)], words.dictionary
    )
    joined = pc.binary_join(distinct_words, pa.scalar(separator, pa.large_string()))
    text = joined[0].as_buffer().to_pybytes().decode(errors="replace") + separator
    encoded = encoding.encode_to_numpy(text, allowed_special="all")
    is_separator = encoded == encoded[-1]
    word_ends = np.flatnonzero(is_separator) - np.arange(is_separator.sum())
    ids_by_word = pa.LargeListArray.from_arrays(
        np.r_[0, word_ends], encoded[~is_separator].astype(id_type)
    )

    ordered_ids = ids_by_word.take(words.indices)
    doc_offsets = ordered_ids.offsets.to_numpy()[np.searchsorted(splits, offsets)]
    ids = np.insert(ordered_ids.values.to_numpy(), doc_offsets[1:], encoded[-1])
    byte_offsets = (
        (doc_offsets + np.arange(len(doc_offsets))) * id_type.itemsize
    ).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
    return pa.Array.from_buffers(pa.binary(), len(texts), buffers)


def _find_safe_split_points(data: bytes, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of text boundaries and of spaces known to follow non-whitespace.

    Only visible ASCII and two-byte characters from U+00C0 upwards count as known non-whitespace.
    """
    byte_values = np.frombuffer(data, np.uint8)
    follows_visible = np.zeros(len(data) + 1, bool)
    follows_visible[1:] = (byte_values > 0x20) & (byte_values < 0x7F)
    follows_visible[2:] |= (byte_values[:-1] >= 0xC3) & (byte_values[:-1] <= 0xDF)
    is_split_point = follows_visible & np.append(byte_values == 0x20, False)
    is_split_point[offsets] = True
    return np.flatnonzero(is_split_point)
