import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from dockwind.llm.feistel import FeistelPermutation
from dockwind.llm.queries import read_table, training_sequences
from dockwind.llm.token_shards import read_index, read_sequences, write_token_shards
from dockwind.llm.tokenizer import PRETOKENIZE_PATTERN, Tokenizer
from tests.compare import collect_dicts, collect_sorted_tuples, collect_sorted_values
from tests.llm.corpora import documents


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name a folder of vocabularies")
    return Tokenizer.from_file()


@pytest.fixture(scope="module")
def encoding(tokenizer) -> tiktoken.Encoding:
    ranks = tokenizer.ranks
    return tiktoken.Encoding(
        "plain", pat_str=PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def build_edge_case_rows() -> list[tuple]:
    rng = random.Random(9)
    fragments = [*"   \n\t'sé中😀\u00a0\u2003\u0085\x1c1!", "the", "<|endoftext|>"]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(80))))
        for doc_id in range(400)
    ]
    return [
        *rows,
        rows[1],
        (None, "no id"),
        (400, None),
        (401, ""),
        (402, "long text " * 30_000),
    ]


def read_shard_bytes(root) -> list[bytes]:
    return [file.read_bytes() for file in sorted(root.glob("*.bin"))]


def test_shards_contain_all_documents_and_are_independent_of_partitioning(
    spark, tokenizer, encoding, tmp_path
):
    rows = build_edge_case_rows()
    root = tmp_path / "a b"
    shard_options = {"sequence_length": 64, "shard_sequences": 100}
    docs = documents(spark, rows).withColumns({"ids": lit(1), "slot": lit(2)})
    layout = write_token_shards(
        docs, str(root), tokenizer, key=5, waves=2, **shard_options
    )
    sequences_by_slot = np.array(list(read_sequences(str(root))))
    assert {len(data) for data in read_shard_bytes(root)[:-1]} == {100 * 64 * 2}

    token_ids = (
        sequences_by_slot[layout.order.forward(np.arange(layout.sequences))]
        .ravel()
        .tolist()
    )
    doc_spans = collect_sorted_tuples(
        spark.read.parquet(f"{root}/documents"), "doc_id", "start", "n_tokens"
    )
    assert Counter(
        (doc_id, *token_ids[start : start + n]) for doc_id, start, n in doc_spans
    ) == Counter(
        (doc_id, *encoding.encode_ordinary(text or ""), tokenizer.end_id)
        for doc_id, text in rows
    )
    assert sum(n for *_, n in doc_spans) == layout.tokens
    assert set(token_ids[layout.tokens :]) <= {tokenizer.end_id}

    index = sorted(
        collect_dicts(read_index(spark, str(root))), key=lambda row: row["slot"]
    )
    shard_bytes = read_shard_bytes(root)
    assert [row["sequence"] for row in index] == layout.order.inverse(
        range(len(index))
    ).tolist()
    for row in index:
        sequence_bytes = shard_bytes[row["shard"]][row["byte_offset"] :][
            : 2 * row["n_tokens"]
        ]
        assert zlib.crc32(sequence_bytes) == row["crc32"]
    for slot in (1, 100, 257, layout.sequences):
        assert [
            seq.tolist() for seq in read_sequences(str(root), slot)
        ] == sequences_by_slot[slot:].tolist()

    write_token_shards(
        docs.repartition(5), f"{tmp_path}/b", tokenizer, key=5, waves=1, **shard_options
    )
    assert read_shard_bytes(tmp_path / "b") == shard_bytes
    with pytest.raises(FileExistsError):
        write_token_shards(docs, str(root), tokenizer)


def test_large_vocabulary_uses_four_bytes_per_token(spark, tmp_path):
    large_vocab_tokenizer = Tokenizer(
        {bytes([byte]): 70_000 + byte for byte in range(256)}
    )
    write_token_shards(
        documents(spark, [(1, "a b")]),
        str(tmp_path),
        large_vocab_tokenizer,
        sequence_length=5,
    )
    [sequence] = read_sequences(str(tmp_path))
    assert sequence.tolist() == [70_097, 70_032, 70_098, 70_256, 70_256]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_missing_text_produces_only_eos_tokens(spark, tokenizer, tmp_path, rows):
    write_token_shards(
        documents(spark, rows), str(tmp_path), tokenizer, sequence_length=1
    )
    sequences = [seq.tolist() for seq in read_sequences(str(tmp_path))]
    assert sequences == [[tokenizer.end_id]] * len(rows)
    assert read_index(spark, str(tmp_path)).count() == len(rows)


def test_query_indexes_all_tokens_in_contiguous_slots(spark, encoding, small_dir):
    index = collect_sorted_tuples(
        training_sequences(spark, small_dir), "slot", "n_tokens"
    )
    texts = collect_sorted_values(read_table(spark, small_dir, "documents"), "text")
    assert [slot for slot, _ in index] == list(range(len(index)))
    assert sum(n for _, n in index) == sum(
        len(encoding.encode_ordinary(t)) + 1 for t in texts
    )


@settings(deadline=None)
@given(st.integers(1, 1100), st.integers())
def test_permutation_is_bijective_and_round_trips(size, key):
    permutation = FeistelPermutation(size, key)
    slots = permutation.forward(range(size))
    assert sorted(slots) == permutation.inverse(slots).tolist() == list(range(size))


def test_different_keys_produce_uncorrelated_permutations_on_large_domains():
    values = np.arange(5000)
    permuted_values = [
        FeistelPermutation(10**13, key).forward(values) for key in (0, 1)
    ]
    assert np.abs(np.corrcoef([values, *permuted_values]) - np.eye(3)).max() < 0.05
