from random import Random

import numpy as np
import pyarrow as pa

from dockwind.llm.arrays import hash_words, get_utf8_buffers
from dockwind.llm.batches import with_small_batch_session
from tests.compare import collect_sorted_values

NON_SPACE_TABLE = bytes(byte != ord(" ") for byte in range(256))


def test_limits_arrow_batch_size_without_changing_caller_session(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"bytes": [batch.nbytes]}) for batch in batches)

    original_conf = spark.conf.getAll
    texts_df = spark.range(0, 2000, 1, 1).selectExpr("repeat('a', 10000) AS text")
    batch_sizes = collect_sorted_values(
        with_small_batch_session(texts_df).mapInArrow(get_batch_sizes, "bytes bigint"),
        "bytes",
    )
    assert sum(batch_sizes) >= 2000 * 10000 and max(batch_sizes) < 5 * 2**20
    assert spark.conf.getAll == original_conf


def test_word_hashes_are_independent_of_batch_size():
    rng = Random(3)
    lengths = [rng.randrange(2000) for _ in range(200)] + [100_000, 0]
    texts = [
        None,
        *(" ".join(str(rng.randrange(10**9)) for _ in range(n)) for n in lengths),
    ]
    hashes, counts = hash_words(*get_utf8_buffers(pa.array(texts)), NON_SPACE_TABLE)
    per_text_hashes = [
        hash_words(*get_utf8_buffers(pa.array([text], pa.string())), NON_SPACE_TABLE)[0]
        for text in texts
    ]
    assert counts.tolist() == [0, *lengths]
    assert np.array_equal(hashes, np.concatenate(per_text_hashes))


def test_empty_input_returns_no_hashes():
    hashes, counts = hash_words(
        *get_utf8_buffers(pa.array([], pa.string())), NON_SPACE_TABLE
    )
    assert len(hashes) == len(counts) == 0
