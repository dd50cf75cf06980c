import random
import re

import pytest
from pyspark.sql.functions import col, lit

from dockwind.llm.decontamination import drop_contaminated, mark_contamination, winnow
from dockwind.llm.queries import benchmark_overlap
from dockwind.workspace import BROADCAST_THRESHOLD_BYTES
from tests.builders import create_df
from tests.compare import (
    assert_same_rows,
    evaluate_expression,
    collect_dicts,
    collect_sorted_tuples,
)
from tests.llm.corpora import (
    documents,
    generate_unique_words,
    uses_python_udf,
    run_corpus_reference_query,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"


def tokenize(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_contamination(
    text: str | None, items: list[tuple]
) -> tuple[int, set[int], list[int]]:
    words = tokenize(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_text in items:
        item_words = tokenize(item_text)
        n = min(len(item_words), 10)
        ngrams = {
            tuple(item_words[k : k + n])
            for k in range(len(item_words) - n + 1)
            if item_words
        }
        for start in range(len(words) - n + 1):
            if tuple(words[start : start + n]) in ngrams:
                matched_positions.update(range(start, start + n))
                matched_item_ids.add(item_id)
    return len(words), matched_positions, sorted(matched_item_ids - {None})


@pytest.mark.parametrize("broadcast_bytes", [BROADCAST_THRESHOLD_BYTES, 0])
def test_contamination_matches_brute_force_on_small_vocabulary(spark, broadcast_bytes):
    rng = random.Random(5)

    def generate_text(n_words: int, alphabet: str) -> str:
        return "".join(
            rng.choice(alphabet) + rng.choice([" ", ", ", "_\n"])
            for _ in range(n_words)
        )

    items = [(k, generate_text(k, "aAb" if k > 6 else "cdéÉ")) for k in range(1, 25)]
    items += [(30, "a " * 40), (None, "x y"), (31, None), (32, "?!"), items[12]]
    alphabets = ["aAb", "cdéÉ", "aaabxy"]
    rows = [
        (k, generate_text(rng.randrange(60), rng.choice(alphabets))) for k in range(300)
    ]
    rows += [
        (300, None),
        (301, ""),
        (None, "a " * 10),
        (302, "a " * 9),
        (302, "x y"),
        rows[0],
    ]
    docs_df = documents(spark, rows).withColumns(
        {"spans": lit(1), "words": lit("mine")}
    )

    marked_df = mark_contamination(
        docs_df,
        create_df(spark, BENCHMARK_SCHEMA, items),
        broadcast_bytes=broadcast_bytes,
    )
    actual = collect_dicts(marked_df)
    assert len(actual) == len(rows) and not uses_python_udf(marked_df)
    for row in actual:
        span_positions = {
            k for span in row["spans"] for k in range(span["start"], span["end"])
        }
        assert (
            row["n_words"],
            span_positions,
            row["item_ids"],
        ) == brute_force_contamination(row["text"], items)
        assert row["n_hit"] == len(span_positions) and row["words"] == "mine"
        assert not any(span["end"] in span_positions for span in row["spans"])


def test_drops_long_document_ending_in_benchmark_passage(spark):
    item_words = generate_unique_words("item", 30)
    texts = [
        generate_unique_words("long", 300_000) + item_words[20:],
        item_words[:9] + ["x"] + item_words[9:18],
        [],
    ]
    docs_df = documents(spark, ((k, " ".join(words)) for k, words in enumerate(texts)))
    clean_df = drop_contaminated(
        docs_df, create_df(spark, BENCHMARK_SCHEMA, [(1, " ".join(item_words))])
    )
    assert clean_df.columns == docs_df.columns and collect_sorted_tuples(
        clean_df, "doc_id"
    ) == [(1,), (2,)]


def test_winnowing_selects_under_a_third_of_ngrams(spark):
    [fingerprints] = evaluate_expression(
        spark, winnow(col("v"), 10), [generate_unique_words(1, 5000)], "array<string>"
    )
    assert 5000 / 6 <= len(fingerprints) < 5000 / 3


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        collect_dicts(
            mark_contamination(
                documents(spark, []), create_df(spark, BENCHMARK_SCHEMA, [(1, "a")])
            )
        )
        == []
    )
    marked_df = mark_contamination(
        documents(spark, [(1, "a")]), create_df(spark, BENCHMARK_SCHEMA, [])
    )
    assert collect_sorted_tuples(marked_df) == [(1, "a", 1, 0, [], [])]


def test_query_matches_reference_sql(spark, small_dir):
    actual = collect_dicts(benchmark_overlap(spark, small_dir))
    assert_same_rows(actual, run_corpus_reference_query("benchmark_overlap", small_dir))
    assert any(row["contaminated"] for row in actual)
