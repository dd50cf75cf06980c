import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from dockwind.llm.divide_skip import divide_skip
from dockwind.llm.jaccard_join import drop_near_duplicates, group_near_duplicates
from dockwind.llm.queries import near_duplicate_documents
from dockwind.llm.shingles import compute_shingle_sets
from tests.compare import (
    assert_same_rows,
    sort_nulls_first,
    collect_dicts,
    collect_sorted_tuples,
)
from tests.llm.corpora import (
    documents,
    reference_connected_components,
    generate_unique_words,
    run_corpus_reference_query,
)


def get_shingles(text: str | None) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1)) if words}


def brute_force_jaccard_groups(
    rows: list[tuple], threshold_percent: int
) -> list[tuple]:
    shingles = {doc_id: get_shingles(text) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if (overlap := len(shingles[a] & shingles[b]))
        and 100 * overlap
        >= threshold_percent * (len(shingles[a]) + len(shingles[b]) - overlap)
    ]
    return sorted(
        (k, len(shingles[k]), component_id)
        for k, component_id in reference_connected_components(shingles, edges).items()
    )


def build_near_duplicate_corpus() -> list[tuple]:
    """Build near-threshold clusters, a transitive chain, shared passages and boundary cases."""
    rng, texts = random.Random(6), []
    for cluster_id, cluster_size in enumerate([150, 40, 12, 5, 2, 2]):
        original = generate_unique_words(cluster_id, 120)
        replacements = generate_unique_words(("edits", cluster_id), 3)
        for _ in range(cluster_size):
            words = original[: rng.choice([120, 120, 110, 95])]
            for _ in range(rng.randrange(1, 6)):
                words[rng.randrange(0, len(words), 3)] = rng.choice(replacements)
            texts.append(words + generate_unique_words("footer", 12) * rng.randrange(2))
    texts += [
        generate_unique_words("chain", 700)[start : start + 104]
        for start in range(0, 590, 14)
    ]
    texts += [
        generate_unique_words("passage", 80)
        + generate_unique_words(("own", k), 8 + k // 2)
        for k in range(50)
    ]
    texts += [
        generate_unique_words("edge", 104),
        generate_unique_words("edge", 79),
        generate_unique_words("miss", 104),
        generate_unique_words("miss", 78),
    ]
    texts += [generate_unique_words("copy", 30)] * 40 + [
        generate_unique_words(("alone", k), 50) for k in range(20)
    ]
    return list(zip(rng.sample(range(-100, 10_000), len(texts)), map(" ".join, texts)))


@pytest.mark.parametrize(
    "percent, sizing",
    [
        (75, {}),
        (75, {"block_documents": 4, "bucket_postings": 500}),
        (85, {"block_documents": 1}),
    ],
)
def test_groups_match_brute_force_regardless_of_block_and_bucket_size(
    spark, percent, sizing
):
    rows = build_near_duplicate_corpus()
    groups_df = group_near_duplicates(documents(spark, rows), percent, **sizing)
    assert collect_sorted_tuples(groups_df) == brute_force_jaccard_groups(rows, percent)


def test_keeps_one_row_per_group_with_edge_case_rows(spark):
    long_text = " ".join(generate_unique_words("long", 300_000))
    text = " ".join(generate_unique_words("text", 50))
    expected = [
        (1, None),
        (2, None),
        (3, ""),
        (4, " \n"),
        (5, "A b"),
        (7, "a b c"),
        (8, long_text),
    ]
    expected += [(10, text), (None, text), (None, text), (12, "É"), (13, "é")]
    duplicates = [
        (6, "a\tB "),
        (9, f"{long_text} more"),
        (10, text),
        (11, text),
        (11, text),
    ]
    conflicting_columns = {
        name: lit(0) for name in ("size", "rows", "component_id", "text_hash", "row")
    }
    deduplicated_df = drop_near_duplicates(
        documents(spark, expected + duplicates).withColumns(conflicting_columns)
    )
    assert collect_sorted_tuples(deduplicated_df) == sort_nulls_first(
        (*row, 0, 0, 0, 0, 0) for row in expected
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_dicts(group_near_duplicates(documents(spark, []))) == []


def test_query_matches_reference_sql(spark, small_dir):
    actual = collect_dicts(near_duplicate_documents(spark, small_dir))
    assert_same_rows(
        actual, run_corpus_reference_query("near_duplicate_documents", small_dir)
    )
    assert any(row["doc_id"] != row["component_id"] for row in actual)


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aAbé \n\0", max_size=40), min_size=1, max_size=6))
def test_shingle_hashing_preserves_set_and_intersection_sizes(texts):
    hashes, sizes = compute_shingle_sets(
        pa.array(["unused", *texts], pa.string())[1:], 5
    )
    hash_sets = [
        set(doc_hashes) for doc_hashes in np.split(hashes, np.cumsum(sizes)[:-1])
    ]
    shingle_sets = [get_shingles(text) for text in texts]
    assert sizes.tolist() == [len(shingles) for shingles in shingle_sets]
    assert [len(a & b) for a, b in combinations(hash_sets, 2)] == [
        len(a & b) for a, b in combinations(shingle_sets, 2)
    ]


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 11), min_size=1), st.integers(1, 4)),
        max_size=9,
    ),
    st.lists(st.integers(1, 12), min_size=12, max_size=12),
    st.sets(st.integers(0, 11), max_size=5),
)
def test_divide_skip_matches_brute_force_counting(
    posting_lists, min_overlaps, excluded_ids
):
    min_overlaps, is_candidate = sorted(min_overlaps), [
        k not in excluded_ids for k in range(12)
    ]
    matching_ids = [
        k
        for k in range(12)
        if sum(w for ids, w in posting_lists if k in ids) >= min_overlaps[k]
    ]
    sorted_postings = [(sorted(ids), weight) for ids, weight in posting_lists]
    actual = divide_skip(
        sorted_postings, np.array(min_overlaps), np.array(is_candidate)
    )
    assert list(actual) == [k for k in matching_ids if is_candidate[k]]
