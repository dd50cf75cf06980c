import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from dockwind.llm.line_dedup import LineIndex, drop_repeated_lines
from dockwind.llm.queries import deduplicated_lines
from tests.compare import (
    assert_same_rows,
    sort_nulls_first,
    collect_dicts,
    collect_sorted_tuples,
)
from tests.llm.corpora import documents, run_corpus_reference_query

FOOTER = "All rights reserved"


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(f"line number {k}" for k in range(60_000))
    null_id_line = "held without an id"
    cases = [
        (1, f"{FOOTER}\nnine char\n{FOOTER}\nÉcole normale", None, 4, 0),
        (
            2,
            f"\t{FOOTER.upper()} \r\nnine char\nécole normale",
            "nine char\nécole normale",
            3,
            1,
        ),
        (3, FOOTER, "", 1, 1),
        (4, "ten chars!\n", None, 2, 0),
        (4, "ten chars!\n", None, 2, 0),
        (5, "x\nten chars!\n", "x\n", 3, 1),
        (5, "same id\nwith other lines", None, 2, 0),
        (6, None, None, 1, 0),
        (7, "", None, 1, 0),
        (None, f"{FOOTER}\n{null_id_line}", None, 2, 0),
        (
            8,
            f"{null_id_line}\n{FOOTER}\n{long_text}",
            f"{null_id_line}\n{long_text}",
            60_002,
            1,
        ),
        (9, f"\u00a0{FOOTER}\n" + "😀" * 9, None, 2, 0),
        (10, "😀" * 9, None, 1, 0),
    ]
    docs_df = documents(spark, (case[:2] for case in cases)).withColumns(
        {
            name: lit("mine")
            for name in ("n_lines", "dropped", "row", "line_hash", "a.b")
        }
    )
    deduplicated_df = drop_repeated_lines(docs_df)
    assert deduplicated_df.columns == [*docs_df.columns, "n_dropped"]
    assert collect_sorted_tuples(
        deduplicated_df, "doc_id", "text", "n_lines", "n_dropped", "dropped"
    ) == sort_nulls_first(
        (
            doc_id,
            text if expected_text is None else expected_text,
            n_lines,
            n_dropped,
            "mine",
        )
        for doc_id, text, expected_text, n_lines, n_dropped in cases
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_lines(documents(spark, [])).count() == 0


def test_add_batch_deduplicates_against_compacted_sorted_runs_and_is_idempotent(
    spark, tmp_path
):
    rng, seen = random.Random(1), set()
    for batch_id in range(5):
        rows = [
            (doc_id, "\n".join(f"shared line {k}" for k in rng.sample(range(150), 6)))
            for doc_id in range(90 - 10 * batch_id, 95 - 10 * batch_id)
        ]
        expected = []
        for doc_id, text in rows:
            expected.append(
                (doc_id, "\n".join(x for x in text.split("\n") if x not in seen))
            )
            seen.update(text.split("\n"))
        index = LineIndex(spark, str(tmp_path), buckets=3 + batch_id, fanout=2)
        deduplicated_df = index.add_batch(batch_id, documents(spark, rows))
        assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == expected

    assert (
        collect_sorted_tuples(
            index.add_batch(4, documents(spark, rows)), "doc_id", "text"
        )
        == expected
    )
    assert index.runs_before(5) == [(0, 4), (2, 0)]
    files = list((tmp_path / "level-2-run-00000000").glob("*.parquet"))
    assert len(files) == index.buckets == 3
    for file in files:
        hashes = pq.read_table(file)["line_hash"].to_pylist()
        assert hashes == sorted(set(hashes))
    assert not [
        table for table in spark.catalog.listTables() if "line_run" in table.name
    ]
    with pytest.raises(LookupError, match="batch 5"):
        index.add_batch(6, documents(spark, rows))


def test_query_matches_reference_sql(spark, medium_dir):
    actual = collect_dicts(deduplicated_lines(spark, medium_dir))
    assert_same_rows(
        actual, run_corpus_reference_query("deduplicated_lines", medium_dir)
    )
    assert any(row["n_dropped"] for row in actual)
