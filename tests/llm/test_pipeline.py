from collections import Counter

from pyspark.sql.functions import lit

import corpus_pipeline
from dockwind.llm.queries import read_table
from dockwind.workspace import written
from tests.builders import create_df
from tests.compare import collect_dicts, collect_sorted_values

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def test_each_stage_handles_its_target_documents_and_edge_cases(spark, medium_dir):
    input_df = read_table(spark, medium_dir, "documents")
    high_quality_df = input_df.join(
        read_table(spark, medium_dir, "labels").filter("quality = 1"), "doc_id"
    )
    texts = sorted(
        set(collect_sorted_values(high_quality_df.filter("n_chars > 3000"), "text")),
        key=len,
    )
    # Reverse the word order of high-quality texts so they don't duplicate existing documents.
    clean, duplicate, contaminated, long_text = (
        " ".join(t.split(" ")[::-1]) for t in texts[:40:10]
    )
    benchmark_text = collect_sorted_values(
        read_table(spark, medium_dir, "benchmark"), "text"
    )[0]
    injected = {
        -1: clean,
        -2: clean.replace(" ", "### "),
        -3: f"{duplicate} more",
        -4: duplicate,
        -5: f"{contaminated} {benchmark_text}",
        -6: " ".join([long_text] * 100),
    }
    rows = [
        (doc_id, text, "en", "a rare source", len(text))
        for doc_id, text in injected.items()
        if doc_id != -6
    ]
    rows += [
        rows[0],
        (-6, injected[-6], None, None, None),
        (None,) * 5,
        (-7, "", "", "", 0),
    ]
    conflicting_columns = {
        name: lit("mine") for name in ("score", "size", "row", "copies", "n_hit")
    }
    docs = input_df.unionByName(create_df(spark, SCHEMA, rows)).withColumns(
        conflicting_columns
    )

    columns, counts_by_stage = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = written(stage(spark, docs, medium_dir))
        assert docs.columns == columns + ["shard", "slot"] * (name == "sharding")
        counts_by_stage[name] = Counter(collect_sorted_values(docs, "doc_id"))

    def get_injected_counts(stage_name: str) -> list[int]:
        return [counts_by_stage[stage_name][doc_id] for doc_id in (-1, -2, -3, -4, -5)]

    assert get_injected_counts("quality") == [2, 0, 1, 1, 1]
    assert get_injected_counts("near_duplicates") == [1, 0, 0, 1, 1]
    assert get_injected_counts("decontamination") == [1, 0, 0, 1, 0]
    assert get_injected_counts("mixing") == [3, 0, 0, 3, 0]
    assert (
        set(counts_by_stage["mixing"])
        < set(counts_by_stage["decontamination"])
        < set(counts_by_stage["near_duplicates"])
    )
    assert counts_by_stage["sharding"] == counts_by_stage["mixing"]
    assert set(collect_sorted_values(docs, "size")) == {"mine"}


def test_empty_tables_return_no_rows(spark, small_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        read_table(spark, small_dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert collect_dicts(corpus_pipeline.run(spark, str(tmp_path))) == []
