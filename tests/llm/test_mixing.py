from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit, sqrt

from dockwind.llm.mixing import mix_sources, named_weights, plan_mix, cyclic_weights
from dockwind.llm.queries import read_table, source_mix
from tests.builders import create_df
from tests.compare import collect_dicts, collect_sorted_tuples
from tests.llm.corpora import get_executed_plan, uses_python_udf

SCHEMA = "doc_id bigint, text string, source string"


def reference_budget_allocation(sizes: dict, weights: dict, budget: float) -> dict:
    """Allocate the budget by weight, cap each source at 3x its size and redistribute the excess."""
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (budget * sum(sizes.values()) - sum(capped.values())) / (
            sum(uncapped.values()) or 1
        )
        newly_capped = {
            name: 3 * sizes[name]
            for name in uncapped
            if scale * uncapped[name] > 3 * sizes[name]
        }
        if not newly_capped:
            return capped | {
                source: scale * weight for source, weight in uncapped.items()
            }
        capped |= newly_capped


def test_samples_are_nested_and_within_half_a_document_of_budget(spark):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id",
        "1 + id % 17 AS tokens",
        "CASE WHEN id < 30 THEN 'tiny' WHEN id < 2500 THEN NULL WHEN id < 8000 THEN 'mid' "
        "WHEN id < 9000 THEN 'unnamed' ELSE 'hot' END AS source",
    )
    weights = {"tiny": 5, None: 2, "mid": 2, "hot": 1}
    budgets = (0.01, 0.5, 1.0, 9.0)
    plan_df = plan_mix(docs, named_weights(weights), budgets, size=col("tokens"))
    assert not uses_python_udf(plan_df)
    assert "Sort" not in get_executed_plan(
        plan_df
    ) and "hashpartitioning" not in get_executed_plan(plan_df)

    rows = collect_dicts(plan_df)
    sizes = {row["source"]: row["source_size"] for row in rows}
    assert all(
        row["copies"] == sorted(row["copies"]) and row["copies"][-1] <= 3
        for row in rows
    )
    for i, budget in enumerate(budgets):
        targets = reference_budget_allocation(sizes, weights | {"unnamed": 0}, budget)
        sampled_sizes = Counter()
        for row in rows:
            sampled_sizes[row["source"]] += row["copies"][i] * row["size"]
        assert {row["source"]: row["targets"][i] for row in rows} == pytest.approx(
            targets
        )
        assert dict(sampled_sizes) == pytest.approx(targets, abs=9)


def test_mixing_handles_edge_case_rows(spark):
    rows = [
        (1, "one\x0btwo\u00a0too", "B"),
        (1, "one\x0btwo\u00a0too", "B"),
        (2, None, "B"),
        (3, "", "a"),
        (4, "word " * 300_000, "é"),
        (None, "no id", None),
    ]
    docs = create_df(spark, SCHEMA, rows).withColumns(
        {"size": lit("mine"), "draw": lit("mine")}
    )
    plan_df = plan_mix(docs, cyclic_weights(5, 2, 1))
    assert collect_sorted_tuples(
        plan_df, "doc_id", "size", "source_size", "targets[0]", "copies[0]"
    ) == [
        (None, 2, 2, 6.0, 3),
        (1, 2, 4, 12.0, 3),
        (1, 2, 4, 12.0, 3),
        (2, 0, 4, 12.0, 3),
        (3, 0, 0, 0.0, 0),
        (4, 300_000, 300_000, 299_988.0, 1),
    ]
    copy_counts = Counter(
        collect_sorted_tuples(
            mix_sources(docs, cyclic_weights(5, 2, 1)), "doc_id", "size"
        )
    )
    assert copy_counts == {
        (None, "mine"): 3,
        (1, "mine"): 6,
        (2, "mine"): 3,
        (4, "mine"): 1,
    }


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_dicts(mix_sources(create_df(spark, SCHEMA, []), sqrt("source_size")))
        == []
    )


def test_query_applies_cyclic_source_weights(spark, medium_dir):
    source_by_doc_id = dict(
        collect_sorted_tuples(
            read_table(spark, medium_dir, "documents"), "doc_id", "source"
        )
    )
    rows_by_source = defaultdict(list)
    for row in collect_dicts(source_mix(spark, medium_dir)):
        rows_by_source[source_by_doc_id.pop(row["doc_id"])].append(row)
    sizes = {
        source: sum(row["size"] for row in rows)
        for source, rows in rows_by_source.items()
    }
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted(sizes))}
    assert not source_by_doc_id
    for source, target in reference_budget_allocation(sizes, weights, 1).items():
        rows = rows_by_source[source]
        tolerance = max(row["size"] for row in rows) / 2 + 1
        assert rows[0]["target"] == pytest.approx(target)
        assert sum(row["taken"] for row in rows) == pytest.approx(target, abs=tolerance)
