"""Tests for JSON shape counts and loads with an inferred schema. All bodies are synthetic."""

from datetime import date

from dockwind.operators.json_walk import count_shapes
from dockwind.plans.autodetect import detected_table, load_with_detected_schema
from dockwind.sources.landing_zone import filter_day_files
from tests.builders import create_df, build_landed_file_row, table, utc

LEAF_PATTERNS = {"text": '".*', "whole": r"-?\d+", "other": ".*"}


def collect_shape_counts(spark, *bodies: str, only=None) -> list[tuple]:
    documents_df = create_df(spark, "value string", [(body,) for body in bodies])
    shapes_df = count_shapes(documents_df, LEAF_PATTERNS, only).select(
        "steps", "shape", "count"
    )
    return sorted(map(tuple, shapes_df.collect()))


def test_count_shapes_preserves_special_keys_and_classifies_leaves_by_literal(spark):
    body = r'{"": 1, "a\",": [1, 1.0, true, "1", null], "測": "\n", "k": 1, "k": null}'
    assert collect_shape_counts(spark, body, "{}") == [
        ([], "object", 2),
        (["."], "whole", 1),
        (['.a",'], "list", 1),
        (['.a",', "[]"], "other", 2),
        (['.a",', "[]"], "text", 1),
        (['.a",', "[]"], "whole", 1),
        ([".測"], "text", 1),
    ]
    assert collect_shape_counts(spark, body, only=[["text", ".測"]]) == [
        ([".測"], "text", 1)
    ]
    assert collect_shape_counts(spark, body, only=[]) == []


def test_single_partition_input_is_loaded_with_default_parallelism(spark, store):
    rows = [
        build_landed_file_row(n, "bike", utc("18 01:00"), f'{{"a": {n}}}')
        for n in range(40)
    ]
    files_df = filter_day_files(table(spark, "landed_files", rows)).coalesce(1)
    load_with_detected_schema(files_df, "bike", date(2026, 5, 18), store)
    stored_df = store.read(detected_table("bike"))
    assert sorted(row.content.a for row in stored_df.collect()) == list(range(40))
    assert len(stored_df.inputFiles()) == spark.sparkContext.defaultParallelism
