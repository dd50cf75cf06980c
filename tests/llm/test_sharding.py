import math
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit

from dockwind.llm.queries import document_shards
from dockwind.llm.sharding import assign_shards, write_shards
from tests.builders import create_df
from tests.compare import collect_dicts
from tests.llm.corpora import uses_python_udf

SCHEMA = "doc_id bigint, text string, source string, score double"


def group_by_shard(rows: list[dict]) -> dict[int, list[dict]]:
    shards = defaultdict(list)
    for row in rows:
        shards[row["shard"]].append(row)
    for shard_rows in shards.values():
        assert sorted(row["slot"] for row in shard_rows) == list(range(len(shard_rows)))
    return shards


def test_grid_is_partitioned_into_quadrants_of_target_size(spark, tmp_path):
    grid_df = spark.range(400).selectExpr(
        "id AS doc_id", "id % 20 AS x", "id div 20 * 1e6 AS y"
    )
    sharded_df = assign_shards(grid_df, ["x", "y"], target_bytes=1000, size=lit(10))
    assert not uses_python_udf(sharded_df)
    write_shards(sharded_df, str(tmp_path / "shards"))
    shards = group_by_shard(collect_dicts(spark.read.parquet(str(tmp_path / "shards"))))
    assert {
        k: {(row["x"] >= 10, row["y"] >= 1e7) for row in shard_rows}
        for k, shard_rows in shards.items()
    } == {
        0: {(False, False)},
        1: {(False, True)},
        2: {(True, False)},
        3: {(True, True)},
    }


def test_rows_tied_on_all_dimensions_are_distributed_evenly(spark):
    docs = spark.range(3000).selectExpr(
        "id AS doc_id", "'same' AS text", "'hot' AS source"
    )
    shards = group_by_shard(
        collect_dicts(assign_shards(docs, ["source"], shards=3, tolerance=0))
    )
    assert [len(shards[k]) for k in range(3)] == [1000] * 3


def test_edge_case_rows_are_assigned_slots(spark):
    rows = [
        (1, None, None, None),
        (None, "", "a", math.nan),
        (None, None, None, math.inf),
        (2, "long " * 400_000, "a", -1.7e308),
        (3, "twice", "b", 1.7e308),
        (3, "twice", "b", 1.7e308),
    ]
    conflicting_columns = {
        name: lit("mine") for name in ("shard", "group", "weight", "axis_0", "row")
    }
    docs = create_df(spark, SCHEMA, rows).withColumns(conflicting_columns)
    result = collect_dicts(assign_shards(docs, ["source", "score", "group"], shards=4))
    assert set(group_by_shard(result)) <= set(range(4))
    assert [row["weight"] for row in result] == ["mine"] * len(rows)
    assert len({row["shard"] for row in result if row["doc_id"] == 3}) == 1


def test_empty_input_returns_no_rows(spark):
    assert (
        assign_shards(
            create_df(spark, SCHEMA, []), ["source", "score"], shards=2
        ).count()
        == 0
    )
    with pytest.raises(ValueError):
        assign_shards(create_df(spark, SCHEMA, []), ["source"])


def test_query_balances_forty_shards_to_within_one_document(spark, medium_dir):
    rows = collect_dicts(document_shards(spark, medium_dir))
    sizes = {
        k: sum(row["size"] for row in shard_rows)
        for k, shard_rows in group_by_shard(rows).items()
    }
    mean_shard_size = sum(sizes.values()) / 40
    max_doc_size = max(row["size"] for row in rows)
    assert sorted(sizes) == list(range(40))
    assert all(abs(size - mean_shard_size) <= max_doc_size for size in sizes.values())
    assert len(rows) == spark.read.parquet(f"{medium_dir}/documents.parquet").count()
