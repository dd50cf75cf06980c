"""Helpers for small test corpora. All texts, URLs and chat turns in this folder are synthetic."""

import random
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame, SparkSession

from dockwind.plain_sql import statement
from tests.builders import create_df


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_df(spark, "doc_id bigint, text string", list(rows))


def generate_unique_words(seed: object, n_words: int) -> list[str]:
    """Generate deterministic random words that are effectively unique to the seed."""
    rng = random.Random(str(seed))
    return [f"w{rng.getrandbits(40):x}" for _ in range(n_words)]


def run_corpus_reference_query(query_name: str, data_dir: str) -> list[dict]:
    """Run the named reference SQL query in DuckDB against the documents and benchmark tables."""
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(statement(query_name)).to_arrow_table().to_pylist()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(df: DataFrame) -> bool:
    return any(
        marker in get_executed_plan(df) for marker in ("Python", "Pandas", "InArrow")
    )


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node id in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components |= dict.fromkeys(components[dst], components[src])
    return {node: min(component) for node, component in components.items()}
