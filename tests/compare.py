"""Normalize Spark and DuckDB results for comparison."""

import json
import math
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from dockwind.plain_sql import statement
from dockwind.sources.schemas import TABLE_SCHEMAS
from tests.builders import create_df


def run_reference_query(query_name: str, data_dir: str) -> list[dict]:
    """Run the named reference SQL query in DuckDB against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return _arrow_to_dicts(connection.sql(statement(query_name)).to_arrow_table())


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as dictionaries, converting timestamps to naive UTC datetimes."""
    return _arrow_to_dicts(df.toArrow())


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls first."""
    rows = collect_dicts(df.selectExpr(*columns) if columns else df)
    return sort_nulls_first(tuple(row.values()) for row in rows)


def collect_sorted_values(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_sorted_tuples(df, column)]


def count_input_rows(task_metrics: list[dict]) -> int:
    return sum(metrics["Input Metrics"]["Records Read"] for metrics in task_metrics)


def sort_nulls_first(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def evaluate_expression(
    spark: SparkSession, expression: Column, values: Iterable, data_type="string"
) -> list:
    """Evaluate an expression over the column `v` for each input value."""
    df = create_df(spark, f"v {data_type}", [(value,) for value in values])
    return [
        row["result"] for row in collect_dicts(df.select(expression.alias("result")))
    ]


def assert_same_rows(
    actual: list[dict], expected: list[dict], ignore: Iterable[str] = ()
) -> None:
    """Assert that both lists hold the same multiset of rows, within floating-point tolerance."""
    actual = [
        {key: value for key, value in row.items() if key not in ignore}
        for row in actual
    ]
    expected = [
        {key: value for key, value in row.items() if key not in ignore}
        for row in expected
    ]
    for actual_row, expected_row in zip(
        sorted(actual, key=_row_sort_key), sorted(expected, key=_row_sort_key)
    ):
        assert list(actual_row) == list(expected_row)
        assert all(
            map(_values_match, actual_row.values(), expected_row.values())
        ), f"got {actual_row}, wanted {expected_row}"
    assert len(actual) == len(expected)


def _strip_timezone(data_type: pa.DataType) -> pa.DataType:
    if pa.types.is_list(data_type):
        return pa.list_(_strip_timezone(data_type.value_type))
    return pa.timestamp("us") if pa.types.is_timestamp(data_type) else data_type


def _arrow_to_dicts(table: pa.Table) -> list[dict]:
    schema = pa.schema(
        (field.name, _strip_timezone(field.type)) for field in table.schema
    )
    rows = table.cast(schema).to_pylist()
    for row in rows:
        if "station_json" in row:
            row["station_json"] = json.dumps(
                json.loads(row["station_json"]), sort_keys=True
            )
    return rows


def _row_sort_key(row: dict) -> tuple:
    floats = [round(value, 6) for value in row.values() if isinstance(value, float)]
    return [
        repr(value) if not isinstance(value, float) else "" for value in row.values()
    ], floats


def _values_match(first: object, second: object) -> bool:
    if isinstance(first, float) and isinstance(second, float):
        return math.isclose(first, second, rel_tol=1e-9, abs_tol=1e-9)
    return type(first) is type(second) and first == second
