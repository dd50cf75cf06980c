"""Publish the warehouse tables as catalog views for consumers that do not use this library.

Each public view carries the descriptions and selects from a backing view over the table's current
folders. Publishing atomically alters only the backing view, so a public view always shows one
complete release.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline, lit

from dockwind.models.descriptions import COLUMN_DESCRIPTIONS, TABLE_DESCRIPTIONS
from dockwind.models.marts import MARTS
from dockwind.models.staging import REPORT_ONLY_FIELDS
from dockwind.plans.loading import raw_table
from dockwind.store import Store, Table


def build_view_statements(store: Store, database: str) -> list[str]:
    """Build the Spark SQL that points the views in `database` at the store's published tables."""
    location = _quote_sql_literal(f"{store.root}/_database")
    statements = [f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {location}"]
    for table, columns in _get_published_columns(store).items():
        view_name = f"{database}.{table.name}"
        select_sql = _build_select_sql(store, table, columns)
        column_defs = ", ".join(
            f"{column} COMMENT {_quote_sql_literal(COLUMN_DESCRIPTIONS[column])}"
            for column in columns
        )
        statements += [
            f"CREATE VIEW IF NOT EXISTS {view_name}_folders AS {select_sql}",
            f"ALTER VIEW {view_name}_folders AS {select_sql}",
            f"CREATE VIEW IF NOT EXISTS {view_name} ({column_defs}) COMMENT {_quote_sql_literal(TABLE_DESCRIPTIONS[table.name])}"
            f" AS SELECT * FROM {view_name}_folders",
        ]
    return statements


def publish_views(store: Store, database: str) -> None:
    """Register both raw tables and the six models as session catalog views. No data is copied."""
    for statement in build_view_statements(store, database):
        store.spark.sql(statement)


def describe_models(spark: SparkSession, database: str) -> DataFrame:
    """Return the metadata, row count and null count of every column in the six model views."""

    def describe_table(table_name: str) -> DataFrame:
        df = spark.table(f"{database}.{table_name}")
        column_structs = [
            f"('{column.name}' AS column_name, {position} AS column_no,"
            f" '{column.dataType.simpleString()}' AS data_type,"
            f" {_quote_sql_literal(column.metadata['comment'])} AS description, count(*) AS row_count,"
            f" count(*) - count({column.name}) AS null_count)"
            for position, column in enumerate(df.schema, 1)
        ]
        column_stats = df.selectExpr(f"array({', '.join(column_structs)}) AS columns")
        return column_stats.select(
            lit(table_name).alias("table_name"), inline("columns")
        )

    models = (
        table.name
        for mart in MARTS
        for table in (mart.staging, mart.dimension, mart.fact)
    )
    return reduce(DataFrame.unionByName, map(describe_table, models))


def _get_published_columns(store: Store) -> dict[Table, list[str]]:
    columns_by_table = {}
    for mart in MARTS:
        columns_by_table[mart.staging] = [
            f.name for f in mart.feed.fields if f.name not in REPORT_ONLY_FIELDS
        ]
        for table in (raw_table(mart.feed), mart.dimension, mart.fact):
            columns_by_table[table] = (
                store.read(table, []).drop(*table.partition_by).columns
            )
    return columns_by_table


def _build_select_sql(store: Store, table: Table, columns: list[str]) -> str:
    if folders := store.folders(table):
        path_glob = f"{store.root}/{table.name}/{{{','.join(folders)}}}"
        return f"SELECT {', '.join(columns)} FROM parquet.`{path_glob}`"
    types = dict(store.read(table).dtypes)
    typed_nulls = (f"CAST(NULL AS {types[column]}) AS {column}" for column in columns)
    return f"SELECT {', '.join(typed_nulls)} WHERE false"


def _quote_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
