"""Surrogate keys. Arguments are column names or SQL expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def surrogate_key(*key_cols: str) -> Column:
    """Hash the columns into a deterministic 64-bit key, or return null if any of them is null."""
    all_non_null = " AND ".join(f"{column} IS NOT NULL" for column in key_cols)
    return expr(f"if({all_non_null}, xxhash64({', '.join(key_cols)}), NULL)")


def stable_uuid(*key_cols: str) -> Column:
    """Build a deterministic version 3 UUID from the columns. Only the last may be free text."""
    values_sql = ", ".join(f"coalesce(string({column}), '')" for column in key_cols)
    return expr(
        f"regexp_replace(md5(concat_ws('|', {values_sql})),"
        " '(.{8})(.{4}).(.{3}).(.{3})(.{12})', '$1-$2-3$3-8$4-$5')"
    )
