"""Shared column expressions and helpers for passing arbitrary columns through an operator."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    shiftrightunsigned,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

WHITE_SPACE = " \t\n\x0b\x0c\r"
HASH_SPACE = 2**62


def pack_row(rows: DataFrame, **working_cols: Column) -> DataFrame:
    """Pack all columns into a `row` struct and add `working_cols`, avoiding name collisions."""
    aliased_cols = (value.alias(name) for name, value in working_cols.items())
    return rows.select(struct("*").alias("row"), *aliased_cols)


def unpack_row(rows: DataFrame, *result_cols: str) -> DataFrame:
    """Unpack the `row` struct and add `result_cols`, replacing packed columns of the same name."""
    names = rows.schema["row"].dataType.names
    input_cols = {name.lower(): col("row")[name].alias(name) for name in names}
    return rows.select(
        *(input_cols | {name: col(name) for name in result_cols}).values()
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` uses it in a lambda."""
    return transform(array(value), body)[0]


def uniform_hash(*columns: Column | str) -> Column:
    """Hash the columns into [0, `HASH_SPACE`), leaving room to add or subtract without overflow."""
    return shiftrightunsigned(xxhash64(*columns), 2)


def hash_bucket(hash_value: Column, num_buckets: int) -> Column:
    """Map a uniform hash to one of `num_buckets` equal-width buckets, preserving hash order."""
    return call_function("div", hash_value, lit(HASH_SPACE // num_buckets + 1))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def word_count(text: Column, pattern: str = r"\S+") -> Column:
    """Count words, returning 0 for null. By default, words are delimited by ASCII whitespace."""
    return coalesce(regexp_count(text, lit(pattern)), lit(0)).cast("bigint")
