"""Declarative data quality checks: not null, between, unique and relationships.

All checks on a table share one scan. All key checks share one shuffle and pre-aggregate their
counts per key before it.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import KW_ONLY, dataclass
from functools import reduce
from itertools import starmap
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from dockwind.errors import VerificationError
from dockwind.functions.forms import NUMBER


@dataclass(frozen=True)
class RowCheck:
    """A check on one value per row, or per element of the array column `each`.

    Results are reported under `column`. The value is read from `path` if set, e.g. for a nested
    field.
    """

    test_name: ClassVar[str]
    column: str
    _: KW_ONLY
    path: str | None = None
    each: str | None = None

    def fails_sql(self, value: str) -> str:
        raise NotImplementedError

    @property
    def source_sql(self) -> str:
        """The SQL expression for the value, or array of values, to check."""
        return ".".join(filter(None, (self.each, self.path or self.column)))

    @property
    def checked_sql(self) -> str:
        return f"coalesce(array_size({self.source_sql}), 0)" if self.each else "1"

    @property
    def failures_sql(self) -> str:
        if not self.each:
            return f"int({self.fails_sql(self.source_sql)})"
        return f"coalesce(array_size(filter({self.source_sql}, v -> {self.fails_sql('v')})), 0)"


@dataclass(frozen=True)
class NotNull(RowCheck):
    """Fails for nulls, including fields of a null struct. Empty strings and sentinels pass."""

    test_name = "not_null"

    def fails_sql(self, value: str) -> str:
        return f"{value} IS NULL"


@dataclass(frozen=True)
class Between(RowCheck):
    """Fails for non-numeric strings and values outside `low` to `high`, inclusive. Nulls pass."""

    test_name = "between"
    low: float
    high: float

    def fails_sql(self, value: str) -> str:
        is_number = (
            f"(typeof({value}) != 'string' OR {NUMBER.matches_sql(f'string({value})')})"
        )
        in_range = f"{NUMBER.convert_sql(value)} BETWEEN {self.low} AND {self.high}"
        return f"({value} IS NOT NULL AND NOT ({is_number} AND {in_range}))"


@dataclass(frozen=True)
class Unique:
    """Fails once for every non-null value that occurs more than once.

    A hash column is compared by its source columns, listed in `stands_for`, as hashes can collide.
    """

    test_name: ClassVar[str] = "unique"
    checked_sql: ClassVar[str] = "1"
    column: str
    stands_for: tuple[str, ...] = ()

    @property
    def source_sql(self) -> str:
        if not self.stands_for:
            return self.column
        return f"if({self.column} IS NULL, NULL, struct({', '.join(self.stands_for)}))"


@dataclass(frozen=True)
class Relationship:
    """Fails for every row whose non-null foreign key is missing from the parent table's column.

    For a pre-aggregated table, `checked_sql` gives the number of source rows each row represents.
    """

    test_name: ClassVar[str] = "relationships"
    column: str
    parent: str
    parent_column: str
    checked_sql: str = "1"

    @property
    def source_sql(self) -> str:
        return self.column


Check = RowCheck | Unique | Relationship
Suite = Mapping[str, Sequence[Check]]
CHECK_LABEL_COLUMNS = ("table_name", "column_name", "test_name")


def run_checks(
    tables: Mapping[str, DataFrame], suite: Suite, *group_cols: str
) -> DataFrame:
    """Run the suite and return the `checked` and `failures` counts per check and group."""
    keyed_suite = {name: suite[name] for name, _ in _list_key_checks(suite)}
    # The scan that counts a table's keys also evaluates its row checks. Such a table contributes
    # only zeros here, so that its checks are listed even if it is empty.
    results = [
        _scan(
            tables[name].limit(0) if name in keyed_suite else tables[name],
            name,
            checks,
            group_cols,
        )
        for name, checks in suite.items()
    ]
    if keyed_suite:
        counts = find_failing_keys(tables, keyed_suite, *group_cols, with_rest=True)
        results.append(
            counts.selectExpr(
                *group_cols, *CHECK_LABEL_COLUMNS, "row_count AS checked", "failures"
            )
        )
    return aggregate_results(reduce(DataFrame.unionByName, results), *group_cols)


def aggregate_results(results: DataFrame, *group_cols: str) -> DataFrame:
    """Sum the partial results of checks that were run on subsets of their tables."""
    return (
        results.groupBy(*group_cols, *CHECK_LABEL_COLUMNS)
        .agg(F.sum("checked").alias("checked"), F.sum("failures").alias("failures"))
        .withColumn("passed", col("failures") == 0)
    )


def find_failing_keys(
    tables: Mapping[str, DataFrame],
    suite: Suite,
    *group_cols: str,
    with_rest: bool = False,
) -> DataFrame:
    """Return each duplicate or orphaned key `value` as a string, with `row_count` and `failures`.

    `with_rest` also includes the passing keys and, with a null value, the totals of each row check.
    """
    checks = _list_checks(suite) if with_rest else _list_key_checks(suite)
    entries, value_cols = _build_check_entries(tables, checks, group_cols)
    labels = ", ".join(
        f"named_struct({_labels_sql(name, check)})" for name, check in checks
    )
    failures_sql = (
        f"CASE WHEN {' AND '.join(f'{column} IS NULL' for column in value_cols)} THEN hits"
        f" WHEN test_name = '{Unique.test_name}' THEN int(row_count > 1)"
        " ELSE if(hits > 0, 0, row_count) END"
    )
    counts = (
        entries.groupBy(*group_cols, "number", *value_cols)
        .agg(F.sum("rows").alias("row_count"), F.sum("hits").alias("hits"))
        .withColumn("labels", expr(f"array({labels})[number]"))
        .select(*group_cols, "labels.*", *value_cols, "row_count", "hits")
        .selectExpr(
            *group_cols,
            *CHECK_LABEL_COLUMNS,
            f"coalesce({', '.join(f'string({column})' for column in value_cols)}) AS value",
            "row_count",
            f"{failures_sql} AS failures",
        )
    )
    if with_rest:
        # Exclude keys that exist only in the parent table, as they were not checked.
        return counts.filter(
            f"row_count > 0 OR test_name != '{Relationship.test_name}'"
        )
    return counts.filter("failures > 0 AND value IS NOT NULL")


def find_failing_rows(
    df: DataFrame, checks: Sequence[RowCheck], *keep_cols: str
) -> DataFrame:
    """Return one row per failure, including `keep_cols`; `element_no` is 0 for non-array checks."""
    failure_arrays = []
    for check in checks:
        values = check.source_sql if check.each else f"array({check.source_sql})"
        failure_struct = (
            f"named_struct('element_no', {'i + 1' if check.each else 0},"
            f" 'column_name', '{check.column}', 'test_name', '{check.test_name}',"
            " 'raw_value', string(v))"
        )
        failure_array = f"transform({values}, (v, i) -> if({check.fails_sql('v')}, {failure_struct}, NULL))"
        failure_arrays.append(f"coalesce({failure_array}, array())")
    return df.filter(
        " OR ".join(f"{check.failures_sql} > 0" for check in checks)
    ).selectExpr(
        *keep_cols, f"inline(array_compact(concat({', '.join(failure_arrays)})))"
    )


def enforce_checks(df: DataFrame, checks: Sequence[RowCheck | Unique]) -> None:
    """Raise `VerificationError` if `df` fails any of the checks."""
    results = run_checks({"rows": df}, {"rows": checks}).collect()
    if failed := [
        f"{row.test_name} on {row.column_name}" for row in results if not row.passed
    ]:
        raise VerificationError(f"failed checks: {', '.join(failed)}")


def _list_checks(suite: Suite) -> list[tuple[str, Check]]:
    return [(name, check) for name, checks in suite.items() for check in checks]


def _list_key_checks(suite: Suite) -> list[tuple[str, Unique | Relationship]]:
    return [
        (name, check)
        for name, check in _list_checks(suite)
        if not isinstance(check, RowCheck)
    ]


def _build_check_entries(
    tables: Mapping[str, DataFrame],
    checks: Sequence[tuple[str, Check]],
    group_cols: Sequence[str],
) -> tuple[DataFrame, list[str]]:
    """Return one entry per row and check, plus the value column names, in one scan per table.

    Each entry has its check's index (`number`), the row count it represents (`rows`) and `hits`.
    For a row check, which has no value, `hits` is the failure count. For a key from a parent
    table, it is 1.
    """
    specs_by_table = defaultdict(list)
    value_col_set = set()
    for index, (name, check) in enumerate(checks):
        if isinstance(check, RowCheck):
            specs_by_table[name].append(
                (index, {}, check.checked_sql, check.failures_sql)
            )
            continue
        # Use one column per data type, so that all keys keep their type and share one shuffle.
        column = f"`{tables[name].selectExpr(check.source_sql).dtypes[0][1]}`"
        value_col_set.add(column)
        specs_by_table[name].append(
            (index, {column: check.source_sql}, check.checked_sql, "0")
        )
        if isinstance(check, Relationship):
            in_parent_sql = f"int({check.parent_column} IS NOT NULL)"
            specs_by_table[check.parent].append(
                (index, {column: check.parent_column}, "0", in_parent_sql)
            )
    value_cols = sorted(value_col_set)

    def build_entry_sql(
        index: int, value_exprs: Mapping[str, str], rows_sql: str, hits_sql: str
    ) -> str:
        values_sql = ", ".join(
            f"{value_exprs.get(column, 'NULL')} AS {column}" for column in value_cols
        )
        return f"struct({index} AS number, {values_sql}, {rows_sql} AS rows, {hits_sql} AS hits)"

    scans = (
        tables[name].selectExpr(
            *group_cols, f"inline(array({', '.join(starmap(build_entry_sql, specs))}))"
        )
        for name, specs in specs_by_table.items()
    )
    return reduce(DataFrame.unionByName, scans), value_cols


def _labels_sql(table_name: str, check: Check) -> str:
    values = (table_name, check.column, check.test_name)
    return ", ".join(
        f"'{label}', '{value}'" for label, value in zip(CHECK_LABEL_COLUMNS, values)
    )


def _scan(
    df: DataFrame, table_name: str, checks: Sequence[Check], group_cols: Sequence[str]
) -> DataFrame:
    """Evaluate a table's row checks in one scan; key checks report only the row count."""
    results = []
    for check in checks:
        checked_sql = check.checked_sql
        failures_sql = check.failures_sql if isinstance(check, RowCheck) else 0
        results.append(
            f"named_struct({_labels_sql(table_name, check)}, 'checked', coalesce(sum({checked_sql}), 0),"
            f" 'failures', coalesce(sum({failures_sql}), 0))"
        )
    totals = df.groupBy(*group_cols).agg(
        expr(f"array({', '.join(results)}) AS results")
    )
    return totals.selectExpr(*group_cols, "inline(results)")
