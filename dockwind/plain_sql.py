"""Reference implementations of each query in plain DuckDB SQL, not optimised for scale.

The statements live in the `sql` folder next to each query's code, and the tests compare the Spark
jobs against them. They read the input tables as views of the same names and return UTC timestamps.

A `-- uses: a, b` line includes other statements as CTEs named after their files. With `a=c`,
statement `c` is substituted for `a`, including in the statements listed after it.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    return name in _SQL_FILES


def statement(name: str) -> str:
    """Return the named SQL statement with all its dependencies included as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str, file_stem: str) -> None:
        sql = _SQL_FILES[file_stem].read_text(encoding="utf-8")
        dependencies = " ".join(re.findall(r"^-- uses:(.*)", sql, re.MULTILINE))
        for dependency, override in re.findall(r"(\w+)(?:=(\w+))?", dependencies):
            if dependency not in ctes:
                add_cte(dependency, override or dependency)
        ctes[cte_name] = sql

    add_cte(name, name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
