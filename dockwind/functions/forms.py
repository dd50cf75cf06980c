"""Value formats used by the feeds, with expressions to validate and cast raw strings.

Spark's casts accept far more than the feeds may send (`NaN`, `1e3`, a date without a time), so a
regex validates each value and the cast only converts it. The patterns check calendar dates, which
lets a query validate a row without casting unused columns. Atomic groups, `(?>...)`, are used only
for performance.

Expressions are built as SQL strings so that a wide projection takes one call to Spark instead of
several hundred.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr

# The weather feed's sentinel for a missing value.
NULL_SENTINEL = -99

_LEAP_YEAR = r"(?:\d\d(?:0[48]|[2468][048]|[13579][26])|(?:[02468][048]|[13579][26])00)"


def date_pattern(separator: str) -> str:
    """Build a regex matching valid year-month-day dates in the years 1 to 9999."""
    days_by_months = {
        "0[13578]|1[02]": r"[12]\d|0[1-9]|3[01]",
        "0[469]|11": r"[12]\d|0[1-9]|30",
        "02": r"1\d|0[1-9]|2[0-8]",
    }
    month_day = "|".join(
        f"(?>{m}){separator}(?>{days})" for m, days in days_by_months.items()
    )
    leap_day = f"{_LEAP_YEAR}{separator}02{separator}29"
    return rf"(?!0000)(?>\d\d\d\d{separator}(?>{month_day})|{leap_day})"


def _time_pattern(separator: str) -> str:
    return rf"(?>[01]\d|2[0-3]){separator}[0-5]\d{separator}[0-5]\d"


@dataclass(frozen=True)
class ValueFormat:
    """A raw value format, defined by an example, a validation regex and a SQL conversion."""

    name: str
    example: str
    pattern: str
    conversion: str

    def matches_sql(self, column: str) -> str:
        return rf"{column} RLIKE r'\A{self.pattern}\z'"

    def convert_sql(self, column: str) -> str:
        return self.conversion.format(column)

    def read(self, column: str) -> Column:
        """Parse a string column, returning null for values that do not match this format."""
        return expr(f"if({self.matches_sql(column)}, {self.convert_sql(column)}, NULL)")


TEXT = ValueFormat("text", "", "(?s:.*)", "{0}")
INTEGER = ValueFormat("integer", "0", r" *[+-]?\d{1,18} *", "try_cast({0} AS bigint)")
NUMBER = ValueFormat(
    "number", "0", r" *[+-]?\d{1,18}(?:\.\d+)? *", "try_cast({0} AS double)"
)
TIMESTAMP = ValueFormat(
    "instant",
    "2000-01-01T00:00:00Z",
    rf"{date_pattern('-')}T{_time_pattern(':')}(?>\.\d{{1,9}})?+"
    r"(?>[+-](?>0\d|1[0-7]):[0-5]\d|Z|[+-]18:00)",
    "try_cast({0} AS timestamp_ltz)",
)
LOCAL_DATETIME = ValueFormat(
    "civil",
    "20000101000000",
    date_pattern("") + _time_pattern(""),
    "try_cast(concat(substr({0}, 1, 4), '-', substr({0}, 5, 2), '-', substr({0}, 7, 2), ' ',"
    " substr({0}, 9, 2), ':', substr({0}, 11, 2), ':', substr({0}, 13, 2)) AS timestamp_ntz)",
)


@dataclass(frozen=True)
class Field:
    """A model column: its name, source field path, value format, and whether -99 means null."""

    name: str
    path: str
    form: ValueFormat = TEXT
    sentinel: bool = False

    @property
    def pattern(self) -> str:
        """The regex that non-null raw values must match."""
        if self.sentinel and self.form is TIMESTAMP:
            return f"(?:{NULL_SENTINEL}|{self.form.pattern})"
        return self.form.pattern

    @property
    def value_sql(self) -> str:
        """SQL to cast a valid raw value. Numbers match the sentinel by value, others as strings."""
        if not self.sentinel:
            return self.form.convert_sql(self.path)
        if self.form in (INTEGER, NUMBER):
            return f"nullif({self.form.convert_sql(self.path)}, {NULL_SENTINEL})"
        return self.form.convert_sql(f"nullif({self.path}, '{NULL_SENTINEL}')")


def all_parseable(fields: Iterable[Field]) -> str:
    """Build a non-nullable SQL predicate checking that every field is null or matches its format.

    Values are concatenated with a delimiter that no typed format allows and matched in one pass,
    which avoids a string conversion and a regex matcher per field.
    """
    typed_fields = [field for field in fields if field.form is not TEXT]
    if not typed_fields:
        return "true"
    values_sql = ", ".join(
        f"coalesce({field.path}, '{field.form.example}')" for field in typed_fields
    )
    pattern = ";".join(f"(?>{field.pattern})" for field in typed_fields)
    return rf"concat_ws(';', {values_sql}) RLIKE r'\A{pattern}\z'"


def round_to_integer(column: str) -> Column:
    """Round a decimal string to an integer, half away from zero, without floating-point error."""
    return expr(f"try_cast(try_cast({column} AS decimal(20, 0)) AS bigint)")
