"""Landing zone file paths: `KIND_raw/YYYY/MM/DD/NAME.json`, partitioned by local date."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    dayofmonth,
    expr,
    format_string,
    lit,
    month,
    pmod,
    regexp_replace,
    year,
)

from dockwind.functions.clock import MINUTE, SECOND, local_day, local_hour, slot
from dockwind.functions.forms import date_pattern

_DAY_FILE_PATTERN = rf"\A(bike|weather)_raw/({date_pattern('/')})/[^/]+\.json\z"


def landing_path(kind: str, arrived_at: str) -> Column:
    """Build a response's landing path from its feed kind and arrival time, to the second."""
    day = local_day(arrived_at)
    return format_string(
        f"{kind}_raw/%1$04d/%2$02d/%3$02d/%1$04d%2$02d%3$02d_%4$02d%5$02d%6$02d.json",
        year(day),
        month(day),
        dayofmonth(day),
        local_hour(arrived_at),
        pmod(slot(arrived_at, MINUTE), lit(60)),
        pmod(slot(arrived_at, SECOND), lit(60)),
    )


def file_kind(path: str) -> Column:
    """Extract `bike` or `weather`, or null if the path does not match the landing layout."""
    return expr(f"nullif(regexp_extract({path}, r'{_DAY_FILE_PATTERN}', 1), '')")


def folder_day(path: str) -> Column:
    """Extract the folder date, or null if the path does not match the landing layout."""
    date_path = f"nullif(regexp_extract({path}, r'{_DAY_FILE_PATTERN}', 2), '')"
    return expr(f"date(replace({date_path}, '/', '-'))")


def cleaned_path(path: str) -> Column:
    """Map a raw weather file's path to its path in the cleaned zone."""
    return regexp_replace(path, r"\Aweather_raw/", "weather_cleaned/")
