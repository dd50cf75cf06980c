"""Landing zone for unmodified API responses, partitioned by feed kind and local day.

Each response is one JSON line with its body, ID, feed, path and landing time. Responses are batched
into shared files, since one file per response would make listing slower than loading.
"""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from dockwind.functions.json_text import is_safe_for_json_reader
from dockwind.functions.paths import file_kind, folder_day
from dockwind.operators.incremental import collect_distinct_periods
from dockwind.sources.json_lines import JsonLines
from dockwind.sources.schemas import RESPONSE_SCHEMAS, FILE_HEADER
from dockwind.store import Store


def load_day(run_date: date) -> date:
    """Return the partition date to load: the day before `run_date`, the latest complete day."""
    return run_date - timedelta(days=1)


def with_folder_columns(files_df: DataFrame) -> DataFrame:
    """Add `kind` and `folder_day` parsed from `file_path`; both are null for unrecognised paths."""
    return files_df.withColumns(
        {"kind": file_kind("file_path"), "folder_day": folder_day("file_path")}
    )


def filter_day_files(files_df: DataFrame, kind: str | None = None) -> DataFrame:
    """Return the files that a daily load would read, optionally limited to one `kind`."""
    return with_folder_columns(files_df).filter(
        col("kind") == kind if kind else col("kind").isNotNull()
    )


class LandingZone(Store):
    """The landing zone for one feed kind under `root`. The two kinds are ingested independently."""

    def __init__(self, spark: SparkSession, root: str, kind: str):
        super().__init__(spark, f"{root}/{kind}")
        self.kind = kind
        self.answers = JsonLines(f"{kind}_raw", FILE_HEADER, "body")

    def folder_days(self) -> list[date]:
        return self.days(self.answers.table)

    def files(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the responses for `days` without listing any other partitions."""
        return self.answers.texts(self, days)

    def add(self, files_df: DataFrame) -> None:
        """Append new files without publishing them. Requires a `folder_day` column."""
        lines_df = self.answers.encode(
            files_df, is_safe_for_json_reader("body", RESPONSE_SCHEMAS[self.kind])
        )
        self.append(self.answers.table, lines_df)

    def deposit(self, files_df: DataFrame) -> "LandingZone":
        """Append and publish this kind's daily files, skipping those already ingested."""
        new_df = filter_day_files(files_df, self.kind)
        if self.folder_days():
            existing_df = self.files(collect_distinct_periods(new_df, "folder_day"))
            new_df = new_df.join(existing_df.select("file_id"), "file_id", "left_anti")
        self.add(new_df)
        self.publish()
        return self
