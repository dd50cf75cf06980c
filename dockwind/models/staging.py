"""Flatten nested raw rows into typed staging rows and quarantine those that cannot be parsed.

Staging uses only row-level transformations, so it requires no shuffle.
"""

from collections.abc import Collection, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, struct, to_json

from dockwind.errors import UnreadableValueError
from dockwind.functions.forms import TEXT, Field, all_parseable
from dockwind.models.feeds import BIKE, ELEMENT, WEATHER, Feed
from dockwind.sources.tables import read_table
from dockwind.store import Store, Table
from dockwind.workspace import new_folder

# Fields used by reports but excluded from the staging views.
REPORT_ONLY_FIELDS = ("city",)


def _explode_elements(feed: Feed, df: DataFrame, array_col: str) -> DataFrame:
    other_cols = [name for name in df.columns if name != array_col]
    return (
        df.selectExpr(*other_cols, f"posexplode({array_col}) AS (position, {ELEMENT})")
        .filter(feed.element_filter)
        .selectExpr(*other_cols, f"position + 1 AS {feed.place}", ELEMENT)
    )


def extract_candidates(feed: Feed, raw_df: DataFrame) -> DataFrame:
    """Return each unparsed bike entry or WGS84 coordinate with its raw row and array position."""
    return _explode_elements(feed, raw_df, feed.list_path)


def _valid_row_predicate(fields: Sequence[Field], required: Collection[str]) -> str:
    not_null_checks = [
        f"{field.path} IS NOT NULL" for field in fields if field.name in required
    ]
    return " AND ".join([*not_null_checks, all_parseable(fields)])


def stage_rows(
    feed: Feed, raw_df: DataFrame, required: Collection[str] = ()
) -> DataFrame:
    """Return parseable candidates as typed rows with model column names and lineage columns.

    Rows with a null raw value in any `required` field are also excluded.
    """
    lineage_cols = feed.lineage(raw_df)
    shared_fields = [feed.field(name) for name in feed.shared_fields]
    outer_fields = [
        f
        for f in feed.fields
        if f not in shared_fields and not f.path.startswith(f"{ELEMENT}.")
    ]
    # Projecting nested fields before the explode reads each one once and splits the generated code
    # into methods that are small enough for the JVM to compile.
    projected_df = raw_df.filter(
        _valid_row_predicate(shared_fields, required)
    ).selectExpr(
        *lineage_cols,
        *(f"{field.value_sql} AS {field.name}" for field in shared_fields),
        *(f"{field.path} AS {field.name}" for field in outer_fields),
        f"{feed.list_path} AS elements",
    )
    unparsed_fields = [
        replace(f, path=f.name) if f in outer_fields else f
        for f in feed.fields
        if f not in shared_fields
    ]
    parse_exprs = {
        field.name: f"{field.value_sql} AS {field.name}" for field in unparsed_fields
    }
    return (
        _explode_elements(feed, projected_df, "elements")
        .filter(_valid_row_predicate(unparsed_fields, required))
        .selectExpr(
            *lineage_cols,
            feed.place,
            *(parse_exprs.get(f.name, f.name) for f in feed.fields),
        )
    )


def get_rejected_rows(
    feed: Feed, raw_df: DataFrame, required: Collection[str] = ()
) -> DataFrame:
    """Return the full candidates `stage_rows` rejects, with a `reasons` entry per invalid field."""
    reasons_sql = ", ".join(
        f"if({_valid_row_predicate([field], required)}, NULL, named_struct('column_name', '{field.name}',"
        f" 'field_name', '{field.path.rpartition('.')[2]}', 'raw_value', {field.path},"
        f" 'expected_form', '{field.form.name}'))"
        for field in feed.fields
        if field.form is not TEXT or field.name in required
    )
    return (
        extract_candidates(feed, raw_df)
        .filter(f"NOT ({_valid_row_predicate(feed.fields, required)})")
        .selectExpr("*", f"array_compact(array({reasons_sql})) AS reasons")
    )


def read_staged(
    spark: SparkSession,
    data_dir: str,
    feed: Feed,
    *labels: str,
    required: Collection[str] = (),
) -> DataFrame:
    """Stage a feed's raw table, reading only the descriptive columns listed in `labels`."""
    feed = feed.with_labels(*labels)
    return stage_rows(feed, feed.read(spark, data_dir), required)


def quarantine(
    feed: Feed, raw_df: DataFrame, store: Store, required: Collection[str] = ()
) -> DataFrame:
    """Overwrite the feed's quarantine table with distinct rejected rows, counted in `copies`."""
    table = Table(f"{feed.kind}_quarantine", cluster_by=(feed.row_id,))
    rejected_df = get_rejected_rows(feed, raw_df, required)
    store.replace(
        table, rejected_df.groupBy(*rejected_df.columns).agg(count("*").alias("copies"))
    )
    return store.read(table)


def raise_on_rejects(feed: Feed, rejected_df: DataFrame) -> None:
    """Raise UnreadableValueError if any row was rejected, reporting one example and its lineage."""
    details_json = to_json(struct(*feed.lineage(rejected_df), feed.place, "reasons"))
    if example := rejected_df.select(details_json).first():
        raise UnreadableValueError(
            f"unreadable {feed.kind} values, for example {example[0]}"
        )


def build_staging_view(
    feed: Feed, data_dir: str, store: Store, strict: bool = False
) -> DataFrame:
    """Register staged rows as the temp view `KIND_staging` and publish rejected rows to `store`.

    If `strict` is set, any rejected row fails the job instead.
    """
    with store:
        rejected_df = quarantine(
            feed, read_table(store.spark, data_dir, feed.table), store
        )
        if strict:
            raise_on_rejects(feed, rejected_df)
    columns = [
        field.name for field in feed.fields if field.name not in REPORT_ONLY_FIELDS
    ]
    staged_df = read_staged(store.spark, data_dir, feed, *columns).selectExpr(*columns)
    staged_df.createOrReplaceTempView(f"{feed.kind}_staging")
    return staged_df


def bike_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per station entry in the bike snapshots."""
    return build_staging_view(
        BIKE, data_dir, Store(spark, new_folder(spark, "quarantine"))
    )


def weather_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed row per WGS84 coordinate in the weather records, mapping -99 to null."""
    return build_staging_view(
        WEATHER, data_dir, Store(spark, new_folder(spark, "quarantine"))
    )
