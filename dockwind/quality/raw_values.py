"""Audits of the raw values that staging fails to parse, converts to null, drops or duplicates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from dockwind.functions.forms import INTEGER, NUMBER, NULL_SENTINEL, round_to_integer
from dockwind.models.feeds import BIKE, ELEMENT, WEATHER, Feed
from dockwind.models.staging import quarantine, get_rejected_rows
from dockwind.sources.tables import read_table, scan_table
from dockwind.store import Store
from dockwind.workspace import new_folder

COORDINATE_NAMES = f"{WEATHER.list_path}.CoordinateName"
PROFILED_MEASURES = (
    "air_temperature",
    "air_pressure",
    "relative_humidity",
    "wind_speed",
    "wind_direction",
    "uv_index",
    "sunshine_duration",
    "precipitation",
    "peak_gust_speed",
)


def recover_integers(feed: Feed, raw_df: DataFrame) -> DataFrame:
    """Round decimals found in integer fields and flag whether that recovers the rejected row."""
    is_decimal = (
        f"r.expected_form = '{INTEGER.name}' AND {NUMBER.matches_sql('r.raw_value')}"
    )
    rounded = round_to_integer("raw_value")
    sentinel_cols = [field.name for field in feed.fields if field.sentinel]
    is_missing = col("column_name").isin(sentinel_cols) & (rounded == NULL_SENTINEL)
    return (
        get_rejected_rows(feed, raw_df)
        .selectExpr(
            feed.row_id,
            feed.place,
            f"forall(reasons, r -> {is_decimal}) AS recovered",
            f"inline(filter(reasons, r -> {is_decimal}))",
        )
        .select(
            lit(feed.kind).alias("kind"),
            col(feed.row_id).alias("row_id"),
            col(feed.place).alias("element_no"),
            "column_name",
            "raw_value",
            when(~is_missing, rounded).alias("rounded_value"),
            "recovered",
        )
        .distinct()
    )


def profile_measures(records_df: DataFrame) -> DataFrame:
    """Profile valid, sentinel (-99), null and unparseable values per station and measure."""
    fields = [WEATHER.field(name) for name in PROFILED_MEASURES]
    parsed_df = records_df.select(
        col("stationid").alias("station_id"),
        *(expr(f"{field.path} IS NULL AS {field.name}_absent") for field in fields),
        *(field.form.read(field.path).alias(field.name) for field in fields),
    )
    # Aggregate all measures in one pass, so only the small result needs to be unpivoted.
    profiles_sql = ", ".join(
        f"""named_struct(
            'measure_name', '{name}',
            'null_count', count_if({name}_absent),
            'sentinel_count', count_if({name} = {NULL_SENTINEL}),
            'unreadable_count', count_if({name} IS NULL AND NOT {name}_absent),
            'value_count', count_if({name} != {NULL_SENTINEL}),
            'min_value', double(min(nullif({name}, {NULL_SENTINEL}))),
            'max_value', double(max(nullif({name}, {NULL_SENTINEL}))))"""
        for name in PROFILED_MEASURES
    )
    return (
        parsed_df.groupBy("station_id")
        .agg(expr(f"array({profiles_sql}) AS profiles"))
        .selectExpr("station_id", "inline(profiles)")
    )


def audit_coordinates(records_df: DataFrame) -> DataFrame:
    """Count the records per station that the WGS84 filter silently drops or duplicates."""
    matches_sql = f"filter({WEATHER.list_path}, {ELEMENT} -> {WEATHER.element_filter})"
    counts_df = records_df.selectExpr(
        "stationid AS station_id",
        f"coalesce(array_size({WEATHER.list_path}), 0) AS elements",
        f"array_size({matches_sql}) AS matches",
        f"{COORDINATE_NAMES} AS names",
    )
    is_near_miss = r"exists(names, name -> name RLIKE r'(?i)\A *WGS84 *\z')"
    return counts_df.groupBy("station_id").agg(
        expr("count(*) AS record_count"),
        expr("count_if(elements = 0) AS no_list"),
        expr("count_if(elements > 0 AND matches = 0) AS no_match"),
        expr("count_if(matches = 1) AS one_match"),
        expr("count_if(matches > 1) AS many_matches"),
        expr(f"count_if(matches = 0 AND {is_near_miss}) AS near_misses"),
        expr("coalesce(sum(matches), 0) AS rows_out"),
    )


def _get_quarantined_values(
    spark: SparkSession, data_dir: str, feed: Feed
) -> DataFrame:
    with Store(spark, new_folder(spark, "quarantine")) as store:
        rejected_df = quarantine(feed, read_table(spark, data_dir, feed.table), store)
    return rejected_df.selectExpr("*", "inline(reasons)")


def bike_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the bike entries rejected by staging and return their unparseable values."""
    return _get_quarantined_values(spark, data_dir, BIKE).select(
        "snapshot_id",
        "entry_no",
        "field_name",
        "raw_value",
        "expected_form",
        "feed_id",
        "copies",
    )


def weather_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the weather records rejected by staging and return their unparseable values."""
    return _get_quarantined_values(spark, data_dir, WEATHER).selectExpr(
        "record_id",
        "coordinate_no",
        "column_name",
        "raw_value",
        "expected_form",
        "stationid AS station_id",
        "copies",
    )


def rounded_integer_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report decimals in the integer fields of both feeds and which rows rounding recovers."""
    bike_df, weather_df = (
        recover_integers(feed, feed.read(spark, data_dir))
        for feed in (BIKE.with_labels(), WEATHER.with_labels())
    )
    return bike_df.unionByName(weather_df)


def weather_sentinel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid, sentinel (-99), null and unparseable values per weather station and measure."""
    return profile_measures(read_table(spark, data_dir, WEATHER.table))


def coordinate_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records with zero or multiple WGS84 coordinates per weather station."""
    paths = ["stationid", COORDINATE_NAMES]
    return audit_coordinates(scan_table(spark, data_dir, WEATHER.table, paths))
