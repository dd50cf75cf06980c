"""Select the responses to keep from the request logs and write them to daily landing folders."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, struct, when, xxhash64

from dockwind.functions.clock import MINUTE, local_day
from dockwind.functions.forms import TIMESTAMP
from dockwind.functions.json_text import is_well_formed, extract_text
from dockwind.functions.paths import landing_path
from dockwind.operators.incremental import upsert
from dockwind.operators.latest import MergeRule
from dockwind.operators.series import RunningAggregate, with_running_aggregates
from dockwind.sources.landing_zone import LandingZone
from dockwind.sources.schemas import WEATHER_VERSION_PATH
from dockwind.sources.tables import read_table
from dockwind.store import Table
from dockwind.workspace import (
    checkpointed,
    run_concurrently,
    with_join_hint,
    new_folder,
    written,
)

MAX_ATTEMPTS = 5
# Number of salt buckets: the attempts of one run are spread over up to this many tasks.
RUN_SALTS = 1024

FEED_VERSIONS = Table("feed_versions")
POLL_OUTCOMES = Table("poll_outcomes")
LANDED_RUNS = Table("landed_runs")
ABANDONED_RUNS = Table("abandoned_runs")


def _to_day_files(
    kind: str, requests: DataFrame, id_col: str, timestamp_col: str
) -> DataFrame:
    return requests.select(
        col(id_col).alias("file_id"),
        "feed_id",
        landing_path(kind, timestamp_col).alias("file_path"),
        col(timestamp_col).alias("landed_at"),
        "body",
        local_day(timestamp_col).alias("folder_day"),
    )


def _with_version(responses: DataFrame, answered: Column) -> DataFrame:
    sent_text = when(answered, extract_text("body", WEATHER_VERSION_PATH))
    return responses.withColumn("sent", sent_text).withColumn(
        "sent", TIMESTAMP.read("sent")
    )


def extract_poll_versions(polls: DataFrame) -> DataFrame:
    """Return each poll's response version as `sent`; null for failed or malformed responses."""
    is_valid_response = (col("http_status") == 200) & is_well_formed("body")
    return _with_version(polls, is_valid_response).select(
        "poll_id", "feed_id", "polled_at", "sent"
    )


def classify_poll_versions(
    versions: DataFrame, stored_versions: DataFrame
) -> DataFrame:
    """Add the feed's `previous_version` and an `outcome` to the output of `extract_poll_versions`.

    `stored_versions` holds the latest version (`sent`) of each `feed_id` before these polls.
    """
    with_previous_version = with_running_aggregates(
        versions,
        "feed_id",
        ["polled_at", "poll_id"],
        {"previous_version": RunningAggregate(F.max, col("sent"))},
        initial=stored_versions.withColumnRenamed("sent", "previous_version"),
        width=10 * MINUTE,
    )
    outcome = expr("""CASE WHEN sent IS NULL THEN 'failed'
                WHEN previous_version IS NULL OR sent > previous_version THEN 'stored'
                WHEN sent = previous_version THEN 'repeated'
                ELSE 'older' END""")
    return with_previous_version.withColumn("outcome", outcome)


def land_weather(polls: DataFrame, zone: LandingZone) -> DataFrame:
    """Write the responses with a strictly newer version and return every poll's outcome.

    The bodies and the updated versions are committed atomically when the caller publishes the
    zone, so an interruption can neither lose nor duplicate a response.
    """
    versions = checkpointed(extract_poll_versions(polls))
    zone.declare(FEED_VERSIONS, versions.select("feed_id", "sent").schema)
    outcomes = checkpointed(classify_poll_versions(versions, zone.read(FEED_VERSIONS)))
    new_versions = outcomes.filter("outcome = 'stored'")
    responses = polls.join(new_versions, "poll_id", "left_semi")
    merge_rule = MergeRule(keys=("feed_id",), order=("sent",))
    run_concurrently(
        zone.spark,
        lambda: zone.add(_to_day_files("weather", responses, "poll_id", "polled_at")),
        lambda: upsert(
            zone, FEED_VERSIONS, new_versions.select("feed_id", "sent"), merge_rule
        ),
    )
    return outcomes


def weather_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the weather responses with a new version and list the files in the landing zone."""
    with LandingZone(spark, new_folder(spark, "landing"), "weather") as zone:
        land_weather(read_table(spark, data_dir, "weather_polls"), zone)
    return _with_version(zone.files(), answered=lit(True)).selectExpr(
        "file_id AS poll_id",
        "feed_id",
        "sent",
        "file_path",
        "bigint(octet_length(body)) AS body_bytes",
    )


def is_within_attempt_limit() -> Column:
    return col("attempt").between(1, MAX_ATTEMPTS)


def is_successful_fetch() -> Column:
    """Return whether a fetch succeeded within the attempt limit with a well-formed response."""
    return (
        is_within_attempt_limit() & (col("http_status") < 400) & is_well_formed("body")
    )


def summarise_fetch_runs(fetches: DataFrame) -> DataFrame:
    """Return each run's first successful `fetch_id`, if any, and its prior `failed_attempts`."""
    attempts = checkpointed(
        fetches.select(
            "run_id",
            "feed_id",
            pmod(xxhash64("fetch_id"), lit(RUN_SALTS)).alias("salt"),
            when(is_within_attempt_limit(), struct("attempt", "fetch_id")).alias(
                "turn"
            ),
            is_successful_fetch().alias("good"),
        )
    )
    first_success = (
        attempts.groupBy("run_id", "salt")
        .agg(expr("min(if(good, turn, NULL)) AS success"))
        .withColumn("success", F.min("success").over(Window.partitionBy("run_id")))
    )
    return (
        attempts.join(first_success, ["run_id", "salt"])
        .groupBy("run_id")
        .agg(
            F.min("feed_id").alias("feed_id"),
            expr(
                "count_if(coalesce(turn < success, turn IS NOT NULL)) AS failed_attempts"
            ),
            F.min("success.fetch_id").alias("fetch_id"),
        )
    )


def land_bikes(fetches: DataFrame, zone: LandingZone) -> None:
    """Write each run's first successful response and record the landed and abandoned runs.

    `fetches` must contain every attempt that its runs have made so far. Landed runs are never
    reprocessed; abandoned runs are, in case a successful attempt was logged late.
    """
    runs = summarise_fetch_runs(fetches)
    zone.declare(LANDED_RUNS, runs.schema)
    zone.declare(ABANDONED_RUNS, runs.schema)
    runs = checkpointed(runs.join(zone.read(LANDED_RUNS), "run_id", "left_anti"))
    landed = runs.filter("fetch_id IS NOT NULL")
    responses = fetches.join(landed, "fetch_id", "left_semi")
    abandoned = (
        zone.read(ABANDONED_RUNS)
        .join(runs, "run_id", "left_anti")
        .unionByName(runs.filter("fetch_id IS NULL"))
    )
    run_concurrently(
        zone.spark,
        lambda: zone.add(_to_day_files("bike", responses, "fetch_id", "fetched_at")),
        lambda: zone.append(LANDED_RUNS, landed),
        lambda: zone.replace(ABANDONED_RUNS, abandoned),
    )


def land_new_polls(log: DataFrame, zone: LandingZone) -> None:
    """Run `land_weather` incrementally on the polls in the log that have no outcome yet."""
    zone.append(
        POLL_OUTCOMES,
        land_weather(_filter_unprocessed(log, "poll_id", zone, POLL_OUTCOMES), zone),
    )


def land_new_runs(log: DataFrame, zone: LandingZone) -> None:
    """Run `land_bikes` incrementally on the runs in the log that have not landed yet."""
    land_bikes(_filter_unprocessed(log, "run_id", zone, LANDED_RUNS), zone)


def _filter_unprocessed(
    log: DataFrame, key: str, zone: LandingZone, processed: Table
) -> DataFrame:
    """Return the log rows whose `key` is not in the `processed` table.

    Filtering by id picks up late-arriving rows and avoids parsing processed bodies again.
    """
    if processed not in zone:
        return log
    pending_ids = (
        log.select(key).distinct().join(zone.read(processed), key, "left_anti")
    )
    return log.join(with_join_hint(written(pending_ids)), key, "left_semi")


def bike_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the bike fetch runs and report each run with its landed file, if any."""
    with LandingZone(spark, new_folder(spark, "landing"), "bike") as zone:
        land_bikes(read_table(spark, data_dir, "bike_fetches"), zone)
    files = zone.files().selectExpr(
        "file_id AS fetch_id", "file_path", "bigint(octet_length(body)) AS body_bytes"
    )
    landed = zone.read(LANDED_RUNS).join(files, "fetch_id")
    return landed.unionByName(
        zone.read(ABANDONED_RUNS), allowMissingColumns=True
    ).selectExpr(
        "run_id",
        "feed_id",
        "fetch_id IS NOT NULL AS landed",
        "failed_attempts",
        "fetch_id",
        "file_path",
        "body_bytes",
    )
