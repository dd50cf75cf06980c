"""Test physical plan properties that determine whether jobs scale to large datasets."""

import re
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from dockwind.catalog import discover_queries
from dockwind.functions.clock import MINUTE
from dockwind.models.facts import build_observation_fact
from dockwind.models.feeds import FEEDS, WEATHER
from dockwind.models.staging import get_rejected_rows, stage_rows
from dockwind.operators.series import (
    RunningAggregate,
    with_lag_lead,
    with_running_aggregates,
)
from dockwind.sources.tables import scan_table

# The JVM interprets longer methods instead of JIT-compiling them, which halves staging throughput.
JIT_METHOD_SIZE_LIMIT = 8000


@pytest.fixture
def session(spark):
    """Return a session with AQE disabled so plans are final before execution."""
    non_adaptive_session = spark.newSession()
    non_adaptive_session.conf.set("spark.sql.adaptive.enabled", "false")
    non_adaptive_session.conf.set("spark.sql.shuffle.partitions", "16")
    return non_adaptive_session


@pytest.fixture
def plan(capsys):
    def capture_plan(df, mode: str = "formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.kind)
def test_staging_has_no_shuffle_or_python_udfs(session, small_dir, plan, feed):
    raw_df = scan_table(session, small_dir, feed.table)
    assert not re.search(
        "Exchange|Python|Arrow",
        plan(stage_rows(feed, raw_df)) + plan(get_rejected_rows(feed, raw_df)),
    )


def test_widest_staging_codegen_stays_under_jit_limit(session, small_dir, plan):
    raw_df = scan_table(session, small_dir, WEATHER.table)
    staged_df = stage_rows(WEATHER, raw_df, WEATHER.keys)
    for df in (
        staged_df,
        build_observation_fact(staged_df),
        get_rejected_rows(WEATHER, raw_df),
    ):
        method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan(df, "codegen"))
        assert 0 < max(map(int, method_sizes)) < JIT_METHOD_SIZE_LIMIT


def test_report_prunes_unused_string_columns(session, small_dir, plan):
    report_df = discover_queries()["district_daily_rollup"](session, small_dir)
    (read_schema,) = re.findall(r"ReadSchema: (.*)", plan(report_df))
    assert "scity:" in read_schema and "sarea:" in read_schema
    assert not re.search(r"\b(sna|snaen|ar|aren|retcode):", read_schema)


def test_partial_deduplication_runs_before_shuffle(session, small_dir, plan):
    report_df = discover_queries()["weather_daily_summary"](session, small_dir)
    assert re.search(r"row_number\(\), 1, Partial", plan(report_df))


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: with_lag_lead(df, ["k"], "t", 30 * MINUTE, previous={"before": "t"}),
        lambda df: with_running_aggregates(
            df, "k", ["t"], {"before": RunningAggregate(F.max, col("t"))}
        ),
    ],
    ids=["neighbours", "running"],
)
def test_skewed_key_is_distributed_across_partitions(session, operator):
    seconds = int(timedelta(days=4).total_seconds())
    df = session.range(0, seconds, 10).selectExpr(
        "id div 1e9BD AS k", "timestamp(id) AS t"
    )
    partition_counts = (
        operator(df).groupBy(spark_partition_id()).agg(F.count("before")).collect()
    )
    counts = [count for _, count in partition_counts]
    assert sum(counts) == df.count() - 1
    assert max(counts) < sum(counts) / 4
