"""Compare time-bucketed series operators with brute force on data spanning bucket boundaries."""

from datetime import timedelta

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from dockwind.functions.clock import MINUTE
from dockwind.operators.latest import MergeRule
from dockwind.operators.series import (
    RunningAggregate,
    asof_join,
    find_state_runs,
    with_lag_lead,
    with_running_aggregates,
)
from tests.builders import create_df, utc
from tests.compare import sort_nulls_first, collect_sorted_tuples

TIME_TOLERANCE = timedelta(minutes=30)
SCHEMA = "k int, t timestamp, v int"


def at(quarter_hours: int, micros: int = 0):
    return utc("18 00:00") + timedelta(minutes=15 * quarter_hours, microseconds=micros)


timestamps = st.builds(
    at, st.integers(-14, 26) | st.integers(90, 98), st.integers(-1, 1)
)
values = st.sampled_from([None, 0, 0, 0, 1])
points = st.dictionaries(
    st.tuples(st.integers(1, 2), timestamps), values, min_size=60, max_size=120
)
series = points.map(
    lambda sample: sorted(
        (*key_and_time, value) for key_and_time, value in sample.items()
    )
)
CONTIGUOUS_SERIES = [(1, at(step), 0) for step in range(-30, 30)]
few_examples = settings(max_examples=3, deadline=None, derandomize=True, database=None)


def brute_force_runs(rows: list[tuple], max_gap: timedelta) -> list[tuple]:
    runs = []
    for key, event_time, value in rows:
        if runs and runs[-1][0] == key:
            _, last_value, times, _ = runs[-1]
            if last_value == value and event_time - times[-1] <= max_gap:
                times.append(event_time)
                continue
            runs[-1] = (key, last_value, times, event_time)
        runs.append((key, value, [event_time], None))
    return [
        (key, times[0], times[-1], value, len(times), next_at, times[:3])
        for key, value, times, next_at in runs
    ]


def collect_run_tuples(runs_df) -> list[tuple]:
    return collect_sorted_tuples(
        runs_df, "k", "first_at", "last_at", "v", "row_count", "next_at", "head"
    )


@few_examples
@given(rows=series)
def test_lag_lead(spark, rows):
    lag_lead_kwargs = {"previous": {"before": "t"}, "following": {"after": "t"}}
    actual_df = with_lag_lead(
        create_df(spark, SCHEMA, rows), ["k"], "t", 30 * MINUTE, **lag_lead_kwargs
    )
    expected = []
    for key, event_time, value in rows:
        times_in_range = [
            t for k, t, _ in rows if k == key and abs(t - event_time) <= TIME_TOLERANCE
        ]
        before = max((t for t in times_in_range if t < event_time), default=None)
        after = min((t for t in times_in_range if t > event_time), default=None)
        expected.append((key, event_time, value, before, after))
    assert collect_sorted_tuples(actual_df) == expected


@few_examples
@given(rows=series)
def test_running_aggregates(spark, rows):
    aggregates = {
        "count_before": RunningAggregate(F.sum, lit(1)),
        "most_before": RunningAggregate(F.max, col("v")),
        "least_after": RunningAggregate(F.min, col("v"), later=True),
    }
    expected = []
    for key, event_time, value in rows:
        before = [v for k, t, v in rows if k == key and t < event_time]
        after = [v for k, t, v in rows if k == key and t > event_time]
        max_before = max((v for v in before if v is not None), default=None)
        min_after = min((v for v in after if v is not None), default=None)
        expected.append(
            (key, event_time, value, len(before) or None, max_before, min_after)
        )
    assert (
        collect_sorted_tuples(
            with_running_aggregates(
                create_df(spark, SCHEMA, rows), "k", ["t"], aggregates
            )
        )
        == expected
    )


@few_examples
@given(rows=series)
@example(rows=CONTIGUOUS_SERIES)
@example(rows=[])
def test_state_runs(spark, rows):
    actual_df = find_state_runs(
        create_df(spark, SCHEMA, rows), "k", "t", ["v"], max_gap=30 * MINUTE, head=3
    )
    assert collect_run_tuples(actual_df) == brute_force_runs(rows, TIME_TOLERANCE)


@few_examples
@given(rows=series, cut=timestamps)
@example(rows=CONTIGUOUS_SERIES, cut=at(-29))
def test_state_runs_continue_across_batches(spark, rows, cut):
    first_batch_df = create_df(spark, SCHEMA, [row for row in rows if row[1] < cut])
    second_batch_df = create_df(spark, SCHEMA, [row for row in rows if row[1] >= cut])
    first_runs_df = find_state_runs(first_batch_df, "k", "t", ["v"], head=3)
    second_runs_df = find_state_runs(
        second_batch_df,
        "k",
        "t",
        ["v"],
        head=3,
        earlier=first_runs_df.filter("next_at IS NULL"),
    )
    actual_df = first_runs_df.filter("next_at IS NOT NULL").unionByName(second_runs_df)
    assert collect_run_tuples(actual_df) == brute_force_runs(rows, timedelta.max)


@few_examples
@given(left=series, right=series)
def test_asof_join(spark, left, right):
    left = [*left, left[0], (None, at(0), 7)]
    actual_df = asof_join(
        create_df(spark, SCHEMA, left),
        create_df(spark, "k int, seen timestamp, w int", right),
        ["k"],
        "t",
        "seen",
        30 * MINUTE,
    )
    expected = []
    for key, event_time, value in left:
        candidates = [
            (t, w)
            for k, t, w in right
            if k == key and event_time - TIME_TOLERANCE <= t <= event_time
        ]
        expected.append(
            (key, event_time, value, *max(candidates, default=(None, None)))
        )
    assert collect_sorted_tuples(actual_df) == sort_nulls_first(expected)


def test_merge_is_idempotent_and_independent_of_batch_boundaries(spark):
    rule = MergeRule(keys=("k",), order=("turn",), least=("first",))
    schema = "k int, turn int, v string, first int"
    older_df = create_df(spark, schema, [(1, 1, "old", 1), (None, 5, "keyless", 5)])
    newer_df = create_df(spark, schema, [(1, 2, None, 2), (2, 3, "new", 3)])
    merged_df = rule.merge(rule.merge(newer_df.union(older_df)).union(older_df))
    assert collect_sorted_tuples(merged_df) == [
        (None, 5, "keyless", 5),
        (1, 2, None, 1),
        (2, 3, "new", 3),
    ]
    assert rule.changes(older_df.union(newer_df), merged_df).isEmpty()
    assert rule.changes(older_df, newer_df).count() == 2
