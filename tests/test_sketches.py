"""Test that approximate aggregates match exact results within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from dockwind.analytics.sketches import (
    approx_coverage_counts,
    approx_landing_delay,
    approx_occupancy_quantiles,
)
from tests.compare import run_reference_query, collect_dicts


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def pair_rows_by_key(
    estimated: list[dict], exact: list[dict], *keys: str
) -> list[tuple[dict, dict]]:
    exact_by_key = {tuple(row[key] for key in keys): row for row in exact}
    assert len(estimated) == len(exact_by_key) > 0
    return [
        (row, exact_by_key.pop(tuple(row[key] for key in keys))) for row in estimated
    ]


def assert_quantile(
    value: float, sorted_values: list, quantile: float, rank_error: float
) -> None:
    lower_rank = bisect_left(sorted_values, value)
    upper_rank = bisect_right(sorted_values, value)
    assert lower_rank < upper_rank
    assert lower_rank <= (quantile + rank_error) * len(
        sorted_values
    ) and upper_rank >= (quantile - rank_error) * len(sorted_values)


def test_coverage_counts(spark, data_dir):
    estimated = collect_dicts(approx_coverage_counts(spark, data_dir))
    exact = run_reference_query("exact_coverage_counts", data_dir)
    for row, expected in pair_rows_by_key(
        estimated, exact, "county_name", "landing_day"
    ):
        assert row["row_count"] == expected["row_count"]
        assert row["station_estimate"] == pytest.approx(expected["stations"], rel=0.03)
        assert row["observation_estimate"] == pytest.approx(
            expected["observations"], rel=0.03
        )


def test_occupancy_quantiles(spark, data_dir):
    estimated = collect_dicts(approx_occupancy_quantiles(spark, data_dir))
    exact = run_reference_query("sorted_occupancies", data_dir)
    for row, expected in pair_rows_by_key(
        estimated, exact, "city", "is_weekend", "local_hour"
    ):
        assert row["reading_count"] == len(expected["sorted"])
        for name, quantile in {"p10": 0.1, "p50": 0.5, "p90": 0.9}.items():
            assert_quantile(row[name], expected["sorted"], quantile, 0.01)


def test_landing_delay(spark, data_dir):
    estimated = collect_dicts(approx_landing_delay(spark, data_dir))
    exact = run_reference_query("sorted_landing_delays", data_dir)
    for row, expected in pair_rows_by_key(estimated, exact, "kind", "landing_day"):
        assert (row["row_count"], row["max_seconds"]) == (
            len(expected["sorted"]),
            expected["sorted"][-1],
        )
        for name, quantile in {"p50": 0.5, "p99": 0.99, "p999": 0.999}.items():
            assert_quantile(
                row[f"{name}_seconds"], expected["sorted"], quantile, 0.0005
            )
