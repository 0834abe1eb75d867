"""Tests that estimates stay within error bounds, even when cardinality exceeds sketch capacity."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from tests.compare import sorted_rows
from ticketgrid.operators import estimates
from ticketgrid.operators.cells import get_located_tickets
from ticketgrid.operators.cleaning import with_coordinates
from ticketgrid.operators.feeds import hourly_air
from ticketgrid.queries import analysis
from ticketgrid.queries.inputs import load
from ticketgrid.schemas import (
    AIR_RESPONSES,
    CELL_KEY,
    CELL_DATE_KEY,
    STAGED_TICKETS,
    TICKETS,
)


@pytest.fixture
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def many_points(spark):
    """Return skewed points: three cells hold 1/3, 1% and just under 0.5%; the rest hold one each."""
    lat_expr = """CASE WHEN id % 3 = 0 THEN -1 WHEN id % 300 IN (1, 2, 4) THEN -2
        WHEN id % 603 IN (5, 8, 11) THEN -3 ELSE id / 100 END"""
    return spark.range(0, 300_000, numPartitions=7).selectExpr(
        f"double({lat_expr}) AS lat",
        "100.5D AS long",
        "date_add(DATE '2024-01-01', int(id % 7)) AS date",
        "2024 AS year",
        "string(floor(log10(id + 1))) AS province",
    )


def assert_lookup_counts(result_df, tickets_df) -> None:
    groups = defaultdict(list)
    for province, year, *key in sorted_rows(
        get_located_tickets(tickets_df).select("province", "year", *CELL_DATE_KEY)
    ):
        groups[province, year].append(tuple(key))
    for province, year, n_tickets, n_cells, n_cell_days in result_df.collect():
        cell_day_keys = groups.pop((province, year))
        assert n_tickets == len(cell_day_keys)
        assert n_cells == pytest.approx(
            len({key[:2] for key in cell_day_keys}), rel=0.05, abs=2
        )
        assert n_cell_days == pytest.approx(len(set(cell_day_keys)), rel=0.05, abs=2)
    assert not groups


def assert_hot_cells(result_df, points_df) -> None:
    exact_counts = Counter(
        sorted_rows(get_located_tickets(points_df).select(*CELL_KEY))
    )
    total = exact_counts.total()
    approx_counts = {(lat, lon): n for lat, lon, n in result_df.collect()}
    assert {
        cell for cell, n in exact_counts.items() if n >= 0.01 * total
    } <= approx_counts.keys()
    for cell, estimate in approx_counts.items():
        assert exact_counts[cell] >= 0.005 * total
        assert abs(estimate - exact_counts[cell]) <= 0.001 * total


def test_lookup_counts(spark, data_dir, many_points):
    tickets_df = load(spark, data_dir, STAGED_TICKETS)
    assert_lookup_counts(analysis.approx_lookup_counts(spark, data_dir), tickets_df)
    assert_lookup_counts(estimates.estimate_lookup_counts(many_points), many_points)


def test_hot_cells(spark, data_dir, many_points):
    points_df = with_coordinates(load(spark, data_dir, TICKETS))
    assert_hot_cells(analysis.approx_hot_cells(spark, data_dir), points_df)
    assert_hot_cells(estimates.find_hot_cells(many_points), many_points)
    assert estimates.find_hot_cells(many_points.filter("lat > 1e9")).isEmpty()


def test_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    hourly_df = (
        hourly_air(load(spark, data_dir, AIR_RESPONSES))
        .select("local_time", "pm2_5")
        .dropna()
    )
    values_by_month = defaultdict(list)
    for local_time, value in sorted_rows(hourly_df):
        values_by_month[f"{local_time:%Y-%m}"].append(value)
    for month, count, *quantiles in analysis.approx_hourly_air_quantiles(
        spark, data_dir
    ).collect():
        values = sorted(values_by_month.pop(month))
        assert count == len(values)
        for probability, estimate in zip([0.5, 0.9, 0.99], quantiles):
            lower_rank = bisect_left(values, estimate)
            upper_rank = bisect_right(values, estimate)
            assert lower_rank < upper_rank
            assert (
                lower_rank <= (probability + 0.005) * count
                and upper_rank >= (probability - 0.005) * count
            )
    assert not values_by_month
