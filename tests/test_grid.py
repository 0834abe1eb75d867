"""Test grid neighbourhood operators against brute-force reference implementations."""

import itertools
import random
from collections import Counter
from statistics import fmean

import pytest

from tests.builders import air_log, jan, reading_row, tickets
from tests.compare import assert_same_rows, sorted_rows
from ticketgrid.operators.air_fill import fill_from_neighbours
from ticketgrid.operators.cells import sample_cells
from ticketgrid.operators.hotspots import find_regions

Cell = tuple[int, int]
OUT_OF_RANGE_POINTS = [{"lat": 1e300, "long": 0.0}, {"lat": 0.0, "long": float("inf")}]


def around(cell: Cell) -> set[Cell]:
    return {(cell[0] + dy, cell[1] + dx) for dy in (-1, 0, 1) for dx in (-1, 0, 1)} - {
        cell
    }


def point(cell: Cell) -> dict:
    return {"lat": cell[0] / 100, "long": cell[1] / 100}


def flood_fill(counts: dict[Cell, int]) -> list[tuple]:
    rows, unvisited = [], set(counts)
    while unvisited:
        min_cell = min(unvisited)
        region, frontier = set(), {min_cell}
        while frontier:
            region |= frontier
            unvisited -= frontier
            frontier = set().union(*map(around, frontier)) & unvisited
        region_stats = (
            *point(min_cell).values(),
            len(region),
            sum(counts[cell] for cell in region),
        )
        rows += [
            (*point(cell).values(), counts[cell], *region_stats) for cell in region
        ]
    return rows


@pytest.mark.parametrize("tile", [2, 256])
def test_regions_match_flood_fill(tile):
    rng = random.Random(tile)
    grid = itertools.product(range(-20, 20), repeat=2)
    counts = {cell: rng.choice([0, 1, 1, 2, 3]) for cell in grid}
    counts |= {(100 + step, 700 - step): 2 for step in range(600)}
    tickets_df = tickets(
        *[point(cell) for cell, n in counts.items() for _ in range(n)],
        *OUT_OF_RANGE_POINTS * 2
    )
    isolated_regions = [
        (*outlier.values(), 2, *outlier.values(), 1, 2)
        for outlier in OUT_OF_RANGE_POINTS
    ]
    hotspot_counts = {cell: n for cell, n in counts.items() if n >= 2}
    assert_same_rows(
        find_regions(tickets_df, min_tickets=2, tile=tile),
        flood_fill(hotspot_counts) + isolated_regions,
    )


def test_no_regions_when_all_cells_are_below_threshold():
    assert find_regions(tickets({})).isEmpty()


@pytest.mark.parametrize("tile", [3, 64])
def test_neighbour_fill_matches_brute_force(tile):
    rng = random.Random(tile)
    grid = list(itertools.product(range(-15, 15), repeat=2))
    ticket_rows, air_rows, expected = [], [], []
    for day, n_measured in [(jan(1), 60), (jan(2), 4), (jan(30), 0)]:
        known = {cell: (rng.uniform(0, 99), 0) for cell in rng.sample(grid, n_measured)}
        air_rows += [
            reading_row(day, known[cell][0], *point(cell).values()) for cell in known
        ]
        for step in range(1, 6):
            neighbours = {
                cell: around(cell) & known.keys()
                for cell in set().union(*map(around, known))
            }
            frontier = neighbours.keys() - known.keys()
            known |= {
                cell: (fmean(known[n][0] for n in neighbours[cell]), step)
                for cell in frontier
            }
        for cell in rng.sample(grid, 300):
            ticket_rows.append({"date": day, **point(cell)})
            value, step = known.get(cell, (None, None))
            expected += [(*point(cell).values(), day, value, step)] if step != 0 else []
    expected += [
        (*outlier.values(), jan(10), None, None) for outlier in OUT_OF_RANGE_POINTS
    ]
    filled_df = fill_from_neighbours(
        tickets(*ticket_rows, *OUT_OF_RANGE_POINTS), air_log(*air_rows), tile=tile
    )
    assert_same_rows(filled_df, expected)


def test_reading_overwritten_by_null_is_treated_as_missing():
    air_df = air_log(
        reading_row(jan(10), 9.0),
        reading_row(jan(10), None),
        reading_row(jan(10), 4.0, lat=13.77),
    )
    assert_same_rows(
        fill_from_neighbours(tickets({}), air_df), [(13.75, 100.5, jan(10), 4.0, 2)]
    )


def test_sampling_ignores_row_order_and_duplicates():
    cells = [{"lat": float(lat)} for lat in range(30)]
    sample = sorted_rows(sample_cells(tickets(*cells, {"lat": None})))
    assert len(set(sample)) == 2
    assert sorted_rows(sample_cells(tickets(*cells[::-1] * 3).repartition(5))) == sample
    assert sample_cells(tickets({}, {})).count() == 1


def test_sampling_is_not_biased_by_ticket_count():
    tickets_df = tickets(
        *[{"lat": 0.0}] * 200, {"lat": 1.0}, {"lat": 2.0}, {"lat": 3.0}
    )
    sample_counts = Counter(
        cell
        for seed in range(30)
        for cell in sorted_rows(sample_cells(tickets_df, seed=seed))
    )
    assert len(sample_counts) == 4 and all(
        7 <= count <= 23 for count in sample_counts.values()
    )


def test_neighbours_are_found_at_extreme_coordinates():
    extreme_coords = [(2e7, -3e9), (1e300, 0.0), (0.0, 2e13)]
    pairs = [((lat, lon), (lat, lon + 0.01)) for lat, lon in extreme_coords]
    tickets_df = tickets(
        *[{"lat": lat, "long": lon} for pair in pairs for lat, lon in pair]
    )
    expected_regions = [(*cell, 1, *pair[0], 2, 2) for pair in pairs for cell in pair]
    assert_same_rows(find_regions(tickets_df, min_tickets=1), expected_regions)
    air_df = air_log(*[reading_row(jan(10), 5.0, *first) for first, _ in pairs])
    expected_filled = [(*second, jan(10), 5.0, 1) for _, second in pairs]
    assert_same_rows(fill_from_neighbours(tickets_df, air_df), expected_filled)
