"""Test report and maintenance queries on a small synthetic dataset with hand-computed results.

The holiday week runs from Sunday 7 to Saturday 13 January. Cell A is (13.75, 100.5).
"""

import pytest

from tests import builders as make
from tests.builders import FLOOD, ROAD, jan, reading_row
from tests.compare import assert_same_rows
from ticketgrid.cli.queries import QUERIES

A, B = (13.75, 100.5), (13.7, 100.0)


@pytest.fixture(scope="module")
def query(spark, tmp_path_factory):
    coordinates = [
        None,
        "x,1",
        "1",
        "0,0",
        "180,-90",
        " 100.5 , 13.7,9",
        "13.7,100.5",
        "181,91",
    ]
    tables = {
        "tickets": make.raw_tickets(
            *[{"coords": c} for c in coordinates], {"province": None}
        ),
        "staged_tickets": make.tickets(
            {},
            {},
            {"date": jan(13), "type_array": [ROAD, FLOOD, ROAD]},
            {"date": jan(20), "type_array": [FLOOD]},
            {"date": jan(6), "lat": B[0], "long": B[1], "district": "E"},
            {"date": jan(7), "lat": None},
        ),
        "holidays": make.holidays(jan(8), jan(8), None),
        "rain_log": make.rain_log(
            reading_row(jan(3), 20.0),
            reading_row(jan(10), 1.0, lat=13.745),
            reading_row(jan(10), 3.0),
        ),
        "air_log": make.air_log(
            reading_row(jan(10), 12.0),
            reading_row(jan(13), 30.0),
            reading_row(jan(13), None),
            reading_row(jan(20), 19.0),
            reading_row(jan(10), 20.0, lat=13.84),
            reading_row(jan(1), None, *B),
        ),
        "holiday_pages": make.pages(
            {"body": make.calendar_page(("Jan 08", "Feast"))},
            {
                "year": 2023,
                "body": make.calendar_page(("Jan 08", "Replaced by a failure")),
            },
            {"year": 2023, "status": 503},
            {"year": 2022, "body": "<p>Nothing</p>"},
            {"year": 2021, "status": None},
        ),
    }
    data_dir = tmp_path_factory.mktemp("tiny")
    for name, df in tables.items():
        make.append_parquet_file(df, data_dir / f"{name}.parquet")
    return lambda name: QUERIES[name](spark, str(data_dir))


def test_coarse_grid_context(query):
    cell_a_rows = [
        (3, 0, 20.0, None),
        (10, 2, 3.0, 16.0),
        (13, 1, None, None),
        (20, 1, None, 19.0),
    ]
    expected = [(13.8, 100.5, jan(day), *measures) for day, *measures in cell_a_rows]
    expected += [(*B, jan(1), 0, None, None), (*B, jan(6), 1, None, None)]
    assert_same_rows(query("coarse_grid_context"), expected)


def test_tag_share_by_weather(query):
    # The feature rows for the 10th, 13th and 20th have rain 8, 2 and 0, and PM2.5 12, 0 and 19.
    expected = [("rain", 5, ROAD, 1, 1, 1.0), ("rain", 0, ROAD, 1, 2, 0.5)]
    expected += [("rain", 0, FLOOD, 2, 2, 1.0)]
    expected += [("pm25", 0, tag, 1, 1, 1.0) for tag in (ROAD, FLOOD)]
    expected += [("pm25", 10, tag, 1, 2, 0.5) for tag in (ROAD, FLOOD)]
    assert_same_rows(query("tag_share_by_weather"), expected)


def test_holiday_week_effect(query):
    # Of the 15 dates from the 6th to the 20th, 7 fall in the holiday week.
    expected = [(ROAD, 4, 1, 4 / 7, 1 / 8, 32 / 7), (FLOOD, 1, 1, 1 / 7, 1 / 8, 8 / 7)]
    assert_same_rows(query("holiday_week_effect"), expected)


def test_holiday_week_tickets(query):
    assert_same_rows(
        query("holiday_week_tickets").select("date"), zip(map(jan, [7, 10, 10, 13]))
    )


def test_district_week_features(query):
    expected = [
        ("D", jan(8), ROAD, 2, True, 5.0, 6.0),
        ("D", jan(8), FLOOD, 1, True, 2.0, 0.0),
        ("D", jan(15), FLOOD, 1, False, 0.0, 19.0),
    ]
    assert_same_rows(query("district_week_features"), expected)


def test_enrichment_funnel(query):
    expected = [("D", 5, 4, 3, 3, 1, 1), ("E", 1, 1, 1, 0, 0, 0)]
    assert_same_rows(query("enrichment_funnel"), expected)


def test_collapse_duplicate_tickets(query):
    expected = [(jan(10), 2), *[(jan(day), 1) for day in (6, 7, 13, 20)]]
    assert_same_rows(
        query("collapse_duplicate_tickets").select("date", "n_copies"), expected
    )


def test_unfetched_cells(query):
    assert_same_rows(query("unfetched_cells"), [(*B, True, False, 1)])


def test_repair_rain_axes(query):
    expected = [
        (1, jan(3), *A, *A, 20.0, False),
        (2, jan(10), 13.745, 100.5, *A, 1.0, True),
        (3, jan(10), *A, *A, 3.0, False),
    ]
    assert_same_rows(query("repair_rain_axes"), expected)


def test_compact_reading_logs(query):
    expected = [
        ("rain", *A, jan(3), 20.0, 1, 1),
        ("rain", *A, jan(10), 3.0, 2, 2),
        ("pm25", *A, jan(10), 12.0, 1, 1),
        ("pm25", *A, jan(13), None, 2, 1),
        ("pm25", *A, jan(20), 19.0, 1, 1),
        ("pm25", 13.84, 100.5, jan(10), 20.0, 1, 1),
        ("pm25", *B, jan(1), None, 1, 0),
    ]
    assert_same_rows(query("compact_reading_logs"), expected)


def test_latest_tickets(query):
    expected = enumerate(map(jan, [20, 13, 10, 10, 7, 6]), 1)
    assert_same_rows(query("latest_tickets").select("position", "date"), expected)


def test_fetch_request_plan(query):
    rain_template = "parameters=PRECTOTCORR&community=RE&longitude={1}&latitude={0}"
    rain_template += "&start=20220902&end=20250116&format=JSON"
    air_template = "latitude={0}&longitude={1}&hourly=pm2_5&start_date=2022-09-02&end_date=2025-01-16"
    expected = [
        (feed, *cell, template.format(*cell), count)
        for feed, template in [("rain", rain_template), ("pm25", air_template)]
        for cell, count in [(A, 4), (B, 1)]
    ]
    assert_same_rows(query("fetch_request_plan"), expected)


def test_missing_calendar_pages(query):
    expected = [
        ("town", 2021, 5, None, "no_answer"),
        ("town", 2022, 4, 200, "no_table"),
        ("town", 2023, 3, 503, "bad_status"),
        ("town", 2025, None, None, "never_fetched"),
    ]
    assert_same_rows(query("missing_calendar_pages"), expected)


def test_fetch_calendar_pages(query):
    outcomes = ["no_answer", "ok", "bad_status", "ok", "no_answer"]
    fetched_df = query("fetch_calendar_pages").select("year", "outcome")
    assert_same_rows(fetched_df, enumerate(outcomes, 2021))


def test_enrich_from_scraped_calendar(query):
    flags_df = query("enrich_from_scraped_calendar")[
        ["date", "holiday_this_week", "calendar_place"]
    ]
    assert_same_rows(flags_df, [(jan(day), day < 14, "town") for day in (10, 13, 20)])
