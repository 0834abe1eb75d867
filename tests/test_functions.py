"""Column expressions, against hand-worked answers and Python's exact arithmetic."""

import math
import random
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import evaluate_expression, create_df, jan
from ticketgrid.functions import dates, numbers, tags
from ticketgrid.functions.grid import format_coordinate
from ticketgrid.functions.json_text import is_object, parse_object
from ticketgrid.functions.keys import parse_reading_key, build_reading_key


def assert_maps(function, kind: str, cases: dict) -> None:
    assert (
        dict(zip(cases, evaluate_expression(function(F.col("x")), kind, list(cases))))
        == cases
    )


def test_rounding_takes_decimal_ties_away_from_zero():
    ties = [thousandths / 1000 for thousandths in range(-20005, 120005, 10)]
    values = ties + [
        math.nextafter(tie, to) for tie in ties for to in (-math.inf, math.inf)
    ]
    expected = [
        float(Decimal(repr(v)).quantize(Decimal("0.01"), ROUND_HALF_UP)) for v in values
    ]
    assert (
        evaluate_expression(numbers.round_half_away("x"), "double", values) == expected
    )


@given(
    st.lists(st.floats() | st.floats(-200, 200) | st.none(), min_size=100),
    st.integers(0, 3),
)
def test_rounding_equals_the_built_in(values, digits):
    same = numbers.round_half_away("x", digits).eqNullSafe(F.round("x", digits))
    assert all(evaluate_expression(same, "double", values))


def test_cell_text_is_short_and_never_negative_zero():
    cases = {
        13.7: "13.7",
        100.0: "100.0",
        -0.001: "0.0",
        -13.745: "-13.75",
        2e7: "20000000.0",
    }
    assert_maps(
        lambda _: format_coordinate(numbers.round_half_away("x")), "double", cases
    )


def test_only_decimal_numbers_are_parsed():
    parsed = {" 13.5 ": 13.5, "-.5": -0.5, "+7.": 7.0, "1e2": 100.0}
    junk = dict.fromkeys(
        ["", " ", "NaN", "Infinity", "1d", "0x1p3", "1 2", "1\n", "๑", None]
    )
    assert_maps(numbers.parse_decimal, "string", parsed | junk)


def test_mean_is_the_double_nearest_the_decimal_mean():
    draw = random.Random(0)
    groups = [
        [draw.randrange(30_000) for _ in range(draw.randint(1, 24))] for _ in range(500)
    ]
    rows = create_df(
        "g int, x double",
        [(g, n / 100) for g, group in enumerate(groups) for n in group],
    )
    means = rows.repartition(5).groupBy("g").agg(numbers.exact_mean("x")).collect()
    assert dict(means) == {
        g: float(Fraction(sum(x), 100 * len(x))) for g, x in enumerate(groups)
    }


def test_mean_keeps_long_decimals_and_skips_nulls():
    rows = create_df("g int, x double", [(1, 1 / 3), (1, None), (2, None), (3, 1e-9)])
    means = dict(rows.groupBy("g").agg(numbers.exact_mean("x")).collect())
    assert means.pop(2) is None
    assert means == pytest.approx({1: 1 / 3, 3: 1e-9}, rel=1e-14, abs=0)


def test_iso_dates_are_strict():
    junk = [
        "2023-02-29",
        "2024-1-05",
        "2024-01",
        " 2024-01-05",
        "2024-01-05T",
        "0000-01-01",
        None,
    ]
    assert_maps(
        dates.iso_date,
        "string",
        {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(junk),
    )


def test_compact_dates_are_strict():
    junk = ["20240230", "202401", "202401055", "2024-1-5", "TOTAL", None]
    assert_maps(
        dates.compact_date, "string", {"20240105": jan(5)} | dict.fromkeys(junk)
    )


def test_local_times_are_strict():
    junk = [
        "2024-01-05T24:00",
        "2024-01-05 10:00",
        "2024-01-05T10:00:00",
        "2024-01-05T10:60",
        None,
    ]
    cases = {"2024-01-05T23:59": jan(5)} | dict.fromkeys(junk)
    assert_maps(dates.date_of_local_time, "string", cases)


def test_month_and_day_text():
    read = dict.fromkeys(["Jan 05", "jAN 5", "Jan 05 (observed)", "Jan 5 "], jan(5))
    junk = [
        "January 05",
        "Foo 05",
        "Jan  5",
        "Jan05",
        "Jan 005",
        "Jan 0",
        "Feb 30",
        "5 Jan",
        "",
    ]
    cases = read | dict.fromkeys([*junk, None])
    assert_maps(lambda x: dates.parse_month_day(F.lit(2024), x), "string", cases)


@pytest.mark.parametrize("week, shift", [("sun_sat", 1), ("iso", 0)])
def test_weeks_are_labelled_by_their_monday(week, shift):
    days = [date(2023, 12, 20) + timedelta(n) for n in range(30)]
    expected = [day + timedelta(shift - (day.weekday() + shift) % 7) for day in days]
    assert (
        evaluate_expression(dates.week_start(F.col("x"), week), "date", days)
        == expected
    )


def test_tags_are_split_as_they_stand():
    cases = {
        "{a,a}": ["a", "a"],
        "{a, b,}": ["a", " b", ""],
        "a{{b}": ["ab"],
        "": [""],
        None: None,
    }
    assert_maps(tags.split_tags, "string", cases)


def test_list_text_is_read_back():
    arrays = [[], ["a"], [" a ", "[b]", "a"], None]
    read_back = tags.parse_list_text(F.col("x").cast("string"))
    assert evaluate_expression(read_back, "array<string>", arrays) == arrays


def test_only_one_complete_object_is_json():
    # The broken documents are made up for the test.
    objects = ["{}", ' {"a": [1, {"b": null}]}\n', '{"a": 1, "a": 2}']
    broken = [
        "",
        "null",
        "[{}]",
        "{} x",
        "{}{}",
        "{},{}",
        "{}}",
        "{}]}",
        '{}],"x":[1',
        '{"a": 1',
    ]
    lenient = ["{'a': 1}", '{"a": NaN}', '{"a": 01}', '{"a": 1,}', None]
    cases = dict.fromkeys(objects, True) | dict.fromkeys(broken + lenient, False)
    assert_maps(is_object, "string", cases)


def test_a_wrong_type_fails_the_whole_object():
    misfits = [
        '{"a": 1, "b": "2"}',
        '{"b": true, "a": 1}',
        '{"a": 1, "b": [2]}',
        '{"a": "NaN"}',
    ]
    cases = {'{"a": 1}': 1.0, '{"A": 1}': None} | dict.fromkeys(misfits)
    assert_maps(
        lambda x: parse_object(x, "a: double", "b: double")["a"], "string", cases
    )


@pytest.mark.parametrize(
    "key", ["rain:-13.7:100.0:20240105", "pm25:-13.7:100.0:2024-01-05"]
)
def test_keys_are_written_and_read_back(key):
    row = create_df(
        "rounded_lat double, rounded_lon double, date date", [(-13.7, 100.0, jan(5))]
    )
    written = build_reading_key(key[:4])
    parts = (key[:4], -13.7, 100.0, jan(5))
    assert row.select(written, parse_reading_key(written)).first() == (key, parts)


def test_a_number_too_large_for_a_double_is_no_number():
    cases = {
        "1e999": None,
        "-1E999": None,
        "9" * 400: None,
        "1e308": 1e308,
        "1e-999": 0.0,
    }
    assert_maps(numbers.parse_decimal, "string", cases)


def test_no_text_can_pass_for_the_parsers_own_envelope():
    # These texts are made up to forge or to trip the end marker.
    cases = {
        '{"lat":1},{"_envelope_end":true}]} junk': False,
        '1],"_envelope":[{"lat":1}': False,
        '{"lat":1,"_envelope_end":"x"}': True,
    }
    assert_maps(is_object, "string", cases)
