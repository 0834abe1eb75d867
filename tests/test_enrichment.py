"""Tests for ticket enrichment and incremental updates to the feature table."""

import random
from datetime import date, datetime, timedelta
from statistics import fmean

import pytest

from tests.builders import (
    FLOOD,
    ROAD,
    air_log,
    list_data_files,
    holidays,
    jan,
    rain_log,
    raw_tickets,
    reading_row,
    tickets,
)
from tests.compare import assert_same_rows
from ticketgrid.config import KEEP_ALL_TICKETS_OPTIONS, EnrichmentOptions
from ticketgrid.operators import context
from ticketgrid.operators.enrichment import MEASURES, enrich
from ticketgrid.operators.holidays import with_holiday_flag
from ticketgrid.plans import features as jobs
from ticketgrid.schemas import RAIN_LOG
from ticketgrid.sources.csv_files import materialize_csv
from ticketgrid.sources.tables import MissingColumnsError

LATE = datetime(2024, 3, 1)


@pytest.mark.parametrize("week, flagged", [("sun_sat", {14, 20}), ("iso", {13, 14})])
def test_sunday_holiday_flag_follows_week_convention(week, flagged):
    days = [13, 14, 20, 21]
    tickets_df = tickets(*[{"date": jan(day)} for day in days])
    result_df = with_holiday_flag(tickets_df, holidays(jan(14), jan(14), None), week)
    expected = [(jan(day), day in flagged) for day in days]
    assert_same_rows(result_df.select("date", "holiday_this_week"), expected)


@pytest.mark.parametrize(
    "rain, mean",
    [
        ([(2, 100.0), (3, 2.0), (10, 4.0), (11, 100.0)], 3.0),
        ([(3, 2.0), (9, None)], 2.0),
        ([(9, 1.0), (9, 1.0), (10, 4.0)], 2.0),
        ([(9, 0.01), (10, 0.28)], 0.15),
        ([(11, 5.0)], 0.0),
    ],
)
def test_rain_is_averaged_over_eight_day_window(rain, mean):
    rain_df = rain_log(*[reading_row(jan(day), value) for day, value in rain])
    features_df = enrich(
        tickets({}), holidays(), rain_df, air_log(reading_row(jan(10), 1.005))
    )
    assert_same_rows(features_df.select(*MEASURES), [(mean, 1.01)])


def test_enrich_deduplicates_drops_unmatched_and_fills_nulls_unless_disabled():
    tickets_df = tickets({}, {}, {"date": jan(11)}, {"date": jan(12)}, {"lat": None})
    rain_df = rain_log(reading_row(jan(11), 2.0))
    air_df = air_log(
        *[
            reading_row(jan(d), v)
            for d, v in [(10, 1.0), (10, 7.0), (11, 5.0), (11, None)]
        ]
    )

    def compute_measures(options: EnrichmentOptions):
        return enrich(
            tickets_df, holidays(jan(8), jan(9)), rain_df, air_df, options
        ).select("date", *MEASURES)

    assert_same_rows(
        compute_measures(EnrichmentOptions()),
        [(jan(10), 0.0, 7.0), (jan(11), 2.0, 0.0)],
    )
    unmatched = [(jan(11), 2.0, None), (jan(12), 2.0, None), (jan(10), None, None)]
    assert_same_rows(
        compute_measures(KEEP_ALL_TICKETS_OPTIONS),
        [(jan(10), None, 7.0)] * 2 + unmatched,
    )


def test_distinct_tag_arrays_with_same_string_form_are_not_deduplicated(
    spark, tmp_path
):
    tag_arrays = [[ROAD, FLOOD], [FLOOD, ROAD], [f"{ROAD}, {FLOOD}"], [None, ROAD]]
    tickets_df = tickets(*[{"type_array": tags} for tags in tag_arrays])
    job_context = jobs.Context(
        holidays(), rain_log(), air_log(reading_row(jan(10), 1.0))
    )
    output_df = jobs.enrich_tickets(
        spark, tickets_df, job_context, str(tmp_path)
    ).rows.select("type_array")
    expected_strings = [f"[{ROAD}, {FLOOD}]"] * 2 + [
        f"[{FLOOD}, {ROAD}]",
        f"[null, {ROAD}]",
    ]
    assert_same_rows(output_df, [(text,) for text in expected_strings])


@pytest.mark.parametrize("lookback", [0, 7, 30])
def test_rain_lookback_matches_nested_loop_reference(lookback):
    rng = random.Random(lookback)

    def sample_date_and_lat() -> tuple[date, float]:
        return date(1969, 12, 1) + timedelta(rng.randrange(90)), rng.choice(
            [13.75, -1.0]
        )

    cell_days = {sample_date_and_lat() for _ in range(40)}
    rain_readings = [
        (*sample_date_and_lat(), rng.choice([None, rng.random()])) for _ in range(60)
    ]
    expected_pairs, expected_means = [], []
    for day, lat in cell_days:
        matches = [
            (seq, rain_day, value)
            for seq, (rain_day, rain_lat, value) in enumerate(rain_readings, 1)
            if rain_lat == lat and 0 <= (day - rain_day).days <= lookback
        ]
        values = [value for _, _, value in matches if value is not None]
        expected_pairs += [
            (lat, 100.5, day, *match) for match in matches or [(None, None, None)]
        ]
        expected_means.append(
            (lat, 100.5, day, lookback, fmean(values) if values else None, len(values))
        )

    tickets_df = tickets(*[{"date": day, "lat": lat} for day, lat in cell_days] * 2)
    rain_df = rain_log(
        *[reading_row(day, value, lat) for day, lat, value in rain_readings]
    )
    assert_same_rows(
        context.join_rain_lookback(tickets_df, rain_df, lookback), expected_pairs
    )
    assert_same_rows(
        context.compute_trailing_rain_means(tickets_df, rain_df, [lookback]),
        expected_means,
    )


def test_features_are_built_from_plain_csv_files(spark, tmp_path):
    inputs = {
        "raw": raw_tickets({}, {}, {"coords": "n/a"}, {"type": "{}"}),
        "holidays": holidays(jan(13)),
        "rain": rain_log(reading_row(jan(9), 2.5)).withColumnsRenamed(
            RAIN_LOG.csv_headers
        ),
        "air": air_log(reading_row(jan(10), 9.0), reading_row(jan(10), 4.0)),
    }
    for name, df in inputs.items():
        materialize_csv(df.drop("append_seq", "appended_at"), f"{tmp_path}/{name}")
    raw_path, *context_paths = (f"{tmp_path}/{name}" for name in inputs)
    result = jobs.build_features(
        spark, raw_path, jobs.Context(*context_paths), f"{tmp_path}/out"
    )
    assert result.figures == {"raw_rows": 4, "clean_rows": 3, "feature_rows": 1}
    expected = (
        2024,
        2,
        jan(10),
        13.749,
        100.501,
        "S",
        "D",
        "P",
        f"[{ROAD}]",
        True,
        2.5,
        4.0,
    )
    assert_same_rows(result.rows, [expected])


def test_row_counts_are_reported_when_no_tickets_match(spark, tmp_path):
    no_air_context = jobs.Context(
        holidays(), rain_log(reading_row(jan(9), 1.0)), air_log()
    )
    result = jobs.build_features(
        spark, raw_tickets({}, {"type": "{}"}), no_air_context, str(tmp_path)
    )
    assert result.figures == {"raw_rows": 2, "clean_rows": 1, "feature_rows": 0}


def test_log_without_measure_column_is_rejected(spark, tmp_path):
    invalid_context = jobs.Context(holidays(), rain_log(), air_log().drop("pm2_5"))
    with pytest.raises(MissingColumnsError, match="air_log lacks the column.* pm2_5;"):
        jobs.enrich_tickets(spark, tickets({}), invalid_context, str(tmp_path))


def test_late_readings_rewrite_only_affected_rows(spark, tmp_path):
    tickets_df = tickets(*[{"date": jan(day)} for day in (9, 10, 17, 18, 20, 25)])
    table_path = str(tmp_path)
    rain_df = rain_log(
        reading_row(jan(9), 2.0), reading_row(jan(10), 4.0, appended_at=LATE)
    )
    air_df = air_log(
        *[reading_row(jan(day), 1.0) for day in (9, 10, 17, 18, 25)],
        *[reading_row(jan(day), 1.0, appended_at=LATE) for day in (20, 25)],
    )
    full_context = jobs.Context(holidays(), rain_df, air_df)
    jobs.store_features(
        spark, tickets_df, full_context.before(spark, LATE.date()), table_path
    )
    initial_files = list_data_files(table_path)

    merged_df = jobs.merge_late_readings(
        spark, tickets_df, full_context, table_path, LATE.date(), "march"
    ).rows
    changes = {
        row.date.day: row.change
        for row in merged_df.filter("change != 'unchanged'").collect()
    }
    assert changes == {10: "updated", 17: "updated", 20: "inserted"}
    assert_same_rows(
        merged_df.drop("change"), enrich(tickets_df, holidays(), rain_df, air_df)
    )
    assert (
        spark.read.parquet(
            *map(str, list_data_files(table_path) - initial_files)
        ).count()
        == 4
    )

    rerun_df = jobs.merge_late_readings(
        spark, tickets_df, full_context, table_path, LATE.date(), "again"
    ).rows
    assert_same_rows(
        rerun_df.filter("change = 'unchanged'").drop("change"), merged_df.drop("change")
    )


def test_rebuild_month_overwrites_only_target_partition(spark, tmp_path):
    february_start = date(2024, 2, 1)
    table_path = str(tmp_path / "features")
    tickets_df = tickets({"date": jan(31)}, {"date": february_start})
    rain_df = rain_log(reading_row(jan(25), 6.0, appended_at=LATE))
    air_df = air_log(reading_row(jan(31), 1.0), reading_row(february_start, 1.0))
    full_context = jobs.Context(holidays(jan(29)), rain_df, air_df)
    jobs.store_features_by_month(
        spark, tickets_df, full_context.before(spark, LATE.date()), table_path
    )
    january_files = list_data_files(f"{table_path}/month=2024-01")

    for _ in range(2):
        stored_df = jobs.rebuild_month(
            spark, tickets_df, full_context, table_path, "2024-02"
        ).rows
        actual_df = stored_df.select(
            "month", "holiday_this_week", "avg_precipitation_7days"
        )
        assert_same_rows(actual_df, [("2024-01", True, 0.0), ("2024-02", True, 6.0)])
    remaining_df = jobs.rebuild_month(
        spark, tickets(), full_context, table_path, "2024-02"
    ).rows
    assert_same_rows(remaining_df.select("month"), [("2024-01",)])
    assert list_data_files(f"{table_path}/month=2024-01") == january_files
