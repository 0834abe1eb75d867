"""Tests for weather response parsing and log maintenance. The malformed bodies are synthetic."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    air_response_body,
    air_log,
    list_data_files,
    append_parquet_file,
    create_df,
    jan,
    rain_response_body,
    rain_log,
    reading_row,
    responses,
)
from tests.compare import assert_same_rows
from ticketgrid.config import Period
from ticketgrid.operators import feeds, logs
from ticketgrid.plans.readings import append_new_rain, upsert_logs
from ticketgrid.schemas import CELL_KEY

HOUR = "2024-01-10T00:00"
COMMON_FAILURES = [
    ({"status": None, "body": "{}"}, "no_answer"),
    ({"status": 503, "body": "<html>"}, "bad_status"),
    (None, "bad_json"),
    ("<html>", "bad_json"),
    ("[]", "bad_json"),
    ("{}", "bad_shape"),
]
FAILURES_BY_FEED = {
    feeds.RAIN: [
        (rain_response_body({"20240110": 1})[:-1], "bad_json"),
        (rain_response_body({"20240110": 1}) + "}", "bad_json"),
        (rain_response_body([1.0]), "bad_shape"),
        (rain_response_body(None), "bad_shape"),
        (rain_response_body({"20240110": 1, "20240111": "2"}), "bad_shape"),
        (rain_response_body({"20240110": {"mm": 1}}), "bad_shape"),
        (rain_response_body({}), "no_values"),
        (rain_response_body({"20240110": -999, "20240111": None}), "no_values"),
        (rain_response_body({"TOTAL": 0}), None),
    ],
    feeds.AIR: [
        (air_response_body([HOUR], [float("nan")]), "bad_json"),
        (air_response_body([HOUR, HOUR], [1]), "bad_shape"),
        (air_response_body(HOUR, [1]), "bad_shape"),
        (air_response_body([HOUR, HOUR], [1, True]), "bad_shape"),
        (air_response_body([HOUR, HOUR], [[1], 1]), "bad_shape"),
        (air_response_body([], []), "no_values"),
        (air_response_body([HOUR], [None]), "no_values"),
        (air_response_body([None, 5, {"a": 1}], [-999, 1, 1]), None),
    ],
}


@pytest.mark.parametrize("feed", feeds.FEEDS, ids=lambda feed: feed.name)
def test_parse_reports_first_matching_failure_reason(feed):
    response_specs, reasons = zip(*COMMON_FAILURES, *FAILURES_BY_FEED[feed])
    parsed_df = feed.parse(responses(*response_specs))
    assert_same_rows(parsed_df.select("response_id", "failure"), enumerate(reasons, 1))


def test_rain_series_uses_latest_valid_value_per_date():
    responses_df = responses(
        rain_response_body({"20240101": 1, "20240102": 2, "20240103": 3}),
        rain_response_body(
            {"20240101": 0, "20240102": -999, "20240103": None, "20240132": 9}
        ),
        {"status": 500},
    )
    expected = [(jan(1), 0.0, 2), (jan(2), 2.0, 1), (jan(3), 3.0, 1)]
    assert_same_rows(feeds.build_rain_series(responses_df).drop(*CELL_KEY), expected)


def test_duplicate_rain_key_keeps_last_value():
    body = rain_response_body({"20240101": 1, "again": 2}).replace("again", "20240101")
    assert_same_rows(
        feeds.RAIN.entries(responses(body)).select("date", "value"), [(jan(1), 2.0)]
    )


def test_hourly_air_preserves_array_positions_and_duplicates():
    responses_df = responses(
        air_response_body([HOUR, "2024-02-30T00:00", HOUR], [1, 2, None])
    )
    midnight = jan(10), datetime(2024, 1, 10)
    expected = [
        (1, 0, 13.75, 100.5, *midnight, 1.0),
        (1, 2, 13.75, 100.5, *midnight, None),
    ]
    assert_same_rows(feeds.hourly_air(responses_df), expected)


def test_local_time_in_session_timezone_dst_gap_is_preserved():
    row = feeds.hourly_air(
        responses(air_response_body(["2024-03-10T02:30"], [1]))
    ).first()
    assert row.local_time == datetime(2024, 3, 10, 2, 30)


@pytest.mark.parametrize(
    "older, newer", [(1, 2), (-5, 2**32 - 6), (-(2**63), 2**63 - 1)]
)
def test_daily_air_series_uses_latest_non_null_value_per_timestamp(older, newer):
    times = [HOUR, HOUR, "2024-01-10T00:30", "2024-01-10T23:00", "2024-01-11T00:00"]
    responses_df = responses(
        {
            "response_id": newer,
            "body": air_response_body(times, [99, 10, None, 30, None]),
        },
        {
            "response_id": older,
            "body": air_response_body(times[::-1], [None, 77, 20, 88, 88]),
        },
    )
    daily_df = feeds.build_daily_air_series(responses_df).drop(*CELL_KEY)
    assert_same_rows(daily_df, [(jan(10), 20.0, 3), (jan(11), None, 0)])


@pytest.mark.parametrize("crowded", [False, True])
def test_partition_size_stays_bounded_as_response_count_grows(
    spark, monkeypatch, crowded
):
    n_responses = 40 * spark.sparkContext.defaultParallelism
    lats = [None if crowded and i % 2 else float(i) for i in range(n_responses)]
    response_specs = [
        {"lat": lat, "body": air_response_body([HOUR], [i])}
        for i, lat in enumerate(lats)
    ]
    original_hourly_air = feeds.hourly_air
    max_partition_sizes = []

    def spy_hourly_air(partitioned_df):
        partition_counts = (
            partitioned_df.select(F.spark_partition_id().alias("task"))
            .groupBy("task")
            .count()
        )
        max_partition_sizes.append(partition_counts.agg(F.max("count")).first()[0])
        return original_hourly_air(partitioned_df)

    monkeypatch.setattr(feeds, "hourly_air", spy_hourly_air)
    monkeypatch.setattr(
        feeds, "BODY_BYTES_PER_TASK", 5 * len(response_specs[0]["body"])
    )
    daily_df = feeds.build_daily_air_series(responses(*response_specs).coalesce(1))
    latest_by_lat = {lat: float(i) for i, lat in enumerate(lats)}
    assert_same_rows(
        daily_df,
        [(lat, 100.5, jan(10), value, 1) for lat, value in latest_by_lat.items()],
    )
    assert max(max_partition_sizes) < 40


def test_missing_ranges_include_period_boundaries():
    readings = [(1, 1.0), (4, 1.0), (4, None), (5, 1.0), (6, None), (8, 1.0)]
    rain_df = rain_log(*[reading_row(jan(day), value) for day, value in readings])
    gaps_df = logs.find_missing_ranges(
        rain_df, air_log(reading_row(jan(20), 1.0)), Period(jan(2), jan(9))
    )
    ranges = [("rain", 2, 3), ("rain", 6, 7), ("rain", 9, 9), ("pm25", 2, 9)]
    expected = [
        (feed, jan(start), jan(end), end - start + 1) for feed, start, end in ranges
    ]
    assert_same_rows(gaps_df.drop(*CELL_KEY), expected)


def test_append_new_rain_is_idempotent(spark, tmp_path):
    existing_df = rain_log(
        *[
            reading_row(jan(day), value)
            for day, value in [(1, 1.0), (2, 9.0), (3, None)]
        ]
    )
    folder = append_parquet_file(existing_df, tmp_path)
    responses_df = responses(
        rain_response_body({f"2024010{day}": day for day in range(1, 5)})
    )
    appended_df = append_new_rain(spark, responses_df, folder).rows.select(
        "date", "reason"
    )
    assert_same_rows(
        appended_df, [(jan(2), "revised"), (jan(3), "revised"), (jan(4), "new")]
    )
    log_df = spark.read.parquet(folder)
    assert_same_rows(log_df.filter("append_seq <= 3"), existing_df)
    new_rows_df = log_df.filter("append_seq > 3").select("append_seq", "lat", "long")
    assert_same_rows(new_rows_df, [(seq, 100.5, 13.75) for seq in (4, 5, 6)])

    files = list_data_files(folder)
    assert append_new_rain(spark, responses_df, folder).rows.isEmpty()
    assert list_data_files(folder) == files


def test_upsert_logs_is_idempotent(spark, tmp_path):
    make_key = "pm25:13.75:100.5:2024-01-0{}".format
    cache_df = create_df(
        "key string, value double",
        [(make_key(1), 1.0), (make_key(2), None), ("lock:1", 0.0)],
    )
    air_df = air_log(
        *[reading_row(jan(d), v) for d, v in [(1, 1.0), (1, None), (2, None), (3, 3.0)]]
    )
    expected_entries = [
        (make_key(1), None),
        (make_key(2), None),
        (make_key(3), 3.0),
        ("lock:1", 0.0),
    ]
    for name, changes in [
        ("once", ["updated", "unchanged", "inserted", "untouched"]),
        ("twice", ["unchanged", "unchanged", "unchanged", "untouched"]),
    ]:
        store_df = upsert_logs(
            spark, rain_log(), air_df, str(tmp_path), name, cache_df
        ).rows
        assert_same_rows(
            store_df,
            [(*entry, change) for entry, change in zip(expected_entries, changes)],
        )
