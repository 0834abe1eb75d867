"""Tests for fetch jobs, using stub transports with synthetic responses and no network access."""

import io
import itertools
import time
import urllib.error
from email.message import Message

import pytest

from tests.builders import (
    air_log,
    calendar_page,
    create_df,
    holidays,
    jan,
    rain_response_body,
    rain_log,
    reading_row,
    responses,
    tickets,
    weather_service,
)
from tests.compare import assert_same_rows
from tests.stops import FailingService, create_failing_live_service
from ticketgrid.config import Period
from ticketgrid.operators.enrichment import MEASURES
from ticketgrid.operators.feeds import RAIN, build_rain_series
from ticketgrid.plans import fetching
from ticketgrid.plans.collection import publish_cells
from ticketgrid.plans.features import Context
from ticketgrid.plans.holidays import build_calendar
from ticketgrid.plans.top_up import backfill_features
from ticketgrid.schemas import RAIN_LOG, RAIN_RESPONSES
from ticketgrid.sources.http import Fetcher, http_get
from ticketgrid.sources.loads import open_reading_store
from ticketgrid.sources.services import LiveService, RecordedService
from ticketgrid.sources.tables import read_table
from ticketgrid.sources.topics import FolderTopic
from ticketgrid.streaming.consumers import WeatherConsumer

OTHER_CELL = {"lat": 13.7, "long": 100.0}


def test_rate_limit_is_two_requests_per_second_across_all_tasks():
    urls_df = create_df("url string", [(str(i),) for i in range(8)])
    responses_df = Fetcher(
        lanes=3, transport=lambda url: (200, str(time.time()))
    ).fetch(urls_df)
    send_times = sorted(float(row.body) for row in responses_df.collect())
    assert len(send_times) == 8
    jitter_tolerance = 0.3
    for earlier, later in itertools.combinations(range(8), 2):
        assert (
            send_times[later] - send_times[earlier]
            > (later - earlier) / 2 - jitter_tolerance
        )


def test_http_error_is_returned_as_response(monkeypatch):
    def raise_http_error(url, timeout):
        raise urllib.error.HTTPError(
            url, 429, "busy", Message(), io.BytesIO("ช้า".encode())
        )

    monkeypatch.setattr("urllib.request.urlopen", raise_http_error)
    assert http_get("https://rain.example.invalid/") == (429, "ช้า")


def test_live_responses_are_readable_by_downstream_jobs(spark, tmp_path):
    rain_body = rain_response_body({"20240102": 1.5})
    page = calendar_page(("Jan 05", "Feast"))

    def transport(url: str) -> tuple[int, str]:
        if "pm2_5" in url:
            raise TimeoutError("too slow")
        return 200, rain_body if "PRECTOTCORR" in url else page

    service = LiveService(Fetcher(1_000, transport=transport))
    period = Period(jan(1), jan(2))
    responses_df = fetching.fetch_live(
        spark, tickets({}, {}), service, str(tmp_path), period, ["town"], (2023, 2024)
    ).rows
    (failed_response,) = responses_df.filter("status IS NULL").collect()
    assert failed_response.error == "TimeoutError: too slow"
    assert failed_response.url.endswith(
        "?latitude=13.75&longitude=100.5&hourly=pm2_5"
        "&start_date=2024-01-01&end_date=2024-01-02&timezone=Asia%2FBangkok"
    )
    series_df = build_rain_series(
        read_table(spark, f"{tmp_path}/rain_responses", RAIN_RESPONSES)
    )
    assert_same_rows(series_df.drop("response_id"), [(13.75, 100.5, jan(2), 1.5)])
    calendar_df = build_calendar(
        spark, f"{tmp_path}/holiday_pages", f"{tmp_path}/a", f"{tmp_path}/b"
    ).rows
    assert_same_rows(
        calendar_df.select("place", "year"), [("town", 2023), ("town", 2024)]
    )


def test_one_page_is_fetched_per_place_and_year(spark, tmp_path):
    fetcher = Fetcher(1_000, transport=lambda url: (200, url))
    service = LiveService(fetcher, {"calendar": "https://example.invalid/{}"})
    pages_df = fetching.fetch_pages(
        spark, service, str(tmp_path), ["a", "b"], (2024, 2025)
    ).rows
    page_keys = itertools.product(["a", "b"], [2024, 2025])
    expected = [
        (place, year, f"https://example.invalid/{place}/{year}")
        for place, year in page_keys
    ]
    assert_same_rows(pages_df.select("place", "year", "body"), expected)


def test_live_fetch_deduplicates_requests_and_skips_stored_responses(spark, tmp_path):
    call_log = tmp_path / "calls"

    def transport(url: str) -> tuple[int, str]:
        with open(call_log, "a") as log_file:
            log_file.write(f"{url}\n")
        return (200, "😀") if "pm2_5" in url else (500, "")

    service = LiveService(Fetcher(1_000, transport=transport))
    table_path = f"{tmp_path}/answers"
    fetching.fetch_answers(spark, tickets({}, {}), service, table_path)
    stored_df = fetching.fetch_answers(
        spark, tickets({}, OTHER_CELL), service, table_path
    ).rows
    expected = [("pm25", "ok", 1, "😀"), ("rain", "bad_status", 0, "")] * 2
    assert_same_rows(
        stored_df.select("feed", "outcome", "body_chars", "body"), expected
    )
    requested_urls = call_log.read_text().splitlines()
    assert len(requested_urls) == len(set(requested_urls)) == 4


def test_retries_stop_on_first_success_and_resume_after_interruption(spark, tmp_path):
    statuses = {1.0: [200, 500], 2.0: [None, 200], 3.0: [500, 429, 500, 200], 4.0: []}
    responses_df = responses(
        *[{"lat": lat, "status": s} for lat in statuses for s in statuses[lat]]
    )
    service = RecordedService({"rain": responses_df, "pm25": responses()}, replay=True)
    clean = tickets(*[{"lat": lat} for lat in statuses])
    folder = str(tmp_path)
    with pytest.raises(Exception, match="outage"):
        fetching.fetch_with_retries(
            spark, clean, FailingService(service, "{attempt} = 2"), folder
        )
    result = fetching.fetch_with_retries(
        spark, clean, FailingService(service, "{attempt} = 1"), folder
    )
    assert_same_rows(
        result.rows.filter("feed = 'rain'").drop("feed", "rounded_lon"),
        [
            (1.0, 1, True, 1),
            (2.0, 2, True, 4),
            (3.0, 3, False, None),
            (4.0, 3, False, None),
        ],
    )
    assert spark.read.parquet(f"{folder}/dead_letters").count() == 6

    recorded_service = fetching.load_recorded_service(spark, f"{folder}/answers")
    refetched_df = fetching.fetch_answers(
        spark, clean, recorded_service, f"{folder}/copy"
    ).rows.filter("feed = 'rain'")
    last_statuses = [(1.0, 200), (2.0, 200), (3.0, 500), (4.0, None)]
    assert_same_rows(refetched_df.select("rounded_lat", "status"), last_statuses)


def test_backfill_reports_failed_cells_and_skips_write_when_empty(spark, tmp_path):
    paths = f"{tmp_path}/pm25", f"{tmp_path}/failed"
    result = fetching.backfill_air(
        spark, tickets({}, {"lat": 1.0}), weather_service(), *paths
    )
    assert_same_rows(
        result.rows.select("date", "pm2_5"), [(jan(10), 15.0), (jan(11), None)]
    )
    assert result.figures == {"failed_cells": 1}
    assert_same_rows(spark.read.parquet(paths[1]), [(1.0, 100.5, None, "no_answer")])

    empty_result = fetching.backfill_air(
        spark, tickets({"lat": 1.0}), weather_service(), *paths
    )
    assert empty_result.rows.isEmpty()
    assert spark.read.csv(paths[0], header=True).count() == 2


def consume(spark, clean, service, folder: str) -> None:
    topic = FolderTopic(f"{folder}/topic")
    store = open_reading_store(spark, f"{folder}/store")
    publish_cells(spark, clean, topic, only_new=True)
    WeatherConsumer(spark, RAIN, service, folder, store).start(topic).finish()


def backfill(spark, clean, service, folder: str) -> None:
    fetching.backfill_air(spark, clean, service, f"{folder}/pm25", f"{folder}/failed")


def fetch_pages(spark, clean, service, folder: str) -> None:
    fetching.fetch_pages(spark, service, folder, ["town"], (2020, 2025))


@pytest.mark.parametrize(
    "job",
    [
        fetching.fetch_answers,
        fetching.fetch_with_retries,
        fetch_pages,
        backfill,
        consume,
    ],
)
def test_restart_refetches_only_interrupted_batch(spark, tmp_path, job):
    clean = tickets(*[{"lat": float(lat)} for lat in range(6)])
    call_log = tmp_path / "calls"
    with pytest.raises(Exception, match="outage"):
        job(
            spark,
            clean,
            create_failing_live_service(call_log, stop_after=5),
            f"{tmp_path}/job",
        )
    job(spark, clean, create_failing_live_service(call_log), f"{tmp_path}/job")
    requested_urls = call_log.read_text().split()
    assert (
        len(set(requested_urls)) in (6, 12)
        and len(requested_urls) == len(set(requested_urls)) + 1
    )


def test_default_batch_size_covers_30_seconds_of_requests():
    assert (LiveService().wave_size, LiveService(Fetcher(0.01)).wave_size) == (60, 1)


def test_run_during_outage_preserves_earlier_responses(spark, tmp_path):
    clean = tickets({}, OTHER_CELL)
    folder = f"{tmp_path}/job"
    for status in (200, 503):
        service = create_failing_live_service(tmp_path / "calls", status=status)
        fetching.fetch_live(spark, clean, service, folder, years=(2024, 2024))
    stored_df = read_table(spark, f"{folder}/rain_responses", RAIN_RESPONSES)
    rows = stored_df.orderBy("response_id").collect()
    assert [row.status for row in rows] == [200, 200, 503, 503]
    assert (
        len({row.fetched_at for row in rows})
        == len({row.response_id for row in rows})
        == 4
    )
    assert build_rain_series(stored_df).count() == 2


def test_feature_backfill_fills_only_gaps_and_is_resumable_and_idempotent(
    spark, tmp_path
):
    complete_cell = {"lat": 5.0, "long": 5.0}
    clean = tickets({}, OTHER_CELL, complete_cell)
    folder = str(tmp_path)
    rain_df = rain_log(
        reading_row(jan(9), 8.0),
        *[reading_row(jan(day), 1.0, 5.0, 5.0) for day in (9, 10)],
    )
    air_df = air_log(reading_row(jan(10), None), reading_row(jan(10), 2.0, 5.0, 5.0))

    def run_backfill(failure_condition: str):
        service = FailingService(weather_service(), failure_condition)
        context = Context(holidays(), rain_df, air_df)
        return backfill_features(
            spark, clean, context, service, folder, Period(jan(9), jan(31))
        ).rows

    with pytest.raises(Exception, match="outage"):
        run_backfill("feed = 'pm25'")
    expected = [(6.0, 15.0, "updated"), (0.0, 7.0, "inserted"), (1.0, 2.0, "unchanged")]
    for unexpected_request_filter in [
        "feed = 'rain' OR request LIKE '%=5.0&%'",
        "request NOT LIKE '%=13.7&%'",
    ]:
        assert_same_rows(
            run_backfill(unexpected_request_filter).select(*MEASURES, "change"),
            expected,
        )
        appended_df = (
            read_table(spark, f"{folder}/rain/log", RAIN_LOG)
            .exceptAll(rain_df)
            .drop("appended_at")
        )
        assert_same_rows(appended_df, [(4, jan(10), 100.5, 13.75, 13.75, 100.5, 4.0)])
