"""Tests for the weather consumers and collection pipeline. Malformed messages are synthetic."""

from pathlib import Path

import pytest

from tests.builders import (
    list_data_files,
    append_parquet_file,
    holidays,
    jan,
    messages,
    raw_tickets,
    tickets,
    weather_service,
)
from tests.compare import assert_same_rows, sorted_rows
from tests.stops import FailingService, delete_last_commit
from ticketgrid.config import Period
from ticketgrid.operators.enrichment import MEASURES
from ticketgrid.operators.feeds import AIR, RAIN
from ticketgrid.plans.collection import collect_context, refresh_features
from ticketgrid.plans.features import Context, enrich_tickets
from ticketgrid.sources.loads import open_reading_store
from ticketgrid.sources.topics import FolderTopic
from ticketgrid.streaming.consumers import WeatherConsumer, dead_letters, start_decoding

UNROUNDED = '{"lat": 13.745, "lon": 100.501}'
FAILING = '{"lat": 13.7, "lon": 100}'
STORE_ROWS = [
    ("rain:13.75:100.5:20240109", 2.0),
    ("rain:13.75:100.5:20240110", 4.0),
    ("pm25:13.75:100.5:2024-01-10", 15.0),
    ("pm25:13.75:100.5:2024-01-11", None),
    ("pm25:13.7:100.0:2024-01-10", 7.0),
]


def create_consumer(
    spark, folder: Path, feed, service=None, period=None
) -> WeatherConsumer:
    store = open_reading_store(spark, f"{folder}/store")
    return WeatherConsumer(
        spark, feed, service or weather_service(), f"{folder}/job", store, period
    )


def test_malformed_messages_go_to_dead_letter_table(spark, tmp_path):
    malformed = [
        None,
        "",
        "[1, 2]",
        '{"lat": 1}',
        '{"Lat": 1, "Lon": 1}',
        '{"lat": 1e999, "lon": 1}',
    ]
    topic = FolderTopic(
        append_parquet_file(messages(UNROUNDED, *malformed), tmp_path / "topic")
    )
    decoded_df = start_decoding(spark, topic, f"{tmp_path}/job").finish()
    rejected = [
        (message_id, False, None, None, None, None) for message_id in range(2, 8)
    ]
    assert_same_rows(decoded_df, [(1, True, 13.745, 100.501, 13.75, 100.5), *rejected])
    dead_letters_df = (
        dead_letters(spark, f"{tmp_path}/job").read().select("message_id", "value")
    )
    assert_same_rows(dead_letters_df, enumerate(malformed, 2))


def test_rain_consumer_writes_log_store_and_dead_letters(spark, tmp_path):
    topic = FolderTopic(
        append_parquet_file(messages(UNROUNDED, "{bad", FAILING), tmp_path / "topic")
    )
    consumer = create_consumer(spark, tmp_path, RAIN)
    consumer.start(topic).finish()
    delete_last_commit(tmp_path / "job")
    append_parquet_file(messages(UNROUNDED, first_id=4), tmp_path / "topic")
    log_df = consumer.start(topic).finish()

    expected = [
        (message_id, batch_id, jan(day), 100.501, 13.745, 13.75, 100.5, value)
        for batch_id, message_id in enumerate([1, 4])
        for day, value in [(9, 2.0), (10, 4.0)]
    ]
    assert_same_rows(
        log_df.filter("appended_at IS NOT NULL").drop("appended_at"), expected
    )
    assert_same_rows(consumer.store.read(), STORE_ROWS[:2])
    assert_same_rows(
        consumer.set_aside(),
        [
            (2, "{bad", "bad_message", 0, None, None),
            (3, FAILING, "no_data", 0, 500, "bad_status"),
        ],
    )
    headers = {
        file.read_text().partition("\n")[0]
        for file in list_data_files(consumer.log.path)
    }
    (header,) = headers
    assert header.endswith(
        "date,lat,long,rounded_lat,rounded_lon,Precipitation (mm),appended_at"
    )


def test_replayed_batch_is_not_refetched(spark, tmp_path):
    topic = FolderTopic(append_parquet_file(messages(UNROUNDED), tmp_path / "topic"))
    first_run_rows = sorted_rows(
        create_consumer(spark, tmp_path, AIR).start(topic).finish()
    )
    delete_last_commit(tmp_path / "job")
    replayed_df = (
        create_consumer(spark, tmp_path, AIR, FailingService(weather_service()))
        .start(topic)
        .finish()
    )
    assert_same_rows(replayed_df, first_run_rows)


def test_batch_without_readings_in_period_writes_no_log(spark, tmp_path):
    topic = FolderTopic(append_parquet_file(messages(UNROUNDED), tmp_path / "topic"))
    consumer = create_consumer(spark, tmp_path, AIR, period=Period(jan(1), jan(9)))
    assert consumer.start(topic).finish().isEmpty()
    assert not Path(consumer.log.path).exists()


def test_failed_consumer_does_not_block_others_and_resumes_independently(
    spark, tmp_path
):
    clean_df = tickets({}, {}, {"lat": 13.7, "long": 100.0}, {"lat": None})
    folder = str(tmp_path)
    with pytest.raises(Exception, match="outage"):
        collect_context(
            spark, clean_df, FailingService(weather_service(), "feed = 'rain'"), folder
        )
    assert_same_rows(
        open_reading_store(spark, f"{folder}/store").read(), STORE_ROWS[2:]
    )

    run = collect_context(
        spark, clean_df, FailingService(weather_service(), "feed = 'pm25'"), folder
    )
    assert_same_rows(run.store.read(), STORE_ROWS)
    assert (run.rain.log.read().count(), run.air.log.read().count()) == (2, 3)

    context = Context(holidays(), f"{folder}/rain/log", f"{folder}/pm25/log")
    features_df = enrich_tickets(spark, clean_df, context, f"{folder}/features").rows
    assert_same_rows(features_df.select(*MEASURES), [(3.0, 15.0), (0.0, 7.0)])


def test_refresh_resumes_without_rerunning_completed_stages(spark, tmp_path):
    raw_df = raw_tickets({}, {"timestamp": "2024-01-11"}, {"type": "{}"})
    folder = str(tmp_path)
    with pytest.raises(Exception, match="outage"):
        refresh_features(
            spark, raw_df, holidays(), FailingService(weather_service()), folder
        )
    clean_files = list_data_files(tmp_path / "clean")

    features_df = refresh_features(
        spark, raw_df, holidays(), weather_service(), folder
    ).rows
    assert_same_rows(features_df.select(*MEASURES), [(3.0, 15.0), (3.0, 0.0)])
    assert clean_files and list_data_files(tmp_path / "clean") == clean_files

    files_before_rerun = list_data_files(tmp_path)
    rerun_df = refresh_features(
        spark, raw_df, holidays(), FailingService(weather_service()), folder
    ).rows
    assert_same_rows(rerun_df, features_df)
    assert list_data_files(tmp_path) == files_before_rerun
