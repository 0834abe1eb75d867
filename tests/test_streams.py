"""Test that streaming jobs match batch results across micro-batch boundaries and restarts."""

import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from tests.builders import (
    FLOOD,
    ROAD,
    air_log,
    append_parquet_file,
    holidays,
    jan,
    messages,
    rain_log,
    raw_tickets,
    reading_row,
    tickets,
    weather_service,
)
from tests.compare import assert_same_rows
from tests.stops import delete_last_commit
from ticketgrid.operators import cleaning, enrichment, reports
from ticketgrid.plans.collection import follow_context
from ticketgrid.schemas import (
    AIR_LOG,
    CELL_KEY,
    RAIN_LOG,
    STAGED_TICKETS,
    TICKETS,
    DatasetSchema,
)
from ticketgrid.sources import shelves
from ticketgrid.sources.tables import read_stream
from ticketgrid.sources.topics import FolderTopic
from ticketgrid.streaming import readings
from ticketgrid.streaming import tickets as ticket_jobs
from ticketgrid.streaming.matching import start_ticket_air_join
from ticketgrid.streaming.runner import RunningJob


@pytest.fixture
def run_in_parts(spark, tmp_path: Path):
    """Run a job once per input batch, replaying the last micro-batch on each restart."""

    def run(
        start_job: Callable[[DataFrame, str], RunningJob],
        dataset: DatasetSchema,
        *batches: DataFrame,
    ):
        for batch_df in batches:
            input_path = append_parquet_file(batch_df, tmp_path / "arrivals")
            result_df = start_job(
                read_stream(spark, input_path, dataset), f"{tmp_path}/job"
            ).finish()
            delete_last_commit(tmp_path / "job")
        return result_df

    return run


@pytest.fixture
def ticket_parts() -> list[DataFrame]:
    """Return two batches. The second has a duplicate, a new cell and a ticket years late."""
    late_ticket = {"date": date(2022, 9, 4), "type_array": [FLOOD, None, FLOOD, ROAD]}
    return [tickets({}, {}, {"lat": None}), tickets({}, {"lat": -0.001}, late_ticket)]


def test_cleaning_matches_batch(run_in_parts):
    batches = [
        raw_tickets({}, {"type": "{}"}),
        raw_tickets({}, {"timestamp": "2022-09-02"}),
    ]
    result_df = run_in_parts(ticket_jobs.start_cleaning, TICKETS, *batches)
    assert_same_rows(
        result_df.drop("ticket_id"), cleaning.clean(batches[0].union(batches[1]))
    )


def test_each_cell_is_published_once(run_in_parts, ticket_parts, tmp_path):
    topic = FolderTopic(f"{tmp_path}/topic")
    published_df = run_in_parts(
        lambda df, job_dir: ticket_jobs.start_publishing_new_cells(df, topic, job_dir),
        STAGED_TICKETS,
        *ticket_parts,
    )
    expected = [('{"lat":13.75,"lon":100.5}',), ('{"lat":0.0,"lon":100.5}',)]
    assert_same_rows(published_df.select("value"), expected)


def test_back_to_back_micro_batches_publish_no_duplicate_cells(spark, tmp_path):
    for lat in range(4):
        input_path = append_parquet_file(
            tickets({}, {"lat": float(lat)}), tmp_path / "in"
        )
    stream_df = read_stream(spark, input_path, STAGED_TICKETS, files_per_batch=1)
    topic = FolderTopic(f"{tmp_path}/topic")
    job = ticket_jobs.start_publishing_new_cells(stream_df, topic, f"{tmp_path}/job")
    published = [row.value for row in job.finish().collect()]
    assert len(published) == len(set(published)) == 5
    assert job.query.lastProgress["batchId"] == 3


def test_enrichment_matches_batch(run_in_parts, ticket_parts):
    air_df = air_log(reading_row(jan(10), 1.0), reading_row(date(2022, 9, 4), None))
    context_tables = holidays(jan(7)), rain_log(reading_row(jan(9), 2.0)), air_df
    result_df = run_in_parts(
        lambda df, job_dir: ticket_jobs.start_enriching(df, *context_tables, job_dir),
        STAGED_TICKETS,
        *ticket_parts,
    )
    assert result_df.count() == 2
    assert_same_rows(
        result_df,
        enrichment.enrich(ticket_parts[0].union(ticket_parts[1]), *context_tables),
    )


def test_weekly_counts_match_batch(run_in_parts, ticket_parts):
    result_df = run_in_parts(
        ticket_jobs.start_weekly_tag_counts, STAGED_TICKETS, *ticket_parts
    )
    assert_same_rows(
        result_df, reports.weekly_tag_counts(ticket_parts[0].union(ticket_parts[1]))
    )


def test_out_of_order_write_does_not_overwrite_newer_value(run_in_parts):
    newer_df = air_log(
        reading_row(jan(1), 5.0), reading_row(jan(1), None), first_seq=10
    )
    older_df = air_log(reading_row(jan(1), 1.0), reading_row(jan(2), 2.0))
    latest_df = run_in_parts(
        readings.start_latest_air, AIR_LOG, newer_df, older_df, older_df
    )
    format_key = "pm25:13.75:100.5:2024-01-0{}".format
    assert_same_rows(latest_df, [(format_key(1), None, 11), (format_key(2), 2.0, 2)])


def test_late_reading_updates_affected_trailing_means(run_in_parts):
    batches = rain_log(reading_row(jan(10), 4.0), reading_row(jan(20), None)), rain_log(
        reading_row(jan(4), 2.0)
    )
    means_df = run_in_parts(readings.start_trailing_rain, RAIN_LOG, *batches)
    expected_ranges = [
        (range(4, 10), 2.0, 1),
        (range(10, 12), 3.0, 2),
        (range(12, 18), 4.0, 1),
    ]
    expected = [
        (jan(day), mean, count) for days, mean, count in expected_ranges for day in days
    ]
    assert_same_rows(means_df.drop(*CELL_KEY), expected)


def test_stream_join_buffers_both_sides_and_handles_hot_key(spark, tmp_path):
    batches = [
        (
            tickets(*[{}] * 7, {"date": jan(1)}),
            air_log(*[reading_row(jan(10), 1.0)] * 4, reading_row(jan(2), None)),
        ),
        (
            tickets({}, {"date": jan(2)}, {"date": jan(3)}),
            air_log(reading_row(jan(10), 1.0), reading_row(jan(1), 3.0), first_seq=6),
        ),
    ]
    for tickets_df, air_df in batches:
        paths = append_parquet_file(
            tickets_df, tmp_path / "tickets"
        ), append_parquet_file(air_df, tmp_path / "air")
        joined_df = start_ticket_air_join(
            spark, *paths, f"{tmp_path}/job", slice_size=2
        ).finish()
        delete_last_commit(tmp_path / "job")
    hot_key_rows = [(jan(10), seq) for seq in (1, 2, 3, 4, 6)] * 8
    assert_same_rows(
        joined_df.select("date", "append_seq"),
        [*hot_key_rows, (jan(1), 7), (jan(2), 5)],
    )


def test_stream_join_distributes_key_that_becomes_skewed_after_start(
    spark, tmp_path, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    air_path = append_parquet_file(air_log(reading_row(jan(10), 1.0)), tmp_path / "air")
    for tickets_df in (tickets({}), tickets(*[{}] * 2_000)):
        tickets_path = append_parquet_file(tickets_df, tmp_path / "tickets")
        joined_df = start_ticket_air_join(
            spark, tickets_path, air_path, f"{tmp_path}/job", slice_size=10
        ).finish()
        delete_last_commit(tmp_path / "job")
    rows_per_file = [
        row["count"]
        for row in joined_df.groupBy("_metadata.file_path").count().collect()
    ]
    assert sum(rows_per_file) == 2_001 and max(rows_per_file) < 700


def test_join_state_compaction_does_not_drop_or_duplicate_matches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(shelves, "MERGE_WIDTH", 2)
    for seq in range(4):
        tickets_path = append_parquet_file(tickets({}), tmp_path / "tickets")
        air_path = append_parquet_file(
            air_log(reading_row(jan(10), 1.0), first_seq=seq), tmp_path / "air"
        )
    joined_df = start_ticket_air_join(
        spark, tickets_path, air_path, f"{tmp_path}/job", files_per_batch=1
    ).finish()
    assert any((tmp_path / "job").rglob("load=*merged*"))
    assert_same_rows(joined_df.select("append_seq"), list(zip(range(4))) * 4)


def test_context_pipeline_runs_until_any_stream_stops(spark, tmp_path):
    topic = FolderTopic(
        append_parquet_file(
            messages('{"lat": 13.75, "lon": 100.5}'), tmp_path / "topic"
        )
    )
    arguments = spark, topic, weather_service(), f"{tmp_path}/job"
    with ThreadPoolExecutor() as pool:
        future = pool.submit(follow_context, *arguments, every="200 milliseconds")
        deadline = time.monotonic() + 120
        while (
            not any(tmp_path.glob("job/context/*/*/_SUCCESS"))
            and time.monotonic() < deadline
        ):
            time.sleep(0.2)
        spark.streams.active[0].stop()
        assert not future.result().rows.isEmpty()
    assert not spark.streams.active


def test_context_tracks_consumer_logs_across_restarts(spark, tmp_path):
    for first_id in (1, 3):
        messages_df = messages(
            '{"lat": 13.75, "lon": 100.5}', "{bad", first_id=first_id
        )
        topic = FolderTopic(append_parquet_file(messages_df, tmp_path / "topic"))
        context_df = follow_context(
            spark, topic, weather_service(), f"{tmp_path}/job"
        ).rows
        delete_last_commit(tmp_path / "job")
    rain_by_day = {9: (2, 2.0), **dict.fromkeys(range(10, 17), (4, 3.0)), 17: (2, 4.0)}
    air_by_day = {10: 15.0, 11: None}
    expected = [
        (jan(day), *rain, day in air_by_day, air_by_day.get(day))
        for day, rain in rain_by_day.items()
    ]
    assert_same_rows(context_df.drop(*CELL_KEY), expected)


def test_job_with_trigger_interval_stays_active_and_preserves_session_conf(
    spark, tmp_path
):
    original_conf = spark.conf.getAll
    stream_df = read_stream(
        spark, append_parquet_file(raw_tickets({}), tmp_path / "in"), TICKETS
    )
    job = ticket_jobs.start_cleaning(
        stream_df, f"{tmp_path}/job", every="100 milliseconds"
    )
    try:
        job.query.processAllAvailable()
        raw_tickets({}, {}).write.parquet(f"{tmp_path}/in", mode="append")
        time.sleep(0.3)
        job.query.processAllAvailable()
        assert job.query.isActive and job.read().count() == 3
    finally:
        job.query.stop()
    assert spark.conf.getAll == original_conf
