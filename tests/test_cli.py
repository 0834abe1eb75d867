"""End-to-end tests for the CLI commands on the smallest sample dataset."""

import json
import shlex

import pytest

from tests.builders import (
    ROAD,
    calendar_page,
    list_data_files,
    append_parquet_file,
    pages,
)
from tests.compare import assert_matches_sql, assert_same_rows
from ticketgrid.cli import main
from ticketgrid.plans.cleaning import current_tickets
from ticketgrid.queries import cleaning_sql, collection_sql, enrichment_sql
from ticketgrid.schemas import FEATURES, STAGED_TICKETS
from ticketgrid.sources.csv_files import read_materialized_csv
from ticketgrid.sources.loads import KeyedTable

LOG_ARGS = "--rain-log {rain_log} --air-log {air_log}"
CONTEXT_ARGS = "--holidays {holidays} " + LOG_ARGS
RECORDED_RESPONSE_ARGS = (
    "--rain-responses {rain_responses} --air-responses {air_responses}"
)


@pytest.fixture
def data_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture
def run(data_root, tmp_path):
    """Return a CLI runner that replaces ``{out}`` and table name placeholders with their paths."""
    table_paths = {
        path.stem: path for path in (data_root / "sf0.001").glob("*.parquet")
    }
    return lambda command: main(
        [arg.format(out=tmp_path, **table_paths) for arg in shlex.split(command)]
    )


def test_clean_then_enrich_via_csv_matches_build_features(
    spark, run, data_dir, tmp_path
):
    run(
        "clean {tickets} {out}/clean --single-file --vocabulary {allowed_tags} --rejected {out}/no"
    )
    run("enrich {out}/clean {out}/stepwise " + CONTEXT_ARGS)
    run("build-features {tickets} {out}/at-once " + CONTEXT_ARGS)
    assert len(list_data_files(tmp_path / "clean")) == 1 and list_data_files(
        tmp_path / "no"
    )
    for folder in ["stepwise", "at-once"]:
        output_df = read_materialized_csv(spark, [f"{tmp_path}/{folder}"], FEATURES)
        assert_matches_sql(output_df, enrichment_sql.BUILD_FEATURES, data_dir)


def test_clean_applies_cutoff_and_tags_options(spark, run, tmp_path, capsys):
    assert run("clean {tickets} {out}/clean --cutoff 2023-12-31 --tags " + ROAD) == 0
    rows = read_materialized_csv(spark, [f"{tmp_path}/clean"], STAGED_TICKETS).collect()
    assert json.loads(capsys.readouterr().out)["clean_rows"] == len(rows) > 0
    assert all(
        row.year >= 2024 and not row.type_array.strip(f"[], {ROAD}") for row in rows
    )


def test_missing_columns_exit_with_error_message(run, capsys):
    assert run("clean {holidays} {out}/clean") == 1
    assert "tickets lacks the column(s) type, coords" in capsys.readouterr().err


def test_consume_requires_live_flag_or_recorded_responses(run):
    with pytest.raises(SystemExit, match="--live or --rain-responses"):
        run("consume rain {cell_messages} {out}")


def test_exports_are_cleaned_with_or_without_a_raw_table(
    spark, run, data_dir, tmp_path
):
    run("ingest {ticket_exports} {out}/raw --quarantine {out}/bad")
    run("clean {out}/raw {out}/stepwise")
    run("clean-exports {ticket_exports} {out}/at-once --quarantine {out}/bad")
    for folder in ["stepwise", "at-once"]:
        output_df = read_materialized_csv(
            spark, [f"{tmp_path}/{folder}"], STAGED_TICKETS
        )
        assert_matches_sql(output_df, cleaning_sql.CLEAN_EXPORT_FILES, data_dir)


def test_append_rain_adds_rows_to_existing_log(spark, run, data_dir, tmp_path):
    log_df = spark.read.parquet(f"{data_dir}/rain_log.parquet")
    folder = append_parquet_file(log_df, tmp_path / "log")
    assert run("append-rain {rain_responses} {out}/log") == 0
    assert spark.read.parquet(folder).count() > log_df.count()


def test_stepwise_collection_matches_refresh(spark, run, data_dir, tmp_path, capsys):
    run("clean {tickets} {out}/clean")
    run("publish-cells {out}/clean {out}/topic")
    run(
        "consume rain {out}/topic {out}/rain --store {out}/store "
        + RECORDED_RESPONSE_ARGS
    )
    run(
        "consume pm25 {out}/topic {out}/air --store {out}/store --start 2022-01-01 "
        + RECORDED_RESPONSE_ARGS
    )
    log_args = "--rain-log {out}/rain/log --air-log {out}/air/log"
    run("enrich {out}/clean {out}/features --holidays {holidays} " + log_args)
    run("refresh {tickets} {out}/chain --holidays {holidays} " + RECORDED_RESPONSE_ARGS)
    for folder in ["features", "chain/features"]:
        output_df = read_materialized_csv(spark, [f"{tmp_path}/{folder}"], FEATURES)
        assert_matches_sql(
            output_df, collection_sql.REFRESH_FEATURES_FROM_FEEDS, data_dir
        )
    run("compact-store {out}/store")
    run("list-keys {out}/store")
    assert "pm25:13." in capsys.readouterr().out


def test_enrich_uses_latest_version_of_merged_tickets(spark, run, data_dir, tmp_path):
    raw_df = spark.read.parquet(f"{data_dir}/tickets.parquet")
    append_parquet_file(raw_df.filter("year(received_at) < 2024"), tmp_path / "early")
    run("merge-tickets {out}/early {out}/merged --load early")
    run("merge-tickets {tickets} {out}/merged --load all")
    run("merge-tickets {tickets} {out}/at-once --load all")
    append_parquet_file(
        current_tickets(spark, f"{tmp_path}/at-once"), tmp_path / "plain"
    )
    run("enrich {out}/plain {out}/expected --keep-all " + CONTEXT_ARGS)
    for _ in ("before compaction", "after it"):
        run("enrich {out}/merged {out}/got --keep-all " + CONTEXT_ARGS)
        output_dfs = (
            read_materialized_csv(spark, [f"{tmp_path}/{name}"], FEATURES)
            for name in ("got", "expected")
        )
        assert_same_rows(*output_dfs)
        run("compact-store {out}/merged")


def test_merging_late_rows_gives_same_model_losses_as_full_load(
    spark, run, data_dir, tmp_path, capsys
):
    def train_and_get_losses(table: str) -> dict:
        run("train-tags {out}/" + table + " {out}/model")
        return json.loads(capsys.readouterr().out)

    air_df = spark.read.parquet(f"{data_dir}/air_log.parquet")
    append_parquet_file(air_df.filter("year(appended_at) < 2024"), tmp_path / "early")
    run("store-features {staged_tickets} {out}/at-once " + CONTEXT_ARGS)
    run(
        "store-features {staged_tickets} {out}/merged "
        + CONTEXT_ARGS
        + " --air-log {out}/early"
    )
    run(
        "merge-late {staged_tickets} {out}/merged 2024-01-01 --load late "
        + CONTEXT_ARGS
    )
    expected = pytest.approx(train_and_get_losses("at-once"))
    assert train_and_get_losses("merged") == expected
    run("compact-store {out}/merged")
    assert train_and_get_losses("merged") == expected


def test_enrich_filters_holidays_by_place(spark, run, tmp_path):
    months = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split()
    town_html = calendar_page(
        *[(f"{month} {day}", "Feast") for month in months for day in (1, 15)]
    )
    plain_page = {
        "place": "plain",
        "year": 2021,
        "body": calendar_page(("Jan 01", "Feast")),
    }
    append_parquet_file(pages({"body": town_html}, plain_page), tmp_path / "pages")
    run("calendar {out}/pages {out}/calendar --failures {out}/failed")
    enrich_command = (
        "enrich {staged_tickets} {out}/features --holidays {out}/calendar " + LOG_ARGS
    )
    with pytest.raises(ValueError, match="several places"):
        run(enrich_command)
    for place in ("town", "plain"):
        run(f"{enrich_command} --place {place}")
        features_df = read_materialized_csv(spark, [f"{tmp_path}/features"], FEATURES)
        assert features_df.filter("holiday_this_week").isEmpty() == (place == "plain")


def test_streaming_jobs_read_consumer_csv_logs(spark, run, tmp_path):
    run("stream-context {cell_messages} {out}/run " + RECORDED_RESPONSE_ARGS)
    run("stream-trailing-rain {out}/run/rain/log {out}/trailing")
    run("stream-latest-air {out}/run/pm25/log {out}/latest")
    context_df, means_df, store_df, latest_df = (
        KeyedTable.at(spark, f"{tmp_path}/{path}").read()
        for path in ("run/context", "trailing/means", "run/store", "latest/store")
    )
    rain_df = context_df.filter("n_rain_readings > 0").withColumnRenamed(
        "n_rain_readings", "n_readings"
    )
    assert not means_df.isEmpty()
    assert_same_rows(means_df, rain_df.select(means_df.columns))
    assert_same_rows(latest_df.drop("append_seq"), store_df.filter("key LIKE 'pm25%'"))
