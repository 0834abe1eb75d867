"""Tests for the ticket cleaning rules, data quality reports and cleaning jobs."""

import csv
import itertools
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests.builders import FLOOD, ROAD, list_data_files, create_df, jan, raw_tickets
from tests.compare import assert_same_rows
from ticketgrid.config import CleaningRules
from ticketgrid.operators import cleaning
from ticketgrid.operators.tags import MAX_INLINE_TAGS
from ticketgrid.plans import cleaning as jobs
from ticketgrid.sources.csv_files import materialize_csv
from ticketgrid.sources.tables import MissingColumnsError

VALIDATION_CASES = [
    ({}, None),
    ({"type": f"{{{ROAD},{ROAD}}}", "district": "http://x", "coords": "n/a"}, None),
    ({"timestamp": "2022-09-02"}, None),
    (
        dict.fromkeys(["remark", "coords", "subdistrict", "district", "province"]),
        "enough_values",
    ),
    ({"type": "{}"}, "has_type"),
    ({"type": None, "timestamp": None}, "has_type"),
    ({"timestamp": "2022-09-01 23:59"}, "after_cutoff"),
    ({"timestamp": "2024-02-30 10:00"}, "after_cutoff"),
    ({"timestamp": " 2024-01-10"}, "after_cutoff"),
    ({"province": None}, "has_place"),
    ({"coords": None}, "no_link"),
    ({"district": "https://photos.example.invalid/2.jpg"}, "no_link"),
    ({"type": f"{{{ROAD}, {FLOOD}}}"}, "known_tags"),
    ({"type": f"{{{ROAD},}}"}, "known_tags"),
]


@pytest.fixture
def faulty():
    return raw_tickets(*[overrides for overrides, _ in VALIDATION_CASES])


def test_validate_reports_first_failed_rule_per_ticket(faulty):
    validated_df = cleaning.validate(faulty).select("ticket_id", "failed_rule")
    assert_same_rows(
        validated_df, [(i, rule) for i, (_, rule) in enumerate(VALIDATION_CASES)]
    )


def test_clean_and_rejected_counts_reconcile_with_funnel(faulty):
    counts = [
        row.n_rows for row in cleaning.build_funnel(faulty).orderBy("step").collect()
    ]
    assert counts == [14, 13, 11, 8, 7, 5, 3]
    assert (cleaning.clean(faulty).count(), cleaning.rejected(faulty).count()) == (
        3,
        11,
    )


def test_funnel_counts_are_zero_for_empty_input():
    assert [row.n_rows for row in cleaning.build_funnel(raw_tickets()).collect()] == [
        0
    ] * 7


def test_derives_calendar_year_and_iso_week_without_timezone_conversion():
    timestamps = ["2023-01-01 00:10:00+07", "2024-12-30 23:30:00+00"]
    clean_df = cleaning.clean(
        raw_tickets(*[{"timestamp": timestamp} for timestamp in timestamps])
    )
    expected = [(2023, 52, date(2023, 1, 1)), (2024, 1, date(2024, 12, 30))]
    assert_same_rows(clean_df.select("year", "week", "date"), expected)


def test_unparseable_coordinates_become_null():
    raw_coords = ["100.5, 13.75", "100.5", "?,13.75", "100.5,13.75,4"]
    clean_df = cleaning.clean(
        raw_tickets(*[{"coords": coords} for coords in raw_coords])
    )
    expected = [(13.75, 100.5), (None, 100.5), (13.75, None), (13.75, 100.5)]
    assert_same_rows(clean_df.select("lat", "long"), expected)


def test_rules_and_vocabulary_are_configurable():
    raw_df = raw_tickets({"type": "{x}"}, {"type": "{x}", "remark": None}, {})
    assert cleaning.clean(raw_df, ["x"]).count() == 2
    assert cleaning.clean(raw_df, []).count() == 0
    assert cleaning.clean(raw_df, ["x"], CleaningRules(min_values=9)).count() == 1
    assert cleaning.clean(raw_df, ["x"], CleaningRules(cutoff=jan(10))).count() == 0


def test_vocabulary_above_inline_limit_gives_same_results(faulty):
    tags = [ROAD, FLOOD, *map(str, range(MAX_INLINE_TAGS))]
    vocabulary_df = create_df("tag string", [(tag,) for tag in tags])
    assert_same_rows(
        cleaning.rejected(faulty, vocabulary_df), cleaning.rejected(faulty)
    )
    assert_same_rows(
        cleaning.clean_wide(faulty, vocabulary_df), cleaning.clean_wide(faulty)
    )


def test_unknown_tags_counts_only_otherwise_valid_tickets_as_recoverable():
    raw_df = raw_tickets(
        {"type": "{x,x}"}, {"type": "{x,}"}, {"type": "{x}", "district": None}
    )
    assert_same_rows(cleaning.unknown_tags(raw_df), [("x", 3, 1), ("", 1, 0)])


def test_job_reads_csv_and_reports_counts(spark, faulty, tmp_path):
    materialize_csv(faulty, f"{tmp_path}/raw")
    result = jobs.clean_tickets(spark, f"{tmp_path}/raw", f"{tmp_path}/clean")
    assert result.figures == {"raw_rows": 14, "clean_rows": 3}
    assert_same_rows(
        result.rows, jobs.clean_tickets(spark, faulty, f"{tmp_path}/other").rows
    )


def test_wide_output_keeps_remarks_and_unknown_columns(spark, tmp_path):
    remark = ' two\r\nlines, a "quote" and a \\'
    raw_df = raw_tickets({"remark": remark}).withColumn("v1.source", F.lit("app"))
    jobs.clean_tickets(
        spark, raw_df, str(tmp_path / "wide"), wide=True, single_file=True
    )
    (csv_path,) = list_data_files(tmp_path)
    with csv_path.open(newline="", encoding="utf-8") as csv_file:
        (row,) = csv.DictReader(csv_file)
    assert (row["remark"], row["v1.source"], row["type_array"]) == (
        remark,
        "app",
        f"[{ROAD}]",
    )
    assert "photo" not in row


def test_job_error_lists_missing_columns(spark, faulty, tmp_path):
    with pytest.raises(
        MissingColumnsError, match="tickets lacks the column.* coords, province;"
    ):
        jobs.clean_tickets(spark, faulty.drop("coords", "province"), str(tmp_path))


def test_merge_tickets_is_independent_of_load_order(spark, tmp_path):
    old = {"received_at": datetime(2023, 1, 1)}
    new = {"received_at": datetime(2024, 1, 1)}
    loads = {
        "first": raw_tickets(old, old, {**new, "district": "Z"}, {**old, "type": "{}"}),
        "second": raw_tickets(
            {**new, "district": "moved"}, {**new, "type": None}, new, new, new
        ),
    }
    for i, order in enumerate(itertools.permutations(loads)):
        for name in [*order, order[0]]:
            current_df = jobs.merge_tickets(
                spark, loads[name], f"{tmp_path}/{i}", name
            ).rows
        expected = [(0, "moved"), (2, "Z"), (3, "D"), (4, "D")]
        assert_same_rows(current_df.select("ticket_id", "district"), expected)
