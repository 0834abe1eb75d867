"""Tests for CSV reading and writing, checked against Python's csv module. All data is synthetic."""

import csv
import io
import random
from datetime import date, datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import (
    ROAD,
    air_log,
    list_data_files,
    append_parquet_file,
    create_df,
    jan,
    reading_row,
    tickets,
)
from tests.compare import assert_same_rows
from ticketgrid.operators import exports
from ticketgrid.operators.context import aggregate_cell_days
from ticketgrid.plans.cleaning import ingest_exports
from ticketgrid.schemas import (
    AIR_LOG,
    EXPORT_FIELDS,
    HOLIDAYS,
    RAIN_LOG,
    STAGED_TICKETS,
    TICKET_EXPORTS,
    TICKETS,
)
from ticketgrid.sources import csv_files, csv_records
from ticketgrid.sources.csv_files import read_csv_without_schema, materialize_csv
from ticketgrid.sources.tables import read_table

HEADER = ",".join(EXPORT_FIELDS)
EDGE_CASE_FRAGMENTS = [
    '"',
    ",",
    "\n",
    "\r\n",
    "\r",
    "\\",
    " ",
    "\t",
    "#",
    "a",
    "ถ",
    "😀",
    "null",
    "\0",
]
texts = st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=5).map("".join)


def csv_text(records: list[tuple], line_end: str = "\n") -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end).writerows(
        [list(EXPORT_FIELDS), *records]
    )
    return buffer.getvalue()


def random_records(count: int) -> list[tuple]:
    rng = random.Random(count)
    return [
        (
            i,
            *[
                "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(5))) or None
                for _ in range(9)
            ],
        )
        for i in range(count)
    ]


@given(
    rows=st.lists(
        st.tuples(texts | st.none(), st.floats(allow_nan=False), texts), min_size=60
    )
)
def test_round_trip_preserves_strings_and_doubles(tmp_path, rows):
    df = create_df("a string, b double, c string", rows)
    assert_same_rows(materialize_csv(df, f"{tmp_path}/out"), rows)


def test_single_file_write_overwrites_previous_output(spark, tmp_path):
    new_df = tickets(
        {"lat": None, "type_array": [ROAD, " b", ROAD]}, {"type_array": []}
    )
    materialize_csv(tickets({}, {}, {}).repartition(3), str(tmp_path))
    materialize_csv(new_df.repartition(2), str(tmp_path), single_file=True)
    assert len(list_data_files(tmp_path)) == 1
    assert_same_rows(read_table(spark, str(tmp_path), STAGED_TICKETS), new_df)


def test_large_partition_is_written_as_multiple_files(spark, tmp_path):
    df = spark.range(250_000, numPartitions=1).selectExpr("id", "string(id) AS text")
    assert materialize_csv(df, str(tmp_path)).count() == 250_000
    assert len(list_data_files(tmp_path)) == 3


def test_large_output_file_is_read_back_in_splits(
    spark, tmp_path, monkeypatch, configure
):
    schema = (
        "id bigint, a string, b string, number double, day date, time timestamp_ntz"
    )
    numbers = [None, -1.5e-300, 13.75, float("inf"), float("-inf")]
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 123456)
    rows = [
        (*record[:3], numbers[record[0] % 5], jan(5), timestamp)
        for record in random_records(300)
    ]
    rows.append((300, "", "spans\n\nsplits " * 300, None, None, None))
    materialize_csv(create_df(schema, rows[1:]), str(tmp_path), single_file=True)
    csv_files.save_csv(create_df(schema, rows[:1]), str(tmp_path), mode="append")
    string_rows = read_csv_without_schema(spark, str(tmp_path)).collect()

    monkeypatch.setattr(csv_files, "WHOLE_FILE_BYTES", 2_000)
    configure("spark.sql.files.maxPartitionBytes", "2000")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    for actual_df, expected in [
        (read_csv_without_schema(spark, f"{tmp_path}/*.csv"), string_rows),
        (
            materialize_csv(
                create_df(schema, rows), f"{tmp_path}/typed", single_file=True
            ),
            rows,
        ),
    ]:
        assert_same_rows(actual_df, expected)
        partition_counts = (
            actual_df.select(F.spark_partition_id().alias("task"))
            .groupBy("task")
            .count()
        )
        assert partition_counts.agg(F.max("count")).first()[0] < 0.9 * len(rows)


def test_columns_are_matched_by_header_name(spark, tmp_path):
    file = tmp_path / "rain.csv"
    file.write_text(
        "\ufeffPrecipitation (mm),long,note,lat,date\n1.5,13.75,x,oops,2024-01-05\n"
    )
    log_df = read_table(spark, str(file), RAIN_LOG).drop("append_seq")
    assert log_df.columns == ["precipitation_mm", "long", "note", "lat", "date"]
    assert_same_rows(log_df, [(1.5, 13.75, "x", None, jan(5))])


def test_schema_is_inferred_when_requested(spark, tmp_path):
    df = tickets({}).drop("type_array")
    materialize_csv(df, str(tmp_path))
    assert read_csv_without_schema(spark, str(tmp_path), infer=True).dtypes == df.dtypes


def test_log_without_append_seq_falls_back_to_row_order(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "500")
    lines = [f"2024-01-05,{value},13.75,100.5\n" for value in range(100, 0, -1)]
    (tmp_path / "pm25.csv").write_text(
        "date,pm2_5,rounded_lat,rounded_lon\n" + "".join(lines)
    )
    assert (
        aggregate_cell_days(air_log=read_table(spark, str(tmp_path), AIR_LOG))
        .first()
        .pm2_5
        == 1
    )
    air_df = air_log(reading_row(jan(5), 2.0), reading_row(jan(5), 1.0)).drop(
        "append_seq"
    )
    assert (
        aggregate_cell_days(air_log=read_table(spark, air_df, AIR_LOG)).first().pm2_5
        == 1
    )


@pytest.mark.parametrize("large_from", [10, 10_000])
def test_files_with_mismatched_headers_are_rejected(
    spark, tmp_path, monkeypatch, large_from
):
    monkeypatch.setattr(csv_records, "LARGE_FILE_BYTES", large_from)
    (tmp_path / "a.csv").write_text("holiday_date,holiday_name\n2024-01-01,A\n")
    (tmp_path / "b.csv").write_text("holiday_name,holiday_date\nB,2024-01-02\n")
    with pytest.raises(Exception, match="header"):
        read_table(spark, str(tmp_path), HOLIDAYS).collect()


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("mark", ["", "\ufeff"])
def test_export_records_are_parsed_losslessly(line_end, mark):
    records = random_records(400) + [
        (400, "long\n" * 50_000, '"' * 20_000, *[None] * 7)
    ]
    files_df = create_df(
        "file_name string, csv_text string", [("f", mark + csv_text(records, line_end))]
    )
    parsed_df = exports.parse_records(exports.split_records(files_df))
    assert_same_rows(exports.get_valid_records(parsed_df).drop("file_name"), records)


def test_large_export_is_distributed_across_partitions(configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    records = random_records(300)
    files_df = create_df(
        "file_name string, csv_text string", [("f", csv_text(records))]
    )
    split_df = exports.split_records(files_df, long_file_bytes=1_000)
    assert split_df.select(F.spark_partition_id()).distinct().count() > 1
    assert_same_rows(
        exports.get_valid_records(exports.parse_records(split_df)).drop("file_name"),
        records,
    )


def test_directory_ingestion_quarantines_malformed_records(spark, tmp_path):
    malformed = {
        "2,short": "field_count",
        "3" + "," * 10: "field_count",
        "1.5" + "," * 9: "bad_id",
    }
    malformed["4" + "," * 30_000] = "field_count"
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.csv").write_text(
        "\n".join([HEADER, '1,,5" pipe' + "," * 7, "", *malformed])
    )
    (tmp_path / "in/b.csv").write_text(HEADER)
    result = ingest_exports(
        spark, f"{tmp_path}/in", f"{tmp_path}/raw", f"{tmp_path}/bad"
    )
    assert_same_rows(result.rows, [("a.csv", 1, None, '5" pipe', *[None] * 7)])
    assert result.figures == {"malformed_records": 4}
    expected = [("a.csv", reason, record) for record, reason in malformed.items()]
    assert_same_rows(spark.read.parquet(f"{tmp_path}/bad"), expected)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_large_input_file_is_read_in_splits(
    spark, tmp_path, monkeypatch, configure, line_end
):
    monkeypatch.setattr(csv_records, "LARGE_FILE_BYTES", 2_000)
    configure("spark.sql.files.maxPartitionBytes", "700")
    large_file_rows = random_records(200) + [
        (200, "spans\n\nsplits " * 300, *[None] * 8)
    ]
    small_file_rows = [(201, "a\nb", *[None] * 8)]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/large.csv").write_bytes(
        csv_text(large_file_rows, line_end).encode("utf-8-sig")
    )
    (tmp_path / "in/small.csv").write_bytes(
        csv_text(small_file_rows, line_end).encode()
    )
    assert_same_rows(
        read_table(spark, f"{tmp_path}/in", TICKETS), large_file_rows + small_file_rows
    )
    result = ingest_exports(
        spark, f"{tmp_path}/in", f"{tmp_path}/raw", f"{tmp_path}/bad"
    )
    assert_same_rows(result.rows.drop("file_name"), large_file_rows + small_file_rows)


@pytest.mark.parametrize("large_from", [10, 10_000])
def test_unbalanced_quote_parsing_is_independent_of_file_size(
    spark, tmp_path, monkeypatch, configure, large_from
):
    monkeypatch.setattr(csv_records, "LARGE_FILE_BYTES", large_from)
    configure("spark.sql.files.maxPartitionBytes", "25")
    remarks = {'5" pipe': '5" pipe', '"a\r\nb"': "a\r\nb", '6" and 7"': '6" and 7"'}
    lines = [f"{i},,{raw_remark},,,,,,," for i, raw_remark in enumerate(remarks)]
    file = tmp_path / "a.csv"
    file.write_bytes(
        "\r\n".join([HEADER, *lines, '3,,"never closed', "4,,last,,,,,,,"]).encode()
    )
    valid_rows = [*enumerate(remarks.values()), (4, "last")]
    result = ingest_exports(spark, str(file), f"{tmp_path}/raw", f"{tmp_path}/bad")
    assert_same_rows(result.rows.select("ticket_id", "remark"), valid_rows)
    quarantined_df = spark.read.parquet(f"{tmp_path}/bad")
    assert_same_rows(quarantined_df, [("a.csv", "field_count", '3,,"never closed')])
    actual_df = read_table(spark, str(file), TICKETS).select("ticket_id", "remark")
    assert_same_rows(actual_df, [*valid_rows, (3, '"never closed')])


def test_split_read_matches_whole_file_read_on_random_input(
    spark, tmp_path, monkeypatch, configure
):
    rng = random.Random(7)
    for i in range(40):
        text = "".join(
            rng.choices([*'""",,\n\n\rab', "\r\n", '""'], k=rng.randrange(120))
        )
        (tmp_path / f"{i}.csv").write_bytes(text.encode(["utf-8", "utf-8-sig"][i % 2]))
    whole_file_records = csv_records.read_file_records(spark, [str(tmp_path)]).collect()
    monkeypatch.setattr(csv_records, "LARGE_FILE_BYTES", 0)
    configure("spark.sql.files.maxPartitionBytes", "24")
    assert_same_rows(
        csv_records.read_file_records(spark, [str(tmp_path)]), whole_file_records
    )


def test_parquet_format_is_detected_from_content(spark, tmp_path):
    folder = append_parquet_file(
        create_df(HOLIDAYS.ddl, [(date(2024, 1, 1), "A")]), tmp_path / "calendar"
    )
    assert read_table(spark, folder, HOLIDAYS).count() == 1
