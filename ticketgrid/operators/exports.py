"""Parse CSV exports, stored one file per row, into raw tickets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketgrid.functions import csv_text
from ticketgrid.operators.relational import with_optimization_barrier, latest_per_key
from ticketgrid.schemas import EXPORT_FIELDS

_STRING_FIELDS_SCHEMA = ", ".join(
    f"`{name}` string" for name in [*EXPORT_FIELDS, "misfit"]
)


def get_latest_deliveries(exports: DataFrame) -> DataFrame:
    """Return the latest delivery for each file name."""
    deliveries = exports.select("file_name", "export_id", "csv_text")
    return latest_per_key(deliveries, ["file_name"], ["export_id"]).drop("export_id")


def split_records(files: DataFrame, long_file_bytes: int = 4 * 2**20) -> DataFrame:
    """Split files into one row per ``record``, skipping headers and preserving quoted newlines.

    Records from large files are repartitioned, so that no single task has to parse a whole one.
    """
    records = csv_text.records("csv_text")

    def explode_records(condition: Column) -> DataFrame:
        exploded = files.filter(condition).select(
            "file_name", F.posexplode(records).alias("at", "record")
        )
        return exploded.filter("at > 0")

    is_large = F.octet_length("csv_text") > long_file_bytes
    return (
        explode_records(~is_large)
        .union(explode_records(is_large).repartition("file_name", "at"))
        .drop("at")
    )


def split_lines(files: DataFrame) -> DataFrame:
    """Return a ``record`` and ``line_no`` per non-blank physical line after each file's header."""
    lines = F.posexplode(F.split("csv_text", r"\r\n|\r|\n"))
    return (
        files.select("file_name", lines.alias("at", "record"))
        .filter("at > 0 AND trim(record) != ''")
        .select("file_name", (F.col("at") + 1).alias("line_no"), "record")
    )


def parse_records(records: DataFrame) -> DataFrame:
    """Parse each ``record`` into the ten ticket fields by position, with any error in ``fault``.

    The error is 'field_count' unless there are exactly ten fields, and 'bad_id' unless the first
    is an integer. A malformed record still populates the fields it can. Empty fields are null.

    Unlike ``from_csv``, this never alters characters and never fails on malformed input.
    """
    parsed = with_optimization_barrier(records, "fields", csv_text.fields("record"))
    field_exprs = [
        f"get(fields, {index}) AS `{name}`" for index, name in enumerate(EXPORT_FIELDS)
    ]
    count_mismatch_expr = f"size(fields) != {len(EXPORT_FIELDS)} AS misfit"
    return _with_parse_error(
        parsed.selectExpr(*records.columns, *field_exprs, count_mismatch_expr)
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse lines like `parse_records`, but split fields using Spark's default CSV options."""
    options = {"columnNameOfCorruptRecord": "misfit"}
    parsed = with_optimization_barrier(
        lines, "fields", F.from_csv("record", _STRING_FIELDS_SCHEMA, options)
    )
    flattened = parsed.select(*lines.columns, "fields.*")
    return _with_parse_error(flattened.withColumn("misfit", F.isnotnull("misfit")))


def get_valid_records(parsed: DataFrame) -> DataFrame:
    """Return the successfully parsed records as raw tickets, with their file name."""
    return parsed.filter(F.isnull("fault")).select("file_name", *EXPORT_FIELDS)


def malformed(parsed: DataFrame) -> DataFrame:
    """Return the raw text of malformed records, with their file name and parse error."""
    return parsed.filter(F.isnotnull("fault")).select("file_name", "fault", "record")


def _with_parse_error(parsed: DataFrame) -> DataFrame:
    raw_id = F.col("ticket_id")
    parsed_id = F.when(raw_id.rlike(r"^[+-]?\d+\z"), raw_id.try_cast("bigint"))
    parse_error = F.when(F.col("misfit"), "field_count").when(
        F.isnull("ticket_id"), "bad_id"
    )
    return (
        parsed.withColumn("ticket_id", parsed_id)
        .withColumn("fault", parse_error)
        .drop("misfit")
    )
