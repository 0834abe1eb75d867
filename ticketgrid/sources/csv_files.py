"""Lossless reading and writing of UTF-8 CSV files with a header row."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from ticketgrid.functions import csv_text
from ticketgrid.operators.relational import with_optimization_barrier
from ticketgrid.schemas import DatasetSchema, quoted
from ticketgrid.sources.csv_records import read_file_records, read_large_file_records
from ticketgrid.sources.files import SUCCESS_MARKER_OPTIONS

# Quotes are escaped by doubling and backslashes are literal, as in RFC 4180.
_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
}

_WRITE_OPTIONS = {
    **_DIALECT,
    **SUCCESS_MARKER_OPTIONS,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

_RECORDS_PER_FILE = 1_000_000

# Spark reads each multiline CSV file in a single task, so files with string columns get a lower
# record limit. Files that still exceed the size threshold are read in splits instead.
TEXT_RECORDS_PER_FILE = 100_000
WHOLE_FILE_BYTES = 128 * 2**20

# With a null sentinel that never occurs in the data, only unquoted empty fields are null, not "".
_KEEP_EMPTY_TEXT = {"nullValue": "\uffff\ufffe"}


def stringify_arrays(rows: DataFrame) -> DataFrame:
    """Cast array columns to strings such as ``[a, b]``, since CSV does not support arrays."""
    array_cols = [name for name, dtype in rows.dtypes if dtype.startswith("array")]
    return rows.withColumns(
        {name: F.col(quoted(name)).cast("string") for name in array_cols}
    )


def save_csv(
    rows: DataFrame,
    output_dir: str,
    *,
    single_file: bool = False,
    mode: str = "overwrite",
) -> None:
    """Write a DataFrame to a directory of CSV files.

    By default, each task writes its own files. `single_file` writes all rows from one task, which
    is only suitable for results that will be read on a single machine.
    """
    csv_df = stringify_arrays(rows)
    max_records = (
        TEXT_RECORDS_PER_FILE
        if "string" in dict(csv_df.dtypes).values()
        else _RECORDS_PER_FILE
    )
    output_df, records_per_file = (
        (csv_df.repartition(1), 0) if single_file else (csv_df, max_records)
    )
    output_df.write.options(**_WRITE_OPTIONS, maxRecordsPerFile=records_per_file).csv(
        output_dir, mode=mode
    )


def materialize_csv(
    rows: DataFrame, output_dir: str, *, single_file: bool = False
) -> DataFrame:
    """Overwrite a directory using `save_csv` and return a DataFrame backed by the new files."""
    save_csv(rows, output_dir, single_file=single_file)
    column_types = {name: _to_csv_type(dtype) for name, dtype in rows.dtypes}
    schema = DatasetSchema(
        output_dir, column_types, free_text="string" in column_types.values()
    )
    return read_materialized_csv(rows.sparkSession, [output_dir], schema)


def read_materialized_csv(
    spark: SparkSession, paths: list[str], schema: DatasetSchema
) -> DataFrame:
    """Read `materialize_csv` output known to match the schema. Arrays are read as strings."""
    reader = spark.read.options(
        **_DIALECT, **_KEEP_EMPTY_TEXT, multiLine=schema.free_text
    )
    scan_df = reader.csv(paths, schema=_to_csv_schema(schema.columns))
    return (
        _split_large_files(scan_df, paths, keep_empty_text=True)
        if schema.free_text
        else scan_df
    )


def read_csv_without_schema(
    spark: SparkSession,
    paths: str | list[str],
    *,
    multiline: bool = True,
    infer: bool = False,
) -> DataFrame:
    """Read CSV into string columns named by the header, treating empty fields as null.

    With `infer`, Spark infers the column types instead. This requires an extra scan, and each
    `multiline` file is then read by a single task regardless of its size.
    """
    scan_df = spark.read.options(
        **_DIALECT, multiLine=multiline, inferSchema=infer
    ).csv(paths)
    if infer or not multiline:
        return scan_df
    return _split_large_files(scan_df, [paths] if isinstance(paths, str) else paths)


def read_csv_header(
    spark: SparkSession, paths: list[str], *, multiline: bool = True
) -> list[str]:
    """Return the column names from the first file's header."""
    return spark.read.options(**_DIALECT, multiLine=multiline).csv(paths).columns


def read_csv(spark: SparkSession, paths: list[str], schema: DatasetSchema) -> DataFrame:
    """Read CSV with the schema's types, matching columns by header name.

    Unknown columns and arrays are read as strings, and values that cannot be cast become null.
    The read fails if a file's header differs from the first file's, to prevent misaligned columns.
    Large files are read in parallel, even with multiline records, and parse the same as small ones.
    """
    column_types = _map_headers_to_types(
        read_csv_header(spark, paths, multiline=schema.free_text), schema
    )
    if schema.free_text:
        df = _parse_data_records(read_file_records(spark, paths), column_types)
    else:
        df = spark.read.options(**_DIALECT, enforceSchema=False).csv(
            paths, _to_csv_schema(column_types)
        )
    return df.withColumnsRenamed(_map_headers_to_columns(schema))


def read_csv_stream(
    reader: DataStreamReader, path: str, headers: list[str], schema: DatasetSchema
) -> DataFrame:
    """Stream CSV files with the given headers and one record per line, using the schema's types."""
    csv_reader = reader.options(**_DIALECT, enforceSchema=False)
    return csv_reader.csv(
        path, _to_csv_schema(_map_headers_to_types(headers, schema))
    ).withColumnsRenamed(_map_headers_to_columns(schema))


def _map_headers_to_columns(schema: DatasetSchema) -> dict[str, str]:
    return {header: name for name, header in schema.csv_headers.items()}


def _map_headers_to_types(headers: list[str], schema: DatasetSchema) -> dict[str, str]:
    header_to_column = _map_headers_to_columns(schema)
    return {
        header: schema.columns.get(header_to_column.get(header, header), "string")
        for header in headers
    }


def _split_large_files(
    scan_df: DataFrame, paths: list[str], *, keep_empty_text: bool = False
) -> DataFrame:
    """Return the rows of a multiline CSV scan of `paths`, reading large files in splits."""
    is_large = F.col("_metadata.file_size") > WHOLE_FILE_BYTES
    records_df = read_large_file_records(scan_df.sparkSession, paths, is_large)
    if records_df is None:
        return scan_df
    fields = csv_text.fields("record", keep_empty_text=keep_empty_text)
    parsed_df = with_optimization_barrier(
        records_df.filter("NOT is_header"), "fields", fields
    )
    return scan_df.filter(~is_large).union(
        _cast_fields(parsed_df, dict(scan_df.dtypes))
    )


def _parse_data_records(
    records_df: DataFrame, column_types: Mapping[str, str]
) -> DataFrame:
    # Spark names columns with an empty header by position (_c0, _c1, ...).
    header_names = F.expr(
        "transform(fields, (heading, at) -> coalesce(heading, '_c' || at))"
    )
    is_header_mismatch = F.col("is_header") & (
        header_names != F.lit(list(column_types))
    )
    error_message = F.concat(
        "file_name", F.lit(" has another header than the first file")
    )
    is_data_row = F.when(is_header_mismatch, F.raise_error(error_message)).otherwise(
        ~F.col("is_header")
    )
    parsed_df = with_optimization_barrier(
        records_df, "fields", csv_text.fields("record")
    ).filter(is_data_row)
    return _cast_fields(parsed_df, column_types)


def _cast_fields(rows: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    typed_cols = (
        F.get("fields", i).try_cast(_to_csv_type(dtype))
        for i, dtype in enumerate(column_types.values())
    )
    return rows.select(*typed_cols).toDF(*column_types)


def _to_csv_type(kind: str) -> str:
    return "string" if kind.startswith("array") else kind


def _to_csv_schema(columns: Mapping[str, str]) -> str:
    return ", ".join(
        f"{quoted(name)} {_to_csv_type(dtype)}" for name, dtype in columns.items()
    )
