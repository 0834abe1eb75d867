"""Batch and streaming readers for datasets in DataFrames, Parquet tables or CSV with a header."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketgrid.functions.tags import parse_list_text
from ticketgrid.runtime import run_concurrently, has_enough_partitions
from ticketgrid.schemas import DatasetSchema
from ticketgrid.sources.csv_files import read_csv_header, read_csv, read_csv_stream
from ticketgrid.sources.files import (
    SUCCESS_MARKER_OPTIONS,
    find_first_data_file,
    get_folder_size,
    is_parquet,
    glob_paths,
)
from ticketgrid.sources.loads import KeyedTable
from ticketgrid.sources.shelves import LoadStore

Source = DataFrame | str

_BATCH_BYTES_PER_CORE = 512 * 2**20

# Target on-disk bytes per task when repartitioning. The shuffle size is several times larger.
SPREAD_BYTES_PER_TASK = 8 * 2**20


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(df: DataFrame, required: list[str], dataset_name: str) -> None:
    """Raise `MissingColumnsError` listing any required columns that the DataFrame lacks."""
    present = df.columns
    missing = [name for name in required if name not in present]
    if missing:
        raise MissingColumnsError(
            f"{dataset_name} lacks the column(s) {', '.join(missing)}; it has {', '.join(present)}"
        )


def read_table(
    spark: SparkSession, source: Source, dataset: DatasetSchema, *, spread: bool = False
) -> DataFrame:
    """Read a dataset and cast its columns to their declared types. Extra columns pass through.

    A path is read as Parquet if it contains Parquet, and otherwise as CSV with a header. If a log
    has no ``append_seq``, it is derived from file name and row order. For a keyed table, the
    current snapshot is returned.

    Text compresses so well that a single split can take minutes to parse. With `spread`, inputs
    with fewer splits than cores are repartitioned across all cores, with a bounded partition size.
    Larger inputs are not shuffled.
    """
    df = (
        source
        if isinstance(source, DataFrame)
        else _read_path(spark, source, dataset, spread)
    )
    require_columns(
        df, [c for c in dataset.columns if c not in dataset.optional], dataset.name
    )
    column_exprs = {}
    for name, actual_type in df.dtypes:
        declared_type = dataset.columns.get(name, actual_type)
        if (actual_type, declared_type) == ("string", "array<string>"):
            column_exprs[name] = parse_list_text(F.col(name))
        elif actual_type != declared_type and not actual_type.startswith("struct"):
            column_exprs[name] = F.col(name).try_cast(declared_type)
    if _is_missing_append_seq(df, dataset):
        column_exprs["append_seq"] = F.monotonically_increasing_id()
    return df.withColumns(column_exprs) if column_exprs else df


def read_tables(
    spark: SparkSession, *sources: tuple[Source, DatasetSchema]
) -> list[DataFrame]:
    """Run `read_table` on the sources concurrently, as each blocks on listings and a footer read."""
    return run_concurrently(
        spark, *[partial(read_table, spark, *source) for source in sources]
    )


def _is_missing_append_seq(df: DataFrame, dataset: DatasetSchema) -> bool:
    return "append_seq" in dataset.columns and "append_seq" not in df.columns


def _read_path(
    spark: SparkSession, path: str, dataset: DatasetSchema, spread: bool
) -> DataFrame:
    if keyed_table := KeyedTable.at(spark, path):
        return keyed_table.read()
    paths = [load.path for load in LoadStore(spark, path).live()] or [path]
    use_parquet = is_parquet(spark, paths[0])
    df = spark.read.parquet(*paths) if use_parquet else read_csv(spark, paths, dataset)
    if _is_missing_append_seq(df, dataset):
        # append_seq is only used for ordering, so a struct works as well as a number.
        order_cols = ("_metadata.file_path", "_metadata.file_block_start")
        df = df.withColumn(
            "append_seq", F.struct(*order_cols, F.monotonically_increasing_id())
        )
    if spread and not has_enough_partitions(df):
        return df.repartition(_estimate_num_partitions(spark, paths))
    return df


def _estimate_num_partitions(spark: SparkSession, patterns: list[str]) -> int:
    paths = [path for pattern in patterns for path in glob_paths(spark, pattern)]
    total_bytes = sum(get_folder_size(spark, path) for path in paths)
    return max(
        spark.sparkContext.defaultParallelism, total_bytes // SPREAD_BYTES_PER_TASK + 1
    )


def read_stream(
    spark: SparkSession,
    path: str,
    dataset: DatasetSchema,
    files_per_batch: int | None = None,
    *,
    csv: bool = False,
) -> DataFrame:
    """Stream the Parquet files or CSV log files at or under a path, oldest first.

    The format is detected from the first file. If there are no files yet, set `csv` to read CSV
    with the dataset's columns. If a CSV log has no ``append_seq``, it is derived from the file
    modification time.

    A backlog is processed `files_per_batch` files at a time, or by default in batches sized to the
    cluster, so an interruption loses at most one batch of work.
    """
    reader = spark.readStream.option("recursiveFileLookup", "true")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        cores = spark.sparkContext.defaultParallelism
        reader = reader.option("maxBytesPerTrigger", cores * _BATCH_BYTES_PER_CORE)
    # File streams only accept directories and globs, so use a glob to also support a single file.
    parent, slash, name = path.rstrip("/").rpartition("/")
    pattern = f"{parent}{slash}{{{name}}}"
    first_file = None if csv else find_first_data_file(spark, path)
    if csv:
        headers = [
            dataset.csv_headers.get(column, column) for column in dataset.columns
        ]
    elif first_file and not is_parquet(spark, first_file):
        headers = read_csv_header(spark, [first_file])
    else:
        return reader.schema(dataset.ddl).parquet(pattern)
    if dataset.free_text:
        raise ValueError(f"{dataset.name} can be streamed from Parquet only")
    df = read_csv_stream(reader, pattern, headers, dataset)
    if _is_missing_append_seq(df, dataset):
        return df.withColumn(
            "append_seq", F.unix_micros("_metadata.file_modification_time")
        )
    return df


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet table and return a DataFrame that reads it back."""
    df.write.options(**SUCCESS_MARKER_OPTIONS).parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)
