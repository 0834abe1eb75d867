"""Parallel reader for CSV files with multiline records.

A line alone does not reveal whether it starts inside a quoted field, but its final quote state can
be computed for both cases. Each line is thus a transition that *sets*, *flips* or preserves the
state. Transitions compose, so a first pass reduces each split to a single transition, and a second
pass resolves each line's state from the initial state of its split.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from ticketgrid.functions import csv_text
from ticketgrid.operators.relational import with_optimization_barrier
from ticketgrid.runtime import checkpoint

# Files up to this size are cheaper to parse in a single task. Both paths yield the same records.
LARGE_FILE_BYTES = 8 * 2**20

_SPLIT = ["file_path", "file_block_start"]


def read_file_records(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read CSV files into one row per ``record``, with ``file_name`` and ``is_header`` columns."""
    is_large = F.col("_metadata.file_size") > LARGE_FILE_BYTES
    exploded_records = F.posexplode(csv_text.records("value")).alias("at", "record")
    small_files_df = spark.read.text(paths, wholetext=True).filter(~is_large)
    small_files_df = small_files_df.select("_metadata.file_name", exploded_records)
    records_df = small_files_df.selectExpr("file_name", "at = 0 AS is_header", "record")
    large_files_df = read_large_file_records(spark, paths, is_large)
    return (
        records_df if large_files_df is None else records_df.unionByName(large_files_df)
    )


def read_large_file_records(
    spark: SparkSession, paths: list[str], is_large: Column
) -> DataFrame | None:
    """Read records from files whose ``_metadata`` matches `is_large`.

    Returns the same columns as `read_file_records`, or ``None`` if no file matches.
    """
    lines_df = spark.read.text(paths, lineSep="\n").filter(is_large)
    return (
        None
        if lines_df.isEmpty()
        else _assemble_records(_scan_quote_transitions(lines_df))
    )


def _scan_quote_transitions(scan_df: DataFrame) -> DataFrame:
    """Add each line's quote transition: the state it ``sets``, if any, and whether it ``flips``."""
    line = F.col("value")
    end_states = [
        csv_text.ends_inside_quotes(line, starts_quoted=start).cast("int")
        for start in (False, True)
    ]
    metadata_cols = [f"_metadata.{field}" for field in ["file_name", *_SPLIT]]
    indexed_df = scan_df.select(
        *metadata_cols, F.monotonically_increasing_id().alias("line_id"), line
    )
    lines_df = with_optimization_barrier(
        indexed_df,
        "ends",
        F.when(csv_text.has_unescaped_quote(line), F.array(*end_states)),
    )
    return lines_df.selectExpr(
        *indexed_df.columns,
        "if(ends[0] = ends[1], ends[0], NULL) AS sets",
        "if(ends[0] > ends[1], 1, 0) AS flips",
        "ends IS NOT NULL AS has_quote",
        r"value NOT IN ('', '\r') AS has_text",
    )


def _with_quote_state(
    transitions_df: DataFrame, window: WindowSpec, start: Column
) -> DataFrame:
    """Add ``quoted`` (1 or 0): the most recently set state, toggled by each subsequent flip.

    If a transition both sets and flips the state, the set is applied first.
    """
    flip_counts_df = transitions_df.withColumn("flipped", F.sum("flips").over(window))
    base_state = F.last(F.expr("sets + flipped - flips"), ignorenulls=True).over(window)
    return flip_counts_df.withColumn(
        "quoted", (F.coalesce(base_state, start) + F.col("flipped")) % 2
    )


def _compute_split_contexts(lines_df: DataFrame) -> DataFrame:
    """Compute each split's ``start`` state and whether text precedes it or a quote follows it."""
    set_line_id = F.when(F.isnotnull("sets"), F.col("line_id"))
    splits_df = lines_df.groupBy(*_SPLIT).agg(
        F.max_by("sets", set_line_id).alias("sets"),
        F.coalesce(F.max(set_line_id), F.lit(-1)).alias("set_at"),
        F.collect_list(F.when(F.col("flips") == 1, F.col("line_id"))).alias("flips"),
        F.bool_or("has_quote").alias("has_quote"),
        F.bool_or("has_text").alias("has_text"),
    )
    transitions_df = splits_df.withColumn(
        "flips", F.size(F.filter("flips", lambda line_id: line_id > F.col("set_at")))
    )
    file_window = Window.partitionBy("file_path").orderBy("file_block_start")
    reverse_file_window = Window.partitionBy("file_path").orderBy(
        F.desc("file_block_start")
    )

    def any_preceding(flag: str, window: WindowSpec) -> Column:
        return (
            F.count_if(flag).over(window.rowsBetween(Window.unboundedPreceding, -1)) > 0
        )

    return _with_quote_state(transitions_df, file_window, F.lit(0)).select(
        *_SPLIT,
        F.lag("quoted", default=0).over(file_window).alias("start"),
        any_preceding("has_text", file_window).alias("text_precedes"),
        any_preceding("has_quote", reverse_file_window).alias("quote_follows"),
    )


def _concat_lines(*order_cols: str) -> Column:
    sorted_lines = F.sort_array(F.collect_list(F.struct(*order_cols, "value")))
    return F.array_join(sorted_lines["value"], "\n").alias("value")


def _assemble_records(lines_df: DataFrame) -> DataFrame:
    split_window = Window.partitionBy(*_SPLIT)
    running_window = split_window.orderBy("line_id")
    joined_df = lines_df.join(checkpoint(_compute_split_contexts(lines_df)), _SPLIT)
    quote_line_count = F.count_if("has_quote")
    has_later_quote = F.col("quote_follows") | (
        quote_line_count.over(running_window) < quote_line_count.over(split_window)
    )
    is_first_nonempty = F.col("has_text") & (
        F.count_if("has_text").over(running_window) == 1
    )
    flagged_df = (
        _with_quote_state(joined_df, running_window, F.col("start"))
        .withColumn("goes_on", (F.col("quoted") == 1) & has_later_quote)
        .withColumn("is_header", is_first_nonempty & ~F.col("text_precedes"))
    )
    starts_mid_record = (F.col("start") == 1) & (
        F.col("quote_follows") | (quote_line_count.over(split_window) > 0)
    )
    flagged_df = flagged_df.withColumn(
        "begins", ~F.coalesce(F.lag("goes_on").over(running_window), starts_mid_record)
    )

    # Concatenate lines within each split first, leaving at most two partial records per split.
    fragments_df = (
        flagged_df.withColumn("part", F.count_if("begins").over(running_window))
        .groupBy(*_SPLIT, "file_name", "part")
        .agg(
            _concat_lines("line_id"),
            *[F.bool_or(flag).alias(flag) for flag in ("begins", "is_header")],
            F.bool_and("goes_on").alias("goes_on"),
        )
    )
    is_complete = F.col("begins") & ~F.col("goes_on")
    file_window = Window.partitionBy("file_path").orderBy("file_block_start", "part")
    cross_split_df = (
        fragments_df.filter(~is_complete)
        .withColumn("number", F.count_if("begins").over(file_window))
        .groupBy("file_path", "file_name", "number")
        .agg(
            _concat_lines("file_block_start", "part"),
            F.bool_or("is_header").alias("is_header"),
        )
    )
    strip_cr_expr = (
        r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS record"
    )
    records_df = fragments_df.filter(is_complete).unionByName(
        cross_split_df, allowMissingColumns=True
    )
    return records_df.selectExpr("file_name", "is_header", strip_cr_expr).filter(
        "record != ''"
    )
