"""Jobs that write the feature table and keep it up to date."""

import calendar
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from ticketgrid.config import (
    DEFAULT_ENRICHMENT,
    DEFAULT_RULES,
    DEFAULT_TAGS,
    CleaningRules,
    EnrichmentOptions,
    Period,
)
from ticketgrid.functions.dates import format_month
from ticketgrid.operators import cleaning, enrichment
from ticketgrid.operators.tags import Vocabulary
from ticketgrid.results import JobResult, RowCounter, finish_job
from ticketgrid.runtime import checkpoint
from ticketgrid.schemas import (
    AIR_LOG,
    FEATURES,
    HOLIDAYS,
    RAIN_LOG,
    STAGED_TICKETS,
    TICKET_COLUMNS,
    TICKETS,
)
from ticketgrid.sources.csv_files import materialize_csv
from ticketgrid.sources.loads import KeyedTable
from ticketgrid.sources.tables import (
    Source,
    read_table,
    read_tables,
    require_columns,
    write_table,
)


@dataclass(frozen=True)
class Context:
    """The holiday calendar and the two logs used to enrich tickets.

    If the calendar covers several places, `place` must specify whose holidays apply.
    """

    holidays: Source
    rain_log: Source
    air_log: Source
    place: str | None = None

    def read(self, spark: SparkSession) -> list[DataFrame]:
        """Read the three tables, in the order that the enrichment operators expect."""
        holidays, *logs = read_tables(
            spark,
            (self.holidays, HOLIDAYS),
            (self.rain_log, RAIN_LOG),
            (self.air_log, AIR_LOG),
        )
        if self.place is not None:
            require_columns(holidays, ["place"], HOLIDAYS.name)
            holidays = holidays.filter(F.col("place") == self.place)
        elif (
            "place" in holidays.columns
            and len(holidays[["place"]].distinct().take(2)) > 1
        ):
            raise ValueError(
                "the calendar covers several places; choose the one that applies"
            )
        return [holidays, *logs]

    def read_stamped(self, spark: SparkSession) -> list[DataFrame]:
        """Read the tables as in `read`, requiring an ``appended_at`` column in both logs."""
        holidays, rain_log, air_log = self.read(spark)
        require_columns(rain_log, ["appended_at"], RAIN_LOG.name)
        require_columns(air_log, ["appended_at"], AIR_LOG.name)
        return [holidays, rain_log, air_log]

    def before(self, spark: SparkSession, cutoff_date: date) -> "Context":
        """Return the context as of the start of `cutoff_date`, based on ``appended_at``."""
        holidays, rain_log, air_log = self.read_stamped(spark)
        before_cutoff = ~_appended_since(cutoff_date)
        return Context(
            holidays, rain_log.filter(before_cutoff), air_log.filter(before_cutoff)
        )


def enrich_tickets(
    spark: SparkSession,
    tickets: Source,
    context: Context,
    output_path: str,
    options: EnrichmentOptions = DEFAULT_ENRICHMENT,
    *,
    single_file: bool = False,
) -> JobResult:
    """Enrich clean tickets and overwrite `output_path` with the feature table as CSV."""
    features = _compute_features(spark, tickets, context, options)
    return JobResult(materialize_csv(features, output_path, single_file=single_file))


def build_features(
    spark: SparkSession,
    tickets: Source,
    context: Context,
    output_path: str,
    vocabulary: Vocabulary = DEFAULT_TAGS,
    rules: CleaningRules = DEFAULT_RULES,
    options: EnrichmentOptions = DEFAULT_ENRICHMENT,
    *,
    single_file: bool = False,
) -> JobResult:
    """Clean and enrich raw tickets in one plan, and overwrite `output_path` with the features."""
    counter = RowCounter()
    raw = counter.watch("raw_rows", read_table(spark, tickets, TICKETS, spread=True))
    cleaned = counter.watch("clean_rows", cleaning.clean(raw, vocabulary, rules))
    features = counter.watch(
        "feature_rows", _compute_features(spark, cleaned, context, options)
    )
    written = materialize_csv(features, output_path, single_file=single_file)
    return finish_job("build features", written, **counter.counts())


def write_panel(
    spark: SparkSession, tickets: Source, context: Context, output_path: str
) -> JobResult:
    """Overwrite the table at `output_path` with the ticket count and context per cell and day."""
    cleaned = read_table(spark, tickets, STAGED_TICKETS)
    return JobResult(
        write_table(
            enrichment.build_cell_day_panel(cleaned, *context.read(spark)), output_path
        )
    )


def open_feature_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open a feature table that supports upserts, keyed by the ticket columns."""
    return KeyedTable(spark, path, FEATURES, TICKET_COLUMNS)


def store_features(
    spark: SparkSession, tickets: Source, context: Context, table: str
) -> JobResult:
    """Initialize the keyed feature table from all clean tickets. An existing table is unchanged."""
    feature_table = open_feature_table(spark, table)
    feature_table.upsert("initial", _compute_features(spark, tickets, context))
    return JobResult(feature_table.read())


def merge_late_readings(
    spark: SparkSession,
    tickets: Source,
    context: Context,
    table: str,
    since: date,
    load_name: str,
) -> JobResult:
    """Upsert the feature rows affected by log rows appended on or after `since`.

    Only the affected rows are written. Returns the full table with a ``change`` column:
    'inserted', 'updated' or 'unchanged'.
    """
    inputs = read_table(spark, tickets, STAGED_TICKETS), *context.read_stamped(spark)
    affected = enrichment.enrich_affected(*inputs, _appended_since(since))
    feature_table = open_feature_table(spark, table)
    feature_table.upsert(load_name, affected)
    return JobResult(
        feature_table.read_changes(load_name).replace(
            "untouched", "unchanged", "change"
        )
    )


def store_features_by_month(
    spark: SparkSession, tickets: Source, context: Context, table: str
) -> JobResult:
    """Overwrite `table` with the feature table, partitioned by month (``month=yyyy-MM``)."""
    _month_partitioned_writer(
        _compute_features(spark, tickets, context), "static"
    ).parquet(table)
    return JobResult(_read_month_partitioned(spark, table))


def rebuild_month(
    spark: SparkSession, tickets: Source, context: Context, table: str, month: str
) -> JobResult:
    """Overwrite the partition for `month` (``yyyy-MM``), leaving other partitions untouched."""
    month_start = date.fromisoformat(f"{month}-01")
    period = Period(
        month_start,
        month_start.replace(
            day=calendar.monthrange(month_start.year, month_start.month)[1]
        ),
    )
    cleaned = read_table(spark, tickets, STAGED_TICKETS)
    features = checkpoint(
        enrichment.enrich_period(cleaned, *context.read(spark), period)
    )
    # Dynamic partition overwrite replaces a partition only once it is fully written, but skips
    # partitions with no new rows, so an empty month's stale rows must be cleared explicitly.
    if features.isEmpty():
        features.write.parquet(f"{table}/month={month_start:%Y-%m}", mode="overwrite")
    else:
        _month_partitioned_writer(features, "dynamic").parquet(table)
    return JobResult(_read_month_partitioned(spark, table))


def _compute_features(
    spark: SparkSession,
    tickets: Source,
    context: Context,
    options: EnrichmentOptions = DEFAULT_ENRICHMENT,
) -> DataFrame:
    cleaned = read_table(spark, tickets, STAGED_TICKETS)
    return enrichment.enrich(cleaned, *context.read(spark), options)


def _appended_since(cutoff_date: date) -> Column:
    return F.col("appended_at") >= F.lit(cutoff_date).cast("timestamp_ntz")


def _month_partitioned_writer(
    features: DataFrame, overwrite_mode: str
) -> DataFrameWriter:
    # Rebalance so that a small partition gets one file and a large one is split across tasks.
    rebalanced = features.withColumn("month", format_month(F.col("date"))).hint(
        "rebalance", "month"
    )
    writer = rebalanced.write.partitionBy("month").mode("overwrite")
    return writer.option("partitionOverwriteMode", overwrite_mode)


def _read_month_partitioned(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(f"{FEATURES.ddl}, month string").parquet(table)
