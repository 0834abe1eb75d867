"""Jobs that ingest ticket exports, clean raw tickets and upsert them into a current-state table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketgrid.config import DEFAULT_RULES, DEFAULT_TAGS, CleaningRules
from ticketgrid.operators import cleaning, exports
from ticketgrid.operators.relational import latest_per_key
from ticketgrid.operators.tags import Vocabulary
from ticketgrid.results import JobResult, RowCounter, finish_job
from ticketgrid.runtime import run_concurrently
from ticketgrid.schemas import (
    STAGED_TICKETS,
    TICKET_COLUMNS,
    TICKET_EXPORTS,
    TICKETS,
    DatasetSchema,
)
from ticketgrid.sources.csv_files import materialize_csv
from ticketgrid.sources.csv_records import read_file_records
from ticketgrid.sources.files import is_parquet
from ticketgrid.sources.loads import KeyedTable
from ticketgrid.sources.tables import Source, read_table, require_columns, write_table

# Columns that determine a ticket's latest version, in order of precedence.
_VERSION_ORDER_COLUMNS = ["received_at", *cleaning.REQUIRED_COLUMNS]
_VERSIONED_TICKETS = DatasetSchema(
    "current_tickets",
    {
        **{
            name: TICKETS.columns[name]
            for name in ["ticket_id", *_VERSION_ORDER_COLUMNS]
        },
        **STAGED_TICKETS.columns,
        "deleted": "boolean",
    },
)


def clean_tickets(
    spark: SparkSession,
    tickets: Source,
    output_path: str,
    vocabulary: Vocabulary = DEFAULT_TAGS,
    rules: CleaningRules = DEFAULT_RULES,
    *,
    wide: bool = False,
    single_file: bool = False,
) -> JobResult:
    """Overwrite `output_path` with the valid tickets as CSV: nine columns, or all if `wide`."""
    counter = RowCounter()
    raw = counter.watch("raw_rows", read_table(spark, tickets, TICKETS, spread=True))
    valid = (cleaning.clean_wide if wide else cleaning.clean)(raw, vocabulary, rules)
    written = materialize_csv(
        counter.watch("clean_rows", valid), output_path, single_file=single_file
    )
    return finish_job("clean tickets", written, **counter.counts())


def quarantine_tickets(
    spark: SparkSession,
    tickets: Source,
    output_path: str,
    vocabulary: Vocabulary = DEFAULT_TAGS,
    rules: CleaningRules = DEFAULT_RULES,
) -> JobResult:
    """Overwrite the table at `output_path` with rejected tickets and their rejection reasons."""
    raw = read_table(spark, tickets, TICKETS, spread=True)
    return JobResult(
        write_table(cleaning.rejected(raw, vocabulary, rules), output_path)
    )


def read_export_records(spark: SparkSession, deliveries: Source) -> DataFrame:
    """Read and parse ticket exports from a deliveries table or a folder of CSV files."""
    if isinstance(deliveries, DataFrame) or is_parquet(spark, deliveries):
        files = exports.get_latest_deliveries(
            read_table(spark, deliveries, TICKET_EXPORTS)
        )
        return exports.parse_records(exports.split_records(files))
    records = read_file_records(spark, [deliveries])
    return exports.parse_records(records.filter("NOT is_header").drop("is_header"))


def ingest_exports(
    spark: SparkSession, deliveries: Source, output_path: str, quarantine_path: str
) -> JobResult:
    """Overwrite `output_path` with raw tickets and `quarantine_path` with malformed records."""
    parsed = read_export_records(spark, deliveries)
    # Parsing once per output is cheaper than caching all parsed records.
    written, n_malformed = run_concurrently(
        spark,
        lambda: write_table(exports.get_valid_records(parsed), output_path),
        lambda: _quarantine_records(parsed, quarantine_path),
    )
    return finish_job("ingest exports", written, malformed_records=n_malformed)


def clean_exports(
    spark: SparkSession,
    deliveries: Source,
    output_path: str,
    quarantine_path: str,
    vocabulary: Vocabulary = DEFAULT_TAGS,
    rules: CleaningRules = DEFAULT_RULES,
    *,
    single_file: bool = False,
) -> JobResult:
    """Run `clean_tickets` directly on exports, writing malformed records to `quarantine_path`."""
    parsed = read_export_records(spark, deliveries)
    raw = exports.get_valid_records(parsed).drop("file_name")
    clean_result, n_malformed = run_concurrently(
        spark,
        lambda: clean_tickets(
            spark, raw, output_path, vocabulary, rules, single_file=single_file
        ),
        lambda: _quarantine_records(parsed, quarantine_path),
    )
    return finish_job(
        "clean exports",
        clean_result.rows,
        **clean_result.figures,
        malformed_records=n_malformed,
    )


def open_ticket_versions(spark: SparkSession, table: str) -> KeyedTable:
    """Open the `merge_tickets` target table, which exposes each ticket's latest version if valid."""
    return KeyedTable(
        spark,
        table,
        _VERSIONED_TICKETS,
        ["ticket_id"],
        _VERSION_ORDER_COLUMNS,
        "deleted",
    )


def current_tickets(spark: SparkSession, table: str) -> DataFrame:
    """Read each ticket's current clean row from the table opened by `open_ticket_versions`."""
    return (
        open_ticket_versions(spark, table)
        .read()
        .select("ticket_id", "received_at", *TICKET_COLUMNS)
    )


def merge_tickets(
    spark: SparkSession,
    tickets: Source,
    table: str,
    load_name: str,
    vocabulary: Vocabulary = DEFAULT_TAGS,
    rules: CleaningRules = DEFAULT_RULES,
) -> JobResult:
    """Upsert a batch of raw tickets into a table with one current clean row per ``ticket_id``.

    The most recently received version is current. If it fails validation, it is stored as a
    tombstone that deletes the ticket and prevents a late-arriving older version from restoring it.
    """
    raw = read_table(spark, tickets, TICKETS)
    require_columns(raw, ["ticket_id", "received_at"], TICKETS.name)
    input_columns = dict.fromkeys(
        [
            "ticket_id",
            *_VERSION_ORDER_COLUMNS,
            *cleaning.get_validation_columns(raw, rules),
        ]
    )
    latest = latest_per_key(
        raw.select(*input_columns), ["ticket_id"], _VERSION_ORDER_COLUMNS
    )
    validated = cleaning.validate(latest, vocabulary, rules)
    versions = validated.withColumn("deleted", F.isnotnull("failed_rule"))
    open_ticket_versions(spark, table).upsert(load_name, versions)
    return JobResult(current_tickets(spark, table))


def _quarantine_records(parsed: DataFrame, quarantine_path: str) -> int:
    counter = RowCounter()
    write_table(counter.watch("malformed", exports.malformed(parsed)), quarantine_path)
    return counter.counts()["malformed"]
