"""Streaming jobs over tickets. None uses a watermark, so late-arriving rows are never dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketgrid.config import (
    DEFAULT_ENRICHMENT,
    DEFAULT_RULES,
    DEFAULT_TAGS,
    CleaningRules,
    EnrichmentOptions,
)
from ticketgrid.operators import cells, cleaning, enrichment, reports
from ticketgrid.operators.tags import Vocabulary, collect_if_small
from ticketgrid.runtime import new_scratch_path
from ticketgrid.schemas import (
    CELL_KEY,
    FEATURES,
    STAGED_TICKETS,
    TICKET_COLUMNS,
    DatasetSchema,
)
from ticketgrid.sources.loads import AppendTable, KeyedTable
from ticketgrid.sources.tables import write_table
from ticketgrid.sources.topics import Topic
from ticketgrid.streaming.runner import (
    RunningJob,
    deduplicate_stream,
    start_foreach_batch,
)

_CLEAN_TICKETS = DatasetSchema(
    "clean", {"ticket_id": "bigint", **STAGED_TICKETS.columns}
)
_WEEKLY_COUNTS = DatasetSchema(
    "counts",
    {
        "district": "string",
        "week_start": "date",
        "tag": "string",
        "n_tickets": "bigint",
    },
)


def start_cleaning(
    tickets: DataFrame,
    folder: str,
    vocabulary: Vocabulary = DEFAULT_TAGS,
    rules: CleaningRules = DEFAULT_RULES,
    every: str | None = None,
) -> RunningJob:
    """Clean incoming raw tickets and append the valid ones, with their IDs, to ``FOLDER/clean``."""
    table = AppendTable(tickets.sparkSession, f"{folder}/clean", _CLEAN_TICKETS)
    vocabulary = collect_if_small(vocabulary)

    def write_batch(load_name: str, batch_df: DataFrame) -> bool:
        return table.append(load_name, cleaning.clean_wide(batch_df, vocabulary, rules))

    return RunningJob(
        start_foreach_batch(tickets, write_batch, folder, every), table.read
    )


def start_publishing_new_cells(
    tickets: DataFrame, topic: Topic, folder: str, every: str | None = None
) -> RunningJob:
    """Publish a cell when its first clean ticket arrives. The state holds one row per cell."""
    messages = cells.encode_messages(
        deduplicate_stream(cells.get_located_tickets(tickets).select(*CELL_KEY))
    )
    query = start_foreach_batch(
        messages,
        lambda load_name, batch_df: topic.publish(batch_df, load_name),
        folder,
        every,
    )
    return RunningJob(query, lambda: topic.read(tickets.sparkSession))


def start_enriching(
    tickets: DataFrame,
    holidays: DataFrame,
    rain_log: DataFrame,
    air_log: DataFrame,
    folder: str,
    options: EnrichmentOptions = DEFAULT_ENRICHMENT,
    every: str | None = None,
) -> RunningJob:
    """Enrich incoming clean tickets and append the feature rows to ``FOLDER/features``.

    The logs are aggregated to one row per cell and date once at startup instead of per batch. The
    lookup table is stored sorted by date, so each batch scans only its tickets' date range.
    """
    if not options.require_air:
        raise ValueError(
            "the weather is prepared before tickets arrive, so it needs require_air"
        )
    spark = tickets.sparkSession
    lookup = enrichment.build_weather_lookup(rain_log, air_log, options)
    weather = write_table(
        lookup.sortWithinPartitions("date"), new_scratch_path(spark, "weather")
    )
    staging_table = AppendTable(spark, f"{folder}/arrived", STAGED_TICKETS)
    table = AppendTable(spark, f"{folder}/features", FEATURES)

    def write_batch(load_name: str, batch_df: DataFrame) -> bool:
        # Stateful streams run without adaptive execution, which the join needs for skewed dates.
        # Stage the new tickets first, then join them in a regular batch plan.
        was_written = staging_table.append(load_name, batch_df)
        new_tickets = staging_table.read(load_name)
        min_date, max_date = new_tickets.agg(F.min("date"), F.max("date")).first()
        if min_date is not None:
            weather_in_range = weather.filter(F.col("date").between(min_date, max_date))
            table.append(
                load_name,
                enrichment.attach_context(
                    new_tickets, holidays, weather_in_range, options
                ),
            )
        return was_written

    tickets = tickets.select(*TICKET_COLUMNS)
    ticket_stream = deduplicate_stream(tickets) if options.merge_duplicates else tickets
    return RunningJob(
        start_foreach_batch(ticket_stream, write_batch, folder, every), table.read
    )


def open_weekly_counts_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Open the output table of `start_weekly_tag_counts`."""
    return KeyedTable(
        spark, f"{folder}/counts", _WEEKLY_COUNTS, ["district", "week_start", "tag"]
    )


def start_weekly_tag_counts(
    tickets: DataFrame, folder: str, every: str | None = None
) -> RunningJob:
    """Maintain clean ticket counts per district, week and tag in ``FOLDER/counts``."""
    table = open_weekly_counts_table(tickets.sparkSession, folder)
    counts = reports.weekly_tag_counts(tickets)
    return RunningJob(
        start_foreach_batch(counts, table.upsert, folder, every), table.read
    )
