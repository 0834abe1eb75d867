"""Command registration helpers and shared CLI argument groups."""

from argparse import Action, Namespace
from collections.abc import Callable
from dataclasses import replace
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from ticketgrid.config import (
    CALENDAR_YEARS,
    COLLECTION_PERIOD,
    DEFAULT_ENRICHMENT,
    DEFAULT_RULES,
    DEFAULT_TAGS,
    KEEP_ALL_TICKETS_OPTIONS,
    CleaningRules,
    EnrichmentOptions,
    Period,
)
from ticketgrid.operators.feeds import Feed
from ticketgrid.operators.tags import Vocabulary
from ticketgrid.plans.features import Context
from ticketgrid.plans.fetching import load_recorded_service
from ticketgrid.results import JobResult
from ticketgrid.schemas import ALLOWED_TAGS
from ticketgrid.sources.http import Fetcher
from ticketgrid.sources.services import LiveService, RecordedService, Service
from ticketgrid.sources.tables import read_table, write_table

Argument = tuple[str, dict[str, Any]]
Command = Callable[[SparkSession, Namespace], JobResult | None]


def arg(name: str, description: str, **kwargs: Any) -> Argument:
    """Define a command argument. Keyword arguments are forwarded to ``add_argument``."""
    if "default" in kwargs:
        description += " (default: %(default)s)"
    return name, {"help": description, **kwargs}


class CommandGroup:
    """A registry of commands, each named after its function and using its docstring as help."""

    def __init__(self) -> None:
        self._declared: list[tuple[Command, tuple[Argument, ...]]] = []

    def taking(self, *arguments: Argument) -> Callable[[Command], Command]:
        """Register the decorated function as a command with the given arguments."""

        def register(handler: Command) -> Command:
            self._declared.append((handler, arguments))
            return handler

        return register

    def add_to(self, subparsers: Action) -> None:
        """Add a subparser for each registered command."""
        for handler, arguments in self._declared:
            name = handler.__name__.replace("_", "-")
            parser = subparsers.add_parser(
                name, help=handler.__doc__, description=handler.__doc__
            )
            parser.set_defaults(run=handler)
            for flag, kwargs in arguments:
                parser.add_argument(flag, **kwargs)


RAW_TICKETS_ARG = arg("tickets", "raw tickets, as Parquet or headed CSV")
CLEAN_TICKETS_ARG = arg("tickets", "clean tickets, as Parquet or headed CSV")
JOB_FOLDER_ARG = arg("folder", "the job's own folder, for its progress and its outputs")
TABLE_OUTPUT_ARG = arg("output", "the Parquet table to overwrite")
OPTIONAL_OUTPUT_ARG = arg(
    "--output", "a Parquet table to overwrite with all rows; else 20 are shown"
)
TOPIC_ARG = arg("topic", "a folder, or kafka://HOST:PORT/TOPIC")
LOAD_NAME_ARG = arg(
    "--load", "a name for this load; one that is in already is skipped", required=True
)
TRIGGER_INTERVAL_ARG = arg(
    "--every", "keep running, with a micro-batch this often, like '1 minute'"
)

CSV_OUTPUT_ARGS = [
    arg("output", "the folder to overwrite with headed CSV"),
    arg("--single-file", "write one file, through one task", action="store_true"),
]

CLEANING_ARGS = [
    arg(
        "--cutoff",
        "keep only tickets dated after this day",
        type=date.fromisoformat,
        default=DEFAULT_RULES.cutoff,
    ),
    arg("--tags", "the accepted tags, in place of the 21 built in", nargs="+"),
    arg("--vocabulary", "a table with a tag column, in place of --tags"),
]

LOG_ARGS = [
    arg("--rain-log", "daily rainfall", required=True),
    arg("--air-log", "daily PM2.5", required=True),
]

PLACE_ARG = arg("--place", "whose holidays count, in a calendar of several places")
CALENDAR_ARGS = [arg("--holidays", "the holiday calendar", required=True), PLACE_ARG]
CONTEXT_ARGS = [*CALENDAR_ARGS, *LOG_ARGS]

ENRICHMENT_ARGS = [
    arg(
        "--lookback",
        "how many days before a ticket's own count towards its mean rainfall",
        type=int,
        default=DEFAULT_ENRICHMENT.lookback_days,
    ),
    arg(
        "--week",
        "how weeks run",
        choices=["sun_sat", "iso"],
        default=DEFAULT_ENRICHMENT.week,
    ),
    arg(
        "--keep-all",
        "merge no tickets, drop none and fill nothing",
        action="store_true",
    ),
]

PERIOD_ARGS = [
    arg(
        "--start",
        f"the first date; usually {COLLECTION_PERIOD.first}",
        type=date.fromisoformat,
    ),
    arg(
        "--end",
        f"the last date; usually {COLLECTION_PERIOD.last}",
        type=date.fromisoformat,
    ),
]

YEAR_ARGS = [
    arg(
        "--first-year", "the calendar's first year", type=int, default=CALENDAR_YEARS[0]
    ),
    arg("--last-year", "the calendar's last year", type=int, default=CALENDAR_YEARS[1]),
]

RATE_LIMIT_ARG = arg(
    "--rate",
    "live requests per second",
    type=float,
    default=Fetcher.requests_per_second,
)

SERVICE_ARGS = [
    arg("--rain-responses", "a table of recorded rainfall answers"),
    arg("--air-responses", "a table of recorded PM2.5 answers"),
    arg("--answers", "in place of those two, a table that fetch-answers has written"),
    arg(
        "--live",
        "ask the live services in place of recorded answers",
        action="store_true",
    ),
    RATE_LIMIT_ARG,
]


def write_or_show(df: DataFrame, args: Namespace) -> None:
    """Write `df` to the `OPTIONAL_OUTPUT_ARG` path if given, otherwise show its first rows."""
    if args.output:
        write_table(df, args.output)
    else:
        df.show(truncate=False)


def build_cleaning_config(
    spark: SparkSession, args: Namespace
) -> tuple[Vocabulary, CleaningRules]:
    """Build the tag vocabulary and cleaning rules from `CLEANING_ARGS`."""
    rules = CleaningRules(cutoff=args.cutoff)
    if args.vocabulary:
        return read_table(spark, args.vocabulary, ALLOWED_TAGS), rules
    return args.tags or DEFAULT_TAGS, rules


def build_context(args: Namespace) -> Context:
    """Build the context table configuration from `CONTEXT_ARGS`."""
    return Context(args.holidays, args.rain_log, args.air_log, args.place)


def build_enrichment_options(args: Namespace) -> EnrichmentOptions:
    """Build the enrichment options from `ENRICHMENT_ARGS`."""
    options = KEEP_ALL_TICKETS_OPTIONS if args.keep_all else DEFAULT_ENRICHMENT
    return replace(options, lookback_days=args.lookback, week=args.week)


def build_period(args: Namespace) -> Period | None:
    """Build the date range from `PERIOD_ARGS`, or return None if neither bound is given."""
    if args.start is None and args.end is None:
        return None
    return Period(
        args.start or COLLECTION_PERIOD.first, args.end or COLLECTION_PERIOD.last
    )


def build_service(
    spark: SparkSession, args: Namespace, *feeds: Feed, replay: bool = False
) -> Service:
    """Build the feed service from `SERVICE_ARGS`. HTTP requests are sent only with ``--live``."""
    if args.live:
        return LiveService(Fetcher(args.rate))
    if args.answers:
        return load_recorded_service(spark, args.answers)
    responses = {}
    for feed in feeds:
        path = getattr(args, feed.responses.name)
        if path is None:
            raise SystemExit(
                f"give --live or --{feed.responses.name.replace('_', '-')}"
            )
        responses[feed.name] = read_table(spark, path, feed.responses)
    return RecordedService(responses, replay)
