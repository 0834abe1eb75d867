"""Commands for label preparation, model training and scoring."""

from argparse import Namespace
from dataclasses import replace

from pyspark.sql import SparkSession

from ticketgrid.cli.arguments import (
    CLEAN_TICKETS_ARG,
    CONTEXT_ARGS,
    TABLE_OUTPUT_ARG,
    CommandGroup,
    arg,
    build_context,
)
from ticketgrid.config import DEFAULT_TAGS
from ticketgrid.models import tags as tag_model
from ticketgrid.models import volume
from ticketgrid.operators import tags
from ticketgrid.plans.features import write_panel
from ticketgrid.results import JobResult
from ticketgrid.schemas import FEATURES, PANEL, STAGED_TICKETS, TAG_VOCABULARY
from ticketgrid.sources.tables import read_table, write_table

commands = CommandGroup()

_FEATURES = arg("features", "a feature table, as Parquet or headed CSV")
_PANEL = arg("panel", "a table of cell-days, as the panel command writes it")
_MODEL = arg("model", "the folder of the saved model")


@commands.taking(CLEAN_TICKETS_ARG, TABLE_OUTPUT_ARG)
def learn_vocabulary(spark: SparkSession, args: Namespace) -> None:
    """Build and save a tag vocabulary from clean tickets, most frequent tag first."""
    write_table(
        tags.learn_vocabulary(read_table(spark, args.tickets, STAGED_TICKETS)),
        args.output,
    )


@commands.taking(
    CLEAN_TICKETS_ARG, arg("vocabulary", "a saved vocabulary"), TABLE_OUTPUT_ARG
)
def encode_tags(spark: SparkSession, args: Namespace) -> None:
    """Multi-hot encode each ticket's tags using a saved vocabulary."""
    tickets_df = read_table(spark, args.tickets, STAGED_TICKETS)
    vocabulary_df = read_table(spark, args.vocabulary, TAG_VOCABULARY)
    write_table(tags.multi_hot_encode(tickets_df, vocabulary_df), args.output)


@commands.taking(
    _FEATURES, _MODEL, arg("--tags", "the tags, if not the 21 built in", nargs="+")
)
def train_tags(spark: SparkSession, args: Namespace) -> JobResult:
    """Train and save the complaint type model, and report its held-out log loss."""
    features_df = read_table(spark, args.features, FEATURES)
    return tag_model.train_and_evaluate(
        features_df, args.tags or DEFAULT_TAGS, args.model
    )


@commands.taking(_FEATURES, _MODEL, TABLE_OUTPUT_ARG)
def predict_tags(spark: SparkSession, args: Namespace) -> None:
    """Predict the probability of every tag for each feature row."""
    features_df = read_table(
        spark, args.features, replace(FEATURES, optional=("type_array",))
    )
    write_table(tag_model.predict(features_df, args.model), args.output)


@commands.taking(CLEAN_TICKETS_ARG, TABLE_OUTPUT_ARG, *CONTEXT_ARGS)
def panel(spark: SparkSession, args: Namespace) -> JobResult:
    """Write ticket counts and context per cell and day, including days with no tickets."""
    return write_panel(spark, args.tickets, build_context(args), args.output)


@commands.taking(_PANEL, _MODEL)
def train_volume(spark: SparkSession, args: Namespace) -> JobResult:
    """Train and save the daily ticket volume model, and report its held-out error."""
    return volume.train_and_evaluate(read_table(spark, args.panel, PANEL), args.model)


@commands.taking(_PANEL, _MODEL, TABLE_OUTPUT_ARG)
def predict_volume(spark: SparkSession, args: Namespace) -> None:
    """Predict the ticket count for each cell and day."""
    panel_df = read_table(spark, args.panel, replace(PANEL, optional=("n_tickets",)))
    write_table(volume.predict(panel_df, args.model), args.output)
