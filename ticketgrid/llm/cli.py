"""Corpus processing commands. Each runs one operator on Parquet input and writes a new table."""

from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import Column, SparkSession

from ticketgrid.cli.arguments import Argument, CommandGroup, arg
from ticketgrid.llm import fingerprints, personal_data, token_counts
from ticketgrid.llm.bpe import BytePairCodec
from ticketgrid.llm.decontamination import (
    SearchOptions,
    drop_contaminated,
    find_contamination,
)
from ticketgrid.llm.inputs import BYTE_TOKENIZER, PIECE_TOKENIZER, WORD_TOKENIZER
from ticketgrid.llm.jaccard_join import JaccardJoin, JoinOptions
from ticketgrid.llm.main_text import ContentModel, label_by_markup
from ticketgrid.llm.quality import QualityModel
from ticketgrid.llm.token_files import TokenFiles
from ticketgrid.llm.toxicity import ToxicityModel
from ticketgrid.llm.vocabularies import read_tokenizer_file
from ticketgrid.runtime import get_spark_submit_session

commands = CommandGroup()

_OUTPUT_ARG = arg("output", "the table to create")
_DOCUMENT_ARGS = [arg("input", "documents, with doc_id and text"), _OUTPUT_ARG]
_DROP_ARG = arg(
    "--drop", "write the documents that stay, not the findings", action="store_true"
)


def _tokenizer(default: str) -> Argument:
    return arg(
        "--tokenizer", "an absolute path, or a file in $TOKENIZER_DIR", default=default
    )


def _write_with_column(
    spark: SparkSession, args: Namespace, name: str, column: Column
) -> None:
    spark.read.parquet(args.input).withColumn(name, column).write.parquet(args.output)


@commands.taking(arg("input", "pages, with html"), _OUTPUT_ARG)
def extract_text(spark: SparkSession, args: Namespace) -> None:
    """Replace each page's HTML with its extracted main text."""
    pages = spark.read.parquet(args.input)
    text = ContentModel.fit(label_by_markup(pages)).main_text("html")
    pages.withColumn("text", text).drop("html").write.parquet(args.output)


@commands.taking(
    *_DOCUMENT_ARGS, arg("--labels", "doc_id and quality, 0 or 1", required=True)
)
def score_quality(spark: SparkSession, args: Namespace) -> None:
    """Add each document's probability of being high quality."""
    model = QualityModel.fit(
        spark.read.parquet(args.input), spark.read.parquet(args.labels)
    )
    _write_with_column(spark, args, "quality_score", model.score("text"))


@commands.taking(
    *_DOCUMENT_ARGS, arg("--labels", "doc_id and toxic, 0 or 1", required=True)
)
def score_toxicity(spark: SparkSession, args: Namespace) -> None:
    """Add each document's probability of being toxic."""
    model = ToxicityModel.fit(
        spark.read.parquet(args.input), spark.read.parquet(args.labels)
    )
    _write_with_column(spark, args, "toxicity_score", model.score("text"))


@commands.taking(
    *_DOCUMENT_ARGS,
    arg(
        "--threshold",
        "the least Jaccard similarity",
        type=float,
        default=JoinOptions.threshold,
    ),
    _DROP_ARG,
)
def find_duplicates(spark: SparkSession, args: Namespace) -> None:
    """Group exact duplicates and near-duplicates."""
    join = JaccardJoin.run(spark.read.parquet(args.input), JoinOptions(args.threshold))
    (join.survivors() if args.drop else join.classes()).write.parquet(args.output)


@commands.taking(
    *_DOCUMENT_ARGS,
    arg("--benchmark", "items, with item_id and text", required=True),
    arg(
        "--window",
        "the fewest words that count",
        type=int,
        default=SearchOptions.window,
    ),
    _DROP_ARG,
)
def find_leaks(spark: SparkSession, args: Namespace) -> None:
    """Detect benchmark contamination in each document."""
    search = drop_contaminated if args.drop else find_contamination
    tables = spark.read.parquet(args.input), spark.read.parquet(args.benchmark)
    search(*tables, SearchOptions(args.window)).write.parquet(args.output)


@commands.taking(*_DOCUMENT_ARGS)
def redact(spark: SparkSession, args: Namespace) -> None:
    """Replace personal data (PII) with placeholders."""
    _write_with_column(spark, args, "text", personal_data.redact("text"))


@commands.taking(*_DOCUMENT_ARGS)
def fingerprint(spark: SparkSession, args: Namespace) -> None:
    """Add a fingerprint of each document's paragraphs for diffing against later versions."""
    _write_with_column(spark, args, "fingerprint", fingerprints.fingerprint("text"))


@commands.taking(arg("old", "an earlier version of the documents"), *_DOCUMENT_ARGS)
def compare_versions(spark: SparkSession, args: Namespace) -> None:
    """List the digests of the paragraphs removed from and added to each document."""
    versions = spark.read.parquet(args.old), spark.read.parquet(args.input)
    fingerprints.diff_corpora(*versions).write.parquet(args.output)


@commands.taking(*_DOCUMENT_ARGS, _tokenizer(PIECE_TOKENIZER))
def count_tokens(spark: SparkSession, args: Namespace) -> None:
    """Add each document's token count."""
    model = read_tokenizer_file(args.tokenizer)
    _write_with_column(
        spark, args, "n_tokens", token_counts.count_tokens("text", model)
    )


@commands.taking(*_DOCUMENT_ARGS, _tokenizer(WORD_TOKENIZER))
def encode(spark: SparkSession, args: Namespace) -> None:
    """Add each document's token ids."""
    codec = BytePairCodec(read_tokenizer_file(args.tokenizer))
    _write_with_column(spark, args, "token_ids", codec.encode("text"))


@commands.taking(
    arg("input", "rows with token_ids"), _OUTPUT_ARG, _tokenizer(WORD_TOKENIZER)
)
def decode(spark: SparkSession, args: Namespace) -> None:
    """Add the text decoded from each row's token ids."""
    codec = BytePairCodec(read_tokenizer_file(args.tokenizer))
    _write_with_column(spark, args, "decoded", codec.decode("token_ids"))


@commands.taking(
    *_DOCUMENT_ARGS,
    _tokenizer(BYTE_TOKENIZER),
    arg("--end-id", "the id that follows each document", type=int, default=0),
)
def write_tokens(spark: SparkSession, args: Namespace) -> None:
    """Write the corpus as a single stream of token ids that supports random access."""
    tokenizer = read_tokenizer_file(args.tokenizer)
    TokenFiles.write(
        spark.read.parquet(args.input), args.output, tokenizer, args.end_id
    )


@commands.taking(
    arg("input", "a folder made by write-tokens"),
    _OUTPUT_ARG,
    arg("--positions", "a table with a position column, to read only those tokens"),
)
def read_tokens(spark: SparkSession, args: Namespace) -> None:
    """Read token files, either by document or at the given stream positions."""
    files = TokenFiles(spark, args.input)
    if args.positions:
        files.tokens_at(spark.read.parquet(args.positions)).write.parquet(args.output)
    else:
        files.documents().write.parquet(args.output)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = ArgumentParser(prog="ticketgrid.llm", description=__doc__)
    commands.add_to(
        parser.add_subparsers(metavar="COMMAND", dest="command", required=True)
    )
    args = parser.parse_args(argv)
    args.run(
        SparkSession.getActiveSession()
        or get_spark_submit_session(f"corpus {args.command}"),
        args,
    )
