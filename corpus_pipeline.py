"""Corpus preprocessing: filter toxic text, deduplicate, decontaminate, redact PII and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory containing the
``documents``, ``labels`` and ``benchmark`` tables. All stages except the last preserve the input
columns, including any extra ones. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketgrid.llm.bpe import BytePairCodec
from ticketgrid.llm.decontamination import drop_contaminated
from ticketgrid.llm.inputs import WORD_TOKENIZER, load, ensure_min_partitions
from ticketgrid.llm.jaccard_join import JaccardJoin
from ticketgrid.llm.personal_data import redact
from ticketgrid.llm.tables import stored
from ticketgrid.llm.toxicity import ToxicityModel
from ticketgrid.llm.vocabularies import read_tokenizer_file


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the labelled documents in ``sf_dir`` and drop rows scoring >= 0.5.

    Each row is scored on its full text only. Rows with null or empty text are kept.
    """
    corpus = ensure_min_partitions(load(spark, sf_dir, "documents"))
    labels = load(spark, sf_dir, "labels")
    model = ToxicityModel.fit(corpus, labels)
    return ensure_min_partitions(docs).filter(model.score("text") < 0.5)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest id in each cluster.

    Repeated rows count as duplicates, as do all null and empty texts. Null ids sort last.
    """
    return JaccardJoin.run(ensure_min_partitions(docs)).survivors()


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows containing ten consecutive words of a benchmark item, or an entire shorter item.

    Each row is matched on its full text only. Rows with null or empty text are kept.
    """
    return drop_contaminated(
        ensure_min_partitions(docs), load(spark, sf_dir, "benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` if present. No rows are dropped.

    Null text stays null and has a null length.
    """
    redacted = ensure_min_partitions(docs).withColumn("text", redact("text"))
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn("n_chars", F.char_length("text").cast("long"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and return ``doc_id``, ``token_ids``, ``decoded`` text and ``n_tokens``.

    Null and empty texts produce no tokens.
    """
    round_trip = BytePairCodec(read_tokenizer_file(WORD_TOKENIZER)).round_trip("text")
    encoded = (
        ensure_min_partitions(docs)
        .select("doc_id", round_trip.alias("coded"))
        .select("doc_id", "coded.*")
    )
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("byte_pair_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order on the documents in ``sf_dir``, materializing each stage's output."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
