"""Queries that run each corpus operator on a data directory, given ``(spark, data_dir)``.

Long outputs are reported as digests, which makes two runs easy to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketgrid.llm.bpe import BytePairCodec
from ticketgrid.llm.decontamination import find_contamination
from ticketgrid.llm.inputs import (
    BYTE_TOKENIZER,
    PIECE_TOKENIZER,
    WORD_TOKENIZER,
    documents,
    load,
    ensure_min_partitions,
)
from ticketgrid.llm.jaccard_join import JaccardJoin
from ticketgrid.llm.main_text import ContentModel, label_by_markup
from ticketgrid.llm.personal_data import BASE_KINDS, find_personal_data
from ticketgrid.llm.quality import QualityModel
from ticketgrid.llm.token_counts import count_tokens
from ticketgrid.llm.token_files import TokenFiles
from ticketgrid.llm.toxicity import ToxicityModel
from ticketgrid.llm.vocabularies import read_tokenizer_file
from ticketgrid.runtime import new_scratch_path

CONTEXT_TOKENS = 4096


def _filter_spans_by_kind(*kinds: str) -> Column:
    return F.filter("found", lambda span: span["kind"].isin(*kinds))


def _format_spans(spans: Column) -> Column:
    formatted = F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return F.array_join(formatted, ",")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list the personal data spans in each document."""
    docs = documents(spark, data_dir)
    return docs.select("doc_id", find_personal_data("text").alias("found")).select(
        "doc_id",
        *[
            F.size(_filter_spans_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ],
        F.sha2(_format_spans(_filter_spans_by_kind(*BASE_KINDS)), 256).alias(
            "base_sha256"
        ),
        _format_spans(F.col("found")).alias("spans"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents similar to it."""
    return JaccardJoin.run(documents(spark, data_dir)).classes()


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to token files, then read them back and summarise each document."""
    docs = load(spark, data_dir, "documents")
    output_dir = new_scratch_path(spark, "token-files")
    files = TokenFiles.write(docs, output_dir, read_tokenizer_file(BYTE_TOKENIZER))
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return files.documents().select("doc_id", "start", "n_tokens", checksum)


def _in_fold(fold: int, n_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _predict_held_out(docs: DataFrame, held_out: Column, score: Column) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a third of the document ids from training."""
    docs = documents(spark, data_dir)
    held_out = _in_fold(1, 3)
    model = QualityModel.fit(docs, load(spark, data_dir, "labels").filter(~held_out))
    return _predict_held_out(docs, held_out, model.score("text"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a fifth of the document ids from training."""
    docs = documents(spark, data_dir)
    held_out = _in_fold(0, 5)
    model = ToxicityModel.fit(docs, load(spark, data_dir, "labels").filter(~held_out))
    return _predict_held_out(docs, held_out, model.score("text"))


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded text."""
    round_trip = BytePairCodec(read_tokenizer_file(WORD_TOKENIZER)).round_trip(
        "text", packed=True
    )
    results = documents(spark, data_dir).select("doc_id", round_trip.alias("coded"))
    return results.select(
        "doc_id",
        F.expr("length(coded.token_ids) div 4").alias("n_tokens"),
        F.sha2("coded.token_ids", 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the context window."""
    n_bytes = F.zeroifnull(F.octet_length("text")).cast("long").alias("n_bytes")
    n_tokens = count_tokens("text", read_tokenizer_file(PIECE_TOKENIZER)).alias(
        "n_tokens"
    )
    counts = documents(spark, data_dir).select("doc_id", n_bytes, n_tokens)
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using a model trained on pages with article markup."""
    pages = ensure_min_partitions(
        load(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    model = ContentModel.fit(label_by_markup(pages))
    texts = pages.select("page_id", "url", model.main_text("html").alias("text"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's verbatim overlap with benchmark items."""
    contamination = find_contamination(
        documents(spark, data_dir), load(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
