"""Readers for the tables in a corpus directory, and the tokenizer files its queries use."""

from pyspark.sql import DataFrame, SparkSession

from ticketgrid.runtime import has_enough_partitions

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``benchmark`` or ``pages``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer partitions than cores. Larger scans are not shuffled."""
    if has_enough_partitions(df):
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents' ``doc_id`` and ``text``, with enough partitions to use every core."""
    return ensure_min_partitions(
        load(spark, data_dir, "documents").select("doc_id", "text")
    )
