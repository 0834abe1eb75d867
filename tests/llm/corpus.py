"""Small synthetic corpora and edge cases that every operator must handle."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "row",
    "found",
    "digest",
    "node",
    "label",
    "score",
    "matches",
    "class_id",
    "n_words",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "x",
    "Two  spaces,\ttab\r\nand CRLF.  \n\n  End  ",
    "It's John's, isn't it? We'll've 1234567 ... done!?",
    "Ünïcödé ÉCOLE straße ΟΔΥΣΣΕΥΣ İstanbul é ́ ﬁ",
    "ภาษาไทยไม่มีช่องว่าง 日本語のテキスト \U0001f600\U0001f469‍\U0001f4bb \U00010437",
    "no break   wide　space  line \x85next \x1cfile \x00nul ▁mark",
    "a<|endoftext|>b \n\n<|endoftext|> <|startoftext|><|ENDOFTEXT|> <s> </s> <unk> <0x41> </w>",
    "a" * 30_000,
    " " * 5_000 + "!" * 5_000,
    "same words again " * 20,
    "same words again " * 20,
]


def generate_text(seed: int, num_words: int, vocabulary: int = 3000) -> str:
    """Generate synthetic text with a long-tailed word frequency distribution."""
    rng = random.Random(seed)
    return " ".join(
        generate_word(int(vocabulary ** rng.random())) for _ in range(num_words)
    )


def generate_word(number: int) -> str:
    """Map a number to a pronounceable word."""
    return "".join(
        "ba de ki lo mu na pe ri so tu".split()[int(digit)] for digit in str(number)
    )


def generate_long_text() -> str:
    """Generate a text longer than any slice passed to a kernel."""
    return "\n".join(generate_text(seed, 100) for seed in range(5_000))


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame with two partitions from the given rows."""
    names = [column.split()[0] for column in schema.split(", ")]
    columns = list(zip(*rows)) or [()] * len(names)
    arrow_table = pa.table(dict(zip(names, map(list, columns))))
    return spark.createDataFrame(arrow_table, schema).repartition(2)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build documents with ids from 0, plus columns that collide with internal column names."""
    return with_conflicting_columns(
        table(spark, enumerate(texts), "doc_id bigint, text string")
    )


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add each column in `CONFLICTING_COLUMNS`, with its name as a literal value."""
    return docs.selectExpr(
        "*", *[f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS]
    )


def values(
    spark: SparkSession, texts: Iterable[str | None], expression: Column
) -> list:
    """Evaluate an expression on the ``text`` column for each text, preserving input order."""
    result = documents(spark, texts).select("doc_id", expression.alias("value"))
    return result.toArrow().sort_by("doc_id")["value"].to_pylist()
