"""End-to-end pipeline tests on a corpus with known cases. Toxic words and PII are synthetic."""

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_long_text,
    generate_text,
    table,
    with_conflicting_columns,
)
from ticketgrid.llm.inputs import WORD_TOKENIZER
from ticketgrid.llm.vocabularies import read_tokenizer_file

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
CLEAN_TEXTS = [generate_text(seed, 120) for seed in range(100)]
TOXIC_TEXTS = [
    f"{generate_text(n, 60)} grobnik {generate_text(n + 500, 60)} zwarf grobnik"
    for n in range(100, 130)
]
BENCHMARK_QUESTION = generate_text(900, 30, vocabulary=10**6)
PII_TEXT = f"{generate_text(901, 80)} mail jo@example.org"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    texts = [
        *CLEAN_TEXTS,
        *TOXIC_TEXTS,
        PII_TEXT,
        CLEAN_TEXTS[0],
        CLEAN_TEXTS[1] + " more",
        f"{generate_text(902, 50)} {BENCHMARK_QUESTION}",
    ]
    rows = [(doc_id, text, "en", "web", len(text)) for doc_id, text in enumerate(texts)]
    labels = [(doc_id, int(doc_id >= 100)) for doc_id in range(20, 120)]
    table(spark, rows, DOCUMENTS_SCHEMA).write.parquet(f"{path}/documents.parquet")
    table(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{path}/labels.parquet"
    )
    benchmark_df = table(
        spark, [(1, BENCHMARK_QUESTION)], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_pipeline_filters_redacts_and_encodes_documents(spark, folder):
    reference = Tokenizer.from_buffer(read_tokenizer_file(WORD_TOKENIZER))
    retained_docs = [
        *enumerate(CLEAN_TEXTS),
        (130, PII_TEXT.replace("jo@example.org", "[EMAIL]")),
    ]
    expected = [(doc_id, reference.encode(text).ids) for doc_id, text in retained_docs]
    assert_same_rows(
        corpus_pipeline.run(spark, folder).select("doc_id", "token_ids"), expected
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(spark, folder, name, stage):
    texts = [*EDGE_CASE_TEXTS, generate_long_text()]
    rows = [
        (i, t, None, None, None if t is None else len(t)) for i, t in enumerate(texts)
    ]
    rows += [rows[4], (None, "no id", None, None, 5)]
    docs_df = with_conflicting_columns(table(spark, rows, DOCUMENTS_SCHEMA))
    result_df = stage(spark, docs_df, folder)
    if name == "byte_pair_encoding":
        assert_same_rows(result_df.select("doc_id"), docs_df.select("doc_id"))
        assert_same_rows(
            result_df.filter("n_tokens = 0").select("doc_id"), zip(range(4))
        )
    elif name == "near_duplicates":
        retained_df = docs_df.filter("doc_id IS NULL OR doc_id NOT IN (1, 2, 3, 14)")
        assert_same_rows(result_df, retained_df.distinct())
    else:
        assert_same_rows(result_df, docs_df)
    assert name == "byte_pair_encoding" or result_df.dtypes == docs_df.dtypes
    assert stage(spark, documents(spark, []), folder).collect() == []
