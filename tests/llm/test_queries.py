"""Tests corpus queries on sample tables against SQL, reference libraries or held-out labels."""

import hashlib
import html
import re
import struct
import zlib
from itertools import accumulate

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.compare import assert_matches_sql, assert_same_rows
from ticketgrid.llm import queries, queries_sql
from ticketgrid.llm.inputs import BYTE_TOKENIZER, PIECE_TOKENIZER, WORD_TOKENIZER, load
from ticketgrid.llm.personal_data import BASE_KINDS, scan
from ticketgrid.llm.vocabularies import read_tokenizer_file


@pytest.fixture(scope="module")
def sample(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def texts(sample) -> dict[int, str]:
    rows = pq.read_table(f"{sample}/documents.parquet").sort_by("doc_id").to_pylist()
    return {row["doc_id"]: row["text"] or "" for row in rows}


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def test_near_duplicate_classes(spark, sample):
    result_df = queries.near_duplicate_classes(spark, sample)
    assert_matches_sql(result_df, queries_sql.NEAR_DUPLICATE_CLASSES, sample)


def test_benchmark_overlap(spark, sample):
    result_df = queries.benchmark_overlap(spark, sample)
    assert_matches_sql(result_df, queries_sql.BENCHMARK_OVERLAP, sample)


def test_personal_data_spans(spark, sample, texts):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        spans = [f"{kind}:{start}:{end}" for kind, start, end in scan(text)]
        base_spans = [
            [span for span in spans if span.startswith(f"{kind}:")]
            for kind in BASE_KINDS
        ]
        return (
            doc_id,
            *map(len, base_spans),
            sha256(",".join(sum(base_spans, [])).encode()),
            ",".join(spans),
        )

    expected = [build_expected_row(*document) for document in texts.items()]
    assert_same_rows(queries.personal_data_spans(spark, sample), expected)


def test_token_file_round_trip(spark, sample, texts):
    reference = Tokenizer.from_buffer(read_tokenizer_file(BYTE_TOKENIZER))
    sequences = [[*reference.encode(text).ids, 0] for text in texts.values()]
    checksums = [zlib.crc32(pack_token_ids(ids)) for ids in sequences]
    expected = zip(
        texts,
        accumulate(map(len, sequences), initial=0),
        map(len, sequences),
        checksums,
    )
    assert_same_rows(queries.token_file_round_trip(spark, sample), expected)


def test_byte_pair_round_trip(spark, sample, texts):
    reference = Tokenizer.from_buffer(read_tokenizer_file(WORD_TOKENIZER))
    expected = [
        (
            doc_id,
            len(ids),
            sha256(pack_token_ids(ids)),
            sha256(reference.decode(ids, False).encode()),
        )
        for doc_id, ids in (
            (doc_id, reference.encode(text).ids) for doc_id, text in texts.items()
        )
    ]
    assert_same_rows(queries.byte_pair_round_trip(spark, sample), expected)


def test_token_counts(spark, sample, texts):
    reference = SentencePieceProcessor(model_proto=read_tokenizer_file(PIECE_TOKENIZER))
    counts = {doc_id: len(reference.encode(text)) for doc_id, text in texts.items()}
    expected = [
        (doc_id, len(texts[doc_id].encode()), n, n > 4096)
        for doc_id, n in counts.items()
    ]
    assert_same_rows(queries.token_counts(spark, sample), expected)


def test_page_main_texts(spark, sample):
    def build_expected_row(page_id: int, url: str, page_html: str) -> tuple:
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page_html, re.S)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(part).split()) for part in blocks))
        )
        return page_id, url, text, len(text)

    expected = [
        build_expected_row(*page) for page in load(spark, sample, "pages").collect()
    ]
    assert_same_rows(queries.page_main_texts(spark, sample), expected)


@pytest.mark.parametrize(
    ("query", "label", "fold", "folds"),
    [
        (queries.quality_scores, "quality", 1, 3),
        (queries.toxicity_scores, "toxic", 0, 5),
    ],
)
def test_per_class_recall_on_held_out_documents(
    spark, data_root, query, label, fold, folds
):
    data_dir = str(data_root / "sf0.1")
    rows = (
        query(spark, data_dir)
        .join(load(spark, data_dir, "labels"), "doc_id", "left")
        .collect()
    )
    assert len(rows) == load(spark, data_dir, "documents").count()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % folds == fold) for row in rows
    )
    for value in (0, 1):
        correct = [
            row.predicted == value
            for row in rows
            if row.held_out and row[label] == value
        ]
        assert sum(correct) >= 0.9 * len(correct) > 0


@pytest.mark.parametrize(
    ("query", "held_out"),
    [(queries.quality_scores, "% 3 = 1"), (queries.toxicity_scores, "% 5 = 0")],
)
def test_held_out_labels_do_not_leak_into_scores(
    spark, sample, tmp_path, query, held_out
):
    is_held_out = f"crc32(string(doc_id)) {held_out}"
    flipped = {
        c: F.expr(f"if({is_held_out}, 1 - {c}, {c})") for c in ("quality", "toxic")
    }
    load(spark, sample, "labels").withColumns(flipped).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    load(spark, sample, "documents").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_same_rows(query(spark, str(tmp_path)), query(spark, sample))
