"""Tests for directly addressable codes and the token files encoded with them."""

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_long_text,
    generate_text,
    table,
    with_conflicting_columns,
)
from ticketgrid.llm import addressable_codes as codes
from ticketgrid.llm.inputs import BYTE_TOKENIZER
from ticketgrid.llm.token_files import TokenFiles
from ticketgrid.llm.vocabularies import read_tokenizer_file


@pytest.mark.parametrize(
    "chunk_bits", [codes.CHUNK_BITS, (8,) * 4, (1, 1, 2, 4, 8, 8, 8)]
)
@pytest.mark.parametrize("size", [0, 1, 63, 512, 513, 5000])
def test_values_round_trip_through_decode_and_random_access(chunk_bits, size):
    rng = np.random.default_rng(size)
    values = (rng.integers(2**32, size=size) >> rng.integers(33, size=size)).astype(
        np.uint32
    )
    levels = codes.encode(values, chunk_bits)
    indices = rng.permutation(size)
    assert codes.decode(levels).tolist() == values.tolist()
    assert codes.access(levels, indices).tolist() == values[indices].tolist()


def test_small_values_use_one_level_and_invalid_chunk_bits_are_rejected():
    assert codes.encode(np.arange(200, dtype=np.uint32)) == [
        (8, 200, bytes(range(200)), b"", b"")
    ]
    with pytest.raises(ValueError, match="add up to 32"):
        codes.validate_chunk_bits((8, 8, 3))


def test_token_stream_contains_all_documents_in_id_order(spark, configure, tmp_path):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    texts = [
        *EDGE_CASE_TEXTS,
        generate_long_text(),
        *[generate_text(seed, 40) for seed in range(100)],
    ]
    rows = [((37 * i) % 1000 - 500, text) for i, text in enumerate(texts)]
    rows += [rows[20], (None, "no id")]
    tokenizer_bytes = read_tokenizer_file(BYTE_TOKENIZER)
    docs_df = with_conflicting_columns(table(spark, rows, "doc_id bigint, text string"))
    token_files = TokenFiles.write(docs_df, str(tmp_path), tokenizer_bytes)

    reference, stream, expected = Tokenizer.from_buffer(tokenizer_bytes), [], []
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is not None, row[0])):
        ids = [*reference.encode(text or "", add_special_tokens=False).ids, 0]
        expected.append((doc_id, len(stream), len(ids), np.array(ids, "<u4").tobytes()))
        stream += ids
    assert (
        list(map(tuple, token_files.documents().orderBy("start").collect())) == expected
    )

    valid_positions = [*range(0, len(stream), 997), len(stream) - 1]
    positions_df = table(
        spark, zip([*valid_positions, 0, -1, len(stream), None]), "position bigint"
    )
    actual = TokenFiles(spark, str(tmp_path)).tokens_at(positions_df).collect()
    assert sorted(map(tuple, actual)) == [(pos, stream[pos]) for pos in valid_positions]


def test_empty_corpus_writes_empty_files_and_overwrite_fails(spark, tmp_path):
    write_args = (
        documents(spark, []),
        str(tmp_path),
        read_tokenizer_file(BYTE_TOKENIZER),
    )
    assert TokenFiles.write(*write_args).documents().collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        TokenFiles.write(*write_args)
