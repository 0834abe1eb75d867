"""Test each CLI command on a small synthetic corpus."""

import pytest

from tests.compare import assert_same_rows
from tests.llm.corpus import documents, table
from ticketgrid.llm.cli import main
from ticketgrid.llm.inputs import BYTE_TOKENIZER


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    docs = documents(spark, ["a copy", "a copy", "the question", None])
    docs.withColumn("html", docs["text"]).write.parquet(f"{path}/docs")
    labels = table(
        spark, [(0, 1, 0), (2, 0, 1)], "doc_id bigint, quality int, toxic int"
    )
    labels.write.parquet(f"{path}/labels")
    table(spark, [(1, "question")], "item_id bigint, text string").write.parquet(
        f"{path}/items"
    )
    return str(path)


@pytest.mark.parametrize(
    ("line", "column", "rows"),
    [
        ("extract-text", "text", 4),
        ("score-quality --labels {}/labels", "quality_score", 4),
        ("score-toxicity --labels {}/labels", "toxicity_score", 4),
        ("find-duplicates --threshold 0.9 --drop", "text", 3),
        ("find-leaks --benchmark {}/items", "n_hit", 4),
        ("find-leaks --benchmark {}/items --drop", "text", 3),
        ("redact", "text", 4),
        ("fingerprint", "fingerprint", 4),
        ("compare-versions {}/docs", "likeness", 4),
        ("count-tokens", "n_tokens", 4),
        ("encode", "token_ids", 4),
        ("write-tokens", "levels", 1),
    ],
)
def test_command_writes_output_table(spark, folder, tmp_path, line, column, rows):
    main([*line.format(folder).split(), f"{folder}/docs", f"{tmp_path}/out"])
    output_df = spark.read.parquet(
        f"{tmp_path}/out" + "/segments" * (line == "write-tokens")
    )
    assert output_df.select(column).count() == rows


def test_token_encoding_and_storage_round_trip(spark, folder, tmp_path):
    def run_command(
        command: str, input_path: str, output_name: str, *options: str
    ) -> str:
        main([command, input_path, f"{tmp_path}/{output_name}", *options])
        return f"{tmp_path}/{output_name}"

    encoded_path = run_command(
        "encode", f"{folder}/docs", "encoded", "--tokenizer", BYTE_TOKENIZER
    )
    decoded_path = run_command(
        "decode", encoded_path, "decoded", "--tokenizer", BYTE_TOKENIZER
    )
    rows = spark.read.parquet(decoded_path).orderBy("doc_id").collect()
    assert [row.decoded for row in rows] == [row.text or "" for row in rows]

    tokens_path = run_command("write-tokens", f"{folder}/docs", "files")
    token_counts = spark.read.parquet(
        run_command("read-tokens", tokens_path, "whole")
    ).select("doc_id", "n_tokens")
    assert_same_rows(
        token_counts, [(row.doc_id, len(row.token_ids) + 1) for row in rows]
    )
    spark.range(1, 100, 2).toDF("position").write.parquet(f"{tmp_path}/odd")
    selected_path = run_command(
        "read-tokens", tokens_path, "picked", "--positions", f"{tmp_path}/odd"
    )
    token_stream = [token for row in rows for token in [*row.token_ids, 0]]
    assert_same_rows(
        spark.read.parquet(selected_path), list(enumerate(token_stream))[1::2]
    )
