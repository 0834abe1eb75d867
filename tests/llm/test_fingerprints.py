"""Test sketch subtraction and the peeling decoder against exact paragraph set differences."""

import re

from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    values,
    with_conflicting_columns,
)
from ticketgrid.llm.fingerprints import (
    diff_corpora,
    diff_fingerprints,
    diff_texts,
    fingerprint,
)

SPARK_HASH_SEED = 42


def generate_paragraphs(start: int, stop: int) -> str:
    return "\n".join(f"paragraph {number}" for number in range(start, stop))


def paragraphs(text: str | None) -> set[str]:
    return {line.strip(" \t\r") for line in (text or "").split("\n")} - {""}


def marks(paragraph_set: set[str]) -> set[int]:
    """Return the union of the two smallest sentence hashes from each paragraph."""
    min_hashes = set()
    for paragraph in paragraph_set:
        sentences = set(re.split(r"[.!?](?: |\Z)", paragraph)) - {""}
        hashes = {
            xxh64_intdigest(sentence.encode(), SPARK_HASH_SEED) >> 32
            for sentence in sentences
        }
        min_hashes.update(sorted(hashes)[:2])
    return min_hashes


def likeness(*texts: str | None) -> float:
    """Compute the reference similarity of two texts using Python sets."""
    old, new = map(paragraphs, texts)
    partial_overlap = len(marks(old - new) & marks(new - old)) / 3
    return (
        (len(old & new) + partial_overlap) / (len(old | new) - partial_overlap)
        if old | new
        else 1.0
    )


def create_version_pairs(spark, pairs):
    """Build (old, new) text pairs with the expected hashes of removed and added paragraphs."""
    rows = [
        (
            old,
            new,
            [*paragraphs(old) - paragraphs(new)],
            [*paragraphs(new) - paragraphs(old)],
        )
        for old, new in pairs
    ]
    pairs_df = table(
        spark, rows, "old string, new string, gone array<string>, come array<string>"
    )
    digests = {
        c: F.expr(f"sort_array(transform({c}, p -> xxhash64(p)))")
        for c in ("gone", "come")
    }
    return pairs_df.withColumns(digests)


def test_diff_texts_recovers_all_changed_paragraphs_with_retries(spark):
    pairs = [
        (generate_paragraphs(0, size), generate_paragraphs(size // 3, size + size // 4))
        for size in range(0, 200, 7)
    ]
    pairs += [
        (generate_paragraphs(0, 20_000), generate_paragraphs(5_000, 21_000)),
        *zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[1:]),
    ]
    for row in (
        create_version_pairs(spark, pairs)
        .withColumn("diff", diff_texts("old", "new"))
        .collect()
    ):
        assert tuple(row.diff) == (row.gone, row.come, True, likeness(row.old, row.new))


def test_similarity_is_partial_for_revised_paragraph_and_zero_for_replaced(spark):
    def generate_paragraph(*seeds: int) -> str:
        return " ".join(f"{generate_text(seed, 9)}." for seed in seeds)

    revisions = [
        generate_paragraph(*[9 if i == edit_index else i for i in range(5)])
        for edit_index in range(5)
    ]
    pairs = [
        (generate_paragraph(*range(5)), new)
        for new in [*revisions, generate_paragraph(*range(10, 15))]
    ]
    fingerprints_df = create_version_pairs(spark, pairs).withColumns(
        {c: fingerprint(c) for c in ("old", "new")}
    )
    diffs = (
        fingerprints_df.checkpoint()
        .select(diff_fingerprints("old", "new")["likeness"])
        .collect()
    )
    similarities = sorted(value for (value,) in diffs)
    assert similarities == sorted(likeness(*pair) for pair in pairs)
    assert similarities[0] == 0 and all(0 < value < 1 for value in similarities[1:])


def test_diff_corpora_matches_by_id_and_widens_only_failed_sketches(spark):
    old = [
        (1, generate_paragraphs(0, 900)),
        (2, generate_paragraphs(0, 99)),
        (3, "gone"),
        (5, None),
        (6, "a"),
        (6, "a"),
    ]
    new = [
        (1, generate_paragraphs(1, 900)),
        (2, generate_paragraphs(50, 150)),
        (4, "new"),
        (5, ""),
        (6, "b"),
        (None, "x"),
    ]
    old_df, new_df = (
        with_conflicting_columns(table(spark, v, "doc_id long, text string"))
        for v in (old, new)
    )
    rows = diff_corpora(old_df, new_df).orderBy("doc_id").collect()
    assert [
        (row.doc_id, len(row.removed), len(row.added), row.width) for row in rows
    ] == [
        (1, 1, 0, 16),
        (2, 50, 51, 256),
        (3, 1, 0, 16),
        (4, 0, 1, 16),
        (5, 0, 0, 16),
        (6, 1, 1, 16),
    ]
    for row in rows:
        assert row.likeness == likeness(
            dict(old).get(row.doc_id), dict(new).get(row.doc_id)
        )
    assert diff_corpora(old_df.limit(0), new_df.limit(0)).collect() == []


def test_stored_fingerprints_decode_small_diffs_and_flag_large_diffs_incomplete(spark):
    pairs = [
        (generate_paragraphs(0, 5_000), generate_paragraphs(3, 5_002)),
        (generate_paragraphs(0, 500), generate_paragraphs(400, 900)),
        (None, ""),
    ]
    fingerprints_df = create_version_pairs(spark, pairs).withColumns(
        {"a": fingerprint("old"), "b": fingerprint("new")}
    )
    diff_df = fingerprints_df.checkpoint().withColumn(
        "diff", diff_fingerprints("a", "b")
    )
    empty, large_edit, small_edit = diff_df.orderBy(F.length("old")).collect()
    assert tuple(small_edit.diff) == (
        small_edit.gone,
        small_edit.come,
        True,
        4_997 / 5_002,
    )
    assert len(small_edit.a) < 1_700
    assert (large_edit.diff.complete, large_edit.diff.likeness) == (False, None)
    assert tuple(empty.diff) == ([], [], True, 1.0)


def test_diff_is_null_for_mismatched_widths_or_null_fingerprints(spark):
    fingerprints_df = table(spark, [("16", "64"), ("16", None)], "a string, b string")
    assert fingerprints_df.filter(diff_fingerprints("a", "b").isNotNull()).isEmpty()


def test_fingerprints_match_iff_paragraph_sets_match(spark):
    texts = [*EDGE_CASE_TEXTS, "one\ntwo", "two\r\n\n one\none"]
    fingerprints = values(spark, texts, fingerprint("text"))
    for text, text_fingerprint in zip(texts, fingerprints):
        expected_matches = [paragraphs(text) == paragraphs(other) for other in texts]
        assert [text_fingerprint == other for other in fingerprints] == expected_matches


def test_uses_no_python_udfs_and_handles_empty_input(spark):
    diff_df = documents(spark, []).select(
        fingerprint("text"), diff_texts("text", "label")
    )
    assert "Python" not in diff_df._jdf.queryExecution().toString()
    assert diff_df.collect() == []
