"""Test suffix-array decontamination against a brute-force sliding-window search."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_long_text,
    generate_text,
    table,
)
from ticketgrid.llm.decontamination import (
    SearchOptions,
    drop_contaminated,
    find_contamination,
)
from ticketgrid.llm.suffix_array import SuffixArray

BENCHMARK_SCHEMA = "item_id bigint, text string"


def words(text: str | None) -> list[bytes]:
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def brute_force_overlap(text: str | None, items: list[tuple], window: int) -> tuple:
    doc_words = words(text)
    matched_positions = set()
    item_ids = set()
    longest_match = 0
    for item_id, item_words in (
        (item_id, words(item_text)) for item_id, item_text in items
    ):
        for start in range(len(doc_words)):
            for offset in (
                i for i, word in enumerate(item_words) if word == doc_words[start]
            ):
                pairs = zip(
                    doc_words[start : start + len(item_words)], item_words[offset:]
                )
                length = [*(a == b for a, b in pairs), False].index(False)
                if length >= min(window, len(item_words)):
                    matched_positions.update(range(start, start + length))
                    item_ids.add("" if item_id is None else str(item_id))
                    longest_match = max(longest_match, length)
    return len(doc_words), len(matched_positions), longest_match, sorted(item_ids)


@settings(max_examples=200)
@given(st.lists(st.sampled_from([0, 1, 2, 2**30]), max_size=60))
def test_suffixes_are_sorted(ids):
    ids = [*ids, 0]
    order = SuffixArray(np.array(ids), depth=64).order.tolist()
    suffixes = [(ids[start:] + [0] * 64)[:64] for start in order]
    assert sorted(order) == list(range(len(ids))) and suffixes == sorted(suffixes)


@pytest.mark.parametrize(
    "options", [SearchOptions(5), SearchOptions(5, 500, shard_bytes=300)]
)
def test_overlaps_match_brute_force_across_block_and_shard_sizes(spark, options):
    rng = random.Random(2)

    def generate_random_text(length: int) -> str:
        return "".join(
            rng.choice(["a ", "B, ", "b\n", "é-", "É_"]) for _ in range(length)
        )

    items = [(number, generate_random_text(rng.randint(3, 30))) for number in range(25)]
    items += [
        items[0],
        (3, "Again, same"),
        (None, "x"),
        (90, None),
        (91, "..."),
        (92, "a " * 12),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 50,
        items[1][1],
        *[generate_random_text(size) for size in range(80)],
    ]
    contamination = find_contamination(
        documents(spark, texts), table(spark, items, BENCHMARK_SCHEMA), options
    )
    for text, row in zip(texts, contamination.orderBy("doc_id").collect(), strict=True):
        assert tuple(row)[1:5] == brute_force_overlap(text, items, options.window)
        for start, end, item_id, offset in row.matches:
            sources = [
                words(item)
                for source_id, item in items
                if str(source_id) == (item_id or "None")
            ]
            assert words(text)[start:end] in [
                item[offset : offset + end - start] for item in sources
            ]


def test_long_and_repetitive_texts_are_fully_searched(spark):
    long_item = generate_text(-7, 3000, vocabulary=10**6)
    items = table(spark, [(1, long_item), (2, "la " * 20)], BENCHMARK_SCHEMA)
    contamination = find_contamination(
        documents(spark, [f"{generate_long_text()} {long_item}", "la " * 50_000]), items
    )
    expected = [(503_000, 3000, 3000, ["1"]), (50_000, 50_000, 20, ["2"])]
    assert_same_rows(
        contamination.select("n_words", "n_hit", "longest_match", "item_ids"), expected
    )


def test_drops_only_rows_matching_a_full_window(spark):
    item = "one two three four five six seven eight nine ten eleven"
    texts = [*EDGE_CASE_TEXTS, item[:-11], "ten eleven", f"Quote: {item[4:].upper()}!"]
    docs = documents(spark, texts).replace(1, None, "doc_id")
    docs = docs.union(docs)
    decontaminated = drop_contaminated(
        docs, table(spark, [(1, item)], BENCHMARK_SCHEMA)
    )
    assert decontaminated.dtypes == docs.dtypes
    assert_same_rows(decontaminated, docs.filter(f"NOT doc_id <=> {len(texts) - 1}"))


def test_handles_empty_documents_or_benchmark(spark):
    docs = documents(spark, ["some text", None])
    items = table(spark, [(1, "text")], BENCHMARK_SCHEMA)
    assert_same_rows(drop_contaminated(docs, items.limit(0)), docs)
    assert find_contamination(documents(spark, []), items).collect() == []
