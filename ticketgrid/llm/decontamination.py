"""Benchmark contamination detection in training documents, using a suffix array per corpus shard.

Every suffix of every benchmark item is binary-searched in every shard, which yields the longest
exact matches and their positions. A match must span at least `window` words, or an entire item if
the item is shorter. The corpus is never shuffled: the benchmark is sent to the shards in blocks of
bounded size, with one pass over the corpus per block.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Null
documents and items have no words. Item ids are compared as strings, with null treated as the empty
string, so rows that share an id count as one item. Documents are checked per row, regardless of id.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketgrid.llm.kernels import SLICE_BYTES, apply_kernel, sanitize_text
from ticketgrid.llm.pieces import WORD_BYTES, Pieces, as_list, split_words
from ticketgrid.llm.suffix_array import SuffixArray
from ticketgrid.llm.tables import stored

_OVERLAP_SCHEMA = (
    "struct<n_words: bigint, item_ids: array<string>, "
    "matches: array<struct<start: bigint, end: bigint, item_id: string, item_start: bigint>>>"
)


@dataclass(frozen=True)
class SearchOptions:
    """Minimum match length in words (`window`), and benchmark block and shard sizes in bytes."""

    window: int = 10
    block_bytes: int = 8 * 2**20
    shard_bytes: int = SLICE_BYTES


def _words(texts: pa.Array) -> Pieces:
    return split_words(pc.ascii_lower(texts), WORD_BYTES)


def _insert_terminators(words: Pieces, ids: np.ndarray, terminator: int) -> np.ndarray:
    return np.insert(ids, words.bounds[1:], terminator)


def _text_offsets(words: Pieces) -> np.ndarray:
    """Return each text's start offset after `_insert_terminators`, plus the final end offset."""
    return words.bounds + np.arange(len(words.bounds))


class _BenchmarkBlock:
    """A block of benchmark items and their suffixes that are long enough to match."""

    def __init__(self, items: pa.Table, window: int):
        self.item_ids = items["item_id"].combine_chunks()
        self.words = words = _words(items["text"].combine_chunks())
        item_idx = words.owners
        positions = np.arange(len(words.codes))
        min_lengths = np.minimum(words.counts, window)[item_idx]
        in_bounds = positions + min_lengths <= words.bounds[item_idx + 1]
        self.starts = (positions + item_idx)[in_bounds]
        self.shortest = min_lengths[in_bounds]

    def _search(self, docs: Pieces) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        shard_codes = pc.add(
            pc.index_in(self.words.distinct, docs.distinct), 1
        ).fill_null(-1)
        query = _insert_terminators(
            self.words, shard_codes.to_numpy()[self.words.codes], -1
        )
        depth = self.words.counts.max(initial=1)
        suffix_array = SuffixArray(_insert_terminators(docs, docs.codes + 1, 0), depth)
        return suffix_array.matches(query, self.starts, self.shortest)

    def overlaps(self, texts: pa.Array) -> pa.Array:
        """Compute the overlap between each text in a shard and this block's items."""
        docs = _words(texts)
        doc_offsets = _text_offsets(docs)
        item_offsets = _text_offsets(self.words)
        max_lengths, query_starts = np.zeros((2, doc_offsets[-1]), dtype=np.int64)
        items_by_doc: dict[int, set[str]] = defaultdict(set)
        for length, suffix_starts, positions in self._search(docs):
            max_lengths[positions], query_starts[positions] = length, suffix_starts[0]
            items = as_list(
                self.item_ids.take(
                    np.searchsorted(item_offsets, suffix_starts, "right") - 1
                )
            )
            for doc in np.unique(
                np.searchsorted(doc_offsets, positions, "right") - 1
            ).tolist():
                items_by_doc[doc].update(items)

        starts = np.flatnonzero(max_lengths)
        running_max_end = np.maximum.accumulate(starts + max_lengths[starts])
        starts = starts[np.diff(running_max_end, prepend=0) > 0]
        item_idx = np.searchsorted(item_offsets, query_starts[starts], "right") - 1
        start_in_doc = (
            starts - doc_offsets[np.searchsorted(doc_offsets, starts, "right") - 1]
        )
        start_in_item = query_starts[starts] - item_offsets[item_idx]
        matches = pa.StructArray.from_arrays(
            [
                start_in_doc,
                start_in_doc + max_lengths[starts],
                self.item_ids.take(item_idx),
                start_in_item,
            ],
            ["start", "end", "item_id", "item_start"],
        )
        item_ids = [list(items_by_doc.get(doc, ())) for doc in range(len(texts))]
        match_offsets = pa.array(np.searchsorted(starts, doc_offsets), pa.int32())
        fields = {
            "n_words": docs.counts,
            "item_ids": pa.array(item_ids, pa.list_(pa.string())),
            "matches": pa.ListArray.from_arrays(match_offsets, matches),
        }
        return pa.StructArray.from_arrays(fields.values(), list(fields))


def _iter_block_overlaps(
    benchmark: DataFrame, text_col: str, options: SearchOptions
) -> Iterator[Column]:
    """Yield the overlap of `text_col` with each benchmark block. There is always at least one."""
    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id")
    items = benchmark.select(item_id, sanitize_text("text").alias("text")).distinct()
    (total_bytes,) = items.agg(
        F.sum(F.octet_length("text") + F.octet_length("item_id"))
    ).first()
    n_blocks = math.ceil((total_bytes or 1) / options.block_bytes)
    for block_idx in range(n_blocks):
        block = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block_idx
        )
        sorted_items = block.toArrow().sort_by(
            [("item_id", "ascending"), ("text", "ascending")]
        )
        yield _compute_block_overlap(
            text_col, _BenchmarkBlock(sorted_items, options.window), options
        )


def _compute_block_overlap(
    text_col: str, block: _BenchmarkBlock, options: SearchOptions
) -> Column:
    return apply_kernel(
        sanitize_text(text_col),
        lambda: block.overlaps,
        _OVERLAP_SCHEMA,
        options.shard_bytes,
    )


def _with_overlap(
    docs: DataFrame, benchmark: DataFrame, options: SearchOptions
) -> DataFrame:
    """Return each input row as a ``row`` struct, with ``n_words``, ``item_ids`` and ``matches``."""
    overlaps = _iter_block_overlaps(benchmark, "row.text", options)
    df = docs.select(F.struct("*").alias("row"))
    df = df.select("row", next(overlaps).alias("found")).select("row", "found.*")
    for overlap in overlaps:
        # Materialize the previous pass so that each task holds only one benchmark block.
        with_block = stored(df, "benchmark-overlap").withColumn("found", overlap)
        merged = {
            name: F.concat(name, f"found.{name}") for name in ("item_ids", "matches")
        }
        df = with_block.withColumns(merged).drop("found")
    return df


def _count_covered_words(matches: Column) -> Column:
    def merge_interval(acc: Column, match: Column) -> Column:
        end = F.greatest(acc["end"], match["end"])
        n_covered = acc["words"] + end - F.greatest(acc["end"], match["start"])
        return F.struct(n_covered.alias("words"), end.alias("end"))

    zero = F.lit(0).cast("long")
    return F.aggregate(
        matches, F.struct(zero.alias("words"), zero.alias("end")), merge_interval
    )["words"]


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, options: SearchOptions = SearchOptions()
) -> DataFrame:
    """Report each document's overlap with a benchmark that has ``item_id`` and ``text`` columns.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (the number of words covered by any match),
    ``longest_match`` (in words), the sorted ``item_ids`` of all matching items, and ``matches``. In
    each match, the document's words in the zero-based range ``[start, end)`` equal those of
    ``item_id`` starting at ``item_start``. A match contained in another match from the same
    benchmark block is omitted.
    """
    overlaps = _with_overlap(docs.select("doc_id", "text"), benchmark, options)
    overlaps = overlaps.withColumn("matches", F.sort_array("matches"))
    lengths = F.transform("matches", lambda match: match["end"] - match["start"])
    return overlaps.select(
        "row.doc_id",
        "n_words",
        _count_covered_words(F.col("matches")).alias("n_hit"),
        F.zeroifnull(F.array_max(lengths)).alias("longest_match"),
        F.sort_array(F.array_distinct("item_ids")).alias("item_ids"),
        "matches",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, options: SearchOptions = SearchOptions()
) -> DataFrame:
    """Return the rows that have no benchmark match, preserving all input columns."""
    return (
        _with_overlap(docs, benchmark, options)
        .filter(F.size("matches") == 0)
        .select("row.*")
    )
