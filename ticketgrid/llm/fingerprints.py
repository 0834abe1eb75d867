"""Document fingerprints for diffing, built as invertible Bloom lookup tables (IBLTs) of paragraphs.

Each paragraph's digest is inserted into one cell in each of three tables. Subtracting two sketches
cancels all shared paragraphs, regardless of their number. A pure cell, which holds a single digest,
can be decoded, and removing that digest from its other cells exposes more pure cells. This is known
as peeling (Goodrich and Mitzenmacher, 2011). It succeeds as long as the number of differing
paragraphs is below roughly twice the table width.

The value stored under a digest is the paragraph's MinHash signature (``marks``): its two smallest
sentence hashes. Peeling recovers these too, which distinguishes revised from replaced paragraphs.

A paragraph is a line with its surrounding whitespace trimmed. Blank lines, paragraph order and
duplicate paragraphs are ignored. Null text is treated as empty. Only built-in Spark expressions are
used. Sketches store only non-empty cells, so cost scales with text length rather than table width.
"""

from collections.abc import Callable
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketgrid.llm.tables import broadcast_if_small, stored
from ticketgrid.operators.relational import union_all

DEFAULT_WIDTH = 16

_NUM_TABLES = 3
_WIDTH_GROWTH_FACTOR = 4
# Enough retries for the width to exceed the number of paragraphs that an array can hold.
_MAX_RETRIES = 16
# A sketch that needs more steps than this is near capacity, and is retried as if it were overloaded.
_MAX_PEELING_STEPS = 24
_SENTENCE_END = r"[.!?](?: |\z)"
# Field widths in hex digits. Besides its load, a cell stores the XOR of each over its paragraphs.
_XOR_FIELD_WIDTHS = {"keys": 16, "checks": 8, "marks": 16}


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once, no matter how many times `body` references it."""
    return F.transform(F.array(value), body)[0]


def _named_struct(**fields: Column) -> Column:
    return F.named_struct(
        *[part for name in fields for part in (F.lit(name), fields[name])]
    )


def _short_hash(value: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(value), 32)


def _sentence_minhashes(paragraph: Column) -> Column:
    """Pack the two smallest sentence hashes into one 64-bit integer, using 0 for a missing hash."""

    def pack_hashes(hashes: Column) -> Column:
        first, second = (F.coalesce(F.get(hashes, i), F.lit(0)) for i in range(2))
        return F.shiftleft(second, 32).bitwiseOR(first)

    sentences = F.array_remove(F.split(paragraph, _SENTENCE_END), "")
    return _let(
        F.sort_array(F.array_distinct(F.transform(sentences, _short_hash))), pack_hashes
    )


def _unpack_minhashes(paragraphs: Column) -> Column:
    def unpack_hashes(signature: Column) -> Column:
        return F.array(
            signature.bitwiseAND(2**32 - 1), F.shiftrightunsigned(signature, 32)
        )

    return F.array_remove(F.flatten(F.transform(paragraphs["marks"], unpack_hashes)), 0)


def _hash_paragraphs(text: Column | str) -> Column:
    """Compute the ``digest`` and MinHash signature (``marks``) of each distinct paragraph."""
    lines = F.split(F.coalesce(text, F.lit("")), "\n")
    trimmed = F.array_remove(
        F.transform(lines, lambda line: F.btrim(line, F.lit(" \t\r"))), ""
    )
    return F.transform(
        F.array_distinct(trimmed),
        lambda line: _named_struct(
            digest=F.xxhash64(line), marks=_sentence_minhashes(line)
        ),
    )


def _build_cell_entries(paragraphs: Column, sign: int, width: Column) -> Column:
    """Build the cell entries that insert (``sign=1``) or remove (``sign=-1``) the paragraphs."""

    def build_entry(paragraph: Column, table_idx: int) -> Column:
        digest = paragraph["digest"]
        return _named_struct(
            cell=width * table_idx
            + F.pmod(F.xxhash64(digest, F.lit(table_idx)), width),
            load=F.lit(sign).cast("long"),
            keys=digest,
            checks=_short_hash(digest),
            marks=paragraph["marks"],
        )

    return F.flatten(
        F.transform(
            paragraphs,
            lambda p: F.array(*[build_entry(p, t) for t in range(_NUM_TABLES)]),
        )
    )


def _add_entry(acc: Column, entry: Column) -> Column:
    xored = {field: acc[field].bitwiseXOR(entry[field]) for field in _XOR_FIELD_WIDTHS}
    return _named_struct(cell=entry["cell"], load=acc["load"] + entry["load"], **xored)


def _sum_by_cell(entries: Column) -> Column:
    """Aggregate entries into one per cell, sorted by cell index, dropping cells that cancel out."""

    def sum_runs(ordered: Column) -> Column:
        def get_run_end(entry: Column, i: Column) -> Column:
            return F.when(entry["cell"] == F.get(ordered, i + 1)["cell"], 0).otherwise(
                i + 1
            )

        def sum_run(start: Column, end: Column) -> Column:
            return F.aggregate(
                F.slice(ordered, start + 2, end - start - 1), ordered[start], _add_entry
            )

        def sum_each_run(ends: Column) -> Column:
            return F.transform(
                ends,
                lambda end, i: sum_run(F.coalesce(F.get(ends, i - 1), F.lit(0)), end),
            )

        return _let(F.array_remove(F.transform(ordered, get_run_end), 0), sum_each_run)

    cells = _let(F.sort_array(entries), sum_runs)
    return F.filter(
        cells, lambda c: (c["load"] != 0) | (c["keys"] != 0) | (c["checks"] != 0)
    )


def _build_sketch(paragraphs: Column, width: Column) -> Column:
    return _sum_by_cell(_build_cell_entries(paragraphs, 1, width))


def _subtract_sketches(old: Column, new: Column) -> Column:
    def negate(cell: Column) -> Column:
        return _named_struct(
            cell=cell["cell"],
            load=-cell["load"],
            **{f: cell[f] for f in _XOR_FIELD_WIDTHS}
        )

    return _sum_by_cell(F.concat(old, F.transform(new, negate)))


def _empty_paragraph_array() -> Column:
    return F.array().cast("array<struct<digest: bigint, marks: bigint>>")


def _decode_pure_cells(cells: Column, sign: int) -> Column:
    """Decode the paragraphs in pure cells. A checksum rules out an XOR of several digests."""

    def deduplicate_sorted(ordered: Column) -> Column:
        # On structs, array_distinct would compare every pair.
        return F.filter(ordered, lambda p, i: ~p.eqNullSafe(F.get(ordered, i - 1)))

    pure_cells = F.filter(
        cells, lambda c: (c["load"] == sign) & (c["checks"] == _short_hash(c["keys"]))
    )
    decoded = F.transform(
        pure_cells, lambda c: _named_struct(digest=c["keys"], marks=c["marks"])
    )
    return _let(F.sort_array(decoded), deduplicate_sorted)


def _peel(difference: Column, width: Column) -> Column:
    """Decode a difference into ``removed`` and ``added`` paragraphs and a ``complete`` flag."""

    def peel_once(state: Column, _: Column) -> Column:
        cells = state["cells"]

        def remove_decoded(decoded: Column) -> Column:
            removed = decoded["removed"]
            added = decoded["added"]
            entries = F.concat(
                cells,
                _build_cell_entries(removed, -1, width),
                _build_cell_entries(added, 1, width),
            )
            next_state = _named_struct(
                cells=_sum_by_cell(entries),
                removed=F.concat(state["removed"], removed),
                added=F.concat(state["added"], added),
            )
            return F.when(F.size(removed) + F.size(added) > 0, next_state).otherwise(
                state
            )

        paragraphs = _named_struct(
            removed=_decode_pure_cells(cells, 1), added=_decode_pure_cells(cells, -1)
        )
        return F.when(F.size(cells) > 0, _let(paragraphs, remove_decoded)).otherwise(
            state
        )

    def finalize(state: Column) -> Column:
        is_complete = F.size(state["cells"]) == 0
        return _named_struct(
            removed=state["removed"], added=state["added"], complete=is_complete
        )

    initial = _named_struct(
        cells=difference,
        removed=_empty_paragraph_array(),
        added=_empty_paragraph_array(),
    )
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_MAX_PEELING_STEPS)), initial, peel_once, finalize
    )


def _build_diff_report(peeled: Column, n_old_paragraphs: Column) -> Column:
    removed = peeled["removed"]
    added = peeled["added"]
    # A paragraph has three hashes (a digest and two MinHashes), so each MinHash counts as a third.
    partial_overlap = (
        F.size(F.array_intersect(_unpack_minhashes(removed), _unpack_minhashes(added)))
        / 3
    )
    intersection_size = n_old_paragraphs - F.size(removed) + partial_overlap
    union_size = n_old_paragraphs + F.size(added) - partial_overlap
    return _named_struct(
        removed=F.sort_array(removed["digest"]),
        added=F.sort_array(added["digest"]),
        complete=peeled["complete"],
        likeness=F.when(
            peeled["complete"],
            F.coalesce(F.try_divide(intersection_size, union_size), F.lit(1.0)),
        ),
    )


def _serialize_cell(cell: Column) -> Column:
    """Serialize a cell as its index and load in hex, followed by its other fields in Base64."""
    digits = F.concat(
        *[
            F.lpad(F.hex(cell[field]), size, "0")
            for field, size in _XOR_FIELD_WIDTHS.items()
        ]
    )
    packed = F.rtrim(F.base64(F.unhex(digits)), F.lit("="))
    return F.concat_ws(".", F.hex(cell["cell"]), F.hex(cell["load"]), packed)


def _parse_cell(text: Column) -> Column:
    def build_cell(parts: Column) -> Column:
        digits = F.hex(F.unbase64(parts[2]))
        starts = accumulate(_XOR_FIELD_WIDTHS.values(), initial=1)
        fields = {"cell": parts[0], "load": parts[1]}
        fields |= {
            name: digits.substr(pos, _XOR_FIELD_WIDTHS[name])
            for name, pos in zip(_XOR_FIELD_WIDTHS, starts)
        }
        return _named_struct(
            **{name: F.conv(fields[name], 16, -10).cast("long") for name in fields}
        )

    return _let(F.split(text, r"\."), build_cell)


def fingerprint(text: Column | str, width: int = DEFAULT_WIDTH) -> Column:
    """Return a text's sketch as a string: the width, followed by up to ``3 * width`` cells."""
    cells = F.transform(
        _build_sketch(_hash_paragraphs(text), F.lit(width)), _serialize_cell
    )
    return F.concat_ws(";", F.lit(str(width)), cells)


def _parse_fingerprint(sketch: Column | str) -> tuple[Column, Column]:
    """Parse a fingerprint into its width and cells."""
    cells = F.regexp_extract_all(sketch, F.lit(";([^;]+)"))
    return F.substring_index(sketch, ";", 1).cast("long"), F.transform(
        cells, _parse_cell
    )


def diff_fingerprints(old: Column | str, new: Column | str) -> Column:
    """Diff two versions using only their stored fingerprints, returning the `diff_texts` fields.

    If the difference is too large for the width, ``complete`` is false, the lists are partial and
    ``likeness`` is null. The result is null if either fingerprint is null or the widths differ.
    """
    (width, old_cells), (new_width, new_cells) = _parse_fingerprint(
        old
    ), _parse_fingerprint(new)
    total_load = F.aggregate(
        old_cells, F.lit(0).cast("long"), lambda acc, cell: acc + cell["load"]
    )
    peeled = _peel(_subtract_sketches(old_cells, new_cells), width)
    return F.when(
        width == new_width,
        _let(
            peeled, lambda result: _build_diff_report(result, total_load / _NUM_TABLES)
        ),
    )


def diff_texts(
    old: Column | str, new: Column | str, width: int = DEFAULT_WIDTH
) -> Column:
    """Diff two texts by subtracting and peeling their sketches, widening them until it succeeds.

    The result contains the sorted ``xxhash64`` digests of the ``removed`` and ``added`` paragraphs,
    whether those lists are ``complete``, and ``likeness``: the Jaccard similarity of the paragraph
    sets, or 1 if both are empty. Each MinHash shared by a removed and an added paragraph counts as
    a third of a shared paragraph.
    """

    def compare(versions: Column) -> Column:
        def try_width(previous: Column, size: Column) -> Column:
            difference = _subtract_sketches(
                _build_sketch(versions["old"], size),
                _build_sketch(versions["new"], size),
            )
            return F.when(previous["complete"], previous).otherwise(
                _peel(difference, size)
            )

        widths = F.array(
            *[
                F.lit(width * _WIDTH_GROWTH_FACTOR**n).cast("long")
                for n in range(_MAX_RETRIES + 1)
            ]
        )
        initial = _named_struct(
            removed=_empty_paragraph_array(),
            added=_empty_paragraph_array(),
            complete=F.lit(False),
        )
        return F.aggregate(
            widths,
            initial,
            try_width,
            lambda result: _build_diff_report(result, F.size(versions["old"])),
        )

    return _let(
        _named_struct(old=_hash_paragraphs(old), new=_hash_paragraphs(new)), compare
    )


def _fingerprints_by_id(docs: DataFrame, width: int, output_col: str) -> DataFrame:
    valid_docs = docs.filter(F.isnotnull("doc_id"))
    tiebreaker = F.xxhash64("text").alias("choice")
    sketches = valid_docs.select(
        "doc_id", fingerprint("text", width).alias(output_col), tiebreaker
    )
    return sketches.groupBy("doc_id").agg(
        F.max_by(output_col, "choice").alias(output_col)
    )


def diff_corpora(
    old: DataFrame, new: DataFrame, width: int = DEFAULT_WIDTH
) -> DataFrame:
    """Diff two versions of a corpus, returning each ``doc_id`` with the `diff_texts` fields.

    The join carries only fingerprints, whose size is bounded regardless of text length. Only the
    documents that fail to peel are retried at a larger width; ``width`` is the one that succeeded.

    A document missing from one version is treated as empty there. Rows with a null id are dropped,
    and ids are deduplicated by keeping the text with the largest hash. Other columns are ignored.
    """
    completed = []
    while True:
        before = _fingerprints_by_id(old, width, "a")
        after = _fingerprints_by_id(new, width, "b")
        empty = fingerprint(F.lit(""), width)
        diff = diff_fingerprints(F.coalesce("a", empty), F.coalesce("b", empty))
        diffs = before.join(after, "doc_id", "full").select(
            "doc_id", F.inline(F.array(diff))
        )
        diffs = stored(diffs, "corpus-differences")
        completed.append(
            diffs.filter("complete").withColumn("width", F.lit(width).cast("long"))
        )
        failed_ids = diffs.filter("NOT complete").select("doc_id")
        if failed_ids.isEmpty():
            return union_all(completed)
        failed_ids = broadcast_if_small(failed_ids)
        old = old.join(failed_ids, "doc_id", "semi")
        new = new.join(failed_ids, "doc_id", "semi")
        # Each retry rescans both versions, so grow the width faster than `diff_texts` does per row.
        width *= _WIDTH_GROWTH_FACTOR**2
