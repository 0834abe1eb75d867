"""Linking documents whose word shingles overlap, through an LSH forest and exact verification.

1. Copies of a text collapse into one *node*, which is signed and filed in the forest.
2. Each node joins the *family* of the least node that it shares a branch with, so that near copies
   stay together. Large families are parted into *rings* (see `crowds`), between most of which the
   outcome is certain without comparing. Each ring is dealt into *blocks* of bounded size.
3. Two blocks meet in a *tile*, with those nodes that share a branch with the other's ring. Every
   undecided candidate pair thus meets in exactly one tile, however many trees it matches in.
4. A tile works out exact similarities, and returns only each node's link count and a spanning
   tree. Pairs are never rows, and no branch or family is capped.

A null text is an empty one, and all texts without words are copies of each other. Repeated rows
are copies like any others. Ids only name classes, so they may be null or repeated.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketgrid.llm import crowds
from ticketgrid.llm.components import connected_components, find_local_roots
from ticketgrid.llm.lsh_forest import LshForest
from ticketgrid.llm.shingles import SHINGLE_WORDS, jaccard_matrix, shingle_set
from ticketgrid.llm.tables import broadcast_if_small, stored
from ticketgrid.operators.relational import lookup_join, union_all


@dataclass(frozen=True)
class JoinOptions:
    """Texts are linked at a Jaccard similarity of `threshold` or more.

    `target_recall` holds for a pair right at the threshold; more similar pairs are found more
    surely. A block has about `block_texts` texts or `block_shingles` shingles at most.
    """

    threshold: float = 0.8
    shingle_words: int = SHINGLE_WORDS
    target_recall: float = 0.999
    forest: LshForest = LshForest()
    block_texts: int = 1024
    block_shingles: int = 400_000

    def prefixes(self) -> range:
        """The prefix lengths to try in turn, from the longest that promises the target recall."""
        for longest in range(self.forest.depth, 0, -1):
            if self.forest.recall(self.threshold, longest) >= self.target_recall:
                return range(longest, longest // 2, -1)
        raise ValueError("the forest has too few trees for this threshold and recall")


def _digest(text: Column | str) -> Column:
    # Known never to be null, the digest isn't computed a second time to filter a join's input.
    digest = F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))
    return F.coalesce(digest, F.lit(b"")).alias("digest")


def _deduplicate_texts(docs: DataFrame, options: JoinOptions) -> DataFrame:
    """One signed ``node`` per text, with its number of ``copies`` and the least id among them."""
    signed = options.forest.sign("text", options.shingle_words).alias("signed")
    rows = docs.select("doc_id", _digest("text"), signed).select(
        "doc_id", "digest", "signed.*"
    )
    texts = rows.groupBy("digest", "n_shingles", "signature").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
    )
    return stored(
        texts.withColumn("node", F.monotonically_increasing_id()), "join-texts"
    )


def _assign_families(branches: DataFrame, texts: DataFrame) -> DataFrame:
    """Each ``node`` that shares a branch with another, with its ``family`` and its text's row."""
    leaders = branches.groupBy("branch").agg(
        F.min("node").alias("leader"), F.count("*").alias("n")
    )
    led = lookup_join(branches, leaders.filter("n > 1"), ["branch"], "inner")
    led = stored(
        led.groupBy("node").agg(F.min("leader").alias("leader")), "join-leaders"
    )
    # Going on to the leader's own leader gathers the members that missed the group's least node.
    above = led.select(F.col("node").alias("leader"), F.col("leader").alias("family"))
    return stored(
        led.join(above, "leader").drop("leader").join(texts, "node"), "join-families"
    )


def _compute_group_sizes(
    members: DataFrame, groups: list[str], options: JoinOptions
) -> DataFrame:
    by_shingles = F.sum("n_shingles") / options.block_shingles
    load = F.greatest(F.count("*") / options.block_texts, by_shingles)
    return members.groupBy(*groups).agg(
        F.count("*").alias("size"), F.ceil(load).alias("blocks")
    )


def _with_rings(members: DataFrame, sets: DataFrame, options: JoinOptions) -> DataFrame:
    """Give each member its ``ring``. A family that fills more than one block is a crowd."""
    members = members.select("node", "family", "n_shingles", "copies")
    large = _compute_group_sizes(members, ["family"], options).filter("blocks > 1")
    if large.isEmpty():
        return members.withColumn("ring", F.lit(crowds.UNCROWDED))
    rings = crowds.assign_rings(
        lookup_join(sets, large, ["family"], "inner"), options.threshold
    )
    marked = members.join(rings, "node", "left").fillna(crowds.UNCROWDED, "ring")
    return stored(marked, "join-rings")


def _visits(branches: DataFrame, members: DataFrame, options: JoinOptions) -> DataFrame:
    """Each ``node`` with its own ``block``, once for every ``other`` block that it must meet."""
    group = ["family", "ring"]
    sizes = _compute_group_sizes(members, group, options).drop("size")
    homes = lookup_join(members.select("node", *group), sizes, group, "inner")
    homes = homes.select("node", F.struct(*group).alias("home"), "blocks")
    placed = stored(branches.join(homes, "node"), "join-branches")
    block = F.xxhash64("home", F.pmod(F.xxhash64("node"), F.col("blocks"))).alias(
        "block"
    )
    present = placed.select("branch", F.col("home").alias("host"), "blocks").distinct()
    meetings = placed.select("branch", "node", block, "home").join(present, "branch")
    meetings = meetings.filter(
        crowds.needs_comparison(F.col("home"), F.col("host"))
    ).drop("branch", "home")
    each = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    numbered = meetings.distinct().withColumn("number", each)
    return numbered.select("node", "block", F.xxhash64("host", "number").alias("other"))


def _with_shingles(
    docs: DataFrame, members: DataFrame, options: JoinOptions
) -> DataFrame:
    """The members with their ``shingles``, for which their texts are read again."""
    wanted = broadcast_if_small(
        members.select("node", "first_id", F.col("digest").alias("wanted"))
    )
    is_wanted = F.col("doc_id").eqNullSafe(F.col("first_id")) & (
        F.col("digest") == F.col("wanted")
    )
    found = docs.select("doc_id", "text", _digest("text")).join(wanted, is_wanted)
    texts = found.select("node", "text").dropDuplicates(["node"])
    sets = texts.select(
        "node", shingle_set("text", options.shingle_words).alias("shingles")
    )
    described = members.select("node", "family", "copies", "signature")
    return stored(sets.hint("merge").join(described, "node"), "join-shingles")


def _verify_tile(options: JoinOptions, prefix: int, tile: pa.Table) -> pa.Table:
    """Each linked node of a tile, with the ``root`` of its tree there and what it is linked to.

    That is ``linked_rows`` documents with ``linked_texts`` different texts, of which
    ``matched_texts`` share a branch with it. The others came into the tile with a neighbour.
    """
    (tile,) = tile.sort_by("node").combine_chunks().to_batches()
    node, copies, block, other = (
        tile[c].to_numpy() for c in ("node", "copies", "block", "other")
    )
    left, right = np.flatnonzero(block <= other), np.flatnonzero(block >= other)
    similar = jaccard_matrix(tile["shingles"], left, right) >= options.threshold
    rows, columns = np.nonzero(np.triu(similar, 1) if block[0] == other[0] else similar)
    left, right = left[rows], right[columns]
    matched = options.forest.share_branch(tile["signature"], left, right, prefix)

    def per_node(
        for_left: np.ndarray | None, for_right: np.ndarray | None
    ) -> np.ndarray:
        both = np.bincount(left, for_left, len(node)) + np.bincount(
            right, for_right, len(node)
        )
        return both.astype(np.int64)

    links = {
        "node": node,
        "root": node[find_local_roots(len(node), left, right)],
        "linked_rows": per_node(copies[right], copies[left]),
        "linked_texts": per_node(None, None),
        "matched_texts": per_node(matched, matched),
    }
    return pa.table(links).filter(links["linked_texts"] > 0)


def _verify_links(
    docs: DataFrame,
    texts: DataFrame,
    leaves: DataFrame,
    prefix: int,
    options: JoinOptions,
) -> DataFrame:
    """The rows of `_verify_tile` for all pairs that match to `prefix`, and those of the cores."""
    branches = options.forest.branches(leaves, prefix)
    members = _assign_families(branches, texts)
    sets = _with_shingles(docs, members, options)
    members = _with_rings(members, sets, options)
    visits = _visits(branches, members, options).join(sets.drop("family"), "node")
    tile = {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
    columns = (
        "node long, root long, linked_rows long, linked_texts long, matched_texts long"
    )
    tiles = visits.withColumns(tile).groupBy(*tile)
    links = tiles.applyInArrow(
        lambda rows: _verify_tile(options, prefix, rows), columns
    )
    return stored(union_all([links, crowds.build_core_links(members)]), "join-links")


def _find_duplicates(texts: DataFrame, links: DataFrame) -> DataFrame:
    """Each text that has copies or links, with its class and whether it ``is_first`` in it."""
    roots = connected_components(
        links.select(F.col("node").alias("a"), F.col("root").alias("b"))
    )
    linked = links.groupBy("node").agg(F.sum("linked_rows").alias("linked_rows"))
    rows = texts.join(linked, "node", "left").filter("copies > 1 or linked_rows > 0")
    rows = rows.join(roots, "node", "left").select(
        "digest",
        "first_id",
        "copies",
        (F.col("copies") - 1 + F.zeroifnull("linked_rows")).alias("n_links"),
        F.coalesce("root", "node").alias("root"),
    )
    rows = stored(rows, "join-members")
    order = F.struct(F.isnull("first_id").alias("unnamed"), "first_id", "digest")
    firsts = rows.groupBy("root").agg(F.min(order).alias("head"))
    classed = lookup_join(rows, firsts, ["root"], "inner").select(
        "digest",
        "copies",
        "n_links",
        F.col("head.first_id").alias("class_id"),
        (F.col("head.digest") == F.col("digest")).alias("is_first"),
    )
    return stored(classed, "join-duplicates")


@dataclass(frozen=True)
class JaccardJoin:
    """The links among `docs`, found at a `prefix` length with an `observed_recall`."""

    docs: DataFrame
    duplicates: DataFrame
    prefix: int
    observed_recall: float

    @classmethod
    def run(cls, docs: DataFrame, options: JoinOptions = JoinOptions()) -> Self:
        """Join the documents with themselves, shortening the prefix until the recall is reached.

        A tile also verifies pairs that the forest didn't propose. The share of all verified links
        that it did propose is its observed recall, which must reach the target as well.
        """
        prefixes = options.prefixes()
        texts = _deduplicate_texts(docs, options)
        leaves = stored(
            options.forest.matched_leaves(texts, prefixes[-1]), "join-leaves"
        )
        for prefix in prefixes:
            links = _verify_links(docs, texts, leaves, prefix, options)
            share = F.try_divide(F.sum("matched_texts"), F.sum("linked_texts"))
            (recall,) = links.agg(F.coalesce(share, F.lit(1.0))).first()
            if recall >= options.target_recall:
                break
        return cls(docs, _find_duplicates(texts, links), prefix, recall)

    def classes(self) -> DataFrame:
        """Each row's ``doc_id``, ``class_id`` and ``n_links``, the other rows that are like it.

        A class is all that is connected by links, and is named by its least id.
        """
        known = broadcast_if_small(
            self.duplicates.select("digest", "class_id", "n_links")
        )
        rows = self.docs.select("doc_id", _digest("text")).join(known, "digest", "left")
        class_id = F.coalesce("class_id", "doc_id").alias("class_id")
        return rows.select("doc_id", class_id, F.zeroifnull("n_links").alias("n_links"))

    def survivors(self) -> DataFrame:
        """One whole row per class: that with the least id, or a fixed one of several such rows."""
        fates = self.duplicates.filter("copies > 1 or not is_first").drop(
            "copies", "n_links"
        )
        fates = broadcast_if_small(fates)
        rows = self.docs.select(F.struct("*").alias("row"), _digest("text"))
        alone = rows.join(fates, "digest", "anti").select("row")
        # With the id hidden from the planner as a join key, both joins share one shuffle.
        is_kept = F.least("is_first", F.col("row.doc_id").eqNullSafe(F.col("class_id")))
        firsts = rows.join(fates, "digest").filter(is_kept)
        one = F.min_by("row", F.xxhash64(F.col("row").cast("string"))).alias("row")
        # Grouping by the join key itself would keep a crowded digest from being split.
        chosen = firsts.groupBy(F.hex("digest")).agg(one).select("row")
        return alone.union(chosen).select("row.*")
