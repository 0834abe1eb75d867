"""Candidate pair pruning for large clusters of similar texts ("crowds").

A template or a frequently quoted passage puts many texts on the same branch of the forest, and
comparing all pairs would be quadratic. Instead, two exact bounds on Jaccard similarity assign each
text to a tier (its ``ring``) in linear time, which resolves most pairs without a comparison.

*Lower bound (guaranteed match).* Two sets that lack ``m`` and ``n`` of a centroid's ``p`` shingles
and have ``e`` and ``f`` extra ones have a similarity of at least ``(p - m - n) / (p + e + f)``. A
`CORE` member uses at most half the slack that this bound leaves above the threshold.

*Upper bound (guaranteed non-match).* A shingle is unique (``private``) if no other text in any
crowd has it. A set with ``s`` non-unique and ``u`` unique shingles has a similarity of at most
``s / (s + u + v)`` to a set with ``v`` unique ones. A `FRINGE` member uses more than half the
slack, so no two of them match. An `APART` member exceeds all of it, and matches no text in any
crowd.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticketgrid.llm.tables import stored
from ticketgrid.operators.relational import lookup_join

# Rings from innermost to outermost, followed by the label for texts that are not in any crowd.
CORE, MIDDLE, FRINGE, APART, UNCROWDED = range(5)

# Approximate number of members sampled per centroid. Any centroid yields the same matches.
_CENTROID_SAMPLE_SIZE = 64
# Floating-point tolerance: a text this close to a bound falls back to direct comparison.
_EPSILON = 1e-6


def _compute_centroids(nodes: DataFrame) -> DataFrame:
    """Compute each family's centroid (``centre``): the majority shingles of its sample, if any."""
    sample = nodes.filter(
        F.pmod(F.xxhash64("node"), F.col("size")) < _CENTROID_SAMPLE_SIZE
    )
    shingles = sample.select("family", "size", F.explode("shingles").alias("shingle"))
    majority = (
        shingles.groupBy(*shingles.columns)
        .count()
        .filter(f"2 * count > least(size, {_CENTROID_SAMPLE_SIZE})")
    )
    centroids = majority.groupBy("family").agg(
        F.collect_list("shingle").alias("centre")
    )
    return stored(centroids, "crowd-centres")


def _count_unique_shingles(members: DataFrame, centroids: DataFrame) -> DataFrame:
    """Count each node's ``extra`` shingles that are in no centroid and no other node's extras."""
    extra_shingles = members.selectExpr(
        "explode(extra) AS shingle", "node", "false AS central"
    )
    centroid_shingles = centroids.selectExpr(
        "explode(centre) AS shingle", "NULL AS node", "true AS central"
    )
    is_unique = (F.count("*") == 1) & ~F.bool_or("central")
    owners = (
        extra_shingles.union(centroid_shingles)
        .groupBy("shingle")
        .agg(F.when(is_unique, F.min("node")).alias("node"))
    )
    return owners.dropna().groupBy("node").agg(F.count("*").alias("private"))


def assign_rings(nodes: DataFrame, threshold: float) -> DataFrame:
    """Assign each ``node`` a ``ring`` based on its ``shingles``, ``family`` and family ``size``."""
    centroids = _compute_centroids(nodes)
    n_shingles = F.col("n_shingles")
    centroid = F.coalesce("centre", F.array().cast("array<bigint>"))
    members = lookup_join(nodes, centroids, ["family"], "left").select(
        "node",
        F.size("shingles").alias("n_shingles"),
        F.size(centroid).alias("n_centre"),
        F.array_except("shingles", centroid).alias("extra"),
    )
    members = stored(members, "crowd-members")
    centroid_overlap = n_shingles - F.col("n_extra")
    max_overlap = n_shingles - F.zeroifnull("private")
    # Each set's share of the required overlap: two sets match if their overlap reaches the sum.
    overlap_share = n_shingles * threshold / (1 + threshold)
    ring = (
        F.when(
            centroid_overlap > F.col("n_centre") / 2 + overlap_share + _EPSILON, CORE
        )
        .when(max_overlap < n_shingles * threshold - _EPSILON, APART)
        .when(max_overlap < 2 * overlap_share - _EPSILON, FRINGE)
        .otherwise(MIDDLE)
    )
    counts = members.withColumn("n_extra", F.size("extra")).drop("extra")
    counts = counts.join(_count_unique_shingles(members, centroids), "node", "left")
    return counts.select("node", ring.alias("ring"))


def needs_comparison(left: Column, right: Column) -> Column:
    """Return whether two texts must be compared, given structs of their ``family`` and ``ring``."""
    inner = F.least(left["ring"], right["ring"])
    outer = F.greatest(left["ring"], right["ring"])
    known_match = (outer == CORE) & (left["family"] == right["family"])
    known_non_match = (outer == APART) | ((inner == FRINGE) & (outer == FRINGE))
    return ~(known_match | known_non_match)


def build_core_links(members: DataFrame) -> DataFrame:
    """Link each core ``node`` to its ``root``, the smallest core node in its family.

    ``linked_rows`` is the total row count of the other nodes in that core.
    """
    cores = members.filter(F.col("ring") == CORE)
    totals = cores.groupBy("family").agg(
        F.min("node").alias("root"), F.sum("copies").alias("rows")
    )
    linked = lookup_join(cores, totals, ["family"], "inner")
    return linked.selectExpr("node", "root", "rows - copies AS linked_rows")
