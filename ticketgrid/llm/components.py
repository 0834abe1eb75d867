"""Connected components, computed locally within a task or distributed across the cluster."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketgrid.llm.tables import stored


def find_local_roots(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node id in each node's component, given edges `left` to `right`."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        left, right = roots[left], roots[right]
        unmerged = left != right
        left, right = left[unmerged], right[unmerged]
    return roots


def _replace_with_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node in `column` with its root, if it has one."""
    lookup = roots.select(F.col("node").alias(column), F.col("root").alias("above"))
    remapped = df.join(lookup, column, "left").withColumn(
        column, F.coalesce("above", column)
    )
    return remapped.select(*df.columns)


def _compress_paths(trees: DataFrame) -> DataFrame:
    """Point every node directly at its root by pointer jumping, halving the depth in each pass."""
    while not trees.join(
        trees.select(F.col("node").alias("root")), "root", "semi"
    ).isEmpty():
        trees = stored(_replace_with_roots(trees, "root", trees), "component-trees")
    return trees


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its component's ``root``, given edges ``a`` to ``b``.

    The root is the smallest node in the component. Each iteration hooks every node to its smallest
    neighbor and contracts the resulting trees, so the iteration count is logarithmic in the size of
    the largest component. No component is ever collected into a single task, and each iteration
    starts from materialized tables.
    """
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root")).limit(0)
    while True:
        endpoints = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
        edges = stored(
            edges.filter("a != b").select(*endpoints).distinct(), "component-edges"
        )
        if edges.isEmpty():
            return roots
        parents = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
        trees = _compress_paths(stored(parents, "component-trees"))
        roots = _replace_with_roots(roots, "root", trees).unionByName(trees)
        edges = _replace_with_roots(_replace_with_roots(edges, "a", trees), "b", trees)
