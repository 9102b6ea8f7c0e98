"""Connected components of a graph held as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.session import cut_lineage


def roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nodes of a few links that are not the smallest of their component, and that smallest node."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    up = list(range(len(nodes)))

    def top(x: int) -> int:
        while up[x] != x:
            up[x] = x = up[up[x]]
        return x

    for x, y in np.unique(np.sort(ends.reshape(2, -1), axis=0), axis=1).T.tolist():
        x, y = top(x), top(y)
        up[max(x, y)] = min(x, y)
    found = np.array([top(x) for x in range(len(nodes))], dtype=np.int64)
    below = found != np.arange(len(nodes))
    return nodes[below], nodes[found[below]]


def _stars(links: DataFrame, large: bool) -> DataFrame:
    """Tie the neighbours of each node to the smallest of them: the larger ones, or the others with the node."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    near = both if large else links
    least = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    tied = near.join(least, "a")
    if large:
        moved = tied.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("root").alias("b"))
    else:
        moved = tied.select(F.col("b").alias("a"), F.col("root").alias("b")).unionByName(
            least.select("a", F.col("root").alias("b"))
        )
    return moved.where(F.col("a") > F.col("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node in ``links(a, b)`` but the smallest one, ``root``, of each component.

    Large and small stars alternate until nothing changes, which takes a number of rounds in the
    order of the logarithm of the longest chain.  Loops and repeated links are allowed.
    """
    ordered = links.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links, before = cut_lineage(ordered.distinct()), None
    while True:
        mark = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before or not mark[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        links, before = cut_lineage(_stars(_stars(links, True), False)), mark
