"""Connected components of a graph that only Spark holds."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.storage import stored


def smallest_members(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ends of links ``a[i]`` to ``b[i]`` that a task holds, each once, and the smallest one of its group."""
    ends, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = place[: len(a)], place[len(a) :]
    root = np.arange(len(ends))
    while True:
        low, after = np.minimum(root[a], root[b]), root.copy()
        for tied in (root[a], root[b]):
            np.minimum.at(after, tied, low)
        after = after[after]
        if (after == root).all():
            return ends, ends[root]
        root = after


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node that ``links(a, b)`` joins to another.

    The component is its smallest node. Repeated links, links in both directions and links of
    a node to itself are allowed; null ends are ignored.

    Large-star and small-star steps alternate: the first ties each node's larger neighbours to
    its smallest one, the second ties its smaller neighbours to the smallest. The number of
    rounds grows with the logarithm of the longest path. Each step is stored, so plans stay short,
    and Spark knows the size of the tables of minima: it sends small ones to all tasks, and can
    split the join with a large one where a node has most of the links.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    edges, seen = stored(edges.where("u > v").distinct()), None
    while True:
        state = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()
        if state == seen or not state[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct()
            )
        seen = state
        both = edges.union(edges.select("v", "u"))
        lowest = stored(both.groupBy("u").agg(F.min("v").alias("m")))
        large = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.least("u", "m").alias("v"))
        large = stored(large.distinct())
        lowest = stored(large.groupBy("u").agg(F.min("v").alias("m")))
        small = large.join(lowest, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stored(small.union(lowest).distinct())
