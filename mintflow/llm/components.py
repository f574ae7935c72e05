"""Connected components of links that Spark holds, and of a few links in one task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mintflow.llm.tables import stored


def join_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``root[i]`` is the least node known to be connected with ``i``; adds the links a-b."""
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return root
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root[root] != root).any():
            root = root[root]


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node in ``links(a, b)``; the component is its least node.

    Every round maps each node to the neighbour, or itself, that a fixed random
    order puts first, and keeps the links between different images.  A constant
    share of the nodes goes each round, also on long chains, so rounds grow with
    the logarithm of the longest one.  A link of a node to itself adds the node.
    """

    def order(node: str) -> Column:
        return F.struct(F.xxhash64(node).alias("rank"), F.col(node).alias("node"))

    edges = stored(links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    maps = []
    while not edges.isEmpty():
        first = edges.groupBy("a").agg(F.min(order("b")).alias("first"))
        image = stored(first.select(F.col("a").alias("node"), F.least(order("a"), "first")["node"].alias("image")))
        maps.append(image)
        a, b = image.toDF("a", "to_a"), image.toDF("b", "to_b")
        edges = stored(
            edges.where("a <> b").join(a, "a").join(b, "b").where("to_a <> to_b")
            .select(F.col("to_a").alias("a"), F.col("to_b").alias("b")).distinct()
        )
    if not maps:
        return edges.toDF("node", "component")
    roots = maps[0]
    for later in maps[1:]:
        roots = roots.join(later.toDF("image", "next"), "image", "left").select(
            "node", F.coalesce("next", "image").alias("image")
        )
    roots = stored(roots)
    least = roots.groupBy("image").agg(F.min("node").alias("component"))
    return roots.join(least, "image").select("node", "component")
