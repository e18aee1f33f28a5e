"""Connected components of a graph of links, as Spark joins and aggregates."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seaframe.llm.tasks import staged


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for all nodes of ``links`` (a, b).

    Each round hangs the larger neighbours of every node on the smallest one, then every node and its
    smaller neighbours on the smallest of those. The links turn into stars within a number of rounds
    that grows with the logarithm of the graph. No node's neighbours are ever gathered in one place:
    they meet their minimum in a join. An empty graph gives an empty table.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    edges = staged(edges.distinct(), "links")
    before = None
    while (now := _fingerprint(edges)) != before:
        before = now
        both = edges.union(edges.select("v", "u").toDF("u", "v"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = (both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .where("u <> v").distinct())
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        # A node hangs on its smallest neighbour, and so do its other neighbours.
        small = (large.join(least, "u")
                 .select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("w"),
                         "m", "u", "v"))
        small = small.select("w", "m").union(small.where("v <> m").select("u", "m")).toDF("u", "v")
        edges = staged(small.distinct(), "links")
    stars = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.union(edges.select("v", "v").distinct())


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())


def smallest_reachable(linked: np.ndarray) -> np.ndarray:
    """The smallest row reachable from each row of a matrix of links."""
    label, rows = np.arange(len(linked)), np.arange(len(linked))
    linked = linked | np.eye(len(linked), dtype=bool)
    while True:
        new = np.where(linked, label, len(rows)).min(axis=1)
        new = new[new]
        if (new == label).all():
            return label
        label = new
