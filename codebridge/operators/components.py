"""Connected components of a graph given as a table of links.

Alternating large-star and small-star steps (Kiveris et al., "Connected
Components in MapReduce and Beyond", 2014): each step points nodes at the
smallest id in their neighbourhood until every component is a star around its
smallest node. The links stay in Spark throughout. Minima are combined before
each shuffle and staged before they are joined back, so adaptive execution can
split a node that holds a large part of all links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from codebridge.sources.staging import stage


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (two id columns).

    ``component`` is the smallest node reachable. Links with a null end and
    links of a node to itself are left out; repeated links count once.
    """
    a, b = links.columns[:2]
    edges = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    edges = stage(edges.distinct(), "links")
    before = None
    while before != (now := _fingerprint(edges)):
        before = now
        edges = _small_star(_large_star(edges))
    stars = edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
    centres = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return stars.unionByName(centres)


def _fingerprint(edges: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    return tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(high, low))")).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node next to it."""
    ends = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).union(edges.select("low", "high"))
    least = stage(ends.groupBy("node").agg(F.min("other").alias("least")), "least")
    larger = ends.where(F.col("other") > F.col("node")).join(least, "node")
    return larger.select(F.col("other").alias("high"), F.least("node", "least").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = stage(edges.groupBy("high").agg(F.min("low").alias("least")), "least")
    moved = edges.join(least, "high").where(F.col("low") > F.col("least"))
    links = moved.select(F.col("low").alias("high"), F.col("least").alias("low")).union(least)
    return stage(links.distinct(), "links")
