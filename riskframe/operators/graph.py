"""Groups of nodes that links hold together, computed with joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links``, whose two columns are the ends.

    ``component`` is the smallest node of the group. Links to oneself and null ends
    are ignored. Each pass links the larger neighbours of a node, then its smaller
    ones, to the smallest it knows; the passes needed grow with the logarithm of the
    longest chain. The smallest neighbours are written before each join, so that
    adaptive execution can split the links of a busy node.
    """
    a, b = (F.col(c) for c in links.columns)
    pairs = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
    pairs = materialize(pairs.where((a != b)).distinct(), "links")
    state = fingerprint(pairs)
    while True:
        both = pairs.union(pairs.select("other", "node"))
        larger = point_at_smallest(both, F.col("other") > F.col("node"))
        smaller = point_at_smallest(larger, F.lit(True))
        pairs, before = smaller, state
        state = fingerprint(pairs)
        if state == before:
            return pairs.select("node", F.col("other").alias("component"))


def point_at_smallest(pairs: DataFrame, chosen) -> DataFrame:
    """Link each node's ``chosen`` neighbours, and itself, to the smallest of them all."""
    smallest = pairs.groupBy("node").agg(F.min("other").alias("least"))
    smallest = smallest.select("node", F.least("node", "least").alias("least"))
    smallest = materialize(smallest, "smallest")
    moved = pairs.join(smallest, "node").where(chosen).select(F.col("other").alias("node"), "least")
    out = moved.union(smallest).where(F.col("node") != F.col("least")).distinct()
    return materialize(out.select("node", F.col("least").alias("other")), "links")


def fingerprint(pairs: DataFrame) -> tuple:
    """Equal for equal sets of pairs."""
    mixed = F.xxhash64("node", "other")
    low, high = F.pmod(mixed, F.lit(1 << 31)), F.shiftrightunsigned(mixed, 31)
    return tuple(pairs.agg(F.count("*"), F.sum(low), F.sum(high)).first())
