"""Connected components of a link table too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.llm.storage import Scratch


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """The smallest id reachable from each linked id.

    ``links`` has the id columns ``a`` and ``b``; direction, repeats and links
    of an id to itself do not matter, and links with a null end are ignored.
    Returns ``id`` and ``component``, one row per id that has a link to another.

    Alternates the large-star and small-star steps until nothing changes: each
    step hands every id's neighbours to the smallest of them, so trees flatten
    in a number of steps that grows with the logarithm of the longest chain.
    """
    edges = scratch.keep(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = _state(edges)
    while before[0]:
        # Written first, so that a join with a hot centre can be split.
        lowest = scratch.keep(edges.groupBy("a").agg(F.min("b").alias("low")))
        large = (edges.join(lowest.select(F.col("a").alias("b"), "low"), "b", "left")
                 .select("a", F.coalesce("low", "b").alias("b")).distinct())
        lowest_after = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(lowest_after, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(lowest_after.select("a", "low")).distinct())
        new = scratch.keep(small)
        scratch.drop(lowest)
        scratch.drop(edges)
        edges, after = new, _state(new)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())


def _state(edges: DataFrame) -> tuple:
    """Row count and an order-free checksum, to see whether a step changed anything."""
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
