"""Record linkage: pairs of similar names without comparing all of them, and the groups that links form."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlake.session import written_once


def tidy_name(name: Column) -> Column:
    """Lower case, without outer spaces, and inner runs of spaces as one; NULL if nothing is left."""
    return F.nullif(F.trim(F.regexp_replace(F.lower(name), " +", " ")), F.lit(""))


def _pieces(length: Column, edits: int) -> Column:
    """Start and size of the ``edits`` + 1 pieces that a name of this length is cut into."""
    def start(k: Column) -> Column:
        return F.floor(length * k / F.lit(edits + 1)).cast("int")

    return F.transform(F.sequence(F.lit(0), F.lit(edits)), lambda k: F.struct(
        k.alias("piece"), start(k).alias("start"), (start(k + 1) - start(k)).alias("size")))


def similar_names(names: DataFrame, block: str, name: str, edits: int = 2) -> DataFrame:
    """Pairs ``a``, ``b`` of different names in one ``block``, at most ``edits`` edits apart.

    An edit adds, removes or replaces a character.  Of the ``edits`` + 1 pieces
    of a name, one at least is untouched by the edits, and has moved by no more
    places than there are edits.  So a name is stored under its pieces, and a
    name at least as long looks for them near their places.  No pair is missed,
    and a block of any size is never compared with itself as a whole.  ``names``
    holds no row twice.
    """
    sized = names.select(F.col(block).alias("block"), F.col(name).alias("name"), F.length(name).alias("length"))
    key = ["block", "length", "piece", "text"]
    stored = sized.select("block", F.col("name").alias("a"), "length", F.inline(_pieces(F.col("length"), edits))).withColumn(
        "text", F.expr("substring(a, start + 1, size)")).select(*key, "a")
    shorter = F.explode(F.sequence(F.greatest(F.col("length") - edits, F.lit(1)), F.col("length")))
    asking = sized.select("block", F.col("name").alias("b"), shorter.alias("length")).select(
        "block", "b", "length", F.inline(_pieces(F.col("length"), edits)))
    moved = F.explode(F.sequence(F.greatest(F.col("start") - edits, F.lit(0)), F.col("start") + edits))
    asking = asking.withColumn("from", moved).withColumn("text", F.expr("substring(b, from + 1, size)")).where(
        F.length("text") == F.col("size")).select(*key, "b").distinct()
    different = (F.length("a") < F.length("b")) | (F.col("a") < F.col("b"))
    return stored.join(asking, key).where(different & (F.levenshtein("a", "b", edits) >= 0)).select("block", "a", "b").distinct()


def connected_groups(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``links`` (columns ``a`` and ``b``).

    Returns ``node`` and ``group``.  In each round a node takes the smallest group
    among its neighbours, and then that group's own, so the paths still to go
    shrink by half or more.  Each round is written, and so survives lost executors.
    """
    both = written_once(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    groups = written_once(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("group")), "groups")
    while True:
        near = both.join(groups, both["b"] == groups["node"]).groupBy("a").agg(F.min("group").alias("near"))
        stepped = groups.join(near, groups["node"] == near["a"]).select("node", "group", F.least("group", "near").alias("step"))
        own = groups.select(F.col("node").alias("step"), F.col("group").alias("further"))
        new = written_once(stepped.join(own, "step", "left").select(
            "node", F.least("step", "further").alias("group"), F.col("group").alias("before")), "groups")
        if new.where(F.col("group") != F.col("before")).isEmpty():
            return new.select("node", "group")
        groups = new.select("node", "group")
