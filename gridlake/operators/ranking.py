"""Ranking operators.

``rank`` semantics throughout: equal values share a rank and the next rank
skips (1, 2, 2, 4).

Ranks inside a group (a season, a nationality) are ordinary partitioned
windows.  A *global* rank over a whole table is computed without funnelling
every row into one task: rows are range-partitioned on the ranking value
(equal values always land in the same partition), each partition ranks its
own rows, and a per-partition row-count offset (one row per partition) is
added back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlake.session import written_once


def rank_in_group(df: DataFrame, by: Sequence[str], order: Sequence[Column], name: str = "rank",
                  partitions: int | None = None, skew_safe: bool = True) -> DataFrame:
    """Rank within each group of ``by`` (NULLs grouping together).

    Skew-safe by default: rows are range-partitioned on (group, order), so a
    group holding a large share of all rows spreads over several tasks
    instead of one.  Equal (group, order) values always share a partition,
    each partition ranks its own rows, and the rows of the same group in
    earlier partitions (a small per-partition count) are added back.  With
    ``skew_safe=False`` it is a plain partitioned window, cheaper for small
    inputs such as one batch's slice of an aggregate.
    """
    if not skew_safe:
        w = Window.partitionBy(*[F.col(f"`{c}`") for c in by]).orderBy(*order)
        return df.withColumn(name, F.rank().over(w).cast("int"))
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    group_order = [F.col(f"`{c}`").asc_nulls_first() for c in by]
    # Written before it is read twice: planned twice, the two reads could draw
    # different range boundaries, and the partition numbers would disagree.
    ranged = written_once(
        df.repartitionByRange(n, *group_order, *order).withColumn("__part", F.spark_partition_id()), "ranked")
    local = Window.partitionBy("__part", *[F.col(f"`{c}`") for c in by]).orderBy(*order)
    ranked = ranged.withColumn("__local", F.rank().over(local))
    sizes = ranged.groupBy("__part", *by).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(*[F.col(f"`{c}`") for c in by]).orderBy("__part") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("__offset", F.coalesce(F.sum("__n").over(before), F.lit(0))) \
        .drop("__n").withColumnsRenamed({c: f"__o_{c}" for c in by}).withColumnRenamed("__part", "__o_part")
    cond = ranked["__part"] == offsets["__o_part"]
    for c in by:
        cond = cond & ranked[c].eqNullSafe(offsets[f"__o_{c}"])
    out = ranked.join(offsets, cond)
    return out.withColumn(name, (F.col("__offset") + F.col("__local")).cast("int")).select(
        *df.columns, name)


def global_rank(df: DataFrame, value: str, name: str = "rank", descending: bool = True,
                partitions: int | None = None) -> DataFrame:
    """Rank of ``value`` over all rows, NULLs last, computed in parallel.

    Equivalent to ``rank() OVER (ORDER BY value DESC NULLS LAST)`` without a
    single-partition window: the grouped rank with no group, so only the
    per-partition counts (one row per partition) meet in one place.
    """
    key = F.col(f"`{value}`")
    order = key.desc_nulls_last() if descending else key.asc_nulls_last()
    return rank_in_group(df, [], [order], name, partitions)


def top_k_threshold(df: DataFrame, value: str, k: int):
    """The k-th largest ``value`` (None when fewer than one row).

    ``rank <= k`` (ties at k all kept) holds exactly for rows whose value is
    at least this threshold.  The top k rows are found with a distributed
    take-ordered (each partition keeps k rows), so only k values reach the
    driver.
    """
    top = df.where(F.col(value).isNotNull()).orderBy(F.col(value).desc()).limit(k)
    row = top.agg(F.min(value).alias("t"), F.count(F.lit(1)).alias("n")).collect()[0]
    return row["t"]


def top_k_with_ties(df: DataFrame, value: str, k: int) -> DataFrame:
    """Rows whose descending rank of ``value`` is at most ``k``; may return
    more than k rows when values tie at rank k."""
    t = top_k_threshold(df, value, k)
    if t is None:
        return df.limit(0)
    return df.where(F.col(value) >= F.lit(t))
