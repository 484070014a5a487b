"""Row history for a table: numbered versions and validity ranges on rows.

A history table holds the table's rows, each with ``valid_from`` (the first
version holding it) and ``valid_to`` (the first later version without it,
NULL while current).  A small versions table lists ``version``,
``committed_at``, ``operation`` and ``readable``.  Reading a version, listing
changes, restoring rows and expiring old versions are filters and joins over
these two tables.

Rows are compared on all their columns (audit columns excluded by the
caller).  Identical rows held more than once are told apart by an
occurrence number, so every copy keeps its own history.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType, IntegerType, StringType, StructField, StructType, TimestampType,
)

VERSIONS_SCHEMA = StructType([
    StructField("version", IntegerType()), StructField("committed_at", TimestampType()),
    StructField("operation", StringType()), StructField("readable", BooleanType()),
])


def versions_frame(spark: SparkSession, rows: Sequence[tuple[int, _dt.datetime, str]]) -> DataFrame:
    return spark.createDataFrame([(v, t, op, True) for v, t, op in rows], VERSIONS_SCHEMA)


def _occurrence(df: DataFrame, cols: Sequence[str], order: Column | None = None) -> DataFrame:
    w = Window.partitionBy(*[F.col(f"`{c}`") for c in cols]).orderBy(order if order is not None else F.lit(1))
    return df.withColumn("__occ", F.row_number().over(w))


def start_history(state: DataFrame, version: int = 0) -> DataFrame:
    """Adopt a table's current rows as ``version``, every copy its own row."""
    return state.withColumn("valid_from", F.lit(version).cast("int")) \
        .withColumn("valid_to", F.lit(None).cast("int"))


def record_version(history: DataFrame, state: DataFrame, version: int) -> DataFrame:
    """The history after the table became ``state`` at ``version``: open rows
    missing from the state are closed, new rows are opened, and rows
    present in both keep their history row."""
    cols = state.columns
    closed = history.where(F.col("valid_to").isNotNull())
    open_ = _occurrence(history.where(F.col("valid_to").isNull()), cols, F.col("valid_from"))
    now = _occurrence(state, cols).withColumn("__now", F.lit(True))
    now = now.select(*[F.col(f"`{c}`").alias(f"__n_{c}") for c in cols], "__occ", "__now") \
        .withColumnRenamed("__occ", "__n_occ")
    cond = open_["__occ"] == now["__n_occ"]
    for c in cols:
        cond = cond & open_[c].eqNullSafe(now[f"__n_{c}"])
    j = open_.join(now, cond, "full_outer")
    was_open = F.col("valid_from").isNotNull()
    out = j.select(
        *[F.when(was_open, F.col(f"`{c}`")).otherwise(F.col(f"`__n_{c}`")).alias(c) for c in cols],
        F.when(was_open, F.col("valid_from")).otherwise(F.lit(version)).cast("int").alias("valid_from"),
        F.when(was_open & F.col("__now").isNull(), F.lit(version)).cast("int").alias("valid_to"),
    )
    return closed.unionByName(out)


def history_from_batches(rows: DataFrame, keys: Sequence[str], version_col: str) -> DataFrame:
    """History of a table that each version upserts on ``keys``, computed in
    one pass from the rows each version wrote.

    A keyed row lives from its version until the next version writing the
    same key; rows with a NULL key part are never replaced.
    """
    w = Window.partitionBy(*[F.col(f"`{k}`") for k in keys]).orderBy(version_col) \
        .rangeBetween(1, Window.unboundedFollowing)
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(f"`{k}`").isNull()
    nxt = F.min(F.col(version_col)).over(w)
    return rows.withColumn("valid_to", F.when(~any_null, nxt).cast("int")) \
        .withColumn("valid_from", F.col(version_col).cast("int")).drop(version_col)


def last_version(versions: DataFrame) -> int:
    return versions.agg(F.max("version")).collect()[0][0]


def as_of_version(history: DataFrame, versions: DataFrame, v: int) -> DataFrame:
    """The table as it was at version ``v``; an unknown or expired version
    is an error."""
    info = versions.where(F.col("version") == v).select("readable").collect()
    if not info:
        raise ValueError(f"version {v} does not exist")
    if not info[0]["readable"]:
        raise ValueError(f"version {v} has expired")
    live = (F.col("valid_from") <= v) & (F.col("valid_to").isNull() | (F.col("valid_to") > v))
    return history.where(live).drop("valid_from", "valid_to")


def version_at(versions: DataFrame, ts: _dt.datetime) -> int:
    """The last version committed at or before ``ts``; a time without a zone means UTC."""
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=_dt.timezone.utc)
    v = versions.where(F.col("committed_at") <= F.lit(ts)).agg(F.max("version")).collect()[0][0]
    if v is None:
        raise ValueError(f"no version committed by {ts}")
    return v


def as_of_timestamp(history: DataFrame, versions: DataFrame, ts: _dt.datetime) -> DataFrame:
    return as_of_version(history, versions, version_at(versions, ts))


def change_history(history: DataFrame, versions: DataFrame) -> DataFrame:
    """One row per version: commit time, operation, rows added and removed."""
    added = history.groupBy(F.col("valid_from").alias("version")).agg(F.count(F.lit(1)).alias("rows_added"))
    removed = history.where(F.col("valid_to").isNotNull()) \
        .groupBy(F.col("valid_to").alias("version")).agg(F.count(F.lit(1)).alias("rows_removed"))
    return versions.join(added, "version", "left").join(removed, "version", "left").select(
        "version", "committed_at", "operation",
        F.coalesce("rows_added", F.lit(0)).cast("long").alias("rows_added"),
        F.coalesce("rows_removed", F.lit(0)).cast("long").alias("rows_removed"),
    ).orderBy("version")


def restore_state(history: DataFrame, versions: DataFrame, v: int, keys: Sequence[str]) -> DataFrame:
    """The table with rows of version ``v`` whose key is absent now brought
    back; present rows stay as they are."""
    now = as_of_version(history, versions, last_version(versions))
    old = as_of_version(history, versions, v)
    present = now.select(*[F.col(k).alias(f"__{k}") for k in keys]).distinct()
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"__{k}"))
    missing = old.join(present, same, "left_anti")
    return now.unionByName(missing)


def expire_history(history: DataFrame, versions: DataFrame, retain_hours: float) -> tuple[DataFrame, DataFrame]:
    """Retention: drop history rows closed by a version committed before
    ``now - retain_hours`` (now = the last commit) and mark versions
    committed before the cutoff unreadable."""
    now = versions.agg(F.max("committed_at")).collect()[0][0]
    cutoff = now - _dt.timedelta(hours=retain_hours)
    expired = versions.where(F.col("committed_at") < F.lit(cutoff)).select(F.col("version").alias("__v"))
    kept = history.join(expired, history["valid_to"] == expired["__v"], "left_anti")
    marked = versions.withColumn("readable", F.col("readable") & (F.col("committed_at") >= F.lit(cutoff)))
    return kept, marked
