"""Row changes as DataFrame-to-DataFrame functions.

Plain Parquet tables have no ``MERGE``, ``UPDATE`` or ``DELETE``.  Each change
is expressed here as a function from the current rows (and the incoming rows)
to the next state of the table; a sink then writes that state, rewriting only
the partitions it touches.

Key semantics follow SQL equality: a NULL key part never matches, so target
rows with a NULL key are never replaced and source rows with one are always
inserted.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(f"`{n}`") for n in names]


def any_null(keys: Sequence[str]) -> Column:
    """True when any key part is NULL (such a key never matches)."""
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(f"`{k}`").isNull()
    return cond


def _spread_nulls(df: DataFrame, keys: Sequence[str]) -> Column:
    """A further window key that deals rows with a NULL key part over many
    groups; rows with a whole key are not split."""
    return F.when(any_null(keys), F.xxhash64(*_cols(df.columns)))


def deduplicate(df: DataFrame, keys: Sequence[str], order: Sequence[Column], nulls_equal: bool = True) -> DataFrame:
    """One row per key: the first by ``order``.

    A repeatable ``dropDuplicates``: the kept row is decided by the order,
    not by task scheduling.  NULL key parts count as equal; without
    ``nulls_equal`` they match nothing, so every row with one stays.
    """
    if nulls_equal:
        w, stays = Window.partitionBy(*_cols(keys)), F.lit(False)
    else:
        w, stays = Window.partitionBy(*_cols(keys), _spread_nulls(df, keys)), any_null(keys)
    return df.withColumn("__rn", F.row_number().over(w.orderBy(*order))).where((F.col("__rn") == 1) | stays).drop("__rn")


def key_match(left: DataFrame, right: DataFrame, keys: Sequence[str], null_safe: bool = False) -> Column:
    """Join condition on ``keys``; ``null_safe`` lets NULL match NULL."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & (left[k].eqNullSafe(right[k]) if null_safe else left[k] == right[k])
    return cond


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str], null_safe: bool = False,
           batches: tuple[str, Sequence[object]] | None = None) -> DataFrame:
    """Keyed merge: matched target rows are replaced by the source rows,
    unmatched source rows are inserted, all other target rows stay.

    With ``null_safe`` a NULL key part matches NULL (for keys that are group
    values, such as standings), else it never matches.  ``batches`` names the
    batch column and the batches in ``source``: stored rows of those batches
    with a NULL key part are replaced, so that applying a batch again adds
    none of them twice.
    """
    if batches:
        column, values = batches
        target = delete_where(target, any_null(keys) & F.col(column).isin(list(values)))
    src_keys = source.select(*_cols(keys))
    if null_safe:
        kept = target.join(src_keys, key_match(target, src_keys, keys, True), "left_anti")
    else:
        kept = target.join(src_keys, list(keys), "left_anti")
    return kept.unionByName(source)


def insert_missing(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert-only merge: source rows whose key is not stored yet are added;
    stored rows never change."""
    new = source.join(target.select(*_cols(keys)), list(keys), "left_anti")
    return target.unionByName(new)


def update_where(df: DataFrame, pred: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """``UPDATE ... SET ... WHERE pred``: assignments read the old row; rows
    where the predicate is false or NULL keep every value."""
    hit = F.coalesce(pred, F.lit(False))
    out = []
    for c in df.columns:
        if c in assignments:
            out.append(F.when(hit, assignments[c]).otherwise(F.col(f"`{c}`"))
                       .cast(df.schema[c].dataType).alias(c))
        else:
            out.append(F.col(f"`{c}`"))
    return df.select(*out)


def delete_where(df: DataFrame, pred: Column) -> DataFrame:
    """``DELETE ... WHERE pred``: a row whose predicate is NULL stays."""
    return df.where(~F.coalesce(pred, F.lit(False)))


def merge_columns(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update: Sequence[str],
    insert: Sequence[str],
    created_col: str | None = None,
    updated_col: str | None = None,
    now: _dt.date | None = None,
) -> DataFrame:
    """Column-level merge.

    A matched row takes the source values of ``update`` (and the update
    stamp); an unmatched source row is inserted with the ``insert`` columns
    (and the create stamp), other columns NULL; target rows without a match
    stay unchanged.  The result keeps the target's columns and order.  A stored
    row that several source rows match is an error when the result is read.
    """
    stamp = F.current_date() if now is None else F.lit(now)
    t = target.withColumn("__t", F.lit(True))
    same_key = Window.partitionBy(*_cols(keys), _spread_nulls(source, keys))
    s = source.withColumn("__s", F.count("*").over(same_key)).select(
        *_cols(keys), *[F.col(f"`{c}`").alias(f"__s_{c}") for c in source.columns if c not in keys], "__s")
    # Keys joined by SQL equality; a NULL key matches nothing.
    cond = [t[k] == s[k] for k in keys]
    j = t.join(s, cond, "full_outer")
    matched = F.col("__t").isNotNull() & F.col("__s").isNotNull()
    repeated = F.raise_error(F.lit(f"several source rows match a stored row on {', '.join(keys)}")).cast("boolean")
    j = j.where(F.when(matched & (F.col("__s") > 1), repeated).otherwise(True))
    inserted = F.col("__t").isNull()
    out = []
    for f in target.schema.fields:
        c = f.name
        if c in keys:
            expr = F.coalesce(t[c], s[c])
        elif c == updated_col:
            expr = F.when(matched, stamp).when(inserted, F.lit(None)).otherwise(F.col(f"`{c}`"))
        elif c == created_col:
            expr = F.when(inserted, stamp).otherwise(F.col(f"`{c}`"))
        else:
            src = F.col(f"`__s_{c}`") if f"__s_{c}" in s.columns else F.lit(None)
            expr = F.col(f"`{c}`")
            if c in update:
                expr = F.when(matched, src).otherwise(expr)
            if c in insert:
                expr = F.when(inserted, src).otherwise(expr)
            else:
                expr = F.when(inserted, F.lit(None)).otherwise(expr)
        out.append(expr.cast(f.dataType).alias(c))
    return j.select(*out)


def one_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the smallest by ``order``, whose columns are returned."""
    return df.groupBy(*_cols(keys)).agg(F.min(F.struct(*_cols(order))).alias("__row")).select(*_cols(keys), "__row.*")


def latest_per_key(df: DataFrame, keys: Sequence[str], order_col: str = "file_date") -> DataFrame:
    """The state after applying every batch of ``df`` in ``order_col`` order
    as a keyed upsert, computed in one pass.

    For each non-NULL key the rows of its latest batch survive (a later batch
    replaces all earlier rows of the key); rows with a NULL key part never
    match and all survive.  One shuffle on the key replaces one merge per
    batch.
    """
    w = Window.partitionBy(*_cols(keys), _spread_nulls(df, keys))
    tagged = df.withColumn("__latest", F.max(F.col(order_col)).over(w))
    return tagged.where(any_null(keys) | (F.col(order_col) == F.col("__latest"))).drop("__latest")


def latest_per_group(df: DataFrame, group: Sequence[str], order_col: str = "file_date") -> DataFrame:
    """The state after applying every batch as a replacement of whole groups
    (partition overwrite): each group, NULL forming one group, keeps only the
    rows of the latest batch that carried it."""
    w = Window.partitionBy(*_cols(group))
    tagged = df.withColumn("__latest", F.max(F.col(order_col)).over(w))
    return tagged.where(F.col(order_col) == F.col("__latest")).drop("__latest")
