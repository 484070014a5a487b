"""The lakehouse: one catalog database and one folder per layer, and the
partition-aware writes that keep its tables current.

Layers are ``raw``, ``processed`` and ``presentation``.  Tables are managed
Parquet tables in a database whose location is the layer folder, so they can
be read by name (``spark.table``) or by path.

Writes never rewrite more than they must:

* ``replace``   whole-table overwrite (dimensions, rebuilt marts);
* ``upsert``    keyed merge that rewrites only the partitions the incoming
                rows (and the stored rows they replace) live in;
* ``overwrite_partitions``  dynamic partition overwrite;
* ``drop_partitions`` / ``append``  the older drop-then-append strategy.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.operators import changes
from gridlake.session import DYNAMIC_OVERWRITE, held, new_run_folder, session_conf, unique_suffix

LAYERS = ("raw", "processed", "presentation")
# Columns that exist only to lay out files; readers hide them.
LAYOUT_COLUMNS = ("race_bucket",)


def _sql_literal(v: object) -> str:
    if v is None:
        return "NULL"
    if isinstance(v, (int, float)):
        return repr(v)
    return "'" + str(v).replace("\\", "\\\\").replace("'", "\\'") + "'"


class Lakehouse:
    """A set of layer databases rooted at one folder."""

    def __init__(self, spark: SparkSession, root: str, namespace: str,
                 now: _dt.datetime | None = None) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.namespace = namespace
        self.now = now

    # ---- set-up -----------------------------------------------------------

    @classmethod
    def create(cls, spark: SparkSession, root: str | None = None, namespace: str | None = None,
               now: _dt.datetime | None = None, layers: Iterable[str] = LAYERS) -> Lakehouse:
        """Open (creating if absent) a lakehouse at ``root``.

        Without a root, a fresh run folder under the shared checkpoint
        folder is used; without a namespace, a unique one is chosen so that
        runs in one session never share tables.
        """
        root = root or new_run_folder(spark, "lake")
        namespace = namespace or f"lake_{unique_suffix()}"
        lake = cls(spark, root, namespace, now)
        for layer in layers:
            lake.reset_layer(layer, drop=False)
        return lake

    def db(self, layer: str) -> str:
        return f"{self.namespace}_{layer}"

    def location(self, layer: str, table: str | None = None) -> str:
        base = f"{self.root}/{layer}"
        return f"{base}/{table}" if table else base

    def name(self, layer: str, table: str) -> str:
        return f"{self.db(layer)}.{table}"

    def reset_layer(self, layer: str, drop: bool = True) -> None:
        """Create a layer database at its folder; with ``drop``, first drop it
        with all its tables (an empty layer before a full reload)."""
        if drop:
            self.spark.sql(f"DROP DATABASE IF EXISTS {self.db(layer)} CASCADE")
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.db(layer)} LOCATION '{self.location(layer)}'"
        )

    # ---- reads ------------------------------------------------------------

    def exists(self, layer: str, table: str) -> bool:
        return self.spark.catalog.tableExists(self.name(layer, table))

    def table(self, layer: str, table: str, columns: Sequence[str] | None = None) -> DataFrame:
        """A table by name, layout columns hidden, optionally in a given order."""
        df = self.spark.table(self.name(layer, table))
        if columns is not None:
            return df.select(*[F.col(f"`{c}`") for c in columns])
        return df.drop(*[c for c in LAYOUT_COLUMNS if c in df.columns])

    def table_by_path(self, layer: str, table: str) -> DataFrame:
        return self.spark.read.parquet(self.location(layer, table))

    def count(self, layer: str, table: str) -> int:
        return self.spark.table(self.name(layer, table)).count()

    # ---- writes -----------------------------------------------------------

    @staticmethod
    def _cluster(df: DataFrame, partition_by: str | None) -> DataFrame:
        """Group rows by output partition before a partitioned write.

        A rebalance (not a plain repartition) lets adaptive execution split
        a partition value holding a large share of the rows over several
        tasks and merge small ones, so file sizes stay even under skew.
        """
        return df.hint("rebalance", partition_by) if partition_by else df

    def replace(self, layer: str, table: str, df: DataFrame, partition_by: str | None = None,
                clustered: bool = False) -> None:
        """Create or replace a managed table with ``df``.

        ``clustered`` says that rows of a partition already lie together in few
        tasks, so that they aren't shuffled again.
        """
        w = (df if clustered else self._cluster(df, partition_by)).write.mode("overwrite").format("parquet")
        if partition_by:
            w = w.partitionBy(partition_by)
        w.saveAsTable(self.name(layer, table))

    def create_if_absent(self, layer: str, table: str, df: DataFrame, partition_by: str | None) -> bool:
        """Create the table from ``df`` when absent; True when it was created."""
        if self.exists(layer, table):
            return False
        self.replace(layer, table, df, partition_by)
        return True

    def _insert(self, layer: str, table: str, df: DataFrame, overwrite: bool,
                partition_by: str | None) -> None:
        """Positional insert, after selecting the target's column order."""
        name = self.name(layer, table)
        target_cols = self.spark.table(name).columns
        df = self._cluster(df.select(*[F.col(f"`{c}`") for c in target_cols]), partition_by)
        with session_conf(self.spark, **DYNAMIC_OVERWRITE):
            df.write.insertInto(name, overwrite=overwrite)

    def overwrite_partitions(self, layer: str, table: str, df: DataFrame, partition_by: str) -> None:
        """Replace exactly the partitions present in ``df``; create the table
        on first use.  Other partitions keep their files."""
        if self.create_if_absent(layer, table, df, partition_by):
            return
        self._insert(layer, table, df, overwrite=True, partition_by=partition_by)

    def append(self, layer: str, table: str, df: DataFrame, partition_by: str | None = None) -> None:
        """Append by column position; duplicates are kept."""
        if self.create_if_absent(layer, table, df, partition_by):
            return
        self._insert(layer, table, df, overwrite=False, partition_by=partition_by)

    def partition_values(self, df: DataFrame, partition_by: str) -> list[object]:
        """Distinct partition values of ``df``.

        The list has one entry per touched partition, bounded by the
        table's layout (not its row count); it becomes a static partition
        filter so that only those folders are read.
        """
        return [r[0] for r in df.select(partition_by).distinct().collect()]

    @staticmethod
    def in_partitions(partition_by: str, values: Sequence[object]) -> Column:
        present = [v for v in values if v is not None]
        cond = F.col(partition_by).isin(present) if present else F.lit(False)
        if any(v is None for v in values):
            cond = cond | F.col(partition_by).isNull()
        return cond

    def upsert(self, layer: str, table: str, source: DataFrame, keys: Sequence[str],
               partition_by: str, key_sets_partition: bool = True,
               null_safe: bool = False, parts: Sequence[object] | None = None,
               batches: tuple[str, Sequence[object]] | None = None) -> None:
        """Keyed merge into a partitioned table, creating it on first use.

        Only partitions holding incoming rows are read and rewritten.  When
        the key does not determine the partition (a race moving season), the
        partitions of the stored rows being replaced are rewritten as well.
        A caller that already knows the incoming rows' partitions passes
        them as ``parts``.  ``batches`` names the batch column and the batches in
        ``source``: their stored rows with a NULL key part are replaced when
        the batch is applied again.
        """
        if self.create_if_absent(layer, table, source, partition_by):
            return
        # The incoming rows are read by several jobs (touched partitions,
        # the merge); they are an increment, so keep them for this write.
        with held(source):
            target = self.spark.table(self.name(layer, table))
            if parts is None or not key_sets_partition:
                touched = source.select(partition_by)
                if not key_sets_partition:
                    replaced = target.join(source.select(*keys), list(keys), "left_semi")
                    touched = touched.unionByName(replaced.select(partition_by))
                parts = self.partition_values(touched, partition_by)
            current = target.where(self.in_partitions(partition_by, parts))
            state = changes.upsert(current, source.select(*target.columns), keys, null_safe, batches)
            if key_sets_partition:  # every touched partition receives rows
                self._insert(layer, table, state, overwrite=True, partition_by=partition_by)
            else:
                self.rewrite_partitions(layer, table, partition_by, parts, state)

    def rewrite_partitions(self, layer: str, table: str, partition_by: str, parts: Sequence[object],
                           new_state: DataFrame) -> None:
        """Replace the given partitions with ``new_state`` (rows of those
        partitions only); partitions left without rows are dropped."""
        with held(new_state):  # computed once for the check and the write
            filled = set(self.partition_values(new_state, partition_by))
            # Dynamic overwrite never clears a partition that receives no rows,
            # so partitions the change empties are dropped explicitly.
            empty = [p for p in parts if p not in filled]
            self._insert(layer, table, new_state, overwrite=True, partition_by=partition_by)
        self.drop_partitions(layer, table, partition_by, empty)

    def rewrite_where(self, layer: str, table: str, partition_by: str, pred: Column,
                      change: Callable[[DataFrame], DataFrame], at_once: int = 1000) -> None:
        """Apply ``change`` to every partition that holds a row meeting ``pred``.

        Partitions are taken in order, ``at_once`` at a time, so neither the list
        of them nor one write grows with the table.
        """
        name, done = self.name(layer, table), None
        while True:
            hit = self.spark.table(name).where(pred)
            if done:
                hit = hit.where(F.col(partition_by) > done[-1] if done[-1] is not None else F.col(partition_by).isNotNull())
            done = [r[0] for r in hit.select(partition_by).distinct().orderBy(F.col(partition_by).asc_nulls_first()).limit(at_once).collect()]
            if not done:
                return
            self.rewrite_partitions(layer, table, partition_by, done,
                                    change(self.spark.table(name).where(self.in_partitions(partition_by, done))))

    def drop_partitions(self, layer: str, table: str, partition_by: str, values: Iterable[object]) -> None:
        """``ALTER TABLE ... DROP IF EXISTS PARTITION`` for each value."""
        name = self.name(layer, table)
        for v in values:
            if v is None:
                lit = "'__HIVE_DEFAULT_PARTITION__'"
            else:
                lit = _sql_literal(v)
            self.spark.sql(f"ALTER TABLE {name} DROP IF EXISTS PARTITION ({partition_by} = {lit})")

    def drop_table(self, layer: str, table: str) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.name(layer, table)}")
