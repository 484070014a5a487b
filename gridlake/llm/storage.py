"""Intermediate tables in the folder that all machines of a cluster share."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from gridlake.session import shared_root


def run_folder(spark: SparkSession, label: str) -> str:
    """A new path for one run's files, under ``spark.checkpoint.dir``.

    A local session that names no such folder gets a temporary one; on a
    cluster the setting is required, since machines share no local folders.
    """
    try:
        root = shared_root(spark)
    except RuntimeError:
        if not spark.sparkContext.master.startswith("local["):
            raise
        root = tempfile.mkdtemp(prefix="gridlake-")
        spark.conf.set("spark.checkpoint.dir", root)
    return f"{root}/{label}-{uuid.uuid4().hex[:12]}"


class Scratch:
    """The intermediate tables of one run.

    Writing a table cuts its lineage: what follows reads files that survive
    the loss of any executor, and never repeats the work behind them.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.root = run_folder(spark, label)
        self._paths: dict[int, str] = {}

    def keep(self, df: DataFrame, rows_at_once: int | None = None) -> DataFrame:
        """Write ``df`` and return the written table.

        Spark decodes up to thousands of rows at once, but never more than a row
        group holds.  A table whose single rows are large names their number in
        ``rows_at_once``, so that readers need no more memory than these take.
        """
        path = f"{self.root}/{len(self._paths)}-{uuid.uuid4().hex[:8]}"
        writer = df.write if rows_at_once is None else df.write.option("parquet.block.row.count.limit", rows_at_once)
        writer.parquet(path)
        kept = self.spark.read.schema(df.schema).parquet(path)
        self._paths[id(kept)] = path
        self._hold = getattr(self, "_hold", [])
        self._hold.append(kept)
        return kept

    def drop(self, kept: DataFrame) -> None:
        """Delete a table that this run wrote and needs no more."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self._paths[id(kept)])
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
