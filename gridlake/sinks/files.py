"""Writes by location, outside the lakehouse catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_path(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: str | None = None) -> None:
    """Write Parquet files at ``path``; ``mode`` is overwrite, append, or
    (by default) fail when the location already holds data."""
    w = df.write.mode(mode).format("parquet")
    if partition_by:
        w = df.hint("rebalance", partition_by).write.mode(mode).format("parquet").partitionBy(partition_by)
    w.save(path)


def write_external(df: DataFrame, name: str, path: str, mode: str = "overwrite") -> None:
    """Save ``df`` as a catalog table whose files live at ``path`` and
    survive ``DROP TABLE``."""
    df.write.mode(mode).format("parquet").option("path", path).saveAsTable(name)


def register_location(spark: SparkSession, name: str, path: str, partitioned: bool = False) -> None:
    """Declare a table over Parquet files already at ``path``."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} USING parquet LOCATION '{path}'")
    if partitioned:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
