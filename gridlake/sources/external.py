"""SQL tables declared over delivered raw files (no copy): one table per
dataset over all its dated batch folders, with the feed's column names and
types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.sources.datasets import ALL


def declare_raw_tables(spark: SparkSession, database: str, raw_root: str, location: str | None = None) -> None:
    """Create the raw database if absent and (re)declare one external table
    per dataset over ``<raw_root>/*/<file>``."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{where}")
    for ds in ALL:
        cols = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ds.schema.fields)
        opts = {"path": f"{raw_root.rstrip('/')}/*/{ds.feed_path}", **ds.reader_options()}
        options = ", ".join(f"{k} '{v}'" for k, v in opts.items())
        spark.sql(f"DROP TABLE IF EXISTS {database}.{ds.name}")
        spark.sql(f"CREATE TABLE {database}.{ds.name} ({cols}) USING {ds.fmt} OPTIONS ({options})")


def raw_table_counts(spark: SparkSession, database: str) -> DataFrame:
    """Rows each declared raw table yields over all batches."""
    parts = [spark.table(f"{database}.{ds.name}").agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(ds.name).alias("table_name"), "row_count") for ds in ALL]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
