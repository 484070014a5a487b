"""Shared set-up for runnable jobs.

Every job takes the Spark session and the folder holding the raw tables
(``raw_<dataset>.parquet``, each row carrying ``file_date``), plus keyword
parameters.  Jobs that write open a fresh lakehouse under the shared
checkpoint folder unless the caller passes ``lake``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import SparkSession

from gridlake.plans.ingest import DEFAULT_SOURCE
from gridlake.plans.loads import BatchLoader
from gridlake.plans.rebuild import Rebuild
from gridlake.sinks.lakehouse import Lakehouse
from gridlake.sources.feeds import TableFeed


def prepare_session(spark: SparkSession) -> None:
    """Race start times are wall-clock UTC; read and print them as such."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def feed(spark: SparkSession, raw_root: str) -> TableFeed:
    prepare_session(spark)
    return TableFeed(spark, raw_root)


def rebuild(spark: SparkSession, raw_root: str, data_source: str = DEFAULT_SOURCE,
            through: str | None = None, now: _dt.datetime | None = None, keep: bool = False) -> Rebuild:
    return Rebuild(spark, feed(spark, raw_root), data_source=data_source, now=now, through=through,
                   keep=keep)


def open_lake(spark: SparkSession, lake: Lakehouse | None = None) -> Lakehouse:
    prepare_session(spark)
    return lake or Lakehouse.create(spark)


def loader(spark: SparkSession, raw_root: str, lake: Lakehouse | None = None,
           data_source: str = DEFAULT_SOURCE, strategy: str = "merge") -> BatchLoader:
    return BatchLoader(open_lake(spark, lake), feed(spark, raw_root), data_source, strategy)
