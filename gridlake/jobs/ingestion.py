"""Ingestion jobs: load each dataset batch by batch into the processed layer.

Each ``ingest_*`` job applies every delivered batch of its dataset in date
order through the incremental loader (dimensions replaced, facts upserted
into race-bucket partitions) and returns the processed table afterwards.
The other jobs here are the alternative write strategies for results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.jobs.common import loader
from gridlake.operators.changes import insert_missing
from gridlake.plans.ingest import DEFAULT_SOURCE, conform
from gridlake.plans.loads import PROCESSED, BatchLoader
from gridlake.sinks.lakehouse import Lakehouse
from gridlake.sources import datasets as dsets
from gridlake.sources.datasets import RACE_BUCKET, processed_columns

# Rows that each race holds after each results batch that touched it.
RACE_COUNTS = "results_race_counts"


def ingest_dataset(spark: SparkSession, raw_root: str, name: str, data_source: str = DEFAULT_SOURCE,
                   lake: Lakehouse | None = None) -> DataFrame:
    """Apply every batch of one dataset in date order; return its table."""
    ld = loader(spark, raw_root, lake, data_source)
    ds = dsets.BY_NAME[name]
    for d in ld.feed.dataset_dates(ds):
        ld.ingest(ds, d)
        if ds is dsets.RESULTS:
            count_races(ld, d)
    return ld.lake.table(PROCESSED, name, processed_columns(ds))


def count_races(ld: BatchLoader, file_date: str) -> None:
    """Store how many results each race of a batch holds now that the batch is written."""
    lake, batch = ld.lake, ld.prepared_batch(dsets.RESULTS, file_date)
    stored = ld.spark.table(lake.name(PROCESSED, "results")).where(
        lake.in_partitions(RACE_BUCKET, lake.partition_values(batch, RACE_BUCKET)))
    races = batch.select("race_id").distinct()
    counts = stored.join(races, stored["race_id"].eqNullSafe(races["race_id"]), "left_semi").groupBy("race_id").agg(
        F.count("*").alias("row_count")).withColumn("file_date", F.lit(file_date))
    lake.overwrite_partitions(PROCESSED, RACE_COUNTS, counts, "file_date")


def ingest_circuits(spark: SparkSession, raw_root: str, data_source: str = DEFAULT_SOURCE) -> DataFrame:
    """Circuits dimension, replaced by each batch; read back by name and path."""
    ld = loader(spark, raw_root, None, data_source)
    ds = dsets.CIRCUITS
    for d in ld.feed.dataset_dates(ds):
        ld.ingest(ds, d)
    by_name = ld.lake.table(PROCESSED, ds.name, processed_columns(ds))
    by_path = ld.lake.table_by_path(PROCESSED, ds.name)
    if by_path.count() != by_name.count():
        raise RuntimeError("circuits read by path and by name disagree")
    return by_name


def ingest_races(spark: SparkSession, raw_root: str, data_source: str = DEFAULT_SOURCE) -> DataFrame:
    return ingest_dataset(spark, raw_root, "races", data_source)


def ingest_constructors(spark: SparkSession, raw_root: str, data_source: str = DEFAULT_SOURCE) -> DataFrame:
    return ingest_dataset(spark, raw_root, "constructors", data_source)


def ingest_drivers(spark: SparkSession, raw_root: str, data_source: str = DEFAULT_SOURCE) -> DataFrame:
    return ingest_dataset(spark, raw_root, "drivers", data_source)


def ingest_results(spark: SparkSession, raw_root: str, data_source: str = DEFAULT_SOURCE) -> DataFrame:
    return ingest_dataset(spark, raw_root, "results", data_source)


def ingest_pit_stops(spark: SparkSession, raw_root: str, data_source: str = DEFAULT_SOURCE) -> DataFrame:
    return ingest_dataset(spark, raw_root, "pit_stops", data_source)


def ingest_lap_times(spark: SparkSession, raw_root: str, data_source: str = DEFAULT_SOURCE) -> DataFrame:
    return ingest_dataset(spark, raw_root, "lap_times", data_source)


def ingest_qualifying(spark: SparkSession, raw_root: str, data_source: str = DEFAULT_SOURCE) -> DataFrame:
    return ingest_dataset(spark, raw_root, "qualifying", data_source)


def load_batch_overwrite(spark: SparkSession, raw_root: str, data_source: str = DEFAULT_SOURCE) -> DataFrame:
    """Results by the partition-overwrite strategy: each batch replaces all
    stored rows of every race it carries."""
    ld = loader(spark, raw_root, None, data_source, strategy="overwrite")
    ds = dsets.RESULTS
    for d in ld.feed.dataset_dates(ds):
        ld.ingest(ds, d)
    return ld.lake.table(PROCESSED, ds.name, processed_columns(ds))


def drop_and_append_results(spark: SparkSession, raw_root: str, data_source: str = DEFAULT_SOURCE) -> DataFrame:
    """The older overwrite form: drop the batch's races, then append it."""
    ld = loader(spark, raw_root, None, data_source)
    ds = dsets.RESULTS
    for d in ld.feed.dataset_dates(ds):
        ld.drop_races_then_append(ds.name, ld.prepared_batch(ds, d))
    return ld.lake.table(PROCESSED, ds.name, processed_columns(ds))


def append_results(spark: SparkSession, raw_root: str, data_source: str = DEFAULT_SOURCE) -> DataFrame:
    """Append every delivered results row, batch by batch, by column position."""
    ld = loader(spark, raw_root, None, data_source)
    ds = dsets.RESULTS
    for d in ld.feed.dataset_dates(ds):
        rows = conform(ld.feed.read_batch(ds, d), ds, data_source)
        ld.lake.append(PROCESSED, ds.name, rows, RACE_BUCKET)
    return ld.lake.table(PROCESSED, ds.name, processed_columns(ds))


def insert_missing_results(spark: SparkSession, raw_root: str, data_source: str = DEFAULT_SOURCE,
                           cutover: str | None = None) -> DataFrame:
    """Insert-only load: the cutover batch, then each later batch's results
    whose (result_id, race_id) is not stored yet; stored rows never change."""
    ld = loader(spark, raw_root, None, data_source)
    ds = dsets.RESULTS
    dates = ld.feed.dataset_dates(ds)
    cutover = cutover or (dates[0] if dates else None)
    for d in dates:
        if d < cutover:
            continue
        rows = ld.prepared_batch(ds, d)
        if d == cutover:
            ld.lake.replace(PROCESSED, ds.name, rows, RACE_BUCKET)
            continue
        _insert_missing(ld, ds.name, rows, list(ds.merge_keys))
    return ld.lake.table(PROCESSED, ds.name, processed_columns(ds))


def _insert_missing(ld: BatchLoader, table: str, rows: DataFrame, keys: list[str]) -> None:
    lake = ld.lake
    target = ld.spark.table(lake.name(PROCESSED, table))
    parts = lake.partition_values(rows, RACE_BUCKET)
    current = target.where(lake.in_partitions(RACE_BUCKET, parts))
    state = insert_missing(current, rows.select(*target.columns), keys)
    lake.rewrite_partitions(PROCESSED, table, RACE_BUCKET, parts, state)

