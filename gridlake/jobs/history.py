"""Row history of the processed results table.

Version 0 is the empty table; version k is the table after the k-th results
batch, committed at that batch's date (00:00 UTC).  The history is built in
one pass from the rows each batch wrote, stored as a table beside a versions
table, and then read, described, restored or expired.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.jobs.common import open_lake, rebuild
from gridlake.operators import history as H
from gridlake.operators.changes import latest_per_group
from gridlake.plans.ingest import prepare
from gridlake.sinks.lakehouse import Lakehouse
from gridlake.sources import datasets as dsets
from gridlake.sources.datasets import RACE_BUCKET, processed_columns

LAYER = "processed"
RESULT_COLUMNS = [c for c in processed_columns(dsets.RESULTS) if c != "ingestion_date"]


def _midnight(d: str) -> _dt.datetime:
    return _dt.datetime.fromisoformat(d).replace(tzinfo=_dt.timezone.utc)


def build_results_history(spark: SparkSession, raw_root: str) -> tuple[Lakehouse, str, str]:
    """Write the results history and versions tables; return their names."""
    rb = rebuild(spark, raw_root)
    dates = rb.dates(dsets.RESULTS)
    numbering = spark.createDataFrame([(d, i + 1) for i, d in enumerate(dates)], "file_date string, version int")
    rows = prepare(rb.raw(dsets.RESULTS), dsets.RESULTS, rb.data_source, layout=False) \
        .join(F.broadcast(numbering), "file_date").select(*RESULT_COLUMNS, "version")
    hist = H.history_from_batches(rows, dsets.RESULTS.merge_keys, "version")
    versions = H.versions_frame(
        spark, [(0, _midnight(dates[0]) if dates else _midnight("1970-01-01"), "CREATE")]
        + [(i + 1, _midnight(d), "MERGE") for i, d in enumerate(dates)])
    lake = open_lake(spark)
    lake.replace(LAYER, "results_history", hist.select(*RESULT_COLUMNS, "valid_from", "valid_to"))
    lake.replace(LAYER, "results_versions", versions)
    return lake, lake.name(LAYER, "results_history"), lake.name(LAYER, "results_versions")


def results_history(spark: SparkSession, raw_root: str) -> DataFrame:
    _, hist, _ = build_results_history(spark, raw_root)
    return spark.table(hist)


def results_change_history(spark: SparkSession, raw_root: str) -> DataFrame:
    _, hist, versions = build_results_history(spark, raw_root)
    return H.change_history(spark.table(hist), spark.table(versions))


def results_as_of_version(spark: SparkSession, raw_root: str, version: int = 1) -> DataFrame:
    _, hist, versions = build_results_history(spark, raw_root)
    return H.as_of_version(spark.table(hist), spark.table(versions), version)


def results_as_of_timestamp(spark: SparkSession, raw_root: str,
                            ts: _dt.datetime = _dt.datetime(2021, 4, 20, tzinfo=_dt.timezone.utc)) -> DataFrame:
    _, hist, versions = build_results_history(spark, raw_root)
    return H.as_of_timestamp(spark.table(hist), spark.table(versions), ts)


def _commit(spark: SparkSession, lake: Lakehouse, history: DataFrame, versions: DataFrame,
            version: int, operation: str) -> tuple[DataFrame, DataFrame]:
    """Store a new history state and append its version; the written tables
    cut the lineage between versions."""
    stamp = versions.agg(F.max("committed_at")).collect()[0][0].astimezone(_dt.timezone.utc) + _dt.timedelta(hours=1)
    lake.replace(LAYER, "results_history_next", history)
    lake.replace(LAYER, "results_history", spark.table(lake.name(LAYER, "results_history_next")))
    spark.createDataFrame([(version, stamp, operation, True)], H.VERSIONS_SCHEMA) \
        .write.insertInto(lake.name(LAYER, "results_versions"))
    return spark.table(lake.name(LAYER, "results_history")), spark.table(lake.name(LAYER, "results_versions"))


def restore_deleted_results(spark: SparkSession, raw_root: str, driver_id: int = 1) -> DataFrame:
    """Delete one driver's results (a new version), then restore from the
    version before (another version): the table equals it again."""
    lake, hist_name, ver_name = build_results_history(spark, raw_root)
    hist, versions = spark.table(hist_name), spark.table(ver_name)
    n = H.last_version(versions)
    after_delete = H.as_of_version(hist, versions, n).where(
        ~F.coalesce(F.col("driver_id") == driver_id, F.lit(False)))
    hist, versions = _commit(spark, lake, H.record_version(hist, after_delete, n + 1), versions,
                             n + 1, "DELETE")
    restored = H.restore_state(hist, versions, n, dsets.RESULTS.merge_keys)
    hist, versions = _commit(spark, lake, H.record_version(hist, restored, n + 2), versions,
                             n + 2, "RESTORE")
    return H.as_of_version(hist, versions, n + 2)


def expire_results_history(spark: SparkSession, raw_root: str, retain_hours: float = 168) -> DataFrame:
    """Drop history closed before the retention cutoff; mark older versions
    unreadable."""
    lake, hist_name, ver_name = build_results_history(spark, raw_root)
    kept, marked = H.expire_history(spark.table(hist_name), spark.table(ver_name), retain_hours)
    # Both new states are staged before either table is swapped, since each
    # is computed from both old tables.
    lake.replace(LAYER, "results_versions_next", marked)
    lake.replace(LAYER, "results_history_next", kept)
    lake.replace(LAYER, "results_versions", spark.table(lake.name(LAYER, "results_versions_next")))
    lake.replace(LAYER, "results_history", spark.table(lake.name(LAYER, "results_history_next")))
    return spark.table(hist_name)


def adopt_results_history(spark: SparkSession, raw_root: str) -> DataFrame:
    """Adopt the partition-overwrite results table as version 0 of a
    history, keeping its partition layout; a versions table gains
    version 0 ('CONVERT')."""
    rb = rebuild(spark, raw_root)
    # The overwrite strategy's table after all batches: each race keeps the
    # rows of the last batch carrying it.
    prepared = prepare(rb.raw(dsets.RESULTS), dsets.RESULTS, rb.data_source, layout=True)
    table = latest_per_group(prepared, ["race_id"])
    lake = open_lake(spark)
    lake.replace(LAYER, "results", table, RACE_BUCKET)
    adopted = H.start_history(spark.table(lake.name(LAYER, "results")).drop("ingestion_date"))
    lake.replace(LAYER, "results_history", adopted, RACE_BUCKET)
    lake.replace(LAYER, "results_versions",
                 H.versions_frame(spark, [(0, _dt.datetime.now(_dt.timezone.utc), "CONVERT")]))
    return lake.table(LAYER, "results_history", RESULT_COLUMNS + ["valid_from", "valid_to"])
