"""Write strategies, resumable backfill, row history and the streaming
upsert, on the smallest test tables."""

from __future__ import annotations

import os
import tempfile
import threading

import pytest
from pyspark.sql import functions as F

from compare import as_bag
from gridlake.jobs import history as history_jobs
from gridlake.jobs import ingestion, loads
from gridlake.jobs.common import loader, open_lake, rebuild
from gridlake.operators import history as H
from gridlake.operators.changes import latest_per_group
from gridlake.plans.ingest import prepare
from gridlake.plans.loads import PRESENTATION, PROCESSED, BatchLoader
from gridlake.session import at_once
from gridlake.sources import datasets as dsets
from gridlake.sources.datasets import processed_columns
from gridlake.sources.feeds import TableFeed
from gridlake.sources.schemas import with_batch

RESULT_COLS = [c for c in processed_columns(dsets.RESULTS) if c != "ingestion_date"]


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def bag(df, cols=RESULT_COLS):
    return as_bag(tuple(r) for r in df.select(*cols).collect())


def test_overwrite_strategies_agree(spark, small):
    overwrite = ingestion.load_batch_overwrite(spark, small)
    drop_append = ingestion.drop_and_append_results(spark, small)
    rb = rebuild(spark, small)
    closed = latest_per_group(prepare(rb.raw(dsets.RESULTS), dsets.RESULTS, layout=False), ["race_id"])
    assert bag(overwrite) == bag(drop_append) == bag(closed)


def test_append_keeps_every_delivered_row(spark, small):
    raw = rebuild(spark, small).raw(dsets.RESULTS).count()
    assert ingestion.append_results(spark, small).count() == raw


def test_insert_missing_never_changes_stored_rows(spark, small):
    out = ingestion.insert_missing_results(spark, small)
    rb = rebuild(spark, small)
    dates = rb.dates(dsets.RESULTS)
    cutover = prepare(rb.raw(dsets.RESULTS).where(F.col("file_date") == dates[0]), dsets.RESULTS, layout=False)
    stored = out.where(F.col("file_date") == dates[0])
    assert bag(stored) == bag(cutover)
    keys = out.select("result_id", "race_id").where("race_id IS NOT NULL")
    assert keys.count() == keys.distinct().count()


def test_backfill_resumes_after_a_stop(spark, small):
    wanted = ["2021-06-27", "2021-03-21", "2021-05-09", "2021-03-28", "2021-03-21", "2021-04-04"]
    lake = open_lake(spark)
    first = loads.backfill(spark, small, wanted, lake=lake, stop_after=2)
    assert first.where("status = 'loaded'").count() == 2
    resumed = {r.file_date: (r.status, r.applied_order) for r in
               loads.backfill(spark, small, wanted, lake=lake).collect()}
    assert resumed == {"2021-03-21": ("loaded", 1), "2021-03-28": ("loaded", 2),
                       "2021-04-04": ("loaded", 3), "2021-05-09": ("missing", None),
                       "2021-06-27": ("loaded", 4)}
    with pytest.raises(RuntimeError):
        loads.backfill(spark, small, ["2021-05-02"], lake=lake)


def test_datasets_of_a_batch_are_stored_at_the_same_time(spark, small):
    everyone = threading.Barrier(len(dsets.ALL), timeout=60)

    class Meeting(BatchLoader):
        def store(self, ds, file_date, rows):
            everyone.wait()  # passes only when all eight have come here
            super().store(ds, file_date, rows)

    ld = loader(spark, small)
    date = ld.feed.batch_dates()[0]
    assert Meeting(ld.lake, ld.feed).load_batch(date) == [ds.name for ds in dsets.ALL]


def test_a_failing_ingest_stops_the_batch_before_its_marts(spark, small):
    class Failing(BatchLoader):
        def store(self, ds, file_date, rows):
            if ds is dsets.LAP_TIMES:
                raise OSError("no space left")
            super().store(ds, file_date, rows)

    ld = loader(spark, small)
    date = ld.feed.batch_dates()[0]
    with pytest.raises(OSError):
        Failing(ld.lake, ld.feed).load_batch(date)
    assert not ld.lake.exists(PRESENTATION, "race_results")
    ld.load_batch(date)
    assert ld.lake.exists(PRESENTATION, "race_results")


@pytest.fixture
def lap_loader(spark, tmp_path):
    """A loader whose first batch holds laps that repeat, lack a part of their key or lie in other partitions."""
    laps = [(race, driver, lap, None, None, ms, "2021-03-21") for race, driver, lap, ms in [
        (5000, 1, 1, 90), (1, 1, 1, None), (1, 1, 1, 80), (1, 1, 1, 70), (1024, 2, 1, 60), (1023, 2, 1, 50),
        (1, None, 1, 40), (1, None, 1, 40), (1, 1, None, 30)]]
    spark.createDataFrame(laps, with_batch(dsets.LAP_TIMES.schema)).write.parquet(str(tmp_path / "raw_lap_times.parquet"))
    return BatchLoader(open_lake(spark), TableFeed(spark, str(tmp_path)))


def test_the_first_batch_is_stored_whole(spark, lap_loader):
    assert lap_loader.ingest(dsets.LAP_TIMES, "2021-03-21")
    stored = spark.table(lap_loader.lake.name(PROCESSED, "lap_times"))
    found = stored.select("race_bucket", "race_id", "driver_id", "lap", "milliseconds", "file_date").collect()
    assert as_bag(map(tuple, found)) == as_bag((*row, "2021-03-21") for row in [
        (0, 1, 1, 1, 70), (0, 1, 1, None, 30), (0, 1, None, 1, 40), (0, 1, None, 1, 40),
        (0, 1023, 2, 1, 50), (1, 1024, 2, 1, 60), (4, 5000, 1, 1, 90)])


def test_the_first_batch_is_sorted_once(lap_loader):
    written = lap_loader.first_rows(dsets.LAP_TIMES, "2021-03-21").sortWithinPartitions("race_bucket")
    assert written._jdf.queryExecution().executedPlan().toString().count("Sort [") == 1


def test_the_date_of_a_batch_is_not_sorted(lap_loader):
    for rows in (lap_loader.first_rows(dsets.LAP_TIMES, "2021-03-21"), lap_loader.prepared_batch(dsets.LAP_TIMES, "2021-03-21")):
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert not [line for line in plan.splitlines() if ("Sort [" in line or "Exchange" in line) and "file_date" in line]
        assert {r.file_date for r in rows.collect()} == {"2021-03-21"}


def test_steps_at_once_share_settings_and_leave_none(spark):
    setting, seen = "spark.sql.sources.partitionOverwriteMode", []
    before = spark.conf.get(setting)
    at_once(spark, [lambda: seen.append(spark.conf.get(setting).lower())] * 3)
    assert seen == ["dynamic"] * 3 and spark.conf.get(setting) == before


def test_write_strategies_are_loaded_at_the_same_time(spark, small, monkeypatch):
    both, load = threading.Barrier(2, timeout=60), BatchLoader.load_batch

    def load_together(self, file_date):
        both.wait()
        return load(self, file_date)

    monkeypatch.setattr(BatchLoader, "load_batch", load_together)
    counts = loads.load_dated_batch(spark, small, ["2021-03-21"])
    rows = {(r.strategy, r.table_name): r.total_rows for r in counts.collect()}
    assert len(rows) == 16 and all(rows["merge", ds.name] == rows["overwrite", ds.name] > 0 for ds in dsets.ALL)


def test_history_reads_every_version(spark, small):
    lake, hist_name, ver_name = history_jobs.build_results_history(spark, small)
    hist, versions = spark.table(hist_name), spark.table(ver_name)
    ld = loader(spark, small)
    assert H.as_of_version(hist, versions, 0).count() == 0
    for k, d in enumerate(ld.feed.dataset_dates(dsets.RESULTS), start=1):
        ld.ingest(dsets.RESULTS, d)
        if k in (1, 2, 5):
            state = ld.lake.table(PROCESSED, "results")
            assert bag(H.as_of_version(hist, versions, k)) == bag(state), k
    changes = {r.version: (r.rows_added, r.rows_removed) for r in H.change_history(hist, versions).collect()}
    assert changes[0] == (0, 0)
    with pytest.raises(ValueError):
        H.as_of_version(hist, versions, len(changes) + 3)


def test_restore_returns_to_the_version_before_the_delete(spark, small):
    restored = history_jobs.restore_deleted_results(spark, small)
    lake, hist_name, ver_name = history_jobs.build_results_history(spark, small)
    versions = spark.table(ver_name)
    last = H.as_of_version(spark.table(hist_name), versions, H.last_version(versions))
    assert bag(restored) == bag(last)
