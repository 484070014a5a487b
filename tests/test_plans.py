"""Physical plans: filters reach the scan, stored tables are pruned by
partition, no Python runs per row, and no join degenerates to a product."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from gridlake.jobs import analysis, tables
from gridlake.jobs.common import feed, open_lake, rebuild
from gridlake.plans.ingest import rebuild_fact
from gridlake.plans.loads import PROCESSED
from gridlake.sources import datasets as dsets
from gridlake.sources.schemas import with_batch


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_batch_filter_and_columns_reach_the_scan(spark, small):
    plan = plan_of(feed(spark, small).read_batch(dsets.RESULTS, "2021-03-28").select("resultId"))
    assert "PushedFilters: [IsNotNull(file_date), EqualTo(file_date,2021-03-28)]" in plan
    assert "ReadSchema: struct<resultId:bigint,file_date:string>" in plan


def test_stored_partitions_are_pruned(spark, small):
    lake = open_lake(spark)
    lake.replace(PROCESSED, "results", rebuild(spark, small).processed("results", layout=True), "race_bucket")
    table = spark.table(lake.name(PROCESSED, "results"))
    plan = plan_of(table.where(lake.in_partitions("race_bucket", [0])))
    assert "PartitionFilters: [isnotnull(race_bucket" in plan and "(race_bucket" in plan


@pytest.mark.parametrize("job", [
    analysis.driver_standings_full, analysis.top_driver_trend, analysis.driver_dominance_rank,
    tables.orphan_results, tables.duplicate_keys, tables.approx_lap_time_quantiles,
])
def test_no_python_per_row_and_no_products(spark, small, job):
    plan = plan_of(job(spark, small))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_the_pairing_job_is_the_only_product(spark, small):
    plan = plan_of(tables.circuit_race_cross(spark, small))
    assert "BroadcastNestedLoopJoin" in plan or "CartesianProduct" in plan
    assert plan_of(tables.circuit_races_full(spark, small).where(F.lit(True))).count("NestedLoop") == 0


def test_rebuilt_lap_times_are_shuffled_once(spark):
    """One order of the rows serves both choices among repeats, and the partitions that are written."""
    laps = [(7, 1, 1, 2, "1:31", 91000, "2021-03-21"), (7, 1, 1, 1, "1:30", 90000, "2021-03-21"),
            (7, 1, 2, 1, "1:29", 89000, "2021-03-21"), (7, 1, 2, 1, "1:28", 88000, "2021-03-28"),
            (7, None, 2, 1, "1:27", 87000, "2021-03-21"), (7, None, 2, 1, "1:27", 87000, "2021-03-28")]
    rows = rebuild_fact(spark.createDataFrame(laps, with_batch(dsets.LAP_TIMES.schema)), dsets.LAP_TIMES)
    assert plan_of(rows).count("Exchange ") == 1
    assert sorted(r.milliseconds for r in rows.collect()) == [87000, 87000, 88000, 90000]
