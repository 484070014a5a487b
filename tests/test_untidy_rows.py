"""Loads stay right on large groups, repeated ids, NULL keys and repeated runs."""

from __future__ import annotations

import datetime as dt
import shutil

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from gridlake.jobs.common import loader, rebuild
from gridlake.operators import history
from gridlake.operators.ranking import rank_in_group
from gridlake.plans.loads import PRESENTATION, PROCESSED
from gridlake.sources import datasets as dsets


def test_ranks_of_many_rows_equal_a_plain_window(spark, tmp_path):
    rows = spark.range(400_000).select(
        (F.xxhash64("id") % 70).alias("season"), (F.xxhash64("id", F.lit(1)) % 5000).alias("points"),
        F.concat(F.lit("name "), F.col("id").cast("string")).alias("name"))
    rows.write.parquet(str(tmp_path / "rows"))
    stored = spark.read.parquet(str(tmp_path / "rows"))
    ranked = rank_in_group(stored, ["season"], [F.col("points").desc()], partitions=16)
    plain = stored.withColumn("rank", F.rank().over(Window.partitionBy("season").orderBy(F.desc("points"))).cast("int"))
    assert ranked.count() == 400_000
    assert ranked.exceptAll(plain).isEmpty()


@pytest.fixture(scope="module")
def untidy(spark, data_root, tmp_path_factory):
    """The small tables with repeated drivers and teams, and results without a race or driver."""
    root = tmp_path_factory.mktemp("untidy")
    for ds in dsets.ALL:
        shutil.copy(f"{data_root}/sf0.001/{ds.raw_table}.parquet", root)
    for name, change in (("raw_drivers", {"nationality": F.lit("Repeated")}), ("raw_constructors", {"name": F.lit("Repeated")}),
                         ("raw_results", {"driverId": F.lit(None).cast("long")}), ("raw_results", {"raceId": F.lit(None).cast("long")})):
        table = spark.read.parquet(f"{root}/{name}.parquet")
        more = table.where(F.xxhash64(*[F.col(table.columns[0])]) % 5 == 0).withColumns(change)
        table.unionByName(more).write.parquet(f"{root}/next")
        (root / f"{name}.parquet").rename(root / f"was-{len(list(root.iterdir()))}")
        (root / "next").rename(root / f"{name}.parquet")
    return str(root)


def test_loading_a_batch_again_changes_only_the_load_time(spark, untidy):
    ld = loader(spark, untidy)
    dates = ld.feed.dataset_dates(dsets.RESULTS)[:2]
    for d in dates:
        ld.ingest(dsets.RESULTS, d)
    table = ld.lake.name(PROCESSED, "results")
    before = [r for r in spark.table(table).drop("ingestion_date").collect()]
    assert any(r.driver_id is None for r in before)
    ld.ingest(dsets.RESULTS, dates[-1])
    again = spark.table(table).drop("ingestion_date").collect()
    assert sorted(map(str, before)) == sorted(map(str, again))


def test_calculated_results_have_one_row_per_key_in_both_loads(spark, untidy):
    ld = loader(spark, untidy)
    dates = ld.feed.batch_dates()[:3]
    for d in dates:
        ld.load_batch(d, marts_to_refresh=["calculated_race_results"])
    columns = ["driver_id", "race_id", "race_year", "driver_name", "team_name", "position", "points", "calculated_points"]
    loaded = ld.lake.table(PRESENTATION, "calculated_race_results", columns)
    assert loaded.count() == loaded.select("driver_id", "race_id").distinct().count() > 0
    rebuilt = rebuild(spark, untidy, through=dates[-1]).calculated_race_results().select(columns)
    assert sorted(map(str, loaded.collect())) == sorted(map(str, rebuilt.collect()))


def test_a_race_that_changes_season_leaves_no_row_behind(spark, untidy):
    lake = loader(spark, untidy).lake
    for year in (2001, 2002):
        row = spark.createDataFrame([(1, 7, year)], "driver_id long, race_id long, race_year int")
        lake.upsert(PROCESSED, "moved", row, ["driver_id", "race_id"], "race_year", key_sets_partition=False)
    assert [r.race_year for r in lake.table(PROCESSED, "moved").collect()] == [2002]


def test_restore_keeps_rows_with_a_null_key_once(spark):
    rows = spark.createDataFrame([(None, 1, 0, None), (5, 2, 0, 1)], "race_id long, v int, valid_from int, valid_to int")
    day = dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc)
    versions = history.versions_frame(spark, [(0, day, "CREATE"), (1, day + dt.timedelta(1), "DELETE")])
    restored = history.restore_state(rows, versions, 0, ["race_id"])
    assert sorted(r.v for r in restored.collect()) == [1, 2]
