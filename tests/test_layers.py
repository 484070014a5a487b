"""Reports on layers, emptying them, and changes of stored rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from compare import as_bag
from gridlake.jobs import history, ingestion, loads, reports, tables
from gridlake.jobs.common import loader, open_lake
from gridlake.operators.changes import merge_columns
from gridlake.plans.loads import PRESENTATION, PROCESSED
from gridlake.session import held, session_conf
from gridlake.sources import datasets as dsets


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_the_inventory_changes_nothing(spark, small):
    lake = open_lake(spark)
    lake.replace("raw", "results", spark.range(7).toDF("resultId"))
    lake.replace(PROCESSED, "results", spark.range(3).toDF("result_id"))
    want = {("raw", "results", "managed", "resultId", 7), (PROCESSED, "results", "managed", "result_id", 3)}
    for _ in range(2):
        assert {tuple(r) for r in reports.table_inventory(spark, small, lake).collect()} == want
    assert lake.count("raw", "results") == 7


def test_emptied_layers_take_a_full_load_again(spark, small):
    lake = reports.complete_lake(spark, small)
    lake.reset_layer("demo", drop=False)
    reports.presentation_views(spark, small, lake=lake)
    before = {r.table_name: r.row_count for r in reports.inventory(spark, lake).where("layer <> 'raw' AND kind <> 'view'").collect()}
    raw_rows = sum(lake.count("raw", ds.name) for ds in dsets.ALL)
    found = {r.layer: tuple(r)[1:] for r in reports.reset_layers(spark, small, lake).collect()}
    assert found == {"raw": (8, 8, raw_rows), PROCESSED: (8, 0, 0), PRESENTATION: (5, 0, 0)}
    for layer in (PROCESSED, PRESENTATION):
        assert not any(files for _, _, files in os.walk(lake.location(layer)))
    assert not spark.catalog.databaseExists(lake.db("demo"))
    again = {r.layer: tuple(r)[1:] for r in reports.reset_layers(spark, small, lake).collect()}
    assert again == {"raw": (8, 8, raw_rows), PROCESSED: (0, 0, 0), PRESENTATION: (0, 0, 0)}
    reloaded = {r.table_name: r.total_rows for r in loads.full_load(spark, small, lake=lake).collect()}
    assert reloaded == before


def test_a_merge_source_that_repeats_a_stored_key_is_an_error(spark):
    target = spark.createDataFrame([(1, "a")], "id long, v string")
    new = [(2, "x"), (2, "y"), (None, "z"), (None, "z")]
    merged = merge_columns(target, spark.createDataFrame(new, "id long, v string"), ["id"], ["v"], ["id", "v"])
    assert sorted(map(tuple, merged.collect()), key=str) == sorted([(1, "a"), *new], key=str)
    twice = merge_columns(target, spark.createDataFrame([(1, "x"), (1, "y")], "id long, v string"), ["id"], ["v"], ["id", "v"])
    with pytest.raises(Exception, match="several source rows"):
        twice.collect()


def test_rows_change_in_steps_of_few_partitions(spark):
    lake = open_lake(spark)
    rows = [(k, None if k == 9 else k // 2) for k in range(10)]
    lake.replace(PROCESSED, "t", spark.createDataFrame(rows, "v long, part long"), "part")
    lake.rewrite_where(PROCESSED, "t", "part", F.col("v") >= 3, lambda df: df.where("v < 3 OR v > 7").withColumn("v", F.col("v") + 100), at_once=2)
    assert as_bag(map(tuple, lake.table(PROCESSED, "t").collect())) == as_bag([(0, 0), (1, 0), (102, 1), (108, 4), (109, None)])


def test_results_of_each_race_are_counted_after_each_batch(spark, small):
    lake = open_lake(spark)
    table = ingestion.ingest_dataset(spark, small, "results", lake=lake)
    counts = lake.table(PROCESSED, ingestion.RACE_COUNTS)
    last = counts.groupBy("race_id").agg(F.max_by("row_count", "file_date").alias("n"))
    assert as_bag(map(tuple, last.collect())) == as_bag(map(tuple, table.groupBy("race_id").count().collect()))


def test_times_without_a_zone_mean_utc(spark, small):
    by_zone = history.results_as_of_timestamp(spark, small, dt.datetime(2021, 3, 28, 1, tzinfo=dt.timezone(dt.timedelta(hours=2))))
    plain = history.results_as_of_timestamp(spark, small, dt.datetime(2021, 3, 27, 23))
    assert by_zone.count() == plain.count() < history.results_as_of_timestamp(spark, small, dt.datetime(2021, 3, 28)).count()


def test_standings_read_only_the_buckets_of_their_seasons(spark, small, monkeypatch):
    monkeypatch.setattr(dsets, "RACE_BUCKET_WIDTH", 4)
    ld = loader(spark, small)
    dates = ld.feed.dataset_dates(dsets.RESULTS)
    for d in dates[:2]:
        ld.load_batch(d)
    mart = spark.table(ld.lake.name(PRESENTATION, "race_results"))
    held = {(r.race_year, r.race_bucket) for r in mart.select("race_year", "race_bucket").distinct().collect()}
    season = max(y for y, _ in held)
    assert set(ld.buckets_of([season])) == {b for y, b in held if y == season} < {b for _, b in held}


def test_calendar_and_circuits_of_a_season(spark, small):
    races = tables.races_of_season(spark, small, season=2021, last_round=3)
    every = tables.races_of_season(spark, small, season=2021, last_round=99)
    assert every.count() > races.count() == every.where("round <= 3").count() > 0
    assert {r.race_year for r in every.collect()} == {2021}
    with_races, without = tables.circuits_with_races(spark, small, season=2021), tables.circuits_without_races(spark, small, season=2021)
    hosts = {r.circuit_id for r in every.collect() if r.circuit_id < 70}
    assert with_races.count() == len(hosts) > 0
    assert hosts.isdisjoint({r.circuit_id for r in without.collect()})
    assert without.where("circuit_id >= 70").count() == 0 and without.count() > 0


def test_kept_rows_of_a_small_batch_lie_in_few_partitions(spark):
    first = Window.partitionBy(F.col("id") % 10).orderBy("id")
    with session_conf(spark, spark__sql__shuffle__partitions="50"):
        rows = spark.range(100).withColumn("nth", F.row_number().over(first))
        with held(rows):
            with held(rows):  # a step that keeps what its caller keeps must not drop it
                assert rows.count() == 100
            assert rows.storageLevel.useMemory
            assert rows.rdd.getNumPartitions() < 10
        assert not rows.storageLevel.useMemory
