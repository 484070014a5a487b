"""Feed readers on delivery folders the test writes itself: CSV with a
header (quoted commas, non-ASCII, the null marker), headerless CSV splits,
JSON lines with a nested name, and multi-line JSON arrays split over files.
All names and values below are made up for the test."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from gridlake.jobs import loads
from gridlake.plans.ingest import prepare
from gridlake.sources import datasets as dsets
from gridlake.sources.feeds import FolderFeed, TableFeed

CIRCUITS_CSV = (
    "circuitId,circuitRef,name,location,country,lat,lng,alt,url\n"
    '1,alpha,"Alpha Park, North",Øster,Nowhere,1.5,2.5,\\N,http://x/1\n'
    "2,beta,Beta Ring,Bétaville,Somewhere,3.5,4.5,120,http://x/2\n"
)
RACES_CSV = (
    "raceId,year,round,circuitId,name,date,time,url\n"
    "10,2021,1,1,Alpha GP,2021-03-28,15:00:00,http://r/10\n"
    "11,2021,2,2,Beta GP,2021-04-18,\\N,http://r/11\n"
    "12,2021,3,2,Gamma GP,2021-05-02,25:00:00,http://r/12\n"
)
LAPS_SPLITS = ["10,1,1,1,1:30.000,90000\n10,1,2,1,1:29.000,89000\n", "10,2,1,2,1:31.000,91000\n"]


def _write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


@pytest.fixture(scope="module")
def delivery():
    root = tempfile.mkdtemp(prefix="gridlake-feed-")
    d = "2021-03-28"
    _write(f"{root}/{d}/circuits.csv", CIRCUITS_CSV)
    _write(f"{root}/{d}/races.csv", RACES_CSV)
    _write(f"{root}/{d}/constructors.json",
           json.dumps({"constructorId": 5, "constructorRef": "c5", "name": "Team Five",
                       "nationality": "\\N", "url": "u"}) + "\n")
    _write(f"{root}/{d}/drivers.json", "\n".join(json.dumps(x) for x in [
        {"driverId": 1, "driverRef": "a", "number": 7, "code": "\\N",
         "name": {"forename": "Ann ", "surname": "Able"}, "dob": "1990-01-02", "nationality": "X", "url": "u"},
        {"driverId": 2, "driverRef": "b", "number": None, "code": "BBB",
         "name": {"forename": "Bo", "surname": None}, "dob": "1991-02-03", "nationality": "Y", "url": "u"},
    ]) + "\n")
    _write(f"{root}/{d}/results.json", "\n".join(json.dumps(x) for x in [
        {"resultId": 100, "raceId": 10, "driverId": 1, "constructorId": 5, "number": 7, "grid": 0,
         "position": 1, "positionText": 1, "positionOrder": 1, "points": 25.5, "laps": 50,
         "time": "1:30:00.000", "milliseconds": 5400000, "fastestLap": None, "rank": None,
         "fastestLapTime": "\\N", "fastestLapSpeed": None, "statusId": "1"},
        {"resultId": 101, "raceId": 10, "driverId": 2, "constructorId": 5, "number": "\\N", "grid": 2,
         "position": "\\N", "positionText": "R", "positionOrder": 2, "points": 0, "laps": 10,
         "time": "\\N", "milliseconds": "\\N", "fastestLap": None, "rank": None,
         "fastestLapTime": "\\N", "fastestLapSpeed": None, "statusId": "5"},
        # The same race and driver again under a later result id: dropped.
        {"resultId": 102, "raceId": 10, "driverId": 2, "constructorId": 5, "number": None, "grid": 2,
         "position": None, "positionText": "R", "positionOrder": 2, "points": 1, "laps": 10,
         "time": "\\N", "milliseconds": None, "fastestLap": None, "rank": None,
         "fastestLapTime": "\\N", "fastestLapSpeed": None, "statusId": "5"},
    ]) + "\n")
    _write(f"{root}/{d}/pit_stops.json", json.dumps([
        {"raceId": 10, "driverId": 1, "stop": 1, "lap": 5, "time": "15:10:00", "duration": 23.481,
         "milliseconds": 23481},
        {"raceId": 10, "driverId": 2, "stop": 1, "lap": 6, "time": "15:11:00", "duration": "1:02.345",
         "milliseconds": 62345},
    ], indent=2))
    for i, text in enumerate(LAPS_SPLITS):
        _write(f"{root}/{d}/lap_times/lap_times_split_{i + 1}.csv", text)
    for i, chunk in enumerate([[1], [2, 3]]):
        _write(f"{root}/{d}/qualifying/qualifying_split_{i + 1}.json", json.dumps([
            {"qualifyId": q, "raceId": 10, "driverId": q, "constructorId": 5, "number": q,
             "position": q, "q1": "1:20.000" if q != 3 else "\\N", "q2": "\\N", "q3": "\\N"}
            for q in chunk], indent=2))
    return root


def test_folder_feed_reads_every_format(spark, delivery):
    feed = FolderFeed(spark, delivery)
    counts = {ds.name: feed.read_batch(ds, "2021-03-28").count() for ds in dsets.ALL}
    assert counts == {"circuits": 2, "races": 3, "constructors": 1, "drivers": 2, "results": 3,
                      "pit_stops": 2, "lap_times": 3, "qualifying": 3}
    assert feed.batch_dates() == ["2021-03-28"]
    assert feed.read_all(dsets.LAP_TIMES).where(F.col("file_date") == "2021-03-28").count() == 3


def test_conformed_values(spark, delivery):
    feed = FolderFeed(spark, delivery)
    circuits = prepare(feed.read_batch(dsets.CIRCUITS, "2021-03-28"), dsets.CIRCUITS, "t", layout=False)
    first = circuits.where("circuit_id = 1").first()
    assert first.name == "Alpha Park, North" and first.location == "Øster" and first.altitude is None
    races = {r.race_id: r.race_timestamp for r in
             prepare(feed.read_batch(dsets.RACES, "2021-03-28"), dsets.RACES, "t").collect()}
    assert races[10] is not None and races[11] is None and races[12] is None
    drivers = {r.driver_id: r for r in prepare(feed.read_batch(dsets.DRIVERS, "2021-03-28"),
                                               dsets.DRIVERS, "t").collect()}
    assert drivers[1].name == "Ann  Able" and drivers[1].code is None
    assert drivers[2].name is None
    results = prepare(feed.read_batch(dsets.RESULTS, "2021-03-28"), dsets.RESULTS, "t").collect()
    assert sorted(r.result_id for r in results) == [100, 101]
    kept = {r.result_id: r for r in results}
    assert kept[100].points == 25.5 and kept[100].position_text == "1"
    assert kept[101].position is None and kept[101].time is None
    pits = {r.driver_id: r.duration for r in
            prepare(feed.read_batch(dsets.PIT_STOPS, "2021-03-28"), dsets.PIT_STOPS, "t").collect()}
    assert pits == {1: "23.481", 2: "1:02.345"}


def test_table_feed_lists_batches_of_a_partitioned_raw_table(spark, data_root, tmp_path):
    src = TableFeed(spark, os.path.join(data_root, "sf0.001"))
    raw = src.read_all(dsets.RESULTS)
    raw.write.partitionBy("file_date").parquet(str(tmp_path / "raw_results.parquet"))
    partitioned = TableFeed(spark, str(tmp_path))
    assert partitioned.dataset_dates(dsets.RESULTS) == src.dataset_dates(dsets.RESULTS)
    d = src.dataset_dates(dsets.RESULTS)[1]
    assert partitioned.read_batch(dsets.RESULTS, d).count() == src.read_batch(dsets.RESULTS, d).count()


def test_path_and_external_writes(spark, tmp_path):
    from gridlake.sinks.files import register_location, write_external, write_path

    df = spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string")
    write_path(df, str(tmp_path / "p"))
    with pytest.raises(Exception):
        write_path(df, str(tmp_path / "p"))
    spark.sql("CREATE DATABASE IF NOT EXISTS sink_test")
    write_external(df, "sink_test.ext", str(tmp_path / "ext"))
    spark.sql("DROP TABLE sink_test.ext")
    assert spark.read.parquet(str(tmp_path / "ext")).count() == 2
    register_location(spark, "sink_test.again", str(tmp_path / "ext"))
    assert spark.table("sink_test.again").count() == 2


def test_batch_loader_on_delivered_files(spark, delivery, tmp_path):
    from gridlake.plans.loads import BatchLoader
    from gridlake.sinks.lakehouse import Lakehouse

    lake = Lakehouse.create(spark, root=str(tmp_path / "lake"), namespace="feedlake")
    loaded = BatchLoader(lake, FolderFeed(spark, delivery)).load_batch("2021-03-28")
    assert sorted(loaded) == sorted(ds.name for ds in dsets.ALL)
    rr = {r.driver_id: r for r in spark.table("feedlake_presentation.race_results").collect()}
    assert set(rr) == {1, 2} and rr[1].circuit_location == "Øster" and rr[1].team == "Team Five"
    standings = spark.table("feedlake_presentation.driver_standings").collect()
    assert {(r.driver_name, r.total_points, r.wins, r.rank) for r in standings} == {
        ("Ann  Able", 25.5, 1, 1), (None, 0.0, 0, 2)}
    calc = spark.table("feedlake_presentation.calculated_race_results").collect()
    assert [(r.driver_id, r.calculated_points) for r in calc] == [(1, 10)]


def test_delivered_lap_lines_are_taken_apart_once(spark, tmp_path, monkeypatch):
    # Lines made up for this test; the third has a word for a lap number.
    lines = [(k, "laps.csv", k, text, "2021-03-21") for k, text in enumerate(["1,2,3,4,1:20.1,80100", "1,2,4,4,,", "1,2,five,4,,"])]
    spark.createDataFrame(lines, "lineId long, file string, line int, text string, file_date string").write.parquet(
        f"{tmp_path}/raw_lap_lines.parquet")
    seen = spark.sparkContext.accumulator(0)

    def counted(text):
        seen.add(1)
        return text

    parse = loads.parse_lap_lines
    monkeypatch.setattr(loads, "parse_lap_lines", lambda rows: parse(rows.withColumn("text", F.udf(counted)("text"))))
    assert [(r.line_id, r.reason) for r in loads.malformed_rows(spark, str(tmp_path)).collect()] == [(2, "number")]
    assert seen.value == len(lines)
