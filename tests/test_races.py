"""Race and delivery analyses, on hand-worked rows."""

from __future__ import annotations

import numpy as np
import pytest

from gridlake.jobs import loads, races as race_jobs, reports
from gridlake.jobs.common import open_lake
from gridlake.plans import deliveries, forecast, races
from gridlake.plans.loads import PRESENTATION, PROCESSED
from gridlake.sources import datasets as dsets
from gridlake.sources.schemas import with_batch

RESULTS = "result_id long, race_id long, driver_id long, constructor_id long, position int, points float, grid int, file_date string"
RACES = "race_id long, race_year int, round int, name string"


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def raw(spark, ds, *records):
    """Raw rows with the given fields, all others NULL."""
    schema = with_batch(ds.schema)
    return spark.createDataFrame([tuple(r.get(n) for n in schema.fieldNames()) for r in records], schema)


def lap(driver, number, position=None, ms=None, date="2021-03-21", race=1):
    return {"raceId": race, "driverId": driver, "lap": number, "position": position, "milliseconds": ms, "file_date": date}


def stop(driver, number, at, race=1):
    return {"raceId": race, "driverId": driver, "stop": number, "lap": at, "file_date": "2021-03-21"}


@pytest.fixture(scope="module")
def season(spark):
    results = spark.createDataFrame([
        (1, 1, 10, 5, 1, 25.0, 1, "d"), (2, 1, 11, 5, 2, 18.0, 2, "d"), (3, 1, 12, 6, None, None, 3, "d"),
        (4, 2, 10, 5, None, 0.0, 1, "d"), (5, 2, 11, 5, 1, 25.0, 2, "d"), (6, None, 10, 5, 1, 25.0, 1, "d"),
        (7, 9, 10, 5, 1, 25.0, 1, "d")], RESULTS)
    calendar = spark.createDataFrame([(1, 2020, 1, "North"), (2, 2020, 2, "South"), (2, 2021, 1, "South")], RACES)
    grid = spark.createDataFrame([(1, 10, 2, "1:10.500", None), (1, 11, 1, "1:09.250", "bad"), (2, 10, 1, "x", None)],
                                 "race_id long, driver_id long, position int, q1 string, q2 string").selectExpr("*", "q2 AS q3")
    return results, calendar, grid


def test_race_report(spark, season):
    laps = raw(spark, dsets.LAP_TIMES, lap(10, 1, 1, 900), lap(10, 2, 2, 800), lap(11, 2, 1, 800), lap(10, 3), lap(10, 4, 1),
               lap(None, 5, 1, 1), lap(10, 4, 1))
    stops = raw(spark, dsets.PIT_STOPS, stop(10, 1, 2), stop(10, 1, 2), stop(11, 1, 3), stop(None, 2, 3))
    assert rows(races.race_report(season[0], season[1], season[2], laps, stops)) == [
        (1, 2020, "North", 3, 2, 10, 69250, 800, 10, 2, 2),
        (2, 2020, "South", 2, 1, 11, None, None, None, None, None),
        (9, None, None, 1, 1, 10, None, None, None, None, None)]


def test_stints_close_with_the_lap_of_a_stop(spark):
    laps = raw(spark, dsets.LAP_TIMES, lap(10, 1, ms=100), lap(10, 2, ms=110), lap(10, 2, ms=110), lap(10, 3, ms=90),
               lap(10, 3, ms=95, date="2021-03-28"), lap(11, 1), lap(10, 1, ms=5, race=2))
    found = rows(races.stint_pace(laps, raw(spark, dsets.PIT_STOPS, stop(10, 1, 2), stop(10, 2, 2))))
    assert found == [(1, 10, 1, 1, 2, 2, 105.0, 10.0), (1, 10, 2, 3, 3, 1, 95.0, None), (1, 11, 1, 1, 1, 1, None, None)]


def test_championship_progress(season):
    assert rows(races.championship_progress(season[0], season[1])) == [
        (2020, 1, 10, 25.0, 1, 25.0, 0.0), (2020, 1, 11, 18.0, 0, 25.0, 7.0), (2020, 1, 12, 0.0, 0, 25.0, 25.0),
        (2020, 2, 10, 25.0, 1, 43.0, 18.0), (2020, 2, 11, 43.0, 1, 43.0, 0.0)]


def test_teammates(season):
    assert rows(races.teammate_head_to_head(*season)) == [(2020, 5, 10, 11, 2, 1, 1, 0, 1)]


def test_effects_solve_the_penalised_least_squares(spark):
    rng = np.random.default_rng(5)
    starts = [(int(d), int(t), int(p)) for d, t, p in zip(rng.integers(0, 9, 200), rng.integers(0, 4, 200), rng.integers(1, 20, 200))]
    table = spark.createDataFrame(starts, "driver_id long, constructor_id long, position int")
    design = np.zeros((200, 13))
    for k, (d, t, _) in enumerate(starts):
        design[k, d] = design[k, 9 + t] = 1
    score = np.array([11 - p if p <= 10 else 0 for _, _, p in starts], float)
    exact = np.linalg.solve(design.T @ design + 10 * np.eye(13), design.T @ (score - score.mean())) + score.mean()
    for r in races.driver_team_effects(table).collect():
        assert r.expected_points == pytest.approx(exact[r.id + (9 if r.kind == "team" else 0)], abs=1e-9)
    assert races.driver_team_effects(table.limit(0)).isEmpty()


def test_profiles_that_return_have_two_rows(spark):
    def profile(date, surname):
        return {"driverId": 1, "name": ("Ann", surname), "code": "\\N", "file_date": date}

    table = raw(spark, dsets.DRIVERS, profile("a", "Lee"), profile("a", " Lee "), profile("b", "Roe"), profile("c", "Lee"))
    found = deliveries.driver_profile_history(table, ["a", "b", "c"]).select("surname", "code", "valid_from", "valid_to")
    assert rows(found) == [("Lee", None, "a", "b"), ("Lee", None, "c", None), ("Roe", None, "b", "c")]


def test_corrections_compare_with_the_delivery_before(spark):
    table = spark.createDataFrame([
        (1, 1, 10, 5, 1, 25.0, 1, "a"), (1, 1, 10, 5, 1, 25.0, 2, "b"), (1, 1, 10, 5, None, 0.0, 1, "c"),
        (None, 1, 10, 5, 1, 1.0, 1, "a"), (None, 1, 10, 5, 1, 2.0, 1, "b")], RESULTS)
    assert rows(deliveries.result_corrections(table)) == [(1, 1, 10, "c", "b", 25.0, 0.0, 1, None)]


def test_quality_of_a_batch(spark):
    known = [{"raceId": 1, "driverId": 10, "file_date": "2021-03-21"}]
    stops = raw(spark, dsets.PIT_STOPS, stop(10, 1, 2), stop(10, 1, 2), stop(10, 1, 3), stop(None, 1, 3), stop(10, 1, 2, race=7))
    conflicts = deliveries.conflicting_rows(stops, dsets.PIT_STOPS)
    assert conflicts.count() == 2
    report = deliveries.batch_quality(stops, dsets.PIT_STOPS, conflicts, raw(spark, dsets.RACES, *known), raw(spark, dsets.DRIVERS, *known))
    assert rows(report) == [("pit_stops", "2021-03-21", 5, 1, 1, 1, 1, 1, False)]


def test_only_rows_that_share_a_key_are_compared_whole(spark):
    laps = raw(spark, dsets.LAP_TIMES, lap(10, 1, 1), lap(10, 1, 1), lap(10, 1, 2), lap(10, 2), lap(None, 3), lap(None, 3), lap(None, 4),
               lap(11, 1, 1, date="2021-03-28"), lap(10, 2, date="2021-03-28"))
    shared = deliveries.shared_keys(laps, dsets.LAP_TIMES)
    assert rows(shared.select("driverId", "lap", "position", "copies")) == [(10, 1, 1, 2), (10, 1, 2, 1), (None, 3, None, 2)]
    conflicts = deliveries.conflicting_rows(shared.drop("copies"), dsets.LAP_TIMES)
    assert rows(conflicts) == rows(deliveries.conflicting_rows(laps, dsets.LAP_TIMES))
    known = [{"raceId": 1, "driverId": 10, "file_date": d} for d in ("2021-03-21", "2021-03-28")]
    report = deliveries.batch_quality(laps, dsets.LAP_TIMES, conflicts, raw(spark, dsets.RACES, *known), raw(spark, dsets.DRIVERS, *known), shared)
    assert rows(report) == [("lap_times", "2021-03-21", 7, 2, 3, 0, 3, 1, False), ("lap_times", "2021-03-28", 2, 0, 0, 0, 1, 0, True)]


def test_repeats_count_in_rows_without_a_batch(spark):
    stops = raw(spark, dsets.PIT_STOPS, *[stop(10, 1, 2) | {"file_date": None}] * 3)
    none = deliveries.conflicting_rows(stops, dsets.PIT_STOPS)
    report = deliveries.batch_quality(stops, dsets.PIT_STOPS, none, raw(spark, dsets.RACES), raw(spark, dsets.DRIVERS))
    assert rows(report) == [("pit_stops", None, 3, 2, 0, 3, 3, 0, True)]


def test_conflicts_are_found_with_one_shuffle(spark):
    stops = raw(spark, dsets.PIT_STOPS, stop(10, 1, 2), stop(10, 1, 3))
    plan = deliveries.conflicting_rows(stops, dsets.PIT_STOPS)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_forecast_beats_the_constant_one(spark, data_root):
    lake = open_lake(spark)
    found = race_jobs.podium_forecast(spark, f"{data_root}/sf0.01", lake)
    assert found.where("probability BETWEEN 0 AND 1").count() == found.count() > 0
    error = lake.table(PRESENTATION, "podium_forecast_error").first()
    assert error.probability_error <= 0.95 * error.constant_error


def test_forecast_without_earlier_seasons(season):
    one = season[1].where("race_id = 1")
    assert {r.probability for r in forecast.podium_forecast(season[0], one).collect()} == {0.5}


def test_dated_batches_with_each_strategy(spark, data_root):
    found = loads.load_dated_batch(spark, f"{data_root}/sf0.001", ["2021-03-21", "2021-03-28"])
    counts = {(r.strategy, r.table_name): (r.total_rows, r.batch_rows) for r in found.collect()}
    assert len(counts) == 16
    for ds in dsets.DIMENSIONS:
        assert counts["merge", ds.name] == counts["overwrite", ds.name]
    assert counts["merge", "results"][0] >= counts["overwrite", "results"][0] > 0


def test_table_search_takes_whole_names_in_any_case(spark, data_root):
    lake = open_lake(spark)
    lake.replace(PROCESSED, "results", spark.range(3))
    lake.replace(PRESENTATION, "race_results", spark.range(4))
    assert rows(reports.find_tables(spark, lake, "Results")) == [("processed", "results", 3)]
    assert reports.find_tables(spark, lake, "result").isEmpty()
    assert rows(reports.table_search(spark, f"{data_root}/sf0.001", "races")) == [("processed", "races", 40), ("raw", "races", 560)]
