"""Jobs on a made-up season of two races, with results worked out by hand.

The second delivery corrects a result and changes a driver's nationality, so
that the standings keep a row that no later recompute contains.
"""

from __future__ import annotations

import datetime as dt

import pytest

from gridlake.jobs import analysis, history, loads, reports, tables
from gridlake.jobs.common import rebuild
from gridlake.sources import datasets as dsets
from gridlake.sources.schemas import with_batch

FIRST, SECOND, THIRD = "2021-03-21", "2021-03-28", "2021-04-04"


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def result(number, race, driver, team, position, points, date):
    return {"resultId": number, "raceId": race, "driverId": driver, "constructorId": team, "position": position,
            "points": points, "file_date": date}


@pytest.fixture(scope="module")
def season(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("season")
    day = dt.date(2020, 5, 1)
    records = {name: [] for name in dsets.BY_NAME}
    for date in (FIRST, SECOND, THIRD):
        at = {"file_date": date}
        records["circuits"] += [{"circuitId": 1, "name": "Ring", "location": "Town", **at}]
        records["races"] += [{"raceId": i, "year": 2020, "round": i, "circuitId": 1, "name": name, "date": day, "time": "\\N", **at}
                             for i, name in ((1, "North"), (2, "South"))]
        records["constructors"] += [{"constructorId": i, "name": name, **at} for i, name in ((5, "Red"), (6, "Blue"))]
        records["drivers"] += [
            {"driverId": 10, "name": ("Ana", "Bell"), "dob": day, "nationality": "X" if date == FIRST else "Y", **at},
            {"driverId": 11, "name": ("Cy", "Dee"), "dob": day, "nationality": "X", **at}]
    records["results"] = [
        result(1, 1, 10, 5, 1, 25.0, FIRST), result(2, 1, 11, 6, 2, 18.0, FIRST),
        result(1, 1, 10, 5, 3, 15.0, SECOND),
        result(3, 2, 11, 6, 1, 25.0, THIRD), result(4, 2, 10, 5, 2, 18.0, THIRD)]
    records["pit_stops"] = [{"raceId": 1, "driverId": 10, "stop": 1, "file_date": FIRST}]
    records["lap_times"] = [{"raceId": 1, "driverId": 10, "lap": 1, "file_date": FIRST}]
    records["qualifying"] = [{"qualifyId": 1, "raceId": 1, "driverId": 10, "file_date": FIRST}]
    for name, ds in dsets.BY_NAME.items():
        schema = with_batch(ds.schema)
        spark.createDataFrame([tuple(r.get(f) for f in schema.fieldNames()) for r in records[name]], schema) \
            .write.parquet(f"{root}/{ds.raw_table}.parquet")
    return str(root)


DRIVERS = [(2020, "Ana Bell", "X", 25.0, 1, 1), (2020, "Ana Bell", "Y", 33.0, 0, 2), (2020, "Cy Dee", "X", 43.0, 1, 1)]
TEAMS = [(2020, "Blue", 43.0, 1, 1), (2020, "Red", 33.0, 0, 2)]


def test_standings_keep_a_group_that_vanished(spark, season):
    rb = rebuild(spark, season)
    assert rows(rb.driver_standings(), "*") == DRIVERS
    assert rows(rb.constructor_standings(), "*") == TEAMS


def test_the_incremental_load_leaves_the_same_standings(spark, season):
    assert rows(loads.driver_standings(spark, season), "*") == DRIVERS


def test_dominance_and_trends(spark, season):
    assert rows(analysis.driver_dominance_rank(spark, season, 1), "driver_name", "avg_points", "driver_rank") == [
        ("Ana Bell", 8.5, 2), ("Cy Dee", 9.5, 1)]
    assert rows(analysis.team_dominance_rank(spark, season, 1), "team_name", "total_points", "team_rank") == [
        ("Blue", 19, 1), ("Red", 17, 2)]
    assert rows(analysis.top_driver_trend(spark, season, 1, 1), "*") == [(2020, "Cy Dee", 2, 19, 9.5)]
    assert rows(analysis.top_team_trend(spark, season, 1, 2), "*") == [(2020, "Blue", 2, 19, 9.5)]
    assert rows(analysis.dominant_teams(spark, season, 1, (2011, 2019)), "*") == []


def test_silver_and_gold(spark, season):
    assert rows(reports.silver_drivers(spark, season), "driver_id", "name", "nationality") == [
        (10, "Ana Bell", "Y"), (11, "Cy Dee", "X")]
    assert rows(reports.silver_results(spark, season), "result_id", "position") == [(1, 1), (1, 3), (2, 2), (3, 1), (4, 2)]
    assert rows(reports.driver_wins(spark, season), "*") == [("Ana Bell", 1), ("Cy Dee", 1)]


def test_views_and_registered_tables(spark, season):
    assert rows(reports.presentation_views(spark, season), "race_id", "driver_id", "position") == [
        (1, 10, 3), (1, 11, 2), (2, 10, 2), (2, 11, 1)]
    assert rows(reports.register_processed_tables(spark, season), "*") == [
        ("circuits", 1), ("constructors", 2), ("drivers", 2), ("lap_times", 1), ("pit_stops", 1), ("qualifying", 1),
        ("races", 2), ("results", 4)]
    found = rows(reports.table_inventory(spark, season), "layer", "table_name", "kind", "row_count")
    assert {("presentation", "driver_standings", "managed", 3), ("presentation", "race_results_2020", "view", 4),
            ("processed", "results", "managed", 4)} <= set(found)


def test_changes_to_stored_rows(spark, season):
    assert rows(tables.update_position_points(spark, season), "result_id", "points") == [(1, 8.0), (2, 9.0), (3, 10.0), (4, 9.0)]
    merged = tables.driver_merge_three_days(spark, season)
    assert rows(merged, "driver_id", "forename", merged["updated_date"].isNotNull()) == [(10, "ANA", True), (11, "CY", True)]


def test_retention_drops_rows_closed_before_the_cutoff(spark, season):
    kept = {hours: rows(history.expire_results_history(spark, season, hours), "result_id", "valid_from", "valid_to")
            for hours in (168, 24)}
    # Version 0 is the empty table; the second version corrects result 1.
    assert kept[168] == [(1, 1, 2), (1, 2, None), (2, 1, None), (3, 3, None), (4, 3, None)]
    assert kept[24] == [k for k in kept[168] if k != (1, 1, 2)]


def test_a_missing_batch_is_reported(spark, season):
    assert rows(loads.load_if_present(spark, season, ["2021-05-09", FIRST]), "*") == [(FIRST, True), ("2021-05-09", False)]
