"""Lap-time lines, phases of even pace, and summaries of seasons."""

from __future__ import annotations

import os
from functools import cache

import numpy as np

from compare import duckdb_rows
from gridlake.jobs import analysis, duckdb_sql
from gridlake.plans import pace
from gridlake.sources.lap_lines import parse_lap_lines


def test_lines_are_typed_or_get_a_reason(spark):
    # Deliberately corrupted lines, made up for this test.
    lines = {
        '1,2,3,4,"1:31.126",91126': None, '"1",+2,-3,\\N,,"\\N"': None, '1,2,3,4,"1,5",6': None, ",,,,,": None,
        "": "fields", "1,2,3,4,x": "fields", "1,2,3,4,x,6,": "fields", "raceId,driverId,lap,position,time,milliseconds": "number",
        '1,2,3,4,"x,6': "quotes", '1,2,3,4,"x"y,6': "quotes", '1,2,3,4,x"",6': "quotes", "1,2,3,4,x,2147483648": "number",
        "9223372036854775807,2,3,4,x,2147483647": None, "9223372036854775808,2,3,4,x,6": "number", "1, 2,3,4,x,6": "number",
        "1,2,3,4,x,6\n": "number", "1,2,3,4,x,6.0": "number", "1,2,3,+,x,6": "number", "1;2;3;4;x;6": "fields"}
    found = parse_lap_lines(spark.createDataFrame([(t,) for t in lines], "text string")).collect()
    assert {r.text: r.reason for r in found} == lines
    typed = {r.text: tuple(r)[1:7] for r in found}
    assert typed['"1",+2,-3,\\N,,"\\N"'] == (1, 2, -3, None, None, None)
    assert typed['1,2,3,4,"1,5",6'] == (1, 2, 3, 4, "1,5", 6)


def test_runs_cost_the_least():
    rng = np.random.default_rng(8)
    for _ in range(20):
        levels = np.round(1 + rng.choice([0, 0.1, 0.4], 9) + rng.normal(0, 0.02, 9), 4)

        def cost(a, b):
            return float(((levels[a:b] - levels[a:b].mean()) ** 2).sum()) + pace.PHASE_COST

        @cache
        def least(end):
            return min(least(a) + cost(a, end) for a in range(end)) if end else 0.0

        runs = pace.even_runs(levels)
        assert runs[0][0] == 0 and runs[-1][1] == 8 and all(a[1] + 1 == b[0] for a, b in zip(runs, runs[1:]))
        assert abs(sum(cost(a, b + 1) for a, b in runs) - least(9)) < 1e-9


def test_phases_find_a_planted_slow_one_and_none_in_an_even_race(spark):
    laps = [("feed", race, d, lap, 90_000 + 10 * d + lap + (40_000 if race == 1 and 12 <= lap <= 15 else 0))
            for race in (1, 2) for d in range(5) for lap in range(1, 31)]
    schema = "source string, race_id long, driver_id long, lap int, milliseconds int"
    odd = [("feed", 1, None, 3, 1), ("feed", 1, 2, None, 1), ("feed", None, 2, 3, 1), ("feed", 1, 2, 3, None), ("feed", 2, 1, 5, 999_999)]
    table = spark.createDataFrame(laps + laps[:40] + odd, schema)
    found = sorted((r.race_id, r.first_lap, r.last_lap, round(r.pace_ratio, 1)) for r in pace.slow_phases(table).collect())
    assert found == [(1, 1, 11, 1.0), (1, 12, 15, 1.4), (1, 16, 30, 1.0), (2, 1, 30, 1.0)]


def test_races_of_any_length_are_cut_as_if_alone(spark):
    rng = np.random.default_rng(3)
    many = rng.choice([1.0, 1.1, 1.4], (7, 12)) + rng.normal(0, 0.02, (7, 12))
    assert pace.even_runs_of_each(many) == [pace.even_runs(one) for one in many]
    laps = [("feed", race, 1, lap, int(90_000 * many[race, lap])) for race in range(7) for lap in range(race + 1)]
    table = spark.createDataFrame(laps, "source string, race_id long, driver_id long, lap int, milliseconds int")
    found = {(r.race_id, r.first_lap, r.last_lap) for r in pace.slow_phases(table).collect()}
    assert found == {(race, *run) for race in range(7) for run in pace.even_runs(
        (lambda ms: ms / np.median(ms))(np.array([row[4] for row in laps if row[1] == race], float)))}


def _shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_laps_are_shuffled_once(spark):
    table = spark.createDataFrame([], "source string, race_id long, driver_id long, lap int, milliseconds int")
    assert _shuffles(pace.slow_phases(table)) == 1
    laps, stops = (spark.createDataFrame([], f"raceId long, driverId long, lap int, milliseconds int, file_date string{more}")
                   for more in ("", ", stop int"))
    # Three more for the stops, which are few.
    assert _shuffles(pace.positions_lost_in_pits(stops, laps)) <= 4


def test_spans_of_seasons_within_five_percent(spark, data_root):
    small = os.path.join(data_root, "sf0.001")
    exact = {row[:2]: row[2] for row in duckdb_rows(duckdb_sql.DRIVERS_BY_SPAN, small)[1]}
    found = {(r.first_year, r.last_year): r.estimated_drivers for r in analysis.season_sketches(spark, small).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[k] - n) <= 0.05 * n for k, n in exact.items())
