"""Ratings equal a direct solution, whatever the order of the rows."""

from __future__ import annotations

import numpy as np

from gridlake.plans.rating import era_rating

RESULTS = "race_id long, driver_id long, position int"


def test_strengths_solve_the_duels(spark):
    rng = np.random.default_rng(4)
    # Two eras that share a few drivers only.
    fields = [rng.permutation(range(0, 9) if race < 15 else range(7, 16)) for race in range(30)]
    rows = [(race, int(d), k + 1 if k < 7 else None) for race, field in enumerate(fields) for k, d in enumerate(field)]
    odd = [(0, int(fields[0][0]), 6), (None, 1, 1), (3, None, 1), (99, 50, 1), (98, 60, 2), (98, 61, 2)]
    found, rounds = era_rating(spark.createDataFrame([*rows, *odd][::-1], RESULTS))
    found = {r.driver_id: r for r in found.collect()}

    best = {}
    for race, driver, position in rows:
        if position:
            best.setdefault(race, {})[driver] = position
    pairs = [(a, b) for field in best.values() for a, p in field.items() for b, q in field.items() if p < q]
    n, r = 16, np.zeros(16)
    for _ in range(30):
        slope, curve = -r, np.eye(n)
        for a, b in pairs:
            upset = 1 / (1 + np.exp(r[a] - r[b]))
            slope[a] += upset
            slope[b] -= upset
            for i, j, sign in ((a, a, 1), (b, b, 1), (a, b, -1), (b, a, -1)):
                curve[i, j] += sign * upset * (1 - upset)
        r = r + np.linalg.solve(curve, slope)
    assert found.keys() == set(range(16)) and 1 < rounds < 200
    for d in range(n):
        assert abs(found[d].strength / np.exp(r[d]) - 1) < 1e-3
        assert found[d].duels == sum(d in p for p in pairs) and found[d].duels_won == sum(a == d for a, _ in pairs)


def test_no_duels(spark):
    found, _ = era_rating(spark.createDataFrame([(1, 1, 1)], RESULTS))
    assert found.count() == 0
