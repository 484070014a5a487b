"""Similar names, groups of links, and the persons behind licences."""

from __future__ import annotations

import datetime as dt
import random

from gridlake.operators.linkage import connected_groups, similar_names
from gridlake.plans.identity import driver_identity

DRIVERS = "driverId long, name struct<forename string, surname string>, dob date"


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_similar_names_miss_no_pair(spark):
    rng = random.Random(3)
    names = sorted({"".join(rng.choice("abé ") for _ in range(rng.randint(1, 9))) for _ in range(120)})
    found = similar_names(spark.createDataFrame([("k", n) for n in names] + [("other", "ab")], "k string, n string"), "k", "n")
    pairs = [frozenset((r.a, r.b)) for r in found.collect()]
    want = {frozenset((a, b)) for a in names for b in names if a < b and edits(a, b) <= 2}
    assert len(pairs) == len(set(pairs)) and set(pairs) == want


def test_groups_of_a_long_chain(spark):
    chain = [(k, k + 1) for k in range(60)] + [(100, 101), (101, 100), (7, 7)]
    groups = {r.node: r.group for r in connected_groups(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert groups == {**{k: 0 for k in range(61)}, 100: 100, 101: 100}


def test_spellings_share_a_person_and_namesakes_do_not(spark):
    # Names and dates of birth are made up for this test.
    born, other = dt.date(1980, 5, 1), dt.date(1990, 5, 1)
    licences = spark.createDataFrame([
        (4, "Ann  ABEL", born), (5, " ann abell ", born), (6, "Anne Abelle", born), (7, "Ann Abel", other), (8, None, born),
        (9, "Ann Abel", None), (10, "Bo Cray", born), (11, "Robert Cray", born), (12, "  ", born)],
        "licenceId long, holder string, dob date")
    drivers = spark.createDataFrame([
        (31, ("Ann", "Abel"), born), (30, ("Anne", "Abelle"), born), (50, ("Bo", "Cray"), born), (50, ("Robert", "Cray"), born),
        (50, ("Robert", None), None), (60, ("Ann", "Abel"), None)], DRIVERS)
    found = {r.licence_id: (r.person_id, r.driver_id) for r in driver_identity(licences, drivers).collect()}
    assert found == {4: (4, 30), 5: (4, 30), 6: (4, 30), 7: (7, None), 8: (8, None), 9: (9, None), 10: (10, 50), 11: (10, 50),
                     12: (12, None)}
