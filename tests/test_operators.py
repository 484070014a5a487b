"""Row-change, ranking and merge operators on small hand-built rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import Window

from gridlake.operators import changes
from gridlake.operators.ranking import global_rank, rank_in_group, top_k_with_ties
from gridlake.plans.marts import dominance, top_trend


def rows(df, order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_upsert_replaces_matches_and_keeps_null_keys(spark):
    target = spark.createDataFrame([(1, 1, "a"), (2, 1, "b"), (None, 1, "n")], "k long, r long, v string")
    source = spark.createDataFrame([(1, 1, "A"), (3, 1, "c"), (None, 1, "m")], "k long, r long, v string")
    out = changes.upsert(target, source, ["k", "r"])
    assert sorted(out.collect(), key=str) == sorted(
        [(1, 1, "A"), (2, 1, "b"), (3, 1, "c"), (None, 1, "n"), (None, 1, "m")], key=str)


def test_null_safe_upsert_matches_null_groups(spark):
    target = spark.createDataFrame([(2020, None, 1.0)], "y int, name string, p double")
    source = spark.createDataFrame([(2020, None, 5.0)], "y int, name string, p double")
    out = changes.upsert(target, source, ["y", "name"], null_safe=True)
    assert [tuple(r) for r in out.collect()] == [(2020, None, 5.0)]


def test_delete_keeps_rows_where_condition_is_null(spark):
    df = spark.createDataFrame([(1, 5), (2, 12), (3, None)], "id int, position int")
    out = changes.delete_where(df, F.col("position") > 10)
    assert rows(out, ["id"]) == [(1, 5), (3, None)]


def test_update_reads_the_old_row(spark):
    df = spark.createDataFrame([(1, 3, 15.0), (2, 12, 0.0), (3, None, 1.0)], "id int, position int, points float")
    out = changes.update_where(df, F.col("position") <= 10,
                               {"points": (F.lit(11) - F.col("position")).cast("float")})
    assert rows(out, ["id"]) == [(1, 3, 8.0), (2, 12, 0.0), (3, None, 1.0)]


def test_insert_missing_never_changes_stored_rows(spark):
    target = spark.createDataFrame([(1, "old")], "k long, v string")
    source = spark.createDataFrame([(1, "new"), (2, "two")], "k long, v string")
    assert rows(changes.insert_missing(target, source, ["k"]), ["k"]) == [(1, "old"), (2, "two")]


def test_merge_columns_three_days(spark):
    """Ids 1-10, then 6-15, then 1-5 and 16-20: 10, 15 and 20 rows; the
    last merge updates ids 1-5, ids 11-20 are never updated twice."""
    schema = "driver_id long, dob date, forename string, surname string, created_date date, updated_date date"
    table = spark.createDataFrame([], schema)
    day = dt.date(2024, 1, 1)

    def extract(ids, upper):
        return spark.createDataFrame(
            [(i, dt.date(1990, 1, 1), ("F%d" % i).upper() if upper else "f%d" % i, "s%d" % i) for i in ids],
            "driver_id long, dob date, forename string, surname string")

    counts = []
    for ids, upper in ((range(1, 11), False), (range(6, 16), True), (list(range(1, 6)) + list(range(16, 21)), True)):
        table = changes.merge_columns(table, extract(ids, upper), ["driver_id"],
                                      update=["dob", "forename", "surname"],
                                      insert=["driver_id", "dob", "forename", "surname"],
                                      created_col="created_date", updated_col="updated_date", now=day)
        table = spark.createDataFrame(table.collect(), schema)
        counts.append(table.count())
    assert counts == [10, 15, 20]
    updated = {r.driver_id for r in table.where("updated_date IS NOT NULL").collect()}
    assert updated == set(range(1, 11))
    assert table.where("driver_id = 3").first().forename == "F3"


def test_latest_per_key_equals_sequential_upserts(spark):
    batches = [
        [(1, 1, "a"), (2, 1, "b"), (None, 1, "x")],
        [(1, 1, "A"), (None, 1, "y")],
        [(2, 1, "B"), (3, 2, "c")],
    ]
    schema = "k long, r long, v string"
    state = spark.createDataFrame([], schema)
    for b in batches:
        state = changes.upsert(state, spark.createDataFrame(b, schema), ["k", "r"])
    tagged = spark.createDataFrame(
        [(*row, f"2021-0{i + 1}-01") for i, b in enumerate(batches) for row in b], schema + ", file_date string")
    closed = changes.latest_per_key(tagged, ["k", "r"]).drop("file_date")
    assert sorted(map(str, state.collect())) == sorted(map(str, closed.collect()))


def test_rank_ties_share_and_skip(spark):
    df = spark.createDataFrame([(2020, "a", 44.0), (2020, "b", 43.0), (2020, "c", 14.0), (2020, "d", 14.0),
                                (2020, "e", 10.0), (2020, "f", None)], "y int, n string, p double")
    out = rank_in_group(df, ["y"], [F.col("p").desc_nulls_last()])
    assert [r["rank"] for r in out.orderBy("rank", "n").collect()] == [1, 2, 3, 3, 5, 6]


def test_skew_safe_ranks_match_a_plain_window(spark):
    # One group holds most rows; ranks must equal an ordinary window's.
    data = [("hot", i % 37) for i in range(3000)] + [("cold", i % 5) for i in range(50)] + [(None, 1), (None, 1)]
    df = spark.createDataFrame(data, "g string, v int")
    mine = rank_in_group(df, ["g"], [F.col("v").desc()], "r", partitions=7)
    plain = df.withColumn("r", F.rank().over(Window.partitionBy("g").orderBy(F.col("v").desc())))
    assert sorted(map(tuple, mine.collect()), key=str) == sorted(map(tuple, plain.collect()), key=str)
    g = global_rank(df.select("v"), "v", "r", partitions=5)
    plain_g = df.select("v").withColumn("r", F.rank().over(Window.orderBy(F.col("v").desc())))
    assert sorted(map(tuple, g.collect())) == sorted(map(tuple, plain_g.collect()))


def test_top_k_keeps_ties_at_k(spark):
    df = spark.createDataFrame([("a", 9.0), ("b", 8.0), ("c", 8.0), ("d", 1.0)], "n string, v double")
    assert sorted(r.n for r in top_k_with_ties(df, "v", 2).collect()) == ["a", "b", "c"]


def test_dominance_keeps_a_group_exactly_at_the_threshold(spark):
    rows = [(2020, "a", 10)] * 3 + [(2020, "b", 9)] * 2 + [(2019, "c", 1)] * 3 + [(2019, None, 5)] * 3
    calc = spark.createDataFrame(rows, "race_year int, driver_name string, calculated_points int")
    out = {r.driver_name: (r.total_races, r.total_points) for r in dominance(calc, "driver_name", 3).collect()}
    assert out == {"a": (3, 30), "c": (3, 3), None: (3, 15)}
    trend = top_trend(calc, "driver_name", 3, k=2, newest_first=True).collect()
    assert [(r.race_year, r.driver_name) for r in trend] == [(2020, "a"), (2019, None)]
