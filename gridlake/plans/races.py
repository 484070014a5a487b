"""Analyses of single races and seasons: what happened in a race, how drivers
paced their stints, how a title fight went, and how teammates compare.

Inputs are processed or raw rows; nothing here reads or writes storage.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LAP_CLOCK = r"^(\d+):([0-5]\d)\.(\d{3})$"
# Weight that pulls the effect of a driver or team with few races towards none.
EFFECT_PENALTY = 10.0


def _clock_ms(text: Column) -> Column:
    """Milliseconds of an ``m:ss.sss`` text; NULL for any other text."""
    minutes, seconds, rest = (F.regexp_extract(text, LAP_CLOCK, k).try_cast("long") for k in (1, 2, 3))
    return minutes * 60_000 + seconds * 1000 + rest


def _seasons(races: DataFrame) -> DataFrame:
    """One season for each race id: the lowest, should the id repeat."""
    return races.where("race_id IS NOT NULL").groupBy("race_id").agg(F.min("race_year").alias("race_year"))


def race_report(results: DataFrame, races: DataFrame, qualifying: DataFrame, raw_laps: DataFrame,
                raw_stops: DataFrame) -> DataFrame:
    """One row per race with results.

    A part that no feed tells of is NULL.  Every feed is first reduced to one
    row per race, so the joins meet a handful of columns and no hot key.
    """
    placed = F.col("position").isNotNull()
    report = results.where("race_id IS NOT NULL").groupBy("race_id").agg(
        F.count_distinct("driver_id").alias("starters"),
        F.count_distinct(F.when(placed, F.col("driver_id"))).alias("finishers"),
        F.min(F.when(F.col("position") == 1, F.col("driver_id"))).alias("winner_id"))
    known = races.where("race_id IS NOT NULL").groupBy("race_id").agg(
        F.min("race_year").alias("race_year"), F.min("name").alias("race_name"))
    best = qualifying.groupBy("race_id").agg(
        F.min(F.least(*[_clock_ms(F.col(q)) for q in ("q1", "q2", "q3")])).alias("best_qualifying_ms"))
    laps = raw_laps.where("driverId IS NOT NULL AND lap IS NOT NULL").withColumnRenamed("raceId", "race_id")
    by_lap = laps.groupBy("race_id", "lap").agg(
        F.min(F.when(F.col("position") == 1, F.col("driverId"))).alias("leader"),
        F.min(F.when(F.col("milliseconds").isNotNull(), F.struct("milliseconds", "driverId"))).alias("fastest"))
    earlier = Window.partitionBy("race_id").orderBy("lap").rowsBetween(Window.unboundedPreceding, -1)
    lead = by_lap.withColumn("before", F.last("leader", ignorenulls=True).over(earlier)).groupBy("race_id").agg(
        F.min("fastest").alias("fastest"), F.count("leader").alias("led"),
        F.count_if(F.col("leader") != F.col("before")).alias("changes"))
    stops = raw_stops.groupBy(F.col("raceId").alias("race_id")).agg(F.count_distinct("driverId", "stop").alias("stops"))
    for part in (known, best, lead, stops):
        report = report.join(part, "race_id", "left")
    return report.select(
        "race_id", "race_year", "race_name", "starters", "finishers", "winner_id", "best_qualifying_ms",
        F.col("fastest.milliseconds").cast("long").alias("fastest_lap_ms"),
        F.col("fastest.driverId").alias("fastest_lap_driver_id"),
        F.when(F.col("led") > 0, F.col("changes")).alias("lead_changes"),
        F.when(F.col("stops") > 0, F.col("stops")).alias("pit_stops"))


def stint_pace(raw_laps: DataFrame, raw_stops: DataFrame) -> DataFrame:
    """Length, mean lap time and pace loss per lap of every stint.

    Laps and stops are brought to one row per driver and lap; the stint of a
    lap is then the number of stops on lower laps, plus one.  The latest
    delivery of a lap counts, and of its rows the fastest.
    """
    key = ["raceId", "driverId", "lap"]
    laps = raw_laps.join(raw_stops.select("raceId").distinct(), "raceId", "left_semi").select(
        *key, F.struct("file_date", (-F.col("milliseconds")).alias("minus_ms")).alias("timed"), F.lit(0).alias("stopped"))
    stops = raw_stops.select(*key, F.lit(None).cast(laps.schema["timed"].dataType).alias("timed"), F.lit(1).alias("stopped"))
    by_lap = laps.unionByName(stops).where("driverId IS NOT NULL AND lap IS NOT NULL").groupBy(*key).agg(
        F.max("timed").alias("timed"), F.max("stopped").alias("stopped"))
    earlier = Window.partitionBy("raceId", "driverId").orderBy("lap").rowsBetween(Window.unboundedPreceding, -1)
    stint = (F.coalesce(F.sum("stopped").over(earlier), F.lit(0)) + 1).cast("int")
    ms = (-F.col("timed.minus_ms")).cast("double")
    return by_lap.withColumn("stint", stint).where("timed IS NOT NULL").groupBy(
        F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "stint").agg(
        F.min("lap").alias("first_lap"), F.max("lap").alias("last_lap"), F.count("*").alias("lap_count"),
        F.avg(ms).alias("mean_ms"), F.regr_slope(ms, F.col("lap").cast("double")).alias("slope_ms"))


def championship_progress(results: DataFrame, races: DataFrame) -> DataFrame:
    """Running points and wins of every driver after each round, and the gap to the leader."""
    place = F.struct(F.col("race_year").isNull(), "race_year", F.col("round").isNull(), "round")
    rounds = races.where("race_id IS NOT NULL").groupBy("race_id").agg(F.min(place).alias("at")).select(
        "race_id", "at.race_year", "at.round").dropna()
    scored = results.where("driver_id IS NOT NULL").join(rounds, "race_id").groupBy("race_year", "round", "driver_id").agg(
        F.sum(F.coalesce(F.col("points").cast("double"), F.lit(0.0))).alias("points"),
        F.count_if(F.col("position") == 1).alias("wins"))
    so_far = Window.partitionBy("race_year", "driver_id").orderBy("round")
    running = scored.select("race_year", "round", "driver_id", F.sum("points").over(so_far).alias("points_after"),
                            F.sum("wins").over(so_far).alias("wins_after"))
    # One row per round carries the best total, so a season's window stays short.
    leader = running.groupBy("race_year", "round").agg(F.max("points_after").alias("best")).select(
        "race_year", "round", F.max("best").over(Window.partitionBy("race_year").orderBy("round")).alias("leader_points"))
    return running.join(leader, ["race_year", "round"]).select(
        "race_year", "round", "driver_id", "points_after", "wins_after", "leader_points",
        (F.col("leader_points") - F.col("points_after")).alias("gap"))


def teammate_head_to_head(results: DataFrame, races: DataFrame, qualifying: DataFrame) -> DataFrame:
    """How often each of two teammates finished and qualified ahead of the other, by season."""
    team = ["race_id", "constructor_id"]
    grid = qualifying.dropna(subset=["race_id", "driver_id"]).groupBy("race_id", "driver_id").agg(
        F.min("position").alias("grid"))
    cars = results.dropna(subset=[*team, "driver_id"]).groupBy(*team, "driver_id").agg(
        F.min("position").alias("place")).join(grid, ["race_id", "driver_id"], "left")
    a, b = (cars.select(*team, *[F.col(c).alias(f"{c}_{side}") for c in ("driver_id", "place", "grid")]) for side in "ab")
    pairs = a.join(b, team).where("driver_id_a < driver_id_b").join(_seasons(races), "race_id", "left")

    def ahead(x: str, y: str) -> Column:
        return F.count_if((F.col(x) < F.col(y)) | (F.col(x).isNotNull() & F.col(y).isNull()))

    return pairs.groupBy("race_year", "constructor_id", F.col("driver_id_a").alias("driver_a"),
                         F.col("driver_id_b").alias("driver_b")).agg(
        F.count("*").alias("race_count"), ahead("place_a", "place_b").alias("a_ahead"),
        ahead("place_b", "place_a").alias("b_ahead"),
        F.count_if(F.col("grid_a") < F.col("grid_b")).alias("a_qualified_ahead"),
        F.count_if(F.col("grid_b") < F.col("grid_a")).alias("b_qualified_ahead"))


def driver_team_effects(results: DataFrame, penalty: float = EFFECT_PENALTY) -> DataFrame:
    """Expected score of an average driver's or team's races, each freed from the other's share.

    Penalised least squares of ``score = mean + driver + team``.  With the team
    effects fixed, each driver's effect is a plain quotient, so the drivers drop
    out and one equation per team is left.  Spark sums up these equations; only
    they, a table of teams by teams, are solved on the driver.
    """
    rows = results.dropna(subset=["driver_id", "constructor_id"]).select(
        "driver_id", "constructor_id",
        F.when(F.col("position") <= 10, 11 - F.col("position")).otherwise(0).cast("double").alias("score"))
    cells = rows.groupBy("driver_id", "constructor_id").agg(F.count("*").alias("n"), F.sum("score").alias("total"))
    mean = cells.agg(F.sum("total") / F.sum("n")).first()[0]
    if mean is None:
        return results.sparkSession.createDataFrame([], "kind string, id long, race_count long, expected_points double")
    cells = cells.withColumn("rest", F.col("total") - F.col("n") * mean)
    drivers = cells.groupBy("driver_id").agg(F.sum("n").alias("races"), F.sum("rest").alias("driver_rest"))
    joined = cells.join(drivers, "driver_id").withColumn("share", F.col("n") / (F.col("races") + penalty))
    teams = joined.groupBy("constructor_id").agg(
        F.sum("n").alias("races"), F.sum(F.col("rest") - F.col("share") * F.col("driver_rest")).alias("right")).collect()
    other = cells.select("driver_id", F.col("constructor_id").alias("other_id"), F.col("n").alias("other_n"))
    shared = joined.join(other, "driver_id").groupBy("constructor_id", "other_id").agg(
        F.sum(F.col("share") * F.col("other_n")).alias("weight")).collect()
    at = {t.constructor_id: k for k, t in enumerate(teams)}
    left = np.diag([t.races + penalty for t in teams])
    for s in shared:
        left[at[s.constructor_id], at[s.other_id]] -= s.weight
    effects = np.linalg.solve(left, np.array([t.right for t in teams]))
    by_team = results.sparkSession.createDataFrame(
        [(t.constructor_id, t.races, float(e)) for t, e in zip(teams, effects)],
        "constructor_id long, races long, effect double")
    by_driver = cells.join(by_team.select("constructor_id", "effect"), "constructor_id").groupBy("driver_id").agg(
        F.sum("n").alias("races"), F.sum(F.col("rest") - F.col("n") * F.col("effect")).alias("left_over"))
    return by_driver.select(
        F.lit("driver").alias("kind"), F.col("driver_id").alias("id"), F.col("races").alias("race_count"),
        (F.col("left_over") / (F.col("races") + penalty) + mean).alias("expected_points")).unionByName(by_team.select(
            F.lit("team").alias("kind"), F.col("constructor_id").alias("id"), F.col("races").alias("race_count"),
            (F.col("effect") + mean).alias("expected_points")))
