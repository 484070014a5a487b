"""Presentation marts and analyses, as pure DataFrame functions.

Inputs are processed tables (or any frames with their columns); outputs are
the mart rows.  Nothing here reads or writes storage, so the same functions
serve batch-by-batch refreshes, one-pass rebuilds and tests.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlake.functions.columns import position_points
from gridlake.operators.ranking import global_rank, rank_in_group, top_k_with_ties

RACE_RESULTS_COLUMNS = [
    "race_id", "race_year", "race_name", "race_date", "circuit_location", "driver_id",
    "driver_name", "driver_number", "driver_nationality", "team", "grid", "fastest_lap",
    "race_time", "points", "position", "file_date", "created_date",
]

CALCULATED_COLUMNS = [
    "race_year", "team_name", "driver_id", "driver_name", "race_id", "position", "points",
    "calculated_points", "created_date", "updated_date",
]

DRIVER_STANDINGS_KEY = ["race_year", "driver_name", "driver_nationality"]
CONSTRUCTOR_STANDINGS_KEY = ["race_year", "team"]
DRIVER_TEAM_STANDINGS_KEY = ["race_year", "driver_name", "driver_nationality", "team"]


def race_results(results: DataFrame, races: DataFrame, circuits: DataFrame, drivers: DataFrame,
                 constructors: DataFrame, created: Column | None = None) -> DataFrame:
    """One wide row per result: the fact joined to its race (and the race's
    circuit), driver and team.  A result lacking any match gives no row.

    Joins are written fact first; the dimension sides are small and Spark's
    adaptive execution broadcasts them when their measured size allows.
    """
    ra = races.select(
        F.col("race_id").alias("r_race_id"), "race_year", F.col("name").alias("race_name"),
        F.col("race_timestamp").alias("race_date"), F.col("circuit_id").alias("r_circuit_id"),
    )
    ci = circuits.select(F.col("circuit_id").alias("c_circuit_id"), F.col("location").alias("circuit_location"))
    dr = drivers.select(
        F.col("driver_id").alias("d_driver_id"), F.col("name").alias("driver_name"),
        F.col("number").alias("driver_number"), F.col("nationality").alias("driver_nationality"),
    )
    co = constructors.select(F.col("constructor_id").alias("k_constructor_id"), F.col("name").alias("team"))
    j = (
        results.join(ra, results["race_id"] == ra["r_race_id"])
        .join(ci, F.col("r_circuit_id") == ci["c_circuit_id"])
        .join(dr, results["driver_id"] == dr["d_driver_id"])
        .join(co, results["constructor_id"] == co["k_constructor_id"])
    )
    return j.select(
        results["race_id"], "race_year", "race_name", "race_date", "circuit_location",
        results["driver_id"], "driver_name", "driver_number", "driver_nationality", "team",
        results["grid"], results["fastest_lap"], results["time"].alias("race_time"),
        results["points"], results["position"], results["file_date"],
        (created if created is not None else F.current_timestamp()).alias("created_date"),
    )


def scored_results(results: DataFrame, races: DataFrame, drivers: DataFrame,
                   constructors: DataFrame) -> DataFrame:
    """Results joined to race, driver and team, with the era-independent
    score ``11 - position`` (NULL outside the top ten).  Keeps every matched
    result so callers can also see finishes that fell out of the top ten."""
    ra = races.select(F.col("race_id").alias("r_race_id"), "race_year")
    dr = drivers.select(F.col("driver_id").alias("d_driver_id"), F.col("name").alias("driver_name"))
    co = constructors.select(F.col("constructor_id").alias("k_constructor_id"), F.col("name").alias("team_name"))
    j = (
        results.join(ra, results["race_id"] == ra["r_race_id"])
        .join(dr, results["driver_id"] == dr["d_driver_id"])
        .join(co, results["constructor_id"] == co["k_constructor_id"])
    )
    return j.select(
        "race_year", "team_name", results["driver_id"], "driver_name", results["race_id"],
        results["position"], results["points"],
        F.when(results["position"] <= 10, position_points(results["position"])).alias("calculated_points"),
        results["file_date"],
    )


def top_ten(scored: DataFrame) -> DataFrame:
    return scored.where(F.col("position") <= 10)


def calculated_race_results_full(results: DataFrame, races: DataFrame, drivers: DataFrame,
                                 constructors: DataFrame) -> DataFrame:
    """All top-ten finishes scored ``11 - position``, in the full-load form."""
    s = top_ten(scored_results(results, races, drivers, constructors))
    return s.select("race_year", "team_name", "driver_name", "position", "points",
                    F.col("calculated_points").cast("int").alias("calculated_points"))


def standings(race_results_df: DataFrame, key: Sequence[str], skew_safe: bool = True) -> DataFrame:
    """Season standings per ``key`` (which starts with ``race_year``).

    total_points is the sum of points as double; wins counts first places
    (0, not NULL, when none); rank orders each season by points, then wins,
    both descending, NULL points last.
    """
    agg = race_results_df.groupBy(*key).agg(
        F.sum("points").cast("double").alias("total_points"),
        F.count_if(F.col("position") == 1).alias("wins"),
    )
    return rank_in_group(
        agg, ["race_year"],
        [F.col("total_points").desc_nulls_last(), F.col("wins").desc_nulls_last()],
        skew_safe=skew_safe,
    ).withColumn("rank", F.col("rank").cast("int"))


def driver_standings(race_results_df: DataFrame) -> DataFrame:
    return standings(race_results_df, DRIVER_STANDINGS_KEY)


def constructor_standings(race_results_df: DataFrame) -> DataFrame:
    return standings(race_results_df, CONSTRUCTOR_STANDINGS_KEY)


def driver_team_standings(race_results_df: DataFrame) -> DataFrame:
    return standings(race_results_df, DRIVER_TEAM_STANDINGS_KEY)


def touched_seasons(race_results_df: DataFrame, file_date: str | Column) -> DataFrame:
    """Seasons holding rows written by one batch, as a one-column table."""
    fd = file_date if isinstance(file_date, Column) else F.lit(file_date)
    return race_results_df.where(F.col("file_date") == fd).select("race_year").distinct()


def dominance(calc: DataFrame, by: str, min_races: int, years: tuple[int, int] | None = None) -> DataFrame:
    """Count, sum and mean of calculated points per ``by`` over top-ten
    finishes, groups with at least ``min_races`` rows, best mean first."""
    df = calc
    if years is not None:
        df = df.where(F.col("race_year").between(years[0], years[1]))
    agg = df.groupBy(by).agg(
        F.count(F.lit(1)).alias("total_races"),
        F.sum("calculated_points").cast("long").alias("total_points"),
        F.avg("calculated_points").cast("double").alias("avg_points"),
    )
    return agg.where(F.col("total_races") >= min_races).orderBy(F.col("avg_points").desc())


def dominance_rank(calc: DataFrame, by: str, min_races: int, rank_name: str) -> DataFrame:
    """All-time dominance with a global rank of the mean, over kept groups."""
    d = dominance(calc, by, min_races)
    return global_rank(d, "avg_points", rank_name).orderBy(F.col(rank_name), F.col(by))


def top_trend(calc: DataFrame, by: str, min_races: int, k: int, newest_first: bool) -> DataFrame:
    """Per-season count, sum and mean for the groups ranked ``<= k`` by
    all-time mean (ties at k all kept), all their seasons."""
    leaders = top_k_with_ties(dominance(calc, by, min_races), "avg_points", k).select(by)
    # NULL names cannot match in a join, so NULL is matched separately.
    hit = calc.join(leaders, calc[by].eqNullSafe(leaders[by]), "left_semi")
    agg = hit.groupBy("race_year", by).agg(
        F.count(F.lit(1)).alias("total_races"),
        F.sum("calculated_points").cast("long").alias("total_points"),
        F.avg("calculated_points").cast("double").alias("avg_points"),
    )
    if newest_first:
        return agg.orderBy(F.col("race_year").desc_nulls_last())
    return agg.orderBy(F.col("avg_points").desc_nulls_last())
