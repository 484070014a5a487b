"""Points added up over several levels, and championships under other scoring systems."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Points for positions 1, 2, ... by the season that introduced them; "calculated" compares eras.
SCORINGS = {
    "1950": (8, 6, 4, 3, 2),
    "1961": (9, 6, 4, 3, 2, 1),
    "1991": (10, 6, 4, 3, 2, 1),
    "2003": (10, 8, 6, 5, 4, 3, 2, 1),
    "2010": (25, 18, 15, 12, 10, 8, 6, 4, 2, 1),
    "calculated": (10, 9, 8, 7, 6, 5, 4, 3, 2, 1),
}
LEVELS = ("driver", "team", "season", "all")


def points_rollup(race_results: DataFrame) -> DataFrame:
    """Points, wins and races of drivers, their teams, seasons and all time, in one pass.

    ``level`` tells a subtotal from a group whose driver, team or season is
    unknown: both have NULL in that column.
    """
    by = ["race_year", "team", "driver_id"]
    # Each level leaves out one column more, from the right.
    left_out = F.grouping_id(*by)
    level = reduce(lambda rest, k: F.when(F.col("left_out") == 2**k - 1, LEVELS[k]).otherwise(rest), range(len(LEVELS)), F.lit(None))
    return race_results.rollup(*by).agg(
        left_out.alias("left_out"), F.sum(F.col("points").cast("double")).alias("total_points"),
        F.count_if(F.col("position") == 1).alias("wins"), F.count_distinct("race_id").alias("races"),
    ).select(level.alias("level"), *by, "total_points", "wins", "races")


def _scored(position: Column, points: tuple[int, ...]) -> Column:
    in_points = position.between(1, len(points))
    return F.sum(F.when(in_points, F.element_at(F.array(*map(F.lit, points)), F.when(in_points, position))).otherwise(0))


def champions_by_scoring(results: DataFrame, races: DataFrame) -> DataFrame:
    """The champions of each season under every scoring system; wins decide between equal points.

    Of a driver's results in one race the best counts.  All scorings are summed
    in the same pass over the results.
    """
    seasons = races.where("race_id IS NOT NULL").groupBy("race_id").agg(F.min("race_year").alias("race_year"))
    best = results.where("driver_id IS NOT NULL").groupBy("race_id", "driver_id").agg(F.min("position").alias("position"))
    totals = best.join(seasons.where("race_year IS NOT NULL"), "race_id").groupBy("race_year", "driver_id").agg(
        F.count_if(F.col("position") == 1).alias("wins"),
        F.array(*[F.struct(F.lit(name).alias("scoring"), _scored(F.col("position"), points).cast("long").alias("total_points"))
                  for name, points in SCORINGS.items()]).alias("totals"))
    order = Window.partitionBy("race_year", "scoring").orderBy(F.desc("total_points"), F.desc("wins"))
    champions = totals.select("race_year", "driver_id", "wins", F.inline("totals")).withColumn(
        "rank", F.rank().over(order)).where("rank = 1")
    titles = F.count("*").over(Window.partitionBy("race_year", "driver_id"))
    return champions.select("race_year", "scoring", "driver_id", "total_points", "wins",
                            (titles == len(SCORINGS)).alias("always_champion"))
