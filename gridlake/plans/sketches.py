"""Distinct drivers of any span of seasons, from summaries of fixed size.

A summary of one batch and season never grows, whatever the batch holds, and
summaries merge in any order, so a new batch only adds its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Sketches of 2**14 cells estimate within about 2% (two standard errors).
SKETCH_CELLS_LOG2 = 14


def driver_sketches(raw_results: DataFrame, raw_races: DataFrame) -> DataFrame:
    """One summary of the drivers for each batch and season of ``raw_results``.

    A race belongs to the lowest year that any delivery of the calendar gives it.
    """
    seasons = raw_races.groupBy("raceId").agg(F.min("year").alias("race_year")).where("race_year IS NOT NULL")
    return raw_results.where("driverId IS NOT NULL").join(seasons, "raceId").groupBy("file_date", "race_year").agg(
        F.hll_sketch_agg("driverId", SKETCH_CELLS_LOG2).alias("drivers"))


def drivers_by_span(sketches: DataFrame) -> DataFrame:
    """Estimated number of drivers from each season to each later one, and in the season itself."""
    seasons = sketches.groupBy("race_year").agg(F.hll_union_agg("drivers").alias("drivers"))
    # One row for each season, so each partition of the window has as many at most.
    starts = seasons.agg(F.collect_list("race_year").alias("starts"))
    spans = seasons.join(F.broadcast(starts)).withColumn(
        "first_year", F.explode(F.filter("starts", lambda y: y <= F.col("race_year"))))
    so_far = Window.partitionBy("first_year").orderBy("race_year")
    return spans.select("first_year", F.col("race_year").alias("last_year"),
                        F.hll_sketch_estimate(F.hll_union_agg("drivers").over(so_far)).cast("double").alias("estimated_drivers"))
