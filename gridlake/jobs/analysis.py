"""Analyses over the marts: standings in one pass, dominance rankings and
trends, season summaries and rankings, approximate counts.

These read the marts as they stand after all batches.  They take them from
the one-pass rebuild (which equals the batch-by-batch result), so an
analysis costs a few shuffles over the input and never a replay of every
batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.jobs.common import open_lake, rebuild
from gridlake.operators.ranking import rank_in_group
from gridlake.plans import marts, points, sketches
from gridlake.plans.loads import PRESENTATION
from gridlake.session import written_once
from gridlake.sinks.lakehouse import Lakehouse
from gridlake.sources.datasets import RACES, RESULTS
from gridlake.sources.schemas import BATCH_COLUMN

DRIVER_MIN_RACES = 50
TEAM_MIN_RACES = 100
TEAM_RANK_MIN_RACES = 50


def _calc(spark: SparkSession, raw_root: str) -> DataFrame:
    return rebuild(spark, raw_root).calculated_race_results()


def _scores(spark: SparkSession, raw_root: str, by: str) -> DataFrame:
    """The calculated points by season, for a job that reads them more than once."""
    return written_once(_calc(spark, raw_root).select("race_year", by, "calculated_points"), "scores")


def _race_results(spark: SparkSession, raw_root: str) -> DataFrame:
    return rebuild(spark, raw_root).race_results()


# ---- standings in one pass -------------------------------------------------

def driver_standings_full(spark: SparkSession, raw_root: str) -> DataFrame:
    return marts.driver_standings(_race_results(spark, raw_root))


def constructor_standings_full(spark: SparkSession, raw_root: str) -> DataFrame:
    return marts.constructor_standings(_race_results(spark, raw_root))


def driver_team_standings(spark: SparkSession, raw_root: str) -> DataFrame:
    return marts.driver_team_standings(_race_results(spark, raw_root))


def calculated_race_results_full(spark: SparkSession, raw_root: str) -> DataFrame:
    """Create the full-load calculated table from a query (failing if it
    already exists) and return it."""
    rb = rebuild(spark, raw_root)
    lake = open_lake(spark)
    view = f"calc_full_src_{lake.namespace}"
    marts.calculated_race_results_full(
        rb.processed("results"), rb.processed("races"), rb.processed("drivers"),
        rb.processed("constructors"),
    ).createOrReplaceTempView(view)
    name = lake.name(PRESENTATION, "calculated_race_results_full")
    spark.sql(f"CREATE TABLE {name} USING parquet AS SELECT * FROM {view}")
    spark.catalog.dropTempView(view)
    return spark.table(name)


# ---- dominance ---------------------------------------------------------------

def dominant_drivers(spark: SparkSession, raw_root: str, min_races: int = DRIVER_MIN_RACES,
                     years: tuple[int, int] | None = None) -> DataFrame:
    return marts.dominance(_calc(spark, raw_root), "driver_name", min_races, years)


def dominant_teams(spark: SparkSession, raw_root: str, min_races: int = TEAM_MIN_RACES,
                   years: tuple[int, int] | None = None) -> DataFrame:
    return marts.dominance(_calc(spark, raw_root), "team_name", min_races, years)


def dominant_drivers_all_time(spark: SparkSession, raw_root: str) -> DataFrame:
    return dominant_drivers(spark, raw_root)


def dominant_drivers_2011_2020(spark: SparkSession, raw_root: str) -> DataFrame:
    return dominant_drivers(spark, raw_root, years=(2011, 2020))


def dominant_drivers_2001_2010(spark: SparkSession, raw_root: str) -> DataFrame:
    return dominant_drivers(spark, raw_root, years=(2001, 2010))


def dominant_teams_all_time(spark: SparkSession, raw_root: str) -> DataFrame:
    return dominant_teams(spark, raw_root)


def dominant_teams_2011_2020(spark: SparkSession, raw_root: str) -> DataFrame:
    return dominant_teams(spark, raw_root, years=(2011, 2020))


def dominant_teams_2001_2010(spark: SparkSession, raw_root: str) -> DataFrame:
    return dominant_teams(spark, raw_root, years=(2001, 2010))


def driver_dominance_rank(spark: SparkSession, raw_root: str, min_races: int = DRIVER_MIN_RACES) -> DataFrame:
    return marts.dominance_rank(_calc(spark, raw_root), "driver_name", min_races, "driver_rank")


def team_dominance_rank(spark: SparkSession, raw_root: str, min_races: int = TEAM_RANK_MIN_RACES) -> DataFrame:
    return marts.dominance_rank(_calc(spark, raw_root), "team_name", min_races, "team_rank")


def top_driver_trend(spark: SparkSession, raw_root: str, k: int = 10,
                     min_races: int = DRIVER_MIN_RACES) -> DataFrame:
    return marts.top_trend(_scores(spark, raw_root, "driver_name"), "driver_name", min_races, k, newest_first=True)


def top_team_trend(spark: SparkSession, raw_root: str, k: int = 5,
                   min_races: int = TEAM_RANK_MIN_RACES) -> DataFrame:
    return marts.top_trend(_scores(spark, raw_root, "team_name"), "team_name", min_races, k, newest_first=False)


# ---- season views of race results --------------------------------------------

def season_result_summary(spark: SparkSession, raw_root: str, season: int = 2020) -> DataFrame:
    """Rows, named rows, distinct race names and total points of a season."""
    rr = _race_results(spark, raw_root).where(F.col("race_year") == season)
    return rr.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count("race_name").alias("named_rows"),
        F.count_distinct("race_name").alias("distinct_races"),
        F.sum("points").cast("double").alias("total_points"),
    )


def driver_points_by_season(spark: SparkSession, raw_root: str,
                            seasons: Sequence[int] = (2019, 2020)) -> DataFrame:
    """Points and races per driver name for the listed seasons (an empty
    list keeps nothing)."""
    rr = _race_results(spark, raw_root).where(F.col("race_year").isin(list(seasons)))
    return rr.groupBy("race_year", "driver_name").agg(
        F.sum("points").cast("double").alias("total_points"),
        F.count_distinct("race_name").alias("number_of_races"),
    )


def driver_season_rank(spark: SparkSession, raw_root: str,
                       seasons: Sequence[int] = (2019, 2020)) -> DataFrame:
    """Drivers ranked within each listed season by total points."""
    pts = driver_points_by_season(spark, raw_root, seasons)
    return rank_in_group(pts, ["race_year"], [F.col("total_points").desc_nulls_last()]) \
        .withColumn("rank", F.col("rank").cast("int"))


def touched_seasons(spark: SparkSession, raw_root: str, file_date: str | None = None) -> DataFrame:
    """Seasons holding race results written by one batch (default: the
    latest results batch), kept as a table."""
    rb = rebuild(spark, raw_root)
    if file_date is None:
        dates = rb.dates(RESULTS)
        file_date = dates[-1] if dates else None
    return marts.touched_seasons(rb.race_results(), F.lit(file_date))


def approx_distinct_drivers_per_season(spark: SparkSession, raw_root: str, rsd: float = 0.01) -> DataFrame:
    """Per season, HyperLogLog++ estimates of distinct drivers and team
    names; mergeable sketches, so partial aggregation before the shuffle."""
    rr = _race_results(spark, raw_root)
    return rr.groupBy("race_year").agg(
        F.approx_count_distinct("driver_id", rsd).cast("double").alias("distinct_drivers"),
        F.approx_count_distinct("team", rsd).cast("double").alias("estimated_teams"),
    )


# ---- points over several levels and scorings ---------------------------------

def points_rollup(spark: SparkSession, raw_root: str) -> DataFrame:
    """Points, wins and races for drivers, teams, seasons and all time, told apart by ``level``."""
    return points.points_rollup(_race_results(spark, raw_root))


def champions_by_scoring(spark: SparkSession, raw_root: str) -> DataFrame:
    """Who would have won each season under every era's points system."""
    rb = rebuild(spark, raw_root)
    return points.champions_by_scoring(rb.processed("results"), rb.processed("races"))


# ---- stored summaries ----------------------------------------------------------

DRIVER_SKETCHES = "driver_sketches"


def store_driver_sketches(lake: Lakehouse, batch: DataFrame, races: DataFrame) -> None:
    """Add one batch's summaries, or replace them if the batch comes again."""
    lake.overwrite_partitions(PRESENTATION, DRIVER_SKETCHES, sketches.driver_sketches(batch, races), BATCH_COLUMN)


def season_sketches(spark: SparkSession, raw_root: str, lake: Lakehouse | None = None) -> DataFrame:
    """Estimated number of different drivers in every span of seasons, from stored summaries alone."""
    lake, rb = open_lake(spark, lake), rebuild(spark, raw_root)
    for d in rb.dates(RESULTS):
        store_driver_sketches(lake, rb.feed.read_batch(RESULTS, d), rb.raw(RACES))
    return sketches.drivers_by_span(lake.table(PRESENTATION, DRIVER_SKETCHES))
