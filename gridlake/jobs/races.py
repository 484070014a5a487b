"""Jobs on single races, seasons and deliveries."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.jobs.common import open_lake, rebuild
from gridlake.plans import deliveries, forecast, identity, pace, races, rating
from gridlake.plans.ingest import prepare
from gridlake.plans.loads import PRESENTATION
from gridlake.session import written_once
from gridlake.sinks.lakehouse import Lakehouse
from gridlake.sources import datasets as dsets
from gridlake.sources.lap_lines import parse_lap_lines

QUARANTINE = "quarantine"


def race_report(spark: SparkSession, raw_root: str) -> DataFrame:
    """One row per race: winner, starters, finishers, best times, lead changes and pit stops."""
    rb = rebuild(spark, raw_root)
    return races.race_report(rb.processed("results"), rb.processed("races"), rb.processed("qualifying"),
                             rb.raw(dsets.LAP_TIMES), rb.raw(dsets.PIT_STOPS))


def stint_pace(spark: SparkSession, raw_root: str) -> DataFrame:
    """Every driver's stints between pit stops, with their pace."""
    rb = rebuild(spark, raw_root)
    return races.stint_pace(rb.raw(dsets.LAP_TIMES), rb.raw(dsets.PIT_STOPS))


def championship_progress(spark: SparkSession, raw_root: str) -> DataFrame:
    """Each season's title fight, round by round."""
    rb = rebuild(spark, raw_root)
    return races.championship_progress(rb.processed("results"), rb.processed("races"))


def teammate_head_to_head(spark: SparkSession, raw_root: str) -> DataFrame:
    """Teammates compared in the same car, season by season."""
    rb = rebuild(spark, raw_root)
    return races.teammate_head_to_head(rb.processed("results"), rb.processed("races"), rb.processed("qualifying"))


def driver_team_effects(spark: SparkSession, raw_root: str) -> DataFrame:
    """How much of the finishing results is owed to the driver and how much to the team."""
    return races.driver_team_effects(rebuild(spark, raw_root).processed("results"))


def driver_profile_history(spark: SparkSession, raw_root: str) -> DataFrame:
    """Earlier names, numbers, codes and nationalities that the drivers table no longer holds."""
    rb = rebuild(spark, raw_root)
    return deliveries.driver_profile_history(rb.raw(dsets.DRIVERS), rb.dates(dsets.DRIVERS))


def result_corrections(spark: SparkSession, raw_root: str) -> DataFrame:
    """Every later correction of a stored result, with old and new values."""
    return deliveries.result_corrections(prepare(rebuild(spark, raw_root).raw(dsets.RESULTS), dsets.RESULTS, layout=False))


def batch_quality_gate(spark: SparkSession, raw_root: str, lake: Lakehouse | None = None) -> DataFrame:
    """Check every fact batch before its merge.

    Rows whose merge key conflicts go to a table of the quarantine layer,
    one for each feed.
    """
    rb = rebuild(spark, raw_root)
    lake = open_lake(spark, lake)
    lake.reset_layer(QUARANTINE, drop=False)
    reports = []
    for ds in dsets.FACTS:
        raw = rb.raw(ds)
        shared = written_once(deliveries.shared_keys(raw, ds), f"{ds.name}-shared-keys")
        # Results are reduced before their merge, and any row can take part in that.
        compared = raw if ds is dsets.RESULTS else shared.drop("copies")
        lake.replace(QUARANTINE, ds.name, deliveries.conflicting_rows(compared, ds))
        reports.append(deliveries.batch_quality(
            raw, ds, lake.table(QUARANTINE, ds.name), rb.raw(dsets.RACES), rb.raw(dsets.DRIVERS), shared))
    return reduce(DataFrame.unionByName, reports)


def podium_forecast(spark: SparkSession, raw_root: str, lake: Lakehouse | None = None) -> DataFrame:
    """Each driver's chance of a podium in the latest season's races.

    The forecast's error, beside that of a constant forecast, is stored as the
    table ``podium_forecast_error``.
    """
    lake = open_lake(spark, lake)
    rb = rebuild(spark, raw_root)
    lake.replace(PRESENTATION, "podium_forecast", forecast.podium_forecast(rb.processed("results"), rb.processed("races")))
    stored = lake.table(PRESENTATION, "podium_forecast")
    lake.replace(PRESENTATION, "podium_forecast_error", forecast.forecast_error(stored))
    return stored.drop("constant")


def positions_lost_in_pits(spark: SparkSession, raw_root: str) -> DataFrame:
    """What each pit stop cost in positions, and how closely the driver rejoined behind others."""
    rb = rebuild(spark, raw_root)
    return pace.positions_lost_in_pits(rb.raw(dsets.PIT_STOPS), rb.raw(dsets.LAP_TIMES))


def slow_phases(spark: SparkSession, raw_root: str) -> DataFrame:
    """Phases of even pace of every race, from the feed's lap times and from another provider's lines."""
    feed = rebuild(spark, raw_root).raw(dsets.LAP_TIMES).select(
        F.lit("feed").alias("source"), F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "lap", "milliseconds")
    lines = parse_lap_lines(spark.read.parquet(f"{raw_root}/raw_lap_lines.parquet")).where("reason IS NULL")
    return pace.slow_phases(feed.union(lines.select(F.lit("provider"), "race_id", "driver_id", "lap", "milliseconds")))


def driver_identity(spark: SparkSession, raw_root: str) -> DataFrame:
    """Which licences belong to the same person, and to which driver, however their names are spelled."""
    licences = spark.read.parquet(f"{raw_root}/raw_licences.parquet")
    return identity.driver_identity(licences, rebuild(spark, raw_root).raw(dsets.DRIVERS))


def era_rating(spark: SparkSession, raw_root: str, lake: Lakehouse | None = None) -> DataFrame:
    """All drivers on one scale, from who beat whom in each race.

    The number of rounds until the ratings stopped changing is stored as the
    table ``era_rating_rounds``.
    """
    ratings, rounds = rating.era_rating(rebuild(spark, raw_root).processed("results"))
    open_lake(spark, lake).replace(PRESENTATION, "era_rating_rounds", spark.createDataFrame([(rounds,)], "rounds int"))
    return ratings
