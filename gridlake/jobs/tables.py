"""Jobs over the processed tables: calendar filters, circuit/race joins of
every kind, driver age ranks, orphan checks, in-place rescoring and deletes,
and the load checks over the raw and processed results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlake.jobs.common import open_lake, rebuild
from gridlake.operators.changes import delete_where, merge_columns, update_where
from gridlake.operators.ranking import rank_in_group
from gridlake.plans.loads import PROCESSED
from gridlake.sources import datasets as dsets
from gridlake.sources.datasets import RACE_BUCKET, processed_columns



# ---- filters ------------------------------------------------------------------

RACES_OF_SEASON_SQL = "SELECT * FROM {races} WHERE race_year = :season AND round <= :last_round"


def races_of_season(spark: SparkSession, raw_root: str, season: int = 2019, last_round: int = 5) -> DataFrame:
    """One season's races up to a round (NULL season or round excluded).

    The caller's values are bound as SQL parameters, never pasted into
    the statement text.
    """
    races = rebuild(spark, raw_root).processed("races")
    return spark.sql(RACES_OF_SEASON_SQL, args={"season": season, "last_round": last_round}, races=races)


# ---- circuits and the races they hosted -------------------------------------

def _sides(spark: SparkSession, raw_root: str, max_circuit_id: int, season: int) -> tuple[DataFrame, DataFrame]:
    rb = rebuild(spark, raw_root)
    circuits = rb.processed("circuits").where(F.col("circuit_id") < max_circuit_id)
    races = rb.processed("races").where(F.col("race_year") == season)
    return circuits, races


def _pair_columns(c: DataFrame, r: DataFrame) -> list[Column]:
    return [c["name"].alias("circuit_name"), c["location"], c["country"],
            r["name"].alias("race_name"), r["round"]]


def circuit_races(spark: SparkSession, raw_root: str, how: str = "inner",
                  max_circuit_id: int = 70, season: int = 2019) -> DataFrame:
    """Chosen circuits (id below a bound) joined to one season's races on
    circuit_id, with the given join kind: inner, left, right or full."""
    c, r = _sides(spark, raw_root, max_circuit_id, season)
    return c.join(r, c["circuit_id"] == r["circuit_id"], how).select(*_pair_columns(c, r))


def circuit_races_inner(spark: SparkSession, raw_root: str) -> DataFrame:
    return circuit_races(spark, raw_root, "inner")


def circuit_races_left(spark: SparkSession, raw_root: str) -> DataFrame:
    return circuit_races(spark, raw_root, "left")


def circuit_races_right(spark: SparkSession, raw_root: str) -> DataFrame:
    return circuit_races(spark, raw_root, "right")


def circuit_races_full(spark: SparkSession, raw_root: str) -> DataFrame:
    return circuit_races(spark, raw_root, "full")


def circuits_with_races(spark: SparkSession, raw_root: str, max_circuit_id: int = 70,
                        season: int = 2019) -> DataFrame:
    """Chosen circuits with at least one race in the season, each once."""
    c, r = _sides(spark, raw_root, max_circuit_id, season)
    return c.join(r, c["circuit_id"] == r["circuit_id"], "left_semi").select(
        F.col("name").alias("circuit_name"), "location", "country")


def circuits_without_races(spark: SparkSession, raw_root: str, max_circuit_id: int = 70,
                           season: int = 2019) -> DataFrame:
    """Chosen circuits with no race in the season, all circuit columns."""
    c, r = _sides(spark, raw_root, max_circuit_id, season)
    out = c.join(r, c["circuit_id"] == r["circuit_id"], "left_anti")
    return out.withColumnRenamed("name", "circuit_name").select(
        *[("circuit_name" if x == "name" else x) for x in processed_columns(dsets.CIRCUITS)])


def circuit_race_cross(spark: SparkSession, raw_root: str, max_circuit_id: int = 70,
                       season: int = 2019) -> DataFrame:
    """Every pairing of a chosen circuit with a race of the season.

    The pairing itself is what is asked for, so its size is the product of
    the two sides.
    """
    c, r = _sides(spark, raw_root, max_circuit_id, season)
    pairs = r.crossJoin(c.select(F.col("circuit_id").alias("c_circuit_id")))
    return pairs.select(F.col("c_circuit_id").alias("circuit_id"), "race_id",
                        F.col("circuit_id").alias("race_circuit_id"))


# ---- drivers ----------------------------------------------------------------

def driver_age_rank_by_nationality(spark: SparkSession, raw_root: str) -> DataFrame:
    """Drivers ranked by age within their nationality, youngest first."""
    drivers = rebuild(spark, raw_root).processed("drivers").select("nationality", "name", "dob")
    ranked = rank_in_group(drivers, ["nationality"], [F.col("dob").desc_nulls_last()], "age_rank")
    return ranked.orderBy(F.col("nationality").asc_nulls_first(), "age_rank")


# ---- results checks -------------------------------------------------------------

def orphan_results(spark: SparkSession, raw_root: str) -> DataFrame:
    """Stored results the race results mart drops: their race, driver or
    team id matches nothing (a NULL id never matches)."""
    rb = rebuild(spark, raw_root)
    res = rb.processed("results")
    flags = {}
    for part, table, col in (("race", "races", "race_id"), ("driver", "drivers", "driver_id"),
                             ("constructor", "constructors", "constructor_id")):
        ids = rb.processed(table).select(F.col(col).alias(f"__{part}")).distinct() \
            .withColumn(f"__{part}_hit", F.lit(True))
        res = res.join(ids, res[col] == ids[f"__{part}"], "left")
        flags[part] = F.col(f"__{part}_hit").isNull()
    missing = F.concat_ws(",", *[F.when(flag, F.lit(part)) for part, flag in flags.items()])
    out = res.select("result_id", "race_id", "driver_id", "constructor_id", missing.alias("missing"))
    return out.where(F.col("missing") != "")


def _results_table(spark: SparkSession, raw_root: str):
    """A lakehouse holding the processed results table after all batches."""
    lake = open_lake(spark)
    lake.replace(PROCESSED, "results", rebuild(spark, raw_root).processed("results", layout=True),
                 RACE_BUCKET)
    return lake


def update_position_points(spark: SparkSession, raw_root: str, base: int = 11) -> DataFrame:
    """Rescore top-ten finishes in place: points = base - position.

    Only partitions holding a matching row are read and rewritten.
    """
    lake = _results_table(spark, raw_root)
    pred, points = F.col("position") <= 10, (F.lit(base) - F.col("position")).cast("float")
    lake.rewrite_where(PROCESSED, "results", RACE_BUCKET, pred, lambda rows: update_where(rows, pred, {"points": points}))
    return lake.table(PROCESSED, "results", processed_columns(dsets.RESULTS))


def delete_low_finishes(spark: SparkSession, raw_root: str, condition: str = "position > 10") -> DataFrame:
    """Delete stored results matching a SQL condition; rows where it is
    NULL stay; partitions left empty are dropped."""
    lake = _results_table(spark, raw_root)
    pred = F.expr(condition)
    lake.rewrite_where(PROCESSED, "results", RACE_BUCKET, pred, lambda rows: delete_where(rows, pred))
    return lake.table(PROCESSED, "results", processed_columns(dsets.RESULTS))


def partition_counts(df: DataFrame, column: str) -> DataFrame:
    """Partitions (distinct values, NULL included) with row counts, newest
    (greatest) first, NULL last."""
    agg = df.groupBy(column).agg(F.count(F.lit(1)).alias("row_count"))
    return agg.orderBy(F.col(column).desc_nulls_last()).select(
        F.col(column).cast("string").alias("partition_value"), "row_count")


def results_partition_counts(spark: SparkSession, raw_root: str, column: str = "race_id") -> DataFrame:
    return partition_counts(rebuild(spark, raw_root).processed("results"), column)


def duplicate_keys(spark: SparkSession, raw_root: str) -> DataFrame:
    """Delivered results whose (batch, race, driver) occurs more than once,
    with the key's row count; NULLs compare equal.

    Counting is a partial aggregate (a hot key shrinks to one row per task
    before the shuffle); the repeated keys are then joined back.
    """
    raw = rebuild(spark, raw_root).raw(dsets.RESULTS)
    keys = ["file_date", "raceId", "driverId"]
    counts = raw.groupBy(*keys).agg(F.count(F.lit(1)).alias("key_count")).where("key_count > 1") \
        .withColumnsRenamed({k: f"__k_{k}" for k in keys})
    cond = F.lit(True)
    for k in keys:
        cond = cond & raw[k].eqNullSafe(counts[f"__k_{k}"])
    return raw.join(counts, cond).select(*raw.columns, "key_count")


PROFILE_COLUMNS = ("grid", "position", "points", "laps", "milliseconds")


def column_profile(spark: SparkSession, raw_root: str, columns=PROFILE_COLUMNS) -> DataFrame:
    """Count, mean, sample standard deviation, minimum and maximum of the
    numeric result columns, in one pass over the delivered rows."""
    raw = rebuild(spark, raw_root).raw(dsets.RESULTS)
    stats = []
    for c in columns:
        v = F.col(c).cast("double")
        stats += [F.count(v).alias(f"{c}__n"), F.avg(v).alias(f"{c}__mean"),
                  F.stddev_samp(v).alias(f"{c}__sd"), F.min(v).alias(f"{c}__min"),
                  F.max(v).alias(f"{c}__max")]
    one = raw.agg(*stats)
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__n").alias("value_count"),
                 F.col(f"{c}__mean").alias("mean"), F.col(f"{c}__sd").alias("stddev"),
                 F.col(f"{c}__min").alias("min_value"), F.col(f"{c}__max").alias("max_value"))
        for c in columns
    ])
    return one.select(F.inline(rows))


def approx_lap_time_quantiles(spark: SparkSession, raw_root: str, accuracy: int = 10_000) -> DataFrame:
    """Per race: lap count and approximate median and 90th percentile lap
    time (each an actual lap time; rank error at most 1/accuracy).

    Quantile sketches merge across tasks, so a race (or driver) holding a
    large share of laps never needs its laps gathered in one place.
    """
    laps = rebuild(spark, raw_root).processed("lap_times").where(F.col("milliseconds").isNotNull())
    return laps.groupBy("race_id").agg(
        F.count("milliseconds").alias("lap_count"),
        F.percentile_approx("milliseconds", 0.5, accuracy).cast("double").alias("median_ms"),
        F.percentile_approx("milliseconds", 0.9, accuracy).cast("double").alias("p90_ms"),
    )


# ---- merging daily extracts ----------------------------------------------------

MERGE_TABLE_DDL = ("driver_id bigint, dob date, forename string, surname string, "
                   "created_date date, updated_date date")


def driver_day_extracts(spark: SparkSession, raw_root: str) -> list[DataFrame]:
    """Three stand-in daily extracts from the latest drivers delivery, by
    driver id rank: day 1 ranks 1-10; day 2 ranks 6-15 and day 3 ranks 1-5
    and 16-20, both with upper-cased names.

    Only the first twenty ids are needed: a distributed take-ordered finds
    them, one row per id.
    """
    raw = rebuild(spark, raw_root).last_delivery(dsets.DRIVERS)
    one = raw.groupBy("driverId").agg(F.min_by(F.struct("dob", "name"), F.struct("name.forename", "name.surname", "dob")).alias("r"))
    top = one.orderBy("driverId").limit(20)
    # Twenty rows: a single ordered window over them is trivial.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy("driverId")))
    base = ranked.select(F.col("driverId").alias("driver_id"), F.col("r.dob").alias("dob"),
                         F.col("r.name.forename").alias("forename"),
                         F.col("r.name.surname").alias("surname"), "rank")
    upper = base.withColumn("forename", F.upper("forename")).withColumn("surname", F.upper("surname"))
    return [
        base.where(F.col("rank").between(1, 10)).drop("rank"),
        upper.where(F.col("rank").between(6, 15)).drop("rank"),
        upper.where(F.col("rank").between(1, 5) | F.col("rank").between(16, 20)).drop("rank"),
    ]


def driver_merge_three_days(spark: SparkSession, raw_root: str) -> DataFrame:
    """Merge three daily driver extracts into a typed table: matched ids take
    the day's values and an update date, new ids are inserted with a create
    date."""
    lake = open_lake(spark)
    name = lake.name(PROCESSED, "drivers_merge")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({MERGE_TABLE_DDL}) USING parquet")
    for day in driver_day_extracts(spark, raw_root):
        merged = merge_columns(
            spark.table(name), day, ["driver_id"],
            update=["dob", "forename", "surname"],
            insert=["driver_id", "dob", "forename", "surname"],
            created_col="created_date", updated_col="updated_date",
        )
        # The table cannot be overwritten while read: stage, then swap.
        lake.replace(PROCESSED, "drivers_merge_next", merged)
        lake.replace(PROCESSED, "drivers_merge", spark.table(lake.name(PROCESSED, "drivers_merge_next")))
    return spark.table(name)
