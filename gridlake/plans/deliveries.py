"""What the dated deliveries say beyond the state they lead to: the values a
driver's profile had before, corrected results, and rows that do not fit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlake.functions.columns import clean_text
from gridlake.operators.changes import any_null
from gridlake.plans.ingest import dedupe_within_batch
from gridlake.sources import datasets as dsets
from gridlake.sources.datasets import Dataset
from gridlake.sources.schemas import BATCH_COLUMN

PROFILE = ["driver_id", "forename", "surname", "number", "code", "nationality", "dob"]
# Merge keys of the fact tables, as the raw tables name them.
RAW_KEYS = {
    "results": ["resultId", "raceId"],
    "pit_stops": ["raceId", "driverId", "stop"],
    "lap_times": ["raceId", "driverId", "lap"],
    "qualifying": ["qualifyId", "raceId"],
}


def driver_profile_history(raw_drivers: DataFrame, dates: list[str]) -> DataFrame:
    """Every profile a driver had, with the deliveries between which it held.

    ``dates`` are all delivery dates in order.  A profile that disappears and
    comes back has a row for each time; ``valid_to`` is NULL while it holds.
    """
    def text(name: str, alias: str):
        return clean_text(F.trim(F.col(name))).alias(alias)

    calendar = F.array(*[F.lit(d) for d in dates]).cast("array<string>")
    seen = raw_drivers.select(
        F.col("driverId").alias("driver_id"), text("name.forename", "forename"), text("name.surname", "surname"), "number",
        text("code", "code"), text("nationality", "nationality"), "dob",
        F.array_position(calendar, F.col(BATCH_COLUMN)).alias("at")).distinct()
    # Successive deliveries keep the same distance to their own count.
    run = F.col("at") - F.row_number().over(Window.partitionBy(*PROFILE).orderBy("at"))
    spans = seen.withColumn("run", run).groupBy(*PROFILE, "run").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    return spans.select(*PROFILE, F.get(calendar, (F.col("first") - 1).cast("int")).alias("valid_from"),
                        F.get(calendar, F.col("last").cast("int")).alias("valid_to"))


def result_corrections(prepared_results: DataFrame) -> DataFrame:
    """Later deliveries of a stored result that change its points or position.

    Takes the prepared rows of all batches; each is compared with the delivery
    just before it, whether or not that one changed anything.
    """
    keys = ["result_id", "race_id"]
    before = F.lag(F.struct(BATCH_COLUMN, "points", "position")).over(Window.partitionBy(*keys).orderBy(BATCH_COLUMN))
    pairs = prepared_results.where(~any_null(keys)).withColumn("old", before).where("old IS NOT NULL")
    same = F.col("old.points").eqNullSafe(F.col("points")) & F.col("old.position").eqNullSafe(F.col("position"))
    return pairs.where(~same & (F.col(f"old.{BATCH_COLUMN}") < F.col(BATCH_COLUMN))).select(
        *keys, "driver_id", BATCH_COLUMN, F.col(f"old.{BATCH_COLUMN}").alias("previous_file_date"),
        F.col("old.points").alias("old_points"), F.col("points").alias("new_points"),
        F.col("old.position").alias("old_position"), F.col("position").alias("new_position"))


def conflicting_rows(raw: DataFrame, ds: Dataset) -> DataFrame:
    """The different rows of a batch that share a merge key, so that chance decides which is stored.

    Results are first reduced to one row per race and driver, as their load does.
    """
    keys = [BATCH_COLUMN, *RAW_KEYS[ds.name]]
    rows = (dedupe_within_batch(raw, ds) if ds is dsets.RESULTS else raw).where(~any_null(keys))
    # Shuffled once: where the rows of a key meet, equal rows meet too.
    different = rows.repartition(*keys).distinct()
    return different.withColumn("__rows", F.count("*").over(Window.partitionBy(*keys))).where("__rows > 1").drop("__rows")


def shared_keys(raw: DataFrame, ds: Dataset) -> DataFrame:
    """The different rows whose merge key occurs more than once in their batch, and how many ``copies`` of each there are.

    Repeated and conflicting rows are all among them, so only these few are compared whole.
    """
    same_key = Window.partitionBy(BATCH_COLUMN, *RAW_KEYS[ds.name])
    shared = raw.withColumn("__rows", F.count("*").over(same_key)).where("__rows > 1").drop("__rows")
    return shared.groupBy(*raw.columns).agg(F.count("*").alias("copies"))


def batch_quality(raw: DataFrame, ds: Dataset, conflicts: DataFrame, raw_races: DataFrame,
                  raw_drivers: DataFrame, shared: DataFrame | None = None) -> DataFrame:
    """One row per batch: how many rows repeat, lack a key part or name an unknown race or driver.

    A caller that already has the ``shared_keys`` of these rows passes them as ``shared``.
    """
    # Counted by race and driver first, so that the joins meet a few numbers instead of all rows.
    ids = [BATCH_COLUMN, "raceId", "driverId"]
    counts = raw.groupBy(*ids).agg(F.count("*").alias("row_count"), F.count_if(any_null(RAW_KEYS[ds.name])).alias("null_key_rows"))
    for id_col, known in (("raceId", raw_races), ("driverId", raw_drivers)):
        known_ids = known.select(BATCH_COLUMN, id_col).dropna().distinct().withColumn(f"known_{id_col}", F.lit(True))
        counts = counts.join(known_ids, [BATCH_COLUMN, id_col], "left")

    def unknown(id_col: str) -> Column:
        return F.sum(F.when(F.col(f"known_{id_col}").isNull(), F.col("row_count")).otherwise(0))

    batches = counts.groupBy(BATCH_COLUMN).agg(
        F.sum("row_count").alias("row_count"), F.sum("null_key_rows").alias("null_key_rows"),
        unknown("raceId").alias("unknown_race_rows"), unknown("driverId").alias("unknown_driver_rows"))
    repeats = (shared_keys(raw, ds) if shared is None else shared).groupBy(F.col(BATCH_COLUMN).alias("__batch")).agg(
        F.sum(F.col("copies") - 1).alias("repeated_rows"))
    keys = [BATCH_COLUMN, *RAW_KEYS[ds.name]]
    found = conflicts.select(*keys).distinct().groupBy(BATCH_COLUMN).agg(F.count("*").alias("conflicting_keys"))
    return batches.join(repeats, F.col(BATCH_COLUMN).eqNullSafe(F.col("__batch")), "left").join(found, BATCH_COLUMN, "left").fillna(
        0, ["repeated_rows", "conflicting_keys"]).select(
        F.lit(ds.name).alias("table_name"), BATCH_COLUMN, "row_count", "repeated_rows", "null_key_rows",
        "unknown_race_rows", "unknown_driver_rows", "conflicting_keys", (F.col("conflicting_keys") == 0).alias("mergeable"))
