"""The eight racing datasets, declared once: feed format, schema, how rows are
conformed into the processed layer, their merge key and their partitioning.

Dimensions (circuits, races, constructors, drivers) arrive whole in every
batch and replace the processed copy.  Facts (results, pit stops, lap times,
qualifying) arrive as increments and are upserted on their key into a table
partitioned by a range bucket of ``race_id``.  The bucket keeps each partition
to a bounded number of races however many races the data holds, and keeps a
weekly increment (new races plus a few corrections) to a handful of
partitions; one directory per race would give millions of tiny files.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gridlake.functions.columns import clean_text, combine_timestamp, full_name
from gridlake.sources import schemas

# Races per partition of a fact table (``race_id DIV width``).  A race has
# about 20 results and 1,500 laps whatever the data size, so the width fixes
# file sizes: 1,024 races make lap-time partitions of roughly 30 MB, and a
# weekly increment (new races plus a few corrections) rewrites a handful of
# them.  Stored tables are laid out by it, so it is no setting: with another
# width, an upsert would look for stored rows in the wrong bucket.
RACE_BUCKET_WIDTH = 1024
RACE_BUCKET = "race_bucket"

STAMP_COLUMNS = ("data_source", "file_date", "ingestion_date")


def race_bucket(race_id: Column) -> Column:
    """Partition bucket of a race id: consecutive ids share a bucket."""
    return F.floor(race_id / F.lit(RACE_BUCKET_WIDTH)).cast("long")


def _batch(df: DataFrame) -> list[Column]:
    """The batch and partition columns, carried through a projection when present."""
    return [F.col(c) for c in (schemas.BATCH_COLUMN, RACE_BUCKET) if c in df.columns]


@dataclass(frozen=True)
class Dataset:
    """Declaration of one raw feed and its processed table."""

    name: str
    raw_table: str
    feed_path: str
    fmt: str
    schema: StructType
    conform: Callable[[DataFrame], DataFrame]
    kind: str
    header: bool = False
    multiline: bool = False
    merge_keys: tuple[str, ...] = ()
    # Within-batch de-duplication: group keys and the columns ordering the
    # rows of a group (ascending, missing values last); the first row wins.
    dedupe_keys: tuple[str, ...] = ()
    dedupe_order: tuple[str, ...] = ()
    # Whether rows that lack the same key part count as repeats of each other.
    dedupe_nulls: bool = False
    partition_by: str | None = None
    # A part of both keys that is never missing.  Rows ordered by it are ready for
    # both of them, and for the partitions.
    range_key: str | None = None

    @property
    def is_fact(self) -> bool:
        return self.kind == "fact"

    def reader_options(self) -> dict[str, str]:
        opts: dict[str, str] = {}
        if self.fmt == "csv":
            opts["header"] = "true" if self.header else "false"
        if self.multiline:
            opts["multiLine"] = "true"
        return opts


def _conform_circuits(df: DataFrame) -> DataFrame:
    return df.select(
        *_batch(df),
        F.col("circuitId").alias("circuit_id"),
        clean_text(F.col("circuitRef")).alias("circuit_ref"),
        clean_text(F.col("name")).alias("name"),
        clean_text(F.col("location")).alias("location"),
        clean_text(F.col("country")).alias("country"),
        F.col("lat").alias("latitude"),
        F.col("lng").alias("longitude"),
        F.col("alt").alias("altitude"),
    )


def _conform_races(df: DataFrame) -> DataFrame:
    return df.select(
        *_batch(df),
        F.col("raceId").alias("race_id"),
        F.col("year").alias("race_year"),
        F.col("circuitId").alias("circuit_id"),
        F.col("round"),
        clean_text(F.col("name")).alias("name"),
        combine_timestamp(F.col("date"), clean_text(F.col("time"))).alias("race_timestamp"),
    )


def _conform_constructors(df: DataFrame) -> DataFrame:
    return df.select(
        *_batch(df),
        F.col("constructorId").alias("constructor_id"),
        clean_text(F.col("constructorRef")).alias("constructor_ref"),
        clean_text(F.col("name")).alias("name"),
        clean_text(F.col("nationality")).alias("nationality"),
    )


def _conform_drivers(df: DataFrame) -> DataFrame:
    return df.select(
        *_batch(df),
        F.col("driverId").alias("driver_id"),
        clean_text(F.col("driverRef")).alias("driver_ref"),
        F.col("number"),
        clean_text(F.col("code")).alias("code"),
        full_name(
            clean_text(F.col("name.forename")), clean_text(F.col("name.surname"))
        ).alias("name"),
        F.col("dob"),
        clean_text(F.col("nationality")).alias("nationality"),
    )


def _conform_results(df: DataFrame) -> DataFrame:
    return df.select(
        *_batch(df),
        F.col("resultId").alias("result_id"),
        F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"),
        F.col("constructorId").alias("constructor_id"),
        F.col("number"),
        F.col("grid"),
        F.col("position"),
        clean_text(F.col("positionText")).alias("position_text"),
        F.col("positionOrder").alias("position_order"),
        F.col("points"),
        F.col("laps"),
        clean_text(F.col("time")).alias("time"),
        F.col("milliseconds"),
        F.col("fastestLap").alias("fastest_lap"),
        F.col("rank"),
        clean_text(F.col("fastestLapTime")).alias("fastest_lap_time"),
        F.col("fastestLapSpeed").alias("fastest_lap_speed"),
    )


def _conform_pit_stops(df: DataFrame) -> DataFrame:
    return df.select(
        *_batch(df),
        F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"),
        F.col("stop"),
        F.col("lap"),
        clean_text(F.col("time")).alias("time"),
        clean_text(F.col("duration")).alias("duration"),
        F.col("milliseconds"),
    )


def _conform_lap_times(df: DataFrame) -> DataFrame:
    return df.select(
        *_batch(df),
        F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"),
        F.col("lap"),
        F.col("position"),
        clean_text(F.col("time")).alias("time"),
        F.col("milliseconds"),
    )


def _conform_qualifying(df: DataFrame) -> DataFrame:
    return df.select(
        *_batch(df),
        F.col("qualifyId").alias("qualify_id"),
        F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"),
        F.col("constructorId").alias("constructor_id"),
        F.col("number"),
        F.col("position"),
        clean_text(F.col("q1")).alias("q1"),
        clean_text(F.col("q2")).alias("q2"),
        clean_text(F.col("q3")).alias("q3"),
    )


CIRCUITS = Dataset(
    "circuits", "raw_circuits", "circuits.csv", "csv", schemas.CIRCUITS,
    _conform_circuits, "dimension", header=True,
)
RACES = Dataset(
    "races", "raw_races", "races.csv", "csv", schemas.RACES,
    _conform_races, "dimension", header=True,
)
CONSTRUCTORS = Dataset(
    "constructors", "raw_constructors", "constructors.json", "json", schemas.CONSTRUCTORS,
    _conform_constructors, "dimension",
)
DRIVERS = Dataset(
    "drivers", "raw_drivers", "drivers.json", "json", schemas.DRIVERS,
    _conform_drivers, "dimension",
)
# Results: one row per race and driver within a batch, the lowest resultId
# winning, then the lowest points (a missing value counts as highest), then the
# other columns, so that the choice never depends on chance.
RESULTS = Dataset(
    "results", "raw_results", "results.json", "json", schemas.RESULTS,
    _conform_results, "fact",
    merge_keys=("result_id", "race_id"),
    dedupe_keys=("raceId", "driverId"),
    dedupe_order=("resultId", "points", *(c for c in schemas.RESULTS.fieldNames()
                                          if c not in ("resultId", "raceId", "driverId", "points"))),
    dedupe_nulls=True,
    partition_by=RACE_BUCKET,
)
PIT_STOPS = Dataset(
    "pit_stops", "raw_pit_stops", "pit_stops.json", "json", schemas.PIT_STOPS,
    _conform_pit_stops, "fact", multiline=True,
    merge_keys=("race_id", "driver_id", "stop"),
    dedupe_keys=("raceId", "driverId", "stop"),
    dedupe_order=("milliseconds", "lap",
                  "duration", "time"),
    partition_by=RACE_BUCKET,
    range_key="raceId",
)
LAP_TIMES = Dataset(
    "lap_times", "raw_lap_times", "lap_times", "csv", schemas.LAP_TIMES,
    _conform_lap_times, "fact", header=False,
    merge_keys=("race_id", "driver_id", "lap"),
    dedupe_keys=("raceId", "driverId", "lap"),
    dedupe_order=("milliseconds", "position",
                  "time"),
    partition_by=RACE_BUCKET,
    range_key="raceId",
)
QUALIFYING = Dataset(
    "qualifying", "raw_qualifying", "qualifying", "json", schemas.QUALIFYING,
    _conform_qualifying, "fact", multiline=True,
    merge_keys=("qualify_id", "race_id"),
    dedupe_keys=("qualifyId", "raceId"),
    dedupe_order=("driverId", "position",
                  "q1", "q2",
                  "q3"),
    partition_by=RACE_BUCKET,
    range_key="raceId",
)

DIMENSIONS = (CIRCUITS, RACES, CONSTRUCTORS, DRIVERS)
FACTS = (RESULTS, PIT_STOPS, LAP_TIMES, QUALIFYING)
ALL = DIMENSIONS + FACTS
BY_NAME = {d.name: d for d in ALL}


PROCESSED_COLUMNS = {
    "circuits": ["circuit_id", "circuit_ref", "name", "location", "country", "latitude",
                 "longitude", "altitude"],
    "races": ["race_id", "race_year", "circuit_id", "round", "name", "race_timestamp"],
    "constructors": ["constructor_id", "constructor_ref", "name", "nationality"],
    "drivers": ["driver_id", "driver_ref", "number", "code", "name", "dob", "nationality"],
    "results": ["result_id", "race_id", "driver_id", "constructor_id", "number", "grid",
                "position", "position_text", "position_order", "points", "laps", "time",
                "milliseconds", "fastest_lap", "rank", "fastest_lap_time", "fastest_lap_speed"],
    "pit_stops": ["race_id", "driver_id", "stop", "lap", "time", "duration", "milliseconds"],
    "lap_times": ["race_id", "driver_id", "lap", "position", "time", "milliseconds"],
    "qualifying": ["qualify_id", "race_id", "driver_id", "constructor_id", "number", "position",
                   "q1", "q2", "q3"],
}


def processed_columns(ds: Dataset) -> list[str]:
    """Column order of a processed table, stamps last."""
    return PROCESSED_COLUMNS[ds.name] + list(STAMP_COLUMNS)
