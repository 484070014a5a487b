"""Declared schemas of the eight raw racing feeds.

Each feed is read under its declared schema, never inferred: the types are
stable across deliveries and the reader skips a pass over the data.  Ids are
64-bit.  The schemas describe one delivered file; ``file_date`` (the batch) is
not part of the file and is added from the delivery folder or carried by a
raw table.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

BATCH_COLUMN = "file_date"


def _struct(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


CIRCUITS = _struct(
    ("circuitId", LongType()),
    ("circuitRef", StringType()),
    ("name", StringType()),
    ("location", StringType()),
    ("country", StringType()),
    ("lat", DoubleType()),
    ("lng", DoubleType()),
    ("alt", IntegerType()),
    ("url", StringType()),
)

RACES = _struct(
    ("raceId", LongType()),
    ("year", IntegerType()),
    ("round", IntegerType()),
    ("circuitId", LongType()),
    ("name", StringType()),
    ("date", DateType()),
    ("time", StringType()),
    ("url", StringType()),
)

CONSTRUCTORS = _struct(
    ("constructorId", LongType()),
    ("constructorRef", StringType()),
    ("name", StringType()),
    ("nationality", StringType()),
    ("url", StringType()),
)
# The same schema as a DDL string, the other spelling the readers accept.
CONSTRUCTORS_DDL = (
    "constructorId BIGINT, constructorRef STRING, name STRING, "
    "nationality STRING, url STRING"
)

DRIVER_NAME = _struct(("forename", StringType()), ("surname", StringType()))

DRIVERS = _struct(
    ("driverId", LongType()),
    ("driverRef", StringType()),
    ("number", IntegerType()),
    ("code", StringType()),
    ("name", DRIVER_NAME),
    ("dob", DateType()),
    ("nationality", StringType()),
    ("url", StringType()),
)

RESULTS = _struct(
    ("resultId", LongType()),
    ("raceId", LongType()),
    ("driverId", LongType()),
    ("constructorId", LongType()),
    ("number", IntegerType()),
    ("grid", IntegerType()),
    ("position", IntegerType()),
    ("positionText", StringType()),
    ("positionOrder", IntegerType()),
    ("points", FloatType()),
    ("laps", IntegerType()),
    ("time", StringType()),
    ("milliseconds", IntegerType()),
    ("fastestLap", IntegerType()),
    ("rank", IntegerType()),
    ("fastestLapTime", StringType()),
    ("fastestLapSpeed", FloatType()),
    ("statusId", StringType()),
)

PIT_STOPS = _struct(
    ("raceId", LongType()),
    ("driverId", LongType()),
    ("stop", IntegerType()),
    ("lap", IntegerType()),
    ("time", StringType()),
    ("duration", StringType()),
    ("milliseconds", IntegerType()),
)

LAP_TIMES = _struct(
    ("raceId", LongType()),
    ("driverId", LongType()),
    ("lap", IntegerType()),
    ("position", IntegerType()),
    ("time", StringType()),
    ("milliseconds", IntegerType()),
)

QUALIFYING = _struct(
    ("qualifyId", LongType()),
    ("raceId", LongType()),
    ("driverId", LongType()),
    ("constructorId", LongType()),
    ("number", IntegerType()),
    ("position", IntegerType()),
    ("q1", StringType()),
    ("q2", StringType()),
    ("q3", StringType()),
)


def with_batch(schema: StructType) -> StructType:
    """The feed schema plus the ``file_date`` batch column, as raw tables hold it."""
    return StructType(list(schema.fields) + [StructField(BATCH_COLUMN, StringType(), True)])
