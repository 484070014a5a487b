"""Column-level helpers.  All are built-in Spark expressions, so they stay inside
whole-stage code generation; none evaluates Python per row."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The feed writes missing values as this two-character marker.
NULL_MARKER = "\\N"

# Race date and start clock are read together with this pattern.
RACE_START_PATTERN = "yyyy-MM-dd HH:mm:ss"


def clean_text(c: Column, marker: str = NULL_MARKER) -> Column:
    """One string column with the null marker turned into NULL."""
    return F.nullif(c, F.lit(marker))


def combine_timestamp(date_col: Column, time_col: Column) -> Column:
    """Race start from a DATE and an ``HH:mm:ss`` clock text.

    NULL (never an error, also under ANSI mode) when either part is missing,
    the marker, or not a valid clock time.
    """
    text = F.concat(F.date_format(date_col, "yyyy-MM-dd"), F.lit(" "), time_col)
    return F.try_to_timestamp(text, F.lit(RACE_START_PATTERN))


def full_name(forename: Column, surname: Column) -> Column:
    """``forename surname`` exactly as delivered; NULL if either part is NULL."""
    return F.concat(forename, F.lit(" "), surname)


def position_points(position: Column, base: int = 11) -> Column:
    """Era-independent score of a finishing position: ``base - position``."""
    return (F.lit(base) - position).cast("int")


def ingestion_time(now: _dt.datetime | None = None) -> Column:
    """The load time: an injected instant, or the query's current timestamp."""
    if now is None:
        return F.current_timestamp()
    return F.lit(now).cast("timestamp")
