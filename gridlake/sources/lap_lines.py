"""Lap times delivered as lines of text, told apart into sound and malformed ones.

A line holds ``raceId,driverId,lap,position,time,milliseconds``.  A field is text
without comma or double quote, or text in a pair of double quotes.  An empty
field and the null marker mean NULL.  Spark's own readers would turn a bad
number into NULL without a word; here the line keeps its text and gets a reason.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridlake.functions.columns import clean_text

LINE_FIELDS = {"race_id": "bigint", "driver_id": "bigint", "lap": "int", "position": "int", "time": "string", "milliseconds": "int"}
# One field and the comma before it.
_FIELD = r',(?:"([^"]*)"|([^,"]*))'


def parse_lap_lines(lines: DataFrame, text_col: str = "text") -> DataFrame:
    """All columns of ``lines``, the typed fields of each sound line, and ``reason``.

    ``reason`` is NULL for a sound line, else the first that applies: ``quotes``
    (not a sequence of fields), ``fields`` (not six of them), ``number`` (a field
    other than ``time`` is no whole number of its type).
    """
    text = F.concat(F.lit(","), F.coalesce(F.col(text_col), F.lit("")))  # every field then begins with a comma
    fields = F.transform(F.regexp_extract_all(text, F.lit(_FIELD), F.lit(0)), lambda f: F.regexp_replace(f, '^,"?|"$', ""))
    values = [F.nullif(clean_text(F.get("__fields", F.lit(k))), F.lit("")) for k in range(len(LINE_FIELDS))]

    def typed(value: Column, kind: str) -> Column:
        return value if kind == "string" else F.when(value.rlike(r"^[+-]?[0-9]+\z"), value.try_cast(kind))

    bad_number = reduce(Column.__or__, [v.isNotNull() & typed(v, kind).isNull() for v, kind in zip(values, LINE_FIELDS.values())])
    reason = (F.when(F.regexp_replace(text, _FIELD, "") != "", "quotes")
              .when(F.size("__fields") != len(LINE_FIELDS), "fields").when(bad_number, "number"))
    return lines.withColumn("__fields", fields).withColumns(
        {name: typed(v, kind) for v, (name, kind) in zip(values, LINE_FIELDS.items())} | {"reason": reason}).drop("__fields")
