"""Column helpers on small hand-built rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from gridlake.functions import columns as C


def test_concat_is_null_when_a_part_is_null(spark):
    df = spark.createDataFrame([("Ann", "Able"), ("Bo", None)], "f string, s string")
    got = [r[0] for r in df.select(C.full_name(F.col("f"), F.col("s"))).collect()]
    assert got == ["Ann Able", None]


def test_position_points(spark):
    df = spark.createDataFrame([(1,), (10,), (None,)], "position int")
    assert [r[0] for r in df.select(C.position_points(F.col("position"))).collect()] == [10, 1, None]
