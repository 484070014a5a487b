"""What lap times tell of a race: places lost in the pits, and phases of even pace."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# What one more phase must save in squared distance from the phases' mean pace.
PHASE_COST = 0.002
# Laps of races that are cut into phases together, which bounds a task's memory.
CUT_TOGETHER = 100_000


def positions_lost_in_pits(raw_stops: DataFrame, raw_laps: DataFrame) -> DataFrame:
    """Positions that each pit stop cost, and the gap to the car ahead on rejoining.

    A driver crosses the line when the sum of their lap times so far has passed.
    The car ahead is found without pairing stops with crossings: both go into one
    sequence by time, in which every row carries the last crossing before it, and
    the last one by another driver than that.
    """
    driver, lap = ["raceId", "driverId"], ["raceId", "driverId", "lap"]
    whole = " AND ".join(f"{c} IS NOT NULL" for c in ("driverId", "lap", "milliseconds"))
    best = F.max(F.struct("file_date", -F.col("milliseconds").cast("long"), -F.col("lap")))
    stops = raw_stops.where(whole).where("stop IS NOT NULL").groupBy(*driver, "stop").agg(best.alias("row")).select(
        *driver, (-F.col("row.col3")).alias("lap"), (-F.col("row.col2")).alias("ms")).groupBy(*lap).agg(F.sum("ms").alias("stop_ms"))
    # Only races with stops; all their drivers count for the positions.  Their ids are little beside the laps.
    laps = raw_laps.where(whole).where("lap >= 1").join(F.broadcast(raw_stops.select("raceId").distinct()), "raceId", "left_semi").select(
        *lap, F.struct("file_date", (-F.col("milliseconds").cast("long")).alias("minus_ms")).alias("timed"), F.lit(None).cast("long").alias("stop_ms"))
    # All further steps need a race's rows together, so laps and stops are shuffled once, by race.
    field = laps.unionByName(stops, allowMissingColumns=True).repartition("raceId").groupBy(*lap).agg(
        F.max("timed").alias("timed"), F.max("stop_ms").alias("stop_ms")).where("timed IS NOT NULL")
    so_far = Window.partitionBy(*driver).orderBy("lap")
    field = field.select(*lap, "stop_ms", F.sum(-F.col("timed.minus_ms")).over(so_far).alias("crossed"),
                         F.row_number().over(so_far).alias("laps")).where(F.col("laps") == F.col("lap")).drop("laps")
    left = F.col("crossed") + F.coalesce("stop_ms", F.lit(0))
    field = field.withColumn("left", left)
    same_lap = Window.partitionBy("raceId", "lap")
    placed = field.withColumns({"before": F.rank().over(same_lap.orderBy("crossed")).cast("long"),
                                "after": F.rank().over(same_lap.orderBy("left")).cast("long")})

    # Every crossing is a row of the sequence, and every stop one more at the time it ends.
    at = placed.select("*", F.explode(F.when(F.col("stop_ms").isNull(), F.array(F.lit(0))).otherwise(F.array(F.lit(0), F.lit(1)))).alias("ends"))
    at = at.withColumn("moment", F.when(F.col("ends") == 0, F.col("crossed")).otherwise(F.col("left")))
    order = Window.partitionBy("raceId").orderBy("moment", "ends", "driverId", "lap")
    until = order.rowsBetween(Window.unboundedPreceding, 0)
    crossing = F.when(F.col("ends") == 0, F.struct("moment", "driverId"))
    at = at.withColumn("earlier", F.last(crossing, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1)))
    # Where the driver changes from one crossing to the next, the earlier one is the last by somebody else.
    other = F.when((F.col("ends") == 0) & (F.col("earlier.driverId") != F.col("driverId")), F.col("earlier.moment"))
    at = at.withColumns({"last": F.last(crossing, ignorenulls=True).over(until), "other": F.last(other, ignorenulls=True).over(until)})
    ahead = F.when(F.col("last.driverId") != F.col("driverId"), F.col("last.moment")).otherwise(F.col("other"))
    return at.where("ends = 1").select(
        F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "lap", "stop_ms",
        F.col("before").alias("position_before"), F.col("after").alias("position_after"),
        (F.col("after") - F.col("before")).alias("positions_lost"), (F.col("moment") - ahead).alias("gap_ahead_ms"))


def even_runs_of_each(levels: np.ndarray, cost: float = PHASE_COST) -> list[list[tuple[int, int]]]:
    """Cut each row, a series, into runs (first, last) so that the squared distances
    from each run's mean, plus ``cost`` for each run, add up to the least."""
    count, n = levels.shape
    shifted = levels - levels.mean(axis=1, keepdims=True)
    sums, squares = (np.pad(x.cumsum(axis=1), ((0, 0), (1, 0))) for x in (shifted, shifted**2))
    least, begins = np.zeros((count, n + 1)), np.zeros((count, n + 1), int)
    for end in range(1, n + 1):
        spread = squares[:, [end]] - squares[:, :end] - (sums[:, [end]] - sums[:, :end]) ** 2 / np.arange(end, 0, -1)
        total = least[:, :end] + spread + cost
        begins[:, end], least[:, end] = total.argmin(axis=1), total.min(axis=1)
    found = []
    for begin in begins.tolist():
        runs, end = [], n
        while end:
            runs.append((begin[end], end - 1))
            end = begin[end]
        found.append(runs[::-1])
    return found


def even_runs(levels: np.ndarray, cost: float = PHASE_COST) -> list[tuple[int, int]]:
    """The runs of a single series."""
    return even_runs_of_each(levels[np.newaxis], cost)[0]


def _phases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Phases of races, one in each row with its laps in order.  Races of equal length are cut together."""
    for races in batches:
        ends = races["laps"].offsets.to_numpy()
        lap, level = (races["laps"].values.field(k).to_numpy() for k in ("lap", "level"))
        lengths, rows = np.diff(ends), {k: [] for k in ("race", "first_lap", "last_lap", "pace_ratio")}
        for n in np.unique(lengths):
            same = np.flatnonzero(lengths == n)
            for some in np.array_split(same, len(same) * n // CUT_TOGETHER + 1):
                at = ends[some][:, np.newaxis] + np.arange(n)
                laps, levels = lap[at], level[at] / np.median(level[at], axis=1, keepdims=True)
                for k, runs in enumerate(even_runs_of_each(levels)):
                    for a, b in runs:
                        rows["race"].append(some[k])
                        rows["first_lap"].append(laps[k, a])
                        rows["last_lap"].append(laps[k, b])
                        rows["pace_ratio"].append(levels[k, a:b + 1].mean())
        race = pa.array(rows.pop("race"), pa.int64())
        yield pa.RecordBatch.from_pydict({"source": races["source"].take(race), "race_id": races["race_id"].take(race),
                                          "first_lap": pa.array(rows["first_lap"], pa.int32()), "last_lap": pa.array(rows["last_lap"], pa.int32()),
                                          "pace_ratio": pa.array(rows["pace_ratio"], pa.float64())})


def slow_phases(laps: DataFrame) -> DataFrame:
    """Phases of even pace of every race, by ``source`` of the lap times.

    A lap's pace is the median of its drivers' times, as a ratio to the race's
    median lap.  Spark reduces all drivers' laps to one row per race and lap; only
    those, as many as a race has laps, meet to be cut into phases.
    """
    key = ["source", "race_id", "driver_id", "lap"]
    whole = " AND ".join(f"{c} IS NOT NULL" for c in (*key[1:], "milliseconds"))
    # All further steps need a race's laps together, so they are shuffled once.
    once = laps.where(whole).repartition("source", "race_id").groupBy(*key).agg(F.min("milliseconds").alias("ms"))
    levels = once.groupBy("source", "race_id", "lap").agg(F.median("ms").alias("level"))
    races = levels.groupBy("source", "race_id").agg(F.sort_array(F.collect_list(F.struct("lap", "level"))).alias("laps"))
    return races.mapInArrow(_phases, "source string, race_id long, first_lap int, last_lap int, pace_ratio double")
