"""Which laps came on time, late or never, watched while results and lap times land.

A race is due with its first results.  Laps that come within the week after are
late; then the race is settled, and its state goes.  Until then its counts are
published as they stand.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from gridlake.plans.loads import PRESENTATION
from gridlake.session import written_once
from gridlake.sinks.lakehouse import Lakehouse
from gridlake.sources.datasets import LAP_TIMES, RACE_BUCKET, RESULTS, Dataset, race_bucket
from gridlake.sources.schemas import BATCH_COLUMN
from gridlake.streaming.loads import landing_stream

FIRST_SEASON_WITH_LAPS = 1996
DAYS_TO_COME = 7
MS_A_DAY = 86_400_000
# Races in one group of the state: handling them one by one takes longer than counting their laps.
FOLLOWED_TOGETHER = 64
# What the state knows: a race's day and the laps that it expects of each driver, and the laps that came.
EXPECTED = ["race_id", "day", "driver_id", "laps"]
RUNS = ["race_id", "driver_id", "first", "last", "day"]
TABLE = "missing_laps"
COUNTS = ("race_id long, driver_id long, due_date string, expected_laps int, on_time_laps int, late_laps int, missing_laps int, "
          "settled boolean")


def _in_runs(came: pd.DataFrame) -> pd.DataFrame:
    """The first arrivals of laps, as runs of a driver's laps that came on the same day."""
    came = came.groupby(["race_id", "driver_id", "laps"], as_index=False)["day"].min()
    begins = np.ones(len(came), bool)
    begins[1:] = (np.diff(came.to_numpy(), axis=0) != (0, 0, 1, 0)).any(axis=1)
    ends = np.append(begins[1:], True)[:len(came)]
    return came[begins].rename(columns={"laps": "first"}).assign(last=came["laps"][ends].to_numpy())[RUNS]


def _lap_by_lap(runs: pd.DataFrame) -> pd.DataFrame:
    laps = runs.loc[runs.index.repeat(runs["last"] - runs["first"] + 1)]
    return laps.assign(laps=laps["first"] + laps.groupby(level=0).cumcount())[["race_id", "driver_id", "laps", "day"]]


def _counts(expected: pd.DataFrame, came: pd.DataFrame, settled: pd.Series) -> pd.DataFrame:
    key = ["race_id", "driver_id"]
    found = expected[expected["laps"] > 0].assign(settled=settled).merge(came.rename(columns={"day": "came"}), "left", key)
    laps = (found[["last", "laps"]].min(axis=1, skipna=False) - found["first"].clip(lower=1) + 1).clip(lower=0).fillna(0).astype("int64")
    late = found["came"] > found["day"]
    found = found.assign(on_time_laps=laps.where(~late, 0), late_laps=laps.where(late & (found["came"] <= found["day"] + DAYS_TO_COME), 0))
    counts = found.groupby([*key, "day", "laps", "settled"], as_index=False)[["on_time_laps", "late_laps"]].sum()
    return counts.assign(due_date=counts["day"].to_numpy().astype("datetime64[D]").astype(str), expected_laps=counts["laps"],
                         missing_laps=counts["laps"] - counts["on_time_laps"] - counts["late_laps"])[[c.split()[0] for c in COUNTS.split(", ")]]


def follow_races(_key: tuple, arrivals: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Take in what has arrived of some races, and give the counts of those that changed or are over.

    Of a lap, the first arrival counts.  Laps of a race without results so far
    are kept until those come.  A driver's laps mostly come together, so the state
    holds runs of them: some hundred bytes for each race.
    """
    stored = json.loads(state.get[0]) if state.exists else ([], [])
    expected, came = (pd.DataFrame(np.array(rows, "int64").reshape(-1, len(names)), columns=names) for rows, names in zip(stored, (EXPECTED, RUNS)))
    changed: Sequence[int] = []
    if not state.hasTimedOut:
        rows = pd.concat(arrivals, ignore_index=True)
        changed = rows["race_id"].unique()
        expected = pd.concat([expected, rows.loc[rows["is_result"] == 1, EXPECTED]], ignore_index=True)
        expected = expected[expected["day"] == expected.groupby("race_id")["day"].transform("min")]
        expected = expected.groupby(EXPECTED[:-1], as_index=False)["laps"].max()
        came = _in_runs(pd.concat([_lap_by_lap(came), rows.loc[rows["is_result"] == 0, ["race_id", "driver_id", "laps", "day"]]], ignore_index=True))
    ends = (expected["day"] + DAYS_TO_COME) * MS_A_DAY
    over = ends < state.getCurrentWatermarkMs()
    told = over | expected["race_id"].isin(changed)
    yield _counts(expected[told], came, over)
    came = came[~came["race_id"].isin(expected["race_id"][over])]
    if over.all() and came.empty:
        state.remove()
        return
    state.update((json.dumps([expected[~over].to_numpy().tolist(), came.to_numpy().tolist()]),))
    if not over.all():
        state.setTimeoutTimestamp(max(int(ends[~over].min()), state.getCurrentWatermarkMs() + 1))


def missing_laps_stream(spark: SparkSession, results: str, laps: str, races: DataFrame, lake: Lakehouse, checkpoint: str,
                        files_per_trigger: int | None = None) -> None:
    """Keep the table ``missing_laps`` until no landed file is left; run again for later arrivals.

    ``races`` is the raw calendar.  A stream that was stopped goes on where it
    was.  Results that are corrected after their race was settled change nothing.
    """
    covered = written_once(
        races.groupBy("raceId").agg(F.min("year").alias("first")).where(F.col("first") >= FIRST_SEASON_WITH_LAPS).select("raceId"), "races")

    def arrivals(folder: str, ds: Dataset, number: str) -> DataFrame:
        # One id for each race is little beside its laps, which then needn't be shuffled for the join.
        rows = landing_stream(spark, folder, ds, files_per_trigger).join(F.broadcast(covered), "raceId")
        if ds is LAP_TIMES:
            rows = rows.where("driverId IS NOT NULL AND lap IS NOT NULL")
        # A result without a driver or laps expects none, but tells when the race is due.
        expects = F.when(F.col("driverId").isNotNull(), F.col(number))
        return rows.select(F.col("raceId").alias("race_id"), *[F.coalesce(c, F.lit(0)).cast("long").alias(name) for c, name in (
            (F.col("driverId"), "driver_id"), (expects, "laps"), (F.unix_date(F.to_date(BATCH_COLUMN)), "day"),
            (F.lit(int(ds is RESULTS)), "is_result"))], F.to_timestamp(BATCH_COLUMN).alias("at")).withWatermark("at", "1 day")

    together = F.floor(F.col("race_id") / FOLLOWED_TOGETHER)
    counts = arrivals(results, RESULTS, "laps").union(arrivals(laps, LAP_TIMES, "lap")).withColumn("races", together).groupBy(
        "races").applyInPandasWithState(follow_races, COUNTS, "seen string", "update", GroupStateTimeout.EventTimeTimeout)

    def publish(micro: DataFrame, _batch_id: int) -> None:
        if lake.exists(PRESENTATION, TABLE):
            # A correction begins a forgotten race anew, with a later due date.
            known = lake.table(PRESENTATION, TABLE).groupBy("race_id").agg(F.min("due_date").alias("first_due"))
            micro = micro.join(known, "race_id", "left").where("first_due IS NULL OR first_due >= due_date").drop("first_due")
        lake.upsert(PRESENTATION, TABLE, micro.withColumn(RACE_BUCKET, race_bucket(F.col("race_id"))), ["race_id", "driver_id"], RACE_BUCKET)

    query = (counts.writeStream.outputMode("update").foreachBatch(publish)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
