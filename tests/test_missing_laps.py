"""The watch on missing laps: restarts, corrections, and races that are forgotten."""

from __future__ import annotations

import json
import os
import tempfile

from compare import as_bag, diff, duckdb_rows
from gridlake.jobs import duckdb_sql
from gridlake.jobs.common import feed, open_lake
from gridlake.plans.loads import PRESENTATION
from gridlake.sources import datasets as dsets
from gridlake.streaming.missing_laps import TABLE, missing_laps_stream


def test_restarted_stream_settles_and_forgets_races(spark, data_root):
    small = os.path.join(data_root, "sf0.001")
    raw, lake, root = feed(spark, small), open_lake(spark), tempfile.mkdtemp(prefix="gridlake-landing-")
    dates = raw.batch_dates([dsets.RESULTS, dsets.LAP_TIMES])

    def run(until):
        for ds in (dsets.RESULTS, dsets.LAP_TIMES):
            for d in raw.dataset_dates(ds):
                if d <= until and not os.path.exists(f"{root}/{ds.name}/{d}"):
                    raw.read_batch(ds, d).coalesce(1).write.parquet(f"{root}/{ds.name}/{d}")
        missing_laps_stream(spark, f"{root}/results/*", f"{root}/lap_times/*", raw.read_all(dsets.RACES), lake, f"{root}/checkpoint")

    for until in (dates[0], dates[4], dates[-1], dates[-1]):
        run(until)
    stored = lake.table(PRESENTATION, TABLE)
    got = [tuple(r) for r in stored.drop("settled").collect()]
    want = duckdb_rows(duckdb_sql.MISSING_LAPS, small)[1]
    assert as_bag(got) == as_bag(want), diff(got, want)
    settled = {r.due_date for r in stored.where("settled").collect()}
    assert dates[0] in settled and dates[-1] not in settled
    # What is left in the state are races of the last weeks, and repeats of settled ones.
    state = spark.read.format("statestore").load(f"{root}/checkpoint")
    assert state.count() < stored.select("race_id").distinct().count()
    followed = [json.loads(r.value.groupState.seen if "groupState" in r.value else r.value[0]) for r in state.collect()]
    races = {race for expected, _ in followed for race, *_ in expected}
    assert races and len(races) < stored.select("race_id").distinct().count()
    # A driver's laps that came together take one entry.
    assert all(len(came) <= 2 * len(expected) for expected, came in followed)
