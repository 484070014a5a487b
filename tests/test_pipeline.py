"""End-to-end checks on the small test tables: every job with a DuckDB
statement agrees with it, and the batch-by-batch loader leaves exactly the
tables the one-pass rebuild computes."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from compare import as_bag, diff, duckdb_rows
from gridlake.jobs import analysis, duckdb_sql, history, loads, races, reports, tables
from gridlake.jobs.common import loader, rebuild
from gridlake.plans.loads import PRESENTATION, PROCESSED
from gridlake.sources import datasets as dsets

JOBS = {
    "dominant_drivers_all_time": analysis.dominant_drivers_all_time,
    "dominant_teams_all_time": analysis.dominant_teams_all_time,
    "driver_dominance_rank": analysis.driver_dominance_rank,
    "top_driver_trend": analysis.top_driver_trend,
    "top_team_trend": analysis.top_team_trend,
    "driver_standings_full": analysis.driver_standings_full,
    "constructor_standings_full": analysis.constructor_standings_full,
    "driver_team_standings": analysis.driver_team_standings,
    "season_result_summary": analysis.season_result_summary,
    "driver_season_rank": analysis.driver_season_rank,
    "touched_seasons": analysis.touched_seasons,
    "calculated_race_results_full": analysis.calculated_race_results_full,
    "orphan_results": tables.orphan_results,
    "circuit_races_full": tables.circuit_races_full,
    "circuit_race_cross": tables.circuit_race_cross,
    "driver_age_rank_by_nationality": tables.driver_age_rank_by_nationality,
    "partition_counts": tables.results_partition_counts,
    "duplicate_keys": tables.duplicate_keys,
    "column_profile": tables.column_profile,
    "batch_counts": reports.batch_counts,
    "driver_wins": reports.driver_wins,
    "driver_standings": loads.driver_standings,
    "results_history": history.results_history,
    "results_change_history": history.results_change_history,
    "results_as_of_timestamp": history.results_as_of_timestamp,
    "adopt_results_history": history.adopt_results_history,
    "season_counts": reports.season_counts,
    "points_rollup": analysis.points_rollup,
    "champions_by_scoring": analysis.champions_by_scoring,
    "positions_lost_in_pits": races.positions_lost_in_pits,
    "malformed_rows": loads.malformed_rows,
    "circuits_with_races": tables.circuits_with_races,
}


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_duckdb(spark, small, name):
    df = JOBS[name](spark, small)
    got = [tuple(r) for r in df.collect()]
    cols, want = duckdb_rows(duckdb_sql.BY_JOB[name], small)
    assert df.columns == cols
    assert as_bag(got) == as_bag(want), diff(got, want)


AUDIT = {"ingestion_date", "created_date", "updated_date", "race_bucket"}


def test_batch_loader_equals_one_pass_rebuild(spark, small):
    ld = loader(spark, small)
    ld.load_all()
    rb = rebuild(spark, small)
    for (layer, name), expected in rb.tables().items():
        stored = ld.lake.table(layer, name)
        cols = [c for c in expected.columns if c not in AUDIT]
        got = [tuple(r) for r in stored.select(*cols).collect()]
        want = [tuple(r) for r in expected.select(*cols).collect()]
        assert as_bag(got) == as_bag(want), f"{layer}.{name}\n" + diff(got, want)


def test_rerunning_a_batch_changes_only_audit_columns(spark, small):
    ld = loader(spark, small)
    dates = ld.feed.batch_dates()
    for d in dates:
        ld.load_batch(d)
    before = {n: ld.lake.table(PROCESSED, n).drop("ingestion_date").collect() for n in ("results", "lap_times")}
    ld.load_batch(dates[-1])
    for n, rows in before.items():
        after = ld.lake.table(PROCESSED, n).drop("ingestion_date").collect()
        assert as_bag(after) == as_bag(rows), n
    assert ld.lake.table(PRESENTATION, "race_results").count() > 0


def test_batch_rewrites_only_touched_partitions(spark, small, monkeypatch):
    # Small buckets, so the tiny test tables span several partitions.
    monkeypatch.setattr(dsets, "RACE_BUCKET_WIDTH", 4)
    ld = loader(spark, small)
    dates = ld.feed.dataset_dates(dsets.RESULTS)
    ld.load_batch(dates[0])
    stored = [(PROCESSED, "results"), (PRESENTATION, "race_results"), (PRESENTATION, "calculated_race_results")]

    def stamps():
        out = {}
        for layer, table in stored:
            root = ld.lake.location(layer, table)
            for part in os.listdir(root):
                if os.path.isdir(os.path.join(root, part)):
                    out[table, part] = sorted(os.listdir(os.path.join(root, part)))
        return out

    first = stamps()
    batch = ld.prepared_batch(dsets.RESULTS, dates[1])
    touched = {f"race_bucket={r[0]}" for r in batch.select("race_bucket").distinct().collect()}
    ld.load_batch(dates[1])
    second = stamps()
    for _, table in stored:
        assert len([part for name, part in first if name == table]) > len(touched)
    for (table, part), files in first.items():
        if part not in touched:
            assert second[table, part] == files, (table, part)


def test_delete_drops_emptied_partitions(spark, small, monkeypatch):
    monkeypatch.setattr(dsets, "RACE_BUCKET_WIDTH", 4)
    df = tables.delete_low_finishes(spark, small, condition="race_id < 8")
    assert df.where(F.col("race_id") < 8).count() == 0
    files = df.inputFiles()
    table_root = os.path.dirname(os.path.dirname(files[0].replace("file:", "")))
    folders = set(os.listdir(table_root))
    assert "race_bucket=0" not in folders and "race_bucket=1" not in folders
    assert "race_bucket=2" in folders


def test_distinct_estimates_within_five_percent(spark, small):
    est = {r.race_year: r for r in analysis.approx_distinct_drivers_per_season(spark, small).collect()}
    rr = rebuild(spark, small).race_results()
    exact = rr.groupBy("race_year").agg(F.count_distinct("driver_id").alias("d"),
                                        F.count_distinct("team").alias("t")).collect()
    for r in exact:
        assert abs(est[r.race_year].distinct_drivers - r.d) <= 0.05 * r.d
        assert abs(est[r.race_year].estimated_teams - r.t) <= 0.05 * r.t


def test_lap_time_quantiles_are_lap_times_with_small_rank_error(spark, small):
    from bisect import bisect_left, bisect_right

    got = {r.race_id: r for r in tables.approx_lap_time_quantiles(spark, small).collect()}
    laps = rebuild(spark, small).processed("lap_times").where("milliseconds IS NOT NULL")
    per_race = {r.race_id: sorted(r.ms) for r in
                laps.groupBy("race_id").agg(F.collect_list("milliseconds").alias("ms")).collect()}
    assert set(got) == set(per_race)
    for race, values in per_race.items():
        n = len(values)
        row = got[race]
        assert row.lap_count == n
        tol = max(1, 0.01 * n)
        for q, v in ((0.5, row.median_ms), (0.9, row.p90_ms)):
            assert int(v) in values
            lo, hi = bisect_left(values, v), bisect_right(values, v)
            assert lo - tol <= q * n <= hi + tol
