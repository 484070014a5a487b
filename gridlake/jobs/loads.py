"""Whole-lakehouse loads: one batch, all batches, a full rebuild, and a
resumable backfill over a list of dates."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StringType, StructField, StructType

from gridlake.jobs.common import feed, loader, open_lake, rebuild
from gridlake.plans import marts
from gridlake.plans.ingest import DEFAULT_SOURCE, conform
from gridlake.plans.late import LateBatchLoader
from gridlake.plans.loads import MART_TABLES, PRESENTATION, PROCESSED, BatchLoader
from gridlake.session import at_once, written_once
from gridlake.sinks.lakehouse import Lakehouse
from gridlake.sources import datasets as dsets
from gridlake.sources.datasets import RACE_BUCKET
from gridlake.sources.lap_lines import LINE_FIELDS, parse_lap_lines
from gridlake.sources.readers import scan_format
from gridlake.sources.schemas import BATCH_COLUMN

# Table names as reported by load checks, in load order.
LOAD_ORDER = [(PROCESSED, ds.name) for ds in dsets.ALL] + [(PRESENTATION, t) for t in MART_TABLES]

PARTITIONING = {
    **{ds.name: ds.partition_by for ds in dsets.ALL},
    "race_results": RACE_BUCKET,
    "calculated_race_results": RACE_BUCKET,
    "driver_standings": "race_year",
    "constructor_standings": "race_year",
}


def table_counts(lake: Lakehouse, last_date: str | None) -> DataFrame:
    """One row per table: its row count and the rows of the last batch.

    A single aggregate per table; the rows are unioned so the report is one
    DataFrame computed on the cluster.
    """
    parts = []
    for layer, name in LOAD_ORDER:
        if not lake.exists(layer, name):
            continue
        df = lake.table(layer, name)
        batch = (F.count_if(F.col("file_date") == F.lit(last_date)) if "file_date" in df.columns
                 else F.lit(None).cast("long"))
        parts.append(df.agg(F.count(F.lit(1)).alias("total_rows"), batch.alias("batch_rows"))
                     .select(F.lit(name).alias("table_name"), "total_rows", "batch_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_rebuild(lake: Lakehouse, tables: dict[tuple[str, str], DataFrame]) -> None:
    """Overwrite each table with its rebuilt rows, in load order."""
    for layer, name in LOAD_ORDER:
        if (layer, name) in tables:
            clustered = layer == PROCESSED and dsets.BY_NAME[name].range_key is not None
            lake.replace(layer, name, tables[(layer, name)], PARTITIONING.get(name), clustered)


def full_load(spark: SparkSession, raw_root: str, data_source: str = DEFAULT_SOURCE,
              lake: Lakehouse | None = None, through: str | None = None) -> DataFrame:
    """Rebuild every processed and presentation table from all delivered
    data in one pass, overwriting what exists; returns per-table counts."""
    lake = open_lake(spark, lake)
    rb = rebuild(spark, raw_root, data_source, through=through, keep=True)
    try:
        write_rebuild(lake, rb.tables())
    finally:
        rb.release()
    dates = [d for d in rb.feed.batch_dates() if through is None or d <= through]
    return table_counts(lake, dates[-1] if dates else None)


def load_batch(spark: SparkSession, raw_root: str, data_source: str = DEFAULT_SOURCE,
               lake: Lakehouse | None = None) -> DataFrame:
    """Apply every present batch in date order with the incremental loader
    (eight ingests, then the marts, per batch); returns per-table counts."""
    ld = loader(spark, raw_root, lake, data_source)
    dates = ld.load_all()
    return table_counts(ld.lake, dates[-1] if dates else None)


def load_dated_batch(spark: SparkSession, raw_root: str, dates: Sequence[str] | None = None,
                     strategies: Sequence[str] = ("merge", "overwrite"),
                     data_source: str = DEFAULT_SOURCE) -> DataFrame:
    """Load the given dates (by default every one delivered) one by one, with
    each write strategy into a lakehouse of its own.

    Returns the row counts of the processed tables, so that the strategies
    can be compared: they differ only in facts that a later batch left out.
    """
    loaders = {strategy: loader(spark, raw_root, None, data_source, strategy) for strategy in strategies}
    loaded = sorted(feed(spark, raw_root).batch_dates() if dates is None else dates)

    def load(ld: BatchLoader) -> None:
        for d in loaded:
            ld.load_batch(d)

    at_once(spark, [partial(load, ld) for ld in loaders.values()])
    reports = []
    for strategy, ld in loaders.items():
        counts = table_counts(ld.lake, loaded[-1] if loaded else None)
        reports.append(counts.where(F.col("table_name").isin([ds.name for ds in dsets.ALL])).select(
            F.lit(strategy).alias("strategy"), "table_name", "total_rows", F.coalesce("batch_rows", F.lit(0)).alias("batch_rows")))
    return reduce(DataFrame.unionByName, reports)


def full_load_undated(spark: SparkSession, delivery: str, data_source: str = DEFAULT_SOURCE,
                      lake: Lakehouse | None = None) -> DataFrame:
    """Rebuild every table from one delivery folder without a date.

    This is the first load, before dated batches exist: every delivered row is
    kept, no table has a ``file_date``, and driver standings are kept by team.
    Returns each table's row count.
    """
    lake = open_lake(spark, lake)
    undated = F.lit(None).cast("string")
    for ds in dsets.ALL:
        raw = scan_format(spark, f"{delivery}/{ds.feed_path}", ds.fmt, ds.schema, ds.reader_options())
        rows = conform(raw.withColumn(BATCH_COLUMN, undated), ds, data_source).drop(BATCH_COLUMN)
        lake.replace(PROCESSED, ds.name, rows, ds.partition_by)
    races, circuits, drivers, teams = (lake.table(PROCESSED, n) for n in ("races", "circuits", "drivers", "constructors"))
    results = lake.table(PROCESSED, "results").withColumn(BATCH_COLUMN, undated)
    lake.replace(PRESENTATION, "race_results",
                 marts.race_results(results, races, circuits, drivers, teams).drop(BATCH_COLUMN), "race_year")
    lake.replace(PRESENTATION, "calculated_race_results",
                 marts.calculated_race_results_full(results, races, drivers, teams), "race_year")
    wide = lake.table(PRESENTATION, "race_results")
    lake.replace(PRESENTATION, "driver_standings", marts.driver_team_standings(wide), "race_year")
    lake.replace(PRESENTATION, "constructor_standings", marts.constructor_standings(wide), "race_year")
    return table_counts(lake, None).select("table_name", F.col("total_rows").alias("row_count"))


def weekly_dates(first: str = "2021-03-21", last: str = "2021-06-27") -> list[str]:
    """The weekly delivery schedule between two dates, inclusive."""
    d = _dt.date.fromisoformat(first)
    end = _dt.date.fromisoformat(last)
    out = []
    while d <= end:
        out.append(d.isoformat())
        d += _dt.timedelta(days=7)
    return out


def load_if_present_one(ld: BatchLoader, file_date: str) -> bool:
    """Load one batch when any dataset delivered it; a missing batch is no
    error and writes nothing."""
    if not ld.feed.has_batch(file_date):
        return False
    ld.load_batch(file_date)
    return True


def load_if_present(spark: SparkSession, raw_root: str, dates: Sequence[str] | None = None,
                    data_source: str = DEFAULT_SOURCE) -> DataFrame:
    """Run the scheduled dates in order, loading the batches that exist."""
    ld = loader(spark, raw_root, None, data_source)
    dates = sorted(weekly_dates() if dates is None else dates)
    flags = [(d, load_if_present_one(ld, d)) for d in dates]
    schema = StructType([StructField("file_date", StringType()), StructField("loaded", BooleanType())])
    return spark.createDataFrame(flags, schema)


BACKFILL_LOG = "backfill_log"


def backfill(spark: SparkSession, raw_root: str, dates: Iterable[str] | None = None,
             data_source: str = DEFAULT_SOURCE, lake: Lakehouse | None = None,
             stop_after: int | None = None) -> DataFrame:
    """Apply a list of batch dates in ascending order, skipping missing ones.

    Each completed batch is recorded in a log table before the next starts;
    a restarted backfill skips loaded dates and looks again for missing ones
    that are newer than the last applied batch.  A date older than one already
    applied is never loaded, so an old batch cannot overwrite newer data.
    ``stop_after`` ends the run after that many loaded batches (a planned
    stop); running again with the same list resumes.
    """
    ld = loader(spark, raw_root, lake, data_source)
    lake = ld.lake
    wanted = sorted(set(weekly_dates() if dates is None else dates))
    log_name = lake.name(PROCESSED, BACKFILL_LOG)
    latest = F.max_by(F.struct("status", "applied_order"), F.struct(F.col("status") == "loaded", "applied_order"))
    spark.sql(f"CREATE TABLE IF NOT EXISTS {log_name} (file_date string, status string, "
              "applied_order int) USING parquet")
    entries = spark.table(log_name).groupBy("file_date").agg(latest.alias("entry")).select("file_date", "entry.*")
    done = {r["file_date"]: (r["status"], r["applied_order"]) for r in entries.collect()}
    applied = [d for d, (s, _) in done.items() if s == "loaded"]
    newest = max(applied) if applied else None
    order = max([o for _, o in done.values() if o is not None], default=0)
    loaded_now = 0
    for d in wanted:
        if d in done and (done[d][0] == "loaded" or newest is not None and d < newest):
            continue
        if newest is not None and d < newest:
            raise RuntimeError(f"batch {d} is older than the applied batch {newest}")
        if stop_after is not None and loaded_now >= stop_after:
            break
        if load_if_present_one(ld, d):
            order += 1
            loaded_now += 1
            newest = d
            entry = (d, "loaded", order)
        else:
            entry = (d, "missing", None)
        spark.createDataFrame([entry], "file_date string, status string, applied_order int") \
            .write.insertInto(log_name)
    entries = spark.table(log_name).groupBy("file_date").agg(latest.alias("entry")).select("file_date", "entry.*")
    return entries.where(F.col("file_date").isin(wanted)).select(
        "file_date", "status", F.col("applied_order").cast(IntegerType()))


def late_batch_merge(spark: SparkSession, raw_root: str, order: Sequence[str] | None = None,
                     data_source: str = DEFAULT_SOURCE, lake: Lakehouse | None = None) -> DataFrame:
    """Load the batches in the order of their arrival, by default the newest first.

    After each arrival every table is as if the batches so far had come in date
    order.  Returns the calculated results without their audit dates.
    """
    ld = LateBatchLoader(open_lake(spark, lake), feed(spark, raw_root), data_source)
    for d in ld.feed.batch_dates()[::-1] if order is None else order:
        ld.arrive(d)
    return ld.lake.table(PRESENTATION, "calculated_race_results", marts.CALCULATED_COLUMNS[:-2])


QUARANTINE = "quarantine"


def malformed_rows(spark: SparkSession, raw_root: str, lake: Lakehouse | None = None) -> DataFrame:
    """Load a provider's lap-time lines, and list those that don't fit with the reason.

    Sound lines go to the typed table ``provider_lap_times``, all others with
    their text to a quarantine table.  Both are counted as stored: a line that is
    in neither or in both is an error.
    """
    lake = open_lake(spark, lake)
    lake.reset_layer(QUARANTINE, drop=False)
    delivered = spark.read.parquet(f"{raw_root}/raw_lap_lines.parquet")
    # Written before both tables read it: else each would take every line apart, once to choose and once to store.
    lines = written_once(parse_lap_lines(delivered), "lap-lines")
    lake.replace(PROCESSED, "provider_lap_times", lines.where("reason IS NULL").select(*LINE_FIELDS, "file", "line", "file_date"))
    lake.replace(QUARANTINE, "lap_lines", lines.where("reason IS NOT NULL").select(
        F.col("lineId").alias("line_id"), "file", "line", "text", "file_date", "reason"))
    stored = [lake.count(PROCESSED, "provider_lap_times"), lake.count(QUARANTINE, "lap_lines")]
    if sum(stored) != delivered.count():
        raise RuntimeError(f"{delivered.count()} lines were delivered, but {stored[0]} loaded and {stored[1]} set aside")
    return lake.table(QUARANTINE, "lap_lines")


def bootstrap_then_last_batch(spark: SparkSession, raw_root: str, tables: Sequence[str],
                              data_source: str = DEFAULT_SOURCE) -> Lakehouse:
    """Rebuild the lakehouse through the second-to-last batch in one pass,
    then apply the last batch with the incremental loader.  The mart jobs
    run this way: bootstrap once, increment after."""
    ld = loader(spark, raw_root, None, data_source)
    dates = ld.feed.batch_dates()
    if len(dates) > 1:
        rb = rebuild(spark, raw_root, data_source, through=dates[-2], keep=True)
        needed_tables = {(PROCESSED, n) for n in ("circuits", "races", "constructors", "drivers",
                                                  "results")}
        needed_tables |= {(PRESENTATION, t) for t in tables}
        try:
            write_rebuild(ld.lake, rb.tables(needed_tables))
        finally:
            rb.release()
    if dates:
        needed = [dsets.BY_NAME[n] for n in ("circuits", "races", "constructors", "drivers", "results")]
        ld.load_batch(dates[-1], needed, tables)
    return ld.lake


def race_results(spark: SparkSession, raw_root: str, data_source: str = DEFAULT_SOURCE) -> DataFrame:
    """The race results mart after all batches (merge-refreshed)."""
    lake = bootstrap_then_last_batch(spark, raw_root, ["race_results"], data_source)
    return lake.table(PRESENTATION, "race_results", marts.RACE_RESULTS_COLUMNS)


def calculated_race_results(spark: SparkSession, raw_root: str, data_source: str = DEFAULT_SOURCE) -> DataFrame:
    lake = bootstrap_then_last_batch(spark, raw_root, ["calculated_race_results"], data_source)
    return lake.table(PRESENTATION, "calculated_race_results", marts.CALCULATED_COLUMNS)


def driver_standings(spark: SparkSession, raw_root: str, data_source: str = DEFAULT_SOURCE) -> DataFrame:
    lake = bootstrap_then_last_batch(spark, raw_root, ["race_results", "driver_standings"], data_source)
    return lake.table(PRESENTATION, "driver_standings",
                      marts.DRIVER_STANDINGS_KEY + ["total_points", "wins", "rank"])


def constructor_standings(spark: SparkSession, raw_root: str, data_source: str = DEFAULT_SOURCE) -> DataFrame:
    lake = bootstrap_then_last_batch(spark, raw_root, ["race_results", "constructor_standings"],
                                     data_source)
    return lake.table(PRESENTATION, "constructor_standings",
                      marts.CONSTRUCTOR_STANDINGS_KEY + ["total_points", "wins", "rank"])
