"""Batch loads: ingest one dated batch into the processed layer, then refresh
the presentation marts from that batch's rows only.

A run of ``load_batch(D)``:

1. the eight ingests, each skipped when its dataset delivered nothing for D:
   dimensions replace their table, facts upsert (or, with the overwrite
   strategy, replace whole races) into race-bucket partitions;
2. ``race_results``: D's results joined to the dimensions as they stand
   after D, upserted on (driver_id, race_id) into race-bucket partitions;
3. ``calculated_race_results``: a column-level merge of D's top-ten
   finishes, removing keys D corrected out of the top ten;
4. driver and constructor standings: the seasons D touched are recomputed
   from *all* their race results and upserted.

Steps that don't need each other run at the same time: the ingests, then the
two results marts, then both standings.  A failing step stops the batch before
the next of these stages; loading the batch again makes up for it.  Each step
reads and rewrites only the partitions the batch touches.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable, Sequence
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType, FloatType, IntegerType, LongType, StringType, StructField, StructType,
)

from gridlake.operators import changes
from gridlake.plans import marts
from gridlake.plans.ingest import DEFAULT_SOURCE, by_range, prepare
from gridlake.session import at_once, held
from gridlake.sinks.lakehouse import Lakehouse
from gridlake.sources import datasets as dsets
from gridlake.sources.datasets import RACE_BUCKET, Dataset, race_bucket
from gridlake.sources.feeds import Feed
from gridlake.sources.schemas import BATCH_COLUMN

PROCESSED = "processed"
PRESENTATION = "presentation"
# Where the marts' rows lie: the race buckets that hold each season.
LAYOUT, SEASON_BUCKETS = "layout", "season_buckets"

MART_TABLES = ("race_results", "calculated_race_results", "driver_standings", "constructor_standings")

CALCULATED_SCHEMA = StructType([
    StructField("race_year", IntegerType()), StructField("team_name", StringType()),
    StructField("driver_id", LongType()), StructField("driver_name", StringType()),
    StructField("race_id", LongType()), StructField("position", IntegerType()),
    StructField("points", FloatType()), StructField("calculated_points", IntegerType()),
    StructField("created_date", DateType()), StructField("updated_date", DateType()),
])


class BatchLoader:
    """Applies dated batches from a feed to a lakehouse."""

    def __init__(self, lake: Lakehouse, feed: Feed, data_source: str = DEFAULT_SOURCE,
                 strategy: str = "merge", now: _dt.datetime | None = None) -> None:
        if strategy not in ("merge", "overwrite"):
            raise ValueError("strategy must be 'merge' or 'overwrite'")
        self.lake = lake
        self.feed = feed
        self.spark = lake.spark
        self.data_source = data_source
        self.strategy = strategy
        self.now = now

    # ---- ingestion --------------------------------------------------------

    def raw_batch(self, ds: Dataset, file_date: str) -> DataFrame:
        """Raw rows of one batch of one dataset (read under its schema).

        They all have the same date.  As a constant it is left out of shuffles and
        sorts, and added when the rows are written.
        """
        return self.feed.read_batch(ds, file_date).withColumn(BATCH_COLUMN, F.lit(file_date))

    def prepared_batch(self, ds: Dataset, file_date: str) -> DataFrame:
        """Processed rows of one batch of one dataset."""
        return prepare(self.raw_batch(ds, file_date), ds, self.data_source, self.now)

    def ingest(self, ds: Dataset, file_date: str) -> bool:
        """Ingest one dataset's batch; False when the batch has no such file."""
        if not self.feed.dataset_has_batch(ds, file_date):
            return False
        self.store(ds, file_date, self.first_rows(ds, file_date) if self.is_first(ds) else self.prepared_batch(ds, file_date))
        return True

    def is_first(self, ds: Dataset) -> bool:
        """Whether a dataset with a range key has no table yet."""
        return ds.range_key is not None and not self.lake.exists(PROCESSED, ds.name)

    def first_rows(self, ds: Dataset, file_date: str) -> DataFrame:
        """Processed rows of the batch that creates the table of a dataset with a range key.

        This batch holds all earlier seasons, so it is shuffled only once, and sorted
        only once: repeats are dropped in the order in which partitions are written.
        """
        ranged = by_range(self.raw_batch(ds, file_date), ds)
        return prepare(ranged.withColumn(RACE_BUCKET, race_bucket(F.col(ds.range_key))), ds, self.data_source, self.now)

    def store(self, ds: Dataset, file_date: str, rows: DataFrame) -> None:
        """Write the prepared rows of one batch into the dataset's table."""
        if not ds.is_fact:
            self.lake.replace(PROCESSED, ds.name, rows)
        elif self.is_first(ds):
            self.lake.replace(PROCESSED, ds.name, rows, RACE_BUCKET, clustered=True)
        elif self.strategy == "merge":
            self.lake.upsert(PROCESSED, ds.name, rows, ds.merge_keys, RACE_BUCKET, batches=(BATCH_COLUMN, [file_date]))
        else:
            with held(rows):
                self.replace_races(ds.name, rows)

    def replace_races(self, table: str, rows: DataFrame) -> None:
        """Partition-overwrite strategy at race grain: stored rows of every
        race in the batch are dropped and the batch's rows added; other races
        sharing a bucket are carried over unchanged.  NULL race ids form one
        group."""
        lake = self.lake
        if lake.create_if_absent(PROCESSED, table, rows, RACE_BUCKET):
            return
        target = self.spark.table(lake.name(PROCESSED, table))
        parts = lake.partition_values(rows, RACE_BUCKET)
        current = target.where(lake.in_partitions(RACE_BUCKET, parts))
        races = rows.select("race_id").distinct()
        kept = current.join(races, current["race_id"].eqNullSafe(races["race_id"]), "left_anti")
        lake.rewrite_partitions(PROCESSED, table, RACE_BUCKET, parts,
                                kept.unionByName(rows.select(*target.columns)))

    def drop_races_then_append(self, table: str, rows: DataFrame) -> None:
        """The older form of the same strategy, in two writes: drop the stored
        rows of the batch's races (dropping bucket partitions left empty),
        then append the batch by column position."""
        lake = self.lake
        if lake.create_if_absent(PROCESSED, table, rows, RACE_BUCKET):
            return
        target = self.spark.table(lake.name(PROCESSED, table))
        parts = lake.partition_values(rows, RACE_BUCKET)
        current = target.where(lake.in_partitions(RACE_BUCKET, parts))
        races = rows.select("race_id").distinct()
        kept = current.join(races, current["race_id"].eqNullSafe(races["race_id"]), "left_anti")
        lake.rewrite_partitions(PROCESSED, table, RACE_BUCKET, parts, kept)
        lake.append(PROCESSED, table, rows, RACE_BUCKET)

    # ---- marts ------------------------------------------------------------

    def _dims(self) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
        names = ("races", "circuits", "drivers", "constructors")
        races, circuits, drivers, constructors = (self.lake.table(PROCESSED, n) for n in names)
        return races, circuits, drivers, constructors

    def _dims_ready(self, names: Iterable[str]) -> bool:
        return all(self.lake.exists(PROCESSED, n) for n in names)

    def wide_rows(self, results_batch: DataFrame) -> DataFrame:
        """This batch's rows of the race results mart."""
        races, circuits, drivers, constructors = self._dims()
        return marts.race_results(results_batch, races, circuits, drivers, constructors,
                                  created=_stamp(self.now)).withColumn(RACE_BUCKET, race_bucket(F.col("race_id")))

    def refresh_race_results(self, rows: DataFrame, parts: Sequence[object]) -> None:
        """Upsert this batch's wide rows, which lie in the buckets ``parts``, into the mart.

        The race id sets the bucket, so stored rows of the same key are found
        without reading other buckets, also when a race has changed season.
        """
        self.lake.upsert(PRESENTATION, "race_results", rows, ["driver_id", "race_id"], RACE_BUCKET, parts=parts)
        self.note_buckets(rows)

    def note_buckets(self, rows: DataFrame) -> None:
        """Remember in which buckets of the mart each season lies.

        A mart that was not built batch by batch is looked through once.
        """
        lake, pair = self.lake, ["race_year", RACE_BUCKET]
        lake.reset_layer(LAYOUT, drop=False)
        if not lake.exists(LAYOUT, SEASON_BUCKETS):
            rows = self.spark.table(lake.name(PRESENTATION, "race_results"))
            lake.replace(LAYOUT, SEASON_BUCKETS, rows.select(*pair).distinct())
            return
        known, new = self.spark.table(lake.name(LAYOUT, SEASON_BUCKETS)), rows.select(*pair).distinct()
        lake.append(LAYOUT, SEASON_BUCKETS, new.join(known, changes.key_match(new, known, pair, null_safe=True), "left_anti"))

    def buckets_of(self, seasons: Sequence[object]) -> list[object]:
        known = self.spark.table(self.lake.name(LAYOUT, SEASON_BUCKETS))
        return self.lake.partition_values(known.where(self.lake.in_partitions("race_year", seasons)), RACE_BUCKET)

    def refresh_calculated(self, results_batch: DataFrame, parts: Sequence[object], run_date: _dt.date | None = None) -> None:
        """Column-level merge of the batch's top-ten finishes, whose races lie in the buckets ``parts``.

        Matched keys take the new position, points, score and update date
        but keep their names and season; new keys are inserted with a create
        date; keys whose batch result fell out of the top ten are removed.
        """
        lake, spark = self.lake, self.spark
        name = lake.name(PRESENTATION, "calculated_race_results")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ("
            + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in CALCULATED_SCHEMA.fields)
            + f", {RACE_BUCKET} bigint) USING parquet PARTITIONED BY ({RACE_BUCKET})"
        )
        races, _, drivers, constructors = self._dims()
        scored = marts.scored_results(results_batch, races, drivers, constructors)
        # Repeated dimension ids repeat a result; one row of each key is merged.
        source = changes.one_per_key(marts.top_ten(scored), ["driver_id", "race_id"], [
            "race_year", "team_name", "driver_name", "position", "points", "calculated_points"])
        dropped = scored.where(F.col("position").isNull() | (F.col("position") > 10)).select(
            "driver_id", "race_id")
        keys = ["driver_id", "race_id"]
        target = spark.table(name)
        bucket = race_bucket(F.col("race_id")).alias(RACE_BUCKET)
        current = target.where(lake.in_partitions(RACE_BUCKET, parts))
        merged = changes.merge_columns(
            current.select(*CALCULATED_SCHEMA.fieldNames()),
            source,
            keys,
            update=["position", "points", "calculated_points"],
            insert=["race_year", "team_name", "driver_id", "driver_name", "race_id", "position",
                    "points", "calculated_points"],
            created_col="created_date",
            updated_col="updated_date",
            now=run_date or (self.now.date() if self.now else None),
        )
        state = merged.join(dropped, keys, "left_anti").select("*", bucket)
        lake.rewrite_partitions(PRESENTATION, "calculated_race_results", RACE_BUCKET, parts, state)

    def refresh_standings(self, batch_rows: DataFrame) -> None:
        """Recompute the seasons this batch touched from all their race
        results and upsert both standings tables (groups keyed null-safely).

        ``batch_rows`` are the mart rows the batch wrote; their seasons are
        the touched ones.  Only the buckets that hold these seasons are listed
        and read.
        """
        lake = self.lake
        seasons = lake.partition_values(batch_rows, "race_year")
        if not seasons:
            return
        rr = self.spark.table(lake.name(PRESENTATION, "race_results"))
        season_rows = rr.where(lake.in_partitions(RACE_BUCKET, self.buckets_of(seasons)) & lake.in_partitions("race_year", seasons))

        def refresh(table: str, key: list[str]) -> None:
            rows = marts.standings(season_rows, key, skew_safe=False)
            lake.upsert(PRESENTATION, table, rows, key, "race_year", null_safe=True, parts=seasons)

        at_once(self.spark, [partial(refresh, "driver_standings", marts.DRIVER_STANDINGS_KEY),
                             partial(refresh, "constructor_standings", marts.CONSTRUCTOR_STANDINGS_KEY)])

    # ---- whole batch ------------------------------------------------------

    def load_batch(self, file_date: str, datasets: Sequence[Dataset] = dsets.ALL,
                   marts_to_refresh: Sequence[str] = MART_TABLES) -> list[str]:
        """Ingest one dated batch, then refresh the marts; returns the
        datasets that delivered rows."""
        delivered = [ds for ds in datasets if self.feed.dataset_has_batch(ds, file_date)]
        loaded = [ds.name for ds in delivered]
        with ExitStack() as batch:
            steps = [partial(self.ingest, ds, file_date) for ds in delivered]
            buckets: list[object] = []
            if "results" in loaded and marts_to_refresh:
                # One batch of results feeds its table and every mart; keep it rather
                # than re-reading and re-deduplicating it per step (a batch is small).
                results_batch = batch.enter_context(held(self.prepared_batch(dsets.RESULTS, file_date)))
                steps[delivered.index(dsets.RESULTS)] = partial(self.store, dsets.RESULTS, file_date, results_batch)
                # Rows that the batch adds to, changes in or removes from the marts lie in the buckets of its races.
                steps.append(lambda: buckets.extend(self.lake.partition_values(results_batch.where("race_id IS NOT NULL"), RACE_BUCKET)))
            at_once(self.spark, steps)
            if "results" not in loaded or not marts_to_refresh:
                return loaded
            if not self._dims_ready(["races", "circuits", "drivers", "constructors"]):
                return loaded
            steps = []
            if "race_results" in marts_to_refresh:
                wide = batch.enter_context(held(self.wide_rows(results_batch)))
                steps.append(partial(self.refresh_race_results, wide, buckets))
            if "calculated_race_results" in marts_to_refresh:
                steps.append(partial(self.refresh_calculated, results_batch, buckets))
            at_once(self.spark, steps)
            if {"driver_standings", "constructor_standings"} & set(marts_to_refresh):
                if "race_results" not in marts_to_refresh:
                    raise ValueError("standings are computed from race_results; refresh it too")
                self.refresh_standings(wide)
        return loaded

    def load_all(self, datasets: Sequence[Dataset] = dsets.ALL,
                 marts_to_refresh: Sequence[str] = MART_TABLES) -> list[str]:
        """Apply every present batch of ``datasets`` in date order."""
        dates = self.feed.batch_dates(datasets)
        for d in dates:
            self.load_batch(d, datasets, marts_to_refresh)
        return dates


def _stamp(now: _dt.datetime | None):
    return F.current_timestamp() if now is None else F.lit(now).cast("timestamp")
