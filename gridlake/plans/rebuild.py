"""One-pass rebuild: every processed and presentation table as it stands
after applying all batches in date order, computed from the whole feed at
once instead of batch by batch.

Each batch-by-batch rule has a closed form:

* a replaced dimension is the rows of its latest delivery;
* an upserted fact keeps, per key, the rows of the latest batch holding it
  (NULL keys never match, so all of them stay);
* a mart row refreshed from batch D joined the dimensions *as they stood
  after D*, so facts join each dimension's delivery current at their batch;
* the column-level merge keeps names from the row's first insert and values
  from its latest update, forgetting rows removed by a later correction;
* standings recomputed for a touched season at batch D aggregate the race
  results valid at D; each group keeps its latest recompute.

Every step is a join, window or aggregate over the whole input, so the
rebuild costs a few shuffles however many batches there are.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Collection
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlake.operators.changes import latest_per_group, latest_per_key, one_per_key
from gridlake.plans import marts
from gridlake.plans.ingest import DEFAULT_SOURCE, conform, prepare, rebuild_fact
from gridlake.session import keep, written_once
from gridlake.sources import datasets as dsets
from gridlake.sources.datasets import RACE_BUCKET, race_bucket
from gridlake.sources.feeds import Feed
from gridlake.sources.schemas import BATCH_COLUMN

DIMENSION_NAMES = ("races", "circuits", "drivers", "constructors")


@dataclass
class Rebuild:
    """Closed-form state of the lakehouse after batches up to ``through``."""

    spark: SparkSession
    feed: Feed
    data_source: str = DEFAULT_SOURCE
    now: _dt.datetime | None = None
    through: str | None = None
    # Keep intermediates shared by several tables (the per-batch mart rows)
    # while a caller writes them all; ``release`` frees them.
    keep: bool = False
    _kept: dict = field(default_factory=dict, repr=False)

    def _shared(self, key: str, build) -> DataFrame:
        if not self.keep:
            return build()
        if key not in self._kept:
            self._kept[key] = keep(build())
        return self._kept[key]

    def release(self) -> None:
        for df in self._kept.values():
            df.unpersist()
        self._kept.clear()

    # ---- raw input --------------------------------------------------------

    def raw(self, ds: dsets.Dataset) -> DataFrame:
        df = self.feed.read_all(ds)
        if self.through is not None:
            df = df.where(F.col(BATCH_COLUMN) <= F.lit(self.through))
        return df

    def last_delivery(self, ds: dsets.Dataset) -> DataFrame:
        """Raw rows of the newest batch alone: each delivery replaces a dimension."""
        dates = self.dates(ds)
        return self.feed.read_batch(ds, dates[-1]) if dates else self.raw(ds).where(F.lit(False))

    def dates(self, ds: dsets.Dataset) -> list[str]:
        return [d for d in self.feed.dataset_dates(ds) if self.through is None or d <= self.through]

    # ---- processed layer --------------------------------------------------

    def processed(self, name: str, layout: bool = False) -> DataFrame:
        ds = dsets.BY_NAME[name]
        if ds.is_fact:
            return rebuild_fact(self.raw(ds), ds, self.data_source, self.now, layout)
        return conform(self.last_delivery(ds), ds, self.data_source, self.now, layout=False)

    def _versioned_dimension(self, name: str) -> DataFrame:
        """Every delivery of a dimension, conformed, with its batch as
        ``__version``."""
        ds = dsets.BY_NAME[name]
        return conform(self.raw(ds), ds, self.data_source, self.now, layout=False).withColumnRenamed(
            BATCH_COLUMN, "__version")

    def _version_map(self) -> DataFrame:
        """For each results batch, the delivery of each dimension current
        after it (its latest delivery on or before that date).

        Built from the batch schedules: one row per batch date.
        """
        res_dates = self.dates(dsets.RESULTS)
        dim_dates = {n: self.dates(dsets.BY_NAME[n]) for n in DIMENSION_NAMES}
        rows = []
        for d in res_dates:
            current = []
            for n in DIMENSION_NAMES:
                earlier = [x for x in dim_dates[n] if x <= d]
                current.append(earlier[-1] if earlier else None)
            rows.append((d, *current))
        schema = "file_date string, " + ", ".join(f"v_{n} string" for n in DIMENSION_NAMES)
        return self.spark.createDataFrame(rows, schema)

    def results_batches(self) -> DataFrame:
        """Each batch's prepared results (before the upsert across batches),
        tagged with the dimension deliveries current at that batch."""
        res = prepare(self.raw(dsets.RESULTS), dsets.RESULTS, self.data_source, self.now, layout=False)
        return res.join(F.broadcast(self._version_map()), BATCH_COLUMN)

    def _joined(self, with_circuit: bool) -> DataFrame:
        """Per-batch results joined to the dimension deliveries of their
        batch: the rows each batch's mart refresh produced."""
        res = self.results_batches()
        ra = self._versioned_dimension("races").select(
            F.col("race_id").alias("r_race_id"), "race_year", F.col("name").alias("race_name"),
            F.col("race_timestamp").alias("race_date"), F.col("circuit_id").alias("r_circuit_id"),
            F.col("__version").alias("r_v"))
        dr = self._versioned_dimension("drivers").select(
            F.col("driver_id").alias("d_driver_id"), F.col("name").alias("driver_name"),
            F.col("number").alias("driver_number"), F.col("nationality").alias("driver_nationality"),
            F.col("__version").alias("d_v"))
        co = self._versioned_dimension("constructors").select(
            F.col("constructor_id").alias("k_constructor_id"), F.col("name").alias("team"),
            F.col("__version").alias("k_v"))
        j = (
            res.join(ra, (res["race_id"] == ra["r_race_id"]) & (res["v_races"] == ra["r_v"]))
            .join(dr, (res["driver_id"] == dr["d_driver_id"]) & (res["v_drivers"] == dr["d_v"]))
            .join(co, (res["constructor_id"] == co["k_constructor_id"])
                  & (res["v_constructors"] == co["k_v"]))
        )
        if with_circuit:
            ci = self._versioned_dimension("circuits").select(
                F.col("circuit_id").alias("c_circuit_id"), F.col("location").alias("circuit_location"),
                F.col("__version").alias("c_v"))
            j = j.join(ci, (F.col("r_circuit_id") == ci["c_circuit_id"]) & (res["v_circuits"] == ci["c_v"]))
        return j

    # ---- presentation layer -----------------------------------------------

    def race_results_batches(self) -> DataFrame:
        """The wide rows each batch wrote to the race results mart."""
        return self._shared("race_results_batches", self._race_results_batches)

    def _race_results_batches(self) -> DataFrame:
        j = self._joined(with_circuit=True)
        created = F.current_timestamp() if self.now is None else F.lit(self.now).cast("timestamp")
        return j.select(
            F.col("race_id"), "race_year", "race_name", "race_date", "circuit_location",
            F.col("driver_id"), "driver_name", "driver_number", "driver_nationality", "team",
            "grid", "fastest_lap", F.col("time").alias("race_time"), "points", "position",
            F.col(BATCH_COLUMN), created.alias("created_date"),
        )

    def race_results(self) -> DataFrame:
        """The mart after all batches: per (driver, race), the latest batch's row."""
        return latest_per_key(self.race_results_batches(), ["driver_id", "race_id"]).select(
            *marts.RACE_RESULTS_COLUMNS)

    def calculated_race_results(self) -> DataFrame:
        """The column-level-merged table after all batches.

        Per (driver, race): the batches after the last one that scored it
        outside the top ten form its current run; names and season come
        from the run's first batch (the insert), position, points and score
        from its last; the update date is set once the run has two batches.
        """
        j = self._joined(with_circuit=False)
        ev = j.select(
            "race_year", F.col("team").alias("team_name"), F.col("driver_id"), "driver_name",
            F.col("race_id"), "position", "points", F.col(BATCH_COLUMN).alias("b"),
            (F.col("position") <= 10).alias("top"),
        )
        keys = ["driver_id", "race_id"]
        w = Window.partitionBy(*keys)
        last_out = F.max(F.when(~F.coalesce(F.col("top"), F.lit(False)), F.col("b"))).over(w)
        run = ev.withColumn("__out", last_out).where(
            F.col("top") & (F.col("__out").isNull() | (F.col("b") > F.col("__out"))))
        run = one_per_key(run, [*keys, "b"], ["race_year", "team_name", "driver_name", "position", "points"])
        stamp = F.current_date() if self.now is None else F.lit(self.now.date())
        agg = run.groupBy(*keys).agg(
            F.min_by(F.struct("race_year", "team_name", "driver_name"), F.col("b")).alias("first"),
            F.max_by(F.struct("position", "points"), F.col("b")).alias("last"),
            F.count(F.lit(1)).alias("n"),
        )
        return agg.select(
            F.col("first.race_year").alias("race_year"),
            F.col("first.team_name").alias("team_name"),
            "driver_id",
            F.col("first.driver_name").alias("driver_name"),
            "race_id",
            F.col("last.position").alias("position"),
            F.col("last.points").alias("points"),
            (F.lit(11) - F.col("last.position")).cast("int").alias("calculated_points"),
            stamp.alias("created_date"),
            F.when(F.col("n") > 1, stamp).cast("date").alias("updated_date"),
        )

    def standings(self, key: list[str]) -> DataFrame:
        """Standings after all batches, as upserted season recomputes.

        A batch D touches the seasons of the mart rows it wrote; each such
        season is recomputed from the mart rows valid at D (written at or
        before D and not yet replaced), and every group keeps the values of
        its latest recompute, so groups that later vanish from a season's
        recompute keep their last standing.

        Only those latest recomputes are made: one for most seasons, and one
        more for each batch after which a group vanished.
        """
        rows = self.race_results_batches()
        keys = ["driver_id", "race_id"]
        # The next strictly later batch writing the same key (a range frame
        # over the batch day skips copies written by the same batch).
        day = F.datediff(F.to_date(F.col(BATCH_COLUMN)), F.lit("1970-01-01"))
        nxt = F.min(F.col(BATCH_COLUMN)).over(
            Window.partitionBy(*keys).orderBy(day).rangeBetween(1, Window.unboundedFollowing))
        # Points and wins that a group holds from one batch until another: far
        # fewer rows than the mart, since most never change.
        spans = written_once(
            rows.withColumn("__until", nxt).groupBy(*key, F.col(BATCH_COLUMN).alias("__from"), "__until").agg(
                F.sum("points").cast("double").alias("points"),
                F.count_if(F.col("position") == 1).alias("won")), "standings")

        def holds_at(batch: Column) -> Column:
            return (batch >= F.col("__from")) & (F.col("__until").isNull() | (batch < F.col("__until")))

        def with_batches(batches: DataFrame, column: str) -> DataFrame:
            """Each span at each of its season's ``batches`` at which it holds."""
            by_season = batches.groupBy(F.col("race_year").alias("t_year")).agg(F.collect_set(column).alias("__at"))
            return spans.join(by_season, F.col("race_year").eqNullSafe(F.col("t_year"))).withColumn(
                "__at", F.filter("__at", holds_at))

        last = with_batches(spans, "__from").groupBy(*key).agg(F.max(F.array_max("__at")).alias("__last"))
        agg = with_batches(last, "__last").withColumn("t_at", F.explode("__at")).groupBy("t_at", *key).agg(
            F.sum("points").alias("total_points"), F.sum("won").alias("wins"))
        w = Window.partitionBy("t_at", "race_year").orderBy(
            F.col("total_points").desc_nulls_last(), F.col("wins").desc_nulls_last())
        ranked = agg.withColumn("rank", F.rank().over(w).cast("int"))
        return latest_per_group(ranked, key, "t_at").select(*key, "total_points", "wins", "rank")

    def driver_standings(self) -> DataFrame:
        return self.standings(marts.DRIVER_STANDINGS_KEY)

    def constructor_standings(self) -> DataFrame:
        return self.standings(marts.CONSTRUCTOR_STANDINGS_KEY)

    def tables(self, wanted: Collection[tuple[str, str]] | None = None) -> dict[tuple[str, str], DataFrame]:
        """The ``wanted`` (layer, table) pairs, by default every table of the
        processed and presentation layers, with the bucket column that their
        files are laid out by."""
        bucket = race_bucket(F.col("race_id")).alias(RACE_BUCKET)
        builders = {("processed", ds.name): partial(self.processed, ds.name, layout=ds.is_fact) for ds in dsets.ALL} | {
            ("presentation", "race_results"): lambda: self.race_results().select("*", bucket),
            ("presentation", "calculated_race_results"): lambda: self.calculated_race_results().select("*", bucket),
            ("presentation", "driver_standings"): self.driver_standings,
            ("presentation", "constructor_standings"): self.constructor_standings,
        }
        return {k: build() for k, build in builders.items() if wanted is None or k in wanted}
