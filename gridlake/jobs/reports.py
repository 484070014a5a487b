"""Load reports and catalog jobs: row counts per batch and per season, the
table inventory, analyst views, registration of existing folders, and the
SQL silver/gold tables."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from gridlake.jobs.common import feed as raw_feed, open_lake, rebuild
from gridlake.jobs.loads import LOAD_ORDER, PARTITIONING, write_rebuild
from gridlake.plans import marts, sql
from gridlake.plans.loads import PRESENTATION, PROCESSED
from gridlake.sinks.files import register_location
from gridlake.sinks.lakehouse import LAYERS, Lakehouse
from gridlake.sources import datasets as dsets
from gridlake.sources.feeds import TableFeed


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def count_by(tables: dict[str, DataFrame], column: str) -> DataFrame:
    """Rows per value of ``column`` in each table, as one report."""
    return _union([
        df.groupBy(column).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), column, "row_count")
        for name, df in tables.items()
    ])


def batch_counts(spark: SparkSession, raw_root: str) -> DataFrame:
    """Rows per batch date in the eight processed tables and race results."""
    rb = rebuild(spark, raw_root)
    tables = {ds.name: rb.processed(ds.name) for ds in dsets.ALL}
    tables["race_results"] = rb.race_results()
    return count_by(tables, "file_date")


def season_counts(spark: SparkSession, raw_root: str) -> DataFrame:
    """Rows per season in both standings tables and the calculated results."""
    rb = rebuild(spark, raw_root)
    tables = {
        "driver_standings": rb.driver_standings(),
        "constructor_standings": rb.constructor_standings(),
        "calculated_race_results": rb.calculated_race_results(),
    }
    return count_by(tables, "race_year")


def loaded_lake(spark: SparkSession, raw_root: str, wanted: Collection[tuple[str, str]] | None = None) -> Lakehouse:
    """A lakehouse holding the ``wanted`` tables, by default all, after all batches."""
    lake = open_lake(spark)
    rb = rebuild(spark, raw_root, keep=True)
    try:
        write_rebuild(lake, rb.tables(wanted))
    finally:
        rb.release()
    return lake


def presentation_views(spark: SparkSession, raw_root: str, season: int = 2020,
                       lake: Lakehouse | None = None) -> DataFrame:
    """Publish one season of race results as a session view, a global view
    and a catalog view; returns the catalog view's rows."""
    lake = lake or loaded_lake(spark, raw_root, [(PRESENTATION, "race_results")])
    name = f"race_results_{season}"
    src = lake.name(PRESENTATION, "race_results")
    cols = ", ".join(marts.RACE_RESULTS_COLUMNS)
    body = f"SELECT {cols} FROM {src} WHERE race_year = {int(season)}"
    spark.sql(f"CREATE OR REPLACE TEMP VIEW {name} AS {body}")
    spark.sql(f"CREATE OR REPLACE GLOBAL TEMP VIEW {lake.namespace}_{name} AS {body}")
    spark.sql(f"CREATE OR REPLACE VIEW {lake.name(PRESENTATION, name)} AS {body}")
    return spark.table(lake.name(PRESENTATION, name))


def inventory(spark: SparkSession, lake: Lakehouse) -> DataFrame:
    """Every table and view of each layer: layer, name, kind (managed,
    external or view), columns and row count.  Nothing is written.

    The listing is catalog metadata (one entry per table); each row count
    is a distributed count.
    """
    entries = []
    for layer in LAYERS:
        for t in spark.catalog.listTables(lake.db(layer)):
            if t.isTemporary:
                continue
            kind = {"MANAGED": "managed", "EXTERNAL": "external", "VIEW": "view"}.get(t.tableType, t.tableType.lower())
            full = f"{lake.db(layer)}.{t.name}"
            cols = ",".join(c.name for c in spark.catalog.listColumns(full))
            entries.append((layer, t.name, kind, cols, spark.table(full).count()))
    schema = StructType([
        StructField("layer", StringType()), StructField("table_name", StringType()),
        StructField("kind", StringType()), StructField("columns", StringType()),
        StructField("row_count", LongType()),
    ])
    return spark.createDataFrame(entries, schema)


def declare_raw(spark: SparkSession, lake: Lakehouse, feed: TableFeed) -> None:
    """Views of the raw layer over the delivered tables, which stay where they are."""
    for ds in dsets.ALL:
        spark.sql(f"CREATE VIEW IF NOT EXISTS {lake.name('raw', ds.name)} AS SELECT * FROM parquet.`{feed.path(ds)}`")


def complete_lake(spark: SparkSession, raw_root: str) -> Lakehouse:
    """A lakehouse with all three layers after all batches."""
    lake = loaded_lake(spark, raw_root)
    declare_raw(spark, lake, raw_feed(spark, raw_root))
    return lake


def table_inventory(spark: SparkSession, raw_root: str, lake: Lakehouse | None = None) -> DataFrame:
    """The inventory of a lakehouse; without one, of all tables after all batches and a season's view."""
    if lake is None:
        lake = complete_lake(spark, raw_root)
        presentation_views(spark, raw_root, lake=lake)
    return inventory(spark, lake)


def reset_layers(spark: SparkSession, raw_root: str, lake: Lakehouse | None = None) -> DataFrame:
    """Empty the processed and presentation layers before a complete reload.

    Both stay in place, without tables, views or their files; a demo layer goes
    for good.  The raw layer and all delivered files are untouched.  Returns for
    each layer the number of tables before and after, and the rows left.
    Without a lakehouse to reset, one is loaded with all batches.
    """
    lake = lake or complete_lake(spark, raw_root)

    def tables() -> dict[str, list[str]]:
        return {layer: [t.name for t in spark.catalog.listTables(lake.db(layer)) if not t.isTemporary] for layer in LAYERS}

    before = tables()
    for layer in (PROCESSED, PRESENTATION):
        lake.reset_layer(layer)
    spark.sql(f"DROP DATABASE IF EXISTS {lake.db('demo')} CASCADE")
    after = tables()
    return spark.createDataFrame(
        [(layer, len(before[layer]), len(after[layer]), sum(lake.count(layer, t) for t in after[layer])) for layer in LAYERS],
        "layer string, tables_before long, tables_after long, rows_after long")


def find_tables(spark: SparkSession, lake: Lakehouse, name: str) -> DataFrame:
    """Tables of any layer with this whole name, in any case, and their row counts."""
    found = [(layer, t.name.lower()) for layer in LAYERS for t in spark.catalog.listTables(lake.db(layer))
             if t.name.lower() == name.lower() and not t.isTemporary]
    if not found:
        return spark.createDataFrame([], "layer string, table_name string, row_count long")
    return _union([
        spark.table(lake.name(layer, table)).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(layer).alias("layer"), F.lit(table).alias("table_name"), "row_count")
        for layer, table in found])


def table_search(spark: SparkSession, raw_root: str, name: str = "results", lake: Lakehouse | None = None) -> DataFrame:
    """Find a table by name across the raw, processed and presentation layers.

    Without a lakehouse to search, one is loaded with the tables of that name.
    """
    if lake is None:
        lake = open_lake(spark)
        rb = rebuild(spark, raw_root)
        write_rebuild(lake, rb.tables([k for k in LOAD_ORDER if k[1] == name.lower()]))
        declare_raw(spark, lake, rb.feed)
    return find_tables(spark, lake, name)


def register_tables(spark: SparkSession, lake: Lakehouse, names: list[str], target_layer: str) -> None:
    """Declare tables over existing processed folders (external tables:
    dropping one leaves its files)."""
    for n in names:
        full = lake.name(target_layer, n)
        spark.sql(f"DROP TABLE IF EXISTS {full}")
        register_location(spark, full, lake.location(PROCESSED, n), partitioned=bool(PARTITIONING.get(n)))


def register_processed_tables(spark: SparkSession, raw_root: str) -> DataFrame:
    """Register each processed folder as an external table and count it
    through the catalog; dropping and registering again gives the same
    counts."""
    names = [ds.name for ds in dsets.ALL]
    lake = loaded_lake(spark, raw_root, [(PROCESSED, n) for n in names])
    lake.reset_layer("registered", drop=False)
    register_tables(spark, lake, names, "registered")
    first = {n: spark.table(lake.name("registered", n)).count() for n in names}
    register_tables(spark, lake, names, "registered")
    again = {n: spark.table(lake.name("registered", n)).count() for n in names}
    if first != again:
        raise RuntimeError("registered tables changed after drop and re-register")
    return spark.createDataFrame(list(again.items()), "table_name string, row_count long")


def _raw_views(spark: SparkSession, raw_root: str, suffix: str) -> dict[str, str]:
    feed = rebuild(spark, raw_root).feed
    views = {}
    for ds in (dsets.DRIVERS, dsets.RESULTS):
        v = f"{ds.raw_table}_{suffix}"
        feed.read_all(ds).createOrReplaceTempView(v)
        views[ds.raw_table] = v
    return views


def silver_gold(spark: SparkSession, raw_root: str) -> Lakehouse:
    """Run the SQL cleaning (silver) and aggregation (gold) tables."""
    lake = open_lake(spark)
    lake.reset_layer("silver", drop=False)
    lake.reset_layer("gold", drop=False)
    views = _raw_views(spark, raw_root, lake.namespace)
    names = {"silver": lake.db("silver"), "gold": lake.db("gold"), **views}
    for stmt in sql.SILVER_GOLD:
        spark.sql(stmt.format(**names))
    return lake


def silver_drivers(spark: SparkSession, raw_root: str) -> DataFrame:
    return spark.table(silver_gold(spark, raw_root).name("silver", "drivers"))


def silver_results(spark: SparkSession, raw_root: str) -> DataFrame:
    return spark.table(silver_gold(spark, raw_root).name("silver", "results"))


def driver_wins(spark: SparkSession, raw_root: str) -> DataFrame:
    return spark.table(silver_gold(spark, raw_root).name("gold", "driver_wins"))
