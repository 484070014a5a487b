"""gridlake: a layered lakehouse for motor-racing results, built on Spark DataFrames.

Raw dated deliveries (CSV and JSON feeds, or Parquet tables carrying a
``file_date`` column) are conformed into a *processed* layer, kept current by
full replacement, keyed upsert or partition overwrite, and turned into a
*presentation* layer of wide result marts, season standings and all-time
dominance rankings.  Everything is expressed with the DataFrame API or Spark
SQL so that Catalyst plans it and the work scales with the cluster.

Package layout:

``sources``    raw schemas, dataset declarations, feed readers, external tables
``sinks``      the lakehouse: layers, tables, partition-aware writes, views
``functions``  column-level helpers (null markers, timestamps, renames, stamps)
``operators``  DataFrame-to-DataFrame building blocks (merge, delete, history)
``plans``      domain transforms: marts, standings, dominance, reports
``streaming``  Structured Streaming forms of the loads and monitors
``jobs``       runnable jobs taking ``(spark, raw_root)``
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
