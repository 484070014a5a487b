"""Conforming raw batches into processed rows.

``prepare`` is the one generic ingestion step behind all eight datasets: it
takes raw rows (one batch or many, each carrying ``file_date``), reduces
repeated keys within each batch for facts, renames and cleans columns per the
dataset declaration, and stamps ``data_source``, ``file_date`` and
``ingestion_date``.  Fact rows also get their ``race_bucket`` partition.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlake.functions.columns import ingestion_time
from gridlake.operators.changes import deduplicate, latest_per_key
from gridlake.sources.datasets import PROCESSED_COLUMNS, RACE_BUCKET, Dataset, race_bucket
from gridlake.sources.schemas import BATCH_COLUMN

# Label stamped in ``data_source`` when the caller names none.
DEFAULT_SOURCE = "racing_feed"


def dedupe_within_batch(raw: DataFrame, ds: Dataset) -> DataFrame:
    """Facts: one row per (batch, dedupe key).

    Rows that already have their partition come out in order of it.
    """
    if not ds.dedupe_keys:
        return raw
    order = [F.col(c).asc_nulls_last() for c in ds.dedupe_order]
    partition = [RACE_BUCKET] if RACE_BUCKET in raw.columns else []
    return deduplicate(raw, (*partition, BATCH_COLUMN, *ds.dedupe_keys), order, ds.dedupe_nulls)


def conform(raw: DataFrame, ds: Dataset, data_source: str = DEFAULT_SOURCE,
            now: _dt.datetime | None = None, layout: bool = True) -> DataFrame:
    """Rename, clean and stamp raw rows (no de-duplication)."""
    body = ds.conform(raw)
    partition = []
    if layout and ds.partition_by == RACE_BUCKET:
        partition = [F.col(RACE_BUCKET) if RACE_BUCKET in body.columns else race_bucket(F.col("race_id")).alias(RACE_BUCKET)]
    return body.select(
        *PROCESSED_COLUMNS[ds.name],
        F.lit(data_source).alias("data_source"),
        F.col(BATCH_COLUMN),
        ingestion_time(now).alias("ingestion_date"),
        *partition,
    )


def prepare(raw: DataFrame, ds: Dataset, data_source: str = DEFAULT_SOURCE,
            now: _dt.datetime | None = None, layout: bool = True) -> DataFrame:
    """Raw rows of one or more batches to processed rows of those batches."""
    return conform(dedupe_within_batch(raw, ds), ds, data_source, now, layout)


def by_range(raw: DataFrame, ds: Dataset) -> DataFrame:
    """Raw rows shuffled by ranges of the dataset's range key, if it has one.

    They stay in these ranges, so neither de-duplication nor a write by partition
    needs a further shuffle.
    """
    return raw.repartitionByRange(ds.range_key) if ds.range_key else raw


def rebuild_fact(raw_all: DataFrame, ds: Dataset, data_source: str = DEFAULT_SOURCE,
                 now: _dt.datetime | None = None, layout: bool = True) -> DataFrame:
    """The processed fact table after upserting every batch in date order,
    computed in one pass: latest batch per merge key wins, NULL keys kept.

    Rows of a dataset with a range key are shuffled once, by ranges of that key.
    """
    return latest_per_key(prepare(by_range(raw_all, ds), ds, data_source, now, layout), ds.merge_keys)
