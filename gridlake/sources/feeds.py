"""Where raw batches come from.

A *feed* hands out the rows of one dataset for one batch date, or for all
dates at once, always under the dataset's declared schema and with the batch
in a ``file_date`` column.  Two layouts are supported:

``FolderFeed``  the delivery layout: ``<root>/<yyyy-MM-dd>/circuits.csv``,
                ``.../results.json``, ``.../lap_times/`` (split files), ...
``TableFeed``   one columnar raw table per dataset (``<root>/raw_<name>.parquet``)
                carrying ``file_date``; a batch is a pushed-down filter on it.

The batch schedule (the list of dates) is tiny metadata: one entry per weekly
delivery, never data rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.session import at_once, hadoop_list_dirs, hadoop_path_exists
from gridlake.sources import readers
from gridlake.sources.datasets import ALL, Dataset
from gridlake.sources.schemas import BATCH_COLUMN, with_batch

_DATE_RE = re.compile(r"^\d{4}-\d{2}-\d{2}$")


class Feed:
    """Interface of a raw feed."""

    spark: SparkSession

    def read_batch(self, ds: Dataset, file_date: str) -> DataFrame:
        raise NotImplementedError

    def read_all(self, ds: Dataset) -> DataFrame:
        raise NotImplementedError

    def dataset_dates(self, ds: Dataset) -> list[str]:
        raise NotImplementedError

    def batch_dates(self, datasets: Iterable[Dataset] = ALL) -> list[str]:
        """Sorted dates on which any of ``datasets`` delivered rows."""
        found: list[list[str]] = []
        at_once(self.spark, [lambda ds=ds: found.append(self.dataset_dates(ds)) for ds in datasets])
        return sorted({d for dates in found for d in dates})

    def has_batch(self, file_date: str, datasets: Iterable[Dataset] = ALL) -> bool:
        return any(self.dataset_has_batch(ds, file_date) for ds in datasets)

    def dataset_has_batch(self, ds: Dataset, file_date: str) -> bool:
        return file_date in self.dataset_dates(ds)


class TableFeed(Feed):
    """Raw tables, one per dataset, each row carrying its batch date."""

    def __init__(self, spark: SparkSession, root: str, suffix: str = ".parquet") -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.suffix = suffix
        self._dates: dict[str, list[str]] = {}

    def path(self, ds: Dataset) -> str:
        return f"{self.root}/{ds.raw_table}{self.suffix}"

    def read_all(self, ds: Dataset) -> DataFrame:
        return self.spark.read.schema(with_batch(ds.schema)).parquet(self.path(ds))

    def read_batch(self, ds: Dataset, file_date: str) -> DataFrame:
        # An equality on file_date reaches the scan as a pushed filter
        # (row-group skipping; partition pruning when the raw table is
        # partitioned by batch).
        return self.read_all(ds).where(F.col(BATCH_COLUMN) == F.lit(file_date))

    def dataset_dates(self, ds: Dataset) -> list[str]:
        """Batch dates of one raw table.

        A table laid out with one ``file_date=<date>`` folder per batch
        answers from the folder listing alone; otherwise the distinct
        values of the one column are computed (a column-pruned scan).
        """
        if ds.name not in self._dates:
            prefix = f"{BATCH_COLUMN}="
            folders = [n for n in hadoop_list_dirs(self.spark, self.path(ds)) if n.startswith(prefix)]
            if folders:
                dates = [n[len(prefix):] for n in folders]
            else:
                rows = (
                    self.spark.read.parquet(self.path(ds))
                    .select(BATCH_COLUMN)
                    .where(F.col(BATCH_COLUMN).isNotNull())
                    .distinct()
                    .collect()
                )
                dates = [r[0] for r in rows]
            if odd := [d for d in dates if not _DATE_RE.match(d)]:
                raise ValueError(f"{ds.raw_table} holds batches whose date is not yyyy-MM-dd: {sorted(odd)[:5]}")
            self._dates[ds.name] = sorted(dates)
        return self._dates[ds.name]


class FolderFeed(Feed):
    """Dated delivery folders holding CSV and JSON files."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    def batch_path(self, ds: Dataset, file_date: str) -> str:
        return f"{self.root}/{file_date}/{ds.feed_path}"

    def _read(self, ds: Dataset, path: str) -> DataFrame:
        return readers.scan_format(self.spark, path, ds.fmt, ds.schema, ds.reader_options())

    def read_batch(self, ds: Dataset, file_date: str) -> DataFrame:
        df = self._read(ds, self.batch_path(ds, file_date))
        return df.withColumn(BATCH_COLUMN, F.lit(file_date))

    def read_all(self, ds: Dataset) -> DataFrame:
        dates = self.dataset_dates(ds)
        if not dates:
            return self.spark.createDataFrame([], with_batch(ds.schema))
        paths = [self.batch_path(ds, d) for d in dates]
        df = self.spark.read.format(ds.fmt).schema(ds.schema).options(**ds.reader_options()).load(paths)
        # The batch date is the name of the delivery folder holding the file.
        folder = F.regexp_extract(F.col("_metadata.file_path"), r"/(\d{4}-\d{2}-\d{2})/", 1)
        return df.withColumn(BATCH_COLUMN, folder).select(*with_batch(ds.schema).fieldNames())

    def dataset_dates(self, ds: Dataset) -> list[str]:
        return [
            d for d in hadoop_list_dirs(self.spark, self.root)
            if _DATE_RE.match(d) and hadoop_path_exists(self.spark, self.batch_path(ds, d))
        ]
