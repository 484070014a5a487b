"""Session helpers: where a run may write, and session settings a job needs.

Jobs write their tables under a *run folder*.  By default the run folder is a
fresh sub-folder of the shared checkpoint directory the cluster names in
``spark.checkpoint.dir`` so that every executor can reach it and it survives
the loss of any one machine.  Callers may pass their own location instead.
"""

from __future__ import annotations

import contextlib
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session names none: a machine-local folder would not be
    visible to executors on a cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jsc = spark.sparkContext._jsc
        opt = jsc.sc().getCheckpointDir()
        root = opt.get() if opt.isDefined() else None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for run output"
        )
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the shared root for one run."""
    safe = re.sub(r"[^a-z0-9_]+", "_", label.lower())
    return f"{shared_root(spark)}/{safe}-{uuid.uuid4().hex[:12]}"


def written_once(df: DataFrame, label: str) -> DataFrame:
    """``df`` written below the shared root and read back.

    For a table that several parts of a plan read: its rows are computed once,
    every reader sees the same ones, and they outlive a lost executor.
    """
    path = new_run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unique_suffix() -> str:
    """Short random token for names that must not collide within a session."""
    return uuid.uuid4().hex[:10]


@contextlib.contextmanager
def session_conf(spark: SparkSession, **settings: str) -> Iterator[None]:
    """Temporarily set session settings, restoring the previous values.

    ``insertInto`` honours ``partitionOverwriteMode`` only as a session
    setting, so partition-overwrite writes wrap themselves in this.
    """
    keys = {k.replace("__", "."): v for k, v in settings.items()}
    old = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k, v in keys.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


# Writes replace only the partitions that they have rows for.
DYNAMIC_OVERWRITE = {"spark__sql__sources__partitionOverwriteMode": "dynamic"}
MERGED_PARTITIONS = {"spark__sql__optimizer__canChangeCachedPlanOutputPartitioning": "true"}


def keep(df: DataFrame) -> DataFrame:
    """``df`` persisted, with small partitions merged.

    By default Spark keeps as many partitions as the last shuffle had, so each
    job on a batch of a few rows would run hundreds of empty tasks.
    """
    with session_conf(df.sparkSession, **MERGED_PARTITIONS):
        return df.persist()


def at_once(spark: SparkSession, steps: Sequence[Callable[[], object]]) -> None:
    """Run steps that don't need each other at the same time, until all have ended.

    A step on a few rows mostly waits for planning and for single tasks, which
    leaves the cluster idle.  If steps fail, the first of them in the given order
    raises its error.

    Threads share the session's settings, so those that a step sets for a while
    stay set until all steps have ended.
    """
    if not steps:
        return
    with session_conf(spark, **DYNAMIC_OVERWRITE, **MERGED_PARTITIONS), ThreadPoolExecutor(len(steps)) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]
    for step in running:
        step.result()


@contextlib.contextmanager
def held(df: DataFrame) -> Iterator[DataFrame]:
    """Keep ``df`` while several jobs read it; one that its caller keeps already stays kept."""
    if df.storageLevel.useMemory or df.storageLevel.useDisk:
        yield df
        return
    keep(df)
    try:
        yield df
    finally:
        df.unpersist()


def hadoop_path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (any Hadoop scheme)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def hadoop_list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct sub-folders of ``path`` (empty when it is absent).

    Used to list dated delivery folders: one name per batch, never data rows.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())
