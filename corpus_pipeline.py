"""Training sequences from raw documents, in five stages.

Each stage takes ``(spark, docs, root)`` and returns a table; ``run`` writes
every result to the shared folder and reads it back for the next stage, so a
lost machine never costs more than the stage it was working on.  All stages
but the last return documents with all their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.llm import decontamination, language_id, near_dedup, packing, quality
from gridlake.llm.storage import Scratch


def good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the classifier, learned from all ``labels``, scores as good."""
    net = quality.train(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return docs.where(quality.quality(docs["text"], net) >= quality.THRESHOLD)


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose language is told by a clear margin."""
    return docs.where(language_id.language(docs["text"], language_id.train(docs))["accepted"])


def one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates, on five-word shingles: the one with the smallest id.

    Rows are told apart by a key of their own, as ids can repeat or be null.
    """
    rows = Scratch(spark, "groups").keep(docs.withColumn("__row", F.monotonically_increasing_id()))
    groups = near_dedup.near_duplicates(rows, "__row").select("__row", "component_id")
    members = groups.join(rows.select("__row", "doc_id"), "__row")
    best = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "__row"))["__row"]
    kept = members.groupBy("component_id").agg(best.alias("__row")).select("__row")
    return rows.join(kept, "__row", "left_semi").select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that give away no ``benchmark`` item."""
    return decontamination.without_leaks(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", good_quality),
    ("language ID", known_language),
    ("MinHash near-dedup", one_of_each_group),
    ("benchmark decontamination", without_benchmark),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages, one after the other, from the ``documents`` below ``root``."""
    scratch = Scratch(spark, "pipeline")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, root))
    return docs
