"""Near-duplicate documents by MinHash, verified on full shingle sets.

Texts with equal shingle sets are first folded into one class.  Each class gets
many universal hash minima, grouped into bands; classes that agree on a whole
band are candidates, and every link is confirmed on the complete sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlake.llm.components import connected_components
from gridlake.llm.storage import Scratch
from gridlake.llm.words import hashed_words, mix, shingles

# With a similarity of 0.8, two texts share no band once in about 65,000 pairs.
BANDS, ROWS = 28, 5
# Rounds that compare each bucket with one member, before all that is left is compared.
STAR_ROUNDS = 2
_BLOCK = 1 << 16


def _minima(values: np.ndarray, begin: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """Band keys (texts x bands) of non-empty shingle sets laid end to end."""
    rng = np.random.default_rng(7)
    factors = rng.integers(0, 2**31, bands * rows, np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = rng.integers(0, 2**32, bands * rows, np.uint32)
    low = (values >> np.uint64(32)).astype(np.uint32)
    keys = np.zeros((len(begin) - 1, bands), np.uint64)
    at = 0
    while at < len(begin) - 1:  # stretches that fit the processor's cache
        end = max(at + 1, int(np.searchsorted(begin, begin[at] + _BLOCK, "right")) - 1)
        part, starts = low[begin[at]:begin[end]], begin[at:end] - begin[at]
        for k in range(bands * rows):
            least = np.minimum.reduceat(part * factors[k] + shifts[k], starts)
            keys[at:end, k // rows] = mix(keys[at:end, k // rows] + least + np.uint64(k))
        at = end
    return keys


def _sketcher(words_per_shingle: int, bands: int, rows: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, begin = shingles(*hashed_words(batch.column(1)), words_per_shingle)
            size = np.diff(begin)
            full = np.flatnonzero(size)
            starts = begin[:-1][full]
            sums = np.zeros((2, len(size)), np.uint64)
            flat = np.zeros(0, np.uint64)
            if len(full):
                sums[0, full] = np.add.reduceat(mix(values), starts)
                sums[1, full] = np.bitwise_xor.reduceat(mix(values + np.uint64(1)), starts)
                flat = _minima(values, np.append(starts, len(values)), bands, rows).ravel()
            offsets = np.append(0, np.cumsum(np.where(size > 0, bands, 0))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(size.astype(np.int64)), pa.array(sums[0].view(np.int64)),
                 pa.array(sums[1].view(np.int64)), pa.ListArray.from_arrays(offsets, pa.array(flat.view(np.int64)))],
                ["id", "n_shingles", "set_a", "set_b", "buckets"])
    return sketch


def _set_reader(words_per_shingle: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, begin = shingles(*hashed_words(batch.column(1)), words_per_shingle)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(begin.astype(np.int32), pa.array(values.view(np.int64)))],
                ["id", "items"])
    return read


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, shingle_words: int = 5,
                    percent: int = 80, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """Group documents whose shingle sets overlap by ``percent`` or more of their union.

    Returns ``doc_id`` (named as ``id_col``), ``n_shingles``, ``component_id``
    (the smallest id reachable over links, itself included) and ``kept`` (true
    for that one document of each group).  A text with fewer words than a
    shingle has its whole sequence as one shingle.  Null, empty and blank texts
    have no shingles, link with nothing and are kept.  Rows that repeat an id
    count as one document with several texts; a null id is its own group.
    Columns other than the two named are not read.
    """
    scratch = Scratch(docs.sparkSession, "near-dedup")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = scratch.keep(texts.mapInArrow(
        _sketcher(shingle_words, bands, rows),
        "id long, n_shingles long, set_a long, set_b long, buckets array<long>"))
    same = ["n_shingles", "set_a", "set_b"]
    classes = scratch.keep(sketches.where("n_shingles > 0").groupBy(*same)
                           .agg(F.min("id").alias("node"), F.first("buckets").alias("buckets"))
                           .where("node is not null"))
    members = classes.select("node", "n_shingles", F.explode("buckets").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    buckets = scratch.keep(members.join(shared, "bucket"))
    found = buckets.select(F.col("node").alias("id")).distinct()
    sets = scratch.keep(texts.join(found, "id", "left_semi").mapInArrow(
        _set_reader(shingle_words), "id long, items array<long>"))
    groups = _link(buckets, sets, percent, scratch)

    nodes = classes.select(*same, "node").join(
        groups.select(F.col("id").alias("node"), "component"), "node", "left")
    placed = sketches.select("id", *same).join(nodes, same, "left")
    component = F.coalesce("component", "node", "id")
    return placed.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                         component.eqNullSafe(F.col("id")).alias("kept"))


def _link(buckets: DataFrame, sets: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """Components of the nodes that share buckets, as ``id`` and ``component``.

    A bucket of many near copies would hold a square number of pairs.  So a few
    rounds compare all members with one of them, and only pairs that the links
    found so far leave apart are compared further: the components are the same
    as if all pairs had been.
    """
    spark = scratch.spark
    links = spark.createDataFrame([], "a long, b long")
    groups = spark.createDataFrame([], "id long, component long")
    similar_size = F.least("n_shingles", "other_n") * 100 >= F.greatest("n_shingles", "other_n") * percent
    for turn in range(STAR_ROUNDS + 1):
        placed = buckets.join(groups.withColumnRenamed("id", "node"), "node", "left").select(
            "bucket", "node", "n_shingles", F.coalesce("component", "node").alias("component"))
        centre = placed.groupBy("bucket").agg(
            F.min(F.struct(F.xxhash64("node", F.lit(turn)), F.col("node").alias("other"),
                           F.col("component").alias("other_component"), F.col("n_shingles").alias("other_n"))).alias("c"),
            F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
        if turn < STAR_ROUNDS:
            pairs = placed.join(centre.select("bucket", "c.*"), "bucket").where("component <> other_component")
        else:
            apart = placed.join(centre.select("bucket"), "bucket").select("node", "n_shingles", "component").distinct()
            pairs = _sharing_rare_items(apart.join(sets.withColumnRenamed("id", "node"), "node"), percent, scratch)
        similar_size = F.least("n_shingles", "other_n") * 100 >= F.greatest("n_shingles", "other_n") * percent
        pairs = pairs.where(similar_size).select(F.least("node", "other").alias("a"),
                                                 F.greatest("node", "other").alias("b")).distinct()
        new = scratch.keep(_confirmed(pairs, sets, percent))
        if new.isEmpty():
            continue
        links = links.union(new)
        groups = connected_components(links, scratch)
    return groups


def _sharing_rare_items(nodes: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """All pairs of nodes in different components that can still be similar.

    Two sets that overlap by ``percent`` of their union must share one of the
    rarest ``(100 - percent)`` per cent (and one) of the items of each.  So a
    text with more edits of its own than that meets no other text here.
    """
    items = scratch.keep(nodes.select("node", "n_shingles", "component", F.explode("items").alias("item")))
    common = items.groupBy("item").agg(F.count("*").alias("uses")).where("uses > 1")
    of_node = Window.partitionBy("node")
    rare = items.join(common, "item").withColumns({
        "place": F.row_number().over(of_node.orderBy("uses", "item")), "n_common": F.count("*").over(of_node)})
    rare = rare.select("item", "node", "n_shingles", "component",
                       (F.col("n_shingles") - F.col("n_common") + F.col("place")).alias("place"))
    rare = scratch.keep(rare.where(F.col("place") <= F.floor(F.col("n_shingles") * (100 - percent) / 100) + 1))
    others = rare.select("item", F.col("node").alias("other"), F.col("n_shingles").alias("other_n"),
                         F.col("component").alias("other_component"), F.col("place").alias("other_place"))
    # At the first item that two sets share, so many can still follow in both.
    possible = 1 + F.least(F.col("n_shingles") - F.col("place"), F.col("other_n") - F.col("other_place"))
    enough = possible * (100 + percent) >= (F.col("n_shingles") + F.col("other_n")) * percent
    return rare.join(others, "item").where(F.col("component") < F.col("other_component")).where(enough)


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets overlap enough."""
    both = (pairs.join(sets.select(F.col("id").alias("a"), F.col("items").alias("left")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("items").alias("right")), "b"))
    common = F.size(F.array_intersect("left", "right"))
    return (both.select("a", "b", (F.size("left") + F.size("right")).alias("total"), common.alias("common"))
            .where(F.col("common") * 100 >= (F.col("total") - F.col("common")) * percent).select("a", "b"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all ``documents``, on four-word shingles."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"), shingle_words=4)
