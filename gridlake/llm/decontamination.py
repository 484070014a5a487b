"""Benchmark leaks by greedy string tiling.

A document shares a seed with a benchmark item if they have MIN_TILE words in a
row in common.  For such a pair the longest common run of words that overlaps
no earlier one is marked, again and again; the share of the item's words that
end up marked is its coverage.  Passages that were cut up and put back in
another order are covered as well as whole ones.

Documents and items meet on hashed seeds.  Seeds that many items share say
little: a document that covers an item also has one of its rarer seeds, so only
those are joined.  A bitmap of fixed size keeps all other words of the documents
out of the join.  Nothing else passes through the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlake.llm.storage import Scratch
from gridlake.llm.words import hashed_words, mix, ngram_hashes

# Shortest run of words that counts, and the share of an item that makes a leak.
MIN_TILE, MIN_COVERAGE = 4, 0.5
# Bits of the filter for documents' seeds, as a power of two: 8 MB.
FILTER_BITS = 26


def tiles(left: np.ndarray, right: np.ndarray, n: int) -> list[int]:
    """Lengths of the greedy tiles, given positions (left, right) of equal n-word runs."""
    found = []
    order = np.lexsort((left, left - right))
    left, right = left[order], right[order]
    while len(left):
        cut = np.flatnonzero((np.diff(left) != 1) | (np.diff(right) != 1)) + 1
        starts = np.append(0, cut)
        runs = np.diff(np.append(starts, len(left)))
        best = np.lexsort((right[starts], left[starts], -runs))[0]
        a, b, size = left[starts[best]], right[starts[best]], runs[best] + n - 1
        found.append(int(size))
        free = ((left + n <= a) | (left >= a + size)) & ((right + n <= b) | (right >= b + size))
        left, right = left[free], right[free]
    return found


def _seeds(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of every n words in a row; runs of different lengths never share one."""
    return mix(ngram_hashes(words, n) + np.uint64(n)) if len(words) >= n else np.zeros(0, np.uint64)


def _item_seeds(n: int, min_coverage: float):
    """The seeds of every item, and how many of its rarest ones no covering document can miss."""
    def seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, first = hashed_words(batch.column("item_text"))
            for item, a, b in zip(batch.column("item").to_pylist(), first[:-1].tolist(), first[1:].tolist()):
                size = min(n, b - a)
                if size:
                    found = _seeds(words[a:b], size).view(np.int64)
                    # A tile of n words or more has at least an n-th as many seeds as words.
                    shared = max(1, math.ceil(min_coverage * (b - a) / n))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(found), item)), pa.array(found), pa.array(np.full(len(found), size, np.int32)),
                         pa.array(np.full(len(found), len(found) - min(shared, len(found)) + 1, np.int32))],
                        ["item", "seed", "words", "rarest"])
    return seeds


def _texts_with_seeds(bitmap: np.ndarray, lengths: list[int]):
    """Texts that may hold a seed of an item, with those seeds."""
    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 32
        for batch in batches:
            words, first = hashed_words(batch.column("text"))
            found = []
            for n in lengths:
                seeds = _seeds(words, n)
                place = seeds & np.uint64((1 << FILTER_BITS) - 1)
                at = np.flatnonzero(bitmap[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1)
                of_text = np.searchsorted(first, at, "right") - 1
                inside = at + n <= first[of_text + 1]
                found.append((of_text[inside], seeds[at[inside]].view(np.int64)))
            of_text, seeds = (np.concatenate(x) for x in zip(*found))
            order = np.argsort(of_text, kind="stable")
            texts, begin = np.unique(of_text[order], return_index=True)
            for k, some in zip(texts.tolist(), np.split(seeds[order], begin[1:])):
                yield pa.RecordBatch.from_arrays([pa.array([row]), batch.column("text").slice(k, 1), pa.array([np.unique(some)])],
                                                 ["row", "text", "seeds"])
                row += 1
    return texts


def _coverage(n: int, min_coverage: float):
    def cover(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, item_text, ids in zip(*(batch.column(c) for c in ("text", "item_text", "ids"))):
                words, item = (hashed_words(pa.array([x.as_py()], pa.string()))[0] for x in (text, item_text))
                size = min(n, len(item))
                seeds, own = _seeds(words, size), _seeds(item, size)
                order = np.argsort(own, kind="stable")
                low, high = (np.searchsorted(own[order], seeds, side) for side in ("left", "right"))
                left = np.repeat(np.arange(len(seeds)), high - low)
                right = order[np.arange(len(left)) + np.repeat(low - np.cumsum(high - low) + high - low, high - low)]
                found = tiles(left, right, size)
                if found and sum(found) >= min_coverage * len(item):
                    rows += [(text.as_py(), i, sum(found) / len(item), sum(found), max(found)) for i in ids.as_py()]
            columns = list(zip(*rows)) or [()] * 5
            types = [pa.string(), pa.int64(), pa.float64(), pa.int32(), pa.int32()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             ["text", "item_id", "coverage", "matched_words", "longest_match"])
    return cover


def leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", id_col: str = "item_id", item_text_col: str = "text", *,
          min_tile: int = MIN_TILE, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """The benchmark items that each text covers.

    Returns ``digest`` (the text's SHA-256), ``item_id``, ``coverage``,
    ``matched_words`` and ``longest_match``, one row for each text and item
    however many documents hold the text.  A null or empty text covers nothing.  An
    item shorter than ``min_tile`` words is covered where all its words follow each
    other.  Items with a null id or text, or without words, are left out, and
    repeated items count once.
    """
    scratch = Scratch(docs.sparkSession, "decontamination")
    items = benchmark.select(F.col(id_col).cast("long").alias("id"), F.col(item_text_col).alias("item_text")).dropna().distinct()
    items = scratch.keep(items.groupBy("item_text").agg(F.sort_array(F.collect_list("id")).alias("ids")).withColumn(
        "item", F.monotonically_increasing_id()))
    seeds = scratch.keep(items.select("item", "item_text").mapInArrow(
        _item_seeds(min_tile, min_coverage), "item long, seed long, words int, rarest int"))
    held = seeds.groupBy("seed").agg(F.count("*").alias("held"))
    by_rarity = Window.partitionBy("item").orderBy("held", "seed")
    rare = scratch.keep(seeds.join(held, "seed").withColumn("n", F.row_number().over(by_rarity)).where("n <= rarest").select(
        "item", "seed", "words").distinct())

    place = F.pmod("seed", F.lit(1 << FILTER_BITS)) + 1
    parts = rare.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()  # of fixed size, whatever the benchmark's
    bitmap = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    for part in parts:
        bits = np.frombuffer(part.bits, np.uint8)
        bitmap[(part.part - 1) * len(bits):part.part * len(bits)] = bits
    lengths = sorted(r.words for r in rare.select("words").distinct().collect()) or [min_tile]

    texts = scratch.keep(docs.select(F.col(text_col).alias("text")).mapInArrow(
        _texts_with_seeds(bitmap, lengths), "row long, text string, seeds array<long>"))
    pairs = texts.select("row", F.explode("seeds").alias("seed")).join(rare, "seed").select("row", "item").distinct()
    found = pairs.join(texts.select("row", "text"), "row").join(items, "item").select("text", "item_text", "ids").mapInArrow(
        _coverage(min_tile, min_coverage), "text string, item_id long, coverage double, matched_words int, longest_match int")
    return scratch.keep(found.select(F.sha2("text", 256).alias("digest"), *found.columns[1:]).distinct())


def without_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that cover no benchmark item, with all their columns."""
    found = leaks(docs, benchmark, text_col).select("digest").distinct()
    return docs.join(found, F.sha2(docs[text_col], 256) == found["digest"], "left_anti")


def leaked_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every pair of a document and a ``benchmark`` item that it gives away."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    found = leaks(docs, spark.read.parquet(f"{root}/benchmark.parquet"))
    return docs.select("doc_id", F.sha2("text", 256).alias("digest")).join(found, "digest").drop("digest")
