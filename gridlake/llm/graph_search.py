"""Nearest neighbours by largest inner product, through graphs of bounded degree.

All vectors are dealt over shards of bounded size, each with a graph of its own.
A vector joins the graph where a greedy search for it ends: of the neighbours
that the search proposes, one is left out if it lies much closer to a kept
neighbour than to the vector, so edges lead in different directions.  A query
walks through every shard's graph with a beam of its best finds, always going on
from the best one not yet left.  The finds are scored on the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlake.llm.storage import Scratch

# Vectors per shard at most about, queries that one task searches for at a time.
SHARD_VECTORS, PACK_QUERIES = 8192, 1024
# Edges of a vector; beam while building and while searching.
DEGREE, BUILD_BEAM, BEAM = 32, 64, 128
# An edge goes if a kept neighbour is nearer to its end by this factor than the vector itself.
RELAXED = 1.2


def sphere(vectors: np.ndarray) -> np.ndarray:
    """One further dimension that makes all vectors equally long.

    It changes no inner product with a query that is 0 there, and among vectors
    of one length the largest inner product is the smallest distance.
    """
    vectors = vectors / np.abs(vectors).max()
    square = (vectors**2).sum(1)
    return np.column_stack([vectors, np.sqrt(np.maximum(square.max() - square, 0))]).astype(np.float32)


def beam_search(points: np.ndarray, edges: np.ndarray, queries: np.ndarray, width: int) -> np.ndarray:
    """The points that each query finds from point 0 on, nearest first; -1 where it finds fewer than ``width``."""
    n = len(queries)
    seen = np.zeros((n, len(points)), bool)
    seen[:, 0] = True
    beam, near, left = np.full((n, width), -1), np.full((n, width), -np.inf, np.float32), np.ones((n, width), bool)
    beam[:, 0], near[:, 0], left[:, 0] = 0, queries @ points[0], False
    active = np.arange(n)
    while len(active):
        place = np.where(left[active], -np.inf, near[active]).argmax(1)
        going = ~left[active, place]
        active, place = active[going], place[going]
        left[active, place] = True
        found = edges[beam[active, place]]
        new = (found >= 0) & ~seen[active[:, None], found]
        rows, columns = np.nonzero(new)
        seen[active[rows], found[rows, columns]] = True
        score = np.full(found.shape, -np.inf, np.float32)
        score[rows, columns] = np.einsum("ij,ij->i", points[found[rows, columns]], queries[active[rows]])
        all_near = np.concatenate([near[active], score], 1)
        best = np.argpartition(-all_near, width - 1, axis=1)[:, :width]
        near[active] = np.take_along_axis(all_near, best, 1)
        beam[active] = np.take_along_axis(np.concatenate([beam[active], np.where(new, found, -1)], 1), best, 1)
        left[active] = np.take_along_axis(np.concatenate([left[active], ~new], 1), best, 1)
    return np.take_along_axis(beam, np.argsort(-near, axis=1, kind="stable"), 1)


def prune(points: np.ndarray, owners: np.ndarray, proposed: np.ndarray) -> np.ndarray:
    """At most DEGREE of each owner's proposed neighbours (-1: none), near ones in different directions."""
    proposed = np.where(proposed == owners[:, None], -1, proposed)
    order = np.argsort(proposed, axis=1)  # a point proposed twice counts once
    proposed = np.take_along_axis(proposed, order, 1)
    proposed[:, 1:][proposed[:, 1:] == proposed[:, :-1]] = -1
    ends = points[proposed]
    square = float(points[0] @ points[0])
    apart = np.where(proposed >= 0, 2 * (square - np.einsum("ijk,ik->ij", ends, points[owners])), np.inf)
    order = np.argsort(apart, axis=1)[:, :3 * DEGREE]
    proposed, apart = np.take_along_axis(proposed, order, 1), np.take_along_axis(apart, order, 1)
    ends = np.take_along_axis(ends, order[:, :, None], 1)
    between = 2 * (square - ends @ ends.transpose(0, 2, 1))
    waiting, kept = proposed >= 0, np.full((len(owners), DEGREE), -1)
    rows = np.arange(len(owners))
    for k in range(DEGREE):
        next_one = waiting.argmax(1)
        some = waiting[rows, next_one]
        if not some.any():
            break
        kept[some, k] = proposed[rows, next_one][some]
        waiting &= RELAXED**2 * between[rows, next_one] > apart
        waiting[rows, next_one] = False
    return kept


def build_graph(points: np.ndarray) -> np.ndarray:
    """Edges of each point, as a row of DEGREE point numbers or -1."""
    n = len(points)
    edges = np.full((n, DEGREE), -1)
    done = 1
    while done < n:
        new = np.arange(done, min(n, 2 * done + DEGREE, done + 1024))
        # What joins at the same time can't be found in the graph yet, so it is compared directly.
        mates = points[new] @ points[new].T
        close = new[np.argpartition(-mates, min(DEGREE, len(new)) - 1, axis=1)[:, :DEGREE]]
        found = beam_search(points[:new[-1] + 1], edges, points[new], BUILD_BEAM)
        for a in range(0, len(new), 256):
            edges[new[a:a + 256]] = prune(points, new[a:a + 256], np.concatenate([found, close], 1)[a:a + 256])
        # Every edge leads back as well, as long as its end has room or prefers it.
        source, column = np.nonzero(edges[new] >= 0)
        target, source = edges[new][source, column], new[source]
        nearness = np.einsum("ij,ij->i", points[target], points[source])
        order = np.lexsort((-nearness, target))
        target, source = target[order], source[order]
        ends, first, count = np.unique(target, return_index=True, return_counts=True)
        rank = np.arange(len(target)) - np.repeat(first, count)
        back = np.full((len(ends), 2 * DEGREE), -1)
        fits = rank < 2 * DEGREE
        back[np.repeat(np.arange(len(ends)), count)[fits], rank[fits]] = source[fits]
        for a in range(0, len(ends), 256):
            some = ends[a:a + 256]
            edges[some] = prune(points, some, np.concatenate([edges[some], back[a:a + 256]], 1))
        done = new[-1] + 1
    return edges


def _matrix(values: pa.Array, rows: int) -> np.ndarray:
    return np.asarray(values).reshape(rows, -1)


def _shard(rows: pa.Table) -> pa.Table:
    vectors = _matrix(rows["v"].combine_chunks().flatten(), len(rows))
    edges = build_graph(sphere(vectors))
    ids = rows["ids"].combine_chunks()
    return pa.table({"shard": pa.array([rows["shard"][0].as_py()], pa.int32()), "vectors": pa.array([vectors.ravel()]),
                     "edges": pa.array([edges.ravel().astype(np.int32)]), "ids": pa.array([ids.to_pylist()], pa.list_(pa.list_(pa.int64())))})


def _search(k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch.column(name)[i].values for name in ("ids", "vectors", "edges", "queries", "query_vectors")}
                vectors, queries = _matrix(row["vectors"], len(row["ids"])), _matrix(row["query_vectors"], len(row["queries"]))
                points, asked = sphere(vectors), queries / np.abs(queries).max(1, keepdims=True)
                asked = np.column_stack([asked, np.zeros(len(asked))]).astype(np.float32)
                found = beam_search(points, _matrix(row["edges"], len(vectors)), asked, max(BEAM, 2 * k))
                of_query, place = np.nonzero(found >= 0)
                point = found[of_query, place]
                score = np.einsum("ij,ij->i", vectors[point], queries[of_query])
                # Each point stands for all rows that hold its vector.
                copies = row["ids"].value_lengths().to_numpy()
                first = np.cumsum(copies) - copies
                repeat = copies[point]
                within = np.arange(repeat.sum()) - np.repeat(np.cumsum(repeat) - repeat, repeat)
                ids = row["ids"].flatten().to_numpy()[np.repeat(first[point], repeat) + within]
                of_query, score = np.repeat(of_query, repeat), np.repeat(score, repeat)
                query = row["queries"].to_numpy()[of_query]
                other = ids != query
                of_query, query, ids, score = (a[other] for a in (of_query, query, ids, score))
                order = np.lexsort((ids, -score, of_query))
                begin = np.searchsorted(of_query[order], np.arange(len(queries)))
                order = order[np.arange(len(order)) - begin[of_query[order]] < k]
                yield pa.RecordBatch.from_arrays([pa.array(a[order]) for a in (query, ids, score)], ["query", "found", "score"])
    return search


def nearest_neighbours(vectors: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding", *,
                       k: int = 20) -> DataFrame:
    """The ``k`` rows found with the largest inner product with each query, itself left out.

    Returns ``query_id, rank`` (from 1), ``vec_id`` (named as ``id_col``) and
    ``score``, in double precision; of equal scores the smaller id comes first.
    The search is approximate: it misses a few percent of the true neighbours of
    vectors without any structure, and fewer otherwise.  Rows with a null id, and
    vectors that are null, empty, zero or hold a null or non-finite component,
    take no part.  A shorter vector counts as filled up with zeros.  Of rows that
    repeat an id, one counts.  With fewer than ``k`` others, all are returned.
    """
    scratch = Scratch(vectors.sparkSession, "graph-search")
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.coalesce(is_query, F.lit(False)).alias("asks"),
                          F.col(vector_col).cast("array<double>").alias("v"))
    rows = rows.where(F.col("id").isNotNull() & finite & F.exists("v", lambda x: x != 0))
    width, n = rows.agg(F.coalesce(F.max(F.size("v")), F.lit(1)), F.count("*")).first()
    rows = rows.withColumn("v", F.concat("v", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("v"))))
    rows = scratch.keep(rows.groupBy("id").agg(F.max(F.struct("asks", "v")).alias("x")).select("id", "x.*"))
    # Rows with equal vectors are one point.  No query can ask for more of them than these.
    same = Window.partitionBy("v").orderBy("id")
    points = rows.withColumn("n", F.row_number().over(same)).where(F.col("n") <= k + 1).groupBy("v").agg(
        F.sort_array(F.collect_list("id")).alias("ids"))
    shards = -(-n // SHARD_VECTORS) or 1
    index = scratch.keep(points.withColumn("shard", F.pmod(F.xxhash64("v"), F.lit(shards)).cast("int")).groupBy("shard").applyInArrow(
        _shard, "shard int, vectors array<double>, edges array<int>, ids array<array<long>>"))

    asking = rows.where("asks")
    packs = -(-asking.count() // PACK_QUERIES) or 1
    packed = asking.groupBy(F.pmod(F.xxhash64("id"), F.lit(packs)).alias("pack")).agg(
        F.collect_list("id").alias("queries"), F.flatten(F.collect_list("v")).alias("query_vectors"))
    # The queries are a stated set: each pack of them meets each shard once.
    found = packed.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).join(index, "shard").mapInArrow(
        _search(k), "query long, found long, score double")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "found")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        F.col("query").alias("query_id"), "rank", F.col("found").alias(id_col), "score")


def vector_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest of all ``embeddings`` for every twentieth of them."""
    return nearest_neighbours(spark.read.parquet(f"{root}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
