"""Near-duplicate vectors by product quantisation.

Every vector lies in the inverted list of its nearest coarse centroid, with its
residual stored as one code per subspace.  Of two vectors close enough to link,
at least one lies within half that distance of the border between their lists,
whatever the direction in which they differ.  So each vector is a query in all
lists whose border is that near, and every link is met from one side or both.
A query estimates distances by table look-up, and confirms what is near on the
full vectors in double precision.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.llm.components import connected_components
from gridlake.llm.storage import Scratch

MIN_COSINE = 0.95
# Vectors that the index is fitted on, at most about; codes per subspace; dimensions per subspace.
FIT_VECTORS, CODES, SUBSPACE = 8192, 64, 8
# Vectors aimed at per list, and in a block that one task compares with another.
LIST_VECTORS, BLOCK_VECTORS, MAX_LISTS = 1000, 2000, 1024


def _kmeans(points: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 8) -> np.ndarray:
    centres = points[rng.choice(len(points), min(k, len(points)), replace=False)].copy()
    for _ in range(rounds):
        near = _distances(points, centres).argmin(1)
        for c in np.unique(near):
            centres[c] = points[near == c].mean(0)
    return centres


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances, never below zero."""
    return np.maximum((a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T, 0)


class Index:
    """Coarse centroids and the codebooks of residuals, fitted on a sample."""

    def __init__(self, sample: np.ndarray, lists: int):
        rng = np.random.default_rng(5)
        self.centroids = _kmeans(sample, lists, rng)
        rest = sample - self.centroids[_distances(sample, self.centroids).argmin(1)]
        self.cuts = list(range(0, sample.shape[1], SUBSPACE))
        self.books = [_kmeans(rest[:, c:c + SUBSPACE], CODES, rng, 5) for c in self.cuts]

    def encode(self, rest: np.ndarray) -> np.ndarray:
        return np.stack([_distances(rest[:, c:c + SUBSPACE], book).argmin(1).astype(np.uint8)
                         for c, book in zip(self.cuts, self.books)], 1)

    def decode(self, codes: np.ndarray) -> np.ndarray:
        return np.concatenate([book[codes[:, k]] for k, book in enumerate(self.books)], 1)

    def estimates(self, queries: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Distances from queries (less the list's centroid) to coded vectors, by table look-up."""
        total = np.zeros((len(queries), len(codes)), np.float32)
        for k, (c, book) in enumerate(zip(self.cuts, self.books)):
            total += _distances(queries[:, c:c + SUBSPACE], book).astype(np.float32)[:, codes[:, k]]
        return np.sqrt(total)


def _matrix(vectors: pa.Array) -> np.ndarray:
    flat = np.asarray(vectors.flatten(), np.float64)
    return flat.reshape(len(vectors), -1) if len(vectors) else flat.reshape(0, 1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.sqrt((vectors**2).sum(1, keepdims=True))


def _spanning(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links that join what ``linked`` joins, one per row and column at most."""
    rows, columns = np.flatnonzero(linked.any(1)), np.flatnonzero(linked.any(0))
    if not len(rows):
        return
    linked = linked[np.ix_(rows, columns)]
    a, b, top = left[rows].copy(), right[columns].copy(), np.iinfo(np.int64).max
    while True:
        low_a = np.minimum(a, np.where(linked, b, top).min(1))
        low_b = np.minimum(b, np.where(linked, low_a[:, None], top).min(0))
        if (low_a == a).all() and (low_b == b).all():
            break
        a, b = low_a, low_b
    yield from zip(left[rows].tolist(), a.tolist())
    yield from zip(right[columns].tolist(), b.tolist())


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", *,
                           min_cosine: float = MIN_COSINE) -> DataFrame:
    """Link vectors with a cosine of at least ``min_cosine`` and group them.

    Returns ``vec_id`` (named as ``id_col``), ``n_links`` (other rows linked
    directly), ``component_id`` (smallest id reachable, itself included) and
    ``kept`` (true for that row).  Null, empty and zero vectors, vectors with a
    null or non-finite component link with nothing, and vectors link with those
    of their own length only.  Rows that repeat an id are separate copies in the counts.
    The lists probed leave out no link, and codes are rejected only beyond
    their own error, so the result is that of comparing all pairs.
    """
    spark, scratch = vectors.sparkSession, Scratch(vectors.sparkSession, "vector-dedup")
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("v"))
    if rows.schema["v"].dataType.simpleString() != "array<float>":
        rows = rows.withColumn("v", F.col("v").cast("array<double>"))
    vector = rows.schema["v"].dataType.simpleString()
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(F.col("id").isNotNull() & finite & F.exists("v", lambda x: x != 0))
    width = usable.agg(F.max(F.size("v"))).first()[0]
    alone = rows.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"),
                        F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    if width is None:
        return alone

    def filled(table: DataFrame) -> DataFrame:
        """Shorter vectors filled up with zeros; ``size`` keeps the lengths apart."""
        zeros = F.array_repeat(F.lit(0).cast(vector[6:-1]), F.greatest(F.lit(width) - F.size("v"), F.lit(0)))
        return table.withColumn("size", F.size("v")).withColumn("v", F.concat("v", zeros))

    # Equal vectors count as one, with a weight.
    classes = scratch.keep(filled(usable).groupBy("size", "v").agg(F.min("id").alias("node"), F.count("*").alias("weight")))
    n = classes.count()
    sample = classes.where(F.pmod(F.xxhash64("v"), F.lit(1_000_003)) < 1_000_003 * min(1.0, FIT_VECTORS / n))
    fitted = _unit(np.array([r.v for r in sample.select("v").collect()] or [classes.first().v]))
    index = Index(fitted, max(1, min(MAX_LISTS, n // LIST_VECTORS)))
    reach = math.sqrt(max(0.0, 2 - 2 * min_cosine)) + 1e-6

    # Each vector is stored once, and copied only on its way to the lists it probes.
    placed = scratch.keep(classes.mapInArrow(_placer(index, reach), (
        f"size int, node long, weight long, v {vector}, home int, probes array<int>, codes binary, error double")))
    sizes = placed.select("size", "home", F.explode("probes").alias("list")).groupBy("size", "list").agg(
        F.ceil(F.count("*") / BLOCK_VECTORS).cast("int").alias("asking"),
        F.greatest(F.ceil(F.count_if(F.col("home") == F.col("list")) / BLOCK_VECTORS), F.lit(1)).cast("int").alias("holding"))
    sizes = F.broadcast(sizes)  # at most MAX_LISTS rows for each length of vectors
    # Each block of queries meets each block of the vectors at home in the list.
    queries = placed.select("size", "node", "weight", "v", "home", F.explode("probes").alias("list")).join(sizes, ["size", "list"]).withColumns({
        "block": F.pmod(F.xxhash64("node"), "asking").cast("int"),
        "other": F.explode(F.sequence(F.lit(0), F.col("holding") - 1))})
    stored = placed.withColumn("list", F.col("home")).join(sizes, ["size", "list"]).withColumns({
        "other": F.pmod(F.xxhash64("node"), "holding").cast("int"),
        "block": F.explode(F.sequence(F.lit(0), F.col("asking") - 1))})
    keys = ["size", "list", "block", "other"]
    found = scratch.keep(queries.select(*keys, "node", "weight", "v", "home").groupBy(*keys).cogroup(
        stored.select(*[F.col(c).alias(c) for c in (*keys, "node", "weight", "v", "probes", "codes", "error")])
        .groupBy(*keys)).applyInArrow(_comparer(index, reach, min_cosine), "node long, links long, reached long"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found.where("reached is not null").select(
        F.col("node").alias("a"), F.col("reached").alias("b")), scratch)
    result = classes.join(links, "node", "left").join(groups.withColumnRenamed("id", "node"), "node", "left").select(
        "size", "v", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"))
    component = F.coalesce("component_id", "id")
    return filled(rows).join(result, ["size", "v"], "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept"))


def _placer(index: Index, reach: float):
    """Each vector with the list that stores it, ``home``, and all lists to probe, that one included."""
    apart = np.sqrt(_distances(index.centroids, index.centroids))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = _unit(_matrix(batch.column("v")))
            for a in range(0, len(units), 1000):
                part = units[a:a + 1000]
                distance = _distances(part, index.centroids)
                nearest = distance.argmin(1)
                # Distance to the plane midway between the vector's centroid and each other one.
                border = (distance - distance.min(1)[:, None]) / np.maximum(2 * apart[nearest], 1e-9)
                border[np.arange(len(part)), nearest] = 0
                near, lists = np.nonzero(border <= reach / 2)
                rest = part - index.centroids[nearest]
                codes = index.encode(rest)
                error = np.sqrt(((rest - index.decode(codes))**2).sum(1))
                begin = np.searchsorted(near, np.arange(len(part) + 1)).astype(np.int32)
                some = batch.slice(a, len(part))
                yield pa.RecordBatch.from_arrays(
                    [*(some.column(c) for c in ("size", "node", "weight", "v")), pa.array(nearest.astype(np.int32)),
                     pa.ListArray.from_arrays(pa.array(begin), pa.array(lists.astype(np.int32))),
                     pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error)],
                    ["size", "node", "weight", "v", "home", "probes", "codes", "error"])
    return place


def _comparer(index: Index, reach: float, min_cosine: float):
    def compare(queries: pa.Table, stored: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if len(queries) and len(stored):
            a, b = (_unit(_matrix(t["v"].combine_chunks())) for t in (queries, stored))
            ids, others = queries["node"].to_numpy(), stored["node"].to_numpy()
            own_weight, weight, error = queries["weight"].to_numpy(), stored["weight"].to_numpy(), stored["error"].to_numpy()
            home, probes = queries["home"].to_numpy(), stored["probes"].combine_chunks()
            # Whether a stored vector asks in the query's list as well, and counts the link there.
            asks = np.zeros((len(b), len(index.centroids)), bool)
            asks[np.repeat(np.arange(len(b)), probes.value_lengths().to_numpy()), probes.flatten().to_numpy()] = True
            codes = np.frombuffer(b"".join(stored["codes"].to_pylist()), np.uint8).reshape(len(b), -1)
            centroid = index.centroids[queries["list"][0].as_py()]
            for k in range(0, len(a), 500):
                near = index.estimates(a[k:k + 500] - centroid, codes) <= reach + error + 1e-3
                near &= ids[k:k + 500, None] != others
                rows = np.flatnonzero(near.any(1))
                columns = np.flatnonzero(near.any(0))
                if not len(rows):
                    continue
                cosine = a[k:k + 500][rows] @ b[columns].T
                linked = near[np.ix_(rows, columns)] & (cosine >= min_cosine)
                count = linked @ weight[columns]
                out += [(i, n, None) for i, n in zip(ids[k:k + 500][rows].tolist(), count.tolist()) if n]
                unasked = linked & ~asks[np.ix_(columns, home[k:k + 500][rows])].T
                count = own_weight[k:k + 500][rows] @ unasked
                out += [(i, n, None) for i, n in zip(others[columns].tolist(), count.tolist()) if n]
                out += [(x, 0, y) for x, y in _spanning(linked, ids[k:k + 500][rows], others[columns])]
        columns = list(zip(*out)) or [(), (), ()]
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(("node", "links", "reached"), columns)})
    return compare


def vector_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all ``embeddings``."""
    return near_duplicate_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
