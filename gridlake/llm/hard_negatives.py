"""Hard negatives: rows of another label that are nearly as close to an anchor as its positives.

All rows are stored in the order of a Hilbert curve through their vectors, in
blocks of rows that lie close together.  A block is one row of a Parquet table:
beside its vectors it holds their smallest and largest value in every dimension.
These zone maps are read alone first.  Interval arithmetic on them bounds the
scores that an anchor can have with a block's rows, and only blocks whose bounds
meet one of the anchor's score windows are read for it.  The bounds are safe, so
the result is that of comparing every anchor with every row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlake.llm.storage import Scratch

# Rows per block, zone maps that one task compares with a pack of anchors, and anchors per pack.
BLOCK_ROWS, PAGE_ZONES, PACK_ANCHORS = 1024, 1024, 1024
# Blocks, or packs of anchors, that a task decodes at once: each may take a megabyte.
ROWS_AT_ONCE = 8
# Tasks that meetings of anchors and zone maps are dealt over.
MOST_TASKS = 2000
# Cells of the curve per dimension, as a power of two.
CELL_BITS = 4

_BLOCK = ("block long, ids array<long>, labels array<long>, asks array<boolean>, vectors array<double>, "
          "low array<double>, high array<double>, least_label long, most_label long")
_ANCHORS = "ids array<long>, labels array<long>, vectors array<double>, least array<double>, most array<double>"


def hilbert_keys(cells: np.ndarray, bits: int) -> list[bytes]:
    """Place of each cell on a Hilbert curve, as bytes that sort in its order.

    ``cells`` has a row of unsigned coordinates below 2**bits for each point.
    Cells that follow each other on the curve share a side.
    """
    x = cells.T.astype(np.uint32)
    for level in range(bits - 1, 0, -1):
        below = np.uint32((1 << level) - 1)
        for axis in x:
            upper = (axis >> np.uint32(level)) & np.uint32(1) == 1
            # In the upper half the first axis is mirrored; else it changes places with this one.
            swap = np.where(upper, 0, (x[0] ^ axis) & below).astype(np.uint32)
            x[0] ^= np.where(upper, below, swap)
            axis ^= swap
    for k in range(1, len(x)):
        x[k] ^= x[k - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where((x[-1] >> np.uint32(level)) & np.uint32(1) == 1, (1 << level) - 1, 0).astype(np.uint32)
    x ^= turn
    planes = [(x >> np.uint32(level)) & np.uint32(1) for level in range(bits - 1, -1, -1)]
    return [row.tobytes() for row in np.packbits(np.concatenate(planes).T.astype(np.uint8), axis=1)]


def _curve_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        v = np.asarray(batch.column("v").flatten()).reshape(len(batch), -1)
        spread = np.sqrt((v**2).mean(1, keepdims=True))  # about one in each dimension after division
        cells = np.floor((v / np.where(spread > 0, spread, 1) / 4 + 0.5) * (1 << CELL_BITS))
        keys = hilbert_keys(np.clip(cells, 0, (1 << CELL_BITS) - 1), CELL_BITS)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys, pa.binary())], [*batch.schema.names, "key"])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows in the curve's order, as one row for each block."""
    number, waiting = TaskContext.get().partitionId() << 32, []

    def block(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.sort_by("id")  # so that the first of equal scores has the smallest id
        v = np.asarray(rows["v"].combine_chunks().flatten()).reshape(len(rows), -1)
        labels = rows["label"].to_numpy()
        return _one_row({"block": number, "ids": rows["id"].to_numpy(), "labels": labels, "asks": rows["asks"].to_numpy(),
                         "vectors": v.ravel(), "low": v.min(0), "high": v.max(0),
                         "least_label": int(labels.min()), "most_label": int(labels.max())})

    for batch in batches:
        waiting.append(batch)
        while sum(map(len, waiting)) >= BLOCK_ROWS:
            rows = pa.Table.from_batches(waiting)
            yield block(rows.slice(0, BLOCK_ROWS))
            number, waiting = number + 1, rows.slice(BLOCK_ROWS).to_batches()
    if sum(map(len, waiting)):
        yield block(pa.Table.from_batches(waiting))


def _one_row(values: dict) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([v]) for v in values.values()], list(values))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Each row as numpy arrays; vectors get a row of their own for each id."""
    for batch in batches:
        for k in range(len(batch)):
            values = {name: batch.column(name)[k] for name in batch.schema.names}
            row = {name: np.asarray(v.values) if isinstance(v, pa.ListScalar) else v.as_py() for name, v in values.items()}
            for name, of in (("vectors", "ids"), ("least", "ids"), ("most", "ids"), ("block_vectors", "block_ids")):
                if name in row:
                    row[name] = row[name].reshape(len(row[of]), -1)
            yield row


def _best(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest allowed scores of each row, and the columns that hold them; of equal ones the first."""
    n = scores.shape[1]
    ranked = np.where(allowed, scores * n - np.arange(n), -np.inf)
    columns = np.argpartition(-ranked, min(k, n) - 1, axis=1)[:, :k]
    rows = np.arange(len(scores))[:, None]
    return np.where(np.isfinite(ranked[rows, columns]), scores[rows, columns], -np.inf), columns


def _home_anchors(k: int):
    """The anchors of each block, and the k-th best positive score found in the block itself."""
    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            asks = row["asks"].astype(bool)
            if asks.any():
                v, ids, labels = row["vectors"], row["ids"], row["labels"]
                positive = (labels[asks][:, None] == labels) & (ids[asks][:, None] != ids)
                best, _ = _best(v[asks] @ v.T, positive, k)
                least = best.min(1) if best.shape[1] == k else np.full(len(best), -np.inf)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[asks]), pa.array(labels[asks]), pa.array(list(v[asks])),
                     pa.array(list(least[:, None])), pa.array([[np.inf]] * len(least))], ["id", "label", "v", "least", "most"])
    return anchors


def _choose_blocks(same_label: bool):
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            v, low, high = row["vectors"], *(row[c].reshape(len(row["blocks"]), -1) for c in ("low", "high"))
            up, down = np.maximum(v, 0), np.minimum(v, 0)
            highest, lowest = up @ high.T + down @ low.T, up @ low.T + down @ high.T
            label, first, last = row["labels"][:, None], row["first_labels"], row["last_labels"]
            useful = (first <= label) & (label <= last) if same_label else (first != label) | (last != label)
            meets = np.zeros_like(useful)
            for least, most in zip(row["least"].T, row["most"].T):
                meets |= (highest >= least[:, None]) & (lowest <= most[:, None]) & (least <= most)[:, None]
            for block, needed in zip(row["blocks"].tolist(), (useful & meets).T):
                if needed.any():
                    yield _one_row({"block": block, "ids": row["ids"][needed], "labels": row["labels"][needed],
                                    **{c: row[c][needed].ravel() for c in ("vectors", "least", "most")}})
    return choose


def _read_blocks(same_label: bool, k: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            scores = row["vectors"] @ row["block_vectors"].T
            allowed = (row["labels"][:, None] == row["block_labels"]) == same_label
            allowed &= row["ids"][:, None] != row["block_ids"]
            for window, (least, most) in enumerate(zip(row["least"].T, row["most"].T)):
                best, columns = _best(scores, allowed & (scores >= least[:, None]) & (scores <= most[:, None]), k)
                anchor, place = np.nonzero(best > -np.inf)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["ids"][anchor]), pa.array(np.full(len(anchor), window, np.int32)),
                     pa.array(row["block_ids"][columns[anchor, place]]), pa.array(best[anchor, place].astype(np.int64))],
                    ["anchor", "window", "found", "score"])
    return read


def _search(anchors: DataFrame, blocks: DataFrame, same_label: bool, k: int, scratch: Scratch) -> DataFrame:
    """The k best rows of the same or another label in each anchor's windows [least, most] of scores."""
    packs, pages = (-(-t.count() // most) or 1 for t, most in ((anchors, PACK_ANCHORS), (blocks, PAGE_ZONES)))
    packed = anchors.groupBy(F.pmod(F.xxhash64("id"), F.lit(packs)).alias("pack")).agg(
        F.collect_list("id").alias("ids"), F.collect_list("label").alias("labels"),
        *[F.flatten(F.collect_list(c)).alias(n) for c, n in (("v", "vectors"), ("least", "least"), ("most", "most"))])
    zones = blocks.groupBy(F.pmod(F.xxhash64("block"), F.lit(pages)).cast("int").alias("page")).agg(
        F.collect_list("block").alias("blocks"), F.collect_list("least_label").alias("first_labels"),
        F.collect_list("most_label").alias("last_labels"), *[F.flatten(F.collect_list(c)).alias(c) for c in ("low", "high")])
    # The anchors are a stated set of queries: each pack meets each page of zone maps once.  One such
    # meeting may choose all blocks of the page, so meetings are dealt over tasks.
    meetings = packed.withColumn("page", F.explode(F.sequence(F.lit(0), F.lit(pages - 1)))).join(zones, "page")
    chosen = scratch.keep(meetings.repartition(min(packs * pages, MOST_TASKS), "pack", "page").drop("page", "pack").mapInArrow(
        _choose_blocks(same_label), f"block long, {_ANCHORS}"), ROWS_AT_ONCE)
    found = chosen.join(blocks.select("block", *[F.col(c).alias(f"block_{c}") for c in ("ids", "labels", "vectors")]), "block")
    best = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "found")
    return scratch.keep(found.mapInArrow(_read_blocks(same_label, k), "anchor long, window int, found long, score long")
                        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k))


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", label_col: str = "label",
                        vector_col: str = "embedding", *, scale: int = 256, positives: int = 5, negatives: int = 5,
                        least_percent: int = 80) -> DataFrame:
    """For each anchor and each of its best positives, the best rows of other labels that score nearly as high.

    Every component is multiplied by ``scale`` and rounded down; a score is the
    inner product of two such vectors, which has to stay below 2**40.  Higher
    scores come first, and smaller ids among equal ones.  An anchor's positives
    are its first ``positives`` other rows of the same label.  Its negatives for
    a positive are the first ``negatives`` rows of other labels that score no
    higher than the positive, and at least ``least_percent`` of its score.

    Returns ``anchor_id, positive_id, rank`` (from 1), ``negative_id,
    positive_score, negative_score``.  Rows with a null id or label, and vectors
    that are null, empty or hold a null or non-finite component, take no part.  A
    shorter vector counts as filled up with zeros.  A row with an anchor's id is
    none of its partners; an id that several anchor rows repeat is one anchor.
    An anchor without positives or negatives has no rows.
    """
    scratch = Scratch(vectors.sparkSession, "hard-negatives")
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                          F.coalesce(is_anchor, F.lit(False)).alias("asks"), F.col(vector_col).cast("array<double>").alias("v"))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("v") > 0) & finite)
    width = rows.agg(F.max(F.size("v"))).first()[0] or 1
    rows = rows.withColumn("v", F.concat(F.transform("v", lambda x: F.floor(x * scale).cast("double")),
                                         F.array_repeat(F.lit(0.0), F.lit(width) - F.size("v"))))
    ordered = rows.mapInArrow(_curve_order, "id long, label long, asks boolean, v array<double>, key binary")
    blocks = scratch.keep(ordered.repartitionByRange("key", "id").sortWithinPartitions("key", "id").drop("key")
                          .mapInArrow(_blocks, _BLOCK), ROWS_AT_ONCE)

    anchors = scratch.keep(blocks.mapInArrow(
        _home_anchors(positives), "id long, label long, v array<double>, least array<double>, most array<double>"
    ).groupBy("id").agg(F.min(F.struct("label", "v", "least", "most")).alias("x")).select("id", "x.*"))
    partners = _search(anchors, blocks, True, positives, scratch).select(
        "anchor", F.col("found").alias("positive_id"), F.col("score").alias("positive_score"), (F.col("rank") - 1).alias("window"))

    def of_window(k: int, column: Column, missing: float) -> Column:
        return F.coalesce(F.max(F.when(F.col("window") == k, column)).cast("double"), F.lit(missing))

    least = F.ceil(F.col("positive_score") * least_percent / F.lit(100))
    windows = partners.groupBy(F.col("anchor").alias("id")).agg(
        F.array(*[of_window(k, least, float("inf")) for k in range(positives)]).alias("least"),
        F.array(*[of_window(k, F.col("positive_score"), float("-inf")) for k in range(positives)]).alias("most"))
    found = _search(anchors.drop("least", "most").join(windows, "id"), blocks, False, negatives, scratch)
    return found.join(partners, ["anchor", "window"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("found").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))


def vector_hard_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives for every hundredth of all ``embeddings``, a seventh of which change their label."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_hard_negatives(vectors.withColumn("label", label), F.col("vec_id") % 100 == 0)
