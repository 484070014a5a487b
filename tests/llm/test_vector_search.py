"""Hard negatives and nearest neighbours, held against comparing all vectors."""

import itertools

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from gridlake.llm import graph_search, hard_negatives
from gridlake.llm.storage import Scratch

SCHEMA = "vec_id long, label int, embedding array<double>, score string, rank int"  # the last two clash with results
ODD = [(900, 1, None), (910, 1, [0.0] * 16), (920, 1, [float("nan")] * 16), (930, 1, [None] * 16), (940, 1, []), (None, 1, [1.0] * 16)]


def clustered(rng, n=600, clusters=12, d=16):
    centres = rng.normal(size=(clusters, d)) * 2
    rows = centres[rng.integers(0, clusters, n)] + rng.normal(size=(n, d)) * 0.3
    rows[5:25] = rows[4]  # one vector many times
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def table(spark, rows, labels):
    records = [(k, None if k == 77 else int(c), v.tolist()) for k, (v, c) in enumerate(zip(rows, labels))] + ODD
    return spark.createDataFrame([(*r, "x", 1) for r in records], SCHEMA)


def test_the_curve_visits_neighbouring_cells():
    for dimensions, bits in ((2, 3), (3, 2), (4, 2)):
        cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
        keys = hard_negatives.hilbert_keys(cells, bits)
        path = cells[sorted(range(len(cells)), key=keys.__getitem__)]
        assert len(set(keys)) == len(cells) and (np.abs(np.diff(path, axis=0)).sum(1) == 1).all()


def test_hard_negatives_match_all_comparisons(spark):
    rng = np.random.default_rng(1)
    rows, labels = clustered(rng), rng.integers(0, 4, 600)
    found = hard_negatives.mine_hard_negatives(table(spark, rows, labels), F.col("vec_id") % 20 == 0)
    whole = {k: np.floor(256 * v) for k, v in enumerate(rows) if k != 77} | {910: np.zeros(16)}
    label = {k: int(c) for k, c in enumerate(labels)} | {910: 1}
    want = set()
    for a in [k for k in whole if k % 20 == 0]:
        order = sorted((-int(whole[a] @ v), k) for k, v in whole.items() if k != a)
        for score, p in [x for x in order if label[x[1]] == label[a]][:5]:
            others = [x for x in order if label[x[1]] != label[a] and 80 * -score <= 100 * -x[0] <= 100 * -score][:5]
            want |= {(a, p, rank, k, -score, -s) for rank, (s, k) in enumerate(others, 1)}
    assert found.count() == len(want) and set(map(tuple, found.collect())) == want
    assert hard_negatives.mine_hard_negatives(table(spark, rows, labels).limit(0), F.lit(True)).count() == 0


def test_zone_maps_spare_most_blocks():
    rng = np.random.default_rng(2)
    rows = clustered(rng, 4000)
    keys = hard_negatives.hilbert_keys(np.clip(np.floor((rows * 4 / 4 + 0.5) * 16), 0, 15), 4)
    blocks = np.array_split(rows[sorted(range(len(rows)), key=keys.__getitem__)], 80)
    low, high = np.array([b.min(0) for b in blocks]), np.array([b.max(0) for b in blocks])
    anchor = rows[0]
    bound = np.maximum(anchor, 0) @ high.T + np.minimum(anchor, 0) @ low.T
    assert (bound >= [(b @ anchor).max() - 1e-9 for b in blocks]).all()
    assert (bound >= 0.95).mean() < 0.5


def test_neighbours_are_found_and_ordered(spark):
    rng = np.random.default_rng(3)
    rows = clustered(rng) * rng.uniform(0.5, 2, (600, 1))  # lengths differ, so the largest product isn't the smallest angle
    rows[5:25] = rows[4]
    found = {}
    for r in graph_search.nearest_neighbours(table(spark, rows, np.zeros(600)), F.col("vec_id") % 10 == 0).collect():
        found.setdefault(r.query_id, []).append((r["rank"], -r.score, r.vec_id))
    assert found.keys() == set(range(0, 600, 10))
    hits = 0
    for query, got in found.items():
        order = sorted((-float(rows[query] @ v), k) for k, v in enumerate(rows) if k != query)[:20]
        assert [rank for rank, _, _ in sorted(got)] == list(range(1, 21)) and sorted(got) == sorted(got, key=lambda g: (round(g[1], 12), g[2]))
        assert all(abs(-s - float(rows[query] @ rows[k])) < 1e-12 for _, s, k in got)
        hits += len({k for _, k in order} & {k for _, _, k in got})
    assert hits >= 0.95 * 20 * len(found)


def test_few_vectors_have_few_neighbours(spark):
    few = spark.createDataFrame([(1, [1.0, 0.0]), (2, [1.0]), (2, [1.0]), (3, [-1.0, 0.5])], "vec_id long, embedding array<double>")
    found = graph_search.nearest_neighbours(few, F.col("vec_id") == 1).collect()
    assert [tuple(r) for r in sorted(found, key=lambda r: r["rank"])] == [(1, 1, 2, 1.0), (1, 2, 3, -1.0)]
    assert graph_search.nearest_neighbours(few.limit(0), F.lit(True)).count() == 0


def test_large_rows_are_stored_in_small_row_groups(spark):
    """A reader decodes a row group at most, so its memory doesn't grow with the table."""
    scratch = Scratch(spark, "large-rows")
    wide = spark.range(0, 50, 1, 1).select("id", F.array_repeat(F.lit(0.5), 1000).alias("v"))
    kept = scratch.keep(wide, rows_at_once=8)
    files = [pq.ParquetFile(f.removeprefix("file://")) for f in kept.inputFiles()]
    sizes = [f.metadata.row_group(k).num_rows for f in files for k in range(f.metadata.num_row_groups)]
    assert sum(sizes) == kept.count() == 50
    assert max(sizes) <= 8
