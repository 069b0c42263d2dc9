"""Nearest vectors of made-up tables, against a comparison with every vector."""

import numpy as np
from pyspark.sql import functions as F

from pipecheck.llm import nearest

SCHEMA = "vec_id long, embedding array<float>, rank string"


def brute_force(rows, k):
    rows = [(i, np.array(v, np.float64)) for i, v, _ in rows if v and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    out = {}
    for at, (i, q) in enumerate(rows):
        if i % 20 == 0:
            near = sorted((-float((q * v).sum()), j) for other, (j, v) in enumerate(rows) if other != at)[:k]
            out.setdefault(i, []).append([(j, -s) for s, j in near])
    return out


def found_by_query(df):
    out = {}
    for r in df.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


def test_recall_on_clusters_of_different_lengths(spark, monkeypatch):
    monkeypatch.setattr(nearest, "LEAF", 40)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(30, 16))
    x = (centres[rng.integers(0, 30, 3000)] + 0.4 * rng.normal(size=(3000, 16))) * rng.uniform(0.5, 2, (3000, 1))
    rows = [(i, [float(v) for v in np.float32(row)], "x") for i, row in enumerate(x)]
    found = found_by_query(nearest.nearest_vectors(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0))
    true = brute_force(rows, 20)
    assert found.keys() == true.keys() and all(len(f) == 20 for f in found.values())
    hits = sum(len({j for j, _ in found[i]} & {j for j, _ in true[i][0]}) for i in true)
    assert hits >= 0.9 * 20 * len(true)
    for i, near in found.items():
        assert near == sorted(near, key=lambda p: (-p[1], p[0]))


def test_copies_ties_and_unusable_vectors(spark, monkeypatch):
    monkeypatch.setattr(nearest, "REGION", 20)
    rows = [(i, [1.0, 0.0, 0.0], None) for i in range(300)]  # one vector fills most of the table
    rows += [(i, [float(i % 3), 1.0, -1.0], None) for i in range(300, 330)]
    rows += [(340, None, None), (360, [0.0, 0.0, 0.0], None), (380, [float("nan"), 1.0, 1.0], None), (400, [None, 1.0, 1.0], None), (420, [], None)]
    found = found_by_query(nearest.nearest_vectors(spark.createDataFrame(rows, SCHEMA).repartition(4), F.col("vec_id") % 20 == 0, k=5, target=1.0))
    true = brute_force(rows, 5)
    assert found == {i: near[0] for i, near in true.items()}


def test_repeated_row_and_small_tables(spark):
    rows = [(0, [1.0, 2.0], None), (0, [1.0, 2.0], None), (1, [3.0, 1.0], None)]
    found = nearest.nearest_vectors(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0)
    assert sorted((r.query_id, r.rank, r.vec_id, r.score) for r in found.collect()) == [(0, 1, 0, 5.0)] * 2 + [(0, 2, 1, 5.0)] * 2
    assert nearest.nearest_vectors(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 20 == 0).count() == 0
