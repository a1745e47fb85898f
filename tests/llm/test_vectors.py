"""Vector search against all cosines."""

import numpy as np
from pyspark.sql import functions as F

from sluice.llm.nearest_vectors import ByteIndexes, nearest_vectors


def test_radius_search_finds_every_code():
    codes = np.random.default_rng(2).integers(0, 256, (800, 4), "u1")
    index = ByteIndexes(codes)
    for radius in (0, 1, 3, 4, 7, 11, 12, 32):
        want = np.flatnonzero(np.bitwise_count(codes ^ codes[5]).sum(1) <= radius)
        assert index.within(codes[5], radius).tolist() == want.tolist()


def test_neighbours(spark, monkeypatch):
    monkeypatch.setattr("sluice.llm.nearest_vectors.INDEX_BLOCK", 700)
    rng = np.random.default_rng(4)
    x = rng.normal(size=(2000, 32)) + 2 * rng.normal(size=(20, 32))[np.arange(2000) % 20]
    x[100:140] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(5000, None), (5050, [0.0] * 32), (5100, [float("nan")] * 32), (5150, [None] * 32), (5200, [1.0]), (None, [1.0] * 32)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = {}
    for r in nearest_vectors(table, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert sorted(found) == list(range(0, 2000, 50))
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    hits = 0
    for q, near in found.items():
        cosine = unit @ unit[q]
        cosine[q] = -2
        assert len(near) == 5 and np.allclose([s for _, s in near], [cosine[i] for i, _ in near])
        hits += len({i for i, _ in near} & set(np.lexsort((np.arange(2000), -cosine.round(12)))[:5].tolist()))
    assert hits >= 0.9 * 5 * len(found)
    assert [i for i, _ in found[0]] == [100, 101, 102, 103, 104]
    assert nearest_vectors(table.where("vec_id < 3"), F.col("vec_id") == 0).count() == 2
    assert nearest_vectors(table.where("vec_id > 5000"), F.lit(True)).count() == 0
