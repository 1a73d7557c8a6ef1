"""Top-k search against a comparison of every pair."""

import math

import numpy as np

from geomart.llm import topk


def plain(rows, k=20):
    vectors = [(i, [math.floor(64 * float(x)) for x in v]) for i, v in rows
               if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for q, a in vectors:
        if q % 20 == 0:
            scored = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in vectors if i != q)[:k]
            out += [(q, r + 1, i, -s) for r, (s, i) in enumerate(scored)]
    return sorted(out)


def test_matches_all_pairs(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(topk, "QUERY_BLOCK", 5)
    monkeypatch.setattr(topk, "ROW_BLOCK", 70)
    rng = np.random.default_rng(0)
    rows = [(i, [float(np.float32(x)) for x in rng.normal(0, 0.2, 8)]) for i in range(300)]
    rows += [(i, rows[40][1]) for i in range(300, 340)]  # ties
    rows += [(340, None), (341, [1.0, None]), (342, [float("nan")] * 8), (343, [float("inf")] * 8), (None, rows[0][1]), (344, []), (7, rows[3][1]), (7, rows[3][1])]
    path = str(tmp_path / "embeddings.parquet")
    spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, score int").write.parquet(path)
    got = sorted(tuple(r) for r in topk.nearest_embeddings(spark, str(tmp_path)).collect())
    assert got == plain(rows)


def test_fewer_candidates_than_k(spark):
    df = spark.createDataFrame([(0, [1]), (1, [2]), (2, [2])], "id long, vector array<bigint>")
    assert [tuple(r) for r in topk.top_k(df.where("id = 0"), df, 20).orderBy("rank").collect()] == [(0, 1, 1, 2), (0, 2, 2, 2)]
    assert topk.top_k(df.limit(0), df, 3).count() == 0 and topk.top_k(df, df.limit(0), 3).count() == 0
