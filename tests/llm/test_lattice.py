"""Lattice hashing against a comparison of every pair."""

import numpy as np

from geomart.llm import lattice


def save(spark, path, rows):
    spark.createDataFrame([(*r, 1, 2) for r in rows], "vec_id long, embedding array<float>, node long, component long").write.parquet(str(path / "embeddings.parquet"))
    return str(path)


def plain(rows, cosine=0.9):
    """Links per row, and the smallest id reachable, by comparing all pairs."""
    usable = [i for i, (_, v) in enumerate(rows) if v and all(x is not None and np.isfinite(x) for x in v) and any(v) and len(v) == 64]
    x = np.array([rows[i][1] for i in usable], np.float64)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = x @ x.T >= cosine
    np.fill_diagonal(linked, False)
    out = {i: (0, rows[i][0]) for i in range(len(rows))}
    label = np.array([rows[i][0] for i in usable])
    while True:
        new = np.minimum(label, np.where(linked, label[None, :], 2 ** 62).min(1))
        if (new == label).all():
            break
        label = new
    out |= {i: (int(linked[k].sum()), int(label[k])) for k, i in enumerate(usable)}
    return sorted((rows[i][0], n, c, rows[i][0] == c) for i, (n, c) in out.items())


def groups(rng, sizes, spread):
    out = []
    for size in sizes:
        middle = rng.normal(size=64)
        out += [middle + spread * rng.normal(size=64) for _ in range(size)]
    return [[float(np.float32(v)) for v in x] for x in out]


def test_groups_copies_and_odd_vectors(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(lattice, "BLOCK_ROWS", 40)  # also blocks of one cell
    monkeypatch.setattr(lattice, "UNRELATED", 30)
    rng = np.random.default_rng(3)
    vectors = groups(rng, [1] * 300 + [2] * 30 + [5] * 10 + [150], 0.1)
    vectors += [vectors[400]] * 30 + [[2.5 * x for x in vectors[5]], [-x for x in vectors[6]]]
    rows = list(enumerate(vectors, 10))
    rows += [(1, None), (2, [0.0] * 64), (3, [None] + [1.0] * 63), (4, [float("nan")] * 64), (5, [float("inf")] * 64), (6, []), (7, [1.0, 2.0]), (12, vectors[2])]
    got = sorted(tuple(r) for r in lattice.near_duplicate_embeddings(spark, save(spark, tmp_path, rows)).collect())
    assert got == plain(rows)


def test_finds_nearly_all_pairs_at_the_bound(spark):
    rng = np.random.default_rng(4)
    vectors = groups(rng, [2] * 1500, 0.33)  # cosines around 0.9
    want = plain(list(enumerate(vectors)))
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    got = {r.id: (r.n_links, r.component) for r in lattice.near_duplicates(df).collect()}
    total, found = sum(w[1] for w in want), sum(n for n, _ in got.values())
    assert total > 500 and 0.95 * total <= found <= total
    assert all(got[i][0] <= n for i, n, _, _ in want)


def test_plans_meet_the_asked_share():
    for vectors in (10, 10_000, 10_000_000):
        index = lattice.planned(vectors, 0.9, 0.95)
        assert 1 - (1 - index.meeting_chance(0.9)) ** index.tables >= 0.95


def test_lattice_points_are_nearest():
    x = np.random.default_rng(5).normal(size=(500, 8)) * 2
    point = lattice.lattice_points(x)
    assert (point.sum(1) % 2 == 0).all() and ((2 * point) % 2 == (2 * point[:, :1]) % 2).all()
    away = ((x - point) ** 2).sum(1)
    assert all((away <= ((x - point - step) ** 2).sum(1) + 1e-9).all() for step in lattice.NEIGHBOURS)


def test_empty_table(spark, tmp_path):
    assert lattice.near_duplicate_embeddings(spark, save(spark, tmp_path, [])).count() == 0
