"""Product codes against a plain version with Python's unbounded integers."""

import hashlib
import math

import numpy as np
import pytest

from geomart.llm import codes


def plain(rows, parts=16, entries=64, rounds=2, scale=256):
    kept = [(i, [math.floor(scale * float(x)) for x in v], label) for i, v, label in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    width = len(kept[0][1]) // parts
    cut = lambda v: [v[p * width:(p + 1) * width] for p in range(parts)]
    books = list(zip(*[cut(v) for _, v, _ in sorted(kept, key=lambda r: r[:2])[:entries]]))

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), k) for k, entry in enumerate(book))

    for _ in range(rounds):
        members = [[[] for _ in book] for book in books]
        for _, v, _ in kept:
            for p, part in enumerate(cut(v)):
                members[p][nearest(part, books[p])[1]].append(part)
        books = [[[sum(x) // len(m) for x in zip(*m)] if m else entry for entry, m in zip(book, ms)] for book, ms in zip(books, members)]
    found, sums = [], {}
    for i, v, label in kept:
        best = [nearest(part, book) for part, book in zip(cut(v), books)]
        found.append((i, "".join(f"{k:02x}" for _, k in best), sum(d for d, _ in best), label))
        sums[label] = sums.get(label, 0) + found[-1][2]
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return sorted((i, code, error, sums[label], digest) for i, code, error, label in found)


def save(spark, tmp_path, rows):
    path = str(tmp_path / "embeddings.parquet")
    spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id long, embedding array<float>, label int, code string, id int").write.parquet(path)
    return str(tmp_path)


def result(df):
    assert df.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    return sorted(tuple(r) for r in df.collect())


def test_matches_plain_version(spark, tmp_path):
    rng = np.random.default_rng(1)
    vector = lambda size=0.3: [float(np.float32(x)) for x in rng.normal(0, size, 32)]
    rows = [(i, vector(), int(rng.integers(3)) if i % 5 else None) for i in range(250)]
    rows += [(i, rows[7][1], 1) for i in range(300, 320)]  # copies and ties
    rows += [(i, vector(5000.0), 2) for i in range(320, 330)]
    rows += [(400, None, 1), (401, [None] * 32, 1), (402, [float("nan")] * 32, 1), (403, [float("inf")] * 32, None), (12, rows[12][1], 0)]
    assert result(codes.compress_embeddings(spark, save(spark, tmp_path, rows))) == plain(rows)


def test_few_or_no_vectors(spark, tmp_path):
    rows = [(3, [0.5] * 16, None), (1, [-0.25] * 16, None)]
    (tmp_path / "few").mkdir()
    (tmp_path / "none").mkdir()
    assert result(codes.compress_embeddings(spark, save(spark, tmp_path / "few", rows))) == plain(rows)
    assert result(codes.compress_embeddings(spark, save(spark, tmp_path / "none", [(1, None, 2)]))) == []


def test_products_are_exact_beyond_double_precision():
    rng = np.random.default_rng(2)
    a, b = rng.integers(-2 ** 30, 2 ** 30, (5, 7)), rng.integers(-2 ** 30, 2 ** 30, (7, 4))
    assert codes.exact_products(a, b).tolist() == (a.astype(object) @ b.astype(object)).tolist()


def test_refuses_what_it_cannot_code(spark):
    with pytest.raises(ValueError, match="equal parts"):
        codes.compress(spark.createDataFrame([(1, [1.0, 2.0], 1)], "vec_id long, embedding array<float>, label int"))
    with pytest.raises(Exception, match="64 bits"):
        codes.compress(spark.createDataFrame([(1, [3e38] * 16, 1)], "vec_id long, embedding array<float>, label int"))
