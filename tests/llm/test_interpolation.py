"""Model scores against plain counting, and on texts that were held out."""

import math
import random
import zlib
from collections import Counter

import pytest

from geomart.llm import interpolation


def plain_base(rows):
    split = lambda t: [*(t or "").encode().lower().split(), None]
    held = lambda d: d is not None and zlib.crc32(str(d).encode()) % 7 == 2
    count = Counter(w for d, t in rows if not held(d) for w in split(t))
    n, v = sum(count.values()), len(count)
    return sorted((str(d), held(d), len(split(t)), sum(count[w] > 0 for w in split(t)), n,
                   round(sum(math.log10((count[w] + 1) / (n + v + 1)) for w in split(t)), 6)) for d, t in rows)


@pytest.mark.parametrize("slice_bytes", [6 << 20, 2000])
def test_counts_and_base_scores(spark, tmp_path, monkeypatch, slice_bytes):
    monkeypatch.setattr(interpolation, "SLICE_BYTES", slice_bytes)
    monkeypatch.setattr(interpolation, "PART_BYTES", 2 * slice_bytes)
    rows = [(i, f"the Cat {i % 9} sat on the mat {'and ' * (i % 5)}") for i in range(80)]
    rows += [(80, None), (81, ""), (None, "the dog"), (3, "the dog"), (3, "the dog"), (82, "x " * 70_000)]
    spark.createDataFrame([(*r, 1.0) for r in rows], "doc_id long, text string, score double").write.parquet(str(tmp_path / "documents.parquet"))
    got = interpolation.score_documents(spark, str(tmp_path)).collect()
    assert sorted((str(r["doc_id"]), r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"], round(r["base_score"], 6)) for r in got) == plain_base(rows)
    assert all(r["score"] < 0 for r in got)


def test_held_out_texts_are_more_probable_than_by_single_words(spark, mid_dir):
    held = [r for r in interpolation.score_documents(spark, mid_dir).collect() if r["held_out"]]
    assert len(held) > 50
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert interpolation.score_documents(spark, str(tmp_path)).collect() == []


def plain_scores(rows):
    """Deleted interpolation with dictionaries; the weights of each bucket of
    contexts by expectation-maximisation over every training occurrence."""
    texts = [(d, held, [None, *(t or "").lower().split(), None]) for d, t, held in rows]
    pairs = Counter(p for _, held, t in texts if not held for p in zip(t, t[1:]))
    words = Counter()
    for (_, w), n in pairs.items():
        words[w] += n
    total, distinct = sum(words.values()), len(words)
    bucket = lambda n: int(math.log2(n + 1))
    # Ratios are rounded to half powers of two while weights are learned.
    near = lambda p: 2 ** (round(2 * math.log2(p * (distinct + 1))) / 2) if p > 0 else 0
    seen = [(bucket(words[c] - 1), near((n - 1) / max(words[c] - 1, 1)), near((words[w] - 1) / (total - 1)), 1, n)
            for (c, w), n in pairs.items()]
    weights = {b: [1 / 3] * 3 for b in range(40)}
    for _ in range(100):
        sums = {b: [0.01] * 3 for b in weights}
        for b, *parts, n in seen:
            share = [x * y for x, y in zip(weights[b], parts)]
            for i in range(3):
                sums[b][i] += n * share[i] / sum(share)
        weights = {b: [x / sum(s) for x in s] for b, s in sums.items()}

    def chance(c, w):
        a, b, u = weights[bucket(words[c])]
        single = b * words[w] / total + u / (distinct + 1)
        return a * pairs[c, w] / words[c] + single if words[c] else single / (b + u)

    return {d: sum(math.log10(min(chance(c, w), 1)) for c, w in zip(t, t[1:])) for d, _, t in texts}


def test_scores_equal_plain_deleted_interpolation(spark, monkeypatch):
    monkeypatch.setattr(interpolation, "SLICE_BYTES", 3000)
    monkeypatch.setattr(interpolation, "PART_BYTES", 5000)
    draw = random.Random(5)
    rows = [(i, " ".join(f"w{int(draw.paretovariate(0.7))}" for _ in range(draw.randrange(60))), i % 5 == 0) for i in range(300)]
    rows += [(300, None, False), (301, "never seen before", True), (302, "again " * 3000, False)]
    got = interpolation.score_texts(spark.createDataFrame(rows, "id long, text string, held_out boolean")).collect()
    assert {r["id"]: r["score"] for r in got} == pytest.approx(plain_scores(rows), rel=1e-9)
