"""Sampled segmentations: exact round trips, distinct draws and their distribution."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from geomart.llm import subwords

TEXTS = [None, "", " ", "a", "the", "Hello  world\n x é😀\t▁", "\n\n\n", "   ", "x" * 5000, "the cat sat on the mat. " * 400]


@pytest.fixture(scope="module")
def vocabulary():
    return subwords.load_vocabulary(subwords.default_vocabulary())


def test_round_trip_and_distinct_draws(spark, vocabulary):
    docs = spark.createDataFrame([(i, t, 3) for i, t in enumerate(TEXTS)], "doc_id long, text string, sample int")
    encoded = subwords.encode(docs, subwords.default_vocabulary(), samples=3)
    rows = subwords.decode(encoded, subwords.default_vocabulary()).collect()
    assert all(r["text"] == (TEXTS[r["id"]] or "") for r in rows)
    assert len({(r["id"], tuple(r["pieces"])) for r in rows}) == len(rows)
    counts = Counter(r["id"] for r in rows)
    assert counts[0] == counts[1] == 1 and counts[4] == counts[5] == counts[9] == 3
    assert all(r["log_prob"] <= 1e-4 and 0 <= r["inclusion"] <= 1 for r in rows)
    again = subwords.encode(docs.repartition(3), subwords.default_vocabulary(), samples=3).collect()
    drawn = lambda found: sorted((r["id"], r["sample"], r["pieces"]) for r in found)
    assert drawn(again) == drawn(rows)
    assert subwords.encode(docs.limit(0), subwords.default_vocabulary()).count() == 0


def every_segmentation(text, vocabulary):
    data, table = b" " + text.encode(), {p: i for i, p in enumerate(vocabulary.pieces) if len(p) > 1 or p and i > 258}

    def from_(i):
        if i == len(data):
            return [[]]
        out = []
        for size in range(1, len(data) - i + 1):
            piece = table.get(data[i:i + size], vocabulary.byte_ids[data[i]] if size == 1 else None)
            if piece is not None:
                out += [[int(piece), *rest] for rest in from_(i + size)]
        return out
    return from_(0)


@pytest.mark.parametrize("text", ["an", "the", "hello"])
def test_draws_follow_the_lattice_without_replacement(vocabulary, text):
    ways = every_segmentation(text, vocabulary)
    weight = np.array([math.exp(sum(vocabulary.logp[i] for i in w)) for w in ways])
    p = dict(zip(map(tuple, ways), weight / weight.sum()))
    n, first, both = 4000, Counter(), Counter()
    seeds = np.arange(n, dtype=np.uint64) * np.uint64(7919)
    got = {}
    for r, rows, ids, counts, logp, _ in subwords.sample(pa.array([text] * n), seeds, vocabulary, 2):
        for row, chunk, lp in zip(rows, np.split(ids, np.cumsum(counts)[:-1]), logp):
            got[int(row), r] = tuple(chunk.tolist())
            assert lp == pytest.approx(math.log(p[tuple(chunk.tolist())]), abs=1e-3)
    for row in range(n):
        first[got[row, 0]] += 1
        both.update({got[row, 0], got[row, 1]})
        assert got[row, 0] != got[row, 1]
    for way, chance in p.items():
        assert first[way] / n == pytest.approx(chance, abs=0.015)
        second = sum(q * chance / (1 - q) for other, q in p.items() if other != way)
        assert both[way] / n == pytest.approx(chance + second, abs=0.04)


def test_the_longest_pieces_are_used(vocabulary):
    for word in ("является", "населения"):
        piece = vocabulary.pieces.index(f" {word}".encode())
        lattice = subwords.Lattice(pa.array([word]), vocabulary)
        assert piece in lattice.piece[0]


def test_inclusion_is_the_chance_of_being_drawn(vocabulary):
    n, total = 3000, 0.0
    top = max(every_segmentation("an", vocabulary), key=lambda way: sum(vocabulary.logp[i] for i in way))
    seeds = np.arange(n, dtype=np.uint64) * np.uint64(7919)
    for _, _, ids, counts, _, include in subwords.sample(pa.array(["an"] * n), seeds, vocabulary, 2):
        total += sum(1 / chance for way, chance in zip(np.split(ids, np.cumsum(counts)[:-1]), include) if way.tolist() == top)
    assert total / n == pytest.approx(1, abs=0.05)
