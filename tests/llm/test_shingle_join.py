"""The shingle join against a comparison of all pairs."""

import random

import numpy as np
import pyarrow as pa
import pytest

from geomart.llm import shingle_join
from geomart.llm.wordhash import word_hashes


def plain_components(texts, words=4, percent=85):
    sets = []
    for t in texts:
        w = (t or "").encode().lower().split()
        sets.append({tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i in range(len(texts)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if sets[i] and sets[j] and 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return [len(s) for s in sets], [find(i) for i in range(len(texts))]


def some_texts(seed=5):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    shared = " ".join(rng.choices(words, k=60))
    texts = [None, "", " \n", "One two", "one  TWO", "one two three", "É a b c d"]
    for size in (5, 6, 7, 8, 12, 20, 40, 70, 100, 130, 200, 400, 900):
        for _ in range(4):
            base = rng.choices(words, k=size)
            texts.append(" ".join(base))
            for edits in range(1, 9):
                near = list(base)
                for _ in range(max(1, edits * size // 250)):
                    at = rng.randrange(len(near))
                    near[at:at + rng.randrange(2)] = rng.choices(words, k=rng.randrange(2))
                texts.append(" ".join(near))
            texts.append(shared + " " + " ".join(rng.choices(words, k=size)))
    rng.shuffle(texts)
    return texts


def test_word_hashes_follow_words_and_rows():
    texts = ["a B  c", None, "", "b\x0bA", "xa", "a"]
    hashes, counts = word_hashes(pa.array(texts))
    assert counts.tolist() == [3, 0, 0, 2, 1, 1]
    words = "a b c b a xa a".split()
    assert all((hashes[i] == hashes[j]) == (words[i] == words[j]) for i in range(7) for j in range(7))
    sliced, counts = word_hashes(pa.array(["zz zz", *texts]).slice(1))
    assert (sliced == hashes).all()


def test_components_equal_those_of_all_pairs(spark, tmp_path, monkeypatch):
    texts = some_texts()
    rows = [(i, t, 1.5) for i, t in enumerate(texts)]
    path = str(tmp_path / "documents.parquet")
    spark.createDataFrame(rows, "doc_id long, text string, node double").repartition(5).write.parquet(path)
    got = {r["doc_id"]: r for r in shingle_join.near_duplicate_documents(spark, str(tmp_path)).collect()}
    sizes, roots = plain_components(texts)
    assert [got[i]["n_shingles"] for i in range(len(texts))] == sizes
    assert [got[i]["component_id"] for i in range(len(texts))] == roots
    assert len(set(roots)) < len(texts) - 100


def test_blocks_of_a_large_group_find_the_same_links(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(shingle_join, "BLOCK_SETS", 7)
    rng = random.Random(3)
    base = [f"w{i}" for i in range(120)]
    texts = [" ".join(w if rng.random() > 0.01 else "x" for w in base) for _ in range(60)]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r[0]: r[2] for r in shingle_join.near_duplicate_documents(spark, str(tmp_path)).collect()}
    assert [got[i] for i in range(60)] == plain_components(texts)[1]


def test_empty_table_and_repeated_ids(spark, tmp_path):
    one = "a b c d e f g h"
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "none/documents.parquet"))
    assert shingle_join.near_duplicate_documents(spark, str(tmp_path / "none")).collect() == []
    rows = [(4, one), (4, one), (4, "z"), (None, one), (None, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "some/documents.parquet"))
    got = sorted(map(tuple, shingle_join.near_duplicate_documents(spark, str(tmp_path / "some")).collect()), key=str)
    assert got == sorted([(4, 5, 4), (4, 5, 4), (4, 1, 4), (None, 5, 4), (None, 0, None)], key=str)


def test_a_looser_likeness_with_common_passages(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "MANY", 5)
    rng = random.Random(8)
    passages = [" ".join(rng.choices("abcdefghij", k=90)) for _ in range(3)]
    texts = some_texts(9) + [" ".join([*rng.sample(passages, 2), *rng.choices("klmnopq", k=rng.randrange(60))]) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    rows = shingle_join.similar_groups(docs, shingle_join.Likeness(words=5, percent=80)).where("size > 0").collect()
    groups = {}
    for row in rows:
        groups.setdefault(row["group"], []).append(row["id"])
    sizes, roots = plain_components(texts, 5, 80)
    assert {i: min(ids) for ids in groups.values() for i in ids} == {i: root for i, root in enumerate(roots) if sizes[i]}


@pytest.mark.parametrize("batch", [1, 3, 100])
def test_uses_of_entries_over_any_batches(monkeypatch, batch):
    monkeypatch.setattr(shingle_join, "MANY", 4)
    rows = sorted((e, n, 2) for e, nodes in {1: [5], 2: [5, 5, 6], 3: [7, 7], 4: range(9), 5: [1, 2], 6: range(4), 7: [3]}.items() for n in nodes)
    columns = [pa.array(c, pa.int64()) for c in zip(*rows)]
    table = pa.RecordBatch.from_arrays(columns, ["entry", "node", "spare"])
    parts = shingle_join._shared(table.slice(i, batch) for i in range(0, len(rows), batch))
    got = [tuple(row.values()) for part in parts for row in part.to_pylist()]
    assert got == [(e, n, 2, uses) for e, nodes, uses in ((2, (5, 6), 2), (4, range(9), 4), (5, (1, 2), 2), (6, range(4), 4)) for n in nodes]


@pytest.mark.parametrize("percent", [80, 85])
def test_similar_sets_keep_a_common_entry_in_any_order(percent):
    rng = np.random.default_rng(1)
    for size in (6, 9, 15, 33, 60, 95, 101, 150, 420, 2500):
        for _ in range(40):
            base = rng.integers(0, 2 ** 52, size).astype(np.uint64)
            drop = rng.integers(1, (100 - percent) * size // 100 + 2)
            other = np.sort(base[drop:])
            base = np.sort(base)
            if 100 * len(other) < percent * len(base):
                continue
            entries, rows, spare = shingle_join.index_entries(
                np.concatenate([base, other]), np.repeat([0, 1], [len(base), len(other)]), np.array([len(base), len(other)]), percent)
            common, kept = set(entries[rows == 0]) & set(entries[rows == 1]), []
            for row, kind in {*zip(rows.tolist(), spare.tolist())}:
                mine = sorted(set(entries[(rows == row) & (spare == kind)]) & common)  # by hash: an order without meaning
                kept += mine[kind >> 1:]
            assert len(kept) > len(set(kept)), (size, drop)
