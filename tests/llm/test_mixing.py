"""Targets and taken words of the source mix against a plain water-filling."""

import pytest

from geomart.llm import mixing


def plain_targets(sizes, weights, share, cap):
    budget, open_, target = share * sum(sizes), set(range(len(sizes))), [0.0] * len(sizes)
    while open_:
        level = budget / sum(weights[i] for i in open_)
        full = {i for i in open_ if weights[i] * level >= cap * sizes[i]}
        for i in full or open_:
            target[i] = cap * sizes[i] if full else weights[i] * level
            budget -= target[i] if full else 0
        open_ = open_ - full if full else set()
    return target


@pytest.mark.parametrize("n_sources", [1, 2, 5])
def test_targets_are_met_and_no_row_exceeds_the_cap(spark, tmp_path, n_sources):
    names = [None if i == 4 else f"s{i}" for i in range(n_sources)]
    rows = [(i if i % 50 else None, "w " * (i % 23), names[(i % 7) % n_sources if i % 3 else 0], "x") for i in range(600)]
    rows += [(9999, None, names[0], "x"), (9999, "same words here", names[0], "x"), (9999, "same words here", names[0], "x")]
    spark.createDataFrame(rows, "doc_id long, text string, source string, size string").write.parquet(str(tmp_path / "documents.parquet"))
    out = mixing.mix_documents(spark, str(tmp_path)).collect()
    again = mixing.mix_documents(spark, str(tmp_path)).collect()
    assert sorted(map(str, out)) == sorted(map(str, again))
    assert len(out) == len(rows) and all(0 <= r["taken"] <= 2 * r["size"] for r in out)
    size = {}
    for _, text, source, _ in rows:
        size[source] = size.get(source, 0) + len((text or "").split())
    order = sorted(size, key=lambda s: (s is None, s))
    want = dict(zip([size[s] for s in order], plain_targets([size[s] for s in order], [(3, 1, 2)[i % 3] for i in range(len(order))], 1.5, 2)))
    for source_size, target in {(r["source_size"], r["target"]) for r in out}:
        assert target == pytest.approx(want[source_size])
        assert sum(r["taken"] for r in out if r["source_size"] == source_size) == pytest.approx(target, abs=3)


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, source string").write.parquet(str(tmp_path / "documents.parquet"))
    assert mixing.mix_documents(spark, str(tmp_path)).collect() == []
