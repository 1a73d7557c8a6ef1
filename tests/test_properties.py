"""Property tests on small generated inputs: operators against brute-force versions."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from geomart.operators.identity import keep_first, with_position
from geomart.operators.orphans import delete_not_in, not_in_rows
from geomart.operators.rollup import rollup_with_levels

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
keys = st.one_of(st.none(), st.integers(min_value=0, max_value=5))


@SETTINGS
@given(child=st.lists(keys, max_size=12), parent=st.lists(keys, max_size=6), parts=st.integers(1, 4))
def test_not_in_and_its_delete_split_the_child(spark, child, parent, parts):
    c = spark.createDataFrame([(k,) for k in child], "k int").repartition(parts)
    p = spark.createDataFrame([(k,) for k in parent], "pk int")
    removed = sorted((r.k for r in not_in_rows(c, "k", p, "pk").collect()), key=str)
    kept = sorted((r.k for r in delete_not_in(c, "k", p, "pk").collect()), key=str)
    assert sorted(removed + kept, key=str) == sorted(child, key=str)
    if not parent:
        expected_removed = child
    elif None in parent:
        expected_removed = []
    else:
        expected_removed = [k for k in child if k is not None and k not in parent]
    assert removed == sorted(expected_removed, key=str)


@SETTINGS
@given(rows=st.lists(st.tuples(st.integers(0, 10_000), keys), min_size=1, max_size=40, unique_by=lambda t: t[0]),
       parts=st.integers(1, 5), per_range=st.integers(1, 9))
def test_positions_and_first_rows_match_brute_force(spark, rows, parts, per_range):
    df = spark.createDataFrame(rows, "seq long, g int").repartition(parts)
    ordered = sorted(rows)
    got = {r.seq: r.pos for r in with_position(df, "seq", "pos", rows_per_range=per_range).collect()}
    assert got == {seq: i + 1 for i, (seq, _) in enumerate(ordered)}
    got_g = {r.seq: r.pos for r in with_position(df, "seq", "pos", ["g"], rows_per_range=per_range).collect()}
    for seq, g in rows:
        assert got_g[seq] == sum(1 for s, h in rows if h == g and s <= seq)
    firsts = {}
    for seq, g in ordered:
        firsts.setdefault(g, seq)
    for bounded in (False, True):
        out = {r.g: r.seq for r in keep_first(df, ["g"], "seq", bounded).collect()}
        assert out == firsts


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(1, 3), st.integers(0, 9)),
                     max_size=25))
def test_rollup_levels_add_up(spark, rows):
    from pyspark.sql import functions as F
    df = spark.createDataFrame(rows, "s string, m int, v int")
    out = rollup_with_levels(df, ["s", "m"], {"n": F.count(F.lit(1)), "total": F.sum("v")}, counts=("n",)).collect()
    by_level = {}
    for r in out:
        by_level.setdefault(r.grouping_level, []).append(r)
    assert len(by_level[3]) == 1 and by_level[3][0].n == len(rows)
    assert sum(r.n for r in by_level.get(0, [])) == len(rows)
    assert sum(r.n for r in by_level.get(1, [])) == len(rows)
    assert (by_level[3][0].total or 0) == sum(v for _, _, v in rows)


@SETTINGS
@given(baskets=st.lists(st.lists(st.integers(0, 12), max_size=9), max_size=8), chunk=st.integers(1, 4))
def test_co_occurring_pairs_match_brute_force_with_salted_groups(spark, baskets, chunk):
    from itertools import combinations

    from geomart.plans.analytics import co_occurring_pairs
    rows = [(g, f"p{i:02d}") for g, basket in enumerate(baskets) for i in basket]
    df = spark.createDataFrame(rows, "g int, item string")
    counts = {}
    for g, basket in enumerate(baskets):
        for a, b in combinations(sorted({f"p{i:02d}" for i in basket}), 2):
            counts[(a, b)] = counts.get((a, b), 0) + 1
    expected = {k: v for k, v in counts.items() if v >= 2}
    got = {(r.item_a, r.item_b): r.groups for r in co_occurring_pairs(df, "g", "item", 2, chunk).collect()}
    assert got == expected
