import math

import pandas as pd
import pytest
from geomart.operators.identity import keep_first, with_position
from geomart.operators.orphans import delete_not_in, keep_referenced, not_in_rows, unreferenced
from geomart.operators.spatial import nearest, within_radius


@pytest.mark.parametrize("parent,not_in,kept", [
    ([1], [2], [1, None]),
    ([1, None], [], [1, 2, None]),
    ([], [1, 2, None], []),
])
def test_not_in_follows_sql_null_rules(spark, parent, not_in, kept):
    child = spark.createDataFrame([(1,), (2,), (None,)], "k int")
    par = spark.createDataFrame([(p,) for p in parent], "pk int")
    key = lambda v: (v is None, v or 0)
    assert sorted([r.k for r in not_in_rows(child, "k", par, "pk").collect()], key=key) == sorted(not_in, key=key)
    assert sorted([r.k for r in delete_not_in(child, "k", par, "pk").collect()], key=key) == sorted(kept, key=key)


def test_foreign_key_semantics_pass_null_keys(spark):
    child = spark.createDataFrame([(1,), (2,), (None,), (2,)], "k int")
    par = spark.createDataFrame([(1,), (1,)], "pk int")
    assert sorted(r.k for r in unreferenced(child, "k", par, "pk").collect()) == [2, 2]
    kept = [r.k for r in keep_referenced(child, "k", par, "pk").collect()]
    assert sorted(kept, key=lambda v: (v is None, v)) == [1, None]


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_positions_are_dense_across_ranges_and_groups(spark, partitions):
    rows = [(i * 3 + 1, i % 4 if i % 9 else None) for i in range(500)]
    df = spark.createDataFrame(rows, "seq long, g int").repartition(partitions)
    out = with_position(df, "seq", "pos", rows_per_range=37).collect()
    assert sorted(r.pos for r in out) == list(range(1, 501))
    assert all(r.pos == (r.seq - 1) // 3 + 1 for r in out)
    grouped = with_position(df, "seq", "pos", keys=["g"], rows_per_range=37).collect()
    by_group = {}
    for r in sorted(rows):
        by_group.setdefault(r[1], []).append(r[0])
    for r in grouped:
        assert by_group[r.g].index(r.seq) + 1 == r.pos


def test_keep_first_keeps_whole_first_row(spark):
    df = spark.createDataFrame([(5, 1, "b"), (2, 1, "a"), (9, 2, "c"), (3, None, "n"), (1, None, "m")],
                               "seq long, zip int, city string")
    for bounded in (False, True):
        out = sorted((tuple(r) for r in keep_first(df, ["zip"], "seq", bounded).collect()), key=lambda t: t[0])
        assert out == [(1, None, "m"), (2, 1, "a"), (9, 2, "c")]
    ties = spark.createDataFrame([(1, 1, "b"), (1, 1, "a"), (1, 1, "a")], "seq long, zip int, city string")
    assert [tuple(r) for r in keep_first(ties, ["zip"], "seq", True).collect()] == [(1, 1, "a")]


def test_distance_join_and_nearest_match_brute_force(spark):
    import random
    rnd = random.Random(3)
    a = [(i, rnd.uniform(-30, -10), rnd.uniform(-60, -40)) for i in range(120)]
    a.append((999, 89.9, 10.0))  # near the pole
    b = [(j, rnd.uniform(-30, -10), rnd.uniform(-60, -40)) for j in range(80)]
    b.append((777, -0.5, 179.9))  # across the date line from nothing
    left = spark.createDataFrame(a, "id_a int, lat_a double, lng_a double")
    right = spark.createDataFrame(b, "id_b int, lat_b double, lng_b double")

    def hav(la1, lo1, la2, lo2):
        p1, p2 = math.radians(la1), math.radians(la2)
        h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lo2 - lo1) / 2) ** 2
        return 2 * 6371008.7714 * math.asin(math.sqrt(min(1.0, h))) / 1000

    expected = {(i, j) for i, la, lo in a for j, lb, lob in b if hav(la, lo, lb, lob) <= 300}
    got = {(r.id_a, r.id_b) for r in within_radius(left, right, 300).collect()}
    assert got == expected
    best = {}
    for i, la, lo in a:
        best[i] = min((hav(la, lo, lb, lob), j) for j, lb, lob in b)[1]
    assert {r.id_a: r.id_b for r in nearest(left, right, 50.0).collect()} == best


def _hav(la1, lo1, la2, lo2):
    p1, p2 = math.radians(la1), math.radians(la2)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lo2 - lo1) / 2) ** 2
    return 2 * 6371008.7714 * math.asin(math.sqrt(min(1.0, h))) / 1000


def test_table_sinks_clone_append_replace(spark):
    import tempfile
    from geomart.sources.sinks import UnsafeWriteError, append_rows, clone_empty, replace_table
    root = tempfile.mkdtemp(prefix="geomart-sink-test-")
    src = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "k int, v string")
    clone_empty(src, f"{root}/copy")
    copy = spark.read.parquet(f"{root}/copy")
    assert copy.columns == ["k", "v"] and copy.count() == 0
    append_rows(src, f"{root}/copy")
    append_rows(src.select("k", "v"), f"{root}/copy")
    assert spark.read.parquet(f"{root}/copy").count() == 6
    replace_table(src.limit(1), f"{root}/copy")
    assert spark.read.parquet(f"{root}/copy").count() == 1
    with pytest.raises(UnsafeWriteError):
        replace_table(spark.read.parquet(f"{root}/copy"), f"{root}/copy")
    assert spark.read.parquet(f"{root}/copy").count() == 1


def test_date_parts_drop_time_of_day(spark):
    import datetime as dt
    from geomart.functions.dates import date_parts, days_between
    df = spark.createDataFrame([(dt.datetime(2024, 2, 29, 23, 59, 59), dt.datetime(2024, 3, 1, 0, 0, 1))],
                               "a timestamp_ntz, b timestamp_ntz")
    row = df.select(*date_parts("a"), days_between("b", "a").alias("d")).first()
    assert (row.year, row.month, row.day, row.d) == (2024, 2, 29, 1)


def test_positions_and_nth_values_match_sorting(spark):
    from geomart.operators.identity import nth_smallest, with_position_among
    values = [(x * x * 7919) % 10007 for x in range(500)]
    df = spark.createDataFrame([(v,) for v in values], "seq bigint")
    few = df.where("seq % 11 = 3").distinct()
    got = {r.seq: r.place for r in with_position_among(few, df, "seq", "place").collect()}
    assert got and got == {v: 1 + sum(x < v for x in values) for v in got}
    assert [nth_smallest(df, "seq", n, 50) for n in (1, 250, 500)] == [sorted(values)[n - 1] for n in (1, 250, 500)]
    assert with_position_among(few.limit(0), df, "seq", "place").count() == 0 and nth_smallest(df.limit(0), "seq", 1) is None
