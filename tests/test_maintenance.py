"""Lasting model versions: refreshes, archiving, failures and reruns."""

import datetime
import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from geomart.plans import cleaning, maintenance
from geomart.sources import versions
from geomart.sources.tables import MODEL_TABLES, read_tables, table_path
from tests.helpers import assert_matches_sql, assert_same_rows, spark_rows


def save(tables, path):
    for name, rows in tables.items():
        rows.write.parquet(table_path(path, name))
    return path


def files_below(path):
    return [os.path.join(d, f) for d, _, names in os.walk(path) for f in names if not f.endswith(".crc")]


def split_at(tables, cut, seq):
    """Two extracts of the same tables, parents and children apart."""
    headers, orders = tables["order_headers"], ("order_items", "order_payments", "order_reviews")
    early = headers.where(F.col("order_purchase_timestamp") < F.lit(cut).cast("timestamp_ntz"))
    known = early.select("order_id").distinct()
    first = {**tables, "order_headers": early, "geolocation": tables["geolocation"].where(F.col("load_seq") <= seq),
             "sellers": tables["sellers"].where(F.xxhash64("seller_id") % 3 != 0), **{n: tables[n].join(known, "order_id", "left_semi") for n in orders}}
    second = {n: rows.exceptAll(first[n].select(*rows.columns)) for n, rows in tables.items()}
    # Made up for the test: known customers arrive again with another city.
    again = tables["customers"].orderBy("customer_id").limit(20).withColumn("customer_city", F.lit("elsewhere"))
    return first, {**second, "customers": second["customers"].unionByName(again)}


@pytest.mark.parametrize("which", ["small", "odd"])
def test_refresh_equals_full_cleaning(spark, which, small_dir, odd_dir, tmp_path):
    tables = read_tables(spark, {"small": small_dir, "odd": odd_dir}[which])
    seq = tables["geolocation"].agg(F.percentile_approx("load_seq", 0.3)).first()[0]
    first, second = split_at(tables, "2024-03-01", seq)
    model = str(tmp_path / "model")
    start = cleaning.publish_clean_model(spark, save(first, str(tmp_path / "first")), model)
    before = {n: spark_rows(df) for n, df in cleaning.read_published(spark, start).items()}
    summary = {r.table_name: r for r in maintenance.refresh_model(spark, model, second).collect()}
    now = versions.latest(spark, model)
    whole = cleaning.clean_tables(cleaning.typed_tables({n: first[n].unionByName(second[n]) for n in MODEL_TABLES}))
    for name, rows in cleaning.read_published(spark, now).items():
        want = spark_rows(whole.tables[name])
        assert_same_rows(spark_rows(rows), want)
        old, new = set(before[name]), set(want)
        assert tuple(summary[name]) == (name, len(before[name]), len(new - old), len(old - new), len(want))
    for name, rows in whole.quarantine.items():
        assert spark.read.parquet(now.info["quarantine"][name]).count() == rows.count()
    assert sum(r.added for r in summary.values()) and sum(r.removed for r in summary.values())
    again = maintenance.refresh_model(spark, model, second).collect()
    assert not any(r.added or r.removed for r in again) and versions.latest(spark, model) == now


def test_refresh_takes_only_kept_and_new_locations(spark, small_dir, tmp_path, monkeypatch):
    """Rows that a zone's first row replaced are not cleaned again; known ones are not received again."""
    tables, model = read_tables(spark, small_dir), str(tmp_path / "model")
    geo = tables["geolocation"]
    half, known = geo.agg(F.percentile_approx("load_seq", 0.5), F.min("load_seq")).first()
    start = cleaning.publish_model(spark, {**tables, "geolocation": geo.where(F.col("load_seq") <= half)}, model)
    zones = cleaning.read_published(spark, start)["geolocation"].count()
    given, clean_table = {}, maintenance.clean_table
    monkeypatch.setattr(maintenance, "clean_table", lambda name, rows, now: given.update({name: rows.count()}) or clean_table(name, rows, now))
    new = geo.where(F.col("load_seq") > half)
    again = new.unionByName(geo.where(F.col("load_seq") == known))
    maintenance.refresh_model(spark, model, {**{n: rows.limit(0) for n, rows in tables.items()}, "geolocation": again})
    assert new.count() < given["geolocation"] <= zones + new.count()
    received = versions.latest(spark, model).info["received"]["geolocation"]
    assert spark.read.parquet(*received).count() == geo.count()


def test_failed_refresh_leaves_the_version_before(spark, small_dir, tmp_path, monkeypatch):
    model = str(tmp_path / "model")
    start = cleaning.publish_clean_model(spark, small_dir, model)
    files = files_below(model)
    row = spark.createDataFrame([(10 ** 9, 99998, 1.0, 2.0, "x", "SP")], read_tables(spark, small_dir)["geolocation"].schema)
    extract = {n: row if n == "geolocation" else df.limit(0) for n, df in read_tables(spark, small_dir).items()}

    def refuse(tables):
        raise cleaning.ModelAuditError("made up for the test")

    monkeypatch.setattr(maintenance, "refuse_broken_keys", refuse)
    with pytest.raises(cleaning.ModelAuditError):
        maintenance.refresh_model(spark, model, extract)
    assert versions.latest(spark, model) == start and sorted(files_below(model)) == sorted(files)
    monkeypatch.undo()
    assert {r.table_name: r.added for r in maintenance.refresh_model(spark, model, extract).collect()}["geolocation"] == 1


def test_failed_load_or_audit_leaves_nothing_and_a_rerun_succeeds(spark, small_dir, tmp_path, monkeypatch):
    tables = read_tables(spark, small_dir)
    long_city = tables["sellers"].withColumn("seller_city", F.lit("x" * 51))
    bad = save({**tables, "sellers": long_city}, str(tmp_path / "bad"))
    with pytest.raises(Exception, match="longer than 50"):
        cleaning.load_raw_tables(spark, bad, str(tmp_path / "typed"))
    assert not files_below(tmp_path / "typed")
    model, known = str(tmp_path / "model"), {t.name for t in spark.catalog.listTables()}
    monkeypatch.setattr(cleaning, "refuse_broken_keys", lambda tables: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        cleaning.clean_model(spark, small_dir, model)
    assert not files_below(model) and {t.name for t in spark.catalog.listTables()} == known
    monkeypatch.undo()
    assert cleaning.clean_model(spark, small_dir, model).count() == len(MODEL_TABLES)


def test_a_new_application_finds_the_model(spark, small_dir, tmp_path):
    model = str(tmp_path / "model")
    cleaning.cleaned_model(spark, small_dir, model)
    script = f"""
from geomart.session import build_session
from geomart.plans import cleaning
spark = build_session("local[2]", "second", 2)
orders = cleaning.cleaned_model(spark, {small_dir!r}, {model!r}).tables
both = orders["order_headers"].join(orders["order_items"].hint("merge"), "order_id")
assert "Exchange hashpartitioning" not in both._jdf.queryExecution().executedPlan().toString()
print("ROWS", both.count())
"""
    out = subprocess.run([sys.executable, "-c", script], capture_output=True, text=True, cwd=tmp_path,
                         env={**os.environ, "PYTHONPATH": os.path.dirname(os.path.dirname(os.path.abspath(__file__)))})
    tables = cleaning.cleaned_model(spark, small_dir, model).tables
    assert f"ROWS {tables['order_headers'].join(tables['order_items'], 'order_id').count()}" in out.stdout, out.stderr[-2000:]
    assert versions.latest(spark, model).number == 1


def test_archiving_moves_every_row_once(spark, odd_dir, tmp_path):
    model = str(tmp_path / "model")
    start = cleaning.publish_clean_model(spark, odd_dir, model)
    whole = {n: spark_rows(df) for n, df in cleaning.read_published(spark, start).items() if n in cleaning.ORDER_KEYED}
    for day in (datetime.date(2023, 1, 1), datetime.date(2023, 1, 1), datetime.date(2023, 9, 1)):
        moved = {r.table_name: r for r in maintenance.archive_orders(spark, model, day).collect()}
        live, archive = cleaning.read_published(spark, versions.latest(spark, model)), maintenance.archive_tables(spark, model)
        for name, rows in whole.items():
            assert moved[name].live_before == moved[name].archived + moved[name].live_after == len(rows) - (archive[name].count() - moved[name].archived)
            assert_same_rows(spark_rows(live[name]) + spark_rows(archive[name].select(*live[name].columns)), rows)
        delivered = archive["order_headers"].agg(F.max("order_delivered_customer_date")).first()[0]
        assert delivered < day
        assert live["order_headers"].where(F.col("order_delivered_customer_date") < F.lit(day)).count() == 0
    assert versions.latest(spark, model).number == 3  # the second run changed nothing


@pytest.mark.parametrize("which", ["small", "odd"])
def test_archive_counts_match_sql(spark, which, small_dir, odd_dir):
    d = {"small": small_dir, "odd": odd_dir}[which]
    assert_matches_sql(maintenance.archive_delivered_orders(spark, d), d, maintenance.ARCHIVE_DELIVERED_ORDERS_SQL)
