"""Order documents, buyer scores, topics, forecasts, quotes and map tiles."""

import datetime
import math
import unicodedata
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from geomart.plans import buyers, extracts, planning
from geomart.plans.cleaning import cleaned_model
from tests.helpers import assert_matches_sql, assert_same_rows, spark_rows


@pytest.fixture(params=["small", "odd", "mid"])
def data_dir(request, small_dir, odd_dir, mid_dir):
    return {"small": small_dir, "odd": odd_dir, "mid": mid_dir}[request.param]


@pytest.mark.parametrize("job,sql", [
    (buyers.buyer_rfm_scores, buyers.BUYER_RFM_SCORES_SQL),
    (planning.zone_freight_quotes, planning.ZONE_FREIGHT_QUOTES_SQL),
    (planning.sales_map_tiles, planning.SALES_MAP_TILES_SQL),
], ids=lambda x: getattr(x, "__name__", ""))
def test_matches_sql(spark, data_dir, job, sql):
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


def test_documents_hold_every_row_and_survive_json(spark, odd_dir, tmp_path):
    m = cleaned_model(spark, odd_dir).tables
    read = extracts.order_documents(spark, odd_dir, str(tmp_path / "docs"))
    rows = {r.order_id: r for r in read.collect()}
    assert_same_rows([tuple(r) for r in rows.values()], spark_rows(extracts.order_document_rows(m)))
    assert len(rows) == m["order_headers"].count()
    for name, table, key in (("items", "order_items", "order_item_id"), ("payments", "order_payments", "payment_sequential"), ("reviews", "order_reviews", "review_id")):
        want = defaultdict(list)
        for r in m[table].where("order_id IS NOT NULL").collect():
            want[r.order_id].append(r)
        assert sum(len(r[name]) for r in rows.values()) == sum(map(len, want.values()))
        for order, entries in want.items():
            got = rows[order][name]
            assert [e[key] for e in got] == sorted(e[key] for e in entries)
            shared = [f for f in got[0].asDict() if f in entries[0].asDict()]
            assert sorted(tuple(str(e[f]) for f in shared) for e in got) == sorted(tuple(str(e[f]) for f in shared) for e in entries)


def test_topics_match_a_plain_version(spark, odd_dir):
    m = {n: cleaned_model(spark, odd_dir).tables[n] for n in ("order_reviews", "order_items", "products")}
    order = m["order_items"].where("product_id IS NOT NULL").first().order_id
    # Made-up messages with accents, other scripts, ligatures and repeated words.
    texts = ["Péssimo! PESSIMO péssimo", "ﬁm ﬁm x² Ünïcode", "não, NAO; ñao 日本語 ٣", "", None, "péssimo fim"]
    extra = [(f"m{i}", order, 1 + i % 4, None, t, None, None) for i, t in enumerate(texts * 4)]
    m["order_reviews"] = m["order_reviews"].unionByName(spark.createDataFrame(extra, m["order_reviews"].schema))
    category = {r.product_id: r.product_category_name for r in m["products"].collect()}
    of_order = defaultdict(set)
    for r in m["order_items"].collect():
        if r.product_id is not None:
            of_order[r.order_id].add(category[r.product_id])
    counts = defaultdict(lambda: [0, 0])
    for r in m["order_reviews"].collect():
        plain = "".join(c for c in unicodedata.normalize("NFKD", r.review_comment_message or "") if unicodedata.category(c)[0] != "M").lower()
        words = set("".join(c if unicodedata.category(c)[0] in "LN" else " " for c in plain).split(" ")) - {""}
        for key in ((c, w) for c in of_order[r.order_id] for w in words):
            counts[key][r.review_score > 2] += 1
    want = [(*key, *n) for key, n in counts.items() if n[0] >= 3]
    assert any(w[1] == "pessimo" for w in want)
    assert_same_rows(spark_rows(buyers.text_topics(m)), want)


def test_forecast_beats_repeating_the_last_weeks(spark, data_dir):
    m = cleaned_model(spark, data_dir).tables
    orders = m["order_headers"].join(m["customers"], "customer_id").groupBy("customer_state", "order_purchase_timestamp").count().collect()
    actual = {(s, d): n for s, d, n in orders}
    rows = planning.order_demand_forecast(spark, data_dir).collect()
    last = max(d for _, d in actual)
    days = {r.purchase_date for r in rows}
    assert len(days) == 28 and max(days) == last
    assert len(rows) == 28 * len({s for s, d in actual if d < min(days)}) == len({r[:2] for r in rows})
    truth = [actual.get((r.customer_state, r.purchase_date), 0) for r in rows]
    before = [actual.get((r.customer_state, r.purchase_date - datetime.timedelta(28)), 0) for r in rows]
    assert all(r.expected_orders >= 0 for r in rows)
    if sum(truth) >= 30:
        error = lambda guess: math.sqrt(sum((a - b) ** 2 for a, b in zip(truth, guess)) / len(truth))
        assert error([r.expected_orders for r in rows]) <= 0.9 * error(before)
        assert 0.5 * sum(truth) <= sum(r.expected_orders for r in rows) <= 1.5 * sum(truth)


def test_forecast_without_or_with_few_orders(spark):
    df = spark.createDataFrame([("SP", "2024-01-01"), ("RJ", "2024-03-01")], "customer_state string, day string")
    orders = df.select("customer_state", F.to_date("day").alias("purchase_date"))
    assert {r.customer_state for r in planning.forecast_orders(orders).collect()} == {"SP"}
    assert planning.forecast_orders(orders.limit(0)).count() == 0


def test_quotes_fall_back_to_wider_groups(spark):
    items = spark.createDataFrame([(1, 10, 0, 5.0), (1, 10, 0, 7.0), (1, 20, 0, 9.0), (2, 10, 3, 20.0)], "seller_zip int, customer_zip int, weight_band_kg int, freight_value double")
    quotes = planning.freight_levels(items)
    assert {r.quote_level: r.n for r in quotes.groupBy("quote_level").agg(F.sum("items").alias("n")).collect()} == dict.fromkeys(range(4), 4)
    sales = spark.createDataFrame([(1, 10, 0), (1, 99, 0), (9, 9, 3), (9, 9, 8)], "seller_zip int, customer_zip int, weight_band_kg int")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in planning.quote_freight(sales, quotes).collect()}
    assert got == {(1, 10, 0): (0, 6.0), (1, 99, 0): (1, 7.0), (9, 9, 3): (2, 20.0), (9, 9, 8): (3, 10.25)}


def test_every_zoom_level_has_the_same_totals(spark, mid_dir):
    totals = planning.sales_map_tiles(spark, mid_dir).groupBy("zoom").agg(F.sum("orders").alias("n"), F.sum("revenue").alias("m")).collect()
    assert len(totals) == 13 and len({r[1:] for r in totals}) == 1
