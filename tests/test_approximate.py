"""Approximate and open-ended jobs checked against exact computations and their stated bounds."""

import math

import pandas as pd
import pytest

from geomart.plans import analytics, locations, profiles
from geomart.plans.cleaning import cleaned_model
from tests.helpers import duckdb_rows


def _rank_ok(sorted_vals, q, value, slack=0.01):
    n = len(sorted_vals)
    lo = min(max(math.ceil((q - slack) * n), 1), n)
    hi = min(max(math.ceil((q + slack) * n), 1), n)
    return sorted_vals[lo - 1] <= value <= sorted_vals[hi - 1]


@pytest.mark.parametrize("which", ["mid", "odd"])
def test_price_quantiles_within_rank_bounds(spark, which, mid_dir, odd_dir):
    d = {"mid": mid_dir, "odd": odd_dir}[which]
    _, rows = duckdb_rows(d, "SELECT p.product_category_name, CAST(i.price AS DOUBLE) FROM order_items i "
                             "JOIN products p USING (product_id)")
    groups = {}
    for cat, price in rows:
        groups.setdefault(cat, []).append(price)
    got = {r.product_category_name: r for r in analytics.approx_price_quantiles_by_category(spark, d).collect()}
    assert set(got) == set(groups)
    for cat, prices in groups.items():
        prices.sort()
        for q, field in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(prices, q, getattr(got[cat], field)), (cat, field)


def test_delivery_median_within_rank_bounds(spark, mid_dir):
    m = cleaned_model(spark, mid_dir).tables
    o = m["order_headers"].toPandas()
    c = m["customers"].toPandas()[["customer_id", "customer_state"]]
    o = o[(o.order_status == "delivered") & o.order_delivered_customer_date.notna() & o.customer_id.notna()]
    j = o.merge(c, on="customer_id")
    j["days"] = (pd.to_datetime(j.order_delivered_customer_date) - pd.to_datetime(j.order_purchase_timestamp)).dt.days
    got = {r.customer_state: r.median_days for r in analytics.approx_delivery_days_median_by_state(spark, mid_dir).collect()}
    for state, g in j.groupby("customer_state"):
        assert _rank_ok(sorted(g.days.tolist()), 0.5, got[state])


def test_distinct_buyers_within_five_percent(spark, odd_dir):
    _, rows = duckdb_rows(odd_dir, "SELECT customer_state, count(DISTINCT customer_unique_id) FROM customers GROUP BY 1")
    got = {r.customer_state: r.approx_persons for r in profiles.approx_distinct_buyers_by_state(spark, odd_dir).collect()}
    assert set(got) == {s for s, _ in rows}
    for state, exact in rows:
        assert abs(got[state] - exact) <= 0.05 * exact


def test_heavy_hitters_cover_every_large_zone(spark, mid_dir):
    _, rows = duckdb_rows(mid_dir, "SELECT geolocation_zip_code_prefix, count(*) FROM geolocation GROUP BY 1")
    total = sum(n for _, n in rows)
    got = {r.geolocation_zip_code_prefix: r.approx_rows for r in locations.heavy_hitter_zips(spark, mid_dir).collect()}
    exact = dict(rows)
    for zone, n in rows:
        if n >= 0.01 * total:
            assert zone in got
    for zone, approx in got.items():
        assert exact[zone] >= 0.005 * total
        assert abs(approx - exact[zone]) <= 0.01 * exact[zone]


def test_keep_first_orders_follows_file_order(spark, mid_dir):
    got = [tuple(r) for r in profiles.keep_first_orders(spark, mid_dir, n=300).collect()]
    _, rows = duckdb_rows(mid_dir, "SELECT * FROM order_headers LIMIT 300")
    assert sorted(got, key=str) == sorted(rows, key=str)
