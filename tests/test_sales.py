"""Money per item, sellers' records, released orders, promises and estimated points."""

import math
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from geomart.plans import cleaning, locations, planning, sales
from tests.helpers import assert_matches_sql


@pytest.fixture(params=["mid", "odd"])
def data_dir(request, mid_dir, odd_dir):
    return {"mid": mid_dir, "odd": odd_dir}[request.param]


def test_cents_left_over_go_to_the_lines_that_lost_most(spark):
    items = spark.createDataFrame([("a", 1, "p", "s", 1, None), ("a", 2, "p", "s", 1, None), ("a", 3, "p", "s", 1, 0), ("a", 3, "p", "s", 1, 0),
                                   ("b", 1, "p", "s", 0, 0), ("b", 2, "p", "s", 0, None), ("c", 1, "p", "s", 5, 1)],
                                  "order_id string, order_item_id int, product_id string, seller_id string, price int, freight_value int")
    items = items.withColumns({c: F.col(c).cast("decimal(19,2)") for c in ("price", "freight_value")})
    payments = spark.createDataFrame([("a", 1, "1.00"), ("a", 1, "1.00"), ("b", 1, "0.03"), ("d", 1, "7.50"), ("d", 2, "1.00")],
                                     "order_id string, payment_sequential int, payment_value string")
    payments = payments.withColumn("payment_value", F.col("payment_value").cast("decimal(19,2)"))
    got = {(r["order_id"], r["order_item_id"]): str(r["paid"]) for r in sales.split_payments(items, payments).collect()}
    assert got == {("a", 1): "0.34", ("a", 2): "0.33", ("a", 3): "0.33", ("b", 1): "0.02", ("b", 2): "0.01", ("c", 1): "0.00", ("d", None): "8.50"}


def plain_release(orders, k):
    out = []
    for level in range(6):
        groups = defaultdict(list)
        for order in orders:
            groups[order[0] // 10 ** level, order[1]].append(order)
        orders = []
        for (area, month), rows in groups.items():
            if len({r[2] for r in rows}) >= k:
                out += [(level, area, month, r[3]) for r in rows]
            else:
                orders += rows
    return sorted(out)


def test_released_orders_hide_each_buyer_among_others(spark, data_dir):
    m = cleaning.cleaned_model(spark, data_dir).tables
    orders = m["order_headers"].join(m["customers"], "customer_id").where("customer_zip_code_prefix IS NOT NULL").select(
        "customer_zip_code_prefix", F.trunc("order_purchase_timestamp", "month"), "customer_unique_id", "order_status")
    got = sales.anonymous_order_release(spark, data_dir).select("area_level", "area", "purchase_month", "order_status").collect()
    expected = plain_release([tuple(r) for r in orders.collect()], 5)
    assert expected and sorted(tuple(r) for r in got) == expected


def test_promises_are_kept_by_most_orders(spark, data_dir):
    promised = {r["order_id"]: r["promised_days"] for r in planning.delivery_promises(spark, data_dir).collect()}
    orders = {r["order_id"]: r for r in cleaning.cleaned_orders(spark, data_dir).collect()}
    last = max(r["order_purchase_timestamp"] for r in orders.values())
    assert set(promised) == {k for k, r in orders.items() if (last - r["order_purchase_timestamp"]).days < 90}
    days = {k: (orders[k]["order_delivered_customer_date"] - orders[k]["order_purchase_timestamp"]).days
            for k in promised if orders[k]["order_delivered_customer_date"]}
    assert sum(days[k] <= promised[k] for k in days) >= 0.85 * len(days)
    assert sum(promised.values()) / len(promised) <= 1.2 * sorted(days.values())[math.ceil(0.9 * len(days)) - 1]


def distance(a, b):
    (a, b), (c, d) = [map(math.radians, p) for p in (a, b)]
    return 2 * 6371 * math.asin(math.sqrt(math.sin((a - c) / 2) ** 2 + math.cos(a) * math.cos(c) * math.sin((b - d) / 2) ** 2))


def test_estimated_points_are_near_the_true_ones(spark, data_dir):
    got = {r["zip_code_prefix"]: r for r in locations.missing_zone_points(spark, data_dir).collect()}
    true = {r["geolocation_zip_code_prefix"]: (r["geolocation_lat"], r["geolocation_lng"]) for r in locations.geolocation_dedup(spark, data_dir).collect()}
    zones = {z for t, c in (("customers", "customer"), ("sellers", "seller"))
             for z in pq.read_table(f"{data_dir}/{t}.parquet")[f"{c}_zip_code_prefix"].to_pylist() if z is not None}
    assert {z: r["is_test"] for z, r in got.items()} == {z: True for z in true if z % 10 == 7} | {z: False for z in zones - set(true)}
    others = [p for z, p in true.items() if z % 10 != 7 and None not in p]
    middle = [sum(x) / len(others) for x in zip(*others)]
    tests = [(true[z], (r["lat"], r["lng"])) for z, r in got.items() if r["is_test"] and None not in true[z]]
    median = lambda values: sorted(values)[len(values) // 2]
    assert median([distance(t, e) for t, e in tests]) <= median([distance(t, middle) for t, _ in tests]) / 2
