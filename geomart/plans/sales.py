"""What sold items brought in, sellers' records at the time of sale, and order records
that can be given away."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geomart.plans.cleaning import CLEANED_MODEL_CTE, cleaned_model
from geomart.session import checkpoint_root
from geomart.sources.tables import read_table

MONEY_SUM = "decimal(29,2)"


def split_payments(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Each order's money shared among its lines in proportion to price and freight.

    Shares are whole cents: each is rounded down, and the cents left over go to the
    lines that lost most, ties to the lower line number. Equal rows count once. Money of
    an order without lines stays in a row of its own. Both tables are dealt by order
    once, and everything after that stays in place.
    """
    cents = lambda amount: (amount * 100).cast("decimal(18,0)")
    worth = F.greatest(F.col("price") + F.coalesce("freight_value", F.lit(0)), F.lit(0))
    lines = items.repartition("order_id").distinct().select("order_id", "order_item_id", "product_id", "seller_id", cents(worth).alias("weight"))
    money = payments.repartition("order_id").distinct().groupBy("order_id").agg(cents(F.sum("payment_value")).alias("money"))
    order = Window.partitionBy("order_id")
    shared = (lines.join(money, "order_id", "left").fillna(0, ["money"])
              .withColumn("weight", F.when(F.sum("weight").over(order) == 0, F.lit(1)).otherwise(F.col("weight")).cast("decimal(18,0)"))
              .withColumn("all", F.sum("weight").over(order))
              .withColumn("lost", F.pmod(F.col("money") * F.col("weight"), F.col("all")))
              .withColumn("share", F.expr("(money * weight - lost) div all")))
    left = F.col("money") - F.sum("share").over(order)
    place = F.row_number().over(order.orderBy(F.desc("lost"), "order_item_id"))
    paid = F.col("share") + (place <= left).cast("int")
    columns = ["order_id", "order_item_id", "product_id", "seller_id"]
    unsold = money.join(lines, "order_id", "left_anti").select(
        "order_id", *[F.lit(None).cast(items.schema[c].dataType).alias(c) for c in columns[1:]], F.col("money").alias("paid"))
    return shared.select(*columns, paid.alias("paid")).union(unsold).withColumn("paid", (F.col("paid") / 100).cast(MONEY_SUM))


def payments_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """The money paid for each order split over its items, exact to the cent, to see what
    each seller and product really brought in."""
    return split_payments(read_table(spark, data_dir, "order_items"), read_table(spark, data_dir, "order_payments"))


PAYMENTS_BY_ITEM_SQL = """
WITH money AS (
  SELECT order_id, CAST(sum(payment_value) * 100 AS HUGEINT) AS money FROM (SELECT DISTINCT * FROM order_payments) GROUP BY order_id),
lines AS (
  SELECT order_id, order_item_id, product_id, seller_id,
         CAST(greatest(price + coalesce(freight_value, 0), 0) * 100 AS HUGEINT) AS worth FROM (SELECT DISTINCT * FROM order_items)),
weighted AS (
  SELECT l.*, coalesce(money, 0) AS money, CASE WHEN sum(worth) OVER (PARTITION BY order_id) = 0 THEN 1 ELSE worth END AS weight
  FROM lines l LEFT JOIN money USING (order_id)),
shares AS (SELECT *, money * weight AS part, CAST(sum(weight) OVER (PARTITION BY order_id) AS HUGEINT) AS total FROM weighted),
ranked AS (
  SELECT *, money - sum(part // total) OVER (PARTITION BY order_id) AS spare,
         row_number() OVER (PARTITION BY order_id ORDER BY part % total DESC, order_item_id) AS place FROM shares)
SELECT order_id, order_item_id, product_id, seller_id,
       CAST((part // total + CASE WHEN place <= spare THEN 1 ELSE 0 END) / 100 AS DECIMAL(29, 2)) AS paid FROM ranked
UNION ALL
SELECT order_id, NULL, NULL, NULL, CAST(money / 100 AS DECIMAL(29, 2)) FROM money WHERE order_id NOT IN (SELECT order_id FROM order_items)
"""


def ratings_before(items: DataFrame, orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Every item with the number and mean score of its seller's reviews that were
    answered on days before its purchase. Reviews and purchases are first added up per
    seller and day, so a seller's history is at most one row a day."""
    bought = items.join(orders.select("order_id", F.to_date("order_purchase_timestamp").alias("purchase_date")), "order_id")
    answered = reviews.select("order_id", F.to_date("review_answer_timestamp").alias("day"), "review_score")
    reviewed = (items.select("order_id", "seller_id").distinct().join(answered, "order_id").groupBy("seller_id", "day")
                .agg(F.count(F.lit(1)).alias("n"), F.sum("review_score").alias("score"), F.lit(False).alias("sale")))
    sales = bought.select("seller_id", F.col("purchase_date").alias("day"), F.lit(0).alias("n"), F.lit(0).alias("score"), F.lit(True).alias("sale")).distinct()
    days = reviewed.union(sales).groupBy("seller_id", "day").agg(F.sum("n").alias("n"), F.sum("score").alias("score"), F.bool_or("sale").alias("sale"))
    before = Window.partitionBy("seller_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    record = (days.select("seller_id", F.col("day").alias("purchase_date"), "sale", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("past_reviews"),
                          F.sum("score").over(before).alias("score")).where("sale"))
    mean = F.when(F.col("past_reviews") > 0, F.col("score") / F.col("past_reviews"))
    return bought.join(record, ["seller_id", "purchase_date"]).select(
        "order_id", "order_item_id", "seller_id", "purchase_date", "past_reviews", mean.alias("mean_score"))


def seller_rating_at_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every sold item, its seller's review record as it stood when the buyer
    ordered, so that models learn from the past only."""
    m = cleaned_model(spark, data_dir).tables
    return ratings_before(m["order_items"], m["order_headers"], m["order_reviews"])


SELLER_RATING_AT_PURCHASE_SQL = CLEANED_MODEL_CTE + """
, reviewed AS (
  SELECT seller_id, CAST(review_answer_timestamp AS DATE) AS day, review_score
  FROM (SELECT DISTINCT order_id, seller_id FROM ci) JOIN cr USING (order_id))
SELECT order_id, order_item_id, i.seller_id, CAST(order_purchase_timestamp AS DATE) AS purchase_date,
       count(r.day) AS past_reviews, avg(r.review_score) AS mean_score
FROM ci i JOIN co USING (order_id)
LEFT JOIN reviewed r ON r.seller_id = i.seller_id AND r.day < CAST(order_purchase_timestamp AS DATE)
GROUP BY ALL
"""

WIDEST_AREA = 5  # digits taken off a zone at most


def _area(level: int) -> Column:
    return F.floor(F.col("zone") / 10 ** level).cast("int")


def release_orders(orders: DataFrame, k: int) -> DataFrame:
    """``orders`` (``zone``, ``purchase_month``, ``person`` and others) with ``area_level``
    and ``area``: the zone without as many last digits as it takes for the orders of that
    area and month to come from ``k`` persons. Orders that never do are left out.

    Each level counts only what the narrower ones left. All orders of one zone and month
    share their level, so the levels are found from different persons per zone and month.
    """
    checkpoint_root(orders.sparkSession)
    rest = orders.select("zone", "purchase_month", "person").distinct().checkpoint()
    cells = []
    for level in range(WIDEST_AREA + 1):
        rest = rest.withColumn("area", _area(level))
        shared = rest.groupBy("area", "purchase_month").agg(F.count_distinct("person").alias("persons")).where(F.col("persons") >= k)
        cells.append(rest.join(shared, ["area", "purchase_month"], "left_semi").select("zone", "purchase_month", F.lit(level).alias("area_level"), "area").distinct())
        if level < WIDEST_AREA:
            rest = rest.join(shared, ["area", "purchase_month"], "left_anti").select("zone", "purchase_month", "person").checkpoint()
    return orders.join(reduce(DataFrame.union, cells), ["zone", "purchase_month"])


def anonymous_order_release(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Order records without ids for outside research, each buyer's zone coarsened just
    enough to hide the buyer among at least ``k``."""
    m = cleaned_model(spark, data_dir).tables
    buyers = m["customers"].select("customer_id", F.col("customer_unique_id").alias("person"), F.col("customer_zip_code_prefix").alias("zone"))
    orders = m["order_headers"].join(buyers.where("zone IS NOT NULL"), "customer_id").select(
        "order_id", "order_status", "person", "zone", F.trunc("order_purchase_timestamp", "month").alias("purchase_month"))
    sold = m["order_items"].groupBy("order_id").agg(F.count(F.lit(1)).alias("items"), F.sum("price").alias("price"))
    return release_orders(orders, k).join(sold, "order_id", "left").select(
        "area_level", "area", "purchase_month", "order_status", F.coalesce("items", F.lit(0)).cast("bigint").alias("items"),
        F.coalesce("price", F.lit(0)).cast(MONEY_SUM).alias("price"))
