"""Marketplace analytics over the cleaned model.

Every job starts from the lazily built cleaned model, so Catalyst prunes it
to the tables and columns the job needs. Aggregates are exact decimal sums
(money) or counts, computed with partial aggregation before each shuffle; the
joins are plain equi-joins whose strategy Spark picks from table sizes, and
adaptive execution splits skewed join partitions (a few sellers and products
carry a large share of all items).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geomart.functions.dates import days_between, month_start
from geomart.operators.rollup import rollup_with_levels
from geomart.plans.cleaning import CLEANED_MODEL_CTE, cleaned_model
from geomart.sources.tables import read_table

MONEY_SUM = "decimal(29,2)"


def _delivered_orders(orders: DataFrame) -> DataFrame:
    return orders.where((F.col("order_status") == "delivered")
                        & F.col("order_delivered_customer_date").isNotNull()
                        & F.col("customer_id").isNotNull())


def delivery_performance(orders: DataFrame, customers: DataFrame) -> DataFrame:
    delivered = _delivered_orders(orders).join(customers.select("customer_id", "customer_state"),
                                               "customer_id")
    late = F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")
    return (delivered.groupBy("customer_state")
            .agg(F.count(F.lit(1)).alias("delivered_orders"),
                 F.count(F.when(late, F.lit(1))).alias("late_orders"),
                 F.avg(days_between("order_delivered_customer_date", "order_purchase_timestamp"))
                 .alias("avg_delivery_days"))
            .select("customer_state", "delivered_orders", "late_orders",
                    (F.col("late_orders") / F.col("delivered_orders")).alias("late_share"),
                    "avg_delivery_days"))


def delivery_performance_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per buyer state: delivered orders, late ones, their share and mean delivery days."""
    m = cleaned_model(spark, data_dir).tables
    return delivery_performance(m["order_headers"], m["customers"])


DELIVERY_PERFORMANCE_BY_STATE_SQL = CLEANED_MODEL_CTE + """
SELECT customer_state, count(*) AS delivered_orders,
       count(*) FILTER (WHERE order_delivered_customer_date > order_estimated_delivery_date) AS late_orders,
       (count(*) FILTER (WHERE order_delivered_customer_date > order_estimated_delivery_date)) / count(*) AS late_share,
       avg(order_delivered_customer_date - order_purchase_timestamp) AS avg_delivery_days
FROM co JOIN cc USING (customer_id)
WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
GROUP BY customer_state
"""


def approx_delivery_days_median_by_state(spark: SparkSession, data_dir: str,
                                         accuracy: int = 10_000) -> DataFrame:
    """Approximate median delivery days per buyer state (mergeable quantile sketches)."""
    m = cleaned_model(spark, data_dir).tables
    delivered = _delivered_orders(m["order_headers"]).join(
        m["customers"].select("customer_id", "customer_state"), "customer_id")
    days = days_between("order_delivered_customer_date", "order_purchase_timestamp")
    return delivered.groupBy("customer_state").agg(
        F.percentile_approx(days, 0.5, accuracy).cast("double").alias("median_days"))


def seller_revenue(items: DataFrame, sellers: DataFrame) -> DataFrame:
    joined = items.join(sellers.select("seller_id", "seller_state"), "seller_id")
    return joined.groupBy("seller_state").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("price").cast(MONEY_SUM).alias("revenue"),
        F.coalesce(F.sum("freight_value"), F.lit(0)).cast(MONEY_SUM).alias("freight"))


def seller_revenue_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items sold, revenue and freight per seller state."""
    m = cleaned_model(spark, data_dir).tables
    return seller_revenue(m["order_items"], m["sellers"])


SELLER_REVENUE_BY_STATE_SQL = CLEANED_MODEL_CTE + """
SELECT seller_state, count(*) AS items, CAST(sum(price) AS DECIMAL(29,2)) AS revenue,
       CAST(coalesce(sum(freight_value), 0) AS DECIMAL(29,2)) AS freight
FROM ci JOIN cs USING (seller_id) GROUP BY seller_state
"""


def category_revenue_english(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items and revenue per product category, with the English category name."""
    m = cleaned_model(spark, data_dir).tables
    per_category = (m["order_items"].join(m["products"].select("product_id", "product_category_name"),
                                          "product_id")
                    .groupBy("product_category_name")
                    .agg(F.count(F.lit(1)).alias("items"),
                         F.sum("price").cast(MONEY_SUM).alias("revenue")))
    names = m["product_category_name_translation"]
    return (per_category.join(names, "product_category_name", "left")
            .select("product_category_name", "product_category_name_english", "items", "revenue"))


CATEGORY_REVENUE_ENGLISH_SQL = CLEANED_MODEL_CTE + """
SELECT a.product_category_name, t.product_category_name_english, a.items, a.revenue
FROM (SELECT product_category_name, count(*) AS items, CAST(sum(price) AS DECIMAL(29,2)) AS revenue
      FROM ci JOIN cp USING (product_id) GROUP BY product_category_name) a
LEFT JOIN product_category_name_translation t ON a.product_category_name = t.product_category_name
"""


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order: items' price plus freight against the payments, and the difference."""
    m = cleaned_model(spark, data_dir).tables
    items = (m["order_items"].where(F.col("order_id").isNotNull()).groupBy("order_id")
             .agg(F.sum(F.col("price") + F.coalesce(F.col("freight_value"), F.lit(0)))
                  .cast(MONEY_SUM).alias("items_total")))
    paid = (m["order_payments"].where(F.col("order_id").isNotNull()).groupBy("order_id")
            .agg(F.sum("payment_value").cast(MONEY_SUM).alias("paid_total")))
    return (items.join(paid, "order_id", "full")
            .select("order_id", "items_total", "paid_total",
                    (F.col("paid_total") - F.col("items_total")).cast("decimal(30,2)").alias("difference")))


PAYMENT_RECONCILIATION_SQL = CLEANED_MODEL_CTE + """
SELECT order_id, i.items_total, p.paid_total,
       CAST(p.paid_total - i.items_total AS DECIMAL(30,2)) AS difference
FROM (SELECT order_id, CAST(sum(price + coalesce(freight_value, 0)) AS DECIMAL(29,2)) AS items_total
      FROM ci WHERE order_id IS NOT NULL GROUP BY order_id) i
FULL JOIN (SELECT order_id, CAST(sum(payment_value) AS DECIMAL(29,2)) AS paid_total
           FROM cpay WHERE order_id IS NOT NULL GROUP BY order_id) p USING (order_id)
"""


def review_score_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean review score of orders delivered on time, late, or not delivered."""
    m = cleaned_model(spark, data_dir).tables
    joined = m["order_reviews"].select("order_id", "review_score").join(
        m["order_headers"].select("order_id", "order_delivered_customer_date",
                                  "order_estimated_delivery_date"), "order_id")
    delivered = F.col("order_delivered_customer_date")
    bucket = (F.when(delivered.isNull(), F.lit("not_delivered"))
              .when(delivered > F.col("order_estimated_delivery_date"), F.lit("late"))
              .otherwise(F.lit("on_time")))
    return (joined.groupBy(bucket.alias("bucket"))
            .agg(F.count(F.lit(1)).alias("reviews"), F.avg("review_score").alias("avg_score")))


REVIEW_SCORE_BY_DELAY_SQL = CLEANED_MODEL_CTE + """
SELECT CASE WHEN order_delivered_customer_date IS NULL THEN 'not_delivered'
            WHEN order_delivered_customer_date > order_estimated_delivery_date THEN 'late'
            ELSE 'on_time' END AS bucket,
       count(*) AS reviews, avg(review_score) AS avg_score
FROM cr JOIN co USING (order_id) GROUP BY 1
"""


def _orders_with_person(m: dict) -> DataFrame:
    return m["order_headers"].select("order_id", "customer_id", "order_purchase_timestamp").join(
        m["customers"].select("customer_id", "customer_unique_id", "customer_state"), "customer_id")


def repeat_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons with two or more orders: order count, first and last purchase dates."""
    m = cleaned_model(spark, data_dir).tables
    return (_orders_with_person(m).groupBy("customer_unique_id")
            .agg(F.countDistinct("order_id").alias("orders"),
                 F.min("order_purchase_timestamp").alias("first_purchase"),
                 F.max("order_purchase_timestamp").alias("last_purchase"))
            .where(F.col("orders") >= 2))


REPEAT_BUYERS_SQL = CLEANED_MODEL_CTE + """
SELECT customer_unique_id, count(DISTINCT order_id) AS orders,
       min(order_purchase_timestamp) AS first_purchase, max(order_purchase_timestamp) AS last_purchase
FROM co JOIN cc USING (customer_id) GROUP BY 1 HAVING count(DISTINCT order_id) >= 2
"""


def monthly_gmv_rollup_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item value per buyer state and purchase month, with state subtotals and a total."""
    m = cleaned_model(spark, data_dir).tables
    items = m["order_items"].select("order_id", "price").join(
        m["order_headers"].select("order_id", "customer_id", "order_purchase_timestamp"), "order_id")
    items = items.join(m["customers"].select("customer_id", "customer_state"), "customer_id")
    monthly = items.select("customer_state", month_start("order_purchase_timestamp").alias("month"),
                           "price")
    out = rollup_with_levels(monthly, ["customer_state", "month"],
                             {"gmv": F.sum("price"), "items": F.count(F.lit(1))}, counts=("items",))
    return out.select("customer_state", "month", "grouping_level",
                      F.col("gmv").cast(MONEY_SUM).alias("gmv"), "items")


MONTHLY_GMV_ROLLUP_BY_STATE_SQL = CLEANED_MODEL_CTE + """
, t AS (SELECT customer_state, date_trunc('month', order_purchase_timestamp)::DATE AS month, price
        FROM ci JOIN co USING (order_id) JOIN cc USING (customer_id))
SELECT customer_state, month, CAST(GROUPING(customer_state, month) AS INTEGER) AS grouping_level,
       CAST(sum(price) AS DECIMAL(29,2)) AS gmv, count(*) AS items
FROM t GROUP BY GROUPING SETS ((customer_state, month), (customer_state))
UNION ALL SELECT NULL, NULL, 3, CAST(sum(price) AS DECIMAL(29,2)), count(*) FROM t
"""


def top_sellers_per_state(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` sellers with the most revenue in each seller state (ties: smaller id).

    The filter on the rank lets Spark keep only the top ``k`` of each state in
    every task before the shuffle (a window group limit), so a state with very
    many sellers is never sorted whole in one task.
    """
    m = cleaned_model(spark, data_dir).tables
    per_seller = (m["order_items"].join(m["sellers"].select("seller_id", "seller_state"), "seller_id")
                  .groupBy("seller_state", "seller_id")
                  .agg(F.sum("price").cast(MONEY_SUM).alias("revenue")))
    order = Window.partitionBy("seller_state").orderBy(F.desc("revenue"), F.asc("seller_id"))
    return (per_seller.withColumn("rank", F.row_number().over(order).cast("int"))
            .where(F.col("rank") <= k)
            .select("seller_state", "rank", "seller_id", "revenue"))


TOP_SELLERS_PER_STATE_SQL = CLEANED_MODEL_CTE + """
SELECT seller_state, rank, seller_id, revenue FROM (
  SELECT seller_state, seller_id, revenue,
         CAST(row_number() OVER (PARTITION BY seller_state ORDER BY revenue DESC, seller_id) AS INTEGER) AS rank
  FROM (SELECT seller_state, seller_id, CAST(sum(price) AS DECIMAL(29,2)) AS revenue
        FROM ci JOIN cs USING (seller_id) GROUP BY 1, 2))
WHERE rank <= 3
"""


def co_occurring_pairs(lines: DataFrame, group: str, item: str, min_groups: int = 2,
                       chunk: int = 1_000) -> DataFrame:
    """Pairs of different items found together in at least ``min_groups`` groups.

    ``lines`` holds (group, item) rows. An item below ``min_groups`` groups
    cannot be in a qualifying pair, so it is dropped before pairing. Pairs are
    built per group by an equi-join, with large groups salted: a group of k
    items is split into ceil(k / chunk) chunks by item hash, and every pair of
    chunks is joined on its own key, so no join key carries more than
    chunk x chunk candidate pairs however large one group is. Pair counts are
    partially aggregated before the final shuffle.

    Returns ``item_a``, ``item_b`` (item_a < item_b) and ``groups``.
    """
    lines = lines.select(group, item).where(F.col(group).isNotNull() & F.col(item).isNotNull()).distinct()
    frequent = (lines.groupBy(item).agg(F.count(F.lit(1)).alias("_groups"))
                .where(F.col("_groups") >= min_groups).select(item))
    lines = lines.join(frequent, item, "left_semi")
    sizes = lines.groupBy(group).agg(F.count(F.lit(1)).alias("_k"))
    salted = (lines.join(sizes, group)
              .withColumn("_chunks", F.ceil(F.col("_k") / F.lit(chunk)).cast("int"))
              .withColumn("_chunk", F.pmod(F.xxhash64(item), F.col("_chunks")).cast("int")))
    every = F.explode(F.sequence(F.lit(0), F.col("_chunks") - 1))
    a = salted.select(group, F.col(item).alias("item_a"), F.col("_chunk").alias("_ca"), every.alias("_cb"))
    b = salted.select(group, F.col(item).alias("item_b"), F.col("_chunk").alias("_cb"), every.alias("_ca"))
    return (a.join(b, [group, "_ca", "_cb"]).where(F.col("item_a") < F.col("item_b"))
            .groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("groups"))
            .where(F.col("groups") >= min_groups))


def products_bought_together(spark: SparkSession, data_dir: str, min_orders: int = 2) -> DataFrame:
    """Pairs of different products found together in at least ``min_orders`` orders."""
    m = cleaned_model(spark, data_dir).tables
    pairs = co_occurring_pairs(m["order_items"], "order_id", "product_id", min_orders)
    return pairs.select(F.col("item_a").alias("product_a"), F.col("item_b").alias("product_b"),
                        F.col("groups").alias("orders"))


PRODUCTS_BOUGHT_TOGETHER_SQL = CLEANED_MODEL_CTE + """
, l AS (SELECT DISTINCT order_id, product_id FROM ci WHERE product_id IS NOT NULL AND order_id IS NOT NULL)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders
FROM l a JOIN l b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2 HAVING count(*) >= 2
"""


def buyer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly cohorts of persons by first purchase, and how many buy in each later month."""
    m = cleaned_model(spark, data_dir).tables
    person_months = (_orders_with_person(m)
                     .select("customer_unique_id", month_start("order_purchase_timestamp").alias("month"))
                     .distinct())
    cohorts = person_months.groupBy("customer_unique_id").agg(F.min("month").alias("cohort_month"))
    offsets = person_months.join(cohorts, "customer_unique_id").select(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("month_offset"),
        "customer_unique_id")
    return offsets.groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("buyers"))


BUYER_COHORT_RETENTION_SQL = CLEANED_MODEL_CTE + """
, pm AS (SELECT DISTINCT customer_unique_id, date_trunc('month', order_purchase_timestamp)::DATE AS month
         FROM co JOIN cc USING (customer_id)),
c AS (SELECT customer_unique_id, min(month) AS cohort_month FROM pm GROUP BY 1)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS month_offset, count(*) AS buyers
FROM pm JOIN c USING (customer_unique_id) GROUP BY 1, 2
"""


def state_to_state_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, items and revenue per pair of seller state and buyer state."""
    m = cleaned_model(spark, data_dir).tables
    flows = (m["order_items"].select("order_id", "seller_id", "price")
             .join(m["sellers"].select("seller_id", "seller_state"), "seller_id")
             .join(m["order_headers"].select("order_id", "customer_id"), "order_id")
             .join(m["customers"].select("customer_id", "customer_state"), "customer_id"))
    return (flows.groupBy("seller_state", "customer_state")
            .agg(F.countDistinct("order_id").alias("orders"), F.count(F.lit(1)).alias("items"),
                 F.sum("price").cast(MONEY_SUM).alias("revenue"))
            .select("seller_state", "customer_state",
                    (F.col("seller_state") == F.col("customer_state")).alias("same_state"),
                    "orders", "items", "revenue"))


STATE_TO_STATE_FLOWS_SQL = CLEANED_MODEL_CTE + """
SELECT seller_state, customer_state, seller_state = customer_state AS same_state,
       count(DISTINCT order_id) AS orders, count(*) AS items, CAST(sum(price) AS DECIMAL(29,2)) AS revenue
FROM ci JOIN cs USING (seller_id) JOIN co USING (order_id) JOIN cc USING (customer_id)
GROUP BY 1, 2
"""


def light_product_sellers(spark: SparkSession, data_dir: str, max_zone: int = 1550,
                          max_weight: int = 100) -> DataFrame:
    """The three-table join: the seller of every cleaned item whose seller lies in a
    zone below ``max_zone`` and whose product weighs under ``max_weight`` grams.

    Both filters reach the Parquet scans; the filtered sellers and products are
    the small sides of the two joins.
    """
    m = cleaned_model(spark, data_dir).tables
    sellers = m["sellers"].where(F.col("seller_zip_code_prefix") < max_zone).select("seller_id")
    products = m["products"].where(F.col("product_weight_g") < max_weight).select("product_id")
    return (m["order_items"].select("seller_id", "product_id")
            .join(sellers, "seller_id").join(products, "product_id").select("seller_id"))


LIGHT_PRODUCT_SELLERS_SQL = CLEANED_MODEL_CTE + """
SELECT cs.seller_id FROM ci, cs, cp
WHERE cs.seller_zip_code_prefix < 1550 AND cp.product_weight_g < 100
  AND ci.seller_id = cs.seller_id AND ci.product_id = cp.product_id
"""


def light_product_sellers_reordered(spark: SparkSession, data_dir: str, max_zone: int = 1550,
                                    max_weight: int = 100) -> DataFrame:
    """The three-table join written sellers first: the same bag of rows as
    ``light_product_sellers`` whatever the order the tables are listed in."""
    m = cleaned_model(spark, data_dir).tables
    sellers = m["sellers"].where(F.col("seller_zip_code_prefix") < max_zone).select("seller_id")
    products = m["products"].where(F.col("product_weight_g") < max_weight).select("product_id")
    return (sellers.join(m["order_items"].select("seller_id", "product_id"), "seller_id")
            .join(products, "product_id").select("seller_id"))


def seller_delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller: delivered orders it took part in, how many arrived after the
    estimate, the late share and the mean delivery days, to rank sellers."""
    m = cleaned_model(spark, data_dir).tables
    orders = _delivered_orders(m["order_headers"]).select(
        "order_id", (F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")).alias("late"),
        days_between("order_delivered_customer_date", "order_purchase_timestamp").alias("days"))
    seller_orders = (m["order_items"].where(F.col("seller_id").isNotNull())
                     .select("seller_id", "order_id").distinct().join(orders, "order_id"))
    return (seller_orders.groupBy("seller_id")
            .agg(F.count(F.lit(1)).alias("delivered_orders"),
                 F.count(F.when(F.col("late"), 1)).alias("late_orders"),
                 F.avg("days").alias("avg_delivery_days"))
            .select("seller_id", "delivered_orders", "late_orders",
                    (F.col("late_orders") / F.col("delivered_orders")).alias("late_share"),
                    "avg_delivery_days"))


SELLER_DELIVERY_PERFORMANCE_SQL = CLEANED_MODEL_CTE + """
, so AS (SELECT DISTINCT seller_id, order_id FROM ci WHERE seller_id IS NOT NULL)
SELECT seller_id, count(*) AS delivered_orders,
       count(*) FILTER (WHERE order_delivered_customer_date > order_estimated_delivery_date) AS late_orders,
       (count(*) FILTER (WHERE order_delivered_customer_date > order_estimated_delivery_date)) / count(*) AS late_share,
       avg(order_delivered_customer_date - order_purchase_timestamp) AS avg_delivery_days
FROM so JOIN co USING (order_id)
WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL AND customer_id IS NOT NULL
GROUP BY seller_id
"""


def installment_interest_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """What long instalment plans cost buyers: per largest instalment count of an
    order, the orders, their item value (price plus freight), what was paid, and
    the surcharge as a share of the item value."""
    m = cleaned_model(spark, data_dir).tables
    items = (m["order_items"].where(F.col("order_id").isNotNull()).groupBy("order_id")
             .agg(F.sum(F.col("price") + F.coalesce(F.col("freight_value"), F.lit(0))).alias("items_total")))
    paid = (m["order_payments"].where(F.col("order_id").isNotNull()).groupBy("order_id")
            .agg(F.sum("payment_value").alias("paid_total"),
                 F.max("payment_installments").alias("installments")))
    per_order = items.join(paid, "order_id")
    return (per_order.groupBy("installments")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("items_total").cast(MONEY_SUM).alias("items_total"),
                 F.sum("paid_total").cast(MONEY_SUM).alias("paid_total"))
            .withColumn("surcharge_share",
                        ((F.col("paid_total") - F.col("items_total")) / F.col("items_total")).cast("double")))


INSTALLMENT_INTEREST_BY_PLAN_SQL = CLEANED_MODEL_CTE + """
, i AS (SELECT order_id, sum(price + coalesce(freight_value, 0)) AS items_total FROM ci
        WHERE order_id IS NOT NULL GROUP BY 1),
p AS (SELECT order_id, sum(payment_value) AS paid_total, max(payment_installments) AS installments FROM cpay
      WHERE order_id IS NOT NULL GROUP BY 1)
SELECT installments, count(*) AS orders, CAST(sum(items_total) AS DECIMAL(29,2)) AS items_total,
       CAST(sum(paid_total) AS DECIMAL(29,2)) AS paid_total,
       CAST((sum(paid_total) - sum(items_total)) / sum(items_total) AS DOUBLE) AS surcharge_share
FROM i JOIN p USING (order_id) GROUP BY installments
"""


def approx_price_quantiles_by_category(spark: SparkSession, data_dir: str,
                                       accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of item price per category.

    Uses mergeable quantile sketches (relative rank error 1/accuracy), so memory
    per category stays fixed however many items it has.
    """
    items = read_table(spark, data_dir, "order_items").select("product_id", "price")
    products = read_table(spark, data_dir, "products").select("product_id", "product_category_name")
    q = F.percentile_approx(F.col("price").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (items.join(products, "product_id").groupBy("product_category_name").agg(q.alias("_q"))
            .select("product_category_name", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))
