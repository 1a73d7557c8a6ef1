"""Predicting low review scores from delivery and order facts.

Reviews are labelled low when the score is 2 or less. Features come only
from the reviewed order: delivery timing against the estimate, order status,
items, money, payments, product sizes and whether seller and buyer share a
state; the review itself contributes only its key and label. Features are
aggregated per order with grouped aggregates and joined to the reviews, then
a random-forest classifier (Spark ML) is fitted on the training reviews
and scores the held-out ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomart.functions.dates import days_between
from geomart.plans.cleaning import cleaned_model

# Held-out reviews: ids starting with one of these characters.
TEST_PREFIXES = ("0", "1", "2", "3")

FEATURES = [
    "delivered", "late", "lateness", "delivery_days", "days_past_estimate", "estimated_days", "approval_days",
    "carrier_days", "status_code", "items", "sellers", "products", "order_price", "order_freight",
    "freight_share", "max_weight", "total_weight", "mean_photos", "payments", "max_installments",
    "paid_total", "uses_voucher", "paid_gap", "same_state_share", "purchase_dow",
]

# Lateness, in days, given to orders that never arrived.
NOT_DELIVERED_LATENESS = 60.0

# Order statuses in lifecycle order, used as a numeric feature.
STATUSES = ["created", "approved", "invoiced", "processing", "shipped", "delivered",
            "unavailable", "canceled"]


def review_features(m: dict) -> DataFrame:
    """One row per cleaned review: ``review_id``, ``label`` (score <= 2) and the features."""
    o = m["order_headers"]
    delivered = F.col("order_delivered_customer_date")
    status_code = F.coalesce(F.array_position(F.array(*[F.lit(s) for s in STATUSES]),
                                              F.col("order_status")), F.lit(0))
    orders = o.select(
        "order_id", "customer_id",
        delivered.isNotNull().cast("double").alias("delivered"),
        (delivered > F.col("order_estimated_delivery_date")).cast("double").alias("late"),
        days_between(delivered, "order_purchase_timestamp").cast("double").alias("delivery_days"),
        days_between(delivered, "order_estimated_delivery_date").cast("double").alias("days_past_estimate"),
        # Days past the estimate, with an undelivered order counted as very late.
        F.coalesce(days_between(delivered, "order_estimated_delivery_date").cast("double"),
                   F.lit(NOT_DELIVERED_LATENESS)).alias("lateness"),
        days_between("order_estimated_delivery_date", "order_purchase_timestamp").cast("double").alias("estimated_days"),
        days_between("order_approved_at", "order_purchase_timestamp").cast("double").alias("approval_days"),
        days_between("order_delivered_carrier_date", "order_purchase_timestamp").cast("double").alias("carrier_days"),
        status_code.cast("double").alias("status_code"),
        F.dayofweek("order_purchase_timestamp").cast("double").alias("purchase_dow"))
    items = (m["order_items"].join(m["products"].select("product_id", "product_weight_g", "product_photos_qty"),
                                   "product_id", "left")
             .join(m["sellers"].select("seller_id", "seller_state"), "seller_id", "left"))
    customers = m["customers"].select("customer_id", "customer_state")
    item_facts = (items.join(o.select("order_id", "customer_id"), "order_id")
                  .join(customers, "customer_id", "left")
                  .groupBy("order_id").agg(
                      F.count(F.lit(1)).cast("double").alias("items"),
                      F.countDistinct("seller_id").cast("double").alias("sellers"),
                      F.countDistinct("product_id").cast("double").alias("products"),
                      F.sum("price").cast("double").alias("order_price"),
                      F.sum("freight_value").cast("double").alias("order_freight"),
                      F.max("product_weight_g").cast("double").alias("max_weight"),
                      F.sum("product_weight_g").cast("double").alias("total_weight"),
                      F.avg("product_photos_qty").alias("mean_photos"),
                      F.avg((F.col("seller_state") == F.col("customer_state")).cast("double"))
                      .alias("same_state_share")))
    pay_facts = m["order_payments"].groupBy("order_id").agg(
        F.count(F.lit(1)).cast("double").alias("payments"),
        F.max("payment_installments").cast("double").alias("max_installments"),
        F.sum("payment_value").cast("double").alias("paid_total"),
        F.max((F.col("payment_type") == "voucher").cast("double")).alias("uses_voucher"))
    reviews = m["order_reviews"].select("review_id", "order_id",
                                        (F.col("review_score") <= 2).cast("double").alias("label"))
    x = (reviews.join(orders, "order_id", "left").join(item_facts, "order_id", "left")
         .join(pay_facts, "order_id", "left")
         .withColumn("freight_share", F.col("order_freight") / (F.col("order_price") + F.col("order_freight")))
         .withColumn("paid_gap", F.col("paid_total") - F.col("order_price") - F.col("order_freight")))
    return x.select("review_id", "label", *[F.coalesce(F.col(c).cast("double"), F.lit(-1.0)).alias(c)
                                            for c in FEATURES])


def held_out(review_id) -> F.Column:
    return F.substring(review_id, 1, 1).isin(*TEST_PREFIXES)


def review_score_model(spark: SparkSession, data_dir: str, seed: int = 11) -> DataFrame:
    """Probability that each held-out review is low (score <= 2)."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    data = review_features(cleaned_model(spark, data_dir).tables).checkpoint()
    train = data.where(~held_out(F.col("review_id")))
    test = data.where(held_out(F.col("review_id")))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=100, maxDepth=5,
                               minInstancesPerNode=5, seed=seed),
    ])
    model = pipeline.fit(train)
    return model.transform(test).select(
        "review_id", vector_to_array("probability")[1].alias("p_low"))
