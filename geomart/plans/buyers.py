"""What buyers are worth and what they complain about, on the cleaned model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomart.functions.text import words_col
from geomart.operators.identity import with_total_before
from geomart.plans.cleaning import CLEANED_MODEL_CTE, cleaned_model
from geomart.session import checkpoint_root

MONEY_SUM = "decimal(29,2)"


def score_from(persons: DataFrame, measure: str, n: int, steps: int = 5) -> list:
    """The smallest value of ``measure`` that gets score 2, 3, ...: a value scores
    1 + floor(steps * worse / n), where ``worse`` persons of ``n`` have a smaller one.

    Persons are counted per value first, so ties cost nothing and no task orders all
    persons. A score that no value reaches takes the next one's bound.
    """
    values = persons.groupBy(measure).agg(F.count(F.lit(1)).alias("persons"))
    number = F.datediff(measure, F.lit("1970-01-01")) if dict(persons.dtypes)[measure] == "date" else F.col(measure)
    worse = with_total_before(values.withColumn("_number", number), "_number", "persons", "worse")
    return list(worse.agg(*[F.min(F.when(F.col("worse") * steps >= n * k, F.col(measure))) for k in range(1, steps)]).first())


def rfm_scores(orders: DataFrame, payments: DataFrame, customers: DataFrame) -> DataFrame:
    """Recency, frequency and monetary scores (1 to 5, 5 best) per person with an order."""
    paid = payments.where("order_id IS NOT NULL").groupBy("order_id").agg(F.sum("payment_value").alias("paid"))
    placed = orders.join(paid, "order_id", "left").join(customers.select("customer_id", "customer_unique_id"), "customer_id")
    persons = placed.groupBy("customer_unique_id").agg(
        F.max("order_purchase_timestamp").alias("last_purchase"), F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("paid"), F.lit(0)).cast(MONEY_SUM).alias("paid"))
    checkpoint_root(orders.sparkSession)
    persons = persons.checkpoint()
    n = persons.count()
    scores = []
    for name, measure in (("recency", "last_purchase"), ("frequency", "orders"), ("monetary", "paid")):
        score = F.lit(1)
        for bound in score_from(persons, measure, n):
            if bound is not None:
                score = score + (F.col(measure) >= F.lit(bound)).cast("int")
        scores.append(score.alias(name))
    return persons.select("*", *scores)


def buyer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per person: last purchase, number of orders and money paid, each scored from 1
    to 5 against all other persons, to choose whom to address in campaigns."""
    m = cleaned_model(spark, data_dir).tables
    return rfm_scores(m["order_headers"], m["order_payments"], m["customers"])


BUYER_RFM_SCORES_SQL = CLEANED_MODEL_CTE + """
, persons AS (
  SELECT customer_unique_id, max(order_purchase_timestamp) AS last_purchase, count(*) AS orders,
         CAST(coalesce(sum(paid), 0) AS DECIMAL(29, 2)) AS paid
  FROM co JOIN cc USING (customer_id)
  LEFT JOIN (SELECT order_id, sum(payment_value) AS paid FROM cpay GROUP BY order_id) USING (order_id)
  GROUP BY customer_unique_id)
SELECT *,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_purchase) - 1) // count(*) OVER () AS INTEGER) AS recency,
       CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INTEGER) AS frequency,
       CAST(1 + 5 * (rank() OVER (ORDER BY paid) - 1) // count(*) OVER () AS INTEGER) AS monetary
FROM persons
"""


def text_topics(m: dict[str, DataFrame], min_reviews: int = 3) -> DataFrame:
    """Words per product category that at least ``min_reviews`` reviews with a score of
    2 or less contain. Each review counts once per category and word."""
    products = m["products"].select("product_id", "product_category_name")
    sold = m["order_items"].where("product_id IS NOT NULL AND order_id IS NOT NULL").join(products, "product_id")
    categories = sold.select("order_id", "product_category_name").distinct()
    reviews = m["order_reviews"].where("review_comment_message IS NOT NULL").select(
        "order_id", (F.col("review_score") <= 2).alias("low"), words_col("review_comment_message").alias("words"))
    said = reviews.join(categories, "order_id").withColumn("word", F.explode("words"))
    return (said.groupBy("product_category_name", "word")
            .agg(F.count_if("low").alias("low_reviews"), F.count_if(~F.coalesce("low", F.lit(True))).alias("other_reviews"))
            .where(F.col("low_reviews") >= min_reviews))


def review_text_topics(spark: SparkSession, data_dir: str, min_reviews: int = 3) -> DataFrame:
    """Frequent words of low-score reviews per product category, with the number of
    better reviews that use them too, to tell complaints from everyday words."""
    return text_topics(cleaned_model(spark, data_dir).tables, min_reviews)
