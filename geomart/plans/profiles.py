"""Profiles, lookups and rollups over the raw tables as given.

These jobs read the extracts without cleaning them: counts, key profiles,
point and range lookups on zones, and the calendar rollup of orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomart.functions.dates import date_parts
from geomart.operators.rollup import rollup_with_levels
from geomart.sources.extracts import read_clustered
from geomart.sources.tables import read_table


def calendar_rollup(orders: DataFrame, date_col: str = "order_purchase_timestamp",
                    id_col: str = "order_id") -> DataFrame:
    """Orders per purchase day, month and year with subtotals and a grand total.

    ``order_count`` counts non-NULL ids, repeats included; ``grouping_level``
    is 0 (day), 1 (month), 3 (year) or 7 (grand total).
    """
    dated = orders.select(*date_parts(date_col), F.col(id_col))
    return rollup_with_levels(dated, ["year", "month", "day"],
                              {"order_count": F.count(id_col)}, counts=("order_count",))


def orders_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per purchase day, month and year, with subtotals and a grand total."""
    return calendar_rollup(read_table(spark, data_dir, "order_headers"))


ORDERS_CALENDAR_ROLLUP_SQL = """
WITH t AS (
  SELECT CAST(year(CAST(order_purchase_timestamp AS DATE)) AS INTEGER) AS y,
         CAST(month(CAST(order_purchase_timestamp AS DATE)) AS INTEGER) AS m,
         CAST(day(CAST(order_purchase_timestamp AS DATE)) AS INTEGER) AS d,
         order_id
  FROM order_headers)
SELECT y AS year, m AS month, d AS day, CAST(GROUPING(y, m, d) AS INTEGER) AS grouping_level,
       COUNT(order_id) AS order_count
FROM t GROUP BY GROUPING SETS ((y, m, d), (y, m), (y))
UNION ALL
SELECT NULL, NULL, NULL, 7, COUNT(order_id) FROM t
"""


def _count_rows(df: DataFrame, label: str, label_col: str, count_col: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(count_col)).select(F.lit(label).alias(label_col), count_col)


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of sellers, customers, products and order_headers as given."""
    names = ("sellers", "customers", "products", "order_headers")
    frames = [_count_rows(read_table(spark, data_dir, n), n, "table_name", "row_count") for n in names]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


TABLE_COUNTS_SQL = """
SELECT 'sellers' AS table_name, count(*) AS row_count FROM sellers
UNION ALL SELECT 'customers', count(*) FROM customers
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'order_headers', count(*) FROM order_headers
"""


def filtered_counts(spark: SparkSession, data_dir: str, max_weight: int = 100,
                    max_zone: int = 1050) -> DataFrame:
    """Light products and sellers in low zones: the two filters of the three-table join."""
    products = read_table(spark, data_dir, "products").where(F.col("product_weight_g") < max_weight)
    sellers = read_table(spark, data_dir, "sellers").where(F.col("seller_zip_code_prefix") < max_zone)
    return (_count_rows(products, f"products_under_{max_weight}g", "measure", "row_count")
            .unionByName(_count_rows(sellers, f"sellers_zone_under_{max_zone}", "measure", "row_count")))


FILTERED_COUNTS_SQL = """
SELECT 'products_under_100g' AS measure, count(*) AS row_count FROM products WHERE product_weight_g < 100
UNION ALL SELECT 'sellers_zone_under_1050', count(*) FROM sellers WHERE seller_zip_code_prefix < 1050
"""


def customer_zip_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest, mean and largest customer zone, and the number of customer rows."""
    zone = F.col("customer_zip_code_prefix")
    return read_table(spark, data_dir, "customers").agg(
        F.min(zone).alias("min_zip"), F.avg(zone).alias("avg_zip"),
        F.max(zone).alias("max_zip"), F.count(F.lit(1)).alias("rows"))


CUSTOMER_ZIP_PROFILE_SQL = """
SELECT min(customer_zip_code_prefix) AS min_zip, avg(customer_zip_code_prefix) AS avg_zip,
       max(customer_zip_code_prefix) AS max_zip, count(*) AS rows
FROM customers
"""


def customers_in_zone(spark: SparkSession, data_dir: str, zone: int = 1310, clustered_dir: str | None = None) -> DataFrame:
    """Point lookup: every customer row of one zone (the filter reaches the Parquet scan).
    With ``clustered_dir``, a copy laid out by zone, only few of its files are read."""
    if clustered_dir:
        return read_clustered(spark, clustered_dir, "customer_zip_code_prefix", equal=zone)
    return read_table(spark, data_dir, "customers").where(F.col("customer_zip_code_prefix") == F.lit(zone))


CUSTOMERS_IN_ZONE_SQL = "SELECT * FROM customers WHERE customer_zip_code_prefix = 1310"


def customers_below_zone(spark: SparkSession, data_dir: str, bound: int = 1500, clustered_dir: str | None = None) -> DataFrame:
    """Range lookup: ids of customers whose zone is strictly below ``bound``, from the
    table or from a copy laid out by zone."""
    rows = (read_clustered(spark, clustered_dir, "customer_zip_code_prefix", below=bound) if clustered_dir
            else read_table(spark, data_dir, "customers"))
    return (rows.where(F.col("customer_zip_code_prefix") < F.lit(bound))
            .select("customer_id", "customer_unique_id"))


CUSTOMERS_BELOW_ZONE_SQL = """
SELECT customer_id, customer_unique_id FROM customers WHERE customer_zip_code_prefix < 1500
"""


def orders_preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` orders under an explicit total order (purchase time, id, then
    the other columns; NULLs last). Planned as a per-task top-n, then a merge."""
    orders = read_table(spark, data_dir, "order_headers")
    first = ["order_purchase_timestamp", "order_id"]
    rest = [c for c in orders.columns if c not in first]
    return orders.orderBy(*[F.col(c).asc_nulls_last() for c in first + rest]).limit(n)


ORDERS_PREVIEW_SQL = """
SELECT * FROM order_headers
ORDER BY order_purchase_timestamp NULLS LAST, order_id NULLS LAST, customer_id NULLS LAST,
         order_status NULLS LAST, order_approved_at NULLS LAST, order_delivered_carrier_date NULLS LAST,
         order_delivered_customer_date NULLS LAST, order_estimated_delivery_date NULLS LAST
LIMIT 5
"""


def first_rows_in_file_order(table: DataFrame, n: int) -> DataFrame:
    """The first ``n`` rows of a Parquet-backed table in stored order: by file
    name, then row position inside the file.

    A row that ``n`` others precede in its file is out, and Spark keeps only the
    first ``n`` of the rest in every task.
    """
    ordered = table.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    return ordered.where(F.col("_row") < n).orderBy("_file", "_row").limit(n).select(*table.columns)


def keep_first_orders(spark: SparkSession, data_dir: str, n: int = 1000) -> DataFrame:
    """Cut orders down to the first ``n`` rows in load order.

    Order headers carry no load-order column, so the Parquet file and row
    position stand for it.
    """
    return first_rows_in_file_order(read_table(spark, data_dir, "order_headers"), n)


KEEP_FIRST_ORDERS_SQL = "SELECT * FROM order_headers LIMIT 1000"


def approx_distinct_buyers_by_state(spark: SparkSession, data_dir: str,
                                    relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct persons per buyer state (HyperLogLog++ sketches merged
    across tasks; memory per state is fixed whatever the number of customers)."""
    customers = read_table(spark, data_dir, "customers")
    return customers.groupBy("customer_state").agg(
        F.approx_count_distinct("customer_unique_id", rsd=relative_error)
        .cast("double").alias("approx_persons"))
