"""Extracts for other systems: CSV round trips, nested order documents, and a zone-clustered copy of customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geomart.plans.cleaning import cleaned_model
from geomart.session import new_work_dir, run_concurrently
from geomart.sources.extracts import load_csv, write_clustered, write_csv_extract
from geomart.sources.model import conform
from geomart.sources.tables import MODEL_TABLES, read_table

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in its low 33 bits


def _with_file_position(df: DataFrame, part_col: str, row_col: str) -> DataFrame:
    return (df.withColumn(part_col, F.spark_partition_id())
            .withColumn(row_col, F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _ROW_BITS) - 1))))


def csv_extract_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the nine model tables as CSV extracts, bulk-load them back by the
    declared schema, and count per column the rows whose loaded value differs
    from the typed table's value (rows matched in file order)."""
    root = out_dir or new_work_dir(spark, "csv_extracts")
    # The nine round trips are independent; run them side by side.
    results = run_concurrently([lambda n=name: _round_trip(spark, data_dir, root, n) for name in MODEL_TABLES])
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


def _round_trip(spark: SparkSession, data_dir: str, root: str, name: str) -> DataFrame:
    """Write one table's extract, load it back and count mismatches per column."""
    # Reading the same files twice gives the same splits in the same order,
    # so partition i of the table is the extract's part i.
    raw = read_table(spark, data_dir, name)
    path = f"{root}/{name}"
    write_csv_extract(raw, path)
    expected = _with_file_position(conform(raw, name), "_part", "_row")
    loaded = load_csv(spark, path, name).withColumn("_file", F.col("_metadata.file_name")) \
        .withColumn("_mono", F.monotonically_increasing_id())
    loaded = (loaded.withColumn("_part", F.regexp_extract("_file", r"^part-(\d+)", 1).cast("int"))
              .withColumn("_row", (F.row_number().over(Window.partitionBy("_file").orderBy("_mono")) - 1)
                          .cast("bigint"))
              .drop("_file", "_mono"))
    cols = [c for c in expected.columns if c not in ("_part", "_row")]
    e = expected.select("_part", "_row", *[F.col(c).alias(f"e_{c}") for c in cols])
    lo = loaded.select("_part", "_row", *[F.col(c).alias(f"l_{c}") for c in cols],
                       F.lit(1).alias("_loaded"))
    joined = e.join(lo, ["_part", "_row"], "full")
    counts = joined.agg(
        F.count("_loaded").alias("rows_loaded"),
        *[F.count(F.when(~F.col(f"e_{c}").eqNullSafe(F.col(f"l_{c}")), 1)).alias(c) for c in cols])
    # Materialised here so the comparison runs inside this task's thread.
    return counts.select(
        F.lit(name).alias("table_name"),
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("bigint").alias("mismatches"))
                            for c in cols])).alias("m"), "rows_loaded") \
        .select("table_name", "m.column_name", F.col("rows_loaded").cast("bigint"), "m.mismatches") \
        .checkpoint()


def cluster_customers_by_zone(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write customers laid out by zone (block folders, range-sorted files) and read
    the copy back with the table's own columns. Lookups by zone read few of its files
    (``customers_in_zone`` and ``customers_below_zone`` with the copy's folder)."""
    customers = read_table(spark, data_dir, "customers")
    path = out_dir or new_work_dir(spark, "customers_by_zone")
    write_clustered(customers, path, "customer_zip_code_prefix")
    return spark.read.parquet(path).select(*customers.columns)


def order_document_rows(m: dict[str, DataFrame]) -> DataFrame:
    """One nested row per cleaned order: its buyer, and its items, payments and reviews
    as ordered lists, which are empty where there are none."""
    items = m["order_items"].join(m["products"].select("product_id", "product_category_name"), "product_id", "left")
    lists = {
        "items": (items, ("order_item_id", "product_id", "product_category_name", "seller_id", "price", "freight_value")),
        "payments": (m["order_payments"], ("payment_sequential", "payment_type", "payment_installments", "payment_value")),
        "reviews": (m["order_reviews"], ("review_id", "review_score", "review_comment_title", "review_comment_message")),
    }
    orders = m["order_headers"].select("order_id", "customer_id", "order_status", "order_purchase_timestamp",
                                       "order_delivered_customer_date", "order_estimated_delivery_date")
    for name, (rows, fields) in lists.items():
        # Entries sort by their first field, which numbers or names them.
        entries = rows.where("order_id IS NOT NULL").groupBy("order_id").agg(F.array_sort(F.collect_list(F.struct(*fields))).alias(name))
        empty = F.array().cast(entries.schema[name].dataType)
        orders = orders.join(entries, "order_id", "left").withColumn(name, F.coalesce(name, empty))
    buyers = m["customers"].select("customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state")
    return orders.join(buyers, "customer_id", "left").select(
        "order_id", "order_status", "order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date",
        "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state", *lists)


def order_documents(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every cleaned order as one nested JSON document per line, for search and
    customer service, and return the documents read back from the files."""
    path = out_dir or new_work_dir(spark, "order_documents")
    documents = order_document_rows(cleaned_model(spark, data_dir).tables)
    documents.write.json(path)
    return spark.read.schema(documents.schema).json(path, mode="FAILFAST")
