"""Reading the marketplace's raw tables.

Each raw table is one Parquet dataset named after the table inside a data
folder. Reads are lazy, so Catalyst prunes columns and pushes filters into
the scan of whatever a job selects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The nine tables of the marketplace model, in load order, plus the batches
# of price changes applied to order items.
MODEL_TABLES = (
    "geolocation",
    "customers",
    "sellers",
    "products",
    "product_category_name_translation",
    "order_headers",
    "order_items",
    "order_payments",
    "order_reviews",
)
ADJUSTMENTS_TABLE = "price_adjustments"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One raw table as given: every row and column, nothing cleaned."""
    return spark.read.parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, names=MODEL_TABLES) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in names}
