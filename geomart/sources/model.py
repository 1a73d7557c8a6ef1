"""The declared marketplace model: column types, text limits and keys.

The operational database declares every table up front (typed columns, character
limits, six primary keys and eight foreign keys), the keys only after
cleaning. Here the declaration is data: ``conform`` casts a raw table to it and
fails on values that break it, and the audit operators check its keys.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Field:
    name: str
    type: str                # Spark SQL type name
    max_chars: int | None = None


def _f(name, typ, max_chars=None):
    return Field(name, typ, max_chars)


MONEY = "decimal(19,2)"

# Declared columns of each model table, in table order. Text limits are in
# characters; dates are calendar days (time of day dropped on load).
SCHEMAS: dict[str, tuple[Field, ...]] = {
    "geolocation": (
        _f("load_seq", "bigint"),
        _f("geolocation_zip_code_prefix", "int"),
        _f("geolocation_lat", "double"),
        _f("geolocation_lng", "double"),
        _f("geolocation_city", "string", 50),
        _f("geolocation_state", "string", 20),
    ),
    "customers": (
        _f("customer_id", "string", 50),
        _f("customer_unique_id", "string", 50),
        _f("customer_zip_code_prefix", "int"),
        _f("customer_city", "string", 50),
        _f("customer_state", "string", 20),
    ),
    "sellers": (
        _f("seller_id", "string", 50),
        _f("seller_zip_code_prefix", "int"),
        _f("seller_city", "string", 50),
        _f("seller_state", "string", 20),
    ),
    "products": (
        _f("product_id", "string", 50),
        _f("product_category_name", "string", 100),
        _f("product_name_lenght", "int"),
        _f("product_description_lenght", "int"),
        _f("product_photos_qty", "int"),
        _f("product_weight_g", "int"),
        _f("product_length_cm", "int"),
        _f("product_height_cm", "int"),
        _f("product_width_cm", "int"),
    ),
    "product_category_name_translation": (
        _f("product_category_name", "string"),
        _f("product_category_name_english", "string"),
    ),
    "order_headers": (
        _f("order_id", "string", 50),
        _f("customer_id", "string", 50),
        _f("order_status", "string", 20),
        _f("order_purchase_timestamp", "date"),
        _f("order_approved_at", "date"),
        _f("order_delivered_carrier_date", "date"),
        _f("order_delivered_customer_date", "date"),
        _f("order_estimated_delivery_date", "date"),
    ),
    "order_items": (
        _f("order_id", "string", 50),
        _f("order_item_id", "int"),
        _f("product_id", "string", 50),
        _f("seller_id", "string", 50),
        _f("shipping_limit_date", "date"),
        _f("price", MONEY),
        _f("freight_value", MONEY),
    ),
    "order_payments": (
        _f("order_id", "string", 50),
        _f("payment_sequential", "int"),
        _f("payment_type", "string", 50),
        _f("payment_installments", "int"),
        _f("payment_value", MONEY),
    ),
    "order_reviews": (
        _f("review_id", "string", 50),
        _f("order_id", "string", 50),
        _f("review_score", "int"),
        _f("review_comment_title", "string", 100),
        _f("review_comment_message", "string"),
        _f("review_creation_date", "date"),
        _f("review_answer_timestamp", "date"),
    ),
}


@dataclass(frozen=True)
class PrimaryKey:
    name: str
    table: str
    column: str


@dataclass(frozen=True)
class ForeignKey:
    name: str
    table: str
    column: str
    parent: str
    parent_column: str


# The six primary keys; the located-zone table is keyed by zone.
PRIMARY_KEYS = (
    PrimaryKey("geolocation2_pkey", "geolocation", "geolocation_zip_code_prefix"),
    PrimaryKey("sellers_pkey", "sellers", "seller_id"),
    PrimaryKey("customers_pkey", "customers", "customer_id"),
    PrimaryKey("products_pkey", "products", "product_id"),
    PrimaryKey("orders_pkey", "order_headers", "order_id"),
    PrimaryKey("order_reviews_pkey", "order_reviews", "review_id"),
)

# The eight foreign keys, parents before children.
FOREIGN_KEYS = (
    ForeignKey("fk_seller_geolocation", "sellers", "seller_zip_code_prefix",
               "geolocation", "geolocation_zip_code_prefix"),
    ForeignKey("fk_customer_on_geolocation", "customers", "customer_zip_code_prefix",
               "geolocation", "geolocation_zip_code_prefix"),
    ForeignKey("fk_orders_customers", "order_headers", "customer_id", "customers", "customer_id"),
    ForeignKey("fk_orderitems_seller", "order_items", "seller_id", "sellers", "seller_id"),
    ForeignKey("fk_orderitems_products", "order_items", "product_id", "products", "product_id"),
    ForeignKey("fk_orderitems_order", "order_items", "order_id", "order_headers", "order_id"),
    ForeignKey("fk_orderpayments_orders", "order_payments", "order_id", "order_headers", "order_id"),
    ForeignKey("fk_orderreviews_order", "order_reviews", "order_id", "order_headers", "order_id"),
)

# The entity key of each table whose key may be duplicated in the raw extract.
ENTITY_KEYS = {
    "sellers": "seller_id",
    "customers": "customer_id",
    "products": "product_id",
    "order_headers": "order_id",
    "order_reviews": "review_id",
}


def column_names(table: str) -> list[str]:
    return [f.name for f in SCHEMAS[table]]


def _conformed(field: Field) -> Column:
    value = F.col(field.name).cast(field.type)
    if field.max_chars is None:
        return value.alias(field.name)
    too_long = F.char_length(value) > F.lit(field.max_chars)
    message = F.concat(F.lit(f"{field.name} is longer than {field.max_chars} characters: "),
                       F.substring(value, 1, 80))
    return F.when(too_long, F.raise_error(message)).otherwise(value).alias(field.name)


def conform(df: DataFrame, table: str) -> DataFrame:
    """Cast a raw table to its declared columns; over-long text fails the job.

    Timestamps become their calendar day. Casts run under ANSI rules, so a
    value that cannot be converted fails the job as well. Nothing is trimmed
    or case-folded.
    """
    return df.select(*[_conformed(f) for f in SCHEMAS[table]])
