"""From the raw extracts to a keyed, orphan-free model.

The cleaning mirrors the operational database's load procedure, re-planned as
Spark jobs:

1. every table is conformed to its declared types and text limits;
2. identical rows collapse to one;
3. rows of an entity whose key occurs in two or more *different* rows are set
   aside (quarantined) instead of being kept arbitrarily;
4. the located-zone table keeps the first-loaded row of every zone;
5. children whose non-NULL key has no parent are removed, parents first:
   sellers and customers by zone, orders by customer, items by seller,
   product and order, payments and reviews by order. Products are never
   pruned, and a NULL child key is never removed.

``clean_tables`` builds this lazily. ``publish_clean_model`` runs it end to
end: it writes all tables into a fresh folder, audits the written tables
against all fourteen keys, and publishes them together only when every count
is zero; a run that fails leaves nothing behind. Published models last: jobs of
any later application find and read them (``cleaned_model``), as a data team
would: clean once, query many times. Every model also keeps the rows that it
received, cleaned away or not, so that ``plans/maintenance.py`` can carry on
from it when more arrive.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomart.operators.identity import keep_first
from geomart.operators.orphans import keep_referenced
from geomart.session import lasting_dir, new_work_dir, run_concurrently
from geomart.sources.model import ENTITY_KEYS, FOREIGN_KEYS, SCHEMAS, conform
from geomart.sources.sinks import write_bucketed_table, write_parquet
from geomart.sources.tables import MODEL_TABLES, read_tables
from geomart.sources.versions import Version, latest, next_version

ZONE = "geolocation_zip_code_prefix"


@dataclass
class CleanModel:
    tables: dict[str, DataFrame]
    quarantine: dict[str, DataFrame] = field(default_factory=dict)


def typed_tables(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Every model table conformed to its declared schema."""
    return {name: conform(df, name) for name, df in raw.items() if name in SCHEMAS}


def split_conflicting_keys(distinct: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split distinct rows into (kept, quarantined) by whether ``key`` is shared.

    The keys held by two or more different rows come from one partially
    aggregated count per key; they are normally few, so adaptive execution
    turns both joins against them into broadcasts at run time, and a key
    carried by very many rows is never gathered into one task. A NULL key
    counts as a value of its own.
    """
    shared = (distinct.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_rows"))
              .where(F.col("_rows") > 1).select("_key"))
    on = distinct[key].eqNullSafe(shared["_key"])
    return distinct.join(shared, on, "left_anti"), distinct.join(shared, on, "left_semi")


def located_zones(geolocation: DataFrame) -> DataFrame:
    """The located-zone table: the first-loaded row of every zone."""
    return keep_first(geolocation, [ZONE], "load_seq", bounded_groups=True)


def _no_stage(name: str, df: DataFrame) -> DataFrame:
    return df


def received_rows(typed: DataFrame, name: str) -> DataFrame:
    """The different rows of a conformed table. Locations keep repeats, as only the
    first row of a zone counts."""
    return typed if name == "geolocation" else typed.dropDuplicates()


def clean_table(name: str, received: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """One table's cleaned rows, from its received rows and its cleaned parents."""
    if name == "geolocation":
        return located_zones(received)
    rows = split_conflicting_keys(received, ENTITY_KEYS[name])[0] if name in ENTITY_KEYS else received
    for fk in FOREIGN_KEYS:
        if fk.table == name:
            rows = keep_referenced(rows, fk.column, parents[fk.parent], fk.parent_column, parent_unique=True)
    return rows


# Tables by the length of their way to a table without parents.
LEVELS = (("geolocation", "product_category_name_translation", "products"), ("sellers", "customers"),
          ("order_headers",), ("order_items", "order_payments", "order_reviews"))


def clean_tables(typed: dict[str, DataFrame], stage=_no_stage) -> CleanModel:
    """The cleaned model from conformed raw tables.

    ``stage(name, df)`` is applied to every intermediate and final table as it
    is produced, parents before children. The default keeps everything lazy;
    ``publish_clean_model`` writes each table and continues from the written
    copy, so no table is computed twice and every child is built from its
    already-cleaned parents.
    """
    def level(builders: dict) -> dict:
        # Tables of one level depend only on earlier levels: when they are
        # written, they are written side by side.
        names = list(builders)
        calls = [lambda n=n: stage(n, builders[n]()) for n in names]
        outs = run_concurrently(calls) if stage is not _no_stage else [c() for c in calls]
        return dict(zip(names, outs))

    received = level({f"received/{n}": (lambda n=n: received_rows(typed[n], n)) for n in MODEL_TABLES})
    received = {n: received[f"received/{n}"] for n in MODEL_TABLES}
    t: dict[str, DataFrame] = {}
    for names in LEVELS:
        t.update(level({n: (lambda n=n: clean_table(n, received[n], t)) for n in names}))
    quarantine = {n: split_conflicting_keys(received[n], key)[1] for n, key in ENTITY_KEYS.items()}
    return CleanModel({name: t[name] for name in MODEL_TABLES}, quarantine)


def input_fingerprint(spark: SparkSession, data_dir: str, names=MODEL_TABLES) -> list:
    """Number of raw input files and a hash of their paths, sizes and modification
    times, computed from the file listing on the executors (no file is read)."""
    from geomart.sources.tables import table_path
    files = spark.read.format("binaryFile").load([table_path(data_dir, n) for n in names])
    row = files.agg(F.count(F.lit(1)).alias("n"),
                    F.sum(F.xxhash64("path", "length", "modificationTime")
                          .cast("decimal(38,0)")).alias("h")).first()
    return [row.n, str(row.h)]


def default_model_dir(spark: SparkSession, data_dir: str) -> str:
    """Where the cleaned model of the raw tables in ``data_dir`` lasts."""
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{lasting_dir(spark)}/geomart/models/{digest}"


def cleaned_model(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> CleanModel:
    """The cleaned model of the raw tables in ``data_dir``, read from its published version.

    The first call ever cleans, audits and publishes the model (see
    ``publish_clean_model``); later calls over unchanged inputs, also of other
    applications, read the same published tables.
    """
    root = model_dir or default_model_dir(spark, data_dir)
    version, source = latest(spark, root), input_fingerprint(spark, data_dir)
    if version is None or version.info.get("source") != source or version.info.get("layout") != LAYOUT:
        version = publish_clean_model(spark, data_dir, root, source)
    return CleanModel(read_published(spark, version))


# Tables keyed or referenced by order_id: published bucketed on it, so the
# order-level joins and aggregates between them need no shuffle.
ORDER_KEYED = ("order_headers", "order_items", "order_payments", "order_reviews")
LAYOUT = 1  # of what a version describes
# Orders per bucket the bucket count aims for.
ORDERS_PER_BUCKET = 500_000


def order_bucket_count(orders: int) -> int:
    """Buckets for the order tables: about ORDERS_PER_BUCKET orders each, however
    many there are (all four tables share the count)."""
    return max(1, -(-orders // ORDERS_PER_BUCKET))


def catalog_name(path: str) -> str:
    """Name in the session's catalog of the bucketed table at ``path``."""
    return f"geomart_{hashlib.sha1(path.rstrip('/').encode()).hexdigest()[:24]}"


def write_model_table(df: DataFrame, path: str, name: str, buckets: int) -> DataFrame:
    """Writes one table of a model to ``path``, bucketed if others join it by order,
    and returns it read back."""
    if name in ORDER_KEYED:
        return write_bucketed_table(df, path, catalog_name(path), "order_id", buckets)
    write_parquet(df, path)
    return df.sparkSession.read.parquet(path)


def read_model_table(spark: SparkSession, path: str, name: str, buckets: int) -> DataFrame:
    """A written table of a model. A session that did not write a bucketed table
    enters it in its catalog, so that joins by order need no shuffle there either."""
    if name not in ORDER_KEYED:
        return spark.read.parquet(path)
    table = catalog_name(path)
    if not spark.catalog.tableExists(table):
        columns = ", ".join(f"{f.name} {f.type}" for f in SCHEMAS[name])
        location = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING parquet CLUSTERED BY (order_id) "
                  f"SORTED BY (order_id) INTO {buckets} BUCKETS LOCATION '{location}'")
    return spark.table(table)


def read_published(spark: SparkSession, version: Version) -> dict[str, DataFrame]:
    """The cleaned tables of a published version."""
    return {name: read_model_table(spark, version.info["tables"][name], name, version.info["buckets"]) for name in MODEL_TABLES}


def forget_tables(spark: SparkSession, folder: str) -> None:
    """Drops what a failed run entered in the catalog for tables in ``folder``."""
    for name in ORDER_KEYED:
        spark.sql(f"DROP TABLE IF EXISTS {catalog_name(f'{folder}/{name}')}")


def cleaned_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sellers: repeats collapsed, conflicting keys quarantined, unknown zones removed."""
    return cleaned_model(spark, data_dir).tables["sellers"]


def cleaned_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers: repeats collapsed, conflicting keys quarantined, unknown zones removed."""
    return cleaned_model(spark, data_dir).tables["customers"]


def cleaned_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders typed to dates: repeats collapsed, conflicting keys quarantined,
    orders of unknown customers removed."""
    return cleaned_model(spark, data_dir).tables["order_headers"]


def cleaned_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items: repeats collapsed, lines of unknown sellers, products or orders removed."""
    return cleaned_model(spark, data_dir).tables["order_items"]


def cleaned_order_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments: repeats collapsed, payments of unknown orders removed."""
    return cleaned_model(spark, data_dir).tables["order_payments"]


def cleaned_order_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews: repeats collapsed, conflicting review keys quarantined,
    reviews of unknown orders removed."""
    return cleaned_model(spark, data_dir).tables["order_reviews"]


def load_raw_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Conform the nine model tables and write them as typed tables.

    Every column of every table is converted and length-checked while it is
    written, so one bad value fails the job, which then removes what it wrote;
    tables are published together only after all nine were written. Returns
    ``table_name`` and ``row_count`` of each written table.
    """
    typed = typed_tables(read_tables(spark, data_dir))
    with next_version(spark, out_dir or new_work_dir(spark, "typed_tables")) as draft:
        run_concurrently([lambda n=name: write_parquet(typed[n], f"{draft.folder}/{n}") for name in MODEL_TABLES])
        draft.info = {"tables": {name: f"{draft.folder}/{name}" for name in MODEL_TABLES}}
    return _row_counts(spark, draft.folder, MODEL_TABLES)


def _row_counts(spark: SparkSession, version: str, names) -> DataFrame:
    counts = [spark.read.parquet(f"{version}/{name}")
              .agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(name).alias("table_name"), "row_count") for name in names]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


class ModelAuditError(RuntimeError):
    """Raised when the cleaned model breaks a declared key; nothing is published."""


def quarantined(name: str, rows: DataFrame) -> DataFrame:
    """Quarantined rows as they are kept: ``table_name``, the shared ``key``, ``row`` as JSON."""
    return rows.select(F.lit(name).alias("table_name"), F.col(ENTITY_KEYS[name]).alias("key"), F.to_json(F.struct(*rows.columns)).alias("row"))


def refuse_broken_keys(tables: dict[str, DataFrame]) -> None:
    """Raises an error if a model's tables break one of the fourteen declared keys."""
    from geomart.plans.integrity import audit_counts

    broken = [(r.constraint_name, r.violations) for r in audit_counts(tables).collect() if r.violations]
    if broken:
        raise ModelAuditError(f"the cleaned model breaks keys {broken} and is not published")


def publish_clean_model(spark: SparkSession, data_dir: str, model_dir: str | None = None, source: list | None = None) -> Version:
    """Publishes the cleaned model of the raw tables in ``data_dir`` (see ``publish_model``)."""
    return publish_model(spark, read_tables(spark, data_dir), model_dir or default_model_dir(spark, data_dir),
                         source or input_fingerprint(spark, data_dir))


def publish_model(spark: SparkSession, raw: dict[str, DataFrame], model_dir: str, source: list | None = None) -> Version:
    """Clean, write, audit and publish the model as the next version in ``model_dir``.

    The nine cleaned tables, the quarantined rows and all received rows go into one
    new folder. The written tables are audited against all fourteen declared keys, and
    only when every count is zero does the version become visible. A run that fails
    removes its folder and catalog entries; after one that was killed, a rerun starts
    in a new folder. The raw tables are only read; ``source`` tells which they were.
    """
    buckets = order_bucket_count(raw["order_headers"].count())
    with next_version(spark, model_dir) as draft:
        folder = draft.folder
        try:
            model = clean_tables(typed_tables(raw), lambda name, df: write_model_table(df, f"{folder}/{name}", name, buckets))
            run_concurrently([lambda n=name, rows=rows: write_parquet(quarantined(n, rows), f"{folder}/quarantine/{n}")
                              for name, rows in model.quarantine.items()])
            refuse_broken_keys(model.tables)
        except BaseException:
            forget_tables(spark, folder)
            raise
        draft.info = {"layout": LAYOUT, "source": source, "buckets": buckets,
                      "tables": {n: f"{folder}/{n}" for n in MODEL_TABLES},
                      "received": {n: [f"{folder}/received/{n}"] for n in MODEL_TABLES},
                      "quarantine": {n: f"{folder}/quarantine/{n}" for n in ENTITY_KEYS}}
    return latest(spark, model_dir)


def clean_model(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Load, clean and constrain end to end: raw tables to a keyed, orphan-free, audited model.

    Publishes a new version (``publish_clean_model``) and returns one row per
    table: ``raw_rows``, ``quarantined_rows`` and ``clean_rows``.
    """
    info = publish_clean_model(spark, data_dir, model_dir).info
    raw = read_tables(spark, data_dir)
    measures = []
    for name in MODEL_TABLES:
        measures.append(_count_as(raw[name], name, "raw_rows"))
        if name in ENTITY_KEYS:
            measures.append(_count_as(spark.read.parquet(info["quarantine"][name]),
                                      name, "quarantined_rows"))
        measures.append(_count_as(spark.read.parquet(info["tables"][name]), name, "clean_rows"))
    long = measures[0]
    for m in measures[1:]:
        long = long.unionByName(m)
    return long.groupBy("table_name").agg(
        *[F.coalesce(F.sum(F.when(F.col("measure") == m, F.col("value"))), F.lit(0))
          .cast("bigint").alias(m) for m in ("raw_rows", "quarantined_rows", "clean_rows")])


def _count_as(df: DataFrame, table: str, measure: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("value")).select(
        F.lit(table).alias("table_name"), F.lit(measure).alias("measure"), "value")


# DuckDB SQL of the cleaned model, as common table expressions over the raw
# tables: cs sellers, cc customers, cp products, co orders, ci items,
# cpay payments, cr reviews, geo2 located zones.
CLEANED_MODEL_CTE = """
WITH
geo2 AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY geolocation_zip_code_prefix ORDER BY load_seq) AS rn
    FROM (SELECT DISTINCT * FROM geolocation)) WHERE rn = 1),
s0 AS (SELECT DISTINCT * FROM sellers),
cs AS (
  SELECT * FROM s0
  WHERE seller_id IN (SELECT seller_id FROM s0 GROUP BY seller_id HAVING count(*) = 1)
    AND (seller_zip_code_prefix IS NULL
         OR seller_zip_code_prefix IN (SELECT geolocation_zip_code_prefix FROM geo2))),
c0 AS (SELECT DISTINCT * FROM customers),
cc AS (
  SELECT * FROM c0
  WHERE customer_id IN (SELECT customer_id FROM c0 GROUP BY customer_id HAVING count(*) = 1)
    AND (customer_zip_code_prefix IS NULL
         OR customer_zip_code_prefix IN (SELECT geolocation_zip_code_prefix FROM geo2))),
p0 AS (SELECT DISTINCT * FROM products),
cp AS (SELECT * FROM p0 WHERE product_id IN (SELECT product_id FROM p0 GROUP BY product_id HAVING count(*) = 1)),
o0 AS (
  SELECT DISTINCT order_id, customer_id, order_status,
         CAST(order_purchase_timestamp AS DATE) AS order_purchase_timestamp,
         CAST(order_approved_at AS DATE) AS order_approved_at,
         CAST(order_delivered_carrier_date AS DATE) AS order_delivered_carrier_date,
         CAST(order_delivered_customer_date AS DATE) AS order_delivered_customer_date,
         CAST(order_estimated_delivery_date AS DATE) AS order_estimated_delivery_date
  FROM order_headers),
co AS (
  SELECT * FROM o0
  WHERE order_id IN (SELECT order_id FROM o0 GROUP BY order_id HAVING count(*) = 1)
    AND (customer_id IS NULL OR customer_id IN (SELECT customer_id FROM cc))),
i0 AS (
  SELECT DISTINCT order_id, order_item_id, product_id, seller_id,
         CAST(shipping_limit_date AS DATE) AS shipping_limit_date, price, freight_value
  FROM order_items),
ci AS (
  SELECT * FROM i0
  WHERE (seller_id IS NULL OR seller_id IN (SELECT seller_id FROM cs))
    AND (product_id IS NULL OR product_id IN (SELECT product_id FROM cp))
    AND (order_id IS NULL OR order_id IN (SELECT order_id FROM co))),
cpay AS (
  SELECT * FROM (SELECT DISTINCT * FROM order_payments)
  WHERE order_id IS NULL OR order_id IN (SELECT order_id FROM co)),
r0 AS (
  SELECT DISTINCT review_id, order_id, review_score, review_comment_title, review_comment_message,
         CAST(review_creation_date AS DATE) AS review_creation_date,
         CAST(review_answer_timestamp AS DATE) AS review_answer_timestamp
  FROM order_reviews),
cr AS (
  SELECT * FROM r0
  WHERE review_id IN (SELECT review_id FROM r0 GROUP BY review_id HAVING count(*) = 1)
    AND (order_id IS NULL OR order_id IN (SELECT order_id FROM co)))
"""

CLEANED_SELLERS_SQL = CLEANED_MODEL_CTE + "SELECT * FROM cs"
CLEANED_CUSTOMERS_SQL = CLEANED_MODEL_CTE + "SELECT * FROM cc"
CLEANED_ORDERS_SQL = CLEANED_MODEL_CTE + "SELECT * FROM co"
CLEANED_ORDER_ITEMS_SQL = CLEANED_MODEL_CTE + "SELECT * FROM ci"
CLEANED_ORDER_PAYMENTS_SQL = CLEANED_MODEL_CTE + "SELECT * FROM cpay"
CLEANED_ORDER_REVIEWS_SQL = CLEANED_MODEL_CTE + "SELECT * FROM cr"
