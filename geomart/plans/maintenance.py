"""Keeping a published model up to date: new extracts and archived orders.

Both jobs read a model's latest version and publish the next one (see
``sources/versions.py``), so readers see the tables of one version only, and a stopped
run changes nothing.

``refresh_model`` does not clean everything again. A new row can change what the
cleaning decides about rows with its own key, and a parent that comes or goes can
change what it decides about its children. So the job goes through the tables, parents
first, collects the touched keys of each, cleans all received rows with those keys
again, and puts them in place of the kept ones. Tables without touched keys are named
again in the next version, not written.
"""

from __future__ import annotations

import datetime
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomart.operators.audit import union_all
from geomart.plans.cleaning import (CLEANED_MODEL_CTE, ORDER_KEYED, ZONE, clean_table, cleaned_model, default_model_dir, forget_tables,
                                    order_bucket_count, quarantined, read_model_table, read_published, received_rows,
                                    refuse_broken_keys, split_conflicting_keys, typed_tables, write_model_table)
from geomart.plans.price_changes import delete_where
from geomart.session import checkpoint_root, lasting_dir
from geomart.sources.model import ENTITY_KEYS, FOREIGN_KEYS
from geomart.sources.sinks import append_rows, clone_empty, write_parquet
from geomart.sources.tables import MODEL_TABLES
from geomart.sources.versions import latest, next_version, publish

# What the cleaning decides about together: all rows with one value of this column.
UNITS = {"geolocation": ZONE, "product_category_name_translation": "product_category_name", **ENTITY_KEYS,
         "order_items": "order_id", "order_payments": "order_id"}
FEW_MARKS = 1_000_000  # hashes that are sent to every executor
REFRESH_ORDER = sorted(MODEL_TABLES, key=["geolocation", "product_category_name_translation", "products", "sellers", "customers",
                                          "order_headers", "order_items", "order_payments", "order_reviews"].index)


def _of_keys(rows: DataFrame, column: str, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows whose ``column`` is among ``keys`` (``key``), NULL being a key too."""
    return rows.join(keys, rows[column].eqNullSafe(keys["key"]), how)


def _saved(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def _unseen(name: str, typed: DataFrame, received: DataFrame) -> DataFrame:
    """The rows of a conformed table that are not among ``received``.

    Locations are by far the longest table and hardly ever come twice, so their hashes are
    compared first, and only rows whose hash was received are compared whole."""
    if name != "geolocation":
        return received_rows(typed, name).subtract(received)
    marked, known = (rows.withColumn("_mark", F.xxhash64(*typed.columns)) for rows in (typed, received))
    marks = _saved(marked.select("_mark").join(known.select("_mark"), "_mark", "left_semi").distinct())
    if marks.count() > FEW_MARKS:
        return typed.subtract(received)
    of_marks = lambda rows, how: rows.join(F.broadcast(marks), "_mark", how).drop("_mark")
    return of_marks(marked, "left_anti").unionByName(of_marks(marked, "left_semi").subtract(of_marks(known, "left_semi")))


def refresh_model(spark: SparkSession, model_dir: str, extract: dict[str, DataFrame]) -> DataFrame:
    """Brings the model in ``model_dir`` up to date with raw tables that arrived since.

    Each table then equals a full cleaning of all rows received so far: rows that were
    removed as orphans return when their parent arrives, and kept rows leave when a new
    row conflicts with their key. All fourteen keys are audited before the version is
    published. Rows that are already known change nothing; if there are no others, no
    version is published. Returns per table ``rows_before``, ``rows_after`` and how many
    rows were ``added`` and ``removed``, comparing whole rows.
    """
    typed = typed_tables(extract)
    with next_version(spark, model_dir) as draft:
        old, folder = draft.before.info, draft.folder
        before = read_published(spark, draft.before)
        received = {n: spark.read.parquet(*old["received"][n]) for n in MODEL_TABLES}
        unseen = {}
        for name in MODEL_TABLES:
            path = f"{folder}/received/{name}"
            write_parquet(_unseen(name, typed[name], received[name]), path)
            unseen[name] = spark.read.parquet(path)
        news = {n: rows.count() for n, rows in unseen.items()}
        received = {n: received[n].unionByName(unseen[n]) for n in MODEL_TABLES}
        # More orders may need more buckets; all order tables share their number.
        orders = sum(before["order_headers"].groupBy().count().first()) + news["order_headers"]
        buckets = max(old["buckets"], order_bucket_count(orders))
        tables, quarantine, changed, summary = {}, dict(old["quarantine"]), {}, []
        try:
            for name in REFRESH_ORDER:
                unit = UNITS[name]
                touched = [unseen[name].select(F.col(unit).alias("key"))] if news[name] else []
                touched += [_of_keys(received[name], fk.column, changed[fk.parent]).select(F.col(unit).alias("key"))
                            for fk in FOREIGN_KEYS if fk.table == name and fk.parent in changed]
                keys = _saved(reduce(DataFrame.unionByName, touched).distinct()) if touched else None
                rows = before[name].count()
                if keys is None or keys.isEmpty():
                    tables[name] = old["tables"][name]
                    if name in ORDER_KEYED and buckets != old["buckets"]:
                        tables[name] = f"{folder}/{name}"
                        write_model_table(before[name], tables[name], name, buckets)
                    summary.append((name, rows, 0, 0, rows))
                    continue
                now = {n: read_model_table(spark, path, n, buckets) for n, path in tables.items()}
                was = _saved(_of_keys(before[name], unit, keys))
                # A zone's first row is the first of the kept one and the new ones, which are all touched.
                again = was.unionByName(unseen[name]) if name == "geolocation" else _of_keys(received[name], unit, keys)
                kept = _saved(clean_table(name, again, now))
                tables[name] = f"{folder}/{name}"
                write_model_table(_of_keys(before[name], unit, keys, "left_anti").unionByName(kept), tables[name], name, buckets)
                added, removed = kept.subtract(was).count(), was.subtract(kept).count()
                summary.append((name, rows, added, removed, rows + added - removed))
                if any(fk.parent == name for fk in FOREIGN_KEYS):
                    # Keys that came or went: those on one side only, as keys are unique on each.
                    both = kept.select(F.col(unit).alias("key")).unionByName(was.select(F.col(unit).alias("key")))
                    changed[name] = _saved(both.where("key IS NOT NULL").groupBy("key").agg(F.count("*").alias("sides")).where("sides = 1").select("key"))
                if name in ENTITY_KEYS:
                    aside = quarantined(name, split_conflicting_keys(again, unit)[1])
                    rest = spark.read.parquet(old["quarantine"][name]).join(keys.withColumnRenamed("key", "touched"), F.col("key").eqNullSafe(F.col("touched")), "left_anti")
                    quarantine[name] = f"{folder}/quarantine/{name}"
                    write_parquet(rest.unionByName(aside), quarantine[name])
            if any(news.values()):
                refuse_broken_keys({n: read_model_table(spark, path, n, buckets) for n, path in tables.items()})
                draft.info = {**old, "source": None, "buckets": buckets, "tables": tables, "quarantine": quarantine,
                              "received": {n: old["received"][n] + ([f"{folder}/received/{n}"] if news[n] else []) for n in MODEL_TABLES}}
        except BaseException:
            forget_tables(spark, folder)
            raise
    return spark.createDataFrame(summary, "table_name string, rows_before bigint, added bigint, removed bigint, rows_after bigint")


def archive_tables(spark: SparkSession, model_dir: str) -> dict[str, DataFrame]:
    """The order tables' archived rows; none before the first archiving."""
    archive = latest(spark, model_dir).info.get("archive", {})
    return {name: spark.read.parquet(*paths) for name, paths in archive.items()}


def archive_orders(spark: SparkSession, model_dir: str, before: datetime.date) -> DataFrame:
    """Moves orders delivered earlier than ``before``, with their items, payments and
    reviews, from the model in ``model_dir`` into its archive tables.

    Live and archive tables are published together, so every row is in exactly one
    place at any time, also after a stop and a rerun. Orders without a delivery date
    stay. If nothing is old enough, no version is published. Returns per table
    ``live_before``, ``archived`` and ``live_after``.
    """
    with next_version(spark, model_dir) as draft:
        info, folder = draft.before.info, draft.folder
        live = {n: rows for n, rows in read_published(spark, draft.before).items() if n in ORDER_KEYED}
        is_old = F.col("order_delivered_customer_date") < F.lit(before)
        old = _saved(live["order_headers"].where(is_old).select(F.col("order_id").alias("key")))
        tables, archive, summary = dict(info["tables"]), dict(info.get("archive", {})), []
        try:
            for name, rows in live.items():
                path = f"{folder}/archive/{name}"
                clone_empty(rows, path)
                append_rows(rows.join(old, rows["order_id"] == old["key"], "left_semi"), path)
                n, moved = rows.count(), spark.read.parquet(path).count()
                summary.append((name, n, moved, n - moved))
                if moved:
                    left = delete_where(rows, is_old) if name == "order_headers" else rows.join(old, rows["order_id"] == old["key"], "left_anti")
                    tables[name] = f"{folder}/{name}"
                    write_model_table(left, tables[name], name, info["buckets"])
                # Existing archive files are never touched, so readers of older versions see what they saw.
                archive[name] = archive.get(name, []) + ([path] if moved or name not in archive else [])
            if summary[0][2] or "archive" not in info:
                draft.info = {**info, "source": None, "tables": tables, "archive": archive}
        except BaseException:
            forget_tables(spark, folder)
            raise
    return spark.createDataFrame(summary, "table_name string, live_before bigint, archived bigint, live_after bigint")


def copy_model(spark: SparkSession, model_dir: str, copy_dir: str) -> None:
    """Makes ``copy_dir`` start as the model in ``model_dir``. Tables are shared, not
    copied: either model's next versions write their own."""
    publish(spark, copy_dir, latest(spark, model_dir).info)


def archive_delivered_orders(spark: SparkSession, data_dir: str, before: str = "2023-01-01", model_dir: str | None = None) -> DataFrame:
    """Moves orders delivered before a date out of a freshly cleaned model's tables into
    an archive. Without ``model_dir`` the job works on its own copy of the shared model,
    which other jobs read whole."""
    if model_dir is None:
        cleaned_model(spark, data_dir)
        model_dir = f"{lasting_dir(spark)}/geomart/archived/{uuid.uuid4().hex}"
        copy_model(spark, default_model_dir(spark, data_dir), model_dir)
    return archive_orders(spark, model_dir, datetime.date.fromisoformat(before))


ARCHIVE_DELIVERED_ORDERS_SQL = CLEANED_MODEL_CTE + """
, old AS (SELECT order_id FROM co WHERE order_delivered_customer_date < DATE '2023-01-01')
SELECT table_name, count(*) AS live_before, count(*) FILTER (is_old) AS archived, count(*) FILTER (NOT is_old) AS live_after
FROM (SELECT 'order_headers' AS table_name, order_id IN (FROM old) AS is_old FROM co
      UNION ALL SELECT 'order_items', coalesce(order_id IN (FROM old), false) FROM ci
      UNION ALL SELECT 'order_payments', coalesce(order_id IN (FROM old), false) FROM cpay
      UNION ALL SELECT 'order_reviews', coalesce(order_id IN (FROM old), false) FROM cr)
GROUP BY table_name
"""
