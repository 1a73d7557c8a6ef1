"""Key audits of the marketplace model.

The model declares six primary and eight foreign keys, added after cleaning.
Here they are checked as jobs over any set of model tables: the raw extracts (with
the raw locations standing in for the located-zone table) show what cleaning
must fix, and the cleaned model must come out with every count at zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomart.operators.audit import (foreign_key_orphan_keys, foreign_key_violation_count,
                                     primary_key_breaches, primary_key_violation_count, union_all)
from geomart.operators.orphans import not_in_rows
from geomart.sources.model import FOREIGN_KEYS, PRIMARY_KEYS
from geomart.sources.tables import read_table, read_tables


def audit_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per declared key: ``constraint_name``, ``table_name``, ``violations``."""
    rows = []
    for pk in PRIMARY_KEYS:
        rows.append(primary_key_violation_count(tables[pk.table], pk.column)
                    .select(F.lit(pk.name).alias("constraint_name"),
                            F.lit(pk.table).alias("table_name"), "violations"))
    for fk in FOREIGN_KEYS:
        rows.append(foreign_key_violation_count(tables[fk.table], fk.column,
                                                tables[fk.parent], fk.parent_column)
                    .select(F.lit(fk.name).alias("constraint_name"),
                            F.lit(fk.table).alias("table_name"), "violations"))
    return union_all(rows)


def audit_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of each of the 14 declared keys on the tables as given."""
    return audit_counts(read_tables(spark, data_dir))


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key values that are NULL or shared, with their row and distinct-row counts."""
    return union_all([
        primary_key_breaches(read_table(spark, data_dir, pk.table), pk.column)
        .select(F.lit(pk.table).alias("table_name"), "key_value", "rows", "distinct_rows")
        for pk in PRIMARY_KEYS])


def foreign_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per foreign key, the child key values without a parent and their row counts."""
    return union_all([
        foreign_key_orphan_keys(read_table(spark, data_dir, fk.table), fk.column,
                                read_table(spark, data_dir, fk.parent), fk.parent_column)
        .select(F.lit(fk.name).alias("constraint_name"), "key_value", "child_rows")
        for fk in FOREIGN_KEYS])


def unlocated_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seller rows that ``zone NOT IN (located zones)`` deletes, under SQL NULL rules."""
    sellers = read_table(spark, data_dir, "sellers")
    geo = read_table(spark, data_dir, "geolocation")
    return not_in_rows(sellers, "seller_zip_code_prefix", geo, "geolocation_zip_code_prefix")


_PK_SQL = "SELECT '{c}' AS constraint_name, '{t}' AS table_name, CAST(coalesce(sum(CASE WHEN k IS NULL OR n >= 2 THEN n ELSE 0 END), 0) AS BIGINT) AS violations FROM (SELECT {k} AS k, count(*) AS n FROM {t} GROUP BY {k})"
_FK_SQL = "SELECT '{c}', '{t}', CAST(count(*) AS BIGINT) FROM {t} WHERE {k} IS NOT NULL AND {k} NOT IN (SELECT {pk} FROM {p} WHERE {pk} IS NOT NULL)"

AUDIT_MODEL_SQL = "\nUNION ALL\n".join(
    [_PK_SQL.format(c=pk.name, t=pk.table, k=pk.column) for pk in PRIMARY_KEYS]
    + [_FK_SQL.format(c=fk.name, t=fk.table, k=fk.column, p=fk.parent, pk=fk.parent_column)
       for fk in FOREIGN_KEYS])

PRIMARY_KEY_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    "SELECT '{t}' AS table_name, CAST(k AS VARCHAR) AS key_value, CAST(sum(c) AS BIGINT) AS rows, "
    "CAST(count(*) AS BIGINT) AS distinct_rows FROM (SELECT {k} AS k, c FROM (SELECT *, count(*) AS c FROM {t} GROUP BY ALL)"
    ") GROUP BY k HAVING k IS NULL OR sum(c) >= 2".format(t=pk.table, k=pk.column)
    for pk in PRIMARY_KEYS)

FOREIGN_KEY_ORPHANS_SQL = "\nUNION ALL\n".join(
    "SELECT '{c}' AS constraint_name, CAST({k} AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS child_rows "
    "FROM {t} WHERE {k} IS NOT NULL AND {k} NOT IN (SELECT {pk} FROM {p} WHERE {pk} IS NOT NULL) "
    "GROUP BY {k}".format(c=fk.name, t=fk.table, k=fk.column, p=fk.parent, pk=fk.parent_column)
    for fk in FOREIGN_KEYS)

UNLOCATED_SELLERS_SQL = """
SELECT * FROM sellers
WHERE seller_zip_code_prefix NOT IN (SELECT geolocation_zip_code_prefix FROM geolocation)
"""
