"""Key audits: primary-key violations and foreign-key orphans as data.

Plain Parquet tables cannot carry constraints, so the declared keys are
checked by jobs. Each check is a grouped aggregate or an anti join; counting
uses partial aggregation, so a key value held by many rows is no hot spot.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomart.operators.orphans import unreferenced


def primary_key_breaches(df: DataFrame, key: str) -> DataFrame:
    """Key values that are NULL or held by two or more rows.

    Columns: ``key_value`` (text, NULL for the NULL key), ``rows`` and
    ``distinct_rows`` (how many different rows share the value).
    """
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = per_row.groupBy(F.col(key).alias("_key")).agg(
        F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    return (per_key.where(F.col("_key").isNull() | (F.col("rows") >= 2))
            .select(F.col("_key").cast("string").alias("key_value"),
                    F.col("rows").cast("bigint"), F.col("distinct_rows").cast("bigint")))


def primary_key_violation_count(df: DataFrame, key: str) -> DataFrame:
    """One row, ``violations``: rows with a NULL key plus rows whose key is shared."""
    per_key = df.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_rows"))
    bad = F.when(F.col("_key").isNull() | (F.col("_rows") >= 2), F.col("_rows")).otherwise(0)
    return per_key.agg(F.coalesce(F.sum(bad), F.lit(0)).cast("bigint").alias("violations"))


def foreign_key_orphan_keys(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Non-NULL child key values without a parent, with ``child_rows`` per value."""
    return (unreferenced(child, fk, parent, pk)
            .groupBy(F.col(fk).cast("string").alias("key_value"))
            .agg(F.count(F.lit(1)).alias("child_rows")))


def foreign_key_violation_count(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """One row, ``violations``: child rows whose non-NULL key has no parent."""
    return unreferenced(child, fk, parent, pk).agg(F.count(F.lit(1)).cast("bigint").alias("violations"))


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)
