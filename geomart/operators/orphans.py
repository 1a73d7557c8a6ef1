"""Orphan rows: children whose key has no parent.

Two semantics are offered because both occur in practice:

* foreign-key semantics (``keep_referenced`` / ``unreferenced``): a NULL child
  key always passes; a non-NULL key must equal some parent key.
* ``NOT IN`` semantics (``not_in_rows`` / ``delete_not_in``): a delete
  ``WHERE fk NOT IN (SELECT pk FROM parent)`` removes a row only when the
  predicate is TRUE. With an empty parent every row goes, NULL keys included;
  with a NULL among the parent keys nothing goes; otherwise only non-NULL
  keys without a match go.

Both run as ordinary equi-joins on the key, and for ``NOT IN`` only a
two-number summary of the parent reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _parent_keys(parent: DataFrame, pk: str) -> DataFrame:
    return parent.select(F.col(pk).alias("_parent_key")).where(F.col("_parent_key").isNotNull())


def _semi(child: DataFrame, fk: str, parent: DataFrame, pk: str, how: str) -> DataFrame:
    # Distinct keys: a parent key with a large share of the rows counts once.
    keys = _parent_keys(parent, pk).distinct()
    return child.join(keys, child[fk] == keys["_parent_key"], how)


def keep_referenced(child: DataFrame, fk: str, parent: DataFrame, pk: str,
                    parent_unique: bool = False) -> DataFrame:
    """Child rows whose ``fk`` is NULL or equals some parent ``pk``.

    ``parent_unique`` states that ``pk`` is already unique in ``parent`` (a
    keyed table), which saves the aggregate that makes the keys distinct.

    One left outer join against the distinct parent keys, then a filter; the
    child is read once. NULL child keys never match and are kept by the filter
    (adaptive execution splits the partition they share if it is large).
    """
    keys = _parent_keys(parent, pk)
    keys = (keys if parent_unique else keys.distinct()).withColumn("_found", F.lit(True))
    joined = child.join(keys, child[fk] == keys["_parent_key"], "left")
    return joined.where(F.col(fk).isNull() | F.col("_found").isNotNull()).select(*child.columns)


def unreferenced(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Child rows breaking the foreign key: ``fk`` not NULL and equal to no parent ``pk``."""
    return _semi(child.where(F.col(fk).isNotNull()), fk, parent, pk, "left_anti")


def _parent_summary(parent: DataFrame, pk: str) -> tuple[int, bool]:
    row = parent.agg(F.count(F.lit(1)).alias("n"), F.count(pk).alias("nn")).first()
    return row.n, row.nn < row.n


def not_in_rows(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Child rows for which ``fk NOT IN (SELECT pk FROM parent)`` is TRUE."""
    n, has_null = _parent_summary(parent, pk)
    if n == 0:
        return child
    if has_null:
        return child.limit(0)
    return unreferenced(child, fk, parent, pk)


def delete_not_in(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """What ``DELETE FROM child WHERE fk NOT IN (SELECT pk FROM parent)`` keeps."""
    n, has_null = _parent_summary(parent, pk)
    if n == 0:
        return child.limit(0)
    if has_null:
        return child
    return keep_referenced(child, fk, parent, pk)
