"""Row identity in load order: serial ids, per-group row numbers, keep-first.

A DataFrame has no stored order, so "first" always means "smallest value of an
explicit ordering column" (for the marketplace: ``load_seq``).

Dense numbering is done without a global window (which would pull the whole
table into one task): rows are split into ranges of the ordering column, each
range is counted, the small table of counts gets running offsets, and every
row adds its offset to a ``row_number`` inside its range. Grouped numbering
splits every group the same way, so one very large group is spread over many
tasks as well.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows per numbering range; a range is sorted inside one task.
DEFAULT_ROWS_PER_RANGE = 2_000_000


def _range_bounds(df: DataFrame, order_col: str, rows_per_range: int) -> list[float]:
    """Approximate quantiles of ``order_col`` splitting ``df`` into similar ranges."""
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = max(2, partitions, math.ceil(df.count() / max(1, rows_per_range)))
    probs = [i / ranges for i in range(1, ranges)]
    bounds = df.agg(F.percentile_approx(F.col(order_col).cast("double"), probs,
                                        max(10_000, 4 * ranges))).first()[0] or []
    return sorted(set(float(b) for b in bounds if b is not None))


def with_position(df: DataFrame, order_col: str, out_col: str, keys: list[str] | None = None,
                  rows_per_range: int = DEFAULT_ROWS_PER_RANGE,
                  tiebreak: list[str] | None = None) -> DataFrame:
    """Add ``out_col``: the 1-based position of each row within its ``keys`` group
    (the whole table when ``keys`` is empty) ordered by ``order_col``, then by
    the ``tiebreak`` columns.

    ``order_col`` must be numeric; it decides the ranges. Positions are dense
    and independent of file or partition layout as long as the ordering is
    unique within a group. NULL keys form one group.
    """
    keys = list(keys or [])
    bounds = _range_bounds(df, order_col, rows_per_range)
    ordered = df.withColumn("_range_key", F.coalesce(F.col(order_col).cast("double"),
                                                     F.lit(float("-inf"))))
    splits = [float("-inf")] + (bounds or [0.0]) + [float("inf")]
    ranged = Bucketizer(splits=splits, inputCol="_range_key", outputCol="_range",
                        handleInvalid="keep").transform(ordered)
    counts = ranged.groupBy(*keys, "_range").agg(F.count(F.lit(1)).alias("_range_rows"))
    before = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, "_range",
                            F.coalesce(F.sum("_range_rows").over(before), F.lit(0)).alias("_offset"))
    if keys:
        # NULL keys form a group too, so the offsets join null-safely.
        joined = ranged.alias("r").join(
            offsets.alias("o"),
            [F.col(f"r.{k}").eqNullSafe(F.col(f"o.{k}")) for k in keys]
            + [F.col("r._range") == F.col("o._range")], "inner"
        ).select("r.*", "o._offset")
    else:
        # One row per range of rows_per_range rows: small enough to broadcast.
        joined = ranged.join(F.broadcast(offsets), on="_range", how="inner")
    in_range = Window.partitionBy(*keys, "_range").orderBy(order_col, *(tiebreak or []))
    return (joined.withColumn(out_col, (F.row_number().over(in_range) + F.col("_offset")).cast("bigint"))
            .drop("_range_key", "_range", "_offset"))


def with_position_among(few: DataFrame, df: DataFrame, order_col: str, out_col: str) -> DataFrame:
    """Add ``out_col`` to ``few`` rows: their 1-based positions in ``df`` by ``order_col``.

    For a bounded number of rows, such as one per zone. The rows of ``df`` that lie
    between them are counted, not numbered or sorted. A value's position is one more
    than the number of smaller ones.
    """
    own = sorted({r[0] for r in few.select(F.col(order_col).cast("double")).collect()})
    if not own:
        return few.withColumn(out_col, F.lit(None).cast("bigint"))
    between = Bucketizer(splits=[float("-inf"), *own, float("inf")], inputCol="_value", outputCol="_gap")
    counts = between.transform(df.select(F.col(order_col).cast("double").alias("_value"))).groupBy("_gap").agg(F.count(F.lit(1)).alias("_rows"))
    total, places = 0, []
    rows = {int(r["_gap"]): r["_rows"] for r in counts.collect()}  # one per own value
    for gap, value in enumerate(own):
        total += rows.get(gap, 0)
        places.append((value, total + 1))
    places = df.sparkSession.createDataFrame(places, f"_value double, {out_col} bigint")
    return few.join(F.broadcast(places), few[order_col].cast("double") == F.col("_value")).drop("_value")


def nth_smallest(df: DataFrame, order_col: str, n: int, rows_per_range: int = DEFAULT_ROWS_PER_RANGE):
    """The ``n``-th smallest value of a numeric column without nulls. Only the range
    of values that holds it is sorted."""
    splits = [float("-inf"), *(_range_bounds(df, order_col, rows_per_range) or [0.0]), float("inf")]
    ranged = Bucketizer(splits=splits, inputCol="_value", outputCol="_range").transform(
        df.select(order_col, F.col(order_col).cast("double").alias("_value")))
    for at, rows in sorted(ranged.groupBy("_range").count().collect()):
        if n <= rows:
            return ranged.where(F.col("_range") == at).select(order_col).orderBy(order_col).limit(n).agg(F.max(order_col)).first()[0]
        n -= rows
    return None


def with_total_before(values: DataFrame, order_col: str, weight_col: str, out_col: str,
                      rows_per_range: int = DEFAULT_ROWS_PER_RANGE) -> DataFrame:
    """Add ``out_col``: the sum of ``weight_col`` over all rows with a smaller
    ``order_col``, which is numeric and unique. Rows are summed range by range, as in
    ``with_position``, so no task sees the whole table."""
    splits = [float("-inf"), *(_range_bounds(values, order_col, rows_per_range) or [0.0]), float("inf")]
    ranged = Bucketizer(splits=splits, inputCol="_range_key", outputCol="_range").transform(
        values.withColumn("_range_key", F.col(order_col).cast("double")))
    sums = ranged.groupBy("_range").agg(F.sum(weight_col).alias("_weight"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    offsets = sums.select("_range", F.coalesce(F.sum("_weight").over(earlier), F.lit(0)).alias("_offset"))
    smaller = Window.partitionBy("_range").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    total = F.coalesce(F.sum(weight_col).over(smaller), F.lit(0)) + F.col("_offset")
    return ranged.join(F.broadcast(offsets), "_range").withColumn(out_col, total).drop("_range_key", "_range", "_offset")


def keep_first(df: DataFrame, keys: list[str], order_col: str, bounded_groups: bool = False) -> DataFrame:
    """Per ``keys`` group, the whole row with the smallest ``order_col``.

    Unlike ``dropDuplicates`` the survivor is defined, not arbitrary, and no
    window is used, so a group holding a large share of the rows costs no
    more than any other.

    * ``bounded_groups``: the number of groups has a proven bound (zones, for
      example). The smallest ``order_col`` per group is a hash aggregate with
      partial aggregation, and the rows carrying it are picked by a broadcast
      join against that small table; no row is sorted.
    * otherwise: one aggregate of ``min(struct(order_col, ...))``, partially
      aggregated in every task before a single shuffle.
    """
    rest = [c for c in df.columns if c not in keys and c != order_col]
    if bounded_groups:
        firsts = df.groupBy(*keys).agg(F.min(order_col).alias("_first_order"))
        cond = [df[k].eqNullSafe(firsts[k]) for k in keys] + [df[order_col] == firsts["_first_order"]]
        picked = df.join(F.broadcast(firsts), cond, "left_semi")
        if not rest:
            return picked.select(*df.columns)
        # Ties on the ordering column (not expected) are broken by the other columns.
        df = picked
    first = F.min(F.struct(F.col(order_col).alias(order_col), *[F.col(c) for c in rest]))
    return (df.groupBy(*keys).agg(first.alias("_first"))
            .select(*[F.col(c) for c in keys], *[F.col(f"_first.{c}").alias(c)
                                                  for c in [order_col, *rest]])
            .select(*df.columns))


def keep_first_n(df: DataFrame, order_col: str, n: int) -> DataFrame:
    """The first ``n`` rows by ``order_col`` (ties broken by the remaining columns)."""
    others = [c for c in df.columns if c != order_col]
    return df.orderBy(F.col(order_col).asc_nulls_last(),
                      *[F.col(c).asc_nulls_last() for c in others]).limit(n)
