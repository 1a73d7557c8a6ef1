"""Hierarchical subtotals (ROLLUP) with an explicit grouping level.

A plain rollup marks subtotal rows with NULLs that look like NULL data, and on
an empty input it returns no rows at all. ``rollup_with_levels`` adds the
``grouping_id`` bitmask as a column and always returns exactly one grand-total
row. The finest groups are aggregated first; subtotals and the grand total both
add up that aggregate, so Spark reads and shuffles the input once and reuses the
exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rollup_with_levels(df: DataFrame, keys: list[str], measures: dict[str, Column],
                       counts: tuple[str, ...] = (),
                       level_col: str = "grouping_level") -> DataFrame:
    """Aggregate ``measures`` over every prefix of ``keys``, grand total included.

    ``measures`` maps output names to aggregates that can be summed again
    (counts and sums). On an empty input the grand total of a measure named in
    ``counts`` is 0 and of any other measure NULL, as in SQL.

    Level is ``grouping_id``: 0 for the finest rows, one more bit per rolled-up
    key from the right, ``2**len(keys) - 1`` for the grand total.
    """
    total_level = (1 << len(keys)) - 1
    finest = df.groupBy(*keys).agg(*[expr.alias(name) for name, expr in measures.items()])
    types = {f.name: f.dataType for f in finest.schema.fields}
    again = [F.sum(name).cast(types[name]).alias(name) for name in measures]
    partial = finest.rollup(*keys).agg(F.grouping_id().cast("int").alias(level_col), *again).where(F.col(level_col) != total_level)
    total = finest.agg(*again).select(
        *[F.lit(None).cast(types[k]).alias(k) for k in keys], F.lit(total_level).alias(level_col),
        *[(F.coalesce(name, F.lit(0)).cast(types[name]) if name in counts else F.col(name)).alias(name) for name in measures])
    return partial.unionByName(total)
