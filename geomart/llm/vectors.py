"""Vector columns shared by the embedding operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """Whether an array is not null and holds neither null nor non-finite values."""
    return vector.isNotNull() & ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))


def usual_length(rows: DataFrame, vector: str) -> int:
    """The length that most arrays of the column ``vector`` have, of equally frequent
    ones the largest; 0 if there are none."""
    sizes = rows.groupBy(F.size(vector).alias("size")).agg(F.count("*").alias("rows"))
    first = sizes.orderBy(F.desc("rows"), F.desc("size")).first()
    return first["size"] if first else 0


def as_matrix(column: pa.Array, length: int) -> np.ndarray:
    """A list column without nulls, each list of the given length, as rows of doubles."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), length)
