"""Safe writes: new locations only, never onto a path the plan reads.

Spark deletes an ``overwrite`` target before it reads the source, so writing
onto an input path loses the input. Every sink here checks the plan's input
files first and refuses such a target. Outputs of several tables are published
together (see ``sources/versions.py``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame


class UnsafeWriteError(ValueError):
    """Raised when a write would replace data the job itself reads."""


def normalize_path(path: str) -> str:
    """A path without a local-file scheme or trailing slash, for comparisons."""
    p = path
    if p.startswith("file://"):
        p = p[len("file://"):]
    elif p.startswith("file:"):
        p = p[len("file:"):]
    return p.rstrip("/")


def assert_not_reading(df: DataFrame, target: str) -> None:
    """Refuse ``target`` if it holds any input file of ``df`` or lies inside a
    folder that does (writing there would replace or corrupt the input)."""
    t = normalize_path(target)
    for f in df.inputFiles():
        src = normalize_path(f)
        folder = src.rsplit("/", 1)[0]
        if src == t or src.startswith(t + "/") or t == folder or t.startswith(folder + "/"):
            raise UnsafeWriteError(f"refusing to write to {target}: the job reads {f}")


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  mode: str = "errorifexists") -> None:
    """Write ``df`` as Parquet to a new ``path`` after the safety check."""
    assert_not_reading(df, path)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """``DROP TABLE IF EXISTS`` then rebuild: overwrite ``path`` with ``df``.

    Refused when ``df`` reads ``path`` (Spark would delete the input first).
    """
    write_parquet(df, path, partition_by, mode="overwrite")


def clone_empty(df: DataFrame, path: str) -> None:
    """``SELECT * INTO t2 FROM t WHERE 1 = 0``: a table with ``df``'s columns and no rows."""
    write_parquet(df.limit(0), path)


def append_rows(df: DataFrame, path: str) -> None:
    """``INSERT INTO t2 SELECT * FROM t``: append by position, repeats kept.

    The target's columns decide the names; ``df`` must have as many columns.
    """
    spark = df.sparkSession
    target = spark.read.parquet(path)
    if len(target.columns) != len(df.columns):
        raise ValueError(f"{path} has {len(target.columns)} columns, the rows have {len(df.columns)}")
    assert_not_reading(df, path)
    aligned = df.select(*[df[c].cast(t.dataType).alias(t.name)
                          for c, t in zip(df.columns, target.schema.fields)])
    aligned.write.mode("append").parquet(path)


def write_bucketed_table(df: DataFrame, path: str, table: str, key: str, buckets: int) -> DataFrame:
    """Write ``df`` as a catalog table at ``path``, hash-bucketed and sorted by ``key``.

    Tables bucketed the same way on the same key join and aggregate on it
    without a shuffle. Rows are first partitioned into exactly ``buckets``
    partitions on the key, so every task writes one bucket file (and the
    partitioning of an upstream join on the key is reused). Returns the table.
    """
    assert_not_reading(df, path)
    (df.repartition(buckets, key).write.mode("errorifexists").format("parquet")
     .bucketBy(buckets, key).sortBy(key).option("path", path).saveAsTable(table))
    return df.sparkSession.table(table)
