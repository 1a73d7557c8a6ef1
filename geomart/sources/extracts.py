"""CSV extracts like the operational database's, bulk loads by declared schema, and
zone-clustered copies for fast lookups.

The extract format: UTF-8 with a byte-order mark, LF line ends, a header
line, comma separators, fields double-quoted when they hold a comma, quote,
CR or LF, quotes doubled, NULL as an empty unquoted field, the empty string as
``""``, times as ``YYYY-MM-DD HH:MM:SS`` and decimals with a point. Every task
writes its own part file (each with the mark and the header), so extracts of
any size are written in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from geomart.sources.model import SCHEMAS, conform
from geomart.sources.sinks import assert_not_reading

BOM = "﻿"
# A NULL marker that never occurs in the data, so a quoted "" reads back as ''.
_UNUSED_NULL = "\u0001"


def write_csv_extract(df: DataFrame, path: str) -> None:
    """Write ``df`` as a CSV extract (one part per task) at a new ``path``."""
    assert_not_reading(df, path)
    first = df.columns[0]
    (df.withColumnRenamed(first, BOM + first).write.mode("errorifexists")
     .option("header", True).option("sep", ",").option("quote", '"').option("escape", '"')
     .option("nullValue", "").option("emptyValue", '""').option("lineSep", "\n")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").option("timestampFormat", "yyyy-MM-dd HH:mm:ss")
     .option("dateFormat", "yyyy-MM-dd").option("encoding", "UTF-8")
     .csv(path))


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read an extract by position, skipping each part's header; every field as text.

    A row with the wrong number of fields fails the load.
    """
    schema = StructType([StructField(c, StringType(), True) for c in columns])
    return (spark.read.schema(schema).option("header", True).option("enforceSchema", True)
            .option("sep", ",").option("quote", '"').option("escape", '"')
            .option("nullValue", _UNUSED_NULL).option("multiLine", True).option("mode", "FAILFAST")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("encoding", "UTF-8").csv(path))


def load_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Bulk-load a model table's extract: fields by position, converted and
    length-checked by the declared schema (an unconvertible or over-long value
    fails the job)."""
    text = read_csv_text(spark, path, [f.name for f in SCHEMAS[table]])
    return conform(text, table)


def write_clustered(df: DataFrame, path: str, key: str, block: int = 1000,
                    block_col: str = "_key_block") -> None:
    """Write ``df`` laid out by ``key`` so that lookups on it skip most files.

    Rows go into one folder per block of ``block`` consecutive key values
    (pruned at planning time) and are range-partitioned and sorted by the key
    inside, so Parquet row-group statistics skip the rest. A key with many rows
    is split further by a hash of the row.
    """
    assert_not_reading(df, path)
    (df.withColumn(block_col, F.floor(F.col(key) / block).cast("int"))
     .repartitionByRange(F.col(key), F.xxhash64(*df.columns)).sortWithinPartitions(key)
     .write.mode("errorifexists").partitionBy(block_col).parquet(path))


def read_clustered(spark: SparkSession, path: str, key: str, equal: int | None = None, below: int | None = None,
                   block: int = 1000, block_col: str = "_key_block") -> DataFrame:
    """Rows of a clustered copy whose key equals a value or lies below a bound, without
    the block column. Only the folders of matching blocks are read."""
    rows = spark.read.parquet(path)
    if equal is not None:
        rows = rows.where(key_equals(key, equal, block, block_col))
    if below is not None:
        rows = rows.where(key_below(key, below, block, block_col))
    return rows.drop(block_col)


def key_equals(key: str, value: int, block: int = 1000, block_col: str = "_key_block"):
    """Predicate for a point lookup on a clustered copy (prunes block folders)."""
    return (F.col(block_col) == F.lit(value // block)) & (F.col(key) == F.lit(value))


def key_below(key: str, bound: int, block: int = 1000, block_col: str = "_key_block"):
    """Predicate for ``key < bound`` on a clustered copy (prunes block folders)."""
    return (F.col(block_col) <= F.lit((bound - 1) // block)) & (F.col(key) < F.lit(bound))
