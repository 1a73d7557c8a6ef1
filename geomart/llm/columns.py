"""Column expressions shared by the text operators; all run inside the JVM."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geomart.session import checkpoint_root

# White space that separates words: space and the control characters 9 to 13.
BLANKS = r"[\x20\x09-\x0D]+"
BLOCK = 128  # matches whose places are summed together
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case; every other character as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: Column, separator: str = BLANKS) -> Column:
    """The words between runs of ``separator``; empty for an empty text."""
    return F.array_remove(F.split(text, separator), "")


def regex_spans(text: Column, pattern: Column, group: int = 0, measure: Callable[[Column], Column] = F.length) -> Column:
    """Leftmost non-overlapping matches of ``pattern`` (which never matches the
    empty string) as ``array<struct<start, stop, size>>``: code points, end
    exclusive; ``size`` is the length of ``group``. Another ``measure`` of
    strings, such as their number of blanks, gives places in that unit.

    Spark returns matches without places, so places are summed from the text
    between the matches: first within blocks of matches, then over the blocks,
    as every step of a sum copies the list of places so far.
    """
    matches = F.filter(F.arrays_zip(
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("hit"),
        F.regexp_extract_all(text, pattern, F.lit(group)).alias("part"),
        F.split(text, pattern, -1).alias("gap")), lambda m: m["hit"].isNotNull())
    spans = "array<struct<start:int,stop:int,size:int>>"
    last = lambda done: F.coalesce(F.try_element_at(done, F.lit(-1))["stop"], F.lit(0))
    moved = lambda block, by: F.transform(block, lambda s: F.struct(
        (s["start"] + by).alias("start"), (s["stop"] + by).alias("stop"), s["size"].alias("size")))

    def place(done: Column, m: Column) -> Column:
        start = last(done) + measure(m["gap"])
        return F.concat(done, F.array(F.struct(
            start.alias("start"), (start + measure(m["hit"])).alias("stop"), F.length(m["part"]).alias("size"))))

    def blocks(found: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(found), F.lit(BLOCK)), lambda i: F.aggregate(
            F.slice(found, i, F.lit(BLOCK)), F.array().cast(spans), place))

    def follow(done: Column, block: Column) -> Column:
        return F.concat(done, F.array(moved(block, last(F.coalesce(F.try_element_at(done, F.lit(-1)), F.array().cast(spans))))))

    # A list of one makes the matches a variable, so that they are found once.
    return F.flatten(F.transform(F.array(matches), lambda found: F.when(F.size(found) == 0, F.array().cast(spans)).otherwise(
        F.flatten(F.aggregate(blocks(found), F.array().cast(f"array<{spans}>"), follow)))))


def fixed(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, so that later steps read
    the same rows again, also after an executor is lost."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def in_small_batches(df: DataFrame) -> DataFrame:
    """``df``, whose session then passes rows to Python 8 MB at a time, unless it
    has a limit of its own: Spark's default lets one batch of long texts take
    64 MB several times over, in the executor and in Python."""
    conf = df.sparkSession.conf
    if conf.get(BATCH_BYTES, None) is None:
        conf.set(BATCH_BYTES, "8m")
    return df
