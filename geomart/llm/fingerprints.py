"""Document fingerprints by winnowing.

A text's words are hashed in overlapping runs of ``GRAM`` words; of every
``WINDOW`` neighbouring hashes the smallest is kept (of equal ones the
rightmost) with its position. Two texts that share GRAM + WINDOW - 1 words in
a row therefore always share a kept hash. Texts shorter than a run are hashed
as one; texts without words have an empty fingerprint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geomart.llm.columns import lower_ascii, split_words
from geomart.sources.tables import read_table

GRAM = 5
WINDOW = 8  # a power of two: minima are built by doubling
_POSITIONS = 2 ** 31


def _smaller_of_pairs(values: str, apart: int) -> Column:
    """Each value or the one ``apart`` places later, whichever is smaller."""
    return F.transform(values, lambda x, i: F.least(x, F.get(values, i + apart)))


def with_marks(df: DataFrame, text: str, out: str) -> DataFrame:
    """Adds ``out``: the kept hashes as ``array<bigint>`` in text order, each
    holding 32 bits of hash above 31 bits of (last position - position)."""
    df = df.withColumn("_h", F.transform(split_words(lower_ascii(F.col(text))), lambda w: F.xxhash64(w)))
    runs = F.slice("_h", 1, F.greatest(F.size("_h") - (GRAM - 1), F.least(F.size("_h"), F.lit(1))))

    def run(_, i):
        gram = F.xxhash64(*[F.get("_h", i + k) for k in range(GRAM)])
        return F.shiftrightunsigned(gram, 32) * _POSITIONS + (_POSITIONS - 1 - i)

    df = df.withColumn("_m", F.transform(runs, run)).drop("_h")
    step = 1
    while step < WINDOW:
        df = df.withColumn("_m", _smaller_of_pairs("_m", step))
        step *= 2
    full = F.greatest(F.size("_m") - (WINDOW - 1), F.least(F.size("_m"), F.lit(1)))
    return df.withColumn(out, F.array_distinct(F.slice("_m", 1, full))).drop("_m")


def mark_hashes(marks: str) -> Column:
    """The hashes of kept marks, without positions."""
    return F.transform(marks, lambda m: F.shiftright(m, 31))


def mark_positions(marks: str) -> Column:
    """The word positions (from 0) of kept marks."""
    return F.transform(marks, lambda m: (F.lit(_POSITIONS - 1) - m % _POSITIONS).cast("int"))


def likeness(a: str, b: str) -> Column:
    """Shared over all distinct hashes of two mark columns; 1 if both are empty."""
    both = F.size(F.array_intersect(mark_hashes(a), mark_hashes(b)))
    either = F.size(F.array_union(mark_hashes(a), mark_hashes(b)))
    return F.when(either == 0, 1.0).otherwise(both / either)


def _block_heads(ids: DataFrame, blocks: int) -> list[int]:
    """The largest id of each of about ``blocks`` ranges of ids, descending."""
    cuts = ids.agg(F.percentile_approx("id", [i / blocks for i in range(1, blocks)], 20 * blocks)).first()[0]
    if cuts is None:
        return []
    block = F.size(F.filter(F.array(*[F.lit(c) for c in sorted(set(cuts))]), lambda c: c < F.col("id")))
    return sorted((r[0] for r in ids.groupBy(block).agg(F.max("id").alias("id")).select("id").collect()), reverse=True)


def beside_next(df: DataFrame) -> tuple[DataFrame, Window]:
    """Lays rows of ``(id, text)`` out so that each block of ids, descending,
    also holds the first row of the block after it (``guest``), and the window
    in which the following row is the next text. After the smallest id comes
    the largest. The text is shuffled once."""
    blocks = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    heads = _block_heads(df.select("id"), max(2, blocks))
    if not heads:
        heads = [0]
    known = F.array(*[F.lit(h) for h in heads])
    own = F.size(F.filter(known, lambda h: h >= F.col("id"))) - 1
    df = df.withColumn("_own", own)
    guest = F.when(F.get(known, F.col("_own")) == F.col("id"),
                   F.when(F.col("_own") == 0, len(heads) - 1).otherwise(F.col("_own") - 1))
    df = df.withColumn("_at", F.explode(F.array_compact(F.array(
        F.struct(F.col("_own").alias("block"), F.lit(False).alias("guest")),
        F.when(guest.isNotNull(), F.struct(guest.alias("block"), F.lit(True).alias("guest")))))))
    df = df.select("*", "_at.block", "_at.guest").drop("_at", "_own")
    return df, Window.partitionBy("block").orderBy("guest", F.desc("id"), F.xxhash64("text"))


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of the same text with its second
    half overwritten from the next document, and how alike they are."""
    docs = (read_table(spark, data_dir, "documents")
            .select("doc_id", F.coalesce("doc_id", F.lit(-2 ** 63)).alias("id"), F.coalesce("text", F.lit("")).alias("text")))
    rows, window = beside_next(docs)
    rows = rows.withColumn("_next", F.lead("text").over(window)).withColumn("n_chars", F.length("text").cast("long"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    rows = rows.withColumn("edited", F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - half),
                                              F.substring(F.coalesce("_next", F.lit("")), F.lit(1), half))).drop("_next")
    rows = with_marks(with_marks(rows, "text", "marks"), "edited", "edited_marks")
    rows = rows.withColumn("next_marks", F.lead("marks").over(window)).where(~F.col("guest"))
    joined = lambda marks: F.array_join(mark_hashes(marks).cast("array<string>"), ",")
    return rows.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), joined("marks").alias("fingerprint"),
                       joined("edited_marks").alias("edited_fingerprint"), likeness("marks", "edited_marks").alias("near_edited"),
                       likeness("marks", "next_marks").alias("near_next"))
