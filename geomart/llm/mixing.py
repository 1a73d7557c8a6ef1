"""Mix sources to target weights by capped water-filling.

Every source gets a share of the mix in proportion to its weight, but never
more than ``max_epochs`` readings of its rows. What a full source cannot take
is shared out again by weight among the others until nobody is over the cap.
A source is then read whole as often as fits; the fraction left over goes to
its rows in a seeded random order until the target is met to the word.

Everything is an aggregate: a source with a third of all rows is handled as
sums over hash ranges, never as one sorted group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geomart.llm.columns import BLANKS, fixed
from geomart.sources.tables import read_table

# Rows are ordered by a 63-bit hash; the place where a source's fraction ends
# is searched by these leading bits first, so that the last search sorts about
# a millionth of the source's rows.
_SHIFTS = (53, 43, 0)
# Up to so many sources their plan is sent to every task; more are joined by shuffle.
BROADCAST_SOURCES = 100_000


def ranked(df: DataFrame, *order) -> DataFrame:
    """Adds ``position`` (from 0) in the given order without one global sort task."""
    parts = fixed(df.repartitionByRange(*order).sortWithinPartitions(*order)
                  .withColumn("_row", F.monotonically_increasing_id()))
    parts = parts.withColumn("_part", F.shiftright("_row", 33))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition.
    starts = (parts.groupBy("_part").count()
              .select("_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start")))
    return (parts.join(F.broadcast(starts), "_part")
            .withColumn("position", F.col("_row") - F.shiftleft("_part", 33) + F.col("_start"))
            .drop("_part", "_row", "_start"))


def water_fill(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Adds ``target`` to rows of ``(source_size, weight)``.

    Each round raises the level ``budget / weight`` of the sources below their
    cap; only three sums per round reach the driver. It ends when no further
    source is clamped.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    level, clamped = 0.0, -1
    while True:
        full = F.col("weight") * F.lit(level) >= cap
        row = sources.agg(F.sum(F.when(full, cap)).alias("used"), F.sum(F.when(~full, F.col("weight"))).alias("open"),
                          F.count(F.when(full, 1)).alias("clamped")).first()
        if row["clamped"] == clamped or not row["open"]:
            return sources.withColumn("target", F.when(full, cap).otherwise(F.col("weight") * F.lit(level)))
        clamped, level = row["clamped"], max(0.0, budget - (row["used"] or 0.0)) / row["open"]


def _last_taken(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """Per source with ``left`` > 0 words to take in hash order: the hash at
    which they run out (``cut``) and the words each row there gives
    (``cut_words``)."""
    for i, shift in enumerate(_SHIFTS):
        key = F.shiftright("draw", shift)
        near = rows if i == 0 else rows.withColumn("prefix", F.shiftright("draw", _SHIFTS[i - 1]))
        near = near.join(wanted, ["group"] if i == 0 else ["group", "prefix"])
        sums = near.groupBy("group", "left", key.alias("key")).agg(F.sum("size").alias("words"), F.count("*").alias("n"))
        upto = F.sum("words").over(Window.partitionBy("group").orderBy("key"))
        wanted = (sums.withColumn("upto", upto).where("upto >= left AND upto - words < left")
                  .select("group", F.col("key").alias("prefix"), (F.col("left") - F.col("upto") + F.col("words")).alias("left"), "n"))
        if i < len(_SHIFTS) - 1:
            wanted = wanted.drop("n")
    return wanted.select("group", F.col("prefix").alias("cut"), F.floor(F.col("left") / F.col("n")).alias("cut_words"))


def draw(seed: int, *columns):
    """The row's place in the seeded order: a hash from 0 to 2^63 - 1."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 1)


def plan_mix(rows: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5,
             max_epochs: float = 2.0) -> DataFrame:
    """One row per source for rows of ``(source, size, draw)``: ``source``,
    ``source_size``, ``target``, ``whole`` readings, and ``cut`` / ``cut_words``
    where the last, partial reading ends.

    ``weights`` repeat over the sources by code point, null last; the mix holds
    ``share`` times all sizes. Sources without words get a target of 0.
    """
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = ranked(sizes, F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    order = fixed(order.withColumn("weight", F.get(cycle, (F.col("position") % len(weights)).cast("int"))))
    total = order.agg(F.sum("source_size")).first()[0] or 0
    plan = water_fill(order, share * total, max_epochs).withColumn("_words", F.round("target").cast("long"))
    some = F.col("source_size") > 0
    plan = fixed(plan.withColumn("whole", F.when(some, F.floor(F.col("_words") / F.col("source_size"))).otherwise(0))
                 .withColumn("left", F.when(some, F.col("_words") - F.col("whole") * F.col("source_size")).otherwise(0))
                 .withColumnRenamed("position", "group"))
    grouped = (rows.alias("r").join(plan.alias("p"), F.col("r.source").eqNullSafe(F.col("p.source")))
               .where("p.left > 0 AND r.size > 0").select("p.group", "r.size", "r.draw"))
    cuts = _last_taken(grouped, plan.where("left > 0").select("group", "left"))
    return fixed(plan.join(cuts, "group", "left")
                 .select("source", "source_size", "target", "whole", F.coalesce("cut", F.lit(-1)).alias("cut"),
                         F.coalesce("cut_words", F.lit(0)).alias("cut_words")))


def mixed(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Rows of ``(source, size, draw, ...)`` with their source's plan and
    ``taken``: the words that the mix takes of each, repeats counted."""
    if plan.count() <= BROADCAST_SOURCES:
        plan = F.broadcast(plan)
    part = (F.when(F.col("draw") < F.col("cut"), F.col("size"))
            .when(F.col("draw") == F.col("cut"), F.col("cut_words")).otherwise(0))
    return (rows.alias("r").join(plan.alias("p"), F.col("r.source").eqNullSafe(F.col("p.source")))
            .select("r.*", "p.source_size", "p.target", "p.whole", "p.cut", "p.cut_words")
            .withColumn("taken", F.col("whole") * F.col("size") + part))


def repeat_rows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mix as whole rows: each row of ``docs`` as often as its source is
    read, the row at which the last reading ends if most of it is taken."""
    rows = docs.select(F.struct("*").alias("row"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"),
                       draw(17, id_col, text_col).alias("draw"))
    plan = plan_mix(fixed(rows.drop("row")))
    most = 2 * (F.col("taken") - F.col("whole") * F.col("size")) >= F.greatest("size", F.lit(1))
    times = F.col("whole") + most.cast("int")
    return mixed(rows, plan).select("row", F.explode(F.array_repeat(F.lit(0), times.cast("int")))).select("row.*")


def word_count(text):
    """Words between white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(BLANKS.replace("[", "[^", 1))), F.lit(0)).cast("long")


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a weighted mix of all sources takes."""
    docs = read_table(spark, data_dir, "documents")
    rows = fixed(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), draw(17, "doc_id", "text").alias("draw")))
    return mixed(rows, plan_mix(rows)).select("doc_id", "size", "source_size", "target", "taken")
