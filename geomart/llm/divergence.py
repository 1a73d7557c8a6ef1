"""How much the sources of each language differ in their words.

Every language has a vocabulary: the terms that enough of its documents contain.
Documents become sparse count vectors over it, whose sums per source are smoothed to
whole-number rates. Sources are compared by how far these rates lie apart, summed over
the vocabulary, and each source's most typical terms stand out against its language.

Vectors are summed where the texts are read, before it is known which terms enough
documents contain. Only these sums are shuffled, by language and term, and the
vocabulary is a table like any other: no term passes through the driver.

Most terms are rare, so pairs of sources are never compared term by term: both
sources' rates for absent terms give a base, to which only the terms that a source
has add their difference.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geomart.llm.columns import fixed, in_small_batches
from geomart.llm.wordhash import slices, text_bytes
from geomart.session import new_work_dir
from geomart.sources.tables import read_table

SLICE_TERMS = 1_000_000  # sums of usual terms that a task holds before it hands them on; fewer of long ones
TERM_BYTES = 40  # of such a sum
PAIRS = 1_000_000  # uses of one term by two sources compared at once
FEW_SOURCES = 100_000  # sources whose totals are sent to every executor
RATE = 1_000_000_000
_LETTER = np.ones(256, bool)  # ASCII other than letters separates terms
_LETTER[[*range(0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _terms(texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
    """All terms of the texts in order, and the row of each."""
    data, at = text_bytes(texts)
    letter = _LETTER[data]
    edge = np.ones(len(data) + 1, bool)  # where the character before can't belong to the same term
    edge[1:-1] = ~letter[:-1]
    edge[at] = True
    starts = np.flatnonzero(letter & edge[:-1])
    edge[1:-1] = ~letter[1:]
    edge[at] = True
    stops = np.flatnonzero(letter & edge[1:]) + 1
    chars, place = _LOWER[data[letter]], np.concatenate([[0], np.cumsum(stops - starts)])
    terms = pa.StringArray.from_buffers(len(starts), pa.py_buffer(place.astype(np.int32)), pa.py_buffer(chars))
    return terms, np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(starts, at)))


def _summed(rows: pa.Table) -> pa.Table:
    """One row per group and term."""
    sums = rows.group_by(["group", "term"], use_threads=False).aggregate([("count", "sum"), ("documents", "sum")])
    return pa.table({"group": sums["group"], "term": sums["term"], "count": sums["count_sum"], "documents": sums["documents_sum"]})


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each source uses each term, and in how many documents: the sums of
    its documents' count vectors, over as many of them as fit."""
    numbers, sums = {}, []

    def rows(found: pa.Table) -> Iterator[pa.RecordBatch]:
        lang, source = (pa.array([x[k] for x in numbers], pa.string()) for k in (0, 1))
        for part in (x for batch in found.to_batches() for x in slices(batch, "term", most_rows=50_000)):
            yield pa.RecordBatch.from_arrays([lang.take(part["group"]), source.take(part["group"]), *part.columns[1:]], ["lang", "source", "term", "count", "documents"])

    for batch in batches:
        for part in slices(batch, "text"):
            group = np.array([numbers.setdefault(x, len(numbers)) for x in zip(part["lang"].to_pylist(), part["source"].to_pylist())], np.int64)
            terms, row = _terms(part["text"])
            terms = terms.dictionary_encode()
            size = max(1, len(terms.dictionary))
            entries, count = np.unique(row * size + terms.indices.to_numpy(), return_counts=True)  # of the documents' vectors
            found = _summed(pa.table({"group": group[entries // size], "term": entries % size, "count": count, "documents": np.ones(len(entries), np.int64)}))
            sums.append(found.set_column(1, "term", terms.dictionary.take(found["term"].combine_chunks())))
            if sum(x.nbytes for x in sums) > SLICE_TERMS * TERM_BYTES:
                sums = [_summed(pa.concat_tables(sums))]
                if sums[0].nbytes > SLICE_TERMS * TERM_BYTES // 2:
                    yield from rows(sums.pop())
    if sums:
        yield from rows(_summed(pa.concat_tables(sums)))


def term_counts(docs: DataFrame, least_documents: int = 3) -> DataFrame:
    """``(id, lang, term, in_lang, uses)`` for each term that at least so many
    documents of a language contain: how often the language and each of its sources
    (``source``, ``count``) use it. ``docs`` has the text columns ``text``, ``lang``
    and ``source`` without nulls."""
    spark, path = docs.sparkSession, new_work_dir(docs.sparkSession, "source_term_counts")
    sums = in_small_batches(docs).select("text", "lang", "source").mapInArrow(_counted, "lang string, source string, term string, count long, documents long")
    # Terms come before languages, as Spark sorts by the first key's bytes before it compares whole keys.
    by_source = sums.repartition("term", "lang").groupBy("term", "lang", "source").agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))
    by_term = by_source.groupBy("term", "lang").agg(F.sum("documents").alias("documents"), F.sum("count").alias("in_lang"), F.collect_list(F.struct("source", "count")).alias("uses"))
    kept = by_term.where(F.col("documents") >= least_documents)
    kept.select(F.monotonically_increasing_id().alias("id"), "lang", "term", "in_lang", "uses").write.parquet(path)
    return spark.read.parquet(path)


def _rate(count: str | Column, total: str) -> Column:
    """A count as a whole number of billionths, smoothed so that absent terms have a
    rate as well; never 0. ``total`` is that of all terms, each counted once more."""
    more, total = F.col(count) + 1 if isinstance(count, str) else count + 1, F.col(total)
    long = F.call_function("div", more.cast("decimal(19,0)") * F.lit(RATE).cast("decimal(10,0)"), total.cast("decimal(19,0)"))
    return 1 + F.when(more < 2 ** 33, F.call_function("div", more * RATE, total)).otherwise(long)


def _apart(p: str, q: str) -> Column:
    """How far rate ``p`` lies from ``q``, relative to ``q``, rounded down."""
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div {q}")


def _ranked(rows: DataFrame) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.withColumn("rank", F.row_number().over(order))


def _shared_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each two sources (``a``, ``b``) that share terms: what these terms add to
    the value, less what each source's terms add by themselves."""
    apart = lambda p, q: (p - q) ** 2 // q
    for batch in batches:
        sizes = pc.list_value_length(batch["uses"]).to_numpy().astype(np.int64)
        source, rate, absent = (batch["uses"].flatten().field(name).to_numpy() for name in ("number", "rate", "absent"))
        first, width = np.repeat(np.cumsum(sizes) - sizes, sizes), np.repeat(sizes, sizes)
        upto = np.cumsum(width)  # a row meets every row of its term
        start = 0
        while start < len(width):
            stop = max(start + 1, int(np.searchsorted(upto, (upto[start - 1] if start else 0) + PAIRS, "right")))
            n = width[start:stop]
            a = np.repeat(np.arange(start, stop), n)
            b = np.arange(len(a)) - np.repeat(np.cumsum(n) - n, n) + first[a]
            a, b = a[source[a] != source[b]], b[source[a] != source[b]]
            p, q, p0, q0 = rate[a], rate[b], absent[a], absent[b]
            value = apart(p, q) - apart(p, q0) - apart(p0, q) + apart(p0, q0)
            order = np.lexsort((source[b], source[a]))
            a, b, value = source[a][order], source[b][order], value[order]
            cuts = np.flatnonzero((np.diff(a, prepend=-1) != 0) | (np.diff(b, prepend=-1) != 0))
            if len(cuts):
                yield pa.RecordBatch.from_arrays([pa.array(a[cuts]), pa.array(b[cuts]), pa.array(np.add.reduceat(value, cuts))], ["a", "b", "value"])
            start = stop


def _pairs(groups: DataFrame, rated: DataFrame) -> DataFrame:
    """``(lang, source, item, value)`` for each two sources of a language."""
    side = lambda name, number: groups.select("lang", F.col("source").alias(name), F.col("number").alias(number), F.col("absent").alias(f"{name}_absent"), "terms")
    rates = fixed(rated.groupBy("number", "rate").agg(F.count("*").alias("n")))
    two = fixed(side("source", "a").join(side("item", "b").drop("terms"), "lang").where("a <> b"))
    base = two.select("a", "b", (F.col("terms") * _apart("source_absent", "item_absent")).alias("value"))
    own = two.join(rates.withColumnRenamed("number", "a"), "a").select("a", "b", (F.col("n") * (_apart("rate", "item_absent") - _apart("source_absent", "item_absent"))).alias("value"))
    other = two.join(rates.withColumnRenamed("number", "b"), "b").select("a", "b", (F.col("n") * (_apart("source_absent", "rate") - _apart("source_absent", "item_absent"))).alias("value"))
    uses = rated.groupBy("id").agg(F.collect_list(F.struct("number", "rate", "absent")).alias("uses"))
    both = uses.select("uses").mapInArrow(_shared_terms, "a long, b long, value long")
    values = reduce(DataFrame.unionByName, [base, own, other, both]).groupBy("a", "b").agg(F.sum("value").alias("value"))
    return two.join(values, ["a", "b"]).select("lang", "source", "item", "value")


def compare_sources(docs: DataFrame, most_terms: int = 200) -> DataFrame:
    """``(lang, source, part, item, value, rank)`` for every source of every language.

    Part ``pair`` compares it with each other source of the language; part ``term``
    lists the terms that it uses more than the language does, up to ``most_terms``.
    Terms are runs of letters and characters beyond ASCII, in lower case (A-Z), and
    count if at least 3 documents of the language contain them. Null texts, languages
    and sources count as empty. Ranks start with the largest value; ties go by item.
    """
    docs = docs.select(*[F.coalesce(name, F.lit("")).alias(name) for name in ("text", "lang", "source")])
    counts = term_counts(docs)
    uses = counts.select("id", "lang", "term", "in_lang", F.explode("uses").alias("use")).select("id", "lang", "term", "in_lang", "use.*")
    totals = uses.groupBy("lang", "source").agg(F.sum("count").alias("used"))
    terms = counts.groupBy("lang").agg(F.count("*").alias("terms"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(terms, "lang", "left").fillna(0, ["used", "terms"])
    whole = Window.partitionBy("lang")  # one row per source
    groups = groups.withColumn("total", F.greatest(F.col("used") + F.col("terms"), F.lit(1))).withColumn("lang_total", F.sum("used").over(whole) + F.col("terms"))
    groups = fixed(groups.withColumn("absent", _rate(F.lit(0).cast("long"), "total")).withColumn("number", F.monotonically_increasing_id()))
    few = F.broadcast(groups) if groups.count() <= FEW_SOURCES else groups
    rated = uses.join(few, ["lang", "source"]).withColumn("rate", _rate("count", "total"))
    typical = rated.withColumn("usual", _rate("in_lang", "lang_total")).where("rate > usual")
    typical = typical.select("lang", "source", F.col("term").alias("item"), _apart("rate", "usual").alias("value"))
    parts = {"pair": _ranked(_pairs(groups, rated)), "term": _ranked(typical).where(F.col("rank") <= most_terms)}
    return reduce(DataFrame.unionByName, [rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank") for part, rows in parts.items()])


def compare_document_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The comparison for all documents."""
    return compare_sources(read_table(spark, data_dir, "documents"))
