"""Exact Jaccard join of documents on their word shingles.

Two documents link when their sets of distinct word shingles have at least a
given Jaccard similarity. Such sets differ in a bounded number H of shingles,
so if the universe of shingles is cut by hash into more than H segments, both
documents agree on some segment whole. Documents are indexed by their segments:

* Sizes fall into bands; a band's H and number of segments follow from it.
  Similar sizes lie in the same or neighbouring bands, so each document is
  indexed for its own band and the one below.
* Short sets use about half as many segments, each whole and also without any
  one of its shingles, so that one difference in a segment is allowed.
* Long sets use whole segments, half as many again as may differ. So several
  always agree, and a set need not be indexed by all of them: it leaves out as
  many as it can, those first that most other sets have too. These hold
  passages that many documents share, and would bring unrelated ones together.
  As all sets follow one order of segments, the rarest segment on which two
  similar sets agree stays in the index of both.

Documents that share an index entry form candidate groups, in which all links
are then computed exactly. Equal sets are one node throughout. Large candidate
groups are compared block by block, and only a spanning forest of the links
leaves a task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geomart.llm.columns import fixed, in_small_batches
from geomart.llm.components import connected_components
from geomart.llm.wordhash import mix, per_group, slices, word_hashes
from geomart.sources.tables import read_table

_BITS = 52  # of a shingle's hash; the rest numbers the documents of a slice
_SHORT = 100  # sets up to this size allow one difference in a segment
MANY = 1 << 14  # sets that have a segment; beyond that its hash decides the order
MARKS = 1 << 23  # bits that tell which texts may be in a candidate group
SLICE_BYTES = 1 << 20  # of text hashed at once
BLOCK_SHINGLES, BLOCK_SETS = 1 << 20, 1024  # of a block of a candidate group


@dataclass(frozen=True)
class Likeness:
    """When two documents link."""

    words: int = 4  # of a shingle
    percent: int = 85  # of the union that both must share


@cache
def bands(percent: int) -> dict[str, np.ndarray]:
    """Per band of sizes: the smallest, how many shingles similar sets differ in,
    segments, how many of them always agree, and whether these may differ in one
    shingle."""
    low, rows = 1, []
    while low < 2 ** 31:
        high = low * 100 // percent
        apart = (100 - percent) * high // percent
        less = high <= _SHORT
        segments = apart // 2 + 1 if less else apart + 1 + apart // 2
        rows.append((low, apart, segments, 1 if less else segments - apart, less))
        low = high + 1
    return dict(zip(("low", "apart", "segments", "agree", "less"), map(np.array, zip(*rows))))


def shingle_sets(column: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of every row, sorted by row, then hash: the hashes, their
    rows, and each row's number. Fewer than ``length`` words are one shingle."""
    words, counts = word_hashes(column)
    stop = np.repeat(np.cumsum(counts), counts)
    place = np.arange(len(words))
    total = np.zeros(len(words), np.uint64)
    for k in range(min(length, len(words))):
        upto = len(words) - k
        total[:upto] += np.where(place[k:] < stop[:upto], mix(words[k:] + np.uint64(k)), np.uint64(0))
    short = np.repeat(counts < length, counts) & (place == np.repeat(np.cumsum(counts) - counts, counts))
    keep = (place + length <= stop) | short
    rows = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)[keep]
    keys = np.unique((rows << np.uint64(_BITS)) | (mix(total[keep]) >> np.uint64(64 - _BITS)))
    rows = (keys >> np.uint64(_BITS)).astype(np.int64)
    return keys & np.uint64(2 ** _BITS - 1), rows, np.bincount(rows, minlength=len(counts))


def set_keys(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One 64-bit key per set; equal sets have equal keys."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes + np.uint64(1)))])
    stop = np.cumsum(sizes)
    return mix(sums[stop] - sums[stop - sizes] + sizes.astype(np.uint64)).view(np.int64)


def index_entries(hashes: np.ndarray, rows: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The index entries of every set, their rows, and twice the number of a
    set's entries that may be left out, plus one for those of the band below."""
    by_band = bands(percent)
    own = np.searchsorted(by_band["low"], np.maximum(sizes, 1), "right") - 1
    weight, out, of, spare = mix(hashes + np.uint64(2)), [], [], []
    for below in (0, 1):
        band = own - below
        use = (sizes > 0) & (band >= 0) & (by_band["apart"][np.maximum(band, 0)] > 0)
        segments = np.where(use, by_band["segments"][np.maximum(band, 0)], 0)
        start = np.cumsum(segments) - segments
        own_use = use[rows]
        r, w = rows[own_use], weight[own_use]
        if not len(r):
            continue
        slot = start[r] + np.minimum(hashes[own_use].astype(np.float64) * (segments[r] / 2.0 ** _BITS), segments[r] - 1).astype(np.int64)
        filled = np.flatnonzero(np.diff(slot, prepend=-1))
        count, total = np.bincount(slot, minlength=segments.sum()), np.zeros(segments.sum(), np.uint64)
        total[slot[filled]] = np.add.reduceat(w, filled)
        doc = np.repeat(np.arange(len(sizes)), segments)
        salt = mix((band[doc] * 2 ** 32 + np.arange(len(doc)) - start[doc]).astype(np.uint64) + np.uint64(3))
        less, agree = by_band["less"][np.maximum(band, 0)], by_band["agree"][np.maximum(band, 0)]
        # Empty segments are the most frequent and left out first, the last ones before others.
        empty = np.cumsum(np.append(0, count == 0))
        empties = empty[start + segments] - empty[start]
        keep = (count > 0) | (empty[:-1] - empty[start[doc]] < (empties - agree + 1)[doc])
        left = 2 * np.maximum(agree - 1 - empties, 0) + below
        without = less[r]
        out += [mix(total[keep] + salt[keep]), mix(total[slot[without]] - w[without] + salt[slot[without]])]
        of += [doc[keep], r[without]]
        spare += [left[doc[keep]], left[r[without]]]
    if not out:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(out), np.concatenate(of), np.concatenate(spare)


def _sliced_sets(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The shingle sets of any number of texts, one after the other, and their
    sizes; hashing needs memory for one slice of text only."""
    parts = [shingle_sets(part["text"], length) for part in slices(pa.record_batch([texts], ["text"]), "text", SLICE_BYTES)]
    return np.concatenate([hashes for hashes, _, _ in parts]), np.concatenate([sizes for _, _, sizes in parts])


def _sizes(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text", SLICE_BYTES):
            hashes, _, sizes = shingle_sets(part["text"], length)
            yield pa.RecordBatch.from_arrays([part["id"], part["digest"], pa.array(sizes, pa.int64()), pa.array(set_keys(hashes, sizes))],
                                             ["id", "digest", "size", "node"])


def _entries(batches: Iterator[pa.RecordBatch], when: Likeness) -> Iterator[pa.RecordBatch]:
    """Index entries, those of equal sets once per slice of documents."""
    for batch in batches:
        for part in slices(batch, "text", SLICE_BYTES):
            hashes, rows, sizes = shingle_sets(part["text"], when.words)
            nodes = set_keys(hashes, sizes)
            once = np.zeros(len(sizes), bool)
            once[np.unique(nodes, return_index=True)[1]] = True
            entries, of, spare = index_entries(hashes[once[rows]], rows[once[rows]], np.where(once, sizes, 0), when.percent)
            yield pa.RecordBatch.from_arrays([pa.array(entries.view(np.int64)), pa.array(nodes[of]), pa.array(spare, pa.int32())],
                                             ["entry", "node", "spare"])


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of a partition sorted by entry and node, without repeats and entries
    of a single node, and with ``uses``: the number of the entry's nodes, up to
    ``MANY``. No more rows than that wait for the end of their entry."""
    names = ["entry", "node", "spare"]
    wait, many = [np.zeros(0, np.int64)] * 3, None  # rows of the last entry; that entry, if it has many
    last = None

    def counted(rows: list[np.ndarray]) -> pa.RecordBatch:
        starts = np.flatnonzero(np.diff(rows[0], prepend=rows[0][0] - 1 if len(rows[0]) else 0))
        size = np.diff(np.append(starts, len(rows[0])))
        uses = np.repeat(np.minimum(size, MANY), size)
        if many is not None:
            uses[rows[0] == many] = MANY
        keep = uses > 1
        return pa.RecordBatch.from_arrays([pa.array(c[keep]) for c in (*rows, uses)], [*names, "uses"])

    for batch in batches:
        rows = [batch[name].to_numpy().astype(np.int64) for name in names]
        if not len(rows[0]):
            continue
        new = np.append(last != (rows[0][0], rows[1][0]), (np.diff(rows[0]) != 0) | (np.diff(rows[1]) != 0))
        last = rows[0][-1], rows[1][-1]
        rows = [np.concatenate([w, c[new]]) for w, c in zip(wait, rows)]
        if not len(rows[0]):
            continue
        end = int(np.searchsorted(rows[0] == rows[0][-1], True))
        if len(rows[0]) - end >= MANY or rows[0][-1] == many:
            ready, wait, now = rows, [c[:0] for c in rows], rows[0][-1]
        else:
            ready, wait, now = [c[:end] for c in rows], [c[end:] for c in rows], None
        yield counted(ready)
        many = now
    yield counted(wait)


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between neighbours in a partition sorted by entry."""
    last_entry, last_node = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        if batch.num_rows:
            entries = np.concatenate([last_entry, batch["entry"].to_numpy()])
            nodes = np.concatenate([last_node, batch["node"].to_numpy()])
            same = np.flatnonzero(entries[1:] == entries[:-1])
            links = np.unique(np.stack([nodes[same + 1], nodes[same]], 1), axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], ["a", "b"])
            last_entry, last_node = entries[-1:], nodes[-1:]


def candidate_links(docs: DataFrame, when: Likeness) -> DataFrame:
    """Links ``(a, b)`` that connect all sets which share an entry of the index."""
    entries = docs.select("text").mapInArrow(partial(_entries, when=when), "entry long, node long, spare int")
    shared = (entries.repartition("entry").sortWithinPartitions("entry", "node")
              .mapInArrow(_shared, "entry long, node long, spare long, uses long"))
    most_used = Window.partitionBy("node", "spare").orderBy(F.desc("uses"), "entry")
    index = shared.withColumn("place", F.row_number().over(most_used)).where("place > shiftright(spare, 1)")
    return index.select("entry", "node").repartition("entry").sortWithinPartitions("entry", "node").mapInArrow(_links, "a long, b long")


def linked_sets(hashes: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """The smallest row to which each row is connected by links, comparing all
    pairs: shared shingles are counted by matrix products over the rows."""
    n = len(sizes)
    rows = np.repeat(np.arange(n), sizes)
    _, token, used = np.unique(hashes, return_inverse=True, return_counts=True)
    often = used[token] > 1
    _, token = np.unique(token[often], return_inverse=True)
    rows, shared = rows[often], np.zeros((n, n), np.float32)
    order = np.argsort(token, kind="stable")
    rows, token = rows[order], token[order]
    width = max(64, min(2048, (4 << 20) // max(n, 1)))
    for start in range(0, int(token[-1]) + 1 if len(token) else 0, width):
        lo, hi = np.searchsorted(token, [start, start + width])
        has = np.zeros((n, width), np.float32)
        has[rows[lo:hi], token[lo:hi] - start] = 1
        shared += has @ has.T
    union = sizes[:, None] + sizes[None, :] - shared
    linked = (100 * shared.astype(np.float64) >= percent * union) & (sizes > 0)[:, None]
    root = np.full(n, -1)
    for i in range(n):
        if root[i] < 0:
            reached = np.zeros(n, bool)
            reached[i], edge = True, np.array([i])
            while len(edge):
                new = linked[edge].any(0) & ~reached
                reached |= new
                edge = np.flatnonzero(new)
            root[reached] = i
    return root


def _compare(group: pa.Table, when: Likeness) -> pa.Table:
    """Links inside each candidate group of a task's unit of work."""
    group = group.sort_by("part").combine_chunks()
    texts, parts = group["text"].combine_chunks(), group["part"].to_numpy()
    a, b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    cuts = [0, *(np.flatnonzero(np.diff(parts)) + 1), len(parts)]
    for start, stop in zip(cuts, cuts[1:]):
        hashes, sizes = _sliced_sets(texts.slice(start, stop - start), when.words)
        nodes = set_keys(hashes, sizes)
        _, first = np.unique(nodes, return_index=True)
        if len(first) > 1:
            keep = np.isin(np.arange(len(sizes)), first)
            hashes, nodes, sizes = hashes[np.repeat(keep, sizes)], nodes[keep], sizes[keep]
            root = linked_sets(hashes, sizes, when.percent)
            a.append(nodes)
            b.append(nodes[root])
    a, b = np.concatenate(a), np.concatenate(b)
    return pa.table({"a": pa.array(a[a != b]), "b": pa.array(b[a != b])})


def _marked(batches: Iterator[pa.RecordBatch], marks: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        slot = batch["slot"].to_numpy()
        keep = (marks[slot >> 6] >> (slot & 63).astype(np.uint64)) & np.uint64(1) == 1
        yield batch.filter(pa.array(keep)).select(["id", "text"])


def _likely_in(docs: DataFrame, near: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose id may be in ``near``, so that the join that decides
    it shuffles few other texts. Ids are marked in a bit map of fixed size; a
    shared mark lets a row pass, none is lost."""
    slot = F.pmod(F.xxhash64("id"), F.lit(MARKS))
    words = (near.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits")).toPandas())
    marks = np.zeros(MARKS >> 6, np.uint64)
    marks[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64).view(np.uint64)
    return docs.withColumn("slot", slot).mapInArrow(partial(_marked, marks=marks), docs.select("id", "text").schema)


def similar_groups(docs: DataFrame, when: Likeness = Likeness(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, digest, size, group)`` per row of ``docs``: a hash of its text, the
    size of its shingle set, and a key that two rows share exactly if links
    connect them.

    Rows without words have size 0 and a null group. Ids may repeat or be null;
    each row counts by its own text.
    """
    docs = in_small_batches(docs).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sized = fixed(docs.withColumn("digest", F.xxhash64("text")).mapInArrow(partial(_sizes, length=when.words), "id long, digest long, size long, node long"))
    near = connected_components(candidate_links(docs, when))
    # One document stands for each node; blocks bound what a task compares.
    stand = sized.groupBy("node").agg(F.min("id").alias("id"), F.first("size").alias("size"))
    near = stand.join(near, "node")
    groups = near.groupBy("component").agg(F.greatest(F.sum("size") / BLOCK_SHINGLES, F.count("*") / BLOCK_SETS).alias("load"))
    total = groups.agg(F.sum("load")).first()[0] or 0.0
    units = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(2 * total))
    groups = groups.withColumn("blocks", F.ceil("load"))
    near = near.join(groups, "component").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda x: (x != F.col("block")) | (F.col("blocks") == 1))
    near = near.withColumn("other", F.explode(others))
    pair = F.xxhash64("component", F.least("block", "other"), F.greatest("block", "other"))
    near = fixed(near.select("id", pair.alias("part"), F.when(F.col("blocks") == 1, F.pmod(pair, F.lit(units))).otherwise(pair).alias("unit")))
    texts = (_likely_in(docs, near).alias("d").join(near.alias("n"), F.col("d.id").eqNullSafe(F.col("n.id"))).select("n.unit", "n.part", "d.text"))
    links = connected_components(texts.groupBy("unit").applyInArrow(per_group(_compare, when=when), "a long, b long"))
    joined = sized.join(links.withColumnRenamed("component", "root"), "node", "left")
    return joined.select("id", "digest", "size", F.when(F.col("size") > 0, F.coalesce("root", "node")).alias("group"))


def one_of_each_group(docs: DataFrame, when: Likeness = Likeness(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group of linked
    documents the one with the smallest id stays, and of equal rows one. Texts
    without words are linked with nothing."""
    columns = docs.columns
    rows = similar_groups(docs, when, id_col, text_col)
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "digest"))
    grouped = rows.where("group IS NOT NULL").groupBy("group").agg(first.alias("first")).select("first.id", "first.digest")
    keep = grouped.unionByName(rows.where("group IS NULL").select("id", "digest").distinct())
    keep = keep.select(F.col("digest").alias("_digest"), F.xxhash64("id", "digest").alias("_row"))
    docs = docs.withColumn("_digest", F.xxhash64(text_col)).withColumn("_row", F.xxhash64(id_col, "_digest"))
    # Both steps need the same keys together, so the texts are shuffled once.
    return docs.join(keep, ["_digest", "_row"], "left_semi").dropDuplicates(["_digest", "_row"]).select(*columns)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the smallest id that links connect it to; documents
    link that share 85% of their 4-word shingles."""
    rows = fixed(similar_groups(read_table(spark, data_dir, "documents")))
    least = rows.where("group IS NOT NULL").groupBy("group").agg(F.min("id").alias("least"))
    return rows.join(least, "group", "left").select(
        F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"), F.coalesce("least", "id").alias("component_id"))
