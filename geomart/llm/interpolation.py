"""Score texts with an n-gram model by deleted interpolation.

The probability of a word is a mixture of its relative frequency after the
previous word, its overall frequency, and a uniform share. How much each part
counts depends on how often the previous word was seen: contexts fall into
buckets by frequency, and each bucket's weights are learned by
expectation-maximisation on held-out counts. Every training occurrence is held
out once, by taking it off the counts that predict it.

All words and word pairs are counted exactly, and no table of counts is held
anywhere. Documents are dealt into slices of a few megabytes. A slice sends each
of its different words and pairs once, with its own count, to the part of the
vocabulary that adds them up, and gets the corpus's counts back in the same
order. So a word or pair costs one entry per slice, however frequent it is. The
documents are then written with the counts of their words and pairs, from which
both the weights and the scores follow.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomart.llm.columns import in_small_batches
from geomart.llm.wordhash import mix, per_group, word_hashes
from geomart.session import new_work_dir
from geomart.sources.tables import read_table

SLICE_BYTES = 6 << 20
PART_BYTES = 12 << 20  # text for each part of the vocabulary
END = np.uint64(0x5851F42D4C957F2D)  # the end of a text, a word like others; also the context of a first word
BUCKETS, RATIOS = 40, 80
_SMALL = 1 << 15


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words with an end after each text, the word before each, and their texts."""
    words, counts = word_hashes(column)
    rows = np.arange(len(counts))
    out = np.full(len(words) + len(counts), END)
    out[np.arange(len(words)) + np.repeat(rows, counts)] = words
    before = np.concatenate([[END], out[:-1]])
    return out, before, np.repeat(rows, counts + 1)


def _terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts, then of all pairs of a word and the one
    before it; and the text of each word."""
    words, before, rows = _tokens(column)
    return np.concatenate([words, mix(words + mix(before))]), rows


def _lists(offsets: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def _flat(table: pa.Table | pa.RecordBatch, name: str) -> np.ndarray:
    column = table[name]
    return (column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column).flatten().to_numpy()


def _sizes(table: pa.Table | pa.RecordBatch, name: str) -> np.ndarray:
    return pa.compute.list_value_length(table[name]).to_numpy().astype(np.int64)


_OWN = "slice long, part long, low array<int>, high array<short>, n array<int>"


def _own_counts(docs: pa.Table, parts: int) -> pa.Table:
    """The different terms of a slice with their training occurrences there, per
    part of the vocabulary. Parts are ranges of hashes; 48 more bits tell the
    terms of one part apart."""
    terms, rows = _terms(docs["text"].combine_chunks())
    training = ~docs["held_out"].to_numpy()[rows]
    distinct, place = np.unique(terms, return_inverse=True)
    n = np.bincount(place, np.tile(training, 2), len(distinct)).astype(np.int32)
    of = ((distinct >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
    found, start = np.unique(of, return_index=True)
    offsets = np.append(start, len(of))
    return pa.table({"slice": np.full(len(found), docs["slice"][0].as_py()), "part": found,
                     "low": _lists(offsets, distinct.astype(np.uint32).view(np.int32)),
                     "high": _lists(offsets, (distinct >> np.uint64(32)).astype(np.uint16).view(np.int16)), "n": _lists(offsets, n)})


_ALL = "slice long, part long, small array<short>, large array<long>"


def _all_counts(group: pa.Table) -> pa.Table:
    """Adds up the counts of a part of the vocabulary, and answers every slice in
    the order of its terms. Large counts are -1 in ``small`` and follow apart."""
    terms = _flat(group, "high").view(np.uint16).astype(np.uint64) << np.uint64(32) | _flat(group, "low").view(np.uint32)
    _, place = np.unique(terms, return_inverse=True)
    n = np.bincount(place, _flat(group, "n")).astype(np.int64)[place]
    offsets = np.append(0, np.cumsum(_sizes(group, "low")))
    large = n >= _SMALL
    return pa.table({"slice": group["slice"], "part": group["part"], "small": _lists(offsets, np.where(large, -1, n).astype(np.int16)),
                     "large": _lists(np.append(0, np.cumsum(large))[offsets], n[large])})


_COUNTED = "id long, held_out boolean, words array<long>, pairs array<long>"


def _with_counts(docs: pa.Table, counts: pa.Table) -> pa.Table:
    """The documents of a slice with the training count of every word, and of
    every pair of a word and the one before it."""
    counts = counts.sort_by("part")
    n = _flat(counts, "small").astype(np.int64)
    n[n < 0] = _flat(counts, "large")
    terms, rows = _terms(docs["text"].combine_chunks())
    n = n[np.unique(terms, return_inverse=True)[1]]
    offsets = np.append(0, np.cumsum(np.bincount(rows, minlength=docs.num_rows)))
    return pa.table({"id": docs["id"], "held_out": docs["held_out"],
                     "words": _lists(offsets, n[:len(rows)]), "pairs": _lists(offsets, n[len(rows):])})


def with_counts(docs: DataFrame) -> DataFrame:
    """All rows of ``(id, text, held_out)`` with the training counts of their
    words and pairs in text order, written to the shared folder."""
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    of = F.pmod(F.xxhash64("id", "text"), F.lit(size // SLICE_BYTES + 1))
    slices = docs.select(of.alias("slice"), "id", "text", "held_out").groupBy("slice")
    own = slices.applyInArrow(per_group(_own_counts, parts=size // PART_BYTES + 1), _OWN)
    counts = own.groupBy("part").applyInArrow(_all_counts, _ALL)
    path = new_work_dir(docs.sparkSession, "word_counts")
    slices.cogroup(counts.groupBy("slice")).applyInArrow(_with_counts, _COUNTED).write.parquet(path, compression="zstd")
    return in_small_batches(docs.sparkSession.read.parquet(path))


@dataclass(frozen=True)
class Corpus:
    total: int  # training tokens
    words: int  # distinct ones


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        n = _flat(batch, "words")
        yield pa.RecordBatch.from_pydict({"total": [len(n)], "words": [float(np.sum(1 / n))]})


def measure_corpus(counted: DataFrame) -> Corpus:
    """Training tokens and different words: the occurrences of a word, each
    divided by their number, add up to one."""
    sums = counted.where("NOT held_out").select("words").mapInArrow(_measure, "total long, words double")
    total, words = sums.agg(F.coalesce(F.sum("total"), F.lit(0)), F.coalesce(F.sum("words"), F.lit(0.0))).first()
    return Corpus(total, round(words))


def _occurrences(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Counts of each occurrence's word, pair and context, and where texts start.
    The context of a first word is the end, which is the last word of every text."""
    words, pairs, sizes = _flat(batch, "words"), _flat(batch, "pairs"), _sizes(batch, "words")
    start = np.cumsum(sizes) - sizes
    contexts = np.roll(words, 1)
    contexts[start] = words[start + sizes - 1]
    return words, pairs, contexts, start


def _bucket(n_context: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(n_context + 1.0).astype(np.int64), BUCKETS - 1)


def _cells(batches: Iterator[pa.RecordBatch], corpus: Corpus) -> Iterator[pa.RecordBatch]:
    """How many held-out occurrences fall into each cell of context bucket and
    rounded ratios of the mixture's parts."""
    level = lambda p: np.where(p > 0, np.clip(np.rint(2 * np.log2(np.maximum(p * (corpus.words + 1), 1e-30))) + RATIOS // 4, 1, RATIOS - 1), 0).astype(np.int64)
    for batch in batches:
        words, pairs, contexts, _ = _occurrences(batch)
        pair = (pairs - 1) / np.maximum(contexts - 1, 1)
        word = (words - 1) / max(corpus.total - 1, 1)
        cells, n = np.unique((_bucket(contexts - 1) * RATIOS + level(pair)) * RATIOS + level(word), return_counts=True)
        yield pa.RecordBatch.from_pydict({"cell": cells, "n": n})


def learn_weights(cells: np.ndarray, n: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Mixture weights (pair, word, uniform) per context bucket."""
    value = lambda level: np.where(level > 0, 2.0 ** ((level - RATIOS // 4) / 2), 0)
    bucket, parts = cells // RATIOS ** 2, np.stack([value(cells // RATIOS % RATIOS), value(cells % RATIOS), np.ones(len(cells))], 1)
    weights = np.full((BUCKETS, 3), 1 / 3)
    for _ in range(rounds):
        share = weights[bucket] * parts
        share *= (n / share.sum(1))[:, None]
        sums = np.stack([np.bincount(bucket, s, BUCKETS) for s in share.T], 1) + 0.01  # a bucket without counts stays even
        weights = sums / sums.sum(1, keepdims=True)
    return weights


def word_chances(words: np.ndarray, pairs: np.ndarray, contexts: np.ndarray, corpus: Corpus, weights: np.ndarray) -> np.ndarray:
    """The model's probability of each occurrence, from its training counts."""
    weight = weights[_bucket(contexts)]
    # Without the context the other parts share its weight.
    rest = np.where(contexts > 0, 1.0, 1 / (weight[:, 1] + weight[:, 2]))
    single = weight[:, 1] * words / max(corpus.total, 1) + weight[:, 2] / (corpus.words + 1)
    return np.minimum(weight[:, 0] * pairs / np.maximum(contexts, 1) + rest * single, 1)


_SCORES = "id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"


def _score(batches: Iterator[pa.RecordBatch], corpus: Corpus, weights: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            words, pairs, contexts, start = _occurrences(batch)
            sums = lambda values: np.add.reduceat(values, start)
            yield pa.RecordBatch.from_arrays([
                batch["id"], batch["held_out"], pa.array(_sizes(batch, "words")), pa.array(sums((words > 0).astype(np.int64))),
                pa.array(sums(np.log10((words + 1) / (corpus.total + corpus.words + 1)))),
                pa.array(sums(np.log10(word_chances(words, pairs, contexts, corpus, weights))))],
                ["id", "held_out", "n_tokens", "n_known", "base_score", "score"])


def score_texts(docs: DataFrame) -> DataFrame:
    """Scores all rows of ``(id, text, held_out)``, learning from those not held
    out: ``id, held_out, n_tokens, n_known, base_score, score, train_tokens``.

    Scores are log10 probabilities of the whole text and its end; ``base_score``
    is that of single words with one added to each count. Null counts as empty.
    Ids may repeat or be null.
    """
    counted = with_counts(docs)
    corpus = measure_corpus(counted)
    cells = (counted.where("NOT held_out").select("words", "pairs").mapInArrow(partial(_cells, corpus=corpus), "cell long, n long")
             .groupBy("cell").agg(F.sum("n").alias("n")).toPandas())
    weights = learn_weights(cells["cell"].to_numpy(np.int64), cells["n"].to_numpy(np.float64))
    scores = counted.mapInArrow(partial(_score, corpus=corpus, weights=weights), _SCORES)
    return scores.withColumn("train_tokens", F.lit(corpus.total).cast("long"))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of every document, a seventh of them held out."""
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    docs = read_table(spark, data_dir, "documents").select(F.col("doc_id").alias("id"), "text", held.alias("held_out"))
    return score_texts(docs).select(F.col("id").alias("doc_id"), "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
