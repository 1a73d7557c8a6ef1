"""Language identification as a mixture over languages.

Each learned language is a distribution over byte trigrams. A document's words
are scored under every language; expectation-maximisation finds the shares in
which the languages explain the words. The languages kept are the set with the
best likelihood after a penalty per language, so a few borrowed words do not
add one. Sets grow until no larger one can be better.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomart.llm.columns import in_small_batches
from geomart.llm.wordhash import slices, text_bytes
from geomart.sources.tables import read_table

SLOTS = 1 << 15  # trigrams are counted by hash
ROUNDS = 12  # of expectation-maximisation
UNKNOWN = "und"

_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[65:91] += 32
_FOLD[:65] = 32  # all that is no letter separates words
_FOLD[91:97] = _FOLD[123:128] = 32


def _trigrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per byte the slot of the trigram that ends there; where words start; the
    row of each word. Rows are set apart by a separator."""
    data, at = text_bytes(column)
    folded = np.full(len(data) + len(column) + 2, 32, np.uint32)
    place = np.arange(len(data)) + np.repeat(np.arange(len(column)), np.diff(at)) + 1
    folded[place] = _FOLD[data]
    gram = folded.copy()
    gram[1:] |= folded[:-1] << np.uint32(8)
    gram[2:] |= folded[:-2] << np.uint32(16)
    slot = (gram * np.uint32(0x9E3779B1)) >> np.uint32(17)
    letter = folded != 32
    starts = np.flatnonzero(letter[1:] & ~letter[:-1]) + 1
    rows = np.searchsorted(at[1:] + np.arange(1, len(column) + 1), starts, "left")
    return slot.astype(np.int64), starts, rows


def _ends(slot: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.append(starts[1:], len(slot))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trigram counts per language of a task's documents."""
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang in batch["lang"].unique().to_pylist():
            for part in slices(batch.filter(pa.compute.equal(batch["lang"], lang)), "text", 1 << 20):
                slot, starts, _ = _trigrams(part["text"])
                # From the first letter of the first word on; separators alone tell nothing.
                if len(starts):
                    counts = np.bincount(slot[starts[0]:], minlength=SLOTS)
                    totals[lang] = totals.get(lang, 0) + counts
    for lang, counts in totals.items():
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used, pa.int32()), pa.array(counts[used], pa.int64())],
                                         ["lang", "slot", "n"])


def learn(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages, and the log-probability of each trigram slot (rows) in each of
    them (columns), from all rows of ``(text, lang)`` with both given. The table
    has ``SLOTS`` rows however large the corpus is."""
    counts = (in_small_batches(docs).where("lang IS NOT NULL AND text IS NOT NULL").select("text", "lang").mapInArrow(_count, "lang string, slot int, n long")
              .groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas())
    langs = sorted(counts["lang"].unique())
    table = np.full((SLOTS, len(langs)), 0.5)
    table[counts["slot"], np.searchsorted(langs, counts["lang"])] += counts["n"]
    return langs, np.log(table / table.sum(0)).astype(np.float32)


def mixture(loglik: np.ndarray, rows: np.ndarray, n_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the languages (columns) in each row's words, and whether each
    language is in the set with the best penalised likelihood."""
    n_langs = loglik.shape[1]
    words = np.bincount(rows, minlength=n_rows)
    has = np.flatnonzero(words)
    first = np.cumsum(words)[has] - words[has]
    top = loglik.max(1, keepdims=True)
    near = np.exp(loglik - top)
    share = np.full((n_rows, n_langs), 1 / max(n_langs, 1), np.float32)

    def refit(share: np.ndarray, rounds: int, of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Better shares for the rows ``of``, and the likelihood with them."""
        inside = np.isin(np.arange(n_rows), of)[rows] if len(of) < len(has) else slice(None)
        part_near, size = near[inside], words[of]
        place, first = np.repeat(np.arange(len(of)), size), np.cumsum(size) - size
        share = share[of]
        for _ in range(rounds):
            part = part_near * share[place]
            total = part.sum(1, keepdims=True) + np.float32(1e-30)
            share = np.add.reduceat(part / total, first) / size[:, None].astype(np.float32)
        return share, np.add.reduceat(np.log((part_near * share[place]).sum(1) + 1e-30, dtype=np.float64), first)

    best, kept, chosen = np.full(n_rows, -np.inf), np.zeros((n_rows, n_langs), bool), share.copy()
    kept[:, :1] = True
    if not len(has):
        return chosen, kept
    share[has], most = refit(share, ROUNDS, has)
    # No shares explain the words better than this: the likelihood is concave, so
    # its slope at the shares found bounds it.
    mixed = (near * share[rows]).sum(1, keepdims=True) + np.float32(1e-30)
    slope = np.add.reduceat(near / mixed, first, dtype=np.float64).max(1) / words[has]
    limit = np.full(n_rows, -np.inf)
    limit[has] = most + words[has] * np.log(np.maximum(slope, 1))
    order = np.argsort(-share, 1, kind="stable")
    penalty = 2 + 0.5 * np.log(np.maximum(words, 1))
    chosen, open_ = share.copy(), has
    for size in range(1, n_langs + 1):
        open_ = open_[limit[open_] - size * penalty[open_] > best[open_]]  # larger sets can still be better
        if not len(open_):
            break
        inside = np.zeros((n_rows, n_langs), bool)
        np.put_along_axis(inside, order[:, :size], True, 1)
        start = np.where(inside, np.maximum(share, 1e-3), 0).astype(np.float32)
        fitted, value = refit(start / start.sum(1, keepdims=True), 3 if size > 1 else 1, open_)
        value -= size * penalty[open_]
        better = value > best[open_]
        rows_better = open_[better]
        best[rows_better], kept[rows_better], chosen[rows_better] = value[better], inside[rows_better], fitted[better]
    return chosen, kept


def _predict(batches: Iterator[pa.RecordBatch], langs: list[str], table: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "_text", 1 << 20):
            slot, starts, rows = _trigrams(part["_text"])
            texts, n = part["_text"], part.num_rows
            ascii_letter = pa.compute.match_substring_regex(texts.fill_null(""), "[A-Za-z]").to_numpy(zero_copy_only=False)
            known = np.array([a or any(c.isalpha() for c in texts[i].as_py() or "") for i, a in enumerate(ascii_letter)], bool)
            if len(starts) and langs:
                # A word's score: the trigrams from its first letter to the separator after it.
                loglik = np.add.reduceat(table[slot], starts)
            else:
                loglik, rows = np.zeros((0, max(len(langs), 1)), np.float32), np.zeros(0, np.int64)
            share, kept = mixture(loglik, rows, n)
            best = np.where(kept, share, -1).argmax(1)
            names = [[(langs[j], float(share[i, j])) for j in np.flatnonzero(kept[i])] if k and langs else [] for i, k in enumerate(known)]
            yield pa.RecordBatch.from_arrays([
                *[part[c] for c in part.schema.names if c != "_text"],
                pa.array([langs[b] if k and langs else UNKNOWN for b, k in zip(best, known)], pa.string()),
                pa.array([min(1.0, float(share[i, b])) if k and langs else 0.0 for i, (b, k) in enumerate(zip(best, known))]),
                pa.array([[{"lang": a, "share": s} for a, s in row] for row in names], pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())])))],
                [*[c for c in part.schema.names if c != "_text"], "lang_pred", "score", "langs"])


def identify(docs: DataFrame, model: tuple[list[str], np.ndarray], text_col: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """``keep`` columns of ``docs`` with ``lang_pred`` (the language with the
    largest share), its share ``score``, and all kept ``langs`` with shares.

    Texts that are null or hold no letter are ``und`` with score 0.
    """
    langs, table = model
    rows = in_small_batches(docs).select(*keep, F.col(text_col).alias("_text"))
    kept = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in rows.schema if f.name != "_text")
    return rows.mapInArrow(partial(_predict, langs=langs, table=table),
                           kept + "lang_pred string, score double, langs array<struct<lang: string, share: double>>")


def _held_out():
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def identify_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang").withColumn("held_out", _held_out())
    model = learn(docs.where("NOT held_out"))
    return identify(docs, model, keep=("doc_id", "held_out")).select("doc_id", "held_out", "lang_pred", "score", "langs")
