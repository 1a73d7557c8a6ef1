"""Sampled subword segmentations of texts, and back.

All segmentations of a text into a vocabulary's pieces form a lattice. For
every text a few distinct ones are drawn without replacement: segmentations
are ranked by log-probability plus Gumbel noise, and the highest are found by
best-first search, where a region of the lattice is bounded by the highest
noisy score inside it. Each comes with the probability that such a draw
includes it, so that sums over samples can be weighted.

Such draws are the same as drawing from the whole lattice, then from what is
left of it. Independent draws differ almost always, and are made for all texts
at once. A draw that repeats an earlier one of its text (short texts) is made
again from what is left: the search goes through the lattice node by node, and
its best segmentation that is not drawn yet counts. Earlier draws stay, so the
distribution is that of the search alone.

Pieces never cross the start of a word, so the lattice is built once per
distinct word of a batch. Bytes without a piece have a piece each, so every
text is encoded whole and decodes to exactly itself.
"""

from __future__ import annotations

import heapq
import math
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomart.llm.wordhash import _BASE, _INVERSE, _power, mix, slices, text_bytes
from geomart.sources.tables import read_table

SPACE = 32
_TABLE_BITS = 20
_FREE, _BEGINS = -2, -1  # no piece begins like this; some do, but none is just this


@dataclass(frozen=True)
class Vocabulary:
    """Pieces as bytes, their log-probabilities, and a hash table over them and
    all their beginnings."""

    pieces: list[bytes]
    slots: np.ndarray  # piece id by hash, or one of the marks above
    keys: np.ndarray  # the full hash in each slot
    logp: np.ndarray
    byte_ids: np.ndarray
    inner: np.ndarray  # bytes that occur in pieces of several bytes
    longest: int  # bytes of a piece, a space being one


def _prefix_keys(pieces: dict[bytes, int]) -> dict[int, int]:
    """Hashes of the pieces, with their ids, and of all their beginnings."""
    powers, begins = _power(_BASE, max(map(len, pieces), default=1)), {}
    for piece, i in pieces.items():
        values = np.frombuffer(piece, np.uint8).astype(np.uint64) + np.uint64(1)
        *shorter, whole = np.cumsum(values * powers[:len(piece)]).tolist()
        for value in shorter:
            begins.setdefault(value, _BEGINS)
        begins[whole] = i
    return dict(zip(mix(np.array(list(begins), np.uint64)).tolist(), begins.values()))


def load_vocabulary(path: str) -> Vocabulary:
    """Reads a SentencePiece model with byte pieces.

    A merge model has ranks instead of probabilities; a piece of rank r then
    weighs 1 / (r + 2), as word frequencies usually fall.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    n = len(model)
    scores = np.array([model.get_score(i) for i in range(n)])
    pieces, byte_ids = [b""] * n, np.zeros(256, np.int64)
    slots, keys = np.full(1 << _TABLE_BITS, _FREE, np.int32), np.zeros(1 << _TABLE_BITS, np.uint64)
    inner, named = np.zeros(256, bool), {}
    ranks = bool((scores == np.round(scores)).all())
    logp = -np.log(np.maximum(-scores, 0) + 2) - math.log(math.log(n)) if ranks else scores
    for i in range(n):
        if model.is_byte(i):
            value = int(model.id_to_piece(i)[3:-1], 16)
            pieces[i], byte_ids[value] = bytes([value]), i
            logp[i] = -25.0
        elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
            piece = model.id_to_piece(i).replace("▁", " ").encode()
            if b" " in piece.lstrip(b" "):
                continue
            named[piece], pieces[i] = i, piece
            if len(piece) > 1:
                inner[list(piece)] = True
    for key, i in _prefix_keys(named).items():
        slot = key >> (64 - _TABLE_BITS)
        while slots[slot] != _FREE:
            slot = (slot + 1) % len(slots)
        slots[slot], keys[slot] = i, key
    return Vocabulary(pieces, slots, keys, logp.astype(np.float32), byte_ids, inner, max(map(len, pieces), default=1))


def _find(vocabulary: Vocabulary, keys: np.ndarray) -> np.ndarray:
    """Piece ids of hashes, or one of the marks."""
    slot = (keys >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)
    found = np.full(len(keys), _FREE, np.int32)
    open_ = np.flatnonzero(vocabulary.slots[slot] != _FREE)
    while len(open_):
        hit = vocabulary.keys[slot[open_]] == keys[open_]
        found[open_[hit]] = vocabulary.slots[slot[open_[hit]]]
        open_ = open_[~hit]
        slot[open_] = (slot[open_] + 1) % len(vocabulary.slots)
        open_ = open_[vocabulary.slots[slot[open_]] != _FREE]
    return found


class Lattice:
    """The lattices of all distinct words of a slice of texts.

    ``chance[i, l]`` is the probability that a segmentation continues from byte
    ``i`` of the joined distinct words with a piece of ``l + 1`` bytes,
    ``upto`` its running sum, ``piece`` the piece's id."""

    def __init__(self, column: pa.Array, vocabulary: Vocabulary):
        data, at = text_bytes(column)
        n, rows = len(data) + len(column), len(column)
        text = np.full(n, SPACE, np.uint8)  # every text gets a leading space
        self.row_start = at[:-1] + np.arange(rows)
        text[np.arange(len(data)) + np.repeat(np.arange(1, rows + 1), np.diff(at))] = data
        space, alone = text == SPACE, ~vocabulary.inner[text]
        cut = np.zeros(n + 1, bool)
        cut[self.row_start] = cut[n] = True
        cut[1:n] |= (space[1:] & ~space[:-1]) | alone[1:] | alone[:-1]
        edges = np.flatnonzero(cut)
        start, size = edges[:-1], np.diff(edges)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum((text.astype(np.uint64) + np.uint64(1)) * _power(_BASE, n)[:n], out=sums[1:])
        inverse = _power(_INVERSE, n)
        keys = mix((sums[start + size] - sums[start]) * inverse[start])
        _, first, self.word = np.unique(keys, return_index=True, return_inverse=True)
        self.row = np.searchsorted(self.row_start, start, "right") - 1
        start, size = start[first], size[first]
        self.stop = np.cumsum(size)
        self.start = self.stop - size
        total = int(self.stop[-1]) if len(size) else 0
        left = np.repeat(self.stop, size) - np.arange(total)
        place = np.arange(total) + np.repeat(start - self.start, size)
        hits, fits = [], np.arange(total)
        for length in range(1, vocabulary.longest + 1):
            fits = fits[left[fits] >= length]
            if not len(fits):
                break
            p = place[fits]
            ids = _find(vocabulary, mix((sums[p + length] - sums[p]) * inverse[p]))
            begins = ids != _FREE
            if length == 1:
                ids = np.where(ids < 0, vocabulary.byte_ids[text[p]], ids)
            hit = np.flatnonzero(ids >= 0)
            hits.append((fits[hit], ids[hit]))
            fits = fits[begins]  # places whose bytes still begin a piece
        # As wide as the longest piece that occurs.
        longest = max((i + 1 for i, (at, _) in enumerate(hits) if len(at)), default=1)
        self.piece = np.full((total, longest), -1, np.int32)
        score = np.full((total, longest), -np.inf, np.float32)
        for i, (at, ids) in enumerate(hits[:longest]):
            self.piece[at, i], score[at, i] = ids, vocabulary.logp[ids]
        self.upto = np.full((total, longest), np.inf, np.float32)
        # From the end of each word back: the log of the sum over all ways on.
        onward = np.zeros(total + longest + 1, np.float32)
        order = np.argsort(left, kind="stable")
        groups = np.searchsorted(left[order], np.arange(1, int(size.max(initial=0)) + 2))
        for lo, hi in zip(groups, groups[1:]):
            i = order[lo:hi]
            ways = min(longest, int(left[i[0]]))
            value = score.take(i, 0)[:, :ways]
            ahead = onward.take(i[:, None] + np.arange(1, ways + 1))
            ahead[:, -1] = 0 if left[i[0]] <= longest else ahead[:, -1]
            value = value + ahead
            top = value.max(1)
            upto = np.cumsum(np.exp(value - top[:, None]), 1)
            onward[i] = top + np.log(upto[:, -1])
            score[i, :ways] = value - onward[i][:, None]
            self.upto[i, :ways] = upto / upto[:, -1:]
        self.logp = score

    def draw(self, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """One segmentation per text: piece ids, their number and log-probability per text."""
        n = len(self.word)
        place, stop = self.start[self.word], self.stop[self.word]
        noise = mix(seeds[self.row] + (np.arange(n) - np.searchsorted(self.row, self.row)).astype(np.uint64) * _BASE)
        active, steps, count, total = np.arange(n), [], np.zeros(n, np.int64), np.zeros(n)
        while len(active):
            noise = mix(noise + np.uint64(1))
            i = place[active]
            u = (noise >> np.uint64(40)).astype(np.float32) / np.float32(1 << 24)
            length = (self.upto.take(i, 0) <= u[:, None]).argmin(1)  # the first way whose running sum is above u
            way = i * self.piece.shape[1] + length
            steps.append((active, self.piece.take(way)))
            count[active] += 1
            total[active] += self.logp.take(way)
            place[active] += length + 1
            on = place[active] < stop[active]
            active, noise = active[on], noise[on]
        offset = np.cumsum(count) - count
        ids = np.zeros(int(count.sum()), np.int32)
        for step, (who, piece) in enumerate(steps):
            ids[offset[who] + step] = piece
        rows = len(self.row_start)
        return ids, np.bincount(self.row, count, rows).astype(np.int64), np.bincount(self.row, total, rows)

    def search(self, row: int, k: int, seed: int) -> list[tuple[float, float, list[int]]]:
        """The ``k`` segmentations of one text with the highest noisy scores:
        ``(noisy score, log-probability, ids)``, fewer if there are no more."""
        rng = np.random.default_rng(seed)
        words = self.word[np.searchsorted(self.row, row):np.searchsorted(self.row, row, "right")]
        heap = [(-rng.gumbel(), 0, 0.0, 0, int(self.start[words[0]]), None)]
        found, made = [], 0
        while heap and len(found) < k:
            bound, _, logp, word, place, path = heapq.heappop(heap)
            if word == len(words):
                ids = []
                while path:
                    path, piece = path
                    ids.append(piece)
                found.append((-bound, logp, ids[::-1]))
                continue
            ways = np.flatnonzero(self.piece[place] >= 0)
            scores = logp + self.logp[place, ways].astype(float)
            noisy = scores + rng.gumbel(size=len(ways))
            top = noisy.max()
            for way, score, g in zip(ways, scores, noisy):
                # Noise under the condition that the best way has the bound itself.
                v = -bound - g + (math.log1p(-math.exp(g - top)) if g < top else -math.inf)
                under = -bound - max(0.0, v) - math.log1p(math.exp(-abs(v))) if v > -math.inf else -bound
                made, end = made + 1, place + int(way) + 1
                done = end == self.stop[words[word]]
                after = int(self.start[words[word + 1]]) if done and word + 1 < len(words) else end
                heapq.heappush(heap, (-under, made, float(score), word + done, after, (path, int(self.piece[place, way]))))
        return found


def _below(bound: np.ndarray, location: np.ndarray, u: np.ndarray) -> np.ndarray:
    """Gumbel noise at ``location``, given that it is below ``bound``."""
    return -np.logaddexp(-bound, -(location - np.log(-np.log(u))))


def _uniform(seeds: np.ndarray, salt: int) -> np.ndarray:
    return ((mix(seeds + np.uint64(salt)) >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0 ** 53


def sample(column: pa.Array, seeds: np.ndarray, vocabulary: Vocabulary, k: int):
    """Per draw: ``(rows, ids, counts, log-probability, inclusion)``."""
    lattice = Lattice(column, vocabulary)
    rows = len(column)
    draws, seen, again = [], [], np.zeros(rows, bool)
    noisy, left = np.full(rows, np.inf), np.ones(rows)
    for r in range(k):
        ids, counts, logp = lattice.draw(mix(seeds + np.uint64(1000 + r)))
        sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(ids.astype(np.uint64) + np.arange(len(ids), dtype=np.uint64) * np.uint64(1 << 32)
                                                             - np.repeat((np.cumsum(counts) - counts).astype(np.uint64), counts) * np.uint64(1 << 32)))])
        key = sums[np.cumsum(counts)] - sums[np.cumsum(counts) - counts]
        for other in seen:
            again |= key == other
        seen.append(key)
        noisy = _below(noisy, np.log(np.maximum(left, 1e-300)), _uniform(seeds, r))
        left = left - np.exp(logp)
        draws.append((ids, counts, logp))
    bar = _below(noisy, np.log(np.maximum(left, 1e-300)), _uniform(seeds, k))
    again |= left < 1e-6  # what is left is then too small to be told by subtraction
    plain = np.flatnonzero(~again)
    include = lambda logp, bar: -np.expm1(-np.exp(np.minimum(logp - bar, 50)))
    for r, (ids, counts, logp) in enumerate(draws):
        yield r, plain, ids[np.repeat(~again, counts)], counts[plain], logp[plain], include(logp[plain], bar[plain])
    ends = [np.cumsum(counts) for _, counts, _ in draws]
    for row in np.flatnonzero(again):
        first = [(draws[r][0][ends[r][row] - draws[r][1][row]:ends[r][row]].tolist(), float(draws[r][2][row])) for r in range(k)]
        found, bar_here = _distinct(lattice, int(row), first, int(seeds[row]))
        for r, (ids, logp) in enumerate(found):
            yield r, np.array([row]), np.array(ids, np.int32), np.array([len(ids)]), np.array([logp]), include(np.array([logp]), bar_here)


def _distinct(lattice: Lattice, row: int, draws: list[tuple[list[int], float]], seed: int) -> tuple[list[tuple[list[int], float]], float]:
    """The independent ``draws`` of a text with repeats drawn again from what is
    left of the lattice, and the noisy score of the best one not drawn. Fewer
    draws, and a score of minus infinity, if the lattice has no more."""
    kept, bound = [], np.inf
    for r in range(len(draws) + 1):
        # The highest noisy score of what is left and where it lies are independent,
        # so the score serves whether or not its segmentation is needed.
        rest = (f for f in lattice.search(row, len(kept) + 1, (seed + r * int(_BASE)) % 2 ** 64) if all(f[2] != ids for ids, _ in kept))
        best = next(rest, None)
        if best is None:
            return kept, -np.inf
        bound = -np.logaddexp(-bound, -best[0])
        if r < len(draws):
            kept.append(draws[r] if all(draws[r][0] != ids for ids, _ in kept) else (best[2], best[1]))
    return kept, bound


def _encode(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, k: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text", 3 << 20):
            seeds = part["seed"].to_numpy().view(np.uint64)
            for r, rows, ids, counts, logp, include in sample(part["text"], seeds, vocabulary, k):
                if len(rows):
                    pieces = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array(ids))
                    yield pa.RecordBatch.from_arrays(
                        [part["id"].take(pa.array(rows)), pa.array(np.full(len(rows), r), pa.int32()), pieces, pa.array(logp), pa.array(include)],
                        ["id", "sample", "pieces", "log_prob", "inclusion"])


def encode(docs: DataFrame, vocabulary_path: str, samples: int = 2, id_col: str = "doc_id", text_col: str = "text", seed: int = 0) -> DataFrame:
    """Up to ``samples`` distinct segmentations per row of ``docs``: ``id``,
    ``sample`` (from 0), ``pieces``, ``log_prob`` and ``inclusion``.

    Seeded by the row's id and text, so reruns agree. Null counts as empty;
    the empty text has a single segmentation, of the leading space.
    """
    vocabulary = load_vocabulary(vocabulary_path)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(F.lit(seed), id_col, text_col).alias("seed"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(partial(_encode, vocabulary=vocabulary, k=samples),
                           f"id {kind}, sample int, pieces array<int>, log_prob double, inclusion double")


def decode_pieces(ids: list[int], vocabulary: Vocabulary) -> str:
    """The text of a segmentation."""
    return b"".join(vocabulary.pieces[i] for i in ids)[1:].decode()


def decode(encoded: DataFrame, vocabulary_path: str) -> DataFrame:
    """Adds ``text`` to rows with ``pieces``; null pieces give a null text."""
    vocabulary = load_vocabulary(vocabulary_path)

    @F.pandas_udf("string")
    def text_of(pieces):
        return pieces.map(lambda ids: None if ids is None else decode_pieces(ids, vocabulary))

    return encoded.withColumn("text", text_of("pieces"))


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two sampled segmentations of every document."""
    docs = read_table(spark, data_dir, "documents")
    return encode(docs, default_vocabulary()).withColumnRenamed("id", "doc_id").withColumn("n_pieces", F.size("pieces"))
