"""Vector compression by product codes, in exact integer arithmetic.

Vectors are rounded down to integers and cut into equal parts. Each part position
has a codebook, refined by rounds of assigning every part to its nearest entry and
moving entries to the mean of their parts. A vector's code is the entries' numbers.

Nearest entries follow from dot products. Floating-point matrix products are fast
but exact only below 2^53, so integers are broken into limbs small enough for that,
and the limbs' products are put together again as 64-bit integers. Results are
therefore the same on every machine and for every partitioning, ties included.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomart.llm.columns import fixed
from geomart.llm.vectors import as_matrix, is_finite, usual_length
from geomart.sources.tables import read_table

SLICE_ROWS = 4096  # coded at once in a task
SMALL_LABELS = 100_000  # labels whose sums are sent to every executor


@dataclass(frozen=True)
class Coding:
    """How vectors are compressed."""

    parts: int = 16
    entries: int = 64  # of a codebook, 256 at most
    rounds: int = 2
    scale: int = 256  # of a component before it is rounded down


def _limbs(values: np.ndarray, bits: int) -> list[np.ndarray]:
    """Integers as sums of limbs, the k-th times 2^(k * bits), each below 2^bits in size."""
    limbs = []
    while np.abs(values).max(initial=0) >= 1 << bits:
        limbs.append((values & ((1 << bits) - 1)).astype(np.float64))
        values = values >> bits
    return [*limbs, values.astype(np.float64)]


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` of 64-bit integer matrices whose products fit 64 bits."""
    bits = (53 - a.shape[-1].bit_length()) // 2
    others = _limbs(b, bits)
    total = np.zeros((*a.shape[:-1], b.shape[-1]), np.int64)
    for i, x in enumerate(_limbs(a, bits)):
        for j, y in enumerate(others):
            total += (x @ y).astype(np.int64) << (bits * (i + j))
    return total


def nearest(vectors: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ``vectors`` (part, row, position), the nearest entry of each part's
    codebook in ``books`` (part, entry, position), ties to the first, and the
    squared distance; both (part, row)."""
    apart = (books ** 2).sum(-1)[:, None, :] - 2 * exact_products(vectors, books.transpose(0, 2, 1))
    code = apart.argmin(-1)
    return code, np.take_along_axis(apart, code[..., None], -1)[..., 0] + (vectors ** 2).sum(-1)


def _integers(column: pa.Array, length: int, how: Coding) -> np.ndarray:
    """Rounded vectors as (part, row, position)."""
    scaled = np.floor(as_matrix(column, length) * how.scale)
    limit = math.isqrt((2 ** 63 - 1) // max(length, 1)) // 2
    if np.abs(scaled).max(initial=0) > limit:
        raise OverflowError(f"a component is beyond {limit / how.scale:g}: distances would not fit 64 bits")
    return scaled.astype(np.int64).reshape(len(column), how.parts, length // how.parts).transpose(1, 0, 2)


def _part_sums(batches: Iterator[pa.RecordBatch], length: int, books: np.ndarray, how: Coding) -> Iterator[pa.RecordBatch]:
    """Per task: for every position of every entry, the sum over its parts and their number."""
    sums, counts = np.zeros(books.shape, np.int64), np.zeros(books.shape[:2], np.int64)
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_ROWS):
            vectors = _integers(batch.column(0).slice(start, SLICE_ROWS), length, how)
            code, _ = nearest(vectors, books)
            for p, of in enumerate(code):
                counts[p] += np.bincount(of, minlength=books.shape[1])
                for k in range(books.shape[2]):
                    low, high = vectors[p, :, k] & 0xFFFF, vectors[p, :, k] >> 16  # exact as doubles
                    sums[p, :, k] += np.bincount(of, low, books.shape[1]).astype(np.int64) + (np.bincount(of, high, books.shape[1]).astype(np.int64) << 16)
    counts = np.broadcast_to(counts[..., None], books.shape).ravel()
    slot = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(sums.ravel()[slot]), pa.array(counts[slot])], ["slot", "total", "parts"])


def learn(rows: DataFrame, length: int, how: Coding) -> np.ndarray:
    """The codebooks (part, entry, position) of ``rows`` (``id``, ``vector``). They
    start as the vectors with the smallest ids. Only sums per entry reach the driver."""
    first = rows.orderBy("id", "vector").limit(how.entries).select("vector").toArrow()["vector"].combine_chunks()
    books = np.ascontiguousarray(_integers(first, length, how))
    for _ in range(how.rounds):
        sums = (rows.select("vector").mapInArrow(partial(_part_sums, length=length, books=books, how=how), "slot long, total long, parts long")
                .groupBy("slot").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("parts").alias("parts")))
        flat = books.ravel().copy()
        for slot, total, parts in sums.collect():
            flat[slot] = int(total) // parts
        books = flat.reshape(books.shape)
    return books


def _code(batches: Iterator[pa.RecordBatch], length: int, books: np.ndarray, how: Coding) -> Iterator[pa.RecordBatch]:
    digits = np.array([f"{n:02x}" for n in range(256)], "S2")
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_ROWS):
            part = batch.slice(start, SLICE_ROWS)
            code, error = nearest(_integers(part["vector"], length, how), books)
            text = np.ascontiguousarray(digits[code.T]).view(f"S{2 * how.parts}").ravel().astype(str)
            yield pa.RecordBatch.from_arrays([part["id"], part["label"], pa.array(text, pa.string()), pa.array(error.sum(0))], ["id", "label", "code", "error"])


def compress(rows: DataFrame, how: Coding = Coding(), id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> tuple[DataFrame, np.ndarray]:
    """``(id, label, code, error)`` per vector, and the codebooks.

    ``code`` has two hexadecimal digits per part and ``error`` is the squared
    distance between the rounded vector and its code. Vectors that are null, hold
    null or non-finite components or have another length than most take no part.
    Repeated rows are coded each. Components whose distances would not fit 64 bits
    raise an error, as does a length that the parts don't divide.
    """
    rows = rows.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector")).where(is_finite(F.col("vector")))
    length = usual_length(rows, "vector")
    if length % how.parts:
        raise ValueError(f"vectors of length {length} can't be cut into {how.parts} equal parts")
    rows = rows.where(F.size("vector") == length)
    books = learn(rows, length, how)
    fields = {f.name: f.dataType.simpleString() for f in rows.schema}
    coded = rows.mapInArrow(partial(_code, length=length, books=books, how=how), f"id {fields['id']}, label {fields['label']}, code string, error long")
    return coded, books


def compress_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's code and error, the error summed over its label (nulls are
    one label), and a digest of the codebooks."""
    coded, books = compress(read_table(spark, data_dir, "embeddings"))
    coded = fixed(coded)
    by_label = fixed(coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error")))
    if by_label.count() <= SMALL_LABELS:
        by_label = F.broadcast(by_label)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return (coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label")))
            .select(F.col("id").alias("vec_id"), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
