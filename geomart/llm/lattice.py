"""Near duplicates among embeddings by lattice hashing.

Vectors of similar direction land close together under a random projection to eight
dimensions. Each table of the index projects anew and decodes the result to the
nearest point of the E8 lattice, the densest packing of that space; the point names
the vector's cell. A vector is also entered in the neighbouring cells that it is
closest to. Vectors that share a cell are compared by their exact cosine.

Cells are sized by the number of vectors, so that each is compared with a bounded
number of unrelated ones, and there are as many tables as it takes to meet nearly
every pair at the given cosine. Equal vectors are compared once. Cells with very many
vectors are compared block by block, and only each vector's number of links and a
spanning forest leave a task. A pair that meets several times counts at the first
of its shared cells.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomart.llm.columns import fixed
from geomart.llm.components import connected_components
from geomart.llm.vectors import as_matrix, is_finite, usual_length
from geomart.llm.wordhash import mix, per_group
from geomart.sources.tables import read_table

DIMENSIONS = 8
UNRELATED = 4096  # vectors with which each is compared in a table, on average
BLOCK_ROWS = 2048  # of a cell's vectors compared at once
UNIT_ROWS = 16384  # of cells that one task compares together
SMALL_CELLS = 100_000  # cells whose numbers of vectors are sent to every executor


def _neighbours() -> np.ndarray:
    """The 240 shortest vectors of the lattice: two whole steps, or eight half steps
    of which an even number is negative."""
    whole = [np.eye(8)[i] * a + np.eye(8)[j] * b for i, j in itertools.combinations(range(8), 2) for a in (1, -1) for b in (1, -1)]
    half = [np.array(signs) / 2 for signs in itertools.product((1, -1), repeat=8) if math.prod(signs) > 0]
    return np.array(whole + half)


NEIGHBOURS = _neighbours()


def _even_point(x: np.ndarray) -> np.ndarray:
    """The nearest whole-number point with an even sum: if rounding gives an odd one,
    the component that was rounded furthest goes the other way."""
    point = np.rint(x)
    odd = np.flatnonzero(point.sum(1) % 2)
    off = x[odd] - point[odd]
    worst = np.abs(off).argmax(1)
    point[odd, worst] += np.where(off[np.arange(len(odd)), worst] >= 0, 1, -1)
    return point


def lattice_points(x: np.ndarray) -> np.ndarray:
    """The nearest point of E8 to each row: whole or all half steps, of even sum."""
    whole, half = _even_point(x), _even_point(x - 0.5) + 0.5
    return np.where((((x - whole) ** 2).sum(1) <= ((x - half) ** 2).sum(1))[:, None], whole, half)


@dataclass(frozen=True)
class Lattice:
    """An index: its tables, the neighbouring cells that each vector also enters, and
    the size of a projected vector in cells."""

    tables: int
    neighbours: int
    scale: float

    def cells(self, directions: np.ndarray, table: int) -> np.ndarray:
        """Keys of the cells that each unit vector enters, its own first."""
        draw = np.random.default_rng(table).normal(size=(DIMENSIONS, directions.shape[1]))
        return self._cells(directions @ draw.T, table)

    def _cells(self, projected: np.ndarray, table: int) -> np.ndarray:
        x = projected * self.scale
        own = lattice_points(x)
        near = np.argpartition(-(x - own) @ NEIGHBOURS.T, self.neighbours, 1)[:, :self.neighbours]
        points = np.concatenate([own[:, None], own[:, None] + NEIGHBOURS[near]], 1)
        key = np.full(points.shape[:2], table + 1, np.uint64)
        for step in np.moveaxis((2 * points).astype(np.int64).view(np.uint64), 2, 0):
            key = mix(key * np.uint64(0x9E3779B97F4A7C15) + step)
        return key.view(np.int64)

    def meeting_chance(self, cosine: float, pairs: int = 20_000) -> float:
        """The share of pairs with this cosine that meet in one table, by trial."""
        a, b = np.random.default_rng(0).normal(size=(2, pairs, DIMENSIONS))
        b = cosine * a + math.sqrt(1 - cosine ** 2) * b
        return float((self._cells(a, 0)[:, :, None] == self._cells(b, 0)[:, None]).any((1, 2)).mean())


def planned(vectors: int, cosine: float, found: float, neighbours: int = 3) -> Lattice:
    """The index for so many vectors that meets at least the share ``found`` of the
    pairs with the given cosine, and more of those above it."""
    # Unrelated vectors are spread normally: two of them share a cell with a
    # chance of (2 * sqrt(pi) * scale)^-8, and more often with more cells each.
    often = vectors * (1 + neighbours) ** 1.5 / UNRELATED
    scale = max(0.25, often ** (1 / DIMENSIONS) / (2 * math.sqrt(math.pi)))
    chance = min(Lattice(1, neighbours, scale).meeting_chance(cosine), 0.999)
    return Lattice(max(2, math.ceil(math.log(1 - found) / math.log(1 - max(chance, 1e-3)))), neighbours, scale)


def _directions(column: pa.Array, length: int) -> np.ndarray:
    vectors = as_matrix(column, length)
    vectors /= np.abs(vectors).max(1, keepdims=True)  # squares neither vanish nor overflow
    return vectors / np.sqrt((vectors ** 2).sum(1, keepdims=True))


def _enter(batches: Iterator[pa.RecordBatch], length: int, index: Lattice, only_cells: bool) -> Iterator[pa.RecordBatch]:
    """One row per vector and cell."""
    for batch in batches:
        if not batch.num_rows:
            continue
        directions = _directions(batch["vector"], length)
        for table in range(index.tables):
            for cells in index.cells(directions, table).T:
                rest = [] if only_cells else [batch["node"], batch["copies"], batch["vector"]]
                yield pa.RecordBatch.from_arrays([pa.array(cells), *rest], ["cell", "node", "copies", "vector"][:1 + len(rest)])


def _roots(linked: np.ndarray) -> np.ndarray:
    """The smallest row to which links connect each row of a symmetric matrix."""
    root = np.arange(len(linked))
    open_rows = linked.any(1)
    for i in np.flatnonzero(open_rows):
        if open_rows[i]:
            reached = np.zeros(len(linked), bool)
            reached[i], edge = True, np.array([i])
            while len(edge):
                new = linked[edge].any(0) & ~reached
                reached |= new
                edge = np.flatnonzero(new)
            root[reached] = i
            open_rows &= ~reached
    return root


def _first_here(a: np.ndarray, b: np.ndarray, cells: np.ndarray, here: int) -> np.ndarray:
    """Whether no cell before ``here`` holds both rows of a pair. ``cells`` has each
    row's cells by table."""
    first = np.ones(len(a), bool)
    for table in cells:
        for x, y in itertools.product(table, table):
            first &= (x[a] != y[b]) | (x[a] >= here)
    return first


def _compare(group: pa.Table, length: int, index: Lattice, cosine: float) -> pa.Table:
    """Per node, its links that are first found here and a row that it is connected to."""
    group = group.sort_by("part").combine_chunks()
    parts, cells, cross, block = (group[name].to_numpy() for name in ("part", "cell", "cross", "block"))
    nodes, copies = group["node"].to_numpy(), group["copies"].to_numpy()
    vectors = group["vector"].combine_chunks()
    cuts = np.flatnonzero(np.diff(parts, prepend=parts[:1] - 1, append=parts[-1:] + 1))
    out = {"node": [], "links": [], "other": []}
    for start, stop in zip(cuts, cuts[1:]):
        n = stop - start
        if n < 2:
            continue
        x = _directions(vectors.slice(start, n), length)
        linked = np.zeros((n, n), bool)
        for s in range(0, n, 512):
            linked[s:s + 512] = x[s:s + 512] @ x.T >= cosine
        linked &= linked.T
        np.fill_diagonal(linked, False)
        if cross[start]:
            of = block[start:stop]
            linked &= of[:, None] != of[None, :]
        some = np.flatnonzero(linked.any(1))
        if not len(some):
            continue
        linked, own, many = linked[np.ix_(some, some)], nodes[start:stop][some], copies[start:stop][some]
        entered = np.stack([index.cells(x[some], t).T for t in range(index.tables)])
        links = np.zeros(len(some), np.int64)
        for s in range(0, len(some), 256):
            a, b = np.nonzero(linked[s:s + 256])
            first = _first_here(a + s, b, entered, cells[start])
            links += np.bincount(a[first] + s, many[b[first]], len(some)).astype(np.int64)
        out["node"].append(own)
        out["links"].append(links)
        out["other"].append(own[_roots(linked)])
    return pa.table({name: np.concatenate([np.zeros(0, np.int64), *found]) for name, found in out.items()})


def _found_links(nodes: DataFrame, length: int, index: Lattice, cosine: float) -> DataFrame:
    """``(node, links, other)``, several rows per node: numbers of links to add up,
    and a node to which it is connected."""
    fields = nodes.select("node", "copies", "vector").schema
    cells = nodes.select("vector").mapInArrow(partial(_enter, length=length, index=index, only_cells=True), "cell long")
    blocks = F.ceil(F.col("rows") / BLOCK_ROWS)
    large = fixed(cells.groupBy("cell").agg(F.count("*").alias("rows")).where(F.col("rows") > BLOCK_ROWS).select("cell", "rows", blocks.alias("blocks")))
    n_large, more = large.agg(F.count("*"), F.coalesce(F.sum(F.col("rows") * F.col("blocks")), F.lit(0))).first()
    units = max(int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                math.ceil((nodes.count() * index.tables * (1 + index.neighbours) + more) / UNIT_ROWS))
    entered = nodes.select(*fields.names).mapInArrow(
        partial(_enter, length=length, index=index, only_cells=False),
        f"cell long, node long, copies long, vector {fields['vector'].dataType.simpleString()}")
    entered = entered.join(F.broadcast(large) if n_large <= SMALL_CELLS else large, "cell", "left").fillna(1, ["blocks"])
    entered = entered.withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
    entered = entered.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    part = F.xxhash64("cell", F.least("block", "other"), F.greatest("block", "other"))
    entered = entered.select("cell", "node", "copies", "vector", "block", (F.col("block") != F.col("other")).alias("cross"), part.alias("part"))
    return entered.groupBy(F.pmod(F.xxhash64("part"), F.lit(units)).alias("unit")).applyInArrow(
        per_group(_compare, length=length, index=index, cosine=cosine), "node long, links long, other long")


def near_duplicates(rows: DataFrame, cosine: float = 0.9, found: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(id, n_links, component)`` per row: how many other rows have at least the
    given cosine with its vector, and the smallest id that links connect it to.

    Of the pairs right at that cosine about the share ``found`` is met, of closer
    ones more; no other pair links. Equal vectors always link. Vectors that are
    null, zero, hold null or non-finite components or have another length than most
    link with nothing. Every row counts, also one that repeats an id; a component of
    rows without an id has none.
    """
    rows = rows.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    usable = is_finite(F.col("vector")) & F.exists("vector", lambda x: x != 0)
    length = usual_length(rows.where(usable), "vector")
    usable = F.coalesce(usable & (F.size("vector") == length), F.lit(False))
    nodes = fixed(rows.where(usable).groupBy("vector").agg(F.count("*").alias("copies"), F.min("id").alias("least"))
                  .withColumn("node", F.monotonically_increasing_id()))
    links = fixed(_found_links(nodes, length, planned(nodes.count(), cosine, found), cosine))
    near = connected_components(links.select(F.col("node").alias("a"), F.col("other").alias("b")))
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = nodes.join(counts, "node", "left").join(near, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = nodes.groupBy("component").agg(F.min("least").alias("first"))
    nodes = nodes.join(least, "component").select("vector", "first", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    linked = rows.where(usable).join(nodes, "vector").select("id", "n_links", F.col("first").alias("component"))
    return linked.unionByName(rows.where(~usable).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component")))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding with its number of links at a cosine of 0.9 or more, the
    smallest id that they connect it to, and whether it is that one."""
    found = near_duplicates(read_table(spark, data_dir, "embeddings"))
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), F.col("id").eqNullSafe(F.col("component")).alias("kept"))
