"""Exact top-k search over integer vectors.

Queries and candidates meet block by block. Nearly all components of the vectors
have a weight, so a block pair is scored by dense matrix products, some components
at a time. Each query's best are selected from the scores; the blocks' best are
merged at the end. Every query is compared with every candidate.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geomart.llm.wordhash import per_group
from geomart.sources.tables import read_table

QUERY_BLOCK, ROW_BLOCK = 2048, 16384
_TERMS = 16  # multiplied at once


def _weights(column: pa.ChunkedArray, terms: int) -> np.ndarray:
    """Vectors as rows; terms that a vector lacks weigh 0."""
    column = column.combine_chunks()
    sizes = pa.compute.list_value_length(column).to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(sizes), terms))
    start = np.cumsum(sizes) - sizes
    out[np.repeat(np.arange(len(sizes)), sizes), np.arange(sizes.sum()) - np.repeat(start, sizes)] = column.flatten().to_numpy()
    return out


def _best_of_block(group: pa.Table, k: int) -> pa.Table:
    """Each query's ``k`` best among the candidates of one block pair."""
    group = group.sort_by("id")
    asks = group["asks"].to_numpy()
    queries, rows = group.filter(pa.array(asks)), group.filter(pa.array(~asks))
    terms = int(pa.compute.max(pa.compute.list_value_length(group["vector"])).as_py() or 0)
    out = {name: [np.zeros(0, np.int64)] for name in ("query", "query_id", "id", "score")}
    if queries.num_rows and rows.num_rows:
        asked, postings = _weights(queries["vector"], terms), _weights(rows["vector"], terms)
        if np.abs(asked).max(initial=0) * np.abs(postings).max(initial=0) * terms < 2 ** 24:
            asked, postings = asked.astype(np.float32), postings.astype(np.float32)  # still exact
        ids, query_ids, n = rows["id"].to_numpy(), queries["id"].to_numpy(), rows.num_rows
        postings = np.ascontiguousarray(postings.T)
        for start in range(0, len(query_ids), 256):
            part = slice(start, start + 256)
            scores = np.zeros((len(query_ids[part]), n), postings.dtype)
            for t in range(0, terms, _TERMS):
                scores += asked[part, t:t + _TERMS] @ postings[t:t + _TERMS]
            # Rows are in order of id, so a smaller place breaks ties.
            order = scores.astype(np.int64) * n + np.arange(n - 1, -1, -1)
            order[query_ids[part, None] == ids[None, :]] = np.iinfo(np.int64).min
            best = np.argpartition(order, max(n - k, 0), 1)[:, -k:]
            of, place = np.repeat(np.arange(len(best)), best.shape[1]), best.ravel()
            keep = order[of, place] > np.iinfo(np.int64).min
            of, place = of[keep], place[keep]
            out["query"].append(queries["key"].to_numpy()[part][of])
            out["query_id"].append(query_ids[part][of])
            out["id"].append(ids[place])
            out["score"].append(scores[of, place].astype(np.int64))
    return pa.table({name: np.concatenate(parts) for name, parts in out.items()})


def top_k(queries: DataFrame, rows: DataFrame, k: int) -> DataFrame:
    """``(query_id, rank, id, score)``: the ``k`` rows with the highest inner
    product for each query, ties to the smaller id.

    Both inputs have ``(id, vector)``, vectors being ``array<bigint>``. A row
    with the query's id is the query's own. Null ids and vectors take no part;
    a repeated row counts as often as it occurs.
    """
    usable = lambda df: df.where("id IS NOT NULL AND vector IS NOT NULL").select("id", "vector").withColumn("key", F.monotonically_increasing_id())
    queries, rows = usable(queries), usable(rows)
    query_blocks = max(1, math.ceil(queries.count() / QUERY_BLOCK))
    row_blocks = max(1, math.ceil(rows.count() / ROW_BLOCK))

    def spread(df: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int, asks: bool) -> DataFrame:
        return (df.withColumn(own, F.pmod(F.xxhash64("key"), F.lit(own_blocks)))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_blocks - 1).cast("long"))))
                .select("id", "vector", "key", F.lit(asks).alias("asks"), "query_block", "row_block"))

    pairs = spread(queries, "query_block", query_blocks, "row_block", row_blocks, True).unionByName(
        spread(rows, "row_block", row_blocks, "query_block", query_blocks, False))
    best = pairs.groupBy("query_block", "row_block").applyInArrow(
        per_group(_best_of_block, k=k), "query long, query_id long, id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def quantised(vector, scale: int = 64):
    """``floor(scale * x)`` of every component; null if one is null or not finite."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    rows = read_table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), quantised(F.col("embedding")).alias("vector"))
    return top_k(rows.where("id % 20 = 0"), rows, 20).withColumnRenamed("id", "vec_id")
