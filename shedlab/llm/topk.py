"""Exact top-k search by inner product, as tiled matrix products.

Queries are dealt into blocks and candidates into shards.  Each pair of a
block and a shard is a tile: one matrix product and the best k of each query.
The lists of a query are then merged over groups of shards, level by level.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shedlab.session import written_table

QUERY_BLOCK = 1024
SHARD = 4096
#: Lists that one step of the merge brings together.
FAN_IN = 16


def quantised(vector: str | Column, scale: int = 64) -> Column:
    """Each component x as floor(scale * x).  Null for a vector that is null or
    has a null or non-finite component."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda x: F.floor(F.lit(scale) * x.cast("double"))))


def best_of_tile(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query id, row id, score) of the k best rows of each query but its own;
    of equal scores, the smaller ids."""
    order = np.argsort(row_ids, kind="stable")
    rows, row_ids = rows[order], row_ids[order]
    most = int(np.abs(queries).max(initial=0)) * int(np.abs(rows).max(initial=0)) * max(1, rows.shape[1])
    # Doubles hold these sums exactly, and fast; larger ones need Python's integers.
    kind = np.float64 if most < 1 << 53 else object
    scores = queries.astype(kind) @ rows.astype(kind).T
    scores = scores.astype(np.int64 if most * len(rows) < 1 << 62 else object)
    # One number that orders by score, then by smaller id.
    keys = scores * len(rows) + np.arange(len(rows) - 1, -1, -1)
    few = min(k + 1, len(rows))
    best = np.argpartition(-keys, few - 1, axis=1)[:, :few] if keys.dtype != object else np.argsort(-keys, axis=1)[:, :few]
    query = np.repeat(np.arange(len(queries)), few)
    best = best.ravel()
    other = query_ids[query] != row_ids[best]
    return query_ids[query[other]], row_ids[best[other]], scores[query[other], best[other]].astype(np.int64)


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, vec_id: str = "vec_id", vector: str = "vector") -> DataFrame:
    """The ``k`` highest inner products of each query: (query_id, rank, vec_id, score).

    Queries are the rows where ``is_query`` holds; every other row is a
    candidate.  Vectors hold integers, of which products must fit a bigint.
    Null vectors take no part, and only vectors of equal length are compared.
    Of several rows with one id the smallest vector counts.  Ties go to the
    smaller id; with fewer candidates than ``k`` all are returned.
    """
    rows = vectors.filter(F.col(vector).isNotNull() & F.col(vec_id).isNotNull()).groupBy(F.col(vec_id).cast("bigint").alias("id")).agg(F.min(vector).alias("v"))
    rows = written_table(rows.withColumn("dim", F.size("v")), "vectors")
    asked = vectors.filter(is_query).select(F.col(vec_id).cast("bigint").alias("id")).distinct()
    queries = rows.join(asked, "id", "left_semi").select(*(F.col(c).alias(c) for c in rows.columns))
    shards, blocks = rows.count() // SHARD + 1, asked.count() // QUERY_BLOCK + 1
    # Both sides need keys of one type to meet in one task.
    dealt = lambda df, own, n, other, m: df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(n)).cast("bigint")).select("*", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(m - 1).cast("bigint"))).alias(other))
    tile = ["dim", "block", "shard"]

    def matrix(part: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        ids = part["id"].to_numpy()
        return part["v"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1), ids

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = best_of_tile(*matrix(left), *matrix(right), k) if left.num_rows and right.num_rows else [np.empty(0, np.int64)] * 3
        shard = np.full(len(found[0]), right["shard"][0].as_py() if right.num_rows else 0)
        return pa.table(dict(zip(["query_id", "vec_id", "score", "shard"], [*found, shard])))

    best = (
        dealt(queries, "block", blocks, "shard", shards).groupBy(*tile)
        .cogroup(dealt(rows, "shard", shards, "block", blocks).groupBy(*tile))
        .applyInArrow(search, "query_id bigint, vec_id bigint, score bigint, shard bigint")
    )
    while True:
        shards = -(-shards // FAN_IN)
        best = best.withColumn("shard", F.floor(F.col("shard") / FAN_IN))
        order = Window.partitionBy("query_id", "shard").orderBy(F.desc("score"), "vec_id")
        best = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
        if shards == 1:
            return best.select("query_id", "rank", "vec_id", "score")
        best = best.drop("rank")
