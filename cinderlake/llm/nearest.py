"""Exact top-k search by inner product with pivot-table elimination.

The distances of every vector to a set of pivots are computed once. For a query, the
triangle inequality turns them into a lower bound of the distance to each candidate,
the largest over all pivots, and so into an upper bound of the inner product.
Candidates are evaluated in the order of that bound until it falls below the k-th
best score, when no other candidate can enter the result.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESULT = "query_id long, vec_id long, score long"


def choose_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Vectors of the sample that lie far from each other, picked one by one."""
    if not len(sample):
        return sample
    chosen, far = [0], np.full(len(sample), np.inf)
    while len(chosen) < min(count, len(sample)):
        far = np.minimum(far, ((sample - sample[chosen[-1]]) ** 2).sum(1))
        chosen.append(int(far.argmax()))
    return sample[chosen]


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    square = (a ** 2).sum(1)[:, None] + (b ** 2).sum(1)[None] - 2 * a @ b.T
    return np.sqrt(np.maximum(square, 0))


def search_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, table: np.ndarray,
                 pivots: np.ndarray, k: int, step: int = 32) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's best ``k`` vectors of a block: (query row, vector row, score)."""
    order_ids = np.argsort(ids, kind="stable")
    vectors, ids, table = vectors[order_ids], ids[order_ids], table[order_ids]
    low = np.zeros((len(queries), len(vectors)))
    for own, theirs in zip(_distances(queries, pivots).T, table.T):
        np.maximum(low, np.abs(own[:, None] - theirs[None]), out=low)
    lengths = (queries ** 2).sum(1)[:, None] + (vectors ** 2).sum(1)[None]
    high = (lengths - low ** 2) / 2 + 1e-9 * lengths + 1  # room for rounding
    order = np.argsort(-high, axis=1, kind="stable")
    score = np.full(low.shape, -np.inf)
    live = np.arange(len(queries))
    for at in range(0, len(vectors), step):
        here = order[live, at:at + step]
        found = np.einsum("qd,qcd->qc", queries[live], vectors[here])
        score[live[:, None], here] = np.where(ids[here] == query_ids[live][:, None], -np.inf, found)
        if at + step >= len(vectors):
            break
        if at + step >= k:
            worst = -np.partition(-score[live], k - 1, axis=1)[:, k - 1]
            live = live[high[live, order[live, at + step]] >= worst]
            if not len(live):
                break
    best = np.argsort(-score, axis=1, kind="stable")[:, :k]  # ties go to the smaller id
    row = np.repeat(np.arange(len(queries)), best.shape[1])
    best = best.ravel()
    real = np.isfinite(score[row, best])
    return row[real], order_ids[best[real]], score[row[real], best[real]]


def top_inner_products(vectors: DataFrame, is_query: str, k: int = 10, scale: int = 1024, pivots: int = 32,
                       most_sampled: int = 2000, query_block: int = 4096) -> DataFrame:
    """``vectors(vec_id, embedding)`` -> ``(query_id, rank, vec_id, score)``, the best ``k`` for each query row.

    Components x become floor(scale * x), so scores are exact integers as long as they
    stay below 2**53. Queries are the rows for which the SQL condition ``is_query``
    holds; candidates are all rows with another ``vec_id``. Ties go to the smaller id.
    Vectors that are null, or hold null or non-finite components, take no part. Vectors
    are compared with those of the same length only. Pivots come from a sample of at
    most ``most_sampled`` rows; they affect speed alone. Work is dealt as a grid of
    query and vector blocks, whose number follows the square root of the table.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = vectors.where("vec_id IS NOT NULL AND embedding IS NOT NULL").where(~bad).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.size("embedding").alias("dim"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("v"),
        F.expr(is_query).alias("asks"))
    total, asked = whole.agg(F.count(F.lit(1)), F.count(F.when(F.col("asks"), 1))).first()
    blocks, query_blocks = max(1, math.isqrt(total)), max(1, -(-asked // query_block))
    sample: dict[int, list] = {}
    for row in whole.orderBy(F.xxhash64("vec_id"), "vec_id").limit(most_sampled).collect():
        sample.setdefault(row["dim"], []).append(row["v"])
    chosen = {dim: choose_pivots(np.array(rows, float).reshape(len(rows), dim), pivots) for dim, rows in sample.items()}

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        out: list[np.ndarray] = [np.zeros(0, np.int64)] * 3
        if left.num_rows and right.num_rows:
            matrix = lambda t: np.array(t.column("v").combine_chunks().flatten()).reshape(t.num_rows, -1)
            own, theirs = matrix(left), matrix(right)
            at = chosen.get(own.shape[1], np.zeros((1, own.shape[1])))
            query_ids, ids = np.array(left.column("vec_id")), np.array(right.column("vec_id"))
            q, v, score = search_block(own, query_ids, theirs, ids, _distances(theirs, at), at, k)
            out = [query_ids[q], ids[v], score.astype(np.int64)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(pa.array, out))))

    grid = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    deal = lambda n, salt: F.pmod(F.xxhash64(F.lit(salt), "vec_id"), F.lit(n)).cast("int")
    queries = whole.where("asks").select("vec_id", "v", "dim", deal(query_blocks, 1).alias("q"), grid(blocks).alias("b"))
    others = whole.select("vec_id", "v", "dim", deal(blocks, 2).alias("b"), grid(query_blocks).alias("q"))
    found = queries.groupBy("dim", "q", "b").cogroup(others.groupBy("dim", "q", "b")).applyInArrow(search, RESULT)
    best = found.groupBy("query_id").agg(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("down"), "vec_id"))).alias("all"))
    return best.select("query_id", F.posexplode(F.slice("all", 1, k)).alias("at", "hit")).select(
        "query_id", (F.col("at") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.down")).alias("score"))
