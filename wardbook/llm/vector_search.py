"""Nearest vectors by inner product through a permutation index.

Every vector is described by the order of its nearest pivots. A block of the index holds,
for each pivot, the file of vectors that have it among their nearest and at which place.
A query reads the files of its own nearest pivots, candidates are ranked by footrule
distance between the two orders, and the best part is ranked again by the exact product.

Vectors are dealt to blocks by id and each query visits every block, so neither many
equal vectors nor a popular pivot make one task larger than the others.

The settings keep recall above nine tenths even for vectors without any cluster
structure, where nearly every part of the space holds neighbours.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardbook.session import saved

PIVOTS, NEAREST = 64, 14
PIVOT_SAMPLE = 1024  # vectors the pivots are chosen from
BLOCK = 16_384  # vectors, and queries, that meet in one task
RERANKED = 0.6  # part of a block's vectors ranked again for each query


def usable(vectors: DataFrame) -> DataFrame:
    """Vectors that are not null or zero and hold only finite numbers."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~F.coalesce(F.exists("embedding", bad), F.lit(True))
                         & F.exists("embedding", lambda x: x != 0))


def choose_pivots(vectors: DataFrame) -> np.ndarray:
    """Unit vectors of up to ``PIVOTS`` distinct directions from a bounded hashed sample."""
    rows = vectors.select("vec_id", "embedding").orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOT_SAMPLE).collect()
    pivots = {tuple(r.embedding): None for r in rows}
    pivots = np.array(list(pivots)[:PIVOTS], float).reshape(-1, len(rows[0].embedding) if rows else 1)
    return pivots / np.linalg.norm(pivots, axis=1, keepdims=True)


def nearest_pivots(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The pivots of each vector in order of nearness, ``NEAREST`` at most."""
    return np.argsort(-(x @ pivots.T), axis=1, kind="stable")[:, :NEAREST]


def search_block(base: pd.DataFrame, queries: pd.DataFrame, pivots: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` best of one block for each query, by exact product and then smaller id."""
    base = base.sort_values("vec_id")
    ids, x = base.vec_id.to_numpy(), np.stack(base.embedding).astype(float)
    order = nearest_pivots(x, pivots)
    n, places = order.shape
    files = []
    for p in range(len(pivots)):
        row, place = np.nonzero(order == p)
        files.append((row, places - place))
    depth = max(50 * k, int(RERANKED * n))
    found = []
    q = np.stack(queries.embedding).astype(float)
    for query, v, near in zip(queries.vec_id.to_numpy(), q, nearest_pivots(q, pivots)):
        # Footrule distance is a constant less twice this overlap of the two orders.
        overlap = np.zeros(n, np.int32)
        for place, p in enumerate(near):
            row, weight = files[p]
            overlap[row] += np.minimum(weight, places - place)
        at = np.flatnonzero(ids != query)
        if len(at) > depth:
            edge = np.partition(overlap[at], len(at) - depth)[len(at) - depth]
            at = at[overlap[at] >= edge]  # ties at the edge all stay, also those that share no pivot
        if not len(at):
            continue
        score = x[at] @ v
        if len(at) > k:
            edge = np.partition(score, len(at) - k)[len(at) - k]
            at = at[score >= edge - 1e-9 * (1 + abs(edge))]
        score = (x[at] * v).sum(axis=1)  # equal vectors get equal scores
        best = np.lexsort((ids[at], -score))[:k]
        found.append(pd.DataFrame({"query_id": query, "vec_id": ids[at[best]], "score": score[best]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def search(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest found for each query, itself excluded.

    Both tables have vec_id and embedding, of one dimension. Null and zero vectors and those with null or
    non-finite parts take no part. A row repeated under one id counts once (ids are keys).
    Fewer rows come back where there are fewer candidates; without vectors there are none.
    """
    empty = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    clean = lambda df: usable(df).select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).dropDuplicates(["vec_id"])
    vectors, queries = saved(clean(vectors), "vectors"), saved(clean(queries), "vector-queries")
    blocks, parts = (max(1, -(-t.count() // BLOCK)) for t in (vectors, queries))
    pivots = choose_pivots(vectors)
    if not len(pivots):
        return empty
    tile = lambda df, own, n, other, m: df.select("vec_id", "embedding", F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int").alias(own),
                                                  F.explode(F.sequence(F.lit(0), F.lit(m - 1))).alias(other))
    base, asked = tile(vectors, "block", blocks, "part", parts), tile(queries, "part", parts, "block", blocks)

    def meet(base: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if not len(base) or not len(asked):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return search_block(base, asked, pivots, k)

    found = base.groupBy("block", "part").cogroup(asked.groupBy("block", "part")).applyInPandas(meet, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
