"""Exact top-k search by inner product over integer vectors, with block-at-a-time pruning.

Vectors are ordered by a locality code and cut into ranges. For each query the ranges come in
the order of their summed term maxima; their forward index is scored until the bound of the
next range falls below the k-th best score. Groups of ranges meet chunks of queries in tasks
of bounded size, and only the best k of each task are compared at the end.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.vectors import matrix, products

BLOCK = 256
NONE = np.iinfo(np.int64).min


def search_blocks(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray]:
    """The best k (ids, scores) of each query, by score, then smaller id.

    Scores are exact 64-bit integers, NONE where there are fewer than k.
    """
    starts = np.arange(0, len(ids), BLOCK)
    high = np.maximum.reduceat(vectors, starts).clip(min=0)
    low = np.minimum.reduceat(vectors, starts).clip(max=0)
    up, down = queries.clip(min=0).astype(float), queries.clip(max=0).astype(float)
    bounds = up @ high.T.astype(float) + down @ low.T.astype(float)
    bounds += bounds * 1e-12 + 1  # no term is negative: more than rounding can have taken away
    order = np.argsort(-bounds, axis=1, kind="stable")
    best = np.full((len(queries), k), NONE)
    found = np.full((len(queries), k), np.iinfo(np.int64).max)
    active = np.arange(len(queries))
    for step in range(len(starts)):
        block = order[active, step]
        active = active[bounds[active, block] >= best[active, -1]]
        block = order[active, step]
        for b in np.unique(block):
            q = active[block == b]
            part = slice(starts[b], starts[b] + BLOCK)
            score = products(queries[q], vectors[part])
            score[query_ids[q][:, None] == ids[part][None, :]] = NONE
            s = np.hstack([best[q], score])
            i = np.hstack([found[q], np.broadcast_to(ids[part], score.shape)])
            top = np.lexsort((i, ~s), axis=1)[:, :k]
            best[q], found[q] = np.take_along_axis(s, top, 1), np.take_along_axis(i, top, 1)
    return found, best


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10, group: int = 32_768,
          chunk: int = 4_096) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query its ``k`` best vectors, all if fewer.

    Both tables hold (vec_id, vector), vectors as integer arrays. Rows with a null id or
    vector take no part; a vector is no result of the query with its own id; equal scores
    go to the smaller id; repeated rows count once. An empty side gives an empty result.
    Scores must fit 64 bits.
    """
    def ready(df):
        return df.where("vec_id is not null and vector is not null").select("vec_id", "vector").distinct()
    found, asked = ready(vectors), ready(queries)
    n, width = found.agg(F.count("*"), F.max(F.size("vector"))).first()
    m, widest = asked.agg(F.count("*"), F.max(F.size("vector"))).first()
    groups, chunks, width = -(-n // group) or 1, -(-m // chunk) or 1, max(width or 0, widest or 0, 1)
    # Signs of sums over fixed sets of components: close vectors often share the code.
    rng = np.random.default_rng(5)
    signs = [F.aggregate(F.zip_with("vector", F.array(*[F.lit(int(s)) for s in rng.choice((-1, 1), width)]),
                                    lambda x, s: F.coalesce(x, F.lit(0)) * F.coalesce(s, F.lit(0))),
                         F.lit(0).cast("long"), lambda a, x: a + x) > 0 for _ in range(12)]
    code = sum((F.when(s, F.lit(1 << i)).otherwise(F.lit(0)) for i, s in enumerate(signs)), F.lit(0))
    left = found.select("vec_id", "vector", code.alias("code"),
                        F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int").alias("g"),
                        F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))).alias("c"))
    right = asked.select("vec_id", "vector", F.pmod(F.xxhash64("vec_id"), F.lit(chunks)).cast("int").alias("c"),
                         F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("g"))

    def meet(a: pa.Table, b: pa.Table) -> pa.Table:
        cols: list[np.ndarray] = [np.empty(0, np.int64)] * 3
        if a.num_rows and b.num_rows:
            a = a.sort_by([("code", "ascending"), ("vec_id", "ascending")])
            qid, q = b["vec_id"].to_numpy(), matrix(b["vector"], width)
            ids, scores = search_blocks(qid, q, a["vec_id"].to_numpy(), matrix(a["vector"], width), k)
            good = scores > NONE
            cols = [np.repeat(qid, good.sum(1)), ids[good], scores[good]]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), cols, strict=True)))

    part = left.groupBy("g", "c").cogroup(right.groupBy("g", "c")).applyInArrow(
        meet, "query_id long, vec_id long, score long")
    place = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return part.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
