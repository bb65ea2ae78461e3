"""Exact top-k search by bounds from segment statistics, coarse to fine.

A vector is cut into segments of which only mean and deviation are kept. With segment length m
they bound a squared distance from below by the sum of m * ((difference of means)**2 +
(difference of deviations)**2), and so an inner product from above. Few long segments
discard most candidates, shorter ones discard more, and only survivors are compared in full.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgeplan.llm.tables import ROW_ID, emptied, filled, readable, stored, with_row_id

LEVELS = (4, 16)  # segments of a vector
CANDIDATES = 250_000  # vectors that one task compares with
QUERIES = 20_000  # queries that one task answers
SPREAD = 24  # small tables are still shared by so many tasks


def segment_statistics(x: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each vector's segments, scaled by the root of their length.

    The inner product of two such rows is an upper bound of the vectors' inner product.
    """
    starts = np.unique(np.linspace(0, x.shape[1], segments, endpoint=False).astype(int))
    length = np.diff(starts, append=x.shape[1])
    mean = np.add.reduceat(x, starts, axis=1) / length
    spread = np.add.reduceat(x * x, starts, axis=1) / length - mean**2
    return np.hstack([mean, np.sqrt(np.maximum(spread, 0))]) * np.sqrt(np.tile(length, 2))


def best_products(queries: np.ndarray, vectors: np.ndarray, own: np.ndarray, k: int) -> list[np.ndarray]:
    """For each query, the vectors that may be among its ``k`` best by inner product.

    ``own`` is the position of the query itself among the vectors, or -1. Every vector that
    reaches the k-th best product is returned, ties included.
    """
    levels = [(segment_statistics(queries.astype(float), s), segment_statistics(vectors.astype(float), s)) for s in LEVELS]
    slack = 1e-9 * float(np.abs(vectors).max(initial=0)) * vectors.shape[1]
    found = []
    for i, query in enumerate(queries):
        room = 1e-6 + slack * float(np.abs(query).max(initial=0))  # for rounding of the bounds
        bound = levels[0][1] @ levels[0][0][i]
        if own[i] >= 0:
            bound[own[i]] = -np.inf
        most = min(k, len(vectors) - (own[i] >= 0))
        if most < 1:
            found.append(np.empty(0, int))
            continue
        # the products of the most promising vectors are a limit that the best ones reach
        first = np.argpartition(bound, len(bound) - most)[len(bound) - most :]
        limit = (vectors[first] @ query).min()
        alive = np.flatnonzero(bound + room >= limit)
        for asked, held in levels[1:]:
            finer = held[alive] @ asked[i]
            alive = alive[finer + room >= limit]
        products = vectors[alive] @ query
        limit = np.partition(products, len(products) - most)[len(products) - most]
        found.append(alive[products >= limit])
    return found


def _search(k: int):
    def search(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or vectors.empty:
            return pd.DataFrame({c: [] for c in ("query_file", "query_index", "query_id", *ROW_ID, "vec_id", "score")})
        vectors = vectors.sort_values(["vec_id", *ROW_ID], ignore_index=True)
        x, q = np.stack(vectors["vector"]), np.stack(queries["vector"])
        place = {key: i for i, key in enumerate(zip(vectors["row_file"], vectors["row_index"]))}
        own = np.array([place.get(key, -1) for key in zip(queries["row_file"], queries["row_index"])])
        found, scores = [], []
        for i, near in enumerate(best_products(q, x, own, k)):
            score = x[near] @ q[i]
            best = np.argsort(-score, kind="stable")[:k]  # ties: smaller id first
            found.append(near[best])
            scores.append(score[best])
        asked = queries.iloc[np.repeat(np.arange(len(q)), [len(f) for f in found])]
        near = vectors.iloc[np.concatenate(found)]
        return pd.DataFrame(
            {
                "query_file": asked["row_file"].to_numpy(),
                "query_index": asked["row_index"].to_numpy(),
                "query_id": asked["vec_id"].to_numpy(),
                **{c: near[c].to_numpy() for c in (*ROW_ID, "vec_id")},
                "score": np.concatenate(scores),
            }
        )

    return search


def top_products(table: DataFrame, vector: Column, is_query: Column, k: int) -> DataFrame:
    """The ``k`` rows of ``table`` with the highest inner product for each query row.

    ``vector`` is an array of whole numbers; rows where it is NULL take no part, nor do vectors
    of different lengths meet. A query is compared with every row but itself; ties go to the
    smaller ``vec_id`` (NULL last), then to the first row read. Fewer rows give fewer results.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.
    """
    table = readable(table)
    columns = {"vec_id": filled(table["vec_id"]), "vector": vector, "asks": F.coalesce(is_query, F.lit(False))}
    rows = stored(with_row_id(table, columns).where("size(vector) > 0"), "vectors")
    total, asked = rows.agg(F.count("*"), F.count_if("asks")).first()
    blocks = max(-(-total // CANDIDATES), min(SPREAD, -(-total // 1000)), 1)
    turns = max(-(-asked // QUERIES), 1)
    draw = F.xxhash64(*ROW_ID)
    size = F.size("vector").alias("length")
    # every block of queries meets every block of vectors, each pair in a task of its own
    vectors = rows.select("vec_id", "vector", *ROW_ID, size, F.pmod(draw, F.lit(blocks)).alias("block"))
    vectors = vectors.withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(turns - 1))))
    queries = rows.where("asks").select("vec_id", "vector", *ROW_ID, size, F.pmod(draw, F.lit(turns)).cast("int").alias("turn"))
    queries = queries.withColumn("block", F.explode(F.expr(f"sequence(0L, {blocks - 1}L)")))
    key = ["length", "block", "turn"]
    found = queries.groupBy(*key).cogroup(vectors.groupBy(*key)).applyInPandas(
        _search(k),
        "query_file bigint, query_index bigint, query_id bigint, row_file bigint, row_index bigint, vec_id bigint, score bigint",
    )
    found = stored(found, "best-products")  # whole rows: a later count must not prune what the search reads
    order = Window.partitionBy("query_file", "query_index").orderBy(F.desc("score"), "vec_id", *ROW_ID)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", emptied("vec_id"), "score")
