"""Exact top-k search by inner product, with pivots to skip candidates.

Vectors are compared in blocks.  For integer vectors the inner product follows from the
Euclidean distance, and the distances of both vectors to a pivot bound that distance from
below.  With many precomputed pivots the best bound lets a query stop, exactly, once no
candidate left can enter its k best.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK = 64  # candidates evaluated between two looks at the stopping rule


def quantize(vector: str | Column, scale: int = 256) -> Column:
    """floor(scale * x) of each component as double; null where a component is null or
    not finite, or the vector is null or empty."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    doubles = vector.cast("array<double>")
    usable = F.forall(doubles, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (F.size(vector) > 0)
    return F.when(usable, F.transform(doubles, lambda x: F.floor(x * scale)))


def top_of_block(
    queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, pivots: np.ndarray, k: int
) -> list[tuple[int, int, int]]:
    """(query id, row id, score) of the k best rows for each query, ties to smaller ids."""
    order = np.argsort(ids, kind="stable")
    rows, ids = rows[order], ids[order]
    lengths = lambda x: np.einsum("ij,ij->i", x, x)
    near = lambda x: np.sqrt(np.maximum(lengths(x)[:, None] + lengths(pivots) - 2 * x @ pivots.T, 0))
    row_square, query_square = lengths(rows), lengths(queries)
    to_rows, to_queries = near(rows), near(queries)
    found = []
    for q, own in enumerate(query_ids):
        gap = np.abs(to_rows[:, 0] - to_queries[q, 0])
        for p in range(1, len(pivots)):
            np.maximum(gap, np.abs(to_rows[:, p] - to_queries[q, p]), out=gap)
        # one is far more than the rounding of these doubles
        bound = (row_square + query_square[q] - gap * gap) / 2 + 1
        bound[ids == own] = -np.inf
        best_scores, best_rows = np.zeros(0), np.zeros(0, np.int64)
        left, size = np.flatnonzero(bound > -np.inf), CHUNK
        while len(left):
            if len(left) > size:
                part = np.argpartition(-bound[left], size)
                now, left = left[part[:size]], left[part[size:]]
            else:
                now, left = left, left[:0]
            best_scores = np.concatenate([best_scores, rows[now] @ queries[q]])
            best_rows = np.concatenate([best_rows, now])
            top = np.lexsort((best_rows, -best_scores))[:k]
            best_scores, best_rows = best_scores[top], best_rows[top]
            if len(top) == k:
                left = left[bound[left] >= best_scores[-1]]
            size *= 4
        found += [(own, ids[r], int(s)) for s, r in zip(best_scores, best_rows)]
    return found


def _compare(pivots: np.ndarray, k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """The comparison of one block of rows with one block of queries."""
    matrix = lambda x: np.stack(x["vector"].to_numpy()).astype(np.float64)

    def best(rows: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(rows) and len(asked):
            found = top_of_block(matrix(asked), asked["id"].to_numpy(), matrix(rows), rows["id"].to_numpy(), pivots, k)
        return pd.DataFrame(found, columns=["query_id", "id", "score"], dtype="int64")

    return best


def exact_top_k(
    df: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "vector",
    n_pivots: int = 32, block_rows: int = 8192, query_block_rows: int = 1024, seed: int = 11,
) -> DataFrame:
    """The ``k`` rows of ``df`` with the highest inner product for each row of ``queries``:
    query_id, rank from 1, the id and the score; ties go to the smaller id.

    Both frames hold ids (unique, not null) and integer vectors with absolute values that
    keep every product below 2**53.  Rows with a null vector, or of another length than
    the query, take no part; a query is never its own result.  Every query meets every
    row, block by block: the work is exact and grows with the product of both sides,
    while no task holds more than one block of each.
    """
    spark = df.sparkSession
    usable = F.col("vector").isNotNull()
    rows = df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")).filter(usable)
    asked = queries.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")).filter(usable)
    sizes = {(side, dim): n for side, frame in (("row", rows), ("query", asked)) for dim, n in frame.groupBy(F.size("vector")).count().collect()}
    schema = "query_id long, id long, score long"
    parts = []
    for dim in sorted({dim for side, dim in sizes if side == "query" and ("row", dim) in sizes}):
        n_rows = -(-sizes["row", dim] // block_rows)
        n_queries = -(-sizes["query", dim] // query_block_rows)
        pivots = np.array([r[0] for r in rows.filter(F.size("vector") == dim).orderBy(F.xxhash64("id", F.lit(seed)), "id").limit(n_pivots).select("vector").collect()], np.float64)
        block = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
        others = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
        # each block of rows goes once to each block of queries, and the other way round
        left = rows.filter(F.size("vector") == dim).select(block(n_rows).alias("r"), others(n_queries).alias("q"), "id", "vector")
        right = asked.filter(F.size("vector") == dim).select(others(n_rows).alias("r"), block(n_queries).alias("q"), "id", "vector")

        pairs = left.groupBy("r", "q").cogroup(right.groupBy("r", "q"))
        parts.append(pairs.applyInPandas(_compare(pivots, k), schema))
    found = parts[0] if parts else spark.createDataFrame([], schema)
    for part in parts[1:]:
        found = found.unionByName(part)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")
