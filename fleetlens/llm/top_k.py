"""Exact top-k search by the threshold algorithm.

Vectors are quantised to whole numbers, so inner products are exact. Per block of
vectors every dimension has a list sorted by value. A query reads all lists from
its better end at once, scores each vector it meets, and stops when the sum of the
values it has reached, the best that an unseen vector could score, falls below its
k-th result. Queries and vectors meet block by block, and the best k of each
block are merged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SCALE = 64
BLOCK_VECTORS = 16_384
BLOCK_QUERIES = 2_048
#: List entries read per dimension before the first check of the bound; doubled after each.
FIRST_DEPTH = 32
QUERIES_AT_ONCE = 256


def threshold_top_k(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                    k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each query the rows of its k best vectors and their scores. Ties go to the
    smaller id; a vector with the query's own id is passed over.

    All queries read the lists to the same depth, from both ends, since each needs one
    end of every list. Vectors met at a depth are scored for all open queries at once.
    """
    n = len(vectors)
    rising = np.argsort(vectors, axis=0, kind="stable")
    sorted_values = np.take_along_axis(vectors, rising, axis=0)
    best = [(np.zeros(0, np.int64), np.zeros(0, vectors.dtype)) for _ in queries]
    active, seen, done, depth = np.arange(len(queries)), np.zeros(n, bool), 0, FIRST_DEPTH
    while done < n and len(active):
        end = depth if 2 * depth < n else n
        met = np.zeros(n, bool)
        met[rising[done:end]] = True
        met[rising[n - end : n - done]] = True
        new = np.flatnonzero(met & ~seen)
        seen |= met
        for start in range(0, len(active) if len(new) else 0, QUERIES_AT_ONCE):
            some = active[start : start + QUERIES_AT_ONCE]
            scores = queries[some] @ vectors[new].T
            scores[query_ids[some][:, None] == ids[new]] = -np.inf
            least = np.partition(scores, len(new) - k, axis=1)[:, len(new) - k] if len(new) > k else np.full(len(some), -np.inf)
            for query, own, bound in zip(some, scores, least):
                rows, held = best[query]
                fine = np.flatnonzero((own >= max(bound, held[-1] if len(held) == k else -np.inf)) & (own > -np.inf))
                rows, held = np.concatenate([rows, new[fine]]), np.concatenate([held, own[fine]])
                order = np.lexsort((ids[rows], -held))[:k]
                best[query] = rows[order], held[order]
        done, depth = end, depth * 2
        if done < n:
            # No unseen vector has more than these values in any dimension.
            limit = np.maximum(queries[active], 0) @ sorted_values[n - done] + np.minimum(queries[active], 0) @ sorted_values[done - 1]
            kth = np.array([best[q][1][-1] if len(best[q][1]) == k else -np.inf for q in active])
            active = active[limit >= kth]
    return best


def _search(k: int):
    def run(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(left) and len(right):
            # Whole numbers stay exact in doubles, and their products are fast.
            queries, vectors = (np.stack(side["parts"].to_numpy()).astype(np.float64) for side in (left, right))
            ids = right["vec_id"].to_numpy()
            for own, (rows, scores) in zip(left["vec_id"], threshold_top_k(queries, left["vec_id"].to_numpy(), vectors, ids, k)):
                out.append(pd.DataFrame({"query_id": own, "vec_id": ids[rows], "score": scores.astype(np.int64)}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    return run


def quantised(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """`vec_id` and `parts`, the components times `scale` rounded down. Vectors that are
    null, empty or hold a null or non-finite component are left out, as are null ids."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    parts = F.col("embedding").cast("array<double>")
    return (vectors.filter(F.col("vec_id").isNotNull() & (F.size(parts) > 0) & ~F.exists(parts, bad))
            .select(F.col("vec_id").cast("bigint").alias("vec_id"),
                    F.transform(parts, lambda x: F.floor(x * float(scale)).cast("bigint")).alias("parts")))


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 20, scale: int = SCALE) -> DataFrame:
    """The `k` vectors with the highest inner product for each query.

    Both tables have `vec_id` and `embedding` of one common length; other columns are
    ignored. Returns `query_id`, `rank` from 1, `vec_id` and `score`. A vector is no
    result for a query of its own id. Fewer than `k` candidates give fewer rows, an
    empty table none. Repeated vectors are results of their own.
    """
    queries, vectors = quantised(queries, scale), quantised(vectors, scale)
    n_queries, n_vectors = queries.count(), vectors.count()
    query_blocks, vector_blocks = -(-n_queries // BLOCK_QUERIES) or 1, -(-n_vectors // BLOCK_VECTORS) or 1
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    block = lambda n, seed: F.pmod(F.xxhash64("vec_id", "parts", F.lit(seed)), F.lit(n)).cast("int")
    left = queries.withColumn("q", block(query_blocks, 1)).withColumn("v", each(vector_blocks))
    right = vectors.withColumn("v", block(vector_blocks, 2)).withColumn("q", each(query_blocks))
    found = (left.groupBy("q", "v").cogroup(right.groupBy("q", "v"))
             .applyInPandas(_search(k), "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 best vectors for every twentieth vector of the embeddings table."""
    vectors = spark.read.parquet(f"{base_dir}/embeddings.parquet")
    return top_k(vectors.filter("vec_id % 20 = 0"), vectors)
