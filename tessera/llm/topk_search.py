"""Exact top-k inner products, a block of vectors at a time.

Vectors are ordered so that similar ones are neighbours (by the signs of a few
random projections) and cut into blocks.  A block keeps its quantised vectors as
a forward index and the largest and smallest value of every dimension.  For a
query, the better of the two times the query's own value, summed over the
dimensions, bounds every score in the block.  Blocks are scored from the highest
bound down, until the bound falls below the query's k-th score so far.

Queries start from the k-th score over a small fixed set of rows.  That is a
score real rows reach, so nothing is lost by skipping what lies below it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.runtime import cut_lineage, ship_package

BLOCK_ROWS = 256
QUERIES_AT_ONCE = 2048
PROJECTIONS = 12


def quantised(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """``id, vec``: floor(scale * x) of every finite vector; of rows that share an id, the smallest vector."""
    x = F.transform(F.col(vector_col), lambda v: v.cast("double"))
    fit = F.col(vector_col).isNotNull() & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return (vectors.filter(F.col(id_col).isNotNull() & fit)
            .select(F.col(id_col).cast("long").alias("id"), F.transform(x, lambda v: F.floor(v * scale).cast("long")).alias("vec"))
            .filter(F.size("vec") > 0).groupBy("id").agg(F.min("vec").alias("vec")))


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)  # exact: sums of products stay far below 2**53


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores, ties to smaller ids."""
    if len(scores) > 4 * k:
        keep = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
        ids, scores = ids[keep], scores[keep]
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def search_blocks(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """Top k rows of each query; ``queries`` has ``id, vec, least``, ``rows`` has ``id, vec``."""
    ids, vectors = rows["id"].to_numpy(), _matrix(rows["vec"])
    planes = np.random.default_rng(3).standard_normal((vectors.shape[1], PROJECTIONS))
    near = np.argsort((vectors @ planes >= 0) @ (1 << np.arange(PROJECTIONS)), kind="stable")
    ids, vectors = ids[near], vectors[near]
    wanted = _matrix(queries["vec"])
    starts = np.arange(0, len(ids), BLOCK_ROWS)
    highest, lowest = np.maximum.reduceat(vectors, starts), np.minimum.reduceat(vectors, starts)
    bounds = np.maximum(wanted, 0) @ highest.T + np.minimum(wanted, 0) @ lowest.T
    found = []
    for own, query, least, bound in zip(queries["id"], wanted, queries["least"], bounds, strict=True):
        best_ids, best = np.zeros(0, np.int64), np.zeros(0)
        for b in np.argsort(-bound, kind="stable"):
            if bound[b] < (max(least, best[-1]) if len(best) == k else least):
                break
            block = slice(starts[b], starts[b] + BLOCK_ROWS)
            scores, names = vectors[block] @ query, ids[block]
            other = names != own
            best_ids, best = _best(np.append(best_ids, names[other]), np.append(best, scores[other]), k)
        found.append(pd.DataFrame({"query_id": own, "id": best_ids, "score": best.astype(np.int64)}))
    return pd.concat(found, ignore_index=True)


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, id_col: str = "vec_id",
          vector_col: str = "embedding", group_rows: int = 16384, first_rows: int = 2048) -> DataFrame:
    """``query_id, rank, id, score``: each query's k highest integer inner products with all other rows.

    ``is_query`` is a condition on the column ``id``.  Ties go to smaller ids.
    Null vectors and vectors with null or non-finite components take no part,
    and a query with fewer than k candidates gets them all.  All vectors must
    have one length.  Rows meet a query chunk in groups of ``group_rows``.
    """
    ship_package(vectors.sparkSession)
    rows = cut_lineage(quantised(vectors, id_col, vector_col, scale))
    total = rows.count()
    schema = "query_id long, rank int, id long, score long"
    if not total:
        return vectors.sparkSession.createDataFrame([], schema)
    n_groups = -(-total // group_rows)
    candidates = rows.withColumn("group", F.pmod(F.xxhash64("id"), F.lit(n_groups)).cast("int"))
    queries = rows.filter(is_query)
    n_chunks = -(-queries.count() // QUERIES_AT_ONCE)
    if not n_chunks:
        return vectors.sparkSession.createDataFrame([], schema)

    first = rows.orderBy(F.xxhash64("id")).limit(first_rows).toPandas()  # a fixed number of rows
    first_ids, first_vectors = first["id"].to_numpy(), _matrix(first["vec"])

    def lower_bounds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                scores = _matrix(batch["vec"]) @ first_vectors.T
                scores[batch["id"].to_numpy()[:, None] == first_ids] = -np.inf
                kth = np.sort(scores, axis=1)[:, -k] if len(first_ids) > k else np.full(len(batch), -np.inf)
                yield batch.assign(least=kth)

    started = queries.mapInPandas(lower_bounds, "id long, vec array<long>, least double").withColumn(
        "chunk", F.pmod(F.xxhash64("id"), F.lit(n_chunks)).cast("int"))
    left = started.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(n_groups - 1)))).groupBy("group", "chunk")
    right = candidates.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.lit(n_chunks - 1)))).groupBy("group", "chunk")

    def search(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(rows):
            return pd.DataFrame({"query_id": [], "id": [], "score": []}, dtype="int64")
        return search_blocks(queries, rows, k)

    found = left.cogroup(right).applyInPandas(search, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "id", "score")


def run_vector_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest rows of every fiftieth embedding by integer inner product."""
    found = top_k(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), F.col("id") % 50 == 0)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
