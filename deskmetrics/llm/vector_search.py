"""Exact search for the vectors with the highest inner products.

Vectors are whole numbers. Those searched are dealt out in blocks, each stored as
postings: for every dimension the rows that have it, with their values. A query adds
its weight times each posting into a dense array of scores, one dimension after the
other. Each block gives its best few rows, and these are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskmetrics.llm.shipping import ship_package
from deskmetrics.sources.tables import read_table

VECTOR_BLOCK = QUERY_BLOCK = 32_768
"""Rows of a block. Each row is sent once for every block of the other side, so blocks are as large as a task's memory allows."""
TOGETHER = 64
"""Queries whose scores are gathered at the same time."""


def _postings(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, dimension and value of every entry other than zero."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    sizes = np.diff(lists.offsets.to_numpy())
    rows = np.repeat(np.arange(len(lists)), sizes)
    dims = np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    values = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    kept = values != 0
    return rows[kept], dims[kept], values[kept]


def best_rows(ids: np.ndarray, scores: np.ndarray, own: int, k: int) -> np.ndarray:
    """Rows of the k highest scores, but not the query's own; of equal scores the first rows. ``ids`` ascend."""
    rows = np.flatnonzero(ids != own)
    if len(rows) > k:
        found = scores[rows]
        least = np.partition(found, len(found) - k)[len(found) - k]
        above = rows[found > least]
        rows = np.concatenate([above, rows[found == least][: k - len(above)]])
    return rows


def search_block(queries: pa.Table, vectors: pa.Table, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each query's id with the ids and scores of its best rows in one block of vectors."""
    ids = vectors.column("vec_id").to_numpy()
    order = np.argsort(ids, kind="stable")
    ids, place = ids[order], np.argsort(order, kind="stable")
    rows, dims, values = _postings(vectors.column("weights"))
    by_dim = np.argsort(dims, kind="stable")
    rows, values = place[rows[by_dim]], values[by_dim]
    first = np.searchsorted(dims[by_dim], np.arange(dims.max(initial=-1) + 2))
    query_ids = queries.column("vec_id").to_numpy()
    query_rows, query_dims, query_weights = _postings(queries.column("weights"))
    for start in range(0, len(query_ids), TOGETHER):
        here = query_ids[start : start + TOGETHER]
        scores = np.zeros((len(ids), len(here)), np.int64)
        a, b = np.searchsorted(query_rows, [start, start + len(here)])
        weights = np.zeros((len(first) - 1, len(here)), np.int64)
        known = query_dims[a:b] < len(weights)
        weights[query_dims[a:b][known], query_rows[a:b][known] - start] = query_weights[a:b][known]
        for dim in np.flatnonzero(weights.any(axis=1)):
            posting = slice(first[dim], first[dim + 1])
            scores[rows[posting]] += values[posting, None] * weights[dim]
        for i, own in enumerate(here):
            best = best_rows(ids, scores[:, i], own, k)
            yield own, ids[best], scores[best, i]


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """For each query the ``k`` vectors with the highest inner products: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs have ``vec_id`` and ``weights`` (array of long). Vectors of different
    lengths agree on the dimensions that both have. A query never finds rows with its own
    id; ties go to the smaller id. Of queries that share an id, the smallest vector is
    searched for. Rows without id or weights take no part. Every block of queries meets
    every block of vectors in a task of its own, so no task holds more than one of each.
    """
    vectors = vectors.where("vec_id is not null and weights is not null").select("vec_id", "weights")
    queries = queries.where("vec_id is not null and weights is not null").groupBy("vec_id").agg(F.min("weights").alias("weights"))
    vector_blocks, query_blocks = vectors.count() // VECTOR_BLOCK + 1, queries.count() // QUERY_BLOCK + 1
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = queries.select("vec_id", "weights", block(query_blocks).alias("queries")).withColumn("vectors", every(vector_blocks))
    right = vectors.select("vec_id", "weights", F.pmod(F.xxhash64("vec_id", "weights"), F.lit(vector_blocks)).cast("int").alias("vectors")).withColumn("queries", every(query_blocks))
    ship_package()

    def search(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        found = list(search_block(queries, vectors, k)) if len(queries) and len(vectors) else []
        none = [np.zeros(0, np.int64)]
        return pa.table(
            {
                "query_id": np.concatenate(none + [np.full(len(ids), own) for own, ids, _ in found]),
                "vec_id": np.concatenate(none + [ids for _, ids, _ in found]),
                "score": np.concatenate(none + [scores for _, _, scores in found]),
            }
        )

    found = left.groupBy("queries", "vectors").cogroup(right.groupBy("queries", "vectors")).applyInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_matches(spark: SparkSession, tables_dir: str, every: int = 50, scale: int = 256, k: int = 5) -> DataFrame:
    """The ``k`` best matches of every embedding whose id is divisible by ``every``, among all embeddings.

    Components are scaled and rounded down. Embeddings that are null, or have a component
    that is null or not finite, take no part.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    weights = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    vectors = read_table(spark, tables_dir, "embeddings").where(F.col("embedding").isNotNull() & finite).select("vec_id", weights.alias("weights"))
    return top_matches(vectors, vectors.where(F.col("vec_id") % every == 0), k)
