"""Nearest neighbours by one-bit codes of randomly rotated vectors.

Every vector is scaled to length one, turned by a random rotation and reduced to
the signs of its coordinates. The bits and one correction factor per vector give
an unbiased estimate of its inner product with a query and a bound on the error.
A vector is compared exactly only when the bound leaves room for it among the
nearest.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripweave.llm.storage import materialized
from tripweave.sources.catalog import read_table

NEIGHBOURS = 10
CODE_BITS = 512

# Width of the error bound in standard deviations of the estimate.
DEVIATIONS = 4.0

# Vectors and queries that meet in one task.
VECTOR_BLOCK = 8192
QUERY_BLOCK = 1024


@lru_cache(maxsize=4)
def rotation(size: int, bits: int, seed: int = 17) -> np.ndarray:
    """``size`` random orthonormal rows in at least ``bits`` dimensions."""
    gaussian = np.random.default_rng(seed).standard_normal((max(bits, -(-size // 8) * 8), size))
    return np.linalg.qr(gaussian)[0].T


def encode(vectors: np.ndarray, bits: int = CODE_BITS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed sign bits, lengths and correction factors of the rows of ``vectors``."""
    lengths = np.linalg.norm(vectors, axis=1)
    turned = (vectors / lengths[:, None]) @ rotation(vectors.shape[1], bits)
    return np.packbits(turned > 0, axis=1), lengths, np.abs(turned).sum(axis=1) / np.sqrt(turned.shape[1])


def cosine_bounds(
    queries: np.ndarray, codes: np.ndarray, corrections: np.ndarray, bits: int = CODE_BITS
) -> tuple[np.ndarray, np.ndarray]:
    """Estimated cosines of every query with every code, and the error bound of each code."""
    turned = (queries / np.linalg.norm(queries, axis=1)[:, None]) @ rotation(queries.shape[1], bits)
    size = turned.shape[1]
    signs = np.unpackbits(codes, axis=1, count=size).astype(np.float32) * 2 - 1
    estimates = (turned.astype(np.float32) @ signs.T) / (np.sqrt(size) * corrections)
    return estimates, DEVIATIONS * np.sqrt(np.maximum(1 - corrections**2, 0) / (size - 1)) / corrections


def search_block(queries: pd.DataFrame, vectors: pd.DataFrame, k: int, bits: int = CODE_BITS) -> pd.DataFrame:
    """The ``k`` nearest vectors of a block for each query, with exact distances."""
    found = {"query_id": [], "vec_id": [], "score": []}
    if len(queries) and len(vectors):
        wanted = np.stack(queries["embedding"]).astype(np.float64)
        stored = np.stack(vectors["embedding"]).astype(np.float64)
        ids = vectors["vec_id"].to_numpy()
        codes = np.frombuffer(b"".join(vectors["code"]), np.uint8).reshape(len(vectors), -1)
        lengths, corrections = vectors["length"].to_numpy(), vectors["correction"].to_numpy()
        estimates, errors = cosine_bounds(wanted, codes, corrections, bits)
        for query, query_id, estimate in zip(wanted, queries["query_id"], estimates):
            size = np.linalg.norm(query)
            nearest = size**2 + lengths**2 - 2 * size * lengths * np.minimum(estimate + errors, 1)
            farthest = size**2 + lengths**2 - 2 * size * lengths * np.maximum(estimate - errors, -1)
            own = ids == query_id
            farthest[own] = np.inf
            limit = np.partition(farthest, k)[k] if len(ids) > k else np.inf
            rows = np.flatnonzero((nearest <= limit) & ~own)
            exact = np.sqrt(((stored[rows] - query) ** 2).sum(axis=1))
            best = np.lexsort((ids[rows], exact))[:k]
            found["query_id"].extend([query_id] * len(best))
            found["vec_id"].extend(ids[rows][best])
            found["score"].extend(exact[best])
    return pd.DataFrame(found)


def usable(vector: Column) -> Column:
    """Neither NULL nor empty nor all zero, and every component finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def coded(vectors: DataFrame, bits: int = CODE_BITS) -> DataFrame:
    """The index: ``vec_id, embedding, size, code, length, correction`` of every usable vector.

    Of several vectors with one id, the smallest in the order of arrays counts.
    """

    def encode_batches(batches):
        for rows in batches:
            for _, same in rows.groupby("size", sort=False):
                codes, lengths, corrections = encode(np.stack(same["embedding"]).astype(np.float64), bits)
                yield same.assign(code=[c.tobytes() for c in codes], length=lengths, correction=corrections)

    rows = vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).groupBy(F.col("vec_id").cast("long").alias("vec_id"))
    rows = rows.agg(F.min(F.col("embedding").cast("array<double>")).alias("embedding")).withColumn("size", F.size("embedding"))
    return rows.mapInPandas(
        encode_batches, "vec_id long, embedding array<double>, size int, code binary, length double, correction double"
    )


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest other vectors of each row that ``is_query`` selects.

    Nearest by Euclidean distance, ties to the smaller ``vec_id``. Vectors that
    are NULL, zero or hold NULL or non-finite components take no part; vectors
    are compared with those of their own size. Rows that share an id count as
    one, see ``coded``. Other columns are ignored.
    """
    index = materialized(coded(vectors), "neighbours")
    queries = index.where(is_query).select(F.col("vec_id").alias("query_id"), "embedding", "size")
    blocks = index.count() // VECTOR_BLOCK + 1
    query_blocks = queries.count() // QUERY_BLOCK + 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = queries.withColumn("q", F.pmod(F.xxhash64("query_id"), F.lit(query_blocks)).cast("int")).withColumn("v", every(blocks))
    right = index.withColumn("v", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).withColumn("q", every(query_blocks))
    found = left.groupBy("size", "q", "v").cogroup(right.groupBy("size", "q", "v")).applyInPandas(
        lambda some, others: search_block(some, others, k), "query_id long, vec_id long, score double"
    )
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_neighbours_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector, searched among all of them."""
    return nearest_neighbours(read_table(spark, source_dir, "embeddings"), F.col("vec_id") % 100 == 0)
