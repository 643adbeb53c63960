"""Balanced shards of documents that keep equal texts together.

Groups of equal texts cannot be divided, so shards are balanced by differencing
(Karmarkar and Karp): every item starts as a partial partition with all of its
bytes in one shard, and the two partial partitions with the largest spread are
combined again and again, the heaviest shard of one with the lightest of the
other. The number of items is bounded whatever the corpus: a group that holds
less than a fixed share of all bytes travels in a bundle of such groups.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripweave.llm.storage import materialized
from tripweave.sources.catalog import read_table

SHARDS = 40

# Bytes that a row takes in a shard besides its text.
ROW_BYTES = 16

# Small groups share this many bundles; a group with more than a bundle's share
# of all bytes is an item of its own, so there are at most as many of those.
BUNDLES = 4096

# Rows numbered within one task.
NUMBERED_ROWS = 20_000


def difference(sizes: list[int], shards: int) -> np.ndarray:
    """Shard of each item by repeated differencing."""
    heap, made = [], []
    for i, size in enumerate(sizes):
        sums = np.zeros(shards)
        sums[0] = size
        heap.append((-float(size), i, sums))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, a, heavy = heapq.heappop(heap)
        _, b, light = heapq.heappop(heap)
        down, up = np.argsort(-heavy, kind="stable"), np.argsort(light, kind="stable")
        sums = heavy[down] + light[up]
        made.append((a, down, b, up))
        heapq.heappush(heap, (-(sums.max() - sums.min()), len(sizes) + len(made) - 1, sums))
    # Walk back from the last combination: each knows which shard its parts went to.
    places: dict[int, np.ndarray] = {len(sizes) + len(made) - 1: np.arange(shards)}
    for node in range(len(made) - 1, -1, -1):
        place = places.pop(len(sizes) + node)
        for part, order in zip(made[node][::2], made[node][1::2]):
            where = np.empty(shards, np.int64)
            where[order] = place
            places[part] = where
    return np.array([places[i][0] for i in range(len(sizes))], np.int64)


def balanced_shards(documents: DataFrame, shards: int = SHARDS, bundles: int = BUNDLES) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` per row; equal texts share a shard.

    ``slot`` numbers the rows of a shard from 0 without gaps. NULL texts count
    as empty ones. Repeated rows are rows of their own; other columns are
    ignored. The balance is as good as the largest group of equal texts allows.
    """
    text = F.coalesce("text", F.lit(""))
    rows = materialized(
        documents.select(
            "doc_id", (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("content"),
        ),
        "shards",
    )
    groups = rows.groupBy("content").agg(F.sum("size").alias("bytes"))
    total = rows.agg(F.sum("size"), F.count(F.lit(1))).first()
    heavy = materialized(groups.where(F.col("bytes") * bundles >= F.lit(total[0] or 0)), "shards")
    # At most ``bundles`` groups can hold that share of all bytes.
    alone = F.broadcast(heavy.select(F.col("content").alias("heavy")))
    item = F.when(F.col("heavy").isNotNull(), F.struct(F.lit(True).alias("own"), F.col("content").alias("key"))).otherwise(
        F.struct(F.lit(False).alias("own"), F.pmod("content", F.lit(bundles)).alias("key"))
    )
    with_items = rows.join(alone, F.col("content") == F.col("heavy"), "left").select(
        "doc_id", "size", "text_crc32", item.alias("item")
    ).select("doc_id", "size", "text_crc32", "item.own", "item.key")

    def assign(items: pd.DataFrame) -> pd.DataFrame:
        items = items.sort_values(["bytes", "own", "key"], ascending=False)
        return items.assign(shard=difference(items["bytes"].tolist(), shards))[["own", "key", "shard"]]

    items = with_items.groupBy("own", "key").agg(F.sum("size").alias("bytes"))
    placed = materialized(items.withColumn("all", F.lit(0)).groupBy("all").applyInPandas(assign, "own boolean, key long, shard int"), "shards")
    # At most twice ``bundles`` rows.
    sharded = with_items.join(F.broadcast(placed), ["own", "key"])
    return numbered(sharded.select("doc_id", "size", "text_crc32", "shard"), total[1], shards)


def numbered(rows: DataFrame, n: int, shards: int) -> DataFrame:
    """``rows`` with a gapless ``slot`` per shard, counted in pieces of about ``NUMBERED_ROWS`` rows."""
    pieces = n // (shards * NUMBERED_ROWS) + 1
    # Rows that share an id, or have none, are spread by their texts.
    rows = materialized(rows.withColumn("piece", F.pmod(F.xxhash64("doc_id", "text_crc32", "size"), F.lit(pieces))), "shards")
    before = Window.partitionBy("shard").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("shard", "piece").agg(F.count(F.lit(1)).alias("n")).select(
        "shard", "piece", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")
    )
    within = F.row_number().over(Window.partitionBy("shard", "piece").orderBy("doc_id", "text_crc32", "size"))
    return (
        rows.withColumn("within", within)
        .join(starts, ["shard", "piece"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("within") - 1).alias("slot"))
    )


def balanced_shards_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shard and position of every document in 40 shards of nearly equal bytes."""
    return balanced_shards(read_table(spark, source_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
