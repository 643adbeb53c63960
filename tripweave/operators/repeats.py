"""Counting the keys that several rows hold, without shuffling those that one row holds.

Grouping a table by its key shuffles every key to find the few repeated ones.
On a large table with mostly unique keys, a first pass is much cheaper: each task
sorts short hashes of its keys and sends them packed, about three bytes a key,
split by ranges of hashes. Only rows whose hash occurs more than once are then
grouped by their real key, so the count is exact whatever hashes collide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A range of hashes gets about so many keys, each in one of 2 ** LOW_BITS slots: 0.6 % of unique keys share one.
RANGE_KEYS = 100_000
LOW_BITS = 24
# Hashes that a task sorts at once, 32 MB.
CHUNK_KEYS = 4_000_000
# Up to so many repeated hashes, of 8 bytes each, are broadcast; beyond it all rows are grouped.
BROADCAST_HASHES = 1_000_000


def _packed(hashes: np.ndarray) -> pa.RecordBatch:
    """One row per range: the slots of its hashes in three bytes each. A hash that occurs again is sent twice, not more."""
    values, counts = np.unique(hashes, return_counts=True)
    values = np.repeat(values, np.minimum(counts, 2))
    ranges, starts = np.unique(values >> LOW_BITS, return_index=True)
    low = (values & ((1 << LOW_BITS) - 1)).astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3].tobytes()
    offsets = np.append(starts, len(values)).astype(np.int32) * 3
    slots = pa.Array.from_buffers(pa.binary(), len(ranges), [None, pa.py_buffer(offsets), pa.py_buffer(low)])
    return pa.RecordBatch.from_arrays([pa.array(ranges, pa.int64()), slots], ["range", "slots"])


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for batch in batches:
        held.append(batch.column(0).to_numpy(zero_copy_only=False))
        size += len(held[-1])
        if size >= CHUNK_KEYS:
            yield _packed(np.concatenate(held))
            held, size = [], 0
    if size:
        yield _packed(np.concatenate(held))


def _repeated(table: pa.Table) -> pa.Table:
    """Hashes of one range that were sent more than once."""
    packed = np.frombuffer(b"".join(table.column("slots").to_pylist()), np.uint8).reshape(-1, 3).astype(np.int64)
    slots, counts = np.unique(packed @ np.array([1, 1 << 8, 1 << 16]), return_counts=True)
    high = table.column("range")[0].as_py() << LOW_BITS
    return pa.table({"hash": pa.array(high + slots[counts > 1], pa.int64())})


def repeated_hashes(df: DataFrame, hashed: Column) -> DataFrame:
    """``hash``: every value of ``hashed``, a non-negative long, that more than one row has."""
    packed = df.select(hashed.alias("hash")).mapInArrow(_pack, "range long, slots binary")
    return packed.groupBy("range").applyInArrow(_repeated, "hash long")


def hash_of_key(key: str | Column, rows: int) -> Column:
    """The hash by which ``repeated_hashes`` tells the keys of about ``rows`` rows apart, but for 0.6 % of them."""
    return F.pmod(F.xxhash64(key), F.lit(max(1, rows // RANGE_KEYS) << LOW_BITS))


def repeated_key_count(df: DataFrame, key: str, rows: int, broadcast_hashes: int = BROADCAST_HASHES) -> int:
    """Number of values of ``key`` (NULL is one) that more than one row holds, counted exactly.

    ``rows`` is about the number of rows; it sets how finely hashes are split and
    doesn't affect the count. ``df`` is read twice, so it should be a stored table.
    """
    hashed = hash_of_key(key, rows)
    marked = repeated_hashes(df, hashed).persist()
    try:
        found = marked.count()
        if found == 0:
            return 0
        keys = df.select(key)
        if found <= broadcast_hashes:
            keys = keys.withColumn("__hash", hashed).join(F.broadcast(marked), F.col("__hash") == marked["hash"], "left_semi")
        return keys.groupBy(key).agg(F.count(F.lit(1)).alias("__rows")).where(F.col("__rows") > 1).count()
    finally:
        marked.unpersist()
