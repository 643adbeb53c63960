"""Telling which rows of a large table may hold one of many keys, without shuffling the table.

The keys of a ``KeySet`` are hashed to slots, one bit each, of which there are
sixteen per key. Two bytes a key are small enough to broadcast where the keys are not.
A row whose key is in the set is always found. So is about one in sixteen of the
others, so whoever needs exactly the set's rows joins what is left, which is
then a small part of the table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripweave.operators.repeats import hash_of_key, repeated_hashes
from tripweave.operators.tables import stored_once

SLOTS_PER_KEY = 16
# 64 MB of bits. A set of more than 33 million keys has fewer slots per key and finds more other rows.
MAX_SLOTS = 1 << 29


@dataclass(frozen=True)
class KeySet:
    bits: DataFrame
    slots: int

    @staticmethod
    def of(keys: DataFrame, count: int) -> KeySet:
        """The values in the only column of ``keys`` (NULL is one); ``count`` is about how many there are."""
        slots = min(max(count, 1) * SLOTS_PER_KEY, MAX_SLOTS)
        slot = _slot(F.col(keys.columns[0]), slots)
        bits = keys.groupBy(F.bitmap_bucket_number(slot).alias("__bucket")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("__bits")
        )
        return KeySet(stored_once(bits, "key-sets"), slots)

    def flagged(self, df: DataFrame, key: Column, flag: str) -> DataFrame:
        """``df`` with a boolean ``flag``: true wherever ``key`` is in the set, and for a few other rows."""
        slot = _slot(key, self.slots)
        position = F.bitmap_bit_position(slot)
        byte = F.conv(F.hex(F.substr("__bits", (F.floor(position / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
        found = F.getbit(byte, (position % 8).cast("int")) == 1
        joined = df.join(F.broadcast(self.bits), F.bitmap_bucket_number(slot) == F.col("__bucket"), "left")
        return joined.select(*df.columns, F.coalesce(found, F.lit(False)).alias(flag))

    def likely(self, df: DataFrame, key: str) -> DataFrame:
        """The rows of ``df`` whose ``key`` is in the set, and a few others."""
        return self.flagged(df, F.col(key), "__likely").where("__likely").drop("__likely")


def _slot(key: Column, slots: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(slots).cast("long"))


def flag_repeated(df: DataFrame, key: Column, rows: int, flag: str) -> DataFrame:
    """``df`` with a boolean ``flag``: true for every row that shares its ``key`` (NULL is one), and for a few others.

    ``rows`` is about the number of rows. ``df`` is read twice, so it should be a stored table.
    """
    hashed = hash_of_key(key, rows)
    repeated = repeated_hashes(df, hashed).persist()
    try:
        return KeySet.of(repeated, repeated.count()).flagged(df, hashed, flag)
    finally:
        repeated.unpersist()
