"""SimHash near-duplicate groups of whole texts.

Each text gets a 64-bit fingerprint by majority vote over the hashes of its word
shingles. Two fingerprints that differ in at most ``max_bits`` = 3 bits differ in
at most three of their eight bytes, so they share at least five bytes at the same
position. Candidates come from an index of positional bytes; their shared bytes
are tallied, pairs below five are dropped and the rest are verified bit by bit.

One byte alone would list 1/256 of all texts under each key. The index therefore
lists triples of positional bytes, taken within each half of the fingerprint:
with five shared bytes, one half has at least three of them. Long lists are cut
into blocks that are compared pairwise, and a block reports the groups it finds
instead of their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripweave.llm.storage import materialized
from tripweave.operators.graph import connected_components
from tripweave.sources.catalog import read_table

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42

# Fingerprints of one list that are compared within one task at a time.
BLOCK_ROWS = 4096

_BYTES = 8
_HASHES_AT_ONCE = 1 << 16


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit fingerprint of UTF-8 ``text``: a bit is 1 if set in over half the shingle hashes."""
    words = text.lower().split()  # of bytes: lower-cases A-Z only and splits at ASCII white space
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle_words, len(words))
    spans = zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist())
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in spans], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _HASHES_AT_ONCE):
        part = hashes[at : at + _HASHES_AT_ONCE]
        ones += np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """``simhash`` of a text column as a long; NULL reads as an empty text."""

    @F.arrow_udf("long")
    def of_batch(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(t, shingle_words) for t in texts.to_pylist()], pa.int64())

    return of_batch(F.coalesce(text, F.lit("")).cast("binary"))


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _triple_masks() -> list[int]:
    """Masks of every three bytes within the lower and within the upper half."""
    masks = []
    for half in (0, 4):
        for left_out in range(4):
            kept = [half + i for i in range(4) if i != left_out]
            masks.append(_signed(sum(0xFF << (8 * i) for i in kept)))
    return masks


def group_runs(run: np.ndarray, prints: np.ndarray, max_bits: int) -> np.ndarray:
    """For rows sorted by ``run``: the smallest row index reachable within the run over close fingerprints.

    Row i is compared with row i + 1, then i + 2 and so on, for all runs at once.
    """
    n = len(prints)
    root = np.arange(n)
    first = np.searchsorted(run, run, "left")
    end = np.searchsorted(run, run, "right")
    rows, lag = np.arange(n), 1
    while len(rows := rows[rows + lag < end[rows]]):
        differing = prints[rows] ^ prints[rows + lag]
        shared = (differing.view(np.uint8).reshape(-1, _BYTES) == 0).sum(axis=1)
        close = (shared >= _BYTES - max_bits) & (np.bitwise_count(differing) <= max_bits)
        near = rows[close & (root[rows] != root[rows + lag])]
        for a in near.tolist():
            one, other = root[a], root[a + lag]
            if one != other:
                members = root[first[a] : end[a]]
                members[members == max(one, other)] = min(one, other)
        lag += 1
    return root


def _linked_prints(max_bits: int):
    """Rows sorted by cell -> (fingerprint, smallest member of its group) where a group has several members."""
    keys = ["triple", "shared", "low", "high"]

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def grouped(rows: pd.DataFrame) -> pd.DataFrame:
            run = (rows[keys] != rows[keys].shift()).any(axis=1).cumsum().to_numpy()
            prints = rows["print"].to_numpy(np.int64)
            root = group_runs(run, prints.view(np.uint64), max_bits)
            linked = np.bincount(root, minlength=len(root))[root] > 1
            return pd.DataFrame({"node": prints[linked], "grp": prints[root[linked]]})

        held = None
        for batch in batches:
            rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
            if not len(rows):
                continue
            last = (rows[keys] == rows[keys].iloc[-1]).all(axis=1).to_numpy()
            cut = len(rows) - int(last.sum())
            held = rows.iloc[cut:]
            if cut:
                yield grouped(rows.iloc[:cut])
        if held is not None:
            yield grouped(held)

    return link


def linked_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``node, grp`` for distinct long fingerprints in column ``print``: members of one ``grp`` are linked."""
    if not 0 <= max_bits <= 3:
        raise ValueError("the positional byte index guarantees its matches for at most 3 differing bits")
    listed = prints.select(
        "print",
        F.posexplode(F.array(*[F.col("print").bitwiseAND(F.lit(m)) for m in _triple_masks()])).alias("triple", "shared"),
    )
    blocks = (
        listed.groupBy("triple", "shared")
        .agg(F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .select("triple", "shared", F.ceil(F.col("n") / block_rows).alias("blocks"))
    )
    own = F.pmod(F.xxhash64("print"), F.col("blocks"))
    cells = (
        listed.join(blocks, ["triple", "shared"])
        .select("triple", "shared", "print", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select("triple", "shared", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "print")
    )
    keys = ["triple", "shared", "low", "high"]
    return (
        cells.repartition(*keys)
        .sortWithinPartitions(*keys, "print")
        .mapInPandas(_linked_prints(max_bits), "node long, grp long")
        .distinct()
    )


# So many fingerprints are joined by broadcast; any number gives the same rows.
FREQUENT_PRINTS = 1000


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """``doc_id, print, component_id`` per row: the smallest ``doc_id`` reachable over close fingerprints.

    NULL and empty texts have fingerprint 0, which links like any other. Rows
    with equal texts share a component. A NULL ``doc_id`` never names a
    component unless all its members are NULL. Other columns are ignored.
    """
    prints = materialized(documents.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("print")), "simhash")
    distinct = prints.groupBy("print").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
    labels = connected_components(linked_fingerprints(distinct.select("print"), max_bits))
    linked = distinct.join(labels, F.col("print") == F.col("node")).select("print", "component", "first_id")
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("smallest_id"))
    named = linked.join(smallest, "component").select("print", "smallest_id")
    # Only fingerprints with copies or close neighbours can carry another id than their own.
    shared = distinct.join(named, "print", "left").where("n > 1 OR smallest_id IS NOT NULL")
    shared = materialized(shared.select("print", F.coalesce("smallest_id", "first_id").alias("shared_id"), "n"), "simhash")
    # Copies of the most frequent texts get their ids where they lie instead of meeting in one task.
    frequent = materialized(shared.orderBy(F.desc("n")).limit(FREQUENT_PRINTS), "simhash").drop("n")
    copies = prints.join(F.broadcast(frequent), "print")
    others = prints.join(F.broadcast(frequent.select("print")), "print", "left_anti").join(shared.drop("n"), "print", "left")
    return copies.unionByName(others).select("doc_id", "print", F.coalesce("shared_id", "doc_id").alias("component_id"))


def near_duplicate_groups_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document, to keep one text of each group."""
    return near_duplicate_groups(read_table(spark, source_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )
