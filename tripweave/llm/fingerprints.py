"""Document fingerprints that can be merged and compared across unequal lengths.

A fingerprint keeps every shingle hash below a fixed share of the hash range, so
its size follows the document's. The union of two fingerprints is that of the two
documents together, and counting common hashes estimates how much of a short
document a long one contains.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS = 5

# One shingle hash in this many is kept.
SCALE = 4

_HASH_MAX = (1 << 63) - 1


def with_sketch(rows: DataFrame, text: str, name: str, shingle_words: int = SHINGLE_WORDS, scale: int = SCALE) -> DataFrame:
    """``rows`` with the sorted distinct kept hashes of column ``text`` as array column ``name``.

    Words are split at ASCII white space; a text with fewer words than a shingle
    is one shingle, a NULL, empty or blank text has none. When no hash lies
    below the limit, the smallest one is kept, so that short texts can still be
    told apart. It lies above the limit and drops out when sketches are merged.
    """
    words = F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+"), "")
    hashed, shingles = f"{name}_words", f"{name}_shingles"
    first_word = F.when(F.size(hashed) > 0, F.sequence(F.lit(0), F.greatest(F.size(hashed) - shingle_words, F.lit(0))))
    shingle = lambda i: F.xxhash64(*[F.get(hashed, i + k) for k in range(shingle_words)]).bitwiseAND(F.lit(_HASH_MAX))
    kept = F.filter(shingles, lambda h: h < _HASH_MAX // scale)
    return (
        rows.withColumn(hashed, F.transform(words, lambda w: F.xxhash64(w)))
        .withColumn(shingles, F.coalesce(F.transform(first_word, shingle), F.array().cast("array<bigint>")))
        .withColumn(name, F.sort_array(F.array_distinct(kept)))
        .withColumn(
            name,
            F.when((F.size(name) == 0) & (F.size(shingles) > 0), F.array(F.array_min(shingles))).otherwise(F.col(name)),
        )
        .drop(hashed, shingles)
    )


def fingerprint(sketch: str | Column) -> Column:
    """The hashes as text, 16 hexadecimal digits each; equal texts have equal fingerprints."""
    return F.array_join(F.transform(sketch, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def merged(one: str | Column, other: str | Column, scale: int = SCALE) -> Column:
    """The sketch of both documents together."""
    return F.sort_array(F.filter(F.array_union(one, other), lambda h: h < _HASH_MAX // scale))


def likeness(one: str, other: str) -> Column:
    """Estimated share of common shingles among all of both documents; two documents without words are alike."""
    common = F.size(F.array_intersect(one, other))
    every = F.size(one) + F.size(other) - common
    return F.when(every > 0, common / every).otherwise(F.lit(1.0))


def containment(one: str, other: str) -> Column:
    """Estimated share of the shingles of ``one`` that ``other`` has too; an empty document is contained in any."""
    return F.when(F.size(one) > 0, F.size(F.array_intersect(one, other)) / F.size(one)).otherwise(F.lit(1.0))
