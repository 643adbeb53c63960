"""Texts for training on filling in a missing middle.

A text is cut at two random places, and its parts are put in an order that lets a
model read both ends before it writes the middle. Texts are cut as UTF-8 bytes.
Where a character starts in them is learned: straight segments map the number of
a character to its byte offset within a small error, and one stored byte per
character corrects the prediction exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripweave.sources.catalog import read_table

# Marks before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

# Of a hundred texts this many are rearranged, and of a hundred of those this many start with the suffix.
REARRANGED_PERCENT = 90
SUFFIX_FIRST_PERCENT = 20

# Largest error of a predicted offset; with half a byte of rounding it must fit a signed byte.
MAX_ERROR = 126

# Bytes whose characters are located at once, and characters that a new segment tries first.
SCAN_BYTES = 1 << 20
FIRST_REACH = 256


def fitted_segments(offsets: np.ndarray, max_error: int = MAX_ERROR) -> tuple[np.ndarray, np.ndarray]:
    """First positions and slopes of segments that stay within ``max_error`` of ``offsets``.

    A segment starts on its first offset and grows while some slope fits all
    of its offsets. The reach of each look ahead doubles.
    """
    starts, slopes, start = [], [], 0
    while start < len(offsets):
        low, high, end, reach = 0.0, np.inf, start + 1, FIRST_REACH
        while end < len(offsets):
            run = np.arange(end - start, min(end + reach, len(offsets)) - start)
            rise = offsets[end : end + reach] - offsets[start]
            lows = np.maximum.accumulate(np.maximum((rise - max_error) / run, low))
            highs = np.minimum.accumulate(np.minimum((rise + max_error) / run, high))
            fitting = int(np.searchsorted(lows > highs, True))
            if fitting:
                low, high = lows[fitting - 1], highs[fitting - 1]
            end += fitting
            if fitting < len(run):
                break
            reach *= 2
        starts.append(start)
        slopes.append((low + high) / 2 if end > start + 1 else 0.0)
        start = end
    return np.array(starts, np.int64), np.array(slopes)


class CharacterOffsets:
    """Byte offsets of all characters in UTF-8 ``data``, and of its end, by their numbers."""

    def __init__(self, data: np.ndarray, max_error: int = MAX_ERROR):
        firsts, bases, slopes, residuals, count = [], [], [], [], 0
        for at in range(0, len(data) + 1, SCAN_BYTES):
            offsets = np.flatnonzero(data[at : at + SCAN_BYTES] & 0xC0 != 0x80) + at
            if at + SCAN_BYTES > len(data):
                offsets = np.append(offsets, len(data))
            starts, slope = fitted_segments(offsets, max_error)
            lengths = np.diff(starts, append=len(offsets))
            place = np.arange(len(offsets)) - np.repeat(starts, lengths)
            predicted = np.repeat(offsets[starts], lengths) + np.rint(np.repeat(slope, lengths) * place).astype(np.int64)
            firsts.append(starts + count)
            bases.append(offsets[starts])
            slopes.append(slope)
            residuals.append((offsets - predicted).astype(np.int8))
            count += len(offsets)
        self.firsts, self.bases, self.slopes = map(np.concatenate, (firsts, bases, slopes))
        self.residuals = np.concatenate(residuals)

    def __getitem__(self, numbers: np.ndarray) -> np.ndarray:
        segment = np.searchsorted(self.firsts, numbers, "right") - 1
        predicted = np.rint(self.slopes[segment] * (numbers - self.firsts[segment])).astype(np.int64)
        return self.bases[segment] + predicted + self.residuals[numbers]


def _rearranged(texts: pa.Array, lengths: pa.Array, prefixes: pa.Array, middles: pa.Array, forms: pa.Array) -> pa.Array:
    """Each text in its form; ``prefixes`` and ``middles`` hold the lengths of these parts in characters."""
    texts = pa.concat_arrays([texts.cast(pa.large_binary())])
    _, places, content = texts.buffers()
    ends = np.frombuffer(places, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = memoryview(content or b"")[ends[0] : ends[-1]]
    characters = CharacterOffsets(np.frombuffer(data, np.uint8))
    first = np.concatenate(([0], np.cumsum(lengths.to_numpy())))
    one = first[:-1] + prefixes.to_numpy()
    two = one + middles.to_numpy()
    cuts = zip(*[characters[n].tolist() for n in (first[:-1], one, two, first[1:])], forms.to_pylist())
    p, s, m = PREFIX.encode(), SUFFIX.encode(), MIDDLE.encode()
    out = []
    for start, a, b, end, form in cuts:
        if form == "psm":
            out.append(b"".join((p, data[start:a], s, data[b:end], m, data[a:b])))
        elif form == "spm":
            out.append(b"".join((s, data[b:end], p, data[start:a], m, data[a:b])))
        else:
            out.append(bytes(data[start:end]))
    return pa.array(out, pa.binary()).cast(pa.string())


def fill_in_middle(documents: DataFrame, seed: int = 1) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output``, one row per input row.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or
    ``plain``: the text itself, as is any empty text and any that holds one of
    the marks. Cuts depend on ``seed`` and ``doc_id`` alone, so repeated rows are
    cut alike; rows without an id share one draw. NULL texts count as empty.
    Other columns are ignored.
    """
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    number = lambda i: F.conv(F.substring("drawn", 8 * i + 1, 8), 16, 10).cast("long")
    marked = F.contains("text", F.lit(PREFIX)) | F.contains("text", F.lit(SUFFIX)) | F.contains("text", F.lit(MIDDLE))
    plain = (F.col("n") == 0) | marked | (number(2) % 100 >= REARRANGED_PERCENT)
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), drawn.alias("drawn"))
    rows = rows.withColumn("n", F.char_length("text").cast("long"))
    one, two = number(0) % (F.col("n") + 1), number(1) % (F.col("n") + 1)
    rows = rows.select(
        "doc_id", "text", "n", F.least(one, two).alias("prefix_chars"), F.abs(one - two).alias("middle_chars"),
        F.when(plain, "plain").when(number(3) % 100 < SUFFIX_FIRST_PERCENT, "spm").otherwise("psm").alias("form"),
    )
    output = F.arrow_udf(_rearranged, "string")("text", "n", "prefix_chars", "middle_chars", "form")
    cut = lambda name: F.when(F.col("form") != "plain", F.col(name)).alias(name)
    return rows.select("doc_id", "n", "form", cut("prefix_chars"), cut("middle_chars"), output.alias("output"))


def restored(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` turned into ``output``."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    part = lambda i: F.get(parts, F.lit(i))
    return (
        F.when(form == "psm", F.concat(part(1), part(3), part(2)))
        .when(form == "spm", F.concat(part(2), part(3), part(1)))
        .otherwise(output)
    )


def fill_in_middle_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Form and cuts of every document with digests of its rearranged and its restored text."""
    return fill_in_middle(read_table(spark, source_dir, "documents")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
