"""SentencePiece encoding and decoding of whole texts.

When no piece of a vocabulary continues past a white-space marker, the ids of a
text are the ids of its marked words in order. Each task therefore keeps a table
of the distinct marked words it has met, segments each of them once, and joins
the ids back by position. A table per task instead of one for the corpus needs
no shuffle of every word occurrence.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripweave.sources.catalog import read_table

MARKER = "▁"
MODEL_FILE = "piece_bpe_32k.model"

# A task starts a new table of marked words once it holds this many.
MAX_TABLE_WORDS = 250_000

# Characters or ids of several texts that are handled at once, to bound memory.
PIECE_SIZE = 500_000

_RUNS = re.compile(" ( *[^ ]*)")


class MarkedWords(dict):
    """Marked word, without its first marker -> position in the table of id runs."""

    def __init__(self, model: sentencepiece.SentencePieceProcessor):
        super().__init__()
        self.model = model
        self.unseen: list[str] = []
        self.ids = array("i")
        self.ends = array("q", [0])

    def __missing__(self, word: str) -> int:
        self[word] = position = len(self)
        self.unseen.append(word)
        return position

    def segment_unseen(self) -> None:
        """Segment the words met since the last call, in the order of their positions."""
        for word, ids in zip(self.unseen, self.model.encode(self.unseen, num_threads=1)):
            # The model puts a marker before its input, but gives an empty input no ids.
            self.ids.extend(ids if word else [self.model.piece_to_id(MARKER)])
            self.ends.append(len(self.ids))
        self.unseen = []


def marked_words(text: str) -> list[str]:
    marked = " " + text.replace(MARKER, " ")
    return _RUNS.findall(marked) if "  " in marked else marked[1:].split(" ")


@lru_cache(maxsize=2)
def load_model(proto: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=proto)


@lru_cache(maxsize=2)
def splits_at_markers(proto: bytes) -> bool:
    """Whether texts can be segmented word by word with this model.

    No piece may continue past a marker, and the model must only mark spaces
    and put a marker first, not rewrite the text otherwise.
    """
    model = load_model(proto)
    crossing = re.compile(f"[^{MARKER}]{MARKER}")
    probe = "  a  Ａ ﬁ\t x\n é "
    return not any(crossing.search(model.id_to_piece(i)) for i in range(model.get_piece_size())) and (
        model.normalize(probe) == MARKER + probe.replace(" ", MARKER)
    )


_tables: dict[int, MarkedWords] = {}


def _pieces(sizes: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring texts of about ``PIECE_SIZE`` characters or ids each."""
    edges = np.flatnonzero(np.diff(np.cumsum(sizes) // PIECE_SIZE)) + 1
    yield from zip([0, *edges.tolist()], [*edges.tolist(), len(sizes)])


def _joined(arrays: list[pa.Array], kind: pa.DataType) -> pa.Array:
    return pa.concat_arrays(arrays) if arrays else pa.array([], kind)


def _encode_batch(texts: list[str], proto: bytes) -> pa.Array:
    if not splits_at_markers(proto):
        return pa.array(load_model(proto).encode(texts, num_threads=1), pa.list_(pa.int32()))
    table = _tables.get(id(load_model(proto)))
    if table is None or len(table) > MAX_TABLE_WORDS:
        table = _tables[id(load_model(proto))] = MarkedWords(load_model(proto))
    positions, words = array("q"), np.zeros(len(texts), np.int64)
    for i, text in enumerate(texts):
        if text:
            found = marked_words(text)
            positions.extend(map(table.__getitem__, found))
            words[i] = len(found)
    table.segment_unseen()
    at = np.frombuffer(positions, np.int64) if positions else np.zeros(0, np.int64)
    ends = np.array(table.ends, np.int64)
    starts, lengths = ends[at], ends[at + 1] - ends[at]
    before = np.concatenate(([0], np.cumsum(lengths)))
    taken = np.repeat(starts - before[:-1], lengths) + np.arange(before[-1])
    ids = np.array(table.ids, np.int32)[taken]
    offsets = before[np.concatenate(([0], np.cumsum(words)))]
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))


def _decode_batch(lists: pa.Array, proto: bytes) -> pa.Array:
    model = load_model(proto)
    flat = lists.flatten().fill_null(model.unk_id()).to_numpy(zero_copy_only=False)
    flat = np.where((flat >= 0) & (flat < model.get_piece_size()), flat, model.unk_id())
    ends = np.concatenate(([0], np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))))
    texts = model.decode([flat[a:b].tolist() for a, b in zip(ends[:-1], ends[1:])], num_threads=1) if len(lists) else []
    return pa.array(texts, pa.string())


def read_model(model_path: str | None = None) -> bytes:
    """The model file's bytes, which travel with the job; default: the public 32k model in ``TOKENIZER_DIR``."""
    with open(model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as f:
        return f.read()


def _encoded(texts: pa.Array, proto: bytes) -> pa.Array:
    sizes = pc.utf8_length(texts).to_numpy(zero_copy_only=False)
    return _joined([_encode_batch(texts[a:b].to_pylist(), proto) for a, b in _pieces(sizes)], pa.list_(pa.int32()))


def _decoded(lists: pa.Array, proto: bytes) -> pa.Array:
    sizes = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return _joined([_decode_batch(lists[a:b], proto) for a, b in _pieces(sizes)], pa.string())


def encode(text: Column, proto: bytes) -> Column:
    """Ids of a whole text, exactly as the library encodes it without begin or end ids; NULL gives an empty list."""
    ids_of = F.arrow_udf(lambda texts: _encoded(texts, proto), "array<int>")
    return ids_of(F.coalesce(text, F.lit("")))


def decode(ids: Column, proto: bytes) -> Column:
    """Text of a list of ids; NULL gives an empty text, ids outside the vocabulary read as the unknown piece."""
    return F.arrow_udf(lambda lists: _decoded(lists, proto), "string")(ids)


def encode_and_decode(text: Column, proto: bytes) -> Column:
    """``ids`` of a text and the ``decoded`` text in one struct; as two columns, each text would be encoded twice."""

    @F.arrow_udf("ids array<int>, decoded string")
    def both(texts: pa.Array) -> pa.Array:
        ids = _encoded(texts, proto)
        return pa.StructArray.from_arrays([ids, _decoded(ids, proto)], ["ids", "decoded"])

    return both(F.coalesce(text, F.lit("")))


def tokenized(documents: DataFrame, model_path: str | None = None) -> DataFrame:
    """``doc_id``, its ``ids`` and the ``decoded`` text, one row per input row.

    NULL and empty texts have no ids and decode to an empty text. Repeated rows
    stay repeated; other columns are ignored.
    """
    proto = read_model(model_path)
    coded = documents.select("doc_id", encode_and_decode(F.col("text"), proto).alias("coded"))
    return coded.select("doc_id", "coded.ids", "coded.decoded")


def token_digests_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token count and digests of ids and decoded text per document, to compare tokenizations between runs."""
    return tokenized(read_table(spark, source_dir, "documents")).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
