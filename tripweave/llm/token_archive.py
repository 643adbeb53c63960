"""Token ids in compact binary files: a canonical Huffman code from global counts.

Ids get codes of at most ``LONGEST_CODE`` bits, short ones for frequent ids. A file
holds its code lengths, the coded ids, and an index with the bit offset of every
block of ``BLOCK_IDS`` ids. Blocks decode independently, so any stretch of ids is
read without those before it, and many blocks are decoded side by side with one
table look-up per id.

Files lie in a folder that all executors share. A name is new for every attempt to
write a partition, and only files named in the returned table count.
"""

from __future__ import annotations

import io
import json
import os
import re
import uuid
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripweave.llm.storage import ROW_ID, materialized, one_row_a_task, with_row_ids
from tripweave.session import fresh_workspace
from tripweave.sources.catalog import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1

LONGEST_CODE = 20
BLOCK_IDS = 512
# A file is closed once it holds this many ids, and this many are coded or decoded at once.
FILE_IDS = 1 << 25
STRETCH_IDS = 1 << 20

# A worker starts a new table of words once it holds this many.
MAX_TABLE_WORDS = 1_000_000

FILE_SCHEMA = "part int, place int, file string, documents long, n_tokens long"
DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"

# A letter and an ASCII mark right after it, which start separate tokens. An apostrophe can start an ending such as 's.
_MARK_AFTER_LETTER = r"(\pL)([!-&(-/:-@\[-`{-~])"
_PLAIN_WORD = re.compile("[a-zß-öø-ÿ]+")


class Letters(dict):
    """Letter -> how a byte-level vocabulary writes it."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def __missing__(self, letter: int) -> str:
        self[letter] = written = "".join(part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(chr(letter)))
        return written


class WordIds(dict):
    """Word -> position in a table of id runs; every distinct word is encoded once."""

    def __init__(self, tokenizer: Tokenizer, kind: np.dtype):
        super().__init__()
        self.tokenizer, self.kind = tokenizer, kind
        self.letters = Letters(tokenizer)
        self.unseen: list[str] = []
        self.ids = bytearray()
        self.ends = array("q", [0])

    def __missing__(self, word: str) -> int:
        self[word] = position = len(self)
        self.unseen.append(word)
        return position

    def plain_ids(self, word: str) -> list[int]:
        """Ids of a word of letters alone, straight from the vocabulary's merges, which is faster."""
        return [token.id for token in self.tokenizer.model.tokenize(word.translate(self.letters))]

    def encode_unseen(self) -> None:
        """Encode the words met since the last call, in the order of their positions."""
        others = [word for word in self.unseen if not _PLAIN_WORD.fullmatch(word)]
        coded = iter(self.tokenizer.encode_batch_fast(others, add_special_tokens=False))
        for word in self.unseen:
            ids = self.plain_ids(word) if _PLAIN_WORD.fullmatch(word) else next(coded).ids
            self.ids += array(self.kind.char, ids).tobytes()
            self.ends.append(len(self.ids) // self.kind.itemsize)
        self.unseen = []


@lru_cache(maxsize=2)
def load_tokenizer(definition: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
    return Tokenizer.from_str(definition)


def added_tokens(definition: str) -> list[str]:
    return [token["content"] for token in json.loads(definition)["added_tokens"]]


@lru_cache(maxsize=2)
def splits_words(definition: str) -> bool:
    """Whether a text's ids are those of its words and marks in order, whatever their case.

    So it is if white space gives no ids and is in no token, and letters are
    written in lower case and never share a token with marks.
    """
    tokenizer = load_tokenizer(definition)
    # Byte-level vocabularies write the bytes of tab, line feed and space as the last three.
    spaces = set(" \t\nĉĊĠ")
    tokens = [*tokenizer.get_vocab(), *added_tokens(definition)]
    if tokenizer.pre_tokenizer is None or any(spaces & set(t) for t in tokens if len(t.removesuffix("</w>")) > 1):
        return False
    plain = WordIds(tokenizer, id_type(definition)).plain_ids
    whole = tokenizer.encode(" ÉLan.. \n\t Word ", add_special_tokens=False).ids
    return whole == plain("élan") + plain("..") + plain("word")


_tables: dict[str, WordIds] = {}


def _stretches(sizes: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring rows with sizes of about ``most`` together."""
    edges = np.flatnonzero(np.diff(np.cumsum(sizes) // most)) + 1
    yield from zip([0, *edges.tolist()], [*edges.tolist(), len(sizes)])


def _word_ids(texts: pa.Array, definition: str, kind: np.dtype) -> list[bytes]:
    """Ids of texts in lower case."""
    table = _tables.get(definition)
    if table is None or len(table) > MAX_TABLE_WORDS:
        table = _tables[definition] = WordIds(load_tokenizer(definition), kind)
    for space in "\t\n":
        texts = pc.replace_substring(texts, space, " ")
    words = pc.split_pattern(pc.replace_substring_regex(texts, _MARK_AFTER_LETTER, r"\1 \2"), " ")
    found = words.flatten().dictionary_encode()
    distinct = found.dictionary.to_numpy(zero_copy_only=False).tolist()
    at = np.fromiter(map(table.__getitem__, distinct), np.int64)[found.indices.to_numpy()]
    table.encode_unseen()
    ids, ends = np.frombuffer(bytes(table.ids), kind), np.array(table.ends, np.int64)
    starts, lengths = ends[at], ends[at + 1] - ends[at]
    after = np.concatenate(([0], np.cumsum(lengths)))
    taken = ids[np.repeat(starts - after[:-1], lengths) + np.arange(after[-1])]
    edges = after[np.concatenate(([0], np.cumsum(words.value_lengths().to_numpy())))].tolist()
    return [taken[a:b].tobytes() for a, b in zip(edges, edges[1:])]


def _text_ids(texts: pa.Array, definition: str, end_id: int) -> pa.Array:
    tokenizer, kind = load_tokenizer(definition), id_type(definition)
    lower, end, out = pc.ascii_lower(texts), np.array([end_id], kind).tobytes(), []
    # Added tokens count in their own case only, so texts that may hold one are encoded whole.
    whole = np.full(len(texts), not splits_words(definition))
    for token in added_tokens(definition):
        whole |= pc.match_substring(lower, token.lower()).to_numpy(zero_copy_only=False)
    for a, b in _stretches(pc.binary_length(texts).to_numpy(), STRETCH_IDS):
        rest = iter(_word_ids(lower[a:b].filter(pa.array(~whole[a:b])), definition, kind) if not whole[a:b].all() else [])
        for i in range(a, b):
            if whole[i]:
                ids = np.array(tokenizer.encode(texts[i].as_py(), add_special_tokens=False).ids, kind).tobytes()
            else:
                ids = next(rest)
            out.append(ids + end)
    return pa.array(out, pa.binary())


def id_type(definition: str) -> np.dtype:
    """Little-endian type that holds every id of a vocabulary."""
    return np.dtype("<u2" if load_tokenizer(definition).get_vocab_size() <= 1 << 16 else "<u4")


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer's definition, which travels with the job; default: the public word tokenizer in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()


def with_ids(documents: DataFrame, definition: str, end_id: int = END_ID) -> DataFrame:
    """``doc_id`` and its ``ids``, little-endian in the smallest type for the vocabulary, closed by ``end_id``."""
    ids_of = F.arrow_udf(lambda texts: _text_ids(texts, definition, end_id), "binary")
    return documents.select("doc_id", ids_of(F.coalesce("text", F.lit(""))).alias("ids"))


# Ids to codes


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """Lengths of the best prefix code with at most ``longest`` bits; 0 for ids that do not occur.

    Package-merge: in every round neighbouring items of the sorted list are
    packed in pairs and merged with the single ids again. An id's length is the
    number of rounds in which it is among the cheapest items.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    used = used[np.argsort(counts[used], kind="stable")]
    singles, pairs, rounds = counts[used].astype(np.int64), np.zeros(0, np.int64), []
    for _ in range(longest):
        items = np.concatenate((singles, pairs))
        order = np.argsort(items, kind="stable")
        rounds.append(order < len(singles))
        pairs = items[order][: len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)
    taken = 2 * len(used) - 2
    for single in reversed(rounds):
        cheap = int(single[:taken].sum())
        lengths[used[:cheap]] += 1
        taken = 2 * (taken - cheap)
    return lengths


class Code:
    """The canonical code of given lengths: codes ascend by length, then by id."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        ids = np.flatnonzero(lengths)
        ids = ids[np.argsort(lengths[ids], kind="stable")]
        self.width = int(lengths.max(initial=1))
        room = 1 << (self.width - self.lengths[ids])  # how many table entries start with the code
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[ids] = (np.cumsum(room) - room) >> (self.width - self.lengths[ids])
        table = np.repeat(ids, room)
        self.table = np.zeros(1 << self.width, np.int32)
        self.table[: len(table)] = table

    def encode(self, ids: np.ndarray, ends: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The coded bytes of several documents and the bit offset of every id; each document starts on a whole byte."""
        lengths = self.lengths[ids]
        places = np.cumsum(lengths) - lengths
        starts = np.concatenate(([0], ends[:-1]))
        sizes = (np.append(places, lengths.sum())[ends] - np.append(places, lengths.sum())[starts] + 7) // 8 * 8
        places += np.repeat(np.cumsum(sizes) - sizes - places[starts], ends - starts)
        word, shift = places >> 6, 64 - (places & 63) - lengths
        codes = self.codes[ids]
        first = np.flatnonzero(np.diff(word, prepend=-1))
        words = np.zeros(int(sizes.sum() + 63) // 64 + 1, np.uint64)
        words[word[first]] = np.bitwise_or.reduceat((codes << np.maximum(shift, 0).astype(np.uint64)) >> np.maximum(-shift, 0).astype(np.uint64), first)
        over = np.flatnonzero(shift < 0)  # codes that end in the next word
        words[word[over] + 1] |= codes[over] << (64 + shift[over]).astype(np.uint64)
        return words.astype(">u8").tobytes()[: int(sizes.sum()) // 8], places

    def decode(self, data: bytes, places: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """``counts`` ids from each bit offset in ``places``, in order; all blocks advance together, an id at a time."""
        padded = np.frombuffer(data + bytes(8), np.uint8)
        windows = np.lib.stride_tricks.sliding_window_view(padded, 4)
        out = np.zeros((len(places), int(counts.max(initial=0))), np.int32)
        order = np.argsort(-counts, kind="stable")
        places, alive = places[order].copy(), np.searchsorted(-counts[order], -np.arange(out.shape[1]), "left")
        rows = np.zeros((len(places), out.shape[1]), np.int32)
        for i, n in enumerate(alive.tolist()):
            at = places[:n]
            window = np.ascontiguousarray(windows[at >> 3]).view(">u4")[:, 0].astype(np.int64)
            found = self.table[(window >> (32 - self.width - (at & 7))) & ((1 << self.width) - 1)]
            rows[:n, i] = found
            places[:n] += self.lengths[found]
        out[order] = rows
        return out[np.arange(out.shape[1]) < counts[:, None]]


# Codes to files


def block_starts(ends: np.ndarray) -> np.ndarray:
    """First ids of all blocks, given where each document's ids end; no block spans two documents."""
    sizes = np.diff(ends, prepend=0)
    blocks = -(-sizes // BLOCK_IDS)
    number = np.arange(blocks.sum()) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    return np.repeat(ends - sizes, blocks) + number * BLOCK_IDS


def _filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path; the Hadoop name of an object store reads as its plain one."""
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


class ArchiveWriter:
    """One file: coded ids, then an index of documents and blocks, then the index's length in eight bytes."""

    def __init__(self, name: str, code: Code):
        self.name, self.code, self.n_tokens, self.bits = name, code, 0, 0
        self.documents, self.sizes, self.blocks = [], [], []
        system, path = _filesystem(name)
        system.create_dir(path.rpartition("/")[0], recursive=True)
        self.out = system.open_output_stream(path, compression=None)

    def add(self, documents: list[int | None], runs: list[np.ndarray]) -> None:
        sizes = np.array([len(run) for run in runs], np.int64)
        ends = np.cumsum(sizes)
        data, places = self.code.encode(np.concatenate(runs), ends)
        self.out.write(data)
        self.blocks.append(places[block_starts(ends)] + self.bits)
        self.documents += documents
        self.sizes.append(sizes)
        self.bits += 8 * len(data)
        self.n_tokens += int(ends[-1])

    def close(self) -> None:
        index = io.BytesIO()
        np.savez_compressed(
            index, lengths=self.code.lengths.astype(np.uint8), sizes=np.concatenate(self.sizes),
            blocks=np.diff(np.append(np.concatenate(self.blocks), self.bits), prepend=0),
            named=np.array([d is not None for d in self.documents]), documents=np.array([d or 0 for d in self.documents], np.int64),
        )
        self.out.write(index.getvalue() + index.tell().to_bytes(8, "little"))
        self.out.close()


@lru_cache(maxsize=2)
def _code(lengths: bytes) -> Code:
    return Code(np.frombuffer(lengths, np.uint8))


class ArchiveReader:
    """Reads any stretch of a file's ids, decoding only the blocks that it touches."""

    def __init__(self, name: str):
        system, path = _filesystem(name)
        self.source = system.open_input_file(path)
        size = self.source.size()
        length = int.from_bytes(self.source.read_at(8, size - 8), "little")
        index = np.load(io.BytesIO(self.source.read_at(length, size - 8 - length)))
        self.code = _code(index["lengths"].tobytes())
        self.documents = [int(d) if named else None for d, named in zip(index["documents"], index["named"])]
        self.ends = np.cumsum(index["sizes"])
        self.places = np.cumsum(index["blocks"])  # bit offsets of the blocks and of the end
        self.starts = np.append(block_starts(self.ends), self.ends[-1])

    def ids(self, start: int, end: int) -> np.ndarray:
        if start >= end:
            return np.zeros(0, np.int32)
        first = int(np.searchsorted(self.starts, start, "right")) - 1
        last = int(np.searchsorted(self.starts, end, "left"))
        offset = int(self.places[first]) >> 3
        data = self.source.read_at((int(self.places[last]) + 7 >> 3) - offset, offset)
        found = self.code.decode(data, self.places[first:last] - 8 * offset, np.diff(self.starts[first : last + 1]))
        return found[start - self.starts[first] : end - self.starts[first]]


def id_counts(coded: DataFrame, kind: np.dtype, size: int) -> np.ndarray:
    """How often each of ``size`` ids occurs in all documents; one row per id reaches the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for batch in batches:
            for ids in batch.column(0):
                counts += np.bincount(np.frombuffer(ids.as_buffer(), kind), minlength=size)
        used = np.flatnonzero(counts)
        yield pa.record_batch({"id": used, "n": counts[used]})

    counts = np.zeros(size, np.int64)
    for row in coded.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect():
        counts[row["id"]] = row["n"]
    return counts


def write_token_archive(documents: DataFrame, folder: str, tokenizer_path: str | None = None, end_id: int = END_ID) -> DataFrame:
    """Encode ``text`` of every row and write all ids in ascending ``doc_id`` order.

    Returns the files in that order with their numbers of documents and ids, and
    ``start``, the number of ids in earlier files. Rows without an id come first,
    repeated rows stay repeated, and a NULL text has the end id alone. Other
    columns are ignored.
    """
    definition = read_tokenizer(tokenizer_path)
    kind = id_type(definition)
    coded = with_row_ids(materialized(with_ids(documents, definition, end_id), "ids", compression="zstd"), "ids")
    size = max(load_tokenizer(definition).get_vocab_size(), end_id + 1)
    lengths = code_lengths(id_counts(coded, kind, size)).tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, place, out = TaskContext.get().partitionId(), 0, None
        for batch in batches:
            runs = [np.frombuffer(ids.as_buffer(), kind) for ids in batch.column(1)]
            names = batch.column(0).to_pylist()
            for a, b in _stretches(np.array([len(run) for run in runs]), STRETCH_IDS) if runs else ():
                if out is None:
                    out = ArchiveWriter(f"{folder}/{uuid.uuid4().hex}.ids", _code(lengths))
                out.add(names[a:b], runs[a:b])
                if out.n_tokens >= FILE_IDS:
                    yield _closed(out, part, place)
                    place, out = place + 1, None
        if out is not None:
            yield _closed(out, part, place)

    order = ["doc_id", *ROW_ID]
    ranged = coded.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "ids")
    files = materialized(ranged.mapInArrow(write, FILE_SCHEMA), "ids")
    earlier = Window.orderBy("part", "place").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return files.withColumn("start", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))


def _closed(out: ArchiveWriter, part: int, place: int) -> pa.RecordBatch:
    out.close()
    values = [part, place, out.name, len(out.documents), out.n_tokens]
    types = [pa.int32(), pa.int32(), pa.string(), pa.int64(), pa.int64()]
    return pa.record_batch([pa.array([v], t) for v, t in zip(values, types)], [c.split()[0] for c in FILE_SCHEMA.split(", ")])


def read_token_archive(files: DataFrame) -> DataFrame:
    """The documents in the given files: ``doc_id``, ``start`` (ids before it), ``n_tokens``, and ``ids`` as little-endian unsigned 32-bit integers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                source = ArchiveReader(row["file"])
                edges = np.concatenate(([0], source.ends))
                for a, b in _stretches(np.diff(edges), STRETCH_IDS):
                    ids = source.ids(int(edges[a]), int(edges[b])).astype("<u4")
                    runs = [run.tobytes() for run in np.split(ids, edges[a + 1 : b] - edges[a])]
                    yield pa.record_batch({
                        "doc_id": pa.array(source.documents[a:b], pa.int64()), "start": edges[a:b] + row["start"],
                        "n_tokens": np.diff(edges[a : b + 1]), "ids": pa.array(runs, pa.binary()),
                    })

    return one_row_a_task(files.select("file", "start"), "file").mapInArrow(read, DOCUMENT_SCHEMA)


def token_archive_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the ids of every document to an archive and return what the archive holds, with a checksum of each document's ids."""
    files = write_token_archive(read_table(spark, source_dir, "documents"), fresh_workspace(spark, "token-archive"))
    return read_token_archive(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
