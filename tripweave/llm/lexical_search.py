"""Ranked search by words: an inverted index in blocks of documents and exact top lists.

A block holds a few thousand documents with one list of occurrences per term, so a
query visits blocks independently and its best documents are merged at the end.
Within a block the short lists of a query are summed first, term at a time. Their
sums then act as one more list beside the long ones, all of them with a largest
possible score. Documents are examined in order, and lists that together can't
lift a document into the top are only looked up for documents that other lists name.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripweave.llm.storage import materialized
from tripweave.sources.catalog import read_table

RESULTS = 20

# A block is closed once it holds this many documents or bytes of text.
BLOCK_DOCUMENTS = 8192
BLOCK_BYTES = 32 << 20

# Lists of at most this many documents are summed first; the others are read in ranges of documents.
SHORT_LIST = 512
RANGE = 2048

# Queries that are answered together, and the most tasks that share a search.
QUERY_PACK = 1000
MAX_TASKS = 50_000

# A block's first row has no term and lists its documents: their ids, whether they have one, and numbers of terms.
INDEX_SCHEMA = "block long, term string, occurrences binary, ids binary, named binary, lengths binary"
OCCURRENCE = np.dtype([("document", "<u2"), ("times", "<u4")])

# Byte -> what it counts as: A-Z as a-z, other ASCII than letters and digits as a space.
_FOLDED = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))


def split_terms(texts: pa.Array) -> pa.Array:
    """Terms of every text, in order, with empty strings between some of them."""
    texts = pa.concat_arrays([texts.cast(pa.large_string())])
    _, places, content = texts.buffers()
    folded = pa.py_buffer((content.to_pybytes() if content else b"").translate(_FOLDED))
    return pc.split_pattern(pa.LargeStringArray.from_buffers(len(texts), places, folded, offset=texts.offset), " ")


def terms(text: Column) -> Column:
    """All terms of a text in order: runs of letters, digits and non-ASCII characters, with A-Z in lower case."""

    @F.arrow_udf("array<string>")
    def found(texts: pa.Array) -> pa.Array:
        return split_terms(texts).cast(pa.list_(pa.string()))

    return F.filter(found(F.coalesce(text, F.lit(""))), lambda term: term != "")


def _runs(values: np.ndarray, edges: np.ndarray) -> pa.Array:
    """Binary values that each hold the items between two ``edges``."""
    places = pa.py_buffer((edges * values.itemsize).astype(np.int64).tobytes())
    return pa.Array.from_buffers(pa.large_binary(), len(edges) - 1, [None, places, pa.py_buffer(values.tobytes())])


def _block(number: int, documents: pa.Table) -> Iterator[pa.RecordBatch]:
    names, texts = (documents.column(i).combine_chunks() for i in range(2))
    words = split_terms(texts)
    found = words.flatten().dictionary_encode()
    term, owner = found.indices.to_numpy(), np.repeat(np.arange(len(texts)), words.value_lengths().to_numpy())
    real = term != found.dictionary.index("").as_py()  # -1 without empty strings
    # One number per term and document, so that sorting brings equal pairs together.
    pairs, times = np.unique(term[real].astype(np.int64) * len(texts) + owner[real], return_counts=True)
    occurrences = np.zeros(len(pairs), OCCURRENCE)
    occurrences["document"], occurrences["times"] = pairs % len(texts), times
    firsts = np.flatnonzero(np.diff(pairs // len(texts), prepend=-1))
    none = lambda n: pa.nulls(n, pa.binary())
    binary = lambda array: pa.array([array.tobytes()], pa.binary())
    columns = ["block", "term", "occurrences", "ids", "named", "lengths"]
    yield pa.record_batch([
        pa.array([number]), pa.nulls(1, pa.string()), none(1), binary(names.fill_null(0).to_numpy()),
        binary(names.is_valid().to_numpy(zero_copy_only=False)), binary(np.bincount(owner[real], minlength=len(texts))),
    ], columns)
    kept = found.dictionary.take(pa.array(pairs[firsts] // len(texts))).cast(pa.string())
    lists = _runs(occurrences, np.append(firsts, len(pairs))).cast(pa.binary())
    yield pa.record_batch([pa.array(np.full(len(firsts), number)), kept, lists, *[none(len(firsts))] * 3], columns)


def index_documents(documents: DataFrame) -> DataFrame:
    """The stored index of ``doc_id, text``: per block and term the documents that hold it, and how often.

    Every row counts as a document of its own, also repeated ones and those
    without an id. NULL and empty texts have no terms. Other columns are ignored.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, waiting, rows, size = TaskContext.get().partitionId() << 32, [], 0, 0
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                waiting.append(part)
                rows, size = rows + part.num_rows, size + (pc.sum(pc.binary_length(part.column(1))).as_py() or 0)
                if rows >= BLOCK_DOCUMENTS or size >= BLOCK_BYTES:
                    yield from _block(number, pa.Table.from_batches(waiting))
                    number, waiting, rows, size = number + 1, [], 0, 0
        if rows:
            yield from _block(number, pa.Table.from_batches(waiting))

    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return materialized(texts.mapInArrow(build, INDEX_SCHEMA), "search")


class Occurrences:
    """Documents of one term in a block, ascending, with what the term adds to their scores."""

    def __init__(self, documents: np.ndarray, scores: np.ndarray, k: int):
        self.documents, self.scores = documents[scores > 0], scores[scores > 0]
        self.best = int(self.scores.max(initial=0))
        # At least k documents score this much.
        self.sure = int(np.partition(self.scores, -k)[-k]) if len(self.scores) >= k else 0


def top_documents(found: list[tuple[Occurrences, int]], size: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents of a block that can be among the ``k`` best, ties included, and their scores.

    ``found`` holds the lists of a query's terms and how often it repeats each.
    """
    summed = np.zeros(size, np.int64)
    for one, repeats in found:
        if len(one.documents) <= SHORT_LIST:
            summed[one.documents] += one.scores * repeats
    short = np.flatnonzero(summed)
    lists = [(one, repeats) for one, repeats in found if len(one.documents) > SHORT_LIST] + [(Occurrences(short, summed[short], k), 1)]
    lists.sort(key=lambda item: item[0].best * item[1])
    reach = np.cumsum([one.best * repeats for one, repeats in lists])  # most that the first lists give together
    floor = max(1, *[one.sure * repeats for one, repeats in lists])
    documents, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for start in range(0, size, RANGE):
        weak = int(np.searchsorted(reach, floor))
        totals = np.zeros(RANGE, np.int64)
        for one, repeats in lists[weak:]:
            a, b = np.searchsorted(one.documents, (start, start + RANGE))
            totals[one.documents[a:b] - start] += one.scores[a:b] * repeats
        hopeful = np.flatnonzero(totals)
        for (one, repeats), most in zip(lists[weak - 1 :: -1] if weak else (), reach[weak - 1 :: -1]):
            hopeful = hopeful[totals[hopeful] + most >= floor]
            at = np.searchsorted(one.documents, hopeful + start)
            held = at < len(one.documents)
            held[held] = one.documents[at[held]] == hopeful[held] + start
            totals[hopeful[held]] += one.scores[at[held]] * repeats
        documents, scores = np.append(documents, hopeful + start), np.append(scores, totals[hopeful])
        if len(scores) >= k:
            floor = max(floor, int(np.partition(scores, -k)[-k]))
        documents, scores = documents[scores >= floor], scores[scores >= floor]
    return documents, scores


def _search_block(block: pd.DataFrame, lists: pd.DataFrame, n: int, total: int, k: int) -> pd.DataFrame:
    """The ``k`` best documents of one block for each query of a pack."""
    row = block.iloc[0]
    ids, named = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["named"], bool)
    length = 100 - 25 + (25 * np.frombuffer(row["lengths"], np.int64) * n) // total
    by_term = {}
    for term, weight, occurrences in zip(lists["term"], lists["weight"], lists["occurrences"]):
        held = np.frombuffer(occurrences, OCCURRENCE)
        documents, times = held["document"].astype(np.int64), held["times"].astype(np.int64)
        by_term[term] = Occurrences(documents, weight * (1_000_000_000 * times // (1000 * times + 12 * length[documents])), k)
    out = []
    for query in row["queries"]:
        found = [(by_term[t["term"]], t["repeats"]) for t in query["terms"] if t["term"] in by_term]
        documents, scores = top_documents(found, len(ids), k)
        best = np.lexsort((ids[documents], named[documents], -scores))[:k]
        chosen = documents[best]
        doc_ids = pd.arrays.IntegerArray(ids[chosen], ~named[chosen])
        out.append(pd.DataFrame({"query": query["query"], "doc_id": doc_ids, "score": scores[best]}))
    return pd.concat(out)


def search(index: DataFrame, queries: DataFrame, k: int = RESULTS) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` documents that score highest for each ``item_id, text``.

    A term weighs more the fewer documents hold it, and counts less in long
    documents; all scores are whole numbers. Equal scores are ordered by
    ``doc_id``, NULL first. Documents without any term of an item are not
    returned. Repeated items count once, an id with several texts gets a list
    for each, and every row of repeated documents has a place of its own.
    """
    asked = queries.select("item_id", "text").distinct().withColumn("query", F.monotonically_increasing_id())
    asked = materialized(asked.withColumn("terms", terms(F.col("text"))), "search")
    packs = asked.count() // QUERY_PACK + 1
    wanted = asked.select("query", F.explode("terms").alias("term")).groupBy("query", "term").agg(F.count(F.lit(1)).alias("repeats"))
    wanted = wanted.withColumn("pack", F.pmod(F.xxhash64("query"), F.lit(packs)).cast("int"))
    blocks = index.where("term IS NULL").select("block", "ids", "named", "lengths")
    lengths = F.arrow_udf(_length_totals, "documents long, terms long")("lengths")
    stats = blocks.select(lengths.alias("of")).agg(F.sum("of.documents"), F.sum("of.terms"), F.count(F.lit(1))).first()
    n, total, n_blocks = (int(value or 0) for value in stats)

    lists = index.where("term IS NOT NULL").select("block", "term", "occurrences")
    lists = materialized(lists.join(wanted.select("term").distinct(), "term"), "search")
    holders = F.sum(F.octet_length("occurrences") / OCCURRENCE.itemsize)
    weight = F.floor(1000 * F.log((2.0 * n + 2) / (2 * holders + 1)))
    weights = lists.groupBy("term").agg(weight.cast("long").alias("weight"))

    questions = wanted.groupBy("pack", "query").agg(F.collect_list(F.struct("term", "repeats")).alias("terms"))
    questions = questions.groupBy("pack").agg(F.collect_list(F.struct("query", "terms")).alias("queries"))
    # One row per pack and block, and the lists of the pack's terms in that block.
    tasks = min(n_blocks * packs, MAX_TASKS) or 1
    left = blocks.withColumn("pack", F.explode(F.sequence(F.lit(0), F.lit(packs - 1)))).join(questions, "pack")
    right = lists.join(wanted.select("pack", "term").distinct(), "term").join(weights, "term")
    found = (
        left.repartition(tasks, "pack", "block").groupBy("pack", "block")
        .cogroup(right.repartition(tasks, "pack", "block").groupBy("pack", "block"))
        .applyInPandas(lambda block, lists: _search_block(block, lists, n, total, k), "query long, doc_id long, score long")
    )
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.join(asked.select("query", "item_id"), "query").select("item_id", "rank", "doc_id", "score")


def _length_totals(lengths: pa.Array) -> pa.Array:
    """Documents with a term, and all their terms, of each block."""
    each = [np.frombuffer(value.as_buffer(), np.int64) for value in lengths]
    counts = [[np.count_nonzero(e) for e in each], [int(e.sum()) for e in each]]
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in counts], ["documents", "terms"])


def benchmark_search_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents that resemble each benchmark item most, to find contamination of the corpus."""
    return search(index_documents(read_table(spark, source_dir, "documents")), read_table(spark, source_dir, "benchmark"))
