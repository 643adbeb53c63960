"""Toxicity scores from a factorization machine over hashed terms.

A document's terms are its words and their first letters, so that compounds and
inflections of an insult share a term. Besides one weight per term, the machine
learns a small vector per term whose inner products weigh pairs of terms that
occur together, such as an insult with the mention of a group.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripweave.llm.storage import materialized
from tripweave.sources.catalog import read_table

REJECT_AT = 0.7

# Labelled documents of each class that a model is fitted on, at most.
MAX_ROWS_PER_CLASS = 5_000

HASH_BUCKETS = 1 << 18
PREFIX_LETTERS = (3, 4, 5)

# A bucket enters the model when its log-odds ratio between the classes is at least
# this many standard errors away from zero, however small: a term that says little
# alone can tell much in a pair.
MIN_DEVIATIONS = 2.5

FACTORS = 4

_WORD = re.compile(r"[^\W\d_]+")


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training: a third of all, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def word_buckets(word: str) -> list[int]:
    """Hash buckets of a lower-case word and of its beginnings."""
    terms = [word, *(f"{n}{word[:n]}" for n in PREFIX_LETTERS)]
    return [zlib.crc32(t.encode("utf-8", "replace")) % HASH_BUCKETS for t in terms]


def _buckets(text: Column) -> Column:
    @F.arrow_udf("array<int>")
    def of_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [sorted({b for w in set(_WORD.findall(t.lower())) for b in word_buckets(w)}) for t in texts.to_pylist()],
            pa.list_(pa.int32()),
        )

    return of_batch(F.coalesce(text, F.lit("")))


@dataclass
class FactorizationMachine:
    """Bias, one weight and one vector per telling bucket; ``index`` maps a bucket to its row."""

    index: dict[int, int]
    bias: float
    weights: np.ndarray
    vectors: np.ndarray
    known: dict[str, tuple[int, ...]] = field(default_factory=dict, repr=False)

    def margins(self, rows: list[list[int]]) -> np.ndarray:
        """Log-odds of rows of model indices: bias, weights and the inner products of all pairs."""
        at = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        ids = np.array([i for r in rows for i in r], np.int64)
        linear = np.bincount(at, self.weights[ids], len(rows))
        pairs = np.zeros(len(rows))
        for f in range(self.vectors.shape[1]):
            v = self.vectors[ids, f]
            pairs += np.bincount(at, v, len(rows)) ** 2 - np.bincount(at, v * v, len(rows))
        return self.bias + linear + pairs / 2

    def telling(self, text: str) -> list[int]:
        """Model indices of a text's terms."""
        found: set[int] = set()
        for word in set(_WORD.findall(text.lower())):
            rows = self.known.get(word)
            if rows is None:
                if len(self.known) > 200_000:
                    self.known.clear()
                rows = self.known[word] = tuple(self.index[b] for b in word_buckets(word) if b in self.index)
            found.update(rows)
        return sorted(found)

    def scores(self, texts: list[str]) -> np.ndarray:
        with np.errstate(over="ignore"):
            return 1 / (1 + np.exp(-self.margins([self.telling(t) for t in texts])))


def fit_machine(
    buckets: list[int], rows: list[list[int]], labels: np.ndarray, steps: int = 400, decay: float = 1e-3, seed: int = 7
) -> FactorizationMachine:
    """Fit by Adam on the whole sample; ``rows`` hold positions in ``buckets``."""
    rng = np.random.default_rng(seed)
    n, m = len(rows), len(buckets)
    at = np.repeat(np.arange(n), [len(r) for r in rows])
    ids = np.array([i for r in rows for i in r], np.int64)
    by_term = np.argsort(ids, kind="stable")
    rows_of_terms = at[by_term]
    filled, row_starts = np.unique(at, return_index=True)
    used, term_starts = np.unique(ids[by_term], return_index=True)

    def row_sums(values: np.ndarray) -> np.ndarray:
        sums = np.zeros(n)
        sums[filled] = np.add.reduceat(values[ids], row_starts)
        return sums

    def term_sums(values: np.ndarray) -> np.ndarray:
        sums = np.zeros(m)
        sums[used] = np.add.reduceat(values[rows_of_terms], term_starts)
        return sums

    share = labels.mean()
    params = np.zeros((m + 1, 1 + FACTORS))
    params[:m, 1:] = rng.normal(0, 0.01, (m, FACTORS))
    params[m, 0] = np.log(share / (1 - share))
    first, second = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, steps + 1):
        vectors = params[:m, 1:].T.copy()
        sums = [row_sums(v) for v in vectors]
        margins = params[m, 0] + row_sums(params[:m, 0] - (vectors**2).sum(axis=0) / 2) + sum(s * s for s in sums) / 2
        error = (1 / (1 + np.exp(-np.clip(margins, -30, 30))) - labels) / n
        errors = term_sums(error)
        gradient = decay * params / m
        gradient[m, 0] = error.sum()
        gradient[:m, 0] += errors
        for f in range(FACTORS):
            gradient[:m, 1 + f] += term_sums(error * sums[f]) - vectors[f] * errors
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        params -= 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return FactorizationMachine({b: i for i, b in enumerate(buckets)}, params[m, 0], params[:m, 0], params[:m, 1:])


def training_rows(documents: DataFrame, labels: DataFrame, max_rows_per_class: int) -> DataFrame:
    """``buckets, label`` of up to ``max_rows_per_class`` labelled documents per class outside the held-out third."""
    usable = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    usable = usable.select(F.col("doc_id").alias("labelled_id"), F.col("toxic").alias("label"))
    order = [F.xxhash64("labelled_id"), F.col("labelled_id")]
    chosen = [usable.where(F.col("label") == y).orderBy(*order).limit(max_rows_per_class) for y in (0, 1)]
    # At most twice max_rows_per_class small rows, so broadcasting them is safe at any corpus size.
    return documents.join(F.broadcast(chosen[0].union(chosen[1])), F.col("doc_id") == F.col("labelled_id")).select(
        _buckets(F.col("text")).alias("buckets"), "label"
    )


def telling_buckets(rows: DataFrame) -> DataFrame:
    """``bucket`` of the terms that are clearly more frequent in one class than in the other."""
    sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return rows.select(F.explode("buckets").alias("bucket")).limit(0)
    found = rows.select(F.explode("buckets").alias("bucket"), "label").groupBy("bucket")
    counts = found.agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
    cells = [F.col("toxic"), sizes[1] - F.col("toxic"), F.col("clean"), sizes[0] - F.col("clean")]
    a, b, c, d = (x + 0.5 for x in cells)
    odds = F.abs(F.log(a * d / (b * c)))
    return counts.where(odds >= MIN_DEVIATIONS * F.sqrt(1 / a + 1 / b + 1 / c + 1 / d)).select("bucket")


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, max_rows_per_class: int = MAX_ROWS_PER_CLASS
) -> FactorizationMachine:
    """A machine fitted on a bounded sample of labelled documents.

    Spark counts every term of the sample and keeps the telling buckets; only
    those positions of the sampled rows reach the driver. Without labels of
    both classes the machine scores every text 0.
    """
    rows = materialized(training_rows(documents, labels, max_rows_per_class), "toxicity")
    buckets = sorted(r["bucket"] for r in telling_buckets(rows).collect())
    if not buckets:
        return FactorizationMachine({}, -np.inf, np.zeros(0), np.zeros((0, FACTORS)))
    index = {b: i for i, b in enumerate(buckets)}
    sample = rows.select(F.array_intersect("buckets", F.lit(buckets)).alias("buckets"), "label").collect()
    sample.sort(key=lambda r: (r["label"], r["buckets"]))
    return fit_machine(buckets, [[index[b] for b in r["buckets"]] for r in sample], np.array([r["label"] for r in sample], float))


def toxicity_score(text: Column, machine: FactorizationMachine) -> Column:
    """Score of a text from 0 to 1, higher for likelier toxic ones; NULL and empty texts have no telling term."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(machine.scores(texts.to_pylist()), pa.float64())

    return score(F.coalesce(text, F.lit("")))


def toxicity_scores(documents: DataFrame, machine: FactorizationMachine) -> DataFrame:
    """``doc_id, score`` per row. Only the text enters a score; repeated rows stay repeated, other columns are ignored."""
    return documents.select("doc_id", toxicity_score(F.col("text"), machine).alias("score"))


def toxicity_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score and decision of every document, with the documents whose labels were not learned from marked."""
    documents = read_table(spark, source_dir, "documents")
    machine = fit_toxicity(documents, read_table(spark, source_dir, "labels"))
    return toxicity_scores(documents, machine).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= REJECT_AT).cast("int").alias("predicted")
    )
