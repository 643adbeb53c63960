"""Ranked search against scoring every document. All texts are made up for the tests."""

import math
import random
import re

import numpy as np
import pytest

from tripweave.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def plain_search(documents, items, k):
    """All scores with Python's whole numbers, and sorting."""
    of = [(doc_id, plain_terms(text)) for doc_id, text in documents]
    of = [(doc_id, terms) for doc_id, terms in of if terms]
    n, total = len(of), sum(len(terms) for _, terms in of)
    out = []
    for item_id, text in set(items):
        scores = [0] * n
        for term in plain_terms(text):
            df = sum(term in terms for _, terms in of)
            weight = math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1)))
            for i, (_, terms) in enumerate(of):
                tf, m = terms.count(term), 100 - 25 + 25 * len(terms) * n // total
                scores[i] += weight * (1000000000 * tf // (1000 * tf + 12 * m))
        best = sorted((-s, d is not None, d or 0) for (d, _), s in zip(of, scores) if s > 0)[:k]
        out += [(item_id, rank, d if named else None, -s) for rank, (s, named, d) in enumerate(best, 1)]
    return out


@pytest.mark.parametrize("short_list", [0, 40, 5000])
def test_top_documents_of_a_block_equal_summing_all_lists(monkeypatch, short_list):
    monkeypatch.setattr(lexical_search, "SHORT_LIST", short_list)
    monkeypatch.setattr(lexical_search, "RANGE", 100)
    rng = np.random.default_rng(short_list)
    for size, k in [(1, 3), (950, 5), (3000, 20)]:
        for _ in range(20):
            found, totals = [], np.zeros(size, np.int64)
            for share in rng.random(rng.integers(0, 9)) ** 3:
                documents = np.flatnonzero(rng.random(size) < share)
                scores = rng.integers(0, 40, len(documents)) * rng.integers(1, 9)
                repeats = int(rng.integers(1, 4))
                totals[documents] += scores * repeats
                found.append((lexical_search.Occurrences(documents, scores, k), repeats))
            documents, scores = lexical_search.top_documents(found, size, k)
            floor = max(np.sort(totals)[-k] if size >= k else 0, 1)
            expected = np.flatnonzero(totals >= floor)
            assert documents.tolist() == expected.tolist() and scores.tolist() == totals[expected].tolist()


def test_top_lists_equal_scoring_all(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "QUERY_PACK", 7)
    rng = random.Random(9)
    vocabulary = [f"W{i}é" if i % 9 == 0 else f"w{i}" for i in range(300)]
    draw = lambda most: rng.choice([" ", ", ", "\n", "_"]).join(vocabulary[int(300 * rng.random() ** 3)] for _ in range(rng.randint(1, most)))
    texts = [draw(60) for _ in range(1500)] + [None, "", " .,", "w1 " * 5000, "w1", "w1", "W1"]
    documents = [(i, text) for i, text in enumerate(texts)] + [(None, "w1 w2"), (5, "w2 w2"), (5, "w2 w2")]
    items = [(i, draw(12)) for i in range(25)] + [(30, None), (31, "nowhere"), (32, "w1"), (32, "w1"), (None, "w2 w1 w1")]
    df = spark.createDataFrame([(d, t, 1, "x") for d, t in documents], "doc_id long, text string, block int, terms string").coalesce(2)
    asked = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, query int")
    got = lexical_search.search(lexical_search.index_documents(df), asked, k=20)
    key = lambda row: tuple(map(str, row))
    assert sorted(map(tuple, got.collect()), key=key) == sorted(plain_search(documents, items, 20), key=key)


def test_empty_tables_give_no_results(spark):
    documents = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.search(lexical_search.index_documents(documents.limit(0)), items).count() == 0
    assert lexical_search.search(lexical_search.index_documents(documents), items.limit(0)).count() == 0
