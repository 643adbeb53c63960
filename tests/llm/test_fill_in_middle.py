"""Rearranged texts against plain slicing of Python strings. All texts are made up for the tests."""

import hashlib
import random

import numpy as np
import pytest

from pyspark.sql import functions as F

from tripweave.llm import fill_in_middle


def mixed_text(rng, size):
    """Stretches of characters that take one to four bytes."""
    return "".join(rng.choice(["a", "é", "漢", "😀", "aé漢😀"]) * rng.randint(1, 400) for _ in range(size))


@pytest.mark.parametrize("max_error", [1, 126])
def test_offsets_of_all_characters_are_exact(max_error, monkeypatch):
    monkeypatch.setattr(fill_in_middle, "SCAN_BYTES", 5000)
    rng = random.Random(4)
    for text in ["", "a", "漢", mixed_text(rng, 60), "".join(rng.choices("aé漢😀", k=20_000))]:
        offsets = fill_in_middle.CharacterOffsets(np.frombuffer(text.encode(), np.uint8), max_error)
        expected = np.cumsum([0] + [len(c.encode()) for c in text])
        assert (offsets[np.arange(len(text) + 1)] == expected).all()
        assert np.abs(offsets.residuals.astype(int)).max() <= max_error + 1


def plain_version(doc_id, text):
    drawn = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(drawn[i : i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted(x % (len(text) + 1) for x in h[:2])
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return "plain", None, None, text
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < 20:
        return "spm", a, b - a, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return "psm", a, b - a, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_cut_and_restored(spark):
    rng = random.Random(2)
    texts = [None, "", "a", "é", "<P", "ab<S>cd", "<M>", "<<P", "S><M", " \n "] + [mixed_text(rng, rng.randint(1, 9)) for _ in range(80)]
    rows = [(i, t, 0, "x") for i, t in enumerate(texts)] + [(None, "no id", 0, "x"), (3, "é", 0, "x"), (11, "x" * 300_000, 0, "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, n int, form string")
    out = fill_in_middle.fill_in_middle(df)
    got = out.withColumn("restored", fill_in_middle.restored(F.col("output"), F.col("form"))).collect()
    key = lambda row: tuple(map(str, row))
    expected = [(i, len(t or ""), *plain_version(i, t or ""), t or "") for i, t, _, _ in rows]
    assert sorted(map(tuple, got), key=key) == sorted(expected, key=key)
    assert {r["form"] for r in got} == {"plain", "psm", "spm"}
    assert fill_in_middle.fill_in_middle(df.limit(0)).count() == 0
