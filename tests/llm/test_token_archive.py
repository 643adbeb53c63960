"""Token archives against the tokenizer itself and plain versions. All texts are made up for the tests."""

import random

import numpy as np
import pytest

from tripweave.llm import token_archive

ODD_TEXTS = [
    None, "", " ", "\t\n\r", "a", "It's I'LL 'sx a's.'s d'é", "É́ e\u0301. A\u030a, \u0130I ß ΣΑΣ ﬁ Å", "a\x1cb\u00a0c\u2028d\x85e",
    "<|endoftext|> <|EndOfText|> x<|startoftext|>y", "漢字,かな 12½² x_y __ a__b", "a.,b $$$ d$$$", "😀!😀 don't!'t", "ab\u0338<\u0338 =",
]


def texts():
    rng = random.Random(8)
    signs = ["a", "B", "é", "É", "'", "s", "t", ".", ",", "<", "|", "1", " ", "\n", "\u0301", "漢", "_", "$", "\u00a0"]
    return ODD_TEXTS + ["".join(rng.choices(signs, k=rng.randint(1, 40))) for _ in range(400)] + ["word " * 2000]


def test_archive_holds_the_library_ids_in_order(spark, scratch_dir):
    tokenizer = token_archive.load_tokenizer(token_archive.read_tokenizer())
    rows = [(i * 7 % 1000, t, 3, "x") for i, t in enumerate(texts())] + [(None, "no id", 3, "x"), (7, "again", 3, "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, start int, ids string").repartition(5)
    files = token_archive.write_token_archive(df, f"file://{scratch_dir}/ids")
    got = token_archive.read_token_archive(files).collect()
    expected = sorted((d is not None, d or 0, tokenizer.encode(t or "", add_special_tokens=False).ids + [1]) for d, t, _, _ in rows)
    found = sorted((r["doc_id"] is not None, r["doc_id"] or 0, np.frombuffer(r["ids"], "<u4").tolist()) for r in got)
    assert found == expected
    place = 0
    for row in sorted(got, key=lambda r: r["start"]):
        assert row["start"] == place
        place += row["n_tokens"]
    in_order = [r["doc_id"] for r in sorted(got, key=lambda r: r["start"])]
    assert in_order == sorted(in_order, key=lambda d: (d is not None, d or 0))
    source = token_archive.ArchiveReader(files.orderBy("start").first()["file"])
    whole = source.ids(0, int(source.ends[-1]))
    for start, end in [(0, 1), (700, 701), (511, 1025), (5, 5), (600, len(whole))]:
        assert (source.ids(start, end) == whole[start:end]).all()
    empty = token_archive.write_token_archive(df.limit(0), f"file://{scratch_dir}/none")
    assert token_archive.read_token_archive(empty).count() == 0


def plain_lengths(counts, longest):
    """Cheapest lengths by trying all that fill the code, for few ids."""
    best = None

    def extend(lengths, room):
        nonlocal best
        left = len(counts) - len(lengths)
        if not left:
            cost = sum(c * n for c, n in zip(counts, lengths))
            best = cost if best is None else min(best, cost)
            return
        for n in range(1, longest + 1):
            if 2 ** (longest - n) + left - 1 <= room:
                extend([*lengths, n], room - 2 ** (longest - n))

    extend([], 2**longest)
    return best


@pytest.mark.parametrize("counts", [[5], [1, 1], [1, 1, 2, 3, 5, 8], [100, 1, 1, 1, 1], [7, 7, 7, 7, 7]])
@pytest.mark.parametrize("longest", [3, 5])
def test_code_lengths_are_the_cheapest_within_the_limit(counts, longest):
    lengths = token_archive.code_lengths(np.array([0, *counts]), longest)
    assert lengths[0] == 0 and lengths.max() <= longest
    assert sum(2.0 ** -int(n) for n in lengths[1:]) <= 1
    assert (lengths[1:] * np.array(counts)).sum() == plain_lengths(counts, longest)


def test_any_ids_decode_to_themselves():
    rng = np.random.default_rng(1)
    for size in (1, 2, 300, 5000):
        ids = (rng.random(20_000) ** 6 * size).astype(np.int64)
        code = token_archive.Code(token_archive.code_lengths(np.bincount(ids, minlength=size)))
        ends = np.unique(np.append(rng.integers(1, len(ids), 50), len(ids)))
        data, places = code.encode(ids, ends)
        starts = token_archive.block_starts(ends)
        assert (code.decode(data, places[starts], np.diff(np.append(starts, len(ids)))) == ids).all()
