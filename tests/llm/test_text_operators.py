"""Corpus operators on texts, against plain Python versions. All texts are made up for the tests."""

import random
import re
import time

import numpy as np
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F

from tripweave.llm import fingerprints, mixing, personal_data, shards, simhash, tokens, toxicity

ODD_TEXTS = [None, "", " ", "\t\n", "a", "a ", "  a", " ▁x ▁▁ y", "É é 😀 ß", "word " * 3, "x" * 5000, "one two three", "ONE two\nthree"]


def documents(spark, texts, sources=None):
    """Rows with ids from 0 and further columns whose names operators use inside."""
    sources = sources or [None] * len(texts)
    rows = [(i, t, s, "own", 7) for i, (t, s) in enumerate(zip(texts, sources))]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, ids string, print int")


def sentences(n, seed=1, words=60):
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(400)]
    return [" ".join(rng.choices(vocabulary, k=rng.randint(5, words))) for _ in range(n)]


def test_tokens_equal_the_library(spark):
    model = sentencepiece.SentencePieceProcessor(model_proto=tokens.read_model())
    texts = ODD_TEXTS + ODD_TEXTS[:5] + sentences(20)
    for row in tokens.tokenized(documents(spark, texts)).collect():
        expected = model.encode(texts[row["doc_id"]] or "")
        assert row["ids"] == expected
        assert row["decoded"] == model.decode(expected)
    assert tokens.tokenized(documents(spark, texts).limit(0)).count() == 0
    ids = documents(spark, texts).select("doc_id", tokens.encode(F.col("text"), tokens.read_model()).alias("ids"))
    for row in ids.select("doc_id", "ids", tokens.decode(F.col("ids"), tokens.read_model()).alias("decoded")).collect():
        assert row["ids"] == model.encode(texts[row["doc_id"]] or "") and row["decoded"] == model.decode(row["ids"])


def plain_simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    label = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i in range(len(prints)):
            for j in range(i):
                if (prints[i] ^ prints[j]).bit_count() <= 3 and label[i] != label[j]:
                    label[i] = label[j] = min(label[i], label[j])
                    changed = True
    return label


@pytest.mark.parametrize("frequent", [0, 3, 1000])
def test_simhash_groups_equal_brute_force(spark, monkeypatch, frequent):
    monkeypatch.setattr(simhash, "FREQUENT_PRINTS", frequent)
    base = sentences(12, words=400)
    near = [t + " end" for t in base] + [t.upper() for t in base[:4]]
    texts = ODD_TEXTS + base + near
    got = {r["doc_id"]: r for r in simhash.near_duplicate_groups(documents(spark, texts)).collect()}
    prints = [plain_simhash(t) for t in texts]
    assert [got[i]["print"] & (1 << 64) - 1 for i in range(len(texts))] == prints
    assert [got[i]["component_id"] for i in range(len(texts))] == plain_groups(prints)
    assert simhash.near_duplicate_groups(documents(spark, texts).limit(0)).count() == 0


@pytest.mark.parametrize("block_rows", [2, 5, 4096])
def test_close_fingerprints_are_linked_whatever_the_block_size(spark, block_rows):
    rng = random.Random(3)
    prints = {rng.getrandbits(63) for _ in range(20)}
    for one in list(prints)[:6]:
        for _ in range(8):  # a chain of close fingerprints
            one ^= 1 << rng.randrange(63) | 1 << rng.randrange(63)
            prints.add(one)
    prints = sorted(prints)
    links = simhash.linked_fingerprints(spark.createDataFrame([(p,) for p in prints], "print long"), block_rows=block_rows)
    groups = simhash.connected_components(links)
    got = {r["node"]: r["component"] for r in groups.collect()}
    expected = plain_groups(prints)
    assert [got.get(p, p) for p in prints] == [prints[i] for i in expected]


def test_mix_meets_its_targets(spark):
    texts = sentences(300, words=40) + [None, ""]
    names = ["b"] * 150 + ["a"] * 100 + [None] * 50 + ["c", "c"]
    rows = documents(spark, texts, names)
    got = mixing.mixture(rows, group_rows=16).collect()
    assert sorted(r["doc_id"] for r in got) == list(range(302))
    total = sum(r["size"] for r in got)
    targets = {r["source"]: r["target"] for r in got}
    assert sum(targets.values()) == pytest.approx(total) and targets["c"] == 0
    for source, target in targets.items():
        own = [r for r in got if r["source"] == source]
        assert target <= 3 * own[0]["source_size"] + 1e-6
        assert abs(sum(r["size"] * r["copies"] for r in own) - target) <= 40
        assert all(0 <= r["copies"] <= 3 for r in own)
    again = {r["doc_id"]: r["copies"] for r in mixing.mixture(rows.repartition(5), group_rows=16).collect()}
    assert again == {r["doc_id"]: r["copies"] for r in got}
    assert mixing.mixture(rows.limit(0)).count() == 0


def plain_targets(sizes, weights, max_copies):
    """Share words by weight; give sources that get too much their cap, and share the rest anew."""
    weight = {s: weights[i % len(weights)] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    targets, open_sources, left = {}, set(sizes), sum(sizes.values())
    while open_sources:
        level = left / sum(weight[s] for s in open_sources)
        full = {s for s in open_sources if level * weight[s] > max_copies * sizes[s]}
        if not full:
            return targets | {s: level * weight[s] for s in open_sources}
        targets |= {s: max_copies * sizes[s] for s in full}
        left -= sum(max_copies * sizes[s] for s in full)
        open_sources -= full
    return targets


@pytest.mark.parametrize("seed", range(4))
def test_targets_equal_sharing_step_by_step(spark, seed):
    rng = random.Random(seed)
    sizes = {name: rng.choice([0, 10, 500, 20_000, 300_000]) + rng.randrange(9) for name in rng.sample("abcdefgh", 6)} | {None: 70}
    rows = spark.createDataFrame([(s, n, 1) for s, n in sizes.items()], "source string, source_size long, n long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(rows).collect()}
    assert got == pytest.approx(plain_targets(sizes, mixing.WEIGHTS, mixing.MAX_COPIES))


@pytest.mark.parametrize("shards_wanted", [2, 3, 7])
def test_differencing_equals_combining_lists(shards_wanted):
    rng = random.Random(shards_wanted)
    sizes = [rng.randrange(1, 10**9) for _ in range(60)]
    parts = [[0] * (shards_wanted - 1) + [size] for size in sizes]
    while len(parts) > 1:
        parts.sort(key=lambda p: max(p) - min(p))
        a, b = parts.pop(), parts.pop()
        parts.append([x + y for x, y in zip(sorted(a), sorted(b, reverse=True))])
    got = [0] * shards_wanted
    for size, shard in zip(sizes, shards.difference(sizes, shards_wanted)):
        got[shard] += size
    assert sorted(got) == sorted(parts[0])


def test_slots_of_rows_that_share_an_id_are_counted_in_many_pieces(spark, monkeypatch):
    monkeypatch.setattr(shards, "NUMBERED_ROWS", 20)
    rows = documents(spark, sentences(300)).withColumn("doc_id", F.lit(None).cast("long"))
    got = shards.balanced_shards(rows, shards=2, bundles=16).collect()
    for shard in (0, 1):
        slots = sorted(r["slot"] for r in got if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert len(got) == 300


def test_shards_are_balanced_and_keep_equal_texts_together(spark):
    texts = sentences(400) + ["the same text"] * 30 + [None, ""]
    rows = documents(spark, texts)
    got = shards.balanced_shards(rows, shards=7, bundles=64).collect()
    sizes, slots, of_text = {}, {}, {}
    for r in got:
        assert r["size"] == len((texts[r["doc_id"]] or "").encode()) + 16
        sizes[r["shard"]] = sizes.get(r["shard"], 0) + r["size"]
        slots.setdefault(r["shard"], []).append(r["slot"])
        of_text.setdefault(texts[r["doc_id"]] or "", set()).add(r["shard"])
    assert len(got) == len(texts) and max(sizes.values()) - min(sizes.values()) < 100
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in of_text.values())
    assert shards.balanced_shards(rows.limit(0)).count() == 0


def test_unsampled_fingerprints_give_exact_likeness(spark):
    base = sentences(15)
    pairs = [(a, a[: len(a) * 2 // 3] + " " + b) for a, b in zip(base, base[1:])] + [(None, ""), ("a b", "a b"), ("a", None)]
    df = spark.createDataFrame(pairs, "one string, other string")
    df = fingerprints.with_sketch(fingerprints.with_sketch(df, "one", "x", scale=1), "other", "y", scale=1)
    for r in df.withColumn("near", fingerprints.likeness("x", "y")).withColumn("part", fingerprints.containment("x", "y")).collect():
        sets = []
        for text in (r["one"], r["other"]):
            words = (text or "").split()
            sets.append({tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set())
        a, b = sets
        assert r["near"] == pytest.approx(len(a & b) / len(a | b) if a | b else 1)
        assert r["part"] == pytest.approx(len(a & b) / len(a) if a else 1)


def test_sampled_fingerprints_keep_the_hashes_below_the_limit(spark):
    base = sentences(40, words=300)
    pairs = [(a, a[: len(a) * 2 // 3] + " " + b) for a, b in zip(base, base[1:])] + [(None, ""), ("a b", "a b")]
    df = spark.createDataFrame(pairs, "text string, other string").withColumn("fingerprint", F.lit(0))
    for text, name in (("text", "x"), ("other", "y")):
        df = fingerprints.with_sketch(fingerprints.with_sketch(df, text, name, scale=1), text, f"{name}_kept", scale=4)
    near = fingerprints.likeness("x_kept", "y_kept").alias("near")
    got = df.select("x", "y", fingerprints.fingerprint("x_kept").alias("fingerprint"), near).collect()
    assert len(got) == len(pairs) and fingerprints.with_sketch(df.limit(0), "text", "z").count() == 0

    def kept(hashes):
        return {h for h in hashes if h < (1 << 63) // 4} or set(hashes[:1])  # the smallest if all lie above

    for r in got:
        one, two = kept(r["x"]), kept(r["y"])
        assert r["fingerprint"] == "".join(f"{h:016X}" for h in sorted(one))
        assert r["near"] == pytest.approx(len(one & two) / len(one | two) if one | two else 1)


PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def plain_spans(text):
    found = [
        (m.start(), i, f"{kind}:{m.start()}:{m.end()}")
        for i, (kind, pattern) in enumerate(PLAIN.items())
        for m in re.finditer(pattern, text or "")
        if is_valid(kind, m.group())
    ]
    return ",".join(span for _, _, span in sorted(found))


def test_fixed_patterns_equal_plain_regular_expressions(spark):
    # Invented addresses and numbers.
    texts = ODD_TEXTS + [
        "a@b.c_x@d.ef a@b a@@b.co .@a-b.c-d.e.", "1.2.3.4.5.6.7.8.9 256.1.1.1 01.002.3.255 1.2.3", "9 " * 3000, "a" * 20000,
        "4111 1111 1111 1111", "4111-1111-1111-1112", "é😀 +1 (988) 555-2485 ++49.30.1234567-) +12 or a@b.co",
    ]
    rows = personal_data.personal_data(documents(spark, texts)).select("doc_id", personal_data.spans_text("base").alias("base"))
    assert {r["doc_id"]: r["base"] for r in rows.collect()} == {i: plain_spans(t) for i, t in enumerate(texts)}


def test_many_matches_in_one_text_take_time_in_proportion(spark):
    # Invented addresses, more than one chunk of them, some of which overlap other numbers.
    rng = random.Random(12)
    parts = ["a{}@b.co", "1.2.3.{}", "+1 988 555 24{} 1.2.3.{}", "é{}", "\n"]
    texts = ["".join(rng.choice(parts).replace("{}", str(i % 90 + 10)) + rng.choice([" ", "", ","]) for i in range(n)) for n in (130, 700, 5000)]
    rows = documents(spark, texts)
    got = personal_data.personal_data(rows).select("doc_id", personal_data.spans_text("base").alias("base"), "spans").collect()
    assert {r["doc_id"]: r["base"] for r in got} == {i: plain_spans(t) for i, t in enumerate(texts)}
    clean = {r["doc_id"]: r["text"] for r in personal_data.without_personal_data(rows).collect()}
    for r in got:
        expected, at = "", 0
        for s in r["spans"]:
            if s["start"] >= at:
                expected += texts[r["doc_id"]][at : s["start"]] + f"[{personal_data.KINDS[s['kind']].upper()}]"
            at = max(at, s["end"])
        assert clean[r["doc_id"]] == expected + texts[r["doc_id"]][at:]

    def seconds(matches):
        text = documents(spark, ["me@example.org, 10.1.2.3\n" * (matches // 2)])
        start = time.perf_counter()
        assert personal_data.without_personal_data(text).first()["text"].count("[IP]") == matches // 2
        return time.perf_counter() - start

    seconds(100)
    assert seconds(40_000) < 3 * seconds(20_000)


def test_context_reveals_identifiers_that_no_pattern_matches(spark):
    # Invented phone numbers: the last one lacks its country code.
    texts = [f"please call me at +1 (988) 555-24{i:02} soon" for i in range(20)] + ["please call me at 988 555 7777 soon", "in 1234567 cases"]
    got = {r["doc_id"]: r["text"] for r in personal_data.without_personal_data(documents(spark, texts)).collect()}
    assert got[0] == got[20] == "please call me at [PHONE] soon" and got[21] == texts[21]


def test_context_reveals_numbers_with_an_area_code_in_parentheses(spark):
    # Invented phone numbers: the last ones lack their country code.
    texts = [f"please call me at +1 (988) 555-24{i:02} soon" for i in range(20)]
    texts += ["please call me at (988) 555-2485 soon", "please call me at 0 (988) 555 2486", "call me at (5551234567)"]
    got = {r["doc_id"]: r["text"] for r in personal_data.without_personal_data(documents(spark, texts)).collect()}
    assert got[20] == "please call me at [PHONE] soon" and got[21] == "please call me at [PHONE]"


def test_context_reveals_identifiers_over_any_number_of_patterns(spark):
    # Invented numbers: each word shares some with the next one, which has a fifth as many new ones.
    texts = [f"alpha +1988555{i:04}" for i in range(250)] + [f"alpha 70000{i:04}" for i in range(50)]
    texts += [f"bravo 70000{i:04}" for i in range(50)] + [f"bravo 71000{i:04}" for i in range(10)]
    texts += [f"delta 71000{i:04}" for i in range(10)] + [f"delta 72000{i:04}" for i in range(2)]
    got = [r["text"] for r in personal_data.without_personal_data(documents(spark, texts)).collect()]
    assert set(got) == {"alpha [PHONE]", "bravo [PHONE]", "delta [PHONE]"}


def test_context_spans_earlier_numbers_and_single_words(spark):
    # Invented phone numbers in contact blocks, lists and at the start of a text.
    texts = [f"office phone +1 (988) 555-24{i:02} fax +1 (988) 555-34{i:02}" for i in range(20)]
    texts += ["call us by phone 5551234567 fax 5551234568", "fax 5551234569", "our fax\n5551234560\n5551234561\n5551234562"]
    got = {r["doc_id"]: r["text"] for r in personal_data.without_personal_data(documents(spark, texts)).collect()}
    assert got[20] == "call us by phone [PHONE] fax [PHONE]" and got[21] == "fax [PHONE]"
    assert got[22] == "our fax\n[PHONE]\n[PHONE]\n[PHONE]"


def test_log_odds_equal_a_sum_over_all_pairs():
    rng = np.random.default_rng(4)
    weights, vectors = rng.normal(size=9), rng.normal(size=(9, toxicity.FACTORS))
    machine = toxicity.FactorizationMachine({}, 0.3, weights, vectors)
    rows = [[], [4], [0, 8], [1, 2, 3, 5, 7], list(range(9))]
    expected = [
        0.3 + sum(weights[i] for i in row) + sum(vectors[i] @ vectors[j] for i in row for j in row if i < j) for row in rows
    ]
    assert machine.margins(rows) == pytest.approx(expected)


def test_toxicity_learns_pairs_that_single_terms_do_not_tell(spark):
    # Invented words: only the insult together with the group is toxic.
    rng = random.Random(5)
    texts, labels = [], []
    for i in range(1200):
        insult, group = i % 2, i // 2 % 2
        words = rng.choices(["plain", "usual", "text", "here"], k=6) + ["zorgish"] * insult + ["quibblers"] * group
        rng.shuffle(words)
        texts.append(" ".join(words))
        labels.append((i, insult & group))
    rows = documents(spark, texts + [None, ""])
    machine = toxicity.fit_toxicity(rows, spark.createDataFrame(labels, "doc_id long, toxic int"))
    scores = {r["doc_id"]: r["score"] for r in toxicity.toxicity_scores(rows, machine).collect()}
    held_out = {r[0] for r in rows.where(toxicity.held_out(F.col("doc_id"))).select("doc_id").collect()}
    right = [(scores[i] >= toxicity.REJECT_AT) == bool(toxic) for i, toxic in labels if i in held_out]
    assert len(right) > 300 and np.mean(right) > 0.97
    assert scores[1200] == scores[1201] < toxicity.REJECT_AT
    nothing = toxicity.fit_toxicity(rows, spark.createDataFrame([], "doc_id long, toxic int"))
    assert {r["score"] for r in toxicity.toxicity_scores(rows, nothing).collect()} == {0.0}


def test_toxicity_learns_pairs_of_terms_that_clean_texts_also_use(spark):
    # Invented words: one insult is toxic alone, the other only together with the group.
    rng = random.Random(6)
    added = [["zorgish", "quibblers"], ["blarg"], ["zorgish"], ["zorgish"], ["quibblers"], ["quibblers"], [], [], [], []]
    texts = []
    for i in range(3000):
        words = rng.choices(["plain", "usual", "text", "here"], k=6) + added[i % 10]
        rng.shuffle(words)
        texts.append(" ".join(words))
    rows = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 10 < 2)) for i in range(3000)], "doc_id long, toxic int")
    machine = toxicity.fit_toxicity(rows, labels)
    held_out = rows.where(toxicity.held_out(F.col("doc_id")))
    scores = [(r["doc_id"] % 10, r["score"]) for r in toxicity.toxicity_scores(held_out, machine).collect()]
    assert {kind for kind, score in scores if score >= toxicity.REJECT_AT} == {0, 1}
    assert np.mean([(score >= toxicity.REJECT_AT) == (kind < 2) for kind, score in scores]) > 0.97
