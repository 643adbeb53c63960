"""Personal data in whole texts: fixed patterns, and more found from their context.

E-mail addresses, IP addresses, card numbers and phone numbers that match their
pattern are the seeds. The words before a seed form a lexical pattern. Patterns
and the identifier-like strings they precede make up a graph, which is scored in
rounds: a pattern is as good as the share of its strings known to be of one kind,
and a string that a good pattern precedes becomes known too, which lets it vouch
for further patterns, until a round neither finds more strings nor makes known ones surer.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripweave.llm.storage import materialized
from tripweave.sources.catalog import read_table

KINDS = ("email", "ip", "card", "phone")

# Possessive repeats and look-behinds keep the search linear in long runs; they
# match the same strings as the plain patterns.
SEARCHES = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9]){11,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# Strings that may be identifiers: up to four capitals and at least six digits, of
# which up to five at a time may stand in parentheses, as area codes do.
_OPENING = r"\((?=[0-9]{1,5}\)[ ./-]?[0-9])"
_CLOSING = r"(?<=\([0-9]{1,5})\)"
CANDIDATE = (
    rf"(?:{_OPENING}|(?<![A-Za-z0-9])[A-Z]{{0,4}})[0-9]"
    rf"(?:(?:[ ./-]?{_OPENING}|{_CLOSING}[ ./-]?|[ ./-])?[0-9]){{5,}}+(?![A-Za-z0-9@])"
)

_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_BEFORE_CHARS = 80

# Different known strings that a pattern needs, and the share of its strings they must make up.
MIN_SUPPORT = 5
MIN_CONFIDENCE = 0.8

# Arrays are worked through in chunks of this many items.
CHUNK_ITEMS = 128

_SPAN = "array<struct<start:int,kind:int,end:int,value:string,before:string>>"


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once, also where ``body`` uses it for every item of an array."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def chunked(items: Column) -> Column:
    """``items`` as an array of arrays of at most ``CHUNK_ITEMS``."""

    def cut(items: Column) -> Column:
        firsts = F.when(F.size(items) > 0, F.sequence(F.lit(1), F.size(items), F.lit(CHUNK_ITEMS)))
        return F.coalesce(F.transform(firsts, lambda first: F.slice(items, first, F.lit(CHUNK_ITEMS))), F.array())

    return bound(items, cut)


def running(items: Column, start: Column, step: Callable[[Column, Column], Column]) -> Column:
    """The state after each item, where ``step`` makes a state from the one before and an item.

    Spark copies a state at every step, so one that gathers all results would
    take time with the square of their number. Here only chunks gather them.
    """
    last = lambda states: F.element_at(states, -1)

    def states_of(chunks: Column) -> Column:
        begins = F.aggregate(chunks, F.array(start), lambda states, chunk: F.concat(states, F.array(F.aggregate(chunk, last(states), step))))
        within = lambda chunk, begin: F.slice(
            F.aggregate(chunk, F.array(begin), lambda states, item: F.concat(states, F.array(step(last(states), item)))), F.lit(2), F.size(chunk)
        )
        return F.flatten(F.zip_with(chunks, F.slice(begins, F.lit(1), F.size(chunks)), within))

    return bound(chunked(items), states_of)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid_spans(kind: str) -> Column:
    return F.filter(kind, lambda s: _valid(kind, s["value"]))


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")
    if kind == "card":
        return F.length(_digits(value)).between(12, 19) & F.call_function("luhn_check", _digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def _with_matches(rows: DataFrame, name: str, pattern: str, kind: int, needs: str | None = None) -> DataFrame:
    """``rows`` with the spans of all matches of ``pattern`` in column ``text`` as column ``name``.

    The texts between matches come from splitting at the same pattern, so
    running lengths give each match's place in code points. ``before`` is the
    end of all text before a match without earlier matches, so that the numbers
    of a list share the words above it.
    """
    found = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    rows = rows.withColumn("_found", F.when(F.contains("text", F.lit(needs)), found) if needs else found)
    gaps = F.transform(
        F.split("text", pattern, -1), lambda g: F.struct(F.length(g).alias("gap"), F.substring(g, -_BEFORE_CHARS, _BEFORE_CHARS).alias("before"))
    )

    def step(state: Column, item: Column) -> Column:
        joined = F.substring(F.concat(state["before"], F.lit(" "), item["g"]["before"]), -_BEFORE_CHARS, _BEFORE_CHARS)
        before = F.when(item["g"]["before"].rlike(r"\p{L}"), joined).otherwise(state["before"])
        return F.struct((state["end"] + item["g"]["gap"] + F.length(item["value"])).alias("end"), before.alias("before"))

    def span(item: Column, state: Column) -> Column:
        start = state["end"] - F.length(item["value"])
        return F.struct(
            start.alias("start"), F.lit(kind).alias("kind"), state["end"].alias("end"), item["value"].alias("value"), state["before"].alias("before")
        )

    pairs = F.slice(F.zip_with(gaps, "_found", lambda g, v: F.struct(g.alias("g"), v.alias("value"))), F.lit(1), F.size("_found"))
    rows = rows.withColumn("_pairs", F.when(F.size("_found") > 0, pairs))
    ends = running(F.col("_pairs"), F.struct(F.lit(0).alias("end"), F.lit("").alias("before")), step)
    spans = F.when(F.size("_found") > 0, F.zip_with("_pairs", ends, span)).otherwise(F.array().cast(_SPAN))
    return rows.withColumn(name, spans).drop("_found", "_pairs")


def without_overlaps(others: str, base: str) -> Column:
    """The spans in ``others`` that share no character with one in ``base``; those of ``others`` have the largest kind."""
    known = lambda s: s["kind"] < len(KINDS)
    spans = F.sort_array(F.concat(base, others))
    reach = running(spans, F.lit(0), lambda end, s: F.when(known(s), F.greatest(end, s["end"])).otherwise(end))
    following = running(F.reverse(spans), F.lit(2**31 - 1), lambda start, s: F.when(known(s), s["start"]).otherwise(start))
    marked = F.zip_with(F.zip_with(spans, reach, lambda s, end: F.struct(s.alias("s"), end.alias("end"))), F.reverse(following), lambda s, start: F.when(
        ~known(s["s"]) & (s["end"] <= s["s"]["start"]) & (start >= s["s"]["end"]), s["s"]
    ))
    free = F.filter(marked, lambda s: s.isNotNull())
    return F.when((F.size(base) > 0) & (F.size(others) > 0), free).otherwise(F.col(others))


def matched_spans(documents: DataFrame) -> DataFrame:
    """``doc_id, content, base, others`` per row: spans of the fixed patterns, and of other identifier-like strings."""
    text = F.coalesce("text", F.lit(""))
    rows = documents.select("doc_id", text.alias("text"), F.xxhash64(text).alias("content"))
    for i, kind in enumerate(KINDS):
        rows = _with_matches(rows, kind, SEARCHES[kind], i, {"email": "@", "phone": "+"}.get(kind))
    rows = _with_matches(rows, "others", CANDIDATE, len(KINDS))
    rows = rows.select("doc_id", "content", F.sort_array(F.concat(*map(_valid_spans, KINDS))).alias("base"), "others")
    return rows.select("doc_id", "content", "base", without_overlaps("others", "base").alias("others"))


def _normal(value: Column) -> Column:
    return F.lower(F.regexp_replace(value, r"[ ()./-]", ""))


def discovered(spans: DataFrame) -> DataFrame:
    """``value, kind`` of identifier-like strings that confident patterns precede."""
    # Words with digits or an @ are other identifiers, which no two contexts share.
    words = F.filter(F.split(F.lower("before"), r"\s+"), lambda w: w.rlike(r"^[^0-9@]*\p{L}[^0-9@]*$"))
    last = [F.when(F.size(words) >= n, F.array_join(F.slice(words, -n, n), " ")) for n in (1, 2)]
    links = materialized(
        spans.select(F.explode(F.concat("base", "others")).alias("s")).select(
            _normal(F.col("s.value")).alias("value"), F.col("s.kind").alias("kind"), F.col("s.before").alias("before")
        )
        .select("value", "kind", F.explode(F.array(*last)).alias("pattern"))
        .where(F.col("pattern").isNotNull())
        .distinct(),
        "identifiers",
    )
    seeds = links.where(F.col("kind") < len(KINDS)).select("value", "kind").distinct().withColumn("sure", F.lit(1.0))
    strings = links.select("pattern", "value").distinct()
    totals = strings.groupBy("pattern").agg(F.count(F.lit(1)).alias("strings"))
    open_strings = links.where(F.col("kind") == len(KINDS)).select("pattern", "value")
    known, most = seeds, 0
    while True:
        confident = (
            strings.join(known, "value")
            .groupBy("pattern", "kind")
            .agg(F.sum("sure").alias("support"))
            .where(F.col("support") >= MIN_SUPPORT)
            .join(totals, "pattern")
            .select("pattern", "kind", (F.col("support") / F.col("strings")).alias("sure"))
            .where(F.col("sure") >= MIN_CONFIDENCE)
        )
        best = F.max(F.struct("sure", (-F.col("kind")).alias("order"))).alias("best")
        found = materialized(
            open_strings.join(confident, "pattern").groupBy("value").agg(best)
            .select("value", (-F.col("best.order")).cast("int").alias("kind"), F.col("best.sure").alias("sure")),
            "identifiers",
        )
        # In thousandths, the sum has to end growing: each string counts up to 1000.
        total = found.agg(F.sum(F.floor(F.col("sure") * 1000))).first()[0] or 0
        if total <= most:
            return found.select("value", "kind")
        most = total
        known = seeds.unionByName(found.join(seeds, "value", "left_anti"))


def personal_data(documents: DataFrame) -> DataFrame:
    """``doc_id, content, base, spans`` per row; spans are ``start, kind, end`` with ends exclusive, in code points.

    ``base`` holds the matches of the fixed patterns, ``spans`` those and the
    strings found from context, ordered by start and kind; ``content`` is a hash
    of the text. NULL and empty texts have none. Repeated rows stay repeated;
    other columns are ignored.
    """
    rows = materialized(matched_spans(documents), "identifiers")
    named = discovered(rows)
    others = rows.where(F.size("others") > 0).select("doc_id", "content", F.explode("others").alias("s"))
    more = (
        others.select("doc_id", "content", "s.start", "s.end", _normal(F.col("s.value")).alias("value"))
        .distinct()
        .join(named, "value")
        .groupBy(F.col("doc_id").alias("more_id"), F.col("content").alias("more_content"))
        .agg(F.collect_list(F.struct("start", "kind", "end")).alias("more"))
    )
    bare = F.transform("base", lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    same = F.col("doc_id").eqNullSafe(F.col("more_id")) & (F.col("content") == F.col("more_content"))
    return rows.join(more, same, "left").select(
        "doc_id", "content", bare.alias("base"), F.sort_array(F.concat(bare, F.coalesce("more", F.array().cast("array<struct<start:int,kind:int,end:int>>")))).alias("spans")
    )


def spans_text(spans: str) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    kind = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kind, s["kind"]), s["start"], s["end"])), ",")


def masked(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in brackets; overlapping spans are covered by the first."""
    labels = F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])
    ends = running(spans, F.lit(0), lambda end, s: F.greatest(end, s["end"]))
    # Where the text before each span begins: after all spans before it.
    begins = F.slice(F.concat(F.array(F.lit(0)), ends), F.lit(1), F.size(spans))
    places = F.filter(
        F.zip_with(spans, begins, lambda s, begin: F.struct(begin.alias("begin"), s["start"].alias("start"), s["kind"].alias("kind"))),
        lambda p: p["start"] >= p["begin"],
    )
    # Finding a place takes time with the text before it, so each chunk of spans gets its stretch of the text first.
    first, last = lambda chunk: F.get(chunk, F.lit(0))["begin"], lambda chunk: F.element_at(chunk, -1)["start"]
    stretches = F.transform(chunked(places), lambda chunk: F.struct(
        chunk.alias("places"), first(chunk).alias("at"), F.substring(text, first(chunk) + 1, last(chunk) - first(chunk)).alias("text")
    ))
    parts = F.transform(stretches, lambda part: F.array_join(F.transform(part["places"], lambda p: F.concat(
        F.substring(part["text"], p["begin"] - part["at"] + 1, p["start"] - p["begin"]), F.get(labels, p["kind"])
    )), ""))
    return F.concat(F.array_join(parts, ""), F.substring(text, F.coalesce(F.array_max(ends), F.lit(0)) + 1, F.length(text)))


def without_personal_data(documents: DataFrame) -> DataFrame:
    """``documents`` with personal data in ``text`` masked; rows without any are returned as they are."""
    found = personal_data(documents).where(F.size("spans") > 0)
    spans = found.select(F.col("doc_id").alias("found_id"), F.col("content").alias("found_content"), "spans").dropDuplicates(["found_id", "found_content"])
    rows = documents.alias("documents")
    same = F.col("documents.doc_id").eqNullSafe(F.col("found_id")) & (F.xxhash64("documents.text") == F.col("found_content"))
    text = F.col("documents.text")
    clean = F.when(F.col("found_content").isNotNull(), masked(text, F.col("spans"))).otherwise(text)
    return rows.join(spans.alias("found"), same, "left").select(
        *[clean.alias(c) if c == "text" else F.col(f"documents.`{c}`") for c in documents.columns]
    )


def personal_data_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and places of personal data in every document, for masking and for audits."""
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [
        (F.size(kinds) - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{kind}") for i, kind in enumerate(KINDS)
    ]
    return personal_data(read_table(spark, source_dir, "documents")).select(
        "doc_id", *counts, F.sha2(spans_text("base"), 256).alias("base_sha256"), spans_text("spans").alias("spans")
    )
