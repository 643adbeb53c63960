"""Main text of web pages by the distribution of text over their lines.

Markup is stripped, one line per block of the page; text in menus, forms, notices
and the like leaves an empty line. The article shows as a stretch where the text
lengths, summed over a sliding window of lines, surge and later dive to nothing;
the lines between the first surge and the last dive are kept. What a page says
about its own parts sets how much each line weighs in these sums.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripweave.sources.catalog import read_table

# Lines summed at each point, and the sum at which an article begins on a page
# that does not declare where its article is.
WINDOW_LINES = 3
SURGE_CHARS = 80

BLOCK_TAGS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol option p pre section select summary table "
    "tbody td tfoot th thead title tr ul".split()
)
# Elements that never hold article text.
SKIPPED_TAGS = frozenset(
    "applet aside audio button canvas datalist dialog footer form head iframe input label menu nav noscript object "
    "select svg template textarea title video".split()
)
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that end where the next of their kind begins; a paragraph ends at any block.
UNCLOSED_TAGS = frozenset("p li dt dd option tr td th".split())
SKIPPED_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split()
)
# Parts of class names and ids that mark other things than the article.
SKIPPED_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments commentlist "
    "consent cookie cookies disclaimer disqus footer gdpr header masthead menu modal nav navbar navigation newsletter "
    "notice notices notification pagination popup promo promoted promotion recommended related reply replies respond "
    "share sharing sidebar signup skip social sponsor sponsored subscribe subscription teaser toolbar widget".split()
)

# Those that mark what readers wrote.
REPLY_NAMES = frozenset("comment comments commentlist disqus replies reply respond".split())
# Those that themes also give to wrappers of article text; the amount of text in them decides.
LAYOUT_NAMES = frozenset("banner header promo social teaser widget".split())
# A class name that starts so tells what else is on the page: "has-sidebar".
TELLING_STARTS = frozenset("has no with without".split())

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style)\b.*?(?:</\1\s*>|\Z)|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>",
    re.I | re.S,
)
_ATTRIBUTE = re.compile(r"\b(class|id|role|hidden|aria-hidden)\b(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?", re.I)
_NAME = re.compile(r"[a-z]+")
_CAMEL = re.compile(r"(?<=[a-z])(?=[A-Z])")


@dataclass(frozen=True)
class Area:
    """Where a line stands: in the page at large, in its ``main`` element or in one of its articles.

    ``aside`` counts the elements around it whose names mark other things than
    the article; ``reply`` tells whether one of them is for readers' comments.
    """

    tag: str = ""
    number: int = 0
    aside: int = 0
    reply: bool = False


@dataclass
class Line:
    text: str
    area: Area


@dataclass
class Open:
    """An open element that matters: whether it is skipped, for which names if only for them, and what is around it."""

    tag: str
    skipped: bool
    names: set[str]
    around: Area
    lifted: int = 0


def _names(value: str) -> set[str]:
    """Words of class names or an id, without names that tell what else is on the page."""
    words = [_NAME.findall(_CAMEL.sub("-", name).lower()) for name in value.split()]
    return {w for name in words if name and name[0] not in TELLING_STARTS for w in name}


def _is_skipped(tag: str, attributes: str, in_article: bool, layout: frozenset[str]) -> bool | set[str]:
    """Whether an element is skipped; the names that say so if nothing else does."""
    if tag in SKIPPED_TAGS or (tag == "header" and not in_article):
        return True
    found: set[str] = set()
    for name, double, single, bare in _ATTRIBUTE.findall(attributes) if attributes else ():
        name, value = name.lower(), double or single or bare
        if name == "hidden" or (name == "aria-hidden" and value.lower() == "true"):
            return True
        if name == "role" and value.lower() in SKIPPED_ROLES:
            return True
        if name in ("class", "id") and tag not in ("html", "body", "article", "main"):
            found |= _names(value) & SKIPPED_NAMES - layout - ({"header"} if in_article else set())
    return (tag == "article" and in_article) or found


def page_lines(page: str, layout: frozenset[str] = frozenset()) -> tuple[list[Line], Counter[frozenset[str]]]:
    """One line per block, and how much text was skipped only for each set of names that wrappers of articles also have.

    Blocks that are empty or skipped leave an empty line. A nested article is a
    reader's comment. Names in ``layout`` say nothing on this page.
    """
    lines: list[Line] = []
    hidden: Counter[frozenset[str]] = Counter()
    parts: list[str] = []
    stack: list[Open] = []
    area, areas, skipping, at = Area(), 0, 0, 0
    opened = ""  # the block whose start tag was the last tag of a block

    def end_line(is_block: bool) -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text or is_block:
            lines.append(Line(text, area))
        parts.clear()

    def close() -> str:
        nonlocal area, skipping
        element = stack.pop()
        area = element.around
        skipping += element.lifted - element.skipped
        return element.tag

    for token in _TOKEN.finditer(page):
        if token.start() > at:
            if not skipping:
                parts.append(page[at : token.start()])
            elif all(e.names and e.names <= LAYOUT_NAMES for e in stack if e.skipped):
                names = frozenset().union(*[e.names for e in stack if e.skipped])
                hidden[names] += len(" ".join(page[at : token.start()].split()))
        at = token.end()
        if not token[3]:
            continue
        tag = token[3].lower()
        if tag in BLOCK_TAGS:
            end_line(skipping > 0 or bool(token[2]) and opened == tag)
            opened = "" if token[2] else tag
        elif tag == "br" and not skipping:
            parts.append(" ")
        if token[2]:
            if any(element.tag == tag for element in stack):
                while close() != tag:
                    pass
        elif tag not in VOID_TAGS and not token[4].endswith("/"):
            while stack and (stack[-1].tag == tag in UNCLOSED_TAGS or stack[-1].tag == "p" and tag in BLOCK_TAGS):
                close()
            if tag in ("article", "main") and area.tag != "article":
                for element in stack:  # some sites wrap the whole page in a form
                    if element.tag == "form":
                        skipping -= element.skipped
                        element.skipped = False
            reason = _is_skipped(tag, token[4], area.tag == "article", layout)
            skipped, names = bool(reason), reason if isinstance(reason, set) else set()
            lifted = 0
            if tag in ("article", "main") and area.tag != "article" and all(e.names for e in stack if e.skipped):
                lifted, skipping = skipping, 0  # names may mark a wrapper of the whole page
            if skipped or tag in BLOCK_TAGS - UNCLOSED_TAGS:
                stack.append(Open(tag, skipped, names, area, lifted))
            skipping += skipped
            if tag in ("article", "main") and not skipping:
                areas += 1
                around = [e.names for e in stack if e.names]
                area = Area(tag, areas, len(around), any(n & REPLY_NAMES for n in around))
    if not skipping:
        parts.append(page[at:])
    end_line(False)
    return lines, hidden


def dense_stretches(lengths: list[int], surge: int, window: int = WINDOW_LINES) -> list[tuple[int, int]]:
    """Stretches from a surge, where a window's text reaches ``surge``, to the dive, where a window is empty."""
    sums = [sum(lengths[i : i + window]) for i in range(len(lengths))]
    stretches, start = [], None
    for i, total in enumerate(sums):
        if start is None and total >= surge and lengths[i]:
            start = i
        elif start is not None and total == 0:
            stretches.append((start, i))
            start = None
    if start is not None:
        stretches.append((start, len(lengths)))
    return stretches


def _line_length(lengths: list[int]) -> float:
    return sum(lengths) / max(1, sum(map(bool, lengths)))


def declared_areas(lines: list[Line]) -> set[Area]:
    """The article and main areas that hold the page's article; none if the page does not say where it is.

    The longest area is taken, however short its lines. Others hold further
    parts of it if they surge too and their lines are at least half as long on
    average; teasers and captions are not.
    """
    areas: dict[Area, list[int]] = {}
    for line in lines:
        areas.setdefault(line.area, []).append(len(line.text))
    # An area within an element named for other things counts if it outweighs the page around that element.
    page = sum(areas.get(Area(), ()))
    filled = {a: n for a, n in areas.items() if a.tag and sum(n) > (page if a.aside else 0)}
    if not filled:
        return set()
    chosen = max(filled, key=lambda a: (not a.reply, sum(filled[a])))
    least = _line_length(filled[chosen]) / 2
    return {chosen} | {
        a for a, n in filled.items()
        if a.aside <= chosen.aside and _line_length(n) >= least and dense_stretches(n, SURGE_CHARS)
    }


def line_weights(lines: list[Line]) -> list[int]:
    """How much a character of each line counts.

    On a page that declares its article, the article's lines are heavy enough to
    surge however short they are, and others count nothing. On other pages all
    lines count alike but for those in elements named for other things.
    """
    declared = declared_areas(lines)
    if declared:
        return [SURGE_CHARS * (line.area in declared) for line in lines]
    return [int(not line.area.aside) for line in lines]


def surging_text(lines: list[Line]) -> str:
    """The lines that count between the first surge and the last dive."""
    lengths = [len(line.text) * weight for line, weight in zip(lines, line_weights(lines))]
    surge = SURGE_CHARS if any(sum(lengths[i : i + WINDOW_LINES]) >= SURGE_CHARS for i in range(len(lengths))) else 1
    stretches = dense_stretches(lengths, surge)
    if not stretches:
        return ""
    return "\n".join(lines[i].text for i in range(stretches[0][0], stretches[-1][1]) if lengths[i])


def main_text(page: str) -> str:
    """Blocks of a page's article, one per line; an empty text if there is none.

    If elements of one layout name hold more text than is found without them,
    the name belongs to the article's own markup on this page and is ignored.
    """
    layout: frozenset[str] = frozenset()
    while True:
        lines, hidden = page_lines(page, layout)
        text = surging_text(lines)
        names, size = max(hidden.items(), key=lambda item: item[1], default=(layout, 0))
        if size <= len(text):
            return text
        layout |= names


def extracted(page: Column) -> Column:
    """``main_text`` of a column of whole pages; NULL reads as an empty page."""

    @F.arrow_udf("string")
    def of_batch(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(p) for p in pages.to_pylist()], pa.string())

    return of_batch(F.coalesce(page, F.lit("")))


def page_texts(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` per row; pages without an article have an empty text.

    Repeated rows stay repeated; other columns are ignored.
    """
    return pages.select("page_id", "url", extracted(F.col("html")).alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def page_texts_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Main text of every web page, as corpus documents."""
    return page_texts(read_table(spark, source_dir, "pages"))
