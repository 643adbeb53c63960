"""Text normalisation expressions.

Spark's ``trim`` strips only the ASCII space, while source feeds pad codes with
tabs and no-break spaces. Every trim in this library therefore strips the full
Unicode White_Space set at both ends with ``btrim``, which stays a native,
code-generated expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters: tab through carriage return, space,
# next line, no-break space, ogham space mark, en quad through hair space,
# line separator, paragraph separator, narrow no-break space, medium
# mathematical space and ideographic space.
UNICODE_WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_whitespace(c: Column | str) -> Column:
    """Strip Unicode white space from both ends; NULL stays NULL."""
    return F.btrim(_col(c), F.lit(UNICODE_WHITESPACE))


def normalize_code(c: Column | str) -> Column:
    """Trim and upper-case an airport, country, market or currency code."""
    return F.upper(trim_whitespace(c))


def normalize_label(c: Column | str) -> Column:
    """Trim and lower-case a free label such as a trip direction."""
    return F.lower(trim_whitespace(c))


def blank_to_null(c: Column | str) -> Column:
    """Trimmed text, or NULL when nothing is left."""
    return F.nullif(trim_whitespace(c), F.lit(""))


def is_blank(c: Column | str) -> Column:
    """True when the text is NULL or only white space."""
    return blank_to_null(c).isNull()
