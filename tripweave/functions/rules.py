"""Row rules and derived labels used to split feeds into clean and reject rows.

A rule is a ``(reason_code, predicate)`` pair. A row violates a rule only when
the predicate is true; a NULL predicate passes, which is how NULL airports,
currencies and amounts stay clean.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripweave.functions.text import _col, is_blank

# Three upper-case ASCII letters and nothing else; a shape test, not a list of
# real currencies.
CURRENCY_CODE_SHAPE = r"\A[A-Z]{3}\z"

ONEWAY = "oneway"
ROUNDTRIP = "roundtrip"

Rule = tuple[str, Column]


def is_currency_code(c: Column | str) -> Column:
    """True for exactly three letters A-Z; NULL for NULL."""
    return _col(c).rlike(CURRENCY_CODE_SHAPE)


def invalid_code(c: Column | str) -> Column:
    """A present value that is not a currency code; NULL and valid codes pass."""
    return _col(c).isNotNull() & ~is_currency_code(c)


def direction_from_return(raw_return_text: Column | str) -> Column:
    """``oneway`` when the raw return text is NULL or blank, else ``roundtrip``.

    The raw text decides, so an unparseable return date still means a round trip.
    """
    return F.when(is_blank(raw_return_text), F.lit(ONEWAY)).otherwise(F.lit(ROUNDTRIP))


def direction_from_flag(flag: Column | str) -> Column:
    """``oneway`` when the flag is 1; anything else, NULL included, is ``roundtrip``."""
    return F.when(_col(flag) == 1, F.lit(ONEWAY)).otherwise(F.lit(ROUNDTRIP))


def first_failed_rule(rules: Sequence[Rule]) -> Column:
    """Reason code of the first rule whose predicate is true, else NULL."""
    expr = None
    for code, predicate in rules:
        expr = F.when(predicate, F.lit(code)) if expr is None else expr.when(predicate, F.lit(code))
    return expr if expr is not None else F.lit(None).cast("string")
