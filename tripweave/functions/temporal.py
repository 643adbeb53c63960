"""Date and time expressions that do not depend on the session time zone.

Raw feeds carry dates as text and instants as epoch nanoseconds. Parsing is
strict (Spark's own date cast also accepts ``2024``, ``2024-01`` and trailing
junk), and nanoseconds are converted with exact integer arithmetic so no
value drifts by a microsecond through a double division.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripweave.functions.text import _col, blank_to_null, trim_whitespace

# A calendar date written year-month-day with a four-digit year other than
# 0000 and one- or two-digit month and day.
DATE_SHAPE = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
# The same shape with month and day both written with two digits.
PADDED_DATE_SHAPE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
# The shape without the year-0000 exclusion, to tell impossible dates apart.
ANY_YEAR_DATE_SHAPE = r"\A[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def safe_date(c: Column | str) -> Column:
    """Parse ``YYYY-M(M)-D(D)`` text into a date, or NULL when it is not a real date."""
    text = blank_to_null(c)
    return F.when(text.rlike(DATE_SHAPE), text.try_cast("date"))


def date_text_class(c: Column | str) -> Column:
    """Classify raw date text: null, blank, padded, unpadded, impossible or other."""
    raw = _col(c)
    text = trim_whitespace(raw)
    parsed = F.when(text.rlike(ANY_YEAR_DATE_SHAPE), text.try_cast("date"))
    real = parsed.isNotNull() & ~text.startswith("0000")
    return (
        F.when(raw.isNull(), F.lit("null"))
        .when(text == "", F.lit("blank"))
        .when(text.rlike(ANY_YEAR_DATE_SHAPE) & real & text.rlike(PADDED_DATE_SHAPE), F.lit("padded"))
        .when(text.rlike(ANY_YEAR_DATE_SHAPE) & real, F.lit("unpadded"))
        .when(text.rlike(ANY_YEAR_DATE_SHAPE), F.lit("impossible"))
        .otherwise(F.lit("other"))
    )


def nanos_to_micros(c: Column | str) -> Column:
    """Epoch nanoseconds to epoch microseconds, rounding half away from zero, exactly."""
    n = _col(c).cast("long")
    r = F.pmod(n, F.lit(1000))
    floor = F.call_function("div", n - r, F.lit(1000))
    # pmod keeps the remainder in 0..999, so ``floor`` rounds down. A remainder
    # above 500 rounds up; exactly 500 rounds up only for non-negative values,
    # since away from zero is downwards below zero.
    up = (r > 500) | ((r == 500) & (n >= 0))
    return floor + F.when(up, F.lit(1)).otherwise(F.lit(0))


def epoch_nanos_to_timestamp(c: Column | str) -> Column:
    """Epoch nanoseconds to a UTC timestamp with microsecond precision."""
    return F.timestamp_micros(nanos_to_micros(c))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def truncate_micros(ts: Column | str, step_micros: int) -> Column:
    """Floor a timestamp to a multiple of ``step_micros`` since the epoch, zone-free."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step_micros)))
