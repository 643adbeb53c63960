"""Column expressions: normalisation, strict parsing and row rules."""

from tripweave.functions.rules import (
    ONEWAY,
    ROUNDTRIP,
    direction_from_flag,
    direction_from_return,
    first_failed_rule,
    invalid_code,
    is_currency_code,
)
from tripweave.functions.temporal import (
    date_text_class,
    epoch_nanos_to_timestamp,
    nanos_to_micros,
    safe_date,
    truncate_micros,
    utc_date,
)
from tripweave.functions.text import (
    UNICODE_WHITESPACE,
    blank_to_null,
    is_blank,
    normalize_code,
    normalize_label,
    trim_whitespace,
)

__all__ = [
    "ONEWAY",
    "ROUNDTRIP",
    "UNICODE_WHITESPACE",
    "blank_to_null",
    "date_text_class",
    "direction_from_flag",
    "direction_from_return",
    "epoch_nanos_to_timestamp",
    "first_failed_rule",
    "invalid_code",
    "is_blank",
    "is_currency_code",
    "nanos_to_micros",
    "normalize_code",
    "normalize_label",
    "safe_date",
    "trim_whitespace",
    "truncate_micros",
    "utc_date",
]
