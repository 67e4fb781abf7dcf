"""Lenient typing of text fields.

Exported numbers and dates are text and often malformed. These parsers
never raise, whatever the session's ANSI setting: a value that does not
follow the accepted form becomes NULL and the record is kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII whitespace and control characters, ignored around numbers.
_EDGE_CHARS = "".join(chr(c) for c in range(0x21)) + "\x7f"

# Integer text after the edges are trimmed: optional sign, digits, optionally
# a dot and only digits, with at least one digit.
_INTEGER = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)$"

# Decimal or exponent notation, after the edges are trimmed.
_DOUBLE = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"
_NAN = ["nan", "+nan", "-nan"]
_POS_INF = ["inf", "+inf", "infinity", "+infinity"]
_NEG_INF = ["-inf", "-infinity"]

# Month/day/four-digit year, one or two digits for month and day.
_MDY_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_int(text: Column | str) -> Column:
    """32-bit integer from text; the fraction is dropped toward zero.

    '12.7' -> 12, '-12.7' -> -12, '.5' -> 0, '12.' -> 12, '+5' -> 5.
    Exponents, grouping commas, currency signs and values outside the
    32-bit range give NULL. The fraction is cut off as text, so no rounding
    is involved.
    """
    core = F.trim(_col(text), F.lit(_EDGE_CHARS))
    whole = F.substring_index(core, ".", 1)
    value = F.when(whole.isin("", "+", "-"), F.lit(0)).otherwise(whole.try_cast("int"))
    return F.when(core.rlike(_INTEGER), value)


def lenient_double(text: Column | str) -> Column:
    """Double from decimal or exponent text; NaN and Infinity (any case) are accepted."""
    core = F.trim(_col(text), F.lit(_EDGE_CHARS))
    lowered = F.lower(core)
    return (
        F.when(core.rlike(_DOUBLE), core.try_cast("double"))
        .when(lowered.isin(_NAN), F.lit(float("nan")))
        .when(lowered.isin(_POS_INF), F.lit(float("inf")))
        .when(lowered.isin(_NEG_INF), F.lit(float("-inf")))
    )


def strict_mdy_date(text: Column | str) -> Column:
    """Date from exactly M/d/yyyy text that names a real calendar day, else NULL.

    '1/2/2021' and '01/02/2021' are 2021-01-02; '2/30/2021', '2021-01-02',
    '1/2/21', '05/07/', years before 1 and values with any other character are NULL.
    """
    s = _col(text)
    return F.when(s.rlike(_MDY_SHAPE) & ~s.endswith("/0000"), F.try_to_date(s, "M/d/yyyy"))
