"""Text cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_text(col: Column | str) -> Column:
    """Strip leading and trailing spaces (U+0020 only) and turn '' into NULL.

    Tabs, no-break spaces, case and other Unicode stay as they are, so the
    function is idempotent: cleaning a cleaned value changes nothing.
    """
    trimmed = F.trim(F.col(col) if isinstance(col, str) else col)
    return F.when(trimmed != F.lit(""), trimmed)


def full_name(first: Column | str, last: Column | str) -> Column:
    """First and last name joined by one space; NULL parts are skipped, '' if both are NULL."""
    first_col = F.col(first) if isinstance(first, str) else first
    last_col = F.col(last) if isinstance(last, str) else last
    return F.trim(F.concat_ws(" ", first_col, last_col))
