"""Business keys: SHA-256 over the text form of an entity's typed attributes."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.schema import DOUBLE_FIELDS

# Separator between attribute texts and the stand-in for a NULL attribute.
KEY_SEPARATOR = "||"
NULL_TEXT = "__NULL__"


def double_text(value: Column) -> Column:
    """The shortest decimal that reads back as the same double: 5.0, 12.5, 1.0E7.

    Some Java versions write a few doubles with more digits than they need;
    for long texts, the first of 15, 16 and 17 digits that reads back is taken.
    """
    usual = value.cast("string")
    size = F.abs(value)

    def tidy(text: Column) -> Column:
        return F.regexp_replace(text, r"(\.\d+?)0+$", "$1")

    def written(short: Column) -> Column:
        scientific = F.concat(
            tidy(F.substring_index(short, "e", 1)), F.lit("E"), F.substring_index(short, "e", -1).try_cast("int").cast("string")
        )
        return F.when((size >= 1e-3) & (size < 1e7), tidy(short.try_cast("decimal(38,22)").cast("string"))).otherwise(scientific)

    digits15, digits16, digits17 = (F.format_string(f"%.{n - 1}e", value) for n in (15, 16, 17))
    shortest = (
        F.when(digits15.try_cast("double") == value, digits15)
        .when(digits16.try_cast("double") == value, digits16)
        .otherwise(digits17)
    )
    return F.when(F.length(usual) < 17, usual).otherwise(written(shortest))


def hash_text(attributes: Iterable[str]) -> Column:
    """The text that is hashed: attribute texts in list order, NULL as a marker.

    Integers print in plain decimal, dates as yyyy-MM-dd, doubles in the
    shortest form that reads back as the same value (5.0, 12.5, 1.0E7), text
    unchanged. The separator is not escaped, so ('a|', 'b') and ('a', '|b')
    give the same text; see the hash collision check.
    """
    texts = [double_text(F.col(a)) if a in DOUBLE_FIELDS else F.col(a).cast("string") for a in attributes]
    parts = [F.coalesce(text, F.lit(NULL_TEXT)) for text in texts]
    return F.concat_ws(KEY_SEPARATOR, *parts)


def business_key(attributes: Iterable[str]) -> Column:
    """Lowercase hex SHA-256 of `hash_text`."""
    return F.sha2(hash_text(attributes), 256)
