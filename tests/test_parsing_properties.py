"""Lenient parsers against plain-Python statements of the same rules, on generated text."""

import datetime as dt
import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starloom.functions import clean_text, lenient_double, lenient_int, strict_mdy_date

EDGE = "".join(chr(c) for c in range(0x21)) + "\x7f"
ALPHABET = "0123456789+-.eE /\t\xa0xn"


def int_rule(text):
    core = text.strip(EDGE)
    if not re.fullmatch(r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)", core):
        return None
    whole = core.split(".")[0]
    value = int(whole) if whole not in ("", "+", "-") else 0
    return value if -(2**31) <= value < 2**31 else None


def double_rule(text):
    core = text.strip(EDGE)
    if re.fullmatch(r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?", core):
        return float(core)
    low = core.lower()
    if low in ("nan", "+nan", "-nan"):
        return math.nan
    if low in ("inf", "+inf", "infinity", "+infinity"):
        return math.inf
    if low in ("-inf", "-infinity"):
        return -math.inf
    return None


def date_rule(text):
    m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", text)
    if not m:
        return None
    try:
        return dt.date(int(m.group(3)), int(m.group(1)), int(m.group(2)))
    except ValueError:
        return None


def same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


texts = st.lists(st.text(alphabet=ALPHABET, min_size=1, max_size=12), min_size=1, max_size=60)


@settings(max_examples=15, deadline=None)
@given(texts)
def test_lenient_numbers_follow_the_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select("v", lenient_int("v").alias("i"), lenient_double("v").alias("d")).collect()
    for r in rows:
        assert r.i == int_rule(r.v), r.v
        assert same(r.d, double_rule(r.v)), r.v


dates = st.lists(
    st.one_of(
        st.builds(lambda m, d, y: f"{m}/{d}/{y}", st.integers(0, 13), st.integers(0, 32), st.integers(1000, 9999)),
        st.text(alphabet="0123456789/ -", max_size=11),
    ),
    min_size=1,
    max_size=60,
)


@settings(max_examples=10, deadline=None)
@given(dates)
def test_dates_follow_the_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    for r in df.select("v", strict_mdy_date(clean_text("v")).alias("d")).collect():
        assert r.d == date_rule(r.v.strip(" ") or None) if r.v.strip(" ") else r.d is None, r.v
