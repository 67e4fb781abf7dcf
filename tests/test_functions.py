"""Column functions: cleaning, lenient typing, keys, calendar, money, correlation."""

import datetime as dt
import math
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from starloom.functions import (
    business_key,
    clean_text,
    date_key,
    double_text,
    full_name,
    lenient_double,
    lenient_int,
    money,
    money_average,
    money_count,
    money_sum,
    round_money,
    strict_mdy_date,
)


def one_column(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_clean_text_trims_spaces_only(spark):
    got = one_column(spark, [" x ", "   ", "", "\tx", "x ", None], clean_text)
    assert got == ["x", None, None, "\tx", "x ", None]


def test_clean_text_is_idempotent(spark):
    values = [" a b ", "  ", "\t z ", "é ", None]
    once = one_column(spark, values, clean_text)
    twice = one_column(spark, once, clean_text)
    assert once == twice


@pytest.mark.parametrize(
    "text, expected",
    [
        ("12.7", 12), ("-12.7", -12), ("+5", 5), ("12.", 12), (".5", 0), ("7", 7), ("\t42", 42),
        ("-2147483648", -2147483648), ("1e3", None), ("abc", None), ("1,000", None),
        ("2147483648", None), ("12.x", None), ("$5", None), ("n/a", None), ("3 ", None), (".", None),
    ],
)
def test_lenient_int(spark, text, expected):
    assert one_column(spark, [text], lenient_int) == [expected]


@pytest.mark.parametrize(
    "text, expected",
    [("1e3", 1000.0), ("12.50", 12.5), (".5", 0.5), ("-3", -3.0), ("$5", None), ("abc", None), ("1,5", None)],
)
def test_lenient_double(spark, text, expected):
    assert one_column(spark, [text], lenient_double) == [expected]


def test_lenient_double_special_values(spark):
    nan, inf, ninf = one_column(spark, ["NaN", "Infinity", "-Infinity"], lenient_double)
    assert math.isnan(nan) and inf == math.inf and ninf == -math.inf


@pytest.mark.parametrize(
    "text, expected",
    [
        ("1/2/2021", dt.date(2021, 1, 2)), ("01/02/2021", dt.date(2021, 1, 2)), ("2/30/2021", None), ("5/7/0000", None),
        ("13/1/2021", None), ("2021-01-02", None), ("1/2/21", None), ("05/07/", None), ("\t1/2/2021", None),
    ],
)
def test_strict_dates(spark, text, expected):
    assert one_column(spark, [text], strict_mdy_date) == [expected]


def test_business_key_known_value(spark):
    df = spark.createDataFrame([("a", None)], "x string, y string")
    assert df.select(business_key(["x", "y"])).first()[0] == (
        "faffd9daaf848edc8ba336457ee2f22ddd9e03972257d2590922a7e3b82ba00b"
    )


def test_business_key_separator_is_not_escaped(spark):
    df = spark.createDataFrame([("a|", "b"), ("a", "|b")], "x string, y string")
    keys = [r[0] for r in df.select(business_key(["x", "y"])).collect()]
    assert keys[0] == keys[1]


def test_business_key_equal_prices(spark):
    df = spark.createDataFrame([("5",), ("5.0",), (" 5.00 ",)], "p string")
    typed = df.select(lenient_double(clean_text("p")).alias("p"))
    assert len({r[0] for r in typed.select(business_key(["p"])).collect()}) == 1


def test_double_text_forms(spark):
    df = spark.createDataFrame([(5.0,), (12.5,), (1e7,), (0.001,), (9.0e-4,)], "d double")
    got = [r[0] for r in df.select(F.col("d").cast("string")).collect()]
    assert got == ["5.0", "12.5", "1.0E7", "0.001", "9.0E-4"]


def test_date_key_and_iso_week(spark):
    df = spark.createDataFrame([(dt.date(2021, 1, 1),)], "d date")
    row = df.select(date_key("d"), F.weekofyear("d"), F.year("d"), F.date_format("d", "MMMM")).first()
    assert tuple(row) == (20210101, 53, 2021, "January")


def test_full_name(spark):
    df = spark.createDataFrame([("Ada", "Ng"), ("Bo", None), (None, None)], "f string, l string")
    assert [r[0] for r in df.select(full_name("f", "l")).collect()] == ["Ada Ng", "Bo", ""]


def test_doubles_are_written_in_their_shortest_form(spark):
    texts = ["8.41E21", "-8.41E21", "2.0E-3", "0.001", "1.0E7", "9999999.0", "0.1", "1.2345678901234567E-5", "0.30000000000000004",
             "1234567.8901234567", "2.0E23", "1.0E-10", "0.0", "-12.5", "1.7976931348623157E308", "NaN", "-Infinity"]
    got = one_column(spark, [float(t) for t in texts], double_text, "double")
    # Python also writes the shortest digits, in another notation.
    assert [repr(float(t)) for t in got] == [repr(float(t)) for t in texts]
    assert got[:2] + got[3:7] == ["8.41E21", "-8.41E21", "0.001", "1.0E7", "9999999.0", "0.1"]


def test_shortest_doubles_have_as_few_digits_as_python_finds(spark):
    values = [k * 10.0**e for k in (1, 2.2, 8.41, 1.23456789, 5.555555555555555, 7.1) for e in range(-12, 26)]

    def digits(text):
        return len(text.upper().split("E")[0].replace(".", "").replace("-", "").strip("0"))

    got = one_column(spark, values, double_text, "double")
    assert [float(t) for t in got] == values
    assert [digits(t) for t in got] == [digits(repr(v)) for v in values]


def test_money_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(1.005,), (-1.005,), (2.675,), (0.125,)], "a double")
    got = [float(r[0]) for r in df.select(round_money(money("a"))).collect()]
    assert got == [1.01, -1.01, 2.68, 0.13]


def test_money_average_is_exact(spark):
    # 10.00 + 10.01 + 10.00 = 30.01 over 3 = 10.00333 -> 10.00; 0.01 + 0.02 = 0.03 over 2 = 0.015 -> 0.02
    df = spark.createDataFrame([(1, 10.00), (1, 10.01), (1, 10.00), (2, 0.01), (2, 0.02), (3, -0.01), (3, -0.02)], "g int, a double")
    agg = df.groupBy("g").agg(money_sum("a").alias("s"), money_count("a").alias("n"))
    got = {r.g: float(r.avg) for r in agg.select("g", money_average("s", "n").alias("avg")).collect()}
    assert got == {1: 10.0, 2: 0.02, 3: -0.02}


def test_money_keeps_every_digit_of_large_and_small_amounts(spark):
    df = spark.createDataFrame(
        [(1, 0.0049999999), (2, 1e33), (2, 0.005), (3, -0.005), (4, -0.0049999999), (5, 1e33), (5, 0.01), (5, -1e33), (6, float("nan")), (7, -7.5), (7, 0.25)],
        "g int, a double",
    )
    totals = df.groupBy("g").agg(money_sum("a").alias("s"), money_count("a").alias("n"))
    got = {r.g: (r.total, r.average) for r in totals.select("g", round_money("s").alias("total"), money_average("s", "n").alias("average")).collect()}
    expected = {
        1: ("0.00", "0.00"),
        2: ("1000000000000000000000000000000000.01", "500000000000000000000000000000000.00"),
        3: ("-0.01", "-0.01"),
        4: ("0.00", "0.00"),
        5: ("0.01", "0.00"),
        7: ("-7.25", "-3.63"),
    }
    assert got == {6: (None, None)} | {g: tuple(map(Decimal, both)) for g, both in expected.items()}


def test_money_averages_equal_exact_fractions(spark):
    groups = [(g, ((g * 7919 + i * 104729) % 200001 - 100000) / 1000) for g in range(60) for i in range(g % 7 + 1)]
    totals = spark.createDataFrame(groups, "g int, a double").groupBy("g").agg(money_sum("a").alias("s"), money_count("a").alias("n"))
    got = {r[0]: (r[1], r[2]) for r in totals.select("g", round_money("s"), money_average("s", "n")).collect()}

    def cents(x):
        return Decimal(int(abs(x) * 100 + Fraction(1, 2)) * (1 if x >= 0 else -1)) / 100

    for g in range(60):
        amounts = [Fraction(str(a)) for h, a in groups if h == g]
        assert got[g] == (cents(sum(amounts)), cents(sum(amounts) / len(amounts)))


def test_an_amount_beyond_all_digits_raises(spark):
    with pytest.raises(Exception, match="NUMERIC_VALUE_OUT_OF_RANGE"):
        spark.createDataFrame([(1e40,)], "a double").agg(round_money(money_sum("a"))).collect()
