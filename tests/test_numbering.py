"""Parallel gap-free numbering equals a plain global row_number, whatever the partitioning."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from starloom.operators.numbering import number_in_buckets, rank_rows


def brute_force(df, order, name):
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def as_set(df, cols):
    return {tuple(r) for r in df.select(*cols).collect()}


def test_rank_rows_matches_row_number(spark):
    rng = random.Random(7)
    rows = [(i, rng.choice([None, 1, 2, 3]), rng.choice([None, 1.5, 2.5])) for i in range(500)]
    df = spark.createDataFrame(rows, "k long, a int, b double")
    order = lambda: [F.col("a").desc_nulls_last(), F.col("b").desc_nulls_last(), F.col("k").asc()]
    for parts in (1, 3, 8):
        got = rank_rows(df.repartition(parts), order(), "r")
        assert as_set(got, ["k", "r"]) == as_set(brute_force(df, order(), "r"), ["k", "r"])


def test_rank_rows_one_hot_value(spark):
    # A third of the rows share every measure; ties are broken by the key only.
    rows = [(i, 1 if i % 3 == 0 else i) for i in range(300)]
    df = spark.createDataFrame(rows, "k long, a long")
    order = lambda: [F.col("a").desc_nulls_last(), F.col("k").asc()]
    got = rank_rows(df, order(), "r")
    ranks = sorted(r[0] for r in got.select("r").collect())
    assert ranks == list(range(1, 301))
    assert as_set(got, ["k", "r"]) == as_set(brute_force(df, order(), "r"), ["k", "r"])


def test_number_in_buckets_matches_row_number(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["b", "a/x", "A", "_s"]), rng.randint(1, 10_000)) for _ in range(400)]
    df = spark.createDataFrame(list(set(rows)), "f string, line long")
    blocked = df.withColumn("blk", (F.col("line") / F.lit(1000)).cast("long"))
    got = number_in_buckets(blocked.repartition(5), ["f", "blk"], [F.col("line").asc()], "n")
    expect = brute_force(df, [F.col("f"), F.col("line")], "n")
    assert as_set(got, ["f", "line", "n"]) == as_set(expect, ["f", "line", "n"])
